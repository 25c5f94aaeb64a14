"""CSV ingestion with per-file validation, so that a malformed file does not affect the others.

Spark's CSV reader either fails on an unescaped quote or recovers heuristically. Here each file is
one `(file_id, kind, delivered_at, csv_text)` row, which is validated as a whole before it is
split into records.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.functions import csv
from termloom.functions.barriers import prevent_inlining
from termloom.operators.lookup import Lookup
from termloom.runtime import files
from termloom.runtime.partitioning import repartition_if_small
from termloom.runtime.sizing import collect_bounded
from termloom.runtime.workspace import stage_as_parquet, write_and_read
from termloom.sources.fields import (
    MISSING_MARKERS,
    conform_to_schema,
    infer_column_types,
    origin_column,
    nullify_missing,
)
from termloom.sources.tables import (
    UNLIMITED_FILE_AGE_OPTIONS,
    read_table,
    stream_table,
    table_path,
)

logger = logging.getLogger(__name__)

PAPER_SCHEMA = (
    "source_id bigint, year int, title string, abstract string, full_text string"
)
AUTHOR_SCHEMA = (
    "source_id bigint, first_name string, last_name string, institution string"
)

MALFORMED_QUOTING_MESSAGE = "a quoted field holds an undoubled quote or never closes"

_MAX_HEADERS = 1000
_MAX_LOGGED_FILES = 100
_RAW_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RAW_FILE_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}


def _raw_files_to_deliveries(raw_files: DataFrame) -> DataFrame:
    name_prefix = F.regexp_extract("path", r"/(papers|authors)[^/]*\z", 1)
    parent_dir = F.regexp_extract("path", r"([^/]*)/[^/]*\z", 1)
    return raw_files.select(
        F.xxhash64("path").alias("file_id"),
        F.when(name_prefix != "", name_prefix).otherwise(parent_dir).alias("kind"),
        F.col("modificationTime").alias("delivered_at"),
        F.col("content").cast("string").alias("csv_text"),
        "path",
    )


def read_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `csv_files` table, falling back to the raw `.csv` files under `input_dir`.

    A raw file's kind is its filename prefix, as in `papers.csv`, or else its directory name.
    """
    if files.exists(spark, table_path(input_dir, "csv_files")):
        return read_table(spark, input_dir, "csv_files")
    return _raw_files_to_deliveries(
        spark.read.load(input_dir, "binaryFile", **_RAW_FILE_OPTIONS)
    )


def stream_deliveries(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Like `read_deliveries`, but return a streaming DataFrame."""
    if files.exists(spark, table_path(input_dir, "csv_files")):
        return stream_table(spark, input_dir, "csv_files", files_per_batch)
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    )
    raw_files = reader.load(
        input_dir, "binaryFile", _RAW_FILE_SCHEMA, **_RAW_FILE_OPTIONS
    )
    return _raw_files_to_deliveries(raw_files)


def filter_by_kind(deliveries: DataFrame, kind: str) -> DataFrame:
    return deliveries.filter(F.col("kind") == kind)


def get_malformed_files(deliveries: DataFrame) -> DataFrame:
    """Return the files with invalid quoting, unchanged except for an added `error` column."""
    malformed_files = deliveries.filter(~csv.has_valid_quoting("csv_text"))
    return malformed_files.withColumn("error", F.lit(MALFORMED_QUOTING_MESSAGE))


def get_valid_files(deliveries: DataFrame) -> DataFrame:
    """Return the files with valid quoting, which can be split into records."""
    return deliveries.filter(csv.has_valid_quoting("csv_text"))


def quarantine_malformed_files(deliveries: DataFrame, path: str) -> int:
    """Write the malformed files with their errors to a new directory, and return their count.

    Up to `_MAX_LOGGED_FILES` of them are also logged as errors.
    """
    observation = Observation()
    quarantined = write_and_read(
        get_malformed_files(deliveries).observe(observation, F.count("*").alias("n")),
        path,
    )
    if n_malformed := observation.get["n"]:
        names = quarantined.select(
            "path" if "path" in quarantined.columns else "file_id"
        )
        for (name,) in names.take(_MAX_LOGGED_FILES):
            logger.error("CSV file %s is rejected: %s", name, MALFORMED_QUOTING_MESSAGE)
        logger.error(
            "%d CSV files have broken quoting; all are kept in %s", n_malformed, path
        )
    return n_malformed


def screen(deliveries: DataFrame, path: str) -> DataFrame:
    """Quarantine malformed files and return the rest, using an anti join to avoid revalidation."""
    if not quarantine_malformed_files(deliveries, path):
        return deliveries
    rejected = deliveries.sparkSession.read.schema("file_id bigint").parquet(path)
    return Lookup.of(rejected, "file_id").join(deliveries, "left_anti")


def _parse_records(
    deliveries: DataFrame, screened: bool, *file_cols: Column
) -> DataFrame:
    """Return `(file_id, delivered_at, file_cols, record_no, fields)`; the header is record 0."""
    exploded = F.posexplode(csv.split_records("csv_text")).alias("record_no", "record")
    records = (
        (deliveries if screened else get_valid_files(deliveries))
        .select("file_id", "delivered_at", "csv_text", *file_cols)
        .select("*", exploded)
        .drop("csv_text")
    )
    return (
        repartition_if_small(records)
        .withColumn("fields", csv.split_fields("record"))
        .drop("record")
    )


def _select_record_columns(
    records: DataFrame,
    metadata_cols: Sequence[str],
    text_cols: Mapping[str, Column],
    markers: Sequence[str],
) -> DataFrame:
    """Select `metadata_cols` and `text_cols` from data rows, nulling empty text and `markers`."""
    data_rows = records.filter(F.col("record_no") > 0)
    packed_rows = data_rows.withColumn(
        "texts", prevent_inlining(F.array(*text_cols.values()))
    )
    values = {name: F.get("texts", position) for position, name in enumerate(text_cols)}
    cleaned_cols = [
        nullify_missing(value, markers).alias(name) for name, value in values.items()
    ]
    return packed_rows.select(
        *(origin_column(name, list(text_cols)) for name in metadata_cols), *cleaned_cols
    )


def scan_typed(
    deliveries: DataFrame, schema: str = PAPER_SCHEMA, screened: bool = False
) -> DataFrame:
    """Parse the valid files with `schema`, adding `file_id`, `delivered_at` and `record_no`.

    Fields are matched by position. Trailing whitespace is trimmed from unquoted fields. Missing,
    empty or uncastable fields become null, and their record is kept. Set `screened` to skip
    validation for files that come from `screen`.
    """
    columns = StructType.fromDDL(schema)
    text_cols = [
        csv.unquote_field(F.get("fields", i), trim=True) for i in range(len(columns))
    ]
    metadata_cols = ["file_id", "delivered_at", "record_no"]
    cols_by_name = dict(zip(columns.names, text_cols))
    records = _select_record_columns(
        _parse_records(deliveries, screened), metadata_cols, cols_by_name, markers=()
    )
    return conform_to_schema(
        records, f"file_id bigint, delivered_at timestamp, record_no bigint, {schema}"
    )


def scan_inferred(
    deliveries: DataFrame,
    markers: Sequence[str] = MISSING_MARKERS,
    fractions: bool = True,
    screened: bool = False,
) -> DataFrame:
    """Parse the valid files with names from their headers and inferred types, adding `file_id`.

    Nothing is trimmed. Empty fields and `markers` become null and do not affect type inference.
    Each file is parsed once and staged on shared storage, and the schema is inferred from that
    copy. Header names are preserved; if one of them is `file_id`, the added column is `_file_id`.
    """
    header = csv.parse_header("csv_text").alias("header")
    records = stage_as_parquet(_parse_records(deliveries, screened, header))
    headers_df = (
        records.filter(F.col("record_no") == 0)
        .select(F.array_compact("header"))
        .distinct()
    )
    headers = sorted(collect_bounded(headers_df, _MAX_HEADERS, "different CSV headers"))
    names = list(
        dict.fromkeys(name for (header_names,) in headers for name in header_names)
    )
    text_cols = {
        name: csv.unquote_field(
            F.get("fields", F.array_position("header", name).cast("int") - 1)
        )
        for name in names
    }
    return infer_column_types(
        _select_record_columns(records, ["file_id"], text_cols, markers),
        names,
        fractions,
    )


def audit(deliveries: DataFrame) -> DataFrame:
    """Return each file's status and its counts of total, short, long and missing-id records."""
    is_valid = csv.has_valid_quoting("csv_text")
    parsed_files = repartition_if_small(deliveries).select(
        "file_id",
        "kind",
        F.when(is_valid, csv.split_records("csv_text")).alias("records"),
    )
    rows = parsed_files.select(
        "*",
        F.isnull("records").alias("broken"),
        F.size(csv.split_fields(F.get("records", 0))).alias("width"),
    ).select("*", F.posexplode_outer("records").alias("record_no", "record"))
    is_data_row = F.col("record_no") > 0
    field_count_diff = F.size(csv.split_fields("record")) - F.col("width")
    checks = {
        "n_records": is_data_row,
        "n_short": is_data_row & (field_count_diff < 0),
        "n_long": is_data_row & (field_count_diff > 0),
        "n_without_id": is_data_row & ~csv.starts_with_integer("record"),
    }
    counts = rows.groupBy("file_id", "kind", "broken").agg(
        *[
            F.when(~F.col("broken"), F.count_if(check)).alias(name)
            for name, check in checks.items()
        ]
    )
    status = F.when(F.col("broken"), "broken").when(F.col("n_records") == 0, "empty")
    return counts.select(
        "file_id", "kind", status.otherwise("ok").alias("status"), *checks
    )
