"""CSV readers and writers for the paper export dialect: multi-line fields and doubled quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.runtime.workspace import stage_as_parquet
from termloom.sources.fields import MISSING_MARKERS, infer_column_types, nullify_missing

# The last option defaults to NUL, which would drop NUL characters adjacent to a quote.
_DIALECT = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

_TOPIC_TABLE_SCHEMA = "index int, topic int, termIndices string, termWeights string"


def scan_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read trusted files of any size with an explicit schema. An unescaped quote fails the scan.

    To quarantine malformed files instead, see `termloom.sources.deliveries`.
    """
    return spark.read.options(**_DIALECT).csv(
        path,
        schema,
        header=True,
        multiLine=True,
        ignoreTrailingWhiteSpace=True,
        unescapedQuoteHandling="RAISE_ERROR",
    )


def scan_csv_inferred(
    spark: SparkSession,
    path: str,
    markers: Sequence[str] = MISSING_MARKERS,
    fractions: bool = True,
) -> DataFrame:
    """Like `scan_csv`, with header names, inferred types, `markers` as nulls and no trimming."""
    raw_df = spark.read.options(**_DIALECT).csv(
        path,
        header=True,
        multiLine=True,
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
    )
    cleaned_cols = {
        name: nullify_missing(raw_df[f"`{name}`"], markers) for name in raw_df.columns
    }
    # Multi-line CSV is not splittable, so parse it once and stage it for subsequent reads.
    return infer_column_types(
        stage_as_parquet(raw_df.withColumns(cleaned_cols)), raw_df.columns, fractions
    )


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write a new CSV directory that round-trips through `read_csv`, except '' becomes null."""
    df.write.options(**_DIALECT).csv(
        path,
        mode="errorifexists",
        header=header,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str, schema: str, header: bool = False
) -> DataFrame:
    """Read the output of `write_csv`. The explicit line separator preserves CRLF inside fields."""
    reader = spark.read.options(**_DIALECT)
    return reader.csv(path, schema, header=header, multiLine=True, lineSep="\n")


def write_report(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a small table, such as a ranking, as one sorted CSV file with a header."""
    write_csv(df.repartition(1).sortWithinPartitions(*order), path, header=True)


def _format_array(col_name: str) -> Column:
    items = F.array_join(F.col(col_name).cast("array<string>"), ", ")
    return F.concat(F.lit("["), items, F.lit("]"))


def write_topic_table(topics: DataFrame, path: str) -> None:
    """Write `(topic, term_indices, term_weights)`, one row per topic, as a single CSV file."""
    report_df = topics.select(
        F.col("topic").alias("index"),
        "topic",
        _format_array("term_indices").alias("termIndices"),
        _format_array("term_weights").alias("termWeights"),
    )
    write_report(report_df, path, order=["topic"])


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported topic table, with term indices as a string and weights as a double array."""
    return read_csv(spark, path, _TOPIC_TABLE_SCHEMA, header=True).select(
        F.col("index").alias("row_index"),
        "topic",
        F.col("termIndices").alias("term_indices"),
        F.from_json("termWeights", "array<double>").alias("term_weights"),
    )
