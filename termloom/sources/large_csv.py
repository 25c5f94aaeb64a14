"""Parallel reader for a single multi-line CSV file of any size.

Spark reads such a file in a single task, because a block cannot tell whether it starts inside a
quoted field. Here every block tracks the quote state of its lines for both cases. One summary row
per block is then used to resolve the actual state, number the records and detect malformed quoting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.functions import csv
from termloom.operators.lookup import Lookup
from termloom.runtime.sizing import collect_bounded, input_file_count
from termloom.runtime.workspace import stage_as_parquet
from termloom.sources.deliveries import MALFORMED_QUOTING_MESSAGE
from termloom.sources.fields import (
    MISSING_MARKERS,
    conform_to_schema,
    infer_column_types,
    origin_column,
    nullify_missing,
)

# At Spark's default block size, this allows a file of 128 TB.
_MAX_BLOCKS = 1 << 20

# Name of the quote state column, keyed by whether the block starts inside a quoted field.
_QUOTE_STATE_COLUMNS = {False: "if_outside", True: "if_inside"}


class MalformedQuotingError(ValueError):
    """Raised when malformed quoting prevents splitting a file into records."""


def _ends_inside_quotes(line: Column) -> Column:
    """Return whether a line that starts a record ends inside quotes, or null if it is malformed."""
    ends_outside, ends_inside = (
        csv.has_valid_quoting(F.concat(line, F.lit(suffix))) for suffix in '\n"'
    )
    return F.when(ends_outside, False).when(ends_inside, True)


def _track_quote_states(text_df: DataFrame) -> DataFrame:
    """Return `(block, line_no, line)` and both quote states, each `(n_begun, blank, ends_inside)`.

    A line either preserves the quote state, toggles it, or resets it to a fixed value. The state is
    therefore determined by the last reset and the number of toggles since.
    """
    line = F.col("value")
    lines = text_df.select(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        line.alias("line"),
        _ends_inside_quotes(line).alias("opens"),
        _ends_inside_quotes(F.concat(F.lit('"'), line)).alias("stays"),
    )
    block_window = Window.partitionBy("block").orderBy("line_no")
    preceding_window, running_window = (
        block_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    opens_quote, stays_quoted = (
        F.col(name).eqNullSafe(True) for name in ("opens", "stays")
    )
    reset_state = F.when(opens_quote == stays_quoted, opens_quote != F.col("flipped"))
    lines = lines.withColumn(
        "flipped",
        F.count_if(opens_quote & ~stays_quoted).over(preceding_window) % 2 == 1,
    )
    lines = lines.withColumn(
        "settled", F.last(reset_state, ignorenulls=True).over(preceding_window)
    )

    def build_quote_state(starts_inside: bool) -> Column:
        in_quotes = F.coalesce("settled", F.lit(starts_inside)) != F.col("flipped")
        is_blank = ~in_quotes & F.col("line").isin("", "\r")
        return F.struct(
            F.count_if(~in_quotes & ~is_blank).over(running_window).alias("n_begun"),
            is_blank.alias("blank"),
            F.when(in_quotes, F.col("stays"))
            .otherwise(F.col("opens"))
            .alias("ends_inside"),
        )

    quote_states = [
        build_quote_state(starts_inside).alias(name)
        for starts_inside, name in _QUOTE_STATE_COLUMNS.items()
    ]
    return lines.select("block", "line_no", "line", *quote_states)


def _iter_block_start_states(
    lines: DataFrame, path: str
) -> Iterator[tuple[int, bool, int]]:
    """Yield each block, whether it starts inside quotes, and how many records start before it."""
    summaries = [
        F.struct(
            F.max(f"{name}.n_begun"),
            F.max_by(f"{name}.ends_inside", "line_no"),
            F.min(F.when(F.isnull(f"{name}.ends_inside"), F.col(f"{name}.n_begun"))),
        ).alias(name)
        for name in _QUOTE_STATE_COLUMNS.values()
    ]
    blocks = collect_bounded(
        lines.groupBy("block").agg(*summaries), _MAX_BLOCKS, "file blocks"
    )
    in_quotes, record_offset = False, 0
    for row in sorted(blocks, key=lambda row: row.block):
        yield row.block, in_quotes, record_offset
        n_started, in_quotes, first_malformed = row[_QUOTE_STATE_COLUMNS[in_quotes]]
        if first_malformed is not None:
            raise MalformedQuotingError(
                f"{path}, record {record_offset + first_malformed - 1}: {MALFORMED_QUOTING_MESSAGE}"
            )
        record_offset += n_started
    if in_quotes:
        raise MalformedQuotingError(
            f"{path}, record {record_offset - 1}: {MALFORMED_QUOTING_MESSAGE}"
        )


@dataclass(frozen=True)
class LargeCsv:
    """A file parsed once into shared storage as `(record_no, fields)`; the header is record 0."""

    records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> LargeCsv:
        """Parse a CSV file. Malformed quoting raises an error before any record is assembled."""
        text_df = spark.read.text(path, lineSep="\n")
        if input_file_count(text_df) > 1:
            raise ValueError(f"{path} names more than one file")
        lines = stage_as_parquet(_track_quote_states(text_df))
        schema = "block bigint, starts_inside boolean, n_before bigint"
        start_states = Lookup.of(
            spark.createDataFrame(list(_iter_block_start_states(lines, path)), schema),
            "block",
        )
        quote_state = F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(
            F.col("if_outside")
        )
        sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
        record = F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "")
        records = (
            start_states.join(lines, "inner")
            .filter(~quote_state["blank"])
            .groupBy(
                (F.col("n_before") + quote_state["n_begun"] - 1).alias("record_no")
            )
            .agg(csv.split_fields(record).alias("fields"))
        )
        return cls(stage_as_parquet(records))

    def _texts(
        self, names: Sequence[str], markers: Sequence[str], trim: bool
    ) -> DataFrame:
        fields = [
            csv.unquote_field(F.get("fields", i), trim) for i in range(len(names))
        ]
        columns = [
            nullify_missing(field, markers).alias(name)
            for name, field in zip(names, fields)
        ]
        data_rows = self.records.filter(F.col("record_no") > 0)
        return data_rows.select(origin_column("record_no", names), *columns)

    def typed(self, schema: str) -> DataFrame:
        """Return a 1-based `record_no` and fields cast by position, as in `deliveries.scan_typed`."""
        raw_df = self._texts(StructType.fromDDL(schema).names, markers=(), trim=True)
        return conform_to_schema(raw_df, f"record_no bigint, {schema}")

    def inferred(self, fractions: bool = True) -> DataFrame:
        """Return a 1-based `record_no` and the header's columns, as in `deliveries.scan_inferred`."""
        header_df = self.records.filter(F.col("record_no") == 0)
        header_row = header_df.select(
            F.transform("fields", lambda field: csv.unquote_field(field))
        ).first()
        names = header_row[0] if header_row else []
        return infer_column_types(
            self._texts(names, MISSING_MARKERS, trim=False), names, fractions
        )
