"""Type inference, casting and null handling for CSV string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.functions.csv import try_cast_field

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def nullify_missing(text: Column, markers: Sequence[str]) -> Column:
    """Replace empty strings and values in `markers` with null."""
    return F.when(~text.isin("", *markers), text)


def origin_column(name: str, header: Sequence[str]) -> Column:
    """Return a metadata column, prefixing `_` until its name no longer collides with `header`."""
    existing_names = {column.lower() for column in header}
    alias = name
    while alias in existing_names:
        alias = f"_{alias}"
    return F.col(name).alias(alias)


def _inferred_type(text: Column, infer_doubles: bool) -> Column:
    is_integer = try_cast_field(text, "bigint").cast("string").eqNullSafe(text)
    is_double = (
        F.lit(infer_doubles)
        & text.rlike("[.eE]")
        & try_cast_field(text, "double").isNotNull()
    )
    return (
        F.when(F.count(text) == 0, "string")
        .when(F.bool_and(is_integer), "bigint")
        .when(F.bool_and(is_integer | is_double), "double")
        .otherwise("string")
    )


def infer_column_types(
    records: DataFrame, names: Sequence[str], infer_doubles: bool = True
) -> DataFrame:
    """Infer the types of the named string columns in a single pass, then cast them.

    No value is lost. A column becomes bigint only if every value round-trips (`007` does not),
    and double if the remaining values are floating-point numbers. Otherwise it stays a string.
    Disable `infer_doubles` when decimal formatting must be preserved, as in `1.10`.
    """
    if not names:
        return records
    text_cols = {name: records[f"`{name}`"] for name in names}
    dtypes = records.agg(
        *[_inferred_type(text, infer_doubles) for text in text_cols.values()]
    ).first()
    return records.withColumns(
        {n: try_cast_field(text_cols[n], dtype) for n, dtype in zip(names, dtypes)}
    )


def conform_to_schema(records: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in `schema`, filling missing columns with null."""
    columns = []
    for field in StructType.fromDDL(schema):
        value = F.col(field.name) if field.name in records.columns else F.lit(None)
        columns.append(
            try_cast_field(value, field.dataType.simpleString()).alias(field.name)
        )
    return records.select(*columns)
