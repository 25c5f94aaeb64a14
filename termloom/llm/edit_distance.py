"""Column expressions for bounded edit distance and cheap lower bounds on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.barriers import prevent_inlining
from termloom.llm.columns import let

# The band of 2 * max_edits + 1 diagonals plus a carry bit must fit in a signed 64-bit word.
MAX_EDITS = 30

_PARITY_WORDS = 8


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the common prefix of two strings, using binary search."""
    max_length = F.least(F.length(a), F.length(b))
    exponents = F.sequence(F.length(F.bin(max_length)) - 1, F.lit(0))

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        candidate = F.least(prefix_length + F.pow(2, exponent).cast("int"), max_length)
        return F.when(F.startswith(a, F.left(b, candidate)), candidate).otherwise(
            prefix_length
        )

    return F.aggregate(exponents, F.lit(0), extend_prefix)


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix of two strings and reverse both, preserving their edit distance."""
    return let(
        _common_prefix_length(pair[0], pair[1]),
        lambda length: F.transform(
            pair, lambda text: F.reverse(F.substr(text, length + 1))
        ),
    )


def _banded_distance(pattern: Column, text: Column, max_edits: int) -> Column:
    """Compute edit distance with Myers's bit-vector algorithm on a diagonal band (Hyyrö, 2003).

    In column j of the DP matrix, bit k represents row j - max_edits + k. `plus` and `minus` flag
    the cells with a vertical delta of +1 and -1. The distance is tracked along the diagonal that
    ends in the last cell, where it never decreases.
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    padding_mask = (1 << max_edits) - 1
    length_diff = F.length(pattern) - F.length(text)

    def make_state(plus: Column, minus: Column, distance: Column) -> Column:
        fields = {"plus": plus, "minus": minus, "distance": distance}
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def compute_distance(inputs: Column) -> Column:
        def process_column(acc: Column, j: Column) -> Column:
            match_mask = sum(
                F.when(
                    F.get(inputs.rows, j + (k - max_edits)) == inputs.columns[j], 1 << k
                )
                .otherwise(0)
                .cast("bigint")
                for k in range(width)
            )
            diagonal_zero = let(
                match_mask,
                lambda eq: (eq.bitwiseAND(acc.plus) + acc.plus)
                .bitwiseXOR(acc.plus)
                .bitwiseOR(eq)
                .bitwiseOR(acc.minus)
                .bitwiseAND(band_mask),
            )

            def update_state(d0: Column) -> Column:
                h_plus = acc.minus.bitwiseOR(F.bitwise_not(d0.bitwiseOR(acc.plus)))
                shifted = F.shiftright(d0, 1)
                plus = d0.bitwiseAND(acc.plus).bitwiseOR(
                    F.bitwise_not(shifted.bitwiseOR(h_plus))
                )
                cost = (d0.bitwiseAND(inputs.last_diagonal) == 0).cast("int")
                return make_state(
                    plus.bitwiseAND(band_mask),
                    shifted.bitwiseAND(h_plus),
                    acc.distance + cost,
                )

            return F.when(acc.distance > max_edits, acc).otherwise(
                let(diagonal_zero, update_state)
            )

        initial = make_state(
            F.lit(band_mask - padding_mask), F.lit(padding_mask), F.abs(length_diff)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.length(text) - 1), initial, process_column
        ).distance

    inputs = F.struct(
        F.split(pattern, "").alias("rows"),
        F.split(text, "").alias("columns"),
        F.pow(2, length_diff + max_edits).cast("bigint").alias("last_diagonal"),
    )
    is_trivial = (F.abs(length_diff) > max_edits) | (pattern == "") | (text == "")
    return F.when(is_trivial, F.abs(length_diff)).otherwise(
        let(inputs, compute_distance)
    )


def edit_distance(a: Column | str, b: Column | str, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at `max_edits` + 1."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    trimmed = F.aggregate(
        F.lit([1, 2]), F.array(a, b), lambda pair, _: _strip_prefix_and_reverse(pair)
    )
    distance = let(trimmed, lambda pair: _banded_distance(pair[0], pair[1], max_edits))
    return F.least(distance, F.lit(max_edits + 1)).cast("int")


def subsequence_hashes(text: Column | str, max_edits: int) -> Column:
    """Hash the subsequence of `text` in each of 2 * `max_edits` + 1 disjoint character sets.

    An edit affects at most two sets, so texts within `max_edits` share at least one hash.
    Characters are assigned to sets by their last UTF-8 byte, which distributes every script across
    all sets.
    """
    n_sets = 2 * max_edits + 1
    as_bytes = F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")
    last_bytes = F.regexp_replace(as_bytes, r"[\x80-\xff](?=[\x80-\xbf])", "")

    def extract_subsequences(source: Column) -> Column:
        sets = (
            "".join(rf"\x{byte:02x}" for byte in range(k, 256, n_sets))
            for k in range(n_sets)
        )
        return F.array(
            *(F.regexp_replace(source, f"[^{chars}]+", "") for chars in sets)
        )

    return F.transform(
        let(last_bytes, extract_subsequences), lambda seq, k: F.xxhash64(k, seq)
    )


def bigram_parities(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return (`key_col`, parities), where each character bigram flips one bit of `parities`."""
    # UTF-32 is fixed-width, so a bigram can be sliced without scanning from the start of the text.
    encoded = df.select(
        key_col, prevent_inlining(F.encode(text_col, "UTF-32")).alias("wide")
    )
    starts = F.explode(F.sequence(F.lit(-3), F.length("wide") - 3, F.lit(4)))
    start = F.col("start")
    bigram = F.substr(
        "wide", F.greatest(start, F.lit(1)), F.when(start < 0, 4).otherwise(8)
    )
    hashes = encoded.withColumn("start", starts).select(
        key_col, F.hash(bigram).alias("bit")
    )
    word = F.pmod(F.shiftright("bit", 6), _PARITY_WORDS)
    mask = F.expr("shiftleft(1L, bit & 63)")
    words = [
        F.bit_xor(F.when(word == k, mask).otherwise(0)) for k in range(_PARITY_WORDS)
    ]
    return hashes.groupBy(key_col).agg(F.array(*words).alias("parities"))


def edit_distance_lower_bound(left: Column, right: Column) -> Column:
    """Compute an edit distance lower bound from parity bitmaps. An edit flips at most four bits."""
    return (
        sum(F.bit_count(left[k].bitwiseXOR(right[k])) for k in range(_PARITY_WORDS)) / 4
    )
