"""Column expressions for text and token arrays. Array results are empty for null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token spans the first to last alphanumeric between ASCII whitespace (at least two code points).
_TOKEN = r"[\p{L}\p{N}]\S*[\p{L}\p{N}]"
_LETTER_RUN = r"\p{L}+"
_NON_LETTERS = r"\P{L}+"


def _null_to_empty_array(tokens: Column | str) -> Column:
    return F.coalesce(tokens, F.array().cast("array<string>"))


def tokenize(text: Column | str) -> Column:
    """Split on whitespace and trim punctuation, so `(multi-task),` becomes `multi-task`."""
    return _null_to_empty_array(F.regexp_extract_all(text, F.lit(_TOKEN), 0))


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Plain `lower` depends on each JVM's locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def extract_lowercase_words(text: Column | str) -> Column:
    """Lowercase the text and extract each maximal sequence of letters."""
    return _null_to_empty_array(
        F.regexp_extract_all(lower_case(text), F.lit(_LETTER_RUN), 0)
    )


def letters_only(token: Column | str) -> Column:
    """Remove digits, punctuation, symbols and combining marks, preserving case and ligatures."""
    return F.regexp_replace(token, _NON_LETTERS, "")


def drop_null_tokens(tokens: Column | str) -> Column:
    """Drop null tokens."""
    return F.array_compact(_null_to_empty_array(tokens))


def normalize_tokens(tokens: Column | str) -> Column:
    """Strip non-letters from each token and drop null or empty tokens."""
    return F.array_remove(F.transform(drop_null_tokens(tokens), letters_only), "")


def distinct_tokens(tokens: Column | str) -> Column:
    """Deduplicate tokens, keeping the first occurrence of each."""
    return F.array_distinct(drop_null_tokens(tokens))


def bigrams(terms: Column | str) -> Column:
    """Return each pair of adjacent terms joined by a space."""
    count = F.greatest(F.size(terms) - 1, F.lit(0))
    left = F.slice(terms, 1, count)
    right = F.slice(terms, 2, count)
    return _null_to_empty_array(
        F.zip_with(left, right, lambda a, b: F.concat(a, F.lit(" "), b))
    )
