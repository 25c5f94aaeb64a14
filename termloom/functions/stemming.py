"""A lightweight English stemmer based on suffix rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.text import lower_case

# Applied in order. Lookbehinds enforce a minimum stem length to avoid overstemming.
_RULES = (
    # plurals
    (r"(?<=..)ies$", "y"),
    (r"(?<=..[^s])s$", ""),
    # adverbs and participles
    (r"(?<=...)(?:ily|ied)$", "y"),
    (r"(?<=....)ly$", ""),
    (r"(?<=...)(?:edd)?(?:ing|ed)$", ""),
    # derivational suffixes of nouns, verbs and adjectives
    (r"(?<=..)bil(?:ity|istic|i[sz](?:e|ation)?)$", "ble"),
    (r"(?<=..)ifi(?:er|cation|able)$", "ify"),
    (r"(?<=.....)istic(?:al)?$", ""),
    (r"(?<=....)(?:able|ible|ity|ness|ment|ism|ist|ful|ous?)$", ""),
    (r"(?<=....)(?:ization|isation|ize|iz)$", ""),
    (r"(?<=....)ic(?:al)?$|(?<=.....)(?<!gener)al$", ""),
    (
        r"(?<=....)(?:ation|ative|ator|ate|at|acy|ance|ancy|ant|ence|ency|ent|ion|ive|iv)$",
        "",
    ),
    # spelling changes before a suffix
    (r"(?<=...)[eiy]$", ""),
    (r"(?<=..)([bdglmnprt])\1$", "$1"),
    # trailing s in stems such as "bias" or "focus", which the plural rule strips from the base form
    (r"(?<=..[aiu])s$", ""),
)

# Latin ligatures found in text extracted from typeset documents.
_LIGATURES = {"ﬀ": "ff", "ﬁ": "fi", "ﬂ": "fl", "ﬃ": "ffi", "ﬄ": "ffl"}


def stem(term: Column | str) -> Column:
    """Return the stem of a term, such as `priv` for both `Privacy` and `private`."""
    word = lower_case(term)
    for ligature, letters in _LIGATURES.items():
        word = F.replace(word, F.lit(ligature), F.lit(letters))
    for suffix, replacement in _RULES:
        word = F.regexp_replace(word, suffix, replacement)
    return word
