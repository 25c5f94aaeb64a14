"""Text preprocessing: tokenize, lemmatize, strip non-letters, then remove stop words.

`keys` are the columns that identify a document; they are carried through to the result. Every
operator keeps the documents that end up without terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import letters_only, lower_case, tokenize
from termloom.operators.lookup import Lookup
from termloom.runtime.partitioning import cluster_by, repartition_if_small

# Citation and PDF extraction artifacts that are as common in research papers as function words.
CORPUS_STOP_WORDS = ("et", "al", "cid", "arXiv", "yi")

_MAX_INLINED_WORDS = 2000


def english_stop_words(
    spark: SparkSession, extra: Iterable[str] = CORPUS_STOP_WORDS
) -> DataFrame:
    """Return Spark's English stop words plus `extra`, for corpora without a custom stop list."""
    words = [*StopWordsRemover.loadDefaultStopWords("english"), *extra]
    return spark.createDataFrame([(word,) for word in words], "word string")


@dataclass(frozen=True)
class StopList:
    """Lower-cased stop words. Small lists are inlined in the query plan to avoid a join."""

    words: DataFrame
    inlined: tuple[str, ...] | None

    @classmethod
    def of(cls, words: DataFrame) -> StopList:
        """Build from `(word)` rows, which may contain mixed case and duplicates."""
        lowercased = words.select(lower_case("word").alias("word"))
        rows = lowercased.take(_MAX_INLINED_WORDS + 1)
        inlined = tuple(sorted({row.word for row in rows} - {None}))
        return cls(lowercased, inlined if len(rows) <= _MAX_INLINED_WORDS else None)

    def mark(self, df: DataFrame, column: str) -> DataFrame:
        """Add a non-null `is_stop_word` flag from a case-insensitive match on `column`."""
        if self.inlined is not None:
            is_stop_word = lower_case(column).isin(*self.inlined)
            return df.withColumn("is_stop_word", is_stop_word.eqNullSafe(True))
        stop_word_lookup = Lookup.of(
            self.words.distinct().withColumn("listed", F.lit(True)), "word"
        )
        joined = stop_word_lookup.join(df.withColumn("word", lower_case(column)))
        return joined.withColumn("is_stop_word", F.isnotnull("listed")).drop(
            "word", "listed"
        )


@dataclass(frozen=True)
class Lexicon:
    """The lemma dictionary and stop list that turn tokens into terms."""

    lemmas: Lookup | None
    stop_list: StopList
    lowercase: bool = False

    @classmethod
    def of(
        cls, lemmas: DataFrame | None, stop_words: DataFrame, lowercase: bool = False
    ) -> Lexicon:
        """Build from optional `(form, lemma)` rows with unique forms and `(word)` stop words."""
        if lemmas is None:
            return cls(None, StopList.of(stop_words), lowercase)
        entries = lemmas.select(F.col("form").alias("token"), "lemma")
        return cls(Lookup.of(entries, "token"), StopList.of(stop_words), lowercase)

    def with_stop_words(self, words: DataFrame) -> Lexicon:
        """Return a copy of this lexicon with the `(word)` rows added to its stop list."""
        extended = self.stop_list.words.union(words.select("word"))
        return replace(self, stop_list=StopList.of(extended))

    def add_lemma(self, tokens: DataFrame) -> DataFrame:
        """Add a `lemma` column, falling back to `token` when the dictionary has no match."""
        if self.lemmas is None:
            return tokens.withColumn("lemma", F.col("token"))
        return self.lemmas.join(tokens).withColumn(
            "lemma", F.coalesce("lemma", "token")
        )

    def to_terms(self, tokens: DataFrame) -> DataFrame:
        """Replace `token` with `term`, which is null for stop words and tokens without letters."""
        term = letters_only("lemma")
        normalized = self.add_lemma(tokens).withColumn(
            "term", lower_case(term) if self.lowercase else term
        )
        flagged = self.stop_list.mark(normalized.drop("token", "lemma"), "term")
        is_valid = ~F.col("is_stop_word") & (F.col("term") != "")
        return flagged.withColumn("term", F.when(is_valid, F.col("term"))).drop(
            "is_stop_word"
        )


def assemble_documents(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Select the `(keys, text)` schema the other operators expect. Null text becomes empty."""
    return df.select(*keys, F.coalesce(text_col, F.lit("")).alias("text"))


def explode_tokens(
    documents: DataFrame, keys: Sequence[str], tokens: Column | str
) -> DataFrame:
    """Explode to `(keys, pos, token)`; an empty document gets one row with null pos and token."""
    return documents.select(*keys, F.posexplode_outer(tokens).alias("pos", "token"))


def token_rows(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tokenize documents into rows, partitioned so that regrouping them needs no shuffle."""
    return explode_tokens(cluster_by(documents, keys), keys, tokenize("text"))


def collect_in_text_order(token: Column) -> Column:
    """Return an aggregate that collects a document's non-null tokens, ordered by `pos`."""
    entry = F.when(token.isNotNull(), F.struct("pos", token.alias("token")))
    return F.sort_array(F.collect_list(entry))["token"]


def collect_tokens(
    df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Aggregate `(keys, pos, input_col)` rows into one ordered array per document."""
    return df.groupBy(*keys).agg(
        collect_in_text_order(F.col(input_col)).alias(output_col)
    )


def lemmatize(documents: DataFrame, keys: Sequence[str], lexicon: Lexicon) -> DataFrame:
    """Return `(keys, tokens, n_changed)`: each document's lemmas and count of changed tokens."""
    return (
        lexicon.add_lemma(token_rows(documents, keys))
        .groupBy(*keys)
        .agg(
            collect_in_text_order(F.col("lemma")).alias("tokens"),
            F.count_if(F.col("lemma") != F.col("token")).alias("n_changed"),
        )
    )


def remove_stop_words(
    tokenized: DataFrame, keys: Sequence[str], stop_list: StopList
) -> DataFrame:
    """Remove stop words from each `tokens` array and return `(keys, tokens, n_removed)`."""
    return (
        stop_list.mark(explode_tokens(tokenized, keys, "tokens"), "token")
        .groupBy(*keys)
        .agg(
            collect_in_text_order(F.when(~F.col("is_stop_word"), F.col("token"))).alias(
                "tokens"
            ),
            F.count_if("is_stop_word").alias("n_removed"),
        )
    )


def term_rows(documents: DataFrame, keys: Sequence[str], lexicon: Lexicon) -> DataFrame:
    """Return `(keys, pos, term)` for every token; `term` is null for filtered-out tokens."""
    return lexicon.to_terms(token_rows(documents, keys))


def prepare_text(
    documents: DataFrame, keys: Sequence[str], lexicon: Lexicon
) -> DataFrame:
    """Return `(keys, terms)` with each document's terms in text order."""
    return collect_tokens(term_rows(documents, keys, lexicon), keys, "term", "terms")


def term_occurrences(
    documents: DataFrame, lexicon: Lexicon, by: Sequence[str] = ()
) -> DataFrame:
    """Return `(by, pos, term)` for every token, without partitioning by document key."""
    return lexicon.to_terms(
        explode_tokens(repartition_if_small(documents), by, tokenize("text"))
    )


def term_counts(
    documents: DataFrame, lexicon: Lexicon, by: Sequence[str] = ()
) -> DataFrame:
    """Return `(by, term, n)` counts. A null term with n = 0 preserves groups without terms.

    Tokens are pre-aggregated, so the text is never shuffled and each distinct token is looked up
    in the lexicon once per group, regardless of its frequency.
    """
    tokens = explode_tokens(repartition_if_small(documents), by, tokenize("text"))
    token_counts = tokens.groupBy(*by, "token").agg(F.count("*").alias("n"))
    occurrences = F.when(F.col("term").isNotNull(), F.col("n")).otherwise(0)
    return (
        lexicon.to_terms(token_counts)
        .groupBy(*by, "term")
        .agg(F.sum(occurrences).alias("n"))
    )
