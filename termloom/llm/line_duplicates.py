"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Each line is indexed by `max_edits` + 1 disjoint segments. Any line within `max_edits` of it has
one of them intact at a nearby offset: segment i has at most i edits before it and `max_edits` - i
after it. Lines of similar length are segmented the same way, so each probes only a few substrings.

Everything runs as Spark expressions. Hashes identify the lines that share a segment, and only those
lines are fetched. Candidate pairs are blocked on a subsequence hash as well as the segment, which
splits the buckets of very frequent segments, and are then verified by edit distance.

One earlier match is enough to remove a line. Large buckets are therefore searched in rounds of
increasing size, and a line stops probing after its first match: n variants of one line need O(n)
verifications, with a small constant factor, rather than one per pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.barriers import prevent_inlining
from termloom.llm.columns import (
    DIGEST,
    DOCUMENT_KEY,
    digest,
    document_key,
    let,
    row_struct,
)
from termloom.llm.edit_distance import (
    bigram_parities,
    edit_distance,
    edit_distance_lower_bound,
    subsequence_hashes,
)
from termloom.llm.staging import (
    build_document_lookup,
    build_lookup,
    build_sparse_lookup,
    staged,
)
from termloom.operators.lookup import Lookup
from termloom.runtime.partitioning import shuffle_width

_LENGTHS_PER_CLASS = 16
# The first round covers about this many lines per bucket; each later round grows by this factor.
_WAVE_GROWTH = 16
_CHUNK_LINES = 2048


@dataclass(frozen=True)
class LineMatchRule:
    """Lines match within `max_edits` if both have `min_length` characters; else only if equal."""

    max_edits: int = 2
    min_length: int = 16

    def __post_init__(self):
        if self.min_length <= self.max_edits:
            raise ValueError(
                "min_length must exceed max_edits, or all short lines would match"
            )

    def _segment_keys(self, length_class: Column, shifted: bool) -> list[Column]:
        """Return hash keys for a line's segments, or for the nearby substrings if `shifted`."""
        length, keys = F.col("length"), []
        class_min_length = self.min_length + length_class * _LENGTHS_PER_CLASS
        width = F.floor(class_min_length / (self.max_edits + 1)).cast("int")
        for n_before in range(self.max_edits + 1):
            n_after = self.max_edits - n_before
            start = (
                n_before * width
                if n_before <= n_after
                else length - (n_after + 1) * width
            )
            for shift in range(-min(n_before, n_after), min(n_before, n_after) + 1):
                if (shift != 0) == shifted:
                    segment = F.substr("line", start + shift + 1, width)
                    keys.append(F.xxhash64(length_class, F.lit(n_before), segment))
        return keys

    def keys(self) -> Column:
        """Return the probe keys for `line`. The first `max_edits` + 1 are also its index keys."""
        own_class, shorter_class = (
            F.floor(
                (F.col("length") - self.min_length - n_deletions) / _LENGTHS_PER_CLASS
            )
            for n_deletions in (0, self.max_edits)
        )
        own_keys, shorter_keys = (
            F.array(*self._segment_keys(k, False), *self._segment_keys(k, True))
            for k in (own_class, shorter_class)
        )
        return (
            F.when(own_class < 0, None)
            .when((shorter_class == own_class) | (shorter_class < 0), own_keys)
            .otherwise(F.concat(own_keys, shorter_keys))
        )


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return (place, line) and the line's digest for each non-blank line."""
    keyed_df = documents.select("doc_id", "text", *document_key())
    lines = keyed_df.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    position = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", *DOCUMENT_KEY, "line_no"
    )
    lines = lines.filter(F.col("line").rlike(r"\S"))
    return lines.select(position.alias("place"), "line", *digest("line"))


def _find_candidate_lines(
    documents: DataFrame, occurrences: DataFrame, rule: LineMatchRule
) -> DataFrame:
    """Return the distinct lines that share a segment with another line, with the shared `keys`."""
    probes = occurrences.select(*DIGEST, F.posexplode("keys").alias("number", "key"))
    probes = probes.withColumn("indexed", F.col("number") <= rule.max_edits).drop(
        "number"
    )
    shared_keys = (
        probes.groupBy("key")
        .agg(
            (F.max("indexed") & (F.min("digest_low") < F.max("digest_low"))).alias(
                "shared"
            )
        )
        .filter("shared")
        .select("key")
    )
    keys_by_line = (
        build_sparse_lookup(shared_keys, "key")
        .join(probes, "left_semi")
        .groupBy(*DIGEST)
        .agg(F.collect_set(F.struct("key", "indexed")).alias("keys"))
    )
    return staged(
        build_sparse_lookup(keys_by_line, *DIGEST)
        .join(_explode_lines(documents), "inner")
        .groupBy(*DIGEST)
        .agg(
            F.min("place").alias("place"),
            *(F.first(c).alias(c) for c in ("line", "keys")),
        )
        .withColumn("traces", subsequence_hashes("line", rule.max_edits))
        .withColumn("suspect", F.monotonically_increasing_id())
    )


def _assign_buckets(candidates: DataFrame) -> DataFrame:
    """Return the candidates that share a segment and a subsequence hash with another candidate.

    `buckets` lists the shared buckets, `largest` is their maximum size, and `lot` is a
    pseudorandom value in [0, 1) derived from the line's hash.
    """
    entries = (
        candidates.select("suspect", "traces", F.inline("keys"))
        .withColumn("trace", F.explode("traces"))
        .select("suspect", "indexed", F.xxhash64("key", "trace").alias("key"))
    )
    shared_keys = (
        entries.groupBy("key").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    buckets = staged(
        build_sparse_lookup(shared_keys, "key")
        .join(entries, "inner")
        .groupBy("suspect")
        .agg(
            F.collect_list(F.struct("key", "size", "indexed")).alias("buckets"),
            F.max("size").alias("largest"),
        )
    )
    lines = build_sparse_lookup(buckets.select("suspect"), "suspect").join(
        candidates, "left_semi"
    )
    hash_fraction = (F.shiftrightunsigned("digest_low", 32) / 2**32).alias("lot")
    return staged(
        lines.select(
            "suspect", "place", "line", F.length("line").alias("length"), hash_fraction
        )
        .join(bigram_parities(lines, "suspect", "line").hint("merge"), "suspect")
        .join(buckets.hint("merge"), "suspect")
    )


def _find_candidate_pairs(
    targets: DataFrame, probes: DataFrame, slots: range, rule: LineMatchRule
) -> DataFrame:
    """Pair each probe (`later`) with the `earlier` targets in its buckets that pass cheap filters.

    A target's `lot` assigns it a slot in each bucket, and it is used where that slot is in `slots`.
    To limit skew, large buckets are split into target chunks and salted probe groups of equal size.
    """

    def explode_buckets(lines: DataFrame, alias: str) -> DataFrame:
        line_struct = F.struct(
            "suspect", "indexed", "place", "length", "parities"
        ).alias(alias)
        exploded_df = lines.select("*", F.inline("buckets")).filter(
            F.col("size") > slots.start
        )
        return exploded_df.select("key", "size", "lot", line_struct)

    def get_chunk_id(slot: Column) -> Column:
        return F.floor(slot / _CHUNK_LINES)

    probe_entries = explode_buckets(probes, "guest")
    salt_counts = probe_entries.groupBy("key").agg(
        F.ceil(F.count("*") / _CHUNK_LINES).alias("salts")
    )
    hot_keys = build_lookup(salt_counts.filter(F.col("salts") > 1), "key")
    n_salts = F.coalesce("salts", F.lit(1))
    slot = F.floor(F.col("lot") * F.col("size"))
    salted_targets = (
        hot_keys.join(
            explode_buckets(targets, "host").filter(
                slot.between(slots.start, slots.stop - 1)
            )
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .select("key", get_chunk_id(slot).alias("chunk"), "salt", "host")
    )
    chunk_ids = F.sequence(
        get_chunk_id(F.lit(slots.start)),
        get_chunk_id(F.least("size", F.lit(slots.stop)) - 1),
    )
    salted_probes = (
        hot_keys.join(probe_entries)
        .withColumn("salt", F.pmod(F.xxhash64("lot"), n_salts))
        .select("key", F.explode(chunk_ids).alias("chunk"), "salt", "guest")
    )
    target, probe = F.col("host"), F.col("guest")
    # The optimizer underestimates exploded row counts and would broadcast them without the hint.
    return (
        salted_probes.join(salted_targets.hint("merge"), ["key", "chunk", "salt"])
        .filter((target.indexed | probe.indexed) & (target.place < probe.place))
        .filter(F.abs(target.length - probe.length) <= rule.max_edits)
        .filter(
            edit_distance_lower_bound(target.parities, probe.parities) <= rule.max_edits
        )
        .select(target.suspect.alias("earlier"), probe.suspect.alias("later"))
        .distinct()
    )


def _verify_pairs(
    candidate_pairs: DataFrame, bucketed_lines: DataFrame, rule: LineMatchRule
) -> DataFrame:
    """Return (earlier, later, distance, suspect) for each pair within `max_edits`.

    `earlier` and `later` hold the line text, and `suspect` is the later line's candidate ID.
    """
    pairs = staged(candidate_pairs)
    paired_ids = pairs.select(
        F.explode(F.array("earlier", "later")).alias("suspect")
    ).distinct()
    lines = build_sparse_lookup(paired_ids, "suspect").join(
        bucketed_lines.select("suspect", "line"), "left_semi"
    )
    lines = build_lookup(lines, "suspect")
    pairs = pairs.repartition(
        shuffle_width(bucketed_lines.sparkSession), "earlier", "later"
    )
    pairs = pairs.withColumn("guest", F.col("later"))
    for side in ("earlier", "later"):
        pairs = lines.join(pairs.withColumnRenamed(side, "suspect"))
        pairs = pairs.drop("suspect").withColumnRenamed("line", side)
    distance = prevent_inlining(
        edit_distance("earlier", "later", rule.max_edits)
    ).alias("distance")
    scored_pairs = pairs.select(
        "earlier", "later", distance, F.col("guest").alias("suspect")
    )
    return staged(scored_pairs.filter(F.col("distance") <= rule.max_edits))


def _find_matching_pairs(
    bucketed_lines: DataFrame, rule: LineMatchRule, all_pairs: bool
) -> DataFrame:
    """Find (earlier, later, distance) matches in rounds. Unmatched lines probe every target."""
    max_bucket_size = bucketed_lines.agg(F.max("largest")).first()[0] or 0
    probes = bucketed_lines
    slots = range(max_bucket_size if all_pairs else _WAVE_GROWTH)
    round_matches = []
    while True:
        round_matches.append(
            _verify_pairs(
                _find_candidate_pairs(bucketed_lines, probes, slots, rule),
                bucketed_lines,
                rule,
            )
        )
        if slots.stop >= max_bucket_size:
            return reduce(DataFrame.union, round_matches).drop("suspect")
        slots = range(slots.stop, slots.stop * _WAVE_GROWTH)
        bucketed_lines = bucketed_lines.filter(F.col("largest") > slots.start)
        matched_ids = (
            reduce(DataFrame.union, round_matches).select("suspect").distinct()
        )
        probes = bucketed_lines.join(matched_ids, "suspect", "left_anti")


@dataclass(frozen=True)
class LineDuplicates:
    """Exact and near-duplicate lines in a corpus.

    Lines are split on line feeds and ordered by document ID, then line number. Null IDs sort last,
    and a text hash breaks ties between documents with the same ID. Rows with the same ID and text
    are one document and get the same result. Blank lines and null texts are preserved. Empty
    input produces empty results.
    """

    documents: DataFrame
    pairs: DataFrame  # (earlier, later, distance): some or all earlier matches for each line
    removed: (
        Lookup  # removed line numbers and near-duplicate count per affected document
    )

    @classmethod
    def find(
        cls,
        documents: DataFrame,
        rule: LineMatchRule = LineMatchRule(),
        all_pairs: bool = False,
    ) -> LineDuplicates:
        """Flag each line of `documents` (doc_id, text) that matches any earlier line.

        The earlier line may itself be flagged, so no two remaining lines match. `pairs` holds at
        least one match for each near-duplicate line. With `all_pairs` it lists every match, which
        flags the same lines at a cost quadratic in the group size.
        """
        lines = _explode_lines(documents).withColumn("length", F.length("line"))
        occurrences = staged(lines.select("place", *DIGEST, rule.keys().alias("keys")))
        pairs = _find_matching_pairs(
            _assign_buckets(_find_candidate_lines(documents, occurrences, rule)),
            rule,
            all_pairs,
        )

        positions = occurrences.select(*DIGEST, "place", F.lit(False).alias("near"))
        near_duplicates = pairs.select(*digest("later"), F.lit(True).alias("near"))
        n_rows = F.count("*").alias("n")
        duplicates = (
            positions.unionByName(near_duplicates, allowMissingColumns=True)
            .groupBy(*DIGEST)
            .agg(F.min("place").alias("first"), F.max("near").alias("near"), n_rows)
            .filter(F.col("n") > 1)
            .drop("n")
        )
        is_first = F.col("place") == F.col("first")
        removed_lines = (
            build_sparse_lookup(duplicates, *DIGEST)
            .join(occurrences.drop("keys"), "inner")
            .filter(F.col("near") | ~is_first)
            .groupBy(*(F.col("place")[key].alias(key) for key in DOCUMENT_KEY))
            .agg(
                F.collect_set("place.line_no").alias("line_nos"),
                F.size(F.collect_set(F.when(is_first, F.col("place.line_no")))).alias(
                    "n_near"
                ),
            )
        )
        return cls(documents, pairs, build_document_lookup(removed_lines))

    def report(self) -> DataFrame:
        """Return each row as a `row` struct with its `cleaned` text, n_lines, n_removed and n_near.

        `n_near` counts the removed lines that have no earlier exact match.
        """

        def drop_duplicate_lines(lines: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), "line_nos"
            )
            return F.array_join(
                F.transform(retained_indices, lambda index: lines[index]), "\n"
            )

        text = F.col("row.text")
        lines = F.split(text, "\n")
        counts = {
            "n_lines": F.array_size(lines),
            "n_removed": F.array_size("line_nos"),
            "n_near": F.col("n_near"),
        }
        cleaned_text = F.when(F.isnull("line_nos"), text).otherwise(
            let(lines, drop_duplicate_lines)
        )
        return self.removed.join(
            self.documents.select(row_struct(), *document_key())
        ).select(
            "row",
            cleaned_text.alias("cleaned"),
            *(
                F.coalesce(n, F.lit(0)).cast("bigint").alias(name)
                for name, n in counts.items()
            ),
        )

    def cleaned(self) -> DataFrame:
        """Return the documents with duplicate lines removed and all columns preserved."""
        rows = self.report().select(
            F.col("row").withField("text", F.col("cleaned")).alias("row")
        )
        return rows.select("row.*")
