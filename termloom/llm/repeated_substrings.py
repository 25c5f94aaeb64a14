"""Exact substring deduplication: remove long substrings that occur in an earlier document.

Duplicates are found with a distributed merge sort of suffixes. Each task sorts the sampled suffixes
of its texts into bounded-size runs and shuffles them as front-coded chunks. Loser trees merge the
chunks in each partition (`slot`), and the common prefixes they emit identify repeated suffixes. If
there are more runs than one tree can merge, the merge uses multiple levels. Every step deduplicates
equal suffixes and keeps only the earliest document, so even a passage found in a third of all
documents is shuffled only once per run.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from termloom.llm.batches import split_batches_by_size, concat_bytes
from termloom.llm.columns import let, row_struct
from termloom.llm.staging import materialize_and_free, build_sparse_lookup
from termloom.llm.suffix_runs import MIN_WINDOW, Run, Sampler, SortedRun, pack, unpack
from termloom.operators.lookup import Lookup
from termloom.operators.ranking import filter_top_k_candidates

_KEY = ["id", "variant"]
_MAX_ID = 2**63 - 1
_RUN_SUFFIXES = 1 << 19
_LEAST_SLOT_SUFFIXES = 1 << 14
_FAN_OUT = 512
# Skewed anchors are detected on a 1-in-N document sample. They affect the plan, never the result.
_SKEW_SAMPLE, _MOST_CROWDED = 64, 1 << 20

# Each row holds either a front-coded chunk of a run or `repeats`, the confirmed duplicate spans.
_ENCODED_COLUMNS = ["tails", "shapes", "places"]
_CHUNK_COLUMNS = ["slot", *_ENCODED_COLUMNS, "repeats"]
_CHUNK_SCHEMA = "slot int, tails binary, shapes binary, places binary, repeats binary"
_REPEATS_SCHEMA = "id bigint, variant bigint, start bigint, end bigint"


def _iter_sorted_runs(
    batches: Iterator[pa.RecordBatch], sampler: Sampler
) -> Iterator[SortedRun]:
    buffer, n_buffered = [], 0
    for batch in split_batches_by_size(batches, "text"):
        doc_keys = np.column_stack([batch[name] for name in _KEY])
        for run in sampler.suffixes(*concat_bytes(batch["text"]), doc_keys):
            buffer.append(run)
            if (n_buffered := n_buffered + len(run.sizes)) >= _RUN_SUFFIXES:
                buffer, n_buffered = [Run.joined(buffer)], 0
                yield buffer.pop().sort()
    if n_buffered:
        yield Run.joined(buffer).sort()


def _find_skewed_anchors(texts: DataFrame, sampler: Sampler) -> np.ndarray:
    """Return the anchors with enough distinct suffixes to overload their partition."""

    def count_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sorted_run in _iter_sorted_runs(batches, sampler):
            addresses = sampler.addresses(sorted_run.collapsed()[0].run)
            yield pa.record_batch(
                [*np.unique(addresses, return_counts=True)], ["anchor", "n"]
            )

    sample = texts.filter(F.pmod(F.xxhash64(*_KEY), _SKEW_SAMPLE) == 0)
    counts = sample.mapInArrow(count_suffixes, "anchor bigint, n bigint").groupBy(
        "anchor"
    )
    skewed = counts.agg(F.sum("n").alias("n")).filter(
        F.col("n") * _SKEW_SAMPLE > _RUN_SUFFIXES / 4
    )
    most_skewed = filter_top_k_candidates(skewed, F.col("n"), _MOST_CROWDED).orderBy(
        F.desc("n"), "anchor"
    )
    return np.sort(most_skewed.limit(_MOST_CROWDED).toArrow()["anchor"].to_numpy())


def _build_chunk_table(rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(zip(_CHUNK_COLUMNS, [pa.int32(), *[pa.binary()] * 4]))
    return pa.Table.from_pylist(
        [dict(zip(_CHUNK_COLUMNS, row)) for row in rows], schema
    )


@dataclass(frozen=True)
class _MergeSort:
    """Co-locates suffixes that could share a window in one of `n_slots` partitions."""

    sampler: Sampler
    n_slots: int

    def strides(self) -> list[int]:
        """Return how many adjacent partitions one address's suffixes span after each shuffle."""
        n_levels = max(math.ceil(math.log(self.n_slots, _FAN_OUT)), 1)
        fan_out = math.ceil(self.n_slots ** (1 / n_levels))
        return [fan_out**level for level in reversed(range(n_levels))]

    def _dealt(self, sorted_run: SortedRun, stride: int) -> pa.Table:
        sorted_run, repeats = sorted_run.collapsed()
        salt = zlib.crc32(sorted_run.run.strings[[0, len(sorted_run.shared) // 2, -1]])
        salt += int(sorted_run.run.places[:, 0].min())
        slots = (
            self.sampler.addresses(sorted_run.run) % self.n_slots // stride * stride
            + salt % stride
        )
        repeats_row = salt % self.n_slots, None, None, None, pack(repeats)
        return _build_chunk_table([*sorted_run.run.front_coded(slots), repeats_row])

    def _merged(self, rows: pa.Table) -> Iterator[SortedRun]:
        if chunks := list(
            zip(*rows.select(_ENCODED_COLUMNS).drop_null().to_pydict().values())
        ):
            yield SortedRun.merged(chunks, self.sampler.width)

    def first_level(self, texts: DataFrame) -> DataFrame:
        def sort_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_run = partial(self._dealt, stride=self.strides()[0])
            for chunks in map(partition_run, _iter_sorted_runs(batches, self.sampler)):
                yield from chunks.to_batches()

        # Sort the input so that a retried task produces the same runs and emits the same chunks.
        return texts.sortWithinPartitions(*_KEY).mapInArrow(
            sort_suffixes, _CHUNK_SCHEMA
        )

    def _middle_level(self, chunks: DataFrame, stride: int) -> DataFrame:
        def merge_chunks(rows: pa.Table) -> pa.Table:
            chunk_tables = [
                self._dealt(sorted_run, stride) for sorted_run in self._merged(rows)
            ]
            return pa.concat_tables(
                [rows.filter(rows["repeats"].is_valid()), *chunk_tables]
            )

        return self._by_slot(chunks).applyInArrow(merge_chunks, _CHUNK_SCHEMA)

    def _last_level(self, chunks: DataFrame) -> DataFrame:
        def merge_chunks(rows: pa.Table) -> pa.Table:
            repeats = unpack(rows["repeats"].drop_null().to_pylist(), 4)
            for distinct_run, full_repeats in map(
                SortedRun.collapsed, self._merged(rows)
            ):
                repeats += [full_repeats, distinct_run.partial_repeats(self.sampler)]
            return pa.table([*np.concatenate(repeats).T], [*_KEY, "start", "end"])

        return self._by_slot(chunks).applyInArrow(merge_chunks, _REPEATS_SCHEMA)

    def _by_slot(self, chunks: DataFrame) -> GroupedData:
        return chunks.repartitionById(self.n_slots, F.col("slot")).groupBy("slot")

    def repeats(self, texts: DataFrame) -> DataFrame:
        """Return overlapping (id, variant, start, end) spans that cover all repeated windows."""
        chunks = self.first_level(texts)
        for stride in self.strides()[1:]:
            chunks = self._middle_level(chunks, stride)
        return self._last_level(chunks)


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy(*_KEY).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeats.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(window))
        .groupBy(*_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of `text` outside the sorted `spans`, treating null text as empty."""

    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
        ends = F.array_append(spans["start"].cast("array<int>"), F.length(data))
        gaps = F.zip_with(
            starts, ends, lambda a, b: F.substr(data, a + 1, b - a).cast("string")
        )
        return F.array_join(gaps, "").cast("binary")

    return let(F.coalesce(text, F.lit("")).cast("binary"), concat_gaps)


def _trim_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Shrink the spans so that they do not split a multi-byte UTF-8 character."""

    def trim_spans(data: Column) -> Column:
        def find_boundary(offset: Column, step: int) -> Column:
            candidates = [offset + step * distance for distance in range(4)]
            mid_char = [
                F.substr(data, pos + 1, F.lit(1)).between(b"\x80", b"\xbf")
                for pos in candidates
            ]
            return F.coalesce(
                *(F.when(~is_mid, pos) for is_mid, pos in zip(mid_char, candidates)),
                offset,
            )

        def trim_span(span: Column) -> Column:
            start = find_boundary(span["start"], 1)
            end = find_boundary(span["end"], -1)
            return F.struct(start.alias("start"), end.alias("end"))

        return F.transform(spans, trim_span)

    return let(text.cast("binary"), trim_spans)


@dataclass(frozen=True)
class RepeatedSubstrings:
    """A corpus and the byte spans in each document that duplicate text from earlier documents."""

    documents: DataFrame  # row, id, variant
    spans: Lookup  # id, variant, spans

    @classmethod
    def find(
        cls, documents: DataFrame, min_bytes: int = 50, n_passes: int = 2
    ) -> RepeatedSubstrings:
        """Mark every `min_bytes`-byte substring of `text` that also occurs in a smaller `doc_id`.

        The result is exact for texts of any length. Substrings are matched against the original
        input and never cross document boundaries. Repeats within a single document are kept. Null
        and short texts have no spans. Rows with the same id, including duplicate rows, are not
        deduplicated against each other, and a null id is treated as the maximum id. Other columns
        are preserved whatever their names, and empty input gives empty results.

        Each merge level shuffles about twice the size of the text. Peak shuffle disk usage is
        divided by `n_passes`, at the cost of one corpus scan per pass.
        """
        if min_bytes < MIN_WINDOW:
            raise ValueError(
                f"min_bytes must be at least {MIN_WINDOW}, not {min_bytes}"
            )
        doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))
        rows = documents.select(row_struct(), doc_id.alias("id"))
        duplicate_ids = build_sparse_lookup(
            rows.groupBy("id").count().filter(F.col("count") > 1), "id"
        )
        # The variant is 0 for unique ids, so it adds almost no shuffle overhead.
        variant = F.when(F.isnotnull("count"), F.xxhash64("row.text")).otherwise(0)
        rows = duplicate_ids.join(rows).select("row", "id", variant.alias("variant"))

        texts = rows.select(*_KEY, "row.text")
        (n_bytes,) = documents.agg(F.sum(F.octet_length("text"))).first()
        skewed_anchors = _find_skewed_anchors(texts, Sampler(min_bytes))
        samplers = [
            Sampler(min_bytes, skewed_anchors, i, n_passes) for i in range(n_passes)
        ]
        n_suffixes = (n_bytes or 0) * samplers[0].density
        cores = documents.sparkSession.sparkContext.defaultParallelism
        n_slots = max(
            n_suffixes / _RUN_SUFFIXES, min(cores, n_suffixes / _LEAST_SLOT_SUFFIXES), 1
        )
        sorters = (_MergeSort(sampler, math.ceil(n_slots)) for sampler in samplers)
        spans_by_pass = [
            materialize_and_free(_merge_spans(sorter.repeats(texts)))
            for sorter in sorters
        ]
        span_array = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
            "spans"
        )
        spans = (
            _merge_spans(reduce(DataFrame.union, spans_by_pass))
            .groupBy(*_KEY)
            .agg(span_array)
        )
        return cls(rows, build_sparse_lookup(spans, *_KEY))

    def report(self) -> DataFrame:
        """Return each document as a `row` struct with its maximal half-open byte `spans`."""
        spans = F.coalesce("spans", F.array())
        return self.spans.join(self.documents).select("row", spans.alias("spans"))

    def cleaned(self) -> DataFrame:
        """Return all documents with repeated spans removed, keeping partly covered characters."""
        text, spans = F.col("row.text"), F.col("spans")
        clean_text = remove_byte_spans(
            text, _trim_to_char_boundaries(text, spans)
        ).cast("string")
        row = F.col("row").withField(
            "text", F.when(F.size(spans) > 0, clean_text).otherwise(text)
        )
        return self.report().select(row.alias("row")).select("row.*")
