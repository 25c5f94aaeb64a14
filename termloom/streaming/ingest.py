"""Streaming jobs that ingest delivered files and aggregate authorships."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from termloom.operators.cleaning import NO_ABSTRACT, clean_papers
from termloom.runtime.workspace import materialize
from termloom.sources import deliveries
from termloom.sources.fields import conform_to_schema
from termloom.sources.tables import SCHEMAS
from termloom.streaming.base import StreamJob, id_range_partition, unseen


class PaperIngest(StreamJob):
    """Appends cleaned paper records to `papers` and malformed files to `quarantine`."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        papers_schema = (
            f"file_id bigint, delivered_at timestamp, {deliveries.PAPER_SCHEMA}"
        )
        self.papers = self.table("papers", papers_schema)
        quarantine_schema = f"{SCHEMAS['csv_files']}, path string, error string"
        self.quarantine = self.table("quarantine", quarantine_schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        paper_files = deliveries.filter_by_kind(batch_df, "papers")
        malformed_files = conform_to_schema(
            deliveries.get_malformed_files(paper_files), self.quarantine.schema
        )
        self.quarantine.append(malformed_files, batch_id)
        records = deliveries.scan_typed(paper_files)
        self.papers.append(clean_papers(records, NO_ABSTRACT), batch_id)

    def result(self) -> DataFrame:
        return self.papers.read()


def _sum_counts(rows: GroupedData) -> DataFrame:
    return rows.agg(
        *[F.sum(name).alias(name) for name in ("num_papers", "distinct_papers")]
    )


class InstitutionCounts(StreamJob):
    """Maintains the authorship count and exact distinct paper count for each institution."""

    _PAIR = ("institution", "source_id")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        counts_schema = "institution string, num_papers bigint, distinct_papers bigint"
        self.counts = self.keyed_table(
            "counts", counts_schema, ["institution"], _sum_counts
        )
        pairs_schema = "institution string, source_id bigint"
        self.pairs = self.table("pairs", pairs_schema, id_range_partition("source_id"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pair_counts = materialize(
            batch_df.dropna(subset=self._PAIR).groupBy(*self._PAIR).count()
        )
        new_pairs = materialize(unseen(pair_counts, self.pairs, self._PAIR))
        authorship_counts = pair_counts.select(
            "institution",
            F.col("count").alias("num_papers"),
            F.lit(0).alias("distinct_papers"),
        )
        new_paper_counts = new_pairs.select("institution", F.lit(0), F.lit(1))
        self.counts.append(authorship_counts.union(new_paper_counts), batch_id)
        # Write the pairs last, so that a replayed batch detects the same new pairs.
        self.pairs.append(new_pairs, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
