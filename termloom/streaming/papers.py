"""Streaming jobs for papers: term statistics, topic assignment and topic model updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from termloom.functions.arrays import elementwise_sum
from termloom.operators.cleaning import papers_with_body
from termloom.operators.features import inverse_document_frequency, term_frequencies
from termloom.operators.text import Lexicon, term_rows
from termloom.operators.topics.inference import SavedTopics
from termloom.sources.datasets import PAPER_KEY, select_paper_documents
from termloom.sources.store import StoredTable
from termloom.streaming.base import INITIAL_BATCH_ID, StreamJob, get_latest_batch_id


def _merge_term_statistics(rows: GroupedData) -> DataFrame:
    return rows.agg(
        F.sum("n").alias("n"),
        F.sum("df").alias("df"),
        F.min("first_year").alias("first_year"),
    )


class TermStatistics(StreamJob):
    """Maintains per-term counts, so a vocabulary and its IDF can be computed without the text."""

    # Sentinel term added to every paper, so its `df` is the paper count. No real term is empty.
    _EVERY_PAPER = ""

    def __init__(self, spark: SparkSession, output_dir: str, lexicon: Lexicon) -> None:
        super().__init__(spark, output_dir)
        self.lexicon = lexicon
        schema = "term string, n bigint, df bigint, first_year int"
        self.counts = self.keyed_table(
            "counts", schema, ["term"], _merge_term_statistics
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = [*PAPER_KEY, "year"]
        documents = select_paper_documents(batch_df, keys)
        term_counts = term_frequencies(term_rows(documents, keys, self.lexicon), keys)
        nonzero_counts = term_counts.filter(F.col("tf") > 0).withColumnRenamed(
            "tf", "n"
        )
        counts = nonzero_counts.union(
            documents.select(*keys, F.lit(self._EVERY_PAPER), F.lit(0))
        )
        per_paper_columns = {"df": F.lit(1), "first_year": F.col("year")}
        self.counts.append(counts.withColumns(per_paper_columns), batch_id)

    def result(self) -> DataFrame:
        """Return the term statistics as `(term, n, df, idf, first_year)`."""
        counts = self.counts.read()
        is_total = F.col("term") == self._EVERY_PAPER
        n_papers = counts.filter(is_total).agg(F.sum("df")).scalar()
        idf = inverse_document_frequency(F.col("df"), n_papers)
        return counts.filter(~is_total).select(
            "term", "n", "df", idf.alias("idf"), "first_year"
        )


class TopicAssignment(StreamJob):
    """Appends each paper's dominant topic under a fixed model to `assignments`."""

    def __init__(
        self, spark: SparkSession, output_dir: str, lexicon: Lexicon, model: SavedTopics
    ) -> None:
        super().__init__(spark, output_dir)
        self.lexicon, self.model = lexicon, model
        schema = "paper_no bigint, year int, title string, topic int"
        self.assignments = self.table("assignments", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        terms = term_rows(select_paper_documents(batch_df), PAPER_KEY, self.lexicon)
        topics = self.model.infer(terms, PAPER_KEY)
        titles = papers_with_body(batch_df).select(*PAPER_KEY, "year", "title")
        self.assignments.append(topics.join(titles, list(PAPER_KEY)), batch_id)

    def result(self) -> DataFrame:
        return self.assignments.read()


class TopicModelUpdate(StreamJob):
    """Updates a topic model using streaming variational Bayes (Broderick et al., 2013).

    The model is stored as expected term counts per topic, accumulated across batches. Every batch
    writes a full snapshot to `versions`. The initial model is weighted as `prior_weight` units of
    TF-IDF per topic; higher values slow topic drift. The vocabulary and its IDF stay fixed, so
    topic ids keep their meaning.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        lexicon: Lexicon,
        model: SavedTopics,
        prior_weight: float = 100_000.0,
    ) -> None:
        super().__init__(spark, output_dir)
        self.lexicon = lexicon
        self.n_topics = model.n_topics
        schema = "version int, term_index bigint, term string, idf double, counts array<double>"
        self.versions = self.table("versions", schema)
        prior_counts = F.transform("weights", lambda weight: weight * prior_weight)
        initial_df = model.terms.table.withColumns(
            {"version": F.lit(0), "counts": prior_counts}
        )
        self.versions.append(initial_df, INITIAL_BATCH_ID)

    def _needed_batches(self, table: StoredTable) -> list[str]:
        return [get_latest_batch_id(table)]

    def _newest(self) -> DataFrame:
        return self.versions.read(self._needed_batches(self.versions))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        terms = term_rows(select_paper_documents(batch_df), PAPER_KEY, self.lexicon)
        batch_counts = SavedTopics.of(self.result()).expected_counts(terms, PAPER_KEY)
        joined_df = self._newest().join(
            batch_counts.toDF("term_index", "added"), "term_index", "left"
        )
        counts = F.coalesce(
            F.zip_with("counts", "added", lambda count, delta: count + delta), "counts"
        )
        updated_df = joined_df.withColumns(
            {"version": F.col("version") + 1, "counts": counts}
        )
        self.versions.append(updated_df, batch_id)

    def result(self) -> DataFrame:
        """Return the latest model as `(version, term_index, term, idf, weights)`."""
        latest_df = self._newest()
        totals = latest_df.agg(elementwise_sum("counts", self.n_topics)).first()[0]
        weights = F.zip_with(
            "counts", F.lit(totals), lambda count, total: count / total
        )
        return latest_df.withColumn("weights", weights).drop("counts")
