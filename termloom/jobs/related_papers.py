"""Recommend related papers using nearest-neighbour search over topic mixtures.

Writes the Parquet table `related_papers` to the output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.lookup import Lookup
from termloom.operators.neighbours import nearest_neighbours
from termloom.operators.text import Lexicon, term_rows
from termloom.operators.topics.inference import SavedTopics
from termloom.runtime import files
from termloom.runtime.workspace import write_and_read
from termloom.sources.datasets import (
    PAPER_KEY,
    select_paper_documents,
    read_lexicon,
    read_saved_topics,
)
from termloom.sources.tables import read_table

# Use two hashes, since a single 64-bit hash would collide across billions of documents.
_BODY_DIGEST = ("digest_high", "digest_low")


def recommend_related_papers(
    papers: DataFrame, lexicon: Lexicon, model: SavedTopics, top_k: int = 10
) -> DataFrame:
    """Return `(paper_no, rank, related_no, related_title, distance)`, ranked from 1 to `top_k`.

    Uses Hellinger distance, which ranges from 0 to 1. A paper's recommendations exclude papers
    with an identical body, but duplicates of other papers are listed individually. Papers with no
    terms weighted by the model neither receive recommendations nor appear in them.
    """
    keys = [*PAPER_KEY, *_BODY_DIGEST]
    digests = {name: F.xxhash64(F.lit(name), "full_text") for name in _BODY_DIGEST}
    terms = term_rows(
        select_paper_documents(papers.withColumns(digests), keys), keys, lexicon
    )
    mixtures = model.infer(terms, keys).filter(F.col("topic").isNotNull())
    # Euclidean distance between these square-root vectors equals the Hellinger distance.
    point = F.transform("mixture", lambda weight: F.sqrt(weight / 2))
    points = mixtures.withColumns({"content": F.struct(*_BODY_DIGEST), "point": point})
    neighbours = nearest_neighbours(points, "paper_no", top_k)
    titles = papers.select("paper_no", "title").toDF("related_no", "related_title")
    return (
        Lookup.of(titles, "related_no")
        .join(neighbours.withColumnRenamed("neighbour", "related_no"))
        .select("paper_no", "rank", "related_no", "related_title", "distance")
    )


def run(
    spark: SparkSession, input_dir: str, output_dir: str, lexicon: Lexicon | None = None
) -> DataFrame:
    """Write recommendations to a new output directory using the model saved in `input_dir`."""
    files.require_path_absent(spark, output_dir)
    papers = read_table(spark, input_dir, "papers")
    model = read_saved_topics(spark, input_dir)
    related = recommend_related_papers(
        papers, lexicon or read_lexicon(spark, input_dir), model
    )
    return write_and_read(related, f"{output_dir}/related_papers")
