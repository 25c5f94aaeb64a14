"""Input tables, each stored as a `<name>.parquet` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "papers": "paper_no bigint, source_id bigint, year int, title string, abstract string, "
    "full_text string",
    "authors": "source_id bigint, first_name string, last_name string, institution string",
    "csv_files": "file_id bigint, kind string, delivered_at timestamp, csv_text string",
    "lemmas": "form string, lemma string",
    "stop_words": "word string, list_name string",
    "topic_model": "term_index bigint, term string, idf double, weights array<double>",
    "reviews": "review_id bigint, film_id bigint, posted_at timestamp, arrived_at timestamp, "
    "tokens array<string>, label int",
    "documents": "doc_id bigint, text string, lang string",
    "hmm_states": "state bigint, tag string, start_prob double",
    "hmm_transitions": "from_state bigint, to_state bigint, prob double",
    "hmm_emissions": "state bigint, symbol string, prob double",
    "observations": "seq_id bigint, t int, symbol string, hand_state bigint, arrived_at timestamp",
    "lattices": "lattice_id bigint, start_probs array<double>, "
    "transition_probs array<array<double>>, emission_probs array<array<double>>",
}

# By default, Spark skips files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a job to infer it from the file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up new files as they are added."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    )
    # The file source needs a directory or a glob; the braces turn a single-file path into a glob.
    return reader.schema(SCHEMAS[name]).parquet(table_path(data_dir, f"{{{name}}}"))
