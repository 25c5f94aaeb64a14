"""Command-line interface. See `python -m termloom --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession

from termloom.jobs import (
    catalog,
    classification,
    corpus_profile,
    exported_corpus,
    file_audit,
    prepared_corpus,
    related_papers,
    resumable_topics,
    review_model,
    tagging,
    topic_holdout,
    topic_modelling,
)
from termloom.operators.topics.lda import TopicSettings
from termloom.plans.registry import all_queries
from termloom.runtime import files
from termloom.runtime.session import build_session
from termloom.sources.datasets import read_lexicon
from termloom.streaming import feeds

DEFAULT_QUERY = "nb_language_holdout"

JOBS = {
    "audit": file_audit.run,
    "profile": corpus_profile.run,
    "profile-strict": corpus_profile.run_strict,
    "catalog": catalog.run,
    "compact-catalog": catalog.compact,
    "prepare": prepared_corpus.run,
    "topics": topic_modelling.run,
    "topics-strict": topic_modelling.run_strict,
    "topics-holdout": topic_holdout.run,
    "corpus": exported_corpus.run_folder,
    "resumable-topics": resumable_topics.run,
    "related-papers": related_papers.run,
    "classify": classification.run,
    "classify-binary": partial(classification.run, binary=True),
    "update-classifier": review_model.run,
    "compact-classifier": review_model.compact,
    "decode-sequences": tagging.run_sequences,
    "train-and-tag": tagging.train_and_tag,
    "decode-lattices": tagging.run_lattices,
}

STREAMS = {
    "ingest": feeds.paper_ingest,
    "institutions": feeds.institution_counts,
    "term-statistics": feeds.term_statistics,
    "assign-topics": feeds.topic_assignment,
    "update-topics": feeds.topic_model_update,
    "classify": feeds.review_classifier,
    "daily-sentiment": feeds.daily_sentiment,
    "decode": feeds.path_tracker,
}


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = all_queries()[options.name](spark, options.input)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_job_arguments(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Build job keyword arguments for any topic setting or lexicon overrides in `options`."""
    job_kwargs = {}
    settings = {
        field.name: getattr(options, field.name) for field in fields(TopicSettings)
    }
    if overrides := {
        name: value for name, value in settings.items() if value is not None
    }:
        job_kwargs["settings"] = TopicSettings(**overrides)
    if options.lexicon and not files.exists(spark, options.lexicon):
        raise SystemExit(f"there is no lexicon folder {options.lexicon}")
    if options.lexicon or options.stop_words:
        input_is_file_pattern = JOBS[options.name] is topic_modelling.run_strict
        input_dir = (
            files.parent(options.input) if input_is_file_pattern else options.input
        )
        lexicon_dir = options.lexicon or input_dir
        job_kwargs["lexicon"] = read_lexicon(spark, lexicon_dir, options.stop_words)
    return job_kwargs


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    job_kwargs = _build_job_arguments(spark, options)
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"the job {options.name} takes no {' or '.join(sorted(unsupported))}"
        )
    job(spark, options.input, options.output, **job_kwargs)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job, stream = STREAMS[options.name](spark, options.input, options.output)
    if options.compact_into:
        job.compact_into(options.compact_into)
    else:
        job.start(stream, options.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "termloom", description="Text and sequence analytics on Spark"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe the named queries")

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="the data folder")
    common.add_argument(
        "--master", help="a Spark master URL, if the environment names none"
    )

    query = commands.add_parser("query", parents=[common], help="run a named query")
    queries = all_queries()
    query.add_argument(
        "name", nargs="?", default=DEFAULT_QUERY, choices=queries, metavar="name"
    )
    query.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    query.set_defaults(run=_run_query)

    job = commands.add_parser("job", parents=[common], help="run a batch job")
    job.add_argument("name", choices=JOBS)
    job.add_argument("--output", required=True, help="the job's own folder")
    job.set_defaults(run=_run_job)
    topics = job.add_argument_group("topic jobs")
    for field in fields(TopicSettings):
        flag = "--" + field.name.replace("_", "-")
        default = (
            "by corpus and cluster size" if field.default is None else field.default
        )
        topics.add_argument(flag, type=int, help=f"by default {default}")
    topics.add_argument(
        "--lexicon", help="a folder with lemmas and stop_words, if not the input's"
    )
    topics.add_argument(
        "--stop-words", nargs="+", default=(), help="further words to leave out"
    )

    stream = commands.add_parser(
        "stream", parents=[common], help="start or resume a stream"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--output", required=True, help="the stream's own folder")
    mode = stream.add_mutually_exclusive_group()
    mode.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    mode.add_argument(
        "--compact-into", help="do not run, but rewrite the state to this new folder"
    )
    stream.set_defaults(run=_run_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:<30} {inspect.getdoc(query).splitlines()[0]}")
    else:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
