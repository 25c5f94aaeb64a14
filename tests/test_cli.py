"""Tests for running queries, jobs and streams from the CLI."""

import re
from pathlib import Path

import pytest

from termloom.cli import main
from termloom.plans import bayes, tagging
from termloom.plans.registry import all_queries
from termloom.sources.tables import SCHEMAS, read_table
from termloom.streaming.ingest import InstitutionCounts
from tests.support import tables
from tests.support.compare import assert_rows, collect_rows


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())


def test_default_query_is_language_holdout(spark, awkward_dir, tmp_path):
    main(["query", "--input", awkward_dir, "--output", f"{tmp_path}/out"])
    expected = collect_rows(bayes.nb_language_holdout(spark, awkward_dir))
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


@pytest.mark.parametrize(
    "job, table, query",
    [
        ("classify-binary", "predictions", bayes.binary_naive_bayes_job),
        ("classify", "likelihoods", bayes.nb_train),
        ("decode-sequences", "paths", tagging.viterbi_decode_job),
    ],
)
def test_jobs_write_output_tables(spark, awkward_dir, tmp_path, job, table, query):
    main(["job", job, "--input", awkward_dir, "--output", f"{tmp_path}/out"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/{table}"),
        collect_rows(query(spark, awkward_dir)),
    )


def test_topic_jobs_accept_settings_and_build_same_vocabulary(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "in").mkdir()
    papers_path = tmp_path / "in" / "papers.csv"
    full_texts = [
        "the mice ran over graphs",
        "nodes and edges of graphs",
        "mice went over Kernel",
    ]
    papers_path.write_text(
        "\n".join([tables.PAPER_HEADER, *(f"1,2000,t,,{text}" for text in full_texts)])
    )
    options = (
        f"--n-topics 2 --iterations 2 --lexicon {awkward_dir} --stop-words over kernel"
    )
    for job, input_path in (
        ("topics", papers_path.parent),
        ("topics-strict", papers_path),
    ):
        main(
            f"job {job} --input {input_path} --output {tmp_path}/{job} {options}".split()
        )
        model_df = read_table(spark, f"{tmp_path}/{job}", "topic_model")
        expected = [(term, 2) for term in "mouse run graph node edge go".split()]
        assert_rows(model_df.selectExpr("term", "size(weights)"), expected)


def test_rejects_invalid_job_options(spark, tmp_path):
    with pytest.raises(SystemExit, match="takes no settings"):
        main(f"job audit --input {tmp_path} --output {tmp_path}/out --seed 1".split())
    with pytest.raises(SystemExit, match="no lexicon folder"):
        main(
            f"job topics --input {tmp_path} --output {tmp_path}/o --lexicon {tmp_path}/no".split()
        )


def test_stream_processes_all_available_input(spark, awkward_dir, tmp_path):
    main(["stream", "institutions", "--input", awkward_dir, "--output", str(tmp_path)])
    assert ("B", 3, 1) in collect_rows(InstitutionCounts(spark, str(tmp_path)).result())


def test_readme_example_runs(spark, awkward_dir):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    namespace = {
        "spark": spark,
        **{name: read_table(spark, awkward_dir, name) for name in SCHEMAS},
    }
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert all(namespace[name].count() for name in ("topics", "languages", "tags"))
