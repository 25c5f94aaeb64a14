"""Test multi-block CSV reads against Python's CSV reader. All file contents are synthetic."""

import csv
import io
import random

import pytest

from termloom.cli import main
from termloom.jobs import corpus_profile, exported_corpus
from termloom.operators.topics.lda import TopicSettings
from termloom.sources import deliveries
from termloom.sources.datasets import read_saved_topics
from termloom.sources.large_csv import MalformedQuotingError, LargeCsv
from termloom.sources.tables import read_table
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import AUTHOR_HEADER, CSV_FILES, PAPER_HEADER

FIELDS = [
    "",
    "a",
    '5" disk',
    '""',
    '""""',
    '"\n"',
    '"a,\r\n\nb"',
    '"""\n"""',
    '",\n,"',
    '"\n""\n"',
]
PAPERS = f'{PAPER_HEADER}\n1,2000,NA,,"mice ran\nover graphs"\n\n2,,"a,b",,\n1,2000,t,,nodes edges'
AUTHORS = f"{AUTHOR_HEADER}\n1,Ana,,007\n1,Eli,Dun,None\n"


def read(spark, path, text):
    path.write_bytes(text.encode())
    return LargeCsv.read(spark, str(path))


def write_input_files(input_dir, papers_csv, authors_csv):
    input_dir.mkdir()
    (input_dir / "papers.csv").write_text(papers_csv)
    (input_dir / "authors.csv").write_text(authors_csv)
    return str(input_dir)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_records_spanning_multiple_blocks(
    spark, tmp_path, tiny_file_blocks, line_end
):
    rng = random.Random(len(line_end))
    records = [",".join(rng.choices(FIELDS, k=3)) for _ in range(90)]
    records += ["", "", 'x,"' + "a,b,c\n" * 60 + '",é', "x,y," + "z" * 200]
    rng.shuffle(records)
    text = line_end.join(["\ufeffa,b,c", *records])
    _, *reference_rows = filter(None, csv.reader(io.StringIO(text, newline="")))
    expected = [
        (n, *(field or None for field in row))
        for n, row in enumerate(reference_rows, 1)
    ]
    parsed_df = read(spark, tmp_path / "file.csv", text).inferred()
    assert parsed_df.columns == ["record_no", "a", "b", "c"]
    assert_rows(parsed_df, expected)


def test_handles_header_collisions_with_internal_columns(spark, tmp_path):
    parsed_df = read(
        spark, tmp_path / "file.csv", "record_no,fields\n-4,a\n0,b"
    ).inferred()
    assert parsed_df.columns == ["_record_no", "record_no", "fields"]
    assert_rows(parsed_df, [(1, -4, "a"), (2, 0, "b")])


@pytest.mark.parametrize("file_id", [0, 1, 4, 5, 6])
def test_typed_read_matches_delivery_scan(spark, awkward_dir, tmp_path, file_id):
    delivery_df = read_table(spark, awkward_dir, "csv_files").filter(
        f"file_id = {file_id}"
    )
    expected = collect_rows(
        deliveries.scan_typed(delivery_df).drop("file_id", "delivered_at")
    )
    parsed_csv = read(spark, tmp_path / "file.csv", CSV_FILES[file_id][-1])
    assert_rows(parsed_csv.typed(deliveries.PAPER_SCHEMA), expected)


@pytest.mark.parametrize("broken", ['1,"a"b', '1,"a\nb"c"', '1,"never closed'])
def test_quoting_error_reports_record_number(spark, tmp_path, tiny_file_blocks, broken):
    text = "\n".join(["a,b", *['1,"x\ny"'] * 20, broken, *["2,z"] * 20])
    with pytest.raises(MalformedQuotingError, match="record 21:"):
        read(spark, tmp_path / "file.csv", text)


def test_corpus_job_writes_profile_and_topic_model(spark, awkward_dir, tmp_path):
    input_dir = write_input_files(tmp_path / "in", PAPERS, AUTHORS)
    output_dir = tmp_path / "out"
    options = f"--n-topics 2 --iterations 2 --lexicon {awkward_dir} --stop-words over"
    main(f"job corpus --input {input_dir} --output {output_dir} {options}".split())
    papers_df = spark.read.parquet(f"{output_dir}/papers").selectExpr(
        "record_no", "terms", "topic > 0"
    )
    terms = ["mouse", "run", "graph"], ["node", "edge"]
    assert_rows(papers_df, [(1, terms[0], True), (2, [], None), (3, terms[1], True)])
    assert spark.read.csv(f"{output_dir}/assignments").count() == 2
    assert read_saved_topics(spark, str(output_dir)).prior == (0.1, 0.1)

    corpus_profile.run(spark, input_dir, f"{tmp_path}/profile")
    null_counts = collect_rows(spark.read.parquet(f"{tmp_path}/profile/nulls"))
    assert_rows(spark.read.parquet(f"{output_dir}/nulls"), null_counts)
    for chart in ("top_institutions", "top_authors", "papers_per_year"):
        expected = collect_rows(spark.read.text(f"{tmp_path}/profile/{chart}"))
        assert_rows(spark.read.text(f"{output_dir}/{chart}"), expected)


def test_malformed_paper_file_fails_before_writing_output(spark, tmp_path):
    input_dir = write_input_files(tmp_path / "in", PAPERS + '\n3,,"a"b', AUTHORS)
    with pytest.raises(MalformedQuotingError, match="record 4:"):
        exported_corpus.run_folder(spark, input_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_malformed_author_file_is_logged_without_failing(spark, tmp_path, caplog):
    input_dir = write_input_files(tmp_path / "in", PAPERS, AUTHORS + '3,"a"b')
    settings = TopicSettings(n_topics=2, iterations=1)
    papers_df = exported_corpus.run_folder(
        spark, input_dir, f"{tmp_path}/out", settings=settings
    )
    assert papers_df.count() == 3 and "authors.csv, record 3:" in caplog.text
