"""Tests for CSV reading and writing. The corrupted files are synthetic."""

import csv
import io
import itertools
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from termloom.jobs import corpus_profile
from termloom.plans import files, files_sql, topic_fitting
from termloom.runtime import workspace
from termloom.sources import deliveries
from termloom.sources.csv import read_csv, scan_csv, scan_csv_inferred, write_csv
from termloom.sources.tables import SCHEMAS, read_table
from tests.support import tables
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows

TEXT_PAIR_SCHEMA = "a string, b string"
fields = st.text(',"\\\r\n \t#aé𝑥\x00\x1a\x85\N{LINE SEPARATOR}', max_size=6)
records = st.lists(st.tuples(fields, fields), min_size=60, max_size=60)
few_examples = settings(
    max_examples=8, deadline=None, database=None, phases=["generate"]
)


def make_deliveries_df(spark, *texts):
    rows = [(i, "papers", tables.at(1, 1), text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMAS["csv_files"])


def nullify_empty_strings(rows):
    return [tuple(field or None for field in row) for row in rows]


@few_examples
@given(rows=records)
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, rows):
    path = f"{tmp_path_factory.mktemp('csv')}/out"
    write_csv(spark.createDataFrame([*rows, (None, None)], TEXT_PAIR_SCHEMA), path)
    assert_rows(
        read_csv(spark, path, TEXT_PAIR_SCHEMA),
        [*nullify_empty_strings(rows), (None, None)],
    )


@few_examples
@given(rows=records, line_end=st.sampled_from(["\n", "\r\n"]))
def test_scan_preserves_quoted_text(spark, rows, line_end):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator=line_end).writerows(
        [("a", "b"), *rows]
    )
    parsed_df = deliveries.scan_typed(
        make_deliveries_df(spark, buffer.getvalue()), TEXT_PAIR_SCHEMA
    )
    assert_rows(parsed_df.select("a", "b"), nullify_empty_strings(rows))


def test_parsing_random_files_matches_reference_sql(spark, tmp_path):
    rng = random.Random(11)
    fragments = [",", ",", '"', '""', "\n", "\r\n", "\r", " ", "a", "7", "NA"]
    bodies = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(3000)
    ]
    headers = {"papers": tables.PAPER_HEADER, "authors": tables.AUTHOR_HEADER}
    rows = [
        (file_id, kind, tables.at(1, 1), f"{headers[kind]}\n{body}")
        for file_id, (kind, body) in enumerate(itertools.product(headers, bodies))
    ]
    input_dir = tables.write_tables(tmp_path, csv_files=rows)
    assert_matches_sql(
        files.csv_file_audit(spark, input_dir), files_sql.FILE_AUDIT, input_dir
    )
    assert_matches_sql(
        files.csv_scan_typed(spark, input_dir), files_sql.PAPER_RECORDS, input_dir
    )
    assert_matches_sql(
        files.csv_scan_inferred(spark, input_dir), files_sql.AUTHOR_RECORDS, input_dir
    )


def test_preserves_quoted_whitespace_in_first_record(spark):
    parsed_df = deliveries.scan_typed(
        make_deliveries_df(spark, 'a,b\n" ",x\x01\t'), TEXT_PAIR_SCHEMA
    )
    assert_rows(parsed_df.select("a", "b"), [(" ", "x\x01")])


def test_strips_byte_order_mark_from_header(spark):
    parsed_df = deliveries.scan_inferred(
        make_deliveries_df(spark, "\N{BYTE ORDER MARK}a,b\n1,x")
    )
    assert_rows(parsed_df.select("a", "b"), [(1, "x")])


def test_handles_large_files_and_long_fields(spark):
    long_field = 'a""\n' * 200_000
    text = "a,b\n" + "1,2\n" * 50_000 + f'3,"{long_field}"'
    parsed_df = deliveries.scan_typed(
        make_deliveries_df(spark, text, text[:-1]), TEXT_PAIR_SCHEMA
    )
    assert_rows(parsed_df.selectExpr("count(*)", "max(length(b))"), [(50_001, 600_000)])


def test_write_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "earlier").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["kept"]


def test_strict_scan_preserves_null_markers_and_rejects_unescaped_quotes(
    spark, tmp_path
):
    (tmp_path / "good.csv").write_text('a,b\nNA,"two\nlines, ""quoted"""\n7,None  \n')
    (tmp_path / "bad.csv").write_text('a,b\n1,"x "y" z"\n')
    valid_df, malformed_df = (
        scan_csv(spark, f"{tmp_path}/{n}.csv", "a int, b string")
        for n in ("good", "bad")
    )
    assert_rows(valid_df, [(None, 'two\nlines, "quoted"'), (7, "None")])
    with pytest.raises(Exception, match="Unescaped quote"):
        malformed_df.collect()


def test_strict_scan_infers_types_despite_null_markers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,share,name\nNA,0.5,"two\nlines"\n7,n/a,None\n8,1, x \n'
    )
    parsed_df = scan_csv_inferred(spark, str(tmp_path))
    assert [dtype for _, dtype in parsed_df.dtypes] == ["bigint", "double", "string"]
    assert_rows(
        parsed_df, [(None, 0.5, "two\nlines"), (7, None, None), (8, 1.0, " x ")]
    )


def test_infers_schema_from_headers_and_values(spark):
    deliveries_df = make_deliveries_df(
        spark, "id,share,name\n1,0.5,NA\nNA,2,b\n", '"name",id,a.b\nc,3,n/a\nd,NULL'
    )
    parsed_df = deliveries.scan_inferred(deliveries_df).drop("file_id")
    expected_types = {
        "id": "bigint",
        "share": "double",
        "name": "string",
        "a.b": "string",
    }
    assert dict(parsed_df.dtypes) == expected_types
    expected = [(1, 0.5, None), (None, 2.0, "b"), (3, None, "c"), (None, None, "d")]
    assert_rows(parsed_df.select("id", "share", "name"), expected)


def test_handles_header_collisions_with_internal_columns(spark):
    columns = [
        "record_no",
        "File_Id",
        "_file_id",
        "delivered_at",
        "fields",
        "header",
        "texts",
    ]
    parsed_df = deliveries.scan_inferred(
        make_deliveries_df(spark, f"{','.join(columns)}\n-5,7,8,noon,a,b,c")
    )
    assert parsed_df.columns == ["__file_id", *columns]
    assert_rows(parsed_df, [(0, -5, 7, 8, "noon", "a", "b", "c")])


def test_partly_numeric_columns_are_inferred_as_strings(spark):
    rows = [
        ("1", "007", "1.5", "9" * 30),
        ("2", "42", "2", "1"),
        ("MIT", "7", "x", "2"),
    ]
    text = "\n".join(["a,b,c,d", *map(",".join, rows)])
    assert_rows(
        deliveries.scan_inferred(make_deliveries_df(spark, text)).drop("file_id"), rows
    )


@pytest.fixture
def mostly_numeric_dir(tmp_path):
    texts = {
        "authors": f"{tables.AUTHOR_HEADER}\n1,1,1.10,007\n+2,2,1.1,42\nx,3,2,MIT\n04,4,3,MIT",
        "papers": f"{tables.PAPER_HEADER}\n1,2001,1984,,x\n2,2001,2001,,x\n3,soon,Graphs,,x",
    }
    for kind, text in texts.items():
        (tmp_path / f"{kind}.csv").write_text(text)
    rows = [
        (i, kind, tables.at(1, 1), text) for i, (kind, text) in enumerate(texts.items())
    ]
    return tables.write_tables(tmp_path, csv_files=rows)


def test_non_numeric_values_become_null_only_in_id_column(spark, mostly_numeric_dir):
    expected = [
        (0, 1, "1", "1.10", "007"),
        (0, 2, "2", "1.1", "42"),
        (0, None, "3", "2", "MIT"),
        (0, 4, "4", "3", "MIT"),
    ]
    assert_rows(files.csv_scan_inferred(spark, mostly_numeric_dir), expected)


def test_profile_jobs_preserve_numeric_strings(spark, mostly_numeric_dir):
    report = collect_rows(files.corpus_profile_job(spark, mostly_numeric_dir))
    metrics = {(section, name): n for section, name, _, n in report}
    top_institutions = {
        name: n
        for (section, name), n in metrics.items()
        if section == "top_institutions"
    }
    assert top_institutions == {"007": 1, "42": 1, "MIT": 1}
    columns = [
        "papers.title",
        "authors.institution",
        "papers.year",
        "authors.source_id",
    ]
    assert [metrics["nulls_before", name] for name in columns] == [0, 0, 1, 1]
    strict_report_df = corpus_profile.run_strict(
        spark, mostly_numeric_dir, f"{mostly_numeric_dir}/out"
    )
    assert_rows(strict_report_df, report)


@pytest.mark.parametrize(
    "query",
    [
        files.corpus_profile_job,
        files.paper_catalog_upsert,
        topic_fitting.topic_model_job,
    ],
)
def test_quarantine_is_outside_temporary_directories(
    spark, awkward_dir, caplog, monkeypatch, query
):
    temp_dirs = []
    create_temp_dir = workspace.TemporaryFolder

    def track_temp_dir(*args):
        temp_dirs.append(create_temp_dir(*args))
        return temp_dirs[-1]

    monkeypatch.setattr(workspace, "TemporaryFolder", track_temp_dir)
    query(spark, awkward_dir)
    (quarantine_dir,) = re.findall(r"all are kept in (\S+)", caplog.text)
    assert temp_dirs and not quarantine_dir.startswith(
        tuple(temp_dir.path for temp_dir in temp_dirs)
    )
    assert spark.read.parquet(quarantine_dir).count() >= 2


def test_malformed_files_are_logged_and_quarantined_unchanged(
    spark, awkward_dir, tmp_path, caplog
):
    deliveries_df = read_table(spark, awkward_dir, "csv_files")
    assert deliveries.quarantine_malformed_files(deliveries_df, f"{tmp_path}/out") == 3
    assert "3 CSV files have broken quoting" in caplog.text
    quarantined_df = spark.read.parquet(f"{tmp_path}/out").drop("error")
    assert_rows(quarantined_df, [tables.CSV_FILES[file_id] for file_id in (2, 3, 10)])


def test_profile_job_reads_raw_csv_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    papers_csv = "1,1999,t,,x\n2,1987,t,,x\n3,1999,t,,"
    (input_dir / "papers.csv").write_text(f"{tables.PAPER_HEADER}\n{papers_csv}")
    (input_dir / "authors.csv").write_text(
        f"{tables.AUTHOR_HEADER}\n1,a,b,B\n1,c,,B\n1,e,f,A\n2,e,f,A"
    )
    report = corpus_profile.run(spark, str(input_dir), str(output_dir)).collect()
    assert ("nulls_before", "papers.abstract", "", 3) in report

    def read_chart_lines(chart):
        (part_file,) = (output_dir / chart).glob("*.csv")
        return part_file.read_text().splitlines()

    assert read_chart_lines("papers_per_year") == [
        "year,num_papers",
        "1987,1",
        "1999,1",
    ]
    assert read_chart_lines("top_institutions")[1:] == ["1,A,2,2", "2,B,2,1"]
    assert read_chart_lines("top_authors")[1:] == [
        "1,e f,A,2",
        "2,a b,B,1",
        "3,c unknown_last,B,1",
    ]
    with pytest.raises(FileExistsError):
        corpus_profile.run(spark, str(input_dir), str(output_dir))
