"""Test stored tables and the paper catalog built on them."""

import pytest
from pyspark.sql import functions as F

from termloom.cli import main
from termloom.jobs import review_model
from termloom.jobs.catalog import PaperCatalog, run
from termloom.plans import files_sql
from termloom.sources import deliveries
from termloom.sources.store import KeyedTable, StoredTable
from termloom.sources.tables import read_table
from tests.support import tables
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.faults import stop_at_commit


def make_counter_table(spark, path, **options):
    def sum_counts(grouped):
        return grouped.agg(F.sum("n").alias("n"))

    return KeyedTable(
        spark, str(path), "id bigint, n bigint", ["id"], sum_counts, **options
    )


def make_unit_counts_df(spark, start, stop):
    return spark.range(start, stop, 1, 1).withColumn("n", F.lit(1))


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = make_counter_table(spark, tmp_path / "new")
    assert table.read().count() == 0
    for batch_id in (3, 9):
        with stop_at_commit(1):
            table.append(make_unit_counts_df(spark, 0, 99), batch_id)
    for batch_id in [4, 0, 1, 4, 2, 3, 0]:
        table.append(make_unit_counts_df(spark, 0, batch_id + 1), batch_id)
    assert sorted(table.batches()) == list("01234")
    assert_rows(table.read(), [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)])
    assert_rows(table.read(["0", "1"]), [(0, 2), (1, 1)])


def test_compaction_writes_merged_rows_to_new_directory(spark, tmp_path):
    table = make_counter_table(spark, tmp_path / "old", partition=F.col("id") % 2)
    for batch_id in range(4):
        table.append(make_unit_counts_df(spark, 0, batch_id), batch_id)
    paths_before = sorted((tmp_path / "old").rglob("*"))
    compacted = table.compact_into(f"{tmp_path}/new", 3)
    assert spark.read.parquet(compacted.path).count() == 3
    for batch_id in (3, 4):
        compacted.append(make_unit_counts_df(spark, 0, batch_id), batch_id)
    assert_rows(compacted.read(), [(0, 4), (1, 3), (2, 2), (3, 1)])
    assert_rows(compacted.read(partitions=[1]), [(1, 3), (3, 1)])
    assert sorted((tmp_path / "old").rglob("*")) == paths_before


@pytest.mark.parametrize(
    "job, name", [(run, "catalog"), (review_model.run, "classifier")]
)
def test_job_resumes_from_compacted_directory(spark, awkward_dir, tmp_path, job, name):
    expected = collect_rows(job(spark, awkward_dir, f"{tmp_path}/old"))
    main(f"job compact-{name} --input {tmp_path}/old --output {tmp_path}/new".split())
    paths_before = sorted((tmp_path / "new").rglob("*"))
    assert_rows(job(spark, awkward_dir, f"{tmp_path}/new"), expected)
    assert sorted((tmp_path / "new").rglob("*")) == paths_before


def test_append_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        StoredTable(spark, str(tmp_path), "id bigint").append(
            spark.range(1), "../elsewhere"
        )


def test_catalog_merge_is_order_independent_idempotent_and_atomic(
    spark, awkward_dir, tmp_path
):
    paper_files_df = read_table(spark, awkward_dir, "csv_files").filter(
        "kind = 'papers'"
    )
    catalog = PaperCatalog(spark, str(tmp_path))
    catalog.start(read_table(spark, awkward_dir, "papers"))
    initial_rows = collect_rows(catalog.read())
    with stop_at_commit(1):
        catalog.merge(paper_files_df, f"{tmp_path}/rejected")
    assert_rows(catalog.read(), initial_rows)

    for predicate in ("file_id > 6", "file_id <= 6", "file_id < 2"):
        catalog.merge(paper_files_df.filter(predicate), f"{tmp_path}/rejected")
    assert_matches_sql(catalog.read(), files_sql.CATALOG, awkward_dir)


def test_incremental_catalog_run_parses_only_new_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    input_dir = tables.write_tables(tmp_path, papers=tables.PAPERS)
    parsed_file_ids = []
    original_screen = deliveries.screen

    def screen_spy(new_files_df, path):
        parsed_file_ids.append(sorted(row.file_id for row in new_files_df.collect()))
        return original_screen(new_files_df, path)

    monkeypatch.setattr(deliveries, "screen", screen_spy)
    for new_files in (tables.CSV_FILES[::2], tables.CSV_FILES[1::2], []):
        tables.append_table_file(input_dir, "csv_files", new_files)
        result_df = run(spark, input_dir, f"{tmp_path}/out")
    assert parsed_file_ids == [[0, 2, 4, 6, 12], [1, 3, 5, 7]]
    assert_matches_sql(result_df, files_sql.CATALOG, awkward_dir)
