from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from martwright.session import run_concurrently, create_small_df
from martwright.sources.scratch import get_checkpoint_dir, staged
from martwright.sources.tables import Mark, MissingTableError, Namespace, Table
from tests.support import collect_sorted


def make_df(spark, *rows):
    return create_small_df(spark, rows, "part string, n int")


def test_read_raises_for_missing_table(warehouse):
    assert not warehouse["t"].exists()
    with pytest.raises(MissingTableError, match="/t"):
        warehouse["t"].read()


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    table = warehouse["t"]
    table.replace(make_df(spark, ("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("part", "n + 1 AS n"))
    assert collect_sorted(snapshot_df) == [("a", 1)]
    assert collect_sorted(Table(spark, table.path).read()) == [("a", 2)]
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse["t"]
    table.replace(spark.range(2))
    failing_df = spark.range(80).selectExpr(
        "IF(id < 79, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df, mark=Mark("job", 1))
    assert collect_sorted(table.read()) == [(0,), (1,)]
    assert not table.has(Mark("job", 1))


def test_table_is_readable_after_oldest_version_file_is_deleted(spark, warehouse):
    table = warehouse["t"]
    for row_count in (1, 2):
        table.replace(spark.range(row_count))
    min(Path(table.path).glob("versions/*.json")).unlink()
    assert Table(spark, table.path).read().count() == 2


def test_concurrent_write_conflict_raises_and_keeps_committed_data(
    spark, warehouse, monkeypatch
):
    table = warehouse["t"]
    original_parquet = DataFrameWriter.parquet

    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        Table(spark, table.path).append(make_df(spark, ("quick", 1)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(make_df(spark, ("slow", 2)))
    assert collect_sorted(table.read()) == [("quick", 1)]


def test_marked_writes_are_idempotent_per_writer(spark, warehouse):
    for mark in [Mark("a", 1), Mark("a", 1), Mark("a", 0), Mark("b", 0)]:
        Table(spark, warehouse["t"].path).append(make_df(spark, mark), mark=mark)
    assert collect_sorted(warehouse["t"].read()) == [("a", 1), ("b", 0)]


def test_replace_partitions_overwrites_only_specified_partitions(spark, warehouse):
    table = warehouse["t"]
    table.replace(
        make_df(spark, ("a/b=c", 1), (None, 2), ("007", 3)), partition_by="part"
    )
    table.replace_partitions(make_df(spark, ("007", 4)), ["a/b=c"])
    assert collect_sorted(table.read()) == [(None, 2), ("007", 3), ("007", 4)]
    assert collect_sorted(table.read([None])) == [(None, 2)]


def test_compaction_preserves_rows_and_marks_and_skips_compact_partitions(
    spark, warehouse
):
    table = warehouse["t"]
    table.append(make_df(spark, ("tidy", 0)), partition_by="part")
    for batch_id in range(3):
        table.append(
            make_df(spark, ("scattered", batch_id)), mark=Mark("job", batch_id)
        )
    rows_before = collect_sorted(table.read())
    unchanged_files = table.read(["tidy"]).inputFiles()
    table.compact()
    assert collect_sorted(table.read()) == rows_before and table.has(Mark("job", 2))
    assert table.read(["tidy"]).inputFiles() == unchanged_files
    assert len(table.read(["scattered"]).inputFiles()) == 1


def test_empty_partitioned_table_preserves_schema(spark, warehouse):
    warehouse["t"].replace(make_df(spark), partition_by="part")
    assert warehouse["t"].read().dtypes == [("part", "string"), ("n", "int")]
    assert warehouse["t"].read().isEmpty()


def test_append_allows_new_columns_but_rejects_missing_columns(spark, warehouse):
    table = warehouse["t"]
    table.append(make_df(spark, ("a", 1)))
    table.append(make_df(spark, ("b", 2)).selectExpr("*", "true AS added"))
    assert collect_sorted(table.read()) == [("a", 1, None), ("b", 2, True)]
    assert collect_sorted(spark.sql(table.as_sql())) == collect_sorted(table.read())
    with pytest.raises(ValueError, match="added"):
        table.append(make_df(spark, ("c", 3)))


def test_published_views_return_current_rows(spark, tmp_path):
    marts = Namespace(spark, str(tmp_path / "marts"), schema="published_marts")
    daily_df = create_small_df(
        spark, [(date(2025, 1, 1), 1), (date(2025, 2, 1), 2)], "day date, n int"
    )
    marts["parts"].replace(daily_df, partition_by="day")
    marts["none"].replace(daily_df.limit(0), partition_by="day")
    marts.publish()
    assert collect_sorted(spark.table("published_marts.parts")) == collect_sorted(
        daily_df
    )
    assert spark.table("published_marts.none").dtypes == daily_df.dtypes

    marts["parts"].replace_partitions(daily_df.filter("n = 2"), ["2025-01-01"])
    marts.publish("parts")
    assert (
        collect_sorted(spark.table("published_marts.parts"))
        == [(date(2025, 2, 1), 2)] * 2
    )


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
        assert staged_df.count() == 3
    assert not file.exists()


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
