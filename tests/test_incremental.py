import pytest

from martwright.operators.dedup import latest_per_key
from martwright.operators.incremental import (
    load_incremental,
    merge_actions,
    merge_into,
    reconcile,
    get_rows_to_load,
    upsert,
)
from martwright.session import create_small_df
from martwright.sources.tables import Mark
from tests.support import day, collect_sorted
from tests.task_log import input_rows, logged_tasks


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from (id, part, updated_at day offset) tuples."""

    def build_df(*entries):
        records = [
            (key, part, None if n is None else day(n)) for key, part, n in entries
        ]
        return create_small_df(
            spark, records, "id string, part string, updated_at timestamp_ntz"
        )

    return build_df


def test_upsert_replaces_entire_row_even_if_change_is_older_or_has_nulls(rows):
    target = rows(("a", "x", 5), ("b", "x", 5))
    changes = rows(("a", None, 1), ("c", "y", 1))
    merged = upsert(target, changes, "id")
    assert collect_sorted(merged, "id", "part") == [("a", None), ("b", "x"), ("c", "y")]
    actions = merge_actions(target, changes, "id")
    assert collect_sorted(actions, "id", "merge_action") == [
        ("a", "updated"),
        ("c", "inserted"),
    ]


def test_upsert_conflict_resolver_can_keep_existing_row(rows):
    target = rows(("a", "old", 5), ("b", "old", 5))
    changes = rows(("a", "new", 1), ("b", "new", 9))
    merged = upsert(
        target, changes, "id", lambda candidates: latest_per_key(candidates, "id")
    )
    assert collect_sorted(merged, "id", "part") == [("a", "old"), ("b", "new")]


def test_upsert_supports_composite_keys(rows):
    merged = upsert(
        rows(("a", "x", 1), ("a", "y", 1)), rows(("a", "y", 2)), ["id", "part"]
    )
    assert collect_sorted(merged) == [("a", "x", day(1)), ("a", "y", day(2))]


def test_merge_writes_only_changed_rows_until_compaction(
    spark, rows, warehouse, monkeypatch
):
    monkeypatch.setattr("martwright.sources.tables.MAX_CHANGE_FOLDERS", 2)
    table = warehouse["t"]
    initial_df = rows(("a", "x", 1), ("b", "y", 1), ("c", None, 1), ("e", "x", 1))
    merge_into(table, initial_df, "id", partition_by="part")
    unchanged_files = set(table.read(["y"]).inputFiles())
    for n in (2, 3, 4):
        files_before = set(table.read().inputFiles())
        merge_into(table, rows(("a", "z", n), ("c", "z", n), ("d", None, n)), "id")
        expected = list(zip("abcde", [*"zyz", None, "x"], map(day, (n, 1, n, n, 1))))
        assert (
            collect_sorted(table.read())
            == collect_sorted(spark.sql(table.as_sql()))
            == expected
        )
        assert (
            spark.read.parquet(*set(table.read().inputFiles()) - files_before).count()
            == 3
        )
    assert collect_sorted(table.read(["x", None])) == expected[3:]

    table.compact()
    assert collect_sorted(table.read()) == expected and "JOIN" not in table.as_sql()
    assert unchanged_files < set(table.read().inputFiles())


def test_loads_only_rows_after_watermark_until_full_refresh(rows, warehouse):
    table = warehouse["t"]
    first_batch = {"changed": 1, "gone": 5, "undated": None}
    second_batch = {"changed": 6, "at_mark": 5, "undated": None, "new": 7}
    load_incremental(
        table, rows(*[(key, "v1", n) for key, n in first_batch.items()]), "id"
    )
    source = rows(*[(key, "v2", n) for key, n in second_batch.items()])
    load_incremental(table, source, "id", mark=Mark("run", 2))
    assert collect_sorted(table.read(), "id", "part") == [
        ("changed", "v2"),
        ("gone", "v1"),
        ("new", "v2"),
        ("undated", "v1"),
    ]
    drift = reconcile(table.read(), source, "id")
    assert collect_sorted(drift, "id", "difference", "changed_columns") == [
        ("at_mark", "missing", None),
        ("gone", "extra", None),
        ("undated", "changed", "part"),
    ]
    load_incremental(table, source, "id", full_refresh=True, mark=Mark("run", 2))
    assert reconcile(table.read(), source, "id").isEmpty()


def test_loads_nothing_when_existing_table_has_no_watermark(rows, warehouse):
    load_incremental(warehouse["t"], rows(), "id", partition_by="part")
    load_incremental(warehouse["t"], rows(("a", "x", 1)), "id")
    assert warehouse["t"].read().isEmpty()


def test_watermark_lookup_reads_each_stored_row_once(spark, rows, warehouse, tmp_path):
    table = warehouse["t"]
    for batch in (
        rows(("a", "x", 1), ("b", "x", 1)),
        rows(("a", "x", 2), ("c", "x", 3)),
        rows(),
    ):
        merge_into(table, batch, "id")
    with logged_tasks(spark, tmp_path / "log", input_rows) as rows_read:
        pending_df = get_rows_to_load(table, rows(("at_mark", "x", 3), ("new", "x", 4)))
    assert sum(rows_read) == 4
    assert collect_sorted(pending_df, "id") == [("new",)]


@pytest.mark.parametrize(
    ("writes", "due"),
    [
        ([[("a", 5), ("b", 3)], [("a", 1)]], [4, 5, 6]),
        ([[("b", 2)], [("a", 5)], [("a", None)]], [3, 4, 5, 6]),
        ([[("a", 5), ("a", 6)], [("a", 2), ("a", 4)]], [5, 6]),
        ([[], [(None, 5)], [(None, 1)]], [6]),
        ([[("a", 5)], [("a", None)]], []),
        ([[], []], []),
    ],
    ids=["older", "undated", "repeated ids", "null ids", "no mark left", "empty"],
)
def test_watermark_ignores_superseded_rows(rows, warehouse, writes, due):
    for batch in writes:
        merge_into(warehouse["t"], rows(*[(key, "x", n) for key, n in batch]), "id")
    source = rows(*[(str(n), "x", n) for n in range(7)])
    assert collect_sorted(get_rows_to_load(warehouse["t"], source), "int(id)") == [
        (n,) for n in due
    ]
