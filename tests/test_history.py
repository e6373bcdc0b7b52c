"""Check SCD Type 2 snapshots and single-pass replay against a Python reference implementation."""

import random
from collections import Counter
from dataclasses import astuple, dataclass
from datetime import datetime

import pytest

from martwright.operators import extracts, history_analysis
from martwright.operators.history import (
    current_rows,
    record_snapshot,
    rows_as_of,
    snapshot,
)
from martwright.plans.history_queries import (
    CUSTOMER_ATTRIBUTES,
    snap_customers_all_edits,
)
from martwright.session import create_small_df
from martwright.sources.declared import Sources
from tests.support import assert_same_rows, data_dir, day, collect_sorted

SOURCE_SCHEMA = "id string, colour string, updated_at timestamp_ntz"
RUN_TIMES = [day(10 * n) for n in range(1, 7)]


@dataclass
class Version:
    id: str
    colour: str
    updated_at: datetime
    valid_from: datetime
    opened_by: datetime
    valid_to: datetime | None = None
    closed_by: datetime | None = None


def nulls_first_key(*values):
    return [(value is not None, value) for value in values]


def deduplicate_run_rows(archive_rows, run_at):
    latest_by_key = {}
    for key, colour, updated_at, _ in sorted(
        (row for row in archive_rows if row[3] == run_at and row[0] is not None),
        key=lambda row: nulls_first_key(row[2], row[1]),
    ):
        latest_by_key[key] = (colour, updated_at)
    return latest_by_key


def reference_history(archive_rows, watch_colour=False):
    """Return all expected versions and the event counts by run and event type."""
    versions = []
    latest_versions = {}
    event_counts = Counter()
    for run_at in RUN_TIMES:
        source_rows = deduplicate_run_rows(archive_rows, run_at)
        for key, previous in latest_versions.items():
            if key not in source_rows and previous.valid_to is None:
                previous.valid_to = previous.closed_by = run_at
                event_counts[run_at, "deleted"] += 1
        for key, (colour, updated_at) in source_rows.items():
            previous = latest_versions.get(key)
            valid_from = updated_at
            has_valid_timestamp = updated_at is not None and updated_at <= run_at
            if previous and previous.valid_to is None:
                if not (has_valid_timestamp and updated_at > previous.valid_from):
                    if not watch_colour or colour == previous.colour:
                        continue
                    valid_from = run_at
                event_counts[run_at, "changed"] += 1
                previous.valid_to, previous.closed_by = valid_from, run_at
            elif not has_valid_timestamp:
                continue
            elif previous:
                event_counts[run_at, "returned"] += 1
                valid_from = run_at if updated_at < previous.valid_to else updated_at
            else:
                event_counts[run_at, "new"] += 1
            latest_versions[key] = Version(key, colour, updated_at, valid_from, run_at)
            versions.append(latest_versions[key])
    return versions, event_counts


@pytest.fixture(scope="module")
def archive_rows():
    """Generate extracts in which keys are inserted, deleted and reinserted.

    Includes tied, out-of-order, future and null timestamps. One run has no rows.
    """
    rng = random.Random(5)
    timestamps = [None, *map(day, range(0, 70, 5))]
    return [
        (key, rng.choice(["red", "blue", None]), rng.choice(timestamps), run_at)
        for key in [None, *(f"k{n}" for n in range(400))]
        for run_at in RUN_TIMES[:3] + RUN_TIMES[4:]
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]


@pytest.fixture(scope="module")
def archive(spark, archive_rows):
    return create_small_df(
        spark, archive_rows, f"{SOURCE_SCHEMA}, extracted_at timestamp_ntz"
    )


@pytest.fixture(scope="module")
def replayed(archive):
    return extracts.replay_history(archive, "id", RUN_TIMES)


def test_replay_matches_reference_history(replayed, archive_rows):
    versions, _ = reference_history(archive_rows)
    assert_same_rows(
        replayed.select(*Version.__annotations__).collect(), map(astuple, versions)
    )


def test_stored_snapshots_match_replay_and_are_idempotent(archive, replayed, warehouse):
    table = warehouse["history"]
    for run_at in [*RUN_TIMES, RUN_TIMES[-1], RUN_TIMES[0]]:
        record_snapshot(table, extracts.extract_at(archive, run_at), "id", run_at)
    assert table.version == len(RUN_TIMES)
    assert_same_rows(table.read().collect(), replayed.collect())


def test_snapshot_captures_all_changes_to_watched_column(
    archive, archive_rows, warehouse
):
    for run_at in RUN_TIMES:
        source_df = extracts.extract_at(archive, run_at)
        record_snapshot(warehouse["history"], source_df, "id", run_at, watch="colour")
    history_df = warehouse["history"].read()
    versions, _ = reference_history(archive_rows, watch_colour=True)
    assert_same_rows(
        history_df.select(*Version.__annotations__).collect(), map(astuple, versions)
    )
    assert history_analysis.find_missed_updates(
        history_df, archive, "id", ["colour"]
    ).isEmpty()


def test_all_edits_snapshot_current_customers_match_latest_extract(spark):
    source_dir = data_dir("sf0.01")
    columns = ["customer_id", *CUSTOMER_ATTRIBUTES]
    current_df = snap_customers_all_edits(spark, source_dir).filter("valid_to IS NULL")
    latest_df = extracts.latest_extract(
        Sources(spark, source_dir).read("customer_extracts")
    )
    assert collect_sorted(current_df, *columns) == collect_sorted(latest_df, *columns)


def test_run_summary_counts_events(replayed, archive_rows):
    versions, event_counts = reference_history(archive_rows)
    summary = history_analysis.run_summary(replayed, "id", RUN_TIMES).collect()
    assert sorted(row.run_at for row in summary) == RUN_TIMES
    for row in summary:
        for event in ("new", "returned", "changed", "deleted"):
            assert row[f"{event}_count"] == event_counts[row.run_at, event]
        written = [v for v in versions if v.opened_by <= row.run_at]
        assert row.history_rows == len(written)
        assert row.open_count == sum(
            not v.closed_by or v.closed_by > row.run_at for v in written
        )
    deleted_df = history_analysis.find_deletions(replayed, "id")
    assert deleted_df.count() == sum(
        event_counts[run_at, "deleted"] for run_at in RUN_TIMES
    )


def test_missed_updates_report_differences_from_open_version(
    replayed, archive, archive_rows
):
    versions, _ = reference_history(archive_rows)
    expected = []
    for run_at in RUN_TIMES:
        source_rows = deduplicate_run_rows(archive_rows, run_at)
        for v in versions:
            is_open = v.opened_by <= run_at and (
                not v.closed_by or v.closed_by > run_at
            )
            if is_open and source_rows[v.id][0] != v.colour:
                expected.append(
                    (run_at, v.id, "colour", v.colour, source_rows[v.id][0])
                )
    actual_df = history_analysis.find_missed_updates(
        replayed, archive, "id", ["colour"]
    )
    assert_same_rows(actual_df.collect(), expected)


def test_applying_change_feed_reproduces_every_extract(archive, archive_rows):
    feed = extracts.change_feed(archive, "id", RUN_TIMES).collect()
    table = {}
    for run_at in RUN_TIMES:
        for change in (row for row in feed if row.extracted_at == run_at):
            previous, row = table.pop(change.id, None), (
                change.colour,
                change.updated_at,
            )
            assert (previous is None) == (change.change_type == "insert")
            assert (previous == row) == (change.change_type == "delete")
            timestamp_advanced = nulls_first_key(row[1]) > nulls_first_key(
                previous and previous[1]
            )
            assert change.is_silent == (
                change.change_type == "update" and not timestamp_advanced
            )
            if change.change_type != "delete":
                table[change.id] = row
        assert table == deduplicate_run_rows(archive_rows, run_at)


def test_as_of_reads_and_joins_select_version_valid_at_timestamp(
    spark, replayed, archive_rows
):
    versions, _ = reference_history(archive_rows)
    as_of = day(20)
    valid_from_by_id = {
        v.id: v.valid_from
        for v in versions
        if v.valid_from <= as_of and (v.valid_to is None or v.valid_to > as_of)
    }
    assert collect_sorted(rows_as_of(replayed, as_of), "id", "valid_from") == sorted(
        valid_from_by_id.items()
    )

    event_rows = [(f"k{n}", ts) for n in range(410) for ts in (as_of, None)]
    events_df = create_small_df(spark, event_rows, "id string, at timestamp_ntz")
    joined_df = history_analysis.join_as_of(events_df, replayed, "id", "at", ["colour"])
    expected = [(key, ts, ts and valid_from_by_id.get(key)) for key, ts in event_rows]
    assert_same_rows(
        collect_sorted(joined_df, "id", "at", "version_then.valid_from"), expected
    )


def test_close_deleted_and_defer_future_can_be_disabled(spark):
    initial_df = snapshot(
        None,
        create_small_df(spark, [("a", "red", day(1))], SOURCE_SCHEMA),
        "id",
        day(2),
    )
    source_df = create_small_df(spark, [("b", "red", day(999))], SOURCE_SCHEMA)
    assert current_rows(snapshot(initial_df, source_df, "id", day(3))).isEmpty()
    lenient_df = snapshot(
        initial_df, source_df, "id", day(3), close_deleted=False, defer_future=False
    )
    assert collect_sorted(current_rows(lenient_df), "id") == [("a",), ("b",)]
    all_deleted_df = snapshot(lenient_df, source_df.limit(0), "id", day(4))
    assert collect_sorted(all_deleted_df, "valid_from", "valid_to") == [
        (day(1), day(4)),
        (day(999),) * 2,
    ]


def test_snapshot_supports_composite_keys_and_new_source_columns(spark):
    initial_df = create_small_df(
        spark, [("a", "red", day(1)), ("a", "blue", day(1))], SOURCE_SCHEMA
    )
    evolved_rows = [("a", "red", day(3), 7), ("a", "blue", day(1), 8)]
    evolved_df = create_small_df(spark, evolved_rows, f"{SOURCE_SCHEMA}, n int")
    keys = ["id", "colour"]
    history_df = snapshot(
        snapshot(None, initial_df, keys, day(2)), evolved_df, keys, day(4)
    )
    assert collect_sorted(history_df, "colour", "n", "valid_to") == [
        ("blue", None, None),
        ("red", None, day(3)),
        ("red", 7, None),
    ]
