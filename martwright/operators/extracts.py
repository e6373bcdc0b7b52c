"""Operators over an archive of full extracts, where `extracted_at` identifies each row's run.

They reproduce a run-by-run load in a single pass, without materialising a table per run. Each
first deduplicates to one row per key and run, so window partitions are bounded by the run count.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from martwright.functions import as_list, instant, quoted, struct_of, version_id
from martwright.functions.names import Names
from martwright.operators.combine import union_by_name
from martwright.operators.dedup import latest_per_key

# Run timestamp -> high-water mark of the target before that run.
RunWatermarks = Mapping[datetime, datetime | None]


def run_times(*archives: DataFrame) -> list[datetime]:
    """Return the distinct run timestamps in the archives, oldest first."""
    timestamps = union_by_name(
        archive.select("extracted_at") for archive in archives
    ).distinct()
    return sorted(run_at for (run_at,) in timestamps.collect())


def extract_at(archive: DataFrame, run_at: datetime | None) -> DataFrame:
    """Return the source extract taken at `run_at`."""
    return archive.filter(col("extracted_at") == instant(run_at)).drop("extracted_at")


def latest_extract(archive: DataFrame, before: datetime | None = None) -> DataFrame:
    """Return the latest extract, considering only runs earlier than `before` if given."""
    eligible = (
        archive
        if before is None
        else archive.filter(col("extracted_at") < instant(before))
    )
    latest_run_at = eligible.agg(F.max("extracted_at")).scalar()
    return archive.filter(col("extracted_at") == latest_run_at).drop("extracted_at")


def runs_between(
    runs: Sequence[datetime], start: str, before: str | None = None
) -> Column:
    """Return an array of the runs between columns `start` (inclusive) and `before` (exclusive)."""
    end = col(before) if before else instant(None)
    return F.filter(
        _timestamp_array(runs),
        lambda run: (run >= col(start)) & (end.isNull() | (run < end)),
    )


def _timestamp_array(timestamps: Sequence[datetime | None]) -> Column:
    return array(*map(instant, timestamps)).cast("array<timestamp_ntz>")


def _lookup_by_run(mapping: RunWatermarks) -> Column:
    """Look up the timestamp for each row's `extracted_at` in `mapping`."""
    lookup = map_from_arrays(
        _timestamp_array(list(mapping)), _timestamp_array(list(mapping.values()))
    )
    return try_element_at(lookup, col("extracted_at"))


def _with_absent_at(
    archive: DataFrame, keys: list[str], runs: Sequence[datetime]
) -> DataFrame:
    """Deduplicate by key and run, setting `_absent_at` to the next run if it lacks the key."""
    next_run = _lookup_by_run(dict(zip(runs, runs[1:])))
    next_seen_at = lead("extracted_at").over(
        Window.partitionBy(*keys).orderBy("extracted_at")
    )
    return latest_per_key(archive, [*keys, "extracted_at"]).withColumn(
        "_absent_at", when(~next_seen_at.eqNullSafe(next_run), next_run)
    )


def replay_history(
    archive: DataFrame, keys: Names, runs: Sequence[datetime]
) -> DataFrame:
    """Rebuild the SCD Type 2 history that `snapshot` would produce after all `runs`.

    An empty run deletes every key.
    """
    keys = as_list(keys)
    columns = [name for name in archive.columns if name != "extracted_at"]
    run_window = Window.partitionBy(*keys).orderBy("extracted_at")
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    descending_window = Window.partitionBy(*keys).orderBy(desc("extracted_at"))
    valid_from_sql = """IF(_was_deleted_at < extracted_at AND updated_at < _was_deleted_at,
                  extracted_at, updated_at)"""
    versions = (
        _with_absent_at(archive, keys, runs)
        .withColumn("_deleted_at", F.min("_absent_at").over(descending_window))
        .filter("updated_at <= extracted_at")
        .withColumn("_was_deleted_at", lag("_deleted_at").over(run_window))
        .withColumn("valid_from", expr(valid_from_sql))
        .withColumn("_reached", F.max("valid_from").over(preceding_window))
        .filter("_reached IS NULL OR valid_from > _reached")
        .withColumn(
            "_next", lead(struct_of(["valid_from", "extracted_at"])).over(run_window)
        )
        .withColumn("scd_id", version_id(keys, "valid_from"))
    )
    return versions.selectExpr(
        *map(quoted, columns),
        "scd_id",
        "updated_at AS scd_updated_at",
        "valid_from",
        "least(_next.valid_from, _deleted_at) AS valid_to",
        "extracted_at AS opened_by",
        "least(_next.extracted_at, _deleted_at) AS closed_by",
        "_next IS NULL AS is_newest",
    )


def change_feed(archive: DataFrame, keys: Names, runs: Sequence[datetime]) -> DataFrame:
    """Derive a CDC feed of inserts, updates and deletes by diffing consecutive extracts.

    A delete contains the last known row. `is_silent` flags an update whose `updated_at` did not
    increase, which timestamp-based incremental loads cannot detect.
    """
    keys = as_list(keys)
    columns = [name for name in archive.columns if name != "extracted_at"]
    run_window = Window.partitionBy(*keys).orderBy("extracted_at")
    events_sql = """inline(array(
        struct(extracted_at,
               CASE WHEN _before IS NULL OR _before._absent_at IS NOT NULL THEN 'insert'
                    WHEN NOT (_before._row <=> _row) THEN 'update' END AS change_type),
        struct(_absent_at AS extracted_at,
               IF(_absent_at IS NULL, NULL, 'delete') AS change_type)))"""
    is_newer = "coalesce(_row.updated_at > _before._row.updated_at, _row.updated_at IS NOT NULL)"
    return (
        _with_absent_at(archive, keys, runs)
        .select(*keys, "extracted_at", "_absent_at", struct_of(columns).alias("_row"))
        .withColumn("_before", lag(struct_of(["_row", "_absent_at"])).over(run_window))
        .selectExpr(events_sql, "_row", f"{is_newer} AS _rose")
        .filter("change_type IS NOT NULL")
        .selectExpr(
            "extracted_at",
            "change_type",
            "_row.*",
            "change_type = 'update' AND NOT _rose AS is_silent",
        )
    )


def compute_run_watermarks(
    archive: DataFrame, keys: Names, runs: Sequence[datetime]
) -> RunWatermarks:
    """Compute the high-water mark at the start of each incremental run.

    The first run has none. If it loads no non-null `updated_at`, later runs load nothing.
    """
    valid_df = archive.dropna(subset=as_list(keys))
    max_updated_at = dict(
        valid_df.groupBy("extracted_at").agg(F.max("updated_at")).collect()
    )
    watermarks, watermark = {}, None
    for index, run in enumerate(runs):
        watermarks[run] = watermark
        if index == 0:
            watermark = max_updated_at.get(run)
        elif watermark is not None:
            watermark = max(watermark, max_updated_at.get(run) or watermark)
    return watermarks


def is_loaded(watermarks: RunWatermarks) -> Column:
    """Return a predicate matching the rows that an incremental load picks up in their run."""
    is_first_run = col("extracted_at") == instant(min(watermarks, default=None))
    return is_first_run | (col("updated_at") > _lookup_by_run(watermarks))


def replay_incremental(
    archive: DataFrame, keys: Names, watermarks: RunWatermarks
) -> DataFrame:
    """Rebuild the result of `load_incremental`. `extracted_at` is the run that loaded each row."""
    return latest_per_key(
        archive.filter(is_loaded(watermarks)), keys, ["extracted_at", "updated_at"]
    )


def audit_incremental(
    archive: DataFrame, keys: Names, watermarks: RunWatermarks
) -> DataFrame:
    """Report each incremental run's watermark and its inserted, updated and skipped row counts.

    Skipped rows are those that only a full refresh would load: new keys and newer versions whose
    `updated_at` is not after the watermark.
    """
    keys = as_list(keys)
    run_window = Window.partitionBy(*keys).orderBy("extracted_at")
    last_loaded = expr("last(IF(_loaded, struct(updated_at), NULL), true)")
    metrics = {
        "source_rows": "true",
        "inserted_rows": "_loaded AND _stored IS NULL",
        "updated_rows": "_loaded AND _stored IS NOT NULL",
        "skipped_new": "NOT _loaded AND _stored IS NULL",
        "skipped_changes": "NOT _loaded AND struct(updated_at) > _stored",
    }
    run_counts = (
        archive.groupBy(*keys, "extracted_at")
        .agg(F.max("updated_at").alias("updated_at"))
        .withColumn("_loaded", coalesce(is_loaded(watermarks), lit(False)))
        .withColumn(
            "_stored",
            last_loaded.over(run_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .dropna(subset=keys)
        .groupBy(col("extracted_at").alias("run_at"))
        .agg(
            *[
                expr(f"count_if({predicate}) AS {name}")
                for name, predicate in metrics.items()
            ]
        )
    )
    return (
        with_running_totals(run_counts, list(watermarks), stored_rows="inserted_rows")
        .withColumn("extracted_at", col("run_at"))
        .select(
            "run_at",
            _lookup_by_run(watermarks).alias("high_water_mark"),
            *metrics,
            "stored_rows",
        )
    )


def with_running_totals(
    counts: DataFrame, runs: Sequence[datetime], **totals: str
) -> DataFrame:
    """Zero-fill missing runs and add a cumulative sum by `run_at` for each SQL expression."""
    metrics = [name for name in counts.columns if name != "run_at"]
    zero_counts = counts.sparkSession.range(1, numPartitions=1).select(
        explode(_timestamp_array(runs)).alias("run_at"),
        *[lit(0).alias(name) for name in metrics],
    )
    return (
        counts.unionByName(zero_counts)
        .withColumnRenamed("run_at", "_counted_at")
        .withColumn("run_at", explode(runs_between(runs, "_counted_at")))
        .groupBy("run_at")
        .agg(
            *[
                expr(f"sum(IF(_counted_at = run_at, {name}, 0)) AS {name}")
                for name in metrics
            ],
            *[
                expr(f"sum({delta_sql}) AS {name}")
                for name, delta_sql in totals.items()
            ],
        )
    )
