"""SCD Type 2 customer history built from the customer change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from martwright.functions import instant
from martwright.operators.dedup import latest_per_key
from martwright.operators.incremental import merge_into, read_matching_rows
from martwright.operators.skew import find_hot_keys, with_next_row
from martwright.sources.scratch import staged
from martwright.sources.tables import Mark, Namespace, Table
from martwright.streaming.batches import start_foreach_batch, with_quarantine

VERSION_KEY = ["customer_id", "updated_at"]


def start_customer_history(
    feed: DataFrame, warehouse: Namespace, every: str | None = None
) -> StreamingQuery:
    """Maintain `live_customer_history` with one version per customer and update time.

    A late-arriving version is inserted in event-time order and updates the previous version's
    `valid_to`. Each batch reads its customers' history once and writes only new or changed rows.
    """
    history = warehouse["live_customer_history"]

    def upsert_batch(batch_df: DataFrame, mark: Mark) -> None:
        with staged(_with_stored_versions(history, batch_df)) as candidates:
            changes = _changed_versions(candidates, batch_df.columns)
            merge_into(
                history, changes, VERSION_KEY, partition_by="end_month", mark=mark
            )

    handler = with_quarantine(warehouse, "bronze_customers", VERSION_KEY, upsert_batch)
    return start_foreach_batch(feed, warehouse, "customer_history", handler, every)


def _with_stored_versions(history: Table, batch_df: DataFrame) -> DataFrame:
    candidates = batch_df.withColumns(
        {"is_new": lit(True), "stored_end": instant(None)}
    )
    if not history.exists():
        return candidates
    existing_df = read_matching_rows(history, batch_df, "customer_id")
    return candidates.union(
        existing_df.selectExpr(*batch_df.columns, "false", "valid_to")
    )


def _changed_versions(candidates: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate versions and return those that are new or whose `valid_to` has changed."""
    hot_keys = find_hot_keys(candidates, "customer_id")
    deduped_df = latest_per_key(candidates, VERSION_KEY, "_ingest_timestamp")
    return (
        with_next_row(deduped_df, "customer_id", "updated_at", hot=hot_keys)
        .filter("is_new OR stored_end IS DISTINCT FROM next.updated_at")
        .selectExpr(
            *columns,
            "updated_at AS valid_from",
            "next.updated_at AS valid_to",
            "trunc(date(next.updated_at), 'month') AS end_month",
        )
    )
