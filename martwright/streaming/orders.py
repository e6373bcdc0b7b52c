"""Tables maintained incrementally from the order change stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from martwright.functions import micros_between, parse_text, surrogate_key, total
from martwright.models.landing import get_latest_delivered_records, split_feed
from martwright.models.marts import build_fact_orders
from martwright.models.sales import IS_SALE
from martwright.models.staging import stage_customers, stage_orders
from martwright.operators.dedup import current_records, latest_per_key
from martwright.operators.incremental import merge_into, read_matching_rows
from martwright.operators.skew import find_hot_keys, lookup_join
from martwright.plans.steps import FACT_PARTITION, with_order_month
from martwright.sources.schemas import ORDER_STATUSES, ORDERS
from martwright.sources.scratch import staged
from martwright.sources.tables import Mark, Namespace, Table
from martwright.streaming.batches import start_foreach_batch, with_quarantine

# The sort order of `get_latest_delivered_records`, mapped to the fact table's column names.
_STAGED_NAMES = {"channel": "order_channel", "total_amount": "order_amount"}
_FACT_DEDUP_ORDER = ["updated_at", "_ingest_timestamp"] + [
    _STAGED_NAMES.get(name, name)
    for name in ORDERS
    if name not in ("order_id", "updated_at")
]

# Number of partitions in the deduplicated table, which is hash-partitioned by source file.
FILE_BUCKETS = 32


def start_fact_merge(
    feed: DataFrame,
    customers: DataFrame,
    warehouse: Namespace,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each order's latest version into `live_fact_orders`, regardless of arrival order.

    The raw `customers` are materialized once as a lookup table, which each batch joins for keys.
    """
    lookup = warehouse["live_customer_lookup"]
    lookup.replace(
        stage_customers(current_records(customers)).select(
            "customer_id",
            "customer_segment",
            "customer_tier",
            surrogate_key("customer_id").alias("customer_key"),
        )
    )

    def upsert_batch(batch_df: DataFrame, mark: Mark) -> None:
        orders = stage_orders(
            get_latest_delivered_records(batch_df, "order_id"), "_ingest_timestamp"
        )
        hot_keys = find_hot_keys(batch_df, "customer_id")
        merge_into(
            warehouse["live_fact_orders"],
            with_order_month(
                build_fact_orders(orders, lookup.read(), lookup.read(), hot=hot_keys)
            ),
            "order_id",
            resolve=lambda candidates: latest_per_key(
                candidates, "order_id", _FACT_DEDUP_ORDER
            ),
            partition_by=FACT_PARTITION,
            mark=mark,
        )

    handler = with_quarantine(warehouse, "bronze_orders", ["order_id"], upsert_batch)
    return start_foreach_batch(feed, warehouse, "fact_merge", handler, every)


def start_daily_revenue(
    feed: DataFrame, warehouse: Namespace, every: str | None = None
) -> StreamingQuery:
    """Maintain `live_daily_revenue` with totals by day and channel for the latest order versions.

    Orders are upserted into `live_orders`. Each batch adds the latest versions to the totals and
    retracts the ones they supersede, so an order whose date changes is removed from its old day.
    """
    orders = warehouse["live_orders"]
    totals = warehouse["live_daily_revenue"]

    def update_revenue(batch_df: DataFrame, mark: Mark) -> None:
        valid_df = split_feed(batch_df, "bronze_orders", ["order_id"]).typed
        with staged(
            with_order_month(get_latest_delivered_records(valid_df, "order_id"))
        ) as new_df:
            matched_df = (
                read_matching_rows(orders, new_df, "order_id")
                if orders.exists()
                else new_df.limit(0)
            )
            with staged(matched_df) as existing_df:
                latest_df = get_latest_delivered_records(
                    new_df.unionByName(existing_df), "order_id"
                )
                entries = _revenue_entries(latest_df, 1).union(
                    _revenue_entries(existing_df, -1)
                )
                # Commit totals first: a replay after a failure must still see superseded versions.
                entries = entries.union(totals.read()) if totals.exists() else entries
                totals.replace(_aggregate_daily_revenue(entries), mark=mark)
                merge_into(
                    orders,
                    latest_df,
                    "order_id",
                    partition_by=FACT_PARTITION,
                    mark=mark,
                )

    return start_foreach_batch(feed, warehouse, "daily_revenue", update_revenue, every)


def _revenue_entries(orders: DataFrame, sign: int) -> DataFrame:
    return orders.filter("order_date IS NOT NULL").selectExpr(
        "order_date",
        "channel AS order_channel",
        f"{sign}L AS order_count",
        f"IF({IS_SALE}, 0L, {sign}) AS cancelled_count",
        f"IF({IS_SALE}, {sign} * total_amount, NULL) AS revenue_amount",
    )


def _aggregate_daily_revenue(entries: DataFrame) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in ("order_count", "cancelled_count")]
    return (
        entries.groupBy("order_date", "order_channel")
        .agg(*counts, total("revenue_amount").alias("revenue_amount"))
        .filter("order_count > 0")
    )


def start_milestones(
    feed: DataFrame, warehouse: Namespace, every: str | None = None
) -> StreamingQuery:
    """Maintain `order_milestones` with the earliest timestamp of each status for each order."""
    event_time = parse_text("updated_at", "timestamp")
    status_events = (
        feed.select("order_id", "order_status", event_time.alias("at"))
        .filter(col("order_status").isin(*ORDER_STATUSES))
        .dropna()
        .selectExpr(
            "order_id",
            *[f"IF(order_status = '{s}', at, NULL) AS {s}_at" for s in ORDER_STATUSES],
        )
    )

    def upsert_batch(batch_df: DataFrame, mark: Mark) -> None:
        merge_into(
            warehouse["order_milestones"],
            _earliest_milestones(batch_df),
            "order_id",
            resolve=_earliest_milestones,
            partition_by="first_month",
            mark=mark,
        )

    return start_foreach_batch(
        status_events, warehouse, "milestones", upsert_batch, every
    )


def _earliest_milestones(sightings: DataFrame) -> DataFrame:
    time_cols = [f"{status}_at" for status in ORDER_STATUSES]
    return (
        sightings.groupBy("order_id")
        .agg(*[expr(f"min({name}) AS {name}") for name in time_cols])
        .withColumn("delivery_micros", micros_between("pending_at", "delivered_at"))
        .withColumn(
            "first_month", expr(f"trunc(date(least({', '.join(time_cols)})), 'month')")
        )
    )


def start_replay_dedup(
    feed: DataFrame, warehouse: Namespace, every: str | None = None
) -> StreamingQuery:
    """Append each distinct row of each source file to `deduplicated_orders` exactly once.

    Rows are deduplicated against the target table, so a file can be replayed after any delay.
    """
    table = warehouse["deduplicated_orders"]

    def append_new_rows(batch_df: DataFrame, mark: Mark) -> None:
        candidates = batch_df.withColumn("is_stored", lit(False))
        if table.exists():
            candidates = candidates.union(
                _read_rows_for_batch_files(table, batch_df).selectExpr("*", "true")
            )
        # Unlike an anti join, groupBy collapses duplicates map-side, before the shuffle.
        deduped_df = candidates.groupBy(*batch_df.columns).agg(
            expr("bool_or(is_stored) AS is_stored")
        )
        new_df = deduped_df.filter("NOT is_stored").drop("is_stored")
        table.append(new_df, partition_by="file_bucket", mark=mark)

    bucket_expr = f"pmod(xxhash64(_batch_id), {FILE_BUCKETS}) AS file_bucket"
    bucketed_df = feed.selectExpr("_batch_id", *ORDERS, bucket_expr)
    return start_foreach_batch(
        bucketed_df, warehouse, "replay_dedup", append_new_rows, every
    )


def _read_rows_for_batch_files(table: Table, batch_df: DataFrame) -> DataFrame:
    """Read existing rows for the source files in `batch_df`, scanning only their partitions."""
    file_hash = xxhash64("_batch_id").alias("_file")
    pruned_df = table.read(table.partitions_of(batch_df)).select("*", file_hash)
    return lookup_join(
        pruned_df, "_file", batch_df.select(file_hash).distinct(), how="left_semi"
    ).drop("_file")
