"""Streaming job definitions for the sales warehouse and their sources."""

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from martwright.sources.declared import Sources
from martwright.sources.schemas import LANDING_TABLES
from martwright.sources.tables import Namespace
from martwright.streaming import customers, monitors, orders
from martwright.streaming.batches import create_stream_session

# Job name -> target table.
JOBS = {
    "fact": "live_fact_orders",
    "history": "live_customer_history",
    "revenue": "live_daily_revenue",
    "milestones": "order_milestones",
    "dedup": "deduplicated_orders",
    "violations": "daily_violations",
    "gaps": "freshness_gaps",
}


def start_job(
    name: str,
    sources: Sources,
    warehouse: Namespace,
    *,
    every: str | None = None,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start or resume one of `JOBS`. Without `every`, it processes available data and stops."""
    is_stateful = name in ("violations", "gaps")
    session = create_stream_session(
        sources.spark, monitors.STATE_PARTITIONS if is_stateful else None
    )
    read_feed = partial(
        type(sources)(session, sources.root).stream, bytes_per_batch=bytes_per_batch
    )
    match name:
        case "fact":
            customers_df = sources.read("raw_customers")
            return orders.start_fact_merge(
                read_feed("bronze_orders"), customers_df, warehouse, every
            )
        case "history":
            return customers.start_customer_history(
                read_feed("bronze_customers"), warehouse, every
            )
        case "revenue":
            return orders.start_daily_revenue(
                read_feed("bronze_orders"), warehouse, every
            )
        case "milestones":
            return orders.start_milestones(read_feed("bronze_orders"), warehouse, every)
        case "dedup":
            return orders.start_replay_dedup(
                read_feed("bronze_orders"), warehouse, every
            )
        case "violations":
            return monitors.start_contract_monitor(
                read_feed("bronze_orders"), warehouse, every=every
            )
        case "gaps":
            feeds = {table: read_feed(table) for table in LANDING_TABLES}
            return monitors.start_freshness_gaps(feeds, warehouse, every=every)
    raise ValueError(f"Unknown stream {name}; choose from {list(JOBS)}")
