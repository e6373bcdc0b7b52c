"""Quality-gated runs: data is loaded only if the sources pass their contract checks."""

import json
import logging
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from martwright.contracts import (
    Contract,
    ContractViolation,
    NotNull,
    Report,
    Unique,
    run_checks,
)
from martwright.contracts.conformance import DeclaredSchemas
from martwright.contracts.freshness import Limits, build_freshness_check
from martwright.contracts.runner import CheckResult
from martwright.contracts.sales import MART_CONTRACT, MODEL_CONTRACT, SOURCE_CONTRACT
from martwright.functions import instant, total
from martwright.operators.combine import union_by_name
from martwright.operators.dedup import latest_per_key
from martwright.plans.build import MARTS
from martwright.plans.catalog import publish_staging
from martwright.plans.deliveries import (
    Archive,
    Delivery,
    load_delivery,
    read_once,
    split_by_run,
)
from martwright.session import run_concurrently, create_small_df
from martwright.sources.declared import open_sources
from martwright.sources.schemas import SCHEMAS, key_of
from martwright.sources.seeds import read_status_codes
from martwright.sources.tables import Namespace

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = """run_at timestamp_ntz, status string,
                    failed_source_checks bigint, failed_model_checks bigint,
                    history_rows bigint, dimension_rows bigint,
                    fact_rows bigint, fact_amount decimal(22,2)"""
# Extra columns logged per attempt, so that a rerun can return its outcome from the log alone.
ATTEMPT_SCHEMA = "attempt bigint, mart_writes bigint, results string"


@dataclass(frozen=True)
class Gate:
    """Data quality requirements for the sources. Stale data blocks only if `freshness` is set."""

    contract: Contract = field(default_factory=lambda: SOURCE_CONTRACT)
    freshness: Limits | None = None
    columns: DeclaredSchemas = field(default_factory=lambda: SCHEMAS)

    def check(self, delivery: Delivery) -> Report:
        freshness_checks = (
            [build_freshness_check("updated_at", delivery.run_at, self.freshness)]
            if self.freshness
            else []
        )
        contract = {
            table: [*checks, *freshness_checks]
            for table, checks in self.contract.items()
        }
        return run_checks(delivery.tables, contract, scan_once=list(contract))

    def admit(self, delivery: Delivery) -> Delivery:
        """Conform the delivery to load if checks pass. Schema changes raise `SchemaViolation`."""
        keys_checked = all(
            {NotNull(key_of(table)), Unique(key_of(table))}
            <= set(self.contract.get(table, ()))
            for table in delivery.tables
        )
        return replace(delivery.conformed(self.columns), keys_checked=keys_checked)


@dataclass(frozen=True)
class RunOutcome:
    """The result of a run. `model_checks` is None if failed source checks blocked the load."""

    run_at: datetime
    source_checks: Report
    model_checks: Report | None
    sizes: tuple

    @property
    def status(self) -> str:
        """One of 'blocked' (not loaded), 'failed' (loaded but failed a model check) or 'passed'."""
        if self.model_checks is None:
            return "blocked"
        return "failed" if self.model_checks.failed else "passed"

    @property
    def report(self) -> Report:
        return self.source_checks + (self.model_checks or Report())

    @property
    def log_entry(self) -> tuple:
        model_failures = (
            None if self.model_checks is None else len(self.model_checks.failed)
        )
        return (
            self.run_at,
            self.status,
            len(self.source_checks.failed),
            model_failures,
            *self.sizes,
        )

    def __str__(self) -> str:
        return f"The run at {self.run_at} is {self.status}: {self.report}"

    def enforce(self) -> None:
        """Raise `ContractViolation` unless the run passed."""
        if self.status != "passed":
            raise ContractViolation(str(self))


def run_warehouse(
    spark: SparkSession,
    source: str,
    target: str,
    run_at: datetime | None = None,
    *,
    gate: Gate = Gate(),
    schema: str | None = None,
    full_refresh: bool = False,
) -> list[RunOutcome]:
    """Load the sources at `source` into the warehouse at `target`, subject to the quality gate.

    With `run_at`, the raw tables are loaded as a single run at that time. Otherwise each archived
    delivery is a run, and `full_refresh` applies only to the last. If `schema` is set, the tables
    and staging views are then published to that SQL schema. Returns the outcomes from `run_gated`.
    """
    sources = open_sources(spark, source)
    warehouse = Namespace(spark, target, schema)
    if run_at is None:
        tables = map(sources.as_delivered, ("order_extracts", "customer_extracts"))
        archive = Archive(*tables)
        deliveries = archive.deliveries()
    else:
        deliveries = [
            Delivery(
                run_at, *map(sources.as_delivered, ("raw_orders", "raw_customers"))
            )
        ]
    status_codes = read_status_codes(sources)
    outcomes = []
    with ExitStack() as stack:
        if run_at is None:
            num_completed = sum(
                warehouse["run_log"].has(delivery.mark) for delivery in deliveries
            )
            pending_archive = stack.enter_context(
                split_by_run(archive, skip=num_completed)
            )
            deliveries = deliveries[:num_completed] + pending_archive.deliveries()
        for delivery in deliveries:
            refresh = full_refresh and delivery is deliveries[-1]
            should_run = refresh or not warehouse["run_log"].has(delivery.mark)
            with (
                read_once(delivery) if run_at is None and should_run else nullcontext()
            ):
                outcome = run_gated(
                    warehouse, delivery, status_codes, gate, full_refresh=refresh
                )
            outcomes.append(outcome)
    warehouse.publish()
    if sources.has("raw_orders") and sources.has("raw_customers"):
        publish_staging(sources, warehouse)
    return [outcome for outcome in outcomes if outcome]


def run_gated(
    warehouse: Namespace,
    delivery: Delivery,
    status_codes: DataFrame,
    gate: Gate = Gate(),
    *,
    full_refresh: bool = False,
) -> RunOutcome | None:
    """Validate one delivery, load it if it passes, check the models and log the outcome.

    A blocked run is revalidated on each attempt, so corrected data loads under the same `run_at`.
    Once this run or a later one has loaded, the logged outcome is returned instead, or None if this
    run was never attempted. `full_refresh` forces a run regardless of the log.
    """
    spark = warehouse.spark
    run_log = warehouse["run_log"]
    if run_log.has(delivery.mark) and not full_refresh:
        return _read_logged_outcome(
            warehouse, col("run_at") == instant(delivery.run_at)
        )
    conformed = gate.admit(delivery)
    source_checks = gate.check(delivery)
    if source_checks.failed:
        previous = _read_logged_outcome(
            warehouse, col("mart_writes") == _count_mart_writes(warehouse)
        )
        model_checks, stats = None, (
            previous.sizes if previous else get_warehouse_stats(warehouse)
        )
    else:
        run_concurrently(
            spark,
            lambda: load_delivery(warehouse, conformed, full_refresh=full_refresh),
            lambda: warehouse["order_status_codes"].replace(
                status_codes, mark=delivery.mark
            ),
        )
        model_checks, stats = run_concurrently(
            spark,
            lambda: _check_models(warehouse, conformed),
            lambda: get_warehouse_stats(warehouse),
        )
    outcome = RunOutcome(delivery.run_at, source_checks, model_checks, stats)
    mark = None if source_checks.failed or run_log.has(delivery.mark) else delivery.mark
    outcome.report.store(warehouse["check_reports"], delivery.run_at, mark)
    results = json.dumps(
        [report and report.results for report in (source_checks, model_checks)]
    )
    entry = (
        *outcome.log_entry,
        run_log.version,
        _count_mart_writes(warehouse),
        results,
    )
    run_log.append(
        create_small_df(spark, [entry], f"{RUN_LOG_SCHEMA}, {ATTEMPT_SCHEMA}"),
        mark=mark,
    )
    if outcome.status != "passed":
        log.warning("The run at %s is %s", outcome.run_at, outcome.status)
    return outcome


def read_run_log(warehouse: Namespace) -> DataFrame:
    """Return the latest attempt of each gated run, with the table statistics recorded after it."""
    run_log = warehouse["run_log"]
    empty_df = create_small_df(warehouse.spark, [], RUN_LOG_SCHEMA)
    if not run_log.exists():
        return empty_df
    return latest_per_key(run_log.read(), "run_at", "attempt").select(empty_df.columns)


def _read_logged_outcome(warehouse: Namespace, condition: Column) -> RunOutcome | None:
    """Return the outcome of the latest logged attempt that matches `condition`, if any."""
    run_log = warehouse["run_log"]
    entry = (
        run_log.exists()
        and run_log.read().filter(condition).orderBy(desc("attempt")).first()
    )
    if not entry:
        return None
    source_checks, model_checks = (
        (
            None
            if results is None
            else Report(tuple(CheckResult(*result) for result in results))
        )
        for results in json.loads(entry.results)
    )
    stats = entry.history_rows, entry.dimension_rows, entry.fact_rows, entry.fact_amount
    return RunOutcome(entry.run_at, source_checks, model_checks, stats)


def _count_mart_writes(warehouse: Namespace) -> int:
    return sum(warehouse[name].version for name in MARTS)


def _check_models(warehouse: Namespace, delivery: Delivery) -> Report:
    marts = {name: warehouse[name].read() for name in MART_CONTRACT}
    # The fact table is merge-on-read, and a single scan would prevent column pruning in that join.
    single_scan_models = MODEL_CONTRACT.keys() - {"fact_orders"}
    return run_checks(
        delivery.staged | marts, MODEL_CONTRACT, scan_once=single_scan_models
    )


def get_warehouse_stats(warehouse: Namespace) -> tuple:
    """Return the history, dimension and fact row counts, and the total order amount."""
    if not warehouse["fact_orders"].exists():
        return 0, 0, 0, 0
    combined_df = union_by_name(
        [
            warehouse["snap_customers"].read().selectExpr("1 AS version"),
            warehouse["dim_customers"].read().selectExpr("1 AS customer"),
            warehouse["fact_orders"].read().selectExpr("1 AS fact", "order_amount"),
        ]
    )
    counts = [count(name) for name in ("version", "customer", "fact")]
    return tuple(combined_df.agg(*counts, total("order_amount")).first())
