"""The command line. A command ends with status 1 if the data broke a contract."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from martwright.contracts import ContractViolation, run_checks
from martwright.contracts.declarations import load_contract
from martwright.contracts.freshness import Limits, enforce_freshness, freshness
from martwright.contracts.runner import get_referenced_tables
from martwright.contracts.sales import CONTRACTS_BY_LAYER, SOURCE_CONTRACT
from martwright.operators.combine import union_labelled
from martwright.plans import build, maintenance
from martwright.plans.deliveries import Archive, Delivery, restore_warehouse
from martwright.plans.gate import Gate, run_warehouse
from martwright.session import build_session
from martwright.sources import environments
from martwright.sources.csv_files import DROP_TABLES
from martwright.sources.csv_load import load_drops
from martwright.sources.declared import open_sources
from martwright.sources.generators import DAYS
from martwright.sources.schemas import STATUS_CODES
from martwright.sources.seeds import load_seed
from martwright.sources.tables import MissingTableError, Namespace
from martwright.streaming.batches import await_streams
from martwright.streaming.csv_ingest import start_csv_ingest
from martwright.streaming.jobs import JOBS, start_job

QUERY_MODULES = (
    "sources.queries",
    "models.queries",
    "contracts.queries",
    "plans.queries",
    "plans.history_queries",
    "reports.queries",
    "learning.queries",
    "streaming.queries",
)

OPTIONS = {
    "--source": {
        "required": True,
        "help": "folder of the source tables, or catalog:<schema>",
    },
    "--target": {"required": True, "help": "location of the tables to write"},
    "--drops": {"required": True, "help": "folder of CSV files named T/T_*.csv"},
    "--schema": {"help": "catalog schema to publish the tables in"},
    "--at": {
        "type": datetime.fromisoformat,
        "help": "time of the run (default: now, in UTC)",
    },
    "--contract": {
        "type": load_contract,
        "default": SOURCE_CONTRACT,
        "help": "TOML file with a source contract to use instead of the built-in one",
    },
    "--every": {"help": "keep running with this interval, such as '5 minutes'"},
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that takes just a session and a source folder, by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(
            import_module(f"martwright.{module}"), callable
        )
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_target_namespace(spark: SparkSession, args: argparse.Namespace) -> Namespace:
    return Namespace(spark, args.target, getattr(args, "schema", None))


def _show(rows: DataFrame) -> None:
    rows.show(100, truncate=60)


def _generate(spark, args) -> None:
    """Fill a raw namespace with synthetic tables that keep the contract."""
    sizes = {
        n: getattr(args, n)
        for n in ("customers", "orders", "products", "customer_days")
    }
    print(
        environments.generate_environment(_get_target_namespace(spark, args), **sizes)
    )


def _load_csv(spark, args) -> None:
    """Replace the raw tables with a folder of CSV drops."""
    _show(load_drops(args.drops, _get_target_namespace(spark, args)))


def _seed(spark, args) -> None:
    """Load the status lookup from a CSV file."""
    target = _get_target_namespace(spark, args)
    _show(load_seed(target["order_status_codes"], args.file, STATUS_CODES))
    target.publish("order_status_codes")


def _subset(spark, args) -> None:
    """Copy a small, consistent part of the raw tables."""
    environments.copy_customer_subset(
        open_sources(spark, args.source),
        _get_target_namespace(spark, args),
        args.prefix,
    )


def _check(spark, args) -> None:
    """Run the checks of one or more layers."""
    sources = open_sources(spark, args.source)
    tables = {
        name: sources.as_delivered(name)
        for name in get_referenced_tables(args.contract)
    }
    if "staging" in args.layers:
        tables |= Delivery.of_sources(sources, args.at).staged
    if "marts" in args.layers:
        if not args.warehouse:
            raise MissingTableError("Checking the marts needs --warehouse")
        tables |= {
            name: Namespace(spark, args.warehouse)[name].read()
            for name in CONTRACTS_BY_LAYER["marts"]
        }
    layers = {**CONTRACTS_BY_LAYER, "source": args.contract}
    report = run_checks(
        tables, {t: c for layer in args.layers for t, c in layers[layer].items()}
    )
    report.enforce()
    print(report)


def _freshness(spark, args) -> None:
    """Grade how stale sources are."""
    limits = Limits(timedelta(hours=args.warn_hours), timedelta(hours=args.error_hours))
    tables = open_sources(spark, args.source).read_all(*args.tables)
    ages = {
        name: freshness(rows, args.column, args.at, limits)
        for name, rows in tables.items()
    }
    _show(union_labelled(ages))
    enforce_freshness(union_labelled(ages))


def _run(spark, args) -> None:
    """Load the sources incrementally, unless they break their contract."""
    outcomes = run_warehouse(
        spark,
        args.source,
        args.target,
        None if args.archive else args.at,
        gate=Gate(args.contract, Limits() if args.require_fresh else None),
        schema=args.schema,
        full_refresh=args.full_refresh,
    )
    print(*outcomes or ["The warehouse already holds a later run"], sep="\n")
    if unsuccessful := [outcome for outcome in outcomes if outcome.status != "passed"]:
        raise ContractViolation(
            f"{len(unsuccessful)} of {len(outcomes)} runs did not pass"
        )


def _build(spark, args) -> None:
    """Build the models, all or some, and then report failing checks."""
    sources = open_sources(spark, args.source)
    warehouse = _get_target_namespace(spark, args)
    if args.changed:
        built = build.rebuild_changed(sources, warehouse, args.changed, args.at)
    elif args.from_landing:
        built = build.build_from_landing(sources, warehouse, args.at)
    elif args.products:
        built = build.build_line_fact(sources, warehouse, args.at)
    else:
        built = build.build_warehouse(sources, warehouse, args.at)
    print("Built", ", ".join(built.models))
    built.report.enforce()
    print(built.report)


def _restore(spark, args) -> None:
    """Rebuild history, dimension and fact from the archived extracts, in one pass."""
    warehouse = _get_target_namespace(spark, args)
    restore_warehouse(warehouse, Archive.of_sources(open_sources(spark, args.source)))
    warehouse.publish()


def _drift(spark, args) -> None:
    """Count the orders on which the fact differs from a full refresh."""
    delivery = Delivery.of_sources(open_sources(spark, args.source), args.at)
    drift = maintenance.find_fact_drift(_get_target_namespace(spark, args), delivery)
    _show(
        drift.groupBy("difference", "changed_columns")
        .count()
        .orderBy("count", ascending=False)
    )


def _backfill(spark, args) -> None:
    """Reload a range of order dates into the fact."""
    warehouse = _get_target_namespace(spark, args)
    delivery = Delivery.of_sources(open_sources(spark, args.source), args.at)
    maintenance.backfill_orders(
        warehouse, delivery, args.first_day, args.last_day, args.at
    )
    warehouse.publish("fact_orders")


def _repair_keys(spark, args) -> None:
    """Key the orders of customers who arrived late."""
    warehouse = _get_target_namespace(spark, args)
    _show(maintenance.repair_customer_keys(warehouse).groupBy("outcome").count())
    warehouse.publish("fact_orders")


def _compact(spark, args) -> None:
    """Merge the small files of stored tables, and list the folders that they no longer need."""
    warehouse = _get_target_namespace(spark, args)
    for name in args.tables or warehouse.table_names():
        warehouse.existing(name).compact()
        for folder in warehouse[name].unused_folders():
            print(folder)
    warehouse.publish()


def _stream(spark, args) -> None:
    """Keep tables current from the landing feeds."""
    sources = open_sources(spark, args.source)
    warehouse = _get_target_namespace(spark, args)
    options = {"every": args.every, "bytes_per_batch": args.batch_bytes}
    await_streams(
        [start_job(name, sources, warehouse, **options) for name in args.names]
    )


def _ingest(spark, args) -> None:
    """Append each new CSV drop of a table to its landing table."""
    landing = _get_target_namespace(spark, args)
    await_streams(start_csv_ingest(args.drops, args.table, landing, every=args.every))


def _query(spark, args) -> None:
    """Run a ready-made job, and show its first rows or store them all."""
    rows = discover_queries()[args.name](spark, args.source)
    if args.target:
        _get_target_namespace(spark, args)[args.name].replace(rows)
    else:
        _show(rows)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, or local)"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *options: str) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        for option in options:
            added.add_argument(option, **OPTIONS[option])
        added.set_defaults(job=job, at=datetime.now(UTC).replace(tzinfo=None))
        return added

    warehouse_options = ("--source", "--target", "--schema", "--at")

    generate = command(_generate, "--target", "--schema")
    for table, size in (("customers", 20), ("orders", 50), ("products", 10)):
        generate.add_argument(f"--{table}", type=int, default=size)
    generate.add_argument(
        "--customer-days", type=int, default=DAYS, help="spread of their updates"
    )
    command(_load_csv, "--drops", "--target", "--schema")
    command(_seed, "--target", "--schema").add_argument("file")
    subset = command(_subset, "--source", "--target", "--schema")
    subset.add_argument(
        "--prefix", default="0", help="each hex digit keeps one customer in 16"
    )

    check = command(_check, "--source", "--contract")
    check.add_argument(
        "--layers", nargs="+", choices=CONTRACTS_BY_LAYER, default=["source"]
    )
    check.add_argument("--warehouse", help="location of the marts")
    stale = command(_freshness, "--source", "--at")
    stale.add_argument("--tables", nargs="+", default=list(SOURCE_CONTRACT))
    stale.add_argument("--column", default="updated_at")
    stale.add_argument("--warn-hours", type=float, default=25)
    stale.add_argument("--error-hours", type=float, default=49)

    run = command(_run, *warehouse_options, "--contract")
    run.add_argument(
        "--archive", action="store_true", help="run each archived extract instead"
    )
    run.add_argument(
        "--full-refresh", action="store_true", help="replace the fact as a whole"
    )
    run.add_argument(
        "--require-fresh", action="store_true", help="also block on stale sources"
    )
    part = command(_build, *warehouse_options).add_mutually_exclusive_group()
    part.add_argument(
        "--changed", nargs="+", choices=build.MODELS, help="and their dependants"
    )
    part.add_argument(
        "--from-landing", action="store_true", help="read the all-string feeds"
    )
    part.add_argument(
        "--products", action="store_true", help="product dimension and line fact"
    )
    command(_restore, "--source", "--target", "--schema")
    command(_drift, "--source", "--target")
    backfill = command(_backfill, *warehouse_options)
    backfill.add_argument("first_day", type=date.fromisoformat)
    backfill.add_argument("last_day", type=date.fromisoformat)
    command(_repair_keys, "--target", "--schema")
    command(_compact, "--target", "--schema").add_argument(
        "tables", nargs="*", help="default: all"
    )

    command(_ingest, "--drops", "--target", "--every").add_argument(
        "table", choices=DROP_TABLES
    )
    stream = command(_stream, "--source", "--target", "--every")
    stream.add_argument("names", nargs="+", choices=JOBS)
    stream.add_argument(
        "--batch-bytes", type=int, help="most bytes of a feed to take per batch"
    )
    query = command(_query, "--source")
    jobs = sorted(discover_queries())
    query.add_argument("name", choices=jobs, metavar="name", help="%(choices)s")
    query.add_argument(
        "--target", help="location to store the result in, under the job's name"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.job(SparkSession.getActiveSession() or build_session(args.master), args)
    except ContractViolation as violation:
        print(violation, file=sys.stderr)
        return 1
    except (MissingTableError, FileNotFoundError) as missing:
        print(missing, file=sys.stderr)
        return 2
    return 0
