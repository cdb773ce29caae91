"""Load, update, check and query a marketplace warehouse.

A command exits with status 1 on an error, or if the data fails validation.
"""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallhouse.index import REPORTS, TRIALS
from stallhouse.model.catalog import Model, open_model
from stallhouse.plans import (
    build,
    deliveries,
    history,
    raw_load,
    sales_refresh,
    star_load,
    upserts,
)
from stallhouse.plans.catch_up import run_incremental_load, reload_sellers
from stallhouse.plans.surrogate_keys import assign_customer_keys
from stallhouse.quality import checks, gate
from stallhouse.quality.restatements import find_restatements
from stallhouse.reporting.measures import PAGES, View
from stallhouse.session import build_session, materialize
from stallhouse.sources.extracts import MANIFEST, read_extract, write_extract
from stallhouse.sources.parquet import SourceFolder
from stallhouse.sources.records import read_delivery
from stallhouse.storage import upkeep
from stallhouse.storage.audit import read_run_log
from stallhouse.storage.views import create_views
from stallhouse.storage.warehouse import Warehouse
from stallhouse.streaming import jobs

Arguments = argparse.Namespace

_STEPS = {
    step.name.removeprefix("build_"): step for step in (*build.STEPS, build.SALES_CUBE)
}
_FEEDS = {"products": history.PRODUCT_FEED, "sellers": history.SELLER_FEED}

_DELIVERY_JOBS = {
    "append": deliveries.load_with_rejects,
    "append-strictly": deliveries.load_strictly,
    "merge": upserts.upsert_raw,
    "merge-orders": upserts.upsert_orders,
    "refresh-sales": sales_refresh.refresh_sales_mart,
    "reload-sellers": reload_sellers,
    "key-customers": assign_customer_keys,
}

# Each streaming job, and the source tables that it reads as streams.
_STREAMS = {
    "ingest": (jobs.ingest_records, ["landing_records"]),
    "daily-sales": (jobs.track_daily_sales, ["raw_order_items"]),
    "delivery-status": (jobs.track_delivery_status, ["landing_records"]),
    "alerts": (jobs.raise_alerts, ["raw_orders", "raw_reviews"]),
    "product-history": (jobs.track_products, ["product_updates"]),
    "seller-history": (jobs.track_sellers, ["seller_updates"]),
}


def _output_result(df: DataFrame, args: Arguments) -> None:
    if args.out is None:
        df.show(args.rows, truncate=False)
    elif args.out.endswith(".csv"):
        write_extract(df, args.out)
    else:
        df.write.parquet(args.out)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild everything from the nine CSV extracts: raw, staging, star schema and marts."""
    build.full_refresh(
        spark, args.source, args.warehouse, MANIFEST | dict(args.file), args.as_of
    )


def _load_raw(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the raw layer from the nine CSV extracts, unless any is missing or invalid."""
    raw_load.load_raw_csv(
        spark, args.source, args.warehouse, MANIFEST | dict(args.file)
    )


def _link_raw(spark: SparkSession, args: Arguments) -> None:
    """Use a folder of Parquet source tables as the raw layer, without copying them."""
    raw_load.link_raw_layer(Warehouse(spark, args.warehouse), args.source)


def _build(spark: SparkSession, args: Arguments) -> None:
    """Build the layers downstream of raw: the given steps, or all but the cube by default."""
    steps = [step for name, step in _STEPS.items() if name in args.step]
    build.build(Warehouse(spark, args.warehouse), steps or build.STEPS)


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Run only the build steps that are incomplete after an interruption, or stale due to new rows."""
    build.resume(Warehouse(spark, args.warehouse))


def _deliver(spark: SparkSession, args: Arguments) -> bool:
    """Ingest one batch: a folder of CSV files such as orders.csv or orders_002.csv."""
    records = materialize(read_delivery(spark, args.source, args.date))
    result = _DELIVERY_JOBS[args.job](Warehouse(spark, args.warehouse), records)
    return args.job != "append-strictly" or all(
        run.status == "SUCCESS" for run in result
    )


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Merge one batch, rebuild stale tables, and show the restated mart rows."""
    warehouse = Warehouse(spark, args.warehouse)
    previous_snapshot = warehouse.snapshot()
    run_incremental_load(
        warehouse, materialize(read_delivery(spark, args.source, args.date))
    )
    _output_result(
        find_restatements(Model(previous_snapshot), warehouse.snapshot()), args
    )


def _merge_updates(spark: SparkSession, args: Arguments) -> None:
    """Add SCD Type 2 versions to a dimension from the update feed in a folder of source tables."""
    feed = _FEEDS[args.dimension]
    updates = SourceFolder(spark, args.source)[feed.name]
    history.update_history(Warehouse(spark, args.warehouse), feed, updates)


def _merge_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Add SCD Type 2 versions to a dimension from a full CSV snapshot."""
    snapshot = read_extract(spark, args.source, f"raw_{args.dimension}").drop(
        "source_file"
    )
    warehouse = Warehouse(spark, args.warehouse)
    history.merge_snapshot(
        warehouse, _FEEDS[args.dimension], materialize(snapshot), args.date
    )


def _correct_products(spark: SparkSession, args: Arguments) -> None:
    """Overwrite untracked product attributes (SCD Type 1) from the update feed."""
    updates = SourceFolder(spark, args.source)[history.PRODUCT_FEED.name]
    history.correct_products(Warehouse(spark, args.warehouse), updates)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over a folder of Parquet source tables, resuming from its checkpoint."""
    start_query, table_names = _STREAMS[args.stream]
    streams = map(SourceFolder(spark, args.source).stream, table_names)
    start_query(
        Warehouse(spark, args.warehouse), *streams, every=args.every
    ).awaitTermination()


def _check(spark: SparkSession, args: Arguments) -> None:
    """Run data quality checks on all layers, and log the results to the audit layer."""
    _output_result(checks.log_results(Warehouse(spark, args.warehouse)), args)


def _gate(spark: SparkSession, args: Arguments) -> bool:
    """Build the star schema only if no staged row violates a key constraint; nothing is quarantined."""
    report = gate.publish_if_valid(Warehouse(spark, args.warehouse))
    _output_result(report, args)
    return report.first().can_publish


def _verify(spark: SparkSession, args: Arguments) -> None:
    """Verify the not-null, unique and foreign key constraints of the published star schema."""
    star_load.verify_star(Warehouse(spark, args.warehouse).snapshot())


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a report over a warehouse or a folder of Parquet source tables."""
    _output_result(REPORTS[args.report](spark, args.folder), args)


def _slice(spark: SparkSession, args: Arguments) -> None:
    """Compute a dashboard page's measures with optional slicers, grouping and drill levels."""
    slicers = {column: values.split(",") for column, values in args.where}
    view = View(args.page, args.by, slicers, drill=args.drill)
    _output_result(view.table(open_model(spark, args.folder)), args)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL over the published tables and the run log, `audit_runs`."""
    create_views(Warehouse(spark, args.warehouse))
    _output_result(spark.sql(args.statement), args)


def _trial(spark: SparkSession, args: Arguments) -> None:
    """Dry-run a load job on Parquet source tables in temporary storage, and show its output."""
    _output_result(TRIALS[args.trial](spark, args.source), args)


def _runs(spark: SparkSession, args: Arguments) -> None:
    """Show the run log, newest first."""
    _output_result(
        read_run_log(Warehouse(spark, args.warehouse)).orderBy(
            "started_at", ascending=False
        ),
        args,
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact each table's small files, then list the paths that are no longer in use."""
    warehouse = Warehouse(spark, args.warehouse)
    upkeep.compact(warehouse)
    print(*upkeep.find_unused_paths(warehouse), sep="\n")


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _key_value_option(metavar: str, text: str) -> dict:
    return {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": metavar,
        "help": text,
    }


_ARGUMENTS = {
    "warehouse": {
        "help": "the warehouse folder, on any file system that Spark can write"
    },
    "source": {"help": "where the input lies"},
    "folder": {"help": "a warehouse, or a folder of Parquet source tables"},
    "date": {"type": date.fromisoformat, "help": "the day of the input, as YYYY-MM-DD"},
    "dimension": {"choices": _FEEDS},
    "job": {"choices": _DELIVERY_JOBS},
    "stream": {"choices": _STREAMS},
    "page": {"choices": PAGES},
    "report": {
        "choices": REPORTS,
        "metavar": "report",
        "help": "one of those listed below",
    },
    "trial": {"choices": TRIALS, "metavar": "job", "help": "one of those listed below"},
    "statement": {"help": "a SELECT statement"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day of the extracts, if not today",
    },
    "--conf": _key_value_option("KEY=VALUE", "a Spark setting"),
    "--file": _key_value_option(
        "TABLE=NAME", "another name or pattern, as in raw_orders=sales.csv"
    ),
    "--where": _key_value_option("COLUMN=A,B", "a slicer"),
    "--by": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "what to group by",
    },
    "--drill": {"action": "store_true", "help": "also show each coarser level of --by"},
    "--step": {"choices": _STEPS, "action": "append", "default": []},
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--out": {
        "help": "write all rows to this new folder: CSV if it ends in .csv, else Parquet"
    },
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to print without --out",
    },
}

_COMMANDS: dict[Callable[[SparkSession, Arguments], bool | None], str] = {
    _refresh: "source warehouse --file --as-of",
    _load_raw: "source warehouse --file",
    _link_raw: "source warehouse",
    _build: "warehouse --step",
    _resume: "warehouse",
    _deliver: "job source date warehouse",
    _catch_up: "source date warehouse --out --rows",
    _merge_updates: "dimension source warehouse",
    _merge_snapshot: "dimension source date warehouse",
    _correct_products: "source warehouse",
    _stream: "stream source warehouse --every",
    _check: "warehouse --out --rows",
    _gate: "warehouse --out --rows",
    _verify: "warehouse",
    _report: "report folder --out --rows",
    _slice: "page folder --by --where --drill --out --rows",
    _sql: "warehouse statement --out --rows",
    _trial: "trial source --out --rows",
    _runs: "warehouse --out --rows",
    _compact: "warehouse",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stallhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, argument_names in _COMMANDS.items():
        queries = {_report: REPORTS, _trial: TRIALS}.get(handler, {})
        epilog_lines = [
            f"{name:30}{query.__doc__.splitlines()[0]}"
            for name, query in queries.items()
        ]
        subparser = subparsers.add_parser(
            handler.__name__.strip("_").replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            epilog="\n".join(epilog_lines),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for name in (*argument_names.split(), "--conf"):
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in a new session unless one is given, and return the exit status."""
    args = _build_parser().parse_args(argv)
    succeeded = args.run(spark or build_session(dict(args.conf)), args)
    return 1 if succeeded is False else 0
