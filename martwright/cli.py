"""The command line. A command exits with 1 if it was refused or found a failure, else with 0."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs import Job, get_all_jobs
from martwright.operators.landing import GapInLoad
from martwright.operators.run_log import ERROR_STATUSES
from martwright.operators.suites import row_counts
from martwright.plans.builds.datasets import PARENTS
from martwright.plans.builds.full import warehouse_full_build
from martwright.plans.builds.gated import warehouse_gated_build
from martwright.plans.builds.nightly import (
    DayOutOfOrder,
    run_checked_nightly,
    run_nightly,
)
from martwright.plans.builds.trial import run_trial_build
from martwright.plans.calendar import FIRST_DATE, TODAY
from martwright.plans.incremental.last_images import IncrementalShop
from martwright.plans.loading.appended import AppendLoader
from martwright.plans.loading.customers import get_customer_changes, customer_loader
from martwright.plans.loading.database import extract_raw_tables
from martwright.plans.loading.lookups import load_lookups
from martwright.plans.loading.orders import order_loader
from martwright.plans.marts.events import event_batches
from martwright.plans.quality.operations import source_freshness
from martwright.plans.quality.suites import (
    check_stored_marts,
    mart_check_suite,
    staging_check_suite,
)
from martwright.plans.shop import Shop
from martwright.plans.staging.datasets import STAGING, staging_view
from martwright.plans.warehouse import Warehouse
from martwright.session import build_session
from martwright.sources.database import Database
from martwright.sources.scratch import materialize
from martwright.streaming.files import CannotFollow

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, Namespace], bool]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, in the given session or a new one, and return the exit status."""
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("martwright").setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        for name, job in sorted(get_all_jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        return (
            0 if options.command(spark or build_session(options.master), options) else 1
        )
    except (CannotFollow, DayOutOfOrder, GapInLoad) as refusal:
        log.error("%s", refusal)
        return 1


def build(spark: SparkSession, options: Namespace) -> bool:
    """Build the warehouse, or finish a build that stopped."""
    totals = warehouse_full_build(
        spark,
        options.source,
        options.target,
        today=options.today,
        select=options.select,
        resume=not options.start_over,
        environment=options.environment,
        begin=options.begin,
        lookup_methods=options.lookup_methods,
    )
    return _show(totals)


def gated_build(spark: SparkSession, options: Namespace) -> bool:
    """Build and check each dataset, skipping whatever is made from a failed one."""
    outcomes = warehouse_gated_build(
        spark,
        options.source,
        options.target,
        today=options.today,
        select=options.select,
        retry=options.retry,
        environment=options.environment,
        begin=options.begin,
    )
    return _show_check_report(outcomes)


def nightly(spark: SparkSession, options: Namespace) -> bool:
    """Update facts, histories and the rollup after one load day."""
    run_nightly(*_nightly_run_args(spark, options))
    return True


def checked_nightly(spark: SparkSession, options: Namespace) -> bool:
    """Update and check all marts after one load day, skipping what is made from a failed one."""
    return _show_check_report(
        run_checked_nightly(*_nightly_run_args(spark, options), dict(options.severity))
    )


def try_change(spark: SparkSession, options: Namespace) -> bool:
    """Build changed datasets and their descendants in the target, and compare with production."""
    report = run_trial_build(
        Shop(spark, options.source),
        Warehouse(spark, options.production),
        Warehouse(spark, options.target),
        {name: partial(spark.sql, query) for name, query in options.define},
        options.today,
        options.begin,
        lookup_methods=not options.standard_methods,
    )
    return _show_check_report(report)


def events(spark: SparkSession, options: Namespace) -> bool:
    """Update the event fact: today and the lookback, or every date that is not stored yet."""
    batches = event_batches(Warehouse(spark, options.target))
    shop = Shop(spark, options.source)
    if options.unfinished:
        return not batches.build_unfinished(shop.events, options.begin, options.today)
    batches.run(shop.events, options.begin, options.today, options.lookback)
    return True


def backfill(spark: SparkSession, options: Namespace) -> bool:
    """Replace a range of dates in the event fact."""
    batches = event_batches(Warehouse(spark, options.target))
    batches.backfill(Shop(spark, options.source).events, options.start, options.end)
    return True


def load(spark: SparkSession, options: Namespace) -> bool:
    """Land daily deliveries of orders, of customers, or of lines, payments and events."""
    shop = Shop(spark, options.source)
    warehouse = Warehouse(spark, options.target)
    if options.feed == "orders":
        loader = order_loader(warehouse)
        feed = [shop.raw("order_syncs")]
    elif options.feed == "customers":
        loader = customer_loader(warehouse)
        feed = [get_customer_changes(shop)]
    else:
        loader = AppendLoader(shop, warehouse, options.begin)
        feed = []
    if options.day is None:
        loader.load_through(*feed, options.through)
    else:
        loader.load_day(*feed, options.day)
    return True


def lookups(spark: SparkSession, options: Namespace) -> bool:
    """Load the lookups from the CSV files in the source folder, and check their codes."""
    return not load_lookups(Warehouse(spark, options.target), options.source)


def extract(spark: SparkSession, options: Namespace) -> bool:
    """Copy the raw tables out of a database. The target can then be the source of a build."""
    lines = options.properties.read_text().splitlines() if options.properties else []
    properties = dict(_name_and_value(line) for line in lines if "=" in line)
    database = Database(options.url, options.schema, properties)
    return _show(extract_raw_tables(Warehouse(spark, options.target), database))


def check(spark: SparkSession, options: Namespace) -> bool:
    """Run all checks of one layer. Warnings don't fail the command."""
    suites = {
        "staging": lambda: staging_check_suite(spark, options.source, options.target),
        "marts": lambda: mart_check_suite(
            spark, options.source, options.begin, options.today
        ),
        "stored-marts": lambda: check_stored_marts(Warehouse(spark, options.target)),
    }
    return _show_check_report(materialize(suites[options.layer](), "report"))


def freshness(spark: SparkSession, options: Namespace) -> bool:
    """Report how old each source is. Warnings don't fail the command."""
    return _show_check_report(
        source_freshness(spark, options.source, options.target, [options.now])
    )


def run(spark: SparkSession, options: Namespace) -> bool:
    """Run any job by name, and show its result or write it as Parquet."""
    job = get_all_jobs()[options.job]
    settings = dict(options.set) | (
        {"target": options.target} if options.target else {}
    )
    return _output_result(
        job(spark, options.source, **_parse_settings(job, settings)), options.output
    )


def sql(spark: SparkSession, options: Namespace) -> bool:
    """Query the stored tables by name; with a source, the staging views too."""
    Warehouse(spark, options.target).expose()
    if options.source:
        for name in STAGING:
            staging_view(spark, options.source, name)
    return _output_result(spark.sql(options.query), options.output)


def tables(spark: SparkSession, options: Namespace) -> bool:
    """List the stored tables with their rows, or the folders that they no longer use."""
    stored = Warehouse(spark, options.target).tables()
    if options.unused_folders:
        print(
            *(folder for table in stored.values() for folder in table.unused_folders()),
            sep="\n",
        )
    elif stored:
        _show(row_counts({name: table.read() for name, table in stored.items()}))
    return True


def compact(spark: SparkSession, options: Namespace) -> bool:
    """Merge the small files of tables that are often appended to. Pause their writers first."""
    for name in options.table:
        Warehouse(spark, options.target).table(name).compact()
    return True


def _nightly_run_args(spark: SparkSession, options: Namespace) -> tuple:
    """The arguments that both nightly runs begin with."""
    warehouse = Warehouse(spark, options.target, options.environment)
    if options.current:
        shop = Shop(spark, options.source)
    else:
        reread = options.reread or options.full_refresh
        shop = IncrementalShop(warehouse, options.source, options.day, reread)
    return warehouse, shop, options.day, options.full_refresh, options.begin


def _output_result(rows: DataFrame, output: str | None) -> bool:
    if output is None:
        return _show(rows)
    rows.write.parquet(output)
    return True


def _show(rows: DataFrame) -> bool:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)
    return True


def _show_check_report(report: DataFrame) -> bool:
    _show(report.orderBy(*report.columns))
    return report.filter(F.col("status").isin(*ERROR_STATUSES)).isEmpty()


def _name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name.strip(), value.strip()


def _parse_settings(job: Job, settings: dict[str, str]) -> dict[str, Any]:
    """Read each setting as the type of its default: lists with commas, durations in seconds."""

    def typed(text: str, default: Any) -> Any:
        match default:
            case tuple():
                return tuple(
                    typed(part, default[0]) for part in text.split(",") if part
                )
            case bool():
                return {"true": True, "false": False}[text.lower()]
            case date():
                return type(default).fromisoformat(text)
            case timedelta():
                return timedelta(seconds=float(text))
            case int() | float():
                return type(default)(text)
        return text

    parameters = inspect.signature(job).parameters
    if unknown := sorted(set(settings) - set(parameters)):
        raise SystemExit(f"{job.__name__} takes no {', '.join(unknown)}")
    return {
        name: typed(text, parameters[name].default) for name, text in settings.items()
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="martwright", description=__doc__)
    parser.add_argument("--master", help="the Spark master; by default the launcher's")
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help="List the jobs that 'run' knows.").set_defaults(
        command=None
    )

    def add(
        command: Command, source: bool = True, needs_target: bool = True
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        about = command.__doc__
        added = commands.add_parser(name, help=about, description=about)
        added.set_defaults(command=command)
        if source:
            added.add_argument(
                "--source", required=True, help="the folder of the shop's tables"
            )
        added.add_argument(
            "--target", required=needs_target, help="the warehouse folder"
        )
        return added

    plain = add(build)
    gated = add(gated_build)
    trial = add(try_change)
    night = add(nightly)
    checked_night = add(checked_nightly)
    for each in (plain, gated):
        each.add_argument("--select", nargs="+", choices=PARENTS, metavar="DATASET")
    for each in (plain, gated, night, checked_night):
        each.add_argument(
            "--environment", default="dev", help="its name in the run log"
        )
    plain.add_argument(
        "--start-over", action="store_true", help="don't resume a stopped build"
    )
    plain.add_argument(
        "--lookup-methods", action="store_true", help="pivot by the lookup"
    )
    gated.add_argument(
        "--retry", action="store_true", help="redo only what wasn't found good"
    )
    for each in (night, checked_night):
        each.add_argument(
            "--day", type=int, required=True, help="the load day, counted from 1"
        )
        each.add_argument(
            "--full-refresh", action="store_true", help="rebuild both facts"
        )
        each.add_argument(
            "--current", action="store_true", help="read raw tables, not the feeds"
        )
        each.add_argument(
            "--reread", action="store_true", help="earlier feed days were corrected"
        )
    pairs = {"type": _name_and_value, "nargs": "+", "default": []}
    checked_night.add_argument("--severity", metavar="CHECKS=warn|error", **pairs)
    trial.add_argument(
        "--production", required=True, help="the warehouse to borrow from"
    )
    trial.add_argument("--define", metavar="DATASET=SQL", required=True, **pairs)
    trial.add_argument(
        "--standard-methods", action="store_true", help="pivot as 'build' does"
    )

    event_fact = add(events)
    event_fact.add_argument(
        "--lookback", type=int, default=1, help="earlier days to redo"
    )
    event_fact.add_argument(
        "--unfinished", action="store_true", help="build the missing dates"
    )

    added = add(backfill)
    added.add_argument(
        "--start", type=date.fromisoformat, required=True, help="included"
    )
    added.add_argument("--end", type=date.fromisoformat, required=True, help="excluded")

    loading = add(load)
    loading.add_argument("feed", choices=["orders", "customers", "activity"])
    days = loading.add_mutually_exclusive_group(required=True)
    days.add_argument(
        "--through", type=int, help="load every missing day up to this one"
    )
    days.add_argument("--day", type=int, help="load, or reload, exactly this day")

    add(lookups)

    added = add(extract, source=False)
    added.add_argument("--url", required=True, help="a JDBC address")
    added.add_argument("--schema", help="the database schema that holds the raw tables")
    added.add_argument(
        "--properties", type=Path, help="a file of name=value JDBC options"
    )

    checking = add(check)
    checking.add_argument("layer", choices=["staging", "marts", "stored-marts"])
    checking.add_argument("--today", type=date.fromisoformat, default=TODAY)
    add(freshness).add_argument(
        "--now", type=datetime.fromisoformat, default=datetime.now(UTC)
    )

    for each in (plain, gated, trial, event_fact):
        each.add_argument("--today", type=date.fromisoformat, required=True)
    for each in (
        plain,
        gated,
        trial,
        event_fact,
        night,
        checked_night,
        loading,
        checking,
    ):
        about = "the first date of the event fact"
        each.add_argument(
            "--begin", type=date.fromisoformat, default=FIRST_DATE, help=about
        )

    any_job = add(run, needs_target=False)
    query = add(sql, source=False)
    any_job.add_argument("job", choices=get_all_jobs(), metavar="job")
    any_job.add_argument("--set", metavar="NAME=VALUE", **pairs)
    query.add_argument("query")
    query.add_argument("--source", help="the folder of the shop's tables")
    for each in (any_job, query):
        about = f"a new folder for the whole result; without it, {MAX_DISPLAY_ROWS} rows are shown"
        each.add_argument("--output", help=about)

    add(tables, source=False).add_argument("--unused-folders", action="store_true")
    add(compact, source=False).add_argument("table", nargs="+")
    return parser
