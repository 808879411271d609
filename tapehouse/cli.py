"""The command line. It exits with 0 on success, 1 if a gate, test or check failed, and 2 on bad input."""

import argparse
import ast
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, replace
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from tapehouse import schemas
from tapehouse.catalog import discover_jobs
from tapehouse.ingest.bars import load_bars
from tapehouse.ingest.fx import load_usd_fallback
from tapehouse.ingest.listings import add_listings, update_listings
from tapehouse.ingest.series import load_series
from tapehouse.market import Market, open_market
from tapehouse.plans.adhoc import adhoc_warehouse_query
from tapehouse.plans.builds import full_refresh, run_data_tests
from tapehouse.plans.corrections import run_corrections
from tapehouse.plans.incremental import merge_late_facts
from tapehouse.plans.maintenance import describe_tables
from tapehouse.plans.period_reports import publish_reports
from tapehouse.plans.runs import FEEDS, run_backfill, run_daily
from tapehouse.plans.series_backfill import (
    WINDOW_YEARS,
    backfill_dry_run,
    backfill_series,
)
from tapehouse.quality.feeds import missing_entities
from tapehouse.quality.gates import FULL_HISTORY_THRESHOLDS, Minimums
from tapehouse.quality.validation import layer_validation_report
from tapehouse.quality.verdicts import FAIL, CheckFailed
from tapehouse.runtime import build_session, cached
from tapehouse.settings import DEFAULTS, DateRange, Settings
from tapehouse.sources.downloads import (
    read_listing_files,
    read_series_files,
    read_vendor_files,
)
from tapehouse.sources.files import InputFolder
from tapehouse.sources.table import StoredTable, TableExists
from tapehouse.sources.warehouse import Warehouse, open_tables
from tapehouse.streaming.alerts import ALERTS, PRICE_ALERTS
from tapehouse.streaming.health import DELIVERY_LOG, FEED_HEALTH, HOURLY_HEALTH
from tapehouse.streaming.ingest import BAR_INGEST, SERIES_INGEST
from tapehouse.streaming.quotes import LATEST_QUOTES, QUOTE_BOARD
from tapehouse.streaming.returns import LIVE_RETURNS, INCREMENTAL_RETURNS
from tapehouse.streaming.runner import REPLAY_BATCHES, read_parquet_stream

log = logging.getLogger(__name__)

STREAM_JOBS = {
    job.name: job
    for job in (
        BAR_INGEST,
        SERIES_INGEST,
        LATEST_QUOTES,
        PRICE_ALERTS,
        FEED_HEALTH,
        INCREMENTAL_RETURNS,
    )
}
STORED_TABLES = (
    *schemas.SEED_TABLES,
    *schemas.RAW_TABLES,
    schemas.BAR_CORRECTIONS,
    *schemas.QUARANTINE_TABLES,
    *schemas.MART_TABLES,
    schemas.STOCK_TAILS,
    schemas.SERIES_TAILS,
    schemas.DATA_TEST_RESULTS,
    QUOTE_BOARD,
    ALERTS,
    DELIVERY_LOG,
    HOURLY_HEALTH,
    LIVE_RETURNS,
)


class Commands:
    """One method per command. A method returns False if the command ran and found a failure."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args
        self.settings = self._current_settings()

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def landing(self) -> InputFolder:
        return InputFolder(self.spark, self.args.landing)

    def adopt(self) -> None:
        """Start a warehouse from the raw and configuration tables in a folder."""
        specs = (*schemas.RAW_TABLES, *schemas.SEED_TABLES)
        self.warehouse.adopt(self.landing, *filter(self.landing.find, specs))

    def seed(self) -> None:
        """Replace or extend the configuration tables with those in a folder."""
        write = (
            StoredTable.insert_absent
            if self.args.keep_existing
            else StoredTable.replace
        )
        for spec in filter(self.landing.find, schemas.SEED_TABLES):
            write(self.warehouse.table(spec), self.landing.read(spec, verify=True))

    def daily(self) -> bool:
        """Load the last days of both feeds, gate, append new facts and test."""
        run_time = self.settings.run_time
        lookback_days = self.args.lookback_days
        return run_daily(
            self.warehouse, self.landing, run_time, lookback_days, self.settings
        ).succeeded

    def backfill(self) -> bool:
        """Load a range of dates, gate, rebuild all marts and test."""
        dates = DateRange(
            self.args.start or self.settings.history_start,
            self.args.end or self.settings.as_of,
        )
        minimums = Minimums(
            **{
                name: getattr(self.args, f"min_{name}")
                for name in asdict(FULL_HISTORY_THRESHOLDS)
            }
        )
        return run_backfill(
            self.warehouse,
            self.landing,
            dates,
            self.args.feeds,
            minimums,
            self.settings,
        ).succeeded

    def backfill_series(self) -> None:
        """Load the configured series from their first dates, window by window."""
        years = self.args.window_years
        if self.args.dry_run:
            self._emit(
                backfill_dry_run(self.spark, self.args.warehouse, years, self.settings)
            )
        else:
            landed = self.landing.read(schemas.LANDED_SERIES, verify=True)
            self._emit(
                backfill_series(
                    self.warehouse, landed, self.args.code, years, self.settings
                )
            )

    def fill_dollar(self) -> None:
        """Complete the dollar series from the vendor's quotes."""
        quotes = self.landing.read(schemas.LANDED_FX, verify=True)
        settings = self.settings
        code = settings.series_code("usd_brl")
        load_usd_fallback(
            self.warehouse, quotes, settings.run_time, settings.history, code
        )

    def load(self) -> None:
        """Load downloaded files: the vendor's CSV, the central bank's JSON, or CSV stock descriptions."""
        path = self.args.path
        loaded_at = self.settings.run_time
        if self.args.kind == "bars":
            load_bars(self.warehouse, read_vendor_files(self.spark, path), loaded_at)
        elif self.args.kind == "series":
            load_series(self.warehouse, read_series_files(self.spark, path), loaded_at)
        else:
            merge = (
                add_listings if self.args.kind == "new-listings" else update_listings
            )
            merge(self.warehouse, read_listing_files(self.spark, path))

    def refresh(self) -> None:
        """Rebuild all marts from the raw tables."""
        self._emit(full_refresh(self.warehouse, self.settings))

    def merge_late(self) -> None:
        """Restate the facts that late rows affect."""
        merge_late_facts(
            self.warehouse,
            Market(self.warehouse, self.settings),
            self.args.arrived_from,
        )

    def correct(self) -> bool:
        """Replace stored bars by the vendor's newest versions, restate the facts and test."""
        landed = self.landing.read(schemas.LANDED_BARS, verify=True)
        return not run_corrections(self.warehouse, landed, self.settings).failed_tests

    def publish(self) -> None:
        """Store the dashboard's reports for a closed range of dates as tables."""
        market = open_market(self.spark, self.args.warehouse, self.settings)
        publish_reports(
            self.warehouse, market, DateRange(self.args.start, self.args.end)
        )

    def test(self) -> bool:
        """Run the data tests and store their results."""
        return not run_data_tests(self.warehouse, self.settings)

    def validate(self) -> bool:
        """Count the faults of the raw tables and the fact table."""
        with cached(
            layer_validation_report(
                self.spark, self.args.warehouse, settings=self.settings
            )
        ) as report:
            self._emit(report)
            return report.filter(col("status") == FAIL).isEmpty()

    def check_feeds(self) -> None:
        """List what today's extraction missed, and fail if a source sent nothing at all."""
        folders = self.args.warehouse, self.args.landing
        self._emit(
            missing_entities(self.spark, *folders, strict=True, settings=self.settings)
        )

    def stream(self) -> None:
        """Run a stream job over the Parquet files that arrive in a folder."""
        job = STREAM_JOBS[self.args.job]
        feed = read_parquet_stream(
            self.spark, self.args.inbox, job.feed, self.args.max_files
        )
        job.start(
            self.warehouse, feed, self._current_settings, self.args.every
        ).awaitTermination()

    def replay(self) -> None:
        """Put an archived feed through a stream job, to catch up on history."""
        job = STREAM_JOBS[self.args.job]
        archive = open_tables(self.spark, self.args.archive).read(job.feed)
        job.replay(self.warehouse, archive, self.args.batches, self.settings)

    def reports(self) -> None:
        """List the reports."""
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")

    def report(self) -> None:
        """Run a report on a warehouse or on a folder of input files."""
        job = discover_jobs().get(self.args.name)
        if job is None:
            raise ValueError(
                f"There is no report {self.args.name!r}; the command 'reports' lists them"
            )
        accepted = inspect.signature(job).parameters
        options = dict(self.args.set)
        if unknown := sorted(options.keys() - accepted.keys()):
            raise ValueError(f"{self.args.name} has no parameter {', '.join(unknown)}")
        if "settings" in accepted:
            options["settings"] = self.settings
        self._emit(job(self.spark, self.args.warehouse, **options))

    def sql(self) -> None:
        """Run a SQL statement against the raw tables and the star schema."""
        statement = self.args.statement
        parameters = dict(self.args.set)
        self._emit(
            adhoc_warehouse_query(
                self.spark, self.args.warehouse, statement, parameters, self.settings
            )
        )

    def tables(self) -> None:
        """Show which tables exist, with their keys, columns and row counts."""
        self._emit(
            describe_tables([self.warehouse.table(spec) for spec in STORED_TABLES])
        )

    def compact(self) -> None:
        """Rewrite each table as one batch, and print the folders that no table uses any more."""
        for table in filter(
            StoredTable.exists, map(self.warehouse.table, STORED_TABLES)
        ):
            table.replace(table.read())
            for folder in table.unused_folders():
                print(folder)

    def _current_settings(self) -> Settings:
        settings = replace(DEFAULTS, history_start=self.args.history_start)
        return settings.at(self.args.run_time or datetime.now(UTC))

    def _emit(self, rows: DataFrame) -> None:
        if self.args.order_by:
            rows = rows.orderBy(*map(_sort_key, self.args.order_by))
        if self.args.out:
            rows.write.parquet(self.args.out)
        else:
            rows.show(self.args.show, truncate=60)


def _sort_key(text: str) -> Column:
    name, _, direction = text.partition(":")
    return desc_nulls_last(name) if direction == "desc" else asc_nulls_last(name)


def _instant(text: str) -> datetime:
    """An ISO date or time, in UTC unless it names an offset."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _assignment(text: str) -> tuple[str, object]:
    """`name=value`, where the value is a Python literal, an ISO date or plain text."""
    name, value = text.split("=", 1)
    for parse in (
        (date.fromisoformat, ast.literal_eval) if "-" in value else (ast.literal_eval,)
    ):
        with suppress(ValueError, SyntaxError):
            return name, parse(value)
    return name, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapehouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--run-time", type=_instant, help="the instant to run as of (default: now)"
    )
    parser.add_argument(
        "--history-start", type=date.fromisoformat, default=DEFAULTS.history_start
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        method: Callable, *positionals: str, prints_rows: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        sub.set_defaults(command=method)
        for name in positionals:
            sub.add_argument(name)
        if prints_rows:
            sub.add_argument(
                "--out", help="write all rows to this new folder as Parquet"
            )
            sub.add_argument(
                "--show",
                type=int,
                default=50,
                help="how many rows to print without --out",
            )
            sub.add_argument(
                "--order-by",
                nargs="+",
                metavar="COLUMN[:desc]",
                help="nulls always sort last",
            )
        return sub

    for method in (Commands.adopt, Commands.fill_dollar, Commands.correct):
        command(method, "warehouse", "landing")

    seed = command(Commands.seed, "warehouse", "landing")
    seed.add_argument(
        "--keep-existing", action="store_true", help="only add rows whose key is new"
    )

    daily = command(Commands.daily, "warehouse", "landing")
    daily.add_argument("--lookback-days", type=int, default=DEFAULTS.lookback_days)

    backfill = command(Commands.backfill, "warehouse", "landing")
    backfill.add_argument("--start", type=date.fromisoformat)
    backfill.add_argument("--end", type=date.fromisoformat)
    backfill.add_argument("--feeds", nargs="+", choices=FEEDS, default=tuple(FEEDS))
    for name, minimum in asdict(FULL_HISTORY_THRESHOLDS).items():
        backfill.add_argument(
            f"--min-{name.replace('_', '-')}", type=int, default=minimum
        )

    series = command(Commands.backfill_series, "warehouse", "landing", prints_rows=True)
    series.add_argument("--code", help="load only this series")
    series.add_argument("--window-years", type=int, default=WINDOW_YEARS)
    series.add_argument("--dry-run", action="store_true", help="only estimate the work")

    publish = command(Commands.publish, "warehouse")
    for end in ("--start", "--end"):
        publish.add_argument(end, type=date.fromisoformat, required=True)

    load = command(Commands.load, "warehouse", "path")
    load.add_argument(
        "--kind",
        required=True,
        choices=("bars", "series", "new-listings", "changed-listings"),
    )

    command(Commands.merge_late, "warehouse").add_argument(
        "--arrived-from", type=_instant, required=True
    )
    command(Commands.check_feeds, "warehouse", "landing", prints_rows=True)
    for method in (Commands.refresh, Commands.validate, Commands.tables):
        command(method, "warehouse", prints_rows=True)
    for method in (Commands.test, Commands.compact):
        command(method, "warehouse")

    stream = command(Commands.stream, "warehouse", "inbox")
    stream.add_argument("--job", required=True, choices=STREAM_JOBS)
    stream.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    stream.add_argument("--max-files", type=int, help="files per micro-batch")

    replay = command(Commands.replay, "warehouse", "archive")
    replay.add_argument("--job", required=True, choices=STREAM_JOBS)
    replay.add_argument("--batches", type=int, default=REPLAY_BATCHES)

    command(Commands.reports)
    for method, subject in ((Commands.report, "name"), (Commands.sql, "statement")):
        sub = command(method, "warehouse", subject, prints_rows=True)
        sub.add_argument(
            "--set", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapehouse").setLevel(logging.INFO)
    try:
        outcome = args.command(Commands(spark or build_session(args.master), args))
    except CheckFailed as failure:
        log.error("%s", failure)
        return 1
    except (ValueError, FileNotFoundError, TableExists) as refusal:
        log.error("%s", refusal)
        return 2
    return 1 if outcome is False else 0
