"""The command line: one command for each job that a scheduler or an operator starts."""

from __future__ import annotations

import argparse
import inspect
import logging
import textwrap
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cdcmart.ingest.landing import DEFAULT_FILE_ROWS, Landing
from cdcmart.ingest.revisions import LandedFiles
from cdcmart.plans import resync as repairs
from cdcmart.plans.daily import LAYERS, run_daily, run_report
from cdcmart.plans.erasure import erase_customers
from cdcmart.plans.flow import run_pipeline, repeat
from cdcmart.quality.rulebook import check_rules
from cdcmart.registry import discover_queries
from cdcmart.reports.standing import rebuild_reports
from cdcmart.schema import ACCOUNTS, CUSTOMERS, TOPIC_PREFIX
from cdcmart.session import build_session
from cdcmart.sources.datasets import read_all_extracts, read_feed
from cdcmart.sources.feed import read_folder_stream, read_kafka_stream
from cdcmart.storage.scratch import create_scratch_table
from cdcmart.streaming.activity import AccountSessions, HourlyTotals
from cdcmart.streaming.alerts import PostingMatch, StuckPending, VelocityAlerts
from cdcmart.streaming.dedupe import DedupedChanges
from cdcmart.streaming.mirrors import CustomerHistory, LatestAccounts, TransactionFacts
from cdcmart.streaming.runner import await_all, stop_request
from cdcmart.warehouse import facts
from cdcmart.warehouse.catalog import FACT_TABLE, Warehouse
from cdcmart.warehouse.staging import get_current_rows

STREAM_JOBS = {
    "latest-accounts": LatestAccounts,
    "deduped-changes": DedupedChanges,
    "transaction-facts": TransactionFacts,
    "customer-history": CustomerHistory,
    "hourly-totals": HourlyTotals,
    "account-sessions": AccountSessions,
    "posting-match": PostingMatch,
    "stuck-pending": StuckPending,
    "velocity-alerts": VelocityAlerts,
}

Options = argparse.Namespace
Parser = argparse.ArgumentParser


def seed(spark: SparkSession, options: Options) -> None:
    """Land a database extract, as the starting point for the changes that follow it."""
    print(
        _build_landing_zone(spark, options).seed(
            read_all_extracts(spark, options.data), options.taken_at
        )
    )


def land(spark: SparkSession, options: Options) -> None:
    """Land the change feed's row images in dated folders. When told to stop, first land what has arrived."""
    landing = _build_landing_zone(spark, options)
    feed = _read_feed(spark, options)
    with stop_request() as stop:
        await_all([landing.start(feed, every=options.every)], stop)
    if options.every and stop.is_set():
        await_all([landing.start(feed)])


def load(spark: SparkSession, options: Options) -> None:
    """Append newly landed files to the raw tables, and show them in the published views."""
    raw = Warehouse(spark, options.root).raw
    step = partial(
        raw.load,
        f"{options.root}/landing",
        drifting=options.drifting,
        foreign_files=options.foreign_files,
    )
    if options.retry_unreadable:
        raw.retry_unreadable()
    if options.every:
        with stop_request() as stop:
            repeat(spark, step, options.every, stop)
    else:
        step()


def daily(spark: SparkSession, options: Options) -> None:
    """Update histories, facts and marts, publish them in the catalog and print their figures."""
    warehouse = _build_warehouse(spark, options)
    run_daily(
        warehouse,
        options.run_time,
        options.layers,
        load_facts=_get_fact_loader(options),
        refuse_duplicates=options.refuse_duplicates,
        retries=options.retries,
        retry_delay=timedelta(seconds=options.retry_seconds),
    )
    _publish(warehouse, options.run_time)


def flow(spark: SparkSession, options: Options) -> None:
    """Land, load and make the daily run in one go, going on from wherever the last call stopped."""
    warehouse = _build_warehouse(spark, options)
    merges = {
        "load_facts": _get_fact_loader(options),
        "refuse_duplicates": options.refuse_duplicates,
    }
    run_pipeline(
        _read_feed(spark, options),
        _build_landing_zone(spark, options),
        warehouse,
        options.run_time,
        **merges,
    )
    _publish(warehouse, options.run_time)


def check(spark: SparkSession, options: Options) -> None:
    """Test the raw and staged rows against the source's rules, store the violations and print the verdicts."""
    check_rules(Warehouse(spark, options.root)).orderBy("source_table", "rule").show(
        100, truncate=False
    )


def reports(spark: SparkSession, options: Options) -> None:
    """Rebuild the standing reports, and print their control totals."""
    rebuild_reports(Warehouse(spark, options.root), options.day).show(truncate=False)


def resync(spark: SparkSession, options: Options) -> None:
    """Correct the rows that differ from a database extract, and make a run. No other load may be running."""
    warehouse = _build_warehouse(spark, options)
    extracts = read_all_extracts(spark, options.data)
    repairs.resync(
        warehouse,
        _build_landing_zone(spark, options),
        extracts,
        options.taken_at,
        options.run_time,
    )
    _publish(warehouse, options.run_time)


def recover(spark: SparkSession, options: Options) -> None:
    """Land the recorded images that were skipped for lack of a payload wrapper. The next load takes them."""
    print(
        f"recovered {_build_landing_zone(spark, options).recover(read_feed(spark, options.data)).count()} images"
    )


def tidy(spark: SparkSession, options: Options) -> None:
    """Rewrite the days with superseded facts, and print the paths that no retained version needs."""
    warehouse = Warehouse(spark, options.root, options.namespace)
    warehouse.tables[FACT_TABLE].fold()
    warehouse.publish()
    for expired in warehouse.expire(
        timedelta(days=options.retention_days), options.now
    ).values():
        for path in expired.left_over:
            print(path)


def erase(spark: SparkSession, options: Options) -> None:
    """Rewrite the stores without some customers' names and emails, and print the old paths that must be deleted."""
    warehouse = Warehouse(spark, options.root, options.namespace)
    landed = LandedFiles(spark, f"{options.root}/landing", CUSTOMERS)
    for path in erase_customers(
        warehouse, landed, options.ids, options.requested_at
    ).left_over:
        print(path)


def stream(spark: SparkSession, options: Options) -> None:
    """Run one of the jobs that keep a table up to date straight from the feed."""
    make_job = STREAM_JOBS[options.job]
    if make_job is TransactionFacts:
        # Owners and emails are those in the raw tables when the job starts.
        warehouse = Warehouse(spark, options.root)
        accounts, customers = (
            create_scratch_table(spark, table.name)
            .replace(get_current_rows(warehouse.images(table), table))
            .read()
            for table in (ACCOUNTS, CUSTOMERS)
        )
        make_job = partial(make_job, accounts=accounts, customers=customers)
    job = make_job(spark, f"{options.root}/streams/{options.job}")
    with stop_request() as stop:
        await_all([job.start(_read_feed(spark, options), options.every)], stop)


def query(spark: SparkSession, options: Options) -> None:
    """Run a packaged query over a folder of datasets, and store its result or print the first rows."""
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def format_query_descriptions() -> str:
    """Every packaged query's name and description."""
    entries = discover_queries().items()
    return "\n\n".join(
        f"{name}\n{textwrap.indent(inspect.getdoc(run), '    ')}"
        for name, run in entries
    )


def build_parser() -> Parser:
    parser = Parser(prog="cdcmart", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="Describe the packaged queries.").set_defaults(
        run=None
    )

    def command(run: Callable, *shared: Callable[[Parser], None]) -> Parser:
        arguments = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        arguments.set_defaults(run=run)
        for add_options in shared:
            add_options(arguments)
        return arguments

    command(seed, _root_option, _landing_options, _extract_options)
    command(land, _root_option, _landing_options, _feed_options, _interval_option)

    arguments = command(load, _root_option, _interval_option)
    arguments.add_argument(
        "--foreign-files",
        action="store_true",
        help="also list the files of other writers",
    )
    arguments.add_argument(
        "--drifting",
        action="store_true",
        help="expect files whose column types disagree",
    )
    arguments.add_argument(
        "--retry-unreadable",
        action="store_true",
        help="first try the skipped files again",
    )

    arguments = command(daily, _root_option, _warehouse_options, _merge_options)
    arguments.add_argument(
        "--layers", nargs="+", choices=LAYERS, default=LAYERS, help="run only these"
    )
    arguments.add_argument(
        "--retries", type=int, default=1, help="how often a failed layer is tried again"
    )
    arguments.add_argument(
        "--retry-seconds", type=float, default=60, help="the pause before a retry"
    )

    command(
        flow,
        _root_option,
        _landing_options,
        _feed_options,
        _warehouse_options,
        _merge_options,
    )
    command(check, _root_option)
    command(reports, _root_option).add_argument(
        "--day", type=datetime.fromisoformat, required=True
    )
    command(
        resync, _root_option, _landing_options, _extract_options, _warehouse_options
    )
    command(recover, _root_option, _landing_options, _data_option)

    arguments = command(tidy, _root_option, _namespace_option)
    arguments.add_argument(
        "--now", type=datetime.fromisoformat, required=True, help="UTC, without a zone"
    )
    arguments.add_argument(
        "--retention-days",
        type=float,
        default=7,
        help="how long superseded versions stay",
    )

    arguments = command(erase, _root_option, _namespace_option)
    arguments.add_argument(
        "--requested-at",
        type=datetime.fromisoformat,
        required=True,
        help="names the request",
    )
    arguments.add_argument(
        "ids", type=int, nargs="+", metavar="ID", help="the customers to erase"
    )

    command(stream, _root_option, _feed_options, _interval_option).add_argument(
        "job", choices=STREAM_JOBS
    )

    arguments = command(query, _data_option)
    arguments.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="see the command `list`",
    )
    arguments.add_argument("--output", help="new folder to write the result to")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    if options.run is None:
        print(format_query_descriptions())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cdcmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"cdcmart-{options.run.__name__}", _parse_key_value_pairs(options.conf)
    )
    options.run(spark, options)


def _root_option(parser: Parser) -> None:
    parser.add_argument(
        "--root",
        required=True,
        help="shared folder that holds landing, raw and analytics",
    )


def _data_option(parser: Parser) -> None:
    parser.add_argument("--data", required=True, help="folder of Parquet datasets")


def _extract_options(parser: Parser) -> None:
    _data_option(parser)
    parser.add_argument(
        "--taken-at",
        type=datetime.fromisoformat,
        required=True,
        help="the extract's time, in UTC",
    )


def _interval_option(parser: Parser) -> None:
    parser.add_argument(
        "--every",
        help='keep running at an interval such as "1 minute"; else catch up and end',
    )


def _landing_options(parser: Parser) -> None:
    parser.add_argument(
        "--batch-rows", type=int, default=DEFAULT_FILE_ROWS, help="most images per file"
    )
    parser.add_argument(
        "--bare-envelopes",
        action="store_true",
        help="also land images that lack a payload wrapper",
    )


def _feed_options(parser: Parser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", metavar="SERVERS", help="the broker's bootstrap servers"
    )
    source.add_argument(
        "--feed-folder", help="folder in which Parquet files of messages appear"
    )
    parser.add_argument(
        "--topic-prefix",
        default=TOPIC_PREFIX,
        help="what comes before the table in Kafka topics",
    )
    parser.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for the connector",
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="most messages (Kafka) or files (folder) per batch",
    )


def _namespace_option(parser: Parser) -> None:
    parser.add_argument(
        "--namespace",
        default="analytics",
        help="where the tables appear in the catalog",
    )


def _merge_options(parser: Parser) -> None:
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--complete",
        action="store_true",
        help="merge every new transaction row, and late owners",
    )
    mode.add_argument(
        "--lookback-hours",
        type=float,
        help="also merge facts this far behind the watermark",
    )
    mode.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the facts instead of merging",
    )
    parser.add_argument(
        "--refuse-duplicates",
        action="store_true",
        help="fail a merge whose source repeats a key",
    )


def _warehouse_options(parser: Parser) -> None:
    _namespace_option(parser)
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        required=True,
        help="UTC, without a zone",
    )
    parser.add_argument(
        "--exact-money",
        action="store_true",
        help="keep money as decimal(18,2), not as double",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a raw value of the wrong kind"
    )


def _parse_key_value_pairs(assignments: Sequence[str]) -> dict[str, str]:
    return dict(assignment.split("=", 1) for assignment in assignments)


def _read_feed(spark: SparkSession, options: Options) -> DataFrame:
    if options.kafka:
        return read_kafka_stream(
            spark,
            options.kafka,
            options.topic_prefix,
            options.batch_limit,
            _parse_key_value_pairs(options.kafka_option),
        )
    return read_folder_stream(spark, options.feed_folder, options.batch_limit)


def _build_landing_zone(spark: SparkSession, options: Options) -> Landing:
    return Landing(
        spark, f"{options.root}/landing", options.batch_rows, options.bare_envelopes
    )


def _build_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(
        spark,
        options.root,
        options.namespace,
        exact_money=options.exact_money,
        strict=options.strict,
    )


def _get_fact_loader(options: Options) -> facts.FactLoader:
    if options.lookback_hours is not None:
        return partial(
            facts.load_with_lookback, lookback=timedelta(hours=options.lookback_hours)
        )
    if options.complete:
        return facts.load_complete
    return facts.load_full if options.full_refresh else facts.load_past_watermark


def _publish(warehouse: Warehouse, run_time: datetime) -> None:
    warehouse.publish()
    if any(table.exists() for table in warehouse.tables.values()):
        run_report(warehouse.tables, run_time).show(truncate=False)
