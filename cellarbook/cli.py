"""Command-line interface with one subcommand per job. Results go to stdout and logs to stderr."""

from __future__ import annotations

import argparse
import codecs
import csv
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cellarbook.files import Folder
from cellarbook.jobs.all_reports import write_all_reports
from cellarbook.jobs.backfill import OrderHistory
from cellarbook.jobs.basket_report import write_basket_report
from cellarbook.jobs.buyers import store_buyer_sketches
from cellarbook.jobs.campaigns import (
    build_dashboard,
    publish_actuals,
    store_audience_directory,
)
from cellarbook.jobs.current_orders import CurrentOrders
from cellarbook.jobs.export import (
    export_order_history,
    read_export_tables,
    store_typed_exports,
)
from cellarbook.jobs.facts import read_order_facts, store_order_facts
from cellarbook.jobs.promo_report import export_and_report_promotion, write_promo_report
from cellarbook.jobs.send_time_report import write_send_time_report
from cellarbook.jobs.subsidy_report import write_subsidy_report
from cellarbook.plans.catalog import build_date_overrides, get_named_queries
from cellarbook.session import get_session
from cellarbook.settings import (
    HISTORY_START,
    Feature,
    Period,
    Promotion,
    Rules,
    SendPlan,
)
from cellarbook.sinks.reports import REPORT_FILE
from cellarbook.sinks.shelf import OutputVersion, VersionedStore
from cellarbook.sources.formats import read_export_folder, read_table
from cellarbook.sources.shop import Shop
from cellarbook.sources.snapshots import read_snapshots
from cellarbook.streaming.board import DashboardSections
from cellarbook.streaming.exports import LiveOrderFacts, MagnumSales, OrderVelocity
from cellarbook.streaming.feeds import read_parquet_stream
from cellarbook.streaming.pages import LivePageActuals, LoadQualityMonitor, PageIngest
from cellarbook.streaming.versions import (
    LiveActuals,
    PaidReversals,
    DailyShippingSubsidy,
)

log = logging.getLogger("cellarbook")

STREAM_JOBS = {
    "actuals": LiveActuals,
    "dashboard-sections": DashboardSections,
    "load-alarm": LoadQualityMonitor,
    "magnum-sales": MagnumSales,
    "order-facts": LiveOrderFacts,
    "order-velocity": OrderVelocity,
    "page-actuals": LivePageActuals,
    "page-ingest": PageIngest,
    "paid-reversals": PaidReversals,
    "subsidy-meter": DailyShippingSubsidy,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for invalid or missing input."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(
            _create_shop(
                spark or get_session(options.master, dict(options.conf)), options
            ),
            options,
        )
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser. End dates are exclusive, and open-ended ranges default to today or tomorrow."""
    now = datetime.now(UTC)
    today = now.date()
    tomorrow = now.date() + timedelta(days=1)
    parser = ArgumentParser(
        prog="cellarbook", description="Order and campaign analytics for a wine shop."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    input_parser = _build_input_parser()

    def add_command(
        name: str,
        run: Callable[[Shop, Namespace], None],
        output_flag: str | None = "--out",
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[input_parser], help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        if output_flag:
            subparser.add_argument(
                output_flag,
                dest="out",
                required=True,
                metavar="FOLDER",
                help="where to publish",
            )
        return subparser

    def add_history_options(subparser: ArgumentParser) -> ArgumentParser:
        return _add_date_range_options(
            subparser, "", HISTORY_START, tomorrow, "of the order history, in UTC"
        )

    def add_promotion_options(subparser: ArgumentParser) -> None:
        _add_date_range_options(
            subparser, "promo-", Promotion.start, today, "of the promotion, in UTC"
        )
        _add_option(
            subparser, "--margin", float, Promotion.margin, "gross margin on wine"
        )

    add_history_options(add_command("export", _run_export))
    backfill = add_history_options(add_command("backfill", _run_backfill))
    backfill.add_argument(
        "--max-slices",
        type=int,
        metavar="N",
        help="stop after this many months; a rerun goes on",
    )
    type_exports = add_command("type-exports", _run_type_exports)
    type_exports.add_argument("--orders-csv", metavar="PATH", help="the orders export")
    type_exports.add_argument(
        "--lines-csv", metavar="PATH", help="the order items export"
    )
    add_command("order-facts", _run_order_facts)
    add_command("upsert-orders", _run_upsert_orders)
    add_command("audiences", _run_audiences)
    add_history_options(add_command("buyer-sketches", _run_buyer_sketches))

    actuals = add_command("actuals", _run_actuals, output_flag=None)
    actuals.add_argument("--out", metavar="FOLDER", help="where to publish")
    actuals.add_argument(
        "--dry-run", action="store_true", help="print the actuals and publish nothing"
    )
    add_command("dashboard", _run_dashboard)

    baskets = _add_date_range_options(
        add_command("baskets", _run_baskets, "--report"),
        "",
        Feature.start,
        tomorrow,
        "of the campaign",
    )
    _add_option(
        baskets,
        "--vintage",
        str,
        Feature.vintage,
        "the featured vintage; blank features every magnum",
    )
    _add_option(
        baskets, "--utc-offset", int, Feature.utc_offset, "the shop's hours from UTC"
    )
    add_promotion_options(add_command("promo", _run_promo, "--report"))
    add_promotion_options(
        add_history_options(add_command("promo-from-pages", _run_promo_from_pages))
    )
    _add_date_range_options(
        add_command("subsidy", _run_subsidy, "--report"),
        "",
        Promotion.start,
        Promotion.end,
        "to compare, in UTC",
    )
    send_time = add_command("send-time", _run_send_time, "--report")
    _add_option(
        send_time, "--utc-offset", int, SendPlan.utc_offset, "the shop's hours from UTC"
    )
    _add_option(
        send_time,
        "--weekday",
        int,
        SendPlan.weekday,
        "the day of the send, 0 for Monday",
    )
    _add_option(
        send_time,
        "--recent-days",
        int,
        SendPlan.recent_days,
        "how many days count as recent",
    )
    _add_option(
        send_time,
        "--as-of",
        _parse_timestamp,
        now,
        "the ISO time from which recent days count back",
    )
    reports = _add_date_range_options(
        add_command("reports", _run_reports, "--report"),
        "",
        Promotion.start,
        today,
        "of all windows",
    )
    _add_option(
        reports,
        "--vintage",
        str,
        Feature.vintage,
        "the featured vintage; blank features every magnum",
    )
    _add_option(
        reports,
        "--as-of",
        _parse_timestamp,
        now,
        "the ISO time from which recent days count back",
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--feed",
        **_key_value_option_kwargs(
            "TABLE=FOLDER", "where a table's files land, if not under --data"
        ),
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '15 minutes'; else catch up once",
    )
    stream.add_argument(
        "--files-per-trigger",
        type=int,
        metavar="N",
        help="take a backlog in steps of this size",
    )

    query = add_command("query", _run_query, output_flag=None)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--out",
        metavar="FOLDER",
        help="publish the whole result here instead of printing it",
    )
    query.add_argument(
        "--start", type=date.fromisoformat, help="the first day of the query's window"
    )
    query.add_argument("--end", type=date.fromisoformat, help="the day after the last")
    query.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="the ISO time from which the query looks back or predicts",
    )
    return parser


def _run_export(shop: Shop, options: Namespace) -> None:
    """Turn landed order pages into the orders and lines CSV exports, and check the load."""
    version = export_order_history(
        shop, Period.of_days(options.start, options.end), options.out
    )
    _print_rows(_require_published(version).read("load_checks").orderBy("paid_month"))


def _run_backfill(shop: Shop, options: Namespace) -> None:
    """Backfill the order and line tables from landed pages by month, resuming if interrupted, and check the load."""
    period = Period.of_days(options.start, options.end)
    history = OrderHistory(shop.spark, options.out)
    if remaining_slices := history.load(shop, period, options.max_slices):
        log.info(
            "%d slices are left; run the same command again to load them",
            len(remaining_slices),
        )
    _print_rows(history.audit(period).orderBy("period", "figure"))


def _run_type_exports(shop: Shop, options: Namespace) -> None:
    """Store CSV exports as typed Parquet tables, which later commands read with --exports."""
    _require_published(
        store_typed_exports(
            shop.spark, options.out, options.orders_csv, options.lines_csv
        )
    )


def _run_order_facts(shop: Shop, options: Namespace) -> None:
    """Join the exports into order facts once, which later reports read with --facts."""
    _require_published(store_order_facts(shop, options.out))


def _run_upsert_orders(shop: Shop, options: Namespace) -> None:
    """Merge a batch of order versions into the stored table of current orders."""
    CurrentOrders(shop.spark, options.out).upsert(shop.table("order_versions"))


def _run_audiences(shop: Shop, options: Namespace) -> None:
    """Store the audience map as tables of assignments and members."""
    _require_published(store_audience_directory(shop, options.out))


def _run_buyer_sketches(shop: Shop, options: Namespace) -> None:
    """Store mergeable buyer sketches per month and channel."""
    _require_published(
        store_buyer_sketches(
            shop, options.out, Period.of_days(options.start, options.end)
        )
    )


def _run_actuals(shop: Shop, options: Namespace) -> None:
    """Publish each campaign's sales by audience, SKU, channel and day."""
    actuals = publish_actuals(shop, options.out, options.dry_run)
    _print_rows(
        actuals.filter("true" if options.dry_run else "section = 'totals'").orderBy(
            *actuals.columns[:3]
        )
    )


def _run_dashboard(shop: Shop, options: Namespace) -> None:
    """Compare the published actuals with the campaign goals."""
    _print_rows(
        _require_published(build_dashboard(shop, options.out))
        .read("headline")
        .orderBy("campaign_id", "kpi")
    )


def _run_baskets(shop: Shop, options: Namespace) -> None:
    """Report on the featured magnums and the other wine purchased with them."""
    feature = Feature(options.start, options.end, options.vintage, options.utc_offset)
    _print_report(write_basket_report(shop, feature, options.out))


def _run_promo(shop: Shop, options: Namespace) -> None:
    """Report whether one-dollar shipping on cases paid for itself."""
    _print_report(write_promo_report(shop, _build_promotion(options), options.out))


def _run_promo_from_pages(shop: Shop, options: Namespace) -> None:
    """Run export and then promo as one job; a rerun reuses the finished export."""
    history_period = Period.of_days(options.start, options.end)
    _print_report(
        export_and_report_promotion(
            shop, history_period, _build_promotion(options), options.out
        )
    )


def _run_subsidy(shop: Shop, options: Namespace) -> None:
    """Report the total shipping subsidy against the year before."""
    _print_report(
        write_subsidy_report(shop, Promotion(options.start, options.end), options.out)
    )


def _run_send_time(shop: Shop, options: Namespace) -> None:
    """Report the best hours to send a campaign message and the audience reachable at those times."""
    plan = SendPlan(
        options.utc_offset, options.weekday, options.recent_days, options.as_of
    )
    _print_report(write_send_time_report(shop, plan, options.out))


def _run_reports(shop: Shop, options: Namespace) -> None:
    """Write the baskets, promo, subsidy and send-time reports, and show the evidence behind each."""
    promotion = Promotion(options.start, options.end)
    feature = Feature(options.start, options.end, options.vintage)
    _print_report(
        write_all_reports(
            shop, promotion, feature, SendPlan(as_of=options.as_of), options.out
        )
    )


def _run_stream(shop: Shop, options: Namespace) -> None:
    """Run a streaming job that updates its output as files land, resuming from its checkpoint."""
    job = STREAM_JOBS[options.job](shop, options.out)
    feed_paths = dict(options.feed)
    if unknown_feeds := sorted(feed_paths.keys() - job.feeds.keys()):
        raise ValueError(
            f"{options.job} reads {' and '.join(job.feeds)}, not {', '.join(unknown_feeds)}"
        )
    input_streams = [
        read_parquet_stream(
            shop.spark,
            feed_paths.get(table) or shop.path(table),
            schema,
            options.files_per_trigger,
        )
        for table, schema in job.feeds.items()
    ]
    job.start(*input_streams, every=options.every).awaitTermination()


def _run_query(shop: Shop, options: Namespace) -> None:
    """Run one of the named queries, by default on the dates of summer 2026."""
    if shop.rules != Rules():
        raise ValueError("a named query applies the default rules")
    query = get_named_queries()[options.name]
    result = query(
        shop.spark,
        shop,
        **build_date_overrides(query, options.start, options.end, options.as_of),
    )
    if options.out is None:
        _print_rows(result)
        return
    with VersionedStore(shop.spark, options.out).publish() as version:
        version.write(options.name, result)
    _require_published(version)


def _build_input_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument_group("input and cluster").add_argument
    add(
        "--data",
        metavar="FOLDER",
        help="a folder with a Parquet file or folder <table>.parquet per table",
    )
    add(
        "--table",
        **_key_value_option_kwargs(
            "TABLE=PATH", "one table from its own .csv, .json or Parquet path"
        ),
    )
    add(
        "--csv-dir",
        metavar="FOLDER",
        help="take both exports from its orders.csv and order_items.csv or lines.csv",
    )
    add(
        "--exports",
        metavar="FOLDER",
        help="take both exports from the output of export or type-exports",
    )
    add(
        "--history",
        metavar="FOLDER",
        help="take the orders and lines from the output of backfill",
    )
    add(
        "--facts",
        metavar="FOLDER",
        help="take the order facts from the output of order-facts",
    )
    add(
        "--snapshots",
        metavar="FOLDER",
        help="take the dashboard's snapshots from the output of actuals",
    )
    add(
        "--master", metavar="URL", help="the Spark master, unless spark-submit names it"
    )
    add("--conf", **_key_value_option_kwargs("KEY=VALUE", "a Spark setting"))
    rules_group = parser.add_argument_group("the shop's rules, with their defaults")
    for name, default in asdict(Rules()).items():
        type_kwargs = (
            {"nargs": "+", "type": type(default[0])}
            if isinstance(default, tuple)
            else {"type": int}
        )
        rules_group.add_argument(
            f"--{name.replace('_', '-')}",
            **type_kwargs,
            default=default,
            metavar="X",
            help="%(default)s",
        )
    return parser


def _create_shop(spark: SparkSession, options: Namespace) -> Shop:
    rules = Rules(**{name: getattr(options, name) for name in asdict(Rules())})
    tables = (
        read_export_tables(VersionedStore(spark, options.exports).latest())
        if options.exports
        else {}
    )
    if options.csv_dir:
        tables.update(read_export_folder(spark, options.csv_dir))
    if options.history:
        history = OrderHistory(spark, options.history)
        tables.update(export_orders=history.orders(), export_lines=history.lines())
    if options.facts:
        tables.update(
            order_facts=read_order_facts(
                VersionedStore(spark, options.facts).latest(), rules
            )
        )
    if options.snapshots:
        tables.update(
            board_snapshots=read_snapshots(
                VersionedStore(spark, options.snapshots).latest()
            )
        )
    tables.update((name, read_table(spark, name, path)) for name, path in options.table)
    return Shop(spark, options.data, rules, **tables)


def _add_option(
    parser: ArgumentParser,
    flag: str,
    parse: Callable[[str], object],
    default: object,
    help_text: str,
) -> None:
    parser.add_argument(
        flag, type=parse, default=default, help=f"{help_text} (default: %(default)s)"
    )


def _add_date_range_options(
    parser: ArgumentParser, prefix: str, start: date, end: date, help_suffix: str
) -> ArgumentParser:
    _add_option(
        parser,
        f"--{prefix}start",
        date.fromisoformat,
        start,
        f"the first day {help_suffix}",
    )
    _add_option(
        parser, f"--{prefix}end", date.fromisoformat, end, "the day after the last"
    )
    return parser


def _key_value_option_kwargs(metavar: str, help_text: str) -> dict[str, object]:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, _, value = text.partition("=")
        if not (key and value):
            raise argparse.ArgumentTypeError(f"expected {metavar}, got {text}")
        return key, value

    return {
        "type": parse_key_value,
        "action": "append",
        "default": [],
        "metavar": metavar,
        "help": f"{help_text}; can be repeated",
    }


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_promotion(options: Namespace) -> Promotion:
    return Promotion(options.promo_start, options.promo_end, options.margin)


def _require_published(version: OutputVersion) -> OutputVersion:
    log.info("published %s", version.path)
    return version


def _print_report(version: OutputVersion) -> None:
    chunks = Folder(version.spark, _require_published(version).path).read_chunks(
        REPORT_FILE
    )
    sys.stdout.writelines(codecs.iterdecode(chunks, "utf-8"))


def _print_rows(df: DataFrame) -> None:
    """Print the DataFrame as TSV with a header, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(
        df.select(*(df[name].cast("string") for name in df.columns)).toLocalIterator()
    )
