"""Queries for order ingestion and data quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellarbook.jobs.backfill import OrderHistory
from cellarbook.jobs.export import export_order_history, store_typed_exports
from cellarbook.operators import graphs, quality
from cellarbook.session import new_scratch_path
from cellarbook.settings import HISTORY_START, Period
from cellarbook.sources import pages
from cellarbook.sources.exports import (
    LINES_EXPORT_SCHEMA,
    ORDERS_EXPORT_SCHEMA,
    write_raw_export_csv,
)
from cellarbook.sources.shop import Shop

EXPORTED_HISTORY = Period.of_days(HISTORY_START, date(2026, 9, 2))
BACKFILLED_HISTORY = Period.of_days(HISTORY_START, date(2026, 8, 17))


def flatten_orders(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Flatten the orders from valid API pages into typed rows."""
    return pages.flatten_orders(
        pages.page_orders(Shop.of(spark, data).table("order_pages"))
    )


def flatten_lines(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Flatten the line items from valid API pages into typed rows with their order details."""
    return pages.flatten_lines(
        pages.page_orders(Shop.of(spark, data).table("order_pages"))
    )


def order_history_export(
    spark: SparkSession, data: str | Shop, period: Period = EXPORTED_HISTORY
) -> DataFrame:
    """Export the landed pages as CSV and return the monthly load checks for the files."""
    return export_order_history(
        Shop.of(spark, data), period, new_scratch_path(spark, "export")
    ).read("load_checks")


def order_history_backfill(
    spark: SparkSession, data: str | Shop, period: Period = BACKFILLED_HISTORY
) -> DataFrame:
    """Backfill the history month by month and return the stored orders."""
    return _run_backfill(Shop.of(spark, data), period).summary()


def backfill_load_audit(
    spark: SparkSession, data: str | Shop, period: Period = BACKFILLED_HISTORY
) -> DataFrame:
    """Backfill the history and return its load checks, which account for every landed order."""
    return _run_backfill(Shop.of(spark, data), period).audit(period)


def typed_orders_load(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Stage the orders export as CSV, load it into a typed table, and return the stored rows."""
    csv_path = new_scratch_path(spark, "orders-csv")
    write_raw_export_csv(
        Shop.of(spark, data).table("export_orders"), ORDERS_EXPORT_SCHEMA, csv_path
    )
    orders_df = store_typed_exports(
        spark, new_scratch_path(spark, "typed"), orders_csv=csv_path
    ).read(ORDERS_EXPORT_SCHEMA.name)
    return orders_df.select(
        "order_id",
        "customer_id",
        "channel",
        "payment_status",
        "paid_at",
        "total_cents",
        "sub_total_cents",
        "shipping_cents",
        "tax_cents",
        "discount_cents",
        "item_qty",
        "discount_codes",
        "ship_to_state_code",
        "ship_to_zip_code",
        "club_title",
        "bad_values",
    )


def typed_lines_load(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Stage the lines export as CSV, load it into a typed table, and return the stored rows."""
    csv_path = new_scratch_path(spark, "lines-csv")
    write_raw_export_csv(
        Shop.of(spark, data).table("export_lines"), LINES_EXPORT_SCHEMA, csv_path
    )
    lines_df = store_typed_exports(
        spark, new_scratch_path(spark, "typed"), lines_csv=csv_path
    ).read(LINES_EXPORT_SCHEMA.name)
    return lines_df.drop(
        "item_type", "channel", "sales_associate", "ship_to_state_code"
    )


def order_field_census(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Profile top-level order fields by JSON type, frequency, and first and last fetch time."""
    return quality.profile_order_fields(
        pages.extract_order_occurrences(Shop.of(spark, data).table("order_pages"))
    )


def shipping_charge_histogram(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Build a histogram of shipping charges, in which a one-dollar promotion should appear as a spike."""
    return quality.build_charge_histogram(Shop.of(spark, data).orders())


def export_load_checks(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return monthly load checks for the stored exports, grouping undated rows under a null month."""
    shop = Shop.of(spark, data)
    return quality.load_checks(shop.orders(), shop.lines())


def export_reconciliation(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Reconcile the orders and lines exports, returning orders with duplicates or mismatches."""
    shop = Shop.of(spark, data)
    return quality.reconcile_exports(shop.orders(), shop.lines())


def page_cursor_walk(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return each valid page's position in its cursor chain and whether pagination was truncated after it."""
    return graphs.resolve_cursor_chains(
        graphs.page_cursors(Shop.of(spark, data).table("order_pages"))
    )


def _run_backfill(shop: Shop, period: Period) -> OrderHistory:
    history = OrderHistory(shop.spark, new_scratch_path(shop.spark, "history"))
    history.load(shop, period)
    return history
