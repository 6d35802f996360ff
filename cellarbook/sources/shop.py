"""Read the shop's tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.files import Folder
from cellarbook.functions.wine import IS_PAID, is_shipped
from cellarbook.operators.actuals import get_campaign_scope
from cellarbook.operators.facts import order_facts
from cellarbook.operators.relational import apply_bloom_filter
from cellarbook.settings import Period, Rules
from cellarbook.sources.exports import (
    LINES_EXPORT_SCHEMA,
    ORDERS_EXPORT_SCHEMA,
    ExportSchema,
    prefilter_by_periods,
    coerce_types,
    filter_by_periods,
)
from cellarbook.sources.zones import us_summer_zones

SCHEMAS = {
    "export_orders": ORDERS_EXPORT_SCHEMA.text_schema,
    "export_lines": LINES_EXPORT_SCHEMA.text_schema,
    "order_pages": "page_id bigint, fetched_at timestamp, request_cursor string, http_status int, body string",
    "order_versions": (
        "version_id bigint, seen_at timestamp, order_id string, customer_id string, channel string, "
        "payment_status string, paid_at timestamp, ship_to_state_code string, shipping_cents bigint, "
        "order_items array<struct<sku: string, product_title: string, item_type: string, "
        "quantity: bigint, price_cents: bigint>>"
    ),
    "audience_files": "file_id bigint, body string",
    "board_snapshots": "snapshot_id bigint, campaign_id bigint, generated_at timestamp, body string",
    "campaigns": "campaign_id bigint, name string, start_date date, end_date date, utc_offset int, skus array<string>",
    "campaign_goals": (
        "campaign_id bigint, section string, entry string, name string, "
        "recip bigint, txn bigint, rev bigint, cvr double, aov double"
    ),
    "campaign_days": "campaign_id bigint, local_date date, day_label string, note string",
    "state_zones": "state_code string, utc_offset int, zone_name string",
    "trial_offers": "offer_id bigint, customer_id string, offered boolean, is_test boolean",
    "trial_orders": (
        "order_key bigint, customer_id string, payment_status string, paid_at timestamp, ship_to_state_code string, "
        "shipping_cents bigint, "
        "order_items array<struct<sku: string, product_title: string, quantity: bigint, price_cents: bigint>>"
    ),
}

# A derived table that can be passed to `Shop` to avoid recomputing it.
ORDER_FACTS = "order_facts"


class Shop:
    """One shop's data: a folder with a Parquet file or folder `<name>.parquet` per table.

    Any table can be overridden with a DataFrame, such as an export that was read from CSV or is
    already typed. Only the tables that a job reads need to exist. Jobs apply the shop's `rules`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Rules = Rules(),
        **tables: DataFrame,
    ) -> None:
        if unknown := sorted(tables.keys() - SCHEMAS.keys() - {ORDER_FACTS}):
            raise ValueError(f"unknown tables: {', '.join(unknown)}")
        self.spark = spark
        self.rules = rules
        self._folder = folder
        self._given = tables

    @classmethod
    def of(cls, spark: SparkSession, source: str | Shop, **tables: DataFrame) -> Shop:
        """Create a shop from a folder path or an existing `Shop`, with `tables` as overrides."""
        if isinstance(source, Shop):
            return cls(
                spark, source._folder, source.rules, **{**source._given, **tables}
            )
        return cls(spark, source, **tables)

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        if name in self._given:
            raise ValueError(f"the table {name} must be read from the data folder here")
        if self._folder is None:
            raise ValueError(
                f"the table {name} is needed, but no data folder was given"
            )
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Return a table as stored, or its DataFrame override."""
        if name in self._given:
            return self._given[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stamp(self, name: str) -> tuple[int, ...]:
        """Return a table's fingerprint for change detection. It is constant for DataFrame overrides."""
        return (
            () if name in self._given else Folder(self.spark, self.path(name)).stamp()
        )

    def orders(self, *periods: Period) -> DataFrame:
        """Return the typed orders export, optionally filtered to rows dated in one of `periods`."""
        return _ensure_typed(self.table("export_orders"), ORDERS_EXPORT_SCHEMA, periods)

    def lines(self, *periods: Period) -> DataFrame:
        """Return the typed lines export, optionally filtered to rows dated in one of `periods`."""
        return _ensure_typed(self.table("export_lines"), LINES_EXPORT_SCHEMA, periods)

    def paid_orders(self, *periods: Period) -> DataFrame:
        """Return paid `orders`. Status is filtered before type coercion to allow Parquet predicate pushdown."""
        if ORDER_FACTS in self._given:
            return (
                self.facts(*periods)
                .withColumnRenamed("state", "ship_to_state_code")
                .select(*ORDERS_EXPORT_SCHEMA.typed_columns)
            )
        return _ensure_typed(
            self.table("export_orders").filter(IS_PAID), ORDERS_EXPORT_SCHEMA, periods
        )

    def paid_lines(self, *periods: Period) -> DataFrame:
        """Return paid `lines`, based on each line's own payment status."""
        return _ensure_typed(
            self.table("export_lines").filter(IS_PAID), LINES_EXPORT_SCHEMA, periods
        )

    def offered_lines(self) -> DataFrame:
        """Return `paid_lines` that may belong to a campaign, pushing SKU and date filters down to Parquet."""
        period, skus = get_campaign_scope(self.table("campaigns"))
        is_campaign_sku = F.col("sku").isin(skus) | (
            F.col("sku").isNull() & F.lit("" in skus)
        )
        return _ensure_typed(
            self.table("export_lines").filter(IS_PAID).filter(is_campaign_sku),
            LINES_EXPORT_SCHEMA,
            (period,),
        )

    def facts(self, *periods: Period) -> DataFrame:
        """Return precomputed `order_facts` if provided, otherwise compute them using the shop's rules."""
        if ORDER_FACTS in self._given:
            return filter_by_periods(self._given[ORDER_FACTS], periods)
        return self._joined(periods, F.lit(True))

    def shipments(self, *periods: Period) -> DataFrame:
        """Return the `facts` for shipped orders."""
        if ORDER_FACTS in self._given:
            return self.facts(*periods).filter("is_shipped")
        return self._joined(periods, is_shipped("ship_to_state_code"))

    def zones(self) -> DataFrame:
        """Return the `state_zones` table, falling back to US time zones if it does not exist."""
        name = "state_zones"
        table_exists = name in self._given or (
            self._folder is not None and Folder(self.spark, self.path(name)).exists()
        )
        return self.table(name) if table_exists else us_summer_zones(self.spark)

    def _joined(self, periods: tuple[Period, ...], order_filter: Column) -> DataFrame:
        """Join paid orders that match `order_filter` to their lines to build order facts.

        Lines count regardless of their own date, so when `periods` are given they are prefiltered by order id.
        """
        lines = self.paid_lines()
        if periods:
            candidate_orders = _ensure_typed(
                prefilter_by_periods(
                    self.table("export_orders").filter(IS_PAID), periods
                ),
                ORDERS_EXPORT_SCHEMA,
                (),
            )
            lines = apply_bloom_filter(
                lines, candidate_orders.filter(order_filter).select("order_id")
            )
        return order_facts(
            self.paid_orders(*periods).filter(order_filter), lines, self.rules
        )


def _ensure_typed(
    df: DataFrame, schema: ExportSchema, periods: tuple[Period, ...]
) -> DataFrame:
    return (
        filter_by_periods(df, periods)
        if "paid_at" in df.columns
        else coerce_types(df, schema, periods)
    )
