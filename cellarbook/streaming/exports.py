"""Streaming jobs that process exported orders and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellarbook.functions.clock import local_date
from cellarbook.functions.numbers import sum_columns
from cellarbook.functions.wine import is_shipped
from cellarbook.operators.facts import (
    filter_dated,
    paid_magnums,
    filter_paid,
    paid_wine,
    filter_self_serve,
)
from cellarbook.operators.timing import SEND_WINDOW_HOURS
from cellarbook.session import release_materialized, materialize
from cellarbook.settings import SHOP_UTC_OFFSET
from cellarbook.sinks.keyed import KeyedTable
from cellarbook.sources.exports import (
    LINES_EXPORT_SCHEMA,
    ORDERS_EXPORT_SCHEMA,
    coerce_types,
)
from cellarbook.sources.shop import Shop
from cellarbook.streaming.job import ROCKSDB_STATE_STORE_CONF, AggregateJob, StreamJob

_DESTINATIONS_LAYOUT = ORDERS_EXPORT_SCHEMA.only(
    "order_id", "payment_status", "ship_to_state_code"
)
_PAYMENTS_LAYOUT = ORDERS_EXPORT_SCHEMA.only(
    "channel", "payment_status", "paid_at", "total_cents"
)
_WINE_SALES_LAYOUT = LINES_EXPORT_SCHEMA.only(
    "order_id",
    "payment_status",
    "paid_at",
    "quantity",
    "price_total_cents",
    "product_title",
    "vintage",
    "bottle_format",
)


class LiveOrderFacts(AggregateJob):
    """Maintain wine totals per order as orders and lines arrive on separate streams.

    The streams are unioned and aggregated by order id. Unlike a stream-stream join, this keeps a few
    aggregates per order in state instead of its rows, and either side may arrive first, by any margin.
    """

    feeds = {
        "export_orders": _DESTINATIONS_LAYOUT.text_schema,
        "export_lines": _WINE_SALES_LAYOUT.text_schema,
    }
    keys = ("order_id",)
    settings = ROCKSDB_STATE_STORE_CONF

    def transform(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        paid_orders = filter_paid(coerce_types(orders, _DESTINATIONS_LAYOUT)).select(
            "order_id",
            F.lit(1).alias("order_rows"),
            is_shipped("ship_to_state_code").alias("is_shipped"),
        )
        wine_lines = paid_wine(
            coerce_types(lines, _WINE_SALES_LAYOUT), self.shop.rules
        ).selectExpr(
            "order_id", "quantity AS bottles", "price_total_cents AS wine_revenue_cents"
        )
        by_order = paid_orders.unionByName(
            wine_lines, allowMissingColumns=True
        ).groupBy("order_id")
        return by_order.agg(
            *sum_columns("order_rows"),
            F.bool_or("is_shipped").alias("is_shipped"),
            *sum_columns("bottles", "wine_revenue_cents"),
        )

    def result(self) -> DataFrame:
        is_case = F.col("bottles") >= self.shop.rules.case_bottles
        return self.table.read().filter("order_rows > 0").withColumn("is_case", is_case)


class MagnumSales(StreamJob):
    """Maintain magnum sales per local date and vintage, with an exact distinct order count.

    Structured Streaming does not support exact distinct counts, so the job also stores the order ids
    seen per date and vintage. Each micro-batch adds only previously unseen orders to the count.
    """

    feeds = {"export_lines": _WINE_SALES_LAYOUT.text_schema}
    keys = ("local_date", "vintage")

    def __init__(self, shop: Shop, folder: str) -> None:
        super().__init__(shop, folder)
        self.table = KeyedTable(self.spark, f"{folder}/table", self.keys)
        self._seen = KeyedTable(
            self.spark, f"{folder}/orders", [*self.keys, "order_id"]
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return filter_dated(
            paid_magnums(coerce_types(lines, _WINE_SALES_LAYOUT), self.shop.rules)
        ).select(
            local_date("paid_at", SHOP_UTC_OFFSET).alias("local_date"),
            F.col("effective_vintage").alias("vintage"),
            "order_id",
            F.col("quantity").alias("units"),
            F.col("price_total_cents").alias("revenue_cents"),
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.store)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Record a micro-batch's new orders and add its sales to the affected daily totals."""
        if self.table.has_batch(batch_id):
            return
        order_keys = [*self.keys, "order_id"]
        order_sales = materialize(
            batch.groupBy(order_keys).agg(*sum_columns("units", "revenue_cents"))
        )
        if not self._seen.has_batch(batch_id):
            new_orders = order_sales.select(order_keys)
            if self._seen.exists():
                new_orders = new_orders.join(
                    self._seen.read(matching=new_orders), order_keys, "left_anti"
                )
            self._seen.upsert(new_orders.withColumn("order_count", F.lit(1)), batch_id)
        partial_totals = order_sales.unionByName(
            self._seen.changes(batch_id), allowMissingColumns=True
        ).drop("order_id")
        if self.table.exists():
            partial_totals = partial_totals.unionByName(
                self.table.read().join(order_sales, list(self.keys), "left_semi")
            )
        self.table.upsert(
            partial_totals.groupBy(*self.keys).agg(
                *sum_columns("units", "revenue_cents", "order_count")
            ),
            batch_id,
        )
        release_materialized(order_sales)

    def result(self) -> DataFrame:
        return self.table.read()


class OrderVelocity(AggregateJob):
    """Aggregate self-serve orders in three-hour windows sliding hourly, to monitor response to a campaign send."""

    feeds = {"export_orders": _PAYMENTS_LAYOUT.text_schema}
    keys = ("window_start",)

    def transform(self, orders: DataFrame) -> DataFrame:
        self_serve_orders = filter_self_serve(
            filter_paid(coerce_types(orders, _PAYMENTS_LAYOUT))
        )
        window_totals = self_serve_orders.groupBy(
            F.window("paid_at", f"{SEND_WINDOW_HOURS} hours", "1 hour")
        ).agg(
            F.count("*").alias("order_count"),
            F.expr("count_if(channel = 'Web') AS web_orders"),
            *sum_columns("total_cents"),
        )
        return window_totals.selectExpr(
            "window.start AS window_start", "order_count", "web_orders", "total_cents"
        )
