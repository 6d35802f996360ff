"""Streaming jobs that process raw order pages."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cellarbook.functions.clock import local_date
from cellarbook.functions.numbers import sum_columns, total
from cellarbook.operators.actuals import ITEM_FIELDS, ORDER_COLUMNS
from cellarbook.operators.quality import load_count_aggregates, missing_shipping_warning
from cellarbook.session import release_materialized, materialize_counting
from cellarbook.sinks.shelf import OutputVersion, VersionedStore
from cellarbook.sources.audiences import get_malformed_documents
from cellarbook.sources.pages import (
    LOADED,
    OCCURRENCE_SORT_KEYS,
    PAGE_METADATA_COLUMNS,
    flat_line_columns,
    flat_order_columns,
    page_orders,
    get_rejected_pages,
    rejected_page_columns,
    unpack_pages,
    select_unpacked_orders,
)
from cellarbook.sources.shop import SCHEMAS, Shop
from cellarbook.streaming.job import AggregateJob, StreamJob
from cellarbook.streaming.versions import LiveActuals

log = logging.getLogger(__name__)


class PageIngest(StreamJob):
    """Append the orders and lines of valid pages to stored tables, and quarantine invalid pages.

    The tables are partitions of a single Spark file sink, so each page is parsed once and the sink's
    metadata log commits its rows to all tables atomically and exactly once.
    """

    feeds = {"order_pages": SCHEMAS["order_pages"]}

    def transform(self, pages: DataFrame) -> DataFrame:
        routing_conditions = {
            "orders": "order_pos IS NOT NULL",
            "pages": "opens_page",
            "quarantine": f"outcome != '{LOADED}'",
        }
        single_row_tables = F.array(
            *(
                F.when(F.expr(condition), name)
                for name, condition in routing_conditions.items()
            )
        )
        target_tables = F.concat(
            F.array_repeat(F.lit("lines"), F.col("line_count")), single_row_tables
        )
        routed = F.inline_outer(F.arrays_zip(target_tables, "order_items")).alias(
            "table", "item"
        )
        columns_by_table = {
            "orders": flat_order_columns(),
            "lines": flat_line_columns(F.col("item")),
            "pages": ["page_id", "fetched_at", "outcome"],
            "quarantine": rejected_page_columns(),
        }
        table_structs = (
            F.when(F.col("table") == name, F.struct(*columns)).alias(name)
            for name, columns in columns_by_table.items()
        )
        return (
            unpack_pages(pages)
            .select("*", routed)
            .filter("`table` IS NOT NULL")
            .select(*table_structs, "table")
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.format("parquet")
            .partitionBy("table")
            .option("path", f"{self.folder}/tables")
        )

    def table(self, name: str) -> DataFrame:
        """Read one output table: `orders`, `lines`, `quarantine` or `pages` (every page's outcome)."""
        return self._stored().filter(F.col("table") == name).select(f"{name}.*")

    def result(self) -> DataFrame:
        """Return one row per page with its outcome, stored order and line counts, and total amount."""
        stored = self._stored().filter("`table` != 'quarantine'")
        return stored.groupBy(
            F.coalesce("pages.page_id", "orders.page_id", "lines.page_id").alias(
                "page_id"
            )
        ).agg(
            F.max("pages.outcome").alias("outcome"),
            F.count("orders.page_id").alias("order_count"),
            F.count("lines.page_id").alias("line_count"),
            total("orders.total_cents").alias("total_cents"),
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(f"{self.folder}/tables")

    @cached_property
    def _schema(self) -> StructType:
        return self.transform(
            self.spark.createDataFrame([], SCHEMAS["order_pages"])
        ).schema


class LivePageActuals(LiveActuals):
    """Compute `LiveActuals` directly from raw pages, parsing each once in the micro-batch that ingests it.

    Each occurrence of an order is treated as a version, ordered by fetch time rather than arrival time.
    """

    feeds = {"order_pages": SCHEMAS["order_pages"]}

    def __init__(self, shop: Shop, folder: str) -> None:
        super().__init__(shop, folder)
        self._set_aside = VersionedStore(self.spark, f"{folder}/quarantine")

    def transform(self, pages: DataFrame) -> DataFrame:
        return unpack_pages(pages, ITEM_FIELDS).select(
            *OCCURRENCE_SORT_KEYS, *PAGE_METADATA_COLUMNS, *ORDER_COLUMNS
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        unpacked, rejected_count = materialize_counting(batch, f"outcome != '{LOADED}'")
        committed_batch_ids = self._set_aside.numbers()
        if batch_id not in committed_batch_ids and (
            rejected_count or not committed_batch_ids
        ):
            with self._set_aside.publish(batch_id) as output_version:
                output_version.write("pages", get_rejected_pages(unpacked))
        version_id = F.struct(*OCCURRENCE_SORT_KEYS).alias("version_id")
        super().store(
            select_unpacked_orders(unpacked).select(version_id, *ORDER_COLUMNS),
            batch_id,
        )
        release_materialized(unpacked)

    def lookup_tables(self) -> dict[str, DataFrame]:
        return {
            **super().lookup_tables(),
            "unreadable": get_malformed_documents(self.shop.table("audience_files")),
        }

    def publish(self, output_version: OutputVersion, totals: DataFrame) -> None:
        super().publish(output_version, totals)
        output_version.write("quarantined_audience_files", self.lookups["unreadable"])

    def quarantined_pages(self) -> DataFrame:
        """Return all pages quarantined so far, each with its rejection `reason`."""
        return self._set_aside.read_all("pages")


class LoadQualityMonitor(AggregateJob):
    """Maintain load quality metrics per fetch date, and warn about dates with no shipping charges."""

    feeds = {"order_pages": SCHEMAS["order_pages"]}
    keys = ("fetch_date",)

    def transform(self, pages: DataFrame) -> DataFrame:
        by_fetch_date = page_orders(pages).groupBy(
            local_date("fetched_at").alias("fetch_date")
        )
        count_columns = ("order_count", "line_count", "with_state", "with_shipping")
        return by_fetch_date.agg(
            *load_count_aggregates(), *sum_columns("line_count")
        ).select("fetch_date", *count_columns, missing_shipping_warning())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(batch, batch_id)
        for row in self.table.changes(batch_id).filter("warning").collect():
            log.warning(
                "none of the %d orders fetched on %s has a shipping charge",
                row.order_count,
                row.fetch_date,
            )
