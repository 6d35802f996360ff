"""Streaming jobs over order versions, where each new version supersedes the previous one."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellarbook.functions.clock import local_date
from cellarbook.functions.numbers import sum_over, sum_columns
from cellarbook.functions.wine import is_wine
from cellarbook.jobs.current_orders import CurrentOrders
from cellarbook.operators import actuals
from cellarbook.operators.audiences import build_audience_directory
from cellarbook.operators.facts import filter_dated, with_order_flags, filter_paid
from cellarbook.operators.orders import item_revenue, item_units
from cellarbook.operators.rates import count_orders_by_charge, build_modal_rate_card
from cellarbook.operators.relational import (
    fingerprint,
    hot_keys,
    latest,
    prefilter_by_keys,
    with_previous,
)
from cellarbook.operators.subsidy import AMOUNT_COLUMNS, add_subsidy_amounts
from cellarbook.session import run_concurrently, release_materialized, materialize_all
from cellarbook.sinks.keyed import KeyedTable
from cellarbook.sinks.shelf import OutputVersion, VersionedStore
from cellarbook.sources.shop import SCHEMAS, Shop
from cellarbook.sources.snapshots import read_actuals, write_snapshots
from cellarbook.sources.versions import clean_versions
from cellarbook.streaming.job import StreamJob

# Number of its own output versions that a running job retains, since readers may still be using them.
KEPT_EDITIONS = 4

_VERSION_KEYS = ("order_id", "version_id")


class CurrentOrderTotals(StreamJob):
    """Incrementally maintain totals over the current version of every order.

    Each micro-batch adds the contributions of new versions and subtracts those of superseded ones,
    which avoids aggregating the full history. This is only valid while the lookup tables are unchanged,
    so a micro-batch that detects a change recomputes the totals from the stored orders.
    """

    feeds = {"order_versions": SCHEMAS["order_versions"]}
    keys: ClassVar[tuple[str, ...]]
    measures: ClassVar[tuple[str, ...]]

    watched: ClassVar[tuple[str, ...]] = ()
    """Shop tables whose changes trigger a refresh of `lookups`. Otherwise lookups are loaded once per run."""

    def __init__(self, shop: Shop, folder: str) -> None:
        super().__init__(shop, folder)
        self.orders = CurrentOrders(self.spark, f"{folder}/orders")
        self.published = VersionedStore(self.spark, f"{folder}/published")
        self.lookups: dict[str, DataFrame] = {}
        self._stamps: list[tuple[int, ...]] | None = None
        self._basis = ""

    @abstractmethod
    def lookup_tables(self) -> dict[str, DataFrame]:
        """Return the tables, other than orders, that the results depend on. They are exposed as `lookups`."""

    @abstractmethod
    def contribution(self, orders: DataFrame) -> DataFrame:
        """Return the `keys` and `measures` that orders with a `weight` column contribute to the totals."""

    def publish(self, output: OutputVersion, totals: DataFrame) -> None:
        """Write any additional datasets to the output version that holds a micro-batch's totals."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.store)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of versions into the stored orders and publish the updated totals."""
        previous = next(self.published.newest_first(), None)
        if previous and previous.number == batch_id:
            return
        changes, _ = run_concurrently(
            self.spark, lambda: self.orders.merge(batch, batch_id), self._renew_lookups
        )
        if previous and previous.notes["basis"] == self._basis:
            partials = self.contribution(changes).unionByName(previous.read("totals"))
        else:
            partials = self.contribution(
                self.orders.read().withColumn("weight", F.lit(1))
            )
        with self.published.publish(batch_id, basis=self._basis) as output:
            self.publish(
                output,
                output.write(
                    "totals",
                    partials.groupBy(*self.keys).agg(*sum_columns(*self.measures)),
                ),
            )
        self.published.withdraw_own(
            keep=range(batch_id - KEPT_EDITIONS + 1, batch_id + 1)
        )

    def _renew_lookups(self) -> None:
        stamps = [self.shop.stamp(name) for name in self.watched]
        if stamps != self._stamps:
            tables = self.lookup_tables()
            stale_lookups = self.lookups
            self.lookups = dict(zip(tables, materialize_all(*tables.values())))
            release_materialized(*stale_lookups.values())
            self._stamps, self._basis = stamps, fingerprint(*self.lookups.values())


class LiveActuals(CurrentOrderTotals):
    """Publish every campaign's snapshot after each micro-batch, as orders arrive, change or are refunded."""

    keys = actuals.ENTRY_KEYS
    measures = actuals.AGGREGATE_MEASURES
    watched = ("campaigns", "campaign_goals", "audience_files")

    def transform(self, versions: DataFrame) -> DataFrame:
        return clean_versions(versions, actuals.ITEM_FIELDS).select(
            "version_id", *actuals.ORDER_COLUMNS
        )

    def lookup_tables(self) -> dict[str, DataFrame]:
        campaigns = self.shop.table("campaigns")
        return {
            "campaigns": campaigns,
            "entries": actuals.campaign_entries(
                campaigns, self.shop.table("campaign_goals")
            ),
            "directory": build_audience_directory(self.shop.table("audience_files")),
        }

    def contribution(self, orders: DataFrame) -> DataFrame:
        buyers = prefilter_by_keys(
            self.lookups["directory"], orders.select("customer_id")
        )
        return actuals.campaign_contributions(orders, self.lookups["campaigns"], buyers)

    def publish(self, output: OutputVersion, totals: DataFrame) -> None:
        actuals_df = actuals.campaign_actuals(totals, self.lookups["entries"])
        write_snapshots(output, actuals_df, self.lookups["campaigns"])

    def result(self) -> DataFrame:
        return read_actuals(self.published.latest())


class DailyShippingSubsidy(CurrentOrderTotals):
    """Maintain the shipping subsidy per UTC day, using standard rates inferred from the exports.

    The rates are fitted on the first run and persisted in the job's folder, so a restart never reprices a day.
    """

    keys = ("paid_date",)
    measures = ("order_count", *AMOUNT_COLUMNS)

    def transform(self, versions: DataFrame) -> DataFrame:
        wine = F.filter(
            "order_items",
            lambda item: is_wine(item["product_title"], self.shop.rules.non_wine_words),
        )
        return clean_versions(versions, ("product_title", "quantity")).select(
            "version_id",
            "order_id",
            "payment_status",
            "paid_at",
            "shipping_cents",
            F.col("ship_to_state_code").alias("state"),
            sum_over(wine, item_units).alias("bottles"),
        )

    def lookup_tables(self) -> dict[str, DataFrame]:
        rate_card_store = VersionedStore(self.spark, f"{self.folder}/card")
        if not rate_card_store.numbers():
            with rate_card_store.publish() as output:
                output.write(
                    "card",
                    build_modal_rate_card(
                        count_orders_by_charge(self.shop.shipments())
                    ),
                )
        return {"card": rate_card_store.latest().read("card")}

    def contribution(self, orders: DataFrame) -> DataFrame:
        shipped = with_order_flags(
            filter_dated(filter_paid(orders)), self.shop.rules
        ).filter("is_shipped")
        subsidies = add_subsidy_amounts(
            shipped.withColumnRenamed("weight", "order_count"), self.lookups["card"]
        )
        return subsidies.select(
            local_date("paid_at").alias("paid_date"), *self.measures
        )

    def result(self) -> DataFrame:
        return self.published.latest().read("totals").filter("order_count > 0")


class PaidReversals(StreamJob):
    """Track the versions at which an order left the paid status, which explain drops in the live metrics.

    A summary of every version is stored along with its predecessor. A late-arriving version is inserted
    into its order's history, so it can add, update or remove a reversal.
    """

    feeds = {"order_versions": SCHEMAS["order_versions"]}

    def __init__(self, shop: Shop, folder: str) -> None:
        super().__init__(shop, folder)
        self._history = KeyedTable(self.spark, f"{folder}/history", _VERSION_KEYS)
        # A stored version's status never changes. Reading it as a key pushes status filters below the shuffle.
        self._by_status = KeyedTable(
            self.spark, f"{folder}/history", [*_VERSION_KEYS, "payment_status"]
        )

    def transform(self, versions: DataFrame) -> DataFrame:
        item_cents = sum_over("order_items", item_revenue).alias("item_cents")
        valid_versions = clean_versions(versions, ("quantity", "price_cents")).filter(
            "order_id != ''"
        )
        return valid_versions.select(
            "version_id", "order_id", "seen_at", "payment_status", item_cents
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.store)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's new versions and any stored versions whose predecessor has changed."""
        if self._history.has_batch(batch_id):
            return
        versions = batch.selectExpr(
            "*", "false AS is_stored", "bigint(NULL) AS stored_after"
        )
        stored = None
        if self._history.exists():
            stored = self._history.fetch(matching=batch.select("order_id"))
            versions = versions.union(
                stored.selectExpr(*batch.columns, "true", "previous.version_id")
            )
        if hot_key_hashes := hot_keys(versions, "order_id"):
            is_hot_key = F.xxhash64("order_id").isin(*hot_key_hashes)
            hot_key_changes = _get_changed_versions(
                versions.filter(is_hot_key), in_blocks=True
            )
            other_changes = _get_changed_versions(
                versions.filter(~is_hot_key).repartition("order_id"), in_blocks=False
            )
            changes = hot_key_changes.union(other_changes).repartitionByRange(
                *_VERSION_KEYS
            )
        else:
            # A single shuffle covers deduplication, the previous-version lookup and the range-partitioned write.
            changes = _get_changed_versions(
                versions.repartitionByRange("order_id"), in_blocks=False
            )
        self._history.upsert(changes, batch_id)
        if stored is not None:
            release_materialized(stored)

    def result(self) -> DataFrame:
        reversals = self._by_status.read().filter(
            "payment_status != 'Paid' AND previous.payment_status = 'Paid'"
        )
        return reversals.selectExpr(
            "version_id",
            "order_id",
            "seen_at",
            "payment_status",
            "previous.version_id AS paid_version_id",
            "previous.item_cents AS lost_cents",
        )


def _get_changed_versions(versions: DataFrame, in_blocks: bool) -> DataFrame:
    """Deduplicate versions and add `previous`, omitting those already stored with the same predecessor."""
    deduplicated = latest(versions, _VERSION_KEYS, ["is_stored"])
    summary = F.struct("version_id", "payment_status", "item_cents")
    with_predecessor = with_previous(
        deduplicated, "order_id", "version_id", summary, in_blocks
    )
    changes = with_predecessor.filter(
        "NOT (is_stored AND stored_after <=> previous.version_id)"
    )
    return changes.drop("is_stored", "stored_after")
