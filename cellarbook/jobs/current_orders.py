"""Maintain a table with the current version of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.numbers import sum_over
from cellarbook.operators.orders import item_revenue, item_units
from cellarbook.session import run_concurrently
from cellarbook.sinks.keyed import KeyedTable
from cellarbook.sinks.shelf import VersionedStore
from cellarbook.sources.versions import clean_versions


class CurrentOrders:
    """Table with one row per order id. A row is replaced in full, and only by a higher `version_id`.

    Merges are therefore idempotent and batches can arrive out of order. An interrupted merge leaves
    the table unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(
            spark, f"{folder}/table", ["order_id"], transient=["replaced"]
        )
        self._set_aside = VersionedStore(spark, f"{folder}/quarantine")

    def upsert(self, versions: DataFrame) -> None:
        """Upsert a batch of `order_versions`, quarantining rows without an order id."""

        def write_quarantine() -> None:
            with self._set_aside.publish() as output:
                output.write(
                    "versions", versions.filter("order_id IS NULL OR order_id = ''")
                )

        changes = self._changes(clean_versions(versions)).drop("replaced")
        run_concurrently(
            versions.sparkSession, write_quarantine, lambda: self._table.upsert(changes)
        )

    def merge(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch of cleaned versions and return its changelog as weighted rows.

        A version that became current has `weight` 1, and the one it replaced is retracted with -1.
        Replaying a `batch_id` returns its original changelog.
        """
        if not self._table.has_batch(batch_id):
            self._table.upsert(self._changes(versions), batch_id)
        changes = self._table.changes(batch_id)
        retractions = changes.filter("replaced IS NOT NULL").selectExpr(
            "replaced.*", "-1 AS weight"
        )
        return changes.selectExpr(*versions.columns, "1 AS weight").unionByName(
            retractions
        )

    def read(self) -> DataFrame:
        """Return the current version of each order."""
        return self._table.read()

    def summary(self) -> DataFrame:
        """Return the current orders with their items aggregated into a count, units and revenue."""
        return self.read().select(
            "order_id",
            "version_id",
            "customer_id",
            "channel",
            "payment_status",
            "paid_at",
            "shipping_cents",
            F.size("order_items").cast("long").alias("item_count"),
            sum_over("order_items", item_units).alias("units"),
            sum_over("order_items", item_revenue).alias("revenue_cents"),
        )

    def quarantine(self) -> DataFrame:
        """Return the versions quarantined by `upsert`, deduplicated on `version_id`."""
        return self._set_aside.read_all("versions").dropDuplicates(["version_id"])

    def _changes(self, versions: DataFrame) -> DataFrame:
        """Return the versions to upsert, each with the stored row it supersedes (if any) in `replaced`."""
        incoming_df = versions.filter("order_id != ''")
        candidates_df = incoming_df.selectExpr(
            "*", "if(false, version_id, NULL) AS stored_id"
        )
        if self._table.exists():
            existing_df = self._table.read(matching=incoming_df.select("order_id"))
            candidates_df = candidates_df.unionByName(
                existing_df.selectExpr("*", "version_id AS stored_id")
            )
        version_struct = f"struct({', '.join(versions.columns)})"
        latest_df = candidates_df.groupBy("order_id").agg(
            F.expr(f"max_by({version_struct}, version_id) AS winner"),
            F.expr(f"max_by({version_struct}, stored_id) AS replaced"),
            F.expr("max(version_id) <=> max(stored_id) AS is_unchanged"),
        )
        return (
            latest_df.filter("NOT is_unchanged")
            .select("winner.*", "replaced")
            .repartitionByRange("order_id")
        )
