"""Backfill the order history from landed pages in calendar-month slices."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.clock import local_month, in_period
from cellarbook.jobs.export import fingerprint_pages
from cellarbook.operators.quality import compute_load_metrics
from cellarbook.operators.relational import ALL, latest, apply_bloom_filter
from cellarbook.session import run_concurrently, materialize, materialize_counting
from cellarbook.settings import Period
from cellarbook.sinks.shelf import OutputVersion, VersionedStore
from cellarbook.sources.exports import filter_by_periods
from cellarbook.sources.pages import (
    LOADED,
    OCCURRENCE_SORT_KEYS,
    flatten_lines,
    flatten_orders,
    get_rejected_pages,
    unpack_pages,
    select_unpacked_orders,
)
from cellarbook.sources.shop import Shop

log = logging.getLogger(__name__)

_FLATTENERS = {"orders": flatten_orders, "lines": flatten_lines}


@dataclass(frozen=True)
class _CommitState:
    """Cumulative state saved with each commit, so only the latest commit's metadata has to be read."""

    pages: str = ""
    """Fingerprint of the landed pages."""
    months: list[str] = field(default_factory=list)
    """Month partitions written by this commit."""
    holders: dict[str, int] = field(default_factory=dict)
    """Mapping from each month partition to the commit number it is read from."""
    loaded: list[str] = field(default_factory=list)
    """All slices loaded so far."""
    unfinished: dict[str, list[str]] = field(default_factory=dict)
    """Pending slices for each period that was only partially loaded from these pages."""
    may_be_stale: bool = False
    """Whether any commit so far was built from a different set of pages."""


class OrderHistory:
    """Order and line tables partitioned by `paid_month`, deduplicated to each order's latest occurrence.

    Each page is parsed once into a staging version that is reused across restarts and reloads. Each
    commit writes complete month partitions of both tables and records its slices. A partition is
    read from the latest commit that wrote it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._staging = VersionedStore(spark, f"{folder}/staging")
        self._commits = VersionedStore(spark, f"{folder}/months")

    def orders(self) -> DataFrame:
        """Return the stored orders, one row per order id."""
        return self._table("orders")

    def lines(self) -> DataFrame:
        """Return the stored order lines."""
        return self._table("lines")

    def quarantined_orders(self) -> DataFrame:
        """Return the orders that could not be loaded, each with a `reason` of no_id or no_date."""
        return self._staging.latest().read("quarantined_orders")

    def quarantined_pages(self) -> DataFrame:
        """Return the rejected pages, each with its `reason`."""
        return self._staging.latest().read("quarantined_pages")

    def summary(self) -> DataFrame:
        """Return the main columns of each stored order along with its line count."""
        line_counts = (
            self.lines().groupBy("order_id").agg(F.count("*").alias("line_count"))
        )
        columns = (
            "order_id",
            "paid_month",
            "paid_at",
            "payment_status",
            "total_cents",
            "shipping_cents",
        )
        return (
            self.orders()
            .select(*columns)
            .join(line_counts, "order_id", "left")
            .fillna(0, ["line_count"])
        )

    def audit(self, period: Period) -> DataFrame:
        """Return `compute_load_metrics` for `period`, plus exclusion counts by reason under 'all'.

        `warning` flags periods in which no order has a shipping charge. A warning is also logged
        if that holds for the entire period.
        """
        months = [f"{month_slice.start:%Y-%m}" for month_slice in period.month_slices()]
        load_metrics = compute_load_metrics(
            filter_by_periods(self.orders(), [period]),
            filter_by_periods(self.lines(), [period]),
            months,
        )
        exclusions = (
            self._staging.latest()
            .read("latest")
            .agg(
                F.expr(f"count_if(outcome != '{LOADED}') AS bad_pages"),
                F.expr("count_if(order_id = '' AND order_pos IS NOT NULL) AS blank_id"),
                F.expr("nvl(sum(occurrences - 1), 0) AS superseded"),
                F.expr("count_if(order_id != '' AND paid_at IS NULL) AS undated"),
                F.count_if(
                    (F.col("order_id") != "") & ~in_period(F.col("paid_at"), period)
                ).alias("out_of_range"),
            )
        )
        metrics = load_metrics.union(
            exclusions.unpivot(
                F.lit(ALL).alias("period"), exclusions.columns, "figure", "row_count"
            )
        )
        flagged_metrics = metrics.withColumn(
            "warning", F.expr("figure = 'with_shipping' AND row_count = 0")
        )
        audit_df, warning_count = materialize_counting(
            flagged_metrics, f"warning AND period = '{ALL}'"
        )
        if warning_count:
            log.warning(
                "no stored order has a shipping charge; the field census will show if the field was renamed"
            )
        return audit_df

    def load(
        self,
        shop: Shop,
        period: Period,
        max_slices: int | None = None,
        slices_per_commit: int = 12,
    ) -> list[Period]:
        """Load the orders paid in `period` and return any slices still pending due to `max_slices`.

        If the previous load of this period was incomplete and no pages have landed since, resume
        with the missing slices. Otherwise reload the whole period.
        """
        pages_fingerprint = fingerprint_pages(shop.table("order_pages"))
        state = self._ledger()
        missing = (
            state.unfinished.get(str(period), [])
            if state.pages == pages_fingerprint
            else []
        )
        pending = [Period.parse(s) for s in missing] or period.month_slices()
        slices_to_load = pending[:max_slices]
        staged_df = self._stage(shop, pages_fingerprint).read("latest")
        for offset in range(0, len(slices_to_load), slices_per_commit):
            batch = slices_to_load[offset : offset + slices_per_commit]
            self._commit(
                staged_df,
                batch,
                pages_fingerprint,
                {str(period): [str(s) for s in pending[offset + len(batch) :]]},
            )
            log.info("loaded %s", Period(batch[0].start, batch[-1].end))
        return pending[len(slices_to_load) :]

    def _ledger(self) -> _CommitState:
        latest_commit = next(self._commits.newest_first(), None)
        return _CommitState(**latest_commit.notes) if latest_commit else _CommitState()

    def _stage(self, shop: Shop, pages_fingerprint: str) -> OutputVersion:
        """Incrementally merge new pages into staging, keeping the latest occurrence of each order."""
        previous = next(self._staging.newest_first(), None)
        pages_df = shop.table("order_pages")
        if previous and previous.notes["pages"] == pages_fingerprint:
            return previous
        page_ids = pages_df.select("page_id")
        if previous:
            new_ids = materialize(
                page_ids.join(previous.read("page_ids"), "page_id", "left_anti")
            )
            pages_df = apply_bloom_filter(pages_df, new_ids).join(
                new_ids, "page_id", "left_semi"
            )
            page_ids = new_ids.union(previous.read("page_ids"))
        unpacked_df = unpack_pages(pages_df).withColumn("occurrences", F.lit(1))
        if previous:
            unpacked_df = unpacked_df.unionByName(
                previous.read("latest").drop("paid_month")
            )

        # Give rows without an id a surrogate key so they survive deduplication and reach the null-month partition.
        has_id = F.col("order_id") != ""
        keyed_df = unpacked_df.withColumn(
            "own_key", F.when(~has_id, F.struct("page_id", "order_pos"))
        )
        deduped_df = latest(
            keyed_df,
            ["order_id", "own_key"],
            OCCURRENCE_SORT_KEYS,
            summed=["occurrences"],
        ).drop("own_key")
        deduped_df = deduped_df.withColumn(
            "paid_month", F.when(has_id, local_month("paid_at"))
        )
        with self._staging.publish(pages=pages_fingerprint) as output:
            staged_df = output.write(
                "latest", deduped_df.hint("rebalance", "paid_month"), ["paid_month"]
            )
            null_month_df = staged_df.filter("paid_month IS NULL").drop(
                "paid_month", "occurrences"
            )
            reason = F.when(has_id, "no_date").otherwise("no_id")
            output.write_all(
                page_ids=page_ids,
                quarantined_orders=select_unpacked_orders(null_month_df).withColumn(
                    "reason", reason
                ),
                quarantined_pages=get_rejected_pages(null_month_df),
            )
        return output

    def _commit(
        self,
        staged_df: DataFrame,
        slices: Sequence[Period],
        pages_fingerprint: str,
        pending: dict[str, list[str]],
    ) -> None:
        """Refresh every order whose staged or stored payment date falls in `slices`."""
        state = self._ledger()
        months = {
            month_slice.start.date().replace(day=1).isoformat()
            for month_slice in slices
        }
        loaded_slices = sorted({*state.loaded, *map(str, slices)})
        incoming_df = filter_by_periods(_filter_months(staged_df, months), slices)
        if may_be_stale := state.may_be_stale or state.pages not in (
            "",
            pages_fingerprint,
        ):
            # Newer pages may have changed an order's payment date, moving it into or out of these slices.
            affected_ids = (
                filter_by_periods(self.orders(), slices)
                .select("order_id")
                .union(incoming_df.select("order_id"))
            )
            candidates_df = apply_bloom_filter(
                filter_by_periods(staged_df, [Period.parse(s) for s in loaded_slices]),
                affected_ids,
            )
            incoming_df = materialize(
                candidates_df.join(affected_ids, "order_id", "left_semi")
            )
            old_months = (
                self.orders()
                .join(incoming_df, "order_id", "left_semi")
                .select("paid_month")
            )
            months |= {
                str(month)
                for (month,) in old_months.union(incoming_df.select("paid_month"))
                .distinct()
                .collect()
            }
        in_slices = reduce(
            or_, (in_period(F.col("paid_at"), month_slice) for month_slice in slices)
        )

        def merge_table(name: str) -> DataFrame:
            merged_df = _FLATTENERS[name](incoming_df).withColumn(
                "paid_month", local_month("paid_at")
            )
            for existing_df in self._stored(name, months):
                merged_df = merged_df.unionByName(
                    existing_df.filter(~in_slices).join(
                        incoming_df, "order_id", "left_anti"
                    )
                )
            return merged_df

        with self._commits.publish() as commit:
            run_concurrently(
                commit.spark,
                lambda: commit.write("orders", merge_table("orders"), ["paid_month"]),
                lambda: commit.write("lines", merge_table("lines"), ["paid_month"]),
            )
            pending_by_period = (
                state.unfinished if state.pages == pages_fingerprint else {}
            ) | pending
            unfinished = {
                period: remaining
                for period, remaining in pending_by_period.items()
                if remaining
            }
            commit_by_month = state.holders | dict.fromkeys(months, commit.number)
            commit.notes = asdict(
                _CommitState(
                    pages_fingerprint,
                    sorted(months),
                    commit_by_month,
                    loaded_slices,
                    unfinished,
                    may_be_stale,
                )
            )

    def _stored(
        self, name: str, months: Collection[str] | None = None
    ) -> list[DataFrame]:
        """Read a table's current partitions as one DataFrame per commit, optionally limited to `months`."""
        months_by_commit: dict[int, list[str]] = {}
        for month, commit_id in self._ledger().holders.items():
            if months is None or month in months:
                months_by_commit.setdefault(commit_id, []).append(month)
        return [
            _filter_months(self._commits.edition(commit_id).read(name), partitions)
            for commit_id, partitions in months_by_commit.items()
        ]

    def _table(self, name: str) -> DataFrame:
        if not (dfs := self._stored(name)):
            raise FileNotFoundError(
                f"no slice has been loaded into {self._commits.folder}"
            )
        return reduce(DataFrame.unionByName, dfs)


def _filter_months(df: DataFrame, months: Collection[str]) -> DataFrame:
    return df.filter(F.col("paid_month").cast("string").isin(*months))
