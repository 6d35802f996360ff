"""Data quality checks that catch a bad load before it reaches downstream analysis."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.clock import local_month
from cellarbook.functions.documents import entries, json_type
from cellarbook.functions.numbers import percent, sum_columns
from cellarbook.operators.relational import ALL, densify, lookup, values
from cellarbook.session import materialize

# Bin edges for the shipping charge histogram, in cents. The second bin holds the one-dollar charges.
CHARGE_BIN_EDGES = (0, 1, 150, 2500, 5000, 7500, 10000, 15000, 100_000_000_000)


def load_count_aggregates() -> list[Column]:
    """Return aggregates that count all typed orders, those with a state, and those with a shipping charge."""
    return [
        F.expr("count(*) AS order_count"),
        F.expr("count_if(ship_to_state_code != '') AS with_state"),
        F.expr("count_if(shipping_cents > 0) AS with_shipping"),
    ]


def missing_shipping_warning() -> Column:
    """Flag `load_count_aggregates` results with no charged orders, which suggests the shipping field was renamed."""
    return F.expr("with_shipping = 0 AS warning")


def load_checks(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute counts and sums of a typed export for each UTC month that has orders, regardless of status."""
    month = local_month("paid_at").alias("paid_month")
    order_stats = orders.groupBy(month).agg(
        *load_count_aggregates(), *sum_columns("shipping_cents")
    )
    line_stats = lines.groupBy(month).agg(
        F.count("*").alias("line_count"), F.sum("price_total_cents").alias("line_cents")
    )
    checks = lookup(order_stats, line_stats, ["paid_month"]).fillna(
        0, ["line_count", "line_cents"]
    )
    count_columns = ("order_count", "line_count", "with_state", "with_shipping")
    return checks.select(
        "paid_month",
        *count_columns,
        "shipping_cents",
        "line_cents",
        missing_shipping_warning(),
    )


def build_charge_histogram(
    orders: DataFrame, edges: Sequence[int] = CHARGE_BIN_EDGES
) -> DataFrame:
    """Count orders with a state per shipping charge bin, from `low_cents` (inclusive) to `high_cents` (exclusive)."""
    bounds = F.lit(list(edges)).cast("array<bigint>")
    charges = (
        orders.filter("ship_to_state_code != ''")
        .groupBy("shipping_cents")
        .agg(F.count("*").alias("order_count"))
    )
    bin_index = F.size(F.filter(bounds, lambda edge: edge <= F.col("shipping_cents")))
    counts = charges.groupBy(bin_index.alias("band")).agg(*sum_columns("order_count"))
    return densify(
        counts,
        values(orders.sparkSession, "band", range(1, len(edges))),
        ["order_count"],
    ).select(
        "band",
        F.element_at(bounds, F.col("band")).alias("low_cents"),
        F.element_at(bounds, F.col("band") + 1).alias("high_cents"),
        "order_count",
    )


def compute_load_metrics(
    orders: DataFrame, lines: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Compute a `row_count` per `figure` and `period` for tables partitioned by `paid_month`, defaulting to 0.

    The periods are `months`, formatted like 2026-07, and 'all'. `figure` names the metric: orders, lines,
    orders with a state, orders with a shipping charge, or a bin of `build_charge_histogram`.
    """
    has_state = F.col("ship_to_state_code") != ""
    charge = F.col("shipping_cents")
    conditions = {
        "orders": F.lit(True),
        "with_state": has_state,
        "with_shipping": charge > 0,
    }
    for bin_index, (low, high) in enumerate(pairwise(CHARGE_BIN_EDGES), 1):
        conditions[f"band_{bin_index}"] = has_state & (charge >= low) & (charge < high)
    order_counts = orders.groupBy("paid_month").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    line_counts = lines.groupBy("paid_month").agg(F.count("*").alias("lines"))
    period = F.explode(
        F.array(F.substring(F.col("paid_month").cast("string"), 1, 7), F.lit(ALL))
    )
    counts = order_counts.unionByName(line_counts, allowMissingColumns=True).withColumn(
        "period", period
    )
    filled = counts.unionByName(
        values(orders.sparkSession, "period", [*months, ALL]), allowMissingColumns=True
    )
    return (
        filled.groupBy("period")
        .agg(*sum_columns(*conditions, "lines"))
        .unpivot("period", None, "figure", "row_count")
    )


def profile_order_fields(occurrences: DataFrame) -> DataFrame:
    """Report the frequency and first and last fetch time of each top-level order field, by JSON type."""
    fields = occurrences.select(
        "fetched_at",
        F.posexplode_outer(entries(F.col("order"))).alias(
            "index", "field_name", "value"
        ),
    )
    profile = fields.groupBy(
        "field_name", json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("order_count"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        # Every order, even an empty one, has exactly one first row, so these sum to the total order count.
        F.expr("count_if(coalesce(index, 0) = 0) AS first_rows"),
    )
    profile = materialize(profile)
    return profile.filter("field_name IS NOT NULL").select(
        "field_name",
        "json_type",
        "order_count",
        percent("order_count", profile.agg(F.sum("first_rows")).scalar()).alias(
            "order_pct"
        ),
        "first_fetched_at",
        "last_fetched_at",
    )


def reconcile_exports(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find duplicates and mismatches in the order and line exports, returning one row per order ID and issue.

    Order amounts are unioned with negated line amounts and summed, which avoids a join.
    """
    keys = ("order_id", "payment_status")
    measures = ("order_rows", "line_rows", "unit_gap", "cent_gap")
    order_amounts = orders.selectExpr(
        *keys, "1 AS order_rows", "item_qty AS unit_gap", "sub_total_cents AS cent_gap"
    )
    line_amounts = lines.selectExpr(
        *keys,
        "1 AS line_rows",
        "-quantity AS unit_gap",
        "-price_total_cents AS cent_gap",
    )
    by_status = (
        order_amounts.unionByName(line_amounts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*sum_columns(*measures))
    )
    duplicate_lines = (
        lines.filter("line_item_id != ''")
        .groupBy("order_id", "line_item_id")
        .count()
        .filter("count > 1")
    )
    by_order = (
        by_status.unionByName(duplicate_lines, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            *sum_columns(*measures),
            F.count("payment_status").alias("statuses"),
            F.count("line_item_id").alias("repeats"),
        )
    )
    is_comparable = "order_rows = 1 AND line_rows > 0"
    checks = {
        "repeated_order": "order_rows > 1",
        "no_lines": "line_rows = 0",
        "no_order": "order_rows = 0",
        "repeated_line": "repeats > 0",
        "quantity": f"{is_comparable} AND unit_gap != 0",
        "sub_total": f"{is_comparable} AND cent_gap != 0",
        "status": f"{is_comparable} AND statuses > 1",
    }
    issues = F.explode(
        F.array(
            *(F.when(F.expr(condition), issue) for issue, condition in checks.items())
        )
    )
    return by_order.select(
        "order_id", issues.alias("issue"), "order_rows", "line_rows"
    ).filter("issue IS NOT NULL")
