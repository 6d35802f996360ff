"""Approximate aggregations using mergeable sketches whose size is independent of the number of orders."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.clock import local_month
from cellarbook.functions.numbers import sum_columns
from cellarbook.operators.facts import filter_dated, filter_paid
from cellarbook.operators.rates import full_freight
from cellarbook.operators.relational import ALL, aggregate_by_grain
from cellarbook.session import materialize

# 2^14 registers or retained hashes give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000

BUYER_GRAINS = {
    "month_channel": ("paid_month", "channel"),
    "month": ("paid_month",),
    "channel": ("channel",),
    "total": (),
}

# Frequent-items sketches are merged in groups of this many tasks before the final merge.
_MERGE_FAN_IN = 512


def buyer_sketches(orders: DataFrame) -> DataFrame:
    """Count known customers' dated, paid orders and build a HyperLogLog buyer sketch per UTC month and channel."""
    paid_orders = filter_dated(
        filter_paid(orders).filter("customer_id != ''")
    ).withColumn("paid_month", local_month("paid_at"))
    return paid_orders.groupBy("paid_month", "channel").agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge `buyer_sketches` from one or more loads to estimate distinct buyers at each of the `BUYER_GRAINS`."""
    formatted = sketches.withColumn(
        "paid_month", F.date_format("paid_month", "yyyy-MM")
    )
    buyers = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers")
    return aggregate_by_grain(
        formatted, BUYER_GRAINS, [*sum_columns("order_count"), buyers]
    )


def estimate_shipping_quantiles(
    shipments: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of full-freight charges per season and size bucket. Each is an observed charge."""
    quantiles = F.percentile_approx(
        "shipping_cents",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    grouped = full_freight(shipments).groupBy("season", "bucket")
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    summary = grouped.agg(F.count("*").alias("order_count"), by_percentile.alias("at"))
    return summary.select(
        "*", F.explode("at").alias("percentile", "charge_cents")
    ).select("season", "bucket", "percentile", "order_count", "charge_cents")


def find_frequent_discount_codes(
    orders: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find every discount code with at least `min_share` of uses on paid orders, and none below half that share.

    A frequent-items sketch is accurate to within an eighth of `min_share`, so the long tail of
    single-use codes is never shuffled.
    """
    threshold = 0.75 * min_share
    max_items_tracked = math.ceil(32 / min_share)
    codes = F.array_remove(F.array_distinct(F.split("discount_codes", r"\|")), "")
    code_uses = (
        filter_paid(orders)
        .filter("discount_codes != ''")
        .select(F.explode(codes).alias("code"))
    )
    partial_sketches = (
        code_uses.withColumn(
            "task_group", F.floor(F.spark_partition_id() / _MERGE_FAN_IN)
        )
        .groupBy("task_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(code, {max_items_tracked}) AS summary"),
            F.count("*").alias("total_uses"),
        )
    )
    # Spark fails when combining zero sketches. Group by a constant key so empty input yields no rows instead.
    combined_sketch = F.expr(
        f"approx_top_k_combine(summary, {max_items_tracked}) AS summary"
    )
    merged = partial_sketches.groupBy(F.lit(ALL)).agg(
        combined_sketch, *sum_columns("total_uses")
    )
    top_codes = merged.selectExpr(
        f"inline(approx_top_k_estimate(summary, {math.ceil(2 / min_share)})) AS (code, uses)",
        "total_uses",
    )
    return top_codes.filter(F.col("uses") >= threshold * F.col("total_uses"))


def estimate_campaign_overlap(lines: DataFrame) -> DataFrame:
    """Estimate the buyers shared by each pair of campaigns, using `campaign_lines` that have a customer ID.

    Buyers are aggregated into one theta sketch per campaign. Only the sketches are intersected, so
    the pairwise cost depends on the number of campaigns rather than the number of customers.
    """
    sketch = F.theta_sketch_agg("customer_id", SKETCH_BITS)
    by_campaign = lines.filter("customer_id != ''").groupBy("campaign_id")
    sketches = materialize(
        by_campaign.agg(
            sketch.alias("sketch"), F.theta_sketch_estimate(sketch).alias("buyers")
        )
    )
    campaign_ids = sketches.agg(
        F.array_sort(F.collect_list("campaign_id")).alias("ids")
    )
    pairs = campaign_ids.selectExpr(
        "ids", "posexplode(ids) AS (index, campaign_id)"
    ).selectExpr(
        "campaign_id", "explode(slice(ids, index + 2, size(ids))) AS other_campaign_id"
    )
    other_sketches = sketches.toDF(*(f"other_{name}" for name in sketches.columns))
    shared_buyers = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "other_sketch")
    )
    return (
        pairs.join(sketches, "campaign_id")
        .join(other_sketches, "other_campaign_id")
        .select(
            "campaign_id",
            "other_campaign_id",
            "buyers",
            "other_buyers",
            F.least(shared_buyers, "buyers", "other_buyers").alias("shared_buyers"),
        )
    )
