"""Shipping rate models for sizes and destinations with too few orders to estimate a rate directly.

Both models use medians, because partial discounts would bias means below the standard rate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.numbers import or_zero, sum_columns
from cellarbook.operators.rates import (
    apply_rates,
    count_orders_by_charge,
    median_charge,
)
from cellarbook.operators.relational import aggregate_by_grain, lookup
from cellarbook.session import materialize

_SIZE_GRAINS = {
    "bulk": ("season", "bucket", "bulk"),
    "bucket": ("season", "bucket"),
    "any_season": ("bucket",),
    "all": (),
}
_DESTINATION_GRAINS = {"state": ("state",), "all": ()}

# Fixed-point scale. Quotients are stored as integers to bound their cardinality.
_QUOTIENT_UNIT = 1000


def fit_additive_rate_card(shipments: DataFrame, max_iter: int = 10) -> DataFrame:
    """Decompose full-freight charges into a base rate per season and size plus a surcharge per state.

    Uses median polish: each iteration refits the base rates to the residuals of the surcharges, then the
    surcharges to the residuals of the base rates. Every size is priced for every state, even without orders.
    """
    charge_counts = materialize(count_orders_by_charge(shipments))
    size_key = F.concat_ws(" ", "season", "bucket")

    def median_residual(amount: Column) -> Column:
        return F.percentile(F.col("shipping_cents") - amount, 0.5, F.col("order_count"))

    def to_map_column(amounts: Mapping[str, float]) -> Column:
        return F.map_from_arrays(
            F.lit(list(amounts)), F.lit(list(amounts.values()))
        ).cast("map<string,double>")

    # There are at most two seasons and seven sizes, so base rates are collected and inlined as literals.
    base_rates: dict[str, float] = {}
    with_surcharges = charge_counts.withColumn("surcharge_cents", F.lit(0.0))
    for _ in range(max_iter):
        previous_rates = base_rates
        base_rates = dict(
            with_surcharges.groupBy(size_key)
            .agg(median_residual(F.col("surcharge_cents")))
            .collect()
        )
        surcharge = median_residual(to_map_column(base_rates)[size_key]).alias(
            "surcharge_cents"
        )
        if base_rates == previous_rates:
            break
        with_surcharges = lookup(
            charge_counts,
            charge_counts.groupBy("state").agg(surcharge),
            ["state"],
            "inner",
        )

    grid = (
        charge_counts.groupBy("state")
        .agg(surcharge)
        .select("*", F.explode(to_map_column(base_rates)).alias("size", "base_cents"))
    )
    order_counts = charge_counts.groupBy(size_key.alias("size"), "state").agg(
        *sum_columns("order_count")
    )
    return grid.join(order_counts, ["size", "state"], "left").select(
        F.substring_index("size", " ", 1).alias("season"),
        F.substring_index("size", " ", -1).alias("bucket"),
        "state",
        "base_cents",
        "surcharge_cents",
        F.expr("base_cents + surcharge_cents AS rate_cents"),
        or_zero("order_count").alias("order_count"),
    )


def predict_shipping(
    shipments: DataFrame, cutoff: datetime, min_orders: int = 3
) -> DataFrame:
    """Predict the standard charge of each shipment at or after `cutoff`, training on earlier shipments.

    A charge is a rate for the season and size times a factor for the destination. Each component falls
    back to a coarser grain when it has fewer than `min_orders` orders.
    """
    columns = ("order_id", "state", "bottles", "season", "shipping_cents")
    # The largest bucket is unbounded, so split it into log2 bins by bottle count.
    bulk_sql = "string(floor(log2(greatest(bottles / 24, 1)))) AS bulk"
    binned = materialize(
        shipments.selectExpr(*columns, "bucket", bulk_sql, "is_full_freight", "paid_at")
    )
    charge_counts = materialize(
        count_orders_by_charge(binned.filter(F.col("paid_at") < cutoff), "bulk")
    )

    def fit_rate_card(
        counts: DataFrame, grains: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        rate_card = aggregate_by_grain(
            counts,
            grains,
            [median_charge().alias("rate_cents"), *sum_columns("order_count")],
        )
        return materialize(
            rate_card.filter(
                (F.col("grain") == "all") | (F.col("order_count") >= min_orders)
            )
        )

    def apply_rate_card(
        df: DataFrame,
        rate_card: DataFrame,
        grains: Mapping[str, Sequence[str]],
        output_col: str,
    ) -> DataFrame:
        return apply_rates(df, rate_card, grains).select(
            *df.columns, F.col("rate_cents").alias(output_col)
        )

    def normalize_charges(
        rate_card: DataFrame, grains: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        quotient = F.ceil(F.col("shipping_cents") / F.col("divisor") * _QUOTIENT_UNIT)
        return apply_rate_card(charge_counts, rate_card, grains, "divisor").withColumn(
            "shipping_cents", quotient
        )

    factors = fit_rate_card(
        normalize_charges(fit_rate_card(charge_counts, _SIZE_GRAINS), _SIZE_GRAINS),
        _DESTINATION_GRAINS,
    )
    rates = fit_rate_card(normalize_charges(factors, _DESTINATION_GRAINS), _SIZE_GRAINS)
    scored = apply_rate_card(
        binned.filter(F.col("paid_at") >= cutoff), rates, _SIZE_GRAINS, "rate"
    )
    scored = apply_rate_card(scored, factors, _DESTINATION_GRAINS, "factor")
    return scored.select(
        *columns,
        (F.col("rate") * F.col("factor") / _QUOTIENT_UNIT).alias("predicted_cents"),
    )
