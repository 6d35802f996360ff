"""Infer shipping rates from the charges customers actually paid.

The shop has no rate card of its own. An inferred card has rates at several grains, from a single
destination to the whole shop, and each shipment uses the finest-grained match. Cards are fitted on
aggregated shipments: rows with a `shipping_cents` charge and the `order_count` that paid it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.numbers import percent, sum_columns, total
from cellarbook.functions.wine import BUCKETS
from cellarbook.operators.relational import beside, aggregate_by_grain, densify, values
from cellarbook.settings import Promotion

# Rates whose year-over-year change is below this percentage count as stable.
STABLE_DRIFT_PCT = 10

# Minimum number of case orders needed to fit rates on the promotion's calendar months alone.
MIN_SEASON_ORDERS = 30

# Grouping keys for each rate card grain, ordered from finest to coarsest.
MEDIAN_GRAINS = {"state": ("bucket", "state"), "bucket": ("bucket",), "national": ()}
MODAL_GRAINS = {
    "state": ("season", "bucket", "state"),
    "bucket": ("season", "bucket"),
    "season": ("season",),
    "overall": (),
}


def full_freight(shipments: DataFrame) -> DataFrame:
    """Filter individual or aggregated shipments to those charged full freight."""
    return shipments.filter("is_full_freight")


def count_orders_by_charge(shipments: DataFrame, *extra_keys: str) -> DataFrame:
    """Count full-freight orders by season, bucket, state and charge, the minimal input for a modal rate card."""
    grouped = full_freight(shipments).groupBy(
        *MODAL_GRAINS["state"], *extra_keys, "shipping_cents", "is_full_freight"
    )
    return grouped.agg(F.count("*").alias("order_count"))


def filter_baseline_cases(shipment_agg: DataFrame) -> DataFrame:
    """Filter to cases from the year before the promotion that paid more than the promotional charge."""
    return shipment_agg.filter("in_pre AND is_case AND is_above_promo")


def median_charge(condition: Column | None = None) -> Column:
    """Return an aggregate for the exact order-weighted median charge. It buffers one count per distinct charge."""
    charge = F.col("shipping_cents")
    return F.percentile(
        charge if condition is None else F.when(condition, charge),
        0.5,
        F.col("order_count"),
    )


def mean_charge(condition: Column) -> Column:
    """Return an aggregate for the order-weighted mean charge of rows matching `condition`, or null if none match."""
    return F.try_divide(
        total(F.expr("shipping_cents * order_count"), condition),
        total("order_count", condition),
    )


def compute_modal_charge(shipment_agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's `order_count` and most frequent charge as `rate_cents`. Ties go to the lowest charge."""
    counts = shipment_agg.groupBy(*keys, "shipping_cents").agg(
        *sum_columns("order_count")
    )
    mode = F.min_by("shipping_cents", F.struct(-F.col("order_count"), "shipping_cents"))
    return counts.groupBy(*keys).agg(
        mode.alias("rate_cents"), *sum_columns("order_count")
    )


def summarize_rate_sample(
    shipment_agg: DataFrame, months: Sequence[int], min_orders: int = MIN_SEASON_ORDERS
) -> DataFrame:
    """Return one row with the baseline case count, the count in `months`, and whether that reaches `min_orders`."""
    season_orders = total("order_count", F.month("paid_month").isin(*months))
    return filter_baseline_cases(shipment_agg).agg(
        total("order_count").alias("rate_orders"),
        season_orders.alias("season_orders"),
        (season_orders >= min_orders).alias("season_matched"),
    )


def select_season_matched_sample(
    baseline: DataFrame, months: Sequence[int], min_orders: int = MIN_SEASON_ORDERS
) -> DataFrame:
    """Filter the baseline to the calendar `months` if they have enough orders, as flagged by `season_matched`.

    Summer air freight costs more than winter ground, so a full-year sample would underestimate the
    cost of a summer promotion.
    """
    in_season = F.month("paid_month").isin(*months)
    sample_size_check = baseline.agg(
        (total("order_count", in_season) >= min_orders).alias("season_matched")
    )
    return beside(baseline, sample_size_check).filter(
        in_season | ~F.col("season_matched")
    )


def build_median_rate_table(
    shipment_agg: DataFrame, promotion: Promotion, min_state_orders: int = 5
) -> DataFrame:
    """Compute the median pre-promotion shipping charge for cases at each of the `MEDIAN_GRAINS`."""
    sample = select_season_matched_sample(
        filter_baseline_cases(shipment_agg), promotion.months
    )
    measures = [median_charge().alias("rate_cents"), *sum_columns("order_count")]
    rate_table = aggregate_by_grain(
        sample, MEDIAN_GRAINS, measures, always=["season_matched"]
    )
    return _drop_low_volume_states(rate_table, min_state_orders).select(
        "grain", "bucket", "state", "rate_cents", "order_count", "season_matched"
    )


def build_modal_rate_card(
    shipment_agg: DataFrame, min_state_orders: int = 4
) -> DataFrame:
    """Infer standard rates from the most frequent full-freight charge at each of the `MODAL_GRAINS`.

    Standard rates are a few fixed prices, so the mode recovers them despite partial discounts.
    """
    counts = aggregate_by_grain(
        full_freight(shipment_agg),
        MODAL_GRAINS,
        sum_columns("order_count"),
        always=["shipping_cents"],
    )
    return _drop_low_volume_states(
        compute_modal_charge(counts, ["grain", *MODAL_GRAINS["state"]]),
        min_state_orders,
    )


def _drop_low_volume_states(rate_card: DataFrame, min_orders: int) -> DataFrame:
    return rate_card.filter(
        (F.col("grain") != "state") | (F.col("order_count") >= min_orders)
    )


def apply_rates(
    df: DataFrame, rate_card: DataFrame, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add each row's finest-grained matching `rate_cents`, its `rate_grain`, and the uncharged `shortfall_cents`.

    All three are null if the rate card is empty. Pass a materialized card: it is read once per grain,
    and Spark broadcasts it only if its stored size is small enough.
    """
    joined = df
    for grain, keys in grains.items():
        grain_rates = rate_card.filter(F.col("grain") == grain).select(
            *keys, F.struct("rate_cents", "grain").alias(f"_{grain}")
        )
        joined = (
            joined.join(grain_rates, list(keys), "left")
            if keys
            else beside(joined, grain_rates)
        )
    best_match = F.coalesce(*(f"_{grain}" for grain in grains))
    rate = best_match["rate_cents"]
    charge = F.col("shipping_cents")
    return joined.select(
        *df.columns,
        rate.alias("rate_cents"),
        best_match["grain"].alias("rate_grain"),
        (rate - F.least(rate, charge)).alias("shortfall_cents"),
    )


def count_fallback_orders(
    shipment_agg: DataFrame, rate_card: DataFrame, grains: Mapping[str, Sequence[str]]
) -> Column:
    """Return a scalar subquery that counts orders with no state-level rate in the rate card."""
    unmatched = shipment_agg.join(
        rate_card.filter("grain = 'state'"), list(grains["state"]), "left_anti"
    )
    return unmatched.agg(total("order_count")).scalar()


def pivot_rate_card_by_season(rate_card: DataFrame) -> DataFrame:
    """Pivot a modal rate card into winter and summer columns for every size bucket except zero bottles."""
    season_filters = {
        season: F.col("season") == season for season in ("winter", "summer")
    }
    rates = [
        F.max(F.when(condition, F.col("rate_cents"))).alias(f"{name}_cents")
        for name, condition in season_filters.items()
    ]
    counts = [
        total("order_count", condition).alias(f"{name}_orders")
        for name, condition in season_filters.items()
    ]
    pivoted = (
        rate_card.filter("grain = 'bucket'").groupBy("bucket").agg(*rates, *counts)
    )
    buckets = values(rate_card.sparkSession, "bucket", list(BUCKETS)[1:])
    return densify(pivoted, buckets, ["winter_orders", "summer_orders"])


def rate_stability(shipment_agg: DataFrame, year: int) -> DataFrame:
    """Return one row summarizing rate drift between the prior year and `year`.

    A rate card pooled over both years is only valid if rates were stable. Small summer shipments were
    never promoted, so they give a like-for-like comparison.
    """
    sample = full_freight(shipment_agg).filter(
        "season = 'summer' AND bucket != '0' AND NOT is_case"
    )
    year_filters = {
        "prior": F.year("paid_month") == year - 1,
        "current": F.year("paid_month") == year,
    }
    summary = sample.agg(
        *(
            total("order_count", condition).alias(f"{name}_orders")
            for name, condition in year_filters.items()
        ),
        *(
            median_charge(condition).alias(f"{name}_median_cents")
            for name, condition in year_filters.items()
        ),
        *(
            mean_charge(condition).alias(f"{name}_mean_cents")
            for name, condition in year_filters.items()
        ),
    )
    return _with_drift(summary, "prior_median_cents", "current_median_cents")


def compute_rate_drift_by_cell(
    shipment_agg: DataFrame, year: int, min_orders: int = 4
) -> DataFrame:
    """Compare modal rates in `year` and the prior year per (season, bucket, state) with enough orders in both."""
    cell_keys = MODAL_GRAINS["state"]
    charges = (
        full_freight(shipment_agg)
        .withColumn("year", F.year("paid_month"))
        .filter(F.col("year").isin(year - 1, year))
    )
    yearly_rates = compute_modal_charge(charges, [*cell_keys, "year"])
    year_filters = {
        "prior": F.col("year") == year - 1,
        "current": F.col("year") == year,
    }
    pivoted = yearly_rates.groupBy(*cell_keys).agg(
        *(
            total("order_count", condition).alias(f"{name}_orders")
            for name, condition in year_filters.items()
        ),
        *(
            total("rate_cents", condition).alias(f"{name}_cents")
            for name, condition in year_filters.items()
        ),
    )
    eligible_cells = pivoted.filter(
        F.least("prior_orders", "current_orders") >= min_orders
    )
    return _with_drift(eligible_cells, "prior_cents", "current_cents")


def _with_drift(rates: DataFrame, prior_column: str, current_column: str) -> DataFrame:
    drift = percent(F.col(current_column) - F.col(prior_column), prior_column)
    return rates.withColumns(
        {"drift_pct": drift, "is_stable": F.abs(drift) < STABLE_DRIFT_PCT}
    )
