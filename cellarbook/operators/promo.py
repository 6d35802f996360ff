"""Evaluate the ROI of the one-dollar shipping promotion on case orders.

The cost is the forgone shipping revenue on promoted cases. The benefit is the case revenue above a
counterfactual: last year's case revenue scaled by the growth of smaller shipped orders, which were
not eligible for the promotion. The operators take the output of `aggregate_shipments`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.numbers import or_zero, percent, sum_columns, total
from cellarbook.operators.rates import (
    MEDIAN_GRAINS,
    apply_rates,
    filter_baseline_cases,
    count_fallback_orders,
    mean_charge,
    median_charge,
    summarize_rate_sample,
)
from cellarbook.operators.relational import beside, aggregate_with_total
from cellarbook.settings import Promotion

COHORT_COLUMNS = (
    "shipped_orders",
    "case_orders",
    "promo_orders",
    "promo_revenue_cents",
    "promo_bottles",
)
COST_COLUMNS = (
    "standard_cents",
    "collected_cents",
    "forgone_cents",
    "mean_forgone_cents",
)
LIFT_COLUMNS = (
    "case_now_cents",
    "case_prior_cents",
    "control_now_cents",
    "control_prior_cents",
    "growth",
    "counterfactual_cents",
    "incremental_cents",
    "case_orders_now",
    "case_orders_prior",
    "order_growth",
    "incremental_orders",
    "aov_now_cents",
    "aov_prior_cents",
    "bottles_now",
    "bottles_prior",
)
ROI_COLUMNS = (
    "profit_cents",
    "net_cents",
    "worth_it",
    "break_even_cents",
    "revenue_return",
    "profit_return",
)

DAYS_PER_MONTH = 30


def build_promo_funnel(shipment_agg: DataFrame) -> DataFrame:
    """Build the funnel from shipped orders to cases to promoted cases, per channel and in total."""
    funnel = aggregate_with_total(
        shipment_agg.filter("in_current"),
        "channel",
        _cohort_aggregates(),
        COHORT_COLUMNS,
    )
    return funnel.select(
        "grain",
        "channel",
        "shipped_orders",
        "case_orders",
        "promo_orders",
        or_zero(percent("case_orders", "shipped_orders")).alias("case_pct"),
        or_zero(percent("promo_orders", "case_orders")).alias("promo_pct"),
        "promo_revenue_cents",
        "promo_bottles",
    )


@cache
def _cohort_aggregates() -> tuple[Column, ...]:
    is_promoted = F.expr("in_current AND got_promo")
    return (
        total("order_count", F.col("in_current")).alias("shipped_orders"),
        total("order_count", F.expr("in_current AND is_case")).alias("case_orders"),
        total("order_count", is_promoted).alias("promo_orders"),
        total("wine_revenue_cents", is_promoted).alias("promo_revenue_cents"),
        total("bottles", is_promoted).alias("promo_bottles"),
    )


def apply_median_rates(df: DataFrame, rate_table: DataFrame) -> DataFrame:
    """Apply `build_median_rate_table` rates to orders or aggregated shipments, adding per-order `forgone_cents`."""
    return apply_rates(df, rate_table, MEDIAN_GRAINS).withColumnRenamed(
        "shortfall_cents", "forgone_cents"
    )


def compute_forgone_shipping(
    shipment_agg: DataFrame, rate_table: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute standard, collected and forgone shipping revenue for promoted cases."""
    return _aggregate_promo_metrics(
        shipment_agg.filter("in_current"), rate_table, by
    ).select(*by, "promo_orders", *COST_COLUMNS)


def summarize_promo_rate_coverage(
    shipment_agg: DataFrame, rate_table: DataFrame, promotion: Promotion
) -> DataFrame:
    """Return the `summarize_rate_sample` row plus the count of promoted cases that fell back to a coarser rate."""
    fallback_orders = count_fallback_orders(
        shipment_agg.filter("in_current AND got_promo"), rate_table, MEDIAN_GRAINS
    )
    return summarize_rate_sample(shipment_agg, promotion.months).withColumn(
        "promo_fallback_orders", fallback_orders
    )


def _aggregate_promo_metrics(
    shipment_agg: DataFrame, rate_table: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute cohort, cost and lift totals in one aggregation. Rate-based costs are null if there are no rates."""
    is_promoted = F.expr("in_current AND got_promo")
    order_count = F.col("order_count")
    cost_sources = {
        "standard_cents": "rate_cents",
        "collected_cents": "shipping_cents",
        "forgone_cents": "forgone_cents",
    }
    costs = [
        total(order_count * F.col(source), is_promoted).alias(name)
        for name, source in cost_sources.items()
    ]
    metrics = (
        apply_median_rates(shipment_agg, rate_table)
        .groupBy(*by)
        .agg(*_cohort_aggregates(), *costs, *_lift_aggregates())
    )
    has_rates = rate_table.agg(F.count("*") > 0).scalar()
    return metrics.withColumns(
        {
            "standard_cents": F.when(has_rates, F.col("standard_cents")),
            "forgone_cents": F.when(has_rates, F.col("forgone_cents")),
            "mean_forgone_cents": F.when(
                has_rates, or_zero(F.try_divide("forgone_cents", "promo_orders"))
            ),
        }
    )


def diff_in_diff(shipment_agg: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate incremental case revenue and orders year over year, using non-case orders as the control.

    Every case counts as treated, regardless of its shipping charge. If the prior period has no
    control orders, growth and all metrics derived from it are null.
    """
    period_totals = (
        shipment_agg.filter("in_current OR in_prior")
        .groupBy(*by)
        .agg(*_lift_aggregates())
    )
    return period_totals.withColumns(_lift_estimates()).select(*by, *LIFT_COLUMNS)


@cache
def _lift_aggregates() -> tuple[Column, ...]:
    measures = []
    for period, flag in (("now", "in_current"), ("prior", "in_prior")):
        is_case = F.expr(f"{flag} AND is_case")
        is_control = F.expr(f"{flag} AND NOT is_case")
        measures += [
            total("wine_revenue_cents", is_case).alias(f"case_{period}_cents"),
            total("wine_revenue_cents", is_control).alias(f"control_{period}_cents"),
            total("order_count", is_case).alias(f"case_orders_{period}"),
            total("order_count", is_control).alias(f"control_orders_{period}"),
            total("bottles", is_case).alias(f"case_bottles_{period}"),
        ]
    return tuple(measures)


@cache
def _lift_estimates() -> dict[str, Column]:
    growth = F.try_divide("control_now_cents", "control_prior_cents")
    order_growth = F.try_divide("control_orders_now", "control_orders_prior")
    counterfactual = growth * F.col("case_prior_cents")
    estimates = {
        "growth": growth,
        "counterfactual_cents": counterfactual,
        "incremental_cents": F.col("case_now_cents") - counterfactual,
        "order_growth": order_growth,
        "incremental_orders": F.col("case_orders_now")
        - order_growth * F.col("case_orders_prior"),
    }
    for period in ("now", "prior"):
        estimates[f"aov_{period}_cents"] = or_zero(
            F.try_divide(f"case_{period}_cents", f"case_orders_{period}")
        )
        estimates[f"bottles_{period}"] = or_zero(
            F.try_divide(f"case_bottles_{period}", f"case_orders_{period}")
        )
    return estimates


def compute_promo_roi(
    shipment_agg: DataFrame,
    rate_table: DataFrame,
    margin: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare the profit on incremental case revenue with the forgone shipping revenue.

    Returns one row, or one per `by` group, with the cohort, cost, lift and ROI columns.
    """
    metrics = _aggregate_promo_metrics(
        shipment_agg.filter("in_current OR in_prior"), rate_table, by
    ).withColumns(_lift_estimates())
    forgone = F.col("forgone_cents")
    profit = F.col("incremental_cents") * margin
    roi_columns = {
        "profit_cents": profit,
        "net_cents": profit - forgone,
        "worth_it": profit - forgone > 0,
        "break_even_cents": F.when(forgone != 0, forgone / margin),
        "revenue_return": F.try_divide("incremental_cents", forgone),
        "profit_return": F.try_divide(profit, forgone),
    }
    return metrics.withColumns(roi_columns).select(
        *by, *COHORT_COLUMNS, *COST_COLUMNS, *LIFT_COLUMNS, *ROI_COLUMNS
    )


def compute_seasonal_premium(
    shipment_agg: DataFrame, rate_table: DataFrame
) -> DataFrame:
    """Return one row with the per-case premium of summer air shipping over winter ground shipping.

    The median falls back to the national rate for a season with no baseline orders.
    """
    mode_filters = {
        "air": F.col("season") == "summer",
        "ground": F.col("season") == "winter",
    }
    season_stats = filter_baseline_cases(shipment_agg).agg(
        *(
            total("order_count", condition).alias(f"{mode}_orders")
            for mode, condition in mode_filters.items()
        ),
        *(
            mean_charge(condition).alias(f"{mode}_mean_cents")
            for mode, condition in mode_filters.items()
        ),
        *(
            median_charge(condition).alias(f"{mode}_median_cents")
            for mode, condition in mode_filters.items()
        ),
    )
    national_rate = rate_table.filter("grain = 'national'").select("rate_cents")
    medians = {
        f"{mode}_median_cents": F.coalesce(f"{mode}_median_cents", "rate_cents")
        for mode in mode_filters
    }
    filled = beside(season_stats, national_rate).withColumns(medians).drop("rate_cents")
    return filled.withColumn(
        "premium_cents", F.expr("air_median_cents - ground_median_cents")
    )


def project_ground_subsidy(
    roi: DataFrame, premium: DataFrame, promotion: Promotion
) -> DataFrame:
    """Project the promotion's per-case and monthly cost with ground shipping. Empty if no cases were priced."""
    priced = roi.filter("promo_orders > 0 AND forgone_cents IS NOT NULL")
    current_subsidy = F.col("mean_forgone_cents")
    saving = F.col("premium_cents")
    cases_per_month = F.col("promo_orders") * DAYS_PER_MONTH / promotion.days
    lift = F.col("incremental_cents")
    clamped_lift = F.when(lift < 100, 100).otherwise(lift)
    return beside(priced, premium.select("premium_cents")).select(
        "promo_orders",
        "mean_forgone_cents",
        (current_subsidy - saving).alias("projected_cents"),
        (100 * (1 - F.try_divide(current_subsidy - saving, current_subsidy))).alias(
            "cheaper_pct"
        ),
        cases_per_month.alias("cases_per_month"),
        (cases_per_month * current_subsidy).alias("monthly_now_cents"),
        (cases_per_month * (current_subsidy - saving)).alias("monthly_projected_cents"),
        (cases_per_month * saving).alias("monthly_saving_cents"),
        percent(F.col("forgone_cents") / promotion.margin, clamped_lift).alias(
            "break_even_pct"
        ),
    )


def monthly_trend(shipment_agg: DataFrame, promotion: Promotion) -> DataFrame:
    """Aggregate shipped cases by UTC month. Months that begin on or after the launch are `promo_active`."""
    cases = shipment_agg.filter("is_case").withColumn(
        "shipping_cents", F.expr("shipping_cents * order_count")
    )
    monthly = cases.groupBy("paid_month").agg(
        *sum_columns("order_count", "wine_revenue_cents", "shipping_cents", "bottles")
    )
    return monthly.select(
        "paid_month",
        "order_count",
        "wine_revenue_cents",
        "shipping_cents",
        F.expr("shipping_cents / order_count AS mean_shipping_cents"),
        "bottles",
        (F.col("paid_month") >= promotion.start).alias("promo_active"),
    )


def compute_size_shift(shipment_agg: DataFrame) -> DataFrame:
    """Compare the shipment size distribution between the prior and current periods.

    `diff_in_diff` assumes smaller orders are unaffected. If the buckets just below a case lose share,
    customers added bottles to qualify, which shrinks the control group and overstates the lift.
    `extra_orders` is a bucket's current order count minus the count expected from its prior share.
    """
    periods = {"now": "in_current", "prior": "in_prior"}
    by_bucket = shipment_agg.filter("in_current OR in_prior").groupBy("bucket")
    by_bucket = by_bucket.agg(
        *(
            total("order_count", F.col(flag)).alias(f"orders_{name}")
            for name, flag in periods.items()
        )
    )
    totals = by_bucket.agg(
        *(F.sum(f"orders_{name}").alias(f"all_{name}") for name in periods)
    )
    return beside(by_bucket, totals).select(
        *by_bucket.columns,
        *(
            percent(f"orders_{name}", f"all_{name}").alias(f"share_{name}_pct")
            for name in periods
        ),
        F.expr(
            "orders_now - all_now * try_divide(orders_prior, all_prior) AS extra_orders"
        ),
    )


def compute_monthly_lift(shipment_agg: DataFrame, promotion: Promotion) -> DataFrame:
    """Compute the `diff_in_diff` estimate for each month against the same month a year earlier.

    Pre-launch months serve as placebo tests: any lift there is spurious and indicates the method's error.
    """
    dated = shipment_agg.filter("paid_month IS NOT NULL")
    aligned = dated.withColumn(
        "in_current", F.explode(F.lit([True, False]))
    ).withColumns(
        {
            "in_prior": ~F.col("in_current"),
            "paid_month": F.expr(
                "if(in_current, paid_month, add_months(paid_month, 12))"
            ),
        }
    )
    monthly = aligned.groupBy("paid_month").agg(
        *_lift_aggregates(), F.expr("any(in_current) AND any(in_prior) AS has_both")
    )
    return (
        monthly.filter("has_both")
        .withColumns(_lift_estimates())
        .select(
            "paid_month",
            F.col("case_now_cents").alias("case_cents"),
            "case_prior_cents",
            "growth",
            "incremental_cents",
            percent("incremental_cents", "counterfactual_cents").alias("lift_pct"),
            (F.col("paid_month") < promotion.start).alias("is_placebo"),
        )
    )
