"""Queries for the one-dollar shipping promotion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellarbook.jobs.promo_report import export_and_report_promotion, write_promo_report
from cellarbook.operators import promo, rates, trial
from cellarbook.operators.audiences import build_audience_directory
from cellarbook.operators.baskets import top_discount_codes
from cellarbook.operators.facts import SHIPMENT_TRAITS, aggregate_shipments
from cellarbook.plans.ingest import EXPORTED_HISTORY
from cellarbook.session import materialize, new_scratch_path
from cellarbook.settings import Period, Promotion
from cellarbook.sources.exports import filter_by_periods
from cellarbook.sources.shop import Shop

TRIAL = Promotion(date(2026, 10, 1), date(2026, 12, 16))

_HEADLINE = (
    *promo.COHORT_COLUMNS,
    "forgone_cents",
    "growth",
    "incremental_cents",
    *promo.ROI_COLUMNS,
)


def promo_roi_report(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Write the promotion report and return its ROI summary."""
    output = write_promo_report(
        Shop.of(spark, data),
        promotion,
        new_scratch_path(spark, "promo"),
        allow_empty=True,
    )
    return output.read("verdict").select(*_HEADLINE)


def pages_to_promo_verdict(
    spark: SparkSession,
    data: str | Shop,
    promotion: Promotion = Promotion(),
    history: Period = EXPORTED_HISTORY,
) -> DataFrame:
    """Export the landed pages, write the promotion report from that export, and return its ROI summary."""
    shop = Shop.of(spark, data)
    output_dir = new_scratch_path(spark, "verdict")
    output = export_and_report_promotion(
        shop, history, promotion, output_dir, allow_empty=True
    )
    return output.read("verdict").select(*_HEADLINE)


def promo_cohort_funnel(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Build the funnel from shipped orders to cases to promo orders, overall and by channel."""
    return promo.build_promo_funnel(
        _load_shipment_counts(spark, data, promotion, promotion.current)
    )


def promo_discount_codes(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Return the most frequently used discount codes on promo orders."""
    return top_discount_codes(
        Shop.of(spark, data).shipments(promotion.current).filter("got_promo")
    )


def median_rate_table(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Compute median pre-promotion case shipping rates by size and state, matched to the season."""
    baseline_df = rates.filter_baseline_cases(
        _load_shipment_counts(spark, data, promotion, promotion.pre)
    )
    return rates.build_median_rate_table(materialize(baseline_df), promotion)


def promo_order_forgone(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Reprice each promo order at pre-promotion rates and compute its forgone shipping revenue."""
    output_cols = ("order_id", "state", "bottles", "shipping_cents")
    input_cols = (
        "order_id",
        "paid_at",
        "bottles",
        "wine_revenue_cents",
        *SHIPMENT_TRAITS,
    )
    cases_df = materialize(
        Shop.of(spark, data)
        .shipments(promotion.span)
        .filter("is_case")
        .select(*input_cols)
    )
    rates_df = materialize(
        rates.build_median_rate_table(
            aggregate_shipments(cases_df, promotion), promotion
        )
    )
    promo_orders_df = filter_by_periods(cases_df, [promotion.current]).filter(
        "got_promo"
    )
    return promo.apply_median_rates(promo_orders_df, rates_df).select(
        *output_cols, "rate_cents", "rate_grain", "forgone_cents"
    )


def promo_forgone_by_channel(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Compute baseline, actual and forgone shipping revenue for promo orders by channel."""
    return promo.compute_forgone_shipping(
        *_load_counts_and_rates(spark, data, promotion), by=["channel"]
    )


def promo_incrementality(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Estimate incremental case revenue and orders, with smaller shipped orders as the control group."""
    return promo.diff_in_diff(
        _load_shipment_counts(
            spark, data, promotion, promotion.current, promotion.prior
        )
    )


def seasonal_shipping_premium(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Compute the per-case premium of summer air shipping over winter ground shipping."""
    baseline_df = materialize(
        rates.filter_baseline_cases(
            _load_shipment_counts(spark, data, promotion, promotion.pre)
        )
    )
    return promo.compute_seasonal_premium(
        baseline_df, rates.build_median_rate_table(baseline_df, promotion)
    )


def ground_subsidy_projection(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Project the promotion's cost per case and per month at ground shipping rates."""
    counts_df, rates_df = _load_counts_and_rates(spark, data, promotion)
    roi_df = promo.compute_promo_roi(counts_df, rates_df, promotion.margin)
    return promo.project_ground_subsidy(
        roi_df, promo.compute_seasonal_premium(counts_df, rates_df), promotion
    )


def case_monthly_trend(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Aggregate shipped cases by month, before and during the promotion."""
    return promo.monthly_trend(
        _load_shipment_counts(spark, data, promotion, promotion.trend), promotion
    )


def promo_roi_by_state(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Compute the promotion's ROI by destination state and flag where it was profitable."""
    roi_df = promo.compute_promo_roi(
        *_load_counts_and_rates(spark, data, promotion), promotion.margin, by=["state"]
    )
    metric_cols = (
        "promo_orders",
        "forgone_cents",
        "growth",
        "incremental_cents",
        "net_cents",
        "worth_it",
    )
    return roi_df.select("state", *metric_cols)


def promo_lift_by_month(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Estimate incrementality for each month, using pre-launch months as placebo tests."""
    return promo.compute_monthly_lift(
        _load_shipment_counts(spark, data, promotion), promotion
    )


def promo_size_shift(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Measure the shift from smaller shipments to cases, which would inflate the lift estimate."""
    return promo.compute_size_shift(
        materialize(
            _load_shipment_counts(
                spark, data, promotion, promotion.current, promotion.prior
            )
        )
    )


def promo_trial_report(
    spark: SparkSession, data: str | Shop, promotion: Promotion = TRIAL
) -> DataFrame:
    """Estimate the trial's lift over the control group, overall and by audience, with 95% confidence intervals."""
    shop = Shop.of(spark, data)
    rate_card_df = materialize(
        rates.build_modal_rate_card(rates.count_orders_by_charge(shop.shipments()))
    )
    offers_df = shop.table("trial_offers")
    orders_df = shop.table("trial_orders")
    outcomes_df = trial.compute_customer_outcomes(
        offers_df, orders_df, rate_card_df, promotion, shop.rules
    )
    return trial.estimate_trial_lift(
        outcomes_df, build_audience_directory(shop.table("audience_files"))
    )


def _load_shipment_counts(
    spark: SparkSession, data: str | Shop, promotion: Promotion, *periods: Period
) -> DataFrame:
    return aggregate_shipments(Shop.of(spark, data).shipments(*periods), promotion)


def _load_counts_and_rates(
    spark: SparkSession, data: str | Shop, promotion: Promotion
) -> tuple[DataFrame, DataFrame]:
    counts_df = materialize(
        _load_shipment_counts(spark, data, promotion, promotion.span)
    )
    return counts_df, materialize(rates.build_median_rate_table(counts_df, promotion))
