"""Queries for standard shipping rates and the shipping subsidy relative to those rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellarbook.jobs.subsidy_report import write_subsidy_report
from cellarbook.operators import rates, subsidy
from cellarbook.operators.facts import aggregate_shipments
from cellarbook.session import materialize, new_scratch_path
from cellarbook.settings import Period, Promotion, add_months
from cellarbook.sources.shop import Shop


def shipping_subsidy_report(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Write the subsidy report and return current and prior period totals: overall, by band and by channel."""
    report = write_subsidy_report(
        Shop.of(spark, data),
        promotion,
        new_scratch_path(spark, "subsidy"),
        allow_empty=True,
    )
    return report.read("summary")


def modal_rate_card(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Infer standard shipping rates from the most frequent full-freight charges."""
    return rates.build_modal_rate_card(
        rates.count_orders_by_charge(Shop.of(spark, data).shipments())
    )


def rate_card_by_season(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Pivot the rate card into winter and summer rates for each shipment size bucket."""
    return rates.pivot_rate_card_by_season(modal_rate_card(spark, data))


def rate_card_fit(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Compare inferred rates with actual charges and total the subsidy for each rate grain."""
    return subsidy.evaluate_rate_card_fit(
        *_load_counts_and_rate_card(spark, data, Promotion())
    )


def rate_stability(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Check whether charges for small summer shipments are stable year over year."""
    shop = Shop.of(spark, data)
    year = promotion.start.year
    summer_periods = _year_over_year_periods(
        year, min(shop.rules.summer_months), max(shop.rules.summer_months)
    )
    return rates.rate_stability(
        aggregate_shipments(shop.shipments(*summer_periods), promotion), year
    )


def rate_drift_by_cell(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Compare standard rates year over year for each rate card cell (season, size bucket and state)."""
    shipments = Shop.of(spark, data).shipments(
        *_year_over_year_periods(promotion.start.year, 1, 12)
    )
    return rates.compute_rate_drift_by_cell(
        aggregate_shipments(shipments, promotion), promotion.start.year
    )


def order_subsidy_bands(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return each shipped order with its standard rate, subsidy and discount band."""
    columns = ("order_id", "season", "bucket", "state", "shipping_cents")
    shipments = materialize(
        Shop.of(spark, data)
        .shipments()
        .select(*columns, "is_above_promo", "is_full_freight")
    )
    priced_orders = subsidy.assign_subsidy_bands(
        shipments,
        materialize(
            rates.build_modal_rate_card(rates.count_orders_by_charge(shipments))
        ),
    )
    return priced_orders.select(
        *columns, "expected_cents", "rate_grain", "subsidy_cents", "band"
    )


def subsidy_year_over_year(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Compare the subsidy and cost recovery with the same period in the prior year."""
    return subsidy.compare_subsidy_year_over_year(
        subsidy.summarize_subsidy(*_load_counts_and_rate_card(spark, data, promotion))
    )


def subsidy_monthly_ledger(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Aggregate the subsidy over the full history by month, channel and destination state, with subtotals."""
    return subsidy.build_subsidy_ledger(
        *_load_counts_and_rate_card(spark, data, Promotion())
    )


def _load_counts_and_rate_card(
    spark: SparkSession, data: str | Shop, promotion: Promotion
) -> tuple[DataFrame, DataFrame]:
    shipment_counts = materialize(
        aggregate_shipments(Shop.of(spark, data).shipments(), promotion)
    )
    return shipment_counts, materialize(rates.build_modal_rate_card(shipment_counts))


def _year_over_year_periods(
    year: int, first_month: int, last_month: int
) -> list[Period]:
    start_dates = (
        date(period_year, first_month, 1) for period_year in (year - 1, year)
    )
    return [
        Period.of_days(start, add_months(start, last_month - first_month + 1))
        for start in start_dates
    ]
