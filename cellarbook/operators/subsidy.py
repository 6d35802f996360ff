"""Shipping subsidy: the shortfall between standard shipping rates and the amounts billed.

The subsidy is floored at zero per order, so its total can exceed expected minus collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.numbers import or_zero, percent, sum_columns, total
from cellarbook.operators.rates import MODAL_GRAINS, apply_rates, count_fallback_orders
from cellarbook.operators.relational import ALL, aggregate_by_grain, values

# An order that paid within this tolerance of the standard rate counts as full freight.
FULL_FREIGHT_TOLERANCE_CENTS = 50

PERIODS = ("current", "prior")
AMOUNT_COLUMNS = ("expected_cents", "collected_cents", "subsidy_cents")
COMPARED_METRICS = ("order_count", *AMOUNT_COLUMNS, "per_order_cents", "recovery_pct")


def assign_subsidy_bands(df: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Price shipments or pre-aggregated tally rows using a rate card from `build_modal_rate_card`.

    Adds `expected_cents`, `rate_grain`, the per-order `subsidy_cents` and the discount `band`.
    Returns no rows if the rate card is empty.
    """
    renames = {"rate_cents": "expected_cents", "shortfall_cents": "subsidy_cents"}
    priced = (
        apply_rates(df, rate_card, MODAL_GRAINS)
        .withColumnsRenamed(renames)
        .filter("expected_cents IS NOT NULL")
    )
    band = (
        F.when(F.col("shipping_cents") <= 0, "free ($0)")
        .when(~F.col("is_above_promo"), "$1 promo")
        .when(F.col("subsidy_cents") > FULL_FREIGHT_TOLERANCE_CENTS, "partial discount")
        .otherwise("full freight")
    )
    return priced.withColumn("band", band)


def add_subsidy_amounts(tally: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Apply `assign_subsidy_bands` and add `AMOUNT_COLUMNS`, the per-order amounts times `order_count`."""
    per_order_columns = ("expected_cents", "shipping_cents", "subsidy_cents")
    amounts = {
        name: F.expr(f"{column} * order_count")
        for name, column in zip(AMOUNT_COLUMNS, per_order_columns)
    }
    return assign_subsidy_bands(tally, rate_card).withColumns(amounts)


def summarize_subsidy_rate_coverage(
    tally: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """Return one row counting the rate card's source orders, current priced orders and fallback-rate orders."""
    counts = tally.agg(
        total("order_count", F.col("is_full_freight")).alias("freight_orders"),
        total("order_count", F.col("in_current")).alias("shipped_orders"),
    )
    priced_counts = {
        "shipped_orders": F.col("shipped_orders"),
        "subsidy_fallback_orders": count_fallback_orders(
            tally.filter("in_current"), rate_card, MODAL_GRAINS
        ),
    }
    has_rate_card = F.col("freight_orders") > 0
    return counts.withColumns(
        {
            name: or_zero(F.when(has_rate_card, count))
            for name, count in priced_counts.items()
        }
    )


def evaluate_rate_card_fit(tally: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Compute goodness-of-fit metrics and the total subsidy for each rate card grain.

    The rate card assumes that standard rates are fixed prices, so most full-freight orders should
    match their rate exactly and `mean_gap_cents`, the mean absolute error, should be small.
    """
    order_count = F.col("order_count")
    residual = F.expr("shipping_cents - expected_cents")
    is_full_freight = F.col("is_full_freight")
    freight_orders = total(order_count, is_full_freight)
    return (
        assign_subsidy_bands(tally, rate_card)
        .groupBy("rate_grain")
        .agg(
            *sum_columns("order_count"),
            total(order_count * F.col("subsidy_cents")).alias("subsidy_cents"),
            freight_orders.alias("full_freight_orders"),
            percent(total(order_count, residual == 0), freight_orders).alias(
                "at_rate_pct"
            ),
            percent(total(order_count, residual > 0), freight_orders).alias(
                "above_rate_pct"
            ),
            F.try_divide(
                total(order_count * F.abs(residual), is_full_freight), freight_orders
            ).alias("mean_gap_cents"),
        )
    )


def summarize_subsidy(tally: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Aggregate the subsidy for the current and prior periods: in total, by discount band and by channel.

    An empty period still gets a zero-filled total row. Returns no rows if the rate card is empty.
    """
    measures = ("order_count", "bottles", "wine_revenue_cents", *AMOUNT_COLUMNS)
    periods = F.array_compact(
        F.array(*(F.when(F.col(f"in_{period}"), period) for period in PERIODS))
    )
    priced = add_subsidy_amounts(tally.filter("in_current OR in_prior"), rate_card)
    entries = priced.select(
        F.explode(periods).alias("period"),
        F.lit(ALL).alias("total"),
        "band",
        "channel",
        *measures,
    )
    entries = entries.unpivot(
        ["period", *measures], ["total", "band", "channel"], "section", "entry"
    )
    totals = values(tally.sparkSession, "period", PERIODS).withColumns(
        {"section": F.lit("total"), "entry": F.lit(ALL)}
    )
    entries = entries.unionByName(
        totals.filter(rate_card.exists()), allowMissingColumns=True
    )
    return (
        entries.groupBy("period", "section", "entry")
        .agg(*sum_columns(*measures))
        .withColumns(
            {
                "recovery_pct": or_zero(percent("collected_cents", "expected_cents")),
                "per_order_cents": or_zero(
                    F.try_divide("subsidy_cents", "order_count")
                ),
                "per_bottle_cents": or_zero(F.try_divide("subsidy_cents", "bottles")),
            }
        )
    )


def compare_subsidy_year_over_year(summary: DataFrame) -> DataFrame:
    """Compare the current and prior totals from `summarize_subsidy`, returning one row per metric."""
    metrics = [
        F.col(metric).cast("double").alias(metric) for metric in COMPARED_METRICS
    ]
    unpivoted = summary.filter("section = 'total'").unpivot(
        "period", metrics, "metric", "value"
    )
    comparison = unpivoted.groupBy("metric").agg(
        *(
            total("value", F.col("period") == period).alias(f"{period}_value")
            for period in ("prior", "current")
        )
    )
    delta = F.expr("current_value - prior_value")
    return comparison.withColumns(
        {
            "delta": delta,
            "change_pct": percent(delta, "prior_value"),
            "ratio": F.try_divide("current_value", "prior_value"),
        }
    )


def build_subsidy_ledger(tally: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Aggregate the subsidy by UTC month, channel and state, with subtotals and a year-to-date sum."""
    grains = {"state": ("channel", "state"), "channel": ("channel",), "month": ()}
    priced = add_subsidy_amounts(tally.filter("paid_month IS NOT NULL"), rate_card)
    ledger = aggregate_by_grain(
        priced,
        grains,
        sum_columns("order_count", *AMOUNT_COLUMNS),
        always=["paid_month"],
    )
    ytd_window = Window.partitionBy(
        "grain", "channel", "state", F.year("paid_month")
    ).orderBy("paid_month")
    return ledger.withColumns(
        {
            "recovery_pct": percent("collected_cents", "expected_cents"),
            "year_to_date_cents": F.sum("subsidy_cents").over(ytd_window),
        }
    )
