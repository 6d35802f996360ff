"""Line classification and order facts, the base datasets for every analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions import wine
from cellarbook.functions.clock import (
    local_date,
    local_hour,
    local_month,
    local_weekday,
    in_period,
)
from cellarbook.functions.numbers import sum_columns
from cellarbook.operators.relational import (
    prevent_filter_pushdown,
    hot_keys,
    salted_lookup,
)
from cellarbook.settings import Period, Promotion, Rules

# The only line columns required by the order facts and basket analyses.
LINE_COLUMNS = (
    "order_id",
    "sku",
    "product_title",
    "vintage",
    "bottle_format",
    "quantity",
    "price_total_cents",
    "original_total_cents",
    "paid_at",
    "payment_status",
)

# The only dimensions used by the shipping analyses, apart from payment time.
SHIPMENT_TRAITS = (
    "channel",
    "state",
    "season",
    "bucket",
    "is_case",
    "shipping_cents",
    "got_promo",
    "is_above_promo",
    "is_full_freight",
)


def filter_paid(rows: DataFrame) -> DataFrame:
    """Filter to orders or lines whose payment status is exactly Paid."""
    return rows.filter(wine.IS_PAID)


def filter_dated(rows: DataFrame) -> DataFrame:
    """Filter to orders or lines with a valid payment timestamp."""
    return prevent_filter_pushdown(rows, "paid_at").filter("paid_at IS NOT NULL")


def filter_self_serve(
    rows: DataFrame, channels: Sequence[str] = wine.SELF_SERVE_CHANNELS
) -> DataFrame:
    """Filter to orders or lines from self-serve channels, as opposed to club billing and walk-ins."""
    return rows.filter(F.col("channel").isin(*channels))


def classify_lines(lines: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add `is_wine`, `is_magnum` and `effective_vintage`."""
    return lines.withColumns(_line_classification_columns(rules))


@cache
def _line_classification_columns(rules: Rules) -> dict[str, Column]:
    title = F.col("product_title")
    return {
        "is_wine": wine.is_wine(title, rules.non_wine_words),
        "is_magnum": wine.is_magnum(title, F.col("bottle_format")),
        "effective_vintage": wine.effective_vintage(title, F.col("vintage")),
    }


def paid_wine(lines: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the paid wine lines with their classification columns."""
    return classify_lines(filter_paid(lines), rules).filter("is_wine")


def paid_magnums(lines: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the magnum lines of `paid_wine`, evaluating the more selective magnum predicate first."""
    return classify_lines(filter_paid(lines), rules).filter("is_magnum AND is_wine")


def order_facts(
    orders: DataFrame, lines: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return each paid order row with its wine totals and the columns from `with_order_flags`.

    `bottles`, `wine_revenue_cents` and `wine_retail_cents` sum the paid wine lines by order id.
    Lines are aggregated before the join, so duplicate ids cannot cause fan-out.
    """
    source_columns = {
        "bottles": "quantity",
        "wine_revenue_cents": "price_total_cents",
        "wine_retail_cents": "original_total_cents",
    }
    wine_lines = paid_wine(lines, rules)
    order_totals = wine_lines.groupBy("order_id").agg(
        *(F.sum(source).alias(name) for name, source in source_columns.items())
    )
    paid_orders = filter_paid(orders)
    facts = salted_lookup(
        prevent_filter_pushdown(paid_orders, "paid_at"),
        order_totals,
        "order_id",
        hot=hot_keys(paid_orders, "order_id"),
    )
    return with_order_flags(
        facts.fillna(0, list(source_columns)).withColumnRenamed(
            "ship_to_state_code", "state"
        ),
        rules,
    )


def with_order_flags(orders: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add `is_shipped`, `is_case`, `got_promo`, `is_above_promo`, `is_full_freight`, `bucket` and `season`.

    The promotion is detected from a shipped case's shipping charge, never from its discount codes.
    Downstream operators use these flags, so they do not depend on `rules`.
    """
    return orders.withColumns(_order_flag_columns(rules))


@cache
def _order_flag_columns(rules: Rules) -> dict[str, Column]:
    is_shipped = wine.is_shipped("state")
    is_case = F.col("bottles") >= rules.case_bottles
    charge = F.col("shipping_cents")
    return {
        "is_shipped": is_shipped,
        "is_case": is_case,
        "got_promo": is_shipped & is_case & charge.between(1, rules.promo_max_cents),
        "is_above_promo": charge > rules.promo_max_cents,
        "is_full_freight": charge >= rules.full_freight_cents,
        "bucket": wine.quantity_bucket(F.col("bottles")),
        "season": wine.shipping_season("paid_at", rules.summer_months),
    }


def with_local_calendar(rows: DataFrame, utc_offset: Column | int) -> DataFrame:
    """Add `local_date`, `local_hour` and `local_weekday` at `utc_offset`, and `paid_month` in UTC."""
    return rows.withColumns(
        {
            "local_date": local_date("paid_at", utc_offset),
            "local_hour": local_hour("paid_at", utc_offset),
            "local_weekday": local_weekday("paid_at", utc_offset),
            "paid_month": local_month("paid_at"),
        }
    )


def tag_periods(rows: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Add an `in_<name>` flag for each period. Periods may overlap; all flags are false for undated rows."""
    flags = {
        f"in_{name}": F.coalesce(in_period(F.col("paid_at"), period), F.lit(False))
        for name, period in periods.items()
    }
    return rows.withColumns(flags)


def aggregate_shipments(
    shipped_orders: DataFrame, promotion: Promotion, *extra_keys: Column
) -> DataFrame:
    """Aggregate order count, revenue and bottles of shipped `order_facts` by the shipping dimensions.

    The output size depends on the months, channels, destinations and distinct charges, not on the
    number of orders. Rates are fitted on and applied to this aggregate, so exports are joined only once.
    """
    periods = {
        "current": promotion.current,
        "prior": promotion.prior,
        "pre": promotion.pre,
    }
    tagged = tag_periods(shipped_orders, periods).withColumn(
        "paid_month", local_month("paid_at")
    )
    grouped = tagged.groupBy(
        "paid_month", "in_current", "in_prior", "in_pre", *SHIPMENT_TRAITS, *extra_keys
    )
    return grouped.agg(
        F.count("*").alias("order_count"), *sum_columns("wine_revenue_cents", "bottles")
    )
