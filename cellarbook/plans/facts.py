"""Queries for the classified line items and order facts shared across analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.operators import facts
from cellarbook.settings import Promotion, SendPlan
from cellarbook.sources.shop import Shop


def line_classification(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return each line item with its wine and magnum flags and effective vintage."""
    classified_df = facts.classify_lines(Shop.of(spark, data).lines())
    return classified_df.select(
        "order_id", "line_item_id", "sku", "is_wine", "is_magnum", "effective_vintage"
    )


def order_facts(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return each paid order with its bottle count, wine revenue, size bucket, season and promotion flags."""
    facts_df = Shop.of(spark, data).facts()
    return facts_df.select(
        "order_id",
        "channel",
        "state",
        "paid_at",
        "shipping_cents",
        "bottles",
        "wine_revenue_cents",
        "wine_retail_cents",
        "is_shipped",
        "is_case",
        "got_promo",
        "bucket",
        "season",
    )


def order_calendar_tags(
    spark: SparkSession,
    data: str | Shop,
    promotion: Promotion = Promotion(),
    plan: SendPlan = SendPlan(),
) -> DataFrame:
    """Return each paid order with local calendar columns and a flag for each analysis period."""
    periods = {
        "current": promotion.current,
        "prior": promotion.prior,
        "pre": promotion.pre,
        "trend": promotion.trend,
        "recent": plan.recent,
    }
    paid_orders_df = facts.filter_paid(Shop.of(spark, data).paid_orders()).select(
        "order_id", "paid_at"
    )
    return facts.tag_periods(
        facts.with_local_calendar(paid_orders_df, plan.utc_offset), periods
    )
