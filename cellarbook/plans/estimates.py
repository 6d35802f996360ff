"""Queries for approximate aggregates, statistical estimates and ML predictions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cellarbook.jobs.buyers import store_buyer_sketches
from cellarbook.models import customers, item_types, lift, recommendations, shipping
from cellarbook.operators import sketches
from cellarbook.operators.audiences import build_audience_directory
from cellarbook.session import new_scratch_path
from cellarbook.settings import (
    SHOP_UTC_OFFSET,
    Period,
    Promotion,
    add_months,
    start_of_day,
)
from cellarbook.sources.shop import Shop

# Training cutoffs: models are fit on data from before the promotion or the summer campaigns.
PROMOTION_LAUNCH = Promotion().current.start
CAMPAIGN_LAUNCH = start_of_day(date(2026, 7, 14), SHOP_UTC_OFFSET)


def approx_distinct_buyers(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Estimate distinct buyers per month and channel from stored, mergeable sketches."""
    output = store_buyer_sketches(
        Shop.of(spark, data), new_scratch_path(spark, "buyers")
    )
    return sketches.estimate_distinct_buyers(output.read("sketches"))


def approx_shipping_quantiles(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Estimate quantiles of full-freight charges per season and shipment size."""
    return sketches.estimate_shipping_quantiles(Shop.of(spark, data).shipments())


def approx_frequent_codes(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Find frequent discount codes among a long tail of single-use codes."""
    return sketches.find_frequent_discount_codes(Shop.of(spark, data).paid_orders())


def promo_lift_interval(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the promotion's incremental revenue."""
    shipments_df = Shop.of(spark, data).shipments(promotion.current, promotion.prior)
    return lift.bootstrap_lift_interval(shipments_df, promotion)


def case_revenue_counterfactual(
    spark: SparkSession,
    data: str | Shop,
    promotion: Promotion = Promotion(),
    holdout_months: int = 2,
) -> DataFrame:
    """Compare actual daily case revenue with the revenue predicted without the promotion."""
    shipments_df = Shop.of(spark, data).shipments(Period(end=promotion.current.end))
    return lift.case_revenue_counterfactual(
        shipments_df, promotion, add_months(promotion.start, -holdout_months)
    )


def promo_customer_uplift(
    spark: SparkSession, data: str | Shop, promotion: Promotion = Promotion()
) -> DataFrame:
    """Estimate each customer's uplift in case purchases from one-dollar shipping, for offer targeting."""
    shop = Shop.of(spark, data)
    audiences_df = build_audience_directory(shop.table("audience_files"))
    return lift.estimate_customer_uplift(shop.shipments(), audiences_df, promotion)


def additive_rate_card(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Fit a complete rate card: a base rate per season and size plus a surcharge per destination."""
    return shipping.fit_additive_rate_card(Shop.of(spark, data).shipments())


def shipping_rate_model(
    spark: SparkSession, data: str | Shop, cutoff: datetime = PROMOTION_LAUNCH
) -> DataFrame:
    """Predict the charge at pre-cutoff rates for each shipment since the cutoff."""
    return shipping.predict_shipping(Shop.of(spark, data).shipments(), cutoff)


def campaign_response_model(
    spark: SparkSession, data: str | Shop, cutoff: datetime = CAMPAIGN_LAUNCH
) -> DataFrame:
    """Predict each known customer's purchase probability for campaigns from the cutoff onward."""
    shop = Shop.of(spark, data)
    audiences_df = build_audience_directory(shop.table("audience_files"))
    orders_df = shop.paid_orders()
    lines_df = shop.offered_lines()
    return customers.predict_campaign_response(
        orders_df, lines_df, shop.table("campaigns"), audiences_df, cutoff
    )


def customer_audience_clusters(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Cluster customers into seven audiences by buying behaviour, as an alternative to the manual mapping."""
    return customers.cluster_customers(Shop.of(spark, data).facts())


def attach_recommendations(
    spark: SparkSession, data: str | Shop, cutoff: datetime = PROMOTION_LAUNCH
) -> DataFrame:
    """Recommend five wines each customer had not bought by the cutoff, to cross-sell with a featured wine."""
    shop = Shop.of(spark, data)
    return recommendations.recommend_wines(
        shop.paid_orders(), shop.paid_lines(Period(end=cutoff))
    )


def item_type_classifier(
    spark: SparkSession, data: str | Shop, cutoff: datetime = PROMOTION_LAUNCH
) -> DataFrame:
    """Predict each product title's item type, to impute missing types and detect keyword rule errors."""
    return item_types.predict_item_types(Shop.of(spark, data).lines(), cutoff)
