"""Queries on featured magnums, baskets and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.jobs.basket_report import TOP_ATTACHED, TOP_SELLERS, write_basket_report
from cellarbook.operators import affinity, baskets, graphs
from cellarbook.operators.facts import paid_magnums, paid_wine
from cellarbook.session import new_scratch_path
from cellarbook.settings import SHOP_UTC_OFFSET, Feature
from cellarbook.sources.shop import Shop


def featured_basket_report(
    spark: SparkSession, data: str | Shop, feature: Feature = Feature()
) -> DataFrame:
    """Write the featured-magnum report and return its single-row summary."""
    report = write_basket_report(
        Shop.of(spark, data),
        feature,
        new_scratch_path(spark, "baskets"),
        allow_empty=True,
    )
    return report.read("summary").drop("deep_featured_orders", "deep_any_orders")


def basket_window_summary(
    spark: SparkSession, data: str | Shop, feature: Feature = Feature()
) -> DataFrame:
    """Return total paid lines, orders, bottles and wine revenue for the campaign window."""
    return baskets.window_summary(Shop.of(spark, data).paid_lines(feature.window))


def magnum_product_table(
    spark: SparkSession, data: str | Shop, feature: Feature = Feature()
) -> DataFrame:
    """List every magnum product sold in the window, so that the featured set can be audited."""
    return baskets.magnum_products(_load_magnum_lines(Shop.of(spark, data), feature))


def magnum_vintage_breakdown(
    spark: SparkSession, data: str | Shop, feature: Feature = Feature()
) -> DataFrame:
    """Aggregate magnum sales in the window by effective vintage, with a grand total row."""
    return baskets.vintage_breakdown(_load_wine_lines(Shop.of(spark, data), feature))


def featured_order_baskets(
    spark: SparkSession, data: str | Shop, feature: Feature = Feature()
) -> DataFrame:
    """Return unit counts, attached wine revenue and order details for each order with a featured magnum."""
    shop = Shop.of(spark, data)
    lines, _ = baskets.build_featured_set(
        _load_wine_lines(shop, feature), feature.vintage
    )
    measures = ("featured_units", "magnum_units", "basket_cents", "attach_cents")
    per_order = baskets.order_baskets(lines).select("order_id", *measures)
    return baskets.featured_orders(per_order, shop.orders(), keep_orphans=True)


def featured_basket_lines(
    spark: SparkSession, data: str | Shop, feature: Feature = Feature()
) -> DataFrame:
    """Return all wine lines from orders with a featured magnum, flagged as featured or attached for auditing."""
    lines, _ = baskets.build_featured_set(
        _load_wine_lines(Shop.of(spark, data), feature), feature.vintage
    )
    line_columns = ("order_id", "sku", "product_title", "quantity", "price_total_cents")
    return baskets.basket_lines(lines).select(
        *line_columns, "is_magnum", "is_featured", "is_attached"
    )


def top_attached_products(
    spark: SparkSession, data: str | Shop, feature: Feature = Feature()
) -> DataFrame:
    """Return the top wines co-purchased with the featured magnums."""
    lines, _ = baskets.build_featured_set(
        _load_wine_lines(Shop.of(spark, data), feature), feature.vintage
    )
    return baskets.top_products(baskets.attached_lines(lines), TOP_ATTACHED)


def top_wine_sellers(
    spark: SparkSession, data: str | Shop, feature: Feature = Feature()
) -> DataFrame:
    """Return the best-selling wines in the window across all bottle formats."""
    return baskets.top_products(
        _load_wine_lines(Shop.of(spark, data), feature), TOP_SELLERS
    )


def featured_depth_distribution(
    spark: SparkSession, data: str | Shop, feature: Feature = Feature()
) -> DataFrame:
    """Return the distribution of featured magnum units per order."""
    return baskets.depth_distribution(_load_magnum_lines(Shop.of(spark, data), feature))


def featured_by_channel(
    spark: SparkSession, data: str | Shop, feature: Feature = Feature()
) -> DataFrame:
    """Aggregate featured orders by sales channel: order count, featured units and total order value."""
    return baskets.featured_by_channel(
        _load_featured_orders(Shop.of(spark, data), feature)
    )


def featured_by_day(
    spark: SparkSession, data: str | Shop, feature: Feature = Feature()
) -> DataFrame:
    """Aggregate featured magnum sales by local date."""
    return baskets.featured_by_day(
        _load_magnum_lines(Shop.of(spark, data), feature), feature.utc_offset
    )


def featured_discount_codes(
    spark: SparkSession, data: str | Shop, feature: Feature = Feature()
) -> DataFrame:
    """Return the most frequently used discount codes on orders with a featured magnum."""
    return baskets.top_discount_codes(
        _load_featured_orders(Shop.of(spark, data), feature)
    )


def vintage_attach_sweep(
    spark: SparkSession, data: str | Shop, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Run the featured-magnum analysis for every vintage and month, to help choose what to feature next."""
    return baskets.vintage_attach_sweep(Shop.of(spark, data).paid_lines(), utc_offset)


def basket_attach_rules(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Compute association rules for co-purchased wines over the full order history."""
    return affinity.attach_rules(Shop.of(spark, data).paid_lines())


def product_identity_groups(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Group SKUs that identify the same wine across code and title changes."""
    return graphs.product_identity_groups(Shop.of(spark, data).paid_lines())


def _load_wine_lines(shop: Shop, feature: Feature) -> DataFrame:
    return paid_wine(shop.paid_lines(feature.window))


def _load_magnum_lines(shop: Shop, feature: Feature) -> DataFrame:
    lines, _ = baskets.build_featured_set(
        paid_magnums(shop.paid_lines(feature.window)), feature.vintage
    )
    return lines


def _load_featured_orders(shop: Shop, feature: Feature) -> DataFrame:
    return baskets.featured_orders(
        baskets.featured_units_by_order(_load_magnum_lines(shop, feature)),
        shop.orders(),
    )
