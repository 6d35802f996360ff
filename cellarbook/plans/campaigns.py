"""Queries on campaign sales, audiences and goals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellarbook.jobs.campaigns import (
    build_dashboard,
    publish_actuals,
    store_audience_directory,
)
from cellarbook.operators import actuals, audiences, goals, sketches
from cellarbook.operators.orders import get_current_versions
from cellarbook.session import new_scratch_path
from cellarbook.settings import AS_OF
from cellarbook.sinks.shelf import VersionedStore
from cellarbook.sources.shop import Shop
from cellarbook.sources.snapshots import read_snapshots
from cellarbook.sources.versions import clean_versions


def audience_directory(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Write the audience directory and return each customer's membership and effective audience."""
    return store_audience_directory(
        Shop.of(spark, data), new_scratch_path(spark, "audiences")
    ).read("directory")


def campaign_lines(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return the current order lines attributed to each campaign, with the buyer's audience."""
    shop = Shop.of(spark, data)
    return audiences.assign_audience(
        _current_campaign_lines(shop), _load_audience_directory(shop)
    ).select(
        "campaign_id",
        "order_id",
        "line_pos",
        "customer_id",
        "audience",
        "channel",
        "sku",
        "local_date",
        "quantity",
        "revenue_cents",
    )


def campaign_actuals_publish(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Publish each campaign's actuals from the ingested pages and return the published rows."""
    return publish_actuals(Shop.of(spark, data), new_scratch_path(spark, "actuals"))


def campaign_dashboard(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Build the dashboard tables and return the four headline KPIs against their goals."""
    return build_dashboard(
        Shop.of(spark, data), new_scratch_path(spark, "dashboard")
    ).read("headline")


def pages_to_dashboard(
    spark: SparkSession, data: str | Shop, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish actuals from the ingested pages, build the dashboard from them and return its headline KPIs."""
    output_dir = new_scratch_path(spark, "campaigns")
    publish_actuals(Shop.of(spark, data), f"{output_dir}/actuals", generated_at=as_of)
    snapshots = read_snapshots(VersionedStore(spark, f"{output_dir}/actuals").latest())
    return build_dashboard(
        Shop.of(spark, data, board_snapshots=snapshots), f"{output_dir}/dashboard"
    ).read("headline")


def audience_scorecard(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Compare each audience's latest published actuals with its goals."""
    shop = Shop.of(spark, data)
    return goals.audience_scorecard(
        _load_displayed_section(shop, "audiences"), shop.table("campaign_goals")
    )


def sku_scorecard(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Compare each bundle's latest published units and revenue with its goal."""
    shop = Shop.of(spark, data)
    return goals.sku_scorecard(
        _load_displayed_section(shop, "sku"), shop.table("campaign_goals")
    )


def channel_scorecard(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Compare each channel's latest published orders and revenue with its goals."""
    shop = Shop.of(spark, data)
    return goals.channel_scorecard(
        _load_displayed_section(shop, "channel"), shop.table("campaign_goals")
    )


def daily_pace(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Compare each campaign day's published revenue with the linear pace needed to reach the goal."""
    shop = Shop.of(spark, data)
    return goals.daily_pace(
        _load_displayed_section(shop, "daily"),
        shop.table("campaign_goals"),
        shop.table("campaign_days"),
    )


def campaign_goal_tracker(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Compare each campaign's cumulative revenue from the exports with its prorated goal to date."""
    shop = Shop.of(spark, data)
    campaigns = shop.table("campaigns")
    lines = actuals.campaign_lines(shop.offered_lines(), campaigns)
    return goals.goal_tracker(
        lines, campaigns, shop.table("campaign_goals"), shop.table("campaign_days")
    )


def campaign_audience_sku_mix(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Aggregate sales from the exports by campaign, audience and bundle SKU."""
    shop = Shop.of(spark, data)
    return actuals.audience_sku_mix(
        shop.orders(),
        shop.offered_lines(),
        shop.table("campaigns"),
        _load_audience_directory(shop),
    )


def approx_campaign_overlap(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Estimate buyer overlap for each pair of campaigns, to show whether offers reach new customers."""
    return sketches.estimate_campaign_overlap(
        _current_campaign_lines(Shop.of(spark, data))
    )


def _load_audience_directory(shop: Shop) -> DataFrame:
    return audiences.build_audience_directory(shop.table("audience_files"))


def _load_displayed_section(shop: Shop, section: str) -> DataFrame:
    return goals.select_displayed_sections(shop.table("board_snapshots"), [section])


def _current_campaign_lines(shop: Shop) -> DataFrame:
    versions = clean_versions(
        shop.table("order_versions"), ("sku", "quantity", "price_cents")
    )
    lines = actuals.explode_items(
        get_current_versions(versions.select("version_id", *actuals.ORDER_COLUMNS))
    )
    return actuals.campaign_lines(lines, shop.table("campaigns"))
