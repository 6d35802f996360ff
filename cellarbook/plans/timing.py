"""Queries for campaign send-time analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.jobs.send_time_report import write_send_time_report
from cellarbook.operators import timing
from cellarbook.operators.audiences import build_audience_directory
from cellarbook.session import new_scratch_path
from cellarbook.settings import SendPlan
from cellarbook.sources.shop import Shop


def send_time_report(
    spark: SparkSession, data: str | Shop, plan: SendPlan = SendPlan()
) -> DataFrame:
    """Write the send-time report and return each segment's best send windows and their reach."""
    return write_send_time_report(
        Shop.of(spark, data), plan, new_scratch_path(spark, "send-time")
    ).read("windows")


def channel_mix(
    spark: SparkSession, data: str | Shop, plan: SendPlan = SendPlan()
) -> DataFrame:
    """Return the paid order count, date range and self-serve order count by channel."""
    return timing.channel_mix(Shop.of(spark, data).paid_orders(), plan.utc_offset)


def hour_profile(
    spark: SparkSession, data: str | Shop, plan: SendPlan = SendPlan()
) -> DataFrame:
    """Aggregate orders and wine revenue by hour of day for six overlapping self-serve segments."""
    return timing.hour_profile(Shop.of(spark, data).facts(), plan)


def zone_share(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return the share of self-serve orders by destination time zone."""
    shop = Shop.of(spark, data)
    return timing.zone_share(shop.paid_orders(), shop.zones())


def quiet_hours_reach(
    spark: SparkSession, data: str | Shop, plan: SendPlan = SendPlan()
) -> DataFrame:
    """Return the share of recipients reached outside quiet hours for each send hour."""
    return timing.compute_quiet_hours_reach(zone_share(spark, data), plan.utc_offset)


def send_window_by_zone(
    spark: SparkSession, data: str | Shop, plan: SendPlan = SendPlan()
) -> DataFrame:
    """Return the best allowed three-hour send window per time zone and weekday, in recipient local time."""
    shop = Shop.of(spark, data)
    return timing.find_send_windows_by_zone(
        shop.paid_orders(), shop.zones(), plan.utc_offset
    )


def customer_send_schedule(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return the audience, time zone and an allowed send hour for each reachable customer."""
    shop = Shop.of(spark, data)
    audience_directory = build_audience_directory(shop.table("audience_files"))
    return timing.build_customer_send_schedule(
        shop.paid_orders(), shop.zones(), audience_directory
    )
