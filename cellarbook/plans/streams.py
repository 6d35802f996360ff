"""Queries that replay stored tables through a streaming job and return its final output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellarbook.session import run_concurrently, new_scratch_path
from cellarbook.sources.shop import Shop
from cellarbook.streaming.board import DashboardSections
from cellarbook.streaming.exports import LiveOrderFacts, MagnumSales, OrderVelocity
from cellarbook.streaming.feeds import replay
from cellarbook.streaming.job import StreamJob
from cellarbook.streaming.pages import LivePageActuals, LoadQualityMonitor, PageIngest
from cellarbook.streaming.versions import (
    LiveActuals,
    PaidReversals,
    DailyShippingSubsidy,
)


def campaign_actuals_live(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return the latest campaign snapshots published from the stream of order versions."""
    return _replay_stream_job(LiveActuals, spark, data)


def pages_to_live_actuals(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return the latest campaign snapshots published from the stream of raw API pages."""
    return _replay_stream_job(LivePageActuals, spark, data)


def stream_page_ingest(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return each page's load status and stored row counts after streaming ingestion."""
    return _replay_stream_job(PageIngest, spark, data)


def stream_load_alarm(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return data quality checks per fetch date, with a warning if the shipping field was likely not extracted."""
    return _replay_stream_job(LoadQualityMonitor, spark, data)


def stream_dashboard_sections(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return the source snapshot, entry count and revenue for each campaign dashboard section."""
    return _replay_stream_job(DashboardSections, spark, data)


def stream_paid_reversals(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return order versions that changed from paid to another status, with the lost revenue."""
    return _replay_stream_job(PaidReversals, spark, data)


def stream_subsidy_meter(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return the daily shipping subsidy for the latest order versions, using the inferred standard rates."""
    return _replay_stream_job(DailyShippingSubsidy, spark, data)


def stream_order_facts(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return wine totals for each paid order, combining separate order and line item streams."""
    return _replay_stream_job(LiveOrderFacts, spark, data)


def stream_magnum_sales(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Return magnum sales by local date and vintage."""
    return _replay_stream_job(MagnumSales, spark, data)


def stream_order_velocity(spark: SparkSession, data: str | Shop) -> DataFrame:
    """Aggregate self-serve orders over three-hour sliding windows."""
    return _replay_stream_job(OrderVelocity, spark, data)


def _replay_stream_job(
    job: type[StreamJob], spark: SparkSession, data: str | Shop
) -> DataFrame:
    shop = Shop.of(spark, data)
    replay_tasks = (
        partial(replay, spark, shop.path(table), schema)
        for table, schema in job.feeds.items()
    )
    return job(shop, new_scratch_path(spark, "stream")).catch_up(
        *run_concurrently(spark, *replay_tasks)
    )
