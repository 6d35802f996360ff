"""Campaign pipeline: build the audience directory, publish actuals and write the dashboard tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from cellarbook.operators import goals
from cellarbook.operators.actuals import (
    ITEM_FIELDS,
    ORDER_COLUMNS,
    campaign_actuals,
    campaign_entries,
    aggregate_campaign_sales,
    prune_non_campaign_details,
)
from cellarbook.operators.audiences import build_audience_directory
from cellarbook.operators.orders import get_latest_occurrences
from cellarbook.session import run_concurrently, materialize
from cellarbook.sinks.shelf import OutputVersion, VersionedStore
from cellarbook.sources.audiences import get_malformed_documents
from cellarbook.sources.pages import (
    OCCURRENCE_SORT_KEYS,
    PAGE_METADATA_COLUMNS,
    get_rejected_pages,
    unpack_pages,
    select_unpacked_orders,
)
from cellarbook.sources.shop import Shop
from cellarbook.sources.snapshots import read_actuals, write_snapshots

log = logging.getLogger(__name__)


def store_audience_directory(shop: Shop, folder: str) -> OutputVersion:
    """Write the audience mapping as `directory`, `assignments` and `members`, plus a `quarantine` table."""
    audience_files = shop.table("audience_files")
    with VersionedStore(shop.spark, folder).publish() as output:
        tables = output.write_all(
            directory=build_audience_directory(audience_files),
            quarantine=get_malformed_documents(audience_files),
        )
        directory = tables["directory"]
        output.write_all(
            assignments=directory.filter("mapped_audience IS NOT NULL").select(
                "customer_id", "mapped_audience"
            ),
            members=directory.filter("is_member").select("customer_id"),
        )
    return output


def publish_actuals(
    shop: Shop,
    folder: str | None,
    dry_run: bool = False,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Compute campaign actuals from the landed pages and publish one snapshot per campaign.

    Returns the actuals read back from the published version, which also contains `quarantined_pages`
    and `quarantined_audience_files`. A dry run returns the same rows without writing anything.
    """
    audience_files = shop.table("audience_files")
    campaigns = shop.table("campaigns")
    unpacked_df = prune_non_campaign_details(
        unpack_pages(shop.table("order_pages"), ITEM_FIELDS), campaigns
    )

    def compute_actuals(orders: DataFrame) -> DataFrame:
        latest_orders = get_latest_occurrences(
            orders.select(*OCCURRENCE_SORT_KEYS, *ORDER_COLUMNS)
        )
        sales_agg = aggregate_campaign_sales(
            latest_orders, campaigns, build_audience_directory(audience_files)
        )
        return campaign_actuals(
            sales_agg, campaign_entries(campaigns, shop.table("campaign_goals"))
        )

    if dry_run:
        return compute_actuals(select_unpacked_orders(unpacked_df))
    if folder is None:
        raise ValueError("publishing needs an output folder")
    unpacked_df = materialize(
        unpacked_df.select(
            *OCCURRENCE_SORT_KEYS, *PAGE_METADATA_COLUMNS, *ORDER_COLUMNS
        )
    )
    with VersionedStore(shop.spark, folder).publish() as output:
        run_concurrently(
            shop.spark,
            lambda: write_snapshots(
                output,
                compute_actuals(select_unpacked_orders(unpacked_df)),
                campaigns,
                generated_at,
            ),
            lambda: output.write("quarantined_pages", get_rejected_pages(unpacked_df)),
            lambda: output.write(
                "quarantined_audience_files", get_malformed_documents(audience_files)
            ),
        )
    return read_actuals(output)


def build_dashboard(shop: Shop, folder: str) -> OutputVersion:
    """Write the dashboard tables: `headline`, `audiences`, `skus`, `channels` and `daily`.

    Malformed snapshots are skipped, and their count is recorded in the output version's `notes`.
    """
    snapshots = shop.table("board_snapshots")
    targets = shop.table("campaign_goals")
    sections, malformed_count = run_concurrently(
        shop.spark,
        lambda: materialize(goals.select_displayed_sections(snapshots)),
        get_malformed_documents(snapshots).count,
    )
    if malformed_count:
        log.warning("skipped %d unreadable snapshots", malformed_count)
    with VersionedStore(shop.spark, folder).publish(
        unreadable_snapshots=malformed_count
    ) as output:
        output.write_all(
            headline=goals.goal_attainment(sections, targets),
            audiences=goals.audience_scorecard(sections, targets),
            skus=goals.sku_scorecard(sections, targets),
            channels=goals.channel_scorecard(sections, targets),
            daily=goals.daily_pace(sections, targets, shop.table("campaign_days")),
        )
    return output
