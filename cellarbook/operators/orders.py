"""Operators for orders with lines nested in `order_items`, as read from pages and order versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from cellarbook.operators.relational import latest
from cellarbook.sources.pages import OCCURRENCE_SORT_KEYS


def get_latest_occurrences(orders: DataFrame) -> DataFrame:
    """Deduplicate `page_orders`, keeping the last fetched occurrence of each non-blank order id."""
    return latest(orders.filter("order_id != ''"), ["order_id"], OCCURRENCE_SORT_KEYS)


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate `clean_versions`, keeping the highest `version_id` for each non-blank order id."""
    return latest(versions.filter("order_id != ''"), ["order_id"], ["version_id"])


def item_units(item: Column) -> Column:
    """Return the item's quantity."""
    return item["quantity"]


def item_revenue(item: Column) -> Column:
    """Return the item's revenue (price times quantity) in cents."""
    return item["price_cents"] * item["quantity"]
