"""Campaign sales by audience, SKU, channel and day.

A campaign's lines are the paid lines with one of its SKUs, dated in its window. Windows may overlap
and share SKUs, so a line can count towards two campaigns. All campaigns are computed in one pass.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.clock import (
    days_between,
    local_date,
    local_midnight,
    in_period,
)
from cellarbook.functions.numbers import (
    divide_half_even,
    or_zero,
    sum_over,
    sum_columns,
)
from cellarbook.functions.text import or_blank
from cellarbook.functions.wine import IS_PAID, SELF_SERVE_CHANNELS
from cellarbook.operators.audiences import DECLARED_AUDIENCES, assign_audience
from cellarbook.operators.facts import filter_paid, filter_self_serve
from cellarbook.operators.orders import item_units
from cellarbook.operators.relational import (
    ALL,
    prevent_filter_pushdown,
    percent_of_total,
    apply_bloom_filter,
)
from cellarbook.session import materialize
from cellarbook.settings import Period

# The tasting room is both a channel and an audience, whose list size is the number of tastings sold.
TASTING_ROOM = "POS"
TASTING_TYPE = "Tasting"

# Channels reported as separate rows. Others still count towards SKUs, days and totals.
REPORTED_CHANNELS = ("Inbound", "Web", "POS")

ENTRY_KEYS = ("campaign_id", "section", "entry")
AGGREGATE_MEASURES = ("txn", "self_serve_txn", "units", "cents", "tastings")

# Order columns and item fields read by `campaign_contributions`.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "channel",
    "payment_status",
    "paid_at",
    "order_items",
)
ITEM_FIELDS = ("sku", "item_type", "quantity", "price_cents")

_IN_WINDOW = "paid_at >= opens_at AND paid_at < closes_at"


def with_campaign_windows(campaigns: DataFrame) -> DataFrame:
    """Add the `opens_at` and `closes_at` timestamps and deduplicate `skus`."""
    return campaigns.withColumns(_window_columns()).drop("name")


@cache
def _window_columns() -> dict[str, Column]:
    return {
        "opens_at": local_midnight("start_date", F.col("utc_offset")),
        "closes_at": local_midnight("end_date", F.col("utc_offset")),
        "skus": F.array_distinct(F.transform("skus", lambda sku: or_blank(sku))),
    }


def get_campaign_scope(campaigns: DataFrame) -> tuple[Period, list[str]]:
    """Return a period covering every campaign window in any time zone, and the SKUs of all campaigns."""
    campaign_skus = campaigns.select(
        "start_date",
        "end_date",
        F.explode_outer(_window_columns()["skus"]).alias("sku"),
    )
    agg_exprs = (
        "min(start_date) - 1",
        "max(end_date) + 1",
        "array_sort(collect_set(sku))",
    )
    start, end, skus = (
        campaign_skus.filter("start_date < end_date").selectExpr(*agg_exprs).first()
    )
    return Period.of_days(start, end) if start else Period(), skus


def prune_non_campaign_details(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Null out order details and remove items that cannot count towards any campaign.

    Rows cannot be dropped yet: an unpaid or early row may be an order's latest version and supersede another.
    """
    period, skus = get_campaign_scope(campaigns)
    is_eligible = F.expr(IS_PAID) & in_period(F.col("paid_at"), period)
    items = F.filter(
        "order_items",
        lambda item: item["sku"].isin(skus) | (item["item_type"] == TASTING_TYPE),
    )
    details = {
        name: items if name == "order_items" else F.col(name)
        for name in ORDER_COLUMNS
        if name != "order_id"
    }
    return orders.withColumns(
        {name: F.when(is_eligible, detail) for name, detail in details.items()}
    )


def campaign_lines(lines: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return each campaign's flattened lines, with `campaign_id`, `local_date` and `revenue_cents`."""
    campaign_skus = with_campaign_windows(campaigns).withColumn(
        "sku", F.explode("skus")
    )
    matched_lines = prevent_filter_pushdown(
        filter_paid(lines).join(campaign_skus, "sku"), "paid_at"
    )
    return matched_lines.filter(_IN_WINDOW).select(
        "campaign_id",
        *lines.columns,
        local_date("paid_at", F.col("utc_offset")).alias("local_date"),
        F.expr("price_cents * quantity AS revenue_cents"),
    )


def explode_items(orders: DataFrame) -> DataFrame:
    """Explode `order_items` into one row per item, with a 1-based `line_pos`."""
    header_columns = [name for name in orders.columns if name != "order_items"]
    items = orders.select(
        *header_columns, F.posexplode_outer("order_items").alias("index", "item")
    )
    return items.filter("index IS NOT NULL").selectExpr(
        *header_columns,
        "index + 1 AS line_pos",
        "item.sku",
        "item.quantity",
        "item.price_cents",
    )


def campaign_contributions(
    orders: DataFrame, campaigns: DataFrame, directory: DataFrame
) -> DataFrame:
    """Compute partial `AGGREGATE_MEASURES` per campaign, section and entry, given one row per current order.

    An order joins to a campaign at most once, so counting orders needs no distinct and every measure is
    additive. An optional `weight` column of 1 or -1 therefore adds or retracts an order.
    """
    if "weight" not in orders.columns:
        orders = orders.withColumn("weight", F.lit(1))
    utc_days = days_between(
        local_date("opens_at"), F.date_add(local_date("closes_at"), 1)
    )
    calendar = with_campaign_windows(campaigns).withColumn(
        "utc_date", F.explode(utc_days)
    )
    matched_orders = (
        filter_paid(orders)
        .withColumn("utc_date", local_date("paid_at"))
        .join(calendar, "utc_date")
        .filter(_IN_WINDOW)
    )
    # An order's first row carries the order-level measures, even if the order has no campaign items.
    items = matched_orders.select(*_order_sales_columns()).selectExpr(
        "*", "posexplode_outer(sold) AS (index, item)"
    )
    sales = items.filter("index IS NOT NULL OR tastings != 0")
    # Pre-aggregate per customer so that guests and the walk-in account do not skew the directory join.
    customer_sales = sales.groupBy(
        "campaign_id", "day", "channel", "customer_id", "item.sku"
    ).agg(
        F.expr("sum(if(index = 0, weight, 0)) AS txn"),
        F.expr("sum(item.quantity * weight) AS units"),
        F.expr("sum(item.quantity * item.price_cents * weight) AS cents"),
        F.expr("sum(if(nvl(index, 0) = 0, tastings * weight, 0)) AS tastings"),
    )
    audience_sales = assign_audience(customer_sales, directory).groupBy(
        "campaign_id", "day", "channel", "audience", "sku"
    )
    audience_sales = audience_sales.agg(
        *sum_columns("txn", "units", "cents", "tastings")
    )
    return audience_sales.select(
        "campaign_id", F.inline(_entry_contributions())
    ).filter("entry IS NOT NULL")


def aggregate_campaign_sales(
    orders: DataFrame, campaigns: DataFrame, directory: DataFrame
) -> DataFrame:
    """Compute exact `AGGREGATE_MEASURES` per campaign, section and entry, given one row per current order."""
    return (
        campaign_contributions(orders, campaigns, directory)
        .groupBy(*ENTRY_KEYS)
        .agg(*sum_columns(*AGGREGATE_MEASURES))
    )


@cache
def _order_sales_columns() -> tuple[Column | str, ...]:
    campaign_items = F.filter(
        "order_items", lambda item: F.array_contains("skus", item["sku"])
    )
    tastings = F.filter("order_items", lambda item: item["item_type"] == TASTING_TYPE)
    return (
        "campaign_id",
        "customer_id",
        "channel",
        "weight",
        local_date("paid_at", F.col("utc_offset")).alias("day"),
        sum_over(tastings, item_units).alias("tastings"),
        campaign_items.alias("sold"),
    )


@cache
def _entry_contributions() -> Column:
    """Build the array of per-entry contributions from the sales of one day, channel, audience and SKU."""

    def build_contribution(section: str, entry: Column, **amounts: Column) -> Column:
        measures = (
            amounts.get(name, F.lit(0)).cast("long").alias(name)
            for name in AGGREGATE_MEASURES
        )
        return F.struct(
            F.lit(section).alias("section"), entry.alias("entry"), *measures
        )

    channel = F.col("channel")
    txn = F.col("txn")
    cents = F.col("cents")
    is_self_serve = channel.isin(*SELF_SERVE_CHANNELS)
    audience = F.when(
        is_self_serve & F.col("audience").isin(*DECLARED_AUDIENCES), F.col("audience")
    )
    return F.array(
        build_contribution(
            "audiences",
            audience.when(channel == TASTING_ROOM, TASTING_ROOM),
            txn=txn,
            cents=cents,
        ),
        build_contribution(
            "audiences", F.lit(TASTING_ROOM), tastings=F.col("tastings")
        ),
        build_contribution("sku", F.col("sku"), units=F.col("units"), cents=cents),
        build_contribution(
            "channel",
            F.when(channel.isin(*REPORTED_CHANNELS), channel),
            txn=txn,
            cents=cents,
        ),
        build_contribution("daily", F.col("day").cast("string"), txn=txn, cents=cents),
        build_contribution(
            "totals",
            F.lit(ALL),
            txn=txn,
            self_serve_txn=F.when(is_self_serve, txn),
            cents=cents,
        ),
    )


def campaign_entries(campaigns: DataFrame, goals: DataFrame) -> DataFrame:
    """Return every report entry per campaign, including those without sales, with its goal's `list_size`."""
    sections = {
        "audiences": F.lit([*DECLARED_AUDIENCES, TASTING_ROOM]),
        "sku": F.col("skus"),
        "channel": F.lit(list(REPORTED_CHANNELS)),
        "daily": days_between(F.col("start_date"), F.col("end_date")).cast(
            "array<string>"
        ),
        "totals": F.lit([ALL]),
    }
    entries_by_section = F.map_from_arrays(
        F.lit(list(sections)), F.array(*sections.values())
    )
    entries = (
        with_campaign_windows(campaigns)
        .select(
            "campaign_id", F.explode(entries_by_section).alias("section", "entries")
        )
        .select("campaign_id", "section", F.explode("entries").alias("entry"))
    )
    return entries.join(
        goals.selectExpr(*ENTRY_KEYS, "recip AS list_size"), list(ENTRY_KEYS), "left"
    )


def campaign_actuals(aggregates: DataFrame, entries: DataFrame) -> DataFrame:
    """Format `aggregate_campaign_sales` output for publishing: zero-filled over `campaign_entries` and rounded.

    `txn` counts orders, `rev` is whole dollars, `aov` is dollars per order and `cvr` is orders as a
    percentage of `recip`, the list size. The campaign-level `cvr` counts only self-serve orders.
    """
    filled = entries.join(aggregates, list(ENTRY_KEYS), "left").fillna(
        0, list(AGGREGATE_MEASURES)
    )
    return filled.select(*ENTRY_KEYS, *_published_measures())


@cache
def _published_measures() -> tuple[Column, ...]:
    section = F.col("section")
    cents = F.col("cents")
    txn = F.col("txn")
    has_list = section.isin("audiences", "totals")
    recipients = F.when(F.col("entry") == TASTING_ROOM, F.col("tastings")).otherwise(
        F.col("list_size")
    )
    conversions = F.when(section == "totals", F.col("self_serve_txn")).otherwise(txn)
    return (
        F.when(section != "sku", txn).alias("txn"),
        F.when(section == "sku", F.col("units")).alias("units"),
        divide_half_even(cents, F.lit(100)).alias("rev"),
        F.when(has_list, or_zero(divide_half_even(cents, txn)) / 100).alias("aov"),
        F.when(
            has_list, divide_half_even(conversions * 10_000, recipients) / 100
        ).alias("cvr"),
        F.when(has_list, recipients).alias("recip"),
    )


def audience_sku_mix(
    orders: DataFrame, lines: DataFrame, campaigns: DataFrame, directory: DataFrame
) -> DataFrame:
    """Aggregate self-serve sales by campaign, audience and SKU.

    Exported lines have no customer, so they use the maximum `customer_id` among their order's rows.
    """
    order_sales = campaign_lines(filter_self_serve(lines), campaigns).groupBy(
        "campaign_id", "sku", "order_id"
    )
    order_sales = materialize(
        order_sales.agg(F.sum("quantity").alias("units"), *sum_columns("revenue_cents"))
    )
    buyers = (
        apply_bloom_filter(orders, order_sales.select("order_id"))
        .groupBy("order_id")
        .agg(F.max("customer_id").alias("customer_id"))
    )
    customer_sales = order_sales.join(buyers, "order_id").groupBy(
        "campaign_id", "sku", "customer_id"
    )
    customer_sales = customer_sales.agg(
        F.count("*").alias("txn"), *sum_columns("units", "revenue_cents")
    )
    return (
        assign_audience(customer_sales, directory)
        .groupBy("campaign_id", "audience", "sku")
        .agg(
            *sum_columns("txn"),
            F.expr("count_if(customer_id != '') AS buyers"),
            *sum_columns("units", "revenue_cents"),
        )
        .withColumn(
            "revenue_pct",
            percent_of_total("revenue_cents", ["campaign_id", "audience"]),
        )
    )
