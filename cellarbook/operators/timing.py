"""Campaign send-time analysis: hourly order patterns and the recipients reachable at each hour.

Orders are pre-aggregated to hourly counts, so every window below spans at most 24 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.clock import local_date, local_hour, local_weekday, in_period
from cellarbook.functions.numbers import or_zero, percent, sum_columns, total
from cellarbook.functions.text import or_blank
from cellarbook.functions.wine import SELF_SERVE_CHANNELS, is_shipped
from cellarbook.operators.audiences import assign_audience
from cellarbook.operators.facts import (
    filter_dated,
    with_local_calendar,
    filter_paid,
    filter_self_serve,
)
from cellarbook.operators.relational import (
    lookup,
    percent_of_total,
    values,
    aggregate_with_total,
)
from cellarbook.session import materialize
from cellarbook.settings import SendPlan

# Marketing messages may arrive from 8 am until 9 pm in the recipient's local time.
ALLOWED_HOURS = range(8, 21)

# Candidate send hours, in the shop's local time.
SEND_HOURS = range(6, 21)

# A send hour is flagged unless its reach exceeds this percentage.
FULL_REACH_PCT = 99.9

ALL_HOURS = range(24)
SEND_WINDOW_HOURS = 3
PEAK_HOURS = 4


def _in_hour_range(hour: Column, hours: range) -> Column:
    return hour.between(hours[0], hours[-1])


def count_paid_orders(
    orders: DataFrame, keys: Sequence[str] = ("channel", "ship_to_state_code")
) -> DataFrame:
    """Count dated paid orders per key, with the `first` and `last` payment timestamps.

    Pre-aggregated input is returned unchanged, so `channel_mix`, `zone_share` and
    `compute_zone_coverage` can share materialized counts instead of reading the orders.
    """
    if "order_count" in orders.columns:
        return orders
    grouped = filter_dated(filter_paid(orders)).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("order_count"),
        F.min("paid_at").alias("first"),
        F.max("paid_at").alias("last"),
    )


def channel_mix(orders: DataFrame, utc_offset: int) -> DataFrame:
    """Summarize dated paid orders per channel and in total: order count, self-serve count and date range."""
    measures = [
        *sum_columns("order_count"),
        total("self_serve_orders").alias("self_serve_orders"),
        local_date(F.min("first"), utc_offset).alias("first_date"),
        local_date(F.max("last"), utc_offset).alias("last_date"),
    ]
    self_serve_count = F.when(
        F.col("channel").isin(*SELF_SERVE_CHANNELS), F.col("order_count")
    )
    channel_counts = count_paid_orders(orders, ["channel"]).withColumn(
        "self_serve_orders", self_serve_count
    )
    return aggregate_with_total(
        channel_counts, "channel", measures, ["order_count", "self_serve_orders"]
    )


def assign_send_segments(facts: DataFrame, plan: SendPlan) -> DataFrame:
    """Explode dated self-serve orders into one row per matching `segment` and add `local_hour`.

    Phone orders are limited to staffed hours, so the web segments reflect customer preference.
    """
    is_web = F.col("channel") == "Web"
    on_weekday = local_weekday("paid_at", plan.utc_offset) == plan.weekday
    segments = {
        "all": F.lit(True),
        "web": is_web,
        "inbound": F.col("channel") == "Inbound",
        "recent": in_period(F.col("paid_at"), plan.recent),
        "weekday": on_weekday,
        "weekday_web": on_weekday & is_web,
    }
    segment_names = F.array(
        *(F.when(condition, name) for name, condition in segments.items())
    )
    hourly = filter_dated(filter_self_serve(facts)).withColumn(
        "local_hour", local_hour("paid_at", plan.utc_offset)
    )
    return hourly.withColumn("segment", F.explode(segment_names)).filter(
        "segment IS NOT NULL"
    )


def _fill_missing_hours(
    counts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Zero-fill the measures for each missing `local_hour` so that every group has 24 rows."""
    by_hour = F.map_from_entries(
        F.collect_list(F.struct("local_hour", F.struct(*measures)))
    )
    hour_maps = counts.groupBy(*keys).agg(by_hour.alias("by_hour"))
    hours = hour_maps.withColumn("local_hour", F.expr("explode(sequence(0, 23))"))
    hour_measures = F.try_element_at("by_hour", F.col("local_hour"))
    return hours.select(
        *keys,
        "local_hour",
        *(or_zero(hour_measures[name]).alias(name) for name in measures),
    )


def hour_profile(
    facts: DataFrame, plan: SendPlan, num_peaks: int = PEAK_HOURS
) -> DataFrame:
    """Aggregate orders and wine revenue for all 24 local hours of each non-empty segment and flag peak hours."""
    hourly = assign_send_segments(facts, plan).groupBy("segment", "local_hour")
    counts = hourly.agg(
        F.count("*").alias("order_count"), *sum_columns("wine_revenue_cents")
    )
    rank_window = Window.partitionBy("segment").orderBy(
        F.desc("order_count"), "local_hour"
    )
    return _fill_missing_hours(
        counts, ["segment"], ["order_count", "wine_revenue_cents"]
    ).withColumns(
        {
            "order_pct": percent_of_total("order_count", ["segment"]),
            "revenue_pct": percent_of_total("wine_revenue_cents", ["segment"]),
            "is_peak": F.row_number().over(rank_window) <= num_peaks,
        }
    )


def find_best_send_window(
    profile: DataFrame,
    keys: Sequence[str],
    hours: range = ALL_HOURS,
    width: int = SEND_WINDOW_HOURS,
) -> DataFrame:
    """Find the `width`-hour window with the most orders for each group in a 24-hour profile.

    The window must fit within `hours`, so it never wraps past midnight. Ties go to the earliest start.
    """
    window = Window.partitionBy(*keys)
    rolling_counts = profile.select(
        *keys,
        F.sum("order_count").over(window).alias("order_count"),
        F.col("local_hour").alias("start_hour"),
        F.sum("order_count")
        .over(window.orderBy("local_hour").rowsBetween(0, width - 1))
        .alias("window_orders"),
    )
    eligible = rolling_counts.filter(
        F.col("start_hour").between(hours.start, hours.stop - width)
    )
    ranked = eligible.withColumn(
        "place",
        F.row_number().over(window.orderBy(F.desc("window_orders"), "start_hour")),
    )
    return (
        ranked.filter("place = 1")
        .drop("place")
        .withColumn("window_pct", percent("window_orders", "order_count"))
    )


def peak_hours(profile: DataFrame) -> DataFrame:
    """Return each segment's peak hours as a string such as '10,9,14,0', by descending order count."""
    ranked = F.array_sort(F.collect_list(F.struct(-F.col("order_count"), "local_hour")))
    hours_csv = F.array_join(ranked["local_hour"].cast("array<string>"), ",")
    return (
        profile.filter("is_peak").groupBy("segment").agg(hours_csv.alias("peak_hours"))
    )


def add_time_zone(orders: DataFrame, zones: DataFrame, how: str = "left") -> DataFrame:
    """Add `utc_offset` and `zone_name` by joining on the uppercased, untrimmed state code; null if unmapped."""
    return orders.withColumn("state_code", F.upper("ship_to_state_code")).join(
        zones, "state_code", how
    )


def compute_zone_coverage(orders: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row counting the orders used by `zone_share` with and without a mapped time zone."""
    is_mapped = F.col("utc_offset").isNotNull()
    return add_time_zone(_count_shipped_self_serve_orders(orders), zones).agg(
        total("order_count", is_mapped).alias("mapped_orders"),
        total("order_count", ~is_mapped).alias("unmapped_orders"),
    )


def _count_shipped_self_serve_orders(orders: DataFrame) -> DataFrame:
    return filter_self_serve(count_paid_orders(orders)).filter(
        is_shipped("ship_to_state_code")
    )


def zone_share(orders: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each time zone's share of dated, paid, shipped self-serve orders, counting unmapped ones separately."""
    shipped = _count_shipped_self_serve_orders(orders)
    zone_lookup = zones.withColumn(
        "zone_name", F.min("zone_name").over(Window.partitionBy("utc_offset"))
    )
    counts = (
        add_time_zone(shipped, zone_lookup)
        .groupBy("utc_offset", "zone_name")
        .agg(*sum_columns("order_count"))
    )
    is_mapped = F.col("utc_offset").isNotNull()
    summary = counts.agg(
        F.collect_list(F.when(is_mapped, F.struct(*counts.columns))).alias("zones"),
        total("order_count", is_mapped).alias("mapped_orders"),
        total("order_count", ~is_mapped).alias("unmapped_orders"),
    )
    return summary.select(F.inline("zones"), "mapped_orders", "unmapped_orders").select(
        *counts.columns,
        percent("order_count", "mapped_orders").alias("order_pct"),
        "unmapped_orders",
    )


def compute_quiet_hours_reach(
    shares: DataFrame, utc_offset: int, send_hours: range = SEND_HOURS
) -> DataFrame:
    """Compute the share of `zone_share` orders reachable within `ALLOWED_HOURS` at each sender-local send hour."""
    sends = shares.withColumn("send_hour", F.explode(F.lit(list(send_hours))))
    recipient_hour = F.pmod(F.col("send_hour") + F.col("utc_offset") - utc_offset, 24)
    zone_hours = F.collect_list(
        F.struct(
            "utc_offset", F.concat_ws(":", "utc_offset", recipient_hour).alias("label")
        )
    )
    reach = sends.groupBy("send_hour").agg(
        total("order_count", _in_hour_range(recipient_hour, ALLOWED_HOURS)).alias(
            "reached_orders"
        ),
        *sum_columns("order_count"),
        F.array_join(F.array_sort(zone_hours)["label"], ",").alias("zone_hours"),
    )
    reach_pct = or_zero(percent("reached_orders", "order_count"))
    return (
        values(shares.sparkSession, "send_hour", send_hours)
        .join(reach, "send_hour", "left")
        .select(
            "send_hour",
            or_zero("reached_orders").alias("reached_orders"),
            reach_pct.alias("reach_pct"),
            (reach_pct <= FULL_REACH_PCT).alias("flagged"),
            or_blank("zone_hours").alias("zone_hours"),
        )
    )


def summarize_send_windows(
    profile: DataFrame,
    shares: DataFrame,
    utc_offset: int,
    width: int = SEND_WINDOW_HOURS,
) -> DataFrame:
    """Return each segment's best send window, its peak hours and the reach at the window's start hour."""
    reach = compute_quiet_hours_reach(shares, utc_offset, ALL_HOURS).selectExpr(
        "send_hour AS start_hour", "reach_pct"
    )
    best_windows = find_best_send_window(profile, ["segment"], width=width).withColumn(
        "end_hour", F.col("start_hour") + width
    )
    return (
        best_windows.join(peak_hours(profile), "segment")
        .join(reach, "start_hour")
        .select(
            "segment",
            "order_count",
            "start_hour",
            "end_hour",
            "window_pct",
            "peak_hours",
            "reach_pct",
        )
    )


def find_send_windows_by_zone(
    orders: DataFrame, zones: DataFrame, utc_offset: int
) -> DataFrame:
    """Find the best allowed send window per time zone and weekday, using web orders in recipient-local time.

    `shop_hour` is the window's start hour converted to the shop's `utc_offset`.
    """
    keys = ["utc_offset", "local_weekday"]
    mapped_orders = add_time_zone(
        filter_dated(filter_self_serve(filter_paid(orders), ["Web"])), zones, "inner"
    )
    hourly = with_local_calendar(mapped_orders, F.col("utc_offset")).groupBy(
        *keys, "local_hour"
    )
    profile = _fill_missing_hours(
        hourly.agg(F.count("*").alias("order_count")), keys, ["order_count"]
    )
    shop_hour = F.pmod(F.col("start_hour") - F.col("utc_offset") + utc_offset, 24)
    return find_best_send_window(profile, keys, ALLOWED_HOURS).withColumn(
        "shop_hour", shop_hour
    )


def build_customer_send_schedule(
    orders: DataFrame, zones: DataFrame, directory: DataFrame, min_orders: int = 4
) -> DataFrame:
    """Assign an audience, a time zone and an allowed send hour to each customer with a mapped order.

    The time zone comes from the customer's latest mapped order. The send hour is the allowed hour in
    which they placed the most web orders. Customers with fewer than `min_orders` web orders during
    allowed hours fall back to their time zone's peak hour.
    """
    paid_orders = add_time_zone(
        filter_dated(
            filter_self_serve(filter_paid(orders)).filter("customer_id != ''")
        ),
        zones,
    )
    paid_orders = paid_orders.withColumn(
        "web_hour", F.when(F.col("channel") == "Web", local_hour("paid_at"))
    )
    recency_key = F.when(
        F.col("utc_offset").isNotNull(), F.struct("paid_at", -F.col("utc_offset"))
    )
    customers = paid_orders.groupBy("customer_id").agg(
        F.max_by("utc_offset", recency_key).alias("utc_offset"),
        F.array(*(F.expr(f"count_if(web_hour = {hour})") for hour in ALL_HOURS)).alias(
            "by_utc_hour"
        ),
    )
    hourly_counts = F.array(
        *(
            F.expr(f"by_utc_hour[pmod({hour} - utc_offset, 24)]")
            for hour in ALLOWED_HOURS
        )
    )
    customers = materialize(
        customers.filter("utc_offset IS NOT NULL").select(
            "customer_id", "utc_offset", hourly_counts.alias("evidence")
        )
    )

    def get_peak_hour(counts: Column) -> Column:
        return (
            F.array_position(counts, F.array_max(counts)) + (ALLOWED_HOURS.start - 1)
        ).cast("int")

    zone_counts = F.array(
        *(F.expr(f"sum(evidence[{index}])") for index in range(len(ALLOWED_HOURS)))
    )
    zone_hours = materialize(
        customers.groupBy("utc_offset").agg(
            get_peak_hour(zone_counts).alias("zone_hour")
        )
    )
    schedule = lookup(
        assign_audience(customers, directory), zone_hours, ["utc_offset"]
    ).withColumn(
        "evidence_orders",
        F.aggregate("evidence", F.lit(0).cast("long"), lambda acc, count: acc + count),
    )
    has_min_orders = F.col("evidence_orders") >= min_orders
    return schedule.select(
        "customer_id",
        "audience",
        "utc_offset",
        "evidence_orders",
        F.when(has_min_orders, get_peak_hour(F.col("evidence")))
        .otherwise(F.col("zone_hour"))
        .alias("send_hour"),
        F.when(has_min_orders, "customer").otherwise("zone").alias("basis"),
    )
