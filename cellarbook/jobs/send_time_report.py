"""Send-time optimization report for campaign messages."""

from __future__ import annotations

import calendar

from pyspark.sql import functions as F

from cellarbook.operators import timing
from cellarbook.session import run_concurrently, materialize
from cellarbook.settings import SendPlan
from cellarbook.sinks.reports import listing, write_report
from cellarbook.sinks.shelf import OutputVersion, VersionedStore
from cellarbook.sources.shop import Shop


def write_send_time_report(shop: Shop, plan: SendPlan, folder: str) -> OutputVersion:
    """Report the best hours per segment, the time zone distribution and hourly reach outside quiet hours.

    The output version contains the report plus `windows`, `hour_profile`, `zone_share`, `reach`,
    `channel_mix` and `evidence`.
    """
    order_counts = materialize(timing.count_paid_orders(shop.paid_orders()))
    with VersionedStore(shop.spark, folder).publish() as output:
        hour_profile, zone_shares, *_ = run_concurrently(
            shop.spark,
            lambda: output.write(
                "hour_profile", timing.hour_profile(shop.facts(), plan)
            ),
            lambda: output.write(
                "zone_share", timing.zone_share(order_counts, shop.zones())
            ),
            lambda: output.write(
                "evidence", timing.compute_zone_coverage(order_counts, shop.zones())
            ),
            lambda: output.write(
                "channel_mix", timing.channel_mix(order_counts, plan.utc_offset)
            ),
        )
        window_rows, reach_rows, zone_rows, hourly_rows = run_concurrently(
            shop.spark,
            lambda: output.write(
                "windows",
                timing.summarize_send_windows(
                    hour_profile, zone_shares, plan.utc_offset
                ),
            ).collect(),
            lambda: output.write(
                "reach", timing.compute_quiet_hours_reach(zone_shares, plan.utc_offset)
            ).collect(),
            lambda: listing(zone_shares, F.desc("order_count"), "utc_offset"),
            hour_profile.select("segment", "local_hour", "order_count").collect,
        )
        report = {
            "weekday": calendar.day_name[plan.weekday],
            "windows": [row.asDict() for row in sorted(window_rows)],
            "zone_share": zone_rows,
            "legal_reach_by_hour": {
                row.send_hour: row.reach_pct for row in sorted(reach_rows)
            },
            "hour_orders_all": [
                row.order_count for row in sorted(hourly_rows) if row.segment == "all"
            ],
            "hour_orders_weekday": [
                row.order_count
                for row in sorted(hourly_rows)
                if row.segment == "weekday"
            ],
        }
        write_report(output, report)
    return output
