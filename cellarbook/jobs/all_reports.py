"""Generate all four reports in one run, along with a summary of their supporting data."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import functions as F

from cellarbook.jobs.basket_report import write_basket_report
from cellarbook.jobs.promo_report import write_promo_report
from cellarbook.jobs.send_time_report import write_send_time_report
from cellarbook.jobs.subsidy_report import write_subsidy_report
from cellarbook.operators.baskets import ALL_MAGNUMS
from cellarbook.operators.facts import LINE_COLUMNS
from cellarbook.operators.relational import beside
from cellarbook.session import (
    run_concurrently,
    release_materialized,
    materialize,
    materialize_all,
)
from cellarbook.settings import Feature, Promotion, SendPlan
from cellarbook.sinks.reports import figures, write_report
from cellarbook.sinks.shelf import OutputVersion, VersionedStore
from cellarbook.sources.shop import Shop

log = logging.getLogger(__name__)

# Report name -> (count column that must be non-zero, reason to log if it is 0).
_REQUIRED_EVIDENCE = {
    "baskets": ("featured_orders", "no magnums were sold"),
    "promo": ("rate_orders", "no case paid full shipping in the year before"),
    "subsidy": ("freight_orders", "no shipped order paid full freight"),
}


def write_all_reports(
    shop: Shop, promotion: Promotion, feature: Feature, plan: SendPlan, output_dir: str
) -> OutputVersion:
    """Write the reports to the subfolders `baskets`, `promo`, `subsidy` and `send-time`, then publish `evidence`.

    The exports are parsed and joined once for all four. The returned version's `evidence` table is a single
    row with each report's order counts and the fallbacks it used. A report with insufficient data is
    written with empty metrics, logged as a warning and listed under `lacking_evidence`.
    """
    orders, lines = materialize_all(
        shop.orders(), shop.paid_lines().select(*LINE_COLUMNS)
    )
    typed_shop = Shop.of(shop.spark, shop, export_orders=orders, export_lines=lines)
    shop_with_facts = Shop.of(
        shop.spark, typed_shop, order_facts=(facts := materialize(typed_shop.facts()))
    )
    baskets, promo, subsidy, send_time = run_concurrently(
        shop.spark,
        lambda: write_basket_report(
            shop_with_facts, feature, f"{output_dir}/baskets", allow_empty=True
        ),
        lambda: write_promo_report(
            shop_with_facts, promotion, f"{output_dir}/promo", allow_empty=True
        ),
        lambda: write_subsidy_report(
            shop_with_facts, promotion, f"{output_dir}/subsidy", allow_empty=True
        ),
        lambda: write_send_time_report(
            shop_with_facts, plan, f"{output_dir}/send-time"
        ),
    )
    release_materialized(orders, lines, facts)

    basket_count_exprs = (
        "order_count AS featured_orders",
        "deep_featured_orders",
        "deep_any_orders",
    )
    summaries = (
        baskets.read("summary").selectExpr(*basket_count_exprs),
        promo.read("evidence").drop("promo_fallback_orders"),
        promo.read("verdict").select("promo_orders", "forgone_cents"),
        promo.read("evidence").select("promo_fallback_orders"),
        subsidy.read("evidence"),
        send_time.read("evidence"),
    )
    fallback_df = shop.spark.range(1).select(
        F.lit(baskets.notes["label"] == ALL_MAGNUMS).alias("featured_fallback")
    )
    evidence_df = reduce(beside, summaries, fallback_df).fillna(0, summaries[0].columns)
    with VersionedStore(shop.spark, f"{output_dir}/evidence").publish() as version:
        counts = figures(version.write("evidence", evidence_df))
        missing_evidence = {
            report: reason
            for report, (count_column, reason) in _REQUIRED_EVIDENCE.items()
            if not counts[count_column]
        }
        write_report(
            version, {"evidence": counts, "lacking_evidence": missing_evidence}
        )
    for report, reason in missing_evidence.items():
        log.warning("the %s report cannot be made: %s", report, reason)
    return version
