"""ROI report for a shipping promotion."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from cellarbook.jobs import InsufficientDataError
from cellarbook.jobs.export import export_order_history, read_export_tables
from cellarbook.operators import promo
from cellarbook.operators.baskets import top_discount_codes
from cellarbook.operators.facts import aggregate_shipments
from cellarbook.operators.rates import build_median_rate_table
from cellarbook.session import run_concurrently, materialize, materialize_counting
from cellarbook.settings import Period, Promotion
from cellarbook.sinks.reports import figures, select_metrics, write_report
from cellarbook.sinks.shelf import OutputVersion, VersionedStore
from cellarbook.sources.shop import Shop

log = logging.getLogger(__name__)


def write_promo_report(
    shop: Shop, promotion: Promotion, folder: str, allow_empty: bool = False
) -> OutputVersion:
    """Report the promotion's cohort, cost, incremental revenue, ROI and seasonal projection.

    The output version contains the report plus `verdict`, `rate_table`, `monthly_trend`, `cohort`,
    `evidence`, `discount_codes` and `seasonality`. If no case order paid full shipping in the prior
    year, there are no baseline rates to estimate the cost from, and `InsufficientDataError` is
    raised unless `allow_empty` is set.
    """
    shipments = shop.shipments(promotion.trend)
    promo_codes = F.expr(
        "if(in_current AND got_promo, discount_codes, NULL) AS discount_codes"
    )
    shipment_agg = materialize(aggregate_shipments(shipments, promotion, promo_codes))
    top_codes = top_discount_codes(
        shipment_agg.filter("discount_codes IS NOT NULL"), weight=F.col("order_count")
    )
    rates, rate_count = materialize_counting(
        build_median_rate_table(shipment_agg, promotion), "true"
    )
    if not (rate_count or allow_empty):
        raise InsufficientDataError(
            f"no case paid full shipping in {promotion.pre}, so forgone shipping cannot be priced"
        )

    with VersionedStore(shop.spark, folder).publish() as output:
        roi, seasonality, coverage, *_ = run_concurrently(
            shop.spark,
            lambda: figures(
                output.write(
                    "verdict",
                    promo.compute_promo_roi(shipment_agg, rates, promotion.margin),
                )
            ),
            lambda: figures(
                output.write(
                    "seasonality", promo.compute_seasonal_premium(shipment_agg, rates)
                )
            ),
            lambda: figures(
                output.write(
                    "evidence",
                    promo.summarize_promo_rate_coverage(shipment_agg, rates, promotion),
                )
            ),
            lambda: output.write("rate_table", rates),
            lambda: output.write(
                "monthly_trend", promo.monthly_trend(shipment_agg, promotion)
            ),
            lambda: output.write("cohort", promo.build_promo_funnel(shipment_agg)),
            lambda: output.write("discount_codes", top_codes),
        )
        if rate_count and not coverage["season_matched"]:
            log.warning(
                "only %d cases match the season, so the rates rest on all months",
                coverage["season_orders"],
            )
        projection = promo.project_ground_subsidy(
            output.read("verdict"), output.read("seasonality"), promotion
        )
        report = {
            "window": {
                "start": promotion.start,
                "end": promotion.end,
                "days": promotion.days,
            },
            "cohort": select_metrics(roi, promo.COHORT_COLUMNS),
            "cost": select_metrics(roi, promo.COST_COLUMNS),
            "incrementality": select_metrics(roi, promo.LIFT_COLUMNS),
            "verdict": {
                "margin": promotion.margin,
                **select_metrics(roi, promo.ROI_COLUMNS),
            },
            "seasonality": {
                **coverage,
                **seasonality,
                "by_ground": figures(projection),
            },
        }
        write_report(output, report)
    return output


def export_and_report_promotion(
    shop: Shop,
    history_period: Period,
    promotion: Promotion,
    folder: str,
    allow_empty: bool = False,
) -> OutputVersion:
    """Export the landed pages to the `export` subfolder, then write the promotion report to `report`.

    On restart, a completed export is reused and a partial export is never read.
    """
    export = export_order_history(shop, history_period, f"{folder}/export", reuse=True)
    exported_shop = Shop(shop.spark, rules=shop.rules, **read_export_tables(export))
    return write_promo_report(exported_shop, promotion, f"{folder}/report", allow_empty)
