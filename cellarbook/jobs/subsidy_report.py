"""Year-over-year report on the total shipping subsidy."""

from __future__ import annotations

import logging
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.jobs import InsufficientDataError
from cellarbook.operators import rates, subsidy
from cellarbook.operators.facts import aggregate_shipments
from cellarbook.session import run_concurrently, materialize, materialize_counting
from cellarbook.settings import Promotion
from cellarbook.sinks.reports import figures, listing, write_report
from cellarbook.sinks.shelf import OutputVersion, VersionedStore
from cellarbook.sources.shop import Shop

log = logging.getLogger(__name__)


def write_subsidy_report(
    shop: Shop, promotion: Promotion, folder: str, allow_empty: bool = False
) -> OutputVersion:
    """Report the subsidy on all shipments in the promotion period and the same period a year earlier.

    The output version contains the report plus `summary`, `year_over_year`, `rate_card`, `evidence`
    and `rates_by_season`. If no order paid full freight, the rate card cannot be inferred, and
    `InsufficientDataError` is raised unless `allow_empty` is set.
    """
    shipment_agg = materialize(aggregate_shipments(shop.shipments(), promotion))
    rate_card, rate_count = materialize_counting(
        rates.build_modal_rate_card(shipment_agg), "true"
    )
    if not (rate_count or allow_empty):
        raise InsufficientDataError(
            "no shipped order paid full freight, so the standard rates cannot be recovered"
        )

    with VersionedStore(shop.spark, folder).publish() as output:
        summary, stability, *_ = run_concurrently(
            shop.spark,
            lambda: output.write(
                "summary", subsidy.summarize_subsidy(shipment_agg, rate_card)
            ),
            lambda: figures(rates.rate_stability(shipment_agg, promotion.start.year)),
            lambda: output.write(
                "evidence",
                subsidy.summarize_subsidy_rate_coverage(shipment_agg, rate_card),
            ),
            lambda: output.write("rate_card", rate_card),
            lambda: output.write(
                "rates_by_season", rates.pivot_rate_card_by_season(rate_card)
            ),
        )
        if stability["is_stable"] is False:
            log.warning(
                "rates moved %+.1f%% between the years, which distorts the comparison",
                stability["drift_pct"],
            )
        current, prior, _ = run_concurrently(
            shop.spark,
            *(
                partial(_build_period_section, summary, period)
                for period in subsidy.PERIODS
            ),
            lambda: output.write(
                "year_over_year", subsidy.compare_subsidy_year_over_year(summary)
            ),
        )
        report = {
            "window": {"start": promotion.start, "end": promotion.end},
            "rate_stability": stability,
            "current": current,
            "prior": prior,
            "incremental_subsidy": (
                current["subsidy_cents"] - prior["subsidy_cents"]
                if rate_count
                else None
            ),
        }
        write_report(output, report)
    return output


def _build_period_section(summary: DataFrame, period: str) -> dict[str, Any] | None:
    def filter_section(section: str) -> DataFrame:
        return summary.filter(
            (F.col("period") == period) & (F.col("section") == section)
        ).drop("period", "section")

    if (totals := figures(filter_section("total").drop("entry"))) is None:
        return None
    return totals | {
        f"by_{section}": listing(filter_section(section), "entry")
        for section in ("band", "channel")
    }
