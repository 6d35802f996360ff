"""Query that audits the sample sizes of the four reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellarbook.jobs.all_reports import write_all_reports
from cellarbook.session import new_scratch_path
from cellarbook.settings import Feature, Promotion, SendPlan
from cellarbook.sources.shop import Shop

SUMMER = (date(2026, 6, 1), date(2026, 9, 1))


def report_evidence_audit(
    spark: SparkSession,
    data: str | Shop,
    promotion: Promotion = Promotion(*SUMMER),
    feature: Feature = Feature(*SUMMER),
    plan: SendPlan = SendPlan(),
) -> DataFrame:
    """Write all four reports and return the order counts and fallback usage for each."""
    output = write_all_reports(
        Shop.of(spark, data),
        promotion,
        feature,
        plan,
        new_scratch_path(spark, "reports"),
    )
    return output.read("evidence")
