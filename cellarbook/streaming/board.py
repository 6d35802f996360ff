"""Streaming job that processes dashboard snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.operators.goals import section_summary, select_displayed_sections
from cellarbook.sources.shop import SCHEMAS
from cellarbook.streaming.job import AggregateJob


class DashboardSections(AggregateJob):
    """Maintain each campaign's five dashboard sections as partial snapshots arrive."""

    feeds = {"board_snapshots": SCHEMAS["board_snapshots"]}
    keys = ("campaign_id", "section")

    def transform(self, snapshots: DataFrame) -> DataFrame:
        return select_displayed_sections(snapshots).withColumn(
            "content", F.to_json("content")
        )

    def shown(self) -> DataFrame:
        """Return the stored sections with their full `content` as a variant, as the scorecards expect."""
        return self.table.read().withColumn("content", F.parse_json("content"))

    def result(self) -> DataFrame:
        return section_summary(self.shown())
