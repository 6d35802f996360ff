"""Compare published campaign actuals with goals. Amounts are in dollars, as published.

Snapshots can be partial. For each section, the dashboard shows the latest snapshot that contains it:
a missing section keeps its previous value, while an empty section overwrites it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.documents import entries, field, number, whole_number
from cellarbook.functions.numbers import or_zero, percent, sum_columns
from cellarbook.functions.text import or_blank
from cellarbook.operators.actuals import TASTING_ROOM
from cellarbook.operators.relational import latest
from cellarbook.sources.snapshots import SECTIONS, explode_snapshot_sections

# Minimum percent of goal for the on-track and warning statuses.
ON_TRACK_PCT, WARNING_PCT = 80, 50

HEADLINE_KPIS = ("txn", "rev", "cvr", "aov")
TOTAL = "TOTAL"

_FRACTIONAL_MEASURES = ("cvr", "aov")


def select_displayed_sections(
    snapshots: DataFrame, sections: Sequence[str] = SECTIONS
) -> DataFrame:
    """Return the latest `content` per campaign and section for the dashboard. Supports streaming input."""
    return latest(
        explode_snapshot_sections(snapshots, sections),
        ["campaign_id", "section"],
        ["generated_at", "snapshot_id"],
    )


def section_summary(displayed_sections: DataFrame) -> DataFrame:
    """Return each displayed section's source snapshot, entry count and revenue (null if it has none)."""
    content = F.col("content")
    entry_values = F.map_values(entries(content))
    revenues = F.array_compact(
        F.transform(entry_values, lambda entry: whole_number(field(entry, "rev")))
    )
    total_revenue = F.aggregate(
        revenues, F.lit(None).cast("long"), lambda acc, rev: or_zero(acc) + rev
    )
    return displayed_sections.select(
        "campaign_id",
        "section",
        "snapshot_id",
        "generated_at",
        F.array_size(entry_values).alias("entry_count"),
        F.when(F.col("section") == "totals", whole_number(field(content, "rev")))
        .otherwise(total_revenue)
        .alias("rev"),
    )


def goal_status(pct: Column) -> Column:
    """Classify a percent of goal as on-track, warning or behind. Returns null for null input."""
    return (
        F.when(pct >= ON_TRACK_PCT, "on-track")
        .when(pct >= WARNING_PCT, "warning")
        .when(pct.isNotNull(), "behind")
    )


def total_goals(goals: DataFrame) -> DataFrame:
    """Return the overall goal for each campaign."""
    return goals.filter("section = 'totals' AND entry = 'all'")


def goal_attainment(displayed_sections: DataFrame, goals: DataFrame) -> DataFrame:
    """Compare each campaign's four headline KPIs with its overall goal."""
    totals = displayed_sections.filter("section = 'totals'").select(
        "campaign_id", "generated_at", "content"
    )
    kpi_structs = [
        F.struct(
            F.lit(kpi).alias("kpi"),
            F.col(kpi).cast("double").alias("goal"),
            number(field(F.col("content"), kpi)).alias("actual"),
        )
        for kpi in HEADLINE_KPIS
    ]
    goals_with_actuals = total_goals(goals).join(totals, "campaign_id", "left")
    pct = percent("actual", "goal")
    return goals_with_actuals.select(
        "campaign_id", F.inline(F.array(*kpi_structs)), "generated_at"
    ).select(
        "campaign_id",
        "kpi",
        "goal",
        "actual",
        pct.alias("pct"),
        # Round so that floating-point error in fractional goals cannot push a KPI across a threshold.
        goal_status(F.round(pct, 9)).alias("status"),
        F.least(or_zero(pct), F.lit(100.0)).alias("progress"),
        "generated_at",
    )


def _extract_section_entries(
    displayed_sections: DataFrame, section: str, measures: Sequence[str]
) -> DataFrame:
    exploded = displayed_sections.filter(F.col("section") == section).select(
        "campaign_id", F.explode(entries(F.col("content"))).alias("entry", "part")
    )
    parsers = {
        name: number if name in _FRACTIONAL_MEASURES else whole_number
        for name in measures
    }
    measure_columns = (
        parse(field(F.col("part"), name)).alias(name) for name, parse in parsers.items()
    )
    return exploded.select("campaign_id", "entry", *measure_columns)


def _join_goals(
    displayed_sections: DataFrame,
    goals: DataFrame,
    section: str,
    measures: Sequence[str],
    regardless: Sequence[str] = (),
) -> DataFrame:
    """Left join a section's goals to its actuals, setting `measures` to null where revenue is null."""
    targets = goals.filter(F.col("section") == section).selectExpr(
        "campaign_id",
        "entry",
        "name",
        "recip AS list_size",
        "txn AS goal_txn",
        "rev AS goal_rev",
    )
    actuals = _extract_section_entries(
        displayed_sections, section, ["rev", *measures, *regardless]
    )
    masked_measures = {
        name: F.expr(f"if(rev IS NULL, NULL, {name})") for name in measures
    }
    return targets.join(actuals, ["campaign_id", "entry"], "left").withColumns(
        masked_measures
    )


def _campaign_totals(
    entry_rows: DataFrame, goals: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Sum the scorecard rows with non-null revenue and join them to each campaign's overall goal."""
    actuals = (
        entry_rows.filter("rev IS NOT NULL")
        .groupBy("campaign_id")
        .agg(*sum_columns("txn", "rev"), *extra_aggs)
    )
    targets = total_goals(goals).selectExpr(
        "campaign_id", "recip", "txn AS goal_txn", "rev AS goal_rev"
    )
    return targets.join(actuals, "campaign_id", "left").withColumn(
        "entry", F.lit(TOTAL)
    )


def _build_scorecard(
    entry_rows: DataFrame, totals: DataFrame, columns: Sequence[str]
) -> DataFrame:
    pct = percent("rev", "goal_rev")
    return entry_rows.unionByName(totals, allowMissingColumns=True).select(
        "campaign_id",
        "entry",
        *columns,
        pct.alias("pct"),
        goal_status(pct).alias("status"),
    )


def audience_scorecard(displayed_sections: DataFrame, goals: DataFrame) -> DataFrame:
    """Compare each audience's actuals with its goals. The total row's conversion rate excludes walk-ins."""
    is_walk_in = F.col("entry") == TASTING_ROOM
    entry_rows = _join_goals(
        displayed_sections,
        goals,
        "audiences",
        ["txn", "cvr", "aov"],
        regardless=["recip"],
    )
    entry_rows = entry_rows.withColumn(
        "recip", F.when(is_walk_in, F.col("recip")).otherwise(F.col("list_size"))
    )
    totals = _campaign_totals(
        entry_rows,
        goals,
        or_zero(F.sum(F.when(~is_walk_in, F.col("txn")))).alias("list_txn"),
    )
    totals = totals.withColumns(
        {"cvr": percent("list_txn", "recip"), "aov": F.try_divide("rev", "txn")}
    )
    return _build_scorecard(
        entry_rows,
        totals,
        ["recip", "txn", "rev", "cvr", "aov", "goal_txn", "goal_rev"],
    )


def sku_scorecard(displayed_sections: DataFrame, goals: DataFrame) -> DataFrame:
    """Return each SKU's units, revenue and goal. The total row compares revenue with the summed SKU goals."""
    entry_rows = _join_goals(displayed_sections, goals, "sku", ["units"])
    totals = entry_rows.groupBy("campaign_id").agg(
        F.sum("rev").alias("rev"), *sum_columns("goal_rev")
    )
    totals = totals.withColumns({"entry": F.lit(TOTAL), "name": F.lit(TOTAL)})
    return _build_scorecard(entry_rows, totals, ["name", "units", "rev", "goal_rev"])


def channel_scorecard(displayed_sections: DataFrame, goals: DataFrame) -> DataFrame:
    """Compare each channel's orders and revenue with its goals, and their total with the campaign goal."""
    entry_rows = _join_goals(displayed_sections, goals, "channel", ["txn"])
    return _build_scorecard(
        entry_rows,
        _campaign_totals(entry_rows, goals),
        ["txn", "rev", "goal_txn", "goal_rev"],
    )


def _goal_calendar(days: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the calendar rows of campaigns with an overall goal, adding `goal_rev` and `day_count`."""
    targets = total_goals(goals).selectExpr("campaign_id", "rev AS goal_rev")
    day_count = F.count("*").over(Window.partitionBy("campaign_id"))
    return days.join(targets, "campaign_id").withColumn("day_count", day_count)


def daily_pace(
    displayed_sections: DataFrame, goals: DataFrame, days: DataFrame
) -> DataFrame:
    """Compare each calendar day's published revenue with the daily average needed to reach the goal."""
    calendar = _goal_calendar(days, goals).withColumn(
        "entry", F.col("local_date").cast("string")
    )
    sales = calendar.join(
        _extract_section_entries(displayed_sections, "daily", ["txn", "rev"]),
        ["campaign_id", "entry"],
        "left",
    )
    rev = or_zero("rev")
    pace = F.round(F.col("goal_rev").cast("decimal(19,0)") / F.col("day_count")).cast(
        "long"
    )
    return sales.select(
        "campaign_id",
        "local_date",
        or_blank("note").alias("note"),
        or_zero("txn").alias("txn"),
        rev.alias("rev"),
        pace.alias("pace"),
        F.when(rev >= pace, "at pace")
        .when(rev > 0, "below")
        .otherwise("empty")
        .alias("status"),
    )


def goal_tracker(
    lines: DataFrame, campaigns: DataFrame, goals: DataFrame, days: DataFrame
) -> DataFrame:
    """Compare the cumulative revenue of `campaign_lines` with the goal prorated through each day."""
    daily_sales = lines.groupBy("campaign_id", "local_date").agg(
        F.count_distinct("order_id").alias("txn"), *sum_columns("revenue_cents")
    )
    calendar = _goal_calendar(days.join(campaigns, "campaign_id", "left_semi"), goals)
    running_window = Window.partitionBy("campaign_id").orderBy("local_date")
    running_totals = (
        calendar.join(daily_sales, ["campaign_id", "local_date"], "left")
        .fillna(0, ["txn", "revenue_cents"])
        .withColumns(
            {
                "running_cents": F.sum("revenue_cents").over(running_window),
                "position": F.row_number().over(running_window),
            }
        )
    )
    # Scale the numerator and denominator by the day count so the percentage needs only one division.
    scaled_target = F.expr("goal_rev * 100 * position")
    pct = percent(F.expr("running_cents * day_count"), scaled_target)
    return running_totals.select(
        "campaign_id",
        "local_date",
        "txn",
        "revenue_cents",
        "running_cents",
        (scaled_target / F.col("day_count")).alias("due_cents"),
        pct.alias("pct"),
        goal_status(pct).alias("status"),
    )
