"""Read and write campaign snapshots, the JSON documents that supply actuals to the dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.clock import parse_instant
from cellarbook.functions.documents import is_object, parse_json_document
from cellarbook.session import allow_duplicate_json_keys
from cellarbook.sinks.shelf import OutputVersion

# Snapshot sections and their measures. Every section except `totals` is an object keyed by entry.
SECTION_MEASURES = {
    "audiences": ("txn", "rev", "aov", "cvr", "recip"),
    "sku": ("units", "rev"),
    "channel": ("txn", "rev"),
    "daily": ("txn", "rev"),
    "totals": ("txn", "rev", "aov", "cvr", "recip"),
}
SECTIONS = tuple(SECTION_MEASURES)

_FOLDER = "snapshots"
_MEASURES_SCHEMA = "struct<txn: bigint, units: bigint, rev: bigint, aov: double, cvr: double, recip: bigint>"


def explode_snapshot_sections(
    snapshots: DataFrame, sections: Sequence[str] = SECTIONS
) -> DataFrame:
    """Return one row per snapshot section that is a JSON object, with its `content` as a variant."""
    allow_duplicate_json_keys(snapshots.sparkSession)
    keys = ("campaign_id", "snapshot_id", "generated_at")
    document = parse_json_document(
        F.col("body"), f"struct<{', '.join(f'{name}: variant' for name in sections)}>"
    )
    section_structs = [
        F.expr(f"named_struct('section', '{name}', 'content', document.{name})")
        for name in sections
    ]
    parsed = snapshots.select(*keys, document.alias("document"))
    return parsed.select(*keys, F.inline(F.array(*section_structs))).filter(
        is_object(F.col("content"))
    )


def write_snapshots(
    version: OutputVersion,
    actuals: DataFrame,
    campaigns: DataFrame,
    generated_at: datetime | None = None,
) -> None:
    """Write `campaign_actuals` to an output version as JSON Lines, one snapshot per campaign.

    `generated_at` defaults to the current time.
    """
    section_aggs = []
    for section, measures in SECTION_MEASURES.items():
        measures_sql = f"struct({', '.join(measures)})"
        filter_clause = f"FILTER (WHERE section = '{section}')"
        entry_map_sql = f"map_from_entries(array_sort(collect_list(struct(entry, {measures_sql})) {filter_clause}))"
        section_aggs.append(
            F.expr(
                f"max({measures_sql}) {filter_clause}"
                if section == "totals"
                else entry_map_sql
            ).alias(section)
        )
    campaign_windows = campaigns.selectExpr(
        "campaign_id", "named_struct('start', start_date, 'end', end_date) AS `window`"
    )
    timestamp = (
        (generated_at or datetime.now(UTC))
        .astimezone(UTC)
        .isoformat(timespec="seconds")
    )
    snapshots = (
        actuals.groupBy("campaign_id")
        .agg(*section_aggs)
        .join(campaign_windows, "campaign_id")
    )
    snapshots.withColumn("generated_at", F.lit(timestamp)).write.json(
        version.location(_FOLDER), ignoreNullFields=False
    )


def read_snapshots(version: OutputVersion) -> DataFrame:
    """Read an output version's snapshots in the `board_snapshots` schema used by the dashboard."""
    bodies = version.spark.read.text(version.location(_FOLDER)).toDF("body")
    return bodies.select(
        "body", F.json_tuple("body", "campaign_id", "generated_at").alias("id", "stamp")
    ).select(
        F.lit(version.number).cast("long").alias("snapshot_id"),
        F.col("id").cast("long").alias("campaign_id"),
        parse_instant(F.col("stamp")).alias("generated_at"),
        "body",
    )


def read_actuals(version: OutputVersion) -> DataFrame:
    """Read an output version's snapshots back into `campaign_actuals` rows."""
    map_fields_ddl = ", ".join(
        f"{section} map<string, {_MEASURES_SCHEMA}>"
        for section in SECTIONS
        if section != "totals"
    )
    schema = f"campaign_id bigint, totals {_MEASURES_SCHEMA}, {map_fields_ddl}"
    snapshots = version.spark.read.schema(schema).json(
        version.location(_FOLDER), mode="FAILFAST"
    )
    return (
        snapshots.withColumn("totals", F.expr("map('all', totals)"))
        .unpivot("campaign_id", list(SECTIONS), "section", "entries")
        .select(
            "campaign_id", "section", F.explode("entries").alias("entry", "figures")
        )
        .select("campaign_id", "section", "entry", "figures.*")
    )
