"""Parse the audience map from JSON shards of `{cust2aud: {customer: audience}, members: [customer]}`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.documents import ANY_OBJECT, parse_json_document
from cellarbook.functions.text import or_blank
from cellarbook.operators.relational import prevent_filter_pushdown
from cellarbook.session import allow_duplicate_json_keys


def extract_audience_assignments(files_df: DataFrame) -> DataFrame:
    """Explode valid files into one row per customer entry: `file_id`, `position`, `customer_id`, `assigned`.

    For `cust2aud` entries, `assigned` is the customer's audience, with JSON null mapped to an empty
    string. For `members` entries, it is null.
    """
    allow_duplicate_json_keys(files_df.sparkSession)
    document = parse_json_document(
        F.col("body"), "struct<cust2aud: map<string, string>, members: array<string>>"
    )
    assignments = F.transform(
        F.map_entries("document.cust2aud"),
        lambda entry: F.struct(
            entry.key.alias("customer_id"), or_blank(entry.value).alias("assigned")
        ),
    )
    members = F.transform(
        F.array_compact("document.members"),
        lambda member: F.struct(
            member.alias("customer_id"), F.lit(None).cast("string").alias("assigned")
        ),
    )
    entries = F.posexplode(
        F.flatten(F.array_compact(F.array(assignments, members)))
    ).alias("position", "mention")
    parsed_df = files_df.select("file_id", document.alias("document"))
    return parsed_df.select("file_id", entries).select(
        "file_id", "position", "mention.*"
    )


def get_malformed_documents(df: DataFrame) -> DataFrame:
    """Return the rows whose `body` is not a valid JSON object."""
    allow_duplicate_json_keys(df.sparkSession)
    flagged_df = df.withColumn(
        "is_unreadable", parse_json_document(F.col("body"), ANY_OBJECT).isNull()
    )
    return (
        prevent_filter_pushdown(flagged_df, "is_unreadable")
        .filter("is_unreadable")
        .drop("is_unreadable")
    )
