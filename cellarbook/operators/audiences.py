"""Assign customers to campaign audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.operators.relational import lookup
from cellarbook.sources.audiences import extract_audience_assignments

# Audiences used in campaign reports, and the defaults for unassigned members and non-members.
DECLARED_AUDIENCES = ("1", "2", "3", "4", "5", "6", "7")
OTHER_MEMBERS, EVERYONE_ELSE = "3", "7"


def build_audience_directory(files: DataFrame) -> DataFrame:
    """Build a lookup table with one row per customer in the audience map.

    `mapped_audience` comes from the latest file that assigns the customer, and is null if none
    does. `audience` uses that value unless it is null or blank, then defaults based on `is_member`.
    """
    assigned = F.col("assigned")
    recency = F.when(assigned.isNotNull(), F.struct("file_id", "position"))
    customers = (
        extract_audience_assignments(files)
        .groupBy("customer_id")
        .agg(
            F.max_by(assigned, recency).alias("mapped_audience"),
            F.bool_or(assigned.isNull()).alias("is_member"),
        )
    )
    mapped = F.col("mapped_audience")
    audience = (
        F.when(mapped != "", mapped)
        .when(F.col("is_member"), OTHER_MEMBERS)
        .otherwise(EVERYONE_ELSE)
    )
    return customers.withColumn("audience", audience)


def assign_audience(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add `audience` and `is_member` for each row's customer. Guests join on a blank `customer_id`."""
    audience_lookup = directory.select("customer_id", "audience", "is_member")
    return lookup(df, audience_lookup, ["customer_id"]).fillna(
        {"audience": EVERYONE_ELSE, "is_member": False}
    )
