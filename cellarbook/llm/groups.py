"""Salted joins that attach group aggregates to rows when the grouping keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.operators.relational import lookup

# The rows of one group are spread over at most this many tasks.
NUM_SALTS = 1024


def compute_salt(row_id: Column | str) -> Column:
    """Return a deterministic `salt` column that is stable across task retries."""
    return F.pmod(F.xxhash64(row_id), F.lit(NUM_SALTS)).cast("smallint").alias("salt")


def collect_salts() -> Column:
    """Collect a group's distinct salts as `salts`, which `join_salted` requires alongside the other aggregates."""
    return F.collect_set("salt").alias("salts")


def join_salted(
    df: DataFrame, aggregates: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join rows that have a `salt` to their group's aggregates, replicated once per salt from `collect_salts`.

    Single-row groups are therefore not replicated, and no counting or sampling is needed to detect hot keys.
    """
    replicated = aggregates.withColumn("salt", F.explode("salts")).drop("salts")
    return lookup(df, replicated, [*join_keys, "salt"], "inner").drop("salt")
