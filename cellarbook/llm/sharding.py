"""Sharding by weighted rendezvous hashing: each record is assigned to the highest-scoring shard for its key.

A score depends only on the key, the shard index and the shard's weight. Adding a shard or raising its
weight therefore only moves records into that shard, and removing a shard only moves its own records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered in about this many runs (hash ranges) per shuffle partition to keep partitions balanced.
_RUNS_PER_PARTITION = 16


def shard_for_key(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the shard index for a key. Keys are distributed in proportion to the shard weights.

    A weight of 0 disables a shard without renumbering the others. Null keys are hashed like any other key.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 12) + 0.5) / 2**52
        return F.struct(weight / -F.log(uniform), shard.alias("shard"))

    top_shard = F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )
    # The shard is never null. Making it non-nullable stops a join on it from recomputing the scores for a null check.
    return F.coalesce(top_shard["shard"], F.lit(0))


def assign_shards(
    records: DataFrame, key: str, weights: Sequence[float], ties: Sequence[str] = ()
) -> DataFrame:
    """Add `shard` and `slot` columns, replacing any existing columns with those names.

    Slots are consecutive from 0 within each shard, in a deterministic pseudorandom order. Rows with
    the same key share a shard but get distinct slots. For skewed keys, pass tie-breaker columns in
    `ties` so that the row numbering is spread across tasks.
    """
    shard = shard_for_key(key, weights)
    sort_key = F.xxhash64(key, *ties)
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run = F.shiftright(
        sort_key,
        64
        - max(
            math.ceil(math.log2(_RUNS_PER_PARTITION * num_partitions / len(weights))), 1
        ),
    )
    sharded = records.select(
        F.struct("*").alias("row"),
        shard.alias("shard"),
        sort_key.alias("order"),
        run.alias("run"),
    )

    # Computing run offsets reads only the key and tie-breaker columns, so full rows are shuffled only once.
    preceding_runs = (
        Window.partitionBy("shard")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_offsets = (
        sharded.groupBy("shard", "run")
        .count()
        .select("shard", "run", F.sum("count").over(preceding_runs).alias("before"))
    )
    numbered = sharded.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("shard", "run").orderBy("order")),
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.expr("nvl(before, 0) + place - 1"))
    )
    return (
        numbered.join(run_offsets, ["shard", "run"])
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new `path`, partitioned by shard, with file names sorting in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
