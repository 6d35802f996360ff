"""Skew-resistant joins, rankings and subtotals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.functions.numbers import or_zero, percent, sum_columns
from cellarbook.session import materialize

ALL = "all"

# Maximum number of 8-byte key hashes to broadcast (about 60 MB as a hash table).
MAX_BROADCAST_KEYS = 1_000_000

# Approximate row count at which a key is hot, and the sampling fraction used to estimate it.
HOT_ROWS, _HOT_SAMPLE = 20_000, 0.001

# Only the hottest keys are salted. Adaptive query execution (AQE) handles the remaining skew.
_MAX_HOT_KEYS = 1000

# `with_previous` works on blocks of positions that differ only in this many low bits.
_POSITION_BLOCK_BITS = (14, 34)


def prevent_filter_pushdown(rows: DataFrame, column: str) -> DataFrame:
    """Return the same rows with a pushdown barrier so later filters do not recompute an expensive `column`.

    Spark pushes a filter below the projection that computes a column, then re-evaluates the expression
    for each reference. It cannot push a filter below the generator that produces the column.
    """
    return rows.withColumn(column, F.expr(f"explode_outer(array({column}))"))


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on `keys`, keeping the greatest row by `order_by`. Each task keeps only one row per key.

    The `summed` columns are instead summed over all rows for the key.
    """
    columns, excluded = rows.columns, {*keys, *summed}
    payload = F.struct(*(name for name in columns if name not in excluded))
    deduplicated = rows.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order_by)).alias("_row"), *sum_columns(*summed)
    )
    return deduplicated.selectExpr(
        *(name if name in excluded else f"_row.{name}" for name in columns)
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with one row per key.

    Spark broadcasts the table if it is small enough. Otherwise AQE splits the skewed partitions, but
    only if both sides come directly from a shuffle, which a table just aggregated on the join keys
    would skip. Null-safe equality forces that shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def hot_keys(rows: DataFrame, key: str) -> list[int]:
    """Return the hashes of keys with at least `HOT_ROWS` rows, estimated from a sample of the key column."""
    sample_counts = (
        rows.select(F.xxhash64(key).alias("hash"))
        .sample(_HOT_SAMPLE, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_counts = sample_counts.filter(F.col("count") >= HOT_ROWS * _HOT_SAMPLE).orderBy(
        F.desc("count")
    )
    return [row.hash for row in hot_counts.take(_MAX_HOT_KEYS)]


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Return the same result as `lookup`, salting hot keys. Runs `hot_keys` eagerly unless `hot` is given.

    AQE detects skew by compressed size and can miss large numbers of identical rows. Here, hot keys
    are salted by input partition ID, and their lookup rows are replicated for each salt value.
    """
    hot = hot_keys(rows, key) if hot is None else hot
    if not hot:
        return lookup(rows, table, [key], how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(F.xxhash64(key).isin(*hot), num_partitions).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(salted, replicated, [key, "_salt"], how).drop("_salt")


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `rows` to those matching `keys` on its columns, without shuffling them. Allows false positives.

    Builds and broadcasts a Bloom filter of at most `MAX_BROADCAST_KEYS` words. The false positive
    rate is about 5% at ten million keys and approaches 100% as the filter saturates.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(MAX_BROADCAST_KEYS))
    one = F.lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", one, F.hash(key_hash, F.lit(n)))
            for n in range(3)
        ),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Semi-join `rows` to `keys` on its columns. Hash collisions may cause rare false positives.

    Spark would start shuffling a large table before it knows the size of `keys`, so they are counted
    first. If there are few enough, their hashes are broadcast and `rows` is scanned without a shuffle.
    """
    if keys.count() > broadcast_keys:
        return lookup(rows, keys.distinct(), keys.columns, "left_semi")
    key_hash = F.xxhash64(*keys.columns)
    return rows.join(
        F.broadcast(keys.select(key_hash.alias("_hash"))),
        key_hash == F.col("_hash"),
        "left_semi",
    )


def beside(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row `summary` to every row. They are null if `summary` is empty."""
    summary_struct = summary.select(F.struct(*summary.columns)).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


def values(spark: SparkSession, name: str, items: Sequence[str | int]) -> DataFrame:
    """Create a single-column DataFrame from a short sequence of literals."""
    return spark.range(0, 1, 1, 1).select(F.explode(F.lit(list(items))).alias(name))


def densify(
    counts: DataFrame,
    spine: DataFrame,
    fill_columns: Sequence[str],
    keep_others: bool = False,
) -> DataFrame:
    """Join `counts` onto every row of `spine`, filling nulls in `fill_columns` with 0."""
    return spine.join(counts, spine.columns, "full" if keep_others else "left").fillna(
        0, list(fill_columns)
    )


def aggregate_by_grain(
    rows: DataFrame,
    grains: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
    always: Sequence[str] = (),
) -> DataFrame:
    """Aggregate at several grains in one pass. `grains` maps each grain's name to its string key columns.

    The `grain` column identifies each row's grain, and keys unused by that grain are set to 'all'.
    Every grain is also grouped by the columns in `always`.
    """
    keys = list(
        dict.fromkeys(key for grain_keys in grains.values() for key in grain_keys)
    )

    def build_grain_struct(grain: str, grain_keys: Sequence[str]) -> Column:
        return F.struct(
            F.lit(grain).alias("grain"),
            *(key if key in grain_keys else F.lit(ALL).alias(key) for key in keys),
        )

    grouping_sets = F.inline(
        F.array(
            *(
                build_grain_struct(grain, grain_keys)
                for grain, grain_keys in grains.items()
            )
        )
    )
    expanded = rows.select(
        grouping_sets, *(name for name in rows.columns if name not in keys)
    )
    return expanded.groupBy("grain", *always, *keys).agg(*measures)


def aggregate_with_total(
    rows: DataFrame, key: str, measures: Sequence[Column], fill_columns: Sequence[str]
) -> DataFrame:
    """Aggregate by `key` and add a grand total row, which is present even for empty input."""
    total_row = values(rows.sparkSession, "grain", ["total"]).withColumn(
        key, F.lit(ALL)
    )
    return densify(
        aggregate_by_grain(rows, {key: [key], "total": []}, measures),
        total_row,
        fill_columns,
        keep_others=True,
    )


def percent_of_total(measure: str, by: Sequence[str]) -> Column:
    """Return each row's percentage of its group total, or 0 if the total is 0. Use on small, aggregated groups."""
    return or_zero(percent(measure, F.sum(measure).over(Window.partitionBy(*by))))


def top_k(
    rows: DataFrame, k: int, measure: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top `k` rows by descending `measure`, then `tiebreakers`, ranked from 1 in `place`.

    Each task keeps only its local top `k`.
    """
    top_rows = rows.orderBy(F.desc(measure), *tiebreakers).limit(k)
    ranked = F.array_sort(
        F.collect_list(
            F.struct(
                -F.col(measure), *tiebreakers, F.struct(*rows.columns).alias("row")
            )
        )
    )
    indexed = top_rows.agg(ranked.alias("ranked")).selectExpr(
        "posexplode(ranked) AS (index, leader)"
    )
    return indexed.selectExpr("leader.row.*", "index + 1 AS place")


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], by: str | None = None
) -> DataFrame:
    """Add a 1-based row number in `place`, globally or per `by` group. Scales to groups of any size.

    Rows are range-partitioned and numbered within each partition, then offset by the row counts of
    the preceding partitions.
    """
    partitioned = rows.withColumn(
        "_group", F.col(by) if by else F.lit(ALL)
    ).repartitionByRange("_group", *order_by)
    materialized = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    range_keys = ["_group", "_range"]
    preceding = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        materialized.groupBy(range_keys)
        .count()
        .select(*range_keys, or_zero(F.sum("count").over(preceding)).alias("_shift"))
    )
    numbered = materialized.withColumn(
        "_within",
        F.row_number().over(Window.partitionBy(range_keys).orderBy(*order_by)),
    )
    return lookup(numbered, offsets, range_keys, "inner").selectExpr(
        *rows.columns, "_shift + _within AS place"
    )


def with_previous(
    rows: DataFrame, key: str, position: str, value: Column, use_blocks: bool = True
) -> DataFrame:
    """Add `previous`: the `value` of the key's preceding row by `position`. `value` must be non-null.

    This is a skew-resistant `lag`. Positions are distinct integers, so a block of positions holds a
    bounded number of rows. Only the first and last rows of each block are windowed with those of
    other blocks, first in a wider block and then across the key. Each step shuffles the rows, so
    disable `use_blocks` if the input is known to have no `hot_keys`.
    """
    if not use_blocks:
        return rows.withColumn(
            "previous", F.lag(value).over(Window.partitionBy(key).orderBy(position))
        )
    blocks = [
        *(F.shiftright(position, bits) for bits in _POSITION_BLOCK_BITS),
        F.lit(0),
    ]
    lagged = rows.withColumns({"previous": F.lit(None), "_is_end": F.lit(True)})
    for block in blocks:
        interior_row_key = F.when(~F.col("_is_end"), F.col(position))
        window = Window.partitionBy(key, block, interior_row_key).orderBy(position)
        previous_value = F.lag(value).over(window)
        next_position = F.lead(position).over(window)
        is_boundary = F.col("_is_end") & (
            previous_value.isNull() | next_position.isNull()
        )
        lagged = lagged.withColumns(
            {"previous": F.coalesce("previous", previous_value), "_is_end": is_boundary}
        )
    return lagged.drop("_is_end")


def fingerprint(*tables: DataFrame) -> str:
    """Return a short fingerprint of the tables' contents that is independent of row order."""
    row_json = F.to_json(F.struct("*"), {"timeZone": "UTC"})
    table_hashes = (
        table.select(F.xxhash64(F.lit(index), row_json).alias("hash"))
        for index, table in enumerate(tables)
    )
    hashes = reduce(DataFrame.union, table_hashes)
    count, checksum = hashes.agg(
        F.count("*"), F.sum(F.col("hash").cast("decimal(38,0)"))
    ).first()
    return f"{count}-{int(checksum or 0) & (2**64 - 1):016x}"
