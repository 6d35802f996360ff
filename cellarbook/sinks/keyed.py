"""A persistent table with one row per key, updated by numbered batches of upserts."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.operators.relational import (
    MAX_BROADCAST_KEYS,
    latest,
    prefilter_by_keys,
)
from cellarbook.session import materialize, temporary_defaults
from cellarbook.sinks.shelf import OutputVersion, VersionedStore

_CHANGES, _MERGED = "changes", "merged"

# Batch keys are pushed down as range predicates and, if they fit in `_KEY_LISTS` lists, also as IN filters.
# Parquet evaluates an IN list recursively, one level per key, so each list must be short.
_KEY_RANGES, _KEY_LISTS, _LIST_LENGTH = 16, 8, 250
_IN_FILTER_PUSHDOWN_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_LIST_LENGTH)
}

# A point lookup reads one Parquet page per column, so keep pages small.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}


class KeyedTable:
    """A merge-on-read table that supports upserts on plain Parquet.

    Each batch writes only its changed rows, sorted by key, as a new version, and reads return the
    latest row for each key. Every `fan_in` versions at one level are compacted into one at the next
    level, which limits both write amplification and the number of versions that readers open.
    `transient` columns are stored with a batch's changes but excluded from the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        transient: Sequence[str] = (),
        fan_in: int = 8,
    ) -> None:
        self._shelf = VersionedStore(spark, folder)
        self._keys = list(keys)
        self._transient = transient
        self._fan_in = fan_in

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._shelf.numbers())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether `batch_id` is a replay of the last committed batch. Raise if it is older."""
        last_id = max(self._shelf.numbers(), default=-1)
        if batch_id < last_id:
            raise RuntimeError(
                f"{self._shelf.folder} is at batch {last_id}, but its stream's checkpoint is at {batch_id}"
            )
        return batch_id == last_id

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows changed by a committed batch."""
        return self._shelf.edition(batch_id).read(_CHANGES)

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert one row per changed key as batch `batch_id`, which defaults to the next batch.

        For efficient lookups, range-partition `changes_df` by key so that file key ranges do not overlap.
        """
        active, per_level, level = self._editions_in_force(), self._fan_in - 1, 0
        while [
            v.notes["level"]
            for v in active[level * per_level : (level + 1) * per_level]
        ] == [level] * per_level:
            level += 1
        to_compact = active[: level * per_level]
        base_numbers = [v.number for v in active[level * per_level :]]
        with self._shelf.publish(
            batch_id, level=level, rests_on=base_numbers
        ) as version:
            with temporary_defaults(changes_df.sparkSession, _IN_FILTER_PUSHDOWN_CONF):
                stored_df = version.write(
                    _CHANGES,
                    changes_df.sortWithinPartitions(*self._keys),
                    **_SMALL_PAGE_OPTIONS,
                )
            if to_compact:
                merged_df = self._resolve([stored_df, *map(_rows, to_compact)])
                version.write(
                    _MERGED, merged_df.orderBy(*self._keys), **_SMALL_PAGE_OPTIONS
                )
        if to_compact:
            # Retain the previously active versions for in-flight readers.
            self._shelf.withdraw_own(keep={v.number for v in (version, *active)})

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally applying `prefilter_by_keys` with the leading key values in `matching`.

        Parquet skips the pages between those values, so the amount scanned is roughly independent
        of table size for a small batch, or for a large batch of adjacent keys.
        """
        if not (dfs := [_rows(version) for version in self._editions_in_force()]):
            raise FileNotFoundError(f"nothing has been stored in {self._shelf.folder}")
        if matching is not None:
            key_predicate = _build_key_predicate(matching, self._keys[0])
            dfs = [df.filter(key_predicate) for df in dfs]
        return self._resolve(dfs, matching)

    def fetch(self, matching: DataFrame) -> DataFrame:
        """Materialize `read(matching)`. The caller should free the result with `release_materialized`."""
        with temporary_defaults(self._shelf.spark, _IN_FILTER_PUSHDOWN_CONF):
            return materialize(self.read(matching))

    def _editions_in_force(self) -> list[OutputVersion]:
        """Return the latest version and the versions it depends on, newest first."""
        newest = next(self._shelf.newest_first(), None)
        return (
            [newest, *map(self._shelf.edition, newest.notes["rests_on"])]
            if newest
            else []
        )

    def _resolve(
        self, dfs: Sequence[DataFrame], matching: DataFrame | None = None
    ) -> DataFrame:
        ranked_dfs = (
            df.drop(*self._transient).withColumn("_recency", F.lit(-age))
            for age, df in enumerate(dfs)
        )
        union_df = reduce(DataFrame.unionByName, ranked_dfs)
        if matching is not None:
            union_df = prefilter_by_keys(union_df, matching)
        return (
            latest(union_df, self._keys, ["_recency"]) if len(dfs) > 1 else union_df
        ).drop("_recency")


def _rows(edition: OutputVersion) -> DataFrame:
    return edition.read(_MERGED if _MERGED in edition.schemas else _CHANGES)


def _build_key_predicate(keys_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate of ranges and IN lists that covers every key in `keys_df`.

    Ranges are split where adjacent keys share the shortest prefix. The predicate is always true if any
    key is null or there are too many rows to collect, since that many keys would touch every page anyway.
    """
    collected_keys = keys_df.select(key).limit(MAX_BROADCAST_KEYS + 1).toArrow()[key]
    if len(collected_keys) > MAX_BROADCAST_KEYS or collected_keys.null_count:
        return F.lit(True)
    values = sorted(collected_keys.unique().to_pylist())
    if len(values) <= _LIST_LENGTH:
        return F.col(key).isin(values)
    prefix_lengths = [
        len(commonprefix([str(low), str(high)])) for low, high in pairwise(values)
    ]
    split_points = sorted(
        heapq.nsmallest(
            _KEY_RANGES - 1, range(1, len(values)), key=lambda i: prefix_lengths[i - 1]
        )
    )
    index_ranges = pairwise([0, *split_points, len(values)])
    in_range = reduce(
        or_,
        (
            F.col(key).between(values[start], values[end - 1])
            for start, end in index_ranges
        ),
    )
    if len(values) > _KEY_LISTS * _LIST_LENGTH:
        return in_range
    key_chunks = (
        values[start : start + _LIST_LENGTH]
        for start in range(0, len(values), _LIST_LENGTH)
    )
    return in_range & reduce(or_, map(F.col(key).isin, key_chunks))
