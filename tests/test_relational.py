"""Check the skew-resistant relational operators against plain Python results."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from cellarbook.operators import relational
from tests.build import make_df
from tests.compare import rows


def test_latest_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "note string, key string, step int",
        [("old", "a", 1), (None, "a", 2), ("only", "b", 1)],
    )
    assert rows(relational.latest(df, ["key"], ["step"])) == [
        (None, "a", 2),
        ("only", "b", 1),
    ]


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_prefilter_preserves_duplicates_without_fan_out(spark, broadcast_keys):
    df = make_df(spark, "note int, key string", [(1, "a"), (1, "a"), (2, "b"), (3, "")])
    keys = make_df(spark, "key string", [("a",), ("a",), ("",), ("z",)])
    assert rows(relational.prefilter_by_keys(df, keys, broadcast_keys)) == [
        (1, "a"),
        (1, "a"),
        (3, ""),
    ]


def test_joining_empty_summary_yields_nulls(spark):
    df = make_df(spark, "key int", [(1,)])
    assert rows(relational.beside(df, make_df(spark, "rate int", []))) == [(1, None)]


def test_group_named_all_is_distinct_from_grand_total(spark):
    df = make_df(spark, "channel string", [("all",), ("Web",)])
    counts = relational.aggregate_with_total(
        df, "channel", [F.count("*").alias("orders")], ["orders"]
    )
    assert rows(counts) == [
        ("channel", "Web", 1),
        ("channel", "all", 1),
        ("total", "all", 2),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    data = [
        ("hot" if value % 5 else "cold", value)
        for value in Random(0).sample(range(10**6), 3000)
    ]
    numbered = relational.number_rows(
        make_df(session, "key string, value int", data), [F.desc("value")], by="key"
    )
    expected = [
        (key, value, row_number)
        for key in ("cold", "hot")
        for row_number, value in enumerate(
            sorted((value for row_key, value in data if row_key == key), reverse=True),
            1,
        )
    ]
    assert rows(numbered) == sorted(expected)


def test_with_previous_crosses_blocks_for_dense_and_sparse_positions(spark):
    rng = Random(0)
    steps_by_key = {
        bits: sorted({rng.randrange(-(2**bits), 2**bits) for _ in range(400)})
        for bits in (0, 8, 19, 38, 63)
    }
    df = make_df(
        spark,
        "key int, step bigint",
        [(key, step) for key, steps in steps_by_key.items() for step in steps],
    )
    expected = {
        (key, step, prev)
        for key, steps in steps_by_key.items()
        for step, prev in zip(steps, [None, *steps])
    }
    assert (
        set(rows(relational.with_previous(df, "key", "step", F.col("step"))))
        == expected
    )


def test_fingerprint_ignores_row_order_but_not_duplicates_or_nulls(spark):
    def fingerprint(*data):
        return relational.fingerprint(make_df(spark, "a int, b int", data))

    assert fingerprint((1, None), (2, 3)) == fingerprint((2, 3), (1, None))
    assert (
        len(
            {
                fingerprint(),
                fingerprint((1, None)),
                fingerprint((None, 1)),
                fingerprint((1, None), (1, None)),
            }
        )
        == 4
    )
