"""Tests for rendezvous sharding: balance, minimal reassignment and contiguous slots."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from cellarbook.llm.queries import document_shards
from cellarbook.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.compare import rows
from tests.llm.build import documents, table


def test_shard_sizes_match_weights_and_resharding_moves_minimal_keys(spark):
    weight_configs = ([1, 2, 1], [1, 2, 1, 1], [1, 0, 1])
    assignments = rows(
        spark.range(20_000).select(
            *(shard_for_key("id", weights) for weights in weight_configs)
        )
    )
    assert Counter(before for before, _, _ in assignments) == pytest.approx(
        {0: 5000, 1: 10_000, 2: 5000}, rel=0.04
    )
    assert Counter(
        after_add for before, after_add, _ in assignments if after_add != before
    ) == pytest.approx({3: 4000}, rel=0.04)
    assert all(
        (before != after_remove) == (before == 1)
        for before, _, after_remove in assignments
    )


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("id", weights)


def test_slots_are_contiguous_with_null_duplicate_and_hot_keys(spark, tmp_path):
    records = [
        (key, i)
        for i, key in enumerate([None, None, *["hot"] * 200, *map(str, range(400))])
    ]
    input_df = table(
        spark,
        "site string, number int",
        records + records[:5],
        clashing=["shard", "slot", "row", "run"],
    )
    sharded_df = assign_shards(input_df, "site", [1, 1, 1], ties=["number"])
    assert sharded_df.columns == input_df.columns
    write_shards(sharded_df, str(tmp_path / "shards"))
    shards = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert len(shards) == 3 and sum(map(len, shards)) == len(records) + 5
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    assert sum("hot" in shard["site"].to_pylist() for shard in shards) == 1


def test_slots_do_not_depend_on_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    few_partitions_df, many_partitions_df = (
        assign_shards(session.range(500), "id", [1, 3])
        for session in (spark, other_session)
    )
    assert rows(few_partitions_df) == rows(many_partitions_df)
    assert rows(assign_shards(spark.range(0), "id", [1])) == []


def test_document_size_and_checksum_use_utf8_bytes(spark, tmp_path):
    documents(spark, [None, "", "123456789", "é" * 10**6]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = rows(
        document_shards(spark, str(tmp_path)),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "grown_shard",
    )
    assert [row[1:3] for row in actual[:3]] == [
        (1, 0),
        (1, 0),
        (10, 0xCBF43926),
    ] and actual[3][1] == 2 * 10**6 + 1
    assert all(grown_shard in (shard, 16) for *_, shard, grown_shard in actual)
