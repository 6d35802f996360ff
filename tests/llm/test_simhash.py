"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from cellarbook.llm import simhash
from tests.compare import rows
from tests.llm.build import documents, prose, table


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_groups(
    fingerprints: list[int], radius: int
) -> list[tuple[int, int, int]]:
    group_ids = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (
            (fingerprints[i] ^ fingerprints[j]) % 2**64
        ).bit_count() <= radius and group_ids[i] != group_ids[j]:
            target_id, source_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                target_id if group_id == source_id else group_id
                for group_id in group_ids
            ]
    return list(zip(range(len(fingerprints)), fingerprints, group_ids))


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "one  TWO",
        "a b c d",
        "É\xa0é\x1cx\x0by\x0cz",
        "x " * 40_000 + prose(1, 500),
    ],
    ids=[
        "empty",
        "blank",
        "one word",
        "two words",
        "tied bits",
        "only ASCII is folded",
        "very long",
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text.encode(), 3) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [2, 5])
def test_groups_match_reference_for_small_and_oversized_cells(spark, radius):
    rng, fingerprints = random.Random(radius), [0, 1, 2**63, 2**64 - 1, 2**64 - 4]
    for _ in range(25):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
            )
            fingerprints.append(fingerprint)
    cluster_centre = rng.getrandbits(64)
    fingerprints += [
        cluster_centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        for _ in range(200)
    ]
    fingerprints = [
        to_signed_int64(bits) for bits in rng.sample(fingerprints, len(fingerprints))
    ]
    fingerprints_df = table(
        spark, "node bigint, fingerprint bigint", list(enumerate(fingerprints))
    )
    assert rows(
        simhash.link_fingerprints(fingerprints_df, radius, cell_rows=16)
    ) == reference_groups(fingerprints, radius)


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    schema = "band int, cell int, parts int, part int, ones int, members string"
    tiles = table(
        spark,
        schema,
        [(0, 0, 1, 0, popcount, str(popcount)) for popcount in (30, 32, 35)],
    )
    assert rows(simhash.build_tile_pairs(tiles, 2)) == [
        ("30", "30"),
        ("30", "32"),
        ("32", "32"),
        ("35", "35"),
    ]


def test_groups_duplicates_near_duplicates_and_blank_texts(spark):
    long_text = prose(1, 3000)
    texts = [
        long_text,
        prose(2),
        long_text.upper(),
        f"{long_text} more",
        None,
        "",
        " \n",
        prose(3),
    ]
    docs = documents(
        spark, texts, clashing=["fingerprint", "component_id", "node", "salt"]
    )
    actual = rows(simhash.find_near_duplicate_groups(docs))
    assert actual == reference_groups(
        [reference_fingerprint(text) for text in texts], 2
    )
    assert [group_id for _, _, group_id in actual] == [0, 1, 0, 0, 4, 4, 4, 7]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    records = [
        (5, prose(1)),
        (5, prose(1)),
        (9, prose(1)),
        (7, prose(2)),
        (None, prose(2)),
        (None, prose(3)),
    ]
    docs = table(
        spark, "doc_id bigint, text string", records, clashing=["row", "place", "node"]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "place") == [
        (None, "extra"),
        (None, "extra"),
        (5, "extra"),
        (7, "extra"),
    ]


def test_empty_table_has_no_groups(spark):
    assert rows(simhash.find_near_duplicate_groups(documents(spark, []))) == []
