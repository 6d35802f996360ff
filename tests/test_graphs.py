"""Tests for graph operators on chains of arbitrary length, checked against plain Python reference results."""

from __future__ import annotations

import math
from random import Random
from unittest import mock

import pytest

from cellarbook.operators import graphs
from tests.build import make_df, line, page, make_shop, table
from tests.compare import rows


def test_connected_components_handles_long_shuffled_chains_stars_and_cycles(spark):
    nodes = Random(0).sample(range(10**6), 700)
    chain = nodes[:500]
    star = nodes[500:690]
    cycle = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = {
        node: min(component) for component in (chain, star, cycle) for node in component
    }
    assert (
        dict(
            rows(
                graphs.connected_components(
                    make_df(spark, "one int, other int", edges)
                ),
                "node",
                "root",
            )
        )
        == expected
    )


def test_skus_are_grouped_only_by_shared_title_and_format(spark):
    export_lines = [
        *(
            line("o", sku, title, 1)
            for sku, title in (("C", "Old"), ("B", "Old"), ("B", "New"), ("a", "New"))
        ),
        line("o", "M", "New", 5, bottle_format="1.5L"),
        *(line("o", sku, "", 2) for sku in ("C", "M")),
    ]
    groups_df = graphs.product_identity_groups(
        make_shop(spark, export_lines=export_lines).lines()
    )
    assert rows(groups_df) == [
        ("B", "B", 3, 2, 6),
        ("C", "B", 3, 3, 6),
        ("M", "M", 1, 7, 7),
        ("a", "B", 3, 1, 6),
    ]


def test_cursor_chains_match_bfs_with_forks_merges_and_cycles(spark):
    rng = Random(0)
    edges = [("start", "k0"), *((f"k{n}", f"k{n + 1}") for n in range(300))]
    edges += [(f"k{rng.randrange(300)}", f"k{rng.randrange(300)}") for _ in range(6)]
    edges += [
        ("start", "k150"),
        ("start", "k150"),
        ("x", "y"),
        ("y", "x"),
        ("lost", "cut"),
        ("start", "start"),
    ]
    rng.shuffle(edges)

    visited, frontier = {}, {
        page_id: (page_id, 1)
        for page_id, (src, _) in enumerate(edges)
        if src == "start"
    }
    while frontier:
        visited |= frontier
        candidates = sorted(
            (
                (chain_id, depth + 1, edges[n][1])
                for n, (chain_id, depth) in frontier.items()
            ),
            reverse=True,
        )
        best_by_cursor = {
            cursor: (chain_id, depth) for chain_id, depth, cursor in candidates
        }
        frontier = {
            n: best_by_cursor[src]
            for n, (src, _) in enumerate(edges)
            if src in best_by_cursor and n not in visited
        }
    requested_cursors = {src for src, _ in edges}
    expected = [
        (n, *visited.get(n, (None, None)), dst not in requested_cursors)
        for n, (_, dst) in enumerate(edges)
    ]

    pages = [
        page(n, {"orders": [{}], "cursor": dst}, cursor=src)
        for n, (src, dst) in enumerate(edges)
    ]
    failed_page = page(999, {"orders": [{}], "cursor": "lost"}, status=500)
    assert (
        rows(
            graphs.resolve_cursor_chains(
                graphs.page_cursors(table(spark, "order_pages", [*pages, failed_page]))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "rival", ["orphan {number}", "k{following}"], ids=["orphans", "links back"]
)
def test_long_chain_with_duplicate_next_cursors_resolves_in_logarithmic_passes(
    spark, rival
):
    edges = [("start" if n == 0 else f"k{n - 1}", f"k{n}") for n in range(400)]
    edges += [(rival.format(number=n, following=n + 1), f"k{n}") for n in range(400)]
    page_rows = [(page_id, *edge) for page_id, edge in enumerate(edges)]
    pages_df = make_df(
        spark, "page_id long, request_cursor string, next_cursor string", page_rows
    )
    with mock.patch.object(
        graphs, "materialize_counting", wraps=graphs.materialize_counting
    ) as materialize_spy:
        chains_df = graphs.resolve_cursor_chains(pages_df).filter("page_id < 400")
    assert rows(chains_df, "page_id", "walk_id", "page_number") == [
        (n, 0, n + 1) for n in range(400)
    ]
    assert materialize_spy.call_count <= 2 * math.log2(400) + 5
