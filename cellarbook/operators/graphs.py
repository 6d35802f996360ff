"""Graph algorithms for resolving pagination cursor chains and grouping SKUs of the same product.

Both use pointer jumping, so the number of iterations is logarithmic in the longest chain's length.
Each iteration is materialized to truncate lineage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.documents import ANY_OBJECT, as_text, is_string
from cellarbook.functions.numbers import sum_columns
from cellarbook.functions.wine import is_wine
from cellarbook.operators.facts import filter_paid
from cellarbook.operators.relational import lookup
from cellarbook.session import release_materialized, materialize, materialize_counting
from cellarbook.sources.pages import LOADED, parse_pages

START_CURSOR = "start"

_JUMPS_PER_PASS = 3

# Path doubling runs only if it yields at most this multiple of the initial edge count, plus a million.
_LINK_GROWTH = 8


def jump_to_grandparents(pending: DataFrame, nodes: DataFrame) -> DataFrame:
    """Point each pending row to its grandparent in `nodes`, dropping rows whose parent is missing.

    A row that has reached its root joins on its own node instead, to avoid skew on a null join key.
    """
    parents = nodes.selectExpr(
        "node AS above",
        "parent AS next_parent",
        "root AS next_root",
        "depth AS further",
    )
    return pending.join(
        parents, F.coalesce("parent", "node") == F.col("above")
    ).selectExpr(
        "node",
        "nvl2(parent, next_parent, NULL) AS parent",
        "nvl2(parent, next_root, root) AS root",
        "depth + nvl2(parent, further, 0) AS depth",
    )


def resolve_roots(forest: DataFrame) -> DataFrame:
    """Resolve the `root` label and `depth` of each `node` by following its `parent` chain.

    A root has a null parent and holds the label. Nodes with a broken or cyclic chain are dropped.
    """
    initial = forest.selectExpr(
        "node", "parent", "root", "bigint(parent IS NOT NULL) AS depth"
    )
    nodes, pending_count, resolved_count = materialize_counting(
        initial, "parent IS NOT NULL", "parent IS NULL"
    )
    previous_resolved_count = 0
    while pending_count and resolved_count > previous_resolved_count:
        pending = nodes.filter("parent IS NOT NULL")
        for _ in range(_JUMPS_PER_PASS):
            pending = jump_to_grandparents(pending, nodes)
        previous_nodes = nodes
        previous_resolved_count = resolved_count
        nodes, pending_count, resolved_count = materialize_counting(
            nodes.filter("parent IS NULL").unionByName(pending),
            "parent IS NOT NULL",
            "parent IS NULL",
        )
        release_materialized(previous_nodes)
    return nodes.filter("parent IS NULL").drop("parent")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its connected component, as `root`.

    `links` holds edges from `one` to `other`; self-loops are ignored. Each iteration hooks nodes onto
    their minimum neighbour and contracts the resulting trees, until no edges remain between trees.
    """

    def normalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
        ordered = edges.filter("one != other").selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        return materialize_counting(ordered.distinct(), "true")

    def replace_with_roots(df: DataFrame, column: str, trees: DataFrame) -> DataFrame:
        joined = lookup(
            df, trees.selectExpr(f"node AS {column}", "root AS new_name"), [column]
        )
        return joined.withColumn(column, F.coalesce("new_name", column)).drop(
            "new_name"
        )

    links, edge_count = normalize_edges(links)
    components = None
    while edge_count:
        endpoints = links.selectExpr(
            "stack(2, other, one, one, NULL) AS (node, parent)"
        )
        forest = endpoints.groupBy("node").agg(F.min("parent").alias("parent"))
        trees = resolve_roots(
            forest.withColumn("root", F.expr("if(parent IS NULL, node, NULL)"))
        ).drop("depth")
        components = (
            trees
            if components is None
            else replace_with_roots(components, "root", trees)
        )
        links, edge_count = normalize_edges(
            replace_with_roots(replace_with_roots(links, "one", trees), "other", trees)
        )
    return links.toDF("node", "root") if components is None else components


def product_identity_groups(lines: DataFrame) -> DataFrame:
    """Group SKUs that share a title and format, directly or transitively.

    Each SKU links only to the minimum SKU of its title and format, so common titles avoid a pairwise join.
    """
    by_product = (
        filter_paid(lines)
        .filter("sku != ''")
        .groupBy("sku", "product_title", "bottle_format")
    )
    products = materialize(by_product.agg(F.sum("quantity").alias("units"))).filter(
        is_wine("product_title")
    )
    join_keys = ["product_title", "bottle_format"]
    titled_products = products.filter("product_title != ''")
    links = lookup(
        titled_products,
        titled_products.groupBy(*join_keys).agg(F.min("sku").alias("one")),
        join_keys,
        "inner",
    )
    components = connected_components(
        links.selectExpr("one", "sku AS other")
    ).selectExpr("node AS sku", "root")
    skus = (
        products.groupBy("sku")
        .agg(*sum_columns("units"))
        .join(components, "sku", "left")
    )
    skus = materialize(
        skus.selectExpr("sku", "coalesce(root, sku) AS group_sku", "units")
    )
    totals = skus.groupBy("group_sku").agg(
        F.count("*").alias("group_size"), F.sum("units").alias("group_units")
    )
    return lookup(skus, totals, ["group_sku"], "inner").select(
        "sku", "group_sku", "group_size", "units", "group_units"
    )


def page_cursors(pages: DataFrame) -> DataFrame:
    """Materialize each loaded page's `request_cursor` and `next_cursor`. A page without orders ends its chain."""
    cursor = as_text(F.col("cursor"))
    has_orders = F.array_size(F.array_compact("listed")) > 0
    has_next_page = (
        has_orders & is_string(F.col("cursor")) & ~cursor.isin("", START_CURSOR)
    )
    columns = (
        "page_id",
        "request_cursor",
        "outcome",
        F.when(has_next_page, cursor).alias("next_cursor"),
    )
    cursors = materialize(parse_pages(pages, ANY_OBJECT).select(*columns))
    return cursors.filter(F.col("outcome") == LOADED).drop("outcome")


def resolve_cursor_chains(pages: DataFrame) -> DataFrame:
    """Assign each `page_cursors` row to its nearest start page, breaking ties by lowest start page id.

    `walk_id` and `page_number` are null for unreachable pages. `is_cut` flags a page whose next
    cursor was never fetched successfully, meaning that the subsequent orders are missing.
    """
    reachable = _find_reachable_cursors(
        pages.filter("next_cursor IS NOT NULL")
    ).withColumnRenamed("node", "request_cursor")
    fetched = pages.selectExpr(
        "request_cursor AS next_cursor", "true AS was_fetched"
    ).distinct()
    is_start = F.col("request_cursor") == START_CURSOR
    return lookup(
        lookup(pages, reachable, ["request_cursor"]), fetched, ["next_cursor"]
    ).select(
        "page_id",
        F.when(is_start, F.col("page_id")).otherwise(F.col("root")).alias("walk_id"),
        F.when(is_start, 1).otherwise(F.col("depth") + 2).alias("page_number"),
        F.expr("next_cursor IS NOT NULL AND was_fetched IS NULL AS is_cut"),
    )


def _find_reachable_cursors(pages: DataFrame) -> DataFrame:
    """Return each reachable cursor with its start page as `root` and intermediate page count as `depth`.

    Cursors are nodes and pages are edges, which avoids a pairwise join of pages that share a cursor.
    Chains of single-parent cursors are first contracted to their heads, and broken or cyclic ones dropped.
    The shortest-path search then runs only on the heads, where chains start or merge.
    """
    is_start = F.col("request_cursor") == START_CURSOR
    edges = pages.select(
        F.col("next_cursor").alias("node"),
        F.when(~is_start, F.col("request_cursor")).alias("parent"),
        F.when(is_start, F.col("page_id")).alias("start_page"),
    )
    unique_parent = F.expr(
        "if(min(start_page) IS NULL AND min(parent) = max(parent), min(parent), NULL) AS parent"
    )
    cursors = materialize(
        edges.groupBy("node").agg(
            F.min("start_page").alias("start_page"), unique_parent
        )
    )
    chains = resolve_roots(
        cursors.withColumn("root", F.expr("if(parent IS NULL, node, NULL)"))
    )

    merge_edges = edges.join(
        cursors.filter("parent IS NULL AND start_page IS NULL"), "node", "left_semi"
    )
    links = lookup(
        merge_edges, chains.withColumnRenamed("node", "parent"), ["parent"], "inner"
    )
    start_nodes = cursors.filter("start_page IS NOT NULL").selectExpr(
        "node", "0L AS depth", "start_page AS root"
    )
    heads = compute_shortest_paths(
        start_nodes, links.selectExpr("node", "root AS parent", "depth + 1 AS length")
    )
    reachable = lookup(
        chains,
        heads.selectExpr("node AS root", "depth AS above", "root AS page"),
        ["root"],
        "inner",
    )
    return reachable.selectExpr("node", "page AS root", "above + depth AS depth")


def compute_shortest_paths(paths: DataFrame, links: DataFrame) -> DataFrame:
    """Extend `paths` (`node`, `depth`, `root`) along edges from `parent` to `node`, weighted by `length`.

    Each node gets its minimum depth, with ties broken by minimum root. After each iteration, consecutive
    edges are merged pairwise to double the hops covered, unless that would create too many edges.
    """

    def keep_shortest_edges(edges: DataFrame) -> tuple[DataFrame, int]:
        by_endpoints = edges.filter("node != parent").groupBy("node", "parent")
        return materialize_counting(
            by_endpoints.agg(F.min("length").alias("length")), "true"
        )

    links, edge_count = keep_shortest_edges(links)
    max_edges = _LINK_GROWTH * edge_count + 1_000_000
    while edge_count:
        candidates = links.join(paths.withColumnRenamed("node", "parent"), "parent")
        candidates = candidates.selectExpr(
            "node", "depth + length AS depth", "root", "true AS is_new"
        )
        by_node = candidates.unionByName(
            paths.withColumn("is_new", F.lit(False))
        ).groupBy("node")
        best_paths = by_node.agg(
            F.min(F.struct("depth", "root", "is_new")).alias("best")
        ).select("node", "best.*")
        paths, improved_count = materialize_counting(best_paths, "is_new")
        if not improved_count:
            break
        endpoints = links.selectExpr(
            "stack(2, node, 1, parent, 0) AS (via, arrives)"
        ).groupBy("via")
        pair_counts = endpoints.agg(
            F.expr("double(sum(arrives)) * sum(1 - arrives) AS pairs")
        )
        if pair_counts.agg(F.sum("pairs")).first()[0] <= max_edges:
            previous_edges = links
            next_hops = links.selectExpr(
                "parent AS node", "node AS last", "length AS further"
            )
            two_hop_edges = links.join(next_hops, "node").selectExpr(
                "last AS node", "parent", "length + further AS length"
            )
            links, edge_count = keep_shortest_edges(two_hop_edges)
            release_materialized(previous_edges)
    return paths.drop("is_new")
