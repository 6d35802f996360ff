"""Market basket analysis of wines bought together, with exact counts for baskets of any size.

Generating all pairs is too expensive for a basket that contains much of the catalogue, so only
small baskets are paired directly. For wide baskets:

1. SKUs below the minimum support cannot appear in a rule and are dropped first.
2. A rule needs `min_support` shared baskets, so each SKU can defer its `min_support - 1` widest baskets
   and every rule still appears in the rest. Deferred baskets are then counted by lookups, for
   the candidate pairs only. This is the prefix filter used in set similarity joins.
3. The remainder is split into tiles of bounded size, which are counted independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.numbers import percent
from cellarbook.operators.facts import paid_wine
from cellarbook.operators.relational import lookup
from cellarbook.session import materialize, materialize_counting

# An order with more lines than this is wide, and is split into tiles of about this many SKUs.
TILE_SKUS = 256


def attach_rules(
    lines: DataFrame, min_support: int = 5, tile_skus: int = TILE_SKUS
) -> DataFrame:
    """Return attach rate and lift, in both directions, for SKU pairs sharing at least `min_support` baskets.

    A basket is the set of non-blank SKUs on the paid wine lines of one non-blank order id.
    """
    baskets, basket_count, has_wide = materialize_counting(
        _build_baskets(lines, tile_skus), "NOT is_wide", "is_wide"
    )
    items = baskets.selectExpr("order_id", "is_wide", "explode(skus) AS sku")
    support = (
        items.groupBy("sku")
        .agg(F.count("*").alias("sku_orders"))
        .filter(F.col("sku_orders") >= min_support)
    )
    small_baskets = baskets.filter("NOT is_wide").select("skus")
    if has_wide:
        support = materialize(support)
        wide_items = items.filter("is_wide").drop("is_wide")
        widths, wide_count = materialize_counting(
            wide_items.groupBy("order_id").agg(F.count("*").alias("width")), "true"
        )
        basket_count += wide_count
        frequent_items = materialize(
            wide_items.join(support, "sku", "left_semi").join(widths, "order_id")
        )
        pairs = _count_pairs_with_wide_baskets(
            small_baskets, frequent_items, min_support, tile_skus
        )
    else:
        pairs = _count_pairs(_pairs_within_tiles(small_baskets))

    rules = pairs.filter(F.col("pair_orders") >= min_support).selectExpr(
        "stack(2, sku, attached_sku, attached_sku, sku) AS (sku, attached_sku)",
        "pair_orders",
    )
    rules = lookup(
        lookup(rules, support, ["sku"]),
        support.toDF("attached_sku", "attached_orders"),
        ["attached_sku"],
    )
    support_product = F.col("sku_orders").cast("double") * F.col("attached_orders")
    return rules.withColumns(
        {
            "attach_rate_pct": percent("pair_orders", "sku_orders"),
            "lift": F.col("pair_orders") * float(basket_count) / support_product,
        }
    )


def _build_baskets(lines: DataFrame, tile_skus: int) -> DataFrame:
    """Return one row of sorted `skus` per small order, and one row per SKU for wide orders."""
    lines = lines.filter("order_id != ''")
    wide_orders = (
        lines.groupBy("order_id")
        .agg((F.count("*") > tile_skus).alias("is_wide"))
        .filter("is_wide")
    )
    items = lookup(
        paid_wine(lines).filter("sku != ''"), materialize(wide_orders), ["order_id"]
    ).fillna(False, ["is_wide"])
    grouped = items.groupBy(
        "order_id", "is_wide", F.expr("if(is_wide, sku, NULL) AS own_row")
    )
    return grouped.agg(F.sort_array(F.collect_set("sku")).alias("skus")).drop("own_row")


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    """Pair each SKU with the SKUs that sort after it in the same tile, as `partners`."""
    items = tiles.filter("size(skus) > 1").selectExpr(
        "skus", "posexplode(skus) AS (index, sku)"
    )
    return items.selectExpr("sku", "slice(skus, index + 2, size(skus)) AS partners")


def _pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    """Pair each SKU with each later tile of its basket, as `partners`, spread across all shuffle partitions."""
    later_tiles = tiles.selectExpr("order_id", "tile AS later_tile", "skus AS partners")
    tile_pairs = tiles.filter("tile < last_tile").selectExpr(
        "*", "explode(sequence(tile + 1, last_tile)) AS later_tile"
    )
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = tile_pairs.repartition(num_partitions, "order_id", "later_tile").join(
        later_tiles, ["order_id", "later_tile"]
    )
    return joined.selectExpr("explode(skus) AS sku", "partners")


def _count_pairs(sku_partners: DataFrame) -> DataFrame:
    pairs = sku_partners.selectExpr("sku", "explode(partners) AS partner")
    pairs = pairs.selectExpr(
        "least(sku, partner) AS sku", "greatest(sku, partner) AS attached_sku"
    )
    return pairs.groupBy("sku", "attached_sku").agg(F.count("*").alias("pair_orders"))


def _count_pairs_with_wide_baskets(
    small_baskets: DataFrame, wide_items: DataFrame, min_support: int, tile_skus: int
) -> DataFrame:
    """Return exact counts for all pairs that meet `min_support`. Less frequent pairs may also be included."""
    widest_first = Window.partitionBy("sku").orderBy(F.desc("width"), "order_id")
    deferred = wide_items.withColumn("place", F.row_number().over(widest_first)).filter(
        F.col("place") < min_support
    )
    deferred = materialize(deferred.select("sku", "order_id"))

    tile_count = F.ceil(F.col("width") / tile_skus)
    tiles = (
        wide_items.join(deferred, ["sku", "order_id"], "left_anti")
        .groupBy(
            "order_id",
            F.pmod(F.xxhash64("sku"), tile_count).alias("tile"),
            (tile_count - 1).alias("last_tile"),
        )
        .agg(F.sort_array(F.collect_list("sku")).alias("skus"))
    )
    candidates = _count_pairs(
        _pairs_within_tiles(small_baskets.union(tiles.select("skus"))).union(
            _pairs_across_tiles(tiles)
        )
    )

    deferred_by_sku = deferred.groupBy("sku").agg(
        F.collect_list("order_id").alias("aside")
    )
    candidates = lookup(candidates, deferred_by_sku, ["sku"])
    candidates = lookup(
        candidates,
        deferred_by_sku.toDF("attached_sku", "attached_aside"),
        ["attached_sku"],
    )
    deferred_order_ids = F.expr(
        "array_union(coalesce(aside, array()), coalesce(attached_aside, array()))"
    )
    checks = candidates.filter(
        F.col("pair_orders") + F.size(deferred_order_ids) >= min_support
    ).select(
        "sku",
        "attached_sku",
        "pair_orders",
        F.explode_outer(deferred_order_ids).alias("order_id"),
    )
    for sku_col in ("sku", "attached_sku"):
        membership = wide_items.selectExpr(
            "order_id", f"sku AS {sku_col}", f"true AS holds_{sku_col}"
        )
        checks = checks.join(membership, ["order_id", sku_col], "left")
    return checks.groupBy("sku", "attached_sku").agg(
        F.expr(
            "max(pair_orders) + count_if(holds_sku AND holds_attached_sku) AS pair_orders"
        )
    )
