"""Wine recommendations per customer, ranked by purchases within the same taste segment.

All purchases are aggregated the same way, by order: customer weights are summed per order and taste
before the join to SKUs. Each taste has one ranking, and a customer's best unpurchased SKUs lie within its
first `purchased + top_n` ranks. The cost of an order id shared by many customers is thus linear in its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.numbers import or_zero, sum_columns
from cellarbook.functions.text import words
from cellarbook.operators.facts import filter_paid, paid_wine
from cellarbook.operators.relational import lookup, number_rows, salted_lookup
from cellarbook.session import materialize, materialize_all, temporary_defaults

# Fixed-point scale. Weights are stored as integers so that their sums do not depend on summation order.
_WHOLE = 2**24

# Ranks are generated in chunks of this size, so that one long range is spread across many tasks.
_STRETCH = 1024

# Number of most frequent words whose shares are broadcast. The rest are too rare to skew a join.
_COMMON_WORDS = 10_000

# Shuffle files are not read again once a step is materialized. By default Spark keeps them until garbage collection.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def recommend_wines(
    orders: DataFrame, lines: DataFrame, top_n: int = 5, prior_customers: int = 30
) -> DataFrame:
    """Return the `top_n` unpurchased SKUs for each known customer who bought wine.

    A SKU's score is the share of a customer's orders that contain it, averaged over customers with the same
    taste, and shrunk towards the global mean with a prior weight of `prior_customers` customers.
    """
    with temporary_defaults(orders.sparkSession, _FREE_SHUFFLES):
        customer_orders, order_skus = _prepare_purchases(orders, lines)
        customer_skus = materialize(
            _get_purchased_skus(
                customer_orders.filter("NOT is_shared"), order_skus, "customer_id"
            )
        )
        customers = materialize(
            _extend_rank_limits(
                customer_skus, _customers(customer_orders, top_n), "customer_id"
            )
        )

        weighted_orders = salted_lookup(
            customer_orders.drop("taste"),
            _prevent_broadcast(customers),
            "customer_id",
            "inner",
        )
        taste_weights = weighted_orders.groupBy("order_id", "taste").agg(
            *sum_columns("weight")
        )
        sku_weights, circle_skus = materialize_all(
            order_skus.join(_prevent_broadcast(taste_weights), "order_id")
            .groupBy("taste", "sku")
            .agg(*sum_columns("weight")),
            _get_purchased_skus(
                weighted_orders.filter("is_shared")
                .select("circle", "order_id")
                .distinct(),
                order_skus,
                "circle",
            ),
        )

        # Exclude SKUs from shared orders once per `circle` (see `_customers`), and other purchases per customer.
        circles = customers.groupBy("taste", "circle").agg(
            F.count("*").alias("size"), F.max("last").alias("last")
        )
        circles = materialize(_extend_rank_limits(circle_skus, circles, "circle"))
        taste_rankings = _rank_skus_by_taste(sku_weights, circles, prior_customers)
        circle_candidates = _places(circles, "taste", "circle").join(
            taste_rankings, ["taste", "place"]
        )
        remaining = circle_candidates.join(
            _prevent_broadcast(circle_skus), ["circle", "sku"], "left_anti"
        )
        ranking_key = F.concat_ws(" ", "taste", "circle").alias("menu")
        circle_rankings = number_rows(
            materialize(remaining.select(ranking_key, "sku", "score")),
            [F.desc("score"), "sku"],
            by="menu",
        )

    candidates = _places(
        customers.select("customer_id", ranking_key, "last"), "customer_id"
    ).join(circle_rankings, ["menu", "place"])
    unpurchased = candidates.join(
        _prevent_broadcast(customer_skus), ["customer_id", "sku"], "left_anti"
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return unpurchased.select(
        "customer_id", rank.alias("place"), "sku", "score"
    ).filter(F.col("place") <= top_n)


def infer_order_tastes(line_counts: DataFrame) -> DataFrame:
    """Infer each order's `taste` and its `excess` score from the `count` of its lines per title.

    The taste is the title word, typically a grape or a vineyard, whose count in the order most exceeds
    the count expected from its share of all lines. It is blank if the titles contain no words.
    """
    top_word = F.expr(
        "max(struct(bigint((count - share * lines) * 1024) AS excess, word AS taste)) AS leaning"
    )
    return (
        count_order_words(line_counts)
        .groupBy("order_id")
        .agg(top_word)
        .select("order_id", "leaning.*")
    )


def count_order_words(line_counts: DataFrame) -> DataFrame:
    """Return the line `count` per order and title `word`, the order's total `lines` and the word's global `share`."""
    # Append an empty token to every line. Its count equals the line count, so its excess is always zero.
    word = F.explode(F.array_append(words("product_title"), "")).alias("word")
    titles = materialize(
        line_counts.groupBy("product_title").agg(*sum_columns("count"))
    )
    share = F.sum("count") / titles.agg(F.sum("count")).scalar()
    shares = materialize(
        titles.select(word, "count").groupBy("word").agg(share.alias("share"))
    )
    common_words = F.broadcast(
        shares.orderBy(F.desc("share"), "word").limit(_COMMON_WORDS)
    )
    with_totals = line_counts.withColumn(
        "lines", F.sum("count").over(Window.partitionBy("order_id"))
    )
    word_counts = (
        with_totals.select("order_id", "lines", word, "count")
        .groupBy("order_id", "lines", "word")
        .agg(*sum_columns("count"))
    )
    return word_counts.join(common_words, "word").unionByName(
        lookup(word_counts.join(common_words, "word", "left_anti"), shares, ["word"])
    )


def _prepare_purchases(orders: DataFrame, lines: DataFrame) -> list[DataFrame]:
    """Return the order-customer pairs (with `taste` and `is_shared`) and order-SKU pairs of wine orders."""
    wine_lines = paid_wine(lines).filter("sku != '' AND order_id != ''")
    buyers, line_counts = materialize_all(
        filter_paid(orders)
        .filter("customer_id != '' AND order_id != ''")
        .select("order_id", "customer_id")
        .distinct(),
        wine_lines.groupBy("order_id", "sku", "product_title").count(),
    )
    shared_flags = buyers.groupBy("order_id").agg(F.expr("count(*) > 1 AS is_shared"))
    order_tastes = infer_order_tastes(line_counts).join(
        _prevent_broadcast(shared_flags), "order_id"
    )
    customer_orders = salted_lookup(
        buyers, _prevent_broadcast(order_tastes), "order_id", "inner"
    )
    return materialize_all(
        customer_orders, line_counts.select("order_id", "sku").distinct()
    )


def _get_purchased_skus(
    buyer_orders: DataFrame, order_skus: DataFrame, buyer_key: str
) -> DataFrame:
    """Return the distinct SKUs purchased per `buyer_key`."""
    return (
        buyer_orders.join(_prevent_broadcast(order_skus), "order_id")
        .select(buyer_key, "sku")
        .distinct()
    )


def _extend_rank_limits(
    purchased_skus: DataFrame, walks: DataFrame, buyer_key: str
) -> DataFrame:
    """Increase each rank limit (`last`) in `walks` by the number of SKUs its buyer has purchased."""
    with_counts = lookup(
        walks,
        _prevent_broadcast(
            purchased_skus.groupBy(buyer_key).agg(F.count("*").alias("skus"))
        ),
        [buyer_key],
    )
    return with_counts.withColumn("last", F.col("last") + or_zero(F.col("skus"))).drop(
        "skus"
    )


def _customers(customer_orders: DataFrame, top_n: int) -> DataFrame:
    """Return each customer's `taste`, per-order `weight` and initial rank limit (`last`).

    Customers with exactly the same set of shared orders form a `circle`, identified by a 128-bit hash.
    """
    order_hashes = [
        F.expr(f"bit_xor(if(is_shared, xxhash64({seed}, order_id), 0)) AS mark_{seed}")
        for seed in (0, 1)
    ]
    taste_stats = customer_orders.groupBy("customer_id", "taste").agg(
        F.count("*").alias("orders"), *sum_columns("excess"), *order_hashes
    )
    return taste_stats.groupBy("customer_id").agg(
        F.expr("max(struct(excess, taste)).taste AS taste"),
        F.expr(f"greatest({_WHOLE} DIV sum(orders), 1) AS weight"),
        F.lit(top_n).alias("last"),
        F.expr("concat(hex(bit_xor(mark_0)), '-', hex(bit_xor(mark_1))) AS circle"),
    )


def _rank_skus_by_taste(
    sku_weights: DataFrame, circles: DataFrame, prior_customers: int
) -> DataFrame:
    """Rank each taste's SKUs by `score`, including the overall top SKUs up to the taste's largest rank limit."""
    global_ranking = sku_weights.groupBy("sku").agg(F.sum("weight").alias("overall"))
    global_ranking = materialize(
        number_rows(global_ranking, [F.desc("overall"), "sku"])
    )
    tastes = circles.groupBy("taste").agg(
        *sum_columns("size"), F.max("last").alias("last")
    )
    top_skus = (
        _places(tastes, "taste").join(global_ranking, "place").select("taste", "sku")
    )
    candidates = (
        sku_weights.unionByName(top_skus, allowMissingColumns=True)
        .groupBy("taste", "sku")
        .agg(*sum_columns("weight"))
    )

    prior = prior_customers * (F.col("overall") / circles.agg(F.sum("size")).scalar())
    score = (F.col("weight") + prior) / (F.col("size") + prior_customers) / _WHOLE
    scored = lookup(
        lookup(candidates, global_ranking, ["sku"]), tastes, ["taste"]
    ).select("taste", "sku", score.alias("score"))
    return number_rows(materialize(scored), [F.desc("score"), "sku"], by="taste")


def _places(walks: DataFrame, *keys: str) -> DataFrame:
    """Explode each row into one row per rank (`place`) from 1 to `last`."""
    chunks = walks.withColumn(
        "first", F.expr(f"explode(sequence(1, last, {_STRETCH}))")
    ).repartition(*keys, "first")
    rank = F.expr(f"explode(sequence(first, least(last, first + {_STRETCH - 1})))")
    return _prevent_broadcast(chunks.withColumn("place", rank))


def _prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side of the next join is broadcast, whatever its estimated size.

    Spark estimates exploded data from the pre-explode rows, and a stored table from its compressed files.
    """
    return rows.hint("merge")
