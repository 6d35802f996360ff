"""Basket analysis of featured magnums and the other wine purchased in the same orders.

The featured set is derived from titles and formats rather than listed by SKU. Most operators
take the lines returned by `build_featured_set`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.clock import local_date, local_month
from cellarbook.functions.numbers import or_zero, percent, sum_columns, total
from cellarbook.functions.text import default_if_blank
from cellarbook.operators.facts import classify_lines, filter_paid, paid_wine
from cellarbook.operators.relational import (
    aggregate_by_grain,
    lookup,
    prefilter_by_keys,
    number_rows,
    salted_lookup,
    apply_bloom_filter,
    top_k,
)
from cellarbook.session import materialize, materialize_counting
from cellarbook.settings import Rules

ALL_MAGNUMS = "all magnums"

# Minimum number of magnums for an order to count as a deep basket.
DEEP_UNITS = 3

# A product is identified by its exact SKU and title.
PRODUCT = ("sku", "product_title")


def _sales_aggregates() -> list[Column]:
    return [
        F.sum("quantity").alias("units"),
        F.sum("price_total_cents").alias("revenue_cents"),
        F.count_distinct("order_id").alias("order_count"),
    ]


def window_summary(lines: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Summarize paid lines in one row: line count, distinct orders, wine bottles and wine revenue."""
    return classify_lines(filter_paid(lines), rules).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        total("quantity", F.col("is_wine")).alias("bottles"),
        total("price_total_cents", F.col("is_wine")).alias("wine_revenue_cents"),
    )


def build_featured_set(wine_lines: DataFrame, vintage: str) -> tuple[DataFrame, str]:
    """Return materialized `paid_wine` lines with an `is_featured` flag, and the featured set's label.

    Magnums of `vintage` are featured. Falls back to all magnums if `vintage` is blank or none sold.
    """
    projected = wine_lines.select(
        "order_id",
        "sku",
        "product_title",
        "paid_at",
        "is_magnum",
        "effective_vintage",
        "quantity",
        "price_total_cents",
        "original_total_cents",
        (F.col("is_magnum") & (F.col("effective_vintage") == vintage)).alias(
            "is_featured"
        ),
    )
    lines, featured_count = materialize_counting(projected, "is_featured")
    if vintage and featured_count:
        return lines, f"{vintage} magnums"
    return lines.withColumn("is_featured", F.col("is_magnum")), ALL_MAGNUMS


def union_non_featured_wine(magnums: DataFrame, wine_lines: DataFrame) -> DataFrame:
    """Union magnum-only `build_featured_set` lines with the remaining wine, flagged as not featured.

    Filtering the result to featured lines scans only the materialized magnums.
    """
    non_magnums = wine_lines.filter("is_magnum IS NOT TRUE").withColumn(
        "is_featured", F.lit(False)
    )
    return magnums.unionByName(non_magnums.select(*magnums.columns))


def featured_skus(lines: DataFrame) -> DataFrame:
    """Return the distinct SKUs on featured lines."""
    return lines.filter("is_featured").select("sku").distinct()


def featured_units_by_order(lines: DataFrame) -> DataFrame:
    """Return `featured_units` for each order id with a featured line."""
    return (
        lines.filter("is_featured")
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("featured_units"))
    )


def basket_lines(lines: DataFrame) -> DataFrame:
    """Return all lines of orders with a featured line, flagging non-featured SKUs as `is_attached`.

    Attachment is determined by SKU across all orders, so a magnum of another vintage is attached.
    Already flagged input is returned unchanged, so operators can share one materialized result.
    """
    if "is_attached" in lines.columns:
        return lines
    baskets = lookup(
        lines,
        featured_units_by_order(lines).select("order_id"),
        ["order_id"],
        "left_semi",
    )
    flagged = lookup(
        baskets, featured_skus(lines).withColumn("is_attached", F.lit(False)), ["sku"]
    )
    return flagged.fillna(True, ["is_attached"])


def attached_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with non-featured SKUs from orders that contain a featured line."""
    return basket_lines(lines).filter("is_attached")


def order_baskets(lines: DataFrame) -> DataFrame:
    """Aggregate featured, magnum, attached and basket totals for each order id with a featured line."""
    is_featured = F.col("is_featured")
    is_attached = F.col("is_attached")
    measures = [
        total("quantity", is_featured).alias("featured_units"),
        total("price_total_cents", is_featured).alias("featured_cents"),
        total("original_total_cents", is_featured).alias("featured_retail_cents"),
        total("quantity", F.col("is_magnum")).alias("magnum_units"),
        total("price_total_cents").alias("basket_cents"),
        total("price_total_cents", is_attached).alias("attach_cents"),
        total("quantity", is_attached).alias("attach_bottles"),
        F.bool_or(is_attached).alias("has_attach"),
    ]
    return basket_lines(lines).groupBy("order_id").agg(*measures)


def featured_kpis(
    lines: DataFrame, label: str, min_deep_units: int = DEEP_UNITS
) -> DataFrame:
    """Return one row of featured sales, attached sales and basket depth, or no rows if nothing is featured."""
    summary = order_baskets(lines).agg(
        F.count("*").alias("order_count"),
        *sum_columns("featured_units", "featured_cents", "featured_retail_cents"),
        *sum_columns("basket_cents", "attach_cents", "attach_bottles"),
        F.count_if("has_attach").alias("attach_orders"),
        F.count_if(F.col("featured_units") >= min_deep_units).alias("deep_featured"),
        F.count_if(F.col("magnum_units") >= min_deep_units).alias("deep_any"),
    )
    skus = (
        featured_skus(lines)
        .agg(F.array_join(F.array_sort(F.collect_list("sku")), "|"))
        .scalar()
    )
    return summary.filter("order_count > 0").select(
        F.lit(label).alias("label"),
        skus.alias("skus"),
        F.col("featured_units").alias("units"),
        F.col("featured_cents").alias("revenue_cents"),
        "order_count",
        F.try_divide("featured_units", "order_count").alias("units_per_order"),
        or_zero(F.try_divide("featured_cents", "featured_units")).alias(
            "avg_price_cents"
        ),
        or_zero(
            100 * (1 - F.try_divide("featured_cents", "featured_retail_cents"))
        ).alias("discount_pct"),
        "basket_cents",
        "attach_cents",
        "attach_bottles",
        "attach_orders",
        percent("attach_orders", "order_count").alias("attach_rate_pct"),
        F.try_divide("attach_cents", "order_count").alias("attach_per_order_cents"),
        percent("attach_cents", F.greatest("basket_cents", F.lit(100))).alias(
            "attach_share_pct"
        ),
        F.col("deep_featured").alias("deep_featured_orders"),
        F.col("deep_any").alias("deep_any_orders"),
        percent("deep_featured", "order_count").alias("deep_featured_pct"),
        percent("deep_any", "order_count").alias("deep_any_pct"),
    )


def aggregate_product_sales(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate units, revenue, distinct orders and any `extra_aggs` by exact SKU and title."""
    return lines.groupBy(*PRODUCT).agg(*_sales_aggregates(), *extra_aggs)


def magnum_products(lines: DataFrame) -> DataFrame:
    """Rank all magnum products by units sold so that the featured set can be audited."""
    products = aggregate_product_sales(
        lines.filter("is_magnum"), F.bool_or("is_featured").alias("is_featured")
    )
    return number_rows(products, [F.desc("units"), *PRODUCT])


def top_products(lines: DataFrame, k: int) -> DataFrame:
    """Return the top `k` products by units, with the number of omitted products in `left_out`."""
    products, product_count = materialize_counting(
        aggregate_product_sales(lines), "true"
    )
    return top_k(products, k, "units", PRODUCT).withColumn(
        "left_out", F.lit(max(product_count - k, 0)).cast("long")
    )


def vintage_breakdown(wine_lines: DataFrame) -> DataFrame:
    """Aggregate magnum sales by effective vintage and overall. Each order counts once in the total."""
    magnums = wine_lines.filter("is_magnum").withColumn(
        "vintage", default_if_blank(F.col("effective_vintage"), "(unknown)")
    )
    return aggregate_by_grain(
        magnums, {"vintage": ["vintage"], "total": []}, _sales_aggregates()
    )


def depth_distribution(lines: DataFrame) -> DataFrame:
    """Return the distribution of orders by number of featured units."""
    by_depth = featured_units_by_order(lines).groupBy(
        F.col("featured_units").alias("depth")
    )
    counts = by_depth.agg(F.count("*").alias("order_count"))
    return counts.withColumn(
        "order_pct", percent("order_count", counts.agg(F.sum("order_count")).scalar())
    )


def featured_by_day(lines: DataFrame, utc_offset: int) -> DataFrame:
    """Aggregate featured sales by local date, omitting dates with no featured sales."""
    by_day = lines.filter("is_featured").groupBy(
        local_date("paid_at", utc_offset).alias("local_date")
    )
    return by_day.agg(*_sales_aggregates()).select(
        "local_date", "units", "order_count", "revenue_cents"
    )


def featured_orders(
    order_totals: DataFrame, orders: DataFrame, keep_orphans: bool = False
) -> DataFrame:
    """Join `order_totals` to `orders` on order id, regardless of order status or date.

    With `keep_orphans`, an id with no matching order produces one row with null order details.
    """
    order_totals = materialize(order_totals)
    details = orders.select("order_id", "channel", "total_cents", "discount_codes")
    matched = salted_lookup(
        apply_bloom_filter(details, order_totals.select("order_id")),
        order_totals,
        "order_id",
        "inner",
    )
    if not keep_orphans:
        return matched
    # An outer join could neither broadcast the small set of featured ids nor split a skewed order id.
    matched = materialize(matched)
    orphans = order_totals.join(
        matched.select("order_id").distinct(), "order_id", "left_anti"
    )
    return matched.unionByName(orphans, allowMissingColumns=True)


def featured_by_channel(orders: DataFrame) -> DataFrame:
    """Aggregate `featured_orders` by channel: order row count, featured units and total order value."""
    return orders.groupBy("channel").agg(
        F.count("*").alias("order_count"), *sum_columns("featured_units", "total_cents")
    )


def top_discount_codes(
    orders: DataFrame, k: int = 5, weight: Column | int = 1
) -> DataFrame:
    """Return the `k` most used discount code combinations, without splitting them into single codes.

    Each row represents `weight` orders. Orders without a code are grouped under '(none)'.
    """
    by_codes = orders.groupBy(
        default_if_blank(F.col("discount_codes"), "(none)").alias("codes")
    )
    return top_k(
        by_codes.agg(F.sum(F.lit(weight)).alias("order_count")),
        k,
        "order_count",
        ["codes"],
    )


def join_featured_vintages(sales: DataFrame) -> DataFrame:
    """Join each dated row to every `magnum_vintage` of its SKU in its `local_month`, added as `vintage`."""
    keyed_sales = sales.filter("local_month IS NOT NULL").withColumn(
        "listing", F.struct("local_month", "sku")
    )
    vintages = (
        keyed_sales.filter("magnum_vintage != ''")
        .selectExpr("listing", "magnum_vintage AS vintage")
        .distinct()
    )
    return salted_lookup(keyed_sales, vintages, "listing", "inner").drop("listing")


def vintage_attach_sweep(
    lines: DataFrame, utc_offset: int, min_deep_units: int = DEEP_UNITS
) -> DataFrame:
    """Compute featured and attached sales for every local month and vintage, to help choose the next feature.

    Attached sales are an order's basket total minus its lines with a featured SKU. This avoids
    self-joining lines within an order, so the cost stays linear for orders of any size.
    """
    magnum_order_ids = materialize(
        classify_lines(lines).filter("is_magnum").select("order_id").distinct()
    )
    grouped_lines = prefilter_by_keys(paid_wine(lines), magnum_order_ids).groupBy(
        local_month("paid_at", utc_offset).alias("local_month"),
        "order_id",
        "sku",
        F.when(F.col("is_magnum"), F.col("effective_vintage")).alias("magnum_vintage"),
    )
    sales = materialize(
        grouped_lines.agg(
            F.count("*").alias("line_count"),
            *sum_columns("quantity", "price_total_cents"),
        )
    )
    is_featured = F.expr("magnum_vintage = vintage")
    featured_sku_totals = (
        join_featured_vintages(sales)
        .groupBy("local_month", "vintage", "order_id")
        .agg(
            F.sum(F.when(is_featured, F.col("quantity"))).alias("units"),
            total("price_total_cents", is_featured).alias("revenue_cents"),
            F.sum("price_total_cents").alias("covered_cents"),
            F.sum("line_count").alias("covered_lines"),
        )
        .filter("units IS NOT NULL")
    )
    basket_totals = sales.groupBy("local_month", "order_id").agg(
        F.sum("price_total_cents").alias("basket_cents"),
        F.sum("line_count").alias("basket_lines"),
    )
    return (
        featured_sku_totals.join(basket_totals, ["local_month", "order_id"])
        .groupBy("local_month", "vintage")
        .agg(
            *sum_columns("units", "revenue_cents"),
            F.count("*").alias("order_count"),
            F.count_if(F.col("units") >= min_deep_units).alias("deep_orders"),
            F.expr("sum(basket_cents - covered_cents) AS attach_cents"),
            F.expr("count_if(basket_lines > covered_lines) AS attach_orders"),
        )
        .withColumn("attach_rate_pct", percent("attach_orders", "order_count"))
    )
