"""DuckDB SQL reference implementations of the basket and product queries."""

from __future__ import annotations

from cellarbook.plans.shared_sql import LOCAL_TIME, TYPED_LINE_CTES, TYPED_ORDER_CTES

_IN_WINDOW = "paid_at >= '2026-08-14 07:00:00' AND paid_at < '2026-09-01 07:00:00'"

_SALES_AGGREGATES = """sum(quantity)::BIGINT AS units, sum(price_total_cents)::BIGINT AS revenue_cents,
    count(DISTINCT order_id) AS order_count"""

_BASKET_CTES = f"""{TYPED_LINE_CTES},
window_wine AS (SELECT * FROM paid_wine WHERE {_IN_WINDOW}),
vintage_sold AS (SELECT count(*) > 0 AS has_sold FROM window_wine WHERE is_magnum AND effective_vintage = '2014'),
wine AS (
    SELECT *, is_magnum AND (effective_vintage = '2014' OR NOT (SELECT has_sold FROM vintage_sold)) AS is_featured
    FROM window_wine
),
featured AS (SELECT * FROM wine WHERE is_featured),
basket_lines AS (
    SELECT *, sku NOT IN (SELECT sku FROM featured) AS is_attached FROM wine
    WHERE order_id IN (SELECT order_id FROM featured)
),
baskets AS (
    SELECT order_id, (sum(quantity) FILTER (is_featured))::BIGINT AS featured_units,
           (sum(quantity) FILTER (is_magnum))::BIGINT AS magnum_units, sum(price_total_cents)::BIGINT AS basket_cents,
           sum(if(is_attached, price_total_cents, 0))::BIGINT AS attach_cents
    FROM basket_lines GROUP BY order_id
)"""

_RANK_BY_UNITS = "row_number() OVER (ORDER BY units DESC, sku, product_title)"


def _top_products_sql(from_clause: str, limit: int) -> str:
    return f"""
    WITH {_BASKET_CTES}, products AS (SELECT sku, product_title, {_SALES_AGGREGATES} FROM {from_clause} GROUP BY ALL)
    SELECT *, ({_RANK_BY_UNITS})::INT AS place, greatest(count(*) OVER () - {limit}, 0) AS left_out
    FROM products QUALIFY place <= {limit}
    """


def top_discount_codes_sql(from_clause: str) -> str:
    """Build SQL for the five most frequent discount code combinations among the orders in `from_clause`."""
    return f"""
    SELECT *, (row_number() OVER (ORDER BY order_count DESC, codes))::INT AS place
    FROM (
        SELECT coalesce(nullif(discount_codes, ''), '(none)') AS codes, count(*) AS order_count
        FROM {from_clause} GROUP BY ALL
    )
    QUALIFY place <= 5
    """


FEATURED_BASKET_REPORT = f"""
WITH {_BASKET_CTES},
sales AS (
    SELECT string_agg(DISTINCT sku, '|' ORDER BY sku) AS skus, {_SALES_AGGREGATES}, sum(original_total_cents) AS retail_cents
    FROM featured
),
riding AS (
    SELECT coalesce(sum(quantity), 0)::BIGINT AS attach_bottles, count(DISTINCT order_id) AS attach_orders
    FROM basket_lines WHERE is_attached
),
whole AS (
    SELECT sum(basket_cents)::BIGINT AS basket_cents, sum(attach_cents)::BIGINT AS attach_cents,
           count(*) FILTER (featured_units >= 3) AS deep_featured, count(*) FILTER (magnum_units >= 3) AS deep_any
    FROM baskets
)
SELECT if(has_sold, '2014 magnums', 'all magnums') AS label, skus, units, revenue_cents, order_count,
       units / order_count AS units_per_order, if(units = 0, 0, revenue_cents / units) AS avg_price_cents,
       if(retail_cents = 0, 0, 100 * (1 - revenue_cents / retail_cents)) AS discount_pct,
       basket_cents, attach_cents, attach_bottles, attach_orders, 100 * attach_orders / order_count AS attach_rate_pct,
       attach_cents / order_count AS attach_per_order_cents,
       100 * attach_cents / greatest(basket_cents, 100) AS attach_share_pct,
       100 * deep_featured / order_count AS deep_featured_pct, 100 * deep_any / order_count AS deep_any_pct
FROM vintage_sold POSITIONAL JOIN sales POSITIONAL JOIN riding POSITIONAL JOIN whole
WHERE order_count > 0
"""

BASKET_WINDOW_SUMMARY = f"""
WITH {TYPED_LINE_CTES}
SELECT count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity) FILTER (is_wine), 0)::BIGINT AS bottles,
       coalesce(sum(price_total_cents) FILTER (is_wine), 0)::BIGINT AS wine_revenue_cents
FROM typed_lines WHERE payment_status = 'Paid' AND {_IN_WINDOW}
"""

MAGNUM_PRODUCT_TABLE = f"""
WITH {_BASKET_CTES}
SELECT *, {_RANK_BY_UNITS} AS place
FROM (SELECT sku, product_title, {_SALES_AGGREGATES}, bool_or(is_featured) AS is_featured FROM wine WHERE is_magnum GROUP BY ALL)
"""

MAGNUM_VINTAGE_BREAKDOWN = f"""
WITH {_BASKET_CTES}
SELECT 'vintage' AS grain, coalesce(nullif(effective_vintage, ''), '(unknown)') AS vintage, {_SALES_AGGREGATES}
FROM wine WHERE is_magnum GROUP BY ALL
UNION ALL
SELECT 'total', 'all', {_SALES_AGGREGATES} FROM wine WHERE is_magnum HAVING count(*) > 0
"""

FEATURED_ORDER_BASKETS = f"""
WITH {TYPED_ORDER_CTES}, {_BASKET_CTES}
SELECT order_id, channel, total_cents, discount_codes, featured_units, magnum_units, basket_cents, attach_cents
FROM baskets LEFT JOIN typed_orders USING (order_id)
"""

FEATURED_BASKET_LINES = f"""
WITH {_BASKET_CTES}
SELECT order_id, sku, product_title, quantity, price_total_cents, is_magnum, is_featured, is_attached FROM basket_lines
"""

TOP_ATTACHED_PRODUCTS = _top_products_sql("basket_lines WHERE is_attached", 12)

TOP_WINE_SELLERS = _top_products_sql("wine", 15)

FEATURED_DEPTH_DISTRIBUTION = f"""
WITH {_BASKET_CTES}
SELECT featured_units AS depth, count(*) AS order_count, 100 * count(*) / (SELECT count(*) FROM baskets) AS order_pct
FROM baskets GROUP BY depth
"""

FEATURED_BY_CHANNEL = f"""
WITH {TYPED_ORDER_CTES}, {_BASKET_CTES}
SELECT channel, count(*) AS order_count, sum(featured_units)::BIGINT AS featured_units,
       sum(total_cents)::BIGINT AS total_cents
FROM baskets JOIN typed_orders USING (order_id) GROUP BY channel
"""

FEATURED_BY_DAY = f"""
WITH {_BASKET_CTES}
SELECT local_date, units, order_count, revenue_cents
FROM (SELECT {LOCAL_TIME}::DATE AS local_date, {_SALES_AGGREGATES} FROM featured GROUP BY ALL)
"""

FEATURED_DISCOUNT_CODES = f"WITH {TYPED_ORDER_CTES}, {_BASKET_CTES} {top_discount_codes_sql('baskets JOIN typed_orders USING (order_id)')}"

VINTAGE_ATTACH_SWEEP = f"""
WITH {TYPED_LINE_CTES},
wine AS (
    SELECT date_trunc('month', {LOCAL_TIME})::DATE AS local_month, * EXCLUDE (vintage)
    FROM paid_wine WHERE paid_at IS NOT NULL
),
featured AS (SELECT effective_vintage AS vintage, * FROM wine WHERE is_magnum AND effective_vintage != ''),
depths AS (
    SELECT local_month, vintage, order_id, sum(quantity) AS depth, sum(price_total_cents) AS cents
    FROM featured GROUP BY ALL
),
riding AS (
    SELECT local_month, vintage, order_id, sum(price_total_cents) AS attached
    FROM depths JOIN wine USING (local_month, order_id) ANTI JOIN featured USING (local_month, vintage, sku)
    GROUP BY ALL
)
SELECT local_month, vintage, sum(depth)::BIGINT AS units, sum(cents)::BIGINT AS revenue_cents, count(*) AS order_count,
       count(*) FILTER (depth >= 3) AS deep_orders, coalesce(sum(attached), 0)::BIGINT AS attach_cents,
       count(attached) AS attach_orders, 100 * count(attached) / count(*) AS attach_rate_pct
FROM depths LEFT JOIN riding USING (local_month, vintage, order_id) GROUP BY local_month, vintage
"""

BASKET_ATTACH_RULES = f"""
WITH {TYPED_LINE_CTES},
items AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS orders
    FROM (SELECT DISTINCT order_id, sku FROM paid_wine WHERE order_id != '' AND sku != '')
),
pairs AS (
    SELECT one.sku, other.sku AS attached_sku, count(*) AS pair_orders, one.orders AS sku_orders,
           other.orders AS attached_orders
    FROM items AS one JOIN items AS other ON one.order_id = other.order_id AND one.sku != other.sku
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT *, 100 * pair_orders / sku_orders AS attach_rate_pct,
       pair_orders * (SELECT count(DISTINCT order_id) FROM items) / (sku_orders * attached_orders) AS lift
FROM pairs
"""

PRODUCT_IDENTITY_GROUPS = f"""
WITH RECURSIVE {TYPED_LINE_CTES},
skus AS (SELECT sku, sum(quantity)::BIGINT AS units FROM paid_wine WHERE sku != '' GROUP BY sku),
titled AS (SELECT DISTINCT sku, product_title, bottle_format FROM paid_wine WHERE sku != '' AND product_title != ''),
links AS (
    SELECT one.sku AS reached, other.sku AS neighbour
    FROM titled AS one JOIN titled AS other USING (product_title, bottle_format)
),
closure AS (
    SELECT sku, sku AS reached FROM skus
    UNION
    SELECT sku, neighbour FROM closure JOIN links USING (reached)
)
SELECT sku, group_sku, count(*) OVER same AS group_size, units, (sum(units) OVER same)::BIGINT AS group_units
FROM skus JOIN (SELECT sku, min(reached) AS group_sku FROM closure GROUP BY sku) USING (sku)
WINDOW same AS (PARTITION BY group_sku)
"""
