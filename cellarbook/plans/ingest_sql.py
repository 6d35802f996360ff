"""DuckDB reference SQL for the ingestion queries."""

from __future__ import annotations

from cellarbook.plans.shared_sql import (
    PAGE_CTES,
    PAID_MONTH,
    TYPED_LINE_CTES,
    TYPED_ORDER_CTES,
    null_to_empty_sql,
    instant,
    numeral,
)

IN_EXPORTED_HISTORY = "paid_at >= '2025-05-01' AND paid_at < '2026-09-02'"

FLATTEN_ORDERS = (
    f"WITH {PAGE_CTES} SELECT * EXCLUDE (fetched_at, line_count) FROM page_orders"
)

FLATTEN_LINES = f"WITH {PAGE_CTES} SELECT * FROM page_lines"

ORDER_HISTORY_EXPORT = f"""
WITH {PAGE_CTES},
line_sums AS (SELECT page_id, order_pos, sum(price_total_cents) AS cents FROM page_lines GROUP BY ALL)
SELECT {PAID_MONTH} AS paid_month, count(*) AS order_count, sum(line_count)::BIGINT AS line_count,
       count(*) FILTER (ship_to_state_code != '') AS with_state, count(*) FILTER (shipping_cents > 0) AS with_shipping,
       sum(shipping_cents)::BIGINT AS shipping_cents, coalesce(sum(cents), 0)::BIGINT AS line_cents,
       with_shipping = 0 AS warning
FROM page_orders LEFT JOIN line_sums USING (page_id, order_pos)
WHERE {IN_EXPORTED_HISTORY}
GROUP BY paid_month
"""

ORDER_HISTORY_BACKFILL = f"""
WITH {PAGE_CTES}
SELECT order_id, {PAID_MONTH} AS paid_month, paid_at, payment_status, total_cents, shipping_cents, line_count
FROM latest_orders WHERE paid_at >= '2025-05-01' AND paid_at < '2026-08-17'
"""


def _bad_value_count_sql(quantity_col: str, *money_cols: str) -> str:
    numeric_exprs = {
        name: numeral(f"raw.{name}") for name in (quantity_col, *money_cols)
    }
    parse_exprs = {"order_paid_date": instant("raw.order_paid_date"), **numeric_exprs}
    return " + ".join(
        f"(coalesce(raw.{name}, '') != '' AND {expr} IS NULL)::INT"
        for name, expr in parse_exprs.items()
    )


def _cents(**columns: str) -> str:
    return ", ".join(
        f"coalesce({numeral(source_col, 100)}, 0) AS {name}_cents"
        for name, source_col in columns.items()
    )


TYPED_ORDERS_LOAD = f"""
SELECT {null_to_empty_sql("order_id", "customer_id", "channel", "payment_status")}, {instant("order_paid_date")} AS paid_at,
       {_cents(total="total", sub_total="sub_total", shipping="shipping_total", tax="tax", discount="discount_total")},
       coalesce({numeral("item_qty")}, 0) AS item_qty,
       {null_to_empty_sql("discount_codes", "ship_to_state_code", "ship_to_zip_code", "club_title")},
       {_bad_value_count_sql("item_qty", "total", "sub_total", "shipping_total", "tax", "discount_total")} AS bad_values
FROM export_orders AS raw
"""

_LINE_MONEY_COLUMNS = {
    "original_price": "original_price",
    "price": "price",
    "original_total": "original_total",
    "price_total": "price_total",
    "discount": "discount_total",
    "tax": "tax_total",
}

TYPED_LINES_LOAD = f"""
SELECT {null_to_empty_sql("order_id", "line_item_id", "sku", "product_title")}, coalesce({numeral("quantity")}, 0) AS quantity,
       {_cents(**_LINE_MONEY_COLUMNS)}, {null_to_empty_sql("vintage", "bottle_format")}, {instant("order_paid_date")} AS paid_at,
       {null_to_empty_sql("payment_status")}, {_bad_value_count_sql("quantity", *_LINE_MONEY_COLUMNS.values())} AS bad_values
FROM export_lines AS raw
"""

ORDER_FIELD_CENSUS = f"""
WITH {PAGE_CTES},
fields AS (
    SELECT fetched_at, entry.key AS field_name,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type
    FROM occurrences, json_each(doc) AS entry
    QUALIFY row_number() OVER (PARTITION BY page_id, order_pos, entry.key ORDER BY entry.id DESC) = 1
)
SELECT field_name, json_type, count(*) AS order_count, 100 * count(*) / (SELECT count(*) FROM occurrences) AS order_pct,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM fields GROUP BY field_name, json_type
"""

_CHARGE_BANDS_CTE = """
bands (band, low_cents, high_cents) AS (
    VALUES (1, 0::BIGINT, 1), (2, 1, 150), (3, 150, 2500), (4, 2500, 5000), (5, 5000, 7500), (6, 7500, 10000),
           (7, 10000, 15000), (8, 15000, 100000000000)
)"""

BACKFILL_LOAD_AUDIT = f"""
WITH {PAGE_CTES}, {_CHARGE_BANDS_CTE},
stored AS (SELECT * FROM latest_orders WHERE paid_at >= '2025-05-01' AND paid_at < '2026-08-17'),
periods AS (
    SELECT strftime(range, '%Y-%m') AS period FROM range(DATE '2025-05-01', DATE '2026-08-17', INTERVAL 1 MONTH)
    UNION ALL SELECT 'all'
),
placed AS (SELECT * FROM periods LEFT JOIN stored ON period IN ('all', strftime(paid_at, '%Y-%m'))),
figures (period, figure, row_count) AS (
    SELECT period, 'orders', count(order_id) FROM placed GROUP BY period
    UNION ALL SELECT period, 'lines', coalesce(sum(line_count), 0)::BIGINT FROM placed GROUP BY period
    UNION ALL SELECT period, 'with_state', count(*) FILTER (ship_to_state_code != '') FROM placed GROUP BY period
    UNION ALL SELECT period, 'with_shipping', count(*) FILTER (shipping_cents > 0) FROM placed GROUP BY period
    UNION ALL SELECT period, 'band_' || band,
        count(*) FILTER (ship_to_state_code != '' AND shipping_cents >= low_cents AND shipping_cents < high_cents)
        FROM placed, bands GROUP BY period, band
    UNION ALL SELECT 'all', 'bad_pages', count(*) FROM landed_pages WHERE document IS NULL
    UNION ALL SELECT 'all', 'blank_id', count(*) FROM page_orders WHERE order_id = ''
    UNION ALL SELECT 'all', 'superseded', count(*) - count(DISTINCT order_id) FROM page_orders WHERE order_id != ''
    UNION ALL SELECT 'all', 'undated', count(*) FROM latest_orders WHERE paid_at IS NULL
    UNION ALL SELECT 'all', 'out_of_range', count(paid_at) FROM latest_orders ANTI JOIN stored USING (order_id)
)
SELECT *, figure = 'with_shipping' AND row_count = 0 AS warning FROM figures
"""

SHIPPING_CHARGE_HISTOGRAM = f"""
WITH {TYPED_ORDER_CTES}, {_CHARGE_BANDS_CTE}
SELECT bands.*, count(order_id) AS order_count
FROM bands LEFT JOIN typed_orders ON state != '' AND shipping_cents >= low_cents AND shipping_cents < high_cents
GROUP BY ALL
"""

EXPORT_LOAD_CHECKS = f"""
WITH {TYPED_ORDER_CTES}, {TYPED_LINE_CTES},
order_months AS (
    SELECT {PAID_MONTH} AS paid_month, count(*) AS order_count, count(*) FILTER (state != '') AS with_state,
           count(*) FILTER (shipping_cents > 0) AS with_shipping, sum(shipping_cents)::BIGINT AS shipping_cents
    FROM typed_orders GROUP BY paid_month
),
line_months AS (
    SELECT {PAID_MONTH} AS line_month, count(*) AS line_rows, sum(price_total_cents) AS cents
    FROM typed_lines GROUP BY line_month
)
SELECT paid_month, order_count, coalesce(line_rows, 0) AS line_count, with_state, with_shipping, shipping_cents,
       coalesce(cents, 0)::BIGINT AS line_cents, with_shipping = 0 AS warning
FROM order_months LEFT JOIN line_months ON paid_month IS NOT DISTINCT FROM line_month
"""

EXPORT_RECONCILIATION = f"""
WITH {TYPED_ORDER_CTES}, {TYPED_LINE_CTES},
order_counts AS (SELECT order_id, count(*) AS order_rows FROM typed_orders GROUP BY order_id),
line_counts AS (
    SELECT order_id, count(*) AS line_rows, sum(quantity) AS units, sum(price_total_cents) AS cents
    FROM typed_lines GROUP BY order_id
),
comparable AS (
    SELECT * FROM typed_orders JOIN order_counts USING (order_id) JOIN line_counts USING (order_id) WHERE order_rows = 1
),
issues AS (
    SELECT order_id, 'repeated_order' AS issue FROM order_counts WHERE order_rows > 1
    UNION SELECT order_id, 'no_lines' FROM order_counts ANTI JOIN line_counts USING (order_id)
    UNION SELECT order_id, 'no_order' FROM line_counts ANTI JOIN order_counts USING (order_id)
    UNION SELECT order_id, 'repeated_line' FROM typed_lines WHERE line_item_id != ''
          GROUP BY order_id, line_item_id HAVING count(*) > 1
    UNION SELECT order_id, 'quantity' FROM comparable WHERE item_qty != units
    UNION SELECT order_id, 'sub_total' FROM comparable WHERE sub_total_cents != cents
    UNION SELECT order_id, 'status' FROM comparable JOIN typed_lines USING (order_id)
          WHERE comparable.payment_status != typed_lines.payment_status
)
SELECT order_id, issue, coalesce(order_rows, 0) AS order_rows, coalesce(line_rows, 0) AS line_rows
FROM issues LEFT JOIN order_counts USING (order_id) LEFT JOIN line_counts USING (order_id)
"""

PAGE_CURSOR_WALK = f"""
WITH RECURSIVE {PAGE_CTES},
cursors AS (
    SELECT page_id, request_cursor,
           CASE WHEN json_type(document, '$.cursor') = 'VARCHAR' AND page_id IN (SELECT page_id FROM occurrences)
                THEN nullif(nullif(document ->> '$.cursor', ''), 'start') END AS next_cursor
    FROM good_pages
),
reached (page_id, walk_id, page_number, next_cursor) USING KEY (page_id) AS (
    SELECT page_id, page_id, 1::BIGINT, next_cursor FROM cursors WHERE request_cursor = 'start'
    UNION ALL
    SELECT cursors.page_id, min(walk_id), min(page_number) + 1, cursors.next_cursor
    FROM reached JOIN cursors ON cursors.request_cursor = reached.next_cursor
    WHERE cursors.page_id NOT IN (SELECT page_id FROM recurring.reached)
    GROUP BY cursors.page_id, cursors.next_cursor
)
SELECT page_id, walk_id, page_number,
       coalesce(cursors.next_cursor NOT IN (SELECT request_cursor FROM cursors), false) AS is_cut
FROM cursors LEFT JOIN reached USING (page_id)
"""
