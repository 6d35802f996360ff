"""Shared CTEs and expressions for the DuckDB reference queries.

They apply the shop's business rules row by row, without the pre-aggregations and optimizations
used by the Spark operators. Timestamps are timezone-naive and in UTC.
"""

from __future__ import annotations


def strip_whitespace_sql(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def numeral(text: str, scale: int = 1) -> str:
    """Return SQL that parses a decimal string, multiplies by `scale` and rounds to BIGINT (null if invalid)."""
    return (
        rf"CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+) *') "
        f"THEN round(try_cast(trim({text}) AS DECIMAL(30, 14)) * {scale})::BIGINT END"
    )


def instant(text: str) -> str:
    """Return SQL that parses an ISO date with optional time and offset as a UTC timestamp (null if invalid)."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return (
        rf"CASE WHEN regexp_full_match(trim({text}), '{date_pattern}{time_pattern}(Z|[+-]\d\d(:?\d\d)?)') "
        f"THEN timezone('UTC', try_cast(trim({text}) AS TIMESTAMPTZ)) "
        f"WHEN regexp_full_match(trim({text}), '{date_pattern}({time_pattern})?') THEN try_cast(trim({text}) AS TIMESTAMP) END"
    )


def json_object_sql(text: str) -> str:
    """Return SQL that parses a string as a JSON object (null for any other input)."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def json_number_sql(document: str, path: str) -> str:
    """Return SQL that extracts the JSON number at `path` (null if missing or not a number)."""
    return (
        f"CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN ({document} ->> '$.{path}')::DOUBLE END"
    )


def is_wine(title: str) -> str:
    """Return a SQL predicate that is true when a product title contains no non-wine keywords."""
    return f"NOT regexp_matches(upper({title}), 'TASTING|TASTE|GIFT CARD|MEMBERSHIP|SHIPPING|EVENT|TICKET|MERCH')"


def null_to_empty_sql(*columns: str) -> str:
    """Return a SQL select list that replaces nulls with empty strings in the given columns."""
    return ", ".join(
        f"coalesce({column}, '') AS {column.rpartition('.')[2]}" for column in columns
    )


def _cents(text: str) -> str:
    return f"coalesce({numeral(text, 100)}, 0)"


IN_CURRENT_PERIOD = "paid_at >= '2026-06-01' AND paid_at < '2026-08-16'"
IN_PRIOR_PERIOD = "paid_at >= '2025-06-01' AND paid_at < '2025-08-16'"
IN_PRE_PROMO_PERIOD = "paid_at >= '2025-06-01' AND paid_at < '2026-06-01'"
IN_RECENT_PERIOD = "paid_at >= '2026-06-03 07:00:00'"
LOCAL_TIME = "(paid_at - INTERVAL 7 HOUR)"
PAID_MONTH = "date_trunc('month', paid_at)::DATE"

BUCKET = """CASE WHEN bottles >= 24 THEN '24+' WHEN bottles >= 15 THEN '15-23' WHEN bottles >= 12 THEN '12-14'
    WHEN bottles >= 7 THEN '7-11' WHEN bottles >= 4 THEN '4-6' WHEN bottles >= 1 THEN '1-3' ELSE '0' END"""
SEASON = "CASE WHEN month(paid_at) BETWEEN 6 AND 9 THEN 'summer' ELSE 'winter' END"

TYPED_ORDER_CTES = f"""
typed_orders AS (
    SELECT {null_to_empty_sql("order_id", "customer_id", "channel", "payment_status", "discount_codes")},
           coalesce(ship_to_state_code, '') AS state, {instant("order_paid_date")} AS paid_at,
           {_cents("total")} AS total_cents, {_cents("sub_total")} AS sub_total_cents,
           {_cents("shipping_total")} AS shipping_cents, coalesce({numeral("item_qty")}, 0) AS item_qty
    FROM export_orders
)"""

TYPED_LINE_CTES = rf"""
typed_lines AS (
    SELECT *, {is_wine("product_title")} AS is_wine,
           regexp_matches(upper(bottle_format), '1\.5|MAG')
               OR regexp_matches(upper(product_title), 'MAGNUM|1\.5[\s\v\x85\pZ]*L') AS is_magnum,
           coalesce(nullif(regexp_extract(product_title, '(^|[^\pL\pN_])((19|20)\d\d)($|[^\pL\pN_])', 2), ''),
                    {strip_whitespace_sql("vintage")}) AS effective_vintage
    FROM (
        SELECT {null_to_empty_sql("order_id", "line_item_id", "sku", "product_title", "item_type")},
               {null_to_empty_sql("vintage", "bottle_format", "channel", "payment_status")},
               {instant("order_paid_date")} AS paid_at, coalesce({numeral("quantity")}, 0) AS quantity,
               {_cents("price")} AS price_cents, {_cents("price_total")} AS price_total_cents,
               {_cents("original_total")} AS original_total_cents
        FROM export_lines
    )
),
paid_wine AS (SELECT * FROM typed_lines WHERE payment_status = 'Paid' AND is_wine)"""

ORDER_FACT_CTES = f"""{TYPED_ORDER_CTES}, {TYPED_LINE_CTES},
order_wine AS (
    SELECT order_id, sum(quantity) AS units, sum(price_total_cents) AS sold, sum(original_total_cents) AS listed
    FROM paid_wine GROUP BY order_id
),
facts AS (
    SELECT typed_orders.*, coalesce(units, 0)::BIGINT AS bottles, coalesce(sold, 0)::BIGINT AS wine_revenue_cents,
           coalesce(listed, 0)::BIGINT AS wine_retail_cents, {strip_whitespace_sql("state")} != '' AS is_shipped,
           bottles >= 12 AS is_case, is_shipped AND is_case AND shipping_cents BETWEEN 1 AND 150 AS got_promo,
           {BUCKET} AS bucket, {SEASON} AS season
    FROM typed_orders LEFT JOIN order_wine USING (order_id)
    WHERE payment_status = 'Paid'
),
shipped AS (SELECT * FROM facts WHERE is_shipped),
full_freight AS (SELECT * FROM shipped WHERE shipping_cents >= 200)"""

CURRENT_VERSION_CTES = f"""
versions AS (
    SELECT DISTINCT ON (version_id) version_id, order_id, timezone('UTC', seen_at) AS seen_at,
           {null_to_empty_sql("customer_id", "channel", "payment_status")}, timezone('UTC', paid_at) AS paid_at,
           coalesce(ship_to_state_code, '') AS state, coalesce(shipping_cents, 0) AS shipping_cents, order_items
    FROM order_versions WHERE order_id != ''
),
version_items AS (
    SELECT version_id, line_pos::INT AS line_pos, {null_to_empty_sql("item.sku", "item.product_title", "item.item_type")},
           coalesce(item.quantity, 0) AS quantity, coalesce(item.price_cents, 0) AS price_cents
    FROM (SELECT version_id, unnest(order_items) AS item, generate_subscripts(order_items, 1) AS line_pos FROM versions)
),
current_orders AS (
    SELECT * EXCLUDE (order_items) FROM versions QUALIFY version_id = max(version_id) OVER (PARTITION BY order_id)
),
current_items AS (
    SELECT order_id, version_items.* EXCLUDE (version_id) FROM current_orders JOIN version_items USING (version_id)
)"""

AUDIENCE_CTES = f"""
audience_documents AS (SELECT file_id, {json_object_sql("body")} AS document FROM audience_files),
assignments AS (
    SELECT entry.key AS customer_id, coalesce(entry.value ->> '$', '') AS mapped_audience
    FROM audience_documents, json_each(document -> '$.cust2aud') AS entry
    WHERE json_type(document, '$.cust2aud') = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY entry.key ORDER BY file_id DESC, entry.id DESC) = 1
),
members AS (
    SELECT DISTINCT customer_id
    FROM (SELECT unnest(document ->> '$.members[*]') AS customer_id FROM audience_documents)
    WHERE customer_id IS NOT NULL
),
directory AS (
    SELECT customer_id, mapped_audience, members.customer_id IS NOT NULL AS is_member,
           coalesce(nullif(mapped_audience, ''), if(is_member, '3', '7')) AS audience
    FROM assignments FULL JOIN members USING (customer_id)
)"""


def _json_text_sql(document: str, *paths: str) -> str:
    return (
        f"""coalesce({", ".join(f"{document} ->> '$.{path}'" for path in paths)}, '')"""
    )


def _json_amount_sql(document: str, *paths: str) -> str:
    return f"round(coalesce({', '.join(json_number_sql(document, path) for path in paths)}, 0))::BIGINT"


def _first_non_empty_sql(document: str, *paths: str) -> str:
    candidates = (f"({document} -> '$.{path}')" for path in paths)
    when_clauses = (
        f"""WHEN {expr}::VARCHAR NOT IN ('null', '""', '[]', '{{}}') THEN {expr}"""
        for expr in candidates
    )
    return f"CASE {' '.join(when_clauses)} END"


_ASSOCIATE_NAME = "concat(doc ->> '$.salesAssociate.firstName', ' ', doc ->> '$.salesAssociate.lastName')"

PAGE_CTES = f"""
landed_pages AS (
    SELECT page_id, timezone('UTC', fetched_at) AS fetched_at, request_cursor, http_status,
           CASE WHEN http_status = 200 THEN {json_object_sql("body")} END AS document
    FROM order_pages
),
good_pages AS (SELECT * FROM landed_pages WHERE document IS NOT NULL),
page_lists AS (
    SELECT page_id, fetched_at, entry.value -> '$[*]' AS listed
    FROM good_pages, json_each(document) AS entry WHERE entry.type = 'ARRAY'
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY entry.key = 'orders' AND json_array_length(entry.value) > 0 DESC, entry.id
    ) = 1
),
occurrences AS (
    SELECT *, {_first_non_empty_sql("doc", "shipTo", "shippingAddress")} AS address,
           {_first_non_empty_sql("doc", "promotions", "discountCodes")} AS codes
    FROM (
        SELECT page_id, fetched_at, generate_subscripts(listed, 1)::INT AS order_pos, unnest(listed) AS doc
        FROM page_lists
    )
    WHERE json_type(doc) = 'OBJECT'
),
page_items AS (
    SELECT page_id, order_pos, line_pos, {_json_text_sql("item", "id")} AS line_item_id, {_json_text_sql("item", "sku")} AS sku,
           coalesce({_first_non_empty_sql("item", "productTitle", "title")} ->> '$', '') AS product_title,
           {_json_text_sql("item", "type")} AS item_type, coalesce({numeral(_json_text_sql("item", "quantity"))}, 0) AS quantity,
           {_json_amount_sql("item", "originalPrice", "price")} AS original_price_cents,
           {_json_amount_sql("item", "price")} AS price_cents, original_price_cents * quantity AS original_total_cents,
           price_cents * quantity AS price_total_cents, {_json_amount_sql("item", "discountTotal")} AS discount_cents,
           {_json_amount_sql("item", "taxTotal", "tax")} AS tax_cents, {_json_text_sql("item", "vintage")} AS vintage,
           {_json_text_sql("item", "format")} AS bottle_format
    FROM (
        SELECT page_id, order_pos, generate_subscripts(doc -> '$.items[*]', 1)::INT AS line_pos,
               unnest(doc -> '$.items[*]') AS item
        FROM occurrences
    )
    WHERE json_type(item) = 'OBJECT'
),
page_item_sums AS (
    SELECT page_id, order_pos, count(*) AS items, sum(quantity) AS units FROM page_items GROUP BY page_id, order_pos
),
page_orders AS (
    SELECT page_id, order_pos, {_json_text_sql("doc", "id")} AS order_id, {_json_text_sql("doc", "orderNumber")} AS order_number,
           {_json_text_sql("doc", "customerId", "customer.id")} AS customer_id, {_json_text_sql("doc", "channel")} AS channel,
           {_json_text_sql("doc", "paymentStatus")} AS payment_status, {_json_text_sql("doc", "fulfillmentStatus")} AS fulfillment_status,
           {instant(_json_text_sql("doc", "orderPaidDate"))} AS paid_at,
           {_json_amount_sql("doc", "total", "totalAfterTip", "totals.total")} AS total_cents,
           {_json_amount_sql("doc", "subTotal", "totals.subTotal")} AS sub_total_cents,
           {_json_amount_sql("doc", "shipTotal", "shippingTotal", "totals.shipTotal", "totals.shipping")} AS shipping_cents,
           {_json_amount_sql("doc", "taxTotal", "tax", "totals.tax")} AS tax_cents,
           {_json_amount_sql("doc", "discountTotal", "totals.discount")} AS discount_cents, '' AS discount_pct,
           CASE WHEN json_type(codes) = 'ARRAY' THEN array_to_string([
               coalesce(if(json_type(code) = 'OBJECT', {_first_non_empty_sql("code", "title", "code")}, code) ->> '$', '')
               FOR code IN json_extract(codes, '$[*]')
           ], '|') ELSE coalesce(codes ->> '$', '') END AS discount_codes,
           coalesce(units, 0)::BIGINT AS item_qty,
           CASE WHEN json_type(doc, '$.salesAssociate') = 'OBJECT'
                THEN {strip_whitespace_sql(_ASSOCIATE_NAME)}
                ELSE {_json_text_sql("doc", "salesAssociate")} END AS sales_associate,
           {_json_text_sql("doc", "salesAssociate.id")} AS sales_associate_id,
           {_json_text_sql("address", "stateCode", "state")} AS ship_to_state_code,
           {_json_text_sql("address", "zipCode", "zip")} AS ship_to_zip_code, {_json_text_sql("doc", "clubTitle")} AS club_title,
           fetched_at, coalesce(items, 0) AS line_count
    FROM occurrences LEFT JOIN page_item_sums USING (page_id, order_pos)
),
page_lines AS (
    SELECT page_id, order_pos, line_pos, order_id, page_items.* EXCLUDE (page_id, order_pos, line_pos),
           channel, sales_associate, paid_at, ship_to_state_code, payment_status
    FROM page_items JOIN page_orders USING (page_id, order_pos)
),
latest_orders AS (
    SELECT * FROM page_orders WHERE order_id != ''
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, page_id DESC, order_pos DESC) = 1
)"""
