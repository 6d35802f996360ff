"""DuckDB reference SQL for each streaming job's output after all input has been processed."""

from __future__ import annotations

from cellarbook.plans.campaigns_sql import (
    ACTUALS_OF_CURRENT_ORDERS,
    CAMPAIGN_ACTUALS_PUBLISH,
    DISPLAYED_SECTION_CTES,
)
from cellarbook.plans.shared_sql import (
    BUCKET,
    CURRENT_VERSION_CTES,
    ORDER_FACT_CTES,
    LOCAL_TIME,
    PAGE_CTES,
    SEASON,
    TYPED_LINE_CTES,
    TYPED_ORDER_CTES,
    is_wine,
    json_number_sql,
    strip_whitespace_sql,
)
from cellarbook.plans.subsidy_sql import AMOUNT_AGGREGATES, MODAL_RATE_CARD_CTES, priced

CAMPAIGN_ACTUALS_LIVE = f"WITH {CURRENT_VERSION_CTES}, {ACTUALS_OF_CURRENT_ORDERS}"

PAGES_TO_LIVE_ACTUALS = CAMPAIGN_ACTUALS_PUBLISH

STREAM_PAGE_INGEST = f"""
WITH {PAGE_CTES}
SELECT page_id,
       CASE WHEN document IS NOT NULL THEN 'loaded'
            WHEN http_status = 200 THEN 'bad_body' ELSE 'http_error' END AS outcome,
       count(order_pos) AS order_count, coalesce(sum(line_count), 0)::BIGINT AS line_count,
       coalesce(sum(total_cents), 0)::BIGINT AS total_cents
FROM landed_pages LEFT JOIN page_orders USING (page_id) GROUP BY ALL
"""

STREAM_LOAD_ALARM = f"""
WITH {PAGE_CTES}
SELECT fetched_at::DATE AS fetch_date, count(*) AS order_count, sum(line_count)::BIGINT AS line_count,
       count(*) FILTER (ship_to_state_code != '') AS with_state, count(*) FILTER (shipping_cents > 0) AS with_shipping,
       with_shipping = 0 AS warning
FROM page_orders GROUP BY fetch_date
"""

STREAM_DASHBOARD_SECTIONS = f"""
WITH {DISPLAYED_SECTION_CTES},
revenues AS (SELECT campaign_id, section, sum(rev) AS summed FROM shown_entries GROUP BY ALL)
SELECT campaign_id, section, snapshot_id, generated_at, list_unique(json_keys(content))::INT AS entry_count,
       if(section = 'totals', {json_number_sql("content", "rev")}, summed)::BIGINT AS rev
FROM shown LEFT JOIN revenues USING (campaign_id, section)
"""

STREAM_PAID_REVERSALS = f"""
WITH {CURRENT_VERSION_CTES},
reversals AS (
    SELECT version_id, order_id, seen_at, payment_status, lag(version_id) OVER history AS paid_version_id
    FROM versions WINDOW history AS (PARTITION BY order_id ORDER BY version_id)
    QUALIFY payment_status != 'Paid' AND lag(payment_status) OVER history = 'Paid'
),
worth AS (SELECT version_id AS paid_version_id, sum(price_cents * quantity) AS cents FROM version_items GROUP BY ALL)
SELECT reversals.*, coalesce(cents, 0)::BIGINT AS lost_cents FROM reversals LEFT JOIN worth USING (paid_version_id)
"""

STREAM_SUBSIDY_METER = f"""
WITH {CURRENT_VERSION_CTES}, {MODAL_RATE_CARD_CTES},
own_wine AS (SELECT order_id, sum(quantity) AS units FROM current_items WHERE {is_wine("product_title")} GROUP BY ALL),
arrived AS (
    SELECT paid_at, state, shipping_cents, coalesce(units, 0) AS bottles, {BUCKET} AS bucket, {SEASON} AS season
    FROM current_orders LEFT JOIN own_wine USING (order_id)
    WHERE payment_status = 'Paid' AND paid_at IS NOT NULL AND {strip_whitespace_sql("state")} != ''
),
{priced("arrived")}
SELECT paid_at::DATE AS paid_date, count(*) AS order_count, {AMOUNT_AGGREGATES} FROM priced GROUP BY paid_date
"""

STREAM_ORDER_FACTS = f"""
WITH {ORDER_FACT_CTES}
SELECT order_id, count(*) AS order_rows, bool_or(is_shipped) AS is_shipped, bottles, wine_revenue_cents, is_case
FROM facts GROUP BY ALL
"""

STREAM_MAGNUM_SALES = f"""
WITH {TYPED_LINE_CTES}
SELECT {LOCAL_TIME}::DATE AS local_date, effective_vintage AS vintage, sum(quantity)::BIGINT AS units,
       sum(price_total_cents)::BIGINT AS revenue_cents, count(DISTINCT order_id) AS order_count
FROM paid_wine WHERE is_magnum AND paid_at IS NOT NULL GROUP BY ALL
"""

STREAM_ORDER_VELOCITY = f"""
WITH {TYPED_ORDER_CTES}
SELECT window_start, count(*) AS order_count, count(*) FILTER (channel = 'Web') AS web_orders,
       sum(total_cents)::BIGINT AS total_cents
FROM (
    SELECT date_trunc('hour', paid_at) - to_hours(unnest([0, 1, 2])) AS window_start, channel, total_cents
    FROM typed_orders WHERE payment_status = 'Paid' AND paid_at IS NOT NULL AND channel IN ('Web', 'Inbound')
)
GROUP BY window_start
"""
