"""DuckDB reference SQL for the campaign queries."""

from __future__ import annotations

from cellarbook.plans.shared_sql import (
    AUDIENCE_CTES,
    CURRENT_VERSION_CTES,
    PAGE_CTES,
    TYPED_LINE_CTES,
    TYPED_ORDER_CTES,
    json_number_sql,
    json_object_sql,
)


def _divide_half_even_sql(numerator: str, denominator: str) -> str:
    return f"round_even(({numerator}) / nullif({denominator}, 0), 0)::BIGINT"


def _goal_status_sql(pct: str) -> str:
    return f"CASE WHEN {pct} >= 80 THEN 'on-track' WHEN {pct} >= 50 THEN 'warning' WHEN {pct} < 50 THEN 'behind' END"


_CAMPAIGN_DATE = "(paid_at + to_hours(utc_offset))::DATE"
_PAID_IN_WINDOW = f"payment_status = 'Paid' AND {_CAMPAIGN_DATE} >= start_date AND {_CAMPAIGN_DATE} < end_date"
_IS_OFFERED = "list_contains([coalesce(offered, '') FOR offered IN skus], sku)"

_WINDOW_ITEM_CTES = f"""{AUDIENCE_CTES},
window_items AS (
    SELECT campaign_id, order_id, line_pos, customer_id, coalesce(audience, '7') AS audience, channel, sku,
           {_CAMPAIGN_DATE} AS local_date, quantity, price_cents * quantity AS revenue_cents, item_type,
           {_IS_OFFERED} AS is_offered
    FROM current_orders JOIN current_items USING (order_id) JOIN campaigns ON {_PAID_IN_WINDOW}
    LEFT JOIN directory USING (customer_id)
),
sold AS (SELECT * EXCLUDE (item_type, is_offered) FROM window_items WHERE is_offered)"""

ACTUALS_OF_CURRENT_ORDERS = f"""{_WINDOW_ITEM_CTES},
declared AS (
    SELECT campaign_id, 'audiences' AS section, unnest(['1', '2', '3', '4', '5', '6', '7', 'POS']) AS entry
    FROM campaigns
    UNION SELECT campaign_id, 'sku', coalesce(unnest(skus), '') FROM campaigns
    UNION SELECT campaign_id, 'channel', unnest(['Inbound', 'Web', 'POS']) FROM campaigns
    UNION SELECT campaign_id, 'daily', unnest(range(start_date, end_date, INTERVAL 1 DAY))::DATE::VARCHAR FROM campaigns
    UNION SELECT campaign_id, 'totals', 'all' FROM campaigns
),
credited AS (
    SELECT *, 'audiences' AS section, audience AS entry FROM sold
    WHERE channel IN ('Web', 'Inbound') AND audience != 'POS'
    UNION ALL SELECT *, 'audiences', 'POS' FROM sold WHERE channel = 'POS'
    UNION ALL SELECT *, 'sku', sku FROM sold
    UNION ALL SELECT *, 'channel', channel FROM sold
    UNION ALL SELECT *, 'daily', local_date::VARCHAR FROM sold
    UNION ALL SELECT *, 'totals', 'all' FROM sold
),
summed AS (
    SELECT campaign_id, section, entry, count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0) AS quantity,
           count(DISTINCT order_id) FILTER (section != 'totals' OR channel IN ('Web', 'Inbound')) AS converted,
           coalesce(sum(revenue_cents), 0) AS cents, section IN ('audiences', 'totals') AS has_list
    FROM declared LEFT JOIN credited USING (campaign_id, section, entry)
    GROUP BY campaign_id, section, entry
),
tasted AS (SELECT campaign_id, sum(quantity) AS tastings FROM window_items WHERE item_type = 'Tasting' GROUP BY ALL),
listed AS (
    SELECT summed.*, CASE WHEN has_list THEN if(entry = 'POS', coalesce(tastings, 0), recip)::BIGINT END AS recipients
    FROM summed LEFT JOIN campaign_goals USING (campaign_id, section, entry) LEFT JOIN tasted USING (campaign_id)
)
SELECT campaign_id, section, entry, CASE WHEN section != 'sku' THEN orders END AS txn,
       CASE WHEN section = 'sku' THEN quantity::BIGINT END AS units, {_divide_half_even_sql("cents", "100")} AS rev,
       CASE WHEN has_list THEN coalesce({_divide_half_even_sql("cents", "orders")}, 0) / 100 END AS aov,
       {_divide_half_even_sql("converted * 10000", "recipients")} / 100 AS cvr, recipients AS recip
FROM listed
"""

AUDIENCE_DIRECTORY = f"WITH {AUDIENCE_CTES} SELECT * FROM directory"

CAMPAIGN_LINES = f"WITH {CURRENT_VERSION_CTES}, {_WINDOW_ITEM_CTES} SELECT * FROM sold"

CAMPAIGN_ACTUALS_PUBLISH = f"""
WITH {PAGE_CTES},
current_orders AS (SELECT * FROM latest_orders),
current_items AS (SELECT order_id, page_items.* FROM latest_orders JOIN page_items USING (page_id, order_pos)),
{ACTUALS_OF_CURRENT_ORDERS}
"""

DISPLAYED_SECTION_CTES = f"""
shown AS (
    SELECT campaign_id, section, snapshot_id, timezone('UTC', generated_at) AS generated_at,
           document -> section AS content
    FROM (
        SELECT *, {json_object_sql("body")} AS document,
               unnest(['audiences', 'sku', 'channel', 'daily', 'totals']) AS section
        FROM board_snapshots
    )
    WHERE json_type(document -> section) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY campaign_id, section ORDER BY generated_at DESC, snapshot_id DESC) = 1
),
shown_entries AS (
    SELECT campaign_id, section, part.key AS entry, {json_number_sql("part.value", "txn")}::BIGINT AS txn,
           {json_number_sql("part.value", "units")}::BIGINT AS units, {json_number_sql("part.value", "rev")}::BIGINT AS rev,
           {json_number_sql("part.value", "recip")}::BIGINT AS visitors, {json_number_sql("part.value", "cvr")} AS cvr,
           {json_number_sql("part.value", "aov")} AS aov
    FROM shown, json_each(content) AS part WHERE section != 'totals'
)"""

_GOAL_CTES = """
goals AS (SELECT campaign_id, section, entry, name, recip, txn AS goal_txn, rev AS goal_rev FROM campaign_goals),
total_goals AS (SELECT campaign_id, recip, goal_txn, goal_rev FROM goals WHERE section = 'totals' AND entry = 'all')"""

_SCORECARD_CTES = f"""{DISPLAYED_SECTION_CTES}, {_GOAL_CTES},
scored AS (
    SELECT * FROM goals
    LEFT JOIN (SELECT * EXCLUDE (visitors) FROM shown_entries WHERE rev IS NOT NULL) USING (campaign_id, section, entry)
    LEFT JOIN (SELECT campaign_id, section, entry, visitors FROM shown_entries) USING (campaign_id, section, entry)
)"""

_ATTAINMENT_COLUMNS = (
    f"100 * rev / nullif(goal_rev, 0) AS pct, {_goal_status_sql('pct')} AS status"
)

_KPI_SELECT = f"""
SELECT campaign_id, kpi, goal, actual, 100 * actual / nullif(goal, 0) AS pct, {_goal_status_sql("round(pct, 9)")} AS status,
       least(coalesce(pct, 0), 100) AS progress, generated_at
FROM cards"""

CAMPAIGN_DASHBOARD = f"""
WITH {DISPLAYED_SECTION_CTES},
cards AS (
    SELECT campaign_id, unnest(['txn', 'rev', 'cvr', 'aov']) AS kpi, unnest([txn, rev, cvr, aov]) AS goal,
           unnest([{", ".join(json_number_sql("content", kpi) for kpi in ("txn", "rev", "cvr", "aov"))}]) AS actual,
           generated_at
    FROM campaign_goals LEFT JOIN shown USING (campaign_id, section) WHERE section = 'totals' AND entry = 'all'
)
{_KPI_SELECT}
"""

PAGES_TO_DASHBOARD = f"""
WITH actuals AS ({CAMPAIGN_ACTUALS_PUBLISH}),
cards AS (
    SELECT campaign_id, unnest(['txn', 'rev', 'cvr', 'aov']) AS kpi, unnest([g.txn, g.rev, g.cvr, g.aov]) AS goal,
           unnest([a.txn, a.rev, a.cvr, a.aov]) AS actual,
           CASE WHEN a.txn IS NOT NULL THEN TIMESTAMP '2026-09-01 07:00:00' END AS generated_at
    FROM campaign_goals AS g LEFT JOIN actuals AS a USING (campaign_id, section, entry)
    WHERE section = 'totals' AND entry = 'all'
)
{_KPI_SELECT}
"""

AUDIENCE_SCORECARD = f"""
WITH {_SCORECARD_CTES},
summed AS (
    SELECT campaign_id, sum(coalesce(txn, 0))::BIGINT AS txn, sum(rev)::BIGINT AS rev,
           sum(if(entry = 'POS', 0, coalesce(txn, 0))) AS list_txn
    FROM scored WHERE section = 'audiences' AND rev IS NOT NULL GROUP BY campaign_id
)
SELECT *, {_ATTAINMENT_COLUMNS} FROM (
    SELECT campaign_id, entry, if(entry = 'POS', visitors, recip) AS recip, txn, rev, cvr, aov, goal_txn, goal_rev
    FROM scored WHERE section = 'audiences'
    UNION ALL
    SELECT campaign_id, 'TOTAL', recip, txn, rev, 100 * list_txn / nullif(recip, 0), rev / nullif(txn, 0),
           goal_txn, goal_rev
    FROM total_goals LEFT JOIN summed USING (campaign_id)
)
"""

SKU_SCORECARD = f"""
WITH {_SCORECARD_CTES}
SELECT *, {_ATTAINMENT_COLUMNS} FROM (
    SELECT campaign_id, entry, name, units, rev, goal_rev FROM scored WHERE section = 'sku'
    UNION ALL
    SELECT campaign_id, 'TOTAL', 'TOTAL', NULL, sum(rev)::BIGINT, sum(goal_rev)::BIGINT
    FROM scored WHERE section = 'sku' GROUP BY campaign_id
)
"""

CHANNEL_SCORECARD = f"""
WITH {_SCORECARD_CTES},
summed AS (
    SELECT campaign_id, sum(coalesce(txn, 0))::BIGINT AS txn, sum(rev)::BIGINT AS rev
    FROM scored WHERE section = 'channel' AND rev IS NOT NULL GROUP BY campaign_id
)
SELECT *, {_ATTAINMENT_COLUMNS} FROM (
    SELECT campaign_id, entry, txn, rev, goal_txn, goal_rev FROM scored WHERE section = 'channel'
    UNION ALL
    SELECT campaign_id, 'TOTAL', txn, rev, goal_txn, goal_rev FROM total_goals LEFT JOIN summed USING (campaign_id)
)
"""

DAILY_PACE = f"""
WITH {DISPLAYED_SECTION_CTES}, {_GOAL_CTES}
SELECT *, CASE WHEN rev >= pace THEN 'at pace' WHEN rev > 0 THEN 'below' ELSE 'empty' END AS status
FROM (
    SELECT days.campaign_id, local_date, coalesce(note, '') AS note, coalesce(txn, 0) AS txn, coalesce(rev, 0) AS rev,
           round(goal_rev / count(*) OVER (PARTITION BY days.campaign_id))::BIGINT AS pace
    FROM campaign_days AS days JOIN total_goals USING (campaign_id)
    LEFT JOIN shown_entries AS part
        ON part.campaign_id = days.campaign_id AND section = 'daily' AND entry = local_date::VARCHAR
)
"""

EXPORTED_CAMPAIGN_LINE_CTES = f"""{TYPED_LINE_CTES},
sold AS (
    SELECT campaign_id, order_id, channel, sku, paid_at, {_CAMPAIGN_DATE} AS local_date, quantity,
           price_cents * quantity AS cents
    FROM typed_lines JOIN campaigns ON {_PAID_IN_WINDOW} WHERE {_IS_OFFERED}
)"""

CAMPAIGN_GOAL_TRACKER = f"""
WITH {EXPORTED_CAMPAIGN_LINE_CTES}, {_GOAL_CTES},
days AS (
    SELECT campaign_id, local_date, goal_rev, count(DISTINCT order_id) AS txn,
           coalesce(sum(cents), 0)::BIGINT AS revenue_cents
    FROM campaign_days JOIN campaigns USING (campaign_id) JOIN total_goals USING (campaign_id)
    LEFT JOIN sold USING (campaign_id, local_date)
    GROUP BY ALL
)
SELECT *, 100 * running_cents / nullif(due_cents, 0) AS pct, {_goal_status_sql("round(pct, 9)")} AS status
FROM (
    SELECT campaign_id, local_date, txn, revenue_cents, (sum(revenue_cents) OVER so_far)::BIGINT AS running_cents,
           100 * goal_rev * row_number() OVER so_far / count(*) OVER (PARTITION BY campaign_id) AS due_cents
    FROM days WINDOW so_far AS (PARTITION BY campaign_id ORDER BY local_date)
)
"""

CAMPAIGN_AUDIENCE_SKU_MIX = f"""
WITH {TYPED_ORDER_CTES}, {EXPORTED_CAMPAIGN_LINE_CTES}, {AUDIENCE_CTES},
order_customers AS (SELECT order_id, max(customer_id) AS customer_id FROM typed_orders GROUP BY order_id),
mix AS (
    SELECT campaign_id, coalesce(audience, '7') AS audience, sku, count(DISTINCT order_id) AS txn,
           count(DISTINCT nullif(customer_id, '')) AS buyers, sum(quantity)::BIGINT AS units,
           sum(cents)::BIGINT AS revenue_cents
    FROM sold JOIN order_customers USING (order_id) LEFT JOIN directory USING (customer_id)
    WHERE channel IN ('Web', 'Inbound') GROUP BY ALL
)
SELECT *, coalesce(100 * revenue_cents / nullif(sum(revenue_cents) OVER (PARTITION BY campaign_id, audience), 0), 0)
          AS revenue_pct
FROM mix
"""
