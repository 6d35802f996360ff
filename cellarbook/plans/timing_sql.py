"""DuckDB SQL equivalents of the send-time queries."""

from __future__ import annotations

from cellarbook.plans.shared_sql import (
    AUDIENCE_CTES,
    ORDER_FACT_CTES,
    IN_RECENT_PERIOD,
    LOCAL_TIME,
    TYPED_ORDER_CTES,
    strip_whitespace_sql,
)

_TIME_ZONE_CTES = f"""
placed AS (SELECT * FROM typed_orders WHERE payment_status = 'Paid' AND paid_at IS NOT NULL),
zoned AS (
    SELECT placed.*, utc_offset FROM placed LEFT JOIN state_zones ON state_code = upper(state)
    WHERE channel IN ('Web', 'Inbound')
),
zone_counts AS (SELECT utc_offset, count(*) AS orders FROM zoned WHERE {strip_whitespace_sql("state")} != '' GROUP BY utc_offset),
reach AS (
    SELECT send_hour::INT AS send_hour,
           coalesce(sum(orders) FILTER (arrival BETWEEN 8 AND 20), 0)::BIGINT AS reached_orders,
           coalesce(100 * reached_orders / sum(orders), 0) AS reach_pct, NOT reach_pct > 99.9 AS flagged,
           coalesce(string_agg(utc_offset || ':' || arrival, ',' ORDER BY utc_offset), '') AS zone_hours
    FROM (
        SELECT *, (send_hour + utc_offset + 7 + 48) % 24 AS arrival
        FROM range(24) AS hours (send_hour) LEFT JOIN zone_counts ON utc_offset IS NOT NULL
    )
    GROUP BY send_hour
)"""

_HOUR_PROFILE_CTES = f"""{ORDER_FACT_CTES},
own AS (
    SELECT *, hour({LOCAL_TIME}) AS local_hour, dayname({LOCAL_TIME}) = 'Wednesday' AS on_weekday
    FROM facts WHERE paid_at IS NOT NULL AND channel IN ('Web', 'Inbound')
),
segmented AS (
    SELECT 'all' AS segment, * FROM own
    UNION ALL SELECT 'web', * FROM own WHERE channel = 'Web'
    UNION ALL SELECT 'inbound', * FROM own WHERE channel = 'Inbound'
    UNION ALL SELECT 'recent', * FROM own WHERE {IN_RECENT_PERIOD}
    UNION ALL SELECT 'weekday', * FROM own WHERE on_weekday
    UNION ALL SELECT 'weekday_web', * FROM own WHERE on_weekday AND channel = 'Web'
),
profile AS (
    SELECT segment, local_hour::INT AS local_hour, count(order_id) AS order_count,
           coalesce(sum(wine_revenue_cents), 0)::BIGINT AS wine_revenue_cents
    FROM (SELECT segment, unnest(range(24)) AS local_hour FROM (SELECT DISTINCT segment FROM segmented))
    LEFT JOIN segmented USING (segment, local_hour)
    GROUP BY ALL
)"""

SEND_TIME_REPORT = f"""
WITH {_HOUR_PROFILE_CTES}, {_TIME_ZONE_CTES},
blocks AS (
    SELECT opening.segment, opening.local_hour AS start_hour, sum(inside.order_count) AS block_orders
    FROM profile AS opening JOIN profile AS inside
        ON inside.segment = opening.segment AND inside.local_hour - opening.local_hour BETWEEN 0 AND 2
    WHERE opening.local_hour <= 21 GROUP BY ALL
),
best AS (SELECT DISTINCT ON (segment) * FROM blocks ORDER BY segment, block_orders DESC, start_hour),
days AS (
    SELECT segment, sum(order_count)::BIGINT AS order_count,
           array_to_string(list(local_hour ORDER BY order_count DESC, local_hour)[1:4], ',') AS peak_hours
    FROM profile GROUP BY segment
)
SELECT segment, order_count, start_hour, start_hour + 3 AS end_hour, 100 * block_orders / order_count AS window_pct,
       peak_hours, reach_pct
FROM days JOIN best USING (segment) JOIN reach ON send_hour = start_hour
"""

_CHANNEL_MIX_AGGREGATES = f"""count(*) AS order_count, count(*) FILTER (channel IN ('Web', 'Inbound')) AS self_serve_orders,
    min({LOCAL_TIME}::DATE) AS first_date, max({LOCAL_TIME}::DATE) AS last_date"""

CHANNEL_MIX = f"""
WITH {TYPED_ORDER_CTES}, {_TIME_ZONE_CTES}
SELECT 'channel' AS grain, channel, {_CHANNEL_MIX_AGGREGATES} FROM placed GROUP BY channel
UNION ALL SELECT 'total', 'all', {_CHANNEL_MIX_AGGREGATES} FROM placed
"""

HOUR_PROFILE = f"""
WITH {_HOUR_PROFILE_CTES}
SELECT *, 100 * order_count / sum(order_count) OVER day AS order_pct,
       coalesce(100 * wine_revenue_cents / nullif(sum(wine_revenue_cents) OVER day, 0), 0) AS revenue_pct,
       row_number() OVER (day ORDER BY order_count DESC, local_hour) <= 4 AS is_peak
FROM profile WINDOW day AS (PARTITION BY segment)
"""

ZONE_SHARE = f"""
WITH {TYPED_ORDER_CTES}, {_TIME_ZONE_CTES}
SELECT utc_offset, zone_name, orders AS order_count, 100 * orders / sum(orders) OVER () AS order_pct,
       (SELECT coalesce(max(orders), 0) FROM zone_counts WHERE utc_offset IS NULL) AS unmapped_orders
FROM zone_counts JOIN (SELECT utc_offset, min(zone_name) AS zone_name FROM state_zones GROUP BY ALL) USING (utc_offset)
"""

QUIET_HOURS_REACH = f"WITH {TYPED_ORDER_CTES}, {_TIME_ZONE_CTES} SELECT * FROM reach WHERE send_hour BETWEEN 6 AND 20"

SEND_WINDOW_BY_ZONE = f"""
WITH {TYPED_ORDER_CTES}, {_TIME_ZONE_CTES},
tried AS (
    SELECT utc_offset, paid_at + to_hours(utc_offset) AS local_time, unnest(range(8, 19))::INT AS start_hour
    FROM zoned WHERE channel = 'Web' AND utc_offset IS NOT NULL
),
blocks AS (
    SELECT utc_offset, (isodow(local_time) - 1)::INT AS local_weekday, count(*) AS order_count, start_hour,
           count(*) FILTER (hour(local_time) - start_hour BETWEEN 0 AND 2) AS window_orders
    FROM tried GROUP BY utc_offset, local_weekday, start_hour
)
SELECT DISTINCT ON (utc_offset, local_weekday) *, 100 * window_orders / order_count AS window_pct,
       (start_hour - utc_offset - 7 + 48) % 24 AS shop_hour
FROM blocks ORDER BY utc_offset, local_weekday, window_orders DESC, start_hour
"""

CUSTOMER_SEND_SCHEDULE = f"""
WITH {TYPED_ORDER_CTES}, {_TIME_ZONE_CTES}, {AUDIENCE_CTES},
customers AS (
    SELECT customer_id, first(utc_offset ORDER BY paid_at DESC, utc_offset) AS home_offset
    FROM zoned WHERE customer_id != '' AND utc_offset IS NOT NULL GROUP BY customer_id
),
evidence AS (
    SELECT customer_id, home_offset, hour(paid_at + to_hours(home_offset)) AS local_hour
    FROM customers JOIN zoned USING (customer_id) WHERE channel = 'Web' AND local_hour BETWEEN 8 AND 20
),
habits AS (
    SELECT customer_id, sum(orders)::BIGINT AS seen, first(local_hour ORDER BY orders DESC, local_hour) AS own_hour
    FROM (SELECT customer_id, local_hour, count(*) AS orders FROM evidence GROUP BY ALL) GROUP BY customer_id
),
zone_habits AS (
    SELECT home_offset, first(local_hour ORDER BY orders DESC, local_hour) AS zone_hour
    FROM (SELECT home_offset, local_hour, count(*) AS orders FROM evidence GROUP BY ALL) GROUP BY home_offset
)
SELECT customer_id, coalesce(audience, '7') AS audience, home_offset AS utc_offset,
       coalesce(seen, 0) AS evidence_orders,
       if(seen >= 4, own_hour, coalesce(zone_hour, 8))::INT AS send_hour, if(seen >= 4, 'customer', 'zone') AS basis
FROM customers LEFT JOIN habits USING (customer_id) LEFT JOIN zone_habits USING (home_offset)
LEFT JOIN directory USING (customer_id)
"""
