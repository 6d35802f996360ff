"""DuckDB reference SQL for the shipping rate and subsidy queries."""

from __future__ import annotations

from cellarbook.plans.shared_sql import (
    ORDER_FACT_CTES,
    IN_CURRENT_PERIOD,
    IN_PRIOR_PERIOD,
    PAID_MONTH,
)

MODAL_RATE_CARD_CTES = f"""{ORDER_FACT_CTES},
charges AS (
    SELECT 'state' AS grain, season, bucket, state, shipping_cents, count(*) AS orders FROM full_freight GROUP BY ALL
    UNION ALL SELECT 'bucket', season, bucket, 'all', shipping_cents, count(*) FROM full_freight GROUP BY ALL
    UNION ALL SELECT 'season', season, 'all', 'all', shipping_cents, count(*) FROM full_freight GROUP BY ALL
    UNION ALL SELECT 'overall', 'all', 'all', 'all', shipping_cents, count(*) FROM full_freight GROUP BY ALL
),
card AS (
    SELECT grain, season, bucket, state, first(shipping_cents ORDER BY orders DESC, shipping_cents) AS rate_cents,
           sum(orders)::BIGINT AS order_count
    FROM charges GROUP BY grain, season, bucket, state HAVING grain != 'state' OR order_count >= 4
)"""


def priced(orders_table: str) -> str:
    """Return the `priced` CTE, which joins `orders_table` to the rate card from `MODAL_RATE_CARD_CTES`."""
    return f"""
    priced AS (
        SELECT o.*,
               coalesce(fine.rate_cents, sized.rate_cents, seasonal.rate_cents, broad.rate_cents) AS expected_cents,
               coalesce(fine.grain, sized.grain, seasonal.grain, broad.grain) AS rate_grain,
               greatest(expected_cents - shipping_cents, 0) AS subsidy_cents,
               CASE WHEN shipping_cents <= 0 THEN 'free ($0)' WHEN shipping_cents <= 150 THEN '$1 promo'
                    WHEN subsidy_cents > 50 THEN 'partial discount' ELSE 'full freight' END AS band
        FROM {orders_table} AS o JOIN card AS broad ON broad.grain = 'overall'
        LEFT JOIN card AS seasonal ON seasonal.grain = 'season' AND seasonal.season = o.season
        LEFT JOIN card AS sized ON sized.grain = 'bucket' AND sized.season = o.season AND sized.bucket = o.bucket
        LEFT JOIN card AS fine
            ON fine.grain = 'state' AND fine.season = o.season AND fine.bucket = o.bucket AND fine.state = o.state
    )"""


AMOUNT_AGGREGATES = """coalesce(sum(expected_cents), 0)::BIGINT AS expected_cents,
    coalesce(sum(shipping_cents), 0)::BIGINT AS collected_cents,
    coalesce(sum(subsidy_cents), 0)::BIGINT AS subsidy_cents"""

_SUMMARY_AGGREGATES = f"""count(*) AS order_count, coalesce(sum(bottles), 0)::BIGINT AS bottles,
    coalesce(sum(wine_revenue_cents), 0)::BIGINT AS wine_revenue_cents, {AMOUNT_AGGREGATES}"""

_SUMMARY_CTES = f"""{MODAL_RATE_CARD_CTES}, {priced("shipped")},
periods AS (SELECT if({IN_CURRENT_PERIOD}, 'current', 'prior') AS period, * FROM priced WHERE {IN_CURRENT_PERIOD} OR {IN_PRIOR_PERIOD}),
summary AS (
    SELECT *, if(expected_cents = 0, 0, 100 * collected_cents / expected_cents) AS recovery_pct,
           if(order_count = 0, 0, subsidy_cents / order_count) AS per_order_cents,
           if(bottles = 0, 0, subsidy_cents / bottles) AS per_bottle_cents
    FROM (
        SELECT period, 'band' AS section, band AS entry, {_SUMMARY_AGGREGATES} FROM periods GROUP BY ALL
        UNION ALL SELECT period, 'channel', channel, {_SUMMARY_AGGREGATES} FROM periods GROUP BY ALL
        UNION ALL SELECT 'current', 'total', 'all', {_SUMMARY_AGGREGATES} FROM periods WHERE period = 'current'
        UNION ALL SELECT 'prior', 'total', 'all', {_SUMMARY_AGGREGATES} FROM periods WHERE period = 'prior'
    )
    WHERE EXISTS (FROM card)
)"""

SHIPPING_SUBSIDY_REPORT = f"WITH {_SUMMARY_CTES} SELECT * FROM summary"

MODAL_RATE_CARD = f"WITH {MODAL_RATE_CARD_CTES} SELECT * FROM card"

RATE_CARD_BY_SEASON = f"""
WITH {MODAL_RATE_CARD_CTES},
sizes AS (SELECT unnest(['1-3', '4-6', '7-11', '12-14', '15-23', '24+']) AS bucket)
SELECT bucket, winter.rate_cents AS winter_cents, summer.rate_cents AS summer_cents,
       coalesce(winter.order_count, 0) AS winter_orders, coalesce(summer.order_count, 0) AS summer_orders
FROM sizes
LEFT JOIN (FROM card WHERE grain = 'bucket' AND season = 'winter') AS winter USING (bucket)
LEFT JOIN (FROM card WHERE grain = 'bucket' AND season = 'summer') AS summer USING (bucket)
"""

RATE_STABILITY = f"""
WITH {ORDER_FACT_CTES},
probe AS (
    SELECT CASE WHEN year(paid_at) = 2025 THEN shipping_cents END AS earlier,
           CASE WHEN year(paid_at) = 2026 THEN shipping_cents END AS later
    FROM full_freight WHERE season = 'summer' AND bottles BETWEEN 1 AND 11
)
SELECT count(earlier) AS prior_orders, count(later) AS current_orders, median(earlier) AS prior_median_cents,
       median(later) AS current_median_cents, avg(earlier) AS prior_mean_cents, avg(later) AS current_mean_cents,
       100 * (current_median_cents - prior_median_cents) / prior_median_cents AS drift_pct,
       abs(drift_pct) < 10 AS is_stable
FROM probe
"""

RATE_DRIFT_BY_CELL = f"""
WITH {ORDER_FACT_CTES},
charges AS (
    SELECT season, bucket, state, year(paid_at) AS paid_year, shipping_cents, count(*) AS orders
    FROM full_freight GROUP BY ALL
),
cells AS (
    SELECT season, bucket, state, paid_year, sum(orders)::BIGINT AS order_count,
           first(shipping_cents ORDER BY orders DESC, shipping_cents) AS rate
    FROM charges GROUP BY season, bucket, state, paid_year HAVING order_count >= 4
)
SELECT season, bucket, state, earlier.order_count AS prior_orders, later.order_count AS current_orders,
       earlier.rate AS prior_cents, later.rate AS current_cents,
       100 * (later.rate - earlier.rate) / earlier.rate AS drift_pct,
       10 * abs(later.rate - earlier.rate) < earlier.rate AS is_stable
FROM cells AS earlier JOIN cells AS later USING (season, bucket, state)
WHERE earlier.paid_year = 2025 AND later.paid_year = 2026
"""

ORDER_SUBSIDY_BANDS = f"""
WITH {MODAL_RATE_CARD_CTES}, {priced("shipped")}
SELECT order_id, season, bucket, state, shipping_cents, expected_cents, rate_grain, subsidy_cents, band FROM priced
"""

SUBSIDY_YEAR_OVER_YEAR = f"""
WITH {_SUMMARY_CTES},
metrics AS (
    SELECT period,
           unnest(['order_count', 'expected_cents', 'collected_cents', 'subsidy_cents',
                   'per_order_cents', 'recovery_pct'])
               AS metric,
           unnest([order_count, expected_cents, collected_cents, subsidy_cents,
                   per_order_cents, recovery_pct]) AS figure
    FROM summary WHERE section = 'total'
)
SELECT metric, earlier.figure AS prior_value, later.figure AS current_value, current_value - prior_value AS delta,
       100 * delta / nullif(prior_value, 0) AS change_pct, current_value / nullif(prior_value, 0) AS ratio
FROM metrics AS earlier JOIN metrics AS later USING (metric) WHERE earlier.period = 'prior' AND later.period = 'current'
"""

SUBSIDY_MONTHLY_LEDGER = f"""
WITH {MODAL_RATE_CARD_CTES}, {priced("shipped")},
months AS (SELECT {PAID_MONTH} AS paid_month, * FROM priced WHERE paid_at IS NOT NULL),
ledger AS (
    SELECT 'state' AS grain, paid_month, channel, state, count(*) AS order_count, {AMOUNT_AGGREGATES} FROM months GROUP BY ALL
    UNION ALL SELECT 'channel', paid_month, channel, 'all', count(*), {AMOUNT_AGGREGATES} FROM months GROUP BY ALL
    UNION ALL SELECT 'month', paid_month, 'all', 'all', count(*), {AMOUNT_AGGREGATES} FROM months GROUP BY ALL
)
SELECT *, 100 * collected_cents / expected_cents AS recovery_pct,
       (sum(subsidy_cents) OVER (PARTITION BY grain, channel, state, year(paid_month) ORDER BY paid_month))::BIGINT
           AS year_to_date_cents
FROM ledger
"""

RATE_CARD_FIT = f"""
WITH {MODAL_RATE_CARD_CTES}, {priced("shipped")},
gaps AS (SELECT *, CASE WHEN shipping_cents >= 200 THEN shipping_cents - expected_cents END AS gap FROM priced)
SELECT rate_grain, count(*) AS order_count, sum(subsidy_cents)::BIGINT AS subsidy_cents,
       count(gap) AS full_freight_orders, 100 * avg((gap = 0)::INT) AS at_rate_pct,
       100 * avg((gap > 0)::INT) AS above_rate_pct, avg(abs(gap)) AS mean_gap_cents
FROM gaps GROUP BY rate_grain
"""
