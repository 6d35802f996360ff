"""DuckDB reference SQL for the promotion queries."""

from __future__ import annotations

from cellarbook.plans.baskets_sql import top_discount_codes_sql
from cellarbook.plans.ingest_sql import IN_EXPORTED_HISTORY
from cellarbook.plans.shared_sql import (
    AUDIENCE_CTES,
    BUCKET,
    ORDER_FACT_CTES,
    IN_CURRENT_PERIOD,
    IN_PRE_PROMO_PERIOD,
    IN_PRIOR_PERIOD,
    PAGE_CTES,
    PAID_MONTH,
    SEASON,
    is_wine,
    strip_whitespace_sql,
)
from cellarbook.plans.subsidy_sql import MODAL_RATE_CARD_CTES, priced

_COHORT_AGGREGATES = """count(*) FILTER (is_now) AS shipped_orders, count(*) FILTER (is_now AND is_case) AS case_orders,
    count(*) FILTER (is_now AND got_promo) AS promo_orders,
    coalesce(sum(wine_revenue_cents) FILTER (is_now AND got_promo), 0)::BIGINT AS promo_revenue_cents,
    coalesce(sum(bottles) FILTER (is_now AND got_promo), 0)::BIGINT AS promo_bottles"""

_REVENUE_AGGREGATES = """coalesce(sum(wine_revenue_cents) FILTER (is_case AND is_now), 0)::BIGINT AS case_now_cents,
    coalesce(sum(wine_revenue_cents) FILTER (is_case AND NOT is_now), 0)::BIGINT AS case_prior_cents,
    coalesce(sum(wine_revenue_cents) FILTER (NOT is_case AND is_now), 0)::BIGINT AS control_now_cents,
    coalesce(sum(wine_revenue_cents) FILTER (NOT is_case AND NOT is_now), 0)::BIGINT AS control_prior_cents,
    control_now_cents / nullif(control_prior_cents, 0) AS growth, growth * case_prior_cents AS counterfactual_cents,
    case_now_cents - counterfactual_cents AS incremental_cents"""

_FORGONE_AGGREGATES = """CASE WHEN EXISTS (FROM rate_table) THEN coalesce(sum(forgone) FILTER (is_now AND got_promo), 0) END
    AS forgone_cents"""

COMPARED_ORDER_CTES = f"""{ORDER_FACT_CTES},
compared AS (SELECT *, {IN_CURRENT_PERIOD} AS is_now FROM shipped WHERE {IN_CURRENT_PERIOD} OR {IN_PRIOR_PERIOD})"""

_PROMOTION_CTES = f"""{COMPARED_ORDER_CTES},
evidence AS (
    SELECT *, count(*) FILTER (month(paid_at) IN (6, 7, 8)) OVER () >= 30 AS season_matched
    FROM shipped WHERE is_case AND shipping_cents > 150 AND {IN_PRE_PROMO_PERIOD}
),
chosen AS (SELECT * FROM evidence WHERE month(paid_at) IN (6, 7, 8) OR NOT season_matched),
rate_table AS (
    SELECT 'state' AS grain, bucket, state, median(shipping_cents) AS rate_cents,
           count(*) AS order_count, season_matched
    FROM chosen GROUP BY ALL HAVING count(*) >= 5
    UNION ALL SELECT 'bucket', bucket, 'all', median(shipping_cents), count(*), season_matched FROM chosen GROUP BY ALL
    UNION ALL SELECT 'national', 'all', 'all', median(shipping_cents), count(*), season_matched FROM chosen GROUP BY ALL
),
priced AS (
    SELECT compared.*, coalesce(fine.rate_cents, sized.rate_cents, broad.rate_cents) AS rate,
           coalesce(fine.grain, sized.grain, broad.grain) AS rate_grain,
           if(rate < shipping_cents, 0, rate - shipping_cents) AS forgone
    FROM compared
    LEFT JOIN rate_table AS fine
        ON fine.grain = 'state' AND fine.bucket = compared.bucket AND fine.state = compared.state
    LEFT JOIN rate_table AS sized ON sized.grain = 'bucket' AND sized.bucket = compared.bucket
    LEFT JOIN rate_table AS broad ON broad.grain = 'national'
),
balance AS (SELECT {_COHORT_AGGREGATES}, {_FORGONE_AGGREGATES}, {_REVENUE_AGGREGATES} FROM priced),
seasons AS (
    SELECT count(*) FILTER (season = 'summer') AS air_orders, count(*) FILTER (season = 'winter') AS ground_orders,
           avg(shipping_cents) FILTER (season = 'summer') AS air_mean_cents,
           avg(shipping_cents) FILTER (season = 'winter') AS ground_mean_cents,
           coalesce(median(shipping_cents) FILTER (season = 'summer'),
                    (SELECT rate_cents FROM rate_table WHERE grain = 'national')) AS air_median_cents,
           coalesce(median(shipping_cents) FILTER (season = 'winter'),
                    (SELECT rate_cents FROM rate_table WHERE grain = 'national')) AS ground_median_cents
    FROM evidence
)"""

_ROI_QUERY_BODY = f"""{_PROMOTION_CTES}
SELECT shipped_orders, case_orders, promo_orders, promo_revenue_cents, promo_bottles, forgone_cents, growth,
       incremental_cents, 0.7 * incremental_cents AS profit_cents, profit_cents - forgone_cents AS net_cents,
       net_cents > 0 AS worth_it, nullif(forgone_cents, 0) / 0.7 AS break_even_cents,
       incremental_cents / nullif(forgone_cents, 0) AS revenue_return,
       profit_cents / nullif(forgone_cents, 0) AS profit_return
FROM balance
"""

PROMO_ROI_REPORT = f"WITH {_ROI_QUERY_BODY}"

PAGES_TO_PROMO_VERDICT = f"""
WITH {PAGE_CTES},
export_orders AS (
    SELECT order_id, customer_id, channel, payment_status, discount_codes, ship_to_state_code,
           paid_at::VARCHAR AS order_paid_date, (total_cents * 0.01)::VARCHAR AS total,
           (sub_total_cents * 0.01)::VARCHAR AS sub_total, (shipping_cents * 0.01)::VARCHAR AS shipping_total,
           item_qty::VARCHAR AS item_qty
    FROM page_orders WHERE {IN_EXPORTED_HISTORY}
),
export_lines AS (
    SELECT order_id, line_item_id, sku, product_title, item_type, vintage, bottle_format, channel, payment_status,
           paid_at::VARCHAR AS order_paid_date, quantity::VARCHAR AS quantity, (price_cents * 0.01)::VARCHAR AS price,
           (price_total_cents * 0.01)::VARCHAR AS price_total, (original_total_cents * 0.01)::VARCHAR AS original_total
    FROM page_lines WHERE {IN_EXPORTED_HISTORY}
),
{_ROI_QUERY_BODY}
"""

PROMO_COHORT_FUNNEL = f"""
WITH {COMPARED_ORDER_CTES}
SELECT grain, channel, shipped_orders, case_orders, promo_orders,
       100 * case_orders / greatest(shipped_orders, 1) AS case_pct,
       100 * promo_orders / greatest(case_orders, 1) AS promo_pct, promo_revenue_cents, promo_bottles
FROM (
    SELECT 'channel' AS grain, channel, {_COHORT_AGGREGATES} FROM compared WHERE is_now GROUP BY channel
    UNION ALL SELECT 'total', 'all', {_COHORT_AGGREGATES} FROM compared
)
"""

PROMO_DISCOUNT_CODES = f"WITH {COMPARED_ORDER_CTES} {top_discount_codes_sql('compared WHERE is_now AND got_promo')}"

MEDIAN_RATE_TABLE = f"WITH {_PROMOTION_CTES} SELECT * FROM rate_table"

PROMO_ORDER_FORGONE = f"""
WITH {_PROMOTION_CTES}
SELECT order_id, state, bottles, shipping_cents, rate AS rate_cents, rate_grain, forgone AS forgone_cents
FROM priced WHERE is_now AND got_promo
"""

PROMO_FORGONE_BY_CHANNEL = f"""
WITH {_PROMOTION_CTES}
SELECT *, forgone_cents / greatest(promo_orders, 1) AS mean_forgone_cents
FROM (
    SELECT channel, count(*) FILTER (got_promo) AS promo_orders, sum(rate * got_promo::INT) AS standard_cents,
           sum(shipping_cents * got_promo::INT)::BIGINT AS collected_cents, {_FORGONE_AGGREGATES}
    FROM priced WHERE is_now GROUP BY channel
)
"""

PROMO_INCREMENTALITY = f"""
WITH {COMPARED_ORDER_CTES}
SELECT {_REVENUE_AGGREGATES}, count(*) FILTER (is_case AND is_now) AS case_orders_now,
       count(*) FILTER (is_case AND NOT is_now) AS case_orders_prior,
       count(*) FILTER (NOT is_case AND is_now)
           / nullif(count(*) FILTER (NOT is_case AND NOT is_now), 0) AS order_growth,
       case_orders_now - case_orders_prior * order_growth AS incremental_orders,
       coalesce(avg(wine_revenue_cents) FILTER (is_case AND is_now), 0) AS aov_now_cents,
       coalesce(avg(wine_revenue_cents) FILTER (is_case AND NOT is_now), 0) AS aov_prior_cents,
       coalesce(avg(bottles) FILTER (is_case AND is_now), 0) AS bottles_now,
       coalesce(avg(bottles) FILTER (is_case AND NOT is_now), 0) AS bottles_prior
FROM compared
"""

SEASONAL_SHIPPING_PREMIUM = f"""
WITH {_PROMOTION_CTES} SELECT *, air_median_cents - ground_median_cents AS premium_cents FROM seasons
"""

GROUND_SUBSIDY_PROJECTION = f"""
WITH {_PROMOTION_CTES}
SELECT promo_orders, forgone_cents / promo_orders AS mean_forgone_cents,
       mean_forgone_cents - premium AS projected_cents,
       100 * (1 - projected_cents / nullif(mean_forgone_cents, 0)) AS cheaper_pct,
       30 * promo_orders / 76 AS cases_per_month, cases_per_month * mean_forgone_cents AS monthly_now_cents,
       cases_per_month * projected_cents AS monthly_projected_cents, cases_per_month * premium AS monthly_saving_cents,
       100 * (forgone_cents / 0.7) / if(incremental_cents < 100, 100, incremental_cents) AS break_even_pct
FROM balance POSITIONAL JOIN (SELECT air_median_cents - ground_median_cents AS premium FROM seasons)
WHERE promo_orders > 0 AND forgone_cents IS NOT NULL
"""

CASE_MONTHLY_TREND = f"""
WITH {ORDER_FACT_CTES}
SELECT {PAID_MONTH} AS paid_month, count(*) AS order_count, sum(wine_revenue_cents)::BIGINT AS wine_revenue_cents,
       sum(shipping_cents)::BIGINT AS shipping_cents, avg(shipping_cents) AS mean_shipping_cents,
       sum(bottles)::BIGINT AS bottles, paid_month >= '2026-06-01' AS promo_active
FROM shipped WHERE is_case AND paid_at >= '2025-04-01' GROUP BY paid_month
"""

PROMO_ROI_BY_STATE = f"""
WITH {_PROMOTION_CTES}
SELECT state, promo_orders, forgone_cents, growth, incremental_cents,
       0.7 * incremental_cents - forgone_cents AS net_cents, net_cents > 0 AS worth_it
FROM (SELECT state, {_COHORT_AGGREGATES}, {_FORGONE_AGGREGATES}, {_REVENUE_AGGREGATES} FROM priced GROUP BY state)
"""

PROMO_LIFT_BY_MONTH = f"""
WITH {ORDER_FACT_CTES},
months AS (
    SELECT {PAID_MONTH} AS paid_month, sum(if(is_case, wine_revenue_cents, 0))::BIGINT AS cases,
           sum(if(is_case, 0, wine_revenue_cents)) AS control
    FROM shipped GROUP BY paid_month
)
SELECT later.paid_month, later.cases AS case_cents, earlier.cases AS case_prior_cents,
       later.control / nullif(earlier.control, 0) AS growth,
       case_cents - growth * case_prior_cents AS incremental_cents,
       100 * incremental_cents / nullif(growth * case_prior_cents, 0) AS lift_pct,
       later.paid_month < '2026-06-01' AS is_placebo
FROM months AS later JOIN months AS earlier ON later.paid_month = earlier.paid_month + INTERVAL 1 YEAR
"""

PROMO_SIZE_SHIFT = f"""
WITH {COMPARED_ORDER_CTES},
sizes AS (
    SELECT bucket, count(*) FILTER (is_now) AS orders_now, count(*) FILTER (NOT is_now) AS orders_prior
    FROM compared GROUP BY bucket
)
SELECT *, 100 * orders_now / nullif(sum(orders_now) OVER (), 0) AS share_now_pct,
       100 * orders_prior / nullif(sum(orders_prior) OVER (), 0) AS share_prior_pct,
       orders_now - sum(orders_now) OVER () * share_prior_pct / 100 AS extra_orders
FROM sizes
"""

PROMO_TRIAL_REPORT = f"""
WITH {MODAL_RATE_CARD_CTES}, {AUDIENCE_CTES},
delivered AS (
    SELECT DISTINCT ON (order_key) customer_id, timezone('UTC', paid_at) AS paid_at,
           coalesce(ship_to_state_code, '') AS state, coalesce(shipping_cents, 0) AS shipping_cents,
           [item FOR item IN order_items IF {is_wine("coalesce(item.product_title, '')")}] AS wine
    FROM trial_orders WHERE payment_status = 'Paid'
),
placed AS (
    SELECT *, coalesce(list_sum([item.quantity FOR item IN wine]), 0) AS bottles,
           coalesce(list_sum([item.quantity * item.price_cents FOR item IN wine]), 0) AS cents, {BUCKET} AS bucket,
           {SEASON} AS season, {strip_whitespace_sql("state")} != '' AS is_shipped, is_shipped AND bottles >= 12 AS is_case
    FROM delivered WHERE paid_at >= '2026-10-01' AND paid_at < '2026-12-16'
),
{priced("placed")},
listed AS (
    SELECT customer_id, offered, coalesce(audience, '7') AS audience
    FROM trial_offers LEFT JOIN directory USING (customer_id) WHERE customer_id != '' AND EXISTS (FROM card)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY offer_id) = 1
),
outcomes AS (
    SELECT customer_id, offered, audience, sum(if(is_case, 1, 0))::DOUBLE AS cases,
           sum(if(is_case, cents, 0))::DOUBLE AS case_cents, sum(if(NOT is_case, cents, 0))::DOUBLE AS other_cents,
           sum(if(is_shipped, subsidy_cents, 0))::DOUBLE AS subsidy_cents
    FROM listed LEFT JOIN priced USING (customer_id) GROUP BY ALL
),
measured AS (
    UNPIVOT (
        SELECT *, 0.7 * (case_cents + other_cents) - subsidy_cents AS net_cents,
               unnest(['all', 'audience:' || audience]) AS segment
        FROM outcomes
    ) ON cases, case_cents, other_cents, subsidy_cents, net_cents INTO NAME measure VALUE amount
),
compared AS (
    SELECT segment, measure, count(*) FILTER (offered) AS offered_customers,
           count(*) FILTER (NOT offered) AS control_customers, avg(amount) FILTER (offered) AS offered_mean,
           avg(amount) FILTER (NOT offered) AS control_mean, offered_mean - control_mean AS lift,
           sqrt(var_samp(amount) FILTER (offered) / offered_customers
                + var_samp(amount) FILTER (NOT offered) / control_customers) AS standard_error
    FROM measured GROUP BY segment, measure
)
SELECT * EXCLUDE (standard_error), lift * offered_customers AS incremental,
       lift - 1.96 * standard_error AS lift_low, lift + 1.96 * standard_error AS lift_high
FROM compared
"""
