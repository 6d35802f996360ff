"""DuckDB reference SQL for the audit of the four reports' sample sizes and fallbacks."""

from __future__ import annotations

from cellarbook.plans.shared_sql import IN_PRE_PROMO_PERIOD
from cellarbook.plans.subsidy_sql import MODAL_RATE_CARD_CTES, priced

REPORT_EVIDENCE_AUDIT = f"""
WITH {MODAL_RATE_CARD_CTES},
summer AS (SELECT * FROM shipped WHERE paid_at >= '2026-06-01' AND paid_at < '2026-09-01'),
{priced("summer")},
magnums AS (
    SELECT *, effective_vintage = '2014' OR NOT bool_or(effective_vintage = '2014') OVER () AS is_featured
    FROM paid_wine WHERE is_magnum AND paid_at >= '2026-06-01 07:00:00' AND paid_at < '2026-09-01 07:00:00'
),
depths AS (
    SELECT sum(quantity) FILTER (is_featured) AS featured, sum(quantity) AS units FROM magnums
    GROUP BY order_id HAVING bool_or(is_featured)
),
cases AS (SELECT * FROM shipped WHERE is_case AND shipping_cents > 150 AND {IN_PRE_PROMO_PERIOD}),
chosen AS (SELECT * FROM cases QUALIFY season = 'summer' OR count(*) FILTER (season = 'summer') OVER () < 30),
promoted AS (
    SELECT shipping_cents, by_state, coalesce(by_state, by_size, (SELECT median(shipping_cents) FROM chosen)) AS rate
    FROM summer
    LEFT JOIN (SELECT bucket, state, median(shipping_cents) AS by_state FROM chosen GROUP BY ALL HAVING count(*) >= 5)
        USING (bucket, state)
    LEFT JOIN (SELECT bucket, median(shipping_cents) AS by_size FROM chosen GROUP BY ALL) USING (bucket)
    WHERE got_promo
),
zoned AS (
    SELECT upper(state) IN (SELECT state_code FROM state_zones) AS is_mapped
    FROM shipped WHERE paid_at IS NOT NULL AND channel IN ('Web', 'Inbound')
)
SELECT * FROM
    (SELECT count(*) = 0 AS featured_fallback FROM magnums WHERE effective_vintage = '2014'),
    (SELECT count(*) AS featured_orders, count(*) FILTER (featured >= 3) AS deep_featured_orders,
            count(*) FILTER (units >= 3) AS deep_any_orders FROM depths),
    (SELECT count(*) AS rate_orders, count(*) FILTER (season = 'summer') AS season_orders,
            season_orders >= 30 AS season_matched FROM cases),
    (SELECT count(*) AS promo_orders,
            if(EXISTS (FROM cases), coalesce(sum(greatest(rate - shipping_cents, 0)), 0), NULL) AS forgone_cents,
            count(*) - count(by_state) AS promo_fallback_orders FROM promoted),
    (SELECT count(*) AS freight_orders FROM full_freight),
    (SELECT count(*) AS shipped_orders, count(*) FILTER (rate_grain != 'state') AS subsidy_fallback_orders FROM priced),
    (SELECT count(*) FILTER (is_mapped) AS mapped_orders, count(*) FILTER (NOT is_mapped) AS unmapped_orders FROM zoned)
"""
