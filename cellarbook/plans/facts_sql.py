"""DuckDB reference SQL for the line classification and order fact queries."""

from __future__ import annotations

from cellarbook.plans.shared_sql import (
    ORDER_FACT_CTES,
    IN_CURRENT_PERIOD,
    IN_PRE_PROMO_PERIOD,
    IN_PRIOR_PERIOD,
    IN_RECENT_PERIOD,
    LOCAL_TIME,
    PAID_MONTH,
    TYPED_LINE_CTES,
    TYPED_ORDER_CTES,
)

LINE_CLASSIFICATION = f"""
WITH {TYPED_LINE_CTES} SELECT order_id, line_item_id, sku, is_wine, is_magnum, effective_vintage FROM typed_lines
"""

ORDER_FACTS = f"""
WITH {ORDER_FACT_CTES}
SELECT order_id, channel, state, paid_at, shipping_cents, bottles, wine_revenue_cents, wine_retail_cents,
       is_shipped, is_case, got_promo, bucket, season
FROM facts
"""

ORDER_CALENDAR_TAGS = f"""
WITH {TYPED_ORDER_CTES}
SELECT order_id, paid_at, {LOCAL_TIME}::DATE AS local_date, hour({LOCAL_TIME})::INT AS local_hour,
       (isodow({LOCAL_TIME}) - 1)::INT AS local_weekday, {PAID_MONTH} AS paid_month,
       ({IN_CURRENT_PERIOD}) IS TRUE AS in_current, ({IN_PRIOR_PERIOD}) IS TRUE AS in_prior, ({IN_PRE_PROMO_PERIOD}) IS TRUE AS in_pre,
       (paid_at >= '2025-04-01') IS TRUE AS in_trend, ({IN_RECENT_PERIOD}) IS TRUE AS in_recent
FROM typed_orders WHERE payment_status = 'Paid'
"""
