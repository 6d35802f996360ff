"""DuckDB reference SQL for the additive rate card, the only fitted result with an exact definition."""

from __future__ import annotations

from cellarbook.plans.shared_sql import ORDER_FACT_CTES


def _median_polish_step_sql(iteration: int) -> str:
    return f"""
    bases_{iteration} AS MATERIALIZED (
        SELECT season, bucket, median(shipping_cents - surcharge_cents) AS base_cents
        FROM charged JOIN surcharges_{iteration - 1} USING (state) GROUP BY ALL
    ),
    surcharges_{iteration} AS MATERIALIZED (
        SELECT state, median(shipping_cents - base_cents) AS surcharge_cents
        FROM charged JOIN bases_{iteration} USING (season, bucket) GROUP BY ALL
    )"""


ADDITIVE_RATE_CARD = f"""
WITH {ORDER_FACT_CTES},
charged AS MATERIALIZED (SELECT season, bucket, state, shipping_cents FROM full_freight),
surcharges_0 AS (SELECT DISTINCT state, 0::DOUBLE AS surcharge_cents FROM charged),
{",".join(_median_polish_step_sql(iteration) for iteration in range(1, 11))}
SELECT season, bucket, state, base_cents, surcharge_cents, base_cents + surcharge_cents AS rate_cents,
       count(shipping_cents) AS order_count
FROM (SELECT * FROM bases_10, surcharges_10) LEFT JOIN charged USING (season, bucket, state)
GROUP BY ALL
"""
