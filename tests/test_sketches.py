"""Tests that compare sketch estimates with exact results from DuckDB."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cellarbook import Period, Shop
from cellarbook.jobs.buyers import store_buyer_sketches
from cellarbook.operators import sketches
from cellarbook.plans import campaigns, campaigns_sql, estimates
from cellarbook.plans.shared_sql import ORDER_FACT_CTES
from tests.build import at
from tests.compare import rows, fetch_sql_rows


@pytest.fixture(params=["large_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_distinct_buyers(spark, folder):
    orders_sql = "SELECT strftime(paid_at, '%Y-%m'), channel, customer_id FROM facts WHERE paid_at IS NOT NULL"
    groups = defaultdict(list)
    for month, channel, customer in fetch_sql_rows(
        folder, f"WITH {ORDER_FACT_CTES} {orders_sql} AND customer_id != ''"
    ):
        keys = [
            ("month_channel", month, channel),
            ("month", month, "all"),
            ("channel", "all", channel),
        ]
        for key in [*keys, ("total", "all", "all")]:
            groups[key].append(customer)
    estimated = rows(estimates.approx_distinct_buyers(spark, folder))
    assert [row[:4] for row in estimated] == sorted(
        (*key, len(buyers)) for key, buyers in groups.items()
    )
    assert all(close(row[4], len(set(groups[row[:3]]))) for row in estimated)


def test_merged_period_sketches_match_full_dataset_estimates(
    spark, messy_dir, tmp_path
):
    shop = Shop(spark, messy_dir)
    cutoff = at("2026-01-01")
    earlier_df = store_buyer_sketches(shop, str(tmp_path), Period(end=cutoff)).read(
        "sketches"
    )
    later_df = store_buyer_sketches(shop, str(tmp_path), Period(cutoff)).read(
        "sketches"
    )
    merged_df = sketches.estimate_distinct_buyers(earlier_df.union(later_df))
    assert rows(merged_df) == rows(estimates.approx_distinct_buyers(spark, messy_dir))


def test_shipping_quantiles(spark, folder):
    charges_sql = "SELECT season, bucket, list(shipping_cents ORDER BY shipping_cents) FROM full_freight GROUP BY ALL"
    charges = {
        (season, bucket): cents
        for season, bucket, cents in fetch_sql_rows(
            folder, f"WITH {ORDER_FACT_CTES} {charges_sql}"
        )
    }
    estimated = rows(estimates.approx_shipping_quantiles(spark, folder))
    assert [row[:3] for row in estimated] == [
        (*key, p) for key in sorted(charges) for p in (10, 50, 90, 99)
    ]
    for season, bucket, percentile, count, charge in estimated:
        cents = charges[season, bucket]
        min_rank = bisect_left(cents, charge) + 1
        max_rank = bisect_right(cents, charge)
        tolerance = 0.01 * count + 1
        assert count == len(cents) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def assert_frequent_codes(estimated, exact_counts):
    reported_codes = {code for code, *_ in estimated}
    total = exact_counts.total()
    assert all(
        code in reported_codes
        for code, count in exact_counts.items()
        if count >= 0.01 * total
    )
    for code, count, total_uses in estimated:
        assert (
            total_uses == total
            and exact_counts[code] >= 0.005 * total
            and abs(count - exact_counts[code]) <= 0.005 * total
        )


def test_frequent_codes(spark, folder):
    code_rows = fetch_sql_rows(
        folder, f"WITH {ORDER_FACT_CTES} SELECT discount_codes FROM facts"
    )
    exact_counts = Counter(
        code for (codes,) in code_rows for code in set(codes.split("|")) - {""}
    )
    assert_frequent_codes(
        rows(estimates.approx_frequent_codes(spark, folder)), exact_counts
    )


def test_frequent_codes_near_threshold_when_long_tail_exceeds_sketch_capacity(spark):
    codes_expr = "CASE WHEN id < 2000 THEN 'FREQUENT' WHEN id >= 199001 THEN 'RARE' ELSE string(id) END"
    orders_df = spark.range(200_000).selectExpr(
        "'Paid' AS payment_status", f"{codes_expr} AS discount_codes"
    )
    exact_counts = Counter(
        {
            "FREQUENT": 2000,
            "RARE": 999,
            **dict.fromkeys(map(str, range(2000, 199001)), 1),
        }
    )
    assert_frequent_codes(
        rows(sketches.find_frequent_discount_codes(orders_df)), exact_counts
    )


def assert_overlaps(estimated, buyers):
    assert [row[:2] for row in estimated] == list(combinations(sorted(buyers), 2))
    for left_id, right_id, left_count, right_count, overlap in estimated:
        assert close(left_count, len(buyers[left_id])) and close(
            right_count, len(buyers[right_id])
        )
        assert close(
            overlap,
            len(buyers[left_id] & buyers[right_id]),
            len(buyers[left_id] | buyers[right_id]),
        )
        assert 0 <= overlap <= min(left_count, right_count)


def test_campaign_overlap(spark, folder):
    buyers_sql = f"SELECT campaign_id, list(customer_id) FROM ({campaigns_sql.CAMPAIGN_LINES}) WHERE customer_id != ''"
    buyers = {
        campaign_id: set(customers)
        for campaign_id, customers in fetch_sql_rows(
            folder, f"{buyers_sql} GROUP BY ALL"
        )
    }
    assert_overlaps(rows(campaigns.approx_campaign_overlap(spark, folder)), buyers)


def test_campaign_overlap_when_buyers_exceed_sketch_capacity(spark):
    id_ranges = {1: (0, 100_000), 2: (60_000, 250_000), 3: (99_990, 100_010)}
    df1, df2, df3 = (
        spark.range(*bounds).selectExpr(str(campaign_id), "string(id)")
        for campaign_id, bounds in id_ranges.items()
    )
    lines_df = df1.union(df2).union(df3).toDF("campaign_id", "customer_id")
    buyers = {
        campaign_id: set(range(*bounds)) for campaign_id, bounds in id_ranges.items()
    }
    assert_overlaps(rows(sketches.estimate_campaign_overlap(lines_df)), buyers)
