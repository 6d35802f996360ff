"""Check every named query that has an exact result against its independent reference SQL."""

from __future__ import annotations

import importlib
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cellarbook.plans.catalog import get_named_queries
from tests.compare import assert_matches_sql

QUERIES = get_named_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# The remaining queries return estimates. Their values are checked in the sketch and model tests.
ESTIMATE_SCHEMAS = {
    "approx_campaign_overlap": (
        "campaign_id bigint, other_campaign_id bigint, buyers bigint, other_buyers bigint, shared_buyers bigint"
    ),
    "approx_distinct_buyers": "grain string, paid_month string, channel string, order_count bigint, buyers bigint",
    "approx_frequent_codes": "code string, uses bigint, total_uses bigint",
    "approx_shipping_quantiles": (
        "season string, bucket string, percentile int, order_count bigint, charge_cents bigint"
    ),
    "attach_recommendations": "customer_id string, place int, sku string, score double",
    "campaign_response_model": "customer_id string, past_orders bigint, responded boolean, score double",
    "case_revenue_counterfactual": (
        "paid_date date, case_cents bigint, control_cents bigint, control_orders bigint, is_holdout boolean, "
        "predicted_cents double, lift_cents double"
    ),
    "customer_audience_clusters": (
        "customer_id string, order_count bigint, wine_revenue_cents bigint, case_share double, web_share double, "
        "club_share double, cluster_id int"
    ),
    "item_type_classifier": (
        "product_title string, line_count bigint, untyped_lines bigint, is_wine boolean, predicted_type string"
    ),
    "promo_customer_uplift": (
        "customer_id string, audience string, current_cases bigint, baseline_rate double, promoted_rate double, "
        "uplift double, caused_share double, incremental_cases double, net_per_case_cents double, "
        "worth_offering boolean"
    ),
    "promo_lift_interval": "incremental_cents double, low_cents double, high_cents double",
    "shipping_rate_model": (
        "order_id string, state string, bottles bigint, season string, shipping_cents bigint, predicted_cents double"
    ),
}

# The messy dataset also uses a non-UTC session time zone and disables auto broadcast joins.
# Neither setting should affect the results.
SESSION_SETTINGS = {
    "sample_dir": {},
    "messy_dir": {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty_dir": {},
}


def compare(spark: SparkSession, name: str, shop: str, folder: str) -> None:
    session = spark.newSession()
    for key, value in SESSION_SETTINGS[shop].items():
        session.conf.set(key, value)
    assert_matches_sql(QUERIES[name](session, folder), folder, REFERENCE_SQL[name])


@pytest.fixture(scope="module")
def comparisons(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since a single comparison leaves most cores idle."""
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    cases = [(params["name"], params["shop"]) for params in selected_params]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(compare, spark, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("shop", SESSION_SETTINGS)
def test_query_matches_reference_sql(comparisons, name, shop):
    comparisons[name, shop].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - REFERENCE_SQL.keys()))
def test_estimate_has_expected_schema_on_empty_input(spark, empty_dir, name):
    assert (
        ", ".join(map(" ".join, QUERIES[name](spark, empty_dir).dtypes))
        == ESTIMATE_SCHEMAS[name]
    )


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE)) == sorted(QUERIES)
