"""Evaluate the models on holdout data against simple baselines."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellarbook import Period, Promotion, Shop
from cellarbook.models import customers, item_types, lift, recommendations, shipping
from cellarbook.operators.audiences import build_audience_directory
from cellarbook.operators.facts import aggregate_shipments
from cellarbook.operators.promo import diff_in_diff
from cellarbook.plans import estimates
from cellarbook.plans.shared_sql import (
    ORDER_FACT_CTES,
    IN_CURRENT_PERIOD,
    IN_PRIOR_PERIOD,
)
from tests.build import (
    at,
    make_df,
    line,
    order,
    make_shipment,
    make_shipping_shop,
    make_shop,
)
from tests.compare import assert_same_rows, connect_duckdb, get_single_row, rows

LAUNCH = "'2026-06-01'"


@pytest.fixture(params=["large_dir", "sample_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_query(folder, sql):
    return connect_duckdb(folder).execute(f"WITH {ORDER_FACT_CTES} {sql}").df()


def assert_same_values(result, expected):
    def to_tuples(pdf):
        return list(pdf[expected.columns].itertuples(index=False, name=None))

    assert_same_rows(to_tuples(result), to_tuples(expected))


def load_shipments(spark, folder):
    return Shop(spark, folder).shipments()


def test_bootstrap_interval_matches_delta_method(spark, folder):
    def load_revenues(predicate):
        return run_reference_query(
            folder,
            f"SELECT wine_revenue_cents::DOUBLE AS cents FROM shipped WHERE {predicate}",
        ).cents

    size_filters = ("is_case", "NOT is_case")
    period_filters = (IN_CURRENT_PERIOD, IN_PRIOR_PERIOD)
    groups = [
        load_revenues(f"{size} AND {period}")
        for size in size_filters
        for period in period_filters
    ]
    a, b, c, d = (group.sum() for group in groups)
    estimate, low, high = get_single_row(
        estimates.promo_lift_interval(spark, folder)
    ).values()
    if d == 0:
        assert (estimate, low, high) == (None, None, None)
        return
    assert low <= estimate <= high and estimate == pytest.approx(a - b * c / d)
    if min(map(len, groups)) >= 200:
        var_a, var_b, var_c, var_d = ((group**2).sum() for group in groups)
        stderr = np.sqrt(
            var_a + (c / d) ** 2 * var_b + (b / d) ** 2 * (var_c + (c / d) ** 2 * var_d)
        )
        assert (low, high) == pytest.approx(
            (estimate - 1.96 * stderr, estimate + 1.96 * stderr), abs=0.75 * stderr
        )


def test_bootstrap_is_independent_of_partitioning(spark, messy_dir):
    shipments = load_shipments(spark, messy_dir)
    expected, actual = (
        lift.bootstrap_lift_interval(df, Promotion())
        for df in (shipments, shipments.repartition(5))
    )
    assert rows(expected) == rows(actual)


def test_counterfactual_beats_mean_baseline_on_holdout_days(spark, folder):
    result = estimates.case_revenue_counterfactual(spark, folder).toPandas()
    daily = run_reference_query(
        folder,
        """SELECT paid_at::DATE AS day, coalesce(sum(wine_revenue_cents) FILTER (is_case), 0) AS cents,
                  count(*) FILTER (is_case) AS cases FROM shipped WHERE paid_at IS NOT NULL GROUP BY day""",
    ).set_index("day")
    assert (
        len(result) == 137
        and result.is_holdout.sum() == 61
        and result.predicted_cents.between(0, 1e15).all()
    )
    assert list(result.case_cents) == list(
        daily.cents.reindex(pd.to_datetime(result.paid_date), fill_value=0)
    )
    training = daily[daily.index < "2026-04-01"]
    if training.cases.sum() >= 5000:
        holdout = result[result.is_holdout]
        assert (
            holdout.lift_cents.abs().mean()
            <= 0.85 * (holdout.case_cents - training.cents.mean()).abs().mean()
        )


def test_holdout_case_revenue_does_not_leak_into_counterfactual(spark, messy_dir):
    shipments = load_shipments(spark, messy_dir)
    cutoff = at("2026-04-01")
    filtered = shipments.where(~F.col("is_case") | (F.col("paid_at") < cutoff))
    expected, actual = (
        lift.case_revenue_counterfactual(df, Promotion(), cutoff.date())
        for df in (shipments, filtered)
    )
    assert rows(expected, "paid_date", "predicted_cents") == rows(
        actual, "paid_date", "predicted_cents"
    )


def test_shipping_model_beats_median_baseline(spark, folder):
    result = estimates.shipping_rate_model(spark, folder).toPandas()
    holdout_sql = f"SELECT order_id, state, bottles, season, shipping_cents FROM shipped WHERE paid_at >= {LAUNCH}"
    assert_same_values(result, run_reference_query(folder, holdout_sql))
    assert result.predicted_cents.between(0, 1e15).all()
    assert (
        result.groupby(["state", "bottles", "season"]).predicted_cents.nunique() == 1
    ).all()
    training = run_reference_query(
        folder, f"SELECT shipping_cents FROM full_freight WHERE paid_at < {LAUNCH}"
    ).shipping_cents
    charged = result[result.shipping_cents >= 200]
    if len(training) >= 1000 and len(charged) >= 500:
        mae = (charged.predicted_cents - charged.shipping_cents).abs().mean()
        assert mae <= 0.55 * (training.median() - charged.shipping_cents).abs().mean()


def test_unseen_destinations_and_sizes_are_priced_from_training_data_only(spark):
    holdout = [
        make_shipment("2026-07-01", 12, 999),
        make_shipment("2026-07-01", 40, 999, state="ZZ"),
    ]
    for training, expected in (
        ([make_shipment("2026-01-01", 12, 30)], 3000),
        ([], None),
    ):
        shop = make_shipping_shop(spark, training + holdout)
        predictions = shipping.predict_shipping(shop.shipments(), at("2026-06-01"))
        assert rows(predictions, "predicted_cents") == [(expected,)] * 2


def test_response_model_ranks_responders_above_non_responders(spark, folder):
    result = estimates.campaign_response_model(spark, folder).toPandas()
    expected_sql = """
        SELECT customer_id, count(*) FILTER (paid_at < '2026-07-14 07:00:00') AS past_orders, bool_or(order_id IN (
            SELECT order_id FROM typed_lines JOIN campaigns ON list_contains(skus, sku)
            WHERE payment_status = 'Paid' AND paid_at >= '2026-07-14 07:00:00'
              AND (paid_at + to_hours(utc_offset))::DATE BETWEEN start_date AND end_date - 1
        )) AS responded
        FROM facts WHERE customer_id != '' GROUP BY customer_id HAVING past_orders > 0"""
    assert_same_values(result, run_reference_query(folder, expected_sql))
    assert result.score.between(0, 1).all()
    num_positive = result.responded.sum()
    num_negative = (~result.responded).sum()
    if min(num_positive, num_negative) >= 100:
        mann_whitney_u = (
            result.score.rank()[result.responded].sum()
            - num_positive * (num_positive + 1) / 2
        )
        assert mann_whitney_u / (num_positive * num_negative) >= 0.62


def test_response_scores_use_only_data_before_cutoff(spark, sample_dir):
    shop = Shop(spark, sample_dir)
    cutoff = estimates.CAMPAIGN_LAUNCH
    inputs = (
        shop.orders(Period(end=cutoff)),
        shop.lines(Period(end=cutoff)),
        shop.table("campaigns"),
    )
    expected = customers.predict_campaign_response(
        *inputs, build_audience_directory(shop.table("audience_files")), cutoff
    )
    columns = ("customer_id", "score")
    assert rows(expected, *columns) == rows(
        estimates.campaign_response_model(spark, sample_dir), *columns
    )


def test_clusters_are_compact_and_non_empty(spark, folder):
    result = estimates.customer_audience_clusters(spark, folder).toPandas()
    expected_sql = """
        SELECT customer_id, count(*) AS order_count, sum(wine_revenue_cents)::BIGINT AS wine_revenue_cents,
               avg(is_case::INT) AS case_share, avg((channel = 'Web')::INT) AS web_share,
               avg((channel = 'Club')::INT) AS club_share
        FROM facts WHERE customer_id != '' GROUP BY customer_id"""
    assert_same_values(result, run_reference_query(folder, expected_sql))
    log_features = {
        "orders": np.log1p(result.order_count),
        "spend": np.log1p(result.wine_revenue_cents.clip(0) / 100),
    }
    features = result[["case_share", "web_share", "club_share"]].assign(**log_features)
    assert result.cluster_id.between(0, 6).all()
    if len(features.drop_duplicates()) >= 100:
        features = (features - features.mean()) / features.std(ddof=0)
        centroids = features.groupby(result.cluster_id).mean().to_numpy()
        squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(
            axis=2
        )
        assert (
            len(centroids) == 7
            and (squared_distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
        )
        assert (
            squared_distances[result.index, result.cluster_id].sum()
            <= 0.45 * (features**2).to_numpy().sum()
        )


def load_purchases(folder):
    purchases_sql = f"""
        SELECT DISTINCT customer_id, sku, paid_wine.paid_at < {LAUNCH} AS is_early
        FROM paid_wine JOIN facts USING (order_id)
        WHERE '' NOT IN (customer_id, sku, order_id) AND paid_wine.paid_at IS NOT NULL"""
    purchases = run_reference_query(folder, purchases_sql)
    splits = (purchases[purchases.is_early], purchases[~purchases.is_early])
    return (split.groupby("customer_id").sku.agg(set).to_dict() for split in splits)


def collect_validated_recommendations(result, purchased):
    """Return each customer's recommended SKUs, asserting they are new, as many as possible and ranked by score."""
    catalogue = set().union(*purchased.values())
    by_customer = {}
    for customer, rank, sku, score in rows(result):
        by_customer.setdefault(customer, []).append((rank, sku, score))
    assert by_customer.keys() == {
        customer for customer, skus in purchased.items() if skus != catalogue
    }
    for customer, recommended in by_customer.items():
        ranks, skus, scores = map(list, zip(*recommended))
        assert ranks == list(
            range(1, min(5, len(catalogue) - len(purchased[customer])) + 1)
        )
        assert len(set(skus) & catalogue - purchased[customer]) == len(skus)
        assert (
            scores == sorted(scores, reverse=True)
            and 0 <= scores[-1]
            and scores[0] <= 1
        )
    return {
        customer: {sku for _, sku, _ in recommended}
        for customer, recommended in by_customer.items()
    }


def test_recommendations_beat_popularity_baseline(spark, folder):
    training, holdout = load_purchases(folder)
    recommended = collect_validated_recommendations(
        estimates.attach_recommendations(spark, folder), training
    )
    relevant = {
        customer: new_skus
        for customer in recommended
        if (new_skus := holdout.get(customer, set()) - training[customer])
    }
    if len(relevant) >= 500:
        buyer_counts = (
            pd.Series([sku for skus in training.values() for sku in skus])
            .value_counts()
            .to_dict()
        )
        popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

        def recommend_popular(purchased):
            return [
                sku
                for sku in popular_skus[: len(purchased) + 5]
                if sku not in purchased
            ][:5]

        baseline = sum(
            not skus.isdisjoint(recommend_popular(training[customer]))
            for customer, skus in relevant.items()
        )
        assert (
            sum(
                not skus.isdisjoint(recommended[customer])
                for customer, skus in relevant.items()
            )
            >= 1.3 * baseline
        )


@pytest.mark.parametrize("sharers", [100, 101])
def test_purchases_are_counted_when_many_customers_share_an_order_id(spark, sharers):
    sku_by_order = {"shared": "POPULAR", "own": "OWNED", "other": "NICHE"}
    orders = [order("shared", customer_id=f"c{i}") for i in range(sharers)]
    orders += [order(order_id, customer_id=order_id) for order_id in ("own", "other")]
    shop = make_shop(
        spark,
        export_orders=orders,
        export_lines=[
            line(order_id, sku, "Red") for order_id, sku in sku_by_order.items()
        ],
    )
    recommended = recommendations.recommend_wines(shop.orders(), shop.lines()).where(
        "customer_id = 'own'"
    )
    expected = [
        (1, "POPULAR", sharers / (sharers + 2)),
        (2, "NICHE", 1 / (sharers + 2)),
    ]
    assert_same_rows(rows(recommended, "place", "sku", "score"), expected)


def test_rarest_word_in_large_vocabulary_can_be_inferred_as_taste(spark):
    common_title = " ".join(
        first + second for first in "abcdefgh" for second in "abcdefgh"
    )
    sales = [("usual", common_title, 99), ("rare", f"{common_title} Nebbiolo", 1)]
    tastes = recommendations.infer_order_tastes(
        make_df(spark, "order_id string, product_title string, count long", sales)
    )
    assert dict(rows(tastes, "order_id", "taste"))["rare"] == "nebbiolo"


@pytest.mark.parametrize("common_words", [1, 3, 100])
def test_tastes_are_independent_of_broadcast_word_count(
    spark, monkeypatch, common_words
):
    monkeypatch.setattr(recommendations, "_COMMON_WORDS", common_words)
    sales = [
        ("usual", "Ridge Syrah", 5),
        ("mixed", "Ridge Syrah", 1),
        ("mixed", "Ridge Nebbiolo", 2),
    ]
    tastes = recommendations.infer_order_tastes(
        make_df(spark, "order_id string, product_title string, count long", sales)
    )
    assert rows(tastes, "order_id", "taste", "excess") == [
        ("mixed", "nebbiolo", 1280),
        ("usual", "syrah", 1280),
    ]


def test_item_type_classifier_has_high_recall_on_holdout_lines(spark, folder):
    result = estimates.item_type_classifier(spark, folder).toPandas()
    from_sql = "FROM typed_lines WHERE product_title != ''"
    counts_sql = (
        "count(*) AS line_count, count(*) FILTER (item_type = '') AS untyped_lines"
    )
    assert_same_values(
        result,
        run_reference_query(
            folder,
            f"SELECT product_title, is_wine, {counts_sql} {from_sql} GROUP BY ALL",
        ),
    )
    labelled_sql = (
        f"SELECT product_title, item_type {from_sql} AND item_type != '' AND paid_at"
    )
    training = run_reference_query(folder, f"{labelled_sql} < {LAUNCH}")
    holdout = run_reference_query(folder, f"{labelled_sql} >= {LAUNCH}")
    assert result.predicted_type.isin(training.item_type).all()
    is_correct = (
        holdout.product_title.map(result.set_index("product_title").predicted_type)
        == holdout.item_type
    )
    recall = (
        is_correct.groupby(holdout.item_type)
        .agg(["mean", "size"])
        .join(training.item_type.value_counts())
    )
    common_type_recall = recall[(recall["size"] >= 100) & (recall["count"] >= 100)]
    assert common_type_recall.empty or common_type_recall["mean"].mean() >= 0.9


def test_unseen_titles_are_classified_by_case_insensitive_words(spark):
    labelled = [
        ("2019 Ridge Syrah", "Wine"),
        ("2020 Creek Syrah", "Wine"),
        ("Harvest Dinner Seat", "Event"),
    ]
    lines = [
        line("o", "A", title, item_type=label, order_paid_date="2026-01-01")
        for title, label in labelled
    ]
    unseen = {
        "Spring Dinner": "Event",
        " SPRING DINNER ": "Event",
        "2025 Seventeen Syrah": "Wine",
        "???": "Wine",
    }
    lines += [line("o", "A", title, item_type="Fee") for title in unseen]
    predictions = item_types.predict_item_types(
        make_shop(spark, export_lines=lines).lines(), at("2026-06-01")
    )
    assert (
        dict(rows(predictions, "product_title", "predicted_type"))
        == dict(labelled) | unseen
    )


def test_uplift_identifies_audience_with_treatment_effect(spark):
    rng = np.random.default_rng(0)
    orders = []
    directory = []
    for i in range(3000):
        customer, audience = f"c{i}", "12"[i % 2]
        directory.append((customer, audience, False))
        case_rates = {
            "2026-01-01": 0.2,
            "2025-07-01": 0.2,
            "2026-07-01": 0.6 if audience == "1" else 0.2,
        }
        # Hold out a third of the customers: they only order outside both windows, so the model never trains on them.
        for day in list(case_rates)[: 1 if i < 1000 else None]:
            shipping_cents = 100 if day == "2026-07-01" else 8000
            orders.append(
                (
                    customer,
                    at(day),
                    bool(rng.random() < case_rates[day]),
                    40_000,
                    shipping_cents,
                )
            )
    schema = "customer_id string, paid_at timestamp, is_case boolean, wine_revenue_cents long, shipping_cents long"
    uplift = lift.estimate_customer_uplift(
        make_df(spark, schema, orders),
        make_df(
            spark, "customer_id string, audience string, is_member boolean", directory
        ),
        Promotion(),
    ).toPandas()
    holdout = uplift[uplift.customer_id.str[1:].astype(int) < 1000]
    assert holdout.groupby("audience").uplift.mean().to_dict() == pytest.approx(
        {"1": 0.4, "2": 0}, abs=0.07
    )
    assert (holdout.worth_offering == (holdout.audience == "1")).all()


def test_customer_uplift_sums_to_overall_lift(spark, large_dir):
    incremental_cases = (
        estimates.promo_customer_uplift(spark, large_dir)
        .toPandas()
        .incremental_cases.sum()
    )
    customer_shipments = Shop(spark, large_dir).shipments().where("customer_id != ''")
    overall_lift = get_single_row(
        diff_in_diff(aggregate_shipments(customer_shipments, Promotion()))
    )["incremental_orders"]
    assert incremental_cases == pytest.approx(overall_lift, rel=0.1)


def test_incremental_cases_are_bounded_by_customer_purchases(spark, folder):
    result = estimates.promo_customer_uplift(spark, folder).toPandas()
    expected_sql = f"""
        SELECT customer_id, count(*) FILTER (is_case AND {IN_CURRENT_PERIOD}) AS current_cases
        FROM shipped WHERE customer_id != '' AND paid_at IS NOT NULL GROUP BY customer_id"""
    assert_same_values(result, run_reference_query(folder, expected_sql))
    assert (
        result.uplift.between(-1, 1).all()
        and result.incremental_cases.between(0, result.current_cases).all()
    )
