"""Check the query plan properties that the jobs need to scale on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cellarbook import Feature, Promotion, Shop
from cellarbook.jobs.facts import store_order_facts
from cellarbook.models import recommendations
from cellarbook.models.customers import with_offer_flags
from cellarbook.models.item_types import known_words
from cellarbook.models.recommendations import count_order_words, recommend_wines
from cellarbook.operators import baskets, facts, graphs, relational
from cellarbook.operators.affinity import attach_rules
from cellarbook.plans import campaigns, ingest, promo, subsidy, timing
from cellarbook.session import materialize, tune_session
from cellarbook.sinks.keyed import KeyedTable
from cellarbook.streaming.versions import PaidReversals
from tests.build import at
from tests.compare import rows

PAID_WINE_EXPRS = (
    "'Paid' AS payment_status",
    "'Red' AS product_title",
    "'' AS bottle_format",
    "'' AS vintage",
)


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def small_cluster(spark):
    """Return a session with size thresholds low enough that a few megabytes trigger large-scale query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    return tune_session(session)


@pytest.fixture
def broadcasts(monkeypatch):
    """Record the broadcast row count for each DataFrame that the recommender materializes."""
    row_counts = []

    def materialize_spy(df):
        df.collect()
        row_counts.append(count_broadcast_rows(df._jdf.queryExecution().executedPlan()))
        return materialize(df)

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    monkeypatch.setattr("cellarbook.session.materialize", materialize_spy)
    return row_counts


def largest_task_share(df):
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def count_scanned_rows(node):
    """Return the output row count of the leftmost scan in an executed plan."""
    while not node.nodeName().startswith("Scan"):
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node.metrics().apply("numOutputRows").value()


def count_broadcast_rows(node):
    """Return the total row count of all broadcast exchanges in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_broadcast_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_broadcast_rows(node.plan())
    row_count = (
        node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "BroadcastExchange"
        else 0
    )
    return row_count + sum(
        count_broadcast_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def get_walk_in_recommendations(spark, orders, skus):
    """Return recommendations for a customer with `orders` single-line orders cycling through `skus` SKUs.

    The shop has one additional SKU that this customer has not purchased.
    """
    sales = spark.range(orders + 1).selectExpr(
        "md5(string(id)) AS order_id",
        "if(id = 0, 'other', 'walk-in') AS customer_id",
        f"if(id = 0, 'NEW', md5(string(id % {skus}))) AS sku",
        *PAID_WINE_EXPRS,
    )
    return rows(
        recommend_wines(sales, sales).where("customer_id = 'walk-in'"), "place", "sku"
    )


def test_status_and_date_filters_are_pushed_down_to_text_export(
    spark, sample_dir, plan
):
    plan_text = plan(Shop(spark, sample_dir).paid_lines(Feature().window).select("sku"))
    assert (
        "EqualTo(payment_status,Paid)" in plan_text
        and "GreaterThanOrEqual(order_paid_date,2026-08-13)" in plan_text
    )
    assert (
        "ReadSchema: struct<sku:string,order_paid_date:string,payment_status:string>"
        in plan_text
    )


def test_date_filters_are_pushed_down_to_typed_export(spark, sample_dir, plan):
    typed_shop = Shop(
        spark, export_orders=materialize(Shop(spark, sample_dir).orders())
    )
    assert "GreaterThanOrEqual(paid_at" in plan(typed_shop.orders(Promotion().current))


def test_stored_facts_are_read_with_partition_pruning_and_no_join(
    spark, messy_dir, tmp_path, plan
):
    shop = Shop(spark, messy_dir)
    period = Feature().window
    stored_shop = Shop(
        spark, order_facts=store_order_facts(shop, str(tmp_path)).read("order_facts")
    )
    plan_text = plan(stored_shop.shipments(period))
    assert (
        re.search(r"PartitionFilters: .*>= 2026-08-01.*<= 2026-09-01", plan_text)
        and "Join" not in plan_text
    )
    assert rows(stored_shop.shipments(period).drop("paid_month")) == rows(
        shop.shipments(period)
    )


def test_prefilter_by_small_batch_avoids_shuffle(small_cluster, plan):
    df = small_cluster.range(10**9)
    batch = small_cluster.range(10**5)
    assert not re.search(r"\bExchange", plan(relational.prefilter_by_keys(df, batch)))
    assert "Broadcast" not in plan(
        relational.prefilter_by_keys(df, batch, broadcast_keys=10**5 - 1)
    )


def test_unused_item_fields_are_pruned(spark, sample_dir, plan):
    assert "product_title" not in plan(campaigns.campaign_lines(spark, sample_dir))


def test_timestamps_and_page_json_are_parsed_once(spark, sample_dir, plan):
    assert (
        plan(promo.promo_incrementality(spark, sample_dir)).count("as timestamp") == 1
    )
    assert plan(ingest.flatten_lines(spark, sample_dir)).count("from_json") == 1


def test_order_pricing_uses_broadcast_join_without_shuffle(spark, sample_dir, plan):
    plan_text = plan(subsidy.order_subsidy_bands(spark, sample_dir))
    assert "BroadcastHashJoin" in plan_text and not re.search(r"\bExchange", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        ingest.flatten_orders,
        promo.ground_subsidy_projection,
        timing.quiet_hours_reach,
        campaigns.daily_pace,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, plan, query):
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop",
        plan(query(spark, sample_dir)),
    )


def test_order_facts_handles_skewed_order_id_with_aqe_alone(small_cluster, monkeypatch):
    monkeypatch.setattr(facts, "hot_keys", lambda df, key: [])
    ids = small_cluster.range(0, 240_000, 1, 24).selectExpr(
        "if(id % 3 = 0, '', string(id)) AS order_id", "id"
    )
    order_exprs = (
        "'CA' AS ship_to_state_code",
        "xxhash64(id) AS shipping_cents",
        "timestamp_seconds(id) AS paid_at",
    )
    line_exprs = (
        f"1L AS {name}"
        for name in ("quantity", "price_total_cents", "original_total_cents")
    )
    orders = ids.selectExpr("order_id", PAID_WINE_EXPRS[0], *order_exprs)
    lines = ids.selectExpr("order_id", *PAID_WINE_EXPRS, *line_exprs)
    assert largest_task_share(facts.order_facts(orders, lines)) < 0.1


def test_order_facts_handles_skew_from_duplicate_orders_without_aqe_skew_join(
    small_cluster,
):
    small_cluster.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    ids = small_cluster.range(0, 240_000, 1, 24).selectExpr(
        "if(id % 3 = 0, 'copied', string(id)) AS order_id"
    )
    order_exprs = (
        "'CA' AS ship_to_state_code",
        "100L AS shipping_cents",
        "timestamp_seconds(0) AS paid_at",
    )
    line_exprs = (
        f"1L AS {name}"
        for name in ("quantity", "price_total_cents", "original_total_cents")
    )
    joined = facts.order_facts(
        ids.selectExpr("*", PAID_WINE_EXPRS[0], *order_exprs),
        ids.selectExpr("*", *PAID_WINE_EXPRS, *line_exprs),
    )
    assert largest_task_share(joined) < 0.1
    assert rows(joined.groupBy("bottles").count()) == [(1, 160_000), (80_000, 80_000)]


def test_hot_order_history_is_split_across_partitions(small_cluster):
    versions = small_cluster.range(0, 6_000_000, 50).withColumn(
        "order_id", F.lit("busy")
    )
    assert (
        largest_task_share(
            relational.with_previous(versions, "order_id", "id", F.col("id"))
        )
        < 0.1
    )


def make_compact_versions(ids, order_id_expr):
    """Build order versions in the `PaidReversals` input schema. Every tenth version is a refund."""
    status_expr = "if(id % 10 = 9, 'Refunded', 'Paid') AS payment_status"
    version_exprs = (
        "id AS version_id",
        f"{order_id_expr} AS order_id",
        "timestamp_seconds(id) AS seen_at",
    )
    return ids.selectExpr(*version_exprs, status_expr, "id AS item_cents")


def test_micro_batch_shuffles_and_sorts_versions_once(
    spark, tmp_path, plan, monkeypatch
):
    original_upsert, plans = KeyedTable.upsert, []

    def upsert_spy(table, changes, batch_id):
        plans.append(plan(changes.sortWithinPartitions("order_id", "version_id")))
        original_upsert(table, changes, batch_id)

    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    job = PaidReversals(Shop(spark), str(tmp_path))
    for batch_id in (0, 1):
        job.store(
            make_compact_versions(spark.range(batch_id, 100, 2), "string(id div 5)"),
            batch_id,
        )
    assert [
        re.findall(r"\(\d+\) (Exchange|Sort)\b", plan_text) for plan_text in plans
    ] == [["Exchange", "Sort"]] * 2
    assert plan(job.result()).count("Not(EqualTo(payment_status,Paid))") == 2
    assert rows(job.result(), "version_id", "lost_cents") == [
        (refund, refund - 1) for refund in range(9, 100, 10)
    ]


def test_only_hot_orders_use_blockwise_lag_even_with_stored_history(
    spark, tmp_path, monkeypatch
):
    blockwise_order_ids = []

    def with_previous_spy(df, key, position, value, in_blocks):
        if in_blocks:
            blockwise_order_ids.append(
                {row.order_id for row in df.select(key).distinct().collect()}
            )
        return relational.with_previous(df, key, position, value, in_blocks)

    monkeypatch.setattr(
        "cellarbook.streaming.versions.with_previous", with_previous_spy
    )
    versions = make_compact_versions(
        spark.range(0, 100_000, 1, 2), "if(id < 60000, 'busy', string(id div 10))"
    )
    job = PaidReversals(Shop(spark), str(tmp_path))
    is_late = F.col("version_id").isin(8, 49_158, 70_008)
    job.store(versions.where(~is_late), 0)
    job.store(versions.where(is_late), 1)
    assert blockwise_order_ids == [{"busy"}] * 2
    assert rows(job.result(), "version_id", "paid_version_id") == [
        (refund, refund - 1) for refund in range(9, 100_000, 10)
    ]


def test_attach_rules_avoids_pair_explosion_for_oversized_basket(spark):
    # Pairing the large basket's 40,000 SKUs would produce 800 million rows.
    # Each SKU is also purchased five times with one adjacent SKU.
    large_basket = spark.range(40_000).selectExpr(
        "'trade' AS order_id", "string(id) AS sku"
    )
    pair_baskets = spark.range(200_000).selectExpr(
        "string(id div 2)", "string(id % 40000)"
    )
    rules = attach_rules(
        large_basket.union(pair_baskets).selectExpr("*", *PAID_WINE_EXPRS)
    )
    assert rows(rules.groupBy("pair_orders").count()) == [(6, 40_000)]


def test_recommendations_avoid_join_explosion_on_shared_order_ids(spark):
    # Joining customers to SKUs would produce 900 million rows for each shared order ID.
    order_id_expr = (
        "explode(if(id = 0, array('own'), array('shared', 'also shared'))) AS order_id"
    )
    ids = spark.range(30_001).selectExpr(order_id_expr, "string(id) AS name")
    orders = ids.selectExpr("order_id", "name AS customer_id", PAID_WINE_EXPRS[0])
    recommended = recommend_wines(
        orders, ids.selectExpr("order_id", "name AS sku", *PAID_WINE_EXPRS)
    )
    assert rows(recommended.where("customer_id != '0'").groupBy("sku").count()) == [
        ("0", 30_000)
    ]


def test_candidates_spanning_full_catalogue_are_not_broadcast(
    small_cluster, broadcasts
):
    assert get_walk_in_recommendations(small_cluster, orders=5000, skus=5000) == [
        (1, "NEW")
    ]
    assert 0 < max(broadcasts) < 100


def test_customers_and_purchases_are_not_broadcast_even_when_files_are_small(
    spark, broadcasts
):
    id_exprs = (
        "string(id) AS order_id",
        "string(id) AS customer_id",
        "string(id % 7) AS sku",
    )
    sales = spark.range(2000).selectExpr(*id_exprs, *PAID_WINE_EXPRS)
    assert (
        recommendations.materialize(recommend_wines(sales, sales)).count() == 5 * 2000
    )
    assert 0 < max(broadcasts) < 100


def test_repeat_purchases_do_not_increase_candidate_count(spark, monkeypatch):
    original_places = recommendations._places
    max_ranks = []

    def places_spy(rank_ranges, *keys):
        max_ranks.append(rank_ranges.agg(F.max("last")).first()[0])
        return original_places(rank_ranges, *keys)

    monkeypatch.setattr(recommendations, "_places", places_spy)
    assert get_walk_in_recommendations(spark, orders=3000, skus=7) == [(1, "NEW")]
    assert set(max_ranks) == {7 + 5}


def test_featured_orders_and_offer_flags_handle_skewed_order_id_without_aqe_skew_join(
    small_cluster,
):
    small_cluster.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    ids = small_cluster.range(0, 240_000, 1, 24).selectExpr(
        "if(id % 3 = 0, 'copied', string(id)) AS order_id"
    )
    orders = ids.selectExpr(
        "*", "'Web' AS channel", "1L AS total_cents", "'' AS discount_codes"
    )
    featured = baskets.featured_orders(ids.groupBy("order_id").count(), orders)
    responses = with_offer_flags(
        orders, ids.selectExpr("*", "timestamp_seconds(0) AS paid_at"), at("2026-07-14")
    )
    assert largest_task_share(featured) < 0.1 and largest_task_share(responses) < 0.1


def test_basket_lines_handles_skewed_order_id_and_sku(small_cluster):
    skewed_keys = (
        "if(id % 3 = 0, 'hot', string(id)) AS order_id",
        "if(id % 3 = 1, 'top', string(id)) AS sku",
    )
    lines = small_cluster.range(0, 240_000, 1, 24).selectExpr(
        *skewed_keys, "id AS quantity", "true AS is_featured"
    )
    assert (
        largest_task_share(
            baskets.basket_lines(lines.withColumn("title", F.md5(F.hex("quantity"))))
        )
        < 0.1
    )


def test_featured_vintage_join_handles_skewed_sku_without_aqe_skew_join(small_cluster):
    small_cluster.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    sales = small_cluster.range(0, 240_000, 1, 24).selectExpr(
        "DATE '2026-08-01' AS local_month",
        "if(id % 3 = 0, 'top', string(id)) AS sku",
        "string(2020 + id % 2) AS magnum_vintage",
    )
    featured = baskets.join_featured_vintages(sales)
    assert largest_task_share(featured) < 0.1
    assert rows(featured.groupBy(F.col("sku") == "top").count()) == [
        (False, 160_000),
        (True, 2 * 80_000),
    ]


def test_known_words_handles_skew_from_word_in_every_title(small_cluster):
    small_cluster.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    lots = small_cluster.range(0, 120_000, 1, 24).selectExpr(
        "translate(id, '0123456789', 'abcdefghij') AS lot"
    )
    vocabulary = lots.selectExpr(
        "explode(array('pinot', 'lot' || lot)) AS word", "'Wine' AS label"
    ).distinct()
    matches = known_words(lots.selectExpr("'pinot lot' || lot AS name"), vocabulary)
    assert largest_task_share(matches) < 0.1 and matches.count() == 240_000


def test_count_order_words_handles_skew_from_word_in_every_order(small_cluster):
    small_cluster.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    ids = small_cluster.range(0, 80_000, 1, 24).selectExpr(
        "translate(id, '0123456789', 'abcdefghij') AS order_id"
    )
    word_counts = count_order_words(
        ids.selectExpr(
            "order_id", "'pinot lot' || order_id AS product_title", "1L AS count"
        )
    )
    assert largest_task_share(word_counts) < 0.1
    assert rows(word_counts.groupBy(F.col("share") == 1).count()) == [
        (False, 80_000),
        (True, 160_000),
    ]


def test_resolved_nodes_do_not_skew_pointer_jumping(small_cluster):
    small_cluster.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    forest = small_cluster.range(200_000).selectExpr(
        "id AS node",
        "if(id % 2 = 1, id - 1, NULL) AS parent",
        "if(id % 2 = 0, id, NULL) AS root",
        "id % 2 AS depth",
    )
    resolved = graphs.jump_to_grandparents(
        graphs.jump_to_grandparents(forest.where("parent IS NOT NULL"), forest), forest
    )
    assert largest_task_share(resolved) < 0.1


def test_campaign_sku_and_date_filters_are_pushed_down(spark, sample_dir, plan):
    pushed_filters = " ".join(
        re.findall(
            "PushedFilters: .*",
            plan(campaigns.campaign_goal_tracker(spark, sample_dir)),
        )
    )
    assert (
        "In(sku, [" in pushed_filters
        and "GreaterThanOrEqual(order_paid_date," in pushed_filters
    )
    assert "GreaterThanOrEqual(order_paid_date,2025-05-31)" in plan(
        subsidy.rate_stability(spark, sample_dir)
    )
    assert "GreaterThanOrEqual(order_paid_date,2024-12-31)" in plan(
        subsidy.rate_drift_by_cell(spark, sample_dir)
    )


def test_shipments_prefilters_lines_to_orders_in_period(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        "cellarbook.sources.shop.order_facts",
        lambda orders, lines, rules: (orders, lines),
    )
    shop = Shop(spark, sample_dir)
    orders, lines = shop.shipments(Promotion().current)
    matching_count = shop.paid_lines().join(orders, "order_id", "left_semi").count()
    assert (
        matching_count
        <= lines.count()
        < 1.1 * matching_count
        < shop.lines().count() / 4
    )


def test_clustered_key_lookup_scan_does_not_grow_with_table_size(spark, tmp_path):
    def measure_scanned_rows(size):
        table = KeyedTable(spark, f"{tmp_path}/{size}", ["key"])
        df = spark.range(0, size, 1, 2).selectExpr(
            "format_string('%08d', id) AS key", "id"
        )
        table.upsert(df)
        matches = table.read(
            matching=df.where(f"id = 5 OR id >= {size - 500}").select("key")
        )
        assert len(matches.collect()) == 501
        return count_scanned_rows(
            matches._jdf.queryExecution().executedPlan().executedPlan()
        )

    assert measure_scanned_rows(2_000_000) <= measure_scanned_rows(200_000) <= 40_000


def test_large_scattered_key_lookup_scans_one_parquet_page_per_key(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", "250")
    table = KeyedTable(session, str(tmp_path), ["key"])
    df = session.range(0, 1_200_000, 1, 2).selectExpr(
        "format_string('%08d', id) AS key", "id"
    )
    table.upsert(df)
    matches = table.read(matching=df.where("id % 2000 = 7").select("key"))
    assert sorted(row.id for row in matches.collect()) == list(
        range(7, 1_200_000, 2000)
    )
    assert (
        count_scanned_rows(matches._jdf.queryExecution().executedPlan().executedPlan())
        <= 600 * 1000
    )
