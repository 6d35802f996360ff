"""Tests for the featured magnum basket report and product association rules."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import permutations
from random import Random

import pytest

from cellarbook import Feature, Shop
from cellarbook.jobs import InsufficientDataError
from cellarbook.jobs.basket_report import write_basket_report
from cellarbook.operators import baskets
from cellarbook.operators.affinity import attach_rules
from cellarbook.operators.facts import paid_wine
from cellarbook.session import materialize
from cellarbook.sinks.reports import read_report
from tests.build import line, with_read_counter, order, make_shop
from tests.compare import assert_same_rows, get_single_row, rows

LINES = [
    line("o1", "M14", "2014 Red 1.5L", 2, 180, original_total="200"),
    line("o1", "M15", "2015 Red Magnum", 1, 100),
    line("o1", "FEE", "Tasting Fee", 1, 30),
    line(
        "o2",
        "M14",
        "2014 Red 1.5L",
        3,
        270,
        original_total="300",
        order_paid_date="2026-09-01T06:59:59Z",
    ),
    line("o3", "WHT", "2020 White", 6, 120),
    line("o4", "M14", "2014 Red 1.5L", 9, 900, order_paid_date="2026-09-01T07:00:00Z"),
    line("o5", "M14", "2014 Red 1.5L", 9, 900, payment_status="Refunded"),
]


@pytest.fixture(scope="module")
def shop(spark):
    duplicate_orders = [
        order("o1", total="310", discount_codes="A|B"),
        order("o1", total="310", payment_status="Pending"),
    ]
    return make_shop(
        spark, export_lines=LINES, export_orders=[*duplicate_orders, order("o3")]
    )


@pytest.fixture(scope="module")
def edition(shop, tmp_path_factory):
    return write_basket_report(shop, Feature(), str(tmp_path_factory.mktemp("baskets")))


def test_summary_has_featured_sales_attach_and_depth_metrics(edition):
    summary = get_single_row(edition.read("summary"))
    expected = {
        "label": "2014 magnums",
        "skus": "M14",
        "units": 5,
        "order_count": 2,
        "revenue_cents": 45000,
        "units_per_order": 2.5,
        "avg_price_cents": 9000,
        "discount_pct": 10,
        "basket_cents": 55000,
        "attach_cents": 10000,
        "attach_bottles": 1,
        "attach_orders": 1,
        "attach_rate_pct": 50,
        "attach_per_order_cents": 5000,
        "attach_share_pct": 200 / 11,
        "deep_featured_orders": 1,
        "deep_any_orders": 2,
        "deep_featured_pct": 50,
        "deep_any_pct": 100,
    }
    assert summary == pytest.approx(expected)


def test_report_lists_all_magnums_for_audit(edition):
    report = read_report(edition)
    assert list(report) == [
        "window",
        "featured",
        "attach",
        "depth_pct_3plus",
        "all_magnums",
    ]
    depth = report["depth_pct_3plus"]
    order_count = report["featured"]["order_count"]
    assert depth["deep_any_pct"] == pytest.approx(
        100 * depth["deep_any_orders"] / order_count
    )
    assert [(row["sku"], row["is_featured"]) for row in report["all_magnums"]] == [
        ("M14", True),
        ("M15", False),
    ]


def test_report_writes_supporting_tables(edition):
    assert rows(edition.read("channels")) == [("Web", 2, 4, 62000)]
    assert rows(edition.read("discount_codes")) == [("(none)", 1, 1), ("A|B", 1, 2)]
    assert rows(edition.read("daily")) == [
        (date(2026, 8, 20), 2, 1, 18000),
        (date(2026, 8, 31), 3, 1, 27000),
    ]
    assert rows(edition.read("depths")) == [(2, 1, 50), (3, 1, 50)]
    assert rows(edition.read("window_summary")) == [(5, 3, 12, 67000)]
    assert rows(edition.read("top_attached"), "sku") == [("M15",)]
    assert rows(edition.read("top_sellers"), "place", "sku") == [
        (1, "WHT"),
        (2, "M14"),
        (3, "M15"),
    ]


def test_report_scans_lines_once_and_computes_baskets_once(
    spark, shop, tmp_path, monkeypatch
):
    original_lookup, join_keys = baskets.lookup, []

    def spy_lookup(df, lookup_df, keys, *args):
        join_keys.append(keys)
        return original_lookup(df, lookup_df, keys, *args)

    monkeypatch.setattr(baskets, "lookup", spy_lookup)
    lines_df, read_counter = with_read_counter(shop.table("export_lines"))
    write_basket_report(
        Shop.of(spark, shop, export_lines=lines_df), Feature(), str(tmp_path)
    )
    assert read_counter.value == len(LINES)
    assert join_keys == [["order_id"], ["sku"]]


@pytest.mark.parametrize("vintage", ["2014", ""])
def test_materialized_baskets_keep_duplicates_and_lines_missing_id_sku_or_title(
    spark, vintage
):
    incomplete_lines = [
        line(None, None, "2014 Magnum", 3, 90),
        line(None, "X", None, 2, 10),
        line("o1", None, "White", 1, 5),
    ]
    shop = make_shop(
        spark,
        export_lines=[
            *LINES,
            *LINES,
            *incomplete_lines,
            line("o3", "TM", "2014 Magnum Tasting", 4, 80),
        ],
    )
    wine_df = paid_wine(shop.lines())
    baseline_df, label = baskets.build_featured_set(wine_df, vintage)
    magnums_df, _ = baskets.build_featured_set(wine_df.filter("is_magnum"), vintage)
    materialized_df = materialize(
        baskets.basket_lines(baskets.union_non_featured_wine(magnums_df, wine_df))
    )
    assert rows(baskets.featured_kpis(materialized_df, label)) == rows(
        baskets.featured_kpis(baseline_df, label)
    )
    assert rows(baskets.attached_lines(materialized_df)) == rows(
        baskets.attached_lines(baseline_df)
    )
    assert rows(
        materialized_df.filter("order_id = '' OR sku = ''"),
        "order_id",
        "sku",
        "is_attached",
    ) == [
        ("", "", False),
        ("", "X", True),
        ("o1", "", False),
    ]


def test_featured_units_do_not_scan_non_featured_wine(shop):
    magnums_df, _ = baskets.build_featured_set(
        paid_wine(shop.lines(Feature().window)).filter("is_magnum"), "2014"
    )
    lines_df, read_counter = with_read_counter(shop.table("export_lines"))
    wine_df = paid_wine(Shop(shop.spark, export_lines=lines_df).lines(Feature().window))
    assert rows(
        baskets.featured_units_by_order(
            baskets.union_non_featured_wine(magnums_df, wine_df)
        )
    ) == [("o1", 2), ("o2", 3)]
    assert read_counter.value == 0


def test_unsold_vintage_falls_back_to_all_magnums_with_warning(shop, tmp_path, caplog):
    summary_df = write_basket_report(shop, Feature(vintage="1999"), str(tmp_path)).read(
        "summary"
    )
    assert rows(summary_df, "label", "skus", "units", "attach_cents") == [
        ("all magnums", "M14|M15", 6, 0)
    ]
    assert "no magnum of vintage 1999" in caplog.text


def test_window_without_magnums_raises_insufficient_data(shop, tmp_path):
    with pytest.raises(InsufficientDataError, match="no magnums"):
        write_basket_report(
            shop, Feature(date(2026, 1, 1), date(2026, 2, 1)), str(tmp_path)
        )


def test_featured_orders_keep_duplicates_and_leave_orphan_details_null(shop):
    lines_df, _ = baskets.build_featured_set(
        paid_wine(shop.lines(Feature().window)), "2014"
    )
    orders_df = baskets.featured_orders(
        baskets.featured_units_by_order(lines_df), shop.orders(), keep_orphans=True
    )
    assert rows(orders_df, "order_id", "channel", "featured_units") == [
        ("o1", "Web", 2)
    ] * 2 + [("o2", None, 3)]


def test_bottle_with_featured_sku_is_not_counted_as_attached(spark):
    export_lines = [
        line("o1", "X", "2014 Magnum"),
        line("o2", "Y", "2014 Magnum"),
        line("o2", "X", "2014 Bottle", 1, 40),
    ]
    lines_df, _ = baskets.build_featured_set(
        paid_wine(make_shop(spark, export_lines=export_lines).lines()), "2014"
    )
    baskets_df = baskets.order_baskets(lines_df)
    assert rows(baskets_df, "order_id", "basket_cents", "attach_cents") == [
        ("o1", 0, 0),
        ("o2", 4000, 0),
    ]


def test_order_with_two_vintages_counts_once_in_total(edition):
    vintages_df = edition.read("vintages")
    assert rows(vintages_df, "vintage", "units", "order_count") == [
        ("2014", 5, 2),
        ("2015", 1, 1),
        ("all", 6, 2),
    ]


def test_top_products_breaks_ties_by_code_point(spark):
    export_lines = [line("o1", sku, "Red") for sku in ("😀", "￮", "b", "B")]
    top_df = baskets.top_products(
        make_shop(spark, export_lines=export_lines).lines(), 3
    )
    assert rows(top_df, "place", "sku", "left_out") == [
        (1, "B", 1),
        (2, "b", 1),
        (3, "￮", 1),
    ]


@pytest.mark.parametrize("tile_skus", [4, 256])
def test_attach_rules_match_brute_force_pair_counts(spark, tile_skus):
    rng = Random(0)
    sizes = [1, 2, 3, 4, 4] * 12 + [9, 12, 20, 20, 25, 30, 35, 40]
    basket_skus = [
        [f"s{sku}" for sku in rng.sample(range(max(size, 14)), size)] for size in sizes
    ]
    valid_lines = [
        line(f"o{i}", sku, "Red") for i, skus in enumerate(basket_skus) for sku in skus
    ]
    ignored_lines = [
        line("", "s1", "Red"),
        line("o1", "", "Red"),
        line("o1", "FEE", "Tasting"),
        *valid_lines[:30],
    ]
    sku_counts = Counter(sku for skus in basket_skus for sku in skus)
    pair_counts = Counter(
        pair for skus in basket_skus for pair in permutations(skus, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            sku_counts[a],
            sku_counts[b],
            100 * count / sku_counts[a],
            count * len(sizes) / (sku_counts[a] * sku_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 5
    ]
    lines_df = make_shop(spark, export_lines=valid_lines + ignored_lines).lines()
    assert_same_rows(rows(attach_rules(lines_df, tile_skus=tile_skus)), expected)
