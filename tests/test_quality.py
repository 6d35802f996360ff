"""Tests for load checks, field profiling and export reconciliation."""

from __future__ import annotations

from cellarbook.operators import quality
from cellarbook.sources.pages import extract_order_occurrences
from tests.build import line, order, page, make_shop, table
from tests.compare import rows


def test_charge_bands_include_lower_bound_only(spark):
    orders = [
        order("o", shipping_total=charge)
        for charge in ("-1", "n/a", "0.01", "1.49", "1.50", "150")
    ]
    orders += [order("o", ship_to_state_code=" "), order("o", ship_to_state_code="")]
    bands = rows(
        quality.build_charge_histogram(make_shop(spark, export_orders=orders).orders()),
        "band",
        "order_count",
    )
    assert [count for _, count in bands] == [2, 2, 1, 0, 0, 0, 0, 1]


def test_field_profile_counts_all_orders_including_empty_ones(spark):
    pages = table(
        spark,
        "order_pages",
        [page(1, [{"total": 1}, {"total": "1", "note": None}, {"total": 2.5}, {}, 5])],
    )
    profile = quality.profile_order_fields(extract_order_occurrences(pages))
    expected = [("note", "null", 25), ("total", "number", 50), ("total", "string", 25)]
    assert rows(profile, "field_name", "json_type", "order_pct") == expected


def test_reconciliation_reports_every_mismatch_type(spark):
    def make_order(order_id, quantity="2", sub_total="20"):
        return order(order_id, item_qty=quantity, sub_total=sub_total)

    def make_lines(order_id, **overrides):
        return [
            line(order_id, "A", "Red", 1, 10, line_item_id="l1"),
            line(order_id, "A", "Red", 1, 10, **overrides),
        ]

    orders = [
        *map(make_order, ["sound", "twice", "twice", "bare", "copied", "stale"]),
        make_order("off", "3", "19.99"),
    ]
    lines = [
        *make_lines("copied", line_item_id="l1"),
        *make_lines("stale", payment_status="Pending"),
    ]
    lines += [
        row
        for order_id in ("sound", "twice", "orphan", "off")
        for row in make_lines(order_id)
    ]
    shop = make_shop(spark, export_orders=orders, export_lines=lines)
    assert rows(quality.reconcile_exports(shop.orders(), shop.lines())) == [
        ("bare", "no_lines", 1, 0),
        ("copied", "repeated_line", 1, 2),
        ("off", "quantity", 1, 2),
        ("off", "sub_total", 1, 2),
        ("orphan", "no_order", 0, 2),
        ("stale", "status", 1, 2),
        ("twice", "repeated_order", 2, 2),
    ]
