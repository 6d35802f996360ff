"""Tests for reading API pages, CSV exports and the audience map."""

from __future__ import annotations

import csv
import json
from datetime import datetime

import pytest

from cellarbook.operators.audiences import build_audience_directory
from cellarbook.operators.orders import get_latest_occurrences
from cellarbook.sources import pages
from cellarbook.sources.exports import (
    LINES_EXPORT_SCHEMA,
    ORDERS_EXPORT_SCHEMA,
    coerce_types,
    write_raw_export_csv,
    read_export_csv,
    write_export_csv,
)
from cellarbook.sources.formats import read_table
from cellarbook.sources.shop import Shop
from tests.build import document, line, page, raw_order, table
from tests.compare import get_single_row, rows
from tests.messy import EDGE_CASE_STRINGS

# Pairs of (raw order payload, expected values for a subset of the parsed columns).
ORDER_PARSING_CASES = [
    (
        {"shipping": {}, "shipTotal": "100", "totals": {"shipping": 2500}},
        {"shipping_cents": 2500},
    ),
    ({"shipping": 700}, {"shipping_cents": 0}),
    ({"shipTotal": 0, "shippingTotal": 900}, {"shipping_cents": 0}),
    (
        {"total": True, "totalAfterTip": 1234, "subTotal": 99.5},
        {"total_cents": 1234, "sub_total_cents": 100},
    ),
    ({"customerId": "", "customer": {"id": "c1"}}, {"customer_id": ""}),
    (
        {"customerId": None, "customer": {"id": 41}, "orderNumber": 7},
        {"customer_id": "41", "order_number": "7"},
    ),
    ({"shipTo": {}, "shippingAddress": {"state": "NY"}}, {"ship_to_state_code": "NY"}),
    (
        {"shipTo": {"zip": "01234"}, "shippingAddress": {"state": "NY"}},
        {"ship_to_state_code": "", "ship_to_zip_code": "01234"},
    ),
    ({"promotions": [], "discountCodes": "X"}, {"discount_codes": "X"}),
    (
        {"promotions": [{"title": "T"}, {"title": "", "code": "C"}, {}, 5]},
        {"discount_codes": "T|C||5"},
    ),
    (
        {"salesAssociate": {"id": "s1", "lastName": "Roe "}},
        {"sales_associate": "Roe", "sales_associate_id": "s1"},
    ),
    ({"salesAssociate": " Kim"}, {"sales_associate": " Kim", "sales_associate_id": ""}),
    (
        {
            "items": [
                {"quantity": 2},
                {"quantity": "3"},
                {"quantity": None},
                {"quantity": -1},
            ]
        },
        {"item_qty": 4},
    ),
    ({"orderPaidDate": "yesterday"}, {"paid_at": None, "order_id": "", "item_qty": 0}),
]


def parse_page_orders(spark, *raw_pages):
    return pages.page_orders(table(spark, "order_pages", raw_pages))


def test_fields_parse_identically_on_regular_and_irregular_pages(spark):
    raw_orders = [payload for payload, _ in ORDER_PARSING_CASES]
    parsed_rows = parse_page_orders(
        spark,
        page(1, raw_orders),
        page(2, [*raw_orders, "no order"]),
        page(3, {"renamed": raw_orders}),
    ).collect()
    assert len(parsed_rows) == 3 * len(ORDER_PARSING_CASES)
    for row in parsed_rows:
        expected = ORDER_PARSING_CASES[row.order_pos - 1][1]
        assert {name: row[name] for name in expected} == expected


def test_falls_back_to_first_json_array_when_orders_is_empty(spark):
    raw_pages = [
        page(1, {"z": [{"id": "first"}], "a": [{"id": "second"}], "orders": []}),
        page(2, {"a": [{"id": "other"}], "orders": [5, {"id": "named"}]}),
        page(3, {"orders": [], "a": [{"id": "behind an empty list"}]}),
        page(
            4,
            '{"orders": [{"id": "replaced"}], "orders": [{"id": "old", "id": "new"}]}',
        ),
    ]
    actual = rows(
        parse_page_orders(spark, *raw_pages), "page_id", "order_pos", "order_id"
    )
    assert actual == [(1, 1, "first"), (2, 2, "named"), (4, 1, "new")]


def test_flatten_lines_includes_order_fields_and_computes_totals(spark):
    aliased_item = {"productTitle": "", "title": "Red", "quantity": "2", "price": 1500}
    items = [aliased_item, 7, {"price": "9", "originalPrice": 5}]
    lines_df = pages.flatten_lines(
        parse_page_orders(
            spark, page(1, [raw_order("o1", None, *items), raw_order("o2", None)])
        )
    )
    columns = (
        "order_id",
        "line_pos",
        "product_title",
        "original_price_cents",
        "price_total_cents",
        "payment_status",
    )
    assert rows(lines_df, *columns) == [
        ("o1", 1, "Red", 1500, 3000, "Paid"),
        ("o1", 3, "", 5, 0, "Paid"),
    ]


def test_rejected_pages_include_raw_body_and_reason(spark):
    # The truncated body is synthetic test data.
    raw_pages = [
        page(1, [{}], status=429),
        page(2, "{}", status=None),
        page(3, '{"orders": [{"id"'),
        page(4, "{}"),
    ]
    unpacked_df = pages.unpack_pages(table(spark, "order_pages", raw_pages))
    assert rows(pages.get_rejected_pages(unpacked_df), "page_id", "reason", "body") == [
        (1, "http_error", '{"orders": [{}]}'),
        (2, "http_error", "{}"),
        (3, "bad_body", '{"orders": [{"id"'),
    ]
    assert pages.select_unpacked_orders(unpacked_df).isEmpty()


def test_latest_occurrence_is_ranked_by_fetch_time_then_page_then_position(spark):
    def make_order(total):
        return {"id": "o1", "total": total}

    raw_pages = [
        page(9, [make_order(1)], "2026-07-01"),
        page(1, [make_order(2), {}]),
        page(2, [make_order(3), make_order(4)]),
    ]
    assert rows(
        get_latest_occurrences(parse_page_orders(spark, *raw_pages)),
        "order_id",
        "total_cents",
    ) == [("o1", 4)]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    titles = [*EDGE_CASE_STRINGS, "long " * 5000, "nul\0inside"]
    lines = [line(title, "A", title) for title in titles]
    write_raw_export_csv(
        table(spark, "export_lines", [*lines, {}]),
        LINES_EXPORT_SCHEMA,
        f"{tmp_path}/csv",
    )
    reloaded_df = read_export_csv(spark, f"{tmp_path}/csv", LINES_EXPORT_SCHEMA)
    assert rows(reloaded_df, "order_id", "product_title") == sorted(
        (title, title) for title in [*titles, ""]
    )


@pytest.mark.parametrize(
    ("layout", "flatten"),
    [
        (ORDERS_EXPORT_SCHEMA, pages.flatten_orders),
        (LINES_EXPORT_SCHEMA, pages.flatten_lines),
    ],
)
def test_csv_round_trip_preserves_typed_rows(
    spark, tmp_path, messy_dir, layout, flatten
):
    typed_df = flatten(pages.page_orders(Shop(spark, messy_dir).table("order_pages")))
    write_export_csv(typed_df, layout, f"{tmp_path}/csv")
    reloaded_df = coerce_types(
        read_export_csv(spark, f"{tmp_path}/csv", layout), layout
    )
    assert rows(reloaded_df, *layout.typed_columns) == rows(
        typed_df, *layout.typed_columns
    )


def write_csv(path, header, *records, encoding="utf-8"):
    with open(path, "w", newline="", encoding=encoding) as file:
        writer = csv.DictWriter(file, header)
        writer.writeheader()
        writer.writerows(records)
    return str(path)


def test_csv_columns_are_resolved_by_name_and_invalid_values_are_counted(
    spark, tmp_path
):
    header = [
        "extra",
        *(field.header for field in reversed(ORDERS_EXPORT_SCHEMA.fields)),
    ]
    record = {
        "id": "NA",
        "total": "$9",
        "tax": "",
        "itemQty": "2.0",
        "shippingTotal": " ",
        "clubTitle": 'a,"b"\nc',
    }
    path = write_csv(
        tmp_path / "orders.csv", header, record | {"orderPaidDate": "2026-07-01"}
    )
    typed_row = get_single_row(
        coerce_types(read_table(spark, "export_orders", path), ORDERS_EXPORT_SCHEMA)
    )
    expected = {
        "order_id": "NA",
        "total_cents": 0,
        "item_qty": 2,
        "club_title": 'a,"b"\nc',
        "bad_values": 2,
    }
    assert typed_row.items() >= (expected | {"paid_at": datetime(2026, 7, 1)}).items()


def test_reads_csv_with_utf8_bom(spark, tmp_path):
    header = [field.header for field in ORDERS_EXPORT_SCHEMA.fields]
    path = write_csv(
        tmp_path / "orders.csv", header, {"id": "o1"}, encoding="utf-8-sig"
    )
    assert rows(read_export_csv(spark, path, ORDERS_EXPORT_SCHEMA), "order_id") == [
        ("o1",)
    ]


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    header = [field.header for field in ORDERS_EXPORT_SCHEMA.fields]
    write_csv(tmp_path / "a.csv", header, {"id": "o1"})
    write_csv(tmp_path / "b.csv", header[::-1], {"id": "o2"})
    with pytest.raises(Exception, match="header does not conform"):
        read_export_csv(spark, str(tmp_path), ORDERS_EXPORT_SCHEMA).collect()


def test_missing_csv_column_error_includes_column_name(spark, tmp_path):
    path = write_csv(
        tmp_path / "lines.csv",
        [
            field.header
            for field in LINES_EXPORT_SCHEMA.fields
            if field.header != "priceTotal"
        ],
    )
    with pytest.raises(ValueError, match="lacks these columns: priceTotal"):
        read_export_csv(spark, path, LINES_EXPORT_SCHEMA)


def test_latest_file_determines_customer_audience(spark):
    # The truncated shard is synthetic test data.
    files = [
        document(
            {
                "cust2aud": {"moved": "1", "cleared": "2", "kept": "VIP"},
                "members": ["cleared"],
            },
            file_id=1,
        ),
        document(
            '{"cust2aud": {"moved": "5", "moved": "4", "cleared": null, "blank": ""}}',
            file_id=2,
        ),
        document(
            {"members": ["member", "member", "kept"], "cust2aud": "none"}, file_id=3
        ),
        document('{"cust2aud": {"moved": "6"', file_id=4),
    ]
    assert rows(build_audience_directory(table(spark, "audience_files", files))) == [
        ("blank", "", False, "7"),
        ("cleared", "", True, "3"),
        ("kept", "VIP", True, "VIP"),
        ("member", None, True, "3"),
        ("moved", "4", False, "4"),
    ]


def test_json_documents_are_read_one_per_file(spark, tmp_path):
    for name, audience in (("a", "1"), ("b", "2")):
        content = {"orders": [{"id": name}], "cust2aud": {"c1": audience}}
        (tmp_path / f"{name}.json").write_text(json.dumps(content, indent=2))
    pages_df, audience_files_df = (
        read_table(spark, name, f"{tmp_path}/*.json")
        for name in ("order_pages", "audience_files")
    )
    assert rows(pages.page_orders(pages_df), "order_id") == [("a",), ("b",)]
    assert rows(
        build_audience_directory(audience_files_df), "customer_id", "audience"
    ) == [("c1", "2")]


def test_reads_planning_tables_from_json_lines_or_csv(spark, tmp_path):
    (tmp_path / "campaigns.json").write_text(
        '{"campaign_id": 1, "start_date": "2026-07-14", "skus": ["A"]}\n'
    )
    (tmp_path / "zones.csv").write_text(
        "state_code,utc_offset,zone_name\nON,-4,Eastern\n"
    )
    assert rows(
        read_table(spark, "campaigns", f"{tmp_path}/campaigns.json"),
        "campaign_id",
        "skus",
    ) == [(1, ["A"])]
    assert rows(read_table(spark, "state_zones", f"{tmp_path}/zones.csv")) == [
        ("ON", -4, "Eastern")
    ]


def test_shop_defaults_to_us_time_zones(spark, sample_dir):
    columns = ("state_code", "utc_offset")
    assert rows(Shop(spark).zones(), *columns) == rows(
        Shop(spark, sample_dir).zones(), *columns
    )


def test_missing_table_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="export_orders is needed"):
        Shop(spark).orders()
