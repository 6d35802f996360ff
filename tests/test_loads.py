"""Tests for the export and backfill jobs, including reruns and recovery from interruptions."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pytest

from cellarbook import Period, Promotion
from cellarbook.jobs.backfill import OrderHistory
from cellarbook.jobs.export import export_order_history, read_export_tables
from cellarbook.jobs.promo_report import export_and_report_promotion
from cellarbook.sinks.shelf import VersionedStore
from cellarbook.sources.exports import ORDERS_EXPORT_SCHEMA
from tests.build import page, raw_order, make_shop
from tests.compare import rows
from tests.stops import Stopped, stop_before_recording

SUMMER = Period.of_days(date(2026, 6, 1), date(2026, 8, 17))
BOTTLE = {"sku": "A", "quantity": 1, "price": 2550}

PAGES = [
    page(
        1,
        [
            raw_order("june", "2026-06-30T23:59:59Z", BOTTLE, total=2550),
            raw_order("early", "2026-07-02", BOTTLE),
        ],
    ),
    page(
        2,
        [
            raw_order("mid", "2026-07-15", BOTTLE, BOTTLE),
            raw_order("late", "2026-08-16"),
        ],
    ),
    page(
        3,
        [
            raw_order("outside", "2026-08-17"),
            raw_order("undated", None),
            raw_order(None, "2026-07-03"),
        ],
    ),
    page(4, None, status=429),
]
EXPECTED_ORDER_MONTHS = [("early", 7), ("june", 6), ("late", 8), ("mid", 7)]


def months(df):
    return [
        (order_id, month.month)
        for order_id, month in rows(df, "order_id", "paid_month")
    ]


def test_export_writes_plain_csv_and_supersedes_previous_version(
    spark, tmp_path, caplog
):
    export_order_history(make_shop(spark, order_pages=PAGES), SUMMER, str(tmp_path))
    june = Period.of_days(date(2026, 6, 1), date(2026, 7, 1))
    export_order_history(make_shop(spark, order_pages=PAGES), june, str(tmp_path))
    version = VersionedStore(spark, str(tmp_path)).latest()
    files = Path(version.path).glob("orders.csv/*.csv")
    (record,) = [
        record
        for file in files
        for record in csv.DictReader(file.read_text().splitlines())
    ]
    assert list(record) == [field.header for field in ORDERS_EXPORT_SCHEMA.fields]
    assert (record["id"], record["total"], record["customerId"]) == (
        "june",
        "25.50",
        "",
    )
    assert rows(
        read_export_tables(version)["export_lines"], "order_id", "price_total_cents"
    ) == [("june", 2550)]
    assert rows(version.read("quarantine"), "page_id", "reason") == [(4, "http_error")]
    assert "no exported order has a shipping charge" in caplog.text


def test_promo_job_reruns_incomplete_export_and_reuses_completed_export(
    spark, tmp_path
):
    def run_job():
        shop = make_shop(spark, order_pages=PAGES)
        return export_and_report_promotion(
            shop, SUMMER, Promotion(), str(tmp_path), allow_empty=True
        )

    for stage in ("export", "report"):
        with stop_before_recording(stage), pytest.raises(Stopped):
            run_job()
    assert rows(run_job().read("verdict"), "shipped_orders") == [(0,)]
    assert VersionedStore(spark, f"{tmp_path}/export").numbers() == [0]
    assert len(list(tmp_path.glob("export/*/orders.csv"))) == 2


def test_interrupted_backfill_resumes_without_reprocessing_committed_slices(
    spark, tmp_path
):
    shop = make_shop(spark, order_pages=PAGES)
    with stop_before_recording("months", after=1), pytest.raises(Stopped):
        OrderHistory(spark, str(tmp_path)).load(shop, SUMMER, slices_per_commit=1)
    history = OrderHistory(spark, str(tmp_path))
    assert months(history.orders()) == [("june", 6)]
    assert history.load(shop, SUMMER) == []
    assert months(history.orders()) == EXPECTED_ORDER_MONTHS
    commits = VersionedStore(spark, f"{tmp_path}/months").newest_first()
    assert [commit.notes["months"] for commit in commits] == [
        ["2026-07-01", "2026-08-01"],
        ["2026-06-01"],
    ]
    assert rows(history.quarantined_orders(), "order_id", "reason") == [
        ("", "no_id"),
        ("undated", "no_date"),
    ]
    assert rows(history.quarantined_pages(), "page_id") == [(4,)]


def test_partial_reload_preserves_other_days_and_moves_updated_orders_between_months(
    spark, tmp_path
):
    history = OrderHistory(spark, str(tmp_path))
    history.load(make_shop(spark, order_pages=PAGES), SUMMER)
    refetched_page = page(
        5,
        [
            raw_order("june", "2026-07-11", BOTTLE, BOTTLE),
            raw_order("mid", "2026-07-15", BOTTLE),
        ],
    )
    mid_july = Period.of_days(date(2026, 7, 10), date(2026, 7, 20))
    history.load(make_shop(spark, order_pages=[*PAGES, refetched_page]), mid_july)
    assert months(history.orders()) == [
        ("early", 7),
        ("june", 7),
        ("late", 8),
        ("mid", 7),
    ]
    assert months(history.lines()) == [
        ("early", 7),
        ("june", 7),
        ("june", 7),
        ("mid", 7),
    ]


def test_partial_reload_matches_full_load_when_orders_move_out_of_reload_window(
    spark, tmp_path
):
    new_paid_dates = {
        "same month": "2026-07-25",
        "other month": "2026-06-02",
        "out of range": "2026-09-01",
        "undated": None,
    }
    initial_pages = [
        *PAGES,
        page(
            5,
            [raw_order(order_id, "2026-07-15", BOTTLE) for order_id in new_paid_dates],
        ),
    ]
    updated_pages = [
        *initial_pages,
        page(
            6,
            [
                raw_order(order_id, paid_date, BOTTLE, BOTTLE)
                for order_id, paid_date in new_paid_dates.items()
            ],
        ),
    ]
    reloaded = OrderHistory(spark, f"{tmp_path}/reloaded")
    fresh = OrderHistory(spark, f"{tmp_path}/fresh")
    reloaded.load(make_shop(spark, order_pages=initial_pages), SUMMER)
    # Null out the bodies of previously loaded pages, since they must not be parsed again.
    reload_pages = [
        *(loaded_page | {"body": None} for loaded_page in initial_pages),
        updated_pages[-1],
    ]
    reloaded.load(
        make_shop(spark, order_pages=reload_pages),
        Period.of_days(date(2026, 7, 10), date(2026, 7, 20)),
    )
    fresh.load(make_shop(spark, order_pages=updated_pages), SUMMER)
    assert months(reloaded.orders()) == [
        *EXPECTED_ORDER_MONTHS,
        ("other month", 6),
        ("same month", 7),
    ]
    for read_table in (
        OrderHistory.orders,
        OrderHistory.lines,
        OrderHistory.quarantined_orders,
    ):
        assert rows(read_table(reloaded)) == rows(read_table(fresh))
    assert rows(reloaded.audit(SUMMER)) == rows(fresh.audit(SUMMER))


def test_audit_reconciles_ingested_orders_and_warns_without_shipping_charges(
    spark, tmp_path, caplog
):
    # The two malformed pages are synthetic: each is a complete JSON object with trailing content.
    malformed_pages = [
        page(5, '{"orders":[{"id":"a"}]},"cursor":"x"'),
        page(6, '{"orders":[{"id":"b"}]}}]} <html>'),
    ]
    refetched_page = page(7, [raw_order("late", "2026-08-16", shipTo={"state": "CA"})])
    history = OrderHistory(spark, str(tmp_path))
    history.load(
        make_shop(spark, order_pages=[*PAGES, *malformed_pages, refetched_page]), SUMMER
    )
    audit_df = history.audit(SUMMER)
    stored_counts = {"orders": 4, "lines": 4, "with_state": 1, "band_1": 1}
    excluded_counts = {
        "bad_pages": 3,
        "blank_id": 1,
        "superseded": 1,
        "undated": 1,
        "out_of_range": 1,
    }
    assert (
        dict(
            rows(
                audit_df.filter("period = 'all' AND row_count > 0"),
                "figure",
                "row_count",
            )
        )
        == stored_counts | excluded_counts
    )
    assert rows(audit_df.filter("warning"), "period") == [
        ("2026-06",),
        ("2026-07",),
        ("2026-08",),
        ("all",),
    ]
    assert "no stored order has a shipping charge" in caplog.text
