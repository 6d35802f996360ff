"""Tests that restarted streaming jobs produce the same results as an uninterrupted batch run."""

from __future__ import annotations

import time
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cellarbook import Shop
from cellarbook.plans import streams_sql
from cellarbook.streaming.board import DashboardSections
from cellarbook.streaming.exports import LiveOrderFacts, MagnumSales, OrderVelocity
from cellarbook.streaming.feeds import read_parquet_stream, replay
from cellarbook.streaming.pages import LivePageActuals, LoadQualityMonitor, PageIngest
from cellarbook.streaming.versions import (
    LiveActuals,
    PaidReversals,
    DailyShippingSubsidy,
)
from tests.build import (
    make_campaign,
    document,
    make_df,
    item,
    line,
    order,
    page,
    raw_order,
    make_shipment,
    make_shipping_shop,
    make_shop,
    make_order_version,
)
from tests.compare import assert_matches_sql, rows
from tests.messy import generate_messy_tables, write_rows, write_tables
from tests.stops import stop_after_recording, stop_before_recording


class StreamJobHarness:
    """Write input files to landing directories and process them with a new job instance on each run."""

    def __init__(self, job, shop, root: Path):
        self.job_type = job
        self.shop = shop
        self.root = root

    def land(self, table_name, new_rows):
        landing_dir = self.root / table_name
        write_rows(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            table_name,
            new_rows,
        )

    def job(self):
        return self.job_type(self.shop, str(self.root / "job"))

    def feeds(self):
        source_schemas = self.job_type.feeds.items()
        return [
            read_parquet_stream(self.shop.spark, str(self.root / table_name), schema)
            for table_name, schema in source_schemas
        ]

    def catch_up(self, *new_rows):
        if new_rows:
            self.land(*self.job_type.feeds, list(new_rows))
        return self.job().catch_up(*self.feeds())


@pytest.mark.parametrize(
    ("job", "stop", "shelf", "sql"),
    [
        (
            LiveActuals,
            stop_before_recording,
            "published",
            streams_sql.CAMPAIGN_ACTUALS_LIVE,
        ),
        (
            LivePageActuals,
            stop_before_recording,
            "published",
            streams_sql.PAGES_TO_LIVE_ACTUALS,
        ),
        (
            DailyShippingSubsidy,
            stop_after_recording,
            "published",
            streams_sql.STREAM_SUBSIDY_METER,
        ),
        (
            PaidReversals,
            stop_after_recording,
            "history",
            streams_sql.STREAM_PAID_REVERSALS,
        ),
        (LiveOrderFacts, stop_after_recording, "table", streams_sql.STREAM_ORDER_FACTS),
        (MagnumSales, stop_before_recording, "table", streams_sql.STREAM_MAGNUM_SALES),
        (
            OrderVelocity,
            stop_after_recording,
            "table",
            streams_sql.STREAM_ORDER_VELOCITY,
        ),
        (
            LoadQualityMonitor,
            stop_before_recording,
            "table",
            streams_sql.STREAM_LOAD_ALARM,
        ),
        (
            DashboardSections,
            stop_after_recording,
            "table",
            streams_sql.STREAM_DASHBOARD_SECTIONS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_output_is_exactly_once_after_mid_trigger_failure(
    spark, messy_dir, tmp_path, job, stop, shelf, sql
):
    harness = StreamJobHarness(job, Shop(spark, messy_dir), tmp_path)
    tables = generate_messy_tables(seed=1)
    for table_name in job.feeds:
        harness.land(table_name, tables[table_name][1::2])
    harness.catch_up()
    for table_name in job.feeds:
        harness.land(table_name, tables[table_name][::2])
    with stop(shelf), pytest.raises(StreamingQueryException, match="Stopped"):
        harness.catch_up()
    assert_matches_sql(harness.catch_up(), messy_dir, sql)


def test_page_ingest_resumes_after_a_failed_trigger(spark, messy_dir, tmp_path):
    harness = StreamJobHarness(PageIngest, Shop(spark), tmp_path)
    pages = generate_messy_tables(seed=1)["order_pages"]
    harness.catch_up(*pages[:40])
    harness.land("order_pages", pages[40:80])
    harness.land("order_pages", pages[80:])
    last_file = tmp_path / "order_pages" / "2.parquet"
    original_bytes = last_file.read_bytes()
    # Corrupt the file so that the trigger fails after other tasks have written rows.
    last_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        harness.catch_up()
    assert harness.job().table("pages").count() == 40
    last_file.write_bytes(original_bytes)
    result_df = harness.catch_up()
    assert_matches_sql(result_df, messy_dir, streams_sql.STREAM_PAGE_INGEST)
    rejected_rows = rows(result_df.filter("outcome != 'loaded'"), "page_id", "outcome")
    assert (
        rejected_rows
        and rows(harness.job().table("quarantine"), "page_id", "reason")
        == rejected_rows
    )


def test_live_actuals_handle_refunds_late_versions_and_audience_map_changes(
    spark, tmp_path
):
    def make_shop_with_audience(audience):
        files = [document({"cust2aud": {"c1": audience}}, file_id=1)]
        campaigns = [make_campaign(1, "2026-07-14", "2026-07-25", "A")]
        return make_shop(
            spark, audience_files=files, campaigns=campaigns, campaign_goals=[]
        )

    def get_audience_revenue(actuals_df):
        return rows(
            actuals_df.filter("section = 'audiences' AND txn > 0"), "entry", "rev"
        )

    first_order = make_order_version(
        10, "o1", "2026-07-15", item("A", 1, 10000), customer_id="c1"
    )
    second_order = make_order_version(11, "o2", "2026-07-15", item("A", 2, 10000))
    refund = second_order | {"version_id": 12, "payment_status": "Refunded"}
    harness = StreamJobHarness(LiveActuals, make_shop_with_audience("1"), tmp_path)
    assert get_audience_revenue(harness.catch_up(first_order, second_order)) == [
        ("1", 100),
        ("7", 200),
    ]
    assert get_audience_revenue(
        harness.catch_up(first_order, refund, make_order_version(9, "o1", None))
    ) == [("1", 100)]
    assert get_audience_revenue(
        StreamJobHarness(LiveActuals, make_shop_with_audience("2"), tmp_path).catch_up(
            second_order
        )
    ) == [("2", 100)]
    assert harness.job().published.numbers() == [0, 1, 2]


def test_live_actuals_backfill_earlier_orders_for_new_campaign(spark, tmp_path):
    def write_campaigns(*skus):
        campaigns = [
            make_campaign(campaign_id, "2026-07-14", "2026-07-25", sku)
            for campaign_id, sku in enumerate(skus)
        ]
        return write_tables(
            tmp_path / "shop",
            {"campaigns": campaigns, "campaign_goals": [], "audience_files": []},
        )

    def ingest_and_get_totals(order_version):
        harness.land("order_versions", [order_version])
        return rows(
            job.catch_up(*harness.feeds()).filter("section = 'totals'"),
            "campaign_id",
            "txn",
        )

    harness = StreamJobHarness(LiveActuals, Shop(spark, write_campaigns("A")), tmp_path)
    job = harness.job()
    items = (item("A", 1, 100), item("B", 1, 100))
    assert ingest_and_get_totals(make_order_version(1, "o1", "2026-07-15", *items)) == [
        (0, 1)
    ]
    write_campaigns("A", "B")
    assert ingest_and_get_totals(make_order_version(2, "o2", "2026-07-15", *items)) == [
        (0, 2),
        (1, 2),
    ]


def test_late_version_updates_or_retracts_reversal(spark, tmp_path):
    def make_version(version_id, status):
        return make_order_version(
            version_id, "o1", None, item("A", version_id, 100), payment_status=status
        )

    def ingest_and_get_reversals(*versions):
        return rows(
            harness.catch_up(*versions), "version_id", "paid_version_id", "lost_cents"
        )

    harness = StreamJobHarness(PaidReversals, Shop(spark), tmp_path)
    assert ingest_and_get_reversals(
        make_version(1, "Paid"), make_version(9, "Refunded")
    ) == [(9, 1, 100)]
    assert ingest_and_get_reversals(
        make_version(3, "Paid"), make_version(3, "Paid")
    ) == [(9, 3, 300)]
    assert ingest_and_get_reversals(make_version(5, None)) == [(5, 3, 300)]


def test_reversals_skip_duplicates_and_missing_order_ids_and_treat_nulls_as_empty(
    spark, tmp_path
):
    def ingest_and_get_reversals(batch_id, *versions):
        job.store(
            job.transform(make_df(spark, job.feeds["order_versions"], versions)),
            batch_id,
        )
        return rows(
            job.result(),
            "version_id",
            "payment_status",
            "paid_version_id",
            "lost_cents",
        )

    job = PaidReversals(Shop(spark), str(tmp_path))
    paid_version = make_order_version(1, "o1", None, order_items=None)
    null_status_version = make_order_version(2, "o1", None, payment_status=None)
    missing_id_versions = [
        make_order_version(3, "", None),
        make_order_version(4, "", None, payment_status="Refunded"),
        make_order_version(5, None, None),
    ]
    assert ingest_and_get_reversals(0) == []
    assert (
        ingest_and_get_reversals(
            1, null_status_version, null_status_version, *missing_id_versions
        )
        == []
    )
    assert ingest_and_get_reversals(
        2, paid_version, paid_version, null_status_version
    ) == [(2, "", 1, 0)]


def test_load_quality_warning_clears_when_later_page_has_shipping_charge(
    spark, tmp_path, caplog
):
    harness = StreamJobHarness(LoadQualityMonitor, Shop(spark), tmp_path)
    harness.land("order_pages", [page(1, [{"freightAmount": 900}])])
    job = harness.job()
    query = job.start(*harness.feeds(), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(job.result(), "warning") == [(True,)]
        assert "fetched on 2026-08-01" in caplog.text
        write_rows(
            tmp_path / "next.parquet", "order_pages", [page(2, [{"shipTotal": 900}])]
        )
        (tmp_path / "order_pages" / "1.parquet").hardlink_to(tmp_path / "next.parquet")
        deadline = time.monotonic() + 60
        while not job.table.has_batch(1) and time.monotonic() < deadline:
            query.processAllAvailable()
        assert rows(job.result(), "order_count", "warning") == [(2, False)]
    finally:
        query.stop()


def test_replay_delivers_all_rows_across_multiple_triggers(spark, sample_dir, tmp_path):
    shop, batch_sizes = Shop(spark, sample_dir), []
    stream_df = replay(spark, shop.path("export_orders"), "order_id string")
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert (
        len(batch_sizes) >= 3
        and sum(batch_sizes) == shop.table("export_orders").count()
    )


def test_late_arriving_page_does_not_overwrite_newer_fetch(
    spark, tmp_path, monkeypatch
):
    def make_page(page_id, fetch_date, **fields):
        return page(
            page_id,
            [
                raw_order(
                    "o1",
                    "2026-07-15",
                    {"sku": "A", "quantity": 1, "price": 100},
                    **fields,
                )
            ],
            fetch_date,
        )

    def ingest_and_get_order_counts(*pages):
        harness.land("order_pages", list(pages))
        return rows(job.catch_up(*harness.feeds()).filter("section = 'totals'"), "txn")

    monkeypatch.setattr("cellarbook.streaming.versions.KEPT_EDITIONS", 2)
    # The malformed audience file is synthetic test data.
    files = [document('{"members":["c9"]},"x":1', file_id=1)]
    campaigns = [make_campaign(1, "2026-07-14", "2026-07-25", "A")]
    shop = make_shop(
        spark, audience_files=files, campaigns=campaigns, campaign_goals=[]
    )
    harness = StreamJobHarness(LivePageActuals, shop, tmp_path)
    job = harness.job()
    assert ingest_and_get_order_counts(make_page(1, "2026-07-16")) == [(1,)]
    assert ingest_and_get_order_counts(
        make_page(2, "2026-07-18", paymentStatus="Refunded"), page(3, None, status=500)
    ) == [(0,)]
    assert ingest_and_get_order_counts(make_page(4, "2026-07-17")) == [(0,)]
    assert rows(job.quarantined_pages(), "page_id", "reason") == [(3, "http_error")]
    assert rows(
        job.published.latest().read("quarantined_audience_files"), "file_id"
    ) == [(1,)]
    assert job.published.numbers() == [1, 2]


def test_daily_subsidy_reuses_rates_after_restart_with_new_export_rows(spark, tmp_path):
    def make_harness(*charges):
        shop = make_shipping_shop(
            spark, [make_shipment("2026-07-01", 12, charge) for charge in charges]
        )
        return StreamJobHarness(DailyShippingSubsidy, shop, tmp_path)

    subsidized_order = make_order_version(
        1,
        "o1",
        "2026-07-15",
        item("Red", 12, 100),
        ship_to_state_code="CA",
        shipping_cents=100,
    )
    full_freight_order = subsidized_order | {
        "version_id": 2,
        "order_id": "o2",
        "shipping_cents": 5000,
    }
    expected = [(date(2026, 7, 15), 2, 8000, 5100, 3900)]
    assert (
        rows(make_harness(40).catch_up(subsidized_order, full_freight_order))
        == expected
    )
    assert rows(make_harness(40, 60, 60).catch_up(subsidized_order)) == expected


def test_magnum_sales_count_each_order_once_across_triggers(spark, tmp_path):
    harness = StreamJobHarness(MagnumSales, Shop(spark), tmp_path)
    magnum_line = line("o1", "M", "2014 Magnum", 2, 300)
    assert rows(harness.catch_up(magnum_line, magnum_line)) == [
        (date(2026, 8, 20), "2014", 4, 60000, 1)
    ]
    second_batch = (
        line("o1", "M", "2014 Magnum", -1, -150),
        magnum_line | {"order_id": "o2"},
        line("o1", "X", "Magnum", 1, 9),
    )
    assert rows(harness.catch_up(*second_batch), "vintage", "units", "order_count") == [
        ("", 1, 1),
        ("2014", 5, 2),
    ]


def test_live_order_facts_include_lines_arriving_before_and_after_their_order(
    spark, tmp_path
):
    harness = StreamJobHarness(LiveOrderFacts, Shop(spark), tmp_path)
    harness.land(
        "export_orders", [order("bare"), order("o1", payment_status="Pending")]
    )
    harness.land(
        "export_lines",
        [line("o1", "R", "Red", 11, 110), line("o1", "T", "Tasting", 5, 50)],
    )
    assert rows(harness.catch_up()) == [("bare", 1, True, 0, 0, False)]
    harness.land("export_orders", [order("o1"), order("o1", ship_to_state_code=" ")])
    harness.land("export_lines", [line("o1", "R", "Red", 1, 10)])
    assert rows(harness.catch_up().filter("order_id = 'o1'")) == [
        ("o1", 2, True, 12, 12000, True)
    ]


def test_order_velocity_counts_each_order_in_three_sliding_windows_across_midnight(
    spark, tmp_path
):
    web_order = order("a", "2026-07-01T23:59:59Z", total="1")
    phone_order = order("b", "2026-07-02", channel="Inbound", total="2")
    windows_df = StreamJobHarness(OrderVelocity, Shop(spark), tmp_path).catch_up(
        web_order, phone_order, order("c", channel="POS")
    )
    assert rows(windows_df) == [
        (datetime(2026, 7, 1, 21), 1, 1, 100),
        (datetime(2026, 7, 1, 22), 2, 1, 300),
        (datetime(2026, 7, 1, 23), 2, 1, 300),
        (datetime(2026, 7, 2, 0), 1, 0, 200),
    ]
