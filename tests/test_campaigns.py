"""Tests for campaign actuals and goal tracking against hand-calculated results."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from cellarbook.jobs.campaigns import (
    build_dashboard,
    publish_actuals,
    store_audience_directory,
)
from cellarbook.operators import actuals, goals
from cellarbook.sinks.shelf import VersionedStore
from cellarbook.sources.snapshots import read_snapshots
from tests.build import (
    at,
    make_campaign,
    document,
    goal,
    line,
    page,
    raw_order,
    make_shop,
    snapshot,
    table,
)
from tests.compare import rows

GOALS = [
    goal("totals", "all", 2000, recip=4800, txn=5),
    goal("audiences", "1", recip=125),
    goal("audiences", "3", recip=875),
    goal("audiences", "POS"),
]


@pytest.fixture(scope="module")
def shop(spark):
    item_a = {"sku": "A", "price": 25050, "quantity": 1}
    item_b = {"sku": "B", "price": 20000, "quantity": 1}
    tastings = {"sku": "FEE", "type": "Tasting", "quantity": 4}
    orders = [
        raw_order(
            "o1", "2026-07-14T07:00:00Z", item_a, item_b, channel="Web", customerId="c1"
        ),
        raw_order(
            "o2",
            "2026-07-15T06:59:59Z",
            item_a | {"quantity": 2},
            channel="Inbound",
            customerId="c2",
        ),
        raw_order("o3", "2026-07-16T20:00:00Z", item_b, tastings, channel="POS"),
        raw_order(
            "o4", "2026-07-16T20:00:00Z", item_b, channel="Club", customerId="c1"
        ),
        raw_order("o5", "2026-07-25T07:00:00Z", item_a, channel="Web", customerId="c1"),
        raw_order("o6", "2026-07-16T20:00:00Z", item_a, channel="Web", customerId="c1"),
    ]
    refund = orders[-1] | {"paymentStatus": "Refunded"}
    # The malformed page and audience file are synthetic test data.
    return make_shop(
        spark,
        order_pages=[page(1, orders), page(2, [orders[0], refund]), page(3, "<html>")],
        audience_files=[
            document({"cust2aud": {"c1": "1"}, "members": ["c2"]}, file_id=1),
            document("{", file_id=2),
        ],
        campaigns=[make_campaign(1, "2026-07-14", "2026-07-25", "A", "B", "UNSOLD")],
        campaign_goals=GOALS,
    )


@pytest.fixture(scope="module")
def published(spark, shop, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("actuals"))
    return (
        rows(
            publish_actuals(shop, output_dir, generated_at=at("2026-07-20 10:00:00.7"))
        ),
        VersionedStore(spark, output_dir).latest(),
    )


def test_actuals_by_audience_sku_channel_and_day(published):
    metrics = {
        (section, entry): tuple(measures)
        for _, section, entry, *measures in published[0]
    }
    expected = {
        ("audiences", "1"): (1, None, 450, 450.5, 0.8, 125),
        ("audiences", "2"): (0, None, 0, 0.0, None, None),
        ("audiences", "3"): (1, None, 501, 501.0, 0.11, 875),
        ("audiences", "POS"): (1, None, 200, 200.0, 25.0, 4),
        ("sku", "A"): (None, 3, 752, None, None, None),
        ("sku", "UNSOLD"): (None, 0, 0, None, None, None),
        ("channel", "Web"): (1, None, 450, None, None, None),
        ("daily", "2026-07-14"): (2, None, 952, None, None, None),
        ("daily", "2026-07-16"): (2, None, 400, None, None, None),
        ("daily", "2026-07-24"): (0, None, 0, None, None, None),
        ("totals", "all"): (4, None, 1352, 337.88, 0.04, 4800),
    }
    assert metrics.items() >= expected.items()
    assert len(metrics) == 8 + 3 + 3 + 11 + 1


def test_snapshot_is_single_json_document_with_window_and_timestamp(published):
    version = published[1]
    (text,) = [
        text
        for file in Path(version.path).glob("snapshots/*.json")
        for text in file.read_text().splitlines()
    ]
    payload = json.loads(text)
    assert payload["window"] == {"start": "2026-07-14", "end": "2026-07-25"}
    assert payload["generated_at"] == "2026-07-20T10:00:00+00:00"
    assert payload["sku"]["B"] == {"units": 3, "rev": 600}
    assert rows(version.read("quarantined_pages"), "page_id") == [(3,)]
    assert rows(version.read("quarantined_audience_files"), "file_id") == [(2,)]


def test_dry_run_returns_same_rows_without_publishing(shop, published, tmp_path):
    assert rows(publish_actuals(shop, str(tmp_path), dry_run=True)) == published[0]
    assert not any(tmp_path.iterdir())


def test_scorecard_total_sums_rounded_rows_and_excludes_club_orders(shop, published):
    scorecard_df = goals.audience_scorecard(
        goals.select_displayed_sections(read_snapshots(published[1])),
        shop.table("campaign_goals"),
    )
    (total,) = rows(
        scorecard_df.filter("entry = 'TOTAL'"), "txn", "rev", "cvr", "status"
    )
    assert total == (3, 1151, pytest.approx(200 / 4800), "warning")


def test_audience_directory_is_stored_as_assignments_and_members(shop, tmp_path):
    version = store_audience_directory(shop, str(tmp_path))
    assert rows(version.read("assignments")) == [("c1", "1")]
    assert rows(version.read("members")) == [("c2",)]
    assert rows(version.read("quarantine"), "file_id") == [(2,)]


def test_lines_are_attributed_using_each_campaigns_utc_offset(spark):
    order_line = line(
        "o1", "A", "Tasting Set", 2, price="10", order_paid_date="2026-07-15T03:00:00Z"
    )
    campaigns = [
        make_campaign(1, "2026-07-14", "2026-07-15", "A", "A"),
        make_campaign(2, "2026-07-15", "2026-07-16", "A", utc_offset=0),
        make_campaign(3, "2026-07-15", "2026-07-16", "A"),
    ]
    shop = make_shop(spark, export_lines=[order_line], campaigns=campaigns)
    attributed_df = actuals.campaign_lines(shop.lines(), shop.table("campaigns"))
    assert rows(attributed_df, "campaign_id", "local_date", "revenue_cents") == [
        (1, date(2026, 7, 14), 2000),
        (2, date(2026, 7, 15), 2000),
    ]


def test_missing_section_keeps_previous_values_and_empty_section_overwrites_them(spark):
    # The truncated snapshot is synthetic test data.
    snapshots = [
        snapshot(
            9,
            "2026-07-14",
            {
                "totals": {"rev": 5},
                "sku": {"A": {"rev": 5}},
                "daily": {"x": {"rev": 1}},
            },
        ),
        snapshot(
            1, "2026-07-15", {"totals": None, "sku": {}, "daily": {"x": {"rev": 2}}}
        ),
        snapshot(2, "2026-07-15", {"daily": {"x": {"rev": 3}, "y": {"rev": "4"}}}),
        snapshot(3, "2026-07-16", '{"totals": {"rev": 7}'),
    ]
    summary_df = goals.section_summary(
        goals.select_displayed_sections(table(spark, "board_snapshots", snapshots))
    )
    expected = [("daily", 2, 2, 3), ("sku", 1, 0, None), ("totals", 9, 1, 5)]
    assert rows(summary_df, "section", "snapshot_id", "entry_count", "rev") == expected


def test_status_thresholds(spark):
    revenue_by_sku = {"a": 499, "b": 500, "c": 799, "d": 800, "free": 1}
    snapshots = [
        snapshot(
            1,
            "2026-07-14",
            {"sku": {sku: {"rev": rev} for sku, rev in revenue_by_sku.items()}},
        )
    ]
    targets = [
        goal("sku", sku, 0 if sku == "free" else 1000)
        for sku in [*revenue_by_sku, "unsold"]
    ]
    sections_df = goals.select_displayed_sections(
        table(spark, "board_snapshots", snapshots)
    )
    assert dict(
        rows(
            goals.sku_scorecard(sections_df, table(spark, "campaign_goals", targets)),
            "entry",
            "status",
        )
    ) == {
        "a": "behind",
        "b": "warning",
        "c": "warning",
        "d": "on-track",
        "free": None,
        "unsold": None,
        "TOTAL": "warning",
    }


def test_dashboard_builds_headline_channel_and_daily_tables(spark, tmp_path):
    payload = {
        "totals": {"txn": 30, "cvr": 1.84, "aov": "n/a", "rev": 0},
        "daily": {"2026-07-14": {"rev": 3}, "2026-07-15": {"rev": 2}},
        "channel": {"Web": {"txn": 1, "rev": 4}, "Club": {"txn": 9, "rev": 9}},
    }
    shop = make_shop(
        spark,
        board_snapshots=[
            snapshot(1, "2026-07-15", payload),
            snapshot(2, "2026-07-16", ""),
        ],
        campaign_goals=[
            goal("totals", "all", 10, txn=20, cvr=2.3, aov=5),
            goal("channel", "Web", 4),
        ],
        campaign_days=[
            {"campaign_id": 1, "local_date": date(2026, 7, day)}
            for day in range(14, 18)
        ],
    )
    version = build_dashboard(shop, str(tmp_path))
    assert version.notes == {"unreadable_snapshots": 1}
    assert rows(
        version.read("headline"), "kpi", "status", "progress", "generated_at"
    ) == [
        ("aov", None, 0, datetime(2026, 7, 15)),
        ("cvr", "on-track", pytest.approx(80), datetime(2026, 7, 15)),
        ("rev", "behind", 0, datetime(2026, 7, 15)),
        ("txn", "on-track", 100, datetime(2026, 7, 15)),
    ]
    assert rows(version.read("channels"), "entry", "rev", "pct") == [
        ("TOTAL", 4, 40),
        ("Web", 4, 100),
    ]
    daily = rows(version.read("daily"), "local_date", "pace", "status")
    assert [day[1:] for day in daily] == [
        (3, "at pace"),
        (3, "below"),
        (3, "empty"),
        (3, "empty"),
    ]


def test_goal_tracker_compares_cumulative_revenue_to_prorated_goal(spark):
    shop = make_shop(
        spark,
        export_lines=[
            line("o1", "A", "Set", price="40", order_paid_date="2026-07-14T12:00:00Z")
        ]
        * 2,
        campaigns=[make_campaign(1, "2026-07-14", "2026-07-16", "A")],
        campaign_goals=[goal("totals", "all", 200)],
        campaign_days=[
            {"campaign_id": 1, "local_date": date(2026, 7, day)} for day in (14, 15)
        ],
    )
    campaign_tables = [
        shop.table(name) for name in ("campaigns", "campaign_goals", "campaign_days")
    ]
    tracker_df = goals.goal_tracker(
        actuals.campaign_lines(shop.lines(), campaign_tables[0]), *campaign_tables
    )
    assert [day[2:] for day in rows(tracker_df)] == [
        (1, 8000, 8000, 10000, 80, "on-track"),
        (0, 0, 8000, 20000, 40, "behind"),
    ]
