"""Test named queries on small datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date

from cellarbook import Feature
from cellarbook.jobs.basket_report import write_basket_report
from cellarbook.plans import (
    baskets,
    campaigns,
    estimates,
    facts,
    ingest,
    promo,
    subsidy,
)
from cellarbook.sinks.reports import read_report
from cellarbook.sources.snapshots import explode_snapshot_sections
from tests.build import (
    make_campaign,
    document,
    line,
    order,
    make_shipment,
    make_shipping_shop,
    make_shop,
    snapshot,
    table,
)
from tests.compare import assert_same_rows, rows

# A case cost $40 to ship before the promotion. Oregon had no smaller (control) orders in the prior year.
TWO_SUMMER_SHIPMENTS = [
    make_shipment("2025-07-01", 12, 40, revenue=1000),
    make_shipment("2025-07-01", 2, 20, revenue=200),
    make_shipment("2025-08-01", 12, 40, revenue=500, state="OR"),
    make_shipment("2026-07-01", 12, 1, revenue=1800),
    make_shipment("2026-07-01", 2, 20, revenue=300),
    make_shipment("2026-08-01", 12, 1.5, revenue=900, state="OR"),
]


def test_audience_sku_mix_attributes_order_to_max_customer_id(spark):
    def make_bundle_line(order_id, sku, quantity, **columns):
        return line(order_id, sku, "Bundle", quantity, price="10", **columns)

    shop = make_shop(
        spark,
        campaigns=[make_campaign(1, "2026-08-20", "2026-08-21", "A", "B")],
        audience_files=[document({"cust2aud": {"c1": "1", "c2": "9"}}, file_id=1)],
        export_orders=[
            order("o1", customer_id="c1"),
            order("o1", customer_id="c2", payment_status=""),
            order("guest"),
        ],
        export_lines=[
            make_bundle_line("o1", "A", 1),
            make_bundle_line("o1", "A", 2),
            make_bundle_line("o1", "B", 1),
            make_bundle_line("guest", "A", 0),
        ]
        + [
            make_bundle_line("orphan", "A", 5),
            make_bundle_line("o1", "A", 5, channel="POS"),
        ],
    )
    assert rows(campaigns.campaign_audience_sku_mix(spark, shop)) == [
        (1, "7", "A", 1, 0, 0, 0, 0),
        (1, "9", "A", 1, 1, 3, 3000, 75),
        (1, "9", "B", 1, 1, 1, 1000, 25),
    ]


def test_vintage_attach_sweep_counts_order_in_each_vintage_and_local_month(spark):
    lines = [
        line("o1", "M14", "2014 Magnum", 3, 300),
        line("o1", "M15", "2015 Magnum", 1, 90),
    ]
    lines += [
        line("o2", "M14", "2014 Magnum", 1, 100, order_paid_date="2026-09-01T06:59:59Z")
    ]
    lines += [
        line("o2", "RED", "Red", 1, 30, order_paid_date="2026-09-01T07:00:00Z"),
        line("o3", "MX", "Magnum", 1, 50),
    ]
    assert rows(
        baskets.vintage_attach_sweep(spark, make_shop(spark, export_lines=lines))
    ) == [
        (date(2026, 8, 1), "2014", 4, 40000, 2, 1, 9000, 1, 50),
        (date(2026, 8, 1), "2015", 1, 9000, 1, 0, 30000, 1, 100),
    ]


def test_state_without_prior_year_control_has_cost_but_null_roi(spark):
    expected = [
        ("CA", 1, 3900, 1.5, 30000, 17100, True),
        ("OR", 1, 3850, None, None, None, None),
    ]
    assert_same_rows(
        rows(
            promo.promo_roi_by_state(
                spark, make_shipping_shop(spark, TWO_SUMMER_SHIPMENTS)
            )
        ),
        expected,
    )


def test_promo_lift_flags_pre_launch_months_as_placebo(spark):
    may_shipments = [
        make_shipment(f"{year}-05-31", bottles, 20)
        for year in (2025, 2026)
        for bottles in (1, 12)
    ]
    unmatched_shipment = make_shipment("2026-04-01", 12, 20)
    assert rows(
        promo.promo_lift_by_month(
            spark,
            make_shipping_shop(
                spark, [*TWO_SUMMER_SHIPMENTS, *may_shipments, unmatched_shipment]
            ),
        )
    ) == [
        (date(2026, 5, 1), 10000, 10000, 1, 0, 0, True),
        (date(2026, 7, 1), 180000, 100000, 1.5, 30000, 20, False),
        (date(2026, 8, 1), 90000, 50000, None, None, None, False),
    ]


def test_promo_funnel_and_forgone_shipping_aggregate_by_channel(spark):
    order_specs = {
        "before": ("Web", 40, 12),
        "web": ("Web", 1, 12),
        "small": ("Web", 1, 11),
        "free": (None, 0, 12),
    }
    order_specs |= {"blank": (None, 1.5, 24)}
    orders = [
        order(
            order_id,
            "2025-07-01" if order_id == "before" else "2026-07-01",
            channel=channel,
            shipping_total=str(charge),
        )
        for order_id, (channel, charge, _) in order_specs.items()
    ]
    lines = [
        line(order_id, "RED", "Red", bottles, 100)
        for order_id, (_, _, bottles) in order_specs.items()
    ]
    shop = make_shop(spark, export_orders=orders, export_lines=lines)
    assert rows(
        promo.promo_cohort_funnel(spark, shop).filter("grain = 'channel'").drop("grain")
    ) == [
        ("", 2, 2, 1, 100, 50, 10000, 24),
        ("Web", 2, 1, 1, 50, 100, 10000, 12),
    ]
    expected_forgone = [
        ("", 1, 4000, 150, 3850, 3850),
        ("Web", 1, 4000, 100, 3900, 3900),
    ]
    assert rows(promo.promo_forgone_by_channel(spark, shop)) == expected_forgone


def test_subsidy_ledger_resets_year_to_date_in_january(spark):
    charges = {
        "2025-10-05": 20,
        "2025-11-05": 1,
        "2025-12-31T23:59:59Z": 0,
        "2026-01-01": 1,
        None: 0,
    }
    shop = make_shipping_shop(
        spark,
        [make_shipment(paid_date, 6, charge) for paid_date, charge in charges.items()],
    )
    ledger_df = subsidy.subsidy_monthly_ledger(spark, shop).filter("grain = 'month'")
    assert rows(
        ledger_df, "paid_month", "subsidy_cents", "recovery_pct", "year_to_date_cents"
    ) == [
        (date(2025, 10, 1), 0, 100, 0),
        (date(2025, 11, 1), 1900, 5, 1900),
        (date(2025, 12, 1), 2000, 0, 3900),
        (date(2026, 1, 1), 1900, 5, 1900),
    ]


def test_rate_drift_of_exactly_ten_percent_is_not_stable(spark):
    later_charges = {"CA": [22] * 4, "OR": [18.01, 18.01, 30, 30], "WA": [20] * 3}
    shipments = [
        make_shipment("2025-01-01", 6, 20, state=state)
        for state in later_charges
        for _ in range(4)
    ]
    shipments += [
        make_shipment("2026-12-31", 6, charge, state=state)
        for state in later_charges
        for charge in later_charges[state]
    ]
    drift_rows = rows(
        subsidy.rate_drift_by_cell(spark, make_shipping_shop(spark, shipments)),
        "state",
        "drift_pct",
        "is_stable",
    )
    assert_same_rows(drift_rows, [("CA", 10, False), ("OR", -9.95, True)])


def test_rate_card_fit_reports_metrics_per_grain(spark):
    shipments = [
        make_shipment("2026-01-01", 6, charge) for charge in (20, 20, 16, 28, 1)
    ]
    shop = make_shipping_shop(
        spark, [*shipments, make_shipment("2026-01-01", 6, 0, state="OR")]
    )
    expected = [
        ("bucket", 1, 2000, 0, None, None, None),
        ("state", 5, 400 + 1900, 4, 50, 25, (400 + 800) / 4),
    ]
    assert rows(subsidy.rate_card_fit(spark, shop)) == expected


def test_additive_rate_card_imputes_cell_without_orders(spark):
    shipments = [make_shipment(None, 6, 20)] * 2 + [
        make_shipment(None, 6, 25, state="NY"),
        make_shipment(None, 12, 40),
    ]
    rate_card_df = estimates.additive_rate_card(
        spark, make_shipping_shop(spark, shipments)
    )
    assert rows(rate_card_df, "bucket", "state", "rate_cents", "order_count") == [
        ("12-14", "CA", 4000, 1),
        ("12-14", "NY", 4500, 0),
        ("4-6", "CA", 2000, 2),
        ("4-6", "NY", 2500, 1),
    ]


def test_calendar_tags_at_promo_launch_boundary(spark):
    paid_dates = {
        "before": "2026-05-31T23:59:59Z",
        "launch": "2026-05-31 17:00:00-07:00",
        "undated": "soon",
    }
    tags_df = facts.order_calendar_tags(
        spark,
        make_shop(
            spark,
            export_orders=[order(*order_args) for order_args in paid_dates.items()],
        ),
    )
    assert rows(tags_df.drop("paid_at")) == [
        (
            "before",
            date(2026, 5, 31),
            16,
            6,
            date(2026, 5, 1),
            False,
            False,
            True,
            True,
            False,
        ),
        (
            "launch",
            date(2026, 5, 31),
            17,
            6,
            date(2026, 6, 1),
            True,
            False,
            False,
            True,
            False,
        ),
        ("undated", None, None, None, None, False, False, False, False, False),
    ]


def test_load_checks_flag_month_without_shipping_charges(spark):
    orders = [
        order("a", shipping_total="9.5"),
        order("b", "2026-08-02", ship_to_state_code=None, shipping_total="$5"),
    ]
    shop = make_shop(
        spark, export_orders=orders, export_lines=[line("b", "RED", "Red", 1, 30)] * 2
    )
    assert rows(ingest.export_load_checks(spark, shop)) == [
        (date(2026, 7, 1), 1, 0, 1, 1, 950, 0, False),
        (date(2026, 8, 1), 1, 2, 0, 0, 0, 6000, True),
    ]


def test_snapshot_json_with_trailing_content_yields_no_sections(spark):
    # The malformed JSON payload is synthetic.
    snapshots = [
        snapshot(1, "2026-07-20", {"totals": {}}),
        snapshot(2, "2026-07-21", '{"totals":{"rev":7}},"sku":{}'),
    ]
    assert rows(
        explode_snapshot_sections(table(spark, "board_snapshots", snapshots)),
        "snapshot_id",
        "section",
    ) == [(1, "totals")]


def test_basket_report_lists_all_magnums_in_large_catalogue(spark, tmp_path):
    lines = [line("o1", f"M{i}", "2014 Magnum", i) for i in range(10_001)]
    report_path = write_basket_report(
        make_shop(spark, export_orders=[], export_lines=lines), Feature(), str(tmp_path)
    )
    assert [
        product["units"] for product in read_report(report_path)["all_magnums"]
    ] == list(range(10_000, -1, -1))
