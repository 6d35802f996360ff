"""Tests for order facts, promotion ROI and the shipping subsidy, using hand-computed expected values."""

from __future__ import annotations

from datetime import date

import pytest

from cellarbook import Promotion, Rules
from cellarbook.jobs import InsufficientDataError
from cellarbook.jobs.promo_report import write_promo_report
from cellarbook.jobs.subsidy_report import write_subsidy_report
from cellarbook.operators import promo, rates, subsidy
from cellarbook.operators.facts import order_facts
from cellarbook.session import materialize
from cellarbook.sinks.reports import read_report
from tests.build import (
    line,
    order,
    make_shipment,
    make_shipping_shop,
    make_shop,
    make_shipment_tally,
)
from tests.compare import get_single_row, rows

LAST_JULY = "2025-07-01"
THIS_JULY = "2026-07-01"
WINTER = "2026-01-15"

LAST_YEAR_SHIPMENTS = [
    make_shipment(LAST_JULY, 12, 40, 400),
    make_shipment(LAST_JULY, 12, 50, 600),
    *[make_shipment(LAST_JULY, 6, 20)] * 2,
]
THIS_YEAR_SHIPMENTS = [
    *(
        make_shipment(THIS_JULY, bottles, 1, revenue)
        for bottles, revenue in ((12, 500), (15, 700), (24, 800))
    ),
    *[make_shipment(THIS_JULY, 6, 22)] * 3,
]


def test_order_facts_sum_paid_wine_lines_without_join_fanout(spark):
    orders = [
        order("o1"),
        order("o1", None),
        order("bare"),
        order(None),
        order("o2", payment_status="paid"),
    ]
    lines = [
        *[line("o1", "RED", "Red", 7, 70)] * 2,
        line("o1", "RED", "Red", -2, -20),
        line("o1", "RED", "Red", 5, 50, payment_status="Pending"),
        line("o1", "FEE", "Tasting", 1, 30),
        line("", "RED", "", 1, 10),
        line("orphan", "RED", "Red", 1, 10),
    ]
    shop = make_shop(spark, export_orders=orders, export_lines=lines)
    assert rows(
        order_facts(shop.orders(), shop.lines()),
        "order_id",
        "bottles",
        "wine_revenue_cents",
        "season",
    ) == [
        ("", 1, 1000, "summer"),
        ("bare", 0, 0, "summer"),
        ("o1", 12, 12000, "summer"),
        ("o1", 12, 12000, "winter"),
    ]


def test_promo_flag_requires_shipped_case_charged_1_to_150_cents(spark):
    shipments = [make_shipment(None, 12, charge) for charge in (0, 0.01, 1.5, 1.51)]
    shop = make_shipping_shop(
        spark,
        [
            *shipments,
            make_shipment(None, 11, 1),
            make_shipment(None, 12, 1, state="\t"),
        ],
    )
    promo_df = order_facts(shop.orders(), shop.lines()).filter("got_promo")
    assert rows(promo_df, "shipping_cents") == [(1,), (150,)]


def test_order_facts_apply_custom_rules(spark):
    rules = Rules(
        ("glass",),
        case_bottles=6,
        promo_max_cents=500,
        full_freight_cents=900,
        summer_months=(12, 1, 2),
    )
    lines = [line("o1", "A", "Seventh Block", 6), line("o1", "B", "Wine Glass", 2)]
    shop = make_shop(
        spark,
        export_orders=[order("o1", WINTER, shipping_total="5")],
        export_lines=lines,
    )
    facts_df = order_facts(shop.orders(), shop.lines(), rules)
    assert rows(facts_df, "bottles", "got_promo", "is_full_freight", "season") == [
        (6, True, False, "summer")
    ]


def test_promo_report_matches_expected_values(spark, tmp_path):
    snapshot = write_promo_report(
        make_shipping_shop(spark, LAST_YEAR_SHIPMENTS + THIS_YEAR_SHIPMENTS),
        Promotion(),
        str(tmp_path),
    )
    report = read_report(snapshot)
    assert list(report) == [
        "window",
        "cohort",
        "cost",
        "incrementality",
        "verdict",
        "seasonality",
    ]
    assert report["window"] == {"start": "2026-06-01", "end": "2026-08-16", "days": 76}
    assert list(report["cohort"].values()) == [6, 3, 3, 200000, 51]
    assert list(report["cost"].values()) == [13500, 300, 13200, 4400]
    assert report["seasonality"]["season_matched"] is False
    expected_lift = {
        "growth": 1.5,
        "counterfactual_cents": 150000,
        "incremental_cents": 50000,
        "incremental_orders": 0,
    }
    assert report["incrementality"].items() >= expected_lift.items()
    expected_profit = {
        "margin": 0.7,
        "profit_cents": 35000,
        "net_cents": 21800,
        "worth_it": True,
    }
    expected_returns = {
        "break_even_cents": 13200 / 0.7,
        "revenue_return": 500 / 132,
        "profit_return": 350 / 132,
    }
    assert report["verdict"] == pytest.approx(expected_profit | expected_returns)
    assert report["seasonality"]["premium_cents"] == 0
    assert report["seasonality"]["by_ground"]["monthly_now_cents"] == pytest.approx(
        4400 * 3 * 30 / 76
    )
    assert rows(snapshot.read("rate_table"), "grain", "rate_cents") == [
        ("bucket", 4500),
        ("national", 4500),
    ]
    assert rows(snapshot.read("discount_codes")) == [("(none)", 3, 1)]
    assert rows(
        snapshot.read("monthly_trend"), "paid_month", "order_count", "promo_active"
    ) == [
        (date(2025, 7, 1), 2, False),
        (date(2026, 7, 1), 3, True),
    ]


@pytest.mark.parametrize("write_report", [write_promo_report, write_subsidy_report])
def test_reports_raise_on_insufficient_data(spark, tmp_path, write_report):
    with pytest.raises(InsufficientDataError):
        write_report(
            make_shipping_shop(spark, [make_shipment(LAST_JULY, 12, 1.5)]),
            Promotion(),
            str(tmp_path),
        )
    assert not any(tmp_path.iterdir())


def test_promo_roi_is_null_without_prior_year_data(spark):
    shipments_df = make_shipment_tally(spark, THIS_YEAR_SHIPMENTS)
    roi_df = promo.compute_promo_roi(
        shipments_df, rates.build_median_rate_table(shipments_df, Promotion()), 0.7
    )
    assert rows(roi_df, "promo_orders", "growth", "forgone_cents", "worth_it") == [
        (3, None, None, None)
    ]


@pytest.mark.parametrize(
    ("summer_cases", "expected"), [(29, (2000, 69, False)), (30, (6000, 30, True))]
)
def test_season_matched_rates_require_at_least_thirty_cases(
    spark, summer_cases, expected
):
    shipments_df = make_shipment_tally(
        spark,
        [make_shipment(LAST_JULY, 12, 60)] * summer_cases
        + [make_shipment(WINTER, 12, 20)] * 40,
    )
    national_df = rates.build_median_rate_table(shipments_df, Promotion()).filter(
        "grain = 'national'"
    )
    assert rows(national_df, "rate_cents", "order_count", "season_matched") == [
        expected
    ]


def test_median_rate_uses_finest_grain_with_enough_samples(spark):
    baseline_shipments = [make_shipment(LAST_JULY, 12, 30)] * 5 + [
        make_shipment(LAST_JULY, 12, 50.01, state="NY")
    ] * 4
    baseline_shipments += [
        make_shipment(LAST_JULY, 12, 70, state="ca"),
        make_shipment(LAST_JULY, 15, 90),
    ]
    promo_shipments = [
        make_shipment(THIS_JULY, 12, 1),
        make_shipment(THIS_JULY, 12, 1, state="NY"),
        make_shipment(THIS_JULY, 24, 1),
    ]
    shipments_df = make_shipment_tally(spark, baseline_shipments + promo_shipments)
    rates_df = materialize(rates.build_median_rate_table(shipments_df, Promotion()))
    priced_df = promo.apply_median_rates(shipments_df.filter("got_promo"), rates_df)
    assert rows(priced_df, "rate_grain", "forgone_cents") == [
        ("bucket", 3900.5),
        ("national", 4901),
        ("state", 2900),
    ]


def test_projected_ground_subsidy_can_be_negative(spark):
    baseline_shipments = [
        make_shipment(LAST_JULY, 12, 90),
        *[make_shipment(WINTER, 12, 30)] * 2,
    ]
    shipments_df = make_shipment_tally(
        spark, [*baseline_shipments, make_shipment(THIS_JULY, 12, 1)]
    )
    rates_df = materialize(rates.build_median_rate_table(shipments_df, Promotion()))
    roi_df = promo.compute_promo_roi(shipments_df, rates_df, 0.7)
    premium_df = promo.compute_seasonal_premium(shipments_df, rates_df)
    projection_df = promo.project_ground_subsidy(roi_df, premium_df, Promotion())
    assert rows(
        projection_df, "mean_forgone_cents", "projected_cents", "break_even_pct"
    ) == [(2900, -3100, None)]


def test_mid_month_launch_does_not_flag_launch_month(spark):
    promotion = Promotion(date(2026, 6, 15), date(2026, 7, 1))
    shipments_df = make_shipment_tally(
        spark,
        [make_shipment("2026-06-20", 12, 1), make_shipment("2026-09-20", 12, 1)],
        promotion,
    )
    assert [
        flag
        for _, flag in rows(
            promo.monthly_trend(shipments_df, promotion), "paid_month", "promo_active"
        )
    ] == [False, True]


def test_size_shift_shows_orders_moving_up_to_a_case(spark):
    before = [make_shipment(LAST_JULY, 10, 30)] * 3 + [make_shipment(LAST_JULY, 12, 40)]
    after = [make_shipment(THIS_JULY, 10, 30)] * 2 + [
        make_shipment(THIS_JULY, 12, 1)
    ] * 6
    shift_df = promo.compute_size_shift(make_shipment_tally(spark, before + after))
    assert rows(shift_df) == [("12-14", 6, 1, 75, 25, 4), ("7-11", 2, 3, 25, 75, -4)]


@pytest.fixture(scope="module")
def card(spark):
    charges = [
        ("CA", 40),
        ("CA", 40),
        ("CA", 30),
        ("CA", 30),
        ("NY", 60),
        ("NY", 60),
        ("NY", 60),
        ("NY", 1.99),
    ]
    shipments_df = make_shipment_tally(
        spark,
        [
            make_shipment(LAST_JULY, 12, charge, state=state)
            for state, charge in charges
        ],
    )
    return materialize(rates.build_modal_rate_card(shipments_df))


def test_state_rate_requires_four_orders_and_uses_lowest_mode_on_ties(card):
    expected = [
        ("bucket", 6000, 7),
        ("overall", 6000, 7),
        ("season", 6000, 7),
        ("state", 3000, 4),
    ]
    assert rows(card, "grain", "rate_cents", "order_count") == expected


def test_rate_lookup_falls_back_through_all_four_grains(spark, card):
    shipments = [
        make_shipment(THIS_JULY, 12, 1),
        make_shipment(THIS_JULY, 12, 2, state="ca"),
        make_shipment(THIS_JULY, 1, 3),
    ]
    priced_df = subsidy.assign_subsidy_bands(
        make_shipment_tally(spark, [*shipments, make_shipment(None, 12, 4)]), card
    )
    grains = [grain for _, grain in rows(priced_df, "shipping_cents", "rate_grain")]
    assert grains == ["state", "bucket", "season", "overall"]


def test_assigns_bands_and_floors_subsidy_at_zero_per_order(spark, card):
    charges = [("CA", 0), ("NY", 1.5), ("CA", 29.49), ("CA", 29.5), ("CA", 40)]
    shipments_df = make_shipment_tally(
        spark,
        [
            make_shipment(THIS_JULY, 12, charge, state=state)
            for state, charge in charges
        ],
    )
    assert rows(
        subsidy.assign_subsidy_bands(shipments_df, card),
        "shipping_cents",
        "subsidy_cents",
        "band",
    ) == [
        (0, 3000, "free ($0)"),
        (150, 5850, "$1 promo"),
        (2949, 51, "partial discount"),
        (2950, 50, "full freight"),
        (4000, 0, "full freight"),
    ]
    totals_df = subsidy.summarize_subsidy(shipments_df, card).filter(
        "section = 'total'"
    )
    assert rows(totals_df, "period", *subsidy.AMOUNT_COLUMNS) == [
        ("current", 18000, 10049, 8951),
        ("prior", 0, 0, 0),
    ]


def test_subsidy_report_warns_on_ten_percent_rate_drift(spark, tmp_path, caplog):
    snapshot = write_subsidy_report(
        make_shipping_shop(spark, LAST_YEAR_SHIPMENTS + THIS_YEAR_SHIPMENTS),
        Promotion(),
        str(tmp_path),
    )
    report = read_report(snapshot)
    assert list(report) == [
        "window",
        "rate_stability",
        "current",
        "prior",
        "incremental_subsidy",
    ]
    assert (
        report["rate_stability"].items()
        >= {"drift_pct": 10, "is_stable": False}.items()
    )
    assert "rates moved +10.0%" in caplog.text
    assert (report["current"]["subsidy_cents"], report["prior"]["subsidy_cents"]) == (
        3900 + 2100 + 2100,
        200 + 200,
    )
    assert report["incremental_subsidy"] == 7700
    assert [band["entry"] for band in report["current"]["by_band"]] == [
        "$1 promo",
        "full freight",
    ]
    assert (
        get_single_row(
            snapshot.read("year_over_year").filter("metric = 'order_count'")
        )["change_pct"]
        == 50
    )
    assert rows(snapshot.read("rates_by_season").filter("bucket = '4-6'")) == [
        ("4-6", None, 2200, 0, 5)
    ]
