"""Tests for periods and the settings they are derived from."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from cellarbook import Feature, Period, Promotion, Rules, SendPlan
from tests.build import at


def test_month_slices_are_half_open_and_may_be_partial():
    boundaries = [
        at("2025-12-15"),
        at("2026-01-01"),
        at("2026-02-01"),
        at("2026-02-10"),
    ]
    assert Period(boundaries[0], boundaries[-1]).month_slices() == [
        Period(*pair) for pair in zip(boundaries, boundaries[1:])
    ]


def test_promotion_prior_period_covers_same_dates_in_previous_year():
    promotion = Promotion(date(2024, 2, 29), date(2024, 4, 1))
    assert promotion.prior == Period(at("2023-02-28"), at("2023-04-01"))
    assert promotion.pre == Period(at("2023-02-28"), at("2024-02-29"))
    assert promotion.trend == Period(at("2022-12-29"))
    assert promotion.days == 32


def test_promotion_months_include_end_date():
    assert Promotion(date(2025, 11, 30), date(2026, 1, 1)).months == [1, 11, 12]


def test_local_windows_start_at_local_midnight():
    assert Feature().window == Period(at("2026-08-14 07:00"), at("2026-09-01 07:00"))
    assert SendPlan().recent == Period(at("2026-06-03 07:00"))


@pytest.mark.parametrize(
    "make",
    [
        lambda: Period(datetime(2026, 1, 1)),
        lambda: Period(at("2026-01-01"), at("2026-01-01")),
        lambda: Period(at("2026-01-01")).month_slices(),
        lambda: Promotion(date(2026, 2, 1), date(2026, 1, 1)),
        lambda: Promotion(margin=0),
        lambda: Rules(promo_max_cents=500),
        lambda: Rules(non_wine_words=()),
        lambda: SendPlan(weekday=7),
    ],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
