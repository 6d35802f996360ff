"""Unit tests for column expressions."""

from __future__ import annotations

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellarbook import Period
from cellarbook.functions import clock, documents, numbers, wine
from tests.build import at, make_df
from tests.compare import rows


def evaluate(spark, expression, inputs, types="string"):
    """Return a dict mapping each input (a value or tuple of values) to the column expression's result."""
    inputs, dtypes = list(inputs), types.split()
    columns = [f"value_{index}" for index in range(len(dtypes))]
    schema = ", ".join(
        ["id int", *(f"{name} {dtype}" for name, dtype in zip(columns, dtypes))]
    )
    df = make_df(
        spark,
        schema,
        [
            (i, *(value if len(dtypes) > 1 else [value]))
            for i, value in enumerate(inputs)
        ],
    )
    return {
        inputs[i]: result
        for i, result in rows(df.select("id", expression(*map(F.col, columns))))
    }


def assert_evaluates_to(spark, expression, expected, types="string"):
    assert evaluate(spark, expression, expected, types) == expected


def test_parse_cents_rounds_half_away_from_zero(spark):
    valid = {
        "12": 1200,
        " -0.5 ": -50,
        "+.5": 50,
        "3.": 300,
        "1.005": 101,
        "-1.005": -101,
        "1.00499": 100,
    }
    invalid = [
        None,
        "",
        " ",
        "$9.00",
        "1,250.00",
        "NaN",
        "1e3",
        "--",
        "1 2",
        "\t1",
        "1\n",
        "١٢",
        "9" * 40,
    ]
    assert_evaluates_to(spark, numbers.parse_cents, valid | dict.fromkeys(invalid))


def test_parse_units_rounds_to_integer(spark):
    assert_evaluates_to(
        spark,
        numbers.parse_units,
        {"2.0": 2, "2.5": 3, "-2.5": -3, "007": 7, "two": None},
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789.+- e,", max_size=7), min_size=100))
def test_parse_cents_matches_decimal_arithmetic(spark, texts):
    def parse_with_decimal(text):
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+) *", text):
            return int((Decimal(text) * 100).quantize(1, ROUND_HALF_UP))
        return None

    assert_evaluates_to(
        spark, numbers.parse_cents, {text: parse_with_decimal(text) for text in texts}
    )


def test_format_dollars_preserves_precision(spark):
    assert_evaluates_to(
        spark,
        numbers.format_dollars,
        {0: "0.00", -5: "-0.05", 10**17 + 1: "1000000000000000.01"},
        "bigint",
    )


def test_division_rounds_half_to_even_on_exact_values(spark):
    pairs = [
        (dividend, divisor)
        for dividend in (-250, -150, 50, 150, 250, 251, 10**17 + 50)
        for divisor in (-100, 3, 100)
    ]
    expected = {pair: round(Fraction(*pair)) for pair in pairs} | {(1, 0): None}
    assert_evaluates_to(spark, numbers.divide_half_even, expected, "bigint bigint")


def test_parse_instant_handles_mixed_formats(spark):
    noon = datetime(2026, 7, 1, 12)
    noon_strings = [
        "2026-07-01T12:00:00Z",
        " 2026-07-01 12:00:00 ",
        "2026-07-01T05:00:00.000-07:00",
    ]
    invalid = [
        None,
        "",
        "2026",
        "07/01/2026",
        "2026-7-1",
        "2026-02-30",
        "2026-07-01T12:00",
        "2026-07-01T25:00:00Z",
    ]
    edge_cases = {
        "2026-07-01": datetime(2026, 7, 1),
        "2026-07-01T12:00:00.1234569Z": noon.replace(microsecond=123456),
    }
    assert_evaluates_to(
        spark,
        clock.parse_instant,
        dict.fromkeys(noon_strings, noon) | dict.fromkeys(invalid) | edge_cases,
    )


def test_period_prefilter_has_no_false_negatives(spark):
    period = Period(at("2026-06-01 03:00"), at("2026-06-03 23:00"))
    times = (
        "",
        "T00:00:00",
        "T23:59:59",
        "T00:00:00+18:00",
        "T16:00:00+18:00",
        "T09:00:00-18:00",
    )
    texts = [
        f"{pad}{day}{time}"
        for pad in ("", " ")
        for day in ("2026-05-31", "2026-06-04")
        for time in times
    ]
    in_period = evaluate(
        spark, lambda text: clock.in_period(clock.parse_instant(text), period), texts
    )
    passes_prefilter = evaluate(
        spark,
        lambda text: clock.may_be_in_period(text, period),
        [*texts, "2026-05-30", "2026-06-05"],
    )
    assert any(in_period.values()) and all(
        passes_prefilter[text] for text in texts if in_period[text]
    )
    assert not passes_prefilter["2026-05-30"] and not passes_prefilter["2026-06-05"]


def test_local_time_parts_use_fixed_utc_offset(spark):
    def format_local_parts(timestamp):
        extractors = (
            clock.local_date,
            clock.local_hour,
            clock.local_weekday,
            clock.local_month,
        )
        return F.concat_ws(" ", *(extract(timestamp, -7) for extract in extractors))

    expected = {
        at("2026-06-01 06:59:59"): "2026-05-31 23 6 2026-05-01",
        at("2026-01-01 07:00"): "2026-01-01 0 3 2026-01-01",
        at("1969-12-31 23:59:59.5"): "1969-12-31 16 2 1969-12-01",
    }
    assert_evaluates_to(spark, format_local_parts, expected, "timestamp")


def test_days_between_returns_null_for_empty_range(spark):
    first, second = date(2026, 7, 1), date(2026, 7, 2)
    expected = {(first, second): [first], (first, first): None, (second, first): None}
    assert_evaluates_to(spark, clock.days_between, expected, "date date")


def test_is_wine_matches_exclusion_keywords_as_substrings(spark):
    wines = ["", "2019 Syrah", "Gift Box", "Ship Rock", "tast ing"]
    non_wines = [
        "2019 Seventh Block",
        "gift card",
        "Aftertaste",
        "Merchant's Red",
        "é shipping",
        "TICKET",
        "Membership",
    ]
    assert_evaluates_to(
        spark,
        wine.is_wine,
        dict.fromkeys(wines, True) | dict.fromkeys([*non_wines, "Tasting Fee"], False),
    )


def test_is_magnum_matches_format_or_title(spark):
    magnums = [
        ("", "1.5"),
        ("", "mag"),
        ("Red magnum", ""),
        ("Red 1.5l", ""),
        ("Red 1.5 \xa0L", "750ml"),
    ]
    non_magnums = [("", ""), ("Red 105L", "1x5"), ("Magpie", ""), ("1.5 Acre Lot", "")]
    assert_evaluates_to(
        spark,
        wine.is_magnum,
        dict.fromkeys(magnums, True) | dict.fromkeys(non_magnums, False),
        "string string",
    )


def test_standalone_year_in_title_overrides_vintage_column(spark):
    expected = {
        ("2014 Red", "2015"): "2014",
        ("Red (1999/2001)", ""): "1999",
        ("Red", "\t2015\xa0"): "2015",
        ("Lot_2014 é2014 20145 2114", ""): "",
    }
    assert_evaluates_to(spark, wine.effective_vintage, expected, "string string")


def test_quantity_bucket_boundaries(spark):
    bucket_bounds = {
        "0": (-1, 0),
        "1-3": (1, 3),
        "4-6": (4, 6),
        "7-11": (7, 11),
        "12-14": (12, 14),
        "15-23": (15, 23),
    }
    expected = {
        bottles: name for name, bounds in bucket_bounds.items() for bottles in bounds
    } | {24: "24+"}
    assert_evaluates_to(spark, wine.quantity_bucket, expected, "bigint")


def test_shipping_season_uses_utc_month_and_defaults_to_winter(spark):
    winter = [at("2026-05-31 23:59"), at("2026-10-01"), None]
    summer = [at("2026-06-01"), at("2026-09-30 23:59")]
    assert_evaluates_to(
        spark,
        wine.shipping_season,
        dict.fromkeys(winter, "winter") | dict.fromkeys(summer, "summer"),
        "timestamp",
    )


def test_parse_json_document_requires_single_complete_object(spark):
    # The invalid inputs are synthetic test data.
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        '{"a": [1',
        "{}}",
        "{}]",
        "{}{}",
        "{},{}",
        "{} x",
    ]
    invalid += [
        "{'a': 1}",
        '{"b": NaN}',
        '{"a": [1]},"b":2',
        '{"a": [1]}}]} <html>',
        '{}],"envelope":[{},{}',
        "{},{}]}",
    ]
    valid = {
        " {} ": {"a": None},
        '{"a": [1], "a": [2]}': {"a": ["2"]},
        '{"a": [1], "a": 5}': {"a": None},
    }
    assert_evaluates_to(
        spark,
        lambda text: documents.parse_json_document(text, "struct<a: array<string>>"),
        dict.fromkeys(invalid) | valid,
    )


def test_parse_json_document_matches_python_on_fuzzed_input(spark):
    # The corruption is synthetic: a few characters are deleted, inserted or replaced at random.
    rng = Random(0)
    valid_json = '{"a": [{"b": 1, "c": [2]}, {"b": "3"}, {"b": 4}], "d": {"a": [5]}}'

    def corrupt(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[],:"\\ 7b', "[],", "{},"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    def parse_with_python(text):
        try:
            items = json.loads(text).get("a")
        except (ValueError, AttributeError):
            return None
        values = (
            [item.get("b") if isinstance(item, dict) else None for item in items]
            if type(items) is list
            else []
        )
        return [value if type(value) is int else None for value in values]

    def parse_with_spark(text):
        document = documents.parse_json_document(
            text, "struct<a: array<struct<b: variant>>>"
        )
        values = F.transform(
            document["a"], lambda item: documents.whole_number(item["b"])
        )
        return F.when(document.isNotNull(), F.coalesce(values, F.array()))

    assert_evaluates_to(
        spark,
        parse_with_spark,
        {
            text: parse_with_python(text)
            for text in (corrupt(valid_json) for _ in range(20_000))
        },
    )


def test_json_types(spark):
    expected = {
        "null": "null",
        "false": "boolean",
        "1e3": "number",
        '"1"': "string",
        "[]": "array",
        "{}": "object",
    }
    assert_evaluates_to(
        spark, lambda text: documents.json_type(F.parse_json(text)), expected
    )
