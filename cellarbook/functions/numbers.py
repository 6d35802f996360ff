"""Numeric expressions. Money is stored as integer cents, and division by zero returns null instead of raising."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in a plain decimal. The cast validates the format, but on its own would accept `1e3`.
_NUMERAL_CHARACTERS = r"^[-+.0-9 ]++\z"


def parse_cents(dollars: Column) -> Column:
    """Parse a dollar string as integer cents, rounding half away from zero; null unless it is a plain decimal."""
    return F.when(
        dollars.rlike(_NUMERAL_CHARACTERS),
        (dollars.try_cast("decimal(18,2)") * 100).cast("long"),
    )


def parse_units(quantity: Column) -> Column:
    """Parse a quantity string as an integer, rounding half away from zero; null unless it is a plain decimal."""
    return F.when(
        quantity.rlike(_NUMERAL_CHARACTERS),
        quantity.try_cast("decimal(18,0)").cast("long"),
    )


def format_dollars(cents: Column) -> Column:
    """Format cents as an exact dollar string with two decimal places."""
    return (cents.cast("decimal(19,0)") / 100).cast("decimal(19,2)").cast("string")


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute a percentage, multiplying first so integer percentages are exact; null if `denominator` is 0."""
    return F.try_divide(
        (F.col(numerator) if isinstance(numerator, str) else numerator) * 100.0,
        denominator,
    )


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide two integers exactly and round half to even; null if `denominator` is 0."""
    return F.bround(
        F.try_divide(numerator.cast("decimal(22,0)"), denominator.cast("decimal(15,0)"))
    ).cast("long")


def sum_over(array: Column | str, get_amount: Callable[[Column], Column]) -> Column:
    """Sum the integer `get_amount(x)` over the elements of an array; 0 if it is empty."""
    return F.aggregate(array, F.lit(0).cast("long"), lambda acc, x: acc + get_amount(x))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Build an aggregate that sums `amount` over the rows matching `where`, defaulting to 0."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return or_zero(F.sum(amount if where is None else F.when(where, amount)))


def sum_columns(*column_names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to its original name and defaulting to 0."""
    return [F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in column_names]
