"""Business rules for classifying products and shipments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarbook.functions.clock import local_date
from cellarbook.functions.text import contains_any, strip_whitespace
from cellarbook.settings import Rules

# Only this exact payment status counts as a sale.
IS_PAID = "payment_status = 'Paid'"

# Channels on which customers choose when to buy: the web shop and the phone.
SELF_SERVE_CHANNELS = ("Web", "Inbound")

# Shipment size buckets, mapped to their maximum bottle count (inclusive).
BUCKETS = {
    "0": 0,
    "1-3": 3,
    "4-6": 6,
    "7-11": 11,
    "12-14": 14,
    "15-23": 23,
    "24+": None,
}

_MAGNUM_SIZE = r"1\.5\p{IsWhite_Space}*L"
_STANDALONE_YEAR = r"(?<![\p{L}\p{N}_])(?:19|20)[0-9]{2}(?![\p{L}\p{N}_])"


def is_wine(
    title: Column | str, non_wine_words: Sequence[str] = Rules.non_wine_words
) -> Column:
    """Return whether the uppercased title contains none of `non_wine_words`. An empty title counts as wine."""
    return ~contains_any(F.upper(title), non_wine_words)


def is_magnum(title: Column, bottle_format: Column) -> Column:
    """Return whether the bottle format (often empty) or the title indicates a 1.5 L bottle."""
    format_matches = bottle_format.contains("1.5") | F.upper(bottle_format).contains(
        "MAG"
    )
    title_size_matches = title.contains("1.5") & F.upper(title).rlike(_MAGNUM_SIZE)
    return format_matches | title_size_matches | F.upper(title).contains("MAGNUM")


def effective_vintage(title: Column, vintage: Column) -> Column:
    """Extract the first standalone 19xx or 20xx year from the title, falling back to the trimmed vintage column."""
    return F.coalesce(
        F.regexp_substr(title, F.lit(_STANDALONE_YEAR)), strip_whitespace(vintage)
    )


def is_shipped(state: Column | str) -> Column:
    """Return whether an order has a destination state. Pickup orders have a blank state."""
    return strip_whitespace(state) != ""


def quantity_bucket(bottles: Column) -> Column:
    """Map a bottle count to its shipment size label in `BUCKETS`."""
    (first_label, upper_bound), *middle_buckets, (last_label, _) = BUCKETS.items()
    bucket = F.when(bottles <= upper_bound, first_label)
    for label, upper_bound in middle_buckets:
        bucket = bucket.when(bottles <= upper_bound, label)
    return bucket.otherwise(last_label)


def shipping_season(
    paid_at: Column | str, summer_months: Sequence[int] = Rules.summer_months
) -> Column:
    """Classify an order as summer or winter by UTC month. A null `paid_at` defaults to winter."""
    return F.when(
        F.month(local_date(paid_at)).isin(*summer_months), "summer"
    ).otherwise("winter")
