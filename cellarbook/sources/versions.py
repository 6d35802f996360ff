"""Order versions: full records of an order and its lines, one for each time the campaign refresh read it."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.numbers import or_zero
from cellarbook.functions.text import or_blank

_ITEM_CLEANERS = {
    "sku": or_blank,
    "product_title": or_blank,
    "item_type": or_blank,
    "quantity": or_zero,
    "price_cents": or_zero,
}


def clean_versions(
    versions: DataFrame, item_fields: tuple[str, ...] = tuple(_ITEM_CLEANERS)
) -> DataFrame:
    """Replace null strings with '', null numbers with 0 and null item arrays with []. Supports streaming.

    Items keep only `item_fields`; the other fields are pruned from the Parquet scan.
    """
    return versions.withColumns(_cleaned_columns(item_fields))


@cache
def _cleaned_columns(item_fields: tuple[str, ...]) -> dict[str, Column]:
    def clean_item_field(name: str) -> Column:
        return F.transform(
            f"order_items.{name}", lambda value: _ITEM_CLEANERS[name](value)
        ).alias(name)

    string_columns = (
        "order_id",
        "customer_id",
        "channel",
        "payment_status",
        "ship_to_state_code",
    )
    return {
        **{name: or_blank(name) for name in string_columns},
        "shipping_cents": or_zero("shipping_cents"),
        "order_items": F.coalesce(
            F.arrays_zip(*map(clean_item_field, item_fields)), F.array()
        ),
    }
