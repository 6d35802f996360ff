"""Persist buyer sketches for approximate distinct counts."""

from __future__ import annotations

from cellarbook.operators.sketches import buyer_sketches
from cellarbook.settings import Period
from cellarbook.sinks.shelf import OutputVersion, VersionedStore
from cellarbook.sources.shop import Shop


def store_buyer_sketches(shop: Shop, folder: str, *periods: Period) -> OutputVersion:
    """Write buyer `sketches` per month and channel, for the given periods or the full history.

    Outputs for different periods can be combined in `estimate_distinct_buyers`, so adding a month
    does not require reprocessing earlier ones.
    """
    with VersionedStore(shop.spark, folder).publish(
        periods=[str(period) for period in periods]
    ) as output:
        output.write("sketches", buyer_sketches(shop.paid_orders(*periods)))
    return output
