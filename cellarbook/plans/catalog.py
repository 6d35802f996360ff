"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from cellarbook.plans import (
    baskets,
    campaigns,
    estimates,
    evidence,
    facts,
    ingest,
    promo,
    streams,
    subsidy,
    timing,
)
from cellarbook.settings import Feature, Period, Promotion, SendPlan

Query = Callable[..., DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in (
            ingest,
            facts,
            campaigns,
            baskets,
            promo,
            subsidy,
            timing,
            evidence,
            streams,
            estimates,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def build_date_overrides(
    query: Query, start: date | None, end: date | None, as_of: datetime | None
) -> dict[str, object]:
    """Build keyword arguments that override a query's default date range and as-of timestamp.

    Raises `ValueError` if the query has no parameter for a requested override.
    """
    range_overrides, as_of_overrides = {}, {}
    for name, parameter in inspect.signature(query).parameters.items():
        match default := parameter.default:
            case Promotion() | Feature():
                range_overrides[name] = replace(
                    default, start=start or default.start, end=end or default.end
                )
            case Period():
                range_overrides[name] = Period.of_days(
                    start or default.start.date(), end or default.end.date()
                )
            case SendPlan():
                as_of_overrides[name] = replace(default, as_of=as_of or default.as_of)
            case datetime():
                as_of_overrides[name] = as_of or default
    if (start or end) and not range_overrides:
        raise ValueError(
            f"{query.__name__} covers the whole history, so it takes no start or end"
        )
    if as_of and not as_of_overrides:
        raise ValueError(f"{query.__name__} does not look back from a moment")
    return range_overrides | as_of_overrides
