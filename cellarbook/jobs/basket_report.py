"""Basket analysis report for a featured-magnum campaign."""

from __future__ import annotations

import logging
from typing import Any

from cellarbook.jobs import InsufficientDataError
from cellarbook.operators import baskets
from cellarbook.operators.facts import LINE_COLUMNS, paid_wine
from cellarbook.session import run_concurrently, materialize
from cellarbook.settings import Feature
from cellarbook.sinks.reports import figures, listing, select_metrics, write_report
from cellarbook.sinks.shelf import OutputVersion, VersionedStore
from cellarbook.sources.shop import Shop

log = logging.getLogger(__name__)

TOP_ATTACHED, TOP_SELLERS = 12, 15


def write_basket_report(
    shop: Shop, feature: Feature, folder: str, allow_empty: bool = False
) -> OutputVersion:
    """Report featured magnum sales, co-purchased products and basket depth.

    The output version contains the report plus `summary`, `window_summary`, `all_magnums`, `vintages`,
    `depths`, `channels`, `daily`, `discount_codes`, `top_attached` and `top_sellers`. Raises
    `InsufficientDataError` if no magnums were sold in the window, unless `allow_empty` is set.
    """
    paid_lines = materialize(shop.paid_lines(feature.window).select(*LINE_COLUMNS))
    wine_lines = paid_wine(paid_lines, shop.rules)
    magnums, label = baskets.build_featured_set(
        wine_lines.filter("is_magnum"), feature.vintage
    )
    if label == baskets.ALL_MAGNUMS:
        if not allow_empty and magnums.isEmpty():
            raise InsufficientDataError(f"no magnums were sold in {feature.window}")
        if feature.vintage:
            log.warning(
                "no magnum of vintage %s sold in the window, so all magnums are featured",
                feature.vintage,
            )

    def write_basket_tables() -> dict[str, Any] | None:
        lines = baskets.basket_lines(
            baskets.union_non_featured_wine(magnums, wine_lines)
        )
        lines = materialize(lines.drop("paid_at", "effective_vintage"))
        summary, _ = run_concurrently(
            shop.spark,
            lambda: figures(
                output.write("summary", baskets.featured_kpis(lines, label))
            ),
            lambda: output.write(
                "top_attached",
                baskets.top_products(baskets.attached_lines(lines), TOP_ATTACHED),
            ),
        )
        return summary

    def write_order_tables() -> None:
        orders = materialize(
            baskets.featured_orders(
                baskets.featured_units_by_order(magnums), shop.orders()
            )
        )
        output.write_all(
            channels=baskets.featured_by_channel(orders),
            discount_codes=baskets.top_discount_codes(orders),
        )

    with VersionedStore(shop.spark, folder).publish(label=label) as output:
        summary, products, *_ = run_concurrently(
            shop.spark,
            write_basket_tables,
            lambda: listing(
                output.write("all_magnums", baskets.magnum_products(magnums)), "place"
            ),
            write_order_tables,
            lambda: output.write(
                "top_sellers", baskets.top_products(wine_lines, TOP_SELLERS)
            ),
            lambda: output.write("depths", baskets.depth_distribution(magnums)),
            lambda: output.write(
                "daily", baskets.featured_by_day(magnums, feature.utc_offset)
            ),
            lambda: output.write("vintages", baskets.vintage_breakdown(magnums)),
            lambda: output.write(
                "window_summary", baskets.window_summary(paid_lines, shop.rules)
            ),
        )
        sales_metrics = (
            "units",
            "revenue_cents",
            "order_count",
            "units_per_order",
            "avg_price_cents",
            "discount_pct",
        )
        attach_metrics = [name for name in summary or () if name.startswith("attach_")]
        report = {
            "window": {"start": feature.window.start, "end": feature.window.end},
            "featured": select_metrics(summary, ["label", "skus", *sales_metrics]),
            "attach": select_metrics(summary, [*attach_metrics, "basket_cents"]),
            "depth_pct_3plus": select_metrics(
                summary, [name for name in summary or () if name.startswith("deep_")]
            ),
            "all_magnums": products,
        }
        write_report(output, report)
    return output
