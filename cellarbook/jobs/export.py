"""Export landed pages to CSV and convert CSV exports to typed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cellarbook.files import Folder
from cellarbook.functions.numbers import sum_columns
from cellarbook.operators.quality import build_charge_histogram, load_checks
from cellarbook.operators.relational import fingerprint
from cellarbook.session import run_concurrently, materialize
from cellarbook.settings import Period
from cellarbook.sinks.shelf import OutputVersion, VersionedStore
from cellarbook.sources.exports import (
    LINES_EXPORT_SCHEMA,
    ORDERS_EXPORT_SCHEMA,
    coerce_types,
    filter_by_periods,
    read_export_csv,
    write_export_csv,
)
from cellarbook.sources.pages import (
    flatten_lines,
    flatten_orders,
    get_rejected_pages,
    unpack_pages,
    select_unpacked_orders,
)
from cellarbook.sources.shop import Shop

log = logging.getLogger(__name__)

ORDERS_CSV, LINES_CSV = "orders.csv", "lines.csv"


def fingerprint_pages(pages: DataFrame) -> str:
    """Fingerprint a set of landed pages. Landed pages are immutable, so their bodies are not read."""
    return fingerprint(pages.select("page_id", "fetched_at"))


def export_order_history(
    shop: Shop, period: Period, folder: str, reuse: bool = False
) -> OutputVersion:
    """Export every order occurrence paid in `period` as CSV, superseding any previous export.

    The output version contains `orders.csv`, `lines.csv` and a `quarantine` table of rejected pages.
    The files are read back once into the typed tables `orders` and `lines`, which feed `load_checks`,
    `charge_bands` and downstream reports. With `reuse`, the latest completed export is returned
    without recomputation if its period and pages match.
    """
    store = VersionedStore(shop.spark, folder)
    metadata = {
        "period": str(period),
        "pages": fingerprint_pages(shop.table("order_pages")),
    }
    if (
        reuse
        and (previous := next(store.newest_first(), None))
        and previous.notes == metadata
    ):
        log.info("reusing the finished export %s", previous.path)
        _log_checks(previous)
        return previous

    unpacked_df = materialize(unpack_pages(shop.table("order_pages")))
    orders = filter_by_periods(select_unpacked_orders(unpacked_df), [period])
    with store.publish(**metadata) as output:
        run_concurrently(
            shop.spark,
            lambda: write_export_csv(
                flatten_orders(orders),
                ORDERS_EXPORT_SCHEMA,
                output.location(ORDERS_CSV),
            ),
            lambda: write_export_csv(
                flatten_lines(orders), LINES_EXPORT_SCHEMA, output.location(LINES_CSV)
            ),
            lambda: output.write("quarantine", get_rejected_pages(unpacked_df)),
        )
        exported_shop = Shop(shop.spark, **read_export_tables(output))
        typed_tables = output.write_all(
            orders=exported_shop.orders(), lines=exported_shop.lines()
        )
        output.write_all(
            load_checks=load_checks(**typed_tables),
            charge_bands=build_charge_histogram(typed_tables["orders"]),
        )
    _log_checks(output)
    return output


def _log_checks(output: OutputVersion) -> None:
    totals = (
        output.read("load_checks")
        .agg(*sum_columns("order_count", "line_count", "with_state", "with_shipping"))
        .first()
    )
    log.info(
        "%d orders and %d lines exported; %d orders have a state and %d a shipping charge",
        *totals,
    )
    if log.isEnabledFor(logging.INFO):
        for band in output.read("charge_bands").orderBy("band").collect():
            log.info(
                "shipping from %d to under %d cents: %d orders",
                band.low_cents,
                band.high_cents,
                band.order_count,
            )
    if not totals.with_shipping:
        log.warning(
            "no exported order has a shipping charge; the field census will show if the field was renamed"
        )


def store_typed_exports(
    spark: SparkSession,
    folder: str,
    orders_csv: str | None = None,
    lines_csv: str | None = None,
) -> OutputVersion:
    """Cast CSV exports to their schemas once and write the Parquet tables `orders` and `lines`.

    Unlike the CSV files, the tables are splittable and support column pruning and date filter pushdown.
    """
    csv_paths = {
        schema: path
        for schema, path in (
            (ORDERS_EXPORT_SCHEMA, orders_csv),
            (LINES_EXPORT_SCHEMA, lines_csv),
        )
        if path
    }
    if not csv_paths:
        raise ValueError("name an orders export, a lines export or both")
    typed_tables = {
        schema.name: coerce_types(read_export_csv(spark, path, schema), schema)
        for schema, path in csv_paths.items()
    }
    with VersionedStore(spark, folder).publish() as output:
        output.write_all(**typed_tables)
    return output


def read_export_tables(output: OutputVersion) -> dict[str, DataFrame]:
    """Read the input tables for a `Shop` from the output of `export_order_history` or `store_typed_exports`."""
    exports = {
        "export_orders": (ORDERS_EXPORT_SCHEMA, ORDERS_CSV),
        "export_lines": (LINES_EXPORT_SCHEMA, LINES_CSV),
    }
    tables = {}
    for table_name, (schema, filename) in exports.items():
        if schema.name in output.schemas:
            tables[table_name] = output.read(schema.name)
        elif Folder(output.spark, output.location(filename)).exists():
            tables[table_name] = read_export_csv(
                output.spark, output.location(filename), schema
            )
    return tables
