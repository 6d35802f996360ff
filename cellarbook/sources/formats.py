"""Readers for the shop's tables in their source file formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.files import Folder
from cellarbook.sources.exports import (
    LINES_EXPORT_SCHEMA,
    ORDERS_EXPORT_SCHEMA,
    read_export_csv,
)
from cellarbook.sources.shop import SCHEMAS

_EXPORT_SCHEMAS = {
    "export_orders": ORDERS_EXPORT_SCHEMA,
    "export_lines": LINES_EXPORT_SCHEMA,
}


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a shop table from a file, folder or glob, inferring the format from the extension.

    `.csv` files must have a header. `.json` is read as one document per file for order pages and the
    audience map, and as JSON Lines for other tables. Anything else is read as Parquet.
    """
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name}; the tables are: {', '.join(SCHEMAS)}")
    extension = path.rstrip("/").rpartition(".")[2]
    reader = spark.read.schema(SCHEMAS[name])
    if extension == "csv" and name in _EXPORT_SCHEMAS:
        return read_export_csv(spark, path, _EXPORT_SCHEMAS[name])
    if extension == "csv":
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    if extension == "json" and name == "order_pages":
        return read_page_files(spark, path)
    if extension == "json" and name == "audience_files":
        return read_audience_files(spark, path)
    return (
        reader.json(path, mode="FAILFAST")
        if extension == "json"
        else reader.parquet(path)
    )


def read_export_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read `orders.csv` and either `order_items.csv` or `lines.csv` as the export tables for a `Shop`."""
    lines_stem = (
        "order_items"
        if Folder(spark, f"{folder}/order_items.csv").exists()
        else LINES_EXPORT_SCHEMA.name
    )
    stems = {"export_orders": ORDERS_EXPORT_SCHEMA.name, "export_lines": lines_stem}
    return {
        table: read_export_csv(spark, f"{folder}/{stem}.csv", _EXPORT_SCHEMAS[table])
        for table, stem in stems.items()
    }


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved order service responses, one per file, as the `order_pages` table.

    `fetched_at` is the file's modification time. `request_cursor` is unknown and left empty.
    """
    return spark.read.text(path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS page_id",
        "_metadata.file_modification_time AS fetched_at",
        "'' AS request_cursor",
        "200 AS http_status",
        "value AS body",
    )


def read_audience_files(spark: SparkSession, path: str) -> DataFrame:
    """Read audience map shards, one per file. On conflict, the path that sorts last takes precedence."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file_id", "value AS body"
    )
