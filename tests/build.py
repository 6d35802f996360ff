"""Test data builders that let each test specify only the values it cares about."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from typing import Any

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellarbook import Promotion, Shop
from cellarbook.operators.facts import aggregate_shipments
from cellarbook.sources.shop import SCHEMAS

Row = dict[str, Any]


def at(text: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Row | tuple]) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def table(spark: SparkSession, name: str, rows: Iterable[Row]) -> DataFrame:
    """Build a DataFrame with the schema of the named shop table."""
    return make_df(spark, SCHEMAS[name], rows)


def make_shop(spark: SparkSession, **tables: Iterable[Row]) -> Shop:
    """Build a shop containing only the given tables."""
    return Shop(
        spark, **{name: table(spark, name, rows) for name, rows in tables.items()}
    )


def order(
    order_id: str | None, paid: str | None = "2026-07-01", **columns: str | None
) -> Row:
    """Build an orders export row. Defaults to a paid web order shipped to California."""
    defaults = {"payment_status": "Paid", "channel": "Web", "ship_to_state_code": "CA"}
    return {"order_id": order_id, "order_paid_date": paid, **defaults, **columns}


def line(
    order_id: str | None,
    sku: str,
    title: str,
    quantity: int = 1,
    dollars: float = 0,
    **columns: str,
) -> Row:
    """Build a lines export row. Defaults to a paid web sale during the magnum campaign."""
    defaults = {
        "payment_status": "Paid",
        "channel": "Web",
        "order_paid_date": "2026-08-20T12:00:00Z",
    }
    item_fields = {
        "sku": sku,
        "product_title": title,
        "quantity": str(quantity),
        "price_total": str(dollars),
    }
    return {
        "order_id": order_id,
        **item_fields,
        "original_total": str(dollars),
        **defaults,
        **columns,
    }


def make_shipment(
    paid: str | None,
    bottles: int,
    shipping: float,
    revenue: float = 100,
    state: str = "CA",
) -> Row:
    """Build an order with a single wine line for `make_shipping_shop`. Amounts are in dollars."""
    return {
        "paid": paid,
        "bottles": bottles,
        "shipping": shipping,
        "revenue": revenue,
        "state": state,
    }


def make_shipping_shop(spark: SparkSession, shipments: Iterable[Row]) -> Shop:
    """Build a shop whose exports contain the given `make_shipment` rows, with sequential order ids."""
    orders, lines = [], []
    for index, row in enumerate(shipments):
        orders.append(
            order(f"o{index}", row["paid"], shipping_total=str(row["shipping"]))
        )
        orders[-1]["ship_to_state_code"] = row["state"]
        lines.append(
            line(f"o{index}", "RED", "2020 Red", row["bottles"], row["revenue"])
        )
    return make_shop(spark, export_orders=orders, export_lines=lines)


def make_shipment_tally(
    spark: SparkSession, shipments: Iterable[Row], promotion: Promotion = Promotion()
) -> DataFrame:
    """Return the result of `aggregate_shipments` for the given `make_shipment` rows."""
    shop = make_shipping_shop(spark, shipments)
    return spark.createDataFrame(
        aggregate_shipments(shop.shipments(), promotion).toArrow()
    )


def page(
    page_id: int,
    body: Any,
    fetched: str = "2026-08-01",
    status: int | None = 200,
    cursor: str = "start",
) -> Row:
    """Build a raw API page row. `body` is a list of orders, a dict with the full payload, or raw text."""
    payload = {"orders": body} if isinstance(body, list) else body
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    metadata = {"page_id": page_id, "fetched_at": at(fetched)}
    return {**metadata, "request_cursor": cursor, "http_status": status, "body": text}


def raw_order(
    order_id: str | None, paid: str | None, *items: Row, **fields: Any
) -> Row:
    """Build a paid order in the order service's payload format."""
    return {
        "id": order_id,
        "paymentStatus": "Paid",
        "orderPaidDate": paid,
        "items": list(items),
        **fields,
    }


def item(sku: str, quantity: int, price_cents: int, item_type: str = "Wine") -> Row:
    """Build a line item for an order version."""
    return {
        "sku": sku,
        "product_title": sku,
        "item_type": item_type,
        "quantity": quantity,
        "price_cents": price_cents,
    }


def make_order_version(
    version_id: int, order_id: str, paid: str | None, *items: Row, **columns: Any
) -> Row:
    """Build an order version row. Defaults to a paid web order."""
    base = {
        "version_id": version_id,
        "seen_at": at("2026-08-01"),
        "order_id": order_id,
        "paid_at": paid and at(paid),
    }
    return {
        **base,
        "channel": "Web",
        "payment_status": "Paid",
        "order_items": list(items),
        **columns,
    }


def make_campaign(
    campaign_id: int, start: str, end: str, *skus: str, utc_offset: int = -7
) -> Row:
    """Build a campaign row."""
    dates = {
        "start_date": date.fromisoformat(start),
        "end_date": date.fromisoformat(end),
    }
    return {
        "campaign_id": campaign_id,
        "name": "Offer",
        **dates,
        "utc_offset": utc_offset,
        "skus": list(skus),
    }


def goal(
    section: str, entry: str, rev: int = 1000, campaign_id: int = 1, **measures: float
) -> Row:
    """Build a campaign goal row."""
    return {
        "campaign_id": campaign_id,
        "section": section,
        "entry": entry,
        "name": entry,
        "rev": rev,
        **measures,
    }


def document(body: Any, **columns: Any) -> Row:
    """Build a row with a JSON-serialized body. Strings are passed through unchanged."""
    return {**columns, "body": body if isinstance(body, str) else json.dumps(body)}


def snapshot(
    snapshot_id: int, generated_at: str, body: Any, campaign_id: int = 1
) -> Row:
    """Build a dashboard snapshot row."""
    return document(
        body,
        snapshot_id=snapshot_id,
        campaign_id=campaign_id,
        generated_at=at(generated_at),
    )
