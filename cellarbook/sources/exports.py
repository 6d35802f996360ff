"""Schemas, CSV I/O and type coercion for the orders and order items exports.

An export has three forms. The *CSV* form uses the order service's headers and amounts in dollars.
The raw *text* form is that file as loaded, with snake_case names and all-string columns. The *typed*
form uses cents, unit counts and timestamps, and is the input to the operators.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.clock import (
    may_be_in_period,
    month_overlaps,
    parse_instant,
    in_period,
)
from cellarbook.functions.numbers import (
    format_dollars,
    or_zero,
    parse_cents,
    parse_units,
)
from cellarbook.functions.text import or_blank
from cellarbook.operators.relational import prevent_filter_pushdown
from cellarbook.settings import Period

# Multiline CSV files are not splittable, so cap the number of rows per file.
ROWS_PER_CSV_FILE = 200_000

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}

# Spreadsheet applications prepend a BOM to the first header.
_BYTE_ORDER_MARK = "\ufeff"


class FieldType(Enum):
    """The logical type of an export column."""

    TEXT = "text"
    MONEY = "money"
    UNITS = "units"
    INSTANT = "instant"


_PARSERS = {
    FieldType.MONEY: parse_cents,
    FieldType.UNITS: parse_units,
    FieldType.INSTANT: parse_instant,
}


@dataclass(frozen=True)
class ExportField:
    """An export column's CSV header, raw name, typed name and logical type."""

    header: str
    text: str
    typed: str
    kind: FieldType = FieldType.TEXT


@dataclass(frozen=True)
class ExportSchema:
    """The columns of one export, in file order."""

    name: str
    fields: tuple[ExportField, ...]

    @property
    def text_schema(self) -> str:
        """The DDL schema of the raw text form."""
        return ", ".join(f"{field.text} string" for field in self.fields)

    @property
    def typed_columns(self) -> list[str]:
        """The column names of the typed form."""
        return [field.typed for field in self.fields]

    def only(self, *typed_columns: str) -> ExportSchema:
        """Return a schema containing only the given columns."""
        fields_by_name = {field.typed: field for field in self.fields}
        return ExportSchema(
            self.name, tuple(fields_by_name[name] for name in typed_columns)
        )


ORDERS_EXPORT_SCHEMA = ExportSchema(
    "orders",
    (
        ExportField("id", "order_id", "order_id"),
        ExportField("orderNumber", "order_number", "order_number"),
        ExportField("customerId", "customer_id", "customer_id"),
        ExportField("channel", "channel", "channel"),
        ExportField("paymentStatus", "payment_status", "payment_status"),
        ExportField("fulfillmentStatus", "fulfillment_status", "fulfillment_status"),
        ExportField("orderPaidDate", "order_paid_date", "paid_at", FieldType.INSTANT),
        ExportField("total", "total", "total_cents", FieldType.MONEY),
        ExportField("subTotal", "sub_total", "sub_total_cents", FieldType.MONEY),
        ExportField(
            "shippingTotal", "shipping_total", "shipping_cents", FieldType.MONEY
        ),
        ExportField("tax", "tax", "tax_cents", FieldType.MONEY),
        ExportField(
            "discountTotal", "discount_total", "discount_cents", FieldType.MONEY
        ),
        ExportField("discountPct", "discount_pct", "discount_pct"),
        ExportField("discountCodes", "discount_codes", "discount_codes"),
        ExportField("itemQty", "item_qty", "item_qty", FieldType.UNITS),
        ExportField("salesAssociate", "sales_associate", "sales_associate"),
        ExportField("salesAssociateId", "sales_associate_id", "sales_associate_id"),
        ExportField("shipToStateCode", "ship_to_state_code", "ship_to_state_code"),
        ExportField("shipToZipCode", "ship_to_zip_code", "ship_to_zip_code"),
        ExportField("clubTitle", "club_title", "club_title"),
    ),
)

LINES_EXPORT_SCHEMA = ExportSchema(
    "lines",
    (
        ExportField("orderId", "order_id", "order_id"),
        ExportField("lineItemId", "line_item_id", "line_item_id"),
        ExportField("sku", "sku", "sku"),
        ExportField("productTitle", "product_title", "product_title"),
        ExportField("type", "item_type", "item_type"),
        ExportField("quantity", "quantity", "quantity", FieldType.UNITS),
        ExportField(
            "originalPrice", "original_price", "original_price_cents", FieldType.MONEY
        ),
        ExportField("price", "price", "price_cents", FieldType.MONEY),
        ExportField(
            "originalTotal", "original_total", "original_total_cents", FieldType.MONEY
        ),
        ExportField("priceTotal", "price_total", "price_total_cents", FieldType.MONEY),
        ExportField(
            "discountTotal", "discount_total", "discount_cents", FieldType.MONEY
        ),
        ExportField("taxTotal", "tax_total", "tax_cents", FieldType.MONEY),
        ExportField("vintage", "vintage", "vintage"),
        ExportField("format", "bottle_format", "bottle_format"),
        ExportField("channel", "channel", "channel"),
        ExportField("salesAssociate", "sales_associate", "sales_associate"),
        ExportField("orderPaidDate", "order_paid_date", "paid_at", FieldType.INSTANT),
        ExportField("shipToStateCode", "ship_to_state_code", "ship_to_state_code"),
        ExportField("paymentStatus", "payment_status", "payment_status"),
    ),
)


def coerce_types(
    raw_df: DataFrame, layout: ExportSchema, periods: Sequence[Period] = ()
) -> DataFrame:
    """Convert a raw export to its typed form, optionally filtering to rows paid in any of `periods`.

    Null strings become empty, invalid numbers become 0 and invalid timestamps become null. `bad_values`
    counts each row's non-empty values that failed to parse. Also supports streaming DataFrames.
    """
    if not periods:
        return raw_df.select(*_typed_columns(layout))
    candidates_df = prefilter_by_periods(raw_df, periods).select(
        *_typed_columns(layout)
    )
    return filter_by_periods(prevent_filter_pushdown(candidates_df, "paid_at"), periods)


def prefilter_by_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Filter a raw or typed export to rows possibly paid in any of `periods`, without parsing timestamps."""
    if "paid_at" in df.columns:
        return filter_by_periods(df, periods)
    return df.filter(
        reduce(
            or_,
            (may_be_in_period(F.col("order_paid_date"), period) for period in periods),
        )
    )


def filter_by_periods(typed_df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Filter to rows paid in any of `periods`. With no periods, return all rows, including undated ones.

    Tables partitioned by `paid_month` are pruned to the overlapping partitions.
    """
    if not periods:
        return typed_df
    if "paid_month" in typed_df.columns:
        typed_df = typed_df.filter(
            reduce(
                or_, (month_overlaps(F.col("paid_month"), period) for period in periods)
            )
        )
    return typed_df.filter(
        reduce(or_, (in_period(F.col("paid_at"), period) for period in periods))
    )


@cache
def _typed_columns(layout: ExportSchema) -> tuple[Column, ...]:
    columns, invalid_flags = [], []
    for field in layout.fields:
        raw_col = F.col(field.text)
        if field.kind is FieldType.TEXT:
            columns.append(or_blank(raw_col).alias(field.typed))
            continue
        parsed_col = _PARSERS[field.kind](raw_col)
        columns.append(
            (
                parsed_col if field.kind is FieldType.INSTANT else or_zero(parsed_col)
            ).alias(field.typed)
        )
        invalid_flags.append(
            (parsed_col.isNull() & (or_blank(raw_col) != "")).cast("int")
        )
    return (*columns, sum(invalid_flags, F.lit(0)).alias("bad_values"))


def write_export_csv(typed_df: DataFrame, layout: ExportSchema, path: str) -> None:
    """Write a typed export as CSV files, with amounts in dollars and timestamps in UTC."""
    columns = [
        (
            format_dollars(F.col(field.typed))
            if field.kind is FieldType.MONEY
            else field.typed
        )
        for field in layout.fields
    ]
    _write_csv(typed_df.select(*columns), layout, path)


def write_raw_export_csv(raw_df: DataFrame, layout: ExportSchema, path: str) -> None:
    """Write a raw export as CSV files, with every value unchanged."""
    _write_csv(raw_df.select(*(field.text for field in layout.fields)), layout, path)


def _write_csv(df: DataFrame, layout: ExportSchema, path: str) -> None:
    df.toDF(*(field.header for field in layout.fields)).write.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=ROWS_PER_CSV_FILE,
    ).csv(path)


def read_export_csv(spark: SparkSession, path: str, layout: ExportSchema) -> DataFrame:
    """Read a CSV file or folder as a raw export, matching columns by header name in any order.

    Extra columns are ignored and missing columns raise `ValueError`. All files in a folder must
    share the same header; Spark fails on a mismatch instead of misaligning columns.
    """
    df = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(
        path
    )
    header_map = {name.removeprefix(_BYTE_ORDER_MARK): name for name in df.columns}
    if missing := [
        field.header for field in layout.fields if field.header not in header_map
    ]:
        raise ValueError(
            f"the {layout.name} export at {path} lacks these columns: {', '.join(missing)}"
        )
    return df.selectExpr(
        *(
            f"coalesce(`{header_map[field.header]}`, '') AS {field.text}"
            for field in layout.fields
        )
    )
