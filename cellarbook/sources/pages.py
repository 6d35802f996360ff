"""Parse raw order service responses into flat orders and order lines.

The service renames fields and changes their types between versions, so each column is resolved
from all of its known aliases. All transformations here are shuffle-free and support streaming.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.clock import parse_instant
from cellarbook.functions.documents import (
    as_text,
    elements,
    field,
    first_number_or_zero,
    first_non_empty,
    first_non_empty_text,
    first_array_field,
    is_object,
    parse_json_document,
)
from cellarbook.functions.numbers import or_zero, parse_units, sum_over
from cellarbook.functions.text import or_blank, strip_whitespace
from cellarbook.session import allow_duplicate_json_keys
from cellarbook.sources.exports import LINES_EXPORT_SCHEMA, ORDERS_EXPORT_SCHEMA

LOADED = "loaded"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"

# For a given order id, the occurrence that sorts last by these columns is the latest.
OCCURRENCE_SORT_KEYS = ("fetched_at", "page_id", "order_pos")

# Page-level columns that `unpack_pages` returns in addition to the page id and fetch time.
PAGE_METADATA_COLUMNS = (
    "request_cursor",
    "http_status",
    "outcome",
    "rejected_body",
    "opens_page",
)

# Order columns denormalized onto each line so that product analyses can avoid a join.
INHERITED_ORDER_COLUMNS = (
    "order_id",
    "channel",
    "sales_associate",
    "paid_at",
    "ship_to_state_code",
    "payment_status",
)

# Raw order service schemas. Fields whose parsing depends on their JSON type are read as variants.
_RAW_ITEM_SCHEMA = """struct<
    id: string, sku: string, productTitle: variant, title: variant, type: string, quantity: string,
    price: variant, originalPrice: variant, discountTotal: variant, taxTotal: variant, tax: variant,
    vintage: string, format: string
>"""
_RAW_ORDER_SCHEMA = f"""struct<
    id: string, orderNumber: string, customerId: string, customer: variant, channel: string,
    paymentStatus: string, fulfillmentStatus: string, orderPaidDate: string, clubTitle: string,
    total: variant, totalAfterTip: variant, subTotal: variant, shipTotal: variant, shippingTotal: variant,
    taxTotal: variant, tax: variant, discountTotal: variant, totals: variant,
    shipTo: variant, shippingAddress: variant, salesAssociate: variant,
    promotions: variant, discountCodes: variant, items: array<{_RAW_ITEM_SCHEMA}>
>"""


def parse_pages(pages: DataFrame, order_type: str) -> DataFrame:
    """Add each page's `outcome`, `cursor` and `listed` orders, parsed as `order_type`.

    A page is valid (outcome `loaded`) if its status is 200 and its body is a JSON object. Orders
    are read from `orders`, falling back to the first array field if that is missing or empty.
    """
    allow_duplicate_json_keys(pages.sparkSession)
    page, columns = _page_columns(order_type)
    return pages.withColumn("page", page).withColumns(columns).drop("page")


def extract_order_occurrences(pages: DataFrame) -> DataFrame:
    """Return one row per order on each valid page, with the full raw `order` as a variant."""
    exploded = parse_pages(pages, "variant").select(
        "page_id", "fetched_at", F.explode_outer("listed").alias("order")
    )
    return exploded.filter(is_object(F.col("order")))


def unpack_pages(
    pages: DataFrame, item_fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Return `page_orders` plus every page's outcome, so that one parse can feed multiple tables.

    `opens_page` is true on exactly one row per page, and `order_pos` is null on rows without an order.
    Split the result with `select_unpacked_orders` and `get_rejected_pages`.
    """
    page_columns = (
        "page_id",
        "fetched_at",
        "request_cursor",
        "http_status",
        "outcome",
        "rejected_body",
    )
    parsed = parse_pages(pages, _RAW_ORDER_SCHEMA).withColumn(
        "rejected_body", F.expr(f"if(outcome = '{LOADED}', NULL, body)")
    )
    exploded = parsed.select(
        *page_columns, F.posexplode_outer("listed").alias("index", "order")
    )
    position_columns = (
        F.expr("nvl(index, 0) = 0 AS opens_page"),
        F.expr("if(order IS NULL, NULL, index + 1) AS order_pos"),
    )
    return exploded.withColumns(_resolve_field_alternatives()).select(
        *page_columns, *position_columns, *_order_columns(item_fields)
    )


def select_unpacked_orders(unpacked: DataFrame) -> DataFrame:
    """Select the `page_orders` rows from the output of `unpack_pages`."""
    return unpacked.filter("order_pos IS NOT NULL").drop(*PAGE_METADATA_COLUMNS)


def get_rejected_pages(unpacked: DataFrame) -> DataFrame:
    """Return the invalid pages from `unpack_pages`, with their raw columns and rejection `reason`."""
    return unpacked.filter(F.col("outcome") != LOADED).select(*rejected_page_columns())


def page_orders(
    pages: DataFrame, item_fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Return one typed row per order on each valid page, with its lines nested in `order_items`.

    Spark cannot prune fields inside a computed array, so pass `item_fields` if only some are needed.
    """
    return select_unpacked_orders(unpack_pages(pages, item_fields))


def flatten_orders(orders: DataFrame) -> DataFrame:
    """Project `page_orders` to the typed orders export schema, keyed by page and position."""
    return orders.select(*flat_order_columns())


def flatten_lines(orders: DataFrame) -> DataFrame:
    """Explode the items of `page_orders` into the typed lines export schema."""
    items = orders.select(
        "page_id",
        "order_pos",
        *INHERITED_ORDER_COLUMNS,
        F.explode_outer("order_items").alias("item"),
    )
    return items.filter("item IS NOT NULL").select(*flat_line_columns(F.col("item")))


def rejected_page_columns() -> list[Column | str]:
    """Return the columns to select from `unpack_pages` for a quarantined page."""
    raw_columns = ("page_id", "fetched_at", "request_cursor", "http_status")
    return [
        *raw_columns,
        F.col("rejected_body").alias("body"),
        F.col("outcome").alias("reason"),
    ]


def flat_order_columns() -> list[str]:
    """Return the columns to select from `page_orders` for a flat order."""
    return ["page_id", "order_pos", *ORDERS_EXPORT_SCHEMA.typed_columns]


def flat_line_columns(item: Column) -> list[Column | str]:
    """Return the columns to select from `page_orders` to flatten one element of `order_items`."""
    unit_price_fields = {
        "original_total_cents": "original_price_cents",
        "price_total_cents": "price_cents",
    }

    def build_column(name: str) -> Column | str:
        if name in unit_price_fields:
            return or_zero(
                F.try_multiply(item[unit_price_fields[name]], item["quantity"])
            ).alias(name)
        return name if name in INHERITED_ORDER_COLUMNS else item[name].alias(name)

    return [
        "page_id",
        "order_pos",
        *map(build_column, ["line_pos", *LINES_EXPORT_SCHEMA.typed_columns]),
    ]


@cache
def _page_columns(order_type: str) -> tuple[Column, dict[str, Column]]:
    body = F.col("body")
    page = F.col("page")
    is_http_ok = F.col("http_status").eqNullSafe(200)
    is_valid = page.isNotNull()
    has_orders = F.array_size(page["orders"]) > 0
    return F.when(
        is_http_ok,
        parse_json_document(
            body, f"struct<orders: array<{order_type}>, cursor: variant>"
        ),
    ), {
        "outcome": F.when(is_valid, LOADED)
        .when(is_http_ok, BAD_BODY)
        .otherwise(HTTP_ERROR),
        "cursor": page["cursor"],
        "listed": F.when(has_orders, page["orders"]).when(
            is_valid, first_array_field(body, order_type)
        ),
    }


@cache
def _resolve_field_alternatives() -> dict[str, Column]:
    """Resolve each aliased field once, as a whole value, so that an address never mixes two sources."""
    order = F.col("order")
    return {
        "address": first_non_empty(order["shipTo"], order["shippingAddress"]),
        "codes": first_non_empty(order["promotions"], order["discountCodes"]),
    }


@cache
def _order_columns(item_fields: tuple[str, ...] | None) -> tuple[Column, ...]:
    """Build the typed order columns, resolving source field aliases in order of precedence."""
    order, address = F.col("order"), F.col("address")

    def coalesce_amount(*names: str, totals_fields: tuple[str, ...]) -> Column:
        return first_number_or_zero(
            *(order[name] for name in names),
            *(field(order["totals"], name) for name in totals_fields),
        )

    items = F.transform(
        order["items"], lambda item, index: _parse_item(item, index, item_fields)
    )
    columns = {
        "order_id": or_blank(order["id"]),
        "order_number": or_blank(order["orderNumber"]),
        "customer_id": or_blank(
            order["customerId"], field(order["customer"], "id", "string")
        ),
        "channel": or_blank(order["channel"]),
        "payment_status": or_blank(order["paymentStatus"]),
        "fulfillment_status": or_blank(order["fulfillmentStatus"]),
        "paid_at": parse_instant(order["orderPaidDate"]),
        "total_cents": coalesce_amount(
            "total", "totalAfterTip", totals_fields=("total",)
        ),
        "sub_total_cents": coalesce_amount("subTotal", totals_fields=("subTotal",)),
        "shipping_cents": coalesce_amount(
            "shipTotal", "shippingTotal", totals_fields=("shipTotal", "shipping")
        ),
        "tax_cents": coalesce_amount("taxTotal", "tax", totals_fields=("tax",)),
        "discount_cents": coalesce_amount("discountTotal", totals_fields=("discount",)),
        "discount_pct": F.lit(""),
        "discount_codes": _format_codes(F.col("codes")),
        "item_qty": or_zero(sum_over(order["items"], _quantity)),
        "sales_associate": _format_associate_name(order["salesAssociate"]),
        "sales_associate_id": _coalesce_text_fields(order["salesAssociate"], "id"),
        "ship_to_state_code": _coalesce_text_fields(address, "stateCode", "state"),
        "ship_to_zip_code": _coalesce_text_fields(address, "zipCode", "zip"),
        "club_title": or_blank(order["clubTitle"]),
        "line_count": or_zero(F.array_size(F.array_compact(order["items"]))),
        "order_items": F.coalesce(F.array_compact(items), F.array()),
    }
    return tuple(column.alias(name) for name, column in columns.items())


def _parse_item(
    item: Column, index: Column, item_fields: tuple[str, ...] | None
) -> Column:
    """Parse an item into a typed line struct, or null if the array element is not an object."""
    columns = {
        "line_pos": index + 1,
        "line_item_id": or_blank(item["id"]),
        "sku": or_blank(item["sku"]),
        "product_title": or_blank(
            first_non_empty_text(item["productTitle"], item["title"])
        ),
        "item_type": or_blank(item["type"]),
        "quantity": _quantity(item),
        "original_price_cents": first_number_or_zero(
            item["originalPrice"], item["price"]
        ),
        "price_cents": first_number_or_zero(item["price"]),
        "discount_cents": first_number_or_zero(item["discountTotal"]),
        "tax_cents": first_number_or_zero(item["taxTotal"], item["tax"]),
        "vintage": or_blank(item["vintage"]),
        "bottle_format": or_blank(item["format"]),
    }
    return F.when(
        item.isNotNull(),
        F.struct(*(columns[name].alias(name) for name in item_fields or columns)),
    )


def _coalesce_text_fields(value: Column, *names: str) -> Column:
    return or_blank(*(field(value, name, "string") for name in names))


def _quantity(item: Column) -> Column:
    return or_zero(parse_units(item["quantity"]))


def _format_codes(codes: Column) -> Column:
    def format_code(code: Column) -> Column:
        label = first_non_empty_text(field(code, "title"), field(code, "code"))
        return or_blank(F.when(is_object(code), label).otherwise(as_text(code)))

    return or_blank(
        F.array_join(F.transform(elements(codes), format_code), "|"), as_text(codes)
    )


def _format_associate_name(associate: Column) -> Column:
    full_name = F.concat_ws(
        " ",
        _coalesce_text_fields(associate, "firstName"),
        _coalesce_text_fields(associate, "lastName"),
    )
    return F.when(is_object(associate), strip_whitespace(full_name)).otherwise(
        or_blank(as_text(associate))
    )
