"""Generate a small, fully synthetic shop dataset with far more data quality issues than real data."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from cellarbook.sources.exports import LINES_EXPORT_SCHEMA, ORDERS_EXPORT_SCHEMA
from cellarbook.sources.zones import US_SUMMER_ZONES
from tests.build import Row, at, make_campaign, goal

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_ITEM_TYPE = pa.struct(
    {
        "sku": _TEXT,
        "product_title": _TEXT,
        "item_type": _TEXT,
        "quantity": _LONG,
        "price_cents": _LONG,
    }
)
_COLUMN_TYPES = {
    "export_orders": {field.text: _TEXT for field in ORDERS_EXPORT_SCHEMA.fields},
    "export_lines": {field.text: _TEXT for field in LINES_EXPORT_SCHEMA.fields},
    "order_pages": dict(
        page_id=_LONG,
        fetched_at=_INSTANT,
        request_cursor=_TEXT,
        http_status=pa.int32(),
        body=_TEXT,
    ),
    "order_versions": dict(
        dict.fromkeys(
            [
                "order_id",
                "customer_id",
                "channel",
                "payment_status",
                "ship_to_state_code",
            ],
            _TEXT,
        ),
        version_id=_LONG,
        seen_at=_INSTANT,
        paid_at=_INSTANT,
        shipping_cents=_LONG,
        order_items=pa.list_(_ITEM_TYPE),
    ),
    "audience_files": dict(file_id=_LONG, body=_TEXT),
    "board_snapshots": dict(
        snapshot_id=_LONG, campaign_id=_LONG, generated_at=_INSTANT, body=_TEXT
    ),
    "campaigns": dict(
        campaign_id=_LONG,
        name=_TEXT,
        start_date=pa.date32(),
        end_date=pa.date32(),
        utc_offset=pa.int32(),
        skus=pa.list_(_TEXT),
    ),
    "campaign_goals": dict(
        dict.fromkeys(["campaign_id", "recip", "txn", "rev"], _LONG),
        section=_TEXT,
        entry=_TEXT,
        name=_TEXT,
        cvr=_DOUBLE,
        aov=_DOUBLE,
    ),
    "campaign_days": dict(
        campaign_id=_LONG, local_date=pa.date32(), day_label=_TEXT, note=_TEXT
    ),
    "state_zones": dict(state_code=_TEXT, utc_offset=pa.int32(), zone_name=_TEXT),
    "trial_offers": dict(
        offer_id=_LONG, customer_id=_TEXT, offered=pa.bool_(), is_test=pa.bool_()
    ),
    "trial_orders": dict(
        dict.fromkeys(["customer_id", "payment_status", "ship_to_state_code"], _TEXT),
        order_key=_LONG,
        paid_at=_INSTANT,
        shipping_cents=_LONG,
        order_items=pa.list_(_ITEM_TYPE),
    ),
}

_ROUND_TRIP_SENSITIVE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    "all",
    "007",
    " padded ",
    "#first",
    "a,b",
    "é😀",
    "￮",
    "﻿marked",
    "\ttab",
]
_STRINGS_NEEDING_ESCAPES = [
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\nend",
    "\r",
    "\n",
]
EDGE_CASE_STRINGS = _ROUND_TRIP_SENSITIVE_STRINGS + _STRINGS_NEEDING_ESCAPES

# Start and end timestamps of the default time windows.
_BOUNDARY_TIMESTAMPS = [
    *map(
        at,
        (
            "2025-04-01",
            "2025-05-01",
            "2025-06-01",
            "2025-08-16",
            "2026-01-01",
            "2026-06-01",
            "2026-08-16",
        ),
    ),
    *map(
        at,
        (
            "2026-06-03 07:00",
            "2026-07-14 07:00",
            "2026-07-25 07:00",
            "2026-08-14 07:00",
            "2026-09-01 07:00",
        ),
    ),
]
_BUSY_DATE_RANGES = [
    ("2025-03-01", 560),
    ("2025-06-01", 76),
    ("2026-06-01", 76),
    ("2026-07-13", 13),
    ("2026-08-14", 18),
]

_PRODUCTS = [
    *((f"R{year}", f"20{year} Ridge Syrah", "750ml") for year in range(18, 22)),
    *((f"W{year}", f"20{year} Creek Viognier", "") for year in range(20, 23)),
    ("M14", "2014 Ridge Syrah 1.5\xa0l", ""),
    ("M14", "Ridge Syrah", "Mag"),
    ("m14", "2014 Creek magnum", None),
    ("M15", "Creek (2015)", "1.5L"),
    ("MX", "Lot_2014 é2014 20145 Magnum", ""),
    ("OLD", "2018 Ridge Syrah", "750ml"),
    ("A", "Summer Six", ""),
    ("B", "Winter Six", ""),
    ("FEE", "Tasting Fee", ""),
    ("S7", "2019 Seventh Block Magnum", ""),
]


def generate_messy_tables(seed: int) -> dict[str, list[Row]]:
    """Generate rows for each shop table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    orders, lines = generator.exports(900)
    campaigns = [
        make_campaign(1, "2026-07-14", "2026-07-25", "A", "B", "A"),
        make_campaign(2, "2026-07-20", "2026-07-23", "A", "UNSOLD", "", utc_offset=10),
        make_campaign(3, "2025-06-01", "2026-06-01", "B", utc_offset=0),
        make_campaign(4, "2026-07-14", "2026-07-14", "A"),
        make_campaign(5, "2026-07-14", "2026-07-16"),
    ]
    campaign_days = [
        dict(
            campaign_id=campaign_id,
            local_date=date(2026, 7, 14 + day),
            day_label="Day",
            note=generator.choice([None, "Send"]),
        )
        for campaign_id, num_days in ((1, 11), (2, 8), (5, 2), (9, 3))
        for day in range(num_days)
    ]
    state_zones = [
        {
            "state_code": state,
            "utc_offset": offset,
            "zone_name": "Arizona" if state == "AZ" else name,
        }
        for offset, name, states in US_SUMMER_ZONES
        for state in states.split()
    ]
    return {
        "export_orders": orders,
        "export_lines": lines,
        "order_pages": [generator.page(i) for i in range(120)],
        "order_versions": generator.with_copies(
            [generator.order_version(i) for i in range(500)]
        ),
        "audience_files": [generator.audience_file(i) for i in range(12)],
        "board_snapshots": generator.with_copies(
            [generator.snapshot(i) for i in range(40)]
        ),
        "campaigns": campaigns,
        "campaign_goals": generator.goals(),
        "campaign_days": campaign_days,
        "state_zones": state_zones,
        "trial_offers": [generator.trial_offer(i) for i in range(60)],
        "trial_orders": generator.with_copies(
            [generator.trial_order(i) for i in range(200)]
        ),
    }


def write_tables(data_dir: Path, tables: dict[str, list[Row]]) -> str:
    """Write each table to a Parquet file in `data_dir` and return the directory path."""
    for table_name, rows in tables.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: list[Row]) -> None:
    """Write rows to a Parquet file using the schema of `table_name`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(_COLUMN_TYPES[table_name])), path
    )


class _RandomDataGenerator(Random):
    def mostly(self, default: Any, *edge_cases: Any, share: float = 0.12) -> Any:
        return self.choice(edge_cases) if self.random() < share else default

    def some_of(self, fields: Row, share: float = 0.8) -> Row:
        sampled_fields = [
            (name, value) for name, value in fields.items() if self.random() < share
        ]
        return dict(self.sample(sampled_fields, len(sampled_fields)))

    def with_copies(self, rows: list[Row]) -> list[Row]:
        rows = rows + self.choices(rows, k=len(rows) // 15)
        return self.sample(rows, len(rows))

    def instant(self) -> datetime:
        start, num_days = self.choice(_BUSY_DATE_RANGES)
        near_boundary = self.choice(_BOUNDARY_TIMESTAMPS) - timedelta(
            milliseconds=self.randrange(2)
        )
        return self.mostly(
            at(start) + timedelta(seconds=self.randrange(num_days * 86400)),
            near_boundary,
        )

    def time_text(self) -> str | None:
        timestamp = self.instant()
        naive_ts = timestamp.replace(tzinfo=None)
        parseable = (
            timestamp.astimezone(timezone(timedelta(hours=-9.5))).isoformat(),
            f" {naive_ts} ",
            str(naive_ts.date()),
        )
        unparseable = (
            None,
            "",
            "unknown",
            f"{naive_ts:%m/%d/%Y}",
            "2026-02-30",
            f"{naive_ts:%Y-%m-%dT%H:%M}",
        )
        return self.mostly(
            f"{naive_ts.isoformat()}Z", *parseable, *parseable, *unparseable, share=0.2
        )

    def numeral(self, value: float) -> str | None:
        return self.mostly(
            str(value),
            None,
            "",
            f" {value} ",
            f"-{value}",
            "$9.00",
            "1,250",
            "NaN",
            "1e2",
            "2.505",
        )

    def customer(self) -> str | None:
        return self.mostly(f"c{self.randrange(40)}", None, "", " c1")

    def channel(self) -> str | None:
        return self.mostly(
            self.choice(["Web", "Web", "Inbound", "POS", "Club"]),
            None,
            "",
            "web",
            "all",
        )

    def status(self) -> str | None:
        return self.mostly("Paid", None, "paid", "Paid ", "Refunded", "Refunded")

    def state(self) -> str | None:
        return self.mostly(
            self.choice(["CA", "CA", "NY", "HI", "AZ"]),
            None,
            "",
            " ",
            "\t\xa0",
            "ca",
            "CA ",
            "all",
        )

    def shipping_cents(self) -> int:
        return self.choice(
            [
                0,
                1,
                100,
                100,
                150,
                151,
                199,
                200,
                2949,
                2950,
                3000,
                3000,
                3000,
                4501,
                4501,
                20000,
            ]
        )

    def body(self, payload: Row) -> str | None:
        text = json.dumps(
            payload, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        return self.mostly(
            text,
            None,
            "",
            "null",
            "[]",
            "<html>",
            text[:-3],
            f"{text}}}",
            f"[{text}]",
            text * 2,
        )

    def exports(self, num_orders: int) -> tuple[list[Row], list[Row]]:
        orders, lines = [], []
        for i in range(num_orders):
            shared = {
                "order_id": self.mostly(
                    f"o{i}", None, "", f"o{self.randrange(num_orders)}", share=0.04
                ),
                "channel": self.channel(),
                "payment_status": self.status(),
                "order_paid_date": self.time_text(),
                "ship_to_state_code": self.state(),
            }
            order_lines = [self.line(shared) for _ in range(self.randrange(6))]
            order_fields = {
                "customer_id": self.customer(),
                "shipping_total": self.numeral(self.shipping_cents() / 100),
                "discount_codes": self.choice(
                    [None, "", "(none)", "CASE", "CASE|CLUB", "CASE||CASE", f"U{i}"]
                ),
                "club_title": self.choice(EDGE_CASE_STRINGS),
                **{
                    name: self.numeral(self.randrange(3))
                    for name in ("total", "sub_total", "tax", "item_qty")
                },
            }
            orders += self.mostly([shared | order_fields], [], share=0.04)
            lines += order_lines
        return self.with_copies([*orders, {}]), self.with_copies([*lines, {}])

    def line(self, shared: Row) -> Row:
        (sku, title, bottle_format), quantity = self.choice(_PRODUCTS), self.choice(
            [0, 1, 1, 2, 3, 6, 12]
        )
        amounts = dict(
            quantity=quantity,
            price=20.25,
            price_total=quantity * 20.25,
            original_total=quantity * 25,
        )
        return shared | {
            "line_item_id": self.mostly(f"l{self.randrange(40)}", None, ""),
            "sku": self.mostly(sku, None, "", "é😀", "￮", share=0.02),
            "product_title": self.mostly(
                title, None, title.upper(), f" {title}", *EDGE_CASE_STRINGS, share=0.03
            ),
            "item_type": self.mostly("Tasting" if sku == "FEE" else "Wine", None, ""),
            "vintage": self.choice([None, "", "2014", " 2014\t", "NV"]),
            "bottle_format": bottle_format,
            "payment_status": self.mostly(shared["payment_status"], self.status()),
            "order_paid_date": self.mostly(shared["order_paid_date"], self.time_text()),
            **{name: self.numeral(value) for name, value in amounts.items()},
        }

    def amounts(self, *field_names: str) -> Row:
        cents = {name: self.shipping_cents() for name in field_names}
        edge_cases = (None, "100", True, {"amount": 5}, [5], 12.5, -40, 1e3)
        return self.some_of(
            {
                name: self.mostly(value, *edge_cases, share=0.25)
                for name, value in cents.items()
            },
            0.6,
        )

    def raw_item(self) -> Row:
        sku, title, bottle_format = self.choice(_PRODUCTS)
        fields = {
            "id": self.randrange(1000),
            "sku": sku,
            "productTitle": self.mostly(
                title, None, [], {}, "[]", *EDGE_CASE_STRINGS, share=0.3
            ),
            "title": self.choice(["", "Other name"]),
            "type": self.choice(["Wine", "Wine", "Tasting", None]),
            "quantity": self.mostly(
                self.randrange(9), "3", " 4 ", "many", 2.5, -1, None, True, share=0.3
            ),
            "vintage": self.choice([2014, "2015", "", None]),
            "format": bottle_format,
        }
        return self.some_of(fields, 0.95) | self.amounts(
            "price", "originalPrice", "discountTotal", "taxTotal", "tax"
        )

    def raw_order(self) -> Row:
        def random_address() -> Any:
            fields = {
                "stateCode": self.state(),
                "state": "OR",
                "zipCode": self.choice(["", "01234"]),
                "zip": 97000,
            }
            return self.mostly(
                self.some_of(fields), None, {}, [], "", "pickup", share=0.3
            )

        def random_discount_codes() -> Any:
            candidates = [
                {"title": "", "code": "C"},
                {"title": "T", "code": "C"},
                {},
                "S",
                "",
                7,
            ]
            return self.choice([None, "", [], {}, "A|B", self.sample(candidates, 3)])

        items = [
            self.mostly(self.raw_item(), None, 5, "item", [], share=0.01)
            for _ in range(self.randrange(5))
        ]
        fields = {
            "id": self.mostly(f"o{self.randrange(350)}", None, "", self.randrange(5)),
            "orderNumber": self.choice([self.randrange(10**12), "0042"]),
            "customerId": self.customer(),
            "customer": self.choice([None, "c1", {}, {"id": self.customer()}]),
            "channel": self.channel(),
            "paymentStatus": self.status(),
            "orderPaidDate": self.time_text(),
            "clubTitle": self.choice(EDGE_CASE_STRINGS),
            "shipping": self.choice([{"carrier": "Post"}, 999]),
            "totals": self.mostly(
                self.amounts(
                    "total", "subTotal", "shipTotal", "shipping", "tax", "discount"
                ),
                5,
                [],
            ),
            "shipTo": random_address(),
            "shippingAddress": random_address(),
            "salesAssociate": self.choice(
                [None, " Kim ", {}, {"id": 7, "firstName": "\tAl"}, {"lastName": "Roe"}]
            ),
            "promotions": random_discount_codes(),
            "discountCodes": random_discount_codes(),
            "items": self.mostly(items, None, "", {"sku": "A"}, share=0.02),
        }
        amount_fields = (
            "total",
            "totalAfterTip",
            "subTotal",
            "shipTotal",
            "shippingTotal",
            "taxTotal",
            "tax",
            "discountTotal",
        )
        return self.some_of(fields, 0.93) | self.amounts(*amount_fields)

    def page(self, page_id: int) -> Row:
        orders = [
            self.mostly(self.raw_order(), {}, None, 3, "o1", [], share=0.03)
            for _ in range(self.randrange(12))
        ]
        alternate_payloads = (
            {"z": orders, "a": [{"id": "unseen"}]},
            {"data": orders, "orders": []},
            {"orders": [], "b": orders},
        )
        payload = self.mostly(
            {"orders": orders}, *alternate_payloads, {"orders": "none", "rows": orders}
        )
        next_cursor = self.mostly(
            f"k{page_id + 1}", None, "", "start", page_id + 1, f"k{self.randrange(120)}"
        )
        return {
            "page_id": page_id,
            "fetched_at": at("2026-09-01") + timedelta(hours=12 * self.randrange(40)),
            "request_cursor": self.mostly(
                f"k{page_id}", "start", "start", f"k{self.randrange(120)}", share=0.3
            ),
            "http_status": self.mostly(200, None, 429, 500, share=0.06),
            "body": self.body({**payload, "cursor": next_cursor}),
        }

    def order_version(self, index: int) -> Row:
        def random_item() -> Row | None:
            sku, title, _ = self.choice([*_PRODUCTS, *_PRODUCTS[-4:] * 4])
            amounts = {
                "quantity": self.randrange(-1, 9),
                "price_cents": self.choice([50, 2025, 25050]),
            }
            fields = {
                "sku": sku,
                "product_title": title,
                "item_type": "Tasting" if sku == "FEE" else "Wine",
                **amounts,
            }
            return self.mostly(self.some_of(fields, 0.93), None, share=0.02)

        return {
            "version_id": index * 20_000,
            "seen_at": self.instant(),
            "order_id": self.mostly(f"o{self.randrange(250)}", "", "busy"),
            "customer_id": self.customer(),
            "channel": self.channel(),
            "payment_status": self.status(),
            "paid_at": self.mostly(self.instant(), None),
            "ship_to_state_code": self.state(),
            "shipping_cents": self.mostly(self.shipping_cents(), None, -5),
            "order_items": self.mostly(
                [random_item() for _ in range(self.randrange(5))], None
            ),
        }

    def trial_offer(self, offer_id: int) -> Row:
        return {
            "offer_id": offer_id,
            "customer_id": self.customer(),
            "offered": self.random() < 0.6,
            "is_test": False,
        }

    def trial_order(self, order_key: int) -> Row:
        paid_at_text = self.mostly(
            "2026-11-05",
            "2026-09-30 23:59:59",
            "2026-10-01",
            "2026-12-16",
            None,
            share=0.3,
        )
        return {
            **self.order_version(order_key),
            "order_key": order_key,
            "paid_at": paid_at_text and at(paid_at_text),
        }

    def audience_file(self, file_id: int) -> Row:
        customer_ids = [self.customer() or "" for _ in range(8)]
        audience_by_customer = {
            customer_id: self.mostly(
                str(self.randint(1, 7)), None, "", "VIP", "POS", share=0.4
            )
            for customer_id in customer_ids
        }
        payload = self.some_of(
            {
                "cust2aud": audience_by_customer,
                "members": [self.customer() for _ in range(3)],
            }
        )
        return {"file_id": file_id, "body": self.body(payload)}

    def snapshot(self, snapshot_id: int) -> Row:
        def random_metrics() -> Any:
            integer_metrics = {
                name: self.choice([0, 40, 500, 800, 1300])
                for name in ("txn", "rev", "units", "recip")
            }
            metrics = integer_metrics | {"cvr": 1.84, "aov": 120.5}
            return self.some_of(
                {
                    name: self.mostly(value, None, "12", True)
                    for name, value in metrics.items()
                },
                0.9,
            )

        def random_section(*entries: str) -> Row:
            return self.some_of(
                {
                    entry: self.mostly(random_metrics(), None, 4, share=0.05)
                    for entry in entries
                }
            )

        sections = {
            "audiences": random_section("1", "2", "3", "POS", "9"),
            "sku": random_section("A", "B", "Z"),
            "channel": random_section("Web", "POS", "Club"),
            "daily": random_section(*(f"2026-07-{day}" for day in range(13, 22))),
            "totals": random_metrics(),
        }
        payload = self.some_of(
            {
                name: self.mostly(content, None, {}, [], 0)
                for name, content in sections.items()
            }
        )
        generated_at = at("2026-07-20") + timedelta(hours=self.randrange(3))
        row = {
            "snapshot_id": snapshot_id,
            "campaign_id": self.choice([1, 2, 3, 8, 9]),
            "generated_at": generated_at,
        }
        return {**row, "body": self.body(payload)}

    def goals(self) -> list[Row]:
        entries = [
            ("totals", "all"),
            ("sku", "A"),
            ("sku", "B"),
            ("channel", "Web"),
            ("channel", "POS"),
        ]
        entries += [("audiences", audience) for audience in ("1", "2", "3", "7", "POS")]
        return [
            goal(
                section,
                entry,
                self.choice([0, 1000, 1000, 1001]),
                campaign_id,
                **self.some_of(metrics),
            )
            for campaign_id in (1, 2, 3, 4, 9)
            for section, entry in entries[campaign_id == 3 :]
            for metrics in [
                {
                    "recip": self.choice([0, 125, 800]),
                    "txn": 50,
                    "cvr": 2.3,
                    "aov": 241.0,
                }
            ]
        ]
