"""Generate edge-case shop data with few distinct keys and timestamps to force collisions.

All data is synthetic, including the deliberately malformed payloads. JSON is assembled from
strings to preserve number formatting and escape sequences exactly as written here.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from rowtide.functions.times import epoch_of
from rowtide.schemas import RULE_COLUMNS
from tests.support.builders import (
    LOG_ARROW_SCHEMA,
    MESSAGE_ARROW_SCHEMA,
    RULE_ARROW_SCHEMA,
    table,
)

# Timestamps at and around the boundaries used by the plans, and during a DST transition.
TIMESTAMPS = [
    datetime(2025, 3, day, hour) + timedelta(seconds=offset_seconds)
    for day, hour in [
        (3, 0),
        (7, 0),
        (9, 2),
        (10, 0),
        (12, 0),
        (13, 0),
        (14, 0),
        (14, 9),
        (15, 0),
    ]
    for offset_seconds in (-1, 0, 1)
] + [datetime(2025, 3, 16, 5), datetime(2025, 3, 17)]

IDS = [
    "1",
    "1",
    "1",
    "2",
    '"2"',
    "3",
    "4",
    "5",
    "6",
    "-7",
    "9007199254740993",
    '"x"',
    '""',
    "null",
]
INTEGERS = [
    "1",
    "2",
    "-3",
    '"4"',
    '" 5"',
    "2.5",
    str(2**63 - 1),
    str(2**63),
    "true",
    "null",
]
# DuckDB reformats decimals below 0.0001; the JSON reader tests cover those.
AMOUNTS = [
    "1.5",
    "12",
    "-0.5",
    '"7.255"',
    "12345678.25",
    "0.0001",
    "99999999999.5",
    '"?"',
    "null",
]
FLAGS = ["true", "false", '"true"', '"TRUE"', "1", "null"]
TEXTS = [
    '"a"',
    '"a"',
    '""',
    '" pad "',
    '"雪 😀"',
    r'"\"\\\n\u0001"',
    '{"k":[1,"😀"]}',
    "7",
    "null",
]
EDGE_CASE_NUMBERS = ["null", '"soon"', "1.5", "-1", "0", "253402300800000", str(2**62)]

_MEMBER_COLUMN_VALUES = {
    "id": IDS,
    "nickname": TEXTS,
    "tier": TEXTS,
    "points": INTEGERS,
}
_NAMED_ENTITY_COLUMN_VALUES = {
    "id": IDS,
    "name": TEXTS,
    " origin": TEXTS,
    "Name": TEXTS,
}
COLUMN_VALUES_BY_TABLE = {
    "product": {
        "id": IDS,
        "title": TEXTS,
        "brand_id": IDS,
        "category_id": IDS,
        "price": AMOUNTS,
        "stock": INTEGERS,
        "on_sale": FLAGS,
    },
    "category": {"id": IDS, "name": TEXTS, "parent_id": [*IDS, "null", "null", "99"]},
    "member": _MEMBER_COLUMN_VALUES,
    "member_archive": _MEMBER_COLUMN_VALUES,
    "purchase": {"id": IDS, "member_id": IDS, "status": TEXTS},
    "purchase_line": {
        "id": [*IDS, *map(str, range(10, 30))],
        "purchase_id": IDS,
        "product_id": [*IDS, "99"],
        "quantity": INTEGERS,
        "unit_price": AMOUNTS,
    },
    "payment": {"id": IDS, "purchase_id": IDS, "amount": AMOUNTS},
    "coupon": {"code": TEXTS, "label": TEXTS, "code,label": TEXTS, "": TEXTS},
    **dict.fromkeys(
        ["brand", " Brand", "shelf", "tag", "../a=b|é", ""], _NAMED_ENTITY_COLUMN_VALUES
    ),
}
TABLES = [
    *COLUMN_VALUES_BY_TABLE,
    "product",
    "product",
    "product",
    "purchase_line",
    "purchase_line",
]

INITIAL_RULES = [
    (
        "product",
        "dim_product",
        "id,title,brand_id,category_id,price,on_sale",
        "id",
        "SALT = 8",
    ),
    ("brand", "dim_brand", "id,name, origin,Name", None, None),
    ("category", "dim_category", "id,,name,parent_id,name,,", "", ""),
    ("member", "dim_member", "id,nickname,tier", "id", None),
    ("member_archive", "dim_member", "points,id", None, "it's ${odd}"),
    ("coupon", "dim_coupon", "code,label", "code", None),
    ("tag", "dim_tag", "name", " ", None),
    ("shelf", None, "id,name", "name", None),
    ("pallet", "dim_pallet", ",", None, None),
    ("../a=b|é", "../Dim `é`", "id,name", None, None),
]

_SNAPSHOT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "title": pa.string(),
        "brand_id": pa.int64(),
        "category_id": pa.int64(),
        "price": pa.decimal128(12, 2),
        "stock": pa.int64(),
        "on_sale": pa.bool_(),
        "description": pa.string(),
        "read_at": pa.timestamp("us"),
    }
)


def write_edge_case_shop(output_dir, seed=0):
    """Generate all shop tables and write them to a directory as Parquet files."""
    generator = _ShopDataGenerator(seed)
    tables = {
        "dim_topic": generator.topic(700, generator.change),
        "cart_topic": generator.topic(200, generator.cart_line),
        "binlog_events": generator.log(300, generator.row_event),
        "routing_rules": table(INITIAL_RULES, RULE_ARROW_SCHEMA),
        "rule_changes": generator.log(30, generator.rule_event),
        "group_offsets": generator.commits(),
        "product_snapshot": generator.dump(),
        "dim_cells": generator.cells(),
    }
    for table_name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{table_name}.parquet")


def _to_json(value):
    return json.dumps(value, ensure_ascii=False)


class _ShopDataGenerator(random.Random):
    def mostly(self, default, *alternatives):
        return self.choice(alternatives) if self.random() < 0.1 else default

    def object(self, fields):
        sampled_fields = [
            (name, value) for name, value in fields.items() if self.random() > 0.02
        ]
        return (
            "{"
            + ",".join(f"{_to_json(name)}:{value}" for name, value in sampled_fields)
            + "}"
        )

    def row(self, table_name, column_fraction=1.0):
        columns = [
            column
            for column in COLUMN_VALUES_BY_TABLE[table_name].items()
            if self.random() < column_fraction
        ]
        row_json = self.object(
            {column: self.choice(values) for column, values in columns}
        )
        return self.mostly(
            row_json, row_json, row_json, "{}", "null", "[]", '""', _to_json(row_json)
        )

    def moment(self):
        return self.choice(TIMESTAMPS) + timedelta(
            microseconds=self.choice([0, 0, 999_999])
        )

    def damaged(self, text):
        wrapped = f"[7,{text},{text}]", _to_json(text)
        malformed = text[:-3], "", " \t\r\n", "null", "12", "no json", None
        return self.mostly(
            text, *wrapped, *malformed, text.replace('":', '": '), f"\n{text} "
        )

    def change(self):
        table_name = self.choice(TABLES)
        ts = str(epoch_of(self.choice(TIMESTAMPS)))
        change_type = self.choice(
            ["insert", "insert", "update", "update", "delete", "bootstrap-insert"]
        )
        rare_types = (
            "bootstrap-start",
            "bootstrap-start",
            "bootstrap-complete",
            "Insert",
            None,
        )
        fields = {
            "database": _to_json(self.mostly("shop_app", "other", "SHOP_APP", None)),
            "table": _to_json(self.mostly(table_name, table_name, table_name, None)),
            "type": _to_json(self.mostly(change_type, *rare_types)),
            "ts": self.mostly(ts, f'"{ts}"', *EDGE_CASE_NUMBERS),
            "xid": self.mostly(self.randrange(400), *EDGE_CASE_NUMBERS),
            "commit": self.choice(["true", *FLAGS]),
            "xoffset": self.choice(["0", "0", "1", "null"]),
            "data": self.row(table_name),
            "old": (
                self.row(table_name, 0.3)
                if change_type == "update"
                else self.mostly("null", '{"id":1}')
            ),
        }
        return self.mostly(_to_json(table_name), None, str(self.random())), self.object(
            fields
        )

    def cart_line(self):
        key_fields = {
            "member_id": self.choice(IDS),
            "product_id": self.choice(IDS[2:7]),
        }
        line_fields = {
            "quantity": self.choice(INTEGERS),
            "unit_price": self.choice(AMOUNTS),
            "note": self.choice(TEXTS),
        }
        value = None if self.random() < 0.25 else self.object(key_fields | line_fields)
        return self.damaged(self.object(key_fields)), value

    def topic(self, num_messages, make_message):
        payloads, rows = [], []
        for offset in range(num_messages):
            key, value = make_message()
            value = value and self.mostly(
                self.damaged(value), value, value, b'{"id":"\xff"}'
            )
            payloads.append(self.mostly((key, value), *payloads[-20:], (key, value)))
            delay = timedelta(seconds=self.choice([0, 0, 60, 3600, 3601, 7200, 86400]))
            rows.append(
                (self.randrange(3), offset * 2, self.moment() + delay, *payloads[-1])
            )
        return table(rows, MESSAGE_ARROW_SCHEMA)

    def event(self, table_name, before, after):
        ts_ms = str(
            epoch_of(self.choice(TIMESTAMPS)) * 1000 + self.choice([0, 0, 1, 999])
        )
        op = self.mostly(self.choice("cuudr"), "t", None)
        source = {
            "ts_ms": self.mostly(ts_ms, f'"{ts_ms}"', *EDGE_CASE_NUMBERS),
            "db": _to_json(self.mostly("shop_app", "other", "SHOP_APP", None)),
            "table": _to_json(self.mostly(table_name, table_name, "other", None)),
            "file": '"log.1"',
            **{field: self.choice(INTEGERS) for field in ("server_id", "pos", "row")},
        }
        fields = {
            "before": before if op in ("u", "d") else self.mostly("null", before),
            "after": self.mostly("null", after) if op == "d" else after,
            "source": self.mostly(
                self.object(source), self.object(source), "null", "{}", "3"
            ),
            "op": _to_json(op),
            "ts_ms": self.choice(INTEGERS),
        }
        return self.object(fields)

    def row_event(self):
        table_name = self.choice(TABLES)
        return self.event(table_name, self.row(table_name), self.row(table_name))

    def rule_event(self):
        before = self.choice(INITIAL_RULES)
        source_table = self.mostly(before[0], "payment", "purchase", None)
        sink_table = self.choice([before[1], before[1], "dim_new"])
        columns = self.choice([before[2], "id,name,title", "id,stock,price"])
        after = (
            source_table,
            sink_table,
            columns,
            self.mostly(before[3], "name"),
            None,
        )
        images = (
            dict(zip(RULE_COLUMNS, map(_to_json, rule))) for rule in (before, after)
        )
        return self.event("table_process", *map(self.object, images))

    def log(self, num_events, make_event):
        rows = [(i * 3 - 6, self.damaged(make_event())) for i in range(num_events)]
        return table(rows + rows[5:15], LOG_ARROW_SCHEMA)

    def commits(self):
        groups = ["cart_reader", "sync", ""]
        topics = ["CART_TOPIC", "DIM_TOPIC", "OTHER"]
        rows = [
            {
                "group_id": self.choice(groups),
                "topic": self.choice(topics),
                "msg_partition": self.randrange(1, 4),
                "next_offset": self.mostly(self.randrange(400), -1, 10**12),
                "committed_at": self.choice(TIMESTAMPS[:4]),
            }
            for _ in range(80)
        ]
        return pa.Table.from_pylist(rows + rows[:5])

    def dump(self):
        snapshot_start = datetime(2025, 3, 14, 9)
        rows = [
            {
                "id": product_id,
                "title": self.choice(["a", "", '雪 😀 "\\\n\x01', None]),
                "brand_id": self.choice([1, 2, None]),
                "category_id": self.choice([1, 2**60]),
                "price": self.mostly(
                    Decimal(self.choice(["0", "100", "1.5", "-0.05"])), None
                ),
                "stock": self.choice([1, 2, None]),
                "on_sale": self.choice([True, False, None]),
                "description": self.choice([None, None, " long" * 2000]),
                "read_at": snapshot_start + timedelta(microseconds=micros),
            }
            for product_id in (1, 2, 3, 4, 8, -7, 9007199254740993)
            for micros in self.sample([0, 500, 999_999, 1_000_000], 2)
        ]
        return pa.Table.from_pylist(rows + rows[:2], _SNAPSHOT_SCHEMA)

    def cells(self):
        rows = [
            {
                "sink_table": sink_table,
                "row_key": row_key,
                "column_name": column,
                "cell_value": self.choice([row_key, "a", "", None]),
                "ts": self.mostly(epoch_of(self.choice(TIMESTAMPS)), -5, 2**62),
            }
            for sink_table in (
                "dim_product",
                "dim_brand",
                "dim_member",
                "Dim_Brand",
                "",
            )
            for row_key in ("1", "2", "3", "9", "")
            for column in ("id", "name", "title", "price", "gone")
            if self.random() < 0.7
        ]
        return pa.Table.from_pylist(rows)
