"""Fuzz a dataset with nulls, hot keys, ties, duplicates and malformed text.

All malformed lines, names and rules in this module are synthetic test data.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import append_input_segment
from tillflow.warehouse import INPUTS

_NON_NULLABLE_COLUMNS = {
    "seq",
    "ingest_time",
    "commit_time",
    "id",
    "mid",
    "ts",
    "topic",
    "kind",
    "dim_table",
}
_RULE_KEY_COLUMNS = {"op", "source_table", "operate_type"}
_BAD_TIMES = [
    "",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-3-1 1:02:03",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00:00\n",
    " 2024-03-01 10:00:00",
    "2024-03-01 10:00:00.5",
    "２０２４-03-01 10:00:00",
]
_EDGE_CASE_NUMBERS = [
    "007",
    "-3",
    "+1",
    " 1",
    "1\n",
    "1.0",
    "１",
    "",
    "999999999999999999",
    "1000000000000000000",
]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    'O\'Neil "x"',
    "a|b=c",
    "line\nbreak",
    "back\\slash",
    "🎁",
    "ｚ",
    "null",
    "NA",
]
_EDGE_CASES_BY_COLUMN = {
    "create_time": _BAD_TIMES,
    "item": _EDGE_CASE_NUMBERS + ["Größe 新款耳机 größe", "!!!"],
    "price": [
        "1.234",
        "1e3",
        ".5",
        "5.",
        "-0.50",
        "99999999999999.99",
        "100000000000000",
    ],
    "birthday": [
        "",
        "2000-02-30",
        "2030-01-01",
        "2024-09-01",
        "1999-12-31 23:59:59",
        "1999-1-1",
        "0001-01-01",
    ],
    "uid": ["", "01", " 1", "dev_hot"],
    "last_page_id": ["", " "],
    "during_time": [-5, 0, 10**12],
    "total_amount": [Decimal("0.00"), Decimal("-12.50"), Decimal("99999999999999.99")],
    "split_total_amount": [
        Decimal("0.00"),
        Decimal("-12.50"),
        Decimal("99999999999999.99"),
    ],
    **dict.fromkeys(
        ("ch", "sku_name", "user_name", "dim_name", "subject"), _EDGE_CASE_STRINGS
    ),
}
_HOT_KEYS = {"mid": "dev_hot", "user_id": 1, "sku_id": 1, "province_id": 1}
_INVALID_JSON_OBJECTS = [
    '{"ts":1}{"ts":2}',
    '{"id":1} tail',
    "{'id':1}",
    '{"id":1}}',
    '[{"id":1}]',
    '"{}"',
    "{",
    "\n",
]
_INVALID_JSON_OBJECTS += ['{"id":1},"x":1', '{"id":1},"end":0} prose']
_EDGE_CASES_BY_JSON_FIELD = {
    "ts": ["1709222400000", "soon", 1709222400000.5, None],
    "start": [
        {},
        "",
        None,
        "icon",
        {"loading_time": "12", "open_ad_id": 3, "open_ad_skip_ms": "x"},
    ],
    "page": [
        None,
        "home",
        [],
        {},
        {
            "page_id": "good_detail",
            "item": 2,
            "item_type": "sku_id",
            "during_time": "7",
        },
    ],
    "displays": [
        None,
        "none",
        {"item": "1"},
        [1, None, {"item": 1, "item_type": "sku_id", "pos_id": "2"}],
    ],
    "common": [
        None,
        "x",
        {"mid": 7, "is_new": 1},
        {"mid": "", "is_new": "1"},
        {"MID": "a"},
    ],
    "id": ["1", "007", "x", None, 1, 2],
    "price": [12345678.25, "n/a", None, "10.5", "10.50"],
    "total_amount": [12345678.25, 7, "1.234"],
    "user_name": _EDGE_CASE_STRINGS,
    "userID": [1, "01", None],
    "productID": ["12", "", 1.5, True, None],
}


def write_fuzzed_tables(source_dir: str, target_dir: Path, seed: int = 5) -> str:
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in INPUTS
    }
    # Redelivered changes must stay identical, so deduplicate now and regenerate the duplicates after fuzzing.
    tables["db_changes"] = list(
        {row["seq"]: row for row in tables["db_changes"]}.values()
    )
    for name, rows in tables.items():
        for row in rows:
            _fuzz_row(name, row, rng)
        if name not in (
            "rule_changes",
            "user_info",
            "sku_info",
            "base_dims",
            "word_list",
        ):
            rows.extend(_generate_duplicates(name, rows, rng))
    tables["rule_changes"].extend(_generate_edge_case_rules(tables["db_changes"], rng))
    for rows in tables.values():
        rng.shuffle(rows)
    return append_input_segment(target_dir, **tables)


def _fuzz_row(table: str, row: dict, rng: random.Random) -> None:
    for column, value in row.items():
        draw = rng.random()
        is_required = (
            column in _NON_NULLABLE_COLUMNS
            or table == "app_log"
            or (table == "rule_changes" and column in _RULE_KEY_COLUMNS)
        )
        if draw < 0.04 and not is_required:
            row[column] = None
        elif draw < 0.14 and column in _EDGE_CASES_BY_COLUMN:
            row[column] = rng.choice(_EDGE_CASES_BY_COLUMN[column])
        elif draw < 0.37 and column in _HOT_KEYS:
            row[column] = _HOT_KEYS[column]
        elif draw < 0.3 and column in ("payload", "before_json", "after_json"):
            row[column] = _fuzz_json(value, rng)
        elif draw < 0.2 and column == "ts":
            row[column] = value - value % 10_000
        elif draw < 0.05 and column == "commit_time" and table == "db_changes":
            row[column] = value - timedelta(days=2)
        elif draw < 0.04 and column == "topic":
            row[column] = rng.choice(
                [f"{value}.extra", "db.shop", "db.shop.", "db.SHOP.user_info"]
            )


def _fuzz_json(text: str | None, rng: random.Random) -> str | None:
    try:
        document = json.loads(text or "")
    except ValueError:
        return text
    if not isinstance(document, dict) or rng.random() < 0.15:
        return rng.choice(_INVALID_JSON_OBJECTS)
    field_names = [
        name
        for name in _EDGE_CASES_BY_JSON_FIELD
        if name in document or (name == "start" and "page" in document)
    ]
    for name in rng.sample(field_names, min(len(field_names), 1)):
        document[name] = rng.choice(_EDGE_CASES_BY_JSON_FIELD[name])
    return json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _generate_duplicates(
    table: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    """Return duplicates of a sample of rows, plus many duplicates of a single row.

    Duplicates get a later `seq` and `ingest_time`, except in `db_changes` and `product_actions`.
    """
    duplicates = rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (
        len(rows) // 4
    )
    if table in ("db_changes", "product_actions"):
        return duplicates
    latest_row = max(rows, key=lambda row: row["seq"])
    return [
        {
            **row,
            "seq": latest_row["seq"] + offset,
            "ingest_time": latest_row["ingest_time"] + timedelta(milliseconds=offset),
        }
        for offset, row in enumerate(duplicates, 1)
    ]


def _generate_edge_case_rules(changes: list[dict], rng: random.Random) -> list[dict]:
    rule_specs = [
        ("coupon_use", "insert", "kafka", "../outside", "id", None),
        ("coupon_info", "insert", "hbase", "Dim Coupon", "id", None),
        ("spu_info", "update", "hbase", "dim_twice", "id,id", None),
        ("base_category3", "insert", "hbase", "dim_spaced", "id, name", None),
        (
            "user_info",
            "insert",
            "hbase",
            "dim_by_name",
            "user_name,gender",
            "user_name",
        ),
        ("favor_info", "read", "hbase", "dim_keyless", "sku_id", None),
        (
            "order_info",
            "update",
            "kafka",
            "dwd_order_info",
            "id,province_id,create_time",
            None,
        ),
    ]
    columns = (
        "source_table",
        "operate_type",
        "sink_type",
        "sink_table",
        "sink_columns",
        "sink_pk",
    )
    commits = rng.sample(
        sorted({(row["seq"], row["commit_time"]) for row in changes}), len(rule_specs)
    )
    return [
        {"seq": seq, "commit_time": commit_time, "op": "c", **dict(zip(columns, spec))}
        for (seq, commit_time), spec in zip(commits, rule_specs)
    ]
