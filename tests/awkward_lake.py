"""Generate a small synthetic data lake with a high density of edge cases and malformed data.

A third of the rows share one name, id or response; timestamps tie or fall exactly on hour, gap and
window boundaries; and any document field may be null, missing or of the wrong type.
"""

import json
from datetime import timedelta
from random import Random

from pyspark.sql.types import ArrayType, BooleanType, DataType, IntegerType, StructType

from bestiary.schemas import DOCUMENT_SCHEMA, LINK_SCHEMA, STAT_NAMES
from tests import brute_force
from tests.support import START_TIME, response

HOT_NAME = "zorvanth"
EDGE_CASE_NAMES = [
    None,
    "",
    "  ",
    "\t\n",
    "N1",
    " n1",
    "n1 ",
    "é",
    "e\u0301",
    "🜁",
    "ｚ",
    "a/b c+~*%7E?",
    'q"\\u001F\x1f: ,',
]
ALL_NAMES = EDGE_CASE_NAMES + [f"n{number}" for number in range(25)]
EMPTY_TEXTS = [None, "", " \n", "{}", "{ }"]
INVALID_TEXTS = [
    *EMPTY_TEXTS,
    "[]",
    '[{"id":1}]',
    "null",
    "5",
    "<html>",
    '{"id":1,"name":"n1"',
    '{"a":{"b":x}}',
]
MISTYPED_VALUES = ["7", "", 7.0, 2**31, 3, True, [], [1], {}, {"name": "n2"}]
BOUNDARY_INTS = [0, -1, 2**31 - 1, -(2**31)]
STATUSES = [200] * 12 + [304, 399, 400, 404, 404, 429, 500, 503, None, None]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    documents = [_generate_document(rng, index) for index in range(90)]
    typed_rows = [
        brute_force.fit(document, DOCUMENT_SCHEMA) for document in documents[:75]
    ]
    listing = [_generate_entry(rng) or {} for _ in range(50)]
    kinds = ["generation", "move", "type", "version"]
    return {
        "page_responses": _with_duplicates(
            rng, [_generate_page_response(rng, index) for index in range(70)]
        ),
        "detail_responses": _with_duplicates(
            rng,
            [_generate_detail_response(rng, index, documents) for index in range(260)],
        ),
        "catalog_listing": listing + [{"name": HOT_NAME, "url": "/creature/1/"}] * 20,
        "raw_details": _with_duplicates(
            rng, [{"data": _text(rng, document)} for document in documents[30:]]
        ),
        "typed_creatures": _with_duplicates(
            rng, [row | {"sort_order": row["order"]} for row in typed_rows]
        )
        + [{}],
        "named_resources": [
            {
                "url": f"/{kind}/{number}/",
                "kind": kind,
                "name": rng.choice([f"{kind}-{number}", None, "other"]),
            }
            for kind in kinds
            for number in ["1", "2", "02", "3", "5", "x"]
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )
    rng.shuffle(rows)
    return rows


def _name(rng: Random) -> str | None:
    return HOT_NAME if rng.random() < 1 / 3 else rng.choice(ALL_NAMES)


def _generate_entry(rng: Random) -> dict | None:
    index = rng.randrange(len(ALL_NAMES))
    url = f"/creature/{index + (rng.random() < 0.1)}/"
    entry = {
        "name": _name(rng) if rng.random() < 0.05 else ALL_NAMES[index],
        "url": url,
    }
    return rng.choice(
        [entry] * 12 + [None, {}, entry | {"url": None}, entry | {"url": " "}]
    )


def _generate_response(rng: Random, index: int, body: str | None, **columns) -> dict:
    hours = rng.choice([0, 1, 2, 3, 23, 24, 48, 49, 200])
    minutes = rng.choice([0, 10, 20, 30, 50])
    requested_at = START_TIME + timedelta(
        hours=hours, minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    status = rng.choice([200, 503, None] if hours in (2, 3, 200) else STATUSES)
    landed_at = requested_at + timedelta(hours=rng.choice([0, 0, 1, 30]))
    elapsed_ms = rng.choice([None, rng.randrange(900), rng.randrange(900), 2**31 - 1])
    timing = {
        "requested_at": requested_at,
        "landed_at": landed_at,
        "elapsed_ms": elapsed_ms,
    }
    return response(index, body, status, **timing, **columns)


def _generate_page_response(rng: Random, index: int) -> dict:
    run_no = rng.choice([1, 1, 2, 2, 3, 5, 5])
    offset = 60 * rng.randrange(10)
    next_offset = rng.choice([offset + 60] * 6 + [offset, 0, offset + 300, "", "60&x"])
    envelope = {
        "count": rng.choice([540, 601, None, "900"]),
        "next": rng.choice([f"https://host/?offset={next_offset}"] * 9 + [None]),
        "results": rng.choice(
            [[_generate_entry(rng) for _ in range(8)]] * 8 + [[], None, "none"]
        ),
    }
    body = "{}" if run_no == 3 else _text(rng, envelope)
    return _generate_response(
        rng,
        index,
        body,
        run_no=run_no,
        page_offset=offset,
        page_limit=rng.choice([60, 60, 8]),
    )


def _generate_detail_response(rng: Random, index: int, documents: list[dict]) -> dict:
    name = _name(rng)
    doc_offset = 2 * [*ALL_NAMES, HOT_NAME].index(name)
    body = _text(rng, rng.choice(documents[doc_offset : doc_offset + 2]))
    return _generate_response(
        rng, index, body, run_no=rng.choice([1, 2, 2, None]), name=name
    )


def _text(rng: Random, payload: dict) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(INVALID_TEXTS)
    return json.dumps(
        payload,
        **rng.choice([{}, {"indent": 1, "sort_keys": True}, {"ensure_ascii": False}]),
    )


def _generate_document(rng: Random, index: int) -> dict:
    document = _generate_value(rng, DOCUMENT_SCHEMA, "document")
    move_ids = range(index % 4, index % 4 + rng.choice([5, 6, 10]))
    move_type = DOCUMENT_SCHEMA["moves"].dataType.elementType
    document |= {
        "id": 1 if rng.random() < 0.15 else rng.randrange(70),
        "name": _name(rng),
        "moves": [
            _generate_value(rng, move_type, "moves")
            | {"move": {"name": f"move-{move_id}", "url": f"/move/{move_id}/"}}
            for move_id in move_ids
            if rng.random() < 0.92
        ],
        "stats": [
            {
                "stat": {"name": stat},
                "base_stat": _generate_int(rng),
                "effort": _generate_int(rng),
            }
            for stat in [*STAT_NAMES, rng.choice([*STAT_NAMES, "luck"])]
        ],
    }
    return _corrupt_value(rng, document, rng.choice([0, 0, 0.02, 0.1]))


def _generate_int(rng: Random) -> int:
    return rng.choice(BOUNDARY_INTS) if rng.random() < 0.03 else rng.randint(1, 3)


def _generate_value(rng: Random, data_type: DataType, key: str):
    if data_type == LINK_SCHEMA:
        number = rng.randint(1, 4)
        name = (
            "by-level"
            if key == "move_learn_method" and number > 1
            else f"{key}-{number}"
        )
        url = rng.choice(
            [f"/{key}/{number}/"] * 20 + [f"/{key}/{number}", f"/{key}/1/\n", "//1/"]
        )
        return {"name": name, "url": url}
    if isinstance(data_type, StructType):
        return {
            field.name: _generate_value(rng, field.dataType, field.name)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [
            _generate_value(rng, data_type.elementType, key)
            for _ in range(rng.randrange(4))
        ]
    if isinstance(data_type, IntegerType):
        return _generate_int(rng)
    return (
        rng.random() < 0.5
        if isinstance(data_type, BooleanType)
        else rng.choice(ALL_NAMES)
    )


def _corrupt_value(rng: Random, value, rate: float):
    def corrupt_child(child):
        return (
            rng.choice([None] * 6 + MISTYPED_VALUES)
            if rng.random() < rate
            else _corrupt_value(rng, child, rate)
        )

    if isinstance(value, list):
        return [corrupt_child(child) for child in value]
    if isinstance(value, dict):
        return {
            key.upper() if rng.random() < rate / 3 else key: corrupt_child(child)
            for key, child in value.items()
        }
    return value
