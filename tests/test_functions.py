"""Tests for the column expressions. All malformed JSON here is synthetic."""

import json
from datetime import date, datetime, timezone
from random import Random
from urllib.parse import quote

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    repeat,
    timestamp_micros,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from bestiary.functions.canonical import canonical_json
from bestiary.functions.json_text import (
    decode,
    decode_lossless,
    decode_plainly,
    decode_well_formed,
    is_json_object,
    is_lossless,
)
from bestiary.functions.text import is_non_blank, percent_encode
from bestiary.functions.time import utc_day, utc_hour
from bestiary.schemas import DOCUMENT_SCHEMA, prune_schema
from tests import brute_force
from tests.support import collect_sorted_tuples

SCHEMA = prune_schema(
    DOCUMENT_SCHEMA, "id", "name", "is_default", "species", "forms", "held_items"
)

# Each case is (input text, expected value with null fields omitted, whether decoding is lossless).
DECODE_CASES = [
    *[
        (text, None, False)
        for text in [None, "", " \t\r\n", "null", "5", "[]", '[{"id":9}]', "<html>"]
    ],
    *[
        (text, None, False)
        for text in ['{"id":1,"name":', '{"id":1,"name":"a"', "{id:1}", '{/*c*/"id":1}']
    ],
    ('{"id":1,"species":{"name":oops},"name":"a"}', None, False),
    ('{"id":1,"species":{"name":"a",}}', None, False),
    ("{}", {}, True),
    ('{"id":1,"other":3,"_damaged_text":"x"}', {"id": 1}, True),
    ('{"ID":3,"Name":"b","id":null}', {}, True),
    ('{"id":1,"id":2}', {"id": 2}, True),
    ('{"id":"x","id":2}', {"id": 2}, True),
    ('{"forms":[5],"forms":[{"name":"q"}]}', {"forms": [{"name": "q"}]}, True),
    *[(f'{{"id":1,"id":{value}}}', {}, False) for value in ['"x"', '"1"', "1.0"]],
    ('{"species":{"name":"a"},"species":"{}","forms":[],"forms":"[]"}', {}, False),
    ('{"id":4,"_end_of_text":true}', {"id": 4}, True),
    (r'{"forms":["{\"name\":\"x\"}"]}', {"forms": [None]}, False),
    (
        "{'held_items':[{'version_details':['{}']}]}",
        {"held_items": [{"version_details": [None]}]},
        False,
    ),
    (
        r"""{"name":["it's","a\":"],"forms":"'","id":3}""",
        {"name": r"""["it's","a\":"]""", "id": 3},
        False,
    ),
    ("{'id':1,'name':'a'}", {"id": 1, "name": "a"}, True),
    ('{"id":1} and more', {"id": 1}, True),
    ("\n{'id':'x','name':'a'} and more", {"name": "a"}, False),
    *[
        (f'{{"id":{v},"name":"a"}}', {"name": "a"}, False)
        for v in ['"7"', '""', "1.0", "2147483648", "NaN", "[1]"]
    ],
    *[
        (f'{{"is_default":{v},"name":"a"}}', {"name": "a"}, False)
        for v in ['"true"', "1"]
    ],
    ('{"name":12.50}', {"name": "12.5"}, True),
    ('{"name":true}', {"name": "true"}, True),
    ('{"name":{"k": [1, null]}}', {"name": '{"k":[1,null]}'}, True),
    ('{"name":"\\u00e9 ♀"}', {"name": "é ♀"}, True),
    ('{"id":1,"species":"oops","name":"a"}', {"id": 1, "name": "a"}, False),
    ('{"id":1,"forms":{"name":"q"},"name":"a"}', {"id": 1, "name": "a"}, False),
    ('{"forms":[]}', {"forms": []}, True),
    ('{"forms":[null,{"name":"q"}]}', {"forms": [None, {"name": "q"}]}, True),
    (
        '{"forms":[5,"x",[{}],{"name":"q"}],"id":1}',
        {"forms": [None, None, None, {"name": "q"}], "id": 1},
        False,
    ),
    (
        '{"held_items":[{"version_details":[{"rarity":"x"},7,{"rarity":2.0},{"rarity":2}]}]}',
        {"held_items": [{"version_details": [{}, None, {}, {"rarity": 2}]}]},
        False,
    ),
]

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda values: st.lists(values, max_size=3)
    | st.dictionaries(st.text(), values, max_size=3),
)


def evaluate_columns(spark, texts, *columns):
    df = spark.range(1).select(explode(lit(texts).cast("array<string>")).alias("text"))
    return [
        row[0] if len(row) == 1 else tuple(row) for row in df.select(*columns).collect()
    ]


def test_decode_nulls_only_values_that_do_not_match_schema(spark):
    texts = [text for text, _, _ in DECODE_CASES]
    rows = evaluate_columns(
        spark,
        texts,
        "text",
        to_json(decode("text", SCHEMA)),
        is_lossless("text", SCHEMA),
    )
    assert [
        (text, json.loads(document or "null"), lossless)
        for text, document, lossless in rows
    ] == DECODE_CASES
    lossless_documents = evaluate_columns(
        spark, texts, to_json(decode_lossless("text", SCHEMA))
    )
    assert lossless_documents == [
        document if lossless else None for _, document, lossless in rows
    ]


def generate_random_json(rng, data_type):
    """Generate JSON that mostly conforms to ``data_type``, with type mismatches and duplicate keys at any depth."""
    if rng.random() < 0.15:
        return rng.choice(
            [
                "null",
                "7",
                "1.5",
                "true",
                '""',
                '"7"',
                '"{}"',
                '"[]"',
                "{}",
                "[[{}],7]",
                '{"a":[]}',
            ]
        )
    if isinstance(data_type, StructType):
        fields = rng.choices(data_type.fields, k=rng.randint(0, 2 * len(data_type)))
        return (
            "{"
            + ",".join(
                f'"{field.name}":{generate_random_json(rng, field.dataType)}'
                for field in fields
            )
            + "}"
        )
    if isinstance(data_type, ArrayType):
        return (
            "["
            + ",".join(
                generate_random_json(rng, data_type.elementType)
                for _ in range(rng.randint(0, 3))
            )
            + "]"
        )
    return {"int": str(rng.randint(-9, 9)), "boolean": "false", "string": '"text"'}[
        data_type.simpleString()
    ]


def test_decoders_match_brute_force_on_fuzzed_json(spark):
    rng = Random(1)
    json_options = {"ignoreNullFields": "false"}
    texts = [generate_random_json(rng, SCHEMA) for _ in range(1500)]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    decoded_columns = [
        to_json(decoder("text", SCHEMA), json_options)
        for decoder in (decode, decode_plainly, decode_lossless)
    ]
    for text, decoded_json, builtin_json, lossless_json in df.select(
        "text", *decoded_columns
    ).collect():
        assert json.loads(decoded_json or "null") == brute_force.fit(
            json.loads(text), SCHEMA
        ), text
        assert json.loads(
            builtin_json or "null"
        ) == brute_force.fit_like_builtin_parser(text, SCHEMA), text
        assert lossless_json in (None, decoded_json), text


def test_is_lossless_matches_full_decode_on_skipped_string_fields(spark):
    values = [
        '"\\x"',
        '"\t"',
        '"open',
        "NaN",
        "1e999",
        "9" * 2000,
        "[1,]",
        '{"a":x}',
        "tru",
        "[" * 2000 + "]" * 2000,
    ]
    texts = [f'{{"species":{{"name":{value}}},"id":1}}' for value in values]
    oversized_json = concat(
        lit('{"name":"'),
        repeat(lit("x"), 25_000_000 + col("id").cast("int")),
        lit('"}'),
    )
    df = spark.range(1).select(
        explode(array(*map(lit, texts), oversized_json)).alias("text")
    )
    assert (
        df.filter(
            is_lossless("text", SCHEMA) != decode_lossless("text", SCHEMA).isNotNull()
        ).count()
        == 0
    )


def test_decode_with_pruned_schema_matches_full_schema(spark):
    texts = [text for text, _, _ in DECODE_CASES]
    pruned = decode("text", prune_schema(DOCUMENT_SCHEMA, "id"))
    full = decode("text", DOCUMENT_SCHEMA)
    assert evaluate_columns(spark, texts, pruned["id"]) == evaluate_columns(
        spark, texts, full["id"]
    )


def test_only_a_single_complete_strict_json_object_is_well_formed(spark):
    objects = [
        '{"a":1}',
        ' \n{ "a" : [{}] }\r\n',
        '{"a":1,"a":2}',
        '{"":null}',
        '{"id":4,"_end_of_text":true}',
    ]
    empty = ["{}", "{ }"]
    invalid = [
        None,
        "",
        "null",
        "[]",
        '"{}"',
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":"\t"}',
        '\f{"a":1}',
    ]
    trailing = [
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1}}',
        '{"a":1},{"b":2}',
        '{"a":1},',
        '{"a":1}{}',
    ]
    trailing.append('{"a":1},{"_end_of_text":true}] x')
    texts = objects + empty + invalid + trailing
    actual = evaluate_columns(
        spark, texts, is_json_object("text"), is_json_object("text", non_empty=True)
    )
    assert actual == [(text in objects + empty, text in objects) for text in texts]
    is_decoded = evaluate_columns(
        spark, texts, decode_well_formed("text", SCHEMA).isNotNull()
    )
    assert is_decoded == [text in objects for text in texts]


def test_single_pass_decode_matches_separate_validation_and_decode(spark):
    texts = [text for text, _, _ in DECODE_CASES]
    texts += [
        text + suffix
        for text in texts
        if text
        for suffix in ["]", "]}", ",{}", ',"id":2', "}", " "]
    ]
    two_pass_decode = when(
        is_json_object("text", non_empty=True), decode("text", SCHEMA)
    )
    assert evaluate_columns(
        spark, texts, decode_well_formed("text", SCHEMA)
    ) == evaluate_columns(spark, texts, two_pass_decode)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.text(), JSON_VALUES, min_size=1, max_size=3))
def test_is_json_object_matches_strict_parser_on_corrupted_json(spark, document):
    text = json.dumps(document)
    offsets = range(0, len(text), 1 + len(text) // 40)
    texts = [
        text,
        *[text[:offset] for offset in offsets],
        *[text[:offset] + text[offset + 1 :] for offset in offsets],
    ]
    assert evaluate_columns(spark, texts, is_json_object("text")) == [
        brute_force.parse_json_object(t) is not None for t in texts
    ]


def test_canonical_json_normalises_whitespace_escapes_numbers_and_duplicate_keys(spark):
    cases = {
        '{\n "b":3.0,"a":[null , {}],"c":-0.0}': '{"b": 3.0, "a": [null, {}], "c": -0.0}',
        r'{"k":"a,b:c \u00e9\/\ud83d\udf01\u000A\u001F\"\\u001F"}': r'{"k": "a,b:c é/🜁\n\u001f\"\\u001F"}',
        r'{"half":"\ud800","big":123456789012345678901}': r'{"half": "\ud800", "big": 123456789012345678901}',
        '{"a":1e400,"b":0.12345678901234567890123}': '{"a": 1e+999, "b": 0.12345678901234568}',
        '[-0,12.50,1e5,0.00001,15e15,"Infinity"]': '[0, 12.5, 100000.0, 1e-05, 1.5e+16, "Infinity"]',
        '{"a":1,"b":2,"a":3}': '{"a": 3, "b": 2}',
        None: None,
    }
    assert evaluate_columns(spark, list(cases), canonical_json(col("text"))) == list(
        cases.values()
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_VALUES, min_size=1, max_size=8))
def test_canonical_json_is_independent_of_input_formatting(spark, values):
    styles = [
        {},
        {"indent": "\t"},
        {"separators": (",", ":"), "ensure_ascii": False},
    ] * 5
    texts = [json.dumps(value, **style) for value in values for style in styles]
    expected = [
        json.dumps(value, ensure_ascii=False) for value in values for _ in styles
    ]
    assert evaluate_columns(spark, texts, canonical_json(col("text"))) == expected


def test_percent_encoding_follows_rfc_3986(spark):
    texts = ["".join(map(chr, range(128))), "%7E+ *~", "é影🜁"]
    assert evaluate_columns(spark, texts, percent_encode(col("text"))) == [
        quote(text, safe="") for text in texts
    ]


def test_only_spaces_tabs_and_line_endings_count_as_blank(spark):
    cases = {
        None: False,
        "": False,
        " \t\r\n": False,
        " a ": True,
        "\u00a0": True,
        "\f": True,
    }
    assert evaluate_columns(spark, list(cases), is_non_blank(col("text"))) == list(
        cases.values()
    )


def test_day_and_hour_truncation_uses_utc_including_before_epoch(spark):
    micros_df = spark.createDataFrame([(-1,), (86_399_999_999,)], "micros long")
    timestamps_df = micros_df.select(timestamp_micros("micros").alias("at"))
    assert collect_sorted_tuples(
        timestamps_df.select(utc_day("at"), utc_hour("at"))
    ) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=timezone.utc)),
        (date(1970, 1, 1), datetime(1970, 1, 1, 23, tzinfo=timezone.utc)),
    ]
