"""The library's basic rules in plain Python, for the results that SQL cannot state."""

import json
from collections import defaultdict
from itertools import groupby

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StructType,
)

from bestiary.schemas import DOCUMENT_SCHEMA, STAT_NAMES


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def fit(value, data_type: DataType):
    """The value as its declared type, or None if it does not fit."""
    if value is None:
        return None
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return {
            field.name: fit(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return (
            [fit(item, data_type.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    if isinstance(data_type, IntegerType):
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    if isinstance(data_type, DoubleType):
        return float(value) if type(value) in (int, float) else None
    if isinstance(data_type, BooleanType):
        return value if isinstance(value, bool) else None
    return (
        value
        if isinstance(value, str)
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


class _MultiValueObject(dict):
    """A JSON object that remembers every value of a repeated key."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.pairs = pairs


def fit_like_builtin_parser(text: str, schema: StructType):
    """Like ``fit``, but one bad element costs its array, and the last fitting value of a key wins."""

    def fitted(value, data_type):
        if isinstance(data_type, StructType) and isinstance(value, dict):
            fields = dict.fromkeys(data_type.names)
            for key, item in value.pairs:
                if key in fields and (
                    item is None or fitted(item, data_type[key].dataType) is not None
                ):
                    fields[key] = fitted(item, data_type[key].dataType)
            return fields
        if isinstance(data_type, ArrayType) and isinstance(value, list):
            is_sound = all(item is None or isinstance(item, dict) for item in value)
            return (
                [fitted(item, data_type.elementType) for item in value]
                if is_sound
                else None
            )
        return fit(value, data_type)

    return fitted(json.loads(text, object_pairs_hook=_MultiValueObject), schema)


def decode(text: str | None) -> dict:
    return fit(parse_json_object(text) or {}, DOCUMENT_SCHEMA)


def is_usable_name(name: str | None) -> bool:
    return bool(name and name.strip(" \t\r\n"))


def is_good(response: dict) -> bool:
    return (
        response["status"] is not None
        and response["status"] < 400
        and bool(parse_json_object(response["body"]))
    )


def responses_by_name(log: list[dict]) -> dict[str, list[dict]]:
    """Each usable name's distinct responses, from the earliest to the latest."""
    distinct = {row["response_id"]: row for row in log if is_usable_name(row["name"])}
    by_name = defaultdict(list)
    for row in sorted(
        distinct.values(), key=lambda row: (row["requested_at"], row["response_id"])
    ):
        by_name[row["name"]].append(row)
    return by_name


def stats_by_id(typed: list[dict]) -> dict[int, list[int]]:
    """The six values of each creature that has them all."""
    values = defaultdict(lambda: defaultdict(list))
    for row in typed:
        for element in row["stats"] or []:
            if (
                row["id"] is not None
                and element
                and element["stat"]
                and element["base_stat"] is not None
            ):
                values[row["id"]][element["stat"]["name"]].append(element["base_stat"])
    return {
        key: [max(own[stat]) for stat in STAT_NAMES]
        for key, own in values.items()
        if set(STAT_NAMES) <= set(own)
    }


def versions_by_name(log: list[dict]) -> dict[str, list[tuple[dict, list[dict]]]]:
    """Each usable name's versions in order: the decoded document, and the good responses that gave it."""
    return {
        name: [
            (state, list(run))
            for state, run in groupby(
                filter(is_good, rows), lambda row: decode(row["body"])
            )
        ]
        for name, rows in responses_by_name(log).items()
    }
