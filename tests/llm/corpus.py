"""Helpers for building small test corpora. All words, texts and vectors are synthetic."""

import random
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.llm.frames import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "lu", "mo", "ni", "pa", "wa", "hi"],
    "bb": ["strö", "berg", "zäh", "pfl", "ung", "tsch"],
    "cc": ["да", "не", "ро", "сти", "вы", "жу"],
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words_of(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def make_texts_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def make_vectors_df(
    spark: SparkSession, rows: list[tuple], element_type: str = "float"
) -> DataFrame:
    converted_rows = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    return make_df(
        spark, converted_rows, f"vec_id long, embedding array<{element_type}>"
    )


def make_invalid_vectors(dimension: int) -> list[list | None]:
    padding = [1.0] * (dimension - 1)
    non_finite_vectors = [
        [value, *padding] for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    return [None, [], [0.0] * dimension, padding, *non_finite_vectors]


def label_connected_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
