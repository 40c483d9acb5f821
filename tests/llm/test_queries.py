"""Validate queries on the sample tables against SQL, brute-force results or held-out labels."""

import zlib

import numpy as np
import pytest

from bestiary.llm import queries, recipe
from bestiary.sql import load_query_sql
from tests.llm.test_curve_search import compute_recall
from tests.llm.test_simhash import fingerprint, cluster_by_hamming_distance
from tests.support import assert_same_rows, assert_same_table, run_sql, read_table_rows


def crc32(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.embedding_groups])
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_table(
        query(spark, sample_dir),
        run_sql(sample_dir, load_query_sql("llm", query.__name__)),
    )


def test_simhash_groups_match_brute_force(spark, sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    fingerprints = [fingerprint(row["text"]) for row in docs]
    labels = cluster_by_hamming_distance(fingerprints, 4)
    ids = [row["doc_id"] for row in docs]
    expected = [
        (doc_id, f"{bits:016x}", ids[label])
        for doc_id, bits, label in zip(ids, fingerprints, labels)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_predicts_languages_of_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: crc32(doc_id) % 4 == 2 for doc_id in true_labels
    }
    predictions = [row for row in rows if row.held_out and row.lang_pred != "und"]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        > 0.98
    )


def test_curve_neighbours_meet_recall_target(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    neighbours = queries.curve_neighbours(spark, sample_dir).collect()
    assert compute_recall(neighbours, vectors, range(0, len(rows), 20), 20) >= 0.95


def test_source_mix_expected_token_shares_match_targets(spark, sample_dir, caplog):
    expected_tokens_sql = "sum(n_tokens * probability)"
    token_share, english_share = (
        queries.source_mix(spark, sample_dir)
        .selectExpr(
            f"{expected_tokens_sql} / sum(n_tokens)",
            f"{expected_tokens_sql} FILTER (WHERE lang = 'en') / {expected_tokens_sql}",
        )
        .first()
    )
    assert (token_share, english_share) == pytest.approx(
        (recipe.TOKEN_SHARE, recipe.LANGUAGE_SHARES["en"]), abs=1e-4
    )
    assert "misses a target" not in caplog.text


def test_packing_plan_includes_every_word_and_eos_token(spark, sample_dir):
    expected = [
        (row["doc_id"], len(row["text"].encode().split()) + 1)
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.packing_plan(spark, sample_dir).groupBy("doc_id").sum("n_tokens"),
        expected,
    )


def test_trigram_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    rows = queries.trigram_scores(spark, sample_dir).collect()
    assert all(row.held_out == (crc32(row.doc_id) % 5 == 1) for row in rows)
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
