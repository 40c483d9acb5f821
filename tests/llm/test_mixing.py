import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bestiary.llm.mixing import Marginal, keyword_topic, sample_mixture
from tests.llm.frames import make_df, uses_python_workers, with_extra_columns
from tests.support import assert_same_rows

INPUT_SCHEMA = "doc_id long, source string, n_tokens long"


@pytest.fixture(scope="module")
def docs(spark):
    """Create a skewed corpus: one source has half the rows, and language and topic correlate with source."""
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 4 < 2 THEN 'web' WHEN id % 4 = 2 THEN 'books' END AS source",
        "if(pmod(hash(id), 10) < 7 - id % 4, 'en', 'de') AS lang",
        "if(pmod(hash(id, 1), 10) < 2 + id % 4, 'law', 'news') AS topic",
        "50 + id % 100 AS n_tokens",
    )


def make_marginals():
    return [
        Marginal(col("source"), smoothing=0),
        Marginal(col("lang"), {"en": 0.3, "de": 0.3, "absent": 0.4}),
        Marginal(col("topic"), {"law": 0.4}),
    ]


def shares(df, dimension, weight_col):
    token_counts = dict(
        df.groupBy(dimension)
        .agg(F.sum(col("n_tokens") * col(weight_col).cast("double")))
        .collect()
    )
    return {value: n / sum(token_counts.values()) for value, n in token_counts.items()}


@pytest.mark.parametrize(
    "token_share", [0.3, 0.72], ids=["free", "some cells taken whole"]
)
def test_weights_match_target_marginals_and_sample_approximates_them(docs, token_share):
    mixture_df = sample_mixture(
        docs, col("n_tokens"), make_marginals(), token_share=token_share
    )
    targets = {
        "source": dict.fromkeys(["web", "books", None], 1 / 3),
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"law": 0.4, "news": 0.6},
    }
    for dimension, target in targets.items():
        assert shares(mixture_df, dimension, "probability") == pytest.approx(
            target, abs=1e-5
        )
        assert shares(mixture_df, dimension, "selected") == pytest.approx(
            target, abs=0.015
        )
    weighted_share, max_probability = mixture_df.selectExpr(
        "sum(n_tokens * probability) / sum(n_tokens)", "max(probability)"
    ).first()
    assert weighted_share == pytest.approx(token_share, abs=1e-5)
    assert (max_probability == 1) == (token_share > 0.5)
    assert not uses_python_workers(mixture_df)


def test_distributed_raking_matches_local_raking(docs):
    local_df, distributed_df = (
        sample_mixture(
            docs,
            col("n_tokens"),
            make_marginals(),
            token_share=0.72,
            max_sweeps=2,
            local_cells=limit,
        )
        for limit in (100, 0)
    )
    assert_same_rows(
        distributed_df.filter("doc_id < 300"), local_df.filter("doc_id < 300")
    )


def test_logs_infeasible_targets(spark, caplog):
    docs_df = make_df(spark, [(1, "rare", 1), (2, "common", 99)], INPUT_SCHEMA)
    mixture_df = sample_mixture(
        docs_df,
        col("n_tokens"),
        [Marginal(col("source"), smoothing=0)],
        token_share=0.5,
    )
    assert_same_rows(
        mixture_df.select("source", "probability"), [("rare", 1.0), ("common", 25 / 99)]
    )
    assert "misses a target" in caplog.text


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [
        (None, "a", 10),
        *[(2, "a", 10)] * 9,
        (3, "a", None),
        (4, "empty", 0),
        (5, "empty", -1),
        (6, "barred", 100),
    ]
    docs_df = with_extra_columns(
        make_df(spark, rows, INPUT_SCHEMA), "cell", "weight", "tokens", "selected"
    )
    mixture_df = sample_mixture(
        docs_df,
        col("n_tokens"),
        [Marginal(col("source"), {"barred": 0})],
        token_share=0.25,
    )
    expected = [(*row, "extra", 0.5 if row[1] == "a" else 0.0) for row in rows]
    assert_same_rows(
        mixture_df.select("doc_id", "source", "n_tokens", "weight", "probability"),
        expected,
    )
    assert mixture_df.filter("doc_id = 2").select("selected").distinct().count() == 1


def test_keyword_topic_returns_first_matching_topic(spark):
    expected = [
        ("A LAW and a Song", "law"),
        ("song", "art"),
        ("", "general"),
        (None, "general"),
    ]
    topic = keyword_topic("text", {"law": ["court", "law"], "art": ["song"]})
    assert_same_rows(
        make_df(spark, expected, "text string").select("text", topic), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mixture(
            make_df(spark, [], INPUT_SCHEMA), col("n_tokens"), [Marginal(col("source"))]
        ).count()
        == 0
    )
