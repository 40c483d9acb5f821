import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, words_of
from tests.llm.frames import make_df, with_extra_columns
from tests.support import assert_same_rows


def document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def test_each_stage_applies_and_leaves_clean_documents_unchanged(spark, tmp_path):
    clean = [
        document(n, generate_text(n, 400, lang), lang, f"source{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    clean += [
        document(None, generate_text(50, 90)),
        document(51, generate_text(51, 90), None, None),
        document(52, generate_text(52, 20_000)),
    ]
    unique_text = generate_text(60, 300)
    passage = " ".join(clean[2][1].split()[100:160])
    unreadable = [document(100, None), document(101, ""), document(102, "404 ---")]
    duplicates = [
        clean[1],
        document(103, clean[0][1].upper()),
        document(104, clean[0][1] + " lu"),
    ]
    overlapping = [document(105, f"{unique_text} {passage}"), document(106, passage)]
    docs_df = with_extra_columns(
        make_df(spark, clean + unreadable + duplicates + overlapping, DOCUMENT_SCHEMA),
        "score",
        "n_words",
        "selected",
    )

    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    identified_df, deduplicated_df, trimmed_df, sampled_df = (
        result.select(docs_df.columns[:5]) for result in results[1:-1]
    )

    assert_same_rows(identified_df, clean + duplicates + overlapping)
    assert_same_rows(deduplicated_df, clean + overlapping)
    assert_same_rows(trimmed_df, [*clean, document(105, unique_text)])
    sampled_rows = sampled_df.collect()
    assert set() < set(sampled_rows) < set(trimmed_df.collect())
    sequences = results[-1].collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        row.doc_id for row in sampled_rows
    }
    assert sum(row.n_tokens for row in sequences) == sum(
        len(words_of(row.text)) + 1 for row in sampled_rows
    )


def test_sample_corpus_has_high_packing_efficiency(spark, sample_dir):
    n_tokens, capacity = (
        corpus_pipeline.run(spark, sample_dir)
        .groupBy()
        .sum("n_tokens", "capacity")
        .first()
    )
    assert n_tokens > 0.98 * capacity


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
