import pytest

from bestiary.llm.language import identify_language, learn_dictionaries
from tests.llm.corpus import SYLLABLES, generate_text, make_texts_df
from tests.llm.frames import make_df, with_extra_columns
from tests.support import assert_same_rows

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (lang, generate_text(seed, 80, lang))
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return learn_dictionaries(
        make_df(
            spark,
            [*rows, (None, "unlabelled"), ("dd", None), ("ee", "1234")],
            LABELLED_SCHEMA,
        )
    )


def collect_language_predictions(spark, texts, dictionaries, **options):
    docs_df = make_texts_df(spark, list(enumerate(texts)))
    return identify_language(docs_df, dictionaries, **options).sort("doc_id").collect()


def test_classifies_unseen_texts_ignoring_case_punctuation_and_digits(
    spark, dictionaries
):
    assert set(dictionaries) == set(SYLLABLES)
    examples = [
        (lang, generate_text(seed, 25, lang))
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    examples += [(lang, text.upper().replace(" ", "!! 42 ")) for lang, text in examples]
    rows = collect_language_predictions(
        spark, [text for _, text in examples], dictionaries
    )
    assert [row.lang_pred for row in rows] == [lang for lang, _ in examples]
    assert all(row.accepted and 0 < row.score <= 1 for row in rows)


def test_classifies_single_word_texts(spark, dictionaries):
    rows = collect_language_predictions(spark, ["Bergung.", "kalu"], dictionaries)
    assert [(row.lang_pred, row.accepted) for row in rows] == [
        ("bb", True),
        ("aa", True),
    ]


def test_classifies_long_text_without_truncation(spark, dictionaries):
    (row,) = collect_language_predictions(
        spark,
        [f"{generate_text(1, 3000, 'aa')} {generate_text(2, 60_000, 'bb')}"],
        dictionaries,
    )
    assert row.lang_pred == "bb"


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(
    spark, dictionaries
):
    rows = collect_language_predictions(
        spark, [None, "", "12 ?! 😀", "漢字"], dictionaries
    )
    assert [row[2:] for row in rows] == [("und", 0, False)] * 3 + [("aa", 0, False)]


def test_low_margin_prediction_is_returned_but_not_accepted(spark, dictionaries):
    mixed_text = " ".join(
        f"{generate_text(seed, 3, 'aa')} {generate_text(seed, 1, 'bb')}"
        for seed in range(200, 260)
    )
    confident, ambiguous = collect_language_predictions(
        spark,
        [generate_text(300, 100, "bb"), mixed_text],
        dictionaries,
        min_margin=0.15,
    )
    assert (confident.accepted, ambiguous.accepted) == (True, False)
    assert ambiguous.lang_pred in ("aa", "bb")


def test_single_dictionary_accepts_only_matching_language(spark, dictionaries):
    rows = collect_language_predictions(
        spark,
        [generate_text(300, 50, "bb"), generate_text(300, 50, "cc")],
        {"bb": dictionaries["bb"]},
    )
    assert [(row.lang_pred, row.accepted, row.score >= 0) for row in rows] == [
        ("bb", True, True),
        ("bb", False, True),
    ]


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [("aa", letter * 5) for letter in "abcdefgh"]
    from_unique, from_duplicates = (
        learn_dictionaries(make_df(spark, rows * copies, LABELLED_SCHEMA), samples=3)
        for copies in (1, 20)
    )
    assert from_unique == from_duplicates
    assert len(from_unique["aa"].split()) == 3


def test_preserves_duplicate_rows_and_extra_columns(spark, dictionaries):
    docs_df = with_extra_columns(
        make_texts_df(spark, [(None, generate_text(1, 30, "cc"))] * 2),
        "contest",
        "score",
    )
    result_df = identify_language(docs_df, dictionaries)
    assert_same_rows(
        result_df.select("doc_id", "contest", "lang_pred", result_df.score > 0),
        [(None, "extra", "cc", True)] * 2,
    )


def test_handles_empty_inputs_and_dictionaries(spark, dictionaries):
    assert learn_dictionaries(make_df(spark, [], LABELLED_SCHEMA)) == {}
    assert collect_language_predictions(spark, [], dictionaries) == []
    assert collect_language_predictions(spark, ["words"], {})[0][2:] == (
        "und",
        0,
        False,
    )
