"""Compression-based language identification: a text compresses best with its own language's dictionary."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_join,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    greatest,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    right,
    shiftrightunsigned,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from bestiary.llm.arrays import configure_arrow_batch_size
from bestiary.llm.columns import wrap_row, unwrap_row, words

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Compress in chunks, because a long text soon matches its own earlier content better than any dictionary.
_CHUNK_BYTES = 1024

# The compressor skips matching in the last bytes of its input and stores barely compressible data raw.
# Without padding, texts of a few words would tie across languages.
_PADDING = bytes(32)

# Search thoroughly enough that compressed sizes reflect the dictionary, not which short matches happen to be found.
_ZSTD_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 3,
}
_ZSTD_TABLE_PARAMS = {"window_log": 19, "hash_log": 17, "chain_log": 17}


def learn_dictionaries(
    labelled: DataFrame,
    *,
    samples: int = 512,
    sample_chars: int = 4096,
    dictionary_chars: int = 100_000,
) -> dict[str, bytes]:
    """Build a raw-content zstandard dictionary per ``lang`` from its most frequent words, most frequent last.

    Words are counted in a bounded sample: the ``samples`` distinct texts with the smallest hashes per
    language, with long texts reduced to a passage of ``sample_chars`` characters. Rows with a null
    language or no letters are ignored, and duplicate texts count once.
    """
    rows = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter("text")
    )
    rows = rows.withColumn("draw", shiftrightunsigned(xxhash64("text"), 11) / 2**53)
    text_counts = (
        rows.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"the rows name more than {MAX_LANGUAGES} languages")
    if not text_counts:
        return {}

    # Prefilter each language to just over twice the sample size, so common languages do not cause partition skew.
    fractions = create_map(
        *[
            lit(item)
            for lang, n_texts in text_counts
            for item in (lang, 2 * (samples + 32) / n_texts)
        ]
    )
    candidates = rows.filter(col("draw") < fractions[col("lang")]).withColumn(
        "text", trim(_normalise_text("text"))
    )
    start = (
        pmod(F.hash("draw"), greatest(length("text") - sample_chars + 1, lit(1))) + 1
    )
    passages = candidates.withColumn(
        "text", substring("text", start, sample_chars)
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = passages.withColumn("place", row_number).filter(col("place") <= samples)

    sample_words = sample.select(
        "lang", explode(array_distinct(words("text"))).alias("word")
    )
    doc_frequencies = sample_words.groupBy("lang", "word").agg(
        count("*").alias("n_texts")
    )
    sorted_words = array_join(
        array_sort(collect_list(struct("n_texts", "word")))["word"], " "
    )
    contents = doc_frequencies.groupBy("lang").agg(
        right(sorted_words, lit(dictionary_chars))
    )
    return {lang: f" {content} ".encode() for lang, content in contents.collect()}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], *, min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` columns, based only on each row's full ``text``.

    The text's lowercased letters are compressed with each dictionary, and the language with the smallest
    output is predicted. The score is the margin: the relative size reduction over the second-best
    language. A row is accepted if its score is at least ``min_margin``. If there is only one language,
    it is compared against compression without a dictionary.

    Texts that are null, empty or have no letters are labelled ``und`` with score 0 and are not accepted,
    as are all texts if there are no dictionaries. Ties go to the alphabetically first language, with
    score 0. Duplicate rows each get a result. Other columns are preserved unless they share a name with
    an output column, and empty input returns no rows.
    """
    if not dictionaries:
        return unwrap_row(
            wrap_row(docs),
            lang_pred=lit(UNDETERMINED),
            score=lit(0.0),
            accepted=lit(False),
        )
    configure_arrow_batch_size(docs.sparkSession)
    languages = sorted(dictionaries)
    contents = [dictionaries[lang] for lang in languages] + [b""] * (
        len(languages) == 1
    )

    @arrow_udf("winner string, margin double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_build_compressor(content) for content in contents]
        for texts in batches:
            sizes = np.array(
                [
                    _compressed_sizes(text.as_py() or b"", compressors)
                    for text in texts.cast(pa.large_binary())
                ]
            )
            best_idx = sizes[:, : len(languages)].argmin(axis=1)
            margins = (
                1
                - sizes[np.arange(len(sizes)), best_idx] / np.sort(sizes, axis=1)[:, 1]
            )
            yield pa.StructArray.from_arrays(
                [pa.array(languages).take(best_idx), margins], ["winner", "margin"]
            )

    # Mark the UDF as nondeterministic, or a filter on its result makes Spark compress every text twice.
    predictions = wrap_row(
        docs,
        has_letter=_has_letter("text"),
        contest=predict_language.asNondeterministic()(_normalise_text("text")),
    )
    has_letter = col("has_letter")
    return unwrap_row(
        predictions,
        lang_pred=when(has_letter, col("contest.winner")).otherwise(UNDETERMINED),
        score=when(has_letter, col("contest.margin")).otherwise(0.0),
        accepted=has_letter & (col("contest.margin") >= min_margin),
    )


def _has_letter(text_col: str) -> Column:
    return coalesce(col(text_col).rlike(r"\p{L}"), lit(False))


def _normalise_text(text_col: str) -> Column:
    """Lowercase the text and replace each run of digits, punctuation, symbols and line breaks with a space."""
    return lower(regexp_replace(text_col, r"[^\p{L}\p{M} ][^\p{L}\p{M}]*", " "))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        **_ZSTD_SEARCH_PARAMS, **_ZSTD_TABLE_PARAMS
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    padded = b" " + text + b" "
    chunks = [
        padded[start : start + _CHUNK_BYTES] + _PADDING
        for start in range(0, len(padded), _CHUNK_BYTES)
    ]
    return [
        sum(map(len, map(compressor.compress, chunks))) for compressor in compressors
    ]
