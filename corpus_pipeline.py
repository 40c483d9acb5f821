"""Build training sequences from raw documents in five stages, materializing the output of each.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from bestiary.llm import recipe
from bestiary.llm.columns import wrap_row, unwrap_row, word_count
from bestiary.llm.language import identify_language, learn_dictionaries
from bestiary.llm.mixing import sample_mixture
from bestiary.llm.packing import pack_texts
from bestiary.llm.queries import documents
from bestiary.llm.simhash import drop_near_duplicates
from bestiary.llm.substrings import remove_repeated_passages
from bestiary.sources.scratch import create_scratch_folder


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn language dictionaries from labelled documents and keep documents with a clearly identified language.

    Null or empty texts, texts without letters, and ties are dropped. Unlabelled documents can be kept, but
    nothing can be identified if all labels are null. Retained rows are unchanged, including duplicates.
    """
    classified = identify_language(
        wrap_row(docs, text=col("text")), learn_dictionaries(docs)
    )
    return unwrap_row(classified.filter("accepted"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents within a SimHash Hamming distance of four, keeping the smallest ID in each group.

    Exact duplicates form one group, as do all null and empty texts. Null IDs sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each 13-word span that also occurs in a document with a smaller ID, and update ``n_chars``.

    Documents that lose all their words are dropped. Those that lose none are unchanged, even if null or empty.
    """
    deduplicated = remove_repeated_passages(
        wrap_row(docs, doc_id=col("doc_id"), text=col("text")), window_words=13
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    return unwrap_row(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words"),
        text=col("text"),
        n_chars=n_chars,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target shares of the word count.

    A null source or language is its own category. Sampled rows are unchanged; duplicates are kept or dropped together.
    """
    wrapped_docs = wrap_row(
        docs, **{name: col(name) for name in ("doc_id", "text", "source", "lang")}
    )
    sampled = sample_mixture(
        wrapped_docs,
        word_count("text"),
        recipe.build_marginals(recipe.topic()),
        token_share=recipe.TOKEN_SHARE,
    )
    return unwrap_row(sampled.filter("selected"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per sequence with its document IDs and texts.

    All rows are packed, including duplicates and null or empty texts. Only texts over the maximum length are cut.
    """
    return pack_texts(docs, recipe.SEQUENCE_COSTS)


# All stages except the last preserve their input columns, and all return no rows for empty input.
STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, writing each result as Parquet to the shared checkpoint folder."""
    docs = documents(spark, sf_dir)
    scratch_folder = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet((scratch_folder / name).path)
        docs = spark.read.parquet((scratch_folder / name).path)
    return docs


def main() -> None:
    """Build the sequences and write them to a new folder."""
    parser = argparse.ArgumentParser(
        description="Build training sequences from raw documents."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus").getOrCreate(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
