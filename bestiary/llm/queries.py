"""Queries that run the corpus operators with production settings on the tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2

from bestiary.llm import recipe
from bestiary.llm.columns import word_count, words
from bestiary.llm.curve_search import nearest_neighbours
from bestiary.llm.embedding_dedup import near_duplicate_vectors
from bestiary.llm.language import identify_language, learn_dictionaries
from bestiary.llm.mixing import sample_mixture
from bestiary.llm.ngram_model import score_texts
from bestiary.llm.packing import pack
from bestiary.llm.simhash import near_duplicates
from bestiary.llm.substrings import remove_repeated_passages
from bestiary.sources.scratch import checkpoint


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicates(documents(spark, folder), shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels to measure accuracy."""
    docs = documents(spark, folder).select(
        "doc_id", "text", "lang", _in_fold(2, of=4).alias("held_out")
    )
    predictions = identify_language(
        docs.drop("lang"), learn_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def curve_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the top 20 inner-product neighbours of each vector whose id is divisible by 20."""
    vectors = embeddings(spark, folder)
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity 0.95 or higher, its group, and whether to keep it."""
    return near_duplicate_vectors(embeddings(spark, folder), threshold=0.95)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        documents(spark, folder).select("doc_id", "text"), window_words=13
    )
    digest = sha2(array_join(words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's stratum, token count, sampling probability and selection flag for the target mix."""
    docs = documents(spark, folder).select(
        "doc_id",
        "source",
        "lang",
        recipe.topic().alias("topic"),
        word_count("text").alias("n_tokens"),
    )
    # Sampling scans its input twice, so reduce the texts to topics and token counts first.
    return sample_mixture(
        checkpoint(docs),
        col("n_tokens"),
        recipe.build_marginals(col("topic")),
        token_share=recipe.TOKEN_SHARE,
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document's words and end-of-text token to positions in the training sequences."""
    lengths = documents(spark, folder).select(
        "doc_id", (word_count("text") + 1).alias("n_tokens")
    )
    return pack(lengths, recipe.SEQUENCE_COSTS)


def trigram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained with a fifth of the documents held out."""
    held_out = _in_fold(1, of=5)
    scores = score_texts(documents(spark, folder), ~held_out, order=3)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def _in_fold(fold: int, *, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
