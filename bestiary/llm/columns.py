"""Column expressions and row helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    struct,
    translate,
)

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text."""
    return size(words(text)).cast("long")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a composite key that distinguishes documents even if ``doc_id`` is null or duplicated. Never null."""
    checksum = F.hash(coalesce("text", lit("")))
    return struct(
        col("doc_id").cast("long").alias("doc_id"), checksum.alias("checksum")
    )


def wrap_row(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with the added temporary columns."""
    return rows.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_columns.items()]
    )


def unwrap_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and add the result columns, replacing input columns of the same name."""
    input_columns = {
        name: col("row")[name] for name in rows.schema["row"].dataType.names
    }
    retained_columns = {
        name: column
        for name, column in input_columns.items()
        if name in results or name.lower() not in results
    }
    return rows.select(
        *[column.alias(name) for name, column in (retained_columns | results).items()]
    )
