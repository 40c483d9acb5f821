"""Data quality checks: document schema validation and cross-table reconciliation."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from bestiary.functions.json_text import misfits
from bestiary.functions.nested import all_links, leaf_fields, stat_values
from bestiary.functions.responses import is_success
from bestiary.functions.text import is_non_blank
from bestiary.functions.urls import RESOURCE_URL
from bestiary.operators.documents import decode_documents
from bestiary.operators.joins import lookup
from bestiary.operators.json_shapes import (
    allow_duplicate_json_keys,
    count_shapes,
    find_undeclared_keys,
    extract_value_shapes,
)
from bestiary.schemas import DOCUMENT_SCHEMA
from bestiary.sources.scratch import checkpoint

# The service's resource index has no entries for these links.
_UNINDEXED_FIELDS = ("species", "forms")


def count_type_mismatches(raw: DataFrame) -> DataFrame:
    """Count the values that permissive decoding sets to null, by declared field and actual JSON type.

    Spark's parser identifies the documents that lose data; only those are inspected further.
    """
    counts = count_shapes(raw, misfits("data", DOCUMENT_SCHEMA))
    return counts.withColumnsRenamed({"path": "field_path", "kind": "found_kind"})


def find_dropped_keys(responses: DataFrame) -> DataFrame:
    """Return the undeclared JSON keys in valid responses, with response counts and first and last seen times."""
    with allow_duplicate_json_keys(responses.sparkSession):
        key_path = explode(find_undeclared_keys("body", DOCUMENT_SCHEMA)).alias(
            "key_path"
        )
        by_path = (
            responses.filter(is_success())
            .select("response_id", "requested_at", key_path)
            .groupBy("key_path")
        )
        counts = by_path.agg(
            count_distinct("response_id").alias("n_responses"),
            F.min("requested_at").alias("first_seen_at"),
            F.max("requested_at").alias("last_seen_at"),
        )
        return checkpoint(counts)


def discover_schema(raw: DataFrame) -> DataFrame:
    """Infer every path and value type in the documents without a declared schema."""
    with allow_duplicate_json_keys(raw.sparkSession):
        counts = checkpoint(count_shapes(raw, extract_value_shapes("data")))
    return counts.withColumnsRenamed({"path": "value_path", "kind": "value_kind"})


def compute_completeness(table: DataFrame) -> DataFrame:
    """Count total, non-null and distinct values for each leaf field of any nested table.

    A single scan unpivots the leaf fields into rows, which are pre-aggregated by value before the shuffle.
    """
    fields = leaf_fields(table.schema)
    casts_sql = ", ".join(
        f"cast({field.values_sql} AS array<string>)" for field in fields
    )
    by_leaf = table.selectExpr(
        f"posexplode(array({casts_sql})) AS (leaf_no, leaf_values)"
    )
    values = by_leaf.select("leaf_no", explode("leaf_values").alias("value"))
    profile = (
        values.groupBy("leaf_no", "value")
        .count()
        .groupBy("leaf_no")
        .agg(
            F.sum("count").alias("n_places"),
            F.sum(when(col("value").isNotNull(), col("count"))).alias("n_filled"),
            count("value").alias("n_distinct"),
        )
    )
    paths = posexplode(lit([field.path for field in fields])).alias(
        "leaf_no", "field_path"
    )
    return (
        table.sparkSession.range(1)
        .select(paths)
        .join(profile, "leaf_no", "left")
        .drop("leaf_no")
        .fillna(0)
    )


def find_key_conflicts(creatures: DataFrame) -> DataFrame:
    """Return each duplicate id with its row count, distinct row count and the columns that differ.

    Rows are compared by value rather than by hash, and only for duplicate ids.
    """
    duplicate_ids = creatures.groupBy("id").count().filter("count > 1").select("id")
    distinct_rows = (
        lookup(creatures, duplicate_ids, ["id"], "semi")
        .groupBy(*creatures.columns)
        .count()
    )
    # Wrap each column in a struct so that min and max do not ignore nulls.
    diff_sql = ", ".join(
        f"if(min(struct(`{name}`)) != max(struct(`{name}`)), '{name}', null)"
        for name in sorted(set(creatures.columns) - {"id"})
    )
    return distinct_rows.groupBy("id").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_states"),
        expr(f"concat_ws(',', {diff_sql})").alias("differing_columns"),
    )


def find_rule_violations(creatures: DataFrame) -> DataFrame:
    """Count the rows that violate rules the schema cannot enforce, by ``id`` and ``rule``.

    All rules are evaluated in one scan. Rows with a null id are grouped as one creature.
    """
    violated_rules = array(
        *[
            when(condition, rule)
            for rule, condition in _build_violation_conditions(creatures).items()
        ]
    )
    violations = creatures.select(
        "id", explode(array_compact(violated_rules)).alias("rule")
    )
    return violations.groupBy("id", "rule").agg(count("*").alias("n_rows"))


def _build_violation_conditions(creatures: DataFrame) -> dict[str, Column]:
    """Map each rule name to a predicate that is true for rows that violate it."""

    def has_duplicates(path: str) -> Column:
        return size(array_distinct(array_compact(path))) < size(array_compact(path))

    def is_unsorted(path: str) -> Column:
        return sort_array(array_compact(path)) != array_compact(path)

    return {
        "no_id": isnull("id"),
        "no_name": ~is_non_blank("name"),
        "size_not_positive": least("height", "weight") <= 0,
        "stat_missing": exists(array(*stat_values()), isnull),
        "stat_repeated": has_duplicates("stats.stat.name"),
        "move_repeated": has_duplicates("moves.move.name"),
        "no_primary_type": ~array_contains("types.slot", 1).eqNullSafe(True),
        "slots_out_of_order": is_unsorted("types.slot") | is_unsorted("abilities.slot"),
        "odd_link_url": exists(
            all_links(creatures.schema), lambda link: ~link["url"].rlike(RESOURCE_URL)
        ),
    }


def find_broken_links(creatures: DataFrame, resources: DataFrame) -> DataFrame:
    """Return the links whose URL is null or not in the resource index, or whose name differs from the index."""
    references = creatures.select(
        "id",
        explode(all_links(creatures.drop(*_UNINDEXED_FIELDS).schema)).alias("link"),
    )
    links = (
        references.dropna(subset="link")
        .groupBy("link.url", "link.name")
        .agg(count("*").alias("n_uses"), count_distinct("id").alias("n_creatures"))
    )
    index = resources.select(
        "url", col("name").alias("index_name"), lit(True).alias("is_indexed")
    )
    problem = (
        when(col("url").isNull(), "no_url")
        .when(col("is_indexed").isNull(), "unknown_url")
        .when(~col("name").eqNullSafe(col("index_name")), "name_differs")
    )
    broken_links = (
        links.join(index, "url", "left")
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )
    return broken_links.select(
        "url", "name", "problem", "index_name", "n_uses", "n_creatures"
    )


def find_unreconciled_names(
    listing: DataFrame, raw: DataFrame, creatures: DataFrame
) -> DataFrame:
    """Return the names, including null, whose row counts differ across the listing, raw and typed layers."""
    layers = {
        "n_listing": listing,
        "n_raw": decode_documents(raw, "name"),
        "n_typed": creatures,
    }
    tagged_dfs = [
        df.select("name", lit(layer).alias("layer")) for layer, df in layers.items()
    ]
    count_exprs = [count_if(col("layer") == layer).alias(layer) for layer in layers]
    counts_by_name = (
        reduce(DataFrame.union, tagged_dfs).groupBy("name").agg(*count_exprs)
    )
    return counts_by_name.filter(least(*layers) != greatest(*layers))
