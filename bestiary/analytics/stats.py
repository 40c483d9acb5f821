"""Rank, summarise and compare creatures by their six stats."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    min_by,
    row_number,
    struct,
)

from bestiary.analytics.creatures import (
    MOVE_NAMES,
    TYPE_NAMES,
    creatures_with_complete_stats,
)
from bestiary.operators.joins import lookup
from bestiary.operators.neighbours import find_nearest_neighbours
from bestiary.operators.running import with_running_sum
from bestiary.operators.skyline import skyline
from bestiary.schemas import STAT_NAMES
from bestiary.sources.scratch import checkpoint, checkpoint_with_count


def summarise_by_type(typed: DataFrame) -> DataFrame:
    """Return the count, range, mean and exact median of each stat per type; a null type means all creatures.

    All aggregates are computed from a histogram, so only a type's distinct values are sorted,
    regardless of how many creatures it has.
    """
    creatures = creatures_with_complete_stats(typed, TYPE_NAMES)
    by_type = creatures.selectExpr(
        "explode(array_append(names, string(null))) AS type_name", *STAT_NAMES
    )
    group_cols = ["type_name", "stat_name"]
    values = by_type.unpivot("type_name", list(STAT_NAMES), "stat_name", "value")
    histogram = values.groupBy(*group_cols, "value").agg(count("*").alias("n"))
    cumulative = histogram.withColumns(
        {
            "n_at_or_below": F.sum("n").over(
                Window.partitionBy(*group_cols).orderBy("value")
            ),
            "n_all": F.sum("n").over(Window.partitionBy(*group_cols)),
        }
    )
    lower_median = expr("min(value) FILTER (WHERE 2 * n_at_or_below >= n_all)")
    upper_median = expr("min(value) FILTER (WHERE 2 * n_at_or_below > n_all)")
    return cumulative.groupBy(*group_cols).agg(
        F.sum("n").alias("n_creatures"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        expr("sum(double(value) * n) / sum(n)").alias("mean_value"),
        ((lower_median.cast("double") + upper_median) / 2).alias("median_value"),
    )


def top_n_per_type(typed: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` creatures of each type by stat total, breaking ties by smallest id.

    Spark applies the ``row_number`` limit before the shuffle, so common types do not cause skew.
    """
    creatures = creatures_with_complete_stats(typed, TYPE_NAMES, name=F.min("name"))
    rank = row_number().over(
        Window.partitionBy("type_name").orderBy(desc("stat_total"), "id")
    )
    ranked = creatures.withColumn("type_name", explode("names")).withColumn(
        "place", rank
    )
    return ranked.filter(col("place") <= n).select(
        "type_name", "place", "id", "name", "stat_total"
    )


def rank_by_total(typed: DataFrame) -> DataFrame:
    """Return each creature's rank by stat total and the share of creatures at or below that total.

    Ranks are computed per distinct total and joined back, which avoids a global sort of the creatures.
    """
    creatures, n_creatures = checkpoint_with_count(
        creatures_with_complete_stats(typed).select("id", "stat_total")
    )
    totals = with_running_sum(
        creatures.groupBy("stat_total").count(),
        "count",
        "n_at_or_below",
        order=["stat_total"],
    )
    return lookup(creatures, totals, ["stat_total"]).select(
        "id",
        "stat_total",
        (n_creatures - col("n_at_or_below") + 1).alias("total_rank"),
        (col("n_at_or_below") / n_creatures).alias("share_at_or_below"),
    )


def compute_skyline(typed: DataFrame) -> DataFrame:
    """Return the non-dominated creatures (the Pareto frontier).

    A creature is dominated if another is at least as high in all six stats and higher in at least one.
    """
    creatures = checkpoint(
        creatures_with_complete_stats(typed).select("id", *STAT_NAMES)
    )
    return lookup(creatures, skyline(creatures, STAT_NAMES), STAT_NAMES, "semi").select(
        "id", *STAT_NAMES
    )


def find_nearest_by_stats(typed: DataFrame, k: int = 5) -> DataFrame:
    """Return each creature's k approximate nearest neighbours by stats."""
    return find_nearest_neighbours(creatures_with_complete_stats(typed), STAT_NAMES, k)


def compare_variants_to_base(typed: DataFrame) -> DataFrame:
    """Compare each variant form's stat total and moves with those of its species' base form.

    The base form is the species' default form with the smallest id.
    """
    extra_aggs = {
        "species_url": F.min("species.url"),
        "is_default": bool_or("is_default"),
    }
    creatures = creatures_with_complete_stats(typed, MOVE_NAMES, **extra_aggs).dropna(
        subset="species_url"
    )
    forms = checkpoint(creatures.select("id", "stat_total", "names", *extra_aggs))
    base = min_by(struct("id", "stat_total", "names"), "id").alias("base")
    base_forms = forms.filter("is_default").groupBy("species_url").agg(base)
    return lookup(
        forms.filter("NOT is_default"), base_forms, ["species_url"]
    ).selectExpr(
        "id",
        "species_url",
        "base.id AS base_id",
        "stat_total - base.stat_total AS total_delta",
        "size(array_except(names, base.names)) AS n_moves_gained",
        "size(array_except(base.names, names)) AS n_moves_lost",
    )
