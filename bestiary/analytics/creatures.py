"""Aggregate the typed table to one row per creature."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode_outer, sort_array

from bestiary.functions.nested import stat_total, stat_values
from bestiary.schemas import STAT_NAMES

MOVE_NAMES = "moves.move.name"
TYPE_NAMES = "types.type.name"


def creatures_with_complete_stats(
    typed: DataFrame, names_path: str | None = None, **extra_aggs: Column
) -> DataFrame:
    """Return ``id``, the maximum of each stat and ``stat_total`` for creatures that have all six stats.

    ``extra_aggs`` are additional aggregates, which must be insensitive to duplicate rows. If
    ``names_path`` is given, the distinct values of that array are collected into a ``names`` column.
    The whole aggregation takes one shuffle.
    """
    rows = typed.dropna(subset="id").select("*", *stat_values())
    if names_path:
        rows = rows.withColumn("_name", explode_outer(names_path))
        extra_aggs["names"] = collect_set("_name")
    aggregated = rows.groupBy("id").agg(
        *[F.max(stat).alias(stat) for stat in STAT_NAMES],
        *[agg.alias(name) for name, agg in extra_aggs.items()]
    )
    return aggregated.dropna(subset=list(STAT_NAMES)).withColumn(
        "stat_total", stat_total()
    )


def get_move_sets(typed: DataFrame) -> DataFrame:
    """Return each creature's ``id`` and ``moves``, a sorted and possibly empty array of distinct move names."""
    moves = typed.dropna(subset="id").select(
        "id", explode_outer(MOVE_NAMES).alias("move")
    )
    return moves.groupBy("id").agg(sort_array(collect_set("move")).alias("moves"))
