"""Suggest the moves most likely to be missing from a creature's document.

This is item-based top-N recommendation (Deshpande and Karypis, ACM TOIS 2004). Each of a creature's
known moves scores every co-occurring candidate by the conditional probability of the candidate given
that move. Scores are scaled to integers, so the result does not depend on summation order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    size,
    try_element_at,
)

from bestiary.analytics.creatures import get_move_sets
from bestiary.analytics.moves import count_move_pairs, count_moves
from bestiary.operators.joins import lookup
from bestiary.settings import get_task_count
from bestiary.sources.scratch import checkpoint, checkpoint_with_metrics

_SCORE_SCALE = 1_000_000
# Pseudo-count added to each move's frequency to down-weight the scores contributed by rare moves.
_SHRINKAGE = 5
# A move's score for itself. It outweighs all other scores, so moves already in a set are never suggested.
_EXCLUSION_PENALTY = -(2**62)
_MOVES_PER_BLOCK = 32


def suggest_moves(typed: DataFrame, k: int = 5) -> DataFrame:
    """Return each creature's k most likely missing moves as ``id``, ``place``, ``move_name`` and ``score``.

    ``score`` is the mean pairwise score over the creature's known moves, from 0 to 1. Ties are broken
    by ascending name, and candidates that never co-occur with a known move are not suggested. Creatures
    without moves fall back to the most popular moves, scored by the share of creatures that have them.
    No pairwise scores are pruned. Scores are summed once per distinct move set, and each row holds a
    move's scores for a whole block of candidates.
    """
    has_moves = size("moves") > 0
    creatures, metrics = checkpoint_with_metrics(
        get_move_sets(typed), n_sets=count_if(has_moves)
    )
    move_sets = creatures.filter(has_moves)
    counts = checkpoint(
        count_moves(move_sets).withColumn(
            "number", row_number().over(Window.orderBy("move")) - 1
        )
    )
    distinct_sets = checkpoint(
        move_sets.groupBy("moves").agg(F.min("id").alias("set_id"))
    )
    top_candidates = _rank_candidates(
        distinct_sets, _build_score_blocks(move_sets, counts), k
    )
    top_moves = top_candidates.join(
        counts.selectExpr("number", "move AS move_name"), "number"
    )
    members = checkpoint(move_sets.join(distinct_sets, "moves").select("id", "set_id"))
    suggestions = lookup(members, top_moves, ["set_id"]).select(
        "id", "place", "move_name", "score"
    )
    return suggestions.unionByName(
        _suggest_popular_moves(
            creatures.filter(~has_moves), counts, metrics["n_sets"], k
        )
    )


def _build_score_blocks(move_sets: DataFrame, counts: DataFrame) -> DataFrame:
    """Return one row per ``move`` and candidate ``block``, with one score per candidate in the ``ballot`` array."""
    both_directions = "inline(array((move_a AS move, move_b AS move_name), (move_b AS move, move_a AS move_name)))"
    pairs = (
        count_move_pairs(move_sets)
        .selectExpr("n_both", both_directions)
        .join(counts.select("move", "n"), "move")
    )
    pairs = pairs.join(counts.selectExpr("move AS move_name", "number"), "move_name")
    scores = pairs.selectExpr(
        "move", "number", f"ceil(n_both * {_SCORE_SCALE} / (n + {_SHRINKAGE})) AS vote"
    )
    scores = scores.union(counts.select("move", "number", lit(_EXCLUSION_PENALTY)))
    by_block = scores.groupBy(
        "move", expr(f"number DIV {_MOVES_PER_BLOCK}").alias("block")
    )
    blocks = by_block.agg(
        expr(
            f"map_from_entries(collect_list((number % {_MOVES_PER_BLOCK}, vote))) AS by_slot"
        )
    )
    vector = array(
        *[
            coalesce(try_element_at("by_slot", lit(n)), lit(0))
            for n in range(_MOVES_PER_BLOCK)
        ]
    )
    return blocks.select("move", "block", vector.alias("ballot"))


def _rank_candidates(
    move_sets: DataFrame, score_blocks: DataFrame, k: int
) -> DataFrame:
    """Return the ``place``, ``number`` and ``score`` of the top k missing moves for each ``set_id``."""
    repartitioned = move_sets.repartition(
        get_task_count(move_sets.sparkSession), "set_id"
    )
    known_moves = repartitioned.select(
        "set_id", size("moves").alias("n_voters"), explode("moves").alias("move")
    )
    sums = array(*[F.sum(col("ballot")[slot]) for slot in range(_MOVES_PER_BLOCK)])
    blocks = (
        lookup(known_moves, score_blocks, ["move"])
        .groupBy("set_id", "n_voters", "block")
        .agg(sums.alias("sums"))
    )
    totals = blocks.selectExpr(
        "set_id", "n_voters", "block", "posexplode(sums) AS (slot, votes)"
    )
    candidates = totals.filter("votes > 0").withColumn(
        "number", col("block") * _MOVES_PER_BLOCK + col("slot")
    )
    rank = row_number().over(
        Window.partitionBy("set_id").orderBy(desc("votes"), "number")
    )
    score = (col("votes") / col("n_voters") / _SCORE_SCALE).alias("score")
    return candidates.select("set_id", rank.alias("place"), "number", score).filter(
        col("place") <= k
    )


def _suggest_popular_moves(
    creatures: DataFrame, counts: DataFrame, n_sets: int, k: int
) -> DataFrame:
    """Suggest the k most popular moves for each given creature, as a cold-start fallback."""
    top_k = (
        counts.orderBy(desc("n"), "move")
        .limit(k)
        .agg(expr("sort_array(collect_list(struct(-n, move, n)))"))
    )
    return creatures.select("id", posexplode(top_k.scalar())).selectExpr(
        "id", "pos + 1 AS place", "col.move AS move_name", f"col.n / {n_sets} AS score"
    )
