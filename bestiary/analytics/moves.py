"""Move analytics: learnsets, popularity, co-occurrence and move set similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnull,
    size,
    sort_array,
    struct,
)

from bestiary.analytics.creatures import get_move_sets
from bestiary.operators.components import connected_components
from bestiary.operators.joins import lookup, match
from bestiary.operators.similar_sets import similar_sets
from bestiary.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

BY_LEVEL = "by-level"
MIN_COMPARED_MOVES = 5
SIMILARITY_THRESHOLD = Fraction(4, 5)

_MOVES_PER_STRIPE = 64


def build_learnsets(typed: DataFrame) -> DataFrame:
    """List the level-up moves per creature and version group as ``LEVEL:NAME``, in learning order.

    If a move is learned more than once, only its earliest entry is kept.
    """
    level_moves = (
        _explode_learn_methods(typed)
        .filter(col("method") == BY_LEVEL)
        .dropna(subset="level")
    )
    sort_key = struct(
        "level", isnull("order").alias("is_unordered"), "order", "move_name"
    )
    earliest = level_moves.groupBy("id", "version_group", "move_name").agg(
        F.min(sort_key).alias("lesson")
    )
    learnsets = earliest.groupBy("id", "version_group").agg(
        sort_array(collect_list("lesson")).alias("lessons")
    )
    return learnsets.selectExpr(
        "id",
        "version_group",
        "array_join(transform(lessons, lesson -> lesson.level || ':' || lesson.move_name), ',') AS learnset",
        "size(lessons) AS n_moves",
        "array_max(lessons.level) AS last_level",
    )


def rank_moves_by_popularity(typed: DataFrame) -> DataFrame:
    """Rank each version group's moves by the number of creatures that can learn them.

    Counts are aggregated before ranking, so each window partition holds one row per move.
    """
    # The grouping set without move_name computes the version group total in the same scan.
    grouping_sets = [["version_group", "move_name"], ["version_group"]]
    counts = (
        _explode_learn_methods(typed)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            count_distinct("id").alias("n_creatures"),
            count_distinct("method").alias("n_methods"),
        )
    )
    group_window = Window.partitionBy("version_group")
    shares = counts.withColumn(
        "creature_share", col("n_creatures") / F.max("n_creatures").over(group_window)
    )
    rank = F.rank().over(group_window.orderBy(desc("n_creatures")))
    return shares.dropna(subset="move_name").withColumn("popularity_rank", rank)


def _explode_learn_methods(typed: DataFrame) -> DataFrame:
    """Explode each move's version group details, dropping rows with a null id, version group or move name."""
    details = typed.select("id", inline("moves")).select(
        "id", "move", inline("version_group_details")
    )
    learn_methods = details.selectExpr(
        "id",
        "version_group.name AS version_group",
        "move.name AS move_name",
        "move_learn_method.name AS method",
        "level_learned_at AS level",
        "`order`",
    )
    return learn_methods.dropna(subset=["id", "version_group", "move_name"])


def count_moves(move_sets: DataFrame) -> DataFrame:
    """Return each ``move`` with ``n``, the number of ``moves`` arrays that contain it."""
    return (
        move_sets.select(explode("moves").alias("move"))
        .groupBy("move")
        .agg(count("*").alias("n"))
    )


def count_move_pairs(move_sets: DataFrame) -> DataFrame:
    """Return each pair ``move_a`` < ``move_b`` with ``n_both``, the number of sets that contain both.

    The ``moves`` arrays must be sorted. There is no self-join of creatures, so popular moves add no
    extra cost. Identical sets are processed once with a weight, and large sets are split into stripes
    across tasks. Each stripe's pairs feed directly into the map-side aggregation, so no task shuffles
    more rows than the result contains.
    """
    starts = f"explode(sequence(0, greatest(size(moves) - 1, 0), {_MOVES_PER_STRIPE})) AS start"
    stripes = move_sets.selectExpr("moves", starts).groupBy("moves", "start").count()
    exploded = stripes.selectExpr(
        "*",
        f"posexplode(slice(moves, start + 1, {_MOVES_PER_STRIPE})) AS (index, move_a)",
    )
    pairs = exploded.selectExpr(
        "count",
        "move_a",
        "explode(slice(moves, start + index + 2, size(moves))) AS move_b",
    )
    return pairs.groupBy("move_a", "move_b").agg(F.sum("count").alias("n_both"))


def compute_cooccurrence(typed: DataFrame, min_creatures: int = 3) -> DataFrame:
    """Return the move pairs learned by at least ``min_creatures`` creatures, with their lift.

    Moves below this minimum support cannot appear in the result, so they are pruned first. This
    avoids generating a quadratic number of pairs for a document with many rare moves.
    """
    move_sets, n_creatures = checkpoint_with_count(
        get_move_sets(typed).filter(size("moves") > 0)
    )
    counts, metrics = checkpoint_with_metrics(
        count_moves(move_sets), n_rare=count_if(col("n") < min_creatures)
    )
    if metrics["n_rare"]:
        frequent_moves = counts.filter(col("n") >= min_creatures).select("move")
        filtered = lookup(
            move_sets.select("id", explode("moves").alias("move")),
            frequent_moves,
            ["move"],
            "semi",
        )
        move_sets = filtered.groupBy("id").agg(
            sort_array(collect_list("move")).alias("moves")
        )

    pair_counts = count_move_pairs(move_sets).filter(col("n_both") >= min_creatures)
    for side in "ab":
        pair_counts = pair_counts.join(
            counts.toDF(f"move_{side}", f"n_{side}"), f"move_{side}"
        )
    lift = expr(f"double(n_both) * {n_creatures} / (double(n_a) * n_b)")
    return pair_counts.select(
        "move_a", "move_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )


def find_similar_creatures(
    typed: DataFrame,
    threshold: Fraction = SIMILARITY_THRESHOLD,
    min_moves: int = MIN_COMPARED_MOVES,
) -> DataFrame:
    """Return all creature pairs whose move sets have a Jaccard similarity of at least ``threshold``.

    Only distinct sets are compared. Creature ids are joined back at the end, so a large group with
    identical sets generates only its result rows, and these are distributed across the cluster.
    """
    _, sets, members = _deduplicate_move_sets(typed, min_moves)
    self_pairs = sets.filter("n_members > 1").select(
        "set_id", "set_id", size("items"), size("items")
    )
    set_pairs = checkpoint(similar_sets(sets, threshold).union(self_pairs))
    with_member_a = checkpoint(match(set_pairs, members.toDF("a", "set_a"), ["set_a"]))
    creature_pairs = match(with_member_a, members.toDF("b", "set_b"), ["set_b"]).filter(
        "set_a != set_b OR a < b"
    )
    return creature_pairs.selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", "n_shared", "n_either"
    )


def assign_families(
    typed: DataFrame,
    threshold: Fraction = SIMILARITY_THRESHOLD,
    min_moves: int = MIN_COMPARED_MOVES,
) -> DataFrame:
    """Assign each creature to a family: its connected component in the move set similarity graph.

    Unmatched creatures form singleton families. The graph's nodes are the distinct sets, so
    duplicate sets add no nodes or edges.
    """
    creatures, sets, members = _deduplicate_move_sets(typed, min_moves)
    edges = similar_sets(sets, threshold).selectExpr("set_a AS a", "set_b AS b")
    components = sets.join(
        connected_components(edges).toDF("set_id", "component"), "set_id", "left"
    )
    labelled = checkpoint(
        components.selectExpr(
            "set_id", "n_members", "coalesce(component, set_id) AS family_id"
        )
    )
    family_sizes = labelled.groupBy("family_id").agg(
        F.sum("n_members").alias("family_size")
    )
    assigned = lookup(
        members, lookup(labelled, family_sizes, ["family_id"]), ["set_id"]
    )
    singletons = creatures.filter(size("items") < min_moves).selectExpr(
        "id", "id AS family_id", "1L AS family_size"
    )
    return assigned.select(singletons.columns).union(singletons)


def _deduplicate_move_sets(
    typed: DataFrame, min_moves: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all creatures, the distinct sets with at least ``min_moves`` moves, and an id-to-set mapping.

    Each ``set_id`` is the smallest id among the creatures that share the set.
    """
    creatures = checkpoint(get_move_sets(typed).withColumnRenamed("moves", "items"))
    eligible = creatures.filter(size("items") >= min_moves)
    sets = checkpoint(
        eligible.groupBy("items").agg(
            F.min("id").alias("set_id"), count("*").alias("n_members")
        )
    )
    return (
        creatures,
        sets,
        checkpoint(eligible.join(sets, "items").select("id", "set_id")),
    )
