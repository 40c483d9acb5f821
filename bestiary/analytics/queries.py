"""Analytics queries over the lake's typed table. Each takes ``(spark, lake_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.analytics import models, moves, stats, suggestions, traits
from bestiary.schemas import HELD_ITEM_PATHS, MOVE_LEARNING_PATHS
from bestiary.sources.lake import Lake


def type_stat_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the range, mean and exact median of each stat, per type and across all creatures."""
    return stats.summarise_by_type(Lake(spark, lake_dir).creatures())


def strongest_per_type(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the top ten creatures of each type by stat total."""
    return stats.top_n_per_type(Lake(spark, lake_dir).creatures())


def stat_total_ranking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each creature's rank by stat total and the share of creatures at or below that total."""
    return stats.rank_by_total(Lake(spark, lake_dir).creatures())


def stat_skyline(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the creatures on the skyline (Pareto frontier) of the six stats."""
    return stats.compute_skyline(Lake(spark, lake_dir).creatures())


def approx_nearest_by_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each creature's five approximate nearest neighbours by stats."""
    return stats.find_nearest_by_stats(Lake(spark, lake_dir).creatures())


def variant_deltas(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compare each variant form with the default form of its species."""
    return stats.compare_variants_to_base(Lake(spark, lake_dir).creatures())


def types_by_generation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each creature's types as of each generation."""
    lake = Lake(spark, lake_dir)
    return traits.generation_types(lake.creatures(), lake.resources())


def held_item_sources(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the holder count and best source for each item and version."""
    return traits.summarise_item_sources(
        Lake(spark, lake_dir).creatures(*HELD_ITEM_PATHS)
    )


def level_up_learnsets(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each creature's level-up moves per version group, in learning order."""
    return moves.build_learnsets(Lake(spark, lake_dir).creatures(*MOVE_LEARNING_PATHS))


def move_popularity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rank each version group's moves by the number of creatures that can learn them."""
    return moves.rank_moves_by_popularity(
        Lake(spark, lake_dir).creatures(*MOVE_LEARNING_PATHS)
    )


def move_cooccurrence(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return co-occurrence counts and lift for moves learned by the same creatures."""
    return moves.compute_cooccurrence(Lake(spark, lake_dir).creatures())


def similar_movesets(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return creature pairs with near-identical move sets, such as variants and duplicates."""
    return moves.find_similar_creatures(Lake(spark, lake_dir).creatures())


def moveset_families(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Group creatures into families of near-duplicate move sets."""
    return moves.assign_families(Lake(spark, lake_dir).creatures())


def base_experience_model(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Predict base experience from the stats and impute missing values."""
    return models.impute_base_experience(Lake(spark, lake_dir).creatures())


def primary_type_classifier(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Predict each creature's primary type from its moves, abilities and stats, for imputation and validation."""
    return models.predict_primary_type(Lake(spark, lake_dir).creatures())


def stat_archetypes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cluster creatures into six archetypes using stats normalised by their total."""
    return models.cluster_stat_profiles(Lake(spark, lake_dir).creatures())


def missing_move_suggestions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Suggest the five moves most likely to be missing from each creature's document."""
    return suggestions.suggest_moves(Lake(spark, lake_dir).creatures())
