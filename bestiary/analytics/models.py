"""Imputation, classification and clustering models for creatures. Each trains on the whole table."""

from fractions import Fraction

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode_outer,
    expr,
    lit,
)

from bestiary.analytics.creatures import creatures_with_complete_stats
from bestiary.schemas import STAT_NAMES
from bestiary.sources.scratch import checkpoint, checkpoint_with_count

_HOLDOUT_MODULUS = 5
_N_HASHED_FEATURES = 4096
_SMOOTHING = 0.05
_MIN_STARTS = 2
_MAX_STARTS = 10

# Classifier features: a row's moves, its abilities, and the name of its highest stat.
_FEATURE_TOKENS = """flatten(array_compact(array(
    transform(moves.move.name, name -> 'move:' || name),
    transform(abilities.ability.name, name -> 'ability:' || name),
    array('best:' || array_max(zip_with(stats.base_stat, stats.stat.name, (v, n) -> struct(v, n))).n)
)))"""


def impute_base_experience(typed: DataFrame) -> DataFrame:
    """Predict base experience from the six stats by least squares, and impute missing values.

    A single aggregation builds the normal equations with integer coefficients, which are solved
    exactly. This reliably detects a singular system, in which case all predictions are null.
    """
    creatures = checkpoint(
        creatures_with_complete_stats(typed, base_experience=F.max("base_experience"))
    )
    terms = ["1", *STAT_NAMES]
    row_exprs = [
        ", ".join(
            f"sum(cast(bigint({row}) * {column} AS decimal(28)))"
            for column in [*terms, "base_experience"]
        )
        for row in terms
    ]
    sums = (
        creatures.dropna(subset="base_experience")
        .selectExpr(*[f"array({row})" for row in row_exprs])
        .first()
    )
    weights = _solve_normal_equations(
        [[Fraction(value or 0) for value in row] for row in sums]
    )
    fitted = (
        sum(float(weight) * expr(term) for weight, term in zip(weights, terms))
        if weights
        else lit(None)
    )
    predictions = creatures.select(
        "id", "base_experience", fitted.cast("double").alias("predicted")
    )
    return predictions.withColumn(
        "filled_value", coalesce("base_experience", "predicted")
    )


def _solve_normal_equations(matrix: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve the normal equations by Gauss-Jordan elimination of their augmented matrix.

    Return None on a zero pivot, which for normal equations means the system is singular.
    """
    for step in range(len(matrix)):
        if not matrix[step][step]:
            return None
        pivot_row = [value / matrix[step][step] for value in matrix[step]]
        matrix = [
            [
                value - row[step] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in matrix
        ]
        matrix[step] = pivot_row
    return [row[-1] for row in matrix]


def predict_primary_type(typed: DataFrame) -> DataFrame:
    """Predict each creature's primary type (slot 1) from its moves, abilities and stats using naive Bayes.

    Creatures whose id is divisible by five form a holdout set: they are scored but never trained on,
    so they measure out-of-sample accuracy. Feature hashing keeps the model size fixed per type.
    """
    primary = expr(
        "array_min(zip_with(types.slot, types.type.name, (slot, name) -> if(slot = 1, name, null)))"
    )
    rows = typed.dropna(subset="id").withColumn("primary", primary)
    tokens = rows.select(
        "id", "primary", explode_outer(expr(_FEATURE_TOKENS)).alias("token")
    )
    samples = tokens.groupBy("id").agg(
        F.min("primary").alias("actual_type"), collect_set("token").alias("tokens")
    )
    is_training = col("actual_type").isNotNull() & (col("id") % _HOLDOUT_MODULUS != 0)
    creatures = checkpoint(samples.withColumn("is_training", is_training))

    training = creatures.filter("is_training")
    if training.isEmpty():
        return creatures.drop("tokens").withColumn(
            "predicted_type", lit(None).cast("string")
        )
    indexer = StringIndexer(inputCol="actual_type", outputCol="label").fit(training)
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_N_HASHED_FEATURES
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=_SMOOTHING)]).fit(
        indexer.transform(training)
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    return decoder.transform(model.transform(creatures)).select(
        "id", "actual_type", "is_training", "predicted_type"
    )


def cluster_stat_profiles(typed: DataFrame, k: int = 6) -> DataFrame:
    """Cluster creatures with k-means on their stat profiles (each stat as a share of the total).

    Returns ``cluster_no`` and ``sq_distance``, the squared distance to the cluster's centroid. The
    model trains on distinct profiles, each weighted by its creature count.
    """
    shares = array(*[col(stat) / col("stat_total") for stat in STAT_NAMES])
    creatures = checkpoint(
        creatures_with_complete_stats(typed)
        .filter("stat_total > 0")
        .select("id", shares.alias("profile"))
    )
    features = array_to_vector(col("profile"))
    profile_counts = creatures.groupBy("profile").count()
    profiles, n_profiles = checkpoint_with_count(
        profile_counts.select(features.alias("features"), "count")
    )
    n_clusters = min(k, n_profiles)
    if n_clusters < 2:
        return creatures.selectExpr("id", "0 AS cluster_no", "0D AS sq_distance")

    assigned = _fit_best_k_means(profiles, n_clusters).transform(
        creatures.withColumn("features", features)
    )
    mean = array(*[avg(col("profile")[index]) for index in range(len(STAT_NAMES))])
    centroids = broadcast(assigned.groupBy("cluster_no").agg(mean.alias("mean")))
    sq_distance = " + ".join(
        f"pow(profile[{index}] - mean[{index}], 2)" for index in range(len(STAT_NAMES))
    )
    return assigned.join(centroids, "cluster_no").selectExpr(
        "id", "cluster_no", f"{sq_distance} AS sq_distance"
    )


def _fit_best_k_means(points: DataFrame, k: int) -> KMeansModel:
    """Return the lowest-cost model across seeds, trying up to ``_MAX_STARTS`` while it has an empty cluster."""
    k_means = KMeans(k=k, weightCol="count", predictionCol="cluster_no", maxIter=100)
    models = []
    for seed in range(_MAX_STARTS):
        models.append(k_means.setParams(seed=seed, initSteps=2 + seed).fit(points))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        if (
            len(models) >= _MIN_STARTS
            and sum(map(bool, best_model.summary.clusterSizes)) == k
        ):
            break
    return best_model
