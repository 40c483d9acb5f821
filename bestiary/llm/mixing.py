"""Sample a corpus to match target token shares along several dimensions at once.

Documents with the same value in every dimension form a cell. Iterative proportional fitting, or raking
(Deming and Stephan, 1940), adjusts one weight per cell until the weighted token counts match each
dimension's targets. Each document is then sampled with its cell's weight as the probability. Documents
are processed with DataFrame functions only.
"""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    greatest,
    least,
    lit,
    lower,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DoubleType

from bestiary.llm.columns import wrap_row, unwrap_row
from bestiary.operators.joins import lookup
from bestiary.operators.literals import create_literal_df
from bestiary.schemas import STRING, struct
from bestiary.sources.scratch import checkpoint_with_count, checkpoint_with_metrics

log = logging.getLogger(__name__)

# A weight above 1 tracks how far its cell is from being downsampled again. Without a cap, infeasible
# targets would make it grow without bound.
_MAX_WEIGHT = 1e6


@dataclass(frozen=True)
class Marginal:
    """Target token shares for the values of one dimension, such as the source.

    Values listed in ``shares`` get the given share. All others, including null, split the remainder in
    proportion to their token count raised to ``smoothing``: 1 preserves their proportions and 0 makes
    them uniform. Shares of values with no tokens are ignored, and the rest are normalised to sum to 1.
    """

    dimension: Column
    shares: Mapping[str, float] = field(default_factory=dict)
    smoothing: float = 1.0


def keyword_topic(
    text: Column | str,
    keywords: Mapping[str, Sequence[str]],
    otherwise: str = "general",
) -> Column:
    """Return the first topic with a keyword that occurs anywhere in the text. Keywords must be lowercase."""
    lower_text = lower(text)
    topics = [
        when(lower_text.contains(keyword), topic)
        for topic, topic_keywords in keywords.items()
        for keyword in topic_keywords
    ]
    return coalesce(*topics, lit(otherwise))


def sample_mixture(
    docs: DataFrame,
    n_tokens: Column,
    marginals: Sequence[Marginal],
    *,
    token_share: float = 0.8,
    seed: int = 0,
    max_sweeps: int = 200,
    tolerance: float = 1e-6,
    local_cells: int = 20_000,
) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``selected`` flag based on a hash of ``doc_id`` and the seed.

    In expectation, the sample contains ``token_share`` of all tokens and matches every marginal. Sampling
    is without replacement, so probabilities are capped at 1 and other cells compensate. If the targets
    cannot all be met, the gap is logged as a warning and the weights after ``max_sweeps`` are used. Up to
    ``local_cells`` cells are raked on the driver; above that, the same algorithm runs as Spark jobs.

    Null is treated as a regular dimension value. Null or negative token counts, such as those of empty
    texts, are treated as 0, and a cell with no tokens has probability 0. Rows with the same id, including
    null, get the same random value, so duplicates are selected or dropped together. Other columns are
    preserved unless they share a name with an output column, and empty input returns no rows.
    """
    cell = array(*[marginal.dimension.cast("string") for marginal in marginals])
    rows = wrap_row(docs, cell=cell, tokens=greatest(n_tokens, lit(0)).cast("double"))
    cells, n_cells = checkpoint_with_count(
        rows.groupBy("cell").agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    )

    rake = _rake_locally if n_cells <= local_cells else _rake_in_spark
    weights, max_error = rake(
        cells,
        _compute_token_targets(cells, marginals, token_share),
        max_sweeps,
        tolerance,
    )
    if max_error > tolerance:
        log.warning(
            "the mix misses a target by %.3g of its tokens; a smaller token share may meet it",
            max_error,
        )

    probability = least(zeroifnull("weight"), lit(1.0))
    random_value = shiftrightunsigned(xxhash64(lit(seed), "row.doc_id"), 11) / 2**53
    return unwrap_row(
        lookup(rows, weights, ["cell"], "left"),
        probability=probability,
        selected=random_value < probability,
    )


def _compute_token_targets(
    cells: DataFrame, marginals: Sequence[Marginal], token_share: float
) -> list[DataFrame]:
    """Return one DataFrame per dimension with the ``target`` token count for each ``value``."""
    targets = []
    for index, marginal in enumerate(marginals):
        explicit_shares = create_map(
            *[lit(item) for pair in marginal.shares.items() for item in pair]
        )
        values = cells.groupBy(col("cell")[index].alias("value")).agg(
            F.sum("tokens").alias("tokens")
        )
        values = values.withColumn(
            "share", explicit_shares.cast("map<string, double>")[col("value")]
        )
        values = values.withColumn(
            "claim", when(col("share").isNull(), F.pow("tokens", marginal.smoothing))
        )
        values, totals = checkpoint_with_metrics(
            values,
            **{name: zeroifnull(F.sum(name)) for name in ("tokens", "share", "claim")},
        )
        remaining_share = max(1 - totals["share"], 0) if totals["claim"] else 0
        share = coalesce(
            "share", remaining_share * try_divide("claim", lit(totals["claim"]))
        )
        normalised_share = zeroifnull(
            try_divide(share, lit(totals["share"] + remaining_share))
        )
        targets.append(
            values.select(
                "value",
                (normalised_share * token_share * totals["tokens"]).alias("target"),
            )
        )
    return targets


def _rake_locally(
    cells: DataFrame, targets: list[DataFrame], max_sweeps: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Rake on the driver, returning the ``weight`` per ``cell`` and the maximum relative error in the last sweep."""
    cell_rows = cells.collect()
    local_targets = [dict(values.collect()) for values in targets]
    weights, max_error = [1.0] * len(cell_rows), 0.0
    for _ in range(max_sweeps):
        max_error = 0.0
        for index, target in enumerate(local_targets):
            expected_tokens: Counter = Counter()
            for (cell, tokens), weight in zip(cell_rows, weights):
                expected_tokens[cell[index]] += tokens * min(weight, 1)
            factors = {
                value: target[value] / tokens
                for value, tokens in expected_tokens.items()
                if tokens
            }
            scaled = (
                weight * factors.get(row.cell[index], 1)
                for row, weight in zip(cell_rows, weights)
            )
            weights = [min(weight, _MAX_WEIGHT) for weight in scaled]
            max_error = max(
                [max_error, *[abs(factor - 1) for factor in factors.values()]]
            )
        if max_error <= tolerance:
            break
    weight_rows = [
        {"cell": row.cell, "weight": weight} for row, weight in zip(cell_rows, weights)
    ]
    return (
        create_literal_df(
            cells.sparkSession,
            weight_rows,
            struct(cell=ArrayType(STRING), weight=DoubleType()),
        ),
        max_error,
    )


def _rake_in_spark(
    cells: DataFrame, targets: list[DataFrame], max_sweeps: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Run the same algorithm as ``_rake_locally`` with the cells distributed across the cluster."""
    cells = cells.withColumn("weight", lit(1.0))
    max_error = 0.0
    for _ in range(max_sweeps):
        max_error = 0.0
        for index, target in enumerate(targets):
            # Wrap the join key in an array to make the join null-safe.
            keyed = cells.select(
                "cell", "tokens", "weight", F.slice("cell", index + 1, 1).alias("value")
            )
            expected_tokens = keyed.groupBy("value").agg(
                F.sum(col("tokens") * least("weight", lit(1.0))).alias("drawn")
            )
            factors = expected_tokens.join(
                target.withColumn("value", array("value")), "value"
            )
            factors = factors.select(
                "value",
                coalesce(try_divide("target", "drawn"), lit(1.0)).alias("factor"),
            )
            weight = least(col("weight") * col("factor"), lit(_MAX_WEIGHT))
            scaled = lookup(keyed, factors, ["value"]).withColumn("weight", weight)
            cells, metrics = checkpoint_with_metrics(
                scaled, gap=F.max(F.abs(col("factor") - 1))
            )
            max_error = max(max_error, metrics["gap"])
        if max_error <= tolerance:
            break
    return cells.select("cell", "weight"), max_error
