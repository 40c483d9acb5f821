"""Classify URLs against a few site rules and a block list of any size, using only DataFrame functions.

The block list is summarised in a size-capped blocked Bloom filter (Putze, Sanders and Singler, 2007),
which is broadcast. Most pages miss the filter and are never shuffled. Possible hits are joined to
the full list to eliminate false positives.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from bestiary.llm import urls
from bestiary.llm.columns import wrap_row, lower_ascii, unwrap_row
from bestiary.sources.scratch import checkpoint, checkpoint_with_count

ALLOW, BLOCK = "allow", "block"

# A Bloom filter block is eight 64-bit words. Each URL sets one bit per word in a single block.
_BLOOM_WORD_COLUMNS = [f"word{index}" for index in range(8)]
_BLOCK_BYTES = 8 * len(_BLOOM_WORD_COLUMNS)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    bits_per_url: int = 16,
    max_filter_bytes: int = 256 * 1024**2,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` for each row's ``url``.

    The longest matching rule takes precedence; ties go to the longer host, then to a block rule. If
    no rule matches, a page is blocked when its canonical URL matches a ``url`` in the block list. If
    the list needs a filter larger than ``max_filter_bytes``, more pages reach the join but the
    result is still exact.

    A URL that is null, empty or missing ``://`` gets an empty host and path, is never listed, and is
    allowed; such URLs are ignored in the block list. Long URLs are not truncated. Duplicate pages
    are preserved, and duplicate list entries have no effect. Other columns pass through unless they
    share a name with an output column. Empty input returns no rows, and with an empty block list
    only the rules apply.
    """
    listed = (
        block_list.select(urls.canonical_url("url").alias("canonical_url"))
        .distinct()
        .dropna()
    )
    listed, n_listed = checkpoint_with_count(listed)
    n_blocks = max(
        min(math.ceil(n_listed * bits_per_url / 8), max_filter_bytes) // _BLOCK_BYTES, 1
    )

    parsed = wrap_row(
        pages,
        host=urls.host("url"),
        path=urls.path("url"),
        canonical_url=urls.canonical_url("url"),
    )
    probed = with_possible_hit(
        parsed, checkpoint(build_bloom_filter(listed, n_blocks)), n_blocks
    )
    listed_lookup = listed.withColumn("listed", lit(True)).hint("shuffle_hash")
    candidates = probed.filter("possible_hit").join(
        listed_lookup, "canonical_url", "left"
    )
    flagged = probed.filter("NOT possible_hit").unionByName(
        candidates, allowMissingColumns=True
    )

    is_listed = coalesce("listed", lit(False))
    return unwrap_row(
        flagged.withColumn("ruling", _first_matching_rule(rules)),
        host=col("host"),
        path=col("path"),
        rule=col("ruling.rule"),
        verdict=coalesce("ruling.verdict", when(is_listed, BLOCK).otherwise(ALLOW)),
        canonical_url=col("canonical_url"),
        listed=is_listed,
    )


def build_bloom_filter(listed: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter over ``canonical_url``, with one row per non-empty block."""
    word_aggs = [
        bit_or(_bit_mask(index)).alias(word)
        for index, word in enumerate(_BLOOM_WORD_COLUMNS)
    ]
    return _with_hash_and_block(listed, n_blocks).groupBy("block").agg(*word_aggs)


def with_possible_hit(
    df: DataFrame, bloom_filter: DataFrame, n_blocks: int
) -> DataFrame:
    """Add ``possible_hit``, which is true for every listed ``canonical_url`` and a few false positives."""
    joined = _with_hash_and_block(df, n_blocks).join(
        broadcast(bloom_filter), "block", "left"
    )
    is_set = [
        zeroifnull(word).bitwiseAND(_bit_mask(index)) != 0
        for index, word in enumerate(_BLOOM_WORD_COLUMNS)
    ]
    possible_hit = reduce(operator.and_, is_set, col("canonical_url").isNotNull())
    return joined.select(*df.columns, possible_hit.alias("possible_hit"))


def _with_hash_and_block(df: DataFrame, n_blocks: int) -> DataFrame:
    hashed = df.withColumn("hash", xxhash64("canonical_url"))
    return hashed.withColumn("block", pmod(xxhash64("hash"), lit(n_blocks)))


def _bit_mask(word_index: int) -> Column:
    """Return the single-bit mask for a filter word, selected by six bits of the hash."""
    return expr(f"shiftleft(1L, int(shiftright(hash, {6 * word_index}) & 63))")


def _first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the highest-precedence matching rule."""
    cases = []
    for rule in sorted(
        rules,
        key=lambda rule: (-len(str(rule)), -len(rule.host), rule.verdict != BLOCK),
    ):
        host_matches = concat(lit("."), "host").endswith(
            lower_ascii(lit(f".{rule.host}"))
        )
        result = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        cases.append(when(host_matches & col("path").startswith(rule.path), result))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))
