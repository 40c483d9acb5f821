"""Production settings for the corpus build."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from bestiary.llm.mixing import Marginal, keyword_topic
from bestiary.llm.packing import training_costs
from bestiary.llm.url_filter import ALLOW, BLOCK, Rule

SITE_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

SEQUENCE_COSTS = training_costs([512, 1024, 2048, 4096, 8192])

# The fraction of all tokens to sample, and the target English share of that sample.
TOKEN_SHARE = 0.7
LANGUAGE_SHARES = {"en": 0.55}

# Documents have no topic label, so it is inferred from keywords.
TOPIC_KEYWORDS = {"legal": ["copyright", "license"], "contact": ["@", "+1 ("]}


def topic() -> Column:
    """Infer a document's topic from keywords in its ``text``."""
    return keyword_topic("text", TOPIC_KEYWORDS)


def build_marginals(topics: Column) -> list[Marginal]:
    """Build target marginals that fix the English share and otherwise downweight large sources, languages and topics."""
    return [
        Marginal(col("source"), smoothing=0.8),
        Marginal(col("lang"), LANGUAGE_SHARES, smoothing=0.95),
        Marginal(topics, smoothing=0.95),
    ]
