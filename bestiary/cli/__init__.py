"""Run the loads, the streams and the queries against a lake.

The session comes from Spark's own configuration: master, storage and Delta settings are given to
``spark-submit``, not to this program.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bestiary.cli.arguments import build_parser
from bestiary.sources.lake import Lake


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that a scheduler sees a non-zero exit status."""
    options = build_parser(description=__doc__).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bestiary").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"bestiary {options.command}").getOrCreate()
    options.run(Lake(spark, options.lake, dict(options.path)), options)
