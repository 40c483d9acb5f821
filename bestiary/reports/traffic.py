"""Availability, latency and load reports computed from the service's response logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    octet_length,
    percentile_approx,
    session_window,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from bestiary.functions.responses import is_retryable, is_valid_response
from bestiary.functions.time import MINUTE, utc_day, utc_hour
from bestiary.operators.running import with_running_sum

_MIN_FAULTS = 2
_DAYS_PER_WEEK = 7
_WAIT_MINUTES = (1, 10, 60, 6 * 60, 24 * 60, 3 * 24 * 60, 7 * 24 * 60)
_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^14 HLL registers give a standard error below 1%; a percentile accuracy of 2000 gives a rank error of 0.05%.
_HLL_PRECISION_BITS = 14
_PERCENTILE_ACCURACY = 2000


def detect_outages(page_responses: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Find spans of consecutive UTC hours with at least two retryable failures and a failure rate of 50% or more each.

    The logs are aggregated by hour first, so the session window's input is bounded by the time range.
    """
    responses = _union_response_logs(
        page_responses,
        detail_responses,
        hour=utc_hour("requested_at"),
        fault=is_retryable(),
    )
    hourly_counts = responses.groupBy("hour").agg(
        count("*").alias("n_responses"), count_if("fault").alias("n_faults")
    )
    outage_hours = hourly_counts.filter(
        f"n_faults >= {_MIN_FAULTS} AND 2 * n_faults >= n_responses"
    )
    outages = outage_hours.groupBy(
        session_window("hour", "1 hour").alias("outage")
    ).agg(
        F.sum("n_responses").alias("n_responses"), F.sum("n_faults").alias("n_faults")
    )
    return outages.selectExpr(
        "outage.start AS outage_start",
        "outage.end AS outage_end",
        "n_responses",
        "n_faults",
    )


def estimate_crawl_coverage(responses: DataFrame) -> DataFrame:
    """Estimate the number of distinct names fetched per day and over the trailing seven days.

    The log is scanned once to build daily HyperLogLog sketches, which are unioned for the weekly estimates.
    """
    valid_responses = responses.filter(col("name").isNotNull() & is_valid_response())
    # Hash the names because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("name"), _HLL_PRECISION_BITS).alias("sketch")
    daily_sketches = valid_responses.groupBy(utc_day("requested_at").alias("day")).agg(
        sketch
    )
    exploded_sketches = daily_sketches.withColumn(
        "age", explode(lit(list(range(_DAYS_PER_WEEK))))
    )
    estimates = exploded_sketches.groupBy(
        date_add("day", "age").alias("request_day")
    ).agg(
        F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias("names_day"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("names_week"),
    )
    return estimates.dropna(subset="names_day")


def estimate_response_quantiles(responses: DataFrame) -> DataFrame:
    """Estimate the daily p50, p95 and p99 of latency and body size."""
    metrics = responses.select(
        "response_id",
        utc_day("requested_at").alias("request_day"),
        col("elapsed_ms").cast("long"),
        octet_length("body").cast("long").alias("body_bytes"),
    ).distinct()
    values = metrics.unpivot(
        "request_day", ["elapsed_ms", "body_bytes"], "metric", "value"
    ).dropna()
    summaries = values.groupBy("request_day", "metric").agg(
        count("*").alias("n_values"),
        percentile_approx(
            "value", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
        ).alias("estimates"),
    )
    estimates = [
        col("estimates")[index].alias(name) for index, name in enumerate(_PERCENTILES)
    ]
    return summaries.select("request_day", "metric", "n_values", *estimates)


def find_hot_names(responses: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the names that account for at least ``min_percent`` percent of all detail requests.

    Deduplicating redelivered responses requires a shuffle of ids that a frequency sketch would not avoid.
    After that, exact counts cost no more than estimates, so ``est_requests`` is exact.
    """
    requests = responses.select("name", "response_id").dropna().distinct()
    counts = requests.groupBy("name").agg(count("*").alias("est_requests"))
    total = counts.agg(F.sum("est_requests")).scalar()
    return counts.filter(col("est_requests") * 100 >= total * min_percent)


def summarize_attempts(
    page_responses: DataFrame, detail_responses: DataFrame
) -> DataFrame:
    """Count requests, valid responses and retryable failures per job and attempt number.

    The last attempt's ``good_share`` indicates whether another retry would be worthwhile, and its
    ``n_faults`` is the number of keys that would be retried.
    """
    columns = {
        "attempt": col("attempt"),
        "good": is_valid_response(),
        "fault": is_retryable(),
    }
    attempts = _union_response_logs(
        page_responses, detail_responses, **columns
    ).groupBy("job", "attempt")
    return attempts.agg(
        count("*").alias("n_requests"),
        count_if("good").alias("n_good"),
        count_if("fault").alias("n_faults"),
        (count_if("good") / count("*")).alias("good_share"),
    )


def compute_landing_delays(
    page_responses: DataFrame, detail_responses: DataFrame
) -> DataFrame:
    """Count the responses whose ingestion delay exceeds each wait threshold, per job.

    This shows how long to wait after a run before a load from the log is complete.
    """
    delay = unix_micros("landed_at") - unix_micros("requested_at")
    late_counts = [
        count_if(col("delay") > minutes * MINUTE * 1_000_000)
        for minutes in _WAIT_MINUTES
    ]
    by_job = _union_response_logs(
        page_responses, detail_responses, delay=delay
    ).groupBy("job")
    counts = by_job.agg(
        count("*").alias("n_responses"), array(*late_counts).alias("n_later")
    )
    per_threshold = explode(map_from_arrays(lit(list(_WAIT_MINUTES)), "n_later")).alias(
        "wait_minutes", "n_missing"
    )
    return counts.select("job", "n_responses", per_threshold).selectExpr(
        "job",
        "wait_minutes",
        "n_missing",
        "1 - n_missing / n_responses AS share_landed",
    )


def compute_peak_concurrency(
    page_responses: DataFrame, detail_responses: DataFrame
) -> DataFrame:
    """Compute the request count and peak concurrency per UTC hour, measured at request start times.

    Use this to verify a concurrency limit. A running sum of +1 at each start and -1 at each end
    avoids comparing requests pairwise. A request with no duration counts as in flight only at
    its start time.
    """
    duration_micros = greatest(col("elapsed_ms").cast("long") * 1000, lit(1))
    requests = _union_response_logs(
        page_responses,
        detail_responses,
        start=unix_micros("requested_at"),
        length=duration_micros,
    )
    events = requests.selectExpr(
        "stack(2, start, 1, start + length, -1) AS (instant, step)"
    )
    deltas = events.groupBy("instant").agg(
        F.sum("step").alias("change"), F.expr("count_if(step = 1) AS n_sent")
    )
    concurrency = with_running_sum(
        deltas, "change", "in_flight", order=["instant"]
    ).filter("n_sent > 0")
    return concurrency.groupBy(
        utc_hour(timestamp_micros("instant")).alias("hour_start")
    ).agg(
        F.sum("n_sent").alias("n_requests"), F.max("in_flight").alias("peak_in_flight")
    )


def _union_response_logs(
    page_responses: DataFrame, detail_responses: DataFrame, **exprs: Column
) -> DataFrame:
    """Deduplicate and union both logs, selecting ``response_id``, ``exprs`` and ``job`` (listing or details)."""
    columns = ["response_id", *[expr.alias(name) for name, expr in exprs.items()]]
    pages = page_responses.select(columns).distinct().withColumn("job", lit("listing"))
    return pages.union(
        detail_responses.select(columns).distinct().withColumn("job", lit("details"))
    )
