"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from contextlib import contextmanager

import pytest

from bestiary.analytics import queries as analytics
from bestiary.operators.answers import latest
from bestiary.operators.documents import decode_documents
from bestiary.plans import queries as jobs
from bestiary.reports import quality
from bestiary.reports import queries as reports
from bestiary.schemas import CREATURE_SCHEMA
from bestiary.settings import BROADCAST_BYTES
from bestiary.sources.lake import DETAIL_LOG, LISTING_TABLE, TYPED_TABLE, Lake
from bestiary.streaming import queries as streams


@pytest.fixture
def lake(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return Lake(session, sample_dir)


@pytest.fixture
def plan_of(capsys, lake):
    def explain(query):
        (query(lake.spark, lake.folder) if callable(query) else query).explain()
        return capsys.readouterr().out

    return explain


def test_decoding_uses_no_shuffle_or_python_udfs(plan_of, lake):
    flat_views = [
        reports.decode_abilities,
        reports.decode_move_details,
        reports.decode_stats_wide,
    ]
    for query in [decode_documents(lake.raw()), *flat_views]:
        assert not re.search("Exchange|Python|InArrow", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        reports.schema_drift,
        reports.payload_schema_discovery,
        reports.decode_misfit_report,
    ],
)
def test_document_quality_reports_use_no_python_udfs(plan_of, monkeypatch, query):
    monkeypatch.setattr(quality, "checkpoint", lambda df: df)
    plan = plan_of(query)
    assert "FileScan" in plan and not re.search("Python|InArrow", plan)


def test_filters_on_decoded_fields_do_not_reparse_json(plan_of, lake):
    plan = plan_of(
        decode_documents(lake.raw(), "id", "name").filter("id > 1 AND name IS NOT NULL")
    )
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_latest_uses_partial_aggregation_before_shuffle(plan_of, lake):
    plan = plan_of(latest(lake.detail_responses(), ["name"], "body"))
    assert (
        plan.count("Exchange") == 1
        and "partial_max_by" in plan
        and "Window" not in plan
    )


def test_strongest_per_type_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", plan_of(analytics.strongest_per_type)
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (reports.point_lookup, "EqualTo(name,zorvanth)"),
        (reports.point_lookup, "In(response_id"),
        (jobs.listing_bounded_range, "LessThanOrEqual(page_offset,200)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(plan_of, query, pushed):
    assert pushed in plan_of(query)


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (reports.outage_windows, "body"),
        (reports.approx_hot_names, "body"),
        (reports.reload_diff, "version_group_details"),
        (analytics.type_stat_summary, "url"),
        (analytics.move_popularity, "sprites"),
        (analytics.move_popularity, "url"),
        (analytics.level_up_learnsets, "url"),
        (analytics.held_item_sources, "url"),
    ],
)
def test_scans_prune_unused_fields(plan_of, query, unread):
    read_schemas = re.findall("ReadSchema: (.*)", plan_of(query))
    assert read_schemas and not any(unread in schema for schema in read_schemas)


@pytest.fixture(scope="module")
def refetched(spark, tmp_path_factory):
    """Return a lake with broadcasts disabled whose 30 detail log files each hold the same 100 synthetic documents."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lake = Lake(session, str(tmp_path_factory.mktemp("refetched")))
    payload_expr = "array_join(transform(sequence(1, 200), n -> sha2(string(id % 100 * 1000 + n), 256)), '')"
    responses = session.range(3000, numPartitions=30).selectExpr(
        "id AS response_id",
        "int(id div 100) AS run_no",
        "string(id % 100) AS name",
        "timestamp_seconds(id) AS requested_at",
        "200 AS status",
        f"to_json(named_struct('id', id % 100, 'name', {payload_expr})) AS body",
    )
    lake.store(DETAIL_LOG, responses)
    lake.store(LISTING_TABLE, responses.select("name").distinct())
    lake.store(TYPED_TABLE, session.createDataFrame([], CREATURE_SCHEMA))
    return lake


@contextmanager
def event_log(spark, folder):
    """Write Spark's event log to ``folder`` for the duration of a ``with`` block."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


@pytest.mark.parametrize(
    "job",
    [
        jobs.details_job,
        jobs.latest_documents,
        jobs.details_job_retry,
        jobs.typed_upsert,
        jobs.document_history,
    ],
)
def test_only_selected_response_bodies_are_shuffled(refetched, tmp_path, job):
    with event_log(refetched.spark, tmp_path):
        assert job(refetched.spark, refetched.folder).count() == 100
    shuffle_bytes = sum(
        map(
            int,
            re.findall(
                r'"Shuffle Bytes Written":(\d+)', (tmp_path / "events").read_text()
            ),
        )
    )
    selected_bytes = 100 * 200 * 64
    assert 0.5 * selected_bytes < shuffle_bytes < 1.5 * selected_bytes


def test_micro_batch_is_read_once_to_deduplicate_and_once_to_decode(
    refetched, tmp_path
):
    with event_log(refetched.spark, tmp_path):
        current = streams.stream_current_creatures(refetched.spark, refetched.folder)
    records_read = sum(
        map(int, re.findall(r'"Records Read":(\d+)', (tmp_path / "events").read_text()))
    )
    assert current.count() == 100
    # The margin above two full scans allows for reading stored rows and the cached selection of responses.
    assert 2 * 3000 <= records_read < 2.3 * 3000
