"""Tests that Python workers hold only a few documents at a time, regardless of task size. All documents are synthetic."""

import json
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, format_string

from bestiary.functions.canonical import _canonicalise_batches, canonical_json
from bestiary.operators import documents
from bestiary.plans import details, queries
from bestiary.plans.refresh import run_resumable_refresh
from bestiary.settings import SHUFFLE_PARTITIONS, overridden
from bestiary.sources.catalog import RecordedCatalog
from bestiary.sources.lake import Lake
from bestiary.sources.tables import EmptyLoadError
from tests.support import (
    assert_same_rows,
    creature,
    detail_response,
    link,
    page,
    read_table_rows,
    write_lake,
)

MB = 1024**2
ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DOCUMENTS = [
    {"id": n, "name": f"c{n}", "location_area_encounters": "x" * 100_000}
    for n in range(100)
]


@pytest.fixture(scope="module")
def heavy(spark, tmp_path_factory):
    """Return a lake whose 10 MB of documents are all processed by a single task."""
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, "1")
    names = [document["name"] for document in DOCUMENTS]
    folder = write_lake(
        tmp_path_factory.mktemp("heavy"),
        page_responses=[page(1, 0, names[:60]), page(2, 60, names[60:])],
        detail_responses=[
            detail_response(document["id"], document["name"], body=document)
            for document in DOCUMENTS
        ],
        catalog_listing=[link(name) for name in names],
        typed_creatures=[creature(None) | document for document in DOCUMENTS],
    )
    return Lake(session, folder)


@pytest.fixture
def largest_batch(monkeypatch, tmp_path_factory):
    """Return a callable that reports the size in bytes of the largest Arrow batch passed to ``canonical_json``."""
    sizes_dir = tmp_path_factory.mktemp("batch_sizes")

    def record_batch_size(batch: pa.Array) -> pa.Array:
        (sizes_dir / str(batch.nbytes)).touch()
        return batch

    for module in (details, documents):
        monkeypatch.setattr(
            module,
            "canonical_json",
            lambda text: canonical_json(arrow_udf(record_batch_size, "string")(text)),
        )
    return lambda: max(int(path.name) for path in sizes_dir.iterdir())


def test_canonicalisation_does_not_copy_entire_batch():
    batch = pa.array([json.dumps(document) for document in DOCUMENTS * 2])
    tracemalloc.start()
    try:
        chunk_sizes = [
            (len(chunk), chunk.nbytes) for chunk in _canonicalise_batches(iter([batch]))
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(n_rows for n_rows, _ in chunk_sizes) == len(batch)
    assert peak_bytes + max(n_bytes for _, n_bytes in chunk_sizes) < 4 * MB


def test_canonical_json_preserves_row_alignment_across_chunks(spark):
    lengths = [None, 0, 3 * MB, None, None, *[200_000] * 12, 2 * MB, None]
    values = [
        None if length is None else [n, "x" * length]
        for n, length in enumerate(lengths)
    ]
    rows = [
        (n, value and json.dumps(value, indent=1)) for n, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "n int, text string").coalesce(1)
    result = df.select(
        "n", canonical_json("text"), canonical_json(format_string("[ %d ]", "n"))
    )
    assert_same_rows(
        result,
        [(n, value and json.dumps(value), f"[{n}]") for n, value in enumerate(values)],
    )


def test_details_job_canonicalises_all_documents_in_small_batches(heavy, largest_batch):
    expected = [(json.dumps(document, ensure_ascii=False),) for document in DOCUMENTS]
    assert_same_rows(queries.details_job(heavy.spark, heavy.folder), expected)
    assert largest_batch() < 3 * MB


@pytest.mark.parametrize(
    "job",
    [queries.details_job_incremental, queries.details_job_retry, queries.typed_to_json],
)
def test_other_document_jobs_use_small_batches(heavy, largest_batch, job):
    assert job(heavy.spark, heavy.folder).count() == len(DOCUMENTS)
    assert largest_batch() < 3 * MB


@pytest.mark.parametrize("own_size", [None, "128m"])
def test_failed_load_restores_session_batch_size(spark, empty_dir, own_size):
    session = spark.newSession()
    if own_size:
        session.conf.set(ARROW_MAX_BATCH_BYTES_KEY, own_size)
    with pytest.raises(EmptyLoadError):
        queries.details_job(session, empty_dir)
    assert session.conf.get(ARROW_MAX_BATCH_BYTES_KEY, None) == own_size


def test_resumed_refresh_canonicalises_documents_in_small_batches(
    heavy, largest_batch, lake_of, tmp_path
):
    out = Lake(heavy.spark, str(tmp_path / "out"))
    pages_only_lake = Lake(
        heavy.spark,
        lake_of(page_responses=read_table_rows(heavy.folder, "page_responses")).folder,
    )
    with pytest.raises(EmptyLoadError):
        run_resumable_refresh(RecordedCatalog(pages_only_lake), out, "nightly")
    journal = run_resumable_refresh(RecordedCatalog(heavy), out, "nightly")
    assert_same_rows(
        journal, [("listing", 1, 100), ("details", 2, 100), ("typed", 2, 100)]
    )
    assert largest_batch() < 3 * MB


def test_audited_refresh_canonicalises_documents_in_small_batches(heavy, largest_batch):
    audit = queries.refresh_page_audit(heavy.spark, heavy.folder)
    assert_same_rows(
        audit, [(0, "loaded", 60, 0, 60, 0, 0), (60, "loaded", 40, 0, 40, 0, 0)]
    )
    assert largest_batch() < 3 * MB


def test_refresh_overrides_large_session_batch_size(heavy, largest_batch):
    with overridden(heavy.spark, {ARROW_MAX_BATCH_BYTES_KEY: "128m"}):
        typed = queries.catalog_refresh_job(heavy.spark, heavy.folder)
    assert_same_rows(
        typed.select("id", "name"),
        [(document["id"], document["name"]) for document in DOCUMENTS],
    )
    assert largest_batch() < 3 * MB
