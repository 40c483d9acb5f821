from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import assert_true, col, lit

from bestiary.schemas import LONG, STRING, struct
from bestiary.sources.files import Folder
from bestiary.sources.scratch import (
    CHECKPOINT_DIR,
    create_scratch_folder,
    get_checkpoint_dir,
    staged,
)
from bestiary.sources.tables import EmptyLoadError, SchemaMismatchError, open_table


@pytest.fixture(params=["parquet", "orc"])
def table(request, spark, tmp_path):
    new_table = open_table(spark, str(tmp_path / "table"), request.param)
    assert not new_table.exists()
    assert new_table.overwrite(spark.range(3)) == 3
    return new_table


def read_verified_ids(table):
    """Return the sorted ids, asserting that the library, Spark and PyArrow readers agree."""
    ids = sorted(row.id for row in table.read().collect())
    assert (
        sorted(
            row.id for row in table.spark.read.load(table.path, table.format).collect()
        )
        == ids
    )
    assert (
        sorted(ds.dataset(table.path, format=table.format).to_table()["id"].to_pylist())
        == ids
    )
    return ids


@pytest.fixture
def stop_at_rename(monkeypatch):
    """Make the nth rename fail to simulate the job being killed at that point."""

    def inject_failure(rename_no):
        original_move_to = Folder.move_to
        counter = count(1)

        def move_or_fail(folder, target):
            if next(counter) == rename_no:
                raise OSError("made-up stop")
            original_move_to(folder, target)

        monkeypatch.setattr(Folder, "move_to", move_or_fail)
        return pytest.raises(OSError, match="made-up stop")

    return inject_failure


def test_overwrite_replaces_all_rows_when_reading_from_same_table(table):
    assert (
        table.overwrite(table.read().filter("id > 0").selectExpr("id * 10 AS id")) == 2
    )
    assert read_verified_ids(table) == [10, 20]


def test_empty_load_is_rejected_unless_allowed(spark, table):
    with pytest.raises(EmptyLoadError):
        table.overwrite(spark.range(0))
    assert read_verified_ids(table) == [0, 1, 2]
    assert table.overwrite(spark.range(0), allow_empty=True) == 0
    assert read_verified_ids(table) == []


@pytest.mark.parametrize(
    "columns", [["id AS other"], ["string(id) AS id"], ["id", "1 AS extra"]]
)
def test_schema_mismatch_is_rejected_unless_allowed(spark, table, columns):
    mismatched_df = spark.range(1).selectExpr(*columns)
    with pytest.raises(SchemaMismatchError):
        table.overwrite(mismatched_df)
    with pytest.raises(SchemaMismatchError):
        table.append(mismatched_df)
    assert read_verified_ids(table) == [0, 1, 2]
    table.overwrite(mismatched_df, allow_new_schema=True)
    assert table.read().dtypes == mismatched_df.dtypes


def test_failed_write_raises_and_leaves_no_orphan_files(spark, table):
    paths_before = sorted(Path(table.path).parent.rglob("*"))
    failing_df = spark.range(8, numPartitions=1).filter(
        assert_true(col("id") < 7).isNull()
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert read_verified_ids(table) == [0, 1, 2]
    assert sorted(Path(table.path).parent.rglob("*")) == paths_before


@pytest.mark.parametrize(("rename", "left"), [(1, [0, 1, 2]), (2, [0, 1, 2]), (3, [7])])
def test_overwrite_is_atomic_when_swap_is_interrupted(
    spark, table, stop_at_rename, rename, left
):
    with stop_at_rename(rename):
        table.overwrite(spark.range(7, 8))
    assert read_verified_ids(table) == left
    table.overwrite(spark.range(8, 9))
    assert read_verified_ids(table) == [8]


@pytest.mark.parametrize("rename", [1, 2, 3])
def test_replay_completes_interrupted_batch(spark, table, stop_at_rename, rename):
    with stop_at_rename(rename):
        table.append(spark.range(3, 5, numPartitions=2), batch_id=0)
    table.append(spark.range(3, 5), batch_id=0)
    assert read_verified_ids(table) == [0, 1, 2, 3, 4]


def test_append_is_idempotent_per_batch_id(spark, table):
    assert [
        table.append(spark.range(5, 6), batch_id=batch_id) for batch_id in (0, 0, 1)
    ] == [1, 0, 1]
    assert read_verified_ids(table) == [0, 1, 2, 5, 5]


def test_compaction_preserves_rows_metadata_columns_and_committed_batch_ids(
    spark, table
):
    batch_df = spark.range(3, 4).withColumn("_note", lit("late"))
    table.append(batch_df, batch_id=0)
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert table.append(batch_df, batch_id=0) == 0
    assert sorted(map(tuple, table.read().collect())) == [
        (0, None),
        (1, None),
        (2, None),
        (3, "late"),
    ]


def test_dictionary_encoding_is_disabled_for_document_column(spark, tmp_path):
    duplicates_df = spark.range(1000, numPartitions=1).select(
        lit('{"id": 1}').alias("data"), lit("a").alias("name")
    )
    open_table(spark, str(tmp_path / "copies")).overwrite(duplicates_df)
    (part_file,) = tmp_path.rglob("part-*.parquet")
    row_group = pq.read_metadata(part_file).row_group(0)
    assert [row_group.column(index).has_dictionary_page for index in range(2)] == [
        False,
        True,
    ]


def test_externally_written_files_are_readable_and_archived_on_overwrite(
    spark, tmp_path
):
    path = str(tmp_path / "plain")
    spark.range(2).write.parquet(path)
    table = open_table(spark, path)
    table.append(spark.range(2, 3).withColumn("_note", lit("new")))
    assert sorted(map(tuple, table.read(struct(id=LONG, _note=STRING)).collect())) == [
        (0, None),
        (1, None),
        (2, "new"),
    ]
    table.overwrite(spark.range(9, 10), allow_new_schema=True)
    assert read_verified_ids(table) == [9]
    (archive_path,) = tmp_path.glob("_plain/replaced/*")
    assert spark.read.parquet(str(archive_path)).count() == 3


def test_replace_partitions_overwrites_or_clears_only_selected_partitions(
    spark, tmp_path
):
    table = open_table(spark, str(tmp_path / "parted"))
    table.replace_partitions(
        spark.range(6).selectExpr("id", "int(id % 3) AS part"), "part", {0, 1, 2}
    )
    table.replace_partitions(table.read().filter("id = 3"), "part", {0, 1})
    assert read_verified_ids(table) == [2, 3, 5]


def test_delta_table_delegates_transactions_to_delta(spark, tmp_path, monkeypatch):
    calls, df = [], spark.range(2)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda _, *args, **options: calls.append((*args, options)),
    )
    monkeypatch.setattr(
        DataFrameReader, "load", lambda _, *args: calls.append(args) or df
    )
    table = open_table(spark, str(tmp_path / "delta"), "delta")
    with pytest.raises(EmptyLoadError):
        table.overwrite(df.filter("id < 0"))
    assert (table.overwrite(df), table.append(df, batch_id=7)) == (2, 2)
    table.replace_partitions(df, "id", {1, 0})
    assert table.read(struct(id=LONG, _note=STRING)).columns == ["id", "_note"]
    assert calls == [
        (table.path, "delta", "overwrite", {"overwriteSchema": True}),
        (
            table.path,
            "delta",
            "append",
            {"mergeSchema": True, "txnAppId": table.path, "txnVersion": 7},
        ),
        (
            table.path,
            "delta",
            "overwrite",
            {"partitionBy": "id", "replaceWhere": "id IN (0, 1)"},
        ),
        (table.path, "delta"),
    ]


def test_side_table_is_isolated_from_parent_table(spark, table):
    table.side_table("notes").append(spark.range(7, 8))
    assert (read_verified_ids(table), read_verified_ids(table.side_table("notes"))) == (
        [0, 1, 2],
        [7],
    )


def test_single_file_table_is_read_only(lake_of):
    table = lake_of(raw_details=[{"data": "{}"}]).table("raw_details")
    with pytest.raises(NotADirectoryError):
        table.append(table.read())
    assert table.read().count() == 1


def test_reading_a_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_table(spark, str(tmp_path / "missing")).read()


def test_scratch_folder_is_under_checkpoint_dir_and_staging_cleans_up(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    assert Path(create_scratch_folder(spark, "trial").path).parent == checkpoint_dir
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3 and list(checkpoint_dir.glob("staged-*"))
    assert not list(checkpoint_dir.glob("staged-*"))


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
