"""Tests that stored tables, journals and staged tables stay consistent when a job is interrupted."""

from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerpost.filesystem import ScratchFolder
from ledgerpost.sinks.journal import Journal
from ledgerpost.sinks.tables import GroupedTable, KeyedTable, Table
from ledgerpost.workspace import scratch_scope, get_shared_folder, stage
from tests.support import RUN_DATE, make_df, values


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table_dir = str(tmp_path / "odd [name]")
    Table(spark, table_dir).replace(spark.range(2))
    with pytest.raises(PySparkException):
        Table(spark, table_dir).replace(
            spark.range(9).where("assert_true(id < 8) IS NULL")
        )
    assert values(Table(spark, table_dir).read(), "id") == [0, 1]


def test_replace_retains_old_versions_and_rejects_concurrent_writer(spark, tmp_path):
    previous_df = Table(spark, str(tmp_path)).replace(spark.range(1))
    table = Table(spark, str(tmp_path))
    concurrent_writer = Table(spark, str(tmp_path))
    assert table.replace(spark.range(2)).count() == 2 and previous_df.count() == 1
    assert table.unused_folders() == [f"{tmp_path}/00000001-whole"]
    with pytest.raises(PySparkException, match="already exists"):
        concurrent_writer.replace(spark.range(3))


def test_upsert_keeps_latest_value_per_key_and_ignores_replayed_batches(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["key"])

    monkeypatch.setattr(KeyedTable, "most_upserts", 2)
    batches = [
        {1: 1, 2: 2, 3: 3, 4: None},
        {1: 10, None: 5},
        {1: None, 2: None},
        {None: 6},
        {2: 20},
    ]
    expected, subfolder_counts = {}, []
    for batch_id, updates in enumerate(batches):
        for rows in (updates, {3: -1}):
            open_table().upsert(
                make_df(spark, "key int, value int", rows.items()),
                F.col("value").isNull(),
                batch_id,
            )
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if value is not None
        }
        stored_rows = values(open_table().read(), "key", "value")
        assert dict(stored_rows) == expected and len(stored_rows) == len(expected)
        lookup_result = dict(
            values(
                open_table().read(
                    only=make_df(spark, "key int", [(1,), (3,), (None,)])
                ),
                "key",
                "value",
            )
        )
        assert lookup_result == {
            key: expected[key] for key in (1, 3, None) if key in expected
        }
        subfolder_counts.append(len(open_table().current))
    assert subfolder_counts == [1, 2, 3, 1, 2]
    with pytest.raises(FileNotFoundError, match="as a whole"):
        Table(spark, str(tmp_path)).read()


def test_small_batches_never_rewrite_a_large_table(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"]).replace(
        spark.range(100_000).withColumn("value", F.xxhash64("id"))
    )
    expected = {}
    for batch_id in range(30):
        updates = {batch_id % 7: batch_id, 7 + batch_id: None}
        updates_df = make_df(spark, "id long, value long", updates.items()).coalesce(1)
        KeyedTable(spark, str(tmp_path), ["id"]).upsert(
            updates_df, F.col("value").isNull(), batch_id
        )
        expected |= updates

    table = KeyedTable(spark, str(tmp_path), ["id"])
    assert (
        [path.name for path in tmp_path.glob("*whole*")]
        == table.current[:1]
        == ["00000001-whole"]
    )
    assert len(table.current) <= 1 + KeyedTable.most_upserts and table.last_batch == 29
    assert values(table.read().where("id < 37"), "id", "value") == [
        (key, expected[key]) for key in range(7)
    ]
    assert table.read().count() == 100_000 - 30


def test_replace_groups_with_empty_input_clears_group(spark, tmp_path):
    df = make_df(spark, "p_grp_code string, id int", [("a", 1), ("b", 2), ("", 3)])
    table = GroupedTable(spark, str(tmp_path), df.schema)
    assert table.read().isEmpty()
    table.replace_groups(df, ["a", "b", ""], partition_by=["id"])
    table.replace_groups(df.limit(0), ["a"], partition_by=["id"])
    assert values(GroupedTable(spark, str(tmp_path), df.schema).read(), "id") == [2, 3]


def test_journal_finds_unseen_rows_across_date_partitions(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"), ["id"])
    schema = "id int, run_date date"
    journal.append(make_df(spark, schema, [(1, RUN_DATE), (2, None)]))
    incoming_df = make_df(
        spark, schema, [(1, RUN_DATE), (2, None), (3, None), (4, date(2025, 5, 6))]
    )
    assert values(journal.unseen(incoming_df), "id") == [3, 4]


def test_append_does_not_commit_leftover_files_from_killed_write(spark, tmp_path):
    leftover_task_dir = (
        tmp_path / f"run_date={RUN_DATE}/_temporary/0/task_202505050800_0001_m_000000"
    )
    leftover_task_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [0]}), leftover_task_dir / "part-00000.parquet")
    journal = Journal(spark, str(tmp_path), ["id"])

    journal.append_day(journal.unseen(spark.range(2), RUN_DATE), RUN_DATE)

    assert values(journal.read_day("id bigint", RUN_DATE), "id") == [0, 1]


def test_staged_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        staged = stage(make_df(spark, "text string", [("x" * 1000,), (None,)]))
        staged_file = Path(staged.rows.inputFiles()[0].removeprefix("file://"))
        assert staged.count == 2 and staged.bytes_in_memory > 1000
        assert (
            staged_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and staged_file.exists()
        )
    assert not staged_file.parent.exists()


def test_stage_counts_zero_rows_for_scan_with_no_tasks(spark, tmp_path):
    assert (
        stage(Journal(spark, str(tmp_path / "absent"), ["id"]).read("id bigint")).count
        == 0
    )


def test_scratch_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ScratchFolder(spark, str(tmp_path))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
