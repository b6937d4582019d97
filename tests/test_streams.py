"""Tests that streams match their SQL definitions regardless of micro-batch boundaries or restarts between steps."""

import os
import threading
import time
from contextlib import suppress
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from ledgerpost.definitions import load_sql_definition
from ledgerpost.jobs import JOBS
from ledgerpost.session import configured
from ledgerpost.sinks.journal import Journal
from ledgerpost.sinks.tables import KeyedTable
from ledgerpost.sources import Parquet, StatementFolder, read_table
from ledgerpost.streaming.arrivals import stream_statement_arrivals
from ledgerpost.streaming.live_ledger import stream_account_balances
from ledgerpost.streaming.monitors import stream_delivery_state
from tests.awkward import generate_edge_case_rows
from tests.conftest import CHECKPOINT_MANAGER_KEY, CHECKPOINT_MANAGER_PACKAGE
from tests.support import (
    RUN_DATE,
    account,
    assert_same_rows,
    invoice,
    make_reply,
    run_sql,
    stopped_at,
    values,
)

# Each stream's input table and the write after which it is interrupted: in the second batch, before its checkpoint.
STREAM_CASES = [
    ("stream_account_balances", "inv_head", KeyedTable, "upsert", 2),
    ("stream_ledger_changes", "inv_changes", KeyedTable, "upsert", 3),
    ("stream_ledger_changes", "inv_changes", KeyedTable, "upsert", 4),
    ("stream_statement_arrivals", "statement_files", Journal, "append_day", 4),
    ("stream_delivery_state", "send_replies", KeyedTable, "upsert", 2),
    ("stream_failure_alerts", "send_replies", KeyedTable, "upsert", 2),
    ("stream_log_monitor", "mail_log", KeyedTable, "upsert", 3),
]


@pytest.mark.parametrize(("name", "streamed", "sink", "write", "writes"), STREAM_CASES)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, tables, settings, name, streamed, sink, write, writes
):
    table_rows = generate_edge_case_rows(seed=2)
    stream_rows = table_rows.pop(streamed)
    source_dir = tables.add(**table_rows)
    for batch_index in range(2):
        tables.add(**{streamed: stream_rows[batch_index::3]})

    cluster_checkpoint_manager = (
        f"{CHECKPOINT_MANAGER_PACKAGE}.FileContextBasedCheckpointFileManager"
    )
    with configured(
        spark,
        {
            "spark.ledgerpost.batchBytes": "1",
            CHECKPOINT_MANAGER_KEY: cluster_checkpoint_manager,
        },
    ):
        with stopped_at(sink, write, after=writes):
            JOBS[name](spark, source_dir, settings)
        tables.add(**{streamed: stream_rows[2::3]})
        state_df = JOBS[name](spark, source_dir, settings)

    assert_same_rows(state_df.toArrow(), run_sql(source_dir, load_sql_definition(name)))


def test_unreadable_and_unmatched_files_are_reported(spark, office, settings, outputs):
    stream_statement_arrivals(spark, office, settings)
    unused_df = outputs.journal("unused_arrivals").read_day(
        "path string, problem string", RUN_DATE
    )
    assert values(unused_df, "path", "problem") == [
        ("invoices/os_3.pdf", "unreadable"),
        ("invoices/os_5.pdf", "unmatched"),
    ]


def test_stream_cleans_up_staged_batch_data(spark, office, settings):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "ledgerpost/scratch")
    initial_paths = set(scratch_dir.glob("*"))
    assert stream_account_balances(spark, office, settings).count() == 5
    assert set(scratch_dir.glob("*")) == initial_paths


def test_accounts_are_read_once_across_micro_batches(spark, tables, settings, tmp_path):
    def record_reads(batches):
        for batch in batches:
            (tmp_path / f"read-{uuid4().hex}").touch()
            yield batch

    accounts_df = read_table(spark, tables.add(accounts=[account("7")]), "accounts")
    for _ in range(3):
        tables.add(inv_head=[invoice("7")])
    source = {
        "*": tables.path,
        "accounts": accounts_df.mapInArrow(record_reads, accounts_df.schema),
    }
    with configured(spark, {"spark.ledgerpost.batchBytes": "1"}):
        assert values(
            stream_account_balances(spark, source, settings), "balance_due"
        ) == [30]
    assert len(list(tmp_path.glob("read-*"))) == 1


def test_stream_starts_with_empty_source_directory(spark, tmp_path, settings):
    (tmp_path / "landing").mkdir()
    assert stream_delivery_state(
        spark, Parquet(str(tmp_path / "landing")), settings
    ).isEmpty()


def test_stream_in_follow_mode_processes_input_until_stopped(
    spark, tables, settings, outputs
):
    def run_stream():
        with suppress(StreamingQueryException):
            stream_delivery_state(
                spark, tables.path, replace(settings, follow_every="200 milliseconds")
            )

    def wait_for_statuses(statuses):
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline:
            table = outputs.keyed_table("delivery_state", "run_date", "cu_id", "email")
            if table.exists and values(table.read(), "status") == statuses:
                return
            time.sleep(0.2)
        pytest.fail(f"The stored statuses never became {statuses}")

    stream_thread = threading.Thread(target=run_stream, daemon=True)
    tables.add(send_replies=[make_reply(1, "7", 503)])
    stream_thread.start()
    try:
        wait_for_statuses(["failed"])
        tables.add(send_replies=[make_reply(2, "7")])
        wait_for_statuses(["sent"])
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join(60)
    assert not stream_thread.is_alive()


def test_every_file_in_statement_folder_is_queued_or_reported(
    spark, office, tmp_path, settings, outputs
):
    landing_dir = tmp_path / "print room"
    source = {"*": office, "statement_files": StatementFolder(str(landing_dir))}
    assert stream_statement_arrivals(spark, source, settings).isEmpty()
    (landing_dir / "os_2.pdf").write_bytes(b"%PDF-")
    (landing_dir / "os_9.pdf").touch()
    (landing_dir / "_stray.pdf").write_bytes(b"%PDF-")
    (landing_dir / "os_3.pdf").symlink_to(tmp_path / "printed later.pdf")

    queued_df = stream_statement_arrivals(spark, source, settings)

    assert values(queued_df, "account", "attachment") == [("2", "JVBERi0="), ("9", "")]
    unused_df = outputs.journal("unused_arrivals").read_day(
        "path string, problem string", RUN_DATE
    )
    assert values(unused_df, "path", "problem") == [
        ("invoices/_stray.pdf", "unmatched"),
        ("invoices/os_3.pdf", "unreadable"),
    ]
    (tmp_path / "printed later.pdf").write_bytes(b"%PDF-")
    with stopped_at(Journal, "append_day"):
        stream_statement_arrivals(spark, source, settings)
    assert values(stream_statement_arrivals(spark, source, settings), "account") == [
        "2",
        "3",
        "9",
    ]


def test_late_file_with_old_modification_time_is_processed(spark, tables, settings):
    stream_delivery_state(
        spark, tables.add(send_replies=[make_reply(1, "7")]), settings
    )
    source_dir = tables.add(send_replies=[make_reply(2, "8")])
    os.utime(max(Path(source_dir, "send_replies.parquet").iterdir()), (1e9, 1e9))
    assert values(stream_delivery_state(spark, source_dir, settings), "cu_id") == [
        "7",
        "8",
    ]
