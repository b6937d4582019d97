"""Tests that statement runs produce the expected message content and can be rerun or restarted at any point."""

import base64
import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerpost.errors import SourceError
from ledgerpost.plans import follow_up, mailing
from ledgerpost.plans.log_history import run_history
from ledgerpost.plans.scheduled import scheduled_run
from ledgerpost.schemas import MESSAGE_SCHEMA
from ledgerpost.sources import Stored, read_table
from tests.support import (
    account,
    make_change,
    invoice,
    make_reply,
    run_sql,
    statement,
    values,
)


def contents_by_account(source_dir):
    rows = run_sql(
        source_dir,
        "SELECT path, content FROM statement_files WHERE path LIKE 'invoices/os%.pdf'",
    ).to_pylist()
    return {
        row["path"].removeprefix("invoices/os_").removesuffix(".pdf"): row["content"]
        for row in rows
    }


def decode_raw_envelope(envelope):
    (encoded_message,) = json.loads(envelope).values()
    return base64.b64decode(encoded_message, altchars="-_", validate=True).decode(
        "ascii"
    )


def test_bundles_attach_each_file_once(cramped, office, tables, settings, outputs):
    tables.add(accounts=[account(" 9", " ANN@mail.example")])
    for _ in range(2):
        bundles_df = mailing.recipient_bundles(cramped, office, settings, per_mail=2)

    assert values(bundles_df, "bundle_no", "accounts", "attachments") == [
        (1, ["9", "9"], 1),
        (2, ["10"], 1),
    ]
    messages = [
        json.loads(payload)
        for _, payload in values(outputs.messages("bundles"), "account", "payload")
    ]
    attachments = [
        [
            (file["filename"], base64.b64decode(file["content"]))
            for file in message["attachments"]
        ]
        for message in messages
    ]
    assert attachments == [
        [("Statement_10.pdf", b"")],
        [("Statement_9.pdf", statement(9)["content"])],
    ]


def test_reminders_are_queued_once_in_reminder_date_partition(
    spark, tables, settings, outputs
):
    source_dir = tables.add(
        accounts=[account("1"), account("2")],
        inv_head=[invoice("1", inv_id=1), invoice("2", inv_id=2)],
        inv_changes=[
            make_change(1, "U", 1, "1", "10", "4", day=19),
            make_change(2, "U", 2, "2", "10", "10", day=19),
        ],
        send_replies=[make_reply(1, "1"), make_reply(2, "2")],
    )
    for _ in range(2):
        follow_up.reminder_run(spark, source_dir, settings)
    (payload,) = values(
        outputs.outbox("reminders").journal.read_day(MESSAGE_SCHEMA, date(2025, 5, 20)),
        "payload",
    )
    assert json.loads(payload)["subject"] == "Reminder: $6.00 is still due"


def test_scheduled_run_writes_transcript_of_latest_attempt(
    spark, office, settings, outputs
):
    transcript_path = Path(outputs.folder, "transcript.txt")
    with pytest.raises(SourceError):
        scheduled_run(spark, {"*": office, "inv_head": f"{office}/nowhere"}, settings)
    assert "Error: Cannot read inv_head" in transcript_path.read_text()
    assert (
        values(outputs.day_log().read(), "level") == ["ERROR", "INFO"]
        and outputs.messages("raw").isEmpty()
    )

    totals_df = scheduled_run(spark, office, settings)

    assert ("ready", 2, Decimal(20)) in values(
        totals_df, "status", "accounts", "balance_total"
    )
    assert (
        "ready: 2 accounts" in transcript_path.read_text()
        and "Error" not in transcript_path.read_text()
    )
    assert (
        outputs.messages("raw").count() == 2 and outputs.day_log().read().count() == 9
    )
    runs_df = run_history(spark, Stored(outputs.log_lines().folder))
    assert values(runs_df, "start_line", "missing", "outcome") == [
        (1, 0, "source_error"),
        (3, 1, "finished"),
    ]
