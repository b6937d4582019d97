"""Log lines are stored exactly once and in order, and the audit trail of sent mail is immutable."""

import re
from dataclasses import replace
from datetime import date, datetime, time
from hashlib import sha256
from unittest.mock import patch

import pytest

from ledgerpost.plans.evidence import invoice_notices, sent_statement_archive
from ledgerpost.plans.log_history import repeat_sends, run_history
from ledgerpost.plans.log_store import log_folder_ingest, run_day_log
from ledgerpost.sources import LogFolder, Stored
from tests.support import (
    RUN_DATE,
    InputTables,
    account,
    invoice,
    make_log_line,
    make_reply,
    run_sql,
    statement,
    make_file_row,
    values,
)


def parse_expected_lines(data_dir):
    for file in run_sql(data_dir, "FROM log_files").to_pylist():
        if re.fullmatch(r"logs/[^/]+/email_log_[0-9]{8}\.txt", file["path"]):
            *complete_lines, tail = (
                (file["content"] or b"").removeprefix(b"\xef\xbb\xbf").split(b"\n")
            )
            for line_no, line in enumerate(
                [line.removesuffix(b"\r") for line in complete_lines]
                + [tail] * bool(tail),
                1,
            ):
                try:
                    yield file["path"], line_no, line.decode()
                except UnicodeDecodeError:
                    yield file["path"], line_no, line.decode("cp1252", errors="replace")


@pytest.mark.parametrize(
    ("session", "tables"),
    [
        ("spark", "sample_tables"),
        ("spark", "awkward_tables"),
        ("cramped", "awkward_tables"),
        ("spark", "empty_tables"),
    ],
)
def test_log_files_are_split_and_decoded_line_by_line(request, session, tables):
    spark, data_dir = map(request.getfixturevalue, (session, tables))
    assert sorted(log_folder_ingest(spark, data_dir).collect()) == sorted(
        parse_expected_lines(data_dir)
    )


def test_reingesting_appended_or_truncated_files_stores_current_lines_once(
    spark, tmp_path, settings, outputs
):
    (log_dir := tmp_path / "logs/north").mkdir(parents=True)
    appended_file = log_dir / "email_log_20240305.txt"
    truncated_file = log_dir / "email_log_20240405.txt"
    appended_file.write_bytes(b"one\r\nZo\xc3")
    truncated_file.write_bytes(b"a\nb\n")
    (log_dir / "notes.txt").touch()
    (log_dir / "email_log_20240505.txt").symlink_to("nowhere")
    source = LogFolder(str(log_dir.parent))
    assert values(log_folder_ingest(spark, source, settings), "line") == [
        "ZoÃ",
        "a",
        "b",
        "one",
    ]
    appended_file.write_bytes(b"one\r\nZo\xc3\xa9\r\nthree")
    truncated_file.write_bytes(b"a\n")

    for _ in range(2):
        ingested_df = log_folder_ingest(spark, source, settings)
        assert values(ingested_df, "line_no", "line") == [
            (1, "a"),
            (1, "one"),
            (2, "Zoé"),
            (3, "three"),
        ]

    assert len(outputs.log_lines().current) == 2
    assert values(outputs.report("logs_not_loaded").read(), "problem") == [
        "other_name",
        "unreadable",
    ]


def test_new_run_appends_to_day_log_and_rerun_is_idempotent(
    spark, office, tables, settings, outputs
):
    tables.add(
        send_replies=[
            make_reply(2, "9", 503, minute=1) | {"error": "Down\nfor now"},
            make_reply(1, "10", minute=2),
        ]
    )
    south_settings = replace(settings, office="south")
    for _ in range(2):
        first_run_rows = sorted(run_day_log(spark, office, south_settings).collect())
    tables.add(send_replies=[make_reply(3, "9", minute=40)])

    second_run_df = run_day_log(spark, office, south_settings, start_time=time(8, 30))

    assert {row.log_file for row in first_run_rows} == {
        "logs/south/email_log_20250505.txt"
    }
    assert [row.line.removeprefix("2025-05-05 ") for row in first_run_rows] == [
        "06:00:00,000 - INFO - Mail service initialized successfully",
        "06:00:00,000 - INFO - Successfully retrieved customer data from database",
        "06:00:00,000 - WARNING - PDF not found for cu_id 2: invoices/os_2.pdf",
        "08:01:00,000 - INFO - Attached PDF: invoices/os_9.pdf",
        "08:01:00,000 - ERROR - Failed to send email to ann@mail.example for cu_id 9: Down",
        "for now",
        "08:02:00,000 - INFO - Attached PDF: invoices/os_10.pdf",
        "08:02:00,000 - INFO - Email sent to ann@mail.example for cu_id 10",
    ]
    assert [row.line_no for row in first_run_rows] + values(
        second_run_df, "line_no"
    ) == list(range(1, 14))
    stored_logs = Stored(outputs.log_lines().folder)
    assert values(run_history(spark, stored_logs), "start_line", "sent", "failed") == [
        (1, 1, 1),
        (9, 1, 0),
    ]
    assert repeat_sends(spark, stored_logs).isEmpty()


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_repeat_sends_deduplicates_records_and_handles_malformed_lines(
    request, session, tables
):
    # All log lines here, including the malformed ones, are synthetic.
    def make_sent_line(log_file, line_no, cu_id, day, email="a"):
        message = f"Email sent to {email} for cu_id {cu_id}"
        return make_log_line(
            line_no, message, log_file=log_file, time=f"2024-03-{day} 08:00"
        )

    lines = [
        make_sent_line("x", 1, "1", 12),
        make_sent_line("x", 2, "1", 12),
        make_sent_line("y", 1, "1", 15),
        make_sent_line("y", 2, "1", 11),
    ]
    lines += [
        make_sent_line(None, 1, "1", 13),
        make_sent_line("x", None, "1", 13),
        make_sent_line("x", 3, "1", 13, "A"),
        make_sent_line("x", 4, " 1", 13),
    ]
    lines += [
        make_sent_line(None, None, "no file", 11),
        make_sent_line(None, 2, "no file", 12),
    ]
    lines += [
        make_sent_line("x", 5, "one place", 11),
        make_sent_line("x", 5, "one place", 12),
    ]
    lines += [
        make_sent_line("x", 6, "", 11, ""),
        make_sent_line("y", 6, "", 11, ""),
        make_sent_line("x", 7, "once", 11),
        make_sent_line("x", 8, "once", 32),
    ]
    lines += [
        {"log_file": "x", "line_no": 9, "line": None},
        {"log_file": "x", "line_no": 10, "line": ""},
    ]

    repeats_df = repeat_sends(
        request.getfixturevalue(session), tables.add(mail_log=lines * 2)
    )

    actual = values(
        repeats_df, "account", "email", "sends", "log_files", "first_at", "last_at"
    )
    assert [
        (*fields, first_at.day, last_at.day) for *fields, first_at, last_at in actual
    ] == [
        ("", "", 2, 2, 11, 11),
        ("1", "a", 6, 2, 11, 15),
        ("no file", "a", 2, 0, 11, 12),
        ("one place", "a", 2, 1, 11, 12),
    ]


def test_repeat_sends_reads_log_folder_once(spark, tmp_path):
    # The log line is synthetic.
    line = make_log_line(1, "Email sent to a for cu_id 1")["line"]
    (tmp_path / "email_log_20240305.txt").write_text(f"{line}\n{line}\n")
    with patch.object(
        LogFolder, "read", autospec=True, side_effect=LogFolder.read
    ) as mock_read:
        assert values(
            repeat_sends(spark, LogFolder(str(tmp_path))), "sends", "log_files"
        ) == [(2, 1)]
    assert mock_read.call_count == 1


def test_archive_preserves_sent_statements_when_source_files_are_regenerated(
    spark, tmp_path, settings, outputs
):
    replies = [
        make_reply(1, "1"),
        make_reply(2, "1", email="bo@mail.example"),
        make_reply(3, "2"),
        make_reply(4, "3"),
    ]
    replies += [make_reply(5, "1", email="trial@acme.example"), make_reply(6, "4", 550)]
    sent_statement = statement(1, b"May") | {
        "modification_time": replies[0]["replied_at"]
    }
    may_dir = InputTables(tmp_path / "may").add(
        send_replies=replies, statement_files=[sent_statement, statement(2, None)]
    )
    regenerated = [
        make_file_row(f"invoices/os_{number}.pdf", b"June", day=31) for number in (1, 3)
    ]
    june_dir = InputTables(tmp_path / "june").add(
        send_replies=replies, statement_files=[*regenerated, statement(2, b"")]
    )
    statuses = values(
        sent_statement_archive(spark, may_dir, settings), "account", "status"
    )
    assert statuses == [
        ("1", "archived"),
        ("1", "archived"),
        ("2", "unreadable"),
        ("3", "missing"),
    ]

    index_df = sent_statement_archive(spark, june_dir, settings)

    assert values(index_df, "account", "status", "bytes", "sha256") == [
        *[("1", "archived", 3, sha256(b"May").hexdigest())] * 2,
        ("2", "archived", 0, sha256(b"").hexdigest()),
        ("3", "overwritten", None, None),
    ]
    archived_df = outputs.journal("archived_statements").read_day(
        "content binary", RUN_DATE
    )
    assert values(archived_df, "content") == [b"", b"May"]


def test_invoice_notices_count_only_sends_after_invoice_date_to_account_addresses(
    spark, tables
):
    march, april, may = (datetime(2025, month, 5, 8) for month in (3, 4, 5))
    invoice_dates = [datetime(2025, 1, 1), april, april.replace(minute=9), may, None]
    invoices = [
        invoice(" 7", inv_id=inv_id, inv_date=inv_date)
        for inv_id, inv_date in enumerate(invoice_dates)
    ]
    april_replies = [
        make_reply(minute, "7", minute=minute, run_date=date(2025, 4, 5))
        for minute in (0, 9)
    ]
    data_dir = tables.add(
        accounts=[account(" 7"), account("7", "bo@mail.example")],
        inv_head=[*invoices, invoice("7", inv_id=9)],
        mail_log=[
            make_log_line(
                1, "Email sent to ann@mail.example for cu_id 7", time="2025-03-05 08:00"
            )
        ],
        send_replies=[*april_replies, make_reply(3, "7")],
    )
    assert values(
        invoice_notices(spark, data_dir),
        "inv_id",
        "notice_months",
        "first_notice_at",
        "last_notice_at",
    ) == [
        (0, 3, march, may),
        (1, 2, april.replace(minute=9), may),
        (2, 1, may, may),
        *((inv_id, 0, None, None) for inv_id in (3, 4, 9)),
    ]
