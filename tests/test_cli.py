"""The CLI reads settings from arguments or environment variables and reports failure through its exit code."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from ledgerpost.cli import main
from ledgerpost.jobs import JOBS
from ledgerpost.schemas import MESSAGE_SCHEMA
from tests.support import account, values


@pytest.fixture(autouse=True)
def environment(spark, monkeypatch, settings):
    monkeypatch.setattr("ledgerpost.cli.build_session", lambda _master: spark)
    monkeypatch.setenv("LEDGERPOST_OUT_DIR", settings.out_dir)
    monkeypatch.setenv("LEDGERPOST_SENDER", "environment@acme.example")
    monkeypatch.setenv("LEDGERPOST_REPLY_TO", "replies@acme.example")
    monkeypatch.setenv("LEDGERPOST_FIRM", "Acme")
    monkeypatch.setenv("LEDGERPOST_GROUP_CODE", "ECRE")


def test_scheduled_run_defaults_to_today_and_arguments_override_environment(
    office, outputs, monkeypatch, capsys
):
    monkeypatch.setenv("LEDGERPOST_TABLES", office)
    run_date = date.today()
    assert (
        main(["scheduled_run", "--sender", "argument@acme.example", "--form", "mime"])
        == 0
    )
    queued_df = outputs.outbox("mime").journal.read_day(MESSAGE_SCHEMA, run_date)
    assert values(queued_df, "sender") == ["argument@acme.example"] * 2
    assert "ready" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["scheduled_run", "--sender", ""], "LEDGERPOST_SENDER"),
        (["reminder_run", "--firm", ""], "LEDGERPOST_FIRM"),
        (["recipient_bundles", "--group-code", ""], "LEDGERPOST_GROUP_CODE"),
        (["bill_and_send"], "--smtp-host"),
        (["scheduled_run", "--out-dir", ""], "LEDGERPOST_OUT_DIR"),
        (["scheduled_run", "--sender", "nobody"], "must be a mail address"),
        (["scheduled_run", "--form", "fax"], "raw, mime, json"),
    ],
)
def test_invalid_settings_fail_before_writing_results(
    settings, capsys, arguments, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err
    assert all("transcript" in path.name for path in Path(settings.out_dir).glob("*"))


@pytest.mark.parametrize("mistake", [["--sender", ""], ["--run-date", "soon"]])
def test_startup_failure_overwrites_previous_transcript(settings, mistake):
    transcript = Path(settings.out_dir, "transcript.txt")
    transcript.parent.mkdir()
    transcript.write_text("Finished\n")
    with pytest.raises(SystemExit):
        main(["scheduled_run", *mistake])
    assert "Finished" not in transcript.read_text()
    assert (
        "Error: scheduled_run did not start" in transcript.read_text()
        and mistake[0] in transcript.read_text()
    )


def test_database_read_error_fails_run_without_leaking_password(
    office, outputs, monkeypatch, capsys
):
    # Dummy password used only in this test.
    monkeypatch.setenv("LEDGERPOST_DB_PASSWORD", "made-up-pw")
    db_args = [
        "--db-url",
        "jdbc:derby:memory:made-up-pw",
        "--db-user",
        "ann",
        "--db-tables",
        "inv_head=A.B",
    ]

    assert main(["scheduled_run", "--tables", office, *db_args]) == 1

    (logged_error,) = values(outputs.day_log().read().where("level = 'ERROR'"), "line")
    error_outputs = [
        capsys.readouterr().err,
        Path(outputs.folder, "transcript.txt").read_text(),
        logged_error,
    ]
    assert all(
        "Cannot read inv_head" in text and "made-up-pw" not in text
        for text in error_outputs
    )
    assert not Path(outputs.folder, "outbox").exists()


def test_help_lists_every_job():
    command = [sys.executable, "-m", "ledgerpost", "--help"]
    help_text = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    ).stdout
    assert all(name in help_text for name in JOBS)
