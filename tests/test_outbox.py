"""Tests for outbox auditing and dispatch to a mail service. No test opens a network connection."""

import http.client
import smtplib
from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from ledgerpost.errors import TransportError
from ledgerpost.plans.deliveries import delivery_outcomes
from ledgerpost.plans.log_history import run_history, sends_in_doubt
from ledgerpost.plans.outbox import outbox_audit, outbox_dispatch
from ledgerpost.plans.scheduled import bill_and_send
from ledgerpost.sinks.transports import SendResult, HttpService, Message, SmtpRelay
from ledgerpost.sources import Stored
from tests.mail_service import SECRET, RecordingService, make_customers
from tests.support import values

MESSAGE = Message(
    "id1",
    "billing@acme.example",
    "ann@mail.example; bo@mail.example",
    "Subject: Hello\n\nText",
)
SEVEN_NAMES = [f"n{number}" for number in range(7)]


def test_bill_and_send_reports_all_outcomes_without_resending(
    spark, office, tables, settings, outputs, tmp_path
):
    tables.add(**make_customers("refused"))
    service = RecordingService(tmp_path)
    for _ in range(2):
        results_df = bill_and_send(spark, office, service, settings)

    assert values(results_df, "account", "status", "status_code", "error") == [
        ("10", "sent", 202, None),
        ("2", "missing", None, None),
        ("3", "unsendable", None, None),
        ("4", "unsendable", None, None),
        ("9", "sent", 202, None),
        ("refused", "failed", 550, "No such user"),
    ]
    assert service.mailed() == ["ann", "ann", "refused"]
    transcript = Path(outputs.folder, "transcript.txt").read_text()
    assert (
        "failed: account refused, refused@mail.example: No such user" in transcript
        and transcript.endswith("Finished\n")
    )
    log_source = Stored(outputs.log_lines().folder)
    runs = values(
        run_history(spark, log_source),
        "start_line",
        "sent",
        "failed",
        "missing",
        "outcome",
    )
    assert (
        runs == [(1, 2, 1, 1, "finished"), (10, 0, 0, 1, "finished")]
        and sends_in_doubt(spark, log_source).isEmpty()
    )


def test_dispatch_logs_when_outbox_is_empty(spark, settings, tmp_path, caplog):
    assert outbox_dispatch(
        spark, RecordingService(tmp_path), settings, outbox="mistyped"
    ).isEmpty()
    assert "The outbox mistyped holds no messages for 2025-05-05" in caplog.text


@pytest.fixture
def relay(monkeypatch):
    monkeypatch.setattr(smtplib, "SMTP", MagicMock())
    smtplib.SMTP.return_value.__exit__.return_value = False
    return smtplib.SMTP.return_value.__enter__.return_value


def test_failed_login_aborts_dispatch_and_redacts_password(spark, settings, relay):
    relay.login.side_effect = smtplib.SMTPAuthenticationError(
        535, f"wrong password {SECRET}".encode()
    )
    with pytest.raises(TransportError, match=r"wrong password \*\*\*"):
        outbox_dispatch(
            spark,
            SmtpRelay("relay.example", user="billing", password=SECRET),
            settings,
            outbox="mime",
        )


def test_failed_login_aborts_bill_and_send_before_queueing(
    spark, office, settings, outputs, relay
):
    relay.login.side_effect = smtplib.SMTPAuthenticationError(535, SECRET.encode())
    with pytest.raises(TransportError):
        bill_and_send(
            spark,
            office,
            SmtpRelay("relay.example", user="billing", password=SECRET),
            settings,
        )
    transcript = Path(outputs.folder, "transcript.txt").read_text()
    assert (
        "Error: Cannot reach" in transcript
        and SECRET not in transcript
        and not outputs.outbox("mime").exists
    )


def test_smtp_relay_starts_tls_before_login_and_returns_rejections_as_results(relay):
    rejections = [
        smtplib.SMTPRecipientsRefused({"ann": (550, b"Unknown")}),
        smtplib.SMTPDataError(451, b"Later"),
    ]
    relay.sendmail.side_effect = [{}, *rejections]
    transport = SmtpRelay("relay.example", user="billing", password=SECRET)
    with transport.session() as send:
        assert [send(MESSAGE) for _ in range(3)] == [
            SendResult(250),
            SendResult(550, "Unknown"),
            SendResult(451, "Later"),
        ]
    assert [call[0] for call in relay.method_calls[:3]] == [
        "starttls",
        "login",
        "sendmail",
    ]
    assert relay.sendmail.call_args.args[1] == ["ann@mail.example", "bo@mail.example"]
    assert SECRET not in repr(transport)


def test_smtp_relay_reports_partial_rejections_and_raises_on_server_failure(relay):
    relay.sendmail.side_effect = [
        {"bo@mail.example": (550, b"Unknown")},
        smtplib.SMTPSenderRefused(421, b"Down", ""),
    ]
    with SmtpRelay("relay.example").session() as send:
        assert send(MESSAGE) == SendResult(250, None, "bo@mail.example: 550 Unknown")
        with pytest.raises(TransportError, match="421 Down"):
            send(MESSAGE)


def test_http_service_posts_each_message_with_idempotency_key(monkeypatch):
    monkeypatch.setattr(http.client, "HTTPSConnection", MagicMock())
    connection = http.client.HTTPSConnection.return_value
    connection.getresponse.side_effect = [
        MagicMock(status=code, read=lambda: b"No") for code in (202, 400, 429)
    ]
    with HttpService("https://mail.example/send?v=1", SECRET).session() as send:
        assert [send(MESSAGE), send(MESSAGE)] == [
            SendResult(202),
            SendResult(400, "No"),
        ]
        with pytest.raises(TransportError, match="429 No"):
            send(MESSAGE)
    _, target, body, headers = connection.request.call_args.args
    assert (target, body.decode(), headers["Idempotency-Key"]) == (
        "/send?v=1",
        MESSAGE.payload,
        "id1",
    )
    with pytest.raises(ValueError, match="https"):
        HttpService("http://mail.example/send", SECRET)
