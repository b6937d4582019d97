"""Tests that data corrections after queueing update the outbox without losing or resending statements."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from ledgerpost.plans.mailing import recipient_bundles
from ledgerpost.plans.outbox import outbox_dispatch
from ledgerpost.plans.releases import outbox_correction, release_gate
from ledgerpost.sinks.outbox import Outbox
from tests.mail_service import RecordingService, make_customers
from tests.support import (
    account,
    make_change,
    invoice,
    make_reply,
    statement,
    stopped_at,
    values,
)


@pytest.fixture
def service(tmp_path):
    return RecordingService(tmp_path)


def make_titled_pdf(account_id):
    return b"%%PDF-/Title (Statement %b)%%%%EOF" % account_id.encode()


def make_accepted_reply(reply_id, name):
    return make_reply(reply_id, name, email=f"{name}@mail.example")


def test_bundles_are_rebuilt_unless_an_affected_bundle_was_dispatched(
    spark, tables, settings, outputs, service
):
    account_ids = [f"{number:02d}" for number in range(22)]
    tables.add(
        accounts=[*map(account, account_ids)], inv_head=[*map(invoice, account_ids)]
    )
    source_dir = tables.add(statement_files=[*map(statement, account_ids[2:])])
    recipient_bundles(spark, source_dir, settings)
    tables.add(statement_files=[statement("01")])

    bundled_accounts = values(
        recipient_bundles(spark, source_dir, settings), "accounts"
    )

    messages = [
        json.loads(payload)
        for _, payload in values(outputs.messages("bundles"), "account", "payload")
    ]
    attached_accounts = [
        sorted(file["filename"][-6:-4] for file in message["attachments"])
        for message in messages
    ]
    assert bundled_accounts == attached_accounts == [account_ids[1:21], ["21"]]

    outbox_dispatch(spark, service, settings, outbox="bundles")
    tables.add(statement_files=[statement("00")])
    with pytest.raises(RuntimeError, match="have been dispatched"):
        recipient_bundles(spark, source_dir, settings)
    assert len(service.mailed()) == outputs.messages("bundles").count() == 2


def test_release_gate_blocks_dispatch_for_each_hold_reason(
    spark, tables, settings, outputs, service
):
    table_rows = make_customers(
        "misfiled",
        "quarantined",
        "oversize",
        "largest",
        "suppressed",
        "accepted",
        "withdrawn",
        "blank",
    )
    table_rows["statement_files"][:4] = [
        statement("misfiled", make_titled_pdf("largest")),
        statement("quarantined", b"%PDF-%%EOF" + bytes(1020)),
        statement("oversize") | {"length": 370_129},
        statement("largest", make_titled_pdf("largest")) | {"length": 370_128},
    ]
    table_rows["accounts"][-1]["email"] = " "
    rejections = [
        make_reply(month, "7", 550, 0, date(2025, month, 5), "Suppressed@mail.example")
        for month in (3, 4)
    ]
    delete_change = make_change(1, "D", table_rows["inv_head"][-2]["inv_id"])
    source_dir = tables.add(
        **table_rows,
        send_replies=[*rejections, make_accepted_reply(9, "accepted")],
        inv_changes=[delete_change],
    )

    decisions = dict(
        values(release_gate(spark, source_dir, settings), "account", "decision")
    )

    assert decisions == {
        name: name
        for name in ("misfiled", "quarantined", "oversize", "suppressed", "withdrawn")
    } | {
        "largest": "release",
        "accepted": "already_accepted",
        "blank": "no_address",
    }
    assert (
        outputs.group_report("held_messages").read().count() == 7
        and outputs.outbox("raw").current().count() == 8
    )
    outbox_dispatch(spark, service, settings)
    assert service.mailed() == ["largest"]


def test_outbox_correction_recovers_from_interruption_and_is_idempotent(
    spark, tables, settings, outputs, service
):
    table_rows = make_customers(
        "already_sent", "withdrawn", "replaced", "kept", "added"
    )
    sent_id, withdrawn_id, replaced_id, _, added_id = (
        row["inv_id"] for row in table_rows["inv_head"]
    )
    table_rows["inv_head"].pop()
    changes = [
        make_change(1, "U", sent_id, "already_sent", "10", "4"),
        make_change(2, "D", withdrawn_id),
    ]
    changes += [
        make_change(3, "U", replaced_id, "replaced", "10", "3"),
        make_change(4, "I", added_id, "added", "2", "0"),
    ]
    source_dir = tables.add(
        **table_rows,
        inv_changes=changes,
        send_replies=[make_accepted_reply(1, "already_sent")],
    )
    with stopped_at(Outbox, "keep_only", after=1):
        outbox_correction(spark, source_dir, settings)

    for _ in range(2):
        assert values(
            outbox_correction(spark, source_dir, settings),
            "account",
            "action",
            "queued_due",
            "waiting_due",
        ) == [
            ("added", "added", None, 2),
            ("already_sent", "already_sent", 10, None),
            ("kept", "kept", 10, 10),
            ("replaced", "replaced", 10, 7),
            ("withdrawn", "withdrawn", 10, None),
        ]

    assert (
        outputs.all_messages("raw").count() == 6
        and len(list(Path(outputs.folder).glob("withdrawals/*/*/*"))) == 1
    )
    assert ("already_sent", 10) in values(
        outputs.outbox("raw").current(), "account", "balance_due"
    )
    outbox_dispatch(spark, service, settings)
    assert service.mailed() == ["added", "kept", "replaced"]
