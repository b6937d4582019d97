"""Tests for the billing rules, using inputs small enough to verify by hand."""

import pytest

from ledgerpost.plans import previews
from ledgerpost.plans.ledger_checks import ledger_reconciliation
from ledgerpost.plans.statement_files import missing_statements
from tests.support import account, invoice, values

INVOICE_WITH_SIX_DUE = invoice("7", "10", "4")

RULE_CASES = {
    "null amounts are not open": (
        [account("7")],
        [invoice("7", "10", None), invoice("7", None, "3")],
        [],
    ),
    "settled invoices are not open": ([account("7")], [invoice("7", "5", "5")], []),
    "overpayments offset nothing": (
        [account("7")],
        [INVOICE_WITH_SIX_DUE, invoice("7", "5", "9")],
        [("7", 6)],
    ),
    "a holder entered twice is billed twice": (
        [account("7")] * 2,
        [INVOICE_WITH_SIX_DUE],
        [("7", 12)],
    ),
    "each address gets the whole balance": (
        [account("7"), account("7", None)],
        [INVOICE_WITH_SIX_DUE],
        [("7", 6)] * 2,
    ),
    "padding tells ids apart": (
        [account("7"), account(" 7")],
        [INVOICE_WITH_SIX_DUE, invoice(" 7")],
        [("7", 6), ("7", 10)],
    ),
    "ids and groups match exactly": (
        [account("7 "), account("7", p_grp_code="ecre")],
        [INVOICE_WITH_SIX_DUE],
        [],
    ),
}


def test_preview_applies_sort_and_limit_before_address_validation(spark, tables):
    accounts = [account(" 2"), account(" 9", ""), account("10", " "), account("100")]
    data_dir = tables.add(
        accounts=accounts, inv_head=[invoice(holder["cu_id"]) for holder in accounts]
    )

    def run_preview(job):
        return values(job(spark, data_dir), "position", "account")

    assert run_preview(previews.first_accounts_by_number) == [
        (1, "10"),
        (2, "100"),
        (3, "2"),
    ]
    assert run_preview(previews.first_accounts_by_stored_id) == [
        (1, "2"),
        (2, "9"),
        (3, "10"),
    ]
    assert run_preview(previews.first_sendable_accounts) == [(1, "2"), (3, "10")]
