"""Report tests on small synthetic inputs with hand-computed results, covering both sides of each rule's boundary."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql.types import StructType

from ledgerpost.jobs import JOBS
from ledgerpost.schemas import SCHEMAS
from tests.support import (
    RUN_DATE,
    account,
    make_change,
    make_df,
    invoice,
    make_log_line,
    make_reply,
    statement,
    make_file_row,
    values,
)

START_MESSAGE = "Mail service initialized successfully"
TICK = timedelta(microseconds=1)
MARCH, APRIL = date(2025, 3, 5), date(2025, 4, 5)


@pytest.fixture
def report(spark):
    """Provide a function that runs a job on the given rows and returns the selected columns as sorted values."""

    def make_table_df(schema: StructType, rows):
        return make_df(
            spark,
            schema.toDDL(),
            [[row.get(name) for name in schema.names] for row in rows],
        ).coalesce(1)

    def run_report(job_name, columns, **table_rows):
        source = {
            name: make_table_df(schema, table_rows.get(name, []))
            for name, schema in SCHEMAS.items()
        }
        return values(JOBS[job_name](spark, source), *columns.split())

    return run_report


def with_open_invoices(*accounts):
    """Return table rows for the given accounts, with one open invoice of 10 per distinct customer ID."""
    return {
        "accounts": accounts,
        "inv_head": [invoice(cu_id) for cu_id in {row["cu_id"] for row in accounts}],
    }


def make_sent_line(line_no, account_id, time, email="ann@mail.example", **kwargs):
    return make_log_line(
        line_no, f"Email sent to {email} for cu_id {account_id}", time=time, **kwargs
    )


def make_not_found_line(line_no, account_id, time):
    return make_log_line(
        line_no, f"PDF not found for cu_id {account_id}: x", "WARNING", time=time
    )


def test_base64_wraps_after_57_bytes(report):
    files = [
        make_file_row("a/b/57", b"\xff" * 57),
        make_file_row("58", b"\xfb" * 58),
        make_file_row("0", b""),
    ]
    assert report(
        "attachment_encodings", "file_name flat wrapped url_safe", statement_files=files
    ) == [
        ("0", "", "", ""),
        ("57", "/" * 76, "/" * 76 + "\n", "_" * 76),
        ("58", "+/v7" * 19 + "+w==", "+/v7" * 19 + "\n+w==\n", "-_v7" * 19 + "-w=="),
    ]


def test_greetings_are_escaped_once(report):
    table_rows = with_open_invoices(
        account("1", greeting="<A&amp;\"'>"),
        account("2", greeting=None),
        account("3", greeting="Zoé\n"),
    )
    html_suffix = "</p><p>Your Acme statement balance is <strong>$10.00</strong>. Please see your invoice attached.</p>"
    assert report("escaped_html_previews", "cu_id html escaped", **table_rows) == [
        ("1", f"<p>Dear &lt;A&amp;amp;&quot;&#x27;&gt;{html_suffix}", True),
        ("2", f"<p>Dear None{html_suffix}", False),
        ("3", f"<p>Dear Zoé\n{html_suffix}", False),
    ]


def test_half_cent_balance_is_rendered_per_message_format(report):
    columns = "raw_body mime_body json_subject mime_attachment json_attachment"
    assert report(
        "wording_previews",
        columns,
        accounts=[account(" 7")],
        inv_head=[invoice(" 7", "1234.125")],
    )[0] == (
        "Dear Ann,\n\nPlease find attached your invoice. Your current balance due is 1234.1250.\n\nThank you.",
        "Ann,\n\nPlease find attached your invoice. Your current balance due is $1234.12.\n\nThank you,\nAcme Team",
        "Acme Statement May 5, 2025 – Balance Due $1234.12",
        "os_7.pdf",
        "Statement_7.pdf",
    )


def test_statement_match_prefers_exact_name_then_latest_file_then_smallest_path(report):
    modified_days = {
        "os_1.pdf": 1,
        "OS_1.pdf": 4,
        "OS_2.pdf": 1,
        "os_2.PDF": 2,
        "OS_3.pdf": 1,
        "os_3.PDF": 1,
        "os_4 .pdf": 1,
    }
    files = [
        make_file_row(f"invoices/{name}", b"", day)
        for name, day in modified_days.items()
    ]
    table_rows = with_open_invoices(*map(account, "1234"))
    assert report(
        "statement_match_any_case",
        "cu_id candidates path exact_name",
        **table_rows,
        statement_files=files,
    ) == [
        ("1", 2, "invoices/os_1.pdf", True),
        ("2", 2, "invoices/os_2.PDF", False),
        ("3", 2, "invoices/OS_3.pdf", False),
        ("4", 0, None, None),
    ]


def test_orphan_invoices_suggests_account_only_for_single_candidate(report):
    accounts = [
        account(" a1"),
        account(" a1"),
        account(" 2", p_grp_code=None),
        account("2 "),
    ]
    invoices = [
        *map(invoice, ("A1", "A1", "2", " 2", None)),
        invoice("settled", paid="10"),
    ]
    columns = "inv_cu_id invoices open_amount candidates suggested_cu_id"
    actual = report("orphan_invoices", columns, accounts=accounts, inv_head=invoices)
    assert actual == [
        (None, 1, 10, 0, None),
        ("2", 1, 10, 2, None),
        ("A1", 2, 20, 1, " a1"),
    ]


def test_duplicate_accounts_overstate_balance_due(report):
    accounts = [
        *[account("1", None)] * 3,
        account("1"),
        account("2"),
        account("2", p_grp_code="ECOM"),
    ]
    accounts += [account("3")] * 2
    columns = "cu_id account_rows variants true_due highest_stated overstated"
    actual = report(
        "duplicate_account_exposure",
        columns,
        accounts=accounts,
        inv_head=[invoice("1"), invoice("2")],
    )
    assert actual == [("1", 4, 2, 10, 30, 30), ("3", 2, 1, 0, 0, 0)]


def test_duplicate_invoices_require_exact_timestamp_match(report):
    invoices = [
        invoice("1", paid=paid, inv_id=inv_id)
        for inv_id, paid in [(3, "4"), (2, "0"), (4, None)]
    ]
    invoices += [
        invoice("1", inv_id=1, inv_date=datetime(2025, 4, 1) + TICK),
        invoice(" 1", inv_id=5),
    ]
    invoices += [
        invoice(*args, inv_id=inv_id)
        for inv_id, args in enumerate([("2", "0"), (None, "1")] * 2, 6)
    ]
    actual = report(
        "double_entered_invoices",
        "inv_id original_inv_id copies open_amount",
        inv_head=invoices,
    )
    assert actual == [(3, 2, 3, 6), (4, 2, 3, 0)]


def test_outlier_exceeds_ten_times_lower_median_of_at_least_five_invoices(report):
    totals_by_account = {
        "five": "1 1 1 1 11",
        "four": "1 1 1 0 99",
        "six": "1 1 2 3 20 20.0001",
    }
    invoices = [
        invoice(cu_id, total)
        for cu_id, totals in totals_by_account.items()
        for total in totals.split()
    ]
    actual = report(
        "unusual_open_invoices",
        "inv_cu_id inv_total usual_total history",
        inv_head=invoices,
    )
    assert actual == [("five", 11, 1, 5), ("six", Decimal("20.0001"), 2, 6)]


def test_domain_typo_is_one_edit_from_common_domain_five_times_as_frequent(report):
    domain_counts = {
        "mail.example": 10,
        "post.example": 9,
        "mal.example": 2,
        "pst.example": 2,
        "mial.example": 1,
    }
    domain_counts |= {f"{letter * 5}.example": 3 for letter in "abcdefgh"}
    accounts = [
        account(f"{domain} {i}", f"a@{domain}")
        for domain, count in domain_counts.items()
        for i in range(count)
    ]
    columns = "domain suggested_domain domain_accounts suggested_accounts"
    actual = report("address_domain_typos", columns, accounts=accounts)
    assert actual == [("mal.example", "mail.example", 2, 10)] * 2


def test_suppression_requires_rejections_in_two_runs_after_last_acceptance(report):
    attempts_by_address = {
        "twice": [(202, 0, MARCH), (550, 1, MARCH), (400, 0, APRIL)],
        "at once": [(202, 0, MARCH), (550, 0, MARCH), (550, 0, APRIL)],
        "one run": [(550, 0, APRIL), (550, 1, APRIL)],
        "passing": [(503, 0, MARCH), (550, 0, APRIL)],
    }
    replies = [
        make_reply(0, "7", *attempt, email=f" {address.upper()}")
        for address, attempts in attempts_by_address.items()
        for attempt in attempts
    ]
    replies = [row | {"reply_id": reply_id} for reply_id, row in enumerate(replies)]
    actual = report(
        "address_suppression_list",
        "address refused_runs first_refused_at",
        send_replies=replies,
    )
    assert actual == [("twice", 2, datetime(2025, 3, 5, 8, 1))]


def test_unclaimed_statements_reports_each_reason(report):
    accounts = [
        account(" 1"),
        account("2", p_grp_code="ecre"),
        account(" 3"),
        account("3", p_grp_code="ECOM"),
    ]
    table_rows = {"accounts": accounts, "inv_head": [*map(invoice, (" 1", "2", "3"))]}
    files = [*map(statement, (1, 2, 3, " 1", "a/b"))]
    actual = report(
        "unclaimed_statements", "account reason", **table_rows, statement_files=files
    )
    assert actual == [(" 1", "no_account"), ("2", "other_group"), ("3", "nothing_due")]


def test_statement_is_stale_only_for_strictly_later_open_invoices(report):
    modified_at = statement(1)["modification_time"]
    invoices = [
        invoice("1", "7", inv_date=modified_at + TICK),
        invoice("1", inv_date=None),
        invoice("2", inv_date=modified_at),
    ]
    invoices += [invoice("2", paid="10", inv_date=modified_at + TICK)]
    table_rows = {
        "accounts": [*map(account, "112")],
        "inv_head": invoices,
        "statement_files": [statement(1), statement(2)],
    }
    assert report(
        "stale_statements", "cu_id newer_invoices newer_amount age_days", **table_rows
    ) == [("1", 1, 7, 2)]


def test_misfiled_statements_checks_only_first_valid_title(report):
    titles = {1: b"1) /Title (Statement 2)", 2: b"1)", 3: b"3 )", 4: b"\xff)", 5: b"1"}
    files = [
        statement(account_id, b"\xfe/Title (Statement " + title)
        for account_id, title in titles.items()
    ]
    columns = "account printed_account printed_known"
    actual = report(
        "misfiled_statements", columns, accounts=[account(" 1")], statement_files=files
    )
    assert actual == [("2", "1", True), ("3", "3 ", False)]


def test_identical_files_reference_oldest_copy_and_exclude_empty_files(report):
    files = [
        make_file_row("a", b"same", 2),
        make_file_row("c", b"same", 1),
        make_file_row("b", b"same", 1),
    ]
    files += [
        make_file_row("d", b"sam"),
        make_file_row("e", b""),
        make_file_row("f", b""),
    ]
    actual = report(
        "identical_statement_files",
        "path copies first_path sha256",
        statement_files=files,
    )
    assert actual == [(path, 3, "b", sha256(b"same").hexdigest()) for path in "abc"]


def test_statement_conflicts_when_shared_by_multiple_ids_or_addresses(report):
    accounts = [
        account("1"),
        account(" 1", None),
        account("2"),
        account("2", "bo@x"),
        account("3"),
    ]
    table_rows = with_open_invoices(
        *accounts, account("3", " ANN@mail.example"), account("4"), account(" 4")
    )
    columns = "account balance_rows stored_ids addresses"
    actual = report(
        "shared_statement_conflicts",
        columns,
        **table_rows,
        statement_files=[*map(statement, "123")],
    )
    assert actual == [
        ("1", 2, 2, ["ann@mail.example"]),
        ("2", 2, 1, ["ann@mail.example", "bo@x"]),
    ]


def test_proofreading_sample_selects_twenty_lowest_hashes(report):
    account_ids = list(map(str, range(21)))
    table_rows = with_open_invoices(
        *map(account, account_ids), account("no file"), account("no address", "")
    )
    files = [*map(statement, [*account_ids, "no address"])]
    ranked_ids = sorted(
        account_ids,
        key=lambda account_id: sha256(f"2025-05-05|{account_id}".encode()).hexdigest(),
    )
    actual = report(
        "proofreading_sample",
        "pick cu_id candidates",
        **table_rows,
        statement_files=files,
    )
    assert actual == [
        (rank, account_id, 21) for rank, account_id in enumerate(ranked_ids[:20], 1)
    ]


def test_coverage_distinguishes_null_group_from_grand_total(report):
    table_rows = with_open_invoices(
        account("1", " "), account("2", ""), account("3"), account("4", p_grp_code=None)
    )
    columns = "is_total p_grp_code skipped missing sendable coverage"
    actual = report(
        "group_mail_coverage",
        columns,
        **table_rows,
        statement_files=[statement(1, None)],
    )
    assert actual == [
        (False, None, 0, 1, 0, 0),
        (False, "ECRE", 1, 1, 1, 1 / 3),
        (True, None, 1, 2, 1, 1 / 4),
    ]


def test_send_quota_allows_100_messages_per_batch_and_2000_per_day(report):
    account_ids = [f"{number:04d}" for number in range(1, 2002)]
    table_rows = with_open_invoices(*map(account, account_ids))
    table_rows["inv_head"].append(invoice("2001", "5"))
    columns = "position cu_id batch_no send_date cumulative_due"
    plan = report(
        "send_quota_plan",
        columns,
        **table_rows,
        statement_files=[*map(statement, account_ids)],
    )
    assert [plan[position - 1] for position in (1, 100, 101, 2000, 2001)] == [
        (1, "2001", 1, RUN_DATE, 15),
        (100, "0099", 1, RUN_DATE, 1005),
        (101, "0100", 2, RUN_DATE, 1015),
        (2000, "1999", 20, RUN_DATE, 20_005),
        (2001, "2000", 21, date(2025, 5, 6), 20_015),
    ]


def test_print_fallback_lists_accounts_with_no_address_or_latest_send_rejected(report):
    table_rows = with_open_invoices(account("1", "  "), *map(account, "2345")) | {
        "statement_files": [statement(1)]
    }
    replies = [
        make_reply(1, "2"),
        make_reply(2, "2", 550),
        make_reply(3, "3", 400),
        make_reply(4, "3"),
        make_reply(5, "4", 503),
    ]
    actual = report(
        "print_fallback_list", "cu_id reason path", **table_rows, send_replies=replies
    )
    assert actual == [("1", "no_address", "invoices/os_1.pdf"), ("2", "refused", None)]


def test_run_history_splits_runs_at_start_records(report):
    messages = [
        "Email sent to a for cu_id 0",
        START_MESSAGE,
        "Attached PDF: a",
        "Email sent to a for cu_id 1",
        START_MESSAGE,
    ]
    messages += [
        "Attached PDF: b",
        START_MESSAGE,
        "Database connection error: down",
        START_MESSAGE,
    ]
    lines = [
        make_log_line(line_no, text, time=f"2024-03-05 08:0{line_no}")
        for line_no, text in enumerate(messages, 1)
    ]
    actual = report(
        "run_history", "start_line sent outcome ended_at", mail_log=[*lines, lines[3]]
    )
    assert [(*row[:3], row[3].minute) for row in actual] == [
        (2, 1, "finished", 4),
        (5, 0, "interrupted", 6),
        (7, 0, "source_error", 8),
        (9, 0, "interrupted", 9),
    ]


def test_send_is_in_doubt_when_attachment_has_no_logged_outcome(report):
    messages = [
        "Attached PDF: a",
        "Anything else",
        "Email sent to a for cu_id 1",
        "Attached PDF: D:\\x\\b",
        START_MESSAGE,
    ]
    messages += [
        "Attached PDF: c",
        "Failed to send email to a for cu_id 1: no",
        "Attached PDF: x/d",
    ]
    lines = [make_log_line(10 * i, text) for i, text in enumerate(messages)]
    actual = report("sends_in_doubt", "line_no file_name next_kind", mail_log=lines)
    assert actual == [(30, "b", "start"), (70, "d", None)]


def test_repeat_sends_are_counted_per_calendar_month(report):
    lines = [
        make_sent_line(1, 1, "2024-03-01 00:00"),
        make_sent_line(1, 1, "2024-03-31 23:59", log_file="south"),
    ]
    lines += [
        *[make_sent_line(2, 2, "2024-03-31 23:59")] * 2,
        make_sent_line(3, 2, "2024-04-01 00:00"),
    ]
    lines += [
        make_sent_line(line_no, 3, "2024-03-05 08:00", "trial@acme.example")
        for line_no in (4, 5)
    ]
    assert report("repeat_sends", "month account sends log_files", mail_log=lines) == [
        (date(2024, 3, 1), "1", 2, 2)
    ]


def test_missing_statement_streak_spans_year_boundary_and_ends_at_send_or_gap(report):
    months = ["2023-12", "2023-12", "2024-01", "2024-02", "2024-03", "2024-05"]
    lines = [
        make_not_found_line(line_no, 7, f"{month}-05 08:00")
        for line_no, month in enumerate(months)
    ]
    lines += [
        make_sent_line(8, 7, "2024-01-09 08:00", "trial@acme.example"),
        make_sent_line(9, 7, "2024-02-09 08:00"),
    ]
    actual = report(
        "missing_statement_streaks",
        "first_month last_month months warnings",
        mail_log=lines,
    )
    assert actual == [(date(2023, 12, 1), date(2024, 1, 1), 2, 3)]


def test_reverting_to_previous_address_starts_new_validity_period(report):
    emails = ["a@x", " A@X", "b@x", "trial@acme.example", "a@x"]
    lines = [
        make_sent_line(9 - month, 7, f"2024-0{month}-01 00:00", email)
        for month, email in enumerate(emails, 1)
    ]
    assert report(
        "recipient_history", "period_no address valid_to sends", mail_log=lines
    ) == [
        (1, "a@x", datetime(2024, 3, 1), 2),
        (2, "b@x", datetime(2024, 5, 1), 1),
        (3, "a@x", None, 1),
    ]


def test_log_and_reply_failures_are_grouped_by_reason_with_numbers_masked(report):
    lines = [
        make_log_line(
            1,
            "Failed to send email to a for cu_id 7:  Fault 1 ",
            "ERROR",
            time="2025-05-31 23:59",
        )
    ]
    replies = [
        make_reply(1, "7", 503),
        make_reply(1, "7", 503),
        make_reply(2, "8", 550),
        make_reply(3, "8", 503) | {"error": "4.2\nFault"},
    ]
    actual = report(
        "failure_reasons",
        "reason failures accounts share",
        mail_log=lines,
        send_replies=replies,
    )
    assert actual == [("#.#", 1, 1, 0.25), ("Fault #", 3, 2, 0.75)]


def test_first_attempt_is_earliest_reply_with_ties_broken_by_lowest_id(report):
    replies = [
        make_reply(2, "1"),
        make_reply(2, "1"),
        make_reply(1, "1", 503),
        make_reply(4, "2", email="a@b@MAIL.example "),
    ]
    replies += [
        make_reply(5, "3", 550),
        make_reply(6, "4", 550),
        make_reply(7, "5", email="nobody"),
    ]
    columns = "domain messages attempts accepted accepted_first_try acceptance_rate"
    actual = report("domain_delivery_rates", columns, send_replies=replies)
    assert actual == [(None, 1, 1, 1, 1, 1.0), ("mail.example", 4, 5, 2, 1, 0.5)]


def test_unexpected_sends_reports_each_reason(report):
    table_rows = {
        "accounts": [account(" 1", p_grp_code="ECOM"), account("2")],
        "inv_head": [invoice(" 1")],
    }
    replies = [
        make_reply(1, "1"),
        make_reply(2, "1", email="stranger@x"),
        make_reply(3, "1", email="trial@acme.example"),
    ]
    replies += [
        make_reply(4, "2"),
        make_reply(5, "3"),
        make_reply(6, "4", 550),
        make_reply(7, "5", run_date=APRIL),
    ]
    actual = report(
        "unexpected_sends", "account reason", **table_rows, send_replies=replies
    )
    assert actual == [
        ("1", "other_address"),
        ("1", "trial"),
        ("2", "nothing_due"),
        ("3", "no_account"),
    ]


def test_collection_rates_count_only_customer_sends_and_cap_collected_at_open_amount(
    report,
):
    table_rows = {
        "accounts": [*map(account, "1234")],
        "inv_head": [invoice(cu_id, inv_id=int(cu_id)) for cu_id in "1234"],
    }
    replies = [
        make_reply(1, "1"),
        make_reply(2, "2", email="trial@acme.example"),
        make_reply(3, "3", email="stranger@x"),
    ]
    changes = [
        make_change(1, "U", 1, "1", "10", "25"),
        make_change(2, "U", 2, "2", "10", "3"),
        make_change(3, "D", 3),
    ]
    changes += [make_change(4, "U", 4, "moved", "10", "10")]
    columns = "mailed accounts paying_accounts due collected collection_rate"
    actual = report(
        "collection_rates",
        columns,
        **table_rows,
        send_replies=replies,
        inv_changes=changes,
    )
    assert actual == [(False, 3, 1, 30, 3, 0.1), (True, 1, 1, 10, 10, 1.0)]


def test_daily_receivables_ignores_stale_out_of_order_change(report):
    changes = [
        make_change(5, "U", 1, "a", "10", "4", day=6),
        make_change(6, "I", 3, "b", "7", "0", day=6),
    ]
    changes += [
        make_change(4, "U", 1, "a", "99", "0", day=7),
        make_change(7, "D", 2, day=8),
    ]
    table_rows = {
        "inv_head": [invoice("a", inv_id=1), invoice(None, inv_id=2)],
        "inv_changes": changes,
    }
    actual = report(
        "daily_receivables", "day opening added cleared closing", **table_rows
    )
    assert [(day.day, *amounts) for day, *amounts in actual] == [
        (6, 20, 7, 4, 23),
        (7, 23, 0, 0, 23),
        (8, 23, 0, 10, 13),
    ]
