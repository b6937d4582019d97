"""Column functions match their Python standard library equivalents."""

import base64
import html
import json
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerpost.errors import format_error, redact
from ledgerpost.functions import money, names, times
from ledgerpost.functions.log_lines import run_date_of
from ledgerpost.functions.templates import (
    escape_html,
    render_template,
    render_template_column,
)
from tests.support import evaluate, make_df

CONTENTS = [
    Random(size).randbytes(size) for size in (0, 1, 2, 3, 56, 57, 58, 114, 300, 5000)
]


def test_amount_formatting_matches_python_decimal(spark):
    amounts = [
        Decimal(text)
        for text in (
            "0.0001",
            "0.1250",
            "0.1350",
            "0.1251",
            "12.5000",
            "999999999999999.9950",
        )
    ]
    assert evaluate(spark, money.dollar_text, "decimal(28,4)", amounts) == [
        f"${amount:.2f}" for amount in amounts
    ]
    assert evaluate(spark, money.exact_text, "decimal(28,4)", amounts) == [
        str(amount) for amount in amounts
    ]


def test_html_is_escaped_once(spark):
    texts = ["plain", "&amp;", "<a href='x'>\"</a>\n"]
    assert evaluate(spark, escape_html, "string", texts) == [
        html.escape(text) for text in texts
    ]


def test_placeholders_in_substituted_values_are_not_expanded(spark):
    template = "{a} 5% {b} {a} {c}"
    substitutions = {"a": F.lit("{b} %s"), "b": F.lit("$1")}
    rendered = (
        spark.range(1)
        .select(
            render_template(template, **substitutions),
            render_template_column(F.lit(template), **substitutions),
        )
        .first()
    )
    assert list(rendered) == ["{b} %s 5% $1 {b} %s {c}"] * 2


def test_account_number_strips_only_leading_spaces(spark):
    unchanged = ["7 ", "\t7", "\u00a07"]
    assert evaluate(spark, names.account_number, "string", ["  7", *unchanged]) == [
        "7",
        *unchanged,
    ]


def test_account_extraction_requires_exact_path_pattern(spark):
    paths = [
        "a.b/os_é 1.pdf",
        "axb/os_1.pdf",
        "a.b/os_.pdf",
        "a.b/os_1.PDF",
        "a.b/os_1.pdf\n",
        "a.b/os_x/1.pdf",
    ]
    assert evaluate(
        spark,
        lambda path: names.extract_account_from_path(path, "a.b"),
        "string",
        paths,
    ) == ["é 1", *[None] * 5]


def test_log_times_are_truncated_without_timezone_shift(cramped):
    in_dst_gap = datetime(2025, 3, 9, 2, 30)
    nearly_midnight = datetime(2025, 5, 5, 23, 59, 59, 999999)
    formatted = evaluate(
        cramped, times.log_time, "timestamp_ntz", [in_dst_gap, nearly_midnight]
    )
    assert formatted == ["2025-03-09 02:30:00,000", "2025-05-05 23:59:59,999"]


def test_run_date_is_parsed_only_from_valid_log_file_names(spark):
    paths = [
        "a/email_log_20240229.txt",
        "a/email_log_20250229.txt",
        "a/email_log_20240229.txt.1",
    ]
    assert evaluate(spark, run_date_of, "string", paths) == [
        date(2024, 2, 29),
        None,
        None,
    ]


def test_credentials_are_masked():
    # Dummy credentials used only in this test.
    assert (
        redact("jdbc:x://ann:pw1@db;Password={a;b};token=t0k&x=1")
        == "jdbc:x://***@db;Password=***;token=***&x=1"
    )
    assert (
        format_error(ValueError("bad login\n\tat frame\nwith pw2"), ["pw2", None])
        == "bad login with ***"
    )
