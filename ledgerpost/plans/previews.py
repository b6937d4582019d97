"""Dry-run previews of each step of a statement run. Nothing here writes to an outbox or a log."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.functions.encoding import base64_flat
from ledgerpost.functions.names import STATEMENT_FILE
from ledgerpost.functions.templates import escape_html, render_template
from ledgerpost.operators.balances import (
    BALANCE_COLUMNS,
    compute_balances,
    take_first_balances,
    filter_sendable,
)
from ledgerpost.operators.messages import (
    MAIL_FORMATS,
    JSON,
    JSON_ATTACHMENT,
    MIME,
    template_values,
    render_emails,
)
from ledgerpost.operators.statements import attach_statements, filter_with_statement
from ledgerpost.plans.statement_files import load_balances_and_files
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sources import Source, billing_tables
from ledgerpost.workspace import stage


def _load_balances(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    return compute_balances(*billing_tables(spark, source, settings), settings)


def first_accounts_by_number(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the balances that a trial of the main run would select: the first by account number, sorted as text."""
    return take_first_balances(
        _load_balances(spark, source, settings), settings.trial_size, "trimmed"
    )


def first_accounts_by_stored_id(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the balances that a trial of the relay or JSON run would select: the first by padded ID."""
    return take_first_balances(
        _load_balances(spark, source, settings), settings.trial_size, "stored"
    )


def first_sendable_accounts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sendable rows among the first balances by padded ID. Filtered-out rows are not replaced."""
    return filter_sendable(first_accounts_by_stored_id(spark, source, settings))


def accounts_with_statement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the holders with a balance due whose statement file exists, without reading file contents."""
    return filter_with_statement(
        *load_balances_and_files(spark, source, settings)
    ).select(*BALANCE_COLUMNS, "path")


def wording_previews(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Render the subject, body and attachment name in all three mail formats for each holder with a balance due."""
    values = template_values(settings)
    templates = {
        f"{fmt.name}_{part}": getattr(fmt, part)
        for fmt in MAIL_FORMATS.values()
        for part in ("subject", "body")
    }
    templates |= {"mime_attachment": STATEMENT_FILE, "json_attachment": JSON_ATTACHMENT}
    rendered_cols = {
        name: render_template(template, **values)
        for name, template in templates.items()
    }
    return _load_balances(spark, source, settings).withColumns(rendered_cols)


def escaped_html_previews(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Render the subject and HTML body for each balance, escaping the greeting to prevent HTML injection."""
    emails = render_emails(
        _load_balances(spark, source, settings),
        JSON,
        replace(settings, escape_html=True),
    )
    was_escaped = ~escape_html(F.col("greeting")).eqNullSafe(F.col("greeting"))
    return emails.select(
        *BALANCE_COLUMNS,
        "subject",
        F.col("body").alias("html"),
        was_escaped.alias("escaped"),
    )


def attachment_previews(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the email body and base64-encoded PDF for each balance with a readable statement, for a review screen."""
    balances, files = load_balances_and_files(spark, source, settings)
    emails = render_emails(attach_statements(stage(balances), files), MIME, settings)
    return emails.select(
        *BALANCE_COLUMNS,
        "path",
        "length",
        "body",
        base64_flat(F.col("content")).alias("attachment"),
    )
