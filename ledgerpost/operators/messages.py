"""Build email messages from balance rows in the three supported formats: raw, MIME and JSON."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpost.functions import mime
from ledgerpost.functions.addresses import fits_header, has_address
from ledgerpost.functions.json_mail import json_mail, pdf_attachment
from ledgerpost.functions.log_lines import status_to_log_level
from ledgerpost.functions.money import dollar_text, exact_text
from ledgerpost.functions.names import STATEMENT_FILE
from ledgerpost.functions.templates import escape_html, render_template, format_nullable
from ledgerpost.functions.times import format_long_date
from ledgerpost.operators.balances import HOLDER_COLUMNS
from ledgerpost.operators.statements import with_expected_path
from ledgerpost.schemas import MONEY
from ledgerpost.settings import Settings

# Subject and body templates, and the attachment file name used by JSON emails.
RAW_SUBJECT = "Your Invoice from {firm}"
RAW_BODY = "Dear {greeting},\n\nPlease find attached your invoice. Your current balance due is {exact_balance}.\n\nThank you."
MIME_SUBJECT = "Invoice from {firm}"
MIME_BODY = (
    "{greeting},\n\nPlease find attached your invoice. Your current balance due is {balance}.\n\n"
    "Thank you,\n{firm} Team"
)
JSON_SUBJECT = "{firm} Statement {statement_date} – Balance Due {balance}"
JSON_BODY = (
    "<p>Dear {greeting}</p><p>Your {firm} statement balance is <strong>{balance}</strong>. "
    "Please see your invoice attached.</p>"
)
JSON_ATTACHMENT = "Statement_{account}.pdf"


@dataclass(frozen=True)
class MailFormat:
    """Statement templates and payload format for one type of mail service.

    pack: builds the payload from the rendered email columns and the file's ``content``.
    reaches: checks whether a recipient address is usable in this format.
    skips_unaddressed: whether accounts without an address are skipped rather than reported.
    is_html: whether the body is HTML.

    To override the templates, use ``dataclasses.replace(mail_format, subject=..., body=...)``.
    """

    name: str
    subject: str
    body: str
    pack: Callable[[Settings], Column]
    reaches: Callable[[Column], Column]
    skips_unaddressed: bool = False
    is_html: bool = False


def _build_mime_payload(_settings: Settings) -> Column:
    email_cols = map(F.col, ("message_id", "sender", "recipient", "subject", "body"))
    return mime.multipart_mail(
        *email_cols,
        render_template(STATEMENT_FILE, account=F.col("account")),
        F.col("content"),
    )


def _build_raw_payload(settings: Settings) -> Column:
    return mime.raw_envelope(_build_mime_payload(settings))


def _build_html_payload(settings: Settings) -> Column:
    return build_json_payload(
        settings, html=F.col("body"), attachments=F.array(build_statement_attachment())
    )


RAW = MailFormat("raw", RAW_SUBJECT, RAW_BODY, _build_raw_payload, fits_header)
MIME = MailFormat("mime", MIME_SUBJECT, MIME_BODY, _build_mime_payload, fits_header)
JSON = MailFormat(
    "json",
    JSON_SUBJECT,
    JSON_BODY,
    _build_html_payload,
    has_address,
    skips_unaddressed=True,
    is_html=True,
)
MAIL_FORMATS = {mail_format.name: mail_format for mail_format in (RAW, MIME, JSON)}


def build_json_payload(settings: Settings, **content: Column) -> Column:
    """Build a JSON email payload from the ``sender``, ``recipient`` and ``subject`` columns."""
    return json_mail(
        F.col("sender"),
        F.lit(settings.reply_to),
        F.col("recipient"),
        F.col("subject"),
        **content,
    )


def build_statement_attachment() -> Column:
    """Build the PDF attachment for a JSON email from the ``account`` and ``content`` columns."""
    return pdf_attachment(
        render_template(JSON_ATTACHMENT, account=F.col("account")), F.col("content")
    )


def message_id(purpose: str, day: Column, key_cols: Sequence[str]) -> Column:
    """Return a deterministic message ID that is stable across task retries and reruns."""
    return F.sha2(
        F.to_json(
            F.struct(F.lit(purpose).alias("purpose"), day.alias("day"), *key_cols)
        ),
        256,
    )


def address_statements(balances: DataFrame, settings: Settings) -> DataFrame:
    """Add ``p_grp_code``, ``recipient``, ``message_id`` and ``path`` to a run's balance rows."""
    addressed = balances.withColumns(
        {"p_grp_code": F.lit(settings.group_code), "recipient": F.col("email")}
    )
    id_col = message_id(
        "statement", F.lit(settings.run_date), ("p_grp_code", *HOLDER_COLUMNS)
    )
    return with_expected_path(
        addressed.withColumn("message_id", id_col), settings.statement_dir
    )


def with_version(
    df: DataFrame, mail_format: MailFormat, settings: Settings
) -> DataFrame:
    """Add a ``version`` hash that changes with the email's balance, its wording or the PDF's file metadata."""
    template_parts = (
        mail_format.subject,
        mail_format.body,
        settings.firm,
        settings.sender,
        settings.reply_to,
    )
    options = (str(settings.statement_date), settings.escape_html)
    hash_cols = ("recipient", "balance_due", "path", "modification_time", "length")
    return df.withColumn(
        "version",
        message_id(repr(template_parts + options), F.lit(settings.run_date), hash_cols),
    )


def redirect_to_trial(df: DataFrame, settings: Settings) -> DataFrame:
    """Redirect every email to the trial address. Rerunning with different settings generates new message IDs."""
    purpose = f"trial of {replace(settings, out_dir=None)}"
    id_col = message_id(
        purpose, F.lit(settings.run_date), (*HOLDER_COLUMNS, "balance_due")
    )
    return df.withColumns(
        {"recipient": F.lit(settings.trial_address), "message_id": id_col}
    )


def template_values(settings: Settings) -> dict[str, Column]:
    """Map each template placeholder to its column expression for a balance row."""
    return {
        "greeting": format_nullable(F.col("greeting")),
        "account": F.col("account"),
        "balance": dollar_text(F.col("balance_due")),
        "exact_balance": exact_text(F.col("balance_due")),
        "firm": F.lit(settings.firm),
        "statement_date": format_long_date(
            settings.statement_date or settings.run_date
        ),
    }


def render_emails(
    balances: DataFrame, mail_format: MailFormat, settings: Settings
) -> DataFrame:
    """Add ``sender`` and the rendered ``subject`` and ``body``."""
    values = template_values(settings)
    escaped = (
        {"greeting": escape_html(values["greeting"])}
        if mail_format.is_html and settings.escape_html
        else {}
    )
    rendered = {
        "subject": render_template(mail_format.subject, **values),
        "body": render_template(mail_format.body, **(values | escaped)),
    }
    return balances.withColumns({"sender": F.lit(settings.sender), **rendered})


def build_message_payloads(
    emails: DataFrame, format_name: str, payload: Column
) -> DataFrame:
    """Add the payload and format name to rendered emails, replacing the file ``content`` with its SHA-256 digest."""
    payload_cols = {
        "attachment_sha256": F.sha2("content", 256),
        "form": F.lit(format_name),
        "payload": payload,
    }
    return emails.withColumns(payload_cols).drop("content")


def with_skip_reason(df: DataFrame, mail_format: MailFormat) -> DataFrame:
    """Add ``status``, ``error`` and ``level`` to rows with no message, based on ``recipient`` and ``listed``."""
    recipient = F.col("recipient")
    is_skipped = F.lit(mail_format.skips_unaddressed) & ~has_address(recipient)
    status = (
        F.when(is_skipped, "skipped")
        .when(~F.col("listed"), "missing")
        .otherwise("failed")
    )
    error = F.when(
        mail_format.reaches(recipient), "the statement file cannot be read"
    ).otherwise("the address is not usable")
    return df.withColumns(
        {
            "status": status,
            "error": F.when(status == "failed", error),
            "level": status_to_log_level(status),
        }
    )


def decode_envelopes(messages: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Parse email fields using only the raw envelope in each ``payload``. Fields are null if decoding fails."""
    emails = messages.select(
        *passthrough_cols, mime.open_envelope(F.col("payload")).alias("mail")
    )
    mime_parts = emails.select(
        *passthrough_cols, mime.split_parts(F.col("mail")).alias("parts")
    )
    headers, text, attachment = (F.get("parts", i) for i in range(3))
    decoded = mime_parts.select(
        *passthrough_cols,
        mime.header(headers, "To").alias("recipient"),
        mime.part_content(text).cast("string").alias("text"),
        mime.part_file_name(attachment).alias("attachment_name"),
        mime.part_content(attachment).alias("content"),
    )
    # Use the last amount as the balance: the greeting before it is free text and could also match.
    stated_balance = F.try_element_at(
        F.regexp_extract_all("text", F.lit(r"(?<!\d)\d++\.\d{4}(?!\d)"), 0), F.lit(-1)
    )
    return decoded.select(
        *passthrough_cols,
        "recipient",
        stated_balance.try_cast(MONEY).alias("stated_balance"),
        "attachment_name",
        F.octet_length("content").cast("long").alias("attachment_bytes"),
        F.sha2("content", 256).alias("attachment_sha256"),
    )
