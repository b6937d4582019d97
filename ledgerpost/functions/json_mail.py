"""Nested JSON email payloads for a mail service's HTTP API."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pdf_attachment(file_name: Column, content: Column) -> Column:
    """Build one element of an email's ``attachments``. Its bytes serialize to JSON as unwrapped base64."""
    return F.struct(
        content.alias("content"),
        file_name.alias("filename"),
        F.lit("application/pdf").alias("type"),
        F.lit("attachment").alias("disposition"),
    )


def json_mail(
    sender: Column,
    reply_to: Column,
    recipient: Column,
    subject: Column,
    **content: Column
) -> Column:
    """Serialize an email to JSON. ``content`` supplies ``html`` or ``text``, and optionally ``attachments``."""
    fields = {
        "from": sender,
        "reply_to": reply_to,
        "to": recipient,
        "subject": subject,
        **content,
    }
    return F.to_json(F.struct(*(value.alias(name) for name, value in fields.items())))


def first_attachment(payload: Column) -> Column:
    """Extract the first attachment's base64 content by regex; Spark's JSON parser returns null above 20 MB."""
    return F.regexp_extract(payload, r'"attachments":\[\{"content":"([^"]*+)"', 1)
