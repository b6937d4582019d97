"""Daily log format. Formatting and parsing share the same message templates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerpost.functions.templates import render_template, match_template
from ledgerpost.functions.times import format_date_stamp, log_time
from ledgerpost.schemas import TIME

# Templates for the log line, the file name, and each record type's message.
LINE_TEMPLATE = "{time} - {level} - {message}"
LOG_NAME_TEMPLATE = "email_log_{day}.txt"
MESSAGE_TEMPLATES = {
    "start": "Mail service initialized successfully",
    "loaded": "Successfully retrieved customer data from database",
    "source_error": "Database connection error: {error}",
    "attached": "Attached PDF: {path}",
    "missing": "PDF not found for cu_id {account}: {path}",
    "sent": "Email sent to {email} for cu_id {account}",
    "failed": "Failed to send email to {email} for cu_id {account}: {error}",
}
FIELDS = ("account", "email", "path", "error")

_RECORD_START = (
    r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - (?:INFO|WARNING|ERROR) - "
)
_TIME_LENGTH = len("2025-05-05 08:07:59,160")
_SEPARATOR = " - "


def format_log_message(kind: str, **fields: Column) -> Column:
    return render_template(MESSAGE_TEMPLATES[kind], **fields)


def format_log_line(time: Column, level: Column, message: Column) -> Column:
    return render_template(
        LINE_TEMPLATE, time=log_time(time), level=level, message=message
    )


def format_log_name(run_date: Column) -> Column:
    return render_template(LOG_NAME_TEMPLATE, day=format_date_stamp(run_date))


def status_to_log_level(status: Column) -> Column:
    """Map an account's status to a log level, or null for statuses that are not logged."""
    is_success = status.isin("ready", "sent")
    return (
        F.when(is_success, "INFO")
        .when(status == "missing", "WARNING")
        .when(status == "failed", "ERROR")
    )


def run_date_of(log_file: Column) -> Column:
    """Parse the run date from a log file name; null if the name has no valid date."""
    date_stamp = F.regexp_extract(log_file, r"email_log_((?!0000)\d{8})\.txt\z", 1)
    return F.regexp_replace(date_stamp, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3").try_cast(
        "date"
    )


def parse_record_time(line: Column) -> Column:
    """Parse a log record's timestamp; null if the line is not a record."""
    text = F.replace(F.substring(line, 1, _TIME_LENGTH), F.lit(","), F.lit("."))
    return F.when(line.rlike(_RECORD_START), text.try_cast(TIME))


def parse_record_level(line: Column) -> Column:
    """Extract the log level. Assumes the line is a valid record."""
    return F.substring_index(F.substring_index(line, _SEPARATOR, 2), _SEPARATOR, -1)


def parse_record_message(line: Column) -> Column:
    """Extract the message. Assumes the line is a valid record."""
    return F.substr(
        line,
        F.octet_length(F.substring_index(line, _SEPARATOR, 2)) + len(_SEPARATOR) + 1,
    )


def parse_message_fields(message: Column) -> dict[str, Column]:
    """Parse a message into ``kind`` (a ``MESSAGE_TEMPLATES`` key or ``other``) and ``FIELDS`` (verbatim or null)."""
    matches = {
        kind: match_template(message, template)
        for kind, template in MESSAGE_TEMPLATES.items()
    }
    kind = F.coalesce(
        *(F.when(is_match, kind) for kind, (is_match, _) in matches.items()),
        F.lit("other")
    )
    fields = {
        name: F.coalesce(
            *(
                F.when(is_match, values[name])
                for is_match, values in matches.values()
                if name in values
            )
        )
        for name in FIELDS
    }
    return {"kind": kind, **fields}
