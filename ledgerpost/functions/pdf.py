"""Byte-level checks of PDF files. Content need not be valid text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER = b"%PDF-"
EOF_MARKER = b"%%EOF"
EOF_SEARCH_BYTES = 1024
TITLE_PREFIX = "/Title (Statement "


def has_pdf_header(content: Column) -> Column:
    return F.startswith(content, F.lit(HEADER))


def has_eof_marker(content: Column) -> Column:
    """Check for the EOF marker in the trailing bytes that PDF readers search."""
    return F.contains(
        F.substring(content, -EOF_SEARCH_BYTES, EOF_SEARCH_BYTES), F.lit(EOF_MARKER)
    )


def extract_account_from_title(content: Column) -> Column:
    """Extract the account from the first statement title; null if it is missing or not valid UTF-8."""
    # These functions search raw bytes without decoding, so they are safe on binary streams.
    before = F.substring_index(content.cast("string"), TITLE_PREFIX, 1)
    after = F.substr(content, F.octet_length(before) + len(TITLE_PREFIX) + 1).cast(
        "string"
    )
    return F.when(
        after.contains(")"), F.try_validate_utf8(F.substring_index(after, ")", 1))
    )
