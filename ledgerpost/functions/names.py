"""Helpers for account numbers and statement file names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerpost.functions.templates import render_template

STATEMENT_FILE = "os_{account}.pdf"


def account_number(cu_id: Column) -> Column:
    """Left-trim the id to get the form shown to customers and used in file names. Trailing spaces are preserved."""
    return F.ltrim(cu_id)


def normalize_key(text: Column) -> Column:
    """Normalize a key to match a database collation that ignores case and trailing spaces."""
    return F.lower(F.rtrim(text))


def statement_path(account: Column, folder: str) -> Column:
    """Build the expected path of the account's statement file."""
    return F.concat(
        F.lit(f"{folder}/"), render_template(STATEMENT_FILE, account=account)
    )


def extract_account_from_path(path: Column, folder: str) -> Column:
    """Extract the account from the name of a statement file directly in ``folder``; null for any other path."""
    prefix, suffix = STATEMENT_FILE.split("{account}")
    pattern = rf"\A{re.escape(f'{folder}/{prefix}')}([^/]+){re.escape(suffix)}\z"
    return F.nullif(F.regexp_extract(path, pattern, 1), F.lit(""))


def base_name(path: Column) -> Column:
    """Return the text after the last slash, or the whole path if it has none."""
    return F.substring_index(path, "/", -1)


def base_name_any_separator(path: Column) -> Column:
    """Return the base name of a POSIX or Windows path."""
    return F.substring_index(base_name(path), "\\", -1)
