"""Inputs for single-group billing jobs, with predicate pushdown for database sources."""

import re

from pyspark.sql import DataFrame, SparkSession

from ledgerpost.settings import Settings
from ledgerpost.sources.database import Database
from ledgerpost.sources.tables import Source, read_tables, get_reader


def billing_tables(
    spark: SparkSession, source: Source, settings: Settings, *extra_tables: str
) -> list[DataFrame]:
    """Read the group's ``accounts``, the open invoices in ``inv_head``, and any ``extra_tables`` in full.

    The first two may contain additional rows, so callers must still filter them.
    """
    readers = {
        name: get_reader(source, name)
        for name in ("accounts", "inv_head", *extra_tables)
    }
    for name, predicate in ("accounts", _build_group_pushdown_predicate(settings)), (
        "inv_head",
        "inv_total > inv_paid",
    ):
        if isinstance(readers[name], Database):
            readers[name] = readers[name].where(name, predicate)
    return read_tables(spark, readers, *readers)


def _build_group_pushdown_predicate(settings: Settings) -> str:
    """Build a group predicate that is safe in every SQL dialect.

    Special characters become wildcards; Spark applies the exact filter afterwards.
    """
    pattern = re.sub("[^A-Za-z0-9 -]+", "%", settings.group_code)
    if settings.loose_keys:
        return f"UPPER(p_grp_code) LIKE '{pattern.rstrip().upper()}%'"
    return f"p_grp_code LIKE '{pattern}'"
