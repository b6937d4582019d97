"""Apply the change data capture (CDC) feed to invoices, handling out-of-order changes."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVOICE_VALUE_COLUMNS = ("inv_cu_id", "inv_date", "inv_total", "inv_paid")


def to_initial_ledger(invoices: DataFrame) -> DataFrame:
    """Convert invoices to ledger rows with no changes applied."""
    null_change_id = F.lit(None).cast("long").alias("last_change_id")
    return invoices.select(
        "inv_id", *INVOICE_VALUE_COLUMNS, null_change_id, F.lit(False).alias("deleted")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each invoice as a ledger row.

    A deleted invoice keeps a tombstone with null values, so a late-arriving older change cannot restore it.
    """
    latest = changes.groupBy("inv_id").agg(
        F.max_by(F.struct("*"), "change_id").alias("change")
    )
    is_deleted = F.col("change.op") == "D"
    value_columns = [
        F.when(~is_deleted, F.col("change")[name]).alias(name)
        for name in INVOICE_VALUE_COLUMNS
    ]
    return latest.select(
        "inv_id",
        *value_columns,
        F.col("change.change_id").alias("last_change_id"),
        is_deleted.alias("deleted")
    )


def apply_changes(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the invoices after applying all upserts and deletes in the change feed."""
    unchanged = invoices.join(
        changes.select("inv_id").distinct(), "inv_id", "left_anti"
    )
    return unchanged.unionByName(
        get_latest_changes(changes).where("NOT deleted").select(*invoices.columns)
    )


def filter_newer_changes(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep the candidate ledger rows that are newer than the last change applied to their invoice."""
    applied = ledger.select(
        F.col("inv_id").alias("applied_to"), F.col("last_change_id").alias("applied")
    )
    return candidates.join(
        applied,
        F.expr("inv_id = applied_to AND last_change_id <= applied"),
        "left_anti",
    )


def split_by_date_range(
    df: DataFrame, time_col: Column, max_batches: int
) -> list[DataFrame]:
    """Split a backlog into at most ``max_batches`` near-equal date ranges, oldest first, with predicate pushdown."""
    epoch_day = F.unix_date(time_col.cast("date"))
    min_day, max_day = df.agg(F.min(epoch_day), F.max(epoch_day)).first()
    if min_day is None:
        return []
    boundary_days = sorted(
        {
            min_day + (max_day - min_day + 1) * i // max_batches
            for i in range(max_batches + 1)
        }
    )
    boundaries = [F.date_from_unix_date(F.lit(day)) for day in boundary_days]
    return [
        df.where((time_col >= start) & (time_col < end))
        for start, end in pairwise(boundaries)
    ]
