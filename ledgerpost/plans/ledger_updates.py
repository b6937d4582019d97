"""Keep the stored ledger and balance tables in sync with the change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpost.functions.money import to_money, to_money_or_zero, sum_where
from ledgerpost.operators.balances import is_open, open_invoices, unpaid_amount
from ledgerpost.operators.changes import (
    to_initial_ledger,
    split_by_date_range,
    get_latest_changes,
    filter_newer_changes,
)
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sinks.tables import KeyedTable
from ledgerpost.sources import Source, read_tables
from ledgerpost.workspace import stage


def ledger_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    batches: int = 2,
) -> DataFrame:
    """Merge the change feed into the ``ledger`` table and return its non-deleted invoices.

    The first run does a full load of ``inv_head``; after that only changed rows are written. The feed is split
    into ``batches`` date ranges, each committed separately, so an interruption loses at most one batch.
    """
    invoices, changes = read_tables(spark, source, "inv_head", "inv_changes")
    ledger = Outputs.of(spark, settings).keyed_table("ledger", "inv_id")
    if not ledger.exists:
        ledger.replace(to_initial_ledger(invoices))
    for batch in split_by_date_range(changes, F.col("changed_at"), batches):
        merge_changes(ledger, batch)
    return ledger.read().where(~F.col("deleted")).drop("deleted")


def merge_changes(ledger: KeyedTable, changes: DataFrame) -> None:
    """Upsert a batch of changes into the ledger, ignoring stale or already applied changes."""
    ledger.upsert(filter_newer_changes(get_latest_changes(changes), ledger.read()))


def balance_refresh(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the ``balances`` table and return the account ids whose balance the feed changed."""
    invoices, changes = read_tables(spark, source, "inv_head", "inv_changes")
    balances = stage(_compute_balances_before_and_after(invoices, changes)).rows
    before = F.col("balance_before")
    after = F.col("balance_after")

    table = Outputs.of(spark, settings).keyed_table("balances", "inv_cu_id")
    if not table.exists:
        table.replace(
            balances.where(before > 0).select("inv_cu_id", before.alias("balance"))
        )
    new_balance = to_money_or_zero(after)
    outdated = balances.join(table.read(), "inv_cu_id", "full").where(
        new_balance != to_money_or_zero(F.col("balance"))
    )
    table.upsert(
        outdated.select("inv_cu_id", new_balance.alias("balance")),
        remove=F.col("balance") == 0,
    )

    kind = (
        F.when(before == 0, "new_debt")
        .when(after == 0, "cleared")
        .when(after > before, "up")
        .otherwise("down")
    )
    return balances.where(before != after).withColumns(
        {"movement": to_money(after - before), "kind": kind}
    )


def _compute_balances_before_and_after(
    invoices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute each account id's balance before and after the changes in a single pass over the invoices."""
    changed_ids = changes.select("inv_id").distinct().withColumn("touched", F.lit(True))
    snapshot = open_invoices(invoices).join(changed_ids, "inv_id", "left")
    snapshot = snapshot.select(
        "inv_cu_id",
        unpaid_amount().alias("before"),
        F.when(F.col("touched").isNull(), unpaid_amount()).alias("after"),
    )
    updates = open_invoices(get_latest_changes(changes)).select(
        "inv_cu_id", unpaid_amount().alias("after")
    )
    return (
        snapshot.unionByName(updates, allowMissingColumns=True)
        .where(F.col("inv_cu_id").isNotNull())
        .groupBy("inv_cu_id")
        .agg(
            *(
                to_money_or_zero(F.sum(name)).alias(f"balance_{name}")
                for name in ("before", "after")
            )
        )
    )


def daily_receivables(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll total open receivables forward through the change feed, with the amounts added and cleared each day.

    An invoice's state on any day comes from its highest ``change_id`` so far, so late-arriving older
    changes have no effect. Changes are reduced to one per invoice and day before sorting.
    """
    invoices, changes = read_tables(spark, source, "inv_head", "inv_changes")
    open_amount = F.when((F.col("op") != "D") & is_open(), unpaid_amount()).otherwise(0)
    daily_changes = changes.groupBy(
        "inv_id", F.col("changed_at").cast("date").alias("day")
    ).agg(
        F.max("change_id").alias("change_id"),
        F.max_by(open_amount, "change_id").alias("amount"),
    )
    # Rows from the initial ledger snapshot get a null day, which sorts first.
    snapshot = open_invoices(invoices).select("inv_id", unpaid_amount().alias("amount"))
    invoice_window = Window.partitionBy("inv_id").orderBy("day")
    delta = F.col("move")
    daily_totals = (
        daily_changes.unionByName(snapshot, allowMissingColumns=True)
        .withColumn(
            "standing",
            F.coalesce(F.max_by("amount", "change_id").over(invoice_window), "amount"),
        )
        .withColumn(
            "move",
            F.col("standing") - F.lag("standing", default=0).over(invoice_window),
        )
        .groupBy("day")
        .agg(
            sum_where(delta > 0, delta).alias("added"),
            sum_where(delta < 0, -delta).alias("cleared"),
        )
        .withColumn(
            "closing",
            to_money(F.expr("sum(added - cleared)").over(Window.orderBy("day"))),
        )
    )
    opening = to_money(F.expr("closing - added + cleared")).alias("opening")
    return daily_totals.where("day IS NOT NULL").select(
        "day", opening, "added", "cleared", "closing"
    )
