"""Incremental balance updates from invoice and change streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.functions.money import to_money
from ledgerpost.operators.balances import (
    BALANCE_COLUMNS,
    HOLDER_COLUMNS,
    accounts_in_group,
    join_holder_totals,
    deduplicate_holders,
    open_invoices,
    aggregate_open_invoices,
    unpaid_amount,
)
from ledgerpost.operators.changes import to_initial_ledger, get_latest_changes
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sinks.tables import KeyedTable
from ledgerpost.sources import Source, read_table, stream_table
from ledgerpost.streaming.runner import run_stream
from ledgerpost.workspace import scratch_scope, stage

_AMOUNT_COLUMNS = ("inv_cu_id", "inv_total", "inv_paid")


def stream_account_balances(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the group's balances as invoices arrive, so a statement run can start at any time.

    The streaming state is one running total per customer ID. The group's holders are computed once
    at startup and joined only to the totals that changed.
    """
    holders = deduplicate_holders(
        accounts_in_group(read_table(spark, source, "accounts"), settings.group_code)
    )
    totals = aggregate_open_invoices(
        stream_table(spark, source, "inv_head"),
        F.max("inv_date").alias("newest_invoice"),
    )
    outputs = Outputs.of(spark, settings)
    name = f"live_balances/{outputs.group_path}"
    table = outputs.keyed_table(
        name, *HOLDER_COLUMNS, schema=_compute_balances(holders, totals).schema
    )

    with scratch_scope():
        staged_holders = stage(holders).rows

        def process_batch(batch_df: DataFrame) -> None:
            # Staging consumes the whole batch, so all of its state is committed even if no account matches.
            table.upsert(_compute_balances(staged_holders, stage(batch_df).join_side()))

        run_stream(totals, process_batch, name, outputs)
    return table.read()


def _compute_balances(holders: DataFrame, totals: DataFrame) -> DataFrame:
    balances = join_holder_totals(holders, totals)
    return balances.select(
        *BALANCE_COLUMNS, F.expr("open_invoices * copies AS invoices"), "newest_invoice"
    )


def stream_ledger_changes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply payments, voids and reassignments from the change feed to each customer's open amount.

    Open or changed invoices are stored alongside the amounts. Most invoices are neither, and do
    not affect the amounts until a change record supplies their full row.
    """
    invoices = read_table(spark, source, "inv_head")
    changes = stream_table(spark, source, "inv_changes")
    outputs = Outputs.of(spark, settings)
    ledger = outputs.keyed_table("live_invoices", "inv_id")
    amounts = outputs.keyed_table("open_amounts", "inv_cu_id")
    if not ledger.exists:
        ledger.replace(to_initial_ledger(open_invoices(invoices)))
    if not amounts.exists:
        amounts.replace(_sum_entries(_to_signed_entries(ledger.read(), 1)))
    run_stream(
        changes,
        lambda batch_df: apply_changes(ledger, amounts, batch_df),
        "open_amounts",
        outputs,
    )
    return amounts.read()


def apply_changes(ledger: KeyedTable, amounts: KeyedTable, changes: DataFrame) -> None:
    """Upsert changed invoices, subtracting their old values from the amounts and adding the new ones.

    Changes already in the ledger are skipped. The amounts are written first: if the job stops before
    the ledger write, the replayed batch gets the same batch ID and the amounts table ignores it.
    """
    batch_id = ledger.last_batch + 1
    latest = stage(get_latest_changes(changes))
    stored = ledger.read(only=latest.join_side().select("inv_id"))
    previous = stored.select(
        "inv_id", F.struct("last_change_id", *_AMOUNT_COLUMNS).alias("old")
    )
    is_newer = F.expr(
        "old.last_change_id IS NULL OR last_change_id > old.last_change_id"
    )
    applied = stage(latest.rows.join(previous, "inv_id", "left").where(is_newer)).rows

    deltas = stage(
        _sum_entries(
            _to_signed_entries(applied, 1).union(
                _to_signed_entries(applied.select("old.*"), -1)
            )
        )
    )
    updated = _sum_entries(
        amounts.read(only=deltas.join_side().select("inv_cu_id")).unionByName(
            deltas.rows
        )
    )
    amounts.upsert(updated, remove=F.expr("open_invoices = 0"), batch=batch_id)
    ledger.upsert(applied.drop("old"), batch=batch_id)


def _to_signed_entries(invoices: DataFrame, sign: int) -> DataFrame:
    unpaid = open_invoices(invoices).where(F.col("inv_cu_id").isNotNull())
    return unpaid.select(
        "inv_cu_id",
        F.lit(sign).alias("open_invoices"),
        to_money(unpaid_amount() * sign).alias("open_amount"),
    )


def _sum_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("inv_cu_id").agg(
        F.sum("open_invoices").alias("open_invoices"),
        to_money(F.sum("open_amount")).alias("open_amount"),
    )
