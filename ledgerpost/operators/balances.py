"""Compute each account holder's outstanding balance from invoices and accounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpost.functions.addresses import has_address
from ledgerpost.functions.money import to_money
from ledgerpost.functions.names import account_number, normalize_key
from ledgerpost.operators.joins import lookup_join
from ledgerpost.operators.ranking import first_rows
from ledgerpost.settings import Settings

# Composite key for an account holder, since cu_id is not unique in the account master.
HOLDER_COLUMNS = ("cu_id", "num", "bill_name", "greeting", "email")
BALANCE_COLUMNS = (*HOLDER_COLUMNS, "account", "balance_due")

# Sort lexicographically by account number ('10' before '9'), or by the padded id.
SORT_ORDERS = {"trimmed": ("account", *HOLDER_COLUMNS), "stored": HOLDER_COLUMNS}


def is_open() -> Column:
    """Check whether the invoice total exceeds the amount paid. An invoice with a null amount is not open."""
    return F.expr("inv_total > inv_paid")


def unpaid_amount() -> Column:
    return F.expr("inv_total - inv_paid")


def open_invoices(invoices: DataFrame) -> DataFrame:
    """Return the invoices with an unpaid amount. Overpaid invoices do not reduce a balance."""
    return invoices.where(is_open())


def accounts_in_group(accounts: DataFrame, group_code: str) -> DataFrame:
    return accounts.where(F.col("p_grp_code") == group_code)


def aggregate_open_invoices(invoices: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the ``open_invoices`` count, ``open_amount`` and any extra aggregates for each billed ``cu_id``.

    Jobs join these totals rather than individual invoices, so an account's invoices are
    pre-aggregated map-side, however many it has.
    """
    return (
        open_invoices(invoices)
        .where(F.col("inv_cu_id").isNotNull())
        .groupBy(F.col("inv_cu_id").alias("cu_id"))
        .agg(
            F.count("*").alias("open_invoices"),
            to_money(F.sum(unpaid_amount())).alias("open_amount"),
            *extra_aggs,
        )
    )


def deduplicate_holders(
    accounts: DataFrame, keys: Sequence[str] = HOLDER_COLUMNS
) -> DataFrame:
    """Return one row per holder, with its row count in the account master as ``copies``."""
    return accounts.groupBy(*keys).agg(F.count("*").alias("copies"))


def join_holder_totals(account_holders: DataFrame, totals: DataFrame) -> DataFrame:
    """Return holders with an outstanding balance, adding their totals, ``account`` number and ``balance_due``.

    As in a direct join of invoices to accounts, a holder listed twice is billed twice.
    """
    billed = account_holders.join(totals.where(F.col("open_amount") > 0), "cu_id")
    return billed.withColumns(
        {
            "account": account_number(F.col("cu_id")),
            "balance_due": to_money(F.expr("open_amount * copies")),
        }
    )


def compute_balances(
    accounts: DataFrame, invoices: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``BALANCE_COLUMNS`` for the holders to bill in the configured billing group."""
    if settings.loose_keys:
        return compute_normalized_key_balances(
            accounts, invoices, settings.group_code
        ).select(*BALANCE_COLUMNS)
    holders = deduplicate_holders(accounts_in_group(accounts, settings.group_code))
    return join_holder_totals(holders, aggregate_open_invoices(invoices)).select(
        *BALANCE_COLUMNS
    )


def compute_balances_by_group(accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return ``p_grp_code`` and ``BALANCE_COLUMNS`` for the outstanding balances in all billing groups."""
    billed = join_holder_totals(
        deduplicate_holders(accounts, ("p_grp_code", *HOLDER_COLUMNS)),
        aggregate_open_invoices(invoices),
    )
    return billed.select("p_grp_code", *BALANCE_COLUMNS)


def compute_normalized_key_balances(
    accounts: DataFrame, invoices: DataFrame, group_code: str
) -> DataFrame:
    """Compute balances, ignoring case and trailing spaces when matching ids and group codes.

    ``loose_only_due`` is the part of each balance that exact matching would not bill.
    """
    group_col = F.col("p_grp_code")
    holders = (
        accounts.where(normalize_key(group_col) == normalize_key(F.lit(group_code)))
        .groupBy(*HOLDER_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(group_col == group_code).alias("exact_copies"),
        )
        .withColumn("loose_id", normalize_key(F.col("cu_id")))
    )
    exact_totals = aggregate_open_invoices(invoices).select("cu_id", "open_amount")
    normalized_totals = exact_totals.groupBy(
        normalize_key(F.col("cu_id")).alias("loose_id")
    ).agg(F.sum("open_amount").alias("loose_amount"))
    balance_due = to_money(F.expr("loose_amount * copies"))
    exact_match_due = to_money(F.expr("coalesce(open_amount, 0) * exact_copies"))
    return lookup_join(
        lookup_join(holders, normalized_totals, ["loose_id"]),
        exact_totals,
        ["cu_id"],
        "left",
    ).select(
        *HOLDER_COLUMNS,
        account_number(F.col("cu_id")).alias("account"),
        balance_due.alias("balance_due"),
        to_money(balance_due - exact_match_due).alias("loose_only_due"),
    )


def open_totals_by_group(accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the open totals for each distinct ``p_grp_code`` and ``cu_id``. Duplicate accounts count once."""
    return lookup_join(
        accounts.select("p_grp_code", "cu_id").distinct(),
        aggregate_open_invoices(invoices),
        ["cu_id"],
    )


def customer_ids_in_group(accounts: DataFrame, group_code: str) -> DataFrame:
    """Return the distinct ``cu_id`` values in a billing group."""
    return accounts_in_group(accounts, group_code).select("cu_id").distinct()


def take_first_balances(balances: DataFrame, limit: int, sort_order: str) -> DataFrame:
    """Return the first ``limit`` balance rows in one of the ``SORT_ORDERS``, with their ``position``."""
    return first_rows(balances, SORT_ORDERS[sort_order], limit)


def filter_sendable(balances: DataFrame) -> DataFrame:
    """Keep the rows with an email address and a positive balance."""
    return balances.where(has_address(F.col("email")) & (F.col("balance_due") > 0))
