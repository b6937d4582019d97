"""Data quality checks for invoices and accounts that a run would drop, duplicate or misstate."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.functions.addresses import is_blank
from ledgerpost.functions.money import to_money, to_money_or_zero
from ledgerpost.functions.times import start_of_day
from ledgerpost.operators.balances import (
    accounts_in_group,
    deduplicate_holders,
    is_open,
    open_invoices,
    aggregate_open_invoices,
    unpaid_amount,
)
from ledgerpost.operators.joins import skew_join, lookup_join
from ledgerpost.operators.windows import build_ordered_groups, overall, running
from ledgerpost.session import run_concurrently
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sources import Source, read_table, read_tables
from ledgerpost.workspace import stage


def ledger_validation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split invoices into clean and quarantine tables, and return the quarantined rows with their failed checks.

    Only orphaned account ids are joined back, so invoices are not shuffled as long as that set is small.
    """
    accounts, invoices = read_tables(spark, source, "accounts", "inv_head")
    billed_ids = invoices.select("inv_cu_id").distinct()
    orphaned_ids = stage(
        _filter_orphaned_ids(billed_ids, accounts).withColumn("unknown", F.lit(True))
    )
    is_id_blank = is_blank(F.col("inv_cu_id"))
    checks = {
        "no_account_id": is_id_blank,
        "unknown_account": F.col("unknown") & ~is_id_blank,
        "null_amount": F.expr("inv_total IS NULL OR inv_paid IS NULL"),
        "negative_amount": F.expr("inv_total < 0 OR inv_paid < 0"),
        "no_date": F.expr("inv_date IS NULL"),
        "future_date": F.col("inv_date")
        >= start_of_day(settings.run_date + timedelta(days=1)),
    }
    problems = [F.when(condition, name) for name, condition in checks.items()]
    flagged = skew_join(invoices, orphaned_ids, "inv_cu_id", "left")
    is_clean = F.coalesce(*problems).isNull()
    invalid = flagged.where(~is_clean).select(
        *invoices.columns, F.array_compact(F.array(*problems)).alias("problems")
    )

    outputs = Outputs.of(spark, settings)
    quarantined, _ = run_concurrently(
        spark,
        lambda: outputs.table("quarantined_invoices").replace(invalid),
        lambda: outputs.table("clean_invoices").replace(
            flagged.where(is_clean).drop("unknown")
        ),
    )
    return quarantined


def _filter_orphaned_ids(billed_ids: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the rows with no matching account. The input is already grouped by ``inv_cu_id``."""
    # Use an outer join: Spark would push an anti join below the aggregation and shuffle individual invoices.
    joined = billed_ids.join(
        accounts.select("cu_id").distinct(), F.expr("inv_cu_id = cu_id"), "left"
    )
    return joined.where("cu_id IS NULL").drop("cu_id")


def ledger_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute control totals, assigning each invoice to one bucket by why it is or is not on a statement.

    ``stated_amount`` is the amount the run prints. It exceeds ``net_amount`` when accounts are duplicated.
    """
    accounts, invoices = read_tables(spark, source, "accounts", "inv_head")
    closed_bucket = (
        F.when(unpaid_amount().isNull(), "null_amount")
        .when(unpaid_amount() == 0, "settled")
        .when(unpaid_amount() < 0, "overpaid")
    ).alias("closed_as")
    # Only open invoices need the account join key, so the rest pre-aggregate to three rows before the shuffle.
    invoice_totals = invoices.groupBy(
        closed_bucket, F.when(is_open(), F.col("inv_cu_id")).alias("cu_id")
    ).agg(F.count("*").alias("invoices"), F.sum(unpaid_amount()).alias("net"))
    billed_counts = accounts.groupBy("cu_id").agg(
        F.count_if(F.col("p_grp_code") == settings.group_code).alias("billed")
    )
    times_billed = F.col("billed")
    open_bucket = (
        F.when(times_billed.isNull(), "no_account")
        .when(times_billed == 0, "other_group")
        .otherwise("billed")
    )
    return (
        invoice_totals.join(billed_counts, "cu_id", "left")
        .groupBy(F.coalesce("closed_as", open_bucket).alias("bucket"))
        .agg(
            F.sum("invoices").alias("invoices"),
            to_money(F.sum("net")).alias("net_amount"),
            to_money_or_zero(F.sum(F.col("net") * times_billed)).alias("stated_amount"),
        )
    )


def orphan_invoices(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return open totals per orphaned id, suggesting an account if exactly one has the same normalized id."""
    accounts, invoices = read_tables(spark, source, "accounts", "inv_head")
    account_ids = accounts.select("cu_id").distinct()
    totals = (
        open_invoices(invoices)
        .groupBy("inv_cu_id")
        .agg(
            F.count("*").alias("invoices"),
            to_money(F.sum(unpaid_amount())).alias("open_amount"),
        )
    )
    orphans = _filter_orphaned_ids(totals, accounts)
    candidates = account_ids.groupBy(F.lower(F.trim("cu_id")).alias("spelling")).agg(
        F.count("*").alias("candidates"), F.min("cu_id").alias("candidate")
    )
    return lookup_join(
        orphans.withColumn("spelling", F.lower(F.trim("inv_cu_id"))),
        candidates,
        ["spelling"],
        "left",
    ).select(
        *totals.columns,
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("candidate")).alias("suggested_cu_id"),
    )


def duplicate_account_exposure(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the email count and overstated debt for each duplicated account id in the billing group."""
    accounts, invoices = read_tables(spark, source, "accounts", "inv_head")
    duplicates = (
        deduplicate_holders(accounts_in_group(accounts, settings.group_code))
        .groupBy("cu_id")
        .agg(
            F.sum("copies").alias("account_rows"),
            F.count("*").alias("variants"),
            F.max("copies").alias("most"),
        )
        .where("account_rows > 1")
    )
    true_due = to_money_or_zero(F.col("open_amount"))
    return duplicates.join(aggregate_open_invoices(invoices), "cu_id", "left").select(
        "cu_id",
        "account_rows",
        "variants",
        true_due.alias("true_due"),
        to_money(true_due * F.col("most")).alias("highest_stated"),
        to_money(true_due * (F.col("account_rows") - 1)).alias("overstated"),
    )


def double_entered_invoices(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find invoices that duplicate an earlier invoice's account, timestamp and total under a new id.

    Counting 64-bit hashes filters out nearly all invoices; the remaining candidates are compared exactly.
    """
    invoices = read_table(spark, source, "inv_head")
    match_keys = ["inv_cu_id", "inv_date", "inv_total"]
    comparable = invoices.where(
        "inv_cu_id IS NOT NULL AND inv_date IS NOT NULL AND inv_total > 0"
    )
    hashed = comparable.withColumn("fingerprint", F.xxhash64(*match_keys))
    duplicate_hashes = stage(
        hashed.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    open_amount = to_money_or_zero(F.when(is_open(), unpaid_amount())).alias(
        "open_amount"
    )
    candidates = stage(
        skew_join(hashed, duplicate_hashes, "fingerprint").select(
            "inv_id", *match_keys, open_amount
        )
    ).rows

    match_groups = candidates.groupBy(*match_keys).agg(
        F.min("inv_id").alias("original_inv_id"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(candidates, match_groups, match_keys).where(
        "inv_id != original_inv_id"
    )
    return duplicates.select(
        "inv_id", "original_inv_id", *match_keys, "copies", "open_amount"
    )


def unusual_open_invoices(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    factor: int = 10,
    least_history: int = 5
) -> DataFrame:
    """Find open invoices above ``factor`` times the account's median total, e.g. from a missing decimal point.

    Uses the exact lower median of positive totals, for accounts with at least ``least_history`` of them.
    The account's minimum total is a lower bound on the median, which prunes most accounts before sorting.
    """
    invoices = read_table(spark, source, "inv_head").where(
        "inv_cu_id IS NOT NULL AND inv_total > 0"
    )
    total = F.col("inv_total")
    open_total = F.when(is_open(), total)
    min_threshold = F.col("lowest") * factor
    candidate_accounts = stage(
        invoices.groupBy("inv_cu_id")
        .agg(
            F.count("*").alias("history"),
            F.min(total).alias("lowest"),
            F.max(open_total).alias("highest_open"),
        )
        .where(
            (F.col("history") >= least_history)
            & (F.col("highest_open") > min_threshold)
        )
        .drop("highest_open")
    )
    # Keep the invoice id only for potential outliers; aggregate the rest into counts per total.
    candidate_invoice_id = F.when(open_total > min_threshold, F.col("inv_id")).alias(
        "inv_id"
    )
    histories = skew_join(invoices.drop("inv_date"), candidate_accounts, "inv_cu_id")
    counts_by_total = stage(
        histories.groupBy("inv_cu_id", "history", total, candidate_invoice_id).count()
    )
    upper_half_total = F.when(F.expr("2 * reached >= history"), total)
    ranked = (
        build_ordered_groups(counts_by_total, ["inv_cu_id"], ["inv_total", "inv_id"])
        .with_columns(reached=running(F.sum, F.col("count")))
        .with_columns(usual_total=overall(F.min, upper_half_total))
    )
    outliers = ranked.rows.where(
        F.col("inv_id").isNotNull() & (total > F.col("usual_total") * factor)
    )
    return outliers.select("inv_id", "inv_cu_id", "inv_total", "usual_total", "history")
