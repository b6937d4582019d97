"""Report on email delivery using the mail service's replies and the logs of earlier runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpost.functions.addresses import extract_domain, has_address, normal_address
from ledgerpost.functions.evaluation import compute_once
from ledgerpost.functions.log_lines import status_to_log_level
from ledgerpost.functions.money import ratio
from ledgerpost.functions.times import start_of_month
from ledgerpost.operators.balances import BALANCE_COLUMNS
from ledgerpost.operators.joins import lookup_join
from ledgerpost.operators.log_records import deduplicate_records, parse_records_by_kind
from ledgerpost.operators.replies import (
    MESSAGE_KEY,
    deduplicate_replies,
    is_accepted,
    is_refused,
    message_states,
    next_retry_at,
    with_run_replies,
)
from ledgerpost.operators.statements import with_file_metadata
from ledgerpost.plans.statement_files import load_balances_and_files
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sources import Source, read_table, read_tables

# HyperLogLog with 2 ** 14 registers: 16 KB per month and a standard error of 0.8%.
_SKETCH_BITS = 14


def delivery_outcomes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the run's outcome for each holder with a balance due: skipped, missing, sent, failed or pending."""
    balances, files = load_balances_and_files(spark, source, settings)
    replies = read_table(spark, source, "send_replies")
    status = (
        F.when(~has_address(F.col("email")), "skipped")
        .when(~F.col("listed"), "missing")
        .when(F.col("accepted") > 0, "sent")
        .when(F.col("attempts") > 0, "failed")
        .otherwise("pending")
    )
    outcomes = with_run_replies(
        with_file_metadata(balances, files), replies, settings.run_date
    ).select(
        *BALANCE_COLUMNS,
        status.alias("status"),
        "attempts",
        F.when(status == "failed", F.col("latest.error")).alias("error"),
        status_to_log_level(status).alias("level"),
    )
    return (
        Outputs.of(spark, settings).group_report("delivery_outcomes").replace(outcomes)
    )


def delivery_log_append(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append any unlogged replies to the daily logs and return the log lines for all replies."""
    replies = read_table(spark, source, "send_replies")
    log = Outputs.of(spark, settings).day_log()
    log.add_replies(replies)
    return (
        log.read()
        .where(F.col("reply_id").isNotNull())
        .select("reply_id", "run_date", "log_name", "level", "line")
    )


def retry_queue(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    attempts: int = 4,
    wait_minutes: int = 15
) -> DataFrame:
    """Write the retry decision and next retry time for every message that was never accepted.

    The backoff doubles with each attempt. Retries stop on a permanent failure or at the ``attempts`` limit.
    """
    states = message_states(read_table(spark, source, "send_replies"))
    unsent = states.where(F.col("accepted") == 0).select(
        *MESSAGE_KEY, "attempts", "latest.*"
    )
    should_retry = ~is_refused() & (F.col("attempts") < attempts)
    queue = unsent.select(
        *MESSAGE_KEY,
        "attempts",
        F.col("replied_at").alias("last_at"),
        "status_code",
        "error",
        F.when(should_retry, "retry").otherwise("give_up").alias("action"),
        F.when(should_retry, next_retry_at(wait_minutes)).alias("next_try_at"),
    )
    return Outputs.of(spark, settings).table("retry_queue").replace(queue)


def domain_delivery_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute total acceptances, first-attempt acceptances and the acceptance rate by month and recipient domain."""
    return (
        message_states(read_table(spark, source, "send_replies"))
        .groupBy(
            start_of_month(F.col("run_date")).alias("month"),
            extract_domain(F.col("email")).alias("domain"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum("attempts").alias("attempts"),
            F.count_if(F.col("accepted") > 0).alias("accepted"),
            F.count_if(F.col("first.error").isNull()).alias("accepted_first_try"),
        )
        .withColumn("acceptance_rate", ratio(F.col("accepted"), F.col("messages")))
    )


def failure_reasons(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count failed sends by month and reason (the first line of the error, with numbers masked as ``#``)."""
    log_lines, replies = read_tables(spark, source, "mail_log", "send_replies")
    log_failures = deduplicate_records(
        parse_records_by_kind(log_lines, "failed"), "logged_at", "account", "error"
    )
    reply_failures = deduplicate_replies(
        replies.where(~is_accepted()).select("reply_id", "replied_at", "cu_id", "error")
    )
    failures = log_failures.select("logged_at", "account", "error").union(
        reply_failures.drop("reply_id")
    )

    reason = F.trim(
        F.regexp_replace(F.substring_index("error", "\n", 1), "[0-9]+", "#")
    )
    month = start_of_month(F.col("logged_at"))
    by_account = failures.groupBy(
        month.alias("month"), reason.alias("reason"), "account"
    ).count()
    by_reason = by_account.groupBy("month", "reason").agg(
        F.sum("count").alias("failures"), F.count("*").alias("accounts")
    )
    by_month = by_account.groupBy("month").agg(F.sum("count").alias("in_month"))
    shares = lookup_join(by_reason, by_month, ["month"]).withColumn(
        "share", ratio(F.col("failures"), F.col("in_month"))
    )
    return shares.drop("in_month")


def distinct_recipients(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate monthly and cumulative distinct recipient counts.

    Stores one HyperLogLog sketch per month, which ``estimate_distinct_recipients`` can merge for any month range.
    """
    log_lines, replies = read_tables(spark, source, "mail_log", "send_replies")
    logged_sends = parse_records_by_kind(log_lines, "sent").select("logged_at", "email")
    deliveries = logged_sends.union(
        replies.where(is_accepted()).select("replied_at", "email")
    )
    address = compute_once(normal_address(F.col("email")))
    sketches = (
        deliveries.select(
            start_of_month(F.col("logged_at")).alias("month"), address.alias("address")
        )
        .where(~F.col("address").isin("", settings.trial_address.lower()))
        .groupBy("month")
        .agg(F.hll_sketch_agg("address", _SKETCH_BITS).alias("sketch"))
    )
    stored_sketches = (
        Outputs.of(spark, settings).table("recipient_sketches").replace(sketches)
    )
    cumulative_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return stored_sketches.select(
        "month",
        F.hll_sketch_estimate("sketch").alias("recipients"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "recipients_to_date"
        ),
    )


def estimate_distinct_recipients(
    outputs: Outputs, first_month: date, last_month: date
) -> int:
    """Estimate the distinct recipient count for an inclusive month range by merging the stored sketches."""
    sketches = (
        outputs.table("recipient_sketches")
        .read()
        .where(F.col("month").between(first_month, last_month))
    )
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0]
