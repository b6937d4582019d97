"""Derive each message's delivery state from the mail service's replies."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpost.functions.addresses import normal_address
from ledgerpost.functions.log_lines import status_to_log_level, format_log_message
from ledgerpost.operators.joins import skew_join, lookup_join
from ledgerpost.workspace import stage

# A message is uniquely identified by its run date, account and recipient address.
MESSAGE_KEY = ("run_date", "cu_id", "email")

# Status codes the mail service returns for non-retryable failures.
PERMANENT_FAILURE_CODES = (400, 550)

_MAX_BACKOFF_EXPONENT = 16


def is_accepted() -> Column:
    return F.col("error").isNull()


def is_refused() -> Column:
    """Return whether the reply is a non-retryable failure."""
    return F.coalesce(
        ~is_accepted() & F.col("status_code").isin(*PERMANENT_FAILURE_CODES),
        F.lit(False),
    )


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Drop duplicate replies. Duplicates match on every column, so streaming state only needs ``reply_id``."""
    return (
        replies.dropDuplicates(["reply_id"])
        if replies.isStreaming
        else replies.distinct()
    )


def next_retry_at(base_delay_minutes: int) -> Column:
    """Return the next retry time: the last ``replied_at`` plus an exponential backoff based on ``attempts``."""
    delay_minutes = F.expr(
        f"shiftleft({base_delay_minutes}, int(least(attempts - 1, {_MAX_BACKOFF_EXPONENT})))"
    )
    return F.col("replied_at") + F.make_dt_interval(mins=delay_minutes)


def format_reply_log_record() -> tuple[Column, Column]:
    """Return the log level and log message for a reply."""
    fields = {
        "email": F.col("email"),
        "account": F.col("cu_id"),
        "error": F.col("error"),
    }
    message = F.when(is_accepted(), format_log_message("sent", **fields)).otherwise(
        format_log_message("failed", **fields)
    )
    return (
        status_to_log_level(F.when(is_accepted(), "sent").otherwise("failed")),
        message,
    )


def sortable_reply_struct() -> Column:
    """Return a reply struct that sorts by time, then ID, so ``min`` gives the first reply and ``max`` the latest."""
    return F.struct("replied_at", "reply_id", "status_code", "error")


def message_states(replies: DataFrame) -> DataFrame:
    """Aggregate batch or streaming replies into one row per message.

    Each row has the ``attempts`` and ``accepted`` counts, the first acceptance time (``sent_at``),
    and the ``first``, ``latest`` and ``latest_fault`` (latest failed) replies as sortable structs.
    """
    return (
        deduplicate_replies(replies)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_accepted()).alias("accepted"),
            F.min(F.when(is_accepted(), F.col("replied_at"))).alias("sent_at"),
            F.min(sortable_reply_struct()).alias("first"),
            F.max(sortable_reply_struct()).alias("latest"),
            F.max(F.when(~is_accepted(), sortable_reply_struct())).alias(
                "latest_fault"
            ),
        )
    )


def get_accepted_emails(replies: DataFrame, run_date: date) -> DataFrame:
    """Return each ``account`` and ``email`` accepted in a run, with the first acceptance time as ``sent_at``."""
    return (
        replies.where((F.col("run_date") == run_date) & is_accepted())
        .groupBy(F.col("cu_id").alias("account"), "email")
        .agg(F.min("replied_at").alias("sent_at"))
    )


def get_suppressed_addresses(replies: DataFrame, min_runs: int = 2) -> DataFrame:
    """Return each ``address`` with permanent failures in at least ``min_runs`` runs since its last accepted email."""
    replies = replies.withColumn("address", normal_address(F.col("email")))
    last_accepted = (
        replies.where(is_accepted())
        .groupBy("address")
        .agg(F.max("replied_at").alias("last_accepted_at"))
    )
    failures = replies.where(is_refused() & (F.col("address") != ""))
    return (
        skew_join(
            failures.select("address", "run_date", "cu_id", "replied_at"),
            stage(last_accepted),
            "address",
            "left",
        )
        .where("last_accepted_at IS NULL OR replied_at > last_accepted_at")
        .groupBy("address")
        .agg(
            F.count_distinct("run_date").alias("refused_runs"),
            F.count_distinct("cu_id").alias("accounts"),
            F.min("replied_at").alias("first_refused_at"),
            F.max("replied_at").alias("last_refused_at"),
            F.max("last_accepted_at").alias("last_accepted_at"),
        )
        .where(F.col("refused_runs") >= min_runs)
    )


def with_run_replies(
    balances: DataFrame, replies: DataFrame, run_date: date
) -> DataFrame:
    """Left join a run's message states onto balance rows. Unmatched rows get 0 for ``attempts`` and ``accepted``."""
    states = message_states(replies.where(F.col("run_date") == run_date)).drop(
        "run_date"
    )
    joined = lookup_join(
        balances,
        states.withColumnRenamed("cu_id", "account"),
        ["account", "email"],
        "left",
    )
    return joined.fillna({"attempts": 0, "accepted": 0})
