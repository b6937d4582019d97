"""Maintain a table of the latest delivery status per account."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.operators.changes import split_by_date_range
from ledgerpost.operators.joins import lookup_join
from ledgerpost.operators.log_records import (
    deduplicate_records,
    is_not_trial,
    parse_records_by_kind,
)
from ledgerpost.operators.replies import deduplicate_replies, is_accepted
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sinks.tables import BatchTable, KeyedTable
from ledgerpost.sources import Source, read_tables


def last_delivery_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    batches: int = 2,
) -> DataFrame:
    """Incrementally update the ``last_delivery`` table and return one row per account.

    The first run backfills the table from historical logs. Every run then merges unprocessed
    replies, split into ``batches`` date ranges. Trial emails are excluded.
    """
    lines, replies = read_tables(spark, source, "mail_log", "send_replies")
    outputs = Outputs.of(spark, settings)
    table = outputs.keyed_table("last_delivery", "account")
    reply_batches = outputs.batch_table("last_delivery_replies")
    if not table.exists:
        records = parse_records_by_kind(lines, "sent", "failed").where(
            is_not_trial(settings.trial_address)
        )
        table.replace(_merge_summaries(_summarize_log_events(records)))
    for batch in split_by_date_range(
        replies.where(is_not_trial(settings.trial_address)), F.col("run_date"), batches
    ):
        merge_replies(table, reply_batches, batch)
    latest_columns = [
        f"latest.{name}" for name in ("status", "email", "event_at", "source")
    ]
    return table.read().select("account", *latest_columns, "last_sent_at", "attempts")


def merge_replies(
    table: KeyedTable, reply_batches: BatchTable, replies: DataFrame
) -> None:
    """Merge each reply into the table exactly once, regardless of batch boundaries, replays or interruptions.

    New replies are first appended to ``reply_batches`` as a numbered batch. Every batch after the
    table's last committed one is then applied, which also recovers a run that stopped between the two steps.
    """
    new_replies = (
        lookup_join(
            replies, reply_batches.read().select("reply_id"), ["reply_id"], "left_anti"
        )
        if reply_batches.exists
        else replies
    )
    reply_batches.append(deduplicate_replies(new_replies))
    for batch_id, batch in reply_batches.batches_after(table.last_batch).items():
        batch_summaries = _merge_summaries(_summarize_reply_events(batch))
        joined = batch_summaries.alias("new").join(
            table.read().alias("old"), "account", "left"
        )
        updated = joined.selectExpr(
            "account",
            "greatest(new.latest, old.latest) AS latest",
            "greatest(new.last_sent_at, old.last_sent_at) AS last_sent_at",
            "new.attempts + coalesce(old.attempts, 0) AS attempts",
        )
        table.upsert(updated, batch=batch_id)


def _summarize_log_events(records: DataFrame) -> DataFrame:
    events = deduplicate_records(records, "logged_at", "kind", "account", "email")
    events = events.withColumnsRenamed({"logged_at": "event_at", "kind": "status"})
    return _events_to_summaries(
        events, source=F.lit("log"), reply_id=F.lit(None).cast("long")
    )


def _summarize_reply_events(replies: DataFrame) -> DataFrame:
    return _events_to_summaries(
        replies.withColumnsRenamed({"cu_id": "account", "replied_at": "event_at"}),
        status=F.when(is_accepted(), "sent").otherwise("failed"),
        source=F.lit("reply"),
        log_file=F.lit(None).cast("string"),
        line_no=F.lit(None).cast("int"),
    )


def _events_to_summaries(events: DataFrame, **columns: Column) -> DataFrame:
    """Convert each event to a single-event summary. The field order of ``latest`` defines the tie-break order."""
    return events.withColumns(columns).select(
        "account",
        F.struct(
            "event_at", "source", "reply_id", "log_file", "line_no", "status", "email"
        ).alias("latest"),
        F.when(F.col("status") == "sent", F.col("event_at")).alias("last_sent_at"),
        F.lit(1).cast("long").alias("attempts"),
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("account").agg(
        F.max("latest").alias("latest"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.sum("attempts").alias("attempts"),
    )
