"""Streaming monitors for a mailing in progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.operators.log_records import parse_lines
from ledgerpost.operators.replies import (
    MESSAGE_KEY,
    deduplicate_replies,
    is_accepted,
    message_states,
)
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sources import Source, stream_table
from ledgerpost.streaming.runner import upsert_stream_to_table, run_stream
from ledgerpost.workspace import stage


def stream_delivery_state(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each message's delivery state, tolerating late, out-of-order and duplicate replies."""
    states = message_states(stream_table(spark, source, "send_replies")).select(
        *MESSAGE_KEY,
        F.when(F.col("accepted") > 0, "sent").otherwise("failed").alias("status"),
        "attempts",
        "accepted",
        F.col("first.replied_at").alias("first_at"),
        F.col("latest.replied_at").alias("last_at"),
        "sent_at",
        F.col("latest_fault.error").alias("last_error"),
    )
    return upsert_stream_to_table(states, "delivery_state", list(MESSAGE_KEY), settings)


def stream_failure_alerts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    window: str = "10 minutes",
    slide: str = "5 minutes",
    least_replies: int = 5,
) -> DataFrame:
    """Count replies and failures in sliding windows, and flag windows with a failure rate of at least 50%."""
    replies = stream_table(spark, source, "send_replies").select(
        "reply_id", "replied_at", is_accepted().alias("ok")
    )
    counts = (
        deduplicate_replies(replies)
        .groupBy(F.window("replied_at", window, slide))
        .agg(F.count("*").alias("replies"), F.count_if(~F.col("ok")).alias("failures"))
    )
    windows = counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "replies",
        "failures",
        ((F.col("replies") >= least_replies) & F.expr("2 * failures >= replies")).alias(
            "alert"
        ),
    )
    return upsert_stream_to_table(
        windows, "failure_windows", ["window_start"], settings
    )


def stream_log_monitor(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain progress, warning and error counts per log file as lines arrive.

    The streaming state is one bitmap per metric for each bucket of 32,768 lines.
    A duplicate line sets the same bit, so individual lines are neither shuffled nor stored.
    """
    lines = parse_lines(stream_table(spark, source, "mail_log"))
    kind, level = F.col("kind"), F.col("level")
    metrics = {
        "runs": kind == "start",
        "sent": kind == "sent",
        "warnings": level == "WARNING",
        "errors": level == "ERROR",
        "unparsed": kind == "unparsed",
    }
    bit_positions = {
        name: F.when(condition, F.bitmap_bit_position("line_no"))
        for name, condition in metrics.items()
    }
    bucket_counts = lines.groupBy(
        "log_file", F.bitmap_bucket_number("line_no").alias("stretch")
    ).agg(
        *(
            F.bitmap_count(F.bitmap_construct_agg(position)).alias(name)
            for name, position in bit_positions.items()
        ),
        F.max("line_no").alias("last_line_no"),
        F.max("logged_at").alias("last_logged_at"),
    )

    def aggregate_by_file(df: DataFrame) -> DataFrame:
        max_exprs = [
            F.max(name).alias(name) for name in ("last_line_no", "last_logged_at")
        ]
        return df.groupBy("log_file").agg(
            *(F.sum(name).alias(name) for name in metrics), *max_exprs
        )

    outputs = Outputs.of(spark, settings)
    bucket_table = outputs.keyed_table(
        "log_stretches", "log_file", "stretch", schema=bucket_counts.schema
    )
    summary_table = outputs.keyed_table(
        "log_monitor", "log_file", schema=aggregate_by_file(bucket_counts).schema
    )

    def process_batch(batch_df: DataFrame) -> None:
        updates = stage(batch_df)
        bucket_table.upsert(updates.rows)
        summary_table.upsert(
            aggregate_by_file(
                bucket_table.read(only=updates.join_side().select("log_file"))
            )
        )

    run_stream(bucket_counts, process_batch, "log_monitor", outputs)
    return summary_table.read()
