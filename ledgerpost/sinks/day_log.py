"""Append-only log of each account's email outcomes."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpost.functions.log_lines import (
    status_to_log_level,
    format_log_line,
    format_log_message,
    format_log_name,
)
from ledgerpost.functions.templates import format_nullable
from ledgerpost.functions.times import local_time
from ledgerpost.operators.replies import deduplicate_replies, format_reply_log_record
from ledgerpost.sinks.journal import Journal

_SCHEMA = "reply_id bigint, log_name string, logged_at timestamp_ntz, level string, line string, run_date date"


@dataclass(frozen=True)
class DailyLog:
    """Log lines partitioned by the run's start date, even if the run continues past midnight."""

    journal: Journal

    def read(self) -> DataFrame:
        return self.journal.read(_SCHEMA)

    def add_outcomes(
        self, outcomes: DataFrame, run_date: date, started_at: datetime
    ) -> None:
        """Append the run's start and data-loaded records, plus one per ready, missing or failed account."""
        status = F.col("status")
        fields = {
            name: format_nullable(F.col(name)) for name in ("account", "path", "error")
        }
        message = (
            F.when(status == "ready", format_log_message("attached", **fields))
            .when(status == "missing", format_log_message("missing", **fields))
            .otherwise(
                format_log_message(
                    "failed", email=format_nullable(F.col("recipient")), **fields
                )
            )
        )
        loaded_record = self._record(
            datetime.now(), "INFO", format_log_message("loaded")
        )
        outcome_records = _to_log_records(
            outcomes.where(status_to_log_level(status).isNotNull()),
            datetime.now(),
            status_to_log_level(status),
            message,
        )
        self._add_run(loaded_record.union(outcome_records), run_date, started_at)

    def add_source_error(
        self, error: str, run_date: date, started_at: datetime
    ) -> None:
        """Append the start and error records for a run that failed to read its source data."""
        error_record = self._record(
            datetime.now(),
            "ERROR",
            format_log_message("source_error", error=F.lit(error)),
        )
        self._add_run(error_record, run_date, started_at)

    def add_replies(self, replies: DataFrame, run_date: date | None = None) -> None:
        """Append a line for each mail service reply not yet logged. Pass ``run_date`` if all replies share one."""
        entry_columns = _log_entry_columns(
            F.col("run_date"), F.col("replied_at"), *format_reply_log_record()
        )
        new_replies = deduplicate_replies(self.journal.unseen(replies, run_date))
        self.journal.append(new_replies.select("reply_id", *entry_columns, "run_date"))

    def _record(self, timestamp: datetime, level: str, message: Column) -> DataFrame:
        return _to_log_records(
            self.journal.spark.range(1, numPartitions=1),
            timestamp,
            F.lit(level),
            message,
        )

    def _add_run(
        self, records: DataFrame, run_date: date, started_at: datetime
    ) -> None:
        run_records = self._record(
            started_at, "INFO", format_log_message("start")
        ).union(records)
        entry_columns = _log_entry_columns(
            F.lit(run_date), *map(F.col, run_records.columns)
        )
        self.journal.append_day(
            run_records.select(
                F.lit(None).cast("long").alias("reply_id"), *entry_columns
            ),
            run_date,
        )


def _to_log_records(
    df: DataFrame, timestamp: datetime, level: Column, message: Column
) -> DataFrame:
    return df.select(
        local_time(timestamp).alias("time"),
        level.alias("level"),
        message.alias("message"),
    )


def _log_entry_columns(
    run_date: Column, timestamp: Column, level: Column, message: Column
) -> list[Column]:
    line = format_log_line(timestamp, level, message)
    return [
        format_log_name(run_date).alias("log_name"),
        timestamp.alias("logged_at"),
        level.alias("level"),
        line.alias("line"),
    ]
