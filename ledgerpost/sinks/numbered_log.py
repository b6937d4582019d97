"""Daily logs stored as numbered lines in the ``mail_log`` schema, for use by the log reports."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpost.functions.log_lines import format_log_line, format_log_message
from ledgerpost.functions.times import local_time
from ledgerpost.operators.replies import format_reply_log_record
from ledgerpost.operators.windows import build_global_group, running
from ledgerpost.schemas import LOG_LINE_SCHEMA, SCHEMAS
from ledgerpost.sinks.tables import KeyedTable

# Line order within a run: opening records, missing statements by account, then replies by time.
_SORT_COLUMNS = ("section", "account", "replied_at", "reply_id", "step")
_OPENING, _MISSING, _REPLIES = range(3)


@dataclass(frozen=True)
class NumberedLog:
    """One run's lines in a log file. They are appended once, leaving the lines of earlier runs unchanged."""

    table: KeyedTable
    log_file: str
    started_at: datetime
    group_code: str

    @property
    def run_id(self) -> str:
        return f"{self.started_at.isoformat()} {self.group_code}"

    def read(self) -> DataFrame:
        return (
            self._file()
            .where(F.col("run_id") == self.run_id)
            .select(*SCHEMAS["mail_log"].names)
        )

    def write(
        self, missing: DataFrame | None = None, replies: DataFrame | None = None
    ) -> None:
        """Log a run that loaded its data, with its ``missing(account, path)`` statements, ``replies``, or both.

        A reply with a ``path`` is preceded by an attachment record. Replies already in the log file are skipped.
        """
        records = [self._opening(0, "INFO", format_log_message("start"))]
        if missing is not None:
            warning = format_log_message(
                "missing", account=F.col("account"), path=F.col("path")
            )
            missing_records = missing.withColumn(
                "text",
                format_log_line(local_time(self.started_at), F.lit("WARNING"), warning),
            )
            records += [
                self._opening(1, "INFO", format_log_message("loaded")),
                _with_section(missing_records, _MISSING, "account"),
            ]
        if replies is not None:
            replied_at = F.col("replied_at")
            attachment_line = format_log_line(
                replied_at,
                F.lit("INFO"),
                format_log_message("attached", path=F.col("path")),
            )
            new_replies = replies.join(
                self._file().select("reply_id").dropna(), "reply_id", "left_anti"
            )
            reply_records = new_replies.withColumn(
                "text",
                F.concat_ws(
                    "\n",
                    attachment_line,
                    format_log_line(replied_at, *format_reply_log_record()),
                ),
            )
            records.append(
                _with_section(reply_records, _REPLIES, "replied_at", "reply_id")
            )
        self._append(records)

    def write_source_error(self, error: str) -> None:
        """Log a run that failed to read its source data."""
        error_message = format_log_message("source_error", error=F.lit(error))
        self._append(
            [
                self._opening(0, "INFO", format_log_message("start")),
                self._opening(1, "ERROR", error_message),
            ]
        )

    def _file(self) -> DataFrame:
        return self.table.read().where(F.col("log_file") == self.log_file)

    def _opening(self, step: int, level: str, message: Column) -> DataFrame:
        text = format_log_line(local_time(self.started_at), F.lit(level), message)
        record = self.table.spark.range(1, numPartitions=1).withColumns(
            {"step": F.lit(step), "text": text}
        )
        return _with_section(record, _OPENING, "step")

    def _append(self, records: list[DataFrame]) -> None:
        log_state = self._file().agg(
            F.max("line_no"), F.bool_or(F.col("run_id") == self.run_id)
        )
        last_line_no, is_written = (
            log_state.first() if self.table.exists else (0, False)
        )
        if is_written:
            return
        run_records = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), records
        )
        sort_columns = [name for name in _SORT_COLUMNS if name in run_records.columns]
        global_group = build_global_group(
            run_records.withColumn("lines", F.split("text", "\n")).drop("text"),
            sort_columns,
        )
        with_running_count = global_group.with_columns(
            so_far=running(F.sum, F.array_size("lines"))
        ).rows
        lines = with_running_count.select(
            "*", F.posexplode("lines").alias("place", "line")
        )
        line_no = F.expr(
            f"int({last_line_no or 0} + so_far - array_size(lines) + place + 1)"
        )
        metadata_columns = {
            "log_file": F.lit(self.log_file),
            "line_no": line_no,
            "run_id": F.lit(self.run_id),
        }
        self.table.upsert(lines.withColumns(metadata_columns).to(LOG_LINE_SCHEMA))


def _with_section(records: DataFrame, section: int, *sort_columns: str) -> DataFrame:
    return records.select(F.lit(section).alias("section"), *sort_columns, "text")
