"""Populate the ``log_lines`` table, which log reports can read instead of ``mail_log``."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.functions.log_text import decode_line, split_lines
from ledgerpost.operators.joins import fan_out_join, lookup_join
from ledgerpost.operators.log_records import POSITION_COLUMNS
from ledgerpost.operators.replies import deduplicate_replies
from ledgerpost.operators.statements import with_file_metadata
from ledgerpost.plans.statement_files import load_balances_and_files
from ledgerpost.schemas import LOG_LINE_SCHEMA, SCHEMAS, TEXT, struct_of
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sources import Source, read_table
from ledgerpost.workspace import stage

_DAILY_LOG_PATTERN = r"\Alogs/[^/]+/email_log_[0-9]{8}\.txt\z"
_LOADED_FILE_SCHEMA = struct_of(log_file=TEXT, sha256=TEXT)


def log_folder_ingest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest each office's raw daily log files into the ``log_lines`` table and return their lines.

    Only files whose checksum changed are reprocessed, and only changed lines are written, so a growing
    file can be reloaded idempotently. Unreadable files and files with unexpected names are reported.
    """
    files = read_table(spark, source, "log_files").select(
        F.col("path").alias("log_file"), "content"
    )
    outputs = Outputs.of(spark, settings)
    table = outputs.log_lines()
    loaded_files = outputs.keyed_table(
        "log_files_loaded", "log_file", schema=_LOADED_FILE_SCHEMA
    )

    skip_reason = F.when(
        ~F.col("log_file").rlike(_DAILY_LOG_PATTERN), "other_name"
    ).when(F.col("content").isNull(), "unreadable")
    manifest = stage(
        files.select(
            "log_file",
            F.sha2("content", 256).alias("sha256"),
            skip_reason.alias("problem"),
        )
    )
    outputs.report("logs_not_loaded").replace(
        manifest.rows.where("problem IS NOT NULL").drop("sha256")
    )
    valid_files = manifest.narrowed(
        manifest.rows.where("problem IS NULL").drop("problem")
    )

    changed_files = (
        stage(
            valid_files.rows.join(
                loaded_files.read(), _LOADED_FILE_SCHEMA.names, "left_anti"
            )
        )
        if loaded_files.exists
        else valid_files
    )
    if changed_files.count:
        lines = _split_into_numbered_lines(
            fan_out_join(files, changed_files, "log_file")
        )
        if table.exists:
            stored_lines = table.read(
                only=changed_files.join_side().select("log_file")
            ).selectExpr(*POSITION_COLUMNS, "line AS stored")
            lines = lines.join(stored_lines, list(POSITION_COLUMNS), "full").where(
                "NOT line <=> stored"
            )
        table.upsert(lines.to(LOG_LINE_SCHEMA), remove=F.col("line").isNull())
        loaded_files.upsert(changed_files.rows)
    return table.read(only=valid_files.join_side().select("log_file")).select(
        *SCHEMAS["mail_log"].names
    )


def _split_into_numbered_lines(files: DataFrame) -> DataFrame:
    exploded = files.select(
        "log_file", F.posexplode(split_lines(F.col("content"))).alias("place", "bytes")
    )
    return exploded.select(
        "log_file",
        (F.col("place") + 1).alias("line_no"),
        decode_line(F.col("bytes")).alias("line"),
    )


def run_day_log(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    start_time: time = time(6)
) -> DataFrame:
    """Backfill a run's full daily log into ``log_lines`` from its input data and the mail service's replies.

    Intended for runs that did not write their own numbered log. A run is identified by office, date, group and
    ``start_time``: rewriting it is a no-op, and another run on the same day continues the line numbering.
    """
    balances, files = load_balances_and_files(spark, source, settings)
    replies = read_table(spark, source, "send_replies").where(
        F.col("run_date") == settings.run_date
    )
    holders = stage(
        with_file_metadata(balances, files).select("account", "email", "path", "listed")
    ).rows
    recipients = (
        holders.where("listed AND email IS NOT NULL")
        .selectExpr("account AS cu_id", "email", "path")
        .distinct()
    )

    log = Outputs.of(spark, settings).numbered_log(
        datetime.combine(settings.run_date, start_time)
    )
    log.write(
        holders.where("NOT listed"),
        lookup_join(deduplicate_replies(replies), recipients, ["cu_id", "email"]),
    )
    return log.read()
