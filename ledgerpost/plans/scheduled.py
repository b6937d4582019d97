"""Scheduler entry points for the monthly job. Runs are unattended, so each writes a transcript and a numbered log."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.errors import SourceError
from ledgerpost.functions.money import sum_where
from ledgerpost.functions.templates import format_nullable
from ledgerpost.operators.balances import BALANCE_COLUMNS
from ledgerpost.operators.messages import MAIL_FORMATS, RAW, MailFormat
from ledgerpost.plans.outbox import (
    SendPolicy,
    check_ready,
    dispatch,
    get_message_replies,
)
from ledgerpost.plans.statement_runs import run_statements
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.numbered_log import NumberedLog
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sinks.transcript import RUN_TRANSCRIPT, TranscriptWriter, transcript
from ledgerpost.sinks.transports import Transport
from ledgerpost.sources import Source
from ledgerpost.sources.tables import get_secrets

# Maximum number of outcomes written to the transcript text file. The transcript table contains all of them.
_MAX_LOGGED_OUTCOMES = 10_000


def scheduled_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    form: MailFormat = RAW,
) -> DataFrame:
    """Execute the main statement run and return its totals by status. Emails are queued but not sent.

    The latest run is logged to ``transcript.txt`` in the output folder. A fatal error is logged
    there and re-raised, so the CLI exits with a non-zero status.
    """
    outputs = Outputs.of(spark, settings)
    with _open_run_logs(outputs, get_secrets(source)) as (write_transcript, log):
        outcomes = run_statements(
            spark, source, replace(settings, out_dir=outputs.folder), form
        )
        log.write(missing=outcomes.where("status = 'missing'"))
        statuses = [
            "ready",
            "missing",
            "failed",
            *(["skipped"] if form.skips_unaddressed else []),
        ]
        aggregated = outcomes.agg(
            F.array(*(_status_totals(status, settings) for status in statuses)).alias(
                "totals"
            )
        )
        totals = outputs.group_report("run_totals").replace(
            aggregated.select(F.inline("totals"))
        )
        for row in totals.take(len(statuses)):
            write_transcript(
                f"{row.status}: {row.accounts} accounts, {row.balance_total} due, {row.attachment_bytes} bytes"
            )
        write_transcript("Finished queueing; this job sends nothing")
        return totals


def bill_and_send(
    spark: SparkSession,
    source: Source,
    transport: Transport,
    settings: Settings = DEFAULTS,
    *,
    sessions: int = SendPolicy.sessions,
    per_day: int = SendPolicy.per_day,
) -> DataFrame:
    """Run the full monthly job: bill the group, send the emails and return the outcome for each holder with a balance due.

    The status is ``sent``, ``failed``, ``missing``, ``unsendable``, or ``waiting`` if the email was held by the
    release gate or the daily limit. Rerunning does not resend emails that the service has accepted.

    ``transcript.txt`` is finalized only after the last reply. It lists the totals and up to 10,000 outcomes,
    unsuccessful ones first, then refers to the ``transcript`` table, which contains all of them. An unreadable
    source or a service-wide error is logged to the transcript and fails the job.
    """
    outputs = Outputs.of(spark, settings)
    form = replace(MAIL_FORMATS[transport.forms[0]], subject=RAW.subject, body=RAW.body)
    with _open_run_logs(outputs, [*get_secrets(source), *transport.secrets]) as (
        write_transcript,
        log,
    ):
        check_ready(spark, transport)
        outcomes = run_statements(
            spark, source, replace(settings, out_dir=outputs.folder), form
        )
        write_transcript("The mails are queued; sending")
        in_group = F.col("p_grp_code") == settings.group_code
        candidates = outputs.messages(form.name).where(in_group)
        try:
            dispatch(
                outputs,
                form.name,
                candidates,
                transport,
                SendPolicy(sessions, per_day=per_day),
            )
        finally:
            replies = get_message_replies(
                outputs.all_messages(form.name).where(in_group), outputs
            )
            log.write(outcomes.where("status = 'missing'"), replies)

        table = outputs.table("transcript")
        results = table.replace(_with_replies(outcomes, replies))
        _log_outcomes(results, table.folder, write_transcript)
        write_transcript("Finished")
        return results


@contextmanager
def _open_run_logs(
    outputs: Outputs, secrets: Iterable[str | None]
) -> Iterator[tuple[TranscriptWriter, NumberedLog]]:
    """Open a run's transcript and numbered log. A ``SourceError`` is recorded in both and re-raised."""
    settings = outputs.settings
    log = outputs.numbered_log(datetime.now())
    with transcript(
        outputs.spark, f"{outputs.folder}/{RUN_TRANSCRIPT}", secrets
    ) as write_transcript:
        write_transcript(
            f"Statement run of {settings.run_date} for group {settings.group_code}"
        )
        try:
            yield write_transcript, log
        except SourceError as error:
            log.write_source_error(str(error))
            raise


def _status_totals(status: str, settings: Settings) -> Column:
    has_status = F.col("status") == status
    return F.struct(
        F.lit(status).alias("status"),
        F.lit(settings.run_date).alias("run_date"),
        F.count_if(has_status).alias("accounts"),
        sum_where(has_status, F.col("balance_due")).alias("balance_total"),
        F.coalesce(F.sum(F.when(has_status, F.col("length"))), F.lit(0)).alias(
            "attachment_bytes"
        ),
    )


def _with_replies(outcomes: DataFrame, replies: DataFrame) -> DataFrame:
    latest_replies = replies.groupBy("message_id").agg(
        F.max_by(F.struct("status_code", "error"), "reply_id").alias("answer")
    )
    queue_status = F.col("status")
    status = (
        F.when(queue_status == "missing", "missing")
        .when(queue_status != "ready", "unsendable")
        .when(F.col("answer").isNull(), "waiting")
        .when(F.col("answer.error").isNull(), "sent")
        .otherwise("failed")
    )
    return outcomes.join(latest_replies, "message_id", "left").select(
        *BALANCE_COLUMNS, status.alias("status"), "answer.*"
    )


def _log_outcomes(
    results: DataFrame, folder: str, write_transcript: TranscriptWriter
) -> None:
    totals = dict(results.groupBy("status").count().collect())
    summary = F.concat(
        "status",
        F.lit(": account "),
        "account",
        F.lit(", "),
        format_nullable(F.col("email")),
    )
    line = F.regexp_replace(F.concat_ws(": ", summary, "error"), r"[\r\n]+", " ")
    log_lines = (
        results.orderBy(F.col("status") == "sent", "account")
        .limit(_MAX_LOGGED_OUTCOMES)
        .select(line)
        .toArrow()[0]
    )
    write_transcript(*log_lines.to_pylist())
    if omitted_count := sum(totals.values()) - len(log_lines):
        write_transcript(f"{omitted_count} further outcomes are in {folder}")
    write_transcript(
        *(f"In all {status}: {count}" for status, count in sorted(totals.items()))
    )
