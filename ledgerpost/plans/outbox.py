"""Outbox jobs: audit the content of queued messages and dispatch them to the mail service."""

import logging
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost import filesystem
from ledgerpost.errors import TransportError
from ledgerpost.functions.names import STATEMENT_FILE
from ledgerpost.functions.templates import render_template
from ledgerpost.operators.balances import HOLDER_COLUMNS, compute_balances
from ledgerpost.operators.dispatch import (
    check_connection,
    read_recorded_replies,
    send_messages,
)
from ledgerpost.operators.joins import fan_out_join, lookup_join
from ledgerpost.operators.messages import RAW, decode_envelopes
from ledgerpost.operators.replies import (
    get_accepted_emails,
    is_accepted,
    is_refused,
    next_retry_at,
)
from ledgerpost.operators.windows import build_global_group, running
from ledgerpost.plans.statement_runs import queued_statements
from ledgerpost.schemas import DISPATCH_REPLY_SCHEMA, SCHEMAS
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outbox import VERSION_KEY
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sinks.transcript import DISPATCH_TRANSCRIPT, transcript
from ledgerpost.sinks.transports import Transport
from ledgerpost.sources import Source, billing_tables, has_table, read_table
from ledgerpost.sources.tables import get_secrets
from ledgerpost.workspace import StagedTable, scratch_scope, stage

logger = logging.getLogger(__name__)

# Each run date has its own range of reply IDs.
_REPLY_IDS_PER_DAY = 2**40


@dataclass(frozen=True)
class SendPolicy:
    """Concurrency, retry and rate limit settings for sending emails.

    sessions, mails_per_session: number of concurrent sessions, and emails sent per session before reconnecting.
    attempts, wait_minutes: maximum attempts per email, and the initial backoff, which doubles after each retry.
    per_day: maximum attempts per calendar day, prioritizing the largest balances; 0 for no limit.
    """

    sessions: int = 8
    mails_per_session: int = 1000
    attempts: int = 4
    wait_minutes: int = 15
    per_day: int = 0


def outbox_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode every envelope queued by the main run and return the decoded fields.

    Envelopes that fail to decode, or whose recipient, balance or attachment does not match the
    accounts, ledger or statement folder, are written to the ``outbox_discrepancies`` report.
    """
    accounts, invoices, files = billing_tables(
        spark, source, settings, "statement_files"
    )
    outputs = Outputs.of(spark, settings)
    envelopes = queued_statements(outputs.outbox(RAW.name), settings)
    decoded = stage(
        decode_envelopes(envelopes, ["message_id", "path", *HOLDER_COLUMNS])
    )

    attached_files = fan_out_join(
        files, decoded.narrowed(decoded.rows.select("path").distinct()), "path"
    )
    digests = attached_files.select("path", F.sha2("content", 256).alias("file_sha256"))
    balances = compute_balances(accounts, invoices, settings)
    joined = lookup_join(decoded.rows, balances, HOLDER_COLUMNS, "left").join(
        digests, "path", "left"
    )
    expected = {
        "recipient": F.trim("email"),
        "stated_balance": F.col("balance_due"),
        "attachment_name": render_template(STATEMENT_FILE, account=F.ltrim("cu_id")),
        "attachment_sha256": F.col("file_sha256"),
    }
    mismatches = [
        F.when(F.col(name) == value, None).otherwise(name)
        for name, value in expected.items()
    ]
    findings = joined.select(
        "message_id",
        *HOLDER_COLUMNS,
        F.array_compact(F.array(*mismatches)).alias("wrong_or_unreadable"),
    )
    outputs.group_report("outbox_discrepancies").replace(
        findings.where("size(wrong_or_unreadable) > 0")
    )
    return decoded.rows.drop("message_id", "path")


def outbox_dispatch(
    spark: SparkSession,
    transport: Transport,
    settings: Settings = DEFAULTS,
    source: Source | None = None,
    *,
    outbox: str = RAW.name,
    sessions: int = SendPolicy.sessions,
    mails_per_session: int = SendPolicy.mails_per_session,
    attempts: int = SendPolicy.attempts,
    wait_minutes: int = SendPolicy.wait_minutes,
    per_day: int = SendPolicy.per_day,
    least_accepted: int = 1,
) -> DataFrame:
    """Send an outbox's messages for the run date through a mail service and return all their replies.

    Skips messages that are withdrawn, held by ``release_gate``, or already accepted according to this
    job's own records or the source's ``send_replies``. Rerunning retries transient failures once their
    backoff has elapsed. Replies are written to the ``send_replies`` journal and to the logs.

    Progress is logged to ``dispatch_transcript.txt``. The job fails on a service-wide error, or if the
    accepted count is below both ``least_accepted`` and the number of emails attempted.
    """
    outputs = Outputs.of(spark, settings)
    started_at = datetime.now()
    secrets = [*transport.secrets, *(get_secrets(source) if source else [])]
    with transcript(
        spark, f"{outputs.folder}/{DISPATCH_TRANSCRIPT}", secrets
    ) as write_transcript:
        write_transcript(f"Dispatch of the outbox {outbox} for {settings.run_date}")
        candidates = outputs.messages(outbox)
        if candidates.isEmpty():
            logger.warning(
                "The outbox %s holds no messages for %s", outbox, settings.run_date
            )
        if not candidates.where(~F.col("form").isin(*transport.forms)).isEmpty():
            raise TransportError(
                f"This mail service takes only messages of the form {' or '.join(transport.forms)}"
            )
        check_ready(spark, transport)
        if source and has_table(spark, source, "send_replies"):
            accepted = get_accepted_emails(
                read_table(spark, source, "send_replies"), settings.run_date
            )
            candidates = candidates.withColumn("email", F.col("recipient")).join(
                accepted, ["account", "email"], "left_anti"
            )

        policy = SendPolicy(
            sessions, mails_per_session, attempts, wait_minutes, per_day
        )
        try:
            dispatch(outputs, outbox, candidates, transport, policy)
        finally:
            replies = get_message_replies(outputs.all_messages(outbox), outputs)
            outputs.numbered_log(started_at).write(replies=replies)
            attempted_count, accepted_count = replies.agg(
                F.count_distinct("message_id"), F.count_if(is_accepted())
            ).first()
            write_transcript(
                f"{accepted_count} of the {attempted_count} mails tried so far were accepted"
            )
        if accepted_count < min(attempted_count, least_accepted):
            raise TransportError(
                f"The mail service accepted only {accepted_count} of {attempted_count} mails"
            )
        write_transcript("Finished")
        return replies.select("message_id", *SCHEMAS["send_replies"].names, "refused")


def check_ready(spark: SparkSession, transport: Transport) -> None:
    """Fail fast if speculative execution is enabled or the mail service is unreachable."""
    if spark.conf.get("spark.speculation", "false").lower() == "true":
        raise TransportError(
            "Turn spark.speculation off: a speculative task would send its mails a second time"
        )
    check_connection(transport)


def dispatch(
    outputs: Outputs,
    outbox: str,
    candidates: DataFrame,
    transport: Transport,
    policy: SendPolicy,
) -> None:
    """Send the ``candidates`` that are currently eligible, and store the replies even if sending fails.

    Only IDs are staged; the sending tasks read payloads from the outbox. Tasks checkpoint replies as
    they go, so a lost task or killed job resends at most its last few emails. Resends use the same
    IDs, which lets the service deduplicate them.
    """
    spark = outputs.spark
    run_date = outputs.settings.run_date
    leftover_folders = [
        f"{outputs.progress}/{name}"
        for name in filesystem.list_folder(spark, outputs.progress)
    ]
    if leftover_folders:
        _store_replies(outputs, *leftover_folders)

    with scratch_scope():
        pending = _stage_pending_messages(candidates, outputs, policy)
        if not pending.count:
            return
        messages = _filter_messages(outputs.all_messages(outbox), pending)
        if pending.count <= policy.sessions * policy.mails_per_session:
            # A small batch may span fewer files than there are sessions, which would limit parallelism.
            messages = messages.repartition(policy.sessions, "message_id")
        last_id = (
            outputs.own_replies().agg(F.max("reply_id")).first()[0]
            or run_date.toordinal() * _REPLY_IDS_PER_DAY
        )
        progress = filesystem.ScratchFolder(
            spark, f"{outputs.progress}/{uuid4().hex}", outlasts_application=True
        )
        try:
            send_messages(
                messages,
                transport,
                progress.path,
                policy.sessions,
                policy.mails_per_session,
                last_id + 1,
            )
        finally:
            _store_replies(outputs, progress.path)
        progress.remove()


def get_message_replies(messages: DataFrame, outputs: Outputs) -> DataFrame:
    """Return the stored replies to ``messages``, adding ``run_date`` and each message's statement ``path``."""
    paths = messages.groupBy("message_id").agg(F.max("path").alias("path"))
    return (
        outputs.own_replies()
        .join(paths, "message_id")
        .withColumn("run_date", F.lit(outputs.settings.run_date))
    )


def _stage_pending_messages(
    candidates: DataFrame, outputs: Outputs, policy: SendPolicy
) -> StagedTable:
    """Stage the IDs and versions of the messages that are eligible to send now."""
    aggregates = F.bool_or(is_refused()).alias("is_refused"), F.count("*").alias(
        "attempts"
    )
    attempted = (
        outputs.own_replies()
        .groupBy("message_id")
        .agg(*aggregates, F.max("replied_at").alias("replied_at"))
    )
    in_backoff = next_retry_at(policy.wait_minutes) > F.localtimestamp()
    ineligible = attempted.where(
        F.col("is_refused") | (F.col("attempts") >= policy.attempts) | in_backoff
    )
    ranked = candidates.select(*VERSION_KEY, (-F.col("balance_due")).alias("rank"))
    pending = ranked.join(
        ineligible.select("message_id").union(outputs.sent_ids()),
        "message_id",
        "left_anti",
    )
    if policy.per_day:
        all_replies = outputs.reply_journal().read(DISPATCH_REPLY_SCHEMA)
        attempts_today = all_replies.where(
            F.col("replied_at").cast("date") == F.current_date()
        ).count()
        queue = build_global_group(pending, ["rank", *VERSION_KEY]).with_columns(
            position=running(F.sum, F.lit(1))
        )
        pending = queue.rows.where(F.col("position") <= policy.per_day - attempts_today)
    return stage(pending.select(*VERSION_KEY))


def _filter_messages(messages: DataFrame, selected_keys: StagedTable) -> DataFrame:
    """Filter messages to ``selected_keys``, without shuffling payloads if the selected or excluded set is small."""
    if not selected_keys.is_small:
        excluded_keys = stage(
            lookup_join(
                messages.select(*VERSION_KEY),
                selected_keys.rows,
                VERSION_KEY,
                "left_anti",
            )
        )
        if excluded_keys.is_small:
            return lookup_join(
                messages, excluded_keys.join_side(), VERSION_KEY, "left_anti"
            )
    return lookup_join(messages, selected_keys.join_side(), VERSION_KEY, "left_semi")


def _store_replies(outputs: Outputs, *folders: str) -> None:
    """Append the replies checkpointed by tasks to the journal and daily log, skipping any already stored."""
    replies = read_recorded_replies(outputs.spark, *folders)
    run_date = outputs.settings.run_date
    journal = outputs.reply_journal()
    journal.append_day(journal.unseen(replies, run_date).hint("rebalance"), run_date)
    outputs.day_log().add_replies(
        replies.withColumn("run_date", F.lit(run_date)), run_date
    )
