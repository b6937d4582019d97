"""Jobs that run between queueing and dispatch: correct the outbox, and release or hold its messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.functions import pdf
from ledgerpost.functions.addresses import is_blank, normal_address
from ledgerpost.functions.encoding import wrapped_size
from ledgerpost.operators.balances import (
    BALANCE_COLUMNS,
    HOLDER_COLUMNS,
    compute_balances,
)
from ledgerpost.operators.changes import apply_changes
from ledgerpost.operators.joins import fan_out_join, lookup_join, flag_key_exists
from ledgerpost.operators.messages import (
    RAW,
    MailFormat,
    address_statements,
    with_version,
)
from ledgerpost.operators.replies import get_accepted_emails, get_suppressed_addresses
from ledgerpost.operators.statements import attach_statements
from ledgerpost.plans.statement_runs import (
    due_statements,
    queue_statements,
    queued_statements,
)
from ledgerpost.session import run_concurrently
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outbox import DECISION_SCHEMA, RELEASE, VERSION_KEY, Outbox
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sources import Source, billing_tables
from ledgerpost.workspace import StagedTable, stage

_EXTRA_INPUTS = ("inv_changes", "statement_files", "send_replies")


def release_gate(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    form: MailFormat = RAW,
    limit: int = 500_000,
) -> DataFrame:
    """Release each of the run's queued messages for dispatch, or hold it with a reason.

    Afterwards, dispatch sends only the messages released by the latest call. Held messages stay in the
    outbox and are listed in the ``held_messages`` report. Before the checks, the run is queued if it
    has not been already, and messages whose PDF was regenerated are requeued with the new file.

    Hold reasons, in order of precedence: the PDF is ``unverified`` (the attached version is no longer in the
    folder), ``misfiled`` (its title names another account), ``quarantined`` (missing its header or EOF marker)
    or ``oversize`` (over ``limit`` bytes once encoded); the message has ``no_address``, or its address is
    ``suppressed`` after repeated rejections; it is ``already_accepted``; or it is ``withdrawn`` because its
    holder has no open invoices according to the master data and the change feed.
    """
    accounts, invoices, changes, files, replies = billing_tables(
        spark, source, settings, *_EXTRA_INPUTS
    )
    outputs = Outputs.of(spark, settings)
    outbox = outputs.outbox(form.name)
    if _has_run_messages(outbox, settings):
        _requeue_changed_statements(outbox, files, form, outputs)
    else:
        due = due_statements(
            compute_balances(accounts, invoices, settings), files, form, settings
        )
        queue_statements(stage(due), files, outbox, form, settings)
    id_cols = (*VERSION_KEY, "p_grp_code", *HOLDER_COLUMNS, "account")
    queued = stage(
        queued_statements(outbox, settings).select(
            *id_cols, "path", "length", "attachment_sha256"
        )
    )

    checked = _with_attachment_error(queued, files, limit).withColumn(
        "address", normal_address(F.col("email"))
    )
    checked = flag_key_exists(
        checked, get_suppressed_addresses(replies), "address", "is_suppressed"
    )
    outstanding = address_statements(
        compute_balances(accounts, apply_changes(invoices, changes), settings), settings
    )
    checked = flag_key_exists(checked, outstanding, "message_id", "owes")
    decision = F.coalesce(
        "file_fault",
        F.when(is_blank(F.col("email")), "no_address"),
        F.when(F.col("is_suppressed"), "suppressed"),
        F.when(F.col("is_sent"), "already_accepted"),
        F.when(F.col("owes"), RELEASE).otherwise("withdrawn"),
    )
    decisions = stage(
        _mark_sent(checked, replies, outputs).select(
            *id_cols, decision.alias("decision")
        )
    ).rows
    run_concurrently(
        spark,
        lambda: outbox.decisions.replace_groups(
            decisions.select(*DECISION_SCHEMA.names), [settings.group_code]
        ),
        lambda: outputs.group_report("held_messages").replace(
            decisions.where(F.col("decision") != RELEASE)
        ),
    )
    return decisions.select(*HOLDER_COLUMNS, "account", "decision")


def outbox_correction(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    form: MailFormat = RAW,
) -> DataFrame:
    """Reconcile the run's queued messages with the change feed and return the action taken for each holder.

    A message is ``replaced`` if its balance changed, ``withdrawn`` if nothing is due any more, or ``added``
    for a new debtor. Messages marked ``kept`` or ``already_sent`` are unchanged. The run is queued first
    if it has not been already. The job is idempotent and safe to rerun after an interruption.
    """
    accounts, invoices, changes, files, replies = billing_tables(
        spark, source, settings, *_EXTRA_INPUTS
    )
    outputs = Outputs.of(spark, settings)
    outbox = outputs.outbox(form.name)

    def stage_sendable(ledger: DataFrame) -> StagedTable:
        due = due_statements(
            compute_balances(accounts, ledger, settings), files, form, settings
        )
        return stage(
            _mark_sent(due.where(form.reaches(F.col("recipient"))), replies, outputs)
        )

    original, current = run_concurrently(
        spark,
        lambda: stage_sendable(invoices),
        lambda: stage_sendable(apply_changes(invoices, changes)),
    )
    if not _has_run_messages(outbox, settings):
        queue_statements(original, files, outbox, form, settings)
    outputs.note_sent(
        _mark_sent(queued_statements(outbox, settings), replies, outputs).where(
            "is_sent"
        )
    )
    outbox.keep_only(current.rows, outputs.sent_ids(), settings.group_code)
    queue_statements(
        current.narrowed(current.rows.where("NOT is_sent")),
        files,
        outbox,
        form,
        settings,
    )

    snapshots = {"queued_due": original, "current_due": current}
    original_rows, current_rows = (
        table.rows.withColumnRenamed("balance_due", name)
        for name, table in snapshots.items()
    )
    combined = original_rows.unionByName(current_rows, allowMissingColumns=True)
    by_holder = combined.groupBy(
        "message_id", *HOLDER_COLUMNS, "account", "path", "is_sent"
    )
    comparison = attach_statements(
        stage(by_holder.agg(*(F.max(name).alias(name) for name in snapshots))), files
    )
    unsent = queued_statements(outbox, settings).join(
        outputs.sent_ids(), "message_id", "left_anti"
    )
    action = (
        F.when(F.col("is_sent"), "already_sent")
        .when(F.col("current_due").isNull(), "withdrawn")
        .when(F.col("queued_due").isNull(), "added")
        .when(F.col("queued_due") == F.col("current_due"), "kept")
        .otherwise("replaced")
    )
    joined = comparison.join(
        unsent.selectExpr("message_id", "balance_due AS waiting_due"),
        "message_id",
        "left",
    )
    return joined.select(
        *HOLDER_COLUMNS, "account", *snapshots, action.alias("action"), "waiting_due"
    )


def _has_run_messages(outbox: Outbox, settings: Settings) -> bool:
    return (
        outbox.exists
        and not outbox.stored()
        .where(F.col("p_grp_code") == settings.group_code)
        .isEmpty()
    )


def _requeue_changed_statements(
    outbox: Outbox, files: DataFrame, form: MailFormat, outputs: Outputs
) -> None:
    """Requeue unsent messages whose file's modification time or size has changed, preserving their balances."""
    settings = outputs.settings
    metadata_cols = ("modification_time", "length")
    queued = queued_statements(outbox, settings)
    unsent = queued.join(outputs.sent_ids(), "message_id", "left_anti").withColumn(
        "was", F.struct(*metadata_cols)
    )
    previous = unsent.select(
        "message_id", "p_grp_code", *BALANCE_COLUMNS, "recipient", "path", "was"
    )
    changed = previous.join(files.select("path", *metadata_cols), "path").where(
        F.col("was") != F.struct(*metadata_cols)
    )
    updated = stage(with_version(changed.drop("was"), form, settings))
    if updated.count:
        unchanged = queued.join(updated.join_side(), "message_id", "left_anti").select(
            *VERSION_KEY
        )
        outbox.keep_only(
            unchanged.union(updated.rows.select(*VERSION_KEY)),
            outputs.sent_ids(),
            settings.group_code,
        )
        queue_statements(updated, files, outbox, form, settings)


def _with_attachment_error(
    queued: StagedTable, files: DataFrame, limit: int
) -> DataFrame:
    """Add ``file_fault``: the validation error for each message's attachment, or null if it is valid."""
    content = F.col("content")
    content_error = (
        F.when(pdf.extract_account_from_title(content) != F.col("account"), "misfiled")
        .when(
            ~pdf.has_pdf_header(content) | ~pdf.has_eof_marker(content), "quarantined"
        )
        .when(wrapped_size(F.col("length")) > limit, "oversize")
    )
    digest_matches = F.sha2(content, 256) == F.col("attachment_sha256")
    attachments = fan_out_join(files.select("path", "content"), queued, "path")
    validated = attachments.select(
        "message_id", digest_matches.alias("is_same"), content_error.alias("fault")
    )
    attachment_error = F.when(F.col("is_same"), F.col("fault")).otherwise("unverified")
    return queued.rows.join(validated, "message_id", "left").withColumn(
        "file_fault", attachment_error
    )


def _mark_sent(df: DataFrame, replies: DataFrame, outputs: Outputs) -> DataFrame:
    """Add ``is_sent``: whether the row's email for this run was accepted, per ``replies`` or those stored by dispatch."""
    run_date = outputs.settings.run_date
    all_replies = replies.unionByName(
        outputs.own_replies()
        .withColumn("run_date", F.lit(run_date))
        .select(*replies.columns)
    )
    joined = lookup_join(
        df, get_accepted_emails(all_replies, run_date), ["account", "email"], "left"
    )
    return joined.withColumn("is_sent", F.col("sent_at").isNotNull()).drop("sent_at")
