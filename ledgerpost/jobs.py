"""Registry of the jobs exposed by the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerpost.plans import (
    addresses,
    balances,
    deliveries,
    evidence,
    follow_up,
    last_delivery,
    ledger_checks,
    ledger_updates,
    log_history,
    log_store,
    mailing,
    outbox,
    predictions,
    previews,
    releases,
    scheduled,
    statement_files,
    statement_runs,
)
from ledgerpost.sinks.transcript import DISPATCH_TRANSCRIPT, RUN_TRANSCRIPT
from ledgerpost.streaming import arrivals, live_ledger, monitors

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        # Statement runs
        scheduled.bill_and_send,
        scheduled.scheduled_run,
        statement_runs.statement_run_raw,
        statement_runs.statement_run_mime,
        statement_runs.statement_run_json,
        statement_runs.trial_run_trimmed_order,
        statement_runs.trial_run_stored_order,
        statement_runs.resume_stopped_run,
        statement_runs.all_groups_statement_run,
        mailing.recipient_bundles,
        releases.outbox_correction,
        releases.release_gate,
        outbox.outbox_audit,
        outbox.outbox_dispatch,
        # Previews and planning
        previews.first_accounts_by_number,
        previews.first_accounts_by_stored_id,
        previews.first_sendable_accounts,
        previews.accounts_with_statement,
        previews.wording_previews,
        previews.escaped_html_previews,
        previews.attachment_previews,
        mailing.proofreading_sample,
        mailing.group_mail_coverage,
        mailing.send_quota_plan,
        mailing.print_fallback_list,
        # Balances
        balances.account_balances,
        balances.balances_from_database,
        balances.balances_loose_keys,
        balances.open_invoice_detail,
        balances.aged_balances,
        balances.unapplied_credits,
        balances.top_debtors,
        balances.balance_percentiles,
        balances.linked_payers,
        # Ledger
        ledger_checks.ledger_validation,
        ledger_checks.ledger_reconciliation,
        ledger_checks.orphan_invoices,
        ledger_checks.duplicate_account_exposure,
        ledger_checks.double_entered_invoices,
        ledger_checks.unusual_open_invoices,
        ledger_updates.ledger_upsert,
        ledger_updates.balance_refresh,
        ledger_updates.daily_receivables,
        # Statement files
        statement_files.statement_folder_ingest,
        statement_files.statement_file_validation,
        statement_files.missing_statements,
        statement_files.statement_match_any_case,
        statement_files.unclaimed_statements,
        statement_files.stale_statements,
        statement_files.misfiled_statements,
        statement_files.identical_statement_files,
        statement_files.shared_statement_conflicts,
        statement_files.attachment_encodings,
        statement_files.attachment_size_check,
        # Addresses
        addresses.address_validation,
        addresses.address_domain_typos,
        addresses.address_suppression_list,
        # Deliveries
        deliveries.delivery_outcomes,
        deliveries.delivery_log_append,
        deliveries.retry_queue,
        deliveries.failure_reasons,
        deliveries.domain_delivery_rates,
        deliveries.distinct_recipients,
        last_delivery.last_delivery_upsert,
        # Post-run follow-up
        follow_up.unexpected_sends,
        follow_up.collection_rates,
        follow_up.reminder_run,
        evidence.sent_statement_archive,
        evidence.invoice_notices,
        # Logs
        log_store.log_folder_ingest,
        log_store.run_day_log,
        log_history.mail_log_ingest,
        log_history.run_history,
        log_history.sends_in_doubt,
        log_history.repeat_sends,
        log_history.missing_statement_streaks,
        log_history.recipient_history,
        # Models
        predictions.send_failure_risk,
        predictions.payment_likelihood,
        # Streaming
        live_ledger.stream_account_balances,
        live_ledger.stream_ledger_changes,
        arrivals.stream_statement_arrivals,
        monitors.stream_delivery_state,
        monitors.stream_failure_alerts,
        monitors.stream_log_monitor,
    )
}

# Jobs that generate emails, and so must not run with the placeholder firm details.
MAILING_JOBS = {
    scheduled.bill_and_send,
    scheduled.scheduled_run,
    statement_runs.statement_run_raw,
    statement_runs.statement_run_mime,
    statement_runs.statement_run_json,
    statement_runs.trial_run_trimmed_order,
    statement_runs.trial_run_stored_order,
    statement_runs.resume_stopped_run,
    statement_runs.all_groups_statement_run,
    mailing.recipient_bundles,
    releases.outbox_correction,
    releases.release_gate,
    follow_up.reminder_run,
    arrivals.stream_statement_arrivals,
}

# Maps each job that writes a transcript to its file name in the output directory.
TRANSCRIPTS = {
    scheduled.bill_and_send: RUN_TRANSCRIPT,
    scheduled.scheduled_run: RUN_TRANSCRIPT,
    outbox.outbox_dispatch: DISPATCH_TRANSCRIPT,
}
