"""Post-run jobs: detect unexpected sends, measure collection rates and queue payment reminders."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.functions.money import dollar_text, to_money, ratio
from ledgerpost.functions.names import account_number
from ledgerpost.functions.templates import render_template
from ledgerpost.functions.times import start_of_day
from ledgerpost.operators.balances import (
    customer_ids_in_group,
    open_invoices,
    aggregate_open_invoices,
    unpaid_amount,
)
from ledgerpost.operators.changes import get_latest_changes
from ledgerpost.operators.joins import lookup_join, flag_key_exists
from ledgerpost.operators.log_records import is_not_trial
from ledgerpost.operators.messages import JSON, build_json_payload, message_id
from ledgerpost.operators.replies import get_accepted_emails
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sources import Source, read_tables
from ledgerpost.workspace import stage

# Reminder email templates.
REMINDER_SUBJECT = "Reminder: {amount} is still due"
REMINDER_BODY = "Of the statement that {firm} sent for account {account}, {amount} is still unpaid.\n\nThank you."

# Reminders go to all billing groups at once, and are queued under this code.
_ALL_GROUPS = "*"

_INPUTS = ("accounts", "inv_head", "inv_changes", "send_replies")


def unexpected_sends(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the run's accepted emails that match no holder with a balance due in any billing group.

    The reason is ``trial``, ``no_account``, ``nothing_due`` or ``other_address``. The last means the address
    does not belong to the account, so a statement may have gone to the wrong person.
    """
    accounts, invoices, replies = read_tables(
        spark, source, "accounts", "inv_head", "send_replies"
    )
    contacts = accounts.select(
        "cu_id", account_number(F.col("cu_id")).alias("account"), "email"
    )
    balance_status = (
        lookup_join(contacts, aggregate_open_invoices(invoices), ["cu_id"], "left")
        .groupBy("account", "email")
        .agg(F.expr("bool_or(open_invoices IS NOT NULL) AS owes"))
    )
    sent = lookup_join(
        get_accepted_emails(replies, settings.run_date),
        balance_status,
        ["account", "email"],
        "left",
    )
    unexpected = flag_key_exists(
        sent.where("owes IS NOT TRUE"), contacts, "account", "known"
    )
    reason = (
        F.when(F.col("email") == settings.trial_address, "trial")
        .when(~F.col("known"), "no_account")
        .when(~F.col("owes"), "nothing_due")
        .otherwise("other_address")
    )
    return unexpected.select("account", "email", "sent_at", reason.alias("reason"))


def collection_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how much of the group's run-date balance has been collected, split by whether the customer was emailed.

    A customer counts as emailed if a non-trial email was accepted for one of their own addresses. Payments are capped
    at the invoice's open amount. Deleting or reassigning an invoice does not count as a collection.
    """
    accounts, invoices, changes, replies = read_tables(spark, source, *_INPUTS)
    payment = F.least(F.expr("greatest(now.inv_paid - inv_paid, 0)"), unpaid_amount())
    totals = aggregate_open_invoices(
        _with_current_state(invoices, changes), F.sum(payment).alias("collected")
    )
    group_totals = totals.join(
        customer_ids_in_group(accounts, settings.group_code), "cu_id"
    )
    recipients = _get_delivered_recipients(
        accounts, replies.where(is_not_trial(settings.trial_address)), settings
    )
    return (
        flag_key_exists(group_totals, recipients, "cu_id", "mailed")
        .groupBy("mailed")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(F.col("collected") > 0).alias("paying_accounts"),
            to_money(F.sum("open_amount")).alias("due"),
            to_money(F.sum("collected")).alias("collected"),
        )
        .withColumn("collection_rate", ratio(F.col("collected"), F.col("due")))
    )


def reminder_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    after_days: int = 15
) -> DataFrame:
    """Queue a reminder for each recipient whose statement is not fully paid ``after_days`` days after the run.

    A rerun removes or replaces unsent reminders for customers whose payments have since arrived.
    """
    accounts, invoices, changes, replies = read_tables(spark, source, *_INPUTS)
    reminder_date = settings.run_date + timedelta(days=after_days)
    invoice_states = _with_current_state(
        invoices, changes.where(F.col("changed_at") < start_of_day(reminder_date))
    )
    outstanding = lookup_join(
        _get_delivered_recipients(accounts, replies, settings),
        aggregate_open_invoices(invoice_states.select("now.*")),
        ["cu_id"],
    )

    values = {
        "firm": F.lit(settings.firm),
        "account": F.col("account"),
        "amount": dollar_text(F.col("still_due")),
    }
    reminders = outstanding.withColumnsRenamed(
        {"open_invoices": "invoices", "open_amount": "still_due"}
    ).withColumns(
        {
            "message_id": message_id(
                "reminder", F.lit(reminder_date), ("cu_id", "email")
            ),
            "version": message_id(
                repr((settings.firm, settings.sender)),
                F.lit(reminder_date),
                ("still_due",),
            ),
            "p_grp_code": F.lit(_ALL_GROUPS),
            "balance_due": F.col("still_due"),
            "form": F.lit(JSON.name),
            "sender": F.lit(settings.sender),
            "recipient": F.col("email"),
            "subject": render_template(REMINDER_SUBJECT, **values),
        }
    )
    outputs = Outputs.of(spark, replace(settings, run_date=reminder_date))
    staged_reminders = stage(reminders)
    outbox = outputs.outbox("reminders")
    if outbox.exists:
        outbox.keep_only(staged_reminders.rows, outputs.sent_ids(), _ALL_GROUPS)
    payload = build_json_payload(
        settings, text=render_template(REMINDER_BODY, **values)
    )
    messages = outbox.lacking(staged_reminders).rows.withColumn("payload", payload)
    outbox.add(messages)
    return outbox.current(messages.schema).select(
        "cu_id", "email", "sent_at", "invoices", "still_due", "subject"
    )


def _get_delivered_recipients(
    accounts: DataFrame, replies: DataFrame, settings: Settings
) -> DataFrame:
    """Return each ``cu_id`` and ``email`` pair in ``accounts`` with an accepted email in the run, plus ``sent_at``."""
    contacts = (
        accounts.select("cu_id", "email")
        .distinct()
        .withColumn("account", account_number(F.col("cu_id")))
    )
    return contacts.join(
        get_accepted_emails(replies, settings.run_date), ["account", "email"]
    )


def _with_current_state(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Return open invoices with their current customer ID and amounts in ``now`` (null if deleted or reassigned)."""
    state = F.struct("inv_cu_id", "inv_total", "inv_paid")
    latest_changes = get_latest_changes(changes).select(
        "inv_id", state.alias("changed")
    )
    current_state = F.coalesce("changed", state)
    joined = open_invoices(invoices).join(latest_changes, "inv_id", "left")
    return joined.withColumn(
        "now", F.when(current_state["inv_cu_id"] == F.col("inv_cu_id"), current_state)
    )
