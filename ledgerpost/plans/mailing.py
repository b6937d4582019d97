"""Plan a mailing: recipient coverage, send order and bundling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpost.functions.addresses import has_address, is_blank, normal_address
from ledgerpost.functions.money import dollar_text, to_money, ratio, sum_where
from ledgerpost.functions.names import account_number
from ledgerpost.functions.templates import render_template
from ledgerpost.operators.balances import (
    BALANCE_COLUMNS,
    HOLDER_COLUMNS,
    compute_balances_by_group,
    open_totals_by_group,
    filter_sendable,
)
from ledgerpost.operators.joins import fan_out_join, lookup_join
from ledgerpost.operators.messages import (
    JSON,
    build_json_payload,
    message_id,
    build_statement_attachment,
)
from ledgerpost.operators.ranking import first_per_group
from ledgerpost.operators.replies import is_refused, sortable_reply_struct
from ledgerpost.operators.statements import (
    attach_statements,
    filter_with_statement,
    with_file_metadata,
    with_expected_path,
)
from ledgerpost.operators.windows import (
    build_global_group,
    build_ordered_groups,
    running,
)
from ledgerpost.plans.statement_files import load_balances_and_files
from ledgerpost.schemas import MESSAGE_SCHEMA
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outbox import VERSION_KEY, Outbox
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sources import Source, read_table, read_tables
from ledgerpost.workspace import stage

# Subject and body templates for bundled emails.
BUNDLE_SUBJECT = "Your {firm} statements: {amount} due"
BUNDLE_BODY = "The attached statements, for the accounts {accounts}, show {amount} due in all.\n\nThank you."


def group_mail_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how much of the balance due can be billed by email, per billing group and overall."""
    accounts, invoices, files = read_tables(
        spark, source, "accounts", "inv_head", "statement_files"
    )
    balances = with_file_metadata(
        with_expected_path(
            compute_balances_by_group(accounts, invoices), settings.statement_dir
        ),
        files,
    )
    has_email = has_address(F.col("email"))
    has_file = F.col("listed")
    status_conditions = {
        "skipped": ~has_email,
        "missing": has_email & ~has_file,
        "sendable": has_email & has_file,
    }
    totals = balances.rollup("p_grp_code").agg(
        (F.grouping("p_grp_code") == 1).alias("is_total"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in status_conditions.items()
        ),
        to_money(F.sum("balance_due")).alias("balance_due"),
        sum_where(status_conditions["sendable"], F.col("balance_due")).alias(
            "sendable_due"
        ),
    )
    coverage = ratio(F.col("sendable_due"), F.col("balance_due")).alias("coverage")
    return totals.select(
        "is_total",
        "p_grp_code",
        *status_conditions,
        "balance_due",
        "sendable_due",
        coverage,
    )


def proofreading_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    per_group: int = 20,
) -> DataFrame:
    """Sample up to ``per_group`` sendable accounts per billing group for staff to proofread before the run.

    Accounts are ranked by a hash of run date and id, so the sample is stable across reruns but varies by run date.
    """
    accounts, invoices, files = read_tables(
        spark, source, "accounts", "inv_head", "statement_files"
    )
    open_totals = open_totals_by_group(
        accounts.where(has_address(F.col("email"))), invoices
    )
    totals_with_path = with_expected_path(
        open_totals.withColumn("account", account_number(F.col("cu_id"))),
        settings.statement_dir,
    )
    candidates = filter_with_statement(totals_with_path, files).select(
        "p_grp_code", "cu_id", "path", "open_amount"
    )
    hashed = candidates.withColumn(
        "draw", F.sha2(F.concat(F.lit(f"{settings.run_date}|"), "cu_id"), 256)
    )
    sampled = first_per_group(
        hashed, ["p_grp_code"], ["draw"], per_group, summed=F.lit(1)
    )
    return sampled.selectExpr(
        "p_grp_code",
        "place AS pick",
        "cu_id",
        "path",
        "open_amount",
        "group_sum AS candidates",
    )


def send_quota_plan(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    per_batch: int = 100,
    per_day: int = 2000,
) -> DataFrame:
    """Assign the run's emails to batches and send dates within the sending quota, largest balance first."""
    balances, files = load_balances_and_files(spark, source, settings)
    emails = filter_with_statement(filter_sendable(balances), files).select(
        *BALANCE_COLUMNS, (-F.col("balance_due")).alias("rank")
    )
    queue = build_global_group(emails, ["rank", *HOLDER_COLUMNS]).with_columns(
        position=running(F.sum, F.lit(1)),
        cumulative_due=running(F.sum, F.col("balance_due")),
    )
    day_offset = F.expr(f"(position - 1) div {per_day}").cast("int")
    return queue.rows.select(
        "position",
        *BALANCE_COLUMNS,
        F.expr(f"(position - 1) div {per_batch} + 1").alias("batch_no"),
        F.date_add(F.lit(settings.run_date), day_offset).alias("send_date"),
        to_money(F.col("cumulative_due")).alias("cumulative_due"),
    )


def recipient_bundles(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    per_mail: int = 20,
) -> DataFrame:
    """Queue one email per bundle of up to ``per_mail`` statements to the same address, and return the bundles.

    Bundles are assigned on narrow rows. File contents are joined afterwards and aggregated per bundle, so
    even a heavily skewed address (e.g. a third of all accounts) never has more than one email in memory.
    A rerun recomputes the bundles and withdraws those that changed. If any of them has already been
    dispatched to the mail service, it raises ``RuntimeError`` instead, since a statement could be sent twice.
    """
    balances, all_files = load_balances_and_files(spark, source, settings)
    recipients = stage(
        balances.withColumn("address", normal_address(F.col("email"))).where(
            F.col("address") != ""
        )
    )
    required_files = attach_statements(
        recipients.narrowed(recipients.rows.select("path").distinct()), all_files
    )
    metadata_columns = {
        "bytes": F.octet_length("content"),
        "sha256": F.sha2("content", 256),
    }
    files = stage(
        required_files.select("path", "content").withColumns(metadata_columns)
    ).rows

    address_groups = build_ordered_groups(
        stage(recipients.rows.join(files.drop("content"), "path")),
        ["address"],
        HOLDER_COLUMNS,
    )
    member = F.struct(*HOLDER_COLUMNS, "balance_due", "sha256")
    run_date = F.lit(settings.run_date)
    version_seed = repr((settings.firm, settings.sender, settings.reply_to))
    members = stage(
        address_groups.with_columns(place=running(F.sum, F.lit(1)))
        .rows.withColumn(
            "bundle_no", F.expr(f"(place - 1) div {per_mail} + 1").cast("int")
        )
        .withColumn("p_grp_code", F.lit(settings.group_code))
        .withColumn(
            "members",
            F.sort_array(
                F.collect_list(member).over(Window.partitionBy("address", "bundle_no"))
            ),
        )
        .withColumn(
            "message_id",
            message_id("bundle", run_date, ("p_grp_code", "address", "members")),
        )
        .withColumn("version", message_id(version_seed, run_date, ()))
        .select(
            *VERSION_KEY,
            "p_grp_code",
            "address",
            "bundle_no",
            "place",
            "account",
            "path",
            "balance_due",
            "bytes",
        )
    )

    outputs = Outputs.of(spark, settings)
    outbox = outputs.outbox("bundles")
    if outbox.exists:
        _withdraw_changed_bundles(
            outbox, members.rows.select(*VERSION_KEY).distinct(), outputs
        )
    outbox.add(
        _build_bundle_messages(
            fan_out_join(
                files.select("path", "content"), outbox.lacking(members), "path"
            ),
            settings,
        )
    )

    distinct_files = F.collect_set(F.struct("path", "bytes"))
    return members.rows.groupBy("address", "bundle_no").agg(
        _collect_sorted_accounts().alias("accounts"),
        to_money(F.sum("balance_due")).alias("bundle_due"),
        F.size(distinct_files).alias("attachments"),
        F.aggregate(
            distinct_files["bytes"], F.lit(0).cast("long"), lambda acc, size: acc + size
        ).alias("attachment_bytes"),
    )


def _withdraw_changed_bundles(
    outbox: Outbox, planned_versions: DataFrame, outputs: Outputs
) -> None:
    group_code = outputs.settings.group_code
    changed = (
        outbox.current()
        .where(F.col("p_grp_code") == group_code)
        .join(planned_versions, "message_id", "left_anti")
    )
    if dispatched_count := changed.join(
        outputs.own_replies(), "message_id", "left_semi"
    ).count():
        raise RuntimeError(
            f"{dispatched_count} bundles that have been dispatched would be cut differently; nothing was changed"
        )
    outbox.keep_only(planned_versions, outputs.sent_ids(), group_code)


def _collect_sorted_accounts() -> Column:
    return F.sort_array(F.collect_list(F.struct("place", "account")))["account"]


def _build_bundle_messages(statements: DataFrame, settings: Settings) -> DataFrame:
    bundles = statements.groupBy(
        *VERSION_KEY, "p_grp_code", F.col("address").alias("recipient")
    ).agg(
        _collect_sorted_accounts().alias("accounts"),
        to_money(F.sum("balance_due")).alias("balance_due"),
        F.sort_array(F.collect_set(build_statement_attachment())).alias("attachments"),
    )
    template_values = {
        "firm": F.lit(settings.firm),
        "amount": dollar_text(F.col("balance_due")),
        "accounts": F.array_join(F.array_distinct("accounts"), ", "),
    }
    messages = bundles.withColumns(
        {
            "sender": F.lit(settings.sender),
            "subject": render_template(BUNDLE_SUBJECT, **template_values),
        }
    )
    payload = build_json_payload(
        settings,
        text=render_template(BUNDLE_BODY, **template_values),
        attachments=F.col("attachments"),
    )
    message_columns = {
        "account": F.col("accounts")[0],
        "form": F.lit(JSON.name),
        "payload": payload,
    }
    return messages.withColumns(
        message_columns | {"path": F.lit(None).cast("string")}
    ).select(*MESSAGE_SCHEMA.names, "accounts")


def print_fallback_list(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List holders with a balance due who need a paper statement: no email address, or the latest send failed permanently."""
    balances, files = load_balances_and_files(spark, source, settings)
    permanent_failures = (
        read_table(spark, source, "send_replies")
        .groupBy(F.col("cu_id").alias("account"), "email")
        .agg(F.max(sortable_reply_struct()).alias("latest"))
        .select("account", "email", "latest.*")
        .where(is_refused() & ~is_blank(F.col("email")))
        .select("account", "email", F.col("replied_at").alias("refused_at"))
    )
    reason = F.when(is_blank(F.col("email")), "no_address").when(
        F.col("refused_at").isNotNull(), "refused"
    )
    unreachable = lookup_join(
        balances, permanent_failures, ["account", "email"], "left"
    ).where(reason.isNotNull())
    path = F.when(F.col("listed"), F.col("path")).alias("path")
    return with_file_metadata(unreachable, files).select(
        *BALANCE_COLUMNS, reason.alias("reason"), "refused_at", path
    )
