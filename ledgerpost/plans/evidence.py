"""Delivery audit trail: an archive of sent PDFs and the notice history of each open invoice."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from ledgerpost.functions.money import to_money
from ledgerpost.functions.names import account_number
from ledgerpost.functions.times import latest_first_sort_key, start_of_month
from ledgerpost.operators.balances import open_invoices, unpaid_amount
from ledgerpost.operators.joins import lookup_join
from ledgerpost.operators.log_records import is_not_trial, parse_records_by_kind
from ledgerpost.operators.replies import get_accepted_emails, is_accepted
from ledgerpost.operators.statements import (
    attach_statements,
    with_file_metadata,
    with_expected_path,
)
from ledgerpost.operators.windows import build_ordered_groups, running
from ledgerpost.schemas import TEXT, TIME, struct_of
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sources import Source, read_tables
from ledgerpost.workspace import stage

# Identifies one version of a statement file.
_FILE_VERSION_KEY = ["path", "modification_time"]
_ARCHIVED_FILE_SCHEMA = struct_of(
    path=TEXT, modification_time=TIME, bytes=LongType(), sha256=TEXT
)
_ARCHIVE_INDEX_SCHEMA = struct_of(
    run_date=DateType(),
    account=TEXT,
    email=TEXT,
    sent_at=TIME,
    status=TEXT,
    **{field.name: field.dataType for field in _ARCHIVED_FILE_SCHEMA},
)

# Invoices sort first on timestamp ties, so only strictly later notices count toward an invoice.
_INVOICE, _NOTICE, _LAST_OF_MONTH = range(3)


def sent_statement_archive(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Archive the PDF of every email accepted for the run date, before next month's statement overwrites it.

    Each file is written once to the ``archived_statements`` journal, and each email is upserted into ``archive_index``.
    A rerun rechecks files that were ``missing``, ``unreadable`` or ``overwritten`` after the email
    was sent. Entries marked ``archived`` are immutable.
    """
    replies, files = read_tables(spark, source, "send_replies", "statement_files")
    outputs = Outputs.of(spark, settings)
    run_date = settings.run_date
    archive = outputs.journal("archived_statements", *_FILE_VERSION_KEY)
    index = outputs.keyed_table(
        f"archive_index/{run_date}", "account", "email", schema=_ARCHIVE_INDEX_SCHEMA
    )

    accepted = get_accepted_emails(
        replies.where(is_not_trial(settings.trial_address)), run_date
    )
    unarchived = accepted.join(
        index.read().where("status = 'archived'"), ["account", "email"], "left_anti"
    )
    pending = stage(
        with_file_metadata(
            with_expected_path(unarchived, settings.statement_dir), files
        )
    ).rows
    sent_versions = (
        pending.where("modification_time <= sent_at")
        .select(*_FILE_VERSION_KEY)
        .distinct()
    )
    new_files = attach_statements(
        stage(archive.unseen(sent_versions, run_date)), files.select("path", "content")
    )
    metadata_cols = {
        "bytes": F.octet_length("content").cast("long"),
        "sha256": F.sha2("content", 256),
    }
    archive.append_day(new_files.withColumns(metadata_cols), run_date)

    status = (
        F.when(~F.col("listed"), "missing")
        .when(F.col("modification_time") > F.col("sent_at"), "overwritten")
        .when(F.col("sha256").isNull(), "unreadable")
        .otherwise("archived")
    )
    classified = pending.join(
        archive.read_day(_ARCHIVED_FILE_SCHEMA, run_date), _FILE_VERSION_KEY, "left"
    ).withColumn("status", status)
    archived_metadata = {
        name: F.when(F.col("status") == "archived", F.col(name))
        for name in metadata_cols
    }
    entries = classified.withColumns(
        {"run_date": F.lit(run_date), **archived_metadata}
    ).select(*_ARCHIVE_INDEX_SCHEMA.names)
    index.upsert(entries.exceptAll(index.read()) if index.exists else entries)
    return index.read().drop(*_FILE_VERSION_KEY)


def invoice_notices(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each open invoice's first and last notice times and the number of months with a notice.

    A notice is a statement sent after the invoice date to one of the billed customer's addresses in ``accounts``.
    To avoid joining invoices to notices, the two are unioned and processed with running aggregates
    per customer, latest first.
    """
    accounts, invoices, log_lines, replies = read_tables(
        spark, source, "accounts", "inv_head", "mail_log", "send_replies"
    )
    logged_sends = parse_records_by_kind(log_lines, "sent").select(
        "account", "email", F.col("logged_at").alias("notice_at")
    )
    deliveries = logged_sends.union(
        replies.where(is_accepted()).select("cu_id", "email", "replied_at")
    )
    non_trial = deliveries.where(is_not_trial(settings.trial_address)).distinct()
    contacts = accounts.selectExpr("cu_id AS inv_cu_id", "email").dropna().distinct()
    matched = lookup_join(
        non_trial,
        contacts.withColumn("account", account_number(F.col("inv_cu_id"))),
        ["account", "email"],
    )
    notices = stage(matched.select("inv_cu_id", "notice_at").distinct()).rows
    last_per_month = notices.groupBy(
        "inv_cu_id", start_of_month(F.col("notice_at"))
    ).agg(F.max("notice_at").alias("notice_at"))

    unpaid = open_invoices(invoices).select(
        "inv_id",
        "inv_cu_id",
        "inv_date",
        to_money(unpaid_amount()).alias("open_amount"),
    )
    events_by_kind = {
        _INVOICE: unpaid,
        _NOTICE: notices,
        _LAST_OF_MONTH: last_per_month.select(*notices.columns),
    }
    tagged = (df.withColumn("kind", F.lit(kind)) for kind, df in events_by_kind.items())
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    )
    # An undated invoice has a null sort key, so it sorts before every notice.
    events = stage(
        unioned.withColumn(
            "age", latest_first_sort_key(F.coalesce("notice_at", "inv_date"))
        )
    )

    customer_events = events.narrowed(events.rows.where("inv_cu_id IS NOT NULL"))
    windowed = build_ordered_groups(
        customer_events, ["inv_cu_id"], ["age", "kind", "inv_id"]
    ).with_columns(
        notice_months=running(F.sum, (F.col("kind") == _LAST_OF_MONTH).cast("long")),
        first_notice_at=running(F.min, F.col("notice_at")),
        last_notice_at=running(F.max, F.col("notice_at")),
    )
    without_customer = events.rows.where("inv_cu_id IS NULL").withColumn(
        "notice_months", F.lit(0)
    )
    result = windowed.rows.where(F.col("kind") == _INVOICE).unionByName(
        without_customer, allowMissingColumns=True
    )
    return result.select(
        *unpaid.columns, "notice_months", "first_notice_at", "last_notice_at"
    )
