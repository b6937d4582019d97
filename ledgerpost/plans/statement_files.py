"""Jobs that ingest and validate the statement folder before a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.functions import pdf
from ledgerpost.functions.addresses import normal_address
from ledgerpost.functions.encoding import (
    base64_flat,
    base64_url_safe,
    base64_wrapped,
    wrapped_size,
)
from ledgerpost.functions.evaluation import compute_once
from ledgerpost.functions.log_lines import format_log_message
from ledgerpost.functions.money import to_money
from ledgerpost.functions.names import (
    account_number,
    extract_account_from_path,
    base_name,
)
from ledgerpost.functions.times import days_until
from ledgerpost.operators.balances import (
    BALANCE_COLUMNS,
    compute_balances,
    customer_ids_in_group,
    open_invoices,
    aggregate_open_invoices,
    unpaid_amount,
)
from ledgerpost.operators.joins import skew_join, flag_key_exists
from ledgerpost.operators.statements import (
    filter_with_statement,
    filter_missing_statement,
    match_case_insensitive,
    get_account_files,
    filter_readable_files,
    with_expected_path,
)
from ledgerpost.session import run_concurrently
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sources import Source, billing_tables, read_table, read_tables
from ledgerpost.workspace import stage


def load_balances_and_files(
    spark: SparkSession, source: Source, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the group's balances with their expected statement ``path``, and the statement files."""
    accounts, invoices, files = billing_tables(
        spark, source, settings, "statement_files"
    )
    return (
        with_expected_path(
            compute_balances(accounts, invoices, settings), settings.statement_dir
        ),
        files,
    )


def statement_folder_ingest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the statements in a ``StatementFolder`` into the ``statement_files`` table and return a listing.

    Downstream jobs can then read a few large files instead of one per account. Each load
    overwrites the table with the latest snapshot of the folder. Unreadable files are stored
    with null content and written to a report instead of the returned listing.
    """
    files = get_account_files(
        read_table(spark, source, "statement_files"), settings.statement_dir
    )
    enriched = files.withColumns(
        {
            "length": F.coalesce(F.octet_length("content"), "length"),
            "file_name": base_name(F.col("path")),
            "sha256": F.sha2("content", 256),
        }
    )
    outputs = Outputs.of(spark, settings)
    stored = outputs.table("statement_files").replace(enriched)
    outputs.report("statements_not_loaded").replace(
        stored.where("sha256 IS NULL").select("path", "account")
    )
    return stored.where("sha256 IS NOT NULL").select(
        "file_name", "account", "length", "sha256"
    )


def missing_statements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report holders with a balance due whose statement file is missing, so it can be generated before the run."""
    missing = filter_missing_statement(
        *load_balances_and_files(spark, source, settings)
    )
    warning = format_log_message(
        "missing", account=F.col("account"), path=F.col("path")
    )
    report = missing.select(
        *BALANCE_COLUMNS, F.col("path").alias("expected_path"), warning.alias("warning")
    )
    return (
        Outputs.of(spark, settings).group_report("missing_statements").replace(report)
    )


def statement_match_any_case(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the file each balance would match on a case-insensitive file system, and the number of candidates."""
    matched = match_case_insensitive(*load_balances_and_files(spark, source, settings))
    return matched.select(
        *BALANCE_COLUMNS, "candidates", "path", "length", "exact_name"
    )


def attachment_encodings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Base64-encode every file in the folder: unwrapped for JSON, line-wrapped for MIME and URL-safe for envelopes."""
    content = F.col("content")
    return read_table(spark, source, "statement_files").select(
        "path",
        base_name(F.col("path")).alias("file_name"),
        base64_flat(content).alias("flat"),
        base64_wrapped(content).alias("wrapped"),
        base64_url_safe(content).alias("url_safe"),
    )


def attachment_size_check(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    limit: int = 500_000,
) -> DataFrame:
    """Compute the encoded size of each holder's attachment using only file metadata.

    Attachments over ``limit`` bytes are written to the ``hold_oversize`` report.
    """
    balances, files = load_balances_and_files(spark, source, settings)
    encoded_size = wrapped_size(F.col("length"))
    attachments = balances.join(files.select("path", "length"), "path").select(
        *BALANCE_COLUMNS,
        "path",
        "length",
        encoded_size.alias("encoded_bytes"),
        (encoded_size > limit).alias("oversize"),
    )
    sizes = stage(attachments).rows
    Outputs.of(spark, settings).group_report("hold_oversize").replace(
        sizes.where("oversize")
    )
    return sizes


def statement_file_validation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate every file, then write a manifest of valid statements and a quarantine report of invalid ones."""
    files = read_table(spark, source, "statement_files")
    path_account = extract_account_from_path(F.col("path"), settings.statement_dir)
    content = F.col("content")
    status = (
        F.when(F.col("account").isNull(), "misnamed")
        .when(content.isNull(), "unreadable")
        .when(F.octet_length(content) == 0, "empty")
        .when(~pdf.has_pdf_header(content), "not_pdf")
        .when(~pdf.has_eof_marker(content), "truncated")
        .otherwise("ok")
    )
    validated = files.withColumn(
        "account", F.when(~path_account.startswith(" "), path_account)
    ).select(
        "path",
        "account",
        status.alias("verdict"),
        F.octet_length(content).cast("long").alias("bytes"),
    )
    results = stage(validated).rows
    outputs = Outputs.of(spark, settings)
    run_concurrently(
        spark,
        lambda: outputs.report("statement_manifest").replace(
            results.where("verdict = 'ok'")
        ),
        lambda: outputs.report("statement_quarantine").replace(
            results.where("verdict != 'ok'")
        ),
    )
    return results


def unclaimed_statements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return statements the run will not send, with the reason: ``no_account``, ``other_group`` or ``nothing_due``."""
    accounts, invoices, files = read_tables(
        spark, source, "accounts", "inv_head", "statement_files"
    )
    ids = accounts.groupBy("cu_id").agg(
        F.max(F.col("p_grp_code").eqNullSafe(settings.group_code)).alias("in_group")
    )
    account_status = (
        ids.join(aggregate_open_invoices(invoices), "cu_id", "left")
        .groupBy(account_number(F.col("cu_id")).alias("account"))
        .agg(
            F.max("in_group").alias("in_group"),
            F.expr("max(in_group AND open_invoices IS NOT NULL) AS claimed"),
        )
    )
    in_group = F.col("in_group")
    reason = (
        F.when(in_group.isNull(), "no_account")
        .when(~in_group, "other_group")
        .otherwise("nothing_due")
    )
    return (
        get_account_files(files, settings.statement_dir)
        .join(account_status, "account", "left")
        .where(~F.col("claimed").eqNullSafe(True))
        .select(
            "path", "account", reason.alias("reason"), "modification_time", "length"
        )
    )


def stale_statements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return statements that predate an open invoice for the same customer ID, and so would not match the email."""
    accounts, invoices, files = read_tables(
        spark, source, "accounts", "inv_head", "statement_files"
    )
    ids = customer_ids_in_group(accounts, settings.group_code).withColumn(
        "account", account_number(F.col("cu_id"))
    )
    statements = with_expected_path(ids, settings.statement_dir).join(
        files.select("path", "modification_time"), "path"
    )
    return (
        skew_join(
            open_invoices(invoices).withColumnRenamed("inv_cu_id", "cu_id"),
            stage(statements),
            "cu_id",
        )
        .where("inv_date > modification_time")
        .groupBy("cu_id", "path", "modification_time")
        .agg(
            F.count("*").alias("newer_invoices"),
            to_money(F.sum(unpaid_amount())).alias("newer_amount"),
            F.max("inv_date").alias("newest_invoice"),
        )
        .withColumn(
            "age_days", days_until(F.col("modification_time"), settings.run_date)
        )
    )


def misfiled_statements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report files whose name and PDF title refer to different accounts, as they would go to the wrong customer."""
    accounts, files = read_tables(spark, source, "accounts", "statement_files")
    title_account = compute_once(
        pdf.extract_account_from_title(F.col("content"))
    ).alias("printed_account")
    parsed = get_account_files(files, settings.statement_dir).select(
        "path", "account", title_account
    )
    known_accounts = accounts.select(
        account_number(F.col("cu_id")).alias("printed_account")
    )
    misfiled = flag_key_exists(
        parsed.where("printed_account != account"),
        known_accounts,
        "printed_account",
        "printed_known",
    )
    return Outputs.of(spark, settings).report("hold_misfiled").replace(misfiled)


def identical_statement_files(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return files with duplicate content, each with the path of the oldest copy. Shuffles digests, not content."""
    files = filter_readable_files(read_table(spark, source, "statement_files"))
    non_empty = files.withColumn("bytes", F.octet_length("content").cast("long")).where(
        F.col("bytes") > 0
    )
    digests = stage(
        non_empty.select(
            "path", "modification_time", "bytes", F.sha2("content", 256).alias("sha256")
        )
    ).rows
    oldest_path = F.min(F.struct("modification_time", "path"))["path"]
    digest_groups = digests.groupBy("sha256").agg(
        F.count("*").alias("copies"), oldest_path.alias("first_path")
    )
    duplicates = skew_join(digests, stage(digest_groups.where("copies > 1")), "sha256")
    return duplicates.select("path", "sha256", "bytes", "copies", "first_path")


def shared_statement_conflicts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return statements that the run would attach for multiple stored IDs or send to multiple addresses."""
    matched = filter_with_statement(*load_balances_and_files(spark, source, settings))
    address = F.nullif(normal_address(F.col("email")), F.lit(""))
    # IDs for the same account differ only in padding, so counting distinct lengths counts distinct IDs.
    stored_id_count = F.size(F.collect_set(F.length("cu_id"))).cast("long")
    return (
        matched.groupBy("account", "path")
        .agg(
            F.count("*").alias("balance_rows"),
            stored_id_count.alias("stored_ids"),
            F.sort_array(F.collect_set(address)).alias("addresses"),
        )
        .where("stored_ids > 1 OR size(addresses) > 1")
    )
