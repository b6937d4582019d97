"""Run and account history reports derived from the daily logs of previous runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpost.functions.addresses import normal_address
from ledgerpost.functions.log_lines import FIELDS, run_date_of
from ledgerpost.functions.names import base_name_any_separator
from ledgerpost.functions.times import start_of_month
from ledgerpost.operators.joins import find_hot_keys, lookup_join
from ledgerpost.operators.log_records import (
    POSITION_COLUMNS,
    deduplicate_records,
    order_records_by_line,
    is_not_trial,
    parse_lines,
    parse_records_by_kind,
)
from ledgerpost.operators.windows import (
    lead,
    build_ordered_groups,
    overall,
    lag,
    running,
)
from ledgerpost.session import get_group_row_limit, run_concurrently
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.journal import Journal
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sources import LogFolder, Source, read_table
from ledgerpost.sources.tables import get_reader
from ledgerpost.workspace import StagedTable, stage

# Sends that share this key count as repeats.
_MAILING_KEY = ("month", "account", "email")

# Expected number of lines sampled and parsed for a group at the row limit during hot key detection.
_SAMPLE_LINES = 100


def mail_log_ingest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest log lines into a typed table by run date, and return all rows loaded so far.

    Unparseable lines go to a quarantine table with their raw text. Previously ingested lines
    are skipped, so growing logs can be reloaded idempotently.
    """
    lines = read_table(spark, source, "mail_log").withColumn(
        "run_date", run_date_of(F.col("log_file"))
    )
    outputs = Outputs.of(spark, settings)
    columns = [*POSITION_COLUMNS, "run_date", "logged_at", "level", "kind", *FIELDS]
    is_record = F.col("logged_at").isNotNull()
    record_journal, quarantine = (
        outputs.journal(name, *POSITION_COLUMNS)
        for name in ("log_records", "log_quarantine")
    )
    parsed = parse_lines(quarantine.unseen(record_journal.unseen(lines)))
    new_rows = stage(
        parsed.select(
            *columns, F.when(~is_record, F.col("line")).alias("line")
        ).distinct()
    ).rows

    def append_and_read(journal: Journal, df: DataFrame) -> DataFrame:
        journal.append(df)
        return journal.read(df.schema)

    records, unparsed = run_concurrently(
        spark,
        lambda: append_and_read(
            record_journal, new_rows.where(is_record).select(*columns)
        ),
        lambda: append_and_read(
            quarantine,
            new_rows.where(~is_record).select(
                *POSITION_COLUMNS, "run_date", "kind", "line"
            ),
        ),
    )
    return records.unionByName(unparsed, allowMissingColumns=True).select(*columns)


def run_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per logged run with its start and end times, send counts and outcome.

    A run extends from one start record to the next in the same file.
    """
    lines = read_table(spark, source, "mail_log")
    kind = F.col("kind")
    records = order_records_by_line(
        lines, F.col("logged_at").isNotNull(), ["logged_at", "kind"]
    )
    sessionized = records.with_columns(
        start_line=running(F.max, F.when(kind == "start", F.col("line_no")))
    )
    outcome = (
        F.when(F.bool_or(kind == "source_error"), "source_error")
        .when(F.max_by(kind.isin("start", "attached"), "line_no"), "interrupted")
        .otherwise("finished")
    )
    return (
        sessionized.rows.where(F.col("start_line").isNotNull())
        .groupBy("log_file", "start_line")
        .agg(
            F.min_by("logged_at", "line_no").alias("started_at"),
            F.max_by("logged_at", "line_no").alias("ended_at"),
            *(
                F.count_if(kind == kind_name).alias(kind_name)
                for kind_name in ("sent", "failed", "missing")
            ),
            outcome.alias("outcome"),
        )
    )


def sends_in_doubt(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find messages that were built but have no logged outcome, leaving their send status unknown."""
    is_step = F.col("kind").isin("start", "attached", "missing", "sent", "failed")
    steps = order_records_by_line(
        read_table(spark, source, "mail_log"), is_step, ["logged_at", "kind", "path"]
    )
    steps_with_next = steps.with_columns(next_kind=lead(F.col("kind")))
    has_outcome = F.coalesce(F.col("next_kind").isin("sent", "failed"), F.lit(False))
    file_name = base_name_any_separator(F.col("path")).alias("file_name")
    unconfirmed = steps_with_next.rows.where(
        (F.col("kind") == "attached") & ~has_outcome
    )
    return unconfirmed.select(
        *POSITION_COLUMNS, "logged_at", "path", file_name, "next_kind"
    )


def repeat_sends(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find accounts emailed at the same address more than once in a month, e.g. after a run is restarted."""
    sent_records = _read_non_trial_records(spark, source, settings, "sent")
    sends = _with_month(sent_records)
    hot_keys = _find_hot_mailing_keys(sends, source, settings)
    if not hot_keys.count:
        return _count_repeats_in_small_groups(sends)
    small_groups, large_groups = (
        lookup_join(sends, hot_keys.join_side(), _MAILING_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return _count_repeats_in_small_groups(small_groups).unionByName(
        _count_repeats_in_large_groups(large_groups)
    )


def _with_month(records: DataFrame) -> DataFrame:
    return records.withColumn("month", start_of_month(F.col("logged_at")))


def _find_hot_mailing_keys(
    sends: DataFrame, source: Source, settings: Settings
) -> StagedTable:
    """Find keys that may be too large for one task. Sampling only selects the strategy; counts remain exact."""
    spark = sends.sparkSession
    limit = get_group_row_limit(spark)
    if isinstance(get_reader(source, "mail_log"), LogFolder):
        # Re-reading a log folder would decode all of its files again.
        return find_hot_keys(sends, _MAILING_KEY, limit)
    # Sample before parsing, which is far more expensive than scanning.
    sample_limit = min(limit, _SAMPLE_LINES)
    sampled_source = {
        "mail_log": read_table(spark, source, "mail_log").sample(
            sample_limit / limit, seed=0
        )
    }
    return find_hot_keys(
        _with_month(_read_non_trial_records(spark, sampled_source, settings, "sent")),
        _MAILING_KEY,
        sample_limit,
    )


def _count_repeats_in_small_groups(sends: DataFrame) -> DataFrame:
    """Count repeats with windows sharing one shuffle and sort. Aggregates would each hold a hash table in the same task."""
    ordered_window = Window.partitionBy(*_MAILING_KEY).orderBy("log_file")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The dense rank of a group's last row gives its distinct file count; subtract one if any file is null.
    null_file_offset = (
        F.count_if(F.col("log_file").isNull()).over(full_window) > 0
    ).cast("long")
    return (
        deduplicate_records(sends, "logged_at", *_MAILING_KEY, grouped_by=_MAILING_KEY)
        .select(
            *_MAILING_KEY,
            F.count("*").over(full_window).alias("sends"),
            F.min("logged_at").over(full_window).alias("first_at"),
            F.max("logged_at").over(full_window).alias("last_at"),
            (F.dense_rank().over(ordered_window) - null_file_offset).alias("log_files"),
            F.row_number().over(ordered_window).alias("send_no"),
        )
        .where("sends > 1 AND send_no = sends")
        .drop("send_no")
    )


def _count_repeats_in_large_groups(sends: DataFrame) -> DataFrame:
    """Count repeats for hot keys by distributing their records across tasks and merging partial aggregates."""
    return (
        deduplicate_records(sends, "logged_at", *_MAILING_KEY)
        .groupBy(*_MAILING_KEY)
        .agg(
            F.count("*").alias("sends"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            F.count_distinct("log_file").alias("log_files"),
        )
        .where("sends > 1")
    )


def missing_statement_streaks(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    least_months: int = 2
) -> DataFrame:
    """Find streaks of consecutive months in which an account's PDF was missing and nothing was sent to it."""
    records = _read_non_trial_records(spark, source, settings, "sent", "missing")
    missing_months = (
        deduplicate_records(
            records,
            "account",
            start_of_month(F.col("logged_at")).alias("month"),
            "kind",
        )
        .groupBy("account", "month")
        .agg(
            F.count("*").alias("warnings"),
            F.bool_and(F.col("kind") == "missing").alias("lacks"),
        )
        .where("lacks")
    )
    # Gaps and islands: with one row per account and month, month index minus row number is constant in a streak.
    row_number = F.row_number().over(Window.partitionBy("account").orderBy("month"))
    streak_id = F.expr("year(month) * 12 + month(month)") - row_number
    return (
        missing_months.withColumn("streak", streak_id)
        .groupBy("account", "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.sum("warnings").alias("warnings"),
        )
        .where(F.col("months") >= least_months)
        .drop("streak")
    )


def recipient_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an SCD Type 2 history of each account's recipient address. The current row has a null ``valid_to``."""
    sent_records = _read_non_trial_records(spark, source, settings, "sent")
    address = F.col("address")
    sends = stage(
        deduplicate_records(
            sent_records,
            "account",
            "logged_at",
            normal_address(F.col("email")).alias("address"),
        )
    )
    periods = (
        build_ordered_groups(sends, ["account"], ["logged_at", *POSITION_COLUMNS])
        .with_columns(
            send_no=running(F.sum, F.lit(1)),
            in_all=overall(F.sum, F.lit(1)),
            before=lag(address),
        )
        .where(~address.eqNullSafe(F.col("before")))
        .with_columns(
            period_no=running(F.sum, F.lit(1)),
            next=lead(F.struct("logged_at", "send_no")),
        )
    )
    return periods.rows.select(
        "account",
        F.col("period_no").cast("int"),
        "address",
        F.col("logged_at").alias("valid_from"),
        F.col("next.logged_at").alias("valid_to"),
        F.expr("coalesce(next.send_no, in_all + 1) - send_no").alias("sends"),
    )


def _read_non_trial_records(
    spark: SparkSession, source: Source, settings: Settings, *kinds: str
) -> DataFrame:
    """Read log records of the given kinds, excluding trial emails."""
    return parse_records_by_kind(read_table(spark, source, "mail_log"), *kinds).where(
        is_not_trial(settings.trial_address)
    )
