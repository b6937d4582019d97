"""Queue statements for mailing as their files are generated."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.functions.json_mail import first_attachment
from ledgerpost.operators.balances import BALANCE_COLUMNS, compute_balances
from ledgerpost.operators.messages import JSON, address_statements, with_version
from ledgerpost.plans.statement_runs import queue_statements, queued_statements
from ledgerpost.session import run_concurrently
from ledgerpost.settings import DEFAULTS, Settings
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.sources import Source, billing_tables, stream_table
from ledgerpost.streaming.runner import run_stream
from ledgerpost.workspace import stage


def stream_statement_arrivals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Queue a JSON email for each holder with a balance due as their PDF arrives; return the queued emails.

    The outbox is shared with the JSON run to prevent duplicate emails. Files that are unreadable or
    match no holder with a balance due are logged to the ``unused_arrivals`` journal. Each micro-batch
    reads its files once and checks only the matching holders against the outbox.
    """
    accounts, invoices = billing_tables(spark, source, settings)
    arrivals = stream_table(spark, source, "statement_files")
    outputs = Outputs.of(spark, settings)
    unused_journal = outputs.journal("unused_arrivals", "p_grp_code", "path", "problem")
    due_statements = stage(
        address_statements(compute_balances(accounts, invoices, settings), settings)
    ).rows

    def record_unused_files(files: DataFrame, matched: DataFrame) -> None:
        unreadable = files.where("content IS NULL").withColumn(
            "problem", F.lit("unreadable")
        )
        unmatched = files.join(matched.select("path"), "path", "left_anti").withColumn(
            "problem", F.lit("unmatched")
        )
        problems = unreadable.unionByName(unmatched).select(
            F.lit(settings.group_code).alias("p_grp_code"),
            "path",
            "modification_time",
            "problem",
        )
        unused_journal.append_day(
            unused_journal.unseen(problems, settings.run_date), settings.run_date
        )

    def process_batch(batch_df: DataFrame) -> None:
        staged_batch = stage(batch_df)
        if not staged_batch.count:
            return
        files = staged_batch.rows
        listing = stage(files.drop("content"))
        matched = stage(
            with_version(
                due_statements.join(listing.join_side(), "path"), JSON, settings
            )
        )
        enqueue = partial(
            queue_statements, matched, files, outputs.outbox(JSON.name), JSON, settings
        )
        run_concurrently(
            spark, enqueue, partial(record_unused_files, files, matched.join_side())
        )

    run_stream(
        arrivals, process_batch, f"statement_arrivals/{outputs.run_path}", outputs
    )
    return queued_statements(outputs.outbox(JSON.name), settings).select(
        *BALANCE_COLUMNS,
        "path",
        F.col("modification_time").alias("arrived_at"),
        "subject",
        first_attachment(F.col("payload")).alias("attachment"),
    )
