"""Match accounts to their statement files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpost.functions.evaluation import compute_once
from ledgerpost.functions.names import extract_account_from_path, statement_path
from ledgerpost.functions.times import latest_first_sort_key
from ledgerpost.operators.joins import fan_out_join, lookup_join
from ledgerpost.workspace import StagedTable


def with_expected_path(df: DataFrame, statement_dir: str) -> DataFrame:
    """Add the expected statement ``path`` for each row's ``account``."""
    return df.withColumn("path", statement_path(F.col("account"), statement_dir))


def filter_with_statement(df: DataFrame, files: DataFrame) -> DataFrame:
    """Return rows whose ``path`` is in the file listing, without reading file content."""
    return df.join(files.select("path"), "path", "left_semi")


def filter_missing_statement(df: DataFrame, files: DataFrame) -> DataFrame:
    """Return rows whose ``path`` is not in the file listing, without reading file content."""
    return df.join(files.select("path"), "path", "left_anti")


def with_file_metadata(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``modification_time``, ``length`` and a ``listed`` flag for whether ``path`` is in the file listing."""
    listing = files.select(
        "path", "modification_time", "length", F.lit(True).alias("listed")
    )
    return df.join(listing, "path", "left").fillna({"listed": False})


def filter_readable_files(files: DataFrame) -> DataFrame:
    """Return files with non-null ``content``.

    Each physical file is read once, so the null check and downstream steps see the same bytes.
    """
    return files.withColumn("content", compute_once(F.col("content"))).where(
        "content IS NOT NULL"
    )


def attach_statements(table: StagedTable, files: DataFrame) -> DataFrame:
    """Inner join rows to their readable statement files on ``path``. File content is shuffled at most once."""
    return fan_out_join(
        filter_readable_files(files.drop(*(set(table.rows.columns) - {"path"}))),
        table,
        "path",
    )


def get_account_files(files: DataFrame, statement_dir: str) -> DataFrame:
    """Extract ``account`` from each file's path, dropping files that are not named for an account."""
    return files.withColumn(
        "account", extract_account_from_path(F.col("path"), statement_dir)
    ).dropna(subset="account")


def match_case_insensitive(df: DataFrame, files: DataFrame) -> DataFrame:
    """Replace each row's ``path`` with its best case-insensitive match in the file listing.

    Prefers an exact match, then the newest file, then the path that sorts first. Adds the number of
    ``candidates``, the selected file's ``length`` and an ``exact_name`` flag.
    """
    recency_key = latest_first_sort_key(F.col("modification_time"))
    candidates = files.groupBy(F.lower("path").alias("folded")).agg(
        F.count("*").alias("candidates"),
        F.min(F.struct(recency_key.alias("age"), "path", "length")).alias("newest"),
    )
    matched = lookup_join(
        with_file_metadata(df, files).withColumn("folded", F.lower("path")),
        candidates,
        ["folded"],
        "left",
    )
    is_exact_match = F.col("listed")
    return matched.withColumns(
        {
            "candidates": F.coalesce("candidates", F.lit(0)),
            "path": F.when(is_exact_match, F.col("path")).otherwise(
                F.col("newest.path")
            ),
            "length": F.when(is_exact_match, F.col("length")).otherwise(
                F.col("newest.length")
            ),
            "exact_name": F.when(F.col("candidates").isNotNull(), is_exact_match),
        }
    ).drop("listed", "modification_time", "folded", "newest")


def with_case_insensitive_path(df: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve ``path`` with ``match_case_insensitive``, keeping the original if no file matches."""
    matched = match_case_insensitive(df.withColumn("expected", F.col("path")), files)
    return matched.withColumn("path", F.coalesce("path", "expected")).select(
        *df.columns
    )
