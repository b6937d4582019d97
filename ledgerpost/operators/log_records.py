"""Parse daily log lines into typed records."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerpost.functions.evaluation import compute_once
from ledgerpost.functions.log_lines import (
    MESSAGE_TEMPLATES,
    parse_message_fields,
    parse_record_level,
    parse_record_message,
    parse_record_time,
)
from ledgerpost.operators.windows import (
    OrderedGroups,
    build_presliced_groups,
    build_unsliced_groups,
)
from ledgerpost.session import get_group_row_limit

# The position of a log line. Rows with the same position are duplicates.
POSITION_COLUMNS = ("log_file", "line_no")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``level``, ``kind`` and the message fields to a batch or streaming DataFrame of lines.

    Lines that are not log records get the kind ``unparsed`` and nulls in the other added columns.
    """
    line = F.col("line")
    with_timestamp = lines.withColumn(
        "logged_at", compute_once(parse_record_time(line))
    )
    is_record = F.col("logged_at").isNotNull()
    with_message = with_timestamp.withColumn(
        "message", compute_once(F.when(is_record, parse_record_message(line)))
    )
    fields = parse_message_fields(F.col("message"))
    fields["kind"] = F.when(is_record, fields["kind"]).otherwise("unparsed")
    return with_message.withColumns(
        {"level": F.when(is_record, parse_record_level(line)), **fields}
    ).drop("message")


def parse_records_by_kind(lines: DataFrame, *kinds: str) -> DataFrame:
    """Parse records of the given kinds, keeping duplicates. Lines are prefiltered by message prefix before parsing."""
    prefix_filters = [
        F.col("line").contains(MESSAGE_TEMPLATES[kind].partition("{")[0])
        for kind in kinds
    ]
    candidates = lines.where(reduce(or_, prefix_filters))
    return parse_lines(candidates).where(F.col("kind").isin(*kinds))


def is_not_trial(trial_address: str) -> Column:
    """Check that the ``email`` of a record or reply is not the trial address."""
    return ~F.col("email").eqNullSafe(trial_address)


def deduplicate_records(
    records: DataFrame, *columns: str | Column, grouped_by: Sequence[str] = ()
) -> DataFrame:
    """Return distinct records with only ``POSITION_COLUMNS`` and the given columns.

    If ``grouped_by`` names some of these columns, the result is partitioned by them and sorted by position,
    so windows over those groups need no further shuffle or sort. Each group must then fit in one task.
    """
    selected = records.select(*POSITION_COLUMNS, *columns)
    if not grouped_by:
        return selected.distinct()
    window = Window.partitionBy(*grouped_by).orderBy(
        *selected.drop(*grouped_by).columns
    )
    is_duplicate = F.row_number().over(window) > F.rank().over(window)
    return (
        selected.withColumn("_is_copy", is_duplicate)
        .where("NOT _is_copy")
        .drop("_is_copy")
    )


def order_records_by_line(
    lines: DataFrame, predicate: Column, columns: Sequence[str]
) -> OrderedGroups:
    """Order each file's distinct matching records by line number. Slice all files if any exceeds the row limit."""
    limit = get_group_row_limit(lines.sparkSession)
    records = deduplicate_records(
        parse_lines(lines.where("log_file IS NOT NULL")).where(predicate), *columns
    )
    if lines.where(~F.col("line_no").between(0, limit)).isEmpty():
        return build_unsliced_groups(records, ["log_file"], ["line_no"])
    return build_presliced_groups(
        records, ["log_file"], ["line_no"], F.expr(f"line_no div {limit}")
    )
