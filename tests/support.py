"""Helpers for building small input tables and comparing results. All people, addresses and files are fictitious."""

from bisect import bisect_left, bisect_right
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from email import message_from_string, policy
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerpost.schemas import SCHEMAS

RUN_DATE = date(2025, 5, 5)
_ids = count(1)


class InputTables:
    """A directory of initially empty input tables. Rows are appended as new Parquet files."""

    def __init__(self, data_dir: Path) -> None:
        self.path = str(data_dir)
        self.add(**{name: [] for name in SCHEMAS})

    def add(self, **rows_by_table: list[dict]) -> str:
        for name, rows in rows_by_table.items():
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
            # Write, then rename atomically so a running stream never sees a partial file.
            pq.write_table(table, table_dir / "_draft")
            (table_dir / "_draft").rename(table_dir / f"{next(_ids):06d}.parquet")
        return self.path


def account(cu_id, email="ann@mail.example", **more):
    return {
        "cu_id": cu_id,
        "num": 1,
        "greeting": "Ann",
        "email": email,
        "p_grp_code": "ECRE",
    } | more


def invoice(inv_cu_id, total="10", paid="0", **more):
    amounts = {
        "inv_total": total and Decimal(total),
        "inv_paid": paid and Decimal(paid),
    }
    return {
        "inv_id": next(_ids),
        "inv_cu_id": inv_cu_id,
        "inv_date": datetime(2025, 4, 1),
        **amounts,
    } | more


def make_change(change_id, op, inv_id, inv_cu_id=None, total=None, paid=None, day=6):
    row = invoice(inv_cu_id, total, paid, inv_id=inv_id)
    return row | {
        "change_id": change_id,
        "op": op,
        "changed_at": datetime(2025, 5, day),
    }


def statement(number, content=b"%PDF-1.4 %%EOF"):
    return {
        "path": f"invoices/os_{number}.pdf",
        "modification_time": datetime(2025, 5, 3),
        "length": len(content or b""),
        "content": content,
    }


def make_reply(
    reply_id,
    cu_id,
    status_code=202,
    minute=0,
    run_date=RUN_DATE,
    email="ann@mail.example",
):
    return {
        "reply_id": reply_id,
        "run_date": run_date,
        "cu_id": cu_id,
        "email": email,
        "replied_at": datetime(run_date.year, run_date.month, run_date.day, 8, minute),
        "status_code": status_code,
        "error": None if status_code == 202 else f"Fault {status_code}",
    }


def make_log_line(
    line_no,
    message,
    level="INFO",
    log_file="logs/north/email_log_20240305.txt",
    time="2024-03-05 08:00",
):
    return {
        "log_file": log_file,
        "line_no": line_no,
        "line": f"{time}:00,000 - {level} - {message}",
    }


def make_file_row(path, content, day=3):
    return statement(0, content) | {
        "path": path,
        "modification_time": datetime(2025, 5, day),
    }


def make_df(spark, ddl: str, rows):
    """Create a DataFrame from tuples without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(spark, column_fn, data_type: str, inputs) -> list:
    """Apply a column function to each input and return the results."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def values(df, *columns) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return rows if len(columns) > 1 else [row[0] for row in rows]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{path / '*' if path.is_dir() else path}')"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and rounding doubles to ten significant digits."""
    assert _column_types(actual) == _column_types(expected)
    actual_rows, expected_rows = (
        Counter(map(_normalize_row, table.to_pylist())) for table in (actual, expected)
    )
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nlacking: {missing[:3]}"


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _normalize_row(row: dict) -> str:
    return repr(
        [
            f"{value:.9e}" if isinstance(value, float) else value
            for value in row.values()
        ]
    )


def parse_email(text: str) -> dict:
    """Parse a multipart email's headers, body and attachment with the standard library."""
    message = message_from_string(text, policy=policy.default)
    body, attachment = message.iter_parts()
    assert not message.defects and not body.defects and not attachment.defects
    return {
        "from": str(message["From"]),
        "to": message_from_string(text)["To"],
        "subject": str(message["Subject"]),
        "types": (body.get_content_type(), attachment.get_content_type()),
        "body": body.get_content(),
        "file_name": attachment.get_filename(),
        "content": attachment.get_content(),
    }


def find_connected_sets(edges) -> list[frozenset]:
    """Find connected components by brute force. An edge may connect any number of nodes."""
    components = []
    for edge in map(frozenset, edges):
        overlapping = [component for component in components if component & edge]
        components = [
            *(component for component in components if not component & edge),
            edge.union(*overlapping),
        ]
    return components


def area_under_roc(predictions) -> float:
    """Compute ROC AUC from ``(label, score)`` pairs: the probability that a positive outscores a negative."""
    negative_scores = sorted(score for label, score in predictions if not label)
    ranks = [
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for label, score in predictions
        if label
    ]
    return sum(ranks) / len(ranks) / len(negative_scores)


@contextmanager
def stopped_at(owner: type, method: str, after: int = 0):
    """Fail the enclosed job at ``method``, either in place of its first call or once ``after`` calls have completed."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        if next(call_counter) >= after:
            raise RuntimeError("stopped by the test")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def spark_jobs(spark):
    """Yield a list that is populated on exit with the ids of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = f"counted {next(_ids)}"
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def get_physical_plan(df) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
