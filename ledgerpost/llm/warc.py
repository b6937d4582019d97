"""Read and write deduplicated WARC archives: a payload's first capture is a response, and duplicates are revisits.

Deduplication uses only the headers, shuffled by payload digest. Each task then writes one
``.warc.gz`` file, in which every record is a separate gzip member, as archive tools expect.
"""

import gzip
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerpost import filesystem
from ledgerpost.llm import warc_records
from ledgerpost.llm.batches import iter_chunks, limit_arrow_batch_size
from ledgerpost.llm.warc_records import Capture
from ledgerpost.operators.joins import skew_join, lookup_join
from ledgerpost.workspace import StagedTable, stage

_HEADER_SCHEMA = """
    page_id long, url string, date string, record_type string, record_id string, refers_to_record string,
    payload_digest string, payload_bytes long, archive string
"""
_CAPTURE_KEYS = ["page_id", "url"]
_CHUNK_BYTES = 4 * 2**20
_BYTES_PER_HEADER = 1000
_GZIP_LEVEL = 3


def write_archives(
    captures: DataFrame, folder: str, date: datetime | None = None
) -> int:
    """Archive ``captures(page_id, url, payload)`` in a new folder with one ``date``, and return the capture count.

    Among captures with identical payloads, the one with the smallest ``page_id`` is the response. Each file
    is renamed into place once complete, a retried task overwrites its own file, and ``_SUCCESS`` is
    written last.

    Null payloads are treated as empty, and empty payloads are deduplicated too. Payloads are never truncated.
    Null ids sort last, and ties are broken by ``url``. Characters not allowed in a URI are percent-encoded.
    Every row produces a record, so duplicate rows produce duplicate records. Other columns are ignored, and
    empty input produces a folder without archives.
    """
    spark = captures.sparkSession
    if filesystem.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    limit_arrow_batch_size(spark)
    filesystem.make_folder(spark, folder)
    uri = filesystem.full_uri(spark, folder)
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        records = _serialize_records(batches, warc_date)
        if first := next(records, None):
            record_count = _write_file(
                uri,
                file_name,
                chain(
                    [warc_records.build_warcinfo_record(file_name, warc_date), first],
                    records,
                ),
            )
            yield pa.record_batch({"captures": [record_count - 1]})

    df = captures.selectExpr(
        "CAST(page_id AS long) AS page_id", "url", "coalesce(payload, X'') AS payload"
    )
    df = df.withColumn("digest", F.unhex(F.sha1("payload")))
    flagged = lookup_join(
        df,
        _find_revisits(stage(df.drop("payload")).rows).join_side(),
        [*_CAPTURE_KEYS, "digest"],
        "left",
    )
    total = (
        flagged.mapInArrow(write_partition, "captures long")
        .agg(F.sum("captures"))
        .first()[0]
    )
    filesystem.write_text(spark, f"{folder}/_SUCCESS", "")
    return total or 0


def read_records(
    spark: SparkSession, folder: str, with_payloads: bool = False
) -> DataFrame:
    """Read the response and revisit records from a folder's ``.warc.gz`` files, streaming each file in one task.

    A response's ``payload_bytes`` and ``payload_digest`` are computed from its payload; the job fails if the
    header's SHA-1 digest differs. A revisit has a null size and payload until ``resolve_revisits`` fills them in.
    """
    uri = filesystem.full_uri(spark, folder)
    schema = StructType.fromDDL(
        f"{_HEADER_SCHEMA}, payload binary" if with_payloads else _HEADER_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_name in chain.from_iterable(
            batch["name"].to_pylist() for batch in batches
        ):
            for row in _read_file(uri, file_name):
                rows.append(row)
                buffered_bytes += _BYTES_PER_HEADER + (row["payload_bytes"] or 0)
                if buffered_bytes >= _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    file_names = reader.load(filesystem.literal_pattern(folder)).select(
        F.substring_index("path", "/", -1).alias("name")
    )
    return file_names.mapInArrow(read_partition, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to responses by digest, copying the response's size and setting ``refers_to`` to its ``page_id``.

    ``payload`` is also copied if that column is present. Revisits without a matching response are kept,
    with nulls. If several responses match, the one with the smallest ``page_id`` is used.
    """
    staged = stage(records.drop("refers_to")).rows
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in staged.columns
    ]
    responses, revisits = (
        staged.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )

    revisit_digests = stage(revisits.select("payload_digest").dropna().distinct())
    first_response = F.min(
        F.struct(
            F.isnull("page_id"), F.col("page_id").alias("refers_to"), *payload_columns
        )
    ).alias("first")
    originals = skew_join(
        responses, revisit_digests, "payload_digest", spread_by=_CAPTURE_KEYS
    )
    originals = originals.groupBy("payload_digest").agg(first_response)
    originals = stage(
        originals.select(
            "payload_digest",
            *(f"first.{name}" for name in ("refers_to", *payload_columns)),
        )
    )
    resolved = skew_join(
        revisits.drop(*payload_columns),
        originals,
        "payload_digest",
        "left",
        spread_by=_CAPTURE_KEYS,
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(headers: DataFrame) -> StagedTable:
    """Return headers that duplicate an earlier capture's payload, with its ``original_id`` and ``original_url``.

    Originals are found by a partial aggregate, hot digests are salted, and the result is keyed by
    capture. This keeps the headers and payloads of a heavily duplicated page from landing in a single task.
    """
    sort_key = F.struct(F.isnull("page_id").alias("is_last"), "page_id", "url")
    digest_stats = headers.groupBy("digest").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("captures")
    )
    originals = digest_stats.selectExpr(
        "digest",
        "first.page_id AS original_id",
        "first.url AS original_url",
        "captures",
    )
    joined = skew_join(
        headers, stage(originals.where("captures > 1").drop("captures")), "digest"
    )
    duplicates = joined.where("NOT (page_id <=> original_id AND url <=> original_url)")
    return stage(duplicates.distinct().withColumn("revisits", F.lit(True)))


def _serialize_records(batches: Iterable[pa.RecordBatch], date: str) -> Iterator[bytes]:
    for chunk in iter_chunks(batches, "payload", _CHUNK_BYTES):
        for row in chunk.to_pylist():
            original = (
                Capture(row["original_id"], row["original_url"], date)
                if row["revisits"]
                else None
            )
            yield warc_records.build_capture_record(
                Capture(row["page_id"], row["url"], date), row["payload"], original
            )


def _write_file(uri: str, file_name: str, records: Iterable[bytes]) -> int:
    arrow_fs, folder = filesystem.resolve_arrow_path(uri)
    temp_path = f"{folder}/.{file_name}.{uuid4().hex}.open"
    count = 0
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        for count, record in enumerate(records, 1):
            stream.write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
    arrow_fs.move(temp_path, f"{folder}/{file_name}")
    return count


def _read_file(uri: str, file_name: str) -> Iterator[dict]:
    arrow_fs, folder = filesystem.resolve_arrow_path(uri)
    with arrow_fs.open_input_stream(
        f"{folder}/{file_name}", compression=None
    ) as stream:
        for headers, block in warc_records.parse_records(
            gzip.GzipFile(fileobj=io.BufferedReader(stream), mode="rb")
        ):
            record_type, url = headers.get("warc-type"), headers.get("warc-target-uri")
            if record_type not in ("response", "revisit"):
                continue
            algorithm, _, header_digest = headers.get(
                "warc-payload-digest", ""
            ).partition(":")
            payload = (
                warc_records.extract_http_payload(block)
                if record_type == "response"
                else None
            )
            digest = (
                header_digest.upper()
                if payload is None
                else warc_records.compute_digest(payload)
            )
            if algorithm == "sha1" and header_digest.upper() != digest:
                raise ValueError(
                    f"The payload of {headers.get('warc-record-id')} in {file_name} does not match its digest"
                )
            yield {
                "page_id": int(headers["page-id"]) if "page-id" in headers else None,
                "url": None if url == warc_records.UNKNOWN_URI else url,
                "date": headers.get("warc-date"),
                "record_type": record_type,
                "record_id": headers.get("warc-record-id"),
                "refers_to_record": headers.get("warc-refers-to"),
                "payload_digest": digest,
                "payload_bytes": None if payload is None else len(payload),
                "archive": file_name,
                "payload": payload,
            }
