"""Archives deduplicate payloads, conform to the WARC format, and round-trip every capture."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ledgerpost.llm.queries import archived_pages
from ledgerpost.llm.warc import read_records, resolve_revisits, write_archives
from ledgerpost.llm.warc_records import Capture, build_capture_record, parse_records
from tests.llm.corpus import run_reference_query
from tests.support import assert_same_rows, make_df, values

DATE = datetime(2025, 5, 5, 6, tzinfo=UTC)

# A synthetic payload that mimics the boundary between two records.
FAKE_RECORD_HEADER = b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\xff\x00"


def make_captures(spark, rows):
    return make_df(spark, "page_id long, url string, payload binary", rows)


def read_resolved_records(spark, archive_dir):
    return resolve_revisits(read_records(spark, str(archive_dir), with_payloads=True))


def read_gzip_members(path):
    """Yield each gzip member of a file, decompressed separately."""
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(remaining)
        remaining = decompressor.unused_data


def write_test_archive(archive_dir, *records):
    (archive_dir / "by hand.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    return archive_dir


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_edge_case_captures_round_trip(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    archive_dir = tmp_path / "crawl [é] %20"
    large_payload = bytes(range(256)) * 30_000
    rows = [
        (5, "b", FAKE_RECORD_HEADER),
        (3, None, FAKE_RECORD_HEADER),
        (None, "a", FAKE_RECORD_HEADER),
        (8, "c", None),
        (9, "d", b""),
        (1, "e", large_payload),
    ]
    rows += [(5, "b", FAKE_RECORD_HEADER), (7, "é f\r\nWARC-Type: x", large_payload)]
    colliding_df = make_captures(spark, rows).withColumns(
        dict.fromkeys(["digest", "revisits", "original_id"], F.lit("x"))
    )

    assert write_archives(colliding_df, str(archive_dir), DATE) == len(rows)

    assert values(
        read_resolved_records(spark, archive_dir),
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload",
    ) == [
        (None, "a", "revisit", 3, FAKE_RECORD_HEADER),
        (1, "e", "response", None, large_payload),
        (3, None, "response", None, FAKE_RECORD_HEADER),
        *[(5, "b", "revisit", 3, FAKE_RECORD_HEADER)] * 2,
        (7, "%C3%A9%20f%0D%0AWARC-Type:%20x", "revisit", 1, large_payload),
        (8, "c", "response", None, b""),
        (9, "d", "revisit", 8, b""),
    ]


def test_records_conform_to_warc_format_and_deduplicate_payloads(spark, tmp_path):
    rows = [
        (page_id, f"https://site.example/{page_id}", b"the one payload")
        for page_id in range(1, 301)
    ]
    write_archives(
        make_captures(spark, rows).repartition(3, "page_id"), str(tmp_path), DATE
    )

    records_by_file = [
        list(read_gzip_members(path)) for path in tmp_path.glob("*.warc.gz")
    ]
    assert len(records_by_file) == 3 and all(
        b"WARC-Type: warcinfo" in records[0] for records in records_by_file
    )
    records = [record for records in records_by_file for record in records[1:]]
    (response,) = [record for record in records if b"the one payload" in record]
    response_headers, _ = next(parse_records(io.BytesIO(response)))
    for record in records:
        ((headers, block),) = parse_records(io.BytesIO(record))
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            block + b"\r\n\r\n"
        )
        assert (
            headers["warc-block-digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        )
        assert headers["warc-date"] == "2025-05-05T06:00:00Z"
        if record is not response:
            assert (
                headers["warc-refers-to"]
                == response_headers["warc-record-id"]
                != headers["warc-record-id"]
            )
            assert headers["warc-refers-to-target-uri"] == "https://site.example/1"
            assert headers["warc-profile"].endswith("/revisit/identical-payload-digest")


def test_two_crawls_can_be_resolved_and_merged(spark, tmp_path):
    for name, page_ids in ("old", (4, 5)), ("new", (2, 6)):
        write_archives(
            make_captures(spark, [(page_id, "u", b"same") for page_id in page_ids]),
            f"{tmp_path}/{name}",
        )
    write_archives(
        read_resolved_records(spark, tmp_path / "old").unionByName(
            read_resolved_records(spark, tmp_path / "new")
        ),
        f"{tmp_path}/all",
    )
    assert values(
        read_resolved_records(spark, tmp_path / "all"), "page_id", "refers_to"
    ) == [(2, None), (4, 2), (5, 2), (6, 2)]


def test_task_retry_writes_each_record_exactly_once(spark, tmp_path):
    archive_dir = tmp_path / "out"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            raise RuntimeError("stopped by the test")

    captures_df = make_captures(
        spark, [(page_id, "u", bytes([page_id % 3])) for page_id in range(9)]
    ).coalesce(2)
    write_archives(
        captures_df.mapInArrow(fail_first_attempt, captures_df.schema), str(archive_dir)
    )
    assert (tmp_path / "died").exists() and values(
        read_records(spark, str(archive_dir)), "page_id"
    ) == list(range(9))


def test_orphan_revisit_stays_unresolved(spark, tmp_path):
    orphan = build_capture_record(
        Capture(2, "b", "2025"), b"lost", original=Capture(1, "a", "2025")
    )
    actual_df = read_resolved_records(spark, write_test_archive(tmp_path, orphan))
    assert values(actual_df, "page_id", "refers_to", "payload_bytes", "payload") == [
        (2, None, None, None)
    ]


def test_corrupt_records_raise_errors(spark, tmp_path):
    record = build_capture_record(Capture(1, "a", "2025"), b"sound", original=None)
    for corrupt_record, expected_error in (
        (record[:-10], "cut short"),
        (record[:50], "cut short"),
        (b"junk" + record, "start"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            list(parse_records(io.BytesIO(corrupt_record)))
    with pytest.raises(PythonException, match="does not match its digest"):
        read_records(
            spark, str(write_test_archive(tmp_path, record.replace(b"sound", b"wound")))
        ).collect()


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        write_archives(make_captures(spark, []), str(tmp_path)) == 0
        and read_resolved_records(spark, tmp_path).collect() == []
    )
    with pytest.raises(FileExistsError):
        write_archives(make_captures(spark, [(1, "a", b"")]), str(tmp_path))


def test_archived_pages_with_duplicates_match_reference_query(
    spark, sample_tables, tmp_path
):
    pages_df = spark.read.parquet(f"{sample_tables}/pages.parquet")
    duplicates_df = pages_df.selectExpr(
        "-page_id - 1 AS page_id", "url", "if(page_id % 9 = 0, NULL, html) AS html"
    )
    pages_df.union(duplicates_df.where("page_id % 2 = 0")).toPandas().to_parquet(
        tmp_path / "pages.parquet"
    )
    assert_same_rows(
        archived_pages(spark, str(tmp_path)).toArrow(),
        run_reference_query(tmp_path, "archived_pages"),
    )
