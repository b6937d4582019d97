"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# The profile of a revisit record whose payload equals that of an earlier response.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Placeholder for a missing URL, since WARC requires a target URI.
UNKNOWN_URI = "urn:x-unknown"

# Characters exempt from percent-encoding in a URI.
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class Capture(NamedTuple):
    """The id, URL and fetch date of a captured page."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def target(self) -> str:
        return UNKNOWN_URI if self.url is None else quote(self.url, _URI_SAFE_CHARS)

    def record_id(self, digest: str) -> str:
        """Return a deterministic record id, so a revisit can reference a response written by another task."""
        return _urn(f"{self.page_id} {self.target} {self.date} {digest}")


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _urn(f"{file_name} {date}"),
        "WARC-Date": date,
    }
    headers |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _record(headers, b"software: ledgerpost\r\nformat: WARC File Format 1.1\r\n")


def build_capture_record(
    capture: Capture, payload: bytes, original: Capture | None
) -> bytes:
    """Build a response with the payload, or a revisit with only the HTTP header if ``original`` is given."""
    digest = compute_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": original.date,
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return _record(headers, http_header if original else http_header + payload)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and content block. Raise ``ValueError`` if malformed."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(
                f"WARC record {headers.get('warc-record-id')} is cut short"
            )
        yield headers, block


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(b"\r\n\r\n")[2]


def _record(headers: Mapping[str, object], block: bytes) -> bytes:
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def _urn(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"
