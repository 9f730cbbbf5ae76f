"""Serialize and parse WARC 1.1 records and CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import re
import string
from collections.abc import Mapping
from datetime import datetime
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from tallyhouse.llm.archives.zip_directory import ArchiveError

RECORD_SCHEMA = """
    page_id long, url string, record_type string, record_id string, refers_to long, payload_digest string,
    payload_bytes long, payload binary
"""

# The profile URI that the WARC standard defines for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_SIGNATURE = b"\x1f\x8b"
_URL_PARTS = re.compile(r"[a-z]+://(?:www\d*\.)?([^/?#]*)([^#]*)")


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _format_header_block(start_line: str, headers: Mapping[str, Any]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_headers_and_body(data: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = data.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


def format_record(
    page: Mapping[str, Any], captured_at: datetime
) -> tuple[bytes, dict[str, str]]:
    """Return a page's gzipped WARC record and its index metadata. Revisit records keep only the HTTP headers."""
    payload = page["payload"]
    is_revisit = page["is_revisit"]
    digest = _compute_digest(payload)
    url = quote(page["url"] or _PLACEHOLDER_URL, safe=string.punctuation)
    block = _format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-Number": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(page["original_id"], digest)
        headers["Refers-To-Page-Number"] = page["original_id"]
    else:
        block += payload
    record = (
        _format_header_block("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    metadata = {
        "url": url,
        "mime": "warc/revisit" if is_revisit else "text/html",
        "status": "200",
        "digest": digest,
    }
    return gzip.compress(record, compresslevel=4, mtime=0), metadata


def parse_record(data: bytes) -> dict[str, Any]:
    """Parse a plain or gzipped WARC record. A response's digest is recomputed and must match a declared SHA-1 one."""
    if data.startswith(_GZIP_SIGNATURE):
        data = gzip.decompress(data)
    headers, block = _split_headers_and_body(data)
    content_length = int(headers.get("content-length", 0))
    if not data.startswith(b"WARC/") or len(block) < content_length:
        raise ArchiveError(
            "the index points at something that is not a whole WARC record"
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers_and_body(block[:content_length])
        if is_http
        else ({}, block[:content_length])
    )
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").rpartition(
        ":"
    )

    if headers.get("warc-type") == "revisit":
        digest = declared_digest
        payload_bytes = http_headers.get("content-length")
        payload = None
    else:
        digest = _compute_digest(payload)
        payload_bytes = len(payload)
        if (
            algorithm == "sha1"
            and len(declared_digest) == len(digest)
            and declared_digest.upper() != digest
        ):
            raise ArchiveError("the payload does not match its digest")
    numeric_fields = (
        headers.get("page-number"),
        headers.get("refers-to-page-number"),
        payload_bytes,
    )
    page_id, refers_to, payload_bytes = (
        None if value is None else int(value) for value in numeric_fields
    )
    return {
        "page_id": page_id,
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload_bytes": payload_bytes,
        "payload": payload,
    }


def format_index_line(metadata: Mapping[str, Any], captured_at: datetime) -> str:
    """Format a CDXJ line. Its SURT-style sort key reverses the host so that a site's pages sort together."""
    sort_key = metadata["url"].lower()
    if url_parts := _URL_PARTS.match(sort_key):
        sort_key = (
            f"{','.join(reversed(url_parts[1].split('.')))}){url_parts[2] or '/'}"
        )
    return f"{sort_key} {captured_at:%Y%m%d%H%M%S} {json.dumps(metadata)}\n"


def parse_index_line(line: bytes) -> dict[str, Any] | None:
    """Parse a CDXJ line into its JSON fields plus ``timestamp``. Return None for an index header line."""
    _, timestamp, metadata = line.split(b" ", 2)
    metadata = json.loads(metadata)
    return (
        metadata | {"timestamp": timestamp.decode()} if "offset" in metadata else None
    )
