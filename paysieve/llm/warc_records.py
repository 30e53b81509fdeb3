"""Serialize and parse WARC 1.1 response and revisit records."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, payload binary, "
    "payload_bytes long, payload_digest string, refers_to long, refers_to_record string"
)
# Approximate size of a record, excluding its payload.
HEADER_BYTES = 600

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_record(page: Mapping[str, Any], date: str) -> bytes:
    """Serialize a page as a response, or as a revisit if ``original_id`` and ``original_url`` refer to another page."""
    original = page["original_id"], page["original_url"]
    is_revisit = page["original_url"] is not None and original != (
        page["page_id"],
        page["url"],
    )
    block = _HTTP_HEADER_TEMPLATE % page["length"] + (
        b"" if is_revisit else page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(*original, page["digest"]),
            "WARC-Refers-To-Target-URI": _encode_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["original_id"],
        }
    headers |= {
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join([_VERSION, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[tuple]:
    """Yield one ``RECORD_SCHEMA`` row per record. Revisits have no payload, but report the original's size and digest."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError("expected the start of a WARC 1.1 record")
        headers = {}
        while line := stream.readline().rstrip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if (
            _compute_digest(block) != headers["WARC-Block-Digest"]
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        http_headers, _, payload = block.partition(_BLANK_LINE)
        yield (
            _parse_optional_int(headers.get("Page-ID")),
            headers["WARC-Target-URI"],
            headers["WARC-Type"],
            headers["WARC-Record-ID"],
            payload if headers["WARC-Type"] == "response" else None,
            int(http_headers.rpartition(b"Content-Length: ")[2]),
            headers["WARC-Payload-Digest"].removeprefix("sha256:"),
            _parse_optional_int(headers.get("Refers-To-Page-ID")),
            headers.get("WARC-Refers-To"),
        )


def _make_record_id(page_id: int | None, url: bytes, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url.hex()} {page_id} {digest.hex()}').urn}>"


def _encode_uri(url: bytes) -> str:
    """Percent-encode everything except visible ASCII so that the URL cannot corrupt a header."""
    return quote(url, safe=string.punctuation)


def _compute_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
