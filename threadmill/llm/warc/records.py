"""Serialize and parse individual WARC records, and build the URL keys used to sort captures."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from urllib.parse import quote

DEFAULT_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f<>]")
_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)


def url_key(url: str | None) -> str:
    """Canonicalize a URL to a SURT-style key that sorts by site: `com,example)/path?a=1&b=2`.

    Case, scheme, user info, `www`, default ports, trailing slashes, query parameter order and the
    fragment are ignored. A null URL yields an empty key.
    """
    if url is None:
        return ""
    host, port, path, query = _URL.match(_escape_header_url(url).lower()).groups()
    reversed_host = ",".join(reversed(host.removeprefix("www.").strip(".").split(".")))
    port = "" if port in (":80", ":443") else port
    query = query and "?" + "&".join(sorted(query.split("&")))
    return f"{reversed_host}{port}){path.rstrip('/') or '/'}{query}"


def build_compressed_record(
    capture: Mapping, original: Mapping | None, sha1: bytes, payload: bytes, level: int
) -> bytes:
    """Build a gzip member containing a `response` record, or a `revisit` if `original` is given.

    `capture` and `original` contain `page_id`, `url` and `captured_at`. A revisit omits the payload
    but keeps the HTTP headers, including the payload's Content-Length.
    """
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_headers}Content-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if original else payload
    record_id, url, date = _record_identity(capture, sha1)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        record_id, url, date = _record_identity(original, sha1)
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return compress_gzip_member(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", level
    )


def compress_gzip_member(data: bytes, level: int) -> bytes:
    """Compress data as a single gzip member. Members can be concatenated and read independently."""
    return zlib.compress(data, level, _GZIP_WBITS)


def read_captures(archive: memoryview) -> Iterator[dict]:
    """Yield responses and revisits from a plain or gzipped archive, skipping other record types.

    `offset` and `length` give the byte range of the record, or of its gzip member if compressed.
    Raises `ValueError` if the archive is truncated or a payload does not match its digest.
    """
    if archive[:2].tobytes() != b"\x1f\x8b":
        yield from _parse_captures(io.BytesIO(archive))
        return
    start = end = 0
    while start < len(archive):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if not (chunk := archive[end : end + _READ_BYTES]):
                raise ValueError(f"the record at byte {start} is cut off")
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        for capture in _parse_captures(io.BytesIO(b"".join(parts))):
            yield capture | {"offset": start, "length": end - start}
        start = end


def _escape_header_url(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)


def _record_identity(capture: Mapping, sha1: bytes) -> tuple[str, str, str]:
    """Return the record ID, URL and date. The ID is deterministic, so retries are idempotent."""
    url = _escape_header_url(capture["url"] or DEFAULT_URL)
    date = capture["captured_at"].astimezone(UTC).isoformat().replace("+00:00", "Z")
    name = f"{url} {date} {capture['page_id']} {sha1.hex()}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", url, date


def _parse_captures(stream: io.BytesIO) -> Iterator[dict]:
    while version := stream.readline():
        start = stream.tell() - len(version)
        fields = _read_header_fields(stream)
        if not version.startswith(b"WARC/") or "content-length" not in fields:
            raise ValueError("a record has no WARC header")
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record is not as long as its header says")
        if fields.get("warc-type") in ("response", "revisit"):
            yield _parse_capture(fields, block) | {
                "offset": start,
                "length": stream.tell() - start,
            }


def _read_header_fields(stream: io.BytesIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip(" \t")
    return fields


def _parse_capture(fields: Mapping[str, str], block: bytes) -> dict:
    body = io.BytesIO(block)
    http_headers = _read_header_fields(body) if block.startswith(b"HTTP/") else {}
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "revisit":
        payload = None
        n_bytes = _parse_int(http_headers.get("content-length"))
    else:
        expected_digest, payload = digest, body.read()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        n_bytes = len(payload)
        if len(expected_digest) == len(digest) and expected_digest != digest:
            raise ValueError(
                f"{fields.get('warc-record-id')} does not match its digest"
            )
    url = fields.get("warc-target-uri", DEFAULT_URL).strip("<>")
    return {
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": None if url == DEFAULT_URL else url,
        "captured_at": datetime.fromisoformat(fields.get("warc-date", "")),
        "record_type": fields["warc-type"],
        "payload_digest": digest or None,
        "payload_bytes": n_bytes,
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
