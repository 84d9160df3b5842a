"""Serialises and parses WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_WARC_VERSION = b"WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Capture(NamedTuple):
    """Identifies a record by its page id, URL and index among duplicate rows."""

    page_id: int | None
    url: str | None
    repeat: int = 0

    def target(self) -> str:
        """Return the target URI, percent-encoding characters that are unsafe in a header line."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, payload_digest: str) -> str:
        return _make_record_id(
            f"{self.page_id} {self.repeat} {payload_digest} {self.url!r}"
        )


class Record(NamedTuple):
    """A parsed response or revisit record. Revisits omit the payload but include its size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str
    payload: bytes | None


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{name} {date}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _member(headers, b"software: tillflow\r\nformat: WARC File Format 1.1\r\n")


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record or, if `original` is given, a revisit record with only the HTTP headers."""
    digest = _digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target(),
        "WARC-Payload-Digest": digest,
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = _encode_headers(
        b"HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return _member(headers, http_headers if original else http_headers + payload)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield response and revisit records from a decompressed stream. Raises ValueError if truncated or corrupt."""
    while line := stream.readline():
        header_lines = [line]
        while (line := stream.readline()).strip():
            header_lines.append(line)
        headers = _fields(b"".join(header_lines))
        block = stream.read(int(headers.get("content-length", 0)))
        if (
            not header_lines[0].startswith(b"WARC/")
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise ValueError("a WARC record is malformed or cut off")
        if headers["warc-type"] not in ("response", "revisit"):
            continue
        http_headers, _, payload = block.partition(_BLANK_LINE)
        is_response = headers["warc-type"] == "response"
        digest = headers["warc-payload-digest"]
        if (
            headers["warc-block-digest"] != _digest(block)
            or is_response
            and digest != _digest(payload)
        ):
            raise ValueError(
                f"the record {headers['warc-record-id']} does not match its digest"
            )
        yield Record(
            _get_int_field(headers, "page-id"),
            headers.get("warc-target-uri"),
            headers["warc-type"],
            _get_int_field(headers, "refers-to-page-id"),
            (
                len(payload)
                if is_response
                else _get_int_field(_fields(http_headers), "content-length")
            ),
            base64.b32decode(digest.removeprefix("sha1:")).hex(),
            payload if is_response else None,
        )


def _make_record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _encode_headers(start_line: bytes, fields: Mapping[str, object]) -> bytes:
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return start_line + lines.encode() + _BLANK_LINE


def _member(headers: Mapping[str, object], block: bytes) -> bytes:
    raw_headers = _encode_headers(
        _WARC_VERSION,
        {**headers, "WARC-Block-Digest": _digest(block), "Content-Length": len(block)},
    )
    return zlib.compress(raw_headers + block + _BLANK_LINE, wbits=_GZIP_WBITS)


def _fields(raw_headers: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in raw_headers.decode("utf-8", "replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}


def _get_int_field(fields: Mapping[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None
