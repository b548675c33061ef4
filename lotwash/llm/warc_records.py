"""Encoding and decoding of WARC 1.1 ``response`` and ``revisit`` records (ISO 28500)."""

import base64
from collections.abc import Mapping
from string import punctuation
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"

# Custom headers, as permitted by the spec: the page's id and, for a revisit, the original's id.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"


def encode_record(page: Mapping, date: str) -> bytes:
    """Serialize a page as a revisit record if it has an ``original``, otherwise as a response."""
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["n_bytes"],
    }
    block = _head("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["sha1"])).decode(),
        PAGE_ID: page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _head("WARC/1.1", headers) + block + _BLANK_LINE


def decode_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse one complete record into its WARC headers and HTTP payload."""
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers.get("Content-Length", 0))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"Not a whole WARC record: {record[:80]!r}")
    return headers, body[:length].partition(_BLANK_LINE)[2]


def get_payload_sha1(headers: Mapping[str, str]) -> str:
    """Return a record's payload digest as a hex string."""
    return base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()


def _head(start_line: str, headers: Mapping) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters to prevent header injection."""
    return quote(url or "about:blank", safe=punctuation)
