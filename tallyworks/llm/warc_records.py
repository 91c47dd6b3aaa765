"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
_DIGEST_PREFIX = "sha256:"
NO_URL = "about:blank"


def _digest(data: bytes) -> str:
    return _DIGEST_PREFIX + hashlib.sha256(data).hexdigest()


def _make_record_id(name: str, duplicate_index: int = 0) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}/{duplicate_index}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or NO_URL, _PRINTABLE)


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        _VERSION_LINE + "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{date}/{file_name}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tallyworks\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: dict, duplicate_index: int, original: dict | None, date: str
) -> bytes:
    """Build a response record, or a revisit record if ``original`` is given.

    ``duplicate_index`` keeps record ids unique among pages with the same key.
    """
    payload = page["payload"]
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(f"{date}/{page['key']}", duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not original:
        return _serialize_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(f"{date}/{original['key']}"),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(fields | revisit_fields, http_headers)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block. Raise ``ValueError`` on corruption."""
    while version := stream.readline():
        fields = {}
        while line := stream.readline().rstrip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields.get("Content-Length", 0)))
        has_valid_framing = (
            version == _VERSION_LINE and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        )
        if not has_valid_framing or fields.get("WARC-Block-Digest") != _digest(block):
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is damaged")
        yield fields, block


def parse_page_metadata(fields: dict[str, str], block: bytes) -> dict:
    """Parse a response or revisit record into its page metadata and payload.

    For a response, the size and digest are recomputed from the payload.
    """
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    digest = _digest(payload) if is_response else fields["WARC-Payload-Digest"]
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers.rpartition(b" ")[2])
        ),
        "payload_digest": digest.removeprefix(_DIGEST_PREFIX),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "url": fields["WARC-Target-URI"],
        "payload": payload if is_response else None,
    }
