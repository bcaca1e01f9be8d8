"""Serialize and parse individual WARC 1.1 records (ISO 28500) in the tasks that write and read archives."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, record_type string, date string, target_uri string, concurrent_to array<string>, "
    "refers_to string, other_headers map<string, string>, http_head string, fields map<string, string>, "
    "payload binary, payload_bytes bigint, payload_digest string, error string, file string"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"
# Characters that need no percent-encoding in a URI, besides letters and digits.
URI_SAFE_CHARS = "-._~:/?#[]@!$&'()*+,;=%"
HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://(?:[^/?#]*@)?([^/?#]*))?([^#]*)")
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
BASE32_SHA1 = re.compile(r"sha1:[a-z2-7]{32}", re.IGNORECASE)
MAX_LINE_BYTES = 1 << 24
READ_BYTES = 1 << 14
# The first bytes of a gzip member: its magic number and the deflate method.
GZIP_MAGIC = b"\x1f\x8b\x08"


def serialize_capture(page: dict, date: str, level: int) -> bytes:
    """Serialize a page as request, response (or revisit) and metadata records, each in its own gzip member.

    The page's ``key`` identifies it. If it is a duplicate, ``original`` is the page that stores its payload.
    """
    uri = _encode_uri(page["url"])
    payload = page["payload"]
    main_id = _make_record_id(page["key"], b"main")
    common_headers = {"WARC-Date": date, "WARC-Target-URI": uri}
    main_headers = {
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original := page["original"]:
        main_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["key"], b"main"),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    host, path = HOST_AND_PATH.match(uri).groups("")
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"

    def serialize_record(
        record_type: str, record_id: str, headers: dict, block: bytes
    ) -> bytes:
        all_headers = (
            {"WARC-Type": record_type, "WARC-Record-ID": record_id}
            | common_headers
            | headers
            | {"Content-Length": len(block)}
        )
        lines = "".join(f"{name}: {value}\r\n" for name, value in all_headers.items())
        return _compress_gzip_member(
            f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", level
        )

    def serialize_companion(record_type: str, content_type: str, block: str) -> bytes:
        headers = {"WARC-Concurrent-To": main_id, "Content-Type": content_type}
        return serialize_record(
            record_type,
            _make_record_id(page["key"], record_type.encode()),
            headers,
            block.encode(),
        )

    return (
        serialize_companion("request", "application/http; msgtype=request", request)
        + serialize_record(
            "revisit" if original else "response",
            main_id,
            main_headers,
            http_head.encode() + (b"" if original else payload),
        )
        + serialize_companion("metadata", "application/warc-fields", metadata)
    )


class MultiMemberGzipReader(io.RawIOBase):
    """Decompress concatenated gzip members. Much faster than ``gzip.GzipFile`` for many small members.

    A corrupt member raises ``zlib.error``, and the next read resumes at the following member.
    """

    def __init__(self, compressed: BinaryIO) -> None:
        self.compressed = compressed
        self.member = None
        self.unread = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (data := self.unread or self.compressed.read(READ_BYTES)) or self.member:
            member = self.member or zlib.decompressobj(wbits=31)
            try:
                decompressed = member.decompress(data, len(buffer))
            except zlib.error:
                self.member, self.unread = None, self._from_next_member(
                    data if self.member else data[1:]
                )
                raise
            self.member, self.unread = (
                (None, member.unused_data)
                if member.eof
                else (member, member.unconsumed_tail)
            )
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not data and not member.eof:
                self.member = None
                raise zlib.error("the last member is cut off")
        return 0

    def _from_next_member(self, data: bytes) -> bytes:
        while (start := data.find(GZIP_MAGIC)) < 0 and (
            chunk := self.compressed.read(READ_BYTES)
        ):
            data = data[1 - len(GZIP_MAGIC) :] + chunk
        return data[start:] if start >= 0 else b""


def parse_records(
    stream: BinaryIO, file_name: str, keep_payloads: bool
) -> Iterator[dict]:
    """Yield the records of one archive as RECORD_SCHEMA rows. Corrupt data yields a row of type 'damaged'."""
    skipping = False
    while True:
        try:
            if not (line := stream.readline(MAX_LINE_BYTES)):
                return
            if line.startswith(b"WARC/"):
                row = _parse_record(stream, keep_payloads)
            else:
                row = (
                    _make_damaged_record("bytes outside any record")
                    if line.strip() and not skipping
                    else None
                )
        except zlib.error as error:
            row = (
                None
                if skipping
                else _make_damaged_record(f"broken compression: {error}")
            )
        if row:
            skipping = row["record_type"] == "damaged"
            yield row | {"file": file_name}


def _parse_record(stream: BinaryIO, keep_payloads: bool) -> dict:
    lines = []
    while (line := stream.readline(MAX_LINE_BYTES)).strip(b"\r\n"):
        lines.append(line)
    header_pairs = _parse_headers(b"".join(lines))
    headers = dict(header_pairs)
    headers.pop("warc-concurrent-to", None)
    length = headers.pop("content-length", "")
    if not (
        length.isdecimal()
        and len(length) <= 10
        and int(length) < 2**31
        and "warc-record-id" in headers
    ):
        return _make_damaged_record("no usable length or identifier")
    payload = stream.read(int(length))
    if len(payload) < int(length):
        return _make_damaged_record("the record is cut off")
    row = {
        "record_id": headers.pop("warc-record-id").strip("<>"),
        "record_type": headers.pop("warc-type", "").lower(),
        "date": headers.pop("warc-date", None),
        "target_uri": headers.pop("warc-target-uri", "").strip("<>") or None,
        "concurrent_to": [
            value.strip("<>")
            for name, value in header_pairs
            if name == "warc-concurrent-to"
        ],
        "refers_to": headers.pop("warc-refers-to", "").strip("<>") or None,
    }
    content_type = headers.get("content-type", "")
    if content_type.startswith("application/http"):
        http_head, payload, *_ = *BLANK_LINE.split(payload, maxsplit=1), b""
        row["http_head"] = http_head.decode("latin-1")
    elif content_type.startswith("application/warc-fields"):
        row["fields"] = dict(_parse_headers(payload))
    declared_digest = headers.get("warc-payload-digest", "")
    declared_digest = (
        headers.pop("warc-payload-digest")[5:].upper()
        if BASE32_SHA1.fullmatch(declared_digest)
        else None
    )
    if row["record_type"] == "revisit":
        return row | {"other_headers": headers, "payload_digest": declared_digest}
    digest = (
        _sha1_base32(payload)
        if declared_digest or row["record_type"] in ("response", "resource")
        else None
    )
    return row | {
        "other_headers": headers,
        "payload": payload if keep_payloads else None,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "error": (
            "the payload does not have the stated digest"
            if declared_digest not in (None, digest)
            else None
        ),
    }


def _parse_headers(block: bytes) -> list[tuple[str, str]]:
    """Parse ``Name: value`` lines into pairs with lower-cased names, unfolding indented continuation lines."""
    text = block.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = HEADER_FOLD_PATTERN.sub(" ", text)
    lines = [line.partition(":") for line in text.split("\n")]
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in lines if colon
    ]


def _compress_gzip_member(data: bytes, level: int) -> bytes:
    """Compress with zlib buffers sized to the data, since full-size setup costs more than compressing a short record."""
    window_bits = min(max(len(data).bit_length() + 1, 9), 15)
    compressor = zlib.compressobj(
        level, wbits=16 + window_bits, memLevel=window_bits - 7
    )
    return compressor.compress(data) + compressor.flush()


def _make_damaged_record(reason: str) -> dict:
    return {"record_type": "damaged", "concurrent_to": [], "error": reason}


def _make_record_id(key: bytes, role: bytes) -> str:
    """Return a name-based UUID, so that the same page and role always get the same record ID."""
    digest = hashlib.sha1(key + role).hexdigest()
    return f"<urn:uuid:{digest[:8]}-{digest[8:12]}-5{digest[13:16]}-a{digest[17:20]}-{digest[20:32]}>"


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_uri(url: bytes | None) -> str:
    return quote(url, URI_SAFE_CHARS) if url else UNKNOWN_URI
