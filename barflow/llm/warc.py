"""Serialize and parse individual WARC 1.1 records, and format their CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import re
import string
import uuid
from dataclasses import dataclass
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# The WARC standard's profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END, _BLOCK_END = "\r\n", b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4
_HOST_AND_PATH = re.compile(
    r"[a-z]+://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)(:\d+)?/?([^#]*)"
)


@dataclass(frozen=True)
class Record:
    """A WARC record for one capture.

    A revisit has no `payload`, but keeps the payload size and digest of the record it `refers_to`.
    """

    record_type: str
    page_id: int | None
    url: str | None
    date: str | None
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None
    refers_to: int | None

    def to_bytes(self) -> bytes:
        """Serialize the record as a standalone gzip member to allow random access."""
        warc_headers = {
            "WARC-Type": self.record_type,
            "WARC-Record-ID": self._record_id(self.page_id),
            "WARC-Date": self.date,
            "WARC-Target-URI": self.url,
            "WARC-Payload-Digest": f"sha1:{self.payload_digest}",
            "Page-ID": self.page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        if self.record_type == REVISIT:
            warc_headers["WARC-Profile"] = REVISIT_PROFILE
            warc_headers["WARC-Refers-To"] = self._record_id(self.refers_to)
            warc_headers["Refers-To-Page-ID"] = self.refers_to
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": self.payload_bytes,
        }
        block = _format_headers("HTTP/1.1 200 OK", http_headers) + (self.payload or b"")
        record = (
            _format_headers("WARC/1.1", warc_headers | {"Content-Length": len(block)})
            + block
            + _BLOCK_END
        )
        return gzip.compress(record, _GZIP_LEVEL, mtime=0)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Record":
        """Parse one record, optionally gzipped. Raise ValueError on a payload digest mismatch."""
        header_bytes, _, body = (
            gzip.decompress(data) if data[:2] == _GZIP_MAGIC else data
        ).partition(_BLOCK_END)
        warc_headers = _parse_headers(header_bytes)
        size = _parse_int(warc_headers.get("content-length"))
        if not header_bytes.startswith(b"WARC/") or size is None or size > len(body):
            raise ValueError("not a whole WARC record")
        payload, http_headers = body[:size], {}
        if warc_headers.get("content-type", "").startswith("application/http"):
            http_header_bytes, _, payload = payload.partition(_BLOCK_END)
            http_headers = _parse_headers(http_header_bytes)
        digest_match = re.fullmatch(
            r"SHA-?1:([A-Z2-7]{32})",
            warc_headers.get("warc-payload-digest", "").upper(),
        )
        if warc_headers.get("warc-type") == REVISIT:
            payload = None
            size = _parse_int(http_headers.get("content-length"))
            digest = digest_match and digest_match[1]
        else:
            size = len(payload)
            digest = base32(hashlib.sha1(payload).digest())
            if (
                digest_match
                and digest_match[1] != digest
                and "transfer-encoding" not in http_headers
            ):
                raise ValueError(
                    "the payload does not have the digest that its record states"
                )
        return cls(
            record_type=warc_headers.get("warc-type"),
            page_id=_parse_int(warc_headers.get("page-id")),
            url=warc_headers.get("warc-target-uri"),
            date=warc_headers.get("warc-date"),
            payload=payload,
            payload_bytes=size,
            payload_digest=digest,
            refers_to=_parse_int(warc_headers.get("refers-to-page-id")),
        )

    def index_line(self, filename: str, offset: int, length: int) -> str:
        """Format the CDXJ line that locates this record: SURT key, timestamp and JSON metadata."""
        metadata = {
            "url": self.url,
            "mime": "warc/revisit" if self.record_type == REVISIT else "text/html",
            "status": "200",
            "digest": f"sha1:{self.payload_digest}",
            "filename": filename,
            "offset": str(offset),
            "length": str(length),
        }
        timestamp = re.sub(r"\D", "", self.date)
        return f"{_surt_key(self.url)} {timestamp} {json.dumps(metadata)}\n"

    def _record_id(self, page_id: int | None) -> str:
        """Derive a deterministic record id from the page id (or URL and date) and payload digest.

        This lets a revisit reference its response record without reading it.
        """
        capture_key = f"{self.url} {self.date}" if page_id is None else page_id
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{capture_key} {self.payload_digest}').urn}>"


def target_uri(url: str | None) -> str:
    """Return a record's target URI, percent-encoding characters that could break a header line."""
    return quote(url or "about:blank", safe=string.punctuation)


def base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return _LINE_END.join([start_line, *lines]).encode() + _BLOCK_END


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split(_LINE_END)[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None


def _surt_key(url: str) -> str:
    """Build the URL's SURT key, reversing the host labels so that a site's pages sort together."""
    if parts := _HOST_AND_PATH.match(url.lower()):
        return f"{','.join(reversed(parts[1].split('.')))}{parts[2] or ''})/{parts[3]}"
    return url
