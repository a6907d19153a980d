"""Parse an archived HTTP response: read its headers, verify its digests, and extract the page text and links."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import zlib
from typing import NamedTuple

Headers = list[tuple[str, str]]

# Payloads that decompress to more than this are reported as undecodable instead of being loaded into memory.
MAX_DECOMPRESSED_BYTES = 256 << 20

_HEADER = re.compile(r"\n([^\s:]+):[ \t]*(.*(?:\n[ \t].*)*)")
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(rb"HTTP/\d(?:\.\d)? +(\d{3})\b")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.IGNORECASE)
_NON_VISIBLE_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.IGNORECASE)
_LINK = re.compile(
    r"""<a\s(?:[^<>]*?\s)?href\s*=\s*("[^"<]*"|'[^'<]*'|[^\s<>]+)[^<>]*>([^<]*)""",
    re.IGNORECASE,
)
_TAG = re.compile(r"</?[a-zA-Z!?][^<>]*>")
# Block-level elements, which browsers render on separate lines.
_BLOCK_TAG = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main"
    r"|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>",
    re.IGNORECASE,
)

_HEADERS_TYPE = "array<struct<name:string,value:string>>"
RESPONSE_SCHEMA = (
    f"warc_headers {_HEADERS_TYPE}, problem string, status int, http_headers {_HEADERS_TYPE}, payload_length long,"
    " payload_digest string, title string, links array<struct<url:string,text:string>>, text string"
)


class Response(NamedTuple):
    """A parsed response, with fields matching ``RESPONSE_SCHEMA``."""

    warc_headers: Headers
    problem: str | None
    status: int | None = None
    http_headers: Headers | None = None
    payload_length: int | None = None
    payload_digest: str | None = None
    title: str | None = None
    links: list[tuple[str, str]] | None = None
    text: str | None = None


def read_response(record: bytes) -> Response:
    """Parse a WARC record as an HTTP response. On failure, return a partial result with the reason in ``problem``."""
    warc_headers, warc_body = _split_headers_and_body(record)
    warc_fields = _headers_to_dict(warc_headers)
    if not record.startswith(b"WARC/") or not re.fullmatch(
        r"[0-9]{1,18}", warc_fields.get("content-length", "")
    ):
        return Response([], "no WARC record")
    block = warc_body[: int(warc_fields["content-length"])]
    if len(block) < int(warc_fields["content-length"]):
        return Response(warc_headers, "cut off")
    if not _verify_digest(warc_fields.get("warc-block-digest"), block):
        return Response(warc_headers, "wrong block digest")
    if not (status := _STATUS.match(block)):
        return Response(warc_headers, "no HTTP response")

    http_headers, body = _split_headers_and_body(block)
    http_fields = _headers_to_dict(http_headers)
    expected_digest = warc_fields.get("warc-payload-digest")
    payload = (
        _decode_chunked(body)
        if "chunked" in http_fields.get("transfer-encoding", "").lower()
        else body
    )
    digest = (
        expected_digest
        or "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    )
    metadata = int(status[1]), http_headers, len(payload), digest
    # Crawlers differ on whether the digest is computed before or after decoding chunked transfer encoding.
    if not (
        _verify_digest(expected_digest, payload)
        or _verify_digest(expected_digest, body)
    ):
        return Response(warc_headers, "wrong payload digest", *metadata)
    if (
        content := _decompress(payload, http_fields.get("content-encoding", "").lower())
    ) is None:
        return Response(warc_headers, "undecodable payload", *metadata)
    return Response(
        warc_headers,
        None,
        *metadata,
        *_parse_page(content, http_fields.get("content-type", "text/html").lower()),
    )


def _split_headers_and_body(message: bytes) -> tuple[Headers, bytes]:
    head, *rest = _END_OF_HEAD.split(message, 1)
    fields = _HEADER.findall(head.decode(errors="replace").replace("\r\n", "\n"))
    return [
        (name, " ".join(map(str.strip, value.split("\n")))) for name, value in fields
    ], b"".join(rest)


def _headers_to_dict(headers: Headers) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(headers)}


def _verify_digest(expected: str | None, content: bytes) -> bool:
    """Check ``content`` against the expected digest. A missing digest or an unknown algorithm is treated as valid."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, content).digest()
    return (
        value == actual.hex()
        or value.rstrip("=") == base64.b32encode(actual).decode().rstrip("=").lower()
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE.match(body, position)) and int(size_match[1], 16):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks or size_match else body


def _decompress(payload: bytes, encoding: str) -> bytes | None:
    if encoding in ("", "identity"):
        return payload
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    try:
        content = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
    except zlib.error:
        return None
    return content if decompressor.eof else None


def _decode_text(content: bytes, content_type: str) -> str:
    charset = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        content, 0, 1024
    )
    try:
        return (
            content.decode(charset[1].decode() if charset else "utf-8", "replace")
            .encode(errors="replace")
            .decode()
        )
    except (LookupError, UnicodeError):
        return content.decode(errors="replace")


def _parse_page(
    content: bytes, content_type: str
) -> tuple[str | None, list[tuple[str, str]] | None, str | None]:
    """Extract the title, links and text from HTML. Plain text yields only text; other media types yield all None."""
    if "html" not in content_type:
        return (
            None,
            None,
            (
                _decode_text(content, content_type)
                if content_type.startswith("text/plain")
                else None
            ),
        )
    markup = _NON_VISIBLE_MARKUP.sub("", _decode_text(content, content_type))
    title = _TITLE.search(markup)
    links = [
        (html.unescape(url.strip("\"'")), _normalize_text(label))
        for url, label in _LINK.findall(markup)
    ]
    lines = (
        _normalize_text(_TAG.sub("", block))
        for block in _BLOCK_TAG.split(markup)
        if block
    )
    return (
        _normalize_text(title[1]) if title else None,
        links,
        "\n".join(filter(None, lines)),
    )


def _normalize_text(markup: str) -> str:
    return " ".join(html.unescape(markup).split())
