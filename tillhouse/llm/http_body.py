"""Decode captured HTTP responses, which crawlers store in raw wire format (RFC 9110 and 9112)."""

import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

from tillhouse.errors import DataQualityError
from tillhouse.llm.zip_directory import decompress_chunks

_STATUS_LINE = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})")
_CHUNK_HEAD = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_READ_BYTES = 1 << 20


class HttpContent(NamedTuple):
    """A response's ``status``, ``content_type`` and decoded ``body``."""

    status: int | None
    content_type: str | None
    body: bytes | None


def decode_http_response(message: bytes, max_body_bytes: int) -> HttpContent:
    """Parse an HTTP response, then dechunk and decompress its body.

    Malformed responses are common, so the body is None, rather than an error, if it is corrupt, has an unknown
    encoding, or would expand beyond ``max_body_bytes``. All fields are None if the message is not an HTTP response.
    """
    head, _, body = message.partition(b"\r\n\r\n")
    first_line, *lines = head.decode("latin-1").split("\r\n")
    if not (status := _STATUS_LINE.match(first_line)):
        return HttpContent(None, None, None)
    headers = [
        (name.strip().lower(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    encodings = (
        value
        for key in ("content-encoding", "transfer-encoding")
        for name, value in headers
        if name == key
    )
    try:
        for encoding in reversed(",".join(encodings).lower().replace(",", " ").split()):
            body = _join_with_limit(_decode_body(body, encoding), max_body_bytes)
    except (DataQualityError, OSError):
        body = None
    return HttpContent(int(status[1]), dict(headers).get("content-type"), body)


def _decode_body(body: bytes, encoding: str) -> Iterable[bytes]:
    if not body or encoding == "identity":
        return [body]
    if encoding == "chunked":
        # Some crawlers dechunk the body but keep the header.
        return _parse_chunks(body) if _CHUNK_HEAD.match(body) else [body]
    if encoding in ("gzip", "x-gzip"):
        return decompress_chunks([body], 16 + zlib.MAX_WBITS)
    if encoding == "deflate":
        has_zlib_header = (
            body[0] & 0x0F == zlib.DEFLATED and int.from_bytes(body[:2]) % 31 == 0
        )
        return decompress_chunks(
            [body], zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
        )
    if encoding in _ARROW_CODECS:
        stream = pa.CompressedInputStream(
            pa.BufferReader(body), _ARROW_CODECS[encoding]
        )
        return iter(lambda: stream.read(_READ_BYTES), b"")
    raise DataQualityError(f"the coding {encoding} is unknown")


def _parse_chunks(body: bytes) -> Iterator[bytes]:
    position = 0
    while position < len(body) and (header := _CHUNK_HEAD.match(body, position)):
        if not (size := int(header[1], 16)):
            return
        position = header.end() + size
        yield body[header.end() : position]
    raise DataQualityError("the last chunk is missing")


def _join_with_limit(chunks: Iterable[bytes], max_bytes: int) -> bytes:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) > max_bytes:
            raise DataQualityError(f"the body has more than {max_bytes} bytes")
    return bytes(buffer)
