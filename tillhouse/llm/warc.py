"""Read and write individual WARC 1.1 (ISO 28500) records and their CDXJ index lines."""

import base64
import hashlib
import json
import string
import zlib
from dataclasses import dataclass
from typing import Any, NamedTuple, Self
from urllib.parse import quote

from tillhouse.errors import DataQualityError

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record with its header ``fields`` (excluding Content-Length) and content ``block``."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, stored: bytes) -> Self:
        """Parse the record at the start of ``stored``, which is either uncompressed or a single gzip member."""
        try:
            content = (
                zlib.decompress(stored, _GZIP_WBITS)
                if stored.startswith(_GZIP_MAGIC)
                else stored
            )
        except zlib.error as error:
            raise DataQualityError(f"a WARC record is damaged: {error}") from error
        header, _, body = content.partition(_BLANK_LINE)
        unfolded = (
            header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
        )
        version, *lines = unfolded.split("\r\n")
        fields = {
            name.strip(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = next(
            (
                fields.pop(name)
                for name in list(fields)
                if name.lower() == "content-length"
            ),
            "",
        )
        if (
            not version.startswith("WARC/")
            or not length.isdecimal()
            or int(length) > len(body)
        ):
            raise DataQualityError(
                "a WARC record is cut off, or isn't where its index says"
            )
        return cls(fields, body[: int(length)])

    def get(self, name: str) -> str | None:
        """Look up a header field by case-insensitive name."""
        if name in self.fields:
            return self.fields[name]
        return next(
            (
                value
                for key, value in self.fields.items()
                if key.lower() == name.lower()
            ),
            None,
        )

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        is_http = (self.get("Content-Type") or "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block

    def compressed(self, level: int) -> bytes:
        """Serialize the record as a standalone gzip member to allow random access."""
        lines = (
            f"{name}: {value}"
            for name, value in (
                *self.fields.items(),
                ("Content-Length", len(self.block)),
            )
        )
        header = "\r\n".join(["WARC/1.1", *lines]).encode()
        return zlib.compress(
            b"".join([header, _BLANK_LINE, self.block, _BLANK_LINE]), level, _GZIP_WBITS
        )


class IndexEntry(NamedTuple):
    """The WARC file and byte range that contain the record for a ``url``."""

    url: str | None
    filename: str
    offset: int
    length: int


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC files, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so the URL is safe to use in a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def format_cdxj_line(uri: str, timestamp: str, entry: dict[str, Any]) -> str:
    """Format a CDXJ line. The key reverses the host labels so that sorting groups lines by site."""
    host, _, path = uri.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path} {timestamp} {json.dumps({'url': uri, **entry})}\n"


def index_entry(line: bytes) -> IndexEntry | None:
    """Parse a CDXJ line, returning None for blank and metadata lines."""
    if not line.strip() or line.startswith(b"!"):
        return None
    try:
        fields = json.loads(line.split(b" ", 2)[2])
        location = str(fields["filename"]), int(fields["offset"]), int(fields["length"])
    except (LookupError, TypeError, ValueError) as error:
        raise DataQualityError(
            f"the index line {line[:80]!r} locates no record"
        ) from error
    return IndexEntry(fields.get("url"), *location)
