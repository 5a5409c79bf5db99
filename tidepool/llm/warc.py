"""Metadata and plain-text records derived from web-archive (WARC 1.1) responses.

Each ``response`` record gives a ``metadata`` record with the source's HTTP
headers, title and links, and a ``conversion`` record with the page's text.  Both
name the response in ``WARC-Refers-To``, keep its address and date, and carry
digests of their own content; the metadata also keeps the response's digests.
Record ids follow from the response's id, so reruns agree.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tidepool.llm.batches import text_slices

FIELDS = ["record_type", "record_id", "refers_to", "target_uri", "date", "content_type", "block_digest"]
HIDDEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>|<(?:script|style)\b.*\Z", re.S | re.I)
BREAKING = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|main|aside|title|blockquote|pre|hr)"
                      r"\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.S | re.I)
CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
SPACES = re.compile(r"[^\S\n]+")


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_head(record: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers and the rest of a WARC record or an HTTP message; lines that begin with space go on."""
    head, _, rest = record.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    pairs = [(name.strip(), value.strip()) for name, colon, value in (x.partition(":") for x in lines) if colon]
    return first, pairs, rest


def page_text(shown: str) -> str:
    """The text of a page without its hidden parts: one line for each block."""
    text = html.unescape(TAG.sub("", BREAKING.sub("\n", shown.replace("\n", " "))))
    return "\n".join(line for line in (SPACES.sub(" ", x).strip() for x in text.split("\n")) if line)


def _joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body, up to where it is cut off; a body that does not begin with a chunk stays."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        length = int(size[1], 16)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
        if not length:
            break
    return b"".join(parts) if parts else body


def _inflated(body: bytes) -> bytes:
    """The content of a gzip or deflate body, up to where it is cut off; a body that is neither stays."""
    for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        parts, rest = [], body
        try:
            while rest:
                member = zlib.decompressobj(window)
                parts.append(member.decompress(rest) + member.flush())
                rest = member.unused_data
                if window < 0 and not member.eof:  # without a header, only a whole stream is sure to be one
                    return body
        except zlib.error:
            if not parts:
                continue
        return b"".join(parts)
    return body


def unpacked(body: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The body without the chunks and the gzip or deflate compression that its headers name.

    Some archives store bodies already unpacked below the headers as received.
    """
    def named(header: str) -> list[str]:
        return [x.strip().lower() for k, v in headers if k.lower() == header for x in v.split(",")]

    for coding in reversed(named("content-encoding") + named("transfer-encoding")):
        if coding == "chunked":
            body = _joined_chunks(body)
        elif coding in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body)
    return body


def decoded(body: bytes, content_type: str) -> str:
    """A page by the character set that its headers or its first bytes name, else as UTF-8."""
    named = CHARSET.search(content_type.encode()) or CHARSET.search(body[:1024])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _record(kind: str, source: dict[str, str], content_type: str, content: bytes) -> dict[str, str | bytes | None]:
    """One derived record: its fields and its bytes."""
    refers_to = source.get("warc-record-id")
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {refers_to} {source.get('warc-target-uri')} {source.get('warc-date')}")
    fields = {"record_type": kind, "record_id": f"<urn:uuid:{name}>", "refers_to": refers_to,
              "target_uri": source.get("warc-target-uri"), "date": source.get("warc-date"), "content_type": content_type,
              "block_digest": digest(content)}
    head = [("WARC-Type", kind), ("WARC-Record-ID", fields["record_id"]), ("WARC-Refers-To", refers_to),
            ("WARC-Target-URI", fields["target_uri"]), ("WARC-Date", fields["date"]), ("WARC-Block-Digest", fields["block_digest"]),
            ("Content-Type", content_type), ("Content-Length", str(len(content)))]
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head if v is not None)]
    return fields | {"record": "\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"}


def derived(record: bytes | None) -> list[dict]:
    """The metadata and the conversion record of a response; nothing for other input."""
    first, pairs, block = split_head(record or b"")
    source = {k.lower(): v for k, v in reversed(pairs)}
    if not first.startswith("WARC/") or source.get("warc-type") != "response":
        return []
    if source.get("content-length", "").isdigit():
        block = block[:int(source["content-length"])]
    status, headers, body = split_head(block)
    content_type = next((v for k, v in headers if k.lower() == "content-type"), "")
    page = decoded(unpacked(body, headers), content_type)
    title, shown = TITLE.search(page), HIDDEN.sub(" ", page)
    links = [html.unescape(next(filter(None, m.groups()), "")) for m in LINK.finditer(shown)]
    values = [("source-status", status), *((f"source-header-{k.lower()}", v) for k, v in headers),
              ("source-block-digest", source.get("warc-block-digest")), ("source-payload-digest", source.get("warc-payload-digest")),
              ("title", html.unescape(TAG.sub("", title[1])) if title else None), *(("outlink", x) for x in links)]
    lines = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in values if v is not None)
    return [_record("metadata", source, "application/warc-fields", lines.encode()),
            _record("conversion", source, "text/plain; charset=utf-8", page_text(shown).encode())]


def derive_records(responses: DataFrame, id_col: str, record_col: str = "record") -> DataFrame:
    """Two rows for each response record in ``record_col``: its ``metadata`` and its ``conversion``.

    Besides the row's id, each has ``record_type``, ``record_id``, ``refers_to``,
    ``target_uri``, ``date``, ``content_type``, ``block_digest`` and the whole record's bytes
    in ``record``.  Headers that a response lacks stay null and are left out of the
    bytes.  A row that is null, damaged or of another record type has one row with
    null fields, so that none vanishes unseen.  An empty page has an empty
    conversion.  Repeated rows are converted each time; other columns are not read.
    """
    rows = responses.select(F.col(id_col).alias("id"), F.col(record_col).cast("binary").alias("record"))
    schema = StructType([rows.schema["id"], *(StructField(f, StringType()) for f in FIELDS), StructField("record", BinaryType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "record"):
            found = [(i, x) for i, record in enumerate(batch.column("record").to_pylist()) for x in derived(record) or [{}]]
            columns = [pa.array([x.get(f) for _, x in found], pa.string()) for f in FIELDS]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array([i for i, _ in found], pa.int64())), *columns,
                                              pa.array([x.get("record") for _, x in found], pa.binary())], names=schema.names)

    return rows.mapInArrow(convert, schema).withColumnRenamed("id", id_col)
