"""Derive metadata and plain-text records from archived web responses.

Each WARC response record gives two records of its own: one of type
``metadata`` with the page's title, status and links, and one of type
``conversion`` with its text. Both refer to the response by its id and keep its
address, date and payload digest, and the response's HTTP headers go into the
metadata. Pages sent in chunks or compressed (gzip or deflate) are unpacked; of
a damaged one, what can be read counts. Record ids are derived from the response's, so a rerun gives the same
ones.

Records of other types, nulls and records without a header or an id give
nothing. A page without text gives an empty conversion record. Repeated
responses give repeated records.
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

HEADER_END = b"\r\n\r\n"
UNSEEN = re.compile(r"<!--|<(script|style|noscript|template)\b", re.I)
UNSEEN_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template")} | {"": re.compile("-->")}
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|title|body|head)\b", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
TITLE, TITLE_END = re.compile(r"<title[^>]*>", re.I), re.compile(r"</title\s*>", re.I)
LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[^\r\n]*\r?\n")
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)

RECORDS = (
    "record_id string, type string, refers_to string, target_uri string, date string, "
    "source_digest string, block_digest string, record binary"
)


def headers(block: bytes) -> list[tuple[str, str]]:
    """Lower-case name and value of each header line after the first."""
    lines = re.sub(rb"\r\n[ \t]+", b" ", block).decode("utf-8", "replace").split("\r\n")[1:]
    return [(name.strip().lower(), value.strip()) for name, found, value in (line.partition(":") for line in lines) if found]


def decoded(payload: bytes, content_type: str) -> str:
    found = CHARSET.search(content_type) or CHARSET.search(payload[:1024].decode("ascii", "replace"))
    try:
        return payload.decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def unchunked(body: bytes) -> bytes:
    """The parts of a chunked body, joined. A body that does not start with a
    chunk's size stays as it is."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length
        at += 2 if body[at : at + 2] == b"\r\n" else 1 if body[at : at + 1] == b"\n" else 0
    return b"".join(parts) if parts or size else body


def _inflated(body: bytes, wbits: int) -> bytes:
    """All compressed members of a body, up to the first fault."""
    parts = []
    while body:
        member = zlib.decompressobj(wbits)
        try:
            for at in range(0, len(body), 1 << 16):
                parts.append(member.decompress(body[at : at + (1 << 16)]))
                if member.eof:
                    break
        except zlib.error:
            break
        if not member.eof:
            break
        body = member.unused_data + body[at + (1 << 16) :]
    return b"".join(parts)


def unpacked(body: bytes, encodings: str) -> bytes:
    """Undo the content encodings, the last first. A body that was stored
    unpacked, or in another encoding, stays as it is."""
    for encoding in reversed([name.strip().lower() for name in encodings.split(",")]):
        if encoding in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body, 47) or (_inflated(body, -15) if encoding == "deflate" else b"") or body
    return body


def visible(page: str) -> str:
    """The page without comments, scripts and styles. One that never ends stays."""
    parts, kept, at, endless = [], 0, 0, set()
    while found := UNSEEN.search(page, at):
        name, at = (found[1] or "").lower(), found.end()
        end = None if name in endless else UNSEEN_END[name].search(page, at)
        if end:
            parts.append(page[kept : found.start()])
            kept = at = end.end()
        else:
            endless.add(name)
    return " ".join([*parts, page[kept:]])


def plain_text(page: str) -> str:
    """What a reader of the page sees, one line for each block."""
    page = visible(page).replace("\n", " ")
    tagged = page.rfind(">") + 1
    text = TAG.sub(lambda tag: "\n" if BREAK.match(tag[0]) else "", page[:tagged]) + page[tagged:]
    return "\n".join(line for line in (" ".join(line.split()) for line in html.unescape(text).split("\n")) if line)


def title(page: str) -> str:
    start = TITLE.search(page, 0, page.rfind(">") + 1)
    end = start and TITLE_END.search(page, start.end())
    return " ".join(html.unescape(page[start.end() : end.start()]).split()) if end else ""


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record(kind: str, content_type: str, block: bytes, source: dict[str, str], source_digest: str) -> dict:
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['warc-record-id'] + kind)}>"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": source["warc-record-id"],
        "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"),
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.0\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return {
        "record_id": record_id,
        "type": kind,
        "refers_to": source["warc-record-id"],
        "target_uri": source.get("warc-target-uri"),
        "date": source.get("warc-date"),
        "source_digest": source_digest,
        "block_digest": fields["WARC-Block-Digest"],
        "record": head.encode() + b"\r\n" + block + HEADER_END,
    }


def derive(record: bytes) -> list[dict]:
    """The metadata and conversion records of one response record."""
    head, found, block = record.partition(HEADER_END)
    source = dict(headers(head))
    if not found or source.get("warc-type") != "response" or "warc-record-id" not in source:
        return []
    if source.get("content-length", "").isdigit():
        block = block[: int(source["content-length"])]
    http, _, payload = block.partition(HEADER_END)
    answered = headers(http)
    sent = dict(answered)
    if "chunked" in sent.get("transfer-encoding", "").lower():
        payload = unchunked(payload)
    source_digest = source.get("warc-payload-digest") or digest(payload)
    page = decoded(unpacked(payload, sent.get("content-encoding", "")), sent.get("content-type", ""))
    fields = [
        ("status", (http.split(b"\r\n")[0].split() + [b"", b""])[1].decode("ascii", "replace")),
        ("title", title(page)),
        ("source-payload-digest", source_digest),
        *((f"source-{name}", value) for name, value in answered),
        *(("outlink", html.unescape(link)) for link in LINK.findall(page)),
    ]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
    return [
        _record("metadata", "application/warc-fields", metadata, source, source_digest),
        _record("conversion", "text/plain; charset=utf-8", plain_text(page).encode(), source, source_digest),
    ]


def derivatives(responses: DataFrame, column: str = "record") -> DataFrame:
    """The records derived from a column of raw WARC records."""
    kind = pa.schema([(f.split()[0], pa.binary() if f.endswith("binary") else pa.string()) for f in RECORDS.split(", ")])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                records = batch.column(0).slice(first, 256).to_pylist()
                yield pa.RecordBatch.from_pylist([made for record in records if record for made in derive(record)], kind)

    return responses.select(column).mapInArrow(convert, RECORDS)
