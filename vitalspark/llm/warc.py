"""Derive metadata and plain-text records from WARC response records.

Every response gives a metadata record (status, source headers, title and links as JSON) and a
conversion record (the page's text). Both refer to the response by its id, and the metadata record
names the conversion. Record ids are derived from the response's, so reruns write the same records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = {"script", "style", "noscript", "template", "title"}
BREAKS = {"p", "div", "br", "li", "ul", "ol", "tr", "table", "h1", "h2", "h3", "h4", "h5", "h6", "section", "article", "nav", "header", "footer", "pre", "td", "th"}
OUT_SCHEMA = "refers_to string, record_id string, type string, target_uri string, block_digest string, source_digest string, block string, record string"


class Page(HTMLParser):
    """The visible text, title and links of an HTML page."""

    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.parts, self.heading, self.links, self.hidden = [], [], [], []
        # After the last end of a comment no other one ends: its mark is dropped, and what follows stays.
        ended = source.rfind("-->") + 1
        self.feed(source[:ended] + source[ended:].replace("<!--", ""))
        self.close()
        lines = (" ".join(line.split()) for line in "".join(self.parts).split("\n"))
        self.text = "\n".join(line for line in lines if line)
        self.title = " ".join("".join(self.heading).split())

    def parse_marked_section(self, i, report=1):
        """Sections of an unknown kind are skipped up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def handle_starttag(self, tag, attrs):
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag in BREAKS:
            self.parts.append("\n")
        if tag == "a":
            self.links += [value for name, value in attrs if name == "href" and value]

    def handle_endtag(self, tag):
        if tag in self.hidden:
            while self.hidden.pop() != tag:
                pass
        elif tag in BREAKS:
            self.parts.append("\n")

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
        elif self.hidden[-1] == "title":
            self.heading.append(data)


def split_head(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """The first line, the headers (names in lower case) and the rest of a record or an HTTP message."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines if ":" in line)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def body_text(headers: dict[str, str], body: bytes) -> str:
    """The decoded HTTP body; what can't be decoded is replaced, never raised."""
    if headers.get("transfer-encoding", "").lower() == "chunked":
        joined, rest = b"", body
        while (size := re.match(rb"([0-9a-fA-F]+)[^\r\n]*\r\n", rest)) and int(size[1], 16):
            begin, length = size.end(), int(size[1], 16)
            joined, rest = joined + rest[begin : begin + length], rest[begin + length + 2 :]
        body = joined or body
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        try:
            body = zlib.decompressobj(47).decompress(body)
        except zlib.error:
            pass
    charset = re.search(r"charset=[\"']?([\w-]+)", headers.get("content-type", ""))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _record(kind: str, source: dict[str, str], own: str, mime: str, block: str, more: dict[str, str]) -> tuple[str, ...]:
    data = block.encode("utf-8", "replace")
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source["warc-record-id"], "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"), "WARC-Block-Digest": sha1_digest(data), **more, "Content-Type": mime, "Content-Length": str(len(data)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return headers["WARC-Block-Digest"], f"WARC/1.0\r\n{lines}\r\n{block}"


def derive(record: bytes) -> list[tuple[str | None, ...]]:
    """The metadata and conversion records of one response record; nothing for other or broken records."""
    version, source, block = split_head(record)
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or not source.get("warc-record-id"):
        return []
    block = block[: int(n)] if (n := source.get("content-length", "")).isdigit() else block
    status, headers, body = split_head(block)
    digest = source.get("warc-payload-digest") or sha1_digest(body)
    text = body_text(headers, body)
    is_page = "html" in headers.get("content-type", "html")
    page = Page(text) if is_page else None
    ids = {k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, k + source['warc-record-id'])}>" for k in ("metadata", "conversion")}
    about = {
        "status": status, "headers": headers, "payload_digest": digest, "conversion": ids["conversion"],
        "title": page.title if page else None, "links": page.links if page else [],
    }
    blocks = {"metadata": ("application/json", json.dumps(about, ensure_ascii=False)), "conversion": ("text/plain", page.text if page else text)}
    rows = []
    for kind, (mime, content) in blocks.items():
        made, whole = _record(kind, source, ids[kind], mime, content, {"WARC-Payload-Digest": digest} if kind == "metadata" else {})
        rows.append((source["warc-record-id"], ids[kind], kind, source.get("warc-target-uri"), made, digest, content, whole))
    return rows


def derive_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """Two rows for each response record in the binary column ``record``: its metadata and its conversion.

    Null and broken records and those of other types give none; repeated ones give repeated rows. An empty
    page has an empty text. ``source_digest`` is the response's payload digest, computed where it has none.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in OUT_SCHEMA.split(", ")]
        for batch in batches:
            for value in batch.column(0):
                if rows := derive(value.as_py() or b""):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], names)

    return responses.select(F.col(record)).mapInArrow(records, OUT_SCHEMA)


def write_warc(derived: DataFrame, path: str) -> None:
    """Write the records as gzipped WARC files, one for each partition."""
    derived.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
