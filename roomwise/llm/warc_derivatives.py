"""Metadata and plain-text records derived from the response records of a web archive."""

from __future__ import annotations

import json
import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.llm.common import text_slices

RECORDS = ("record_id string, warc_type string, refers_to string, target_uri string, date string, content_type string, "
           "payload_digest string, block_digest string, content_length long, block string")
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)",
                     re.DOTALL | re.IGNORECASE)
_INLINE = re.compile(r"</?(?:a|abbr|b|cite|code|em|font|i|img|mark|q|s|small|span|strong|sub|sup|time|u)\b[^>]*>",
                     re.IGNORECASE)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*(?:>|\Z)")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.DOTALL | re.IGNORECASE)
_BODY = re.compile(r"<body\b", re.IGNORECASE)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def plain_text(visible: str) -> str:
    """Visible text of HTML without hidden parts, one line per block."""
    lines = _TAG.sub("\n", _INLINE.sub("", visible)).split("\n")
    return "\n".join(filter(None, (" ".join(unescape(x).split()) for x in lines)))


def http_fields(header: str) -> dict:
    """Status line and fields of an HTTP header; repeated fields are joined by commas."""
    status, *lines = header.splitlines() or [""]
    fields: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            fields[name.strip()] = ", ".join(filter(None, (fields.get(name.strip()), value.strip())))
    return {"status": status.strip(), "headers": fields}


def derived(record_id: str | None, uri: str | None, date: str | None, digest: str | None, http_header: str | None,
            payload: str | None) -> Iterator[tuple]:
    """The metadata record and the conversion record of one response."""
    payload = payload or ""
    visible = _HIDDEN.sub(" ", payload)
    title, body = _TITLE.search(visible), _BODY.search(visible)
    links = [unescape(a or b or c) for a, b, c in _LINK.findall(visible)]
    envelope = {"WARC-Record-ID": record_id, "WARC-Target-URI": uri, "WARC-Date": date, "WARC-Payload-Digest": digest}
    metadata = json.dumps({"source": envelope, "http": http_fields(http_header or ""),
                           "html": {"title": " ".join(unescape(title[1]).split()) if title else None, "links": links}},
                          ensure_ascii=False)
    text = plain_text(visible[body.start():] if body else visible)
    for kind, mime, block in (("metadata", "application/json", metadata), ("conversion", "text/plain", text)):
        data = block.encode("utf-8", "replace")
        own = uuid5(NAMESPACE_URL, f"{record_id}#{kind}")
        yield (f"<urn:uuid:{own}>", kind, record_id, uri, date, mime, digest,
               f"sha1:{b32encode(sha1(data).digest()).decode()}", len(data), block)


def derive_records(responses: DataFrame) -> DataFrame:
    """Derive two linked records from every archived response.

    Takes ``record_id``, ``target_uri``, ``date``, ``payload_digest``, ``http_header`` and
    ``payload`` (HTML).  Returns per response a ``metadata`` record (JSON with the
    source record's fields, the HTTP header, title and links) and a ``conversion``
    record (the visible text).  Both name the response in ``refers_to``, keep its
    address, date and payload digest, and carry the digest and length of their own
    block.  Their ids depend on the response's id alone, so a rerun repeats them.

    A null or empty payload gives an empty text and no title or links; a missing
    header gives no fields; repeated rows give repeated records; an empty table
    gives no rows.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")]
    kinds = [pa.int64() if n == "content_length" else pa.string() for n in names]

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text=5):
            rows = [r for source in zip(*(c.to_pylist() for c in part.columns)) for r in derived(*source)]
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    return responses.select("record_id", "target_uri", "date", "payload_digest", "http_header", "payload").mapInArrow(
        derive, RECORDS)


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as WARC 1.1 files, one per partition.

    The text sink ends every record with the two line breaks that the format asks for.
    """
    fields = {"WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
              "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Payload-Digest": "payload_digest",
              "WARC-Block-Digest": "block_digest", "Content-Type": "content_type", "Content-Length": "content_length"}
    # A field without a value is left out.
    lines = [F.concat(F.lit(f"{name}: "), F.col(c).cast("string"), F.lit("\r\n")) for name, c in fields.items()]
    record = F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(x, F.lit("")) for x in lines), F.lit("\r\n"), "block")
    records.select(record).write.option("lineSep", "\r\n\r\n").text(path)
