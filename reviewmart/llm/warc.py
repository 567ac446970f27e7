"""Web archives (WARC 1.1): writing pages, and reading archives with segmented records back.

A page becomes an HTTP response with a chunked body.  A long one is cut into a
first segment and continuation records, which readers put together again.
Pages with equal payloads are stored once; the others are revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in HTTP's chunked framing, in chunks of at most ``size`` bytes cut between characters."""
    out, a = [], 0
    while a < len(payload):
        b = character_start(payload, a + size)
        out += [b"%x\r\n" % (b - a), payload[a:b], b"\r\n"]
        a = b
    return b"".join([*out, b"0\r\n\r\n"])


def dechunked(body: bytes) -> bytes:
    """The payload in a chunked body; chunk extensions and trailers are dropped."""
    out, a = [], 0
    while True:
        line = body.index(b"\r\n", a)
        size = int(body[a:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        if len(out[-1]) < size:
            raise ValueError("the body ends inside a chunk")
        a = line + 4 + size


def character_start(data: bytes, at: int) -> int:
    """The last place up to ``at`` where a UTF-8 character starts, or the end."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return min(at, len(data))


def record(fields: dict[str, object], block: bytes) -> str:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n{block.decode()}"


def write_warc(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0, segment_bytes: int = 1 << 16, chunk_bytes: int = 1 << 13) -> None:
    """Write one response or revisit per row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped archives.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest ``page_id`` is the response.  A null html is an empty
    payload; a null url leaves the target out.  Blocks longer than
    ``segment_bytes`` become segments.  ``date`` is the archives' WARC-Date.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("same"))
    # One row per distinct payload, counted before the shuffle, so a payload on most pages stays cheap.
    newest = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("same").agg(F.max("page_id").alias("stored"))

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in range(0, len(frame), 64):
                rows = frame.iloc[part : part + 64]
                yield pd.DataFrame({"value": [r for x in rows.itertuples(index=False) for r in page_records(x.page_id, x.url, x.html, x.stored)]})

    def page_records(page_id: int, url: str | None, html: str, stored: str | None) -> Iterator[str]:
        data = html.encode()
        uri = None if url is None else re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url)
        fields = {"WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest(data)}"}
        if stored is not None:
            refers = {"WARC-Refers-To": f"<urn:page:{stored}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
            yield record({"WARC-Type": "revisit", **fields, **refers, "X-Payload-Length": len(data)}, HTTP_HEADER)
            return
        block = HTTP_HEADER + chunked(data, chunk_bytes)
        if len(block) <= segment_bytes:
            yield record({"WARC-Type": "response", **fields}, block)
            return
        a, n = 0, 0
        while a < len(block):
            b, n = character_start(block, a + segment_bytes), n + 1
            last = {"WARC-Segment-Total-Length": len(block)} if b == len(block) else {}
            own = fields if n == 1 else fields | {"WARC-Record-ID": f"<urn:page:{page_id}:{n}>", "WARC-Segment-Origin-ID": f"<urn:page:{page_id}>", "WARC-Payload-Digest": None}
            yield record({"WARC-Type": "response" if n == 1 else "continuation", **own, "WARC-Segment-Number": n, **last}, block[a:b])
            a = b

    marked = pages.join(newest, "same", "left").select("page_id", "url", "html", F.when(F.col("stored") != F.col("page_id"), F.col("stored").cast("string")).alias("stored"))
    marked.mapInPandas(records, "value string").write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def parsed(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of an uncompressed archive."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        head_end = data.index(b"\r\n\r\n", at)
        lines = data[at:head_end].decode().split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(fields["content-length"])
        yield fields, data[head_end + 4 : head_end + 4 + size]
        at = head_end + 4 + size


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of gzipped archives with their payloads.

    Continuation records are grouped by the record they continue, put in order
    of segment number and checked against the total length; only segments are
    shuffled.  Returns record_id, record_type, target_uri, payload_digest,
    refers_to, payload_length and payload (null for revisits; their length is
    null too where the archive does not tell it).  A record stored several times is returned as often.  A missing or cut
    segment is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")

    def records(segmented: bool) -> DataFrame:
        def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for content in frame["content"]:
                    held, size = [], 0
                    for fields, block in parsed(gzip.decompress(content)):
                        if fields["warc-type"] in KINDS and ("warc-segment-number" in fields) == segmented:
                            held.append([*map(fields.get, FIELDS), fields.get("warc-segment-origin-id", fields["warc-record-id"]), block])
                            size += len(block)
                        if size > 4 << 20:
                            yield finish(held, segmented)
                            held, size = [], 0
                    yield finish(held, segmented)

        return files.mapInPandas(read, SEGMENT_SCHEMA if segmented else RECORD_SCHEMA)

    def finish(held: list[list], segmented: bool) -> pd.DataFrame:
        rows = pd.DataFrame(held, columns=SEGMENT_COLUMNS, dtype=object)
        return rows if segmented else with_payload(rows)

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        # A page that was written several times has each segment several times.
        copies = int((rows["segment"] == "1").sum())
        rows = rows.drop_duplicates("segment")
        rows = rows.iloc[rows["segment"].astype(int).argsort()]
        block = b"".join(rows["block"])
        if rows["segment"].astype(int).tolist() != list(range(1, len(rows) + 1)) or int(rows["total"].iloc[-1] or -1) != len(block):
            raise ValueError(f"record {rows['origin'].iloc[0]} lacks a segment")
        return with_payload(pd.concat([rows.head(1).assign(block=[block])] * copies, ignore_index=True))

    return records(False).unionByName(records(True).groupBy("origin").applyInPandas(joined, RECORD_SCHEMA))


def with_payload(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole records in their final columns, the HTTP header and the chunked framing taken off."""
    payloads = [None if kind == "revisit" else http_payload(block) for kind, block in zip(rows["record_type"], rows["block"])]
    lengths = [(int(own) if own else None) if payload is None else len(payload) for payload, own in zip(payloads, rows["payload_length"])]
    rows = rows.assign(payload=pd.Series(payloads, rows.index, dtype=object), payload_length=pd.Series(lengths, rows.index, dtype="Int64"))
    return rows[[column.split()[0] for column in RECORD_SCHEMA.split(", ")]]


def http_payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body


KINDS = {"response", "revisit", "continuation"}
FIELDS = [
    "warc-record-id", "warc-type", "warc-target-uri", "warc-payload-digest", "warc-refers-to", "x-payload-length",
    "warc-segment-number", "warc-segment-total-length",
]
SEGMENT_COLUMNS = ["record_id", "record_type", "target_uri", "payload_digest", "refers_to", "payload_length", "segment", "total", "origin", "block"]
SEGMENT_SCHEMA = ", ".join(f"{name} string" for name in SEGMENT_COLUMNS[:-1]) + ", block binary"
RECORD_SCHEMA = "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload_length long, payload binary"
