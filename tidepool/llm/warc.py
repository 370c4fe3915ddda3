"""Write web pages as WARC records and read such archives back.

Pages become HTTP responses in chunked transfer framing.  Of pages with
equal payloads one is stored in full and the others are short revisit
records.  A response longer than ``segment_bytes`` is split: a first record
and continuation records that name it as their origin.

Reading takes the records apart again: continuations are grouped by their
origin's identifier and put in the order of their segment numbers, the total
length is verified, and the chunked framing is decoded.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
# With the segment size, this bounds an archive file (about 64 MB).
RECORDS_PER_FILE = 4_000
_END = "\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
         b"Transfer-Encoding: chunked\r\n\r\n")


def payload_digest(payload: bytes) -> str:
    """The SHA-1 digest in upper-case base32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(payload[i:i + size]), payload[i:i + size])
             for i in range(0, len(payload), size)]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; raises ValueError if it is damaged."""
    parts, place = [], 0
    while True:
        line = body.index(b"\r\n", place)
        size = int(body[place:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        place = line + 2 + size
        if body[place:place + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[line + 2:place])
        place += 2


def _record(kind: str, name: str, block: bytes, date: str, **headers) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    lines += [f"{key.replace('_', '-')}: {value}" for key, value in headers.items() if value is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def _records(page: int | None, url: str | None, payload: bytes, holder: int | None,
             mark: str, segment_bytes: int, date: str) -> list[bytes]:
    """The records of one page; ``mark`` tells repeated rows of a page apart."""
    name = f"urn:page:{'' if page is None else page}:{mark}"
    about = {"date": date, "WARC_Target_URI": None if url is None else "".join(url.split()),
             "WARC_Payload_Digest": f"sha1:{payload_digest(payload)}"}
    if holder is not None and page != holder:
        return [_record("revisit", name, b"", WARC_Profile=_SAME_PAYLOAD,
                        WARC_Refers_To=f"<urn:page:{holder}>", **about)]
    block = _HTTP + chunked(payload)
    if len(block) <= segment_bytes:
        return [_record("response", name, block, **about)]
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    out = [_record("response", name, parts[0], WARC_Segment_Number=1, **about)]
    for number, part in enumerate(parts[1:], 2):
        out.append(_record("continuation", f"{name}:{number}", part, date, WARC_Segment_Number=number,
                           WARC_Segment_Origin_ID=f"<{name}>",
                           WARC_Segment_Total_Length=len(block) if number == len(parts) else None))
    return out


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", segment_bytes: int = SEGMENT_BYTES,
                   records_per_file: int = RECORDS_PER_FILE, date: dt.datetime | None = None) -> None:
    """Write a record per page to gzip-compressed archive files in ``path``.

    ``date`` (in UTC) is when the pages were fetched, now if it isn't given.

    Of pages with equal payloads the one with the largest id is a response
    and the others revisit it; rows that repeat that id are responses too.  A
    null page text is an empty payload.  A page without an id revisits an
    equal page that has one.
    """
    pages = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                         F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload"))
    hashed = pages.withColumn("digest", F.sha1("payload"))
    holders = (hashed.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
               .where("copies > 1").select("digest", "holder"))

    fetched = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        part, row = TaskContext.get().partitionId(), 0
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                out = []
                for page, url, payload, holder in zip(*(column.to_pylist() for column in
                                                        whole.slice(first, 500).columns)):
                    row += 1
                    out += _records(page, url, payload, holder, f"{part}-{row}", segment_bytes, fetched)
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    (hashed.join(holders, "digest", "left").select("page_id", "url", "payload", "holder")
     .mapInArrow(write, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", _END).option("maxRecordsPerFile", records_per_file)
     .option("compression", "gzip").text(path))


def _parsed(content: bytes):
    """Headers and block of every record of an archive."""
    place = 0
    while place < len(content):
        end = content.index(_END.encode(), place)
        lines = content[place:end].decode().split("\r\n")
        headers = {key.lower(): value for key, _, value in (line.partition(": ") for line in lines[1:])}
        start = end + len(_END)
        place = start + int(headers["content-length"]) + len(_END)
        yield headers, content[start:place - len(_END)]


_SEGMENT = "origin string, kind string, refers_to string, digest string, segment int, total long, block binary"
_FIELDS = pa.schema([("origin", pa.string()), ("kind", pa.string()), ("refers_to", pa.string()),
                     ("digest", pa.string()), ("segment", pa.int32()), ("total", pa.int64()),
                     ("block", pa.binary())])


def _segments(files: DataFrame, split: bool) -> DataFrame:
    """Records that are segments of a longer one (``split``), or the others."""
    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for headers, block in _parsed(gzip.decompress(content.as_py())):
                    number = headers.get("warc-segment-number")
                    if (number is not None) != split:
                        continue
                    total = headers.get("warc-segment-total-length")
                    rows.append(((headers.get("warc-segment-origin-id") or headers["warc-record-id"]).strip("<>"),
                                 headers["warc-type"], headers.get("warc-refers-to", "").strip("<>") or None,
                                 headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 int(number or 1), int(total) if total else None, block))
                    size += len(block)
                    if size > 4_000_000:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)
    return files.select("content").mapInArrow(parse, _SEGMENT)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _FIELDS)],
                                      schema=_FIELDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the archives of ``path``.

    Returns ``page_id``, ``record_type``, ``refers_to`` (the page a revisit
    points to), ``payload_digest`` as stored, ``complete`` and ``payload``.
    ``payload`` is null for revisits, and for responses that lack a segment,
    whose length differs from the stated total or whose framing or digest is
    damaged; ``complete`` is false for those.
    """
    files = spark.read.format("binaryFile").load(path)
    joined = (_segments(files, split=True).groupBy("origin")
              .agg(F.max(F.when(F.col("kind") != "continuation", F.col("kind"))).alias("kind"),
                   F.max("refers_to").alias("refers_to"), F.max("digest").alias("digest"),
                   F.max("total").alias("total"),
                   F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
              .select("origin", "kind", "refers_to", "digest", "total",
                      (F.col("parts.segment") == F.sequence(F.lit(1), F.size("parts"))).alias("gapless"),
                      F.col("parts.block").alias("blocks")))
    single = _segments(files, split=False).select(
        "origin", "kind", "refers_to", "digest", F.length("block").cast("long").alias("total"),
        F.lit(True).alias("gapless"), F.array("block").alias("blocks"))

    def decode(batches):
        for batch in batches:
            payloads = [_payload(*row) for row in
                        zip(*(batch[name].to_pylist() for name in
                              ("kind", "digest", "total", "gapless", "blocks")))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_page(name) for name in batch["origin"].to_pylist()], pa.int64()), batch["kind"],
                 pa.array([_page(name) for name in batch["refers_to"].to_pylist()], pa.int64()), batch["digest"],
                 pa.array([kind == "revisit" or payload is not None
                           for kind, payload in zip(batch["kind"].to_pylist(), payloads)]),
                 pa.array(payloads, pa.binary())],
                names=["page_id", "record_type", "refers_to", "payload_digest", "complete", "payload"])

    return single.unionByName(joined).mapInArrow(
        decode, "page_id long, record_type string, refers_to long, payload_digest string, "
                "complete boolean, payload binary")


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("urn:page:").split(":")[0]
    return int(number) if number else None


def _payload(kind: str | None, digest: str | None, total: int | None, gapless: bool,
             blocks: list[bytes]) -> bytes | None:
    """The decoded payload of a whole response, checked against its digest."""
    block = b"".join(blocks)
    if kind != "response" or not gapless or total != len(block):
        return None
    head, _, body = block.partition(_END.encode())
    try:
        payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    except ValueError:
        return None
    return payload if digest in (None, payload_digest(payload)) else None
