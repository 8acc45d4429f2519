"""WARC archives: a writer with revisit records, and a reader that salvages damaged files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import stored
from tessera.session import fresh_folder
from tessera.sources.tables import read_table

CRLF, RECORD_END = "\r\n", "\r\n\r\n"
MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 2000
GZIP_MAGIC, GZIP_CHUNK = b"\x1f\x8b\x08", 1 << 16
VERSION_LINE = re.compile(rb"^WARC/1\.\d\r?$", re.M)
RECORD_SCHEMA = ("path string, offset long, length long, problem string, record_type string, record_id string, target_uri string, "
                 "refers_to string, payload_bytes long, payload_digest string, payload binary")


def write_archives(pages: DataFrame, folder: str, captured: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = MIN_REVISIT_BYTES,
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record for each row of ``page_id, url, html`` as WARC files in a new folder.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is a response and the others revisit it; a null html is an
    empty payload, and rows that repeat the largest id are responses too.  Each
    record is one text value and ends with Spark's line separator, so the
    executors write the files through Spark's own text sink.
    """
    payload = F.coalesce(pages["html"], F.lit(""))
    marked = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("size"),
                          F.sha1(payload.cast("binary")).alias("digest"))
    kept = stored(marked.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "size")
                  .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    rows = marked.join(kept, ["digest", "size"], "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    named = lambda name, value: F.concat(F.lit(name + ": "), value)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("size"), F.lit(RECORD_END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    head = F.concat_ws(
        CRLF, F.lit("WARC/1.1"), named("WARC-Type", F.when(revisit, "revisit").otherwise("response")), named("WARC-Record-ID", urn(F.col("page_id"))),
        F.lit(f"WARC-Date: {captured}"), named("WARC-Target-URI", F.regexp_replace("url", "[\\x00-\\x20]", "")),
        named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, named("WARC-Refers-To", urn(F.col("first_id")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"), named("Content-Length", F.octet_length("block").cast("string")))
    (rows.withColumn("block", block).select(F.concat(head, F.lit(RECORD_END), F.col("block")).alias("value"))
     .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", records_per_file).text(folder))


@dataclass
class Piece:
    """A record, or a quarantined gap if ``problem`` is set, with its place in the file."""
    offset: int
    length: int
    problem: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    payload_bytes: int = 0


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode(errors="replace").splitlines())
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _same_digest(label: str, data: bytes) -> bool:
    """Whether a SHA-1 label, hexadecimal or base 32, fits; labels of other kinds are not checked."""
    kind, _, value = label.partition(":")
    digest = hashlib.sha1(data)
    return kind.lower() != "sha1" or value.lower() == digest.hexdigest() or value.upper() == base64.b32encode(digest.digest()).decode()


def _record_at(data: bytes, at: int) -> Piece:
    """The record that begins at ``at``; a problem names the first check that it fails."""
    broken = lambda problem: Piece(at, 0, problem)
    version = VERSION_LINE.match(data, at)
    if not version:
        return broken("no version line")
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        return broken("headers do not end")
    headers = _headers(data[version.end():end])
    if not headers.get("content-length", "").isdigit():
        return broken("no content length")
    start, stop = end + 4, end + 4 + int(headers["content-length"])
    if stop > len(data):
        return broken("record is cut off")
    if data[stop:stop + 4] != b"\r\n\r\n":
        return broken("content length is wrong")
    block = data[start:stop]
    if not _same_digest(headers.get("warc-block-digest", ""), block):
        return broken("block digest differs")
    payload, size = block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if headers.get("warc-type") == "revisit":
            length = _headers(http).get("content-length", "")
            size = int(length) if length.isdigit() else 0
    if headers.get("warc-type") != "revisit" and not _same_digest(headers.get("warc-payload-digest", ""), payload):
        return broken("payload digest differs")
    return Piece(at, stop + 4 - at, None, headers, payload, size)


def _plain(data: bytes) -> Iterator[Piece]:
    """Records of uncompressed data; after a failed check the search goes on at the next version line."""
    at, gap = 0, None
    while at < len(data):
        piece = _record_at(data, at)
        if piece.problem is None:
            if gap:
                yield gap
                gap = None
            yield piece
            at += piece.length
            continue
        found = VERSION_LINE.search(data, at + 1)
        to = found.start() if found else len(data)
        gap = gap or piece
        gap.length, at = to - gap.offset, to
    if gap:
        yield gap


def _member_at(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """What a gzip member holds, where it ends, and what is wrong with it."""
    unpack, out, to = zlib.decompressobj(31), [], at
    while not unpack.eof:
        if to >= len(data):
            return b"".join(out), len(data), "member is cut off"
        try:
            out.append(unpack.decompress(data[to:to + GZIP_CHUNK]))
        except zlib.error as error:
            return b"".join(out), to, str(error)
        to = min(len(data), to + GZIP_CHUNK)
    return b"".join(out), to - len(unpack.unused_data), None


def salvage(data: bytes) -> Iterator[Piece]:
    """Every record of a WARC file that passes its checks, and the byte ranges that hold none.

    Compressed files are read member by member.  After a failed check the search
    goes on at the next member or version line, whichever comes first, until one
    gives a valid record; records that came out before the damage are kept.
    Places inside a member are those of the member.
    """
    if VERSION_LINE.match(data):
        yield from _plain(data)
        return
    at, lost, member, line = 0, None, -1, -1
    while at < len(data):
        if data.startswith(GZIP_MAGIC, at):
            held, end, problem = _member_at(data, at)
            pieces = list(_plain(held))
            for p in pieces:
                p.offset, p.length = at, end - at
        else:
            record = _record_at(data, at)
            pieces, end, problem = [] if record.problem else [record], at + record.length, record.problem
        whole = [p for p in pieces if p.problem is None]
        if lost and whole:
            lost.length = at - lost.offset
            yield lost
            lost = None
        yield from whole if problem or lost else pieces
        if problem is None:
            at = end
            continue
        lost = lost or Piece(at, 0, problem)
        if member <= at:
            member = data.find(GZIP_MAGIC, at + 1) % (len(data) + 1)  # the end if there is none
        if line <= at:
            following = VERSION_LINE.search(data, at + 1)
            line = following.start() if following else len(data)
        at = min(member, line)
    if lost:
        lost.length = len(data) - lost.offset
        yield lost


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record or quarantined gap of every WARC file in a folder.

    A gap has a ``problem`` and its ``path``, ``offset`` and ``length``; the other
    columns are null.  Payloads are checked against their digests.  Files are
    read whole, one at a time, so archives should stay well below a task's memory.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"]):
                rows = []
                for p in salvage(data):
                    h, ok = p.headers, p.problem is None
                    digest = h.get("warc-payload-digest", "").partition(":")[2] if h.get("warc-type") == "revisit" else hashlib.sha1(p.payload).hexdigest()
                    rows.append((path, p.offset, p.length, p.problem, h.get("warc-type"), h.get("warc-record-id"), h.get("warc-target-uri"),
                                 h.get("warc-refers-to"), p.payload_bytes if ok else None, digest if ok else None,
                                 p.payload if ok and with_payload else None))
                if not rows:
                    continue
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])
                yield frame.astype({"payload_bytes": "Int64"})

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(read, RECORD_SCHEMA)


def quarantined(records: DataFrame) -> DataFrame:
    """The log of byte ranges that no valid record covers."""
    return records.where(F.col("problem").isNotNull()).select("path", "offset", "length", "problem")


def _page(urn: str) -> Column:
    return F.expr(f"try_cast(regexp_extract({urn}, '^<urn:page:(-?[0-9]+)>$', 1) AS bigint)")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive the pages in the shared folder, read the archives back, and describe each page's record."""
    folder = fresh_folder(pages.sparkSession, "warc")
    write_archives(pages, folder)
    records = read_archives(pages.sparkSession, folder, with_payload=False).where(F.col("problem").isNull())
    return records.select(_page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", _page("refers_to").alias("refers_to"))


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archive of all pages holds: payload size and digest, record type, and the page that a revisit refers to."""
    return archived_pages(read_table(spark, data_dir, "pages"))
