"""Web archives: write pages as WARC records, make archives seekable, read them back.

Archives written as one gzip stream are small but can only be read from the
start.  ``normalise`` inflates each such stream once, rewrites every record as a
gzip member of its own, and writes an index of offsets beside each archive.  All
files go through Spark's readers and writers, so any store that Spark reaches
will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import stored

BREAK = "\r\n\r\n"
END = BREAK.encode()
#: Digits of base 32 as the engine writes them, and as RFC 4648 does.
ENGINE_BASE32, RFC_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Pages carry no time of their own.
UNDATED = "1970-01-01T00:00:00Z"
#: Bytes after which ``normalise`` starts another archive.
ARCHIVE_BYTES = 64 << 20
RECORD_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, archive string, offset long, length long, payload binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in base 32, upper case."""
    digits = F.sha1(payload.cast("binary"))
    base32 = F.concat(*[F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0")
                        for at in range(1, 41, 10)])
    return F.translate(base32, ENGINE_BASE32, RFC_BASE32)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id is a response and the others revisit it; shorter payloads are
    all responses.  A null html is an empty payload, a null url leaves the target
    out.  Rows that repeat the smallest id, and rows without an id among
    themselves, are responses too.  Each task writes one gzip stream; an empty table gives
    streams without records.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", payload_digest(F.col("payload")))
    first = stored(pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"), "warc-first")
    pages = pages.join(first, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.octet_length("payload"), F.lit(BREAK))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    target = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {UNDATED}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), target), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block), F.lit(BREAK), block)
    # A record ends with two line breaks, which the writer adds.  Speed counts more
    # than size for a stream that is read once.
    (pages.select(record).write.option("lineSep", BREAK).option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", 0).text(path))


def records(lines: Iterator[bytes]) -> Iterator[bytes]:
    """Whole WARC records from the lines of a stream."""
    parts, size, need = [], 0, None
    for line in lines:
        parts.append(line)
        size += len(line)
        if need is None and line == b"\r\n":
            head = b"".join(parts)
            if not head.strip():  # more breaks than a record needs
                parts, size = [], 0
                continue
            length = re.search(rb"\r\nContent-Length: *(\d+)", head, re.I)
            if not length:
                raise ValueError("a WARC record has no Content-Length")
            need = size + int(length[1]) + len(END)
        if need is not None and size >= need:
            yield b"".join(parts)
            parts, size, need = [], 0, None
    if b"".join(parts).strip():
        raise ValueError("a WARC stream breaks off within a record")


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A gzip member and an index entry for each record of the streams a task reads."""
    archive = offset = 0

    def streams() -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            yield from zip(batch["stream"], batch["piece"], strict=True)

    def rows() -> Iterator[tuple[int, int, int, bytes]]:
        nonlocal archive, offset
        pieces, name = streams(), None
        upcoming = next(pieces, None)

        def one_stream() -> Iterator[bytes]:
            nonlocal upcoming
            while upcoming is not None and upcoming[0] == name:
                yield upcoming[1] + b"\n"
                upcoming = next(pieces, None)

        while upcoming is not None:
            name = upcoming[0]
            for record in records(one_stream()):
                member = gzip.compress(record, 6, mtime=0)
                if member[-1]:  # of 16 MiB or more: an empty member gives the last byte of zero
                    member += gzip.compress(b"", mtime=0)
                if offset and offset + len(member) > ARCHIVE_BYTES:
                    archive, offset = archive + 1, 0
                identity = re.search(rb"\r\nWARC-Record-ID: *<([^>]*)>", record)
                entry = {"record": identity[1].decode() if identity else None,
                         "offset": offset, "length": len(member)}
                yield 0, archive, offset, member[:-1]
                yield 1, archive, offset, json.dumps(entry).encode()
                offset += len(member)

    held, size = [], 0
    for row in rows():
        held.append(row)
        size += len(row[3])
        if size > 4 << 20:
            yield pd.DataFrame(held, columns=["offsets", "archive", "at", "value"])
            held, size = [], 0
    yield pd.DataFrame(held, columns=["offsets", "archive", "at", "value"])


def normalise(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the gzip streams below ``source`` as seekable archives below ``target``.

    Archives lie in ``offsets=0``; the index of each lies under the same name in
    ``offsets=1``, as JSON entries that end with a zero byte.  A gzip member ends
    with a zero byte as well (the top byte of its length), so the text writer,
    which ends each value with one, writes both.
    """
    # A separator of one byte is the only kind that gives back the exact stream.
    pieces = (spark.read.option("lineSep", "\n").text(source)
              .select(F.col("_metadata.file_path").alias("stream"),
                      F.col("value").cast("binary").alias("piece")))
    members = pieces.mapInPandas(_members, "offsets int, archive int, at long, value binary")
    (members.sortWithinPartitions("offsets", "archive", "at")
     .select("offsets", "archive", F.col("value").cast("string"))
     .write.partitionBy("offsets", "archive").option("lineSep", "\0")
     .option("maxRecordsPerFile", 0).text(target))


def _inflated(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and text of each member that holds a record."""
    view, at = memoryview(content), 0
    while at < len(view):
        inflate, start, parts = zlib.decompressobj(31), at, []
        while not inflate.eof:
            if at >= len(view):
                raise ValueError("an archive breaks off within a record")
            parts.append(inflate.decompress(view[at:at + 16384]))
            at = min(at + 16384, len(view)) - len(inflate.unused_data)
        if record := b"".join(parts):
            yield start, at - start, record


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(END)
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    block = rest[:int(fields["content-length"])]
    http, _, payload = block.partition(END)
    own, other = (re.search(r"(\d+)>$", fields.get(k, "")) for k in ("warc-record-id", "warc-refers-to"))
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    length = int(re.search(rb"\r\nContent-Length: *(\d+)", http, re.I)[1])
    if fields["warc-type"] == "response":
        length, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} has digest {found}, not {digest}")
    return (own and int(own[1]), length, digest, fields["warc-type"], other and int(other[1])), payload


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives that ``normalise`` wrote below ``path``.

    Returns ``page_id``, size and digest of the full payload (checked against the
    bytes of responses), ``record_type``, ``refers_to``, where the record lies,
    and with ``payloads`` the payload itself (empty for revisits).  Without records the
    result is empty.
    """
    # Read by the folder above, which is there even if no archive is.
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .where(F.contains("path", F.lit("/offsets=0/"))).select("path", "content"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for offset, length, record in _inflated(content):
                    fields, payload = _parsed(record)
                    rows.append((*fields, name, offset, length, payload if payloads else None))
                    size += len(payload) if payloads else 100
                    if size > 4 << 20:
                        yield _typed(rows, columns)
                        rows, size = [], 0
                yield _typed(rows, columns)

    found = files.mapInPandas(read, RECORD_SCHEMA)
    return found if payloads else found.drop("payload")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each record below ``path`` lies: its id ``record``, ``archive``, ``offset`` and ``length``."""
    entries = spark.read.option("recursiveFileLookup", True).option("lineSep", "\0").text(path).where(
        F.contains("_metadata.file_path", F.lit("/offsets=1/")))
    archive = F.replace("_metadata.file_path", F.lit("/offsets=1/"), F.lit("/offsets=0/"))
    return entries.select(F.from_json("value", "record string, offset long, length long").alias("entry"),
                          archive.alias("archive")).select("entry.record", "archive", "entry.offset", "entry.length")


def fetch_record(spark: SparkSession, archive: str, offset: int, length: int) -> bytes:
    """One record by its entry in the index, without reading the rest of its archive.

    This is for looking up single pages; it reads in the calling process, from any store that Spark reaches.
    """
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(archive))
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        stream.seek(offset)
        return gzip.decompress(bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length)))
    finally:
        stream.close()


def _typed(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    """Rows as a frame whose ids stay exact beside nulls."""
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
