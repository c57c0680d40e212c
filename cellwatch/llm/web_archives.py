"""Conversion of legacy ARC archives to WARC, and reading of both."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 5000
END = "\r\n\r\n"

# Fields of an ARC record line, by the version that the archive's first record declares.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "result", "checksum", "location", "offset", "filename", "length"],
}


def _opened(content: bytes) -> BinaryIO:
    """The archive as a stream, unpacked as it is read if it is made of gzip members."""
    if content[:2] != b"\x1f\x8b":
        return io.BytesIO(content)

    class Members(io.RawIOBase):
        def __init__(self) -> None:
            self.left, self.unzip = content, zlib.decompressobj(31)

        def readable(self) -> bool:
            return True

        def readinto(self, buffer: memoryview) -> int:
            while True:
                data = self.unzip.decompress(self.left, len(buffer))
                self.left = self.unzip.unconsumed_tail
                if data:
                    buffer[:len(data)] = data
                    return len(data)
                if self.unzip.eof and self.unzip.unused_data.strip(b"\0"):
                    self.left, self.unzip = self.unzip.unused_data, zlib.decompressobj(31)
                elif not self.left:
                    return 0

    return io.BufferedReader(Members(), 1 << 20)


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """(fields, content, cut short) of each record of an ARC archive, its description first.

    The description names the version, and so the fields of
    every record line.  Content is taken by its declared length only; it may
    hold anything, also lines that look like a record's.
    """
    stream = _opened(content)
    fields = ARC_FIELDS[b"1"]
    first = True
    while line := stream.readline():
        if not line.strip():
            continue
        names = fields
        if first:
            names = ARC_FIELDS[b"2"] if line.count(b" ") >= 9 else fields
        values = line.rstrip(b"\r\n").rsplit(b" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"not an ARC record line: {line[:200]!r}")
        body = stream.read(int(values[-1]))
        if first:
            version = body.split(b" ", 1)[0]
            if not values[0].startswith(b"filedesc:") or version not in ARC_FIELDS:
                raise ValueError(f"not the start of an ARC archive: {line[:200]!r}")
            fields, first = ARC_FIELDS[version], False
        yield dict(zip(names, (v.decode("utf-8", "replace") for v in values))), body, len(body) < int(values[-1])


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers by lower-case name, block) of each record of a WARC archive."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _http_parts(block: bytes, http: bool) -> tuple[bytes, bytes]:
    """A block's HTTP header, with the blank line that ends it, and its payload."""
    if not http:
        return b"", block
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _parsed(files: DataFrame, schema: str, rows_of) -> DataFrame:
    """``rows_of`` each archive, handed on some megabytes at a time."""
    names = [part.split()[0] for part in schema.split(", ")]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for row in rows_of(path.as_py(), content.as_py()):
                    rows.append(row)
                    size += len(row[-1])
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names).cast(target)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names).cast(target)

    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}
    target = pa.schema([(part.split()[0], kinds[part.split()[1]]) for part in schema.split(", ")])
    return files.mapInArrow(parsed, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the ARC archives under ``path``, their descriptions left out.

    Columns: ``file``, ``place`` in it, ``url``, ``ip``, ``date`` (14 digits),
    ``mime``, ``truncated``, ``http_header`` (empty if the record holds no HTTP
    response) and ``payload``.
    """
    def rows(file: str, content: bytes) -> Iterator[tuple]:
        for place, (fields, body, cut) in enumerate(arc_records(content)):
            if place:
                yield (file, place, fields["url"], fields["ip"], fields["date"], fields["mime"], cut,
                       *_http_parts(body, body.startswith(b"HTTP/")))

    return _parsed(_files(spark, path), "file string, place long, url string, ip string, date string, mime string, "
                                        "truncated boolean, http_header binary, payload binary", rows)


def _uuid(*parts: Column) -> Column:
    """A record identifier that depends on the parts only, in the form of a version-8 UUID."""
    digest = F.sha2(F.concat_ws("\n", *parts), 256)
    cut = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), cut[0], F.lit("-"), cut[1], F.lit("-8"), cut[2], F.lit("-8"), cut[3],
                    F.lit("-"), cut[4], F.lit(">"))


def as_warc(records: DataFrame, order: str, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """One row ``record`` (text of a WARC/1.1 record, without its closing blank lines) per ARC record.

    Identifiers come from file and place, so a repeated conversion gives the
    same ones.  Dates of 14 digits become ISO 8601; others are left out with a
    date of 1970.  HTTP responses become ``response``, anything else
    ``resource``.  Of responses with one payload of at least ``least_bytes``
    bytes, that with the smallest ``order`` (an SQL expression over the columns
    of ``read_arc``), then file and place, keeps it and the others become ``revisit`` records that refer to it.
    """
    known = records.select(
        "file", "place", "url", "ip", "date", "mime", "truncated", "http_header", "payload", F.expr(order).alias("order"),
        _uuid(F.col("file"), F.col("place").cast("string")).alias("id"), F.sha2("payload", 256).alias("digest"),
        ((F.octet_length("http_header") > 0) & (F.octet_length("payload") >= least_bytes)).alias("long"))
    first = F.min(F.struct("order", "file", "place", "id", "url", "date")).alias("first")
    shared = (known.where("long").groupBy("digest").agg(first, F.count("*").alias("copies")).where("copies > 1")
              .select("digest", "first", F.lit(True).alias("long")))
    joined = known.join(shared, ["digest", "long"], "left")
    revisit = F.col("first").isNotNull() & (F.col("first.id") != F.col("id"))

    def date(raw: Column) -> Column:
        iso = F.regexp_replace(raw, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
        return F.when(iso != raw, iso).otherwise("1970-01-01T00:00:00Z")

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    http = F.octet_length("http_header") > 0
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("id")), line("WARC-Date", date(F.col("date"))),
        line("WARC-Target-URI", F.col("url")),
        F.when(F.col("ip").rlike(r"^[0-9a-fA-F.:]+$") & (F.col("ip") != "0.0.0.0"), line("WARC-IP-Address", F.col("ip")))
        .otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.col("first.id")), line("WARC-Refers-To-Target-URI", F.col("first.url")),
            line("WARC-Refers-To-Date", date(F.col("first.date"))))).otherwise(""),
        F.when(F.col("truncated"), line("WARC-Truncated", F.lit("unspecified"))).otherwise(""),
        line("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    return joined.select(F.concat(head.cast("binary"), block).cast("string").alias("record"))


def write_archives(records: DataFrame, path: str, end: str = END) -> None:
    """Write text rows as gzip archives, each row followed by ``end``.

    Spark's own writer commits each task's files once, so a lost executor
    leaves no half-written archive.
    """
    (records.write.option("compression", "gzip").option("lineSep", end)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record: ``id``, ``type``, ``url``, ``date``, ``refers_to``, ``digest``, ``http_header``, ``payload``."""
    def rows(file: str, content: bytes) -> Iterator[tuple]:
        for headers, block in warc_records(content):
            get = headers.get
            yield (get("warc-record-id"), get("warc-type"), get("warc-target-uri"), get("warc-date"),
                   get("warc-refers-to"), get("warc-payload-digest"),
                   *_http_parts(block, get("content-type", "").startswith("application/http")))

    return _parsed(_files(spark, path), "id string, type string, url string, date string, refers_to string, "
                                        "digest string, http_header binary, payload binary", rows)


def payload_report(records: DataFrame, key: str) -> DataFrame:
    """Per WARC record its ``key``, the size and SHA-256 of its full payload, its type and what it refers to.

    A revisit record has the payload of the record that it refers to.  ``key``
    is an SQL expression over the columns of ``read_warc``.
    """
    read = records.select("id", "type", "refers_to", F.expr(key).alias("key"), F.octet_length("payload").cast("long").alias("bytes"),
                          F.sha2("payload", 256).alias("sha256"))
    full = read.where("type != 'revisit'")
    named = full.select(F.col("id").alias("refers_to"), F.col("key").alias("first"), "bytes", "sha256")
    again = read.where("type = 'revisit'").select("key", "type", "refers_to").join(named, "refers_to", "left")
    columns = ["key", F.col("bytes").alias("payload_bytes"), F.col("sha256").alias("payload_digest"),
               F.col("type").alias("record_type")]
    return again.select(*columns, F.col("first").alias("refers_to")).unionByName(
        full.select(*columns, F.lit(None).cast(read.schema["key"].dataType).alias("refers_to")))
