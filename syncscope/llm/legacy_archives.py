"""Convert legacy ARC web archives to WARC, with each payload stored once.

An ARC file starts with a version block whose header names the fields of all later record
headers: five in version 1, ten in version 2. A record is its header line, as many bytes as
that line declares, and a line feed. Records are cut by declared length, so a payload may
hold anything.

Each record becomes a WARC record with an identifier derived from its address, date and
page number, an ISO timestamp, and the SHA-1 of its payload. Of records with equal payloads
of at least ``revisit_bytes`` bytes, the one with the smallest page number is the response;
the others become revisit records, which refer to it and store only their HTTP headers.

Archives are written by Spark as gzip files, on any storage that it can write to, and read as
whole files. Keep files well under 2 GB; one task reads one.

Odd input: empty payloads count like others. Records that aren't HTTP, or carry no page
number, have a null page_id; they are responses, unless a numbered page has their payload.
Equal records with equal page numbers are all responses. A cut-off file fails with an error
that names it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_HEADER = "X-Page-Id"
RECORD = "page_id long, url string, date string, head binary, payload binary, digest string, record_id string"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8_000_000


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_exactly(stream, size: int, path: str) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ValueError(f"{path}: a record declares {size} bytes but {len(data)} are left")
    return data


def http_field(head: bytes, name: str) -> str | None:
    """The value of an HTTP header field."""
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def arc_records(stream, path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, body) of every record after the version block."""
    fields: list[str] = []
    while line := stream.readline():
        values = line.decode("utf-8", "replace").split()
        if not values:
            continue
        body = read_exactly(stream, int(values[-1]), path)
        if values[0].startswith("filedesc:"):
            fields = body.decode("ascii", "replace").splitlines()[1].split()
            continue
        if len(values) != len(fields):
            raise ValueError(f"{path}: a record header has {len(values)} fields, its version has {len(fields)}")
        yield dict(zip(fields, values)), body


def converted(fields: dict[str, str], body: bytes) -> tuple:
    """A record's values for RECORD."""
    head, payload = b"", body
    if body.startswith(b"HTTP/"):
        head, _, payload = body.partition(b"\r\n\r\n")
    page = http_field(head, PAGE_HEADER)
    d = fields["Archive-date"].ljust(14, "0")
    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
    digest = payload_digest(payload)
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{fields['URL']} {date} {page} {digest}")
    return int(page) if page else None, fields["URL"], date, head, payload, digest, f"<urn:uuid:{name}>"


def parsed_files(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    """Rows that ``parse(stream, path)`` yields for every gzip file under ``path``."""
    names = [field.split()[0] for field in schema.split(",")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(n, types[field.split()[1]]) for n, field in zip(names, schema.split(","))])

    def run(batches):
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, held = [], 0
                for row in parse(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))), name):
                    rows.append(row)
                    held += sum(len(v) for v in row if isinstance(v, bytes)) + 200
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files under ``path``, with what their WARC records need."""
    return parsed_files(spark, path, lambda stream, name: (converted(*r) for r in arc_records(stream, name)), RECORD)


def write_warc(records: DataFrame, path: str, revisit_bytes: int = 0) -> None:
    """Write ``records`` (see RECORD) as WARC files, each equal payload once."""
    large = F.length("payload") >= revisit_bytes
    firsts = (records.where(large).groupBy("digest")
                     .agg(F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "record_id", "url", "date"))).alias("first")))
    marked = records.join(firsts, "digest", "left")
    revisit = F.coalesce(large & ~F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("first").isNotNull(), F.lit(False))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    breaks = F.lit("\r\n\r\n")
    block = F.when(F.length("head") == 0, F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))) \
             .otherwise(F.concat("head", breaks.cast("binary"), F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))))
    kind = F.when(revisit, "revisit").when(F.length("head") == 0, "resource").otherwise("response")
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)), line("WARC-Refers-To", F.col("first.record_id")),
                                 line("WARC-Refers-To-Target-URI", F.col("first.url")),
                                 line("WARC-Refers-To-Date", F.col("first.date")))).otherwise(""),
        line("Content-Type", F.when(F.length("head") > 0, "application/http; msgtype=response").otherwise("application/octet-stream")),
        line("Content-Length", F.length("block").cast("string")), F.lit("\r\n"))
    # The text writer ends every row with the line feed that also ends a WARC record.
    record = F.concat(header.cast("binary"), "block", F.lit("\r\n\r").cast("binary")).cast("string")
    marked.withColumn("block", block).select(record.alias("value")).write.option("compression", "gzip").text(path)


def warc_records(stream, path: str) -> Iterator[tuple]:
    """(page_id, payload_bytes, digest, type, record_id, refers_to) of every record."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            fields[name.decode()] = value.strip().decode("utf-8", "replace")
        block = read_exactly(stream, int(fields["Content-Length"]), path)
        head, _, payload = block.partition(b"\r\n\r\n") if fields["Content-Type"].startswith("application/http") else (b"", b"", block)
        page, size = http_field(head, PAGE_HEADER), len(payload)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "revisit":
            size = int(http_field(head, "Content-Length") or 0)
        elif payload_digest(payload) != digest:
            raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} differs from its digest")
        yield int(page) if page else None, size, digest, fields["WARC-Type"], fields["WARC-Record-ID"], fields.get("WARC-Refers-To")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """What the WARC files under ``path`` say of every record; payloads are checked, not returned."""
    return parsed_files(spark, path, warc_records, "page_id long, payload_bytes long, payload_digest string, "
                                                   "record_type string, record_id string, refers_to_record string")


def with_referred_pages(records: DataFrame) -> DataFrame:
    """``records`` of read_warc with refers_to: the page_id of the response that a revisit refers to."""
    pages = records.where("record_type != 'revisit'").select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to")) \
                   .dropDuplicates(["refers_to_record"])
    return records.join(pages, "refers_to_record", "left") \
                  .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
