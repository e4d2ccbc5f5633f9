"""Converts legacy ARC archives to WARC records, writes them as WARC files and reads such files.

An ARC file starts with a version block whose last line names the fields of every record's header line;
each record then has that many fields and the length it declares. The converter follows both, and makes
up what WARC asks for and ARC lacks: record identifiers, ISO timestamps, record types and digests.
"""

from __future__ import annotations

import gzip
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.common import arrow_types, staged

END = "\r\n\r\n"
_GZIP = b"\x1f\x8b"


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header lines with their closing empty line, and the payload; no header where there is none."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    gaps = [(at, len(gap)) for gap in (b"\r\n\r\n", b"\n\n") if (at := block.find(gap)) >= 0]
    if not gaps:
        return block, b""
    at, size = min(gaps)
    return block[: at + size], block[at + size :]


def parse_arc(content: bytes) -> Iterator[dict]:
    """The records of one ARC file, plain or gzipped, with their header fields by name.

    Header lines are split from the right, as only the URL, their first field, may hold spaces. Record
    bodies are cut by declared length, so text inside them is never taken for a header.
    """
    if content.startswith(_GZIP):
        content = gzip.decompress(content)
    at = content.find(b"\n") + 1
    first = content[: at - 1].decode("utf-8", "replace").split(" ")
    if not first[0].startswith("filedesc://"):
        raise ValueError("not an ARC file: no filedesc line")
    about = content[at : at + int(first[-1])].decode("utf-8", "replace").splitlines()
    fields = [f.strip().lower() for f in about[1].strip().split(" ")]
    at += int(first[-1])
    while at < len(content):
        if content[at : at + 1] in b"\r\n":  # records end with a line break
            at += 1
            continue
        end = content.index(b"\n", at)
        values = content[at:end].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
        record = dict(zip(fields, values))
        size = int(record["archive-length"])
        yield record | {"offset": at, "block": content[end + 1 : end + 1 + size]}
        at = end + 1 + size


def read_arc(files: DataFrame, bodies: bool = True) -> DataFrame:
    """Records of ARC files given as ``path`` and ``content``, as Spark's ``binaryFile`` source returns them.

    Returns ``record_id`` (made from path and offset, so the same on every run), ``url``, ``ip``, ``time``
    (ISO 8601), ``media_type``, ``http`` (header text), ``payload_bytes``, ``payload_digest`` and, with
    ``bodies``, ``payload``.
    """
    schema = "record_id string, url string, ip string, time string, media_type string, http binary, payload_bytes bigint, payload_digest string"
    schema += ", payload binary" * bodies
    types = arrow_types(schema)

    def rows(path: str, content: bytes) -> Iterator[tuple]:
        for r in parse_arc(content):
            http, payload = _split_http(r["block"])
            d = r["archive-date"].ljust(14, "0")
            time = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
            record_id = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{r["offset"]}')}"
            row = (record_id, r["url"], r.get("ip-address"), time, r.get("content-type"), http, len(payload), _digest(payload))
            yield (*row, payload) if bodies else row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                found = list(zip(*rows(path.as_py(), content.as_py())))
                if found:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found, types.values())), list(types))

    return files.select("path", "content").mapInArrow(run, schema)


def convert_arc(files: DataFrame, sequence: Column, min_revisit_bytes: int = 0) -> DataFrame:
    """WARC records of ARC files as text: one column ``value``, ready for :func:`write_warc`.

    ``sequence`` numbers the records; it may use the columns of :func:`read_arc` but for ``payload``. Of
    records whose equal payloads have at least ``min_revisit_bytes`` bytes, the one with the largest number
    is a response; the others become revisits of it, without payload. Records without an HTTP header
    become resources. Records that share the largest number are responses, each, and so is a record whose
    number is NULL. Paths must be unique. Payloads take part in a shuffle only where the table of
    revisits is too large to be sent to every task.
    """
    spark = files.sparkSession
    heads = staged(spark, read_arc(files, bodies=False).select("record_id", "payload_digest", "payload_bytes", sequence.alias("number")), "arc-heads")
    newest = heads.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest").agg(F.max("number").alias("original"), F.count(F.lit(1)).alias("n"))
    newest = staged(spark, newest.where("n > 1").drop("n"), "arc-originals")
    revisits = staged(spark, heads.join(newest, "payload_digest").where("number <> original").select("record_id", "original"), "arc-revisits")

    r = read_arc(files).withColumn("number", sequence).join(revisits, "record_id", "left")
    line = lambda name, value: F.coalesce(F.concat(F.lit(name + ": "), F.regexp_replace(value.cast("string"), "[\r\n]+", " "), F.lit("\r\n")), F.lit(""))
    revisit = F.col("original").isNotNull()
    is_http = F.length("http") > 0
    body = F.concat(F.col("http").cast("string"), F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")))
    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(is_http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("time")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        line("X-Number", F.col("number")),
        line("X-Payload-Length", F.col("payload_bytes")),
        line("X-Refers-To-Number", F.col("original")),
        line("Content-Type", F.when(is_http, "application/http; msgtype=response").otherwise(F.col("media_type"))),
        line("Content-Length", F.octet_length(body)),
        F.lit("\r\n"),
    )
    return r.select(F.concat(head, body).alias("value"))


def write_warc(records: DataFrame, folder: str, records_per_file: int = 1000, compression: str = "gzip") -> None:
    """Writes WARC records to a new folder, each followed by two line breaks. A file has at most ``records_per_file``."""
    records.write.option("lineSep", END).option("compression", compression).option("maxRecordsPerFile", records_per_file).text(folder)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of one WARC file, plain or gzipped: header fields in small letters, and the block."""
    if content.startswith(_GZIP):
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if not re.fullmatch(r"WARC/\d\.\d", lines[0]):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v.strip() for k, v in (x.split(":", 1) for x in lines[1:])}
        size = int(fields["content-length"])
        yield fields, content[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the WARC files in a folder, their payloads measured again.

    ``number``, ``record_type``, ``record_id``, ``url``, ``time``, ``payload_bytes``, ``payload_digest``,
    ``refers_to`` (number of the response that a revisit repeats). A revisit has no payload of its own; its
    length and digest are those it declares. A payload that does not match its digest is an error.
    """
    schema = "number bigint, record_type string, record_id string, url string, time string, payload_bytes bigint, payload_digest string, refers_to bigint"
    types = arrow_types(schema)

    def rows(content: bytes) -> Iterator[tuple]:
        for f, block in parse_warc(content):
            digest, size = f["warc-payload-digest"].removeprefix("sha1:"), int(f["x-payload-length"])
            number, other = f.get("x-number"), f.get("x-refers-to-number")
            if f["warc-type"] != "revisit":
                payload = _split_http(block)[1] if f["warc-type"] == "response" else block
                if (_digest(payload), len(payload)) != (digest, size):
                    raise ValueError(f"record {f['warc-record-id']} is damaged")
            yield number and int(number), f["warc-type"], f["warc-record-id"].strip("<>"), f.get("warc-target-uri"), f["warc-date"], size, digest, other and int(other)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                found = list(zip(*rows(content.as_py())))
                if found:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found, types.values())), list(types))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(run, schema)
