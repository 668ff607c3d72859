"""Convert legacy ARC web archives to WARC 1.1, and read WARC back.

An ARC file opens with a version block that names the fields of its header
lines (version 1 has five, version 2 ten); each record is such a line and then
as many bytes as the line declares.  Conversion gives each record what WARC
needs and ARC lacks: an identifier derived from its content, an ISO timestamp,
a type, and a SHA-1 payload digest.  Of responses with equal payloads, one
keeps the payload and the others become revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = ("uri string, ip string, archived_at string, content_type string, http_head binary, payload binary, "
           "payload_bytes long, payload_digest string")
WARC_RECORDS = ("record_id string, record_type string, refers_to_id string, uri string, archived_at string, "
                "http_head string, payload binary, payload_bytes long, payload_digest string")
#: One archive file holds at most so many records, so that a task can read a file at once.
RECORDS_PER_FILE = 4000


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head with its blank line, and the payload; a block that is no HTTP message is all payload."""
    if block.startswith(b"HTTP/"):
        head, gap, payload = block.partition(b"\r\n\r\n")
        return head + gap, payload
    return b"", block


def parse_arc(content: bytes) -> Iterator[dict]:
    """The records of one ARC file after its version block; a record cut short by the end of the file is left out."""
    line, _, rest = content.partition(b"\n")
    block = rest[:int(line.rsplit(b" ", 1)[1])]
    names = block.split(b"\n")[1].decode("ascii").split(" ")
    at = len(line) + 1 + len(block)
    while at < len(content):
        end = content.find(b"\n", at)
        if end == at:
            at += 1
            continue
        if end < 0:
            return
        values = content[at:end].decode("utf-8", "replace").rsplit(" ", len(names) - 1)
        if len(values) != len(names):
            raise ValueError(f"ARC header line with {len(values)} of {len(names)} fields at byte {at}")
        fields = dict(zip(names, values))
        stop = end + 1 + int(fields["Archive-length"])
        if stop > len(content):
            return
        yield fields | {"block": content[end + 1:stop]}
        at = stop


def _rows(names: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    fields = [f.split() for f in names.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)],
                                      names=[n for n, _ in fields])


def _read_arc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for r in parse_arc(content.as_py() or b"") if content.as_py() else ():
                head, payload = _split_http(r["block"])
                rows.append((r["URL"], r["IP-address"], r["Archive-date"], r["Content-type"], head, payload,
                             len(payload), digest(payload)))
            yield _rows(RECORDS, rows)


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC files given in the binary column ``content``; null and empty files have none."""
    return archives.select("content").mapInArrow(_read_arc, RECORDS)


def http_field(name: str, head: str | Column = "http_head") -> Column:
    """A field of an HTTP head, null where it is missing."""
    head = F.col(head) if isinstance(head, str) else head
    return F.nullif(F.regexp_extract(head.cast("string"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def to_warc(records: DataFrame, rank: Column) -> DataFrame:
    """``(record_id, record_type, refers_to_id, record)`` with the bytes of one WARC record per ARC record.

    HTTP messages are responses, all else are resources.  Of responses with
    equal payloads, the one with the largest ``rank`` stays a response.  Ties
    go to the larger identifier; equal rows share an identifier.
    """
    day = F.col("archived_at")
    date = F.date_format(F.coalesce(F.try_to_timestamp(day, F.lit("yyyyMMddHHmmss")), F.lit(0).cast("timestamp")),
                         "yyyy-MM-dd'T'HH:mm:ss'Z'")
    m = F.md5(F.concat_ws("\n", "uri", "archived_at", F.md5("http_head"), "payload_digest"))
    uuid = F.concat_ws("-", *[F.substring(m, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    named = records.withColumns({
        "record_id": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")), "rank": rank,
        "http": F.octet_length("http_head") > 0})
    originals = (
        named.where("http").groupBy("payload_digest")
        .agg(F.max_by("record_id", F.struct("rank", "record_id")).alias("original"), F.count("*").alias("n"))
        .where("n > 1").select("payload_digest", "original")
    )
    typed = named.join(originals, "payload_digest", "left").withColumn(
        "record_type", F.when(~F.col("http"), "resource").when(F.col("original") != F.col("record_id"), "revisit")
        .otherwise("response"))
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, F.col("http_head")).otherwise(F.concat("http_head", "payload"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"), F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), date), F.concat(F.lit("WARC-Target-URI: "), "uri"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                  "WARC-Refers-To: "), "original")),
        F.concat(F.lit("Content-Type: "), F.when(F.col("http"), "application/http; msgtype=response").otherwise(
            F.col("content_type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return typed.select("record_id", "record_type", F.when(revisit, F.col("original")).alias("refers_to_id"),
                        F.concat(F.encode(header, "UTF-8"), F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r\n")).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write the column ``record`` to gzipped WARC files; the writer's line end is the last byte of each record."""
    ended = F.substring(F.col("record"), F.lit(1), F.octet_length("record") - 1).cast("string")
    records.select(ended.alias("value")).write.options(
        lineSep="\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def parse_warc(content: bytes) -> Iterator[tuple[dict, bytes]]:
    """Header fields, by lower-case name, and block of each record of a WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        stop = end + 4 + int(fields["content-length"])
        yield fields, content[end + 4:stop]
        at = stop + 4


def _read_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            data = content.as_py()
            rows = []
            for f, block in parse_warc(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                head, payload = _split_http(block)
                revisit = f["warc-type"] == "revisit"
                rows.append((f["warc-record-id"], f["warc-type"], f.get("warc-refers-to"), f.get("warc-target-uri"),
                             f["warc-date"], head.decode("utf-8", "replace"), None if revisit else payload,
                             int(f.get("payload-length", len(payload))),
                             f.get("warc-payload-digest", "").removeprefix("sha1:") or None))
            yield _rows(WARC_RECORDS, rows)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder, plain or gzipped; a revisit has no payload."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read_warc, WARC_RECORDS)
