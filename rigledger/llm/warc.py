"""Writes web pages as WARC archives in which repeated payloads are revisit records, and reads them back."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.llm.checkpoints import written

REVISIT_BYTES = 1000
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame, at_least: int = REVISIT_BYTES) -> DataFrame:
    """(page_id, digest, refers_to) of each payload that a page with a larger id also has.

    A page_id can have several payloads, of which only some are revisits.  Pages without an id refer
    to others, but none refers to them.  Only ids, digests and lengths are shuffled.  Payloads under
    `at_least` bytes never count as revisits.
    """
    payload = F.coalesce("html", F.lit(""))
    headers = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("n")).filter(F.col("n") >= at_least)
    originals = headers.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    originals = written(originals.filter("n > 1 and refers_to is not null").select("digest", "refers_to"), "original-responses")
    revisits = headers.join(originals, "digest").filter("not page_id <=> refers_to")
    return written(revisits.select("page_id", "digest", "refers_to").distinct(), "revisits")


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes one record for each row of `pages` (page_id, url, html) into gzipped WARC files under `path`.

    A response holds the HTTP header and the payload, a revisit the header alone, with the length
    that its payload had.  Null html is an empty payload; a null url gives no target; a null page_id
    gives a record named by a random UUID.  Repeated rows give repeated records.  The files are Spark text output, so a lost executor's are written anew.
    """
    payload, revisit = F.coalesce("html", F.lit("")), F.col("refers_to").isNotNull()
    revisits = resolve_revisits(pages).toDF("revisit_id", "revisit_digest", "refers_to")
    pages = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest")).join(
        revisits, F.expr("page_id <=> revisit_id and digest = revisit_digest"), "left")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    name = lambda column: F.concat(F.lit(f"<{_ID}"), F.col(column).cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.octet_length(payload).cast("string")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", F.coalesce(name("page_id"), F.expr("concat('<urn:uuid:', uuid(), '>')"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", name("refers_to")), line("WARC-Profile", F.lit(_PROFILE)))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)
    pages.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return {key.strip().lower(): value.strip() for key, _, value in (x.decode().partition(":") for x in lines)}


def records(archive: bytes) -> Iterator[dict]:
    """The records of a gzipped archive, one at a time; a revisit has no payload but tells its length and digest.

    Anything but records up to the end of the file is an error.
    """
    with gzip.open(io.BytesIO(archive)) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no record but {line[:40]!r}")
            fields = _fields(stream)
            block = io.BytesIO(stream.read(int(fields["content-length"])))
            block.readline()
            length = int(_fields(block)["content-length"])
            payload = block.read() if fields["warc-type"] == "response" else None
            if payload is not None and (len(payload), hashlib.sha1(payload).hexdigest()) != (length, fields["warc-payload-digest"][5:]):
                raise ValueError(f"damaged record {fields['warc-record-id']}")
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"no end after record {fields['warc-record-id']}")
            name, refers_to = fields["warc-record-id"][1:-1], fields.get("warc-refers-to")
            yield {"page_id": int(name[len(_ID) :]) if name.startswith(_ID) else None, "url": fields.get("warc-target-uri"),
                   "payload_bytes": length, "payload_digest": fields["warc-payload-digest"][5:], "record_type": fields["warc-type"],
                   "refers_to": refers_to and int(refers_to[len(_ID) + 1 : -1]), "payload": payload}


def read_archives(spark, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the archives under `path`, in the fields of `records`; without `payloads` that column is null."""
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for row in records(archive.as_py()):
                    rows.append(row if payloads else row | {"payload": None})
                    held += 500 + len(rows[-1]["payload"] or b"")
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
