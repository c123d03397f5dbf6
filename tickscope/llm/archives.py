"""Web archives (WARC 1.1): writing captured pages, and reading captures back as nested rows.

An archive holds several records for one capture: the request, the response and
metadata about both. They may lie anywhere in the archives and belong together by the
identifiers in their ``WARC-Concurrent-To`` headers. ``read_captures`` joins them on these
identifiers and gives one row per response or revisit, whichever record names the other;
a record may also name its capture through one other record, as metadata about a request does.

``write_archives`` stores a payload that several captures share once: the capture with the
greatest id keeps it as a *response*, the others become *revisit* records that refer to it.
Captures with NULL ids always keep theirs. NULL pages are empty ones, NULL URLs are left out,
and white space in URLs is percent-encoded. Captures that share an id are read back as that many rows.

Records travel through Spark as text and are written by its text sink, one file per
partition. Archives are read as streams, record by record, gzip files included, so memory
holds one record and a small batch, whatever the size of the file. Only headers are joined; payloads are
read again and join last, if asked for.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.session import checkpoint_root, new_work_dir

CRLF = "\r\n"
CAPTURES = ("response", "revisit", "resource")
BATCH_BYTES = 8 << 20

RECORDS = pa.schema([
    ("record_type", pa.string()), ("record_id", pa.string()), ("url", pa.string()), ("archived_at", pa.string()),
    ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("intact", pa.bool_()), ("fields", pa.string()), ("payload", pa.binary())])
RECORDS_DDL = ("record_type string, record_id string, url string, archived_at string, concurrent_to array<string>, "
               "refers_to string, payload_bytes long, payload_digest string, intact boolean, fields string, payload binary")


# -- writing ------------------------------------------------------------------

def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32: five hexadecimal digits make four of base 32."""
    digest = F.sha1(payload)
    quads = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, headers: list[Column], content_type: str, block: Column, date: str) -> Column:
    """One record up to its block; the sink adds the two line ends that close it. NULL headers are left out."""
    return F.concat_ws(
        CRLF, F.lit(f"WARC/1.1{CRLF}WARC-Type: {kind}{CRLF}WARC-Date: {date}"),
        F.concat(F.lit("WARC-Record-ID: "), record_id), *headers, F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(CRLF)), block)


def find_revisits(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Captures (id, digest) whose payload a capture with a greater id, the ``owner``, also has."""
    digests = captures.where(F.octet_length("payload") >= least_bytes).select("id", base32_sha1(F.col("payload")).alias("digest"))
    owners = (digests.groupBy("digest").agg(F.max("id").alias("owner"), F.min("id").alias("least"))
              .where("least < owner").select("digest", "owner"))
    return digests.join(owners, "digest").where("id < owner").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, compression: str = "none",
                   archived_at: dt.datetime | None = None) -> None:
    """Archive ``pages`` (page_id, url, html) as request, response or revisit, and metadata records.

    Equal payloads under ``least_bytes`` are stored every time. ``compression`` is that of
    Spark's text files; plain files suit every reader.
    """
    date = (archived_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = pages.select(F.col("page_id").cast("long").alias("id"), "url", F.coalesce("html", F.lit("")).alias("payload"))
    # written first, so that Spark knows their size when it plans the join with the pages
    found = os.path.join(new_work_dir(pages.sparkSession, "revisits"), "revisits")
    find_revisits(captures, least_bytes).write.parquet(found)
    revisits = pages.sparkSession.read.parquet(found)
    rows = captures.withColumn("digest", base32_sha1(F.col("payload"))).join(revisits, ["id", "digest"], "left")

    def name(number: str, part: str = "") -> Column:
        return F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(number).cast("string"), F.lit("none")), F.lit(f"{part}>"))

    def header(label: str, value: Column) -> Column:
        return F.concat(F.lit(f"{label}: "), value)

    url = F.col("url").cast("string")
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    target, belongs = header("WARC-Target-URI", url), header("WARC-Concurrent-To", name("id"))
    digest = header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(CRLF * 2))
    response = _record("response", name("id"), [target, digest], "application/http; msgtype=response",
                       F.concat(http, "payload"), date)
    revisit = _record("revisit", name("id"), [
        target, digest, header("WARC-Refers-To", name("owner")),
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")],
        "application/http; msgtype=response", http, date)
    request = _record("request", name("id", ":request"), [target, belongs], "application/http; msgtype=request",
                      F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(f" HTTP/1.1{CRLF * 2}")), date)
    about = _record("metadata", name("id", ":metadata"), [target, belongs], "application/warc-fields",
                    F.concat(F.lit("charsetForLinkExtraction: utf-8"), F.lit(CRLF)), date)
    records = F.array(request, F.when(F.col("owner").isNull(), response).otherwise(revisit), about)
    rows.select(F.explode(records).alias("value")).write.option("lineSep", CRLF * 2).option(
        "compression", compression).text(folder)


# -- reading ------------------------------------------------------------------

def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Headers (lower-case names, all values) and block of every record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        headers: dict[str, list[str]] = {}
        values: list[str] = []
        while (line := stream.readline().rstrip(b"\r\n")):
            text = line.decode("utf-8", "replace")
            if text[0] in " \t" and values:
                values[-1] = f"{values[-1]} {text.strip()}".strip()
                continue
            label, _, value = text.partition(":")
            values = headers.setdefault(label.strip().lower(), [])
            values.append(value.strip())
        length = int(headers["content-length"][0])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {headers.get('warc-record-id')} ends after {len(block)} of {length} bytes")
        yield headers, block


def _row(headers: dict[str, list[str]], block: bytes, payloads: bool) -> tuple:
    """One row of ``RECORDS``. A revisit's payload size comes from the HTTP headers it keeps."""
    def first(name: str) -> str | None:
        return headers.get(name, [None])[0]

    kind, stated = first("warc-type"), (first("warc-payload-digest") or "").rpartition(":")[2] or None
    size = digest = intact = fields = payload = None
    if kind in CAPTURES:
        http, payload = b"", block
        if (first("content-type") or "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
        if kind == "revisit":
            lengths = [h.partition(b":")[2] for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:")]
            size, digest, payload = int(lengths[0]) if lengths else None, stated, None
        else:
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            intact = stated in (None, digest)
    else:
        fields = block.decode("utf-8", "replace")
    return (kind, first("warc-record-id"), first("warc-target-uri"), first("warc-date"),
            headers.get("warc-concurrent-to", []), first("warc-refers-to"), size, digest, intact, fields,
            payload if payloads else None)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``; ``intact`` tells whether a payload has its stated digest."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                system, path = fs.FileSystem.from_uri(uri)
                rows, held = [], 0
                with io.BufferedReader(system.open_input_stream(path), 1 << 20) as stream:
                    for headers, block in parse_records(stream):
                        rows.append(_row(headers, block, payloads))
                        held += len(block) if payloads else 500
                        if held > BATCH_BYTES:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    return files.mapInArrow(parse, RECORDS_DDL)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORDS)], schema=RECORDS)


def read_captures(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per capture: its own record's columns, ``request`` (text) and ``metadata`` (array of texts).

    Without ``payloads`` the archives are read once. Records that name no capture are left out.
    """
    checkpoint_root(spark)
    records = read_records(spark, folder, payloads=False).drop("payload").checkpoint()
    is_capture = F.col("record_type").isin(*CAPTURES)
    named = records.select("record_id", is_capture.alias("capture"), F.explode("concurrent_to").alias("other"))
    links = named.select(F.when(F.col("capture"), F.col("other")).otherwise(F.col("record_id")).alias("member"),
                         F.when(F.col("capture"), F.col("record_id")).otherwise(F.col("other")).alias("target")).distinct()
    onward = links.select(F.col("member").alias("target"), F.col("target").alias("onward"))
    members = links.join(onward, "target", "left").select(
        F.col("member").alias("record_id"), F.coalesce("onward", "target").alias("capture_id")).distinct()
    others = records.where(~is_capture).select("record_id", "record_type", "fields").join(members, "record_id")

    def of(kind: str) -> Column:
        return F.when(F.col("record_type") == kind, F.col("fields"))

    gathered = others.groupBy(F.col("capture_id").alias("record_id")).agg(
        F.min(of("request")).alias("request"), F.sort_array(F.collect_list(of("metadata"))).alias("metadata"))
    captures = records.where(is_capture).drop("fields", "concurrent_to").join(gathered, "record_id", "left")
    if payloads:
        held = read_records(spark, folder).where(is_capture).select("record_id", "payload_digest", "payload")
        captures = captures.join(held.dropDuplicates(["record_id", "payload_digest"]), ["record_id", "payload_digest"], "left")
    return captures
