"""Writing crawled pages as WARC archives and reading archives as one row per capture.

A capture is a request, its response (or a revisit record, when an equal payload is stored
already) and a metadata record. The request and the metadata name the response in
WARC-Concurrent-To; reading joins them again through these identifiers.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.workspace import Workspace

CRLF = "\r\n"
RECORD_END = CRLF * 2

RECORDS = """record_id string, type string, concurrent_to string, refers_to string, target_uri string,
    date string, digest string, payload_bytes long, fields map<string, string>"""


def _identifier(kind: str, page_id: Column, digest: Column) -> Column:
    code = F.md5(F.concat_ws("/", F.lit(kind), page_id.cast("string"), digest))
    parts = [F.substring(code, first, size) for first, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column, content_type: str, headers: dict[str, Column], block: Column) -> Column:
    """A record as text. Headers without a value are left out."""
    named = headers | {"Content-Type": F.lit(content_type), "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value, "[\r\n]", " ")) for name, value in named.items()]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), *lines), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 1000,
                   archive_bytes: int = 16 << 20) -> None:
    """Write `pages` (page_id, url, html) as gzipped WARC files of about `archive_bytes` of payload.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the largest
    page_id is stored as a response and the others as revisits of it. A null html is an
    empty payload; a null url leaves the target out.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    sizes = pages.select("page_id", "digest", F.octet_length("html").alias("bytes"))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    copied = sizes.filter(F.col("bytes") >= min_revisit_bytes).groupBy("digest") \
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).filter("copies > 1")
    revisits = sizes.join(copied, "digest").filter("page_id != original").select("page_id", "original").distinct()
    rows = pages.repartition(-(-total // archive_bytes) or 1, "page_id").join(revisits, "page_id", "left")

    response = _identifier("response", F.col("page_id"), F.col("digest"))
    revisit = F.col("original").isNotNull()
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    status = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    records = [
        _record(F.when(revisit, "revisit").otherwise("response"), "application/http; msgtype=response", {
            "WARC-Record-ID": response, **common,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "WARC-Refers-To": F.when(revisit, _identifier("response", F.col("original"), F.col("digest"))),
        }, F.when(revisit, status).otherwise(F.concat(status, F.col("html")))),
        _record(F.lit("request"), "application/http; msgtype=request", {
            "WARC-Record-ID": _identifier("request", F.col("page_id"), F.col("digest")),
            "WARC-Concurrent-To": response, **common,
        }, F.lit("GET / HTTP/1.1\r\n\r\n")),
        _record(F.lit("metadata"), "application/warc-fields", {
            "WARC-Record-ID": _identifier("metadata", F.col("page_id"), F.col("digest")),
            "WARC-Concurrent-To": response, **common,
        }, F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(CRLF))),
    ]
    rows.select(F.concat_ws(RECORD_END, *records).alias("value")) \
        .write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode(errors="replace").split(CRLF))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and block of each record of an unpacked archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        lines = []
        while (line := archive.readline()).strip():
            lines.append(line)
        headers = _fields(b"".join(lines))
        block = archive.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError("the archive ends within a record")
        yield headers, block


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "type", "concurrent_to", "refers_to", "target_uri", "date", "digest", "payload_bytes", "fields"]
    kinds = [*[pa.string()] * 7, pa.int64(), pa.map_(pa.string(), pa.string())]
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for headers, block in parse_records(gzip.open(io.BytesIO(content.as_buffer()))):
                digest, size, fields = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, None, []
                if headers["warc-type"] == "response":
                    payload = block.partition(b"\r\n\r\n")[2]
                    size, found = len(payload), hashlib.sha1(payload).hexdigest()
                    if digest not in (None, found):
                        raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
                    digest = found
                elif headers["warc-type"] == "metadata":
                    fields = list(_fields(block).items())
                rows.append((headers["warc-record-id"], headers["warc-type"], headers.get("warc-concurrent-to"),
                             headers.get("warc-refers-to"), headers.get("warc-target-uri"), headers["warc-date"], digest, size, fields))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def read_captures(space: Workspace, folder: str) -> DataFrame:
    """One nested row per capture: response, request and metadata.

    `response` has the digest and the size of the full payload, also where it is a revisit;
    `refers_to` is then the metadata of the capture that holds the payload. A capture
    without a request or metadata has null there. Payloads are checked against their digests.
    """
    files = space.spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    records = space.store(files.select("content").mapInArrow(_read_files, RECORDS), "records")

    def of_response(kind: str, *names: str) -> DataFrame:
        record = F.struct("record_id", *names)
        return records.filter(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("record_id")) \
            .agg(F.min_by(record, "record_id").alias(kind))

    responses = records.filter(F.col("type").isin("response", "revisit")).drop("concurrent_to", "fields")
    captures = responses.join(of_response("request", "date"), "record_id", "left") \
        .join(of_response("metadata", "fields"), "record_id", "left")
    payloads = captures.filter("type = 'response'").groupBy(F.col("record_id").alias("refers_to")).agg(
        F.first("payload_bytes").alias("full_bytes"), F.first("metadata").alias("original"))
    # Responses refer to nothing. A key of their own, which no payload has, spreads them over all tasks.
    captures = captures.withColumn("refers_to", F.coalesce("refers_to", F.concat(F.lit("none "), "record_id")))
    return captures.join(payloads, "refers_to", "left").select(
        F.struct("record_id", "type", "target_uri", "date", "digest",
                 F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes")).alias("response"),
        "request", "metadata", F.col("original").alias("refers_to"))
