"""Write pages to WARC archives, and assemble the transactions of archives again.

A capture is three records: the response (or a revisit, when an equal payload is stored
already), its request, and metadata, both of which name the first by WARC-Concurrent-To.
Reading joins the three by that identifier into one nested row per capture.
"""

from __future__ import annotations

import gzip
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.rows import read, saved
from revlens.session import checkpoint_dir

VERSION = "WARC/1.1"
END = "\r\n"
MIN_REVISIT_BYTES = 0
RECORDS_PER_FILE = 30_000       # bounds what one reading task holds
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "id string, type string, concurrent_to string, refers_to string, target string, digest string, payload binary"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as upper-case base32: four groups of 40 bits, eight digits each."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column]], content_type: str, block: Column) -> Column:
    """Text of one record without its closing blank lines. Headers that are null are left out."""
    lines = [F.lit(f"{VERSION}{END}WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id),
             *(F.concat(F.lit(f"{name}: "), value) for name, value in headers),
             F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    return F.concat(F.concat_ws(END, *lines), F.lit(END * 2), block)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write every page as a capture to gzipped archives in the new folder `path`.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the largest id
    is stored and the others revisit it. Null payloads are empty. Pages that repeat an id are
    captures of their own. The folder's files are complete or absent, whatever task fails.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]+", "").alias("url"),
                        payload.alias("payload"), base32_sha1(payload.cast("binary")).alias("digest"))
    size = F.octet_length("payload")
    stored = rows.filter(size >= min_revisit_bytes).groupBy("digest").agg(F.max("page").alias("first"))

    def name(kind: str, page: Column, digest: Column, url: Column) -> Column:
        """A record id that follows from the page, so that a task run again writes the same."""
        h = F.md5(F.concat_ws("\n", F.lit(kind), page.cast("string"), digest, url))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))

    rows = rows.join(stored, "digest", "left")
    # the url is left out of the main record's id: revisits know only the page they refer to
    own = name("capture", F.col("page"), F.col("digest"), F.lit(""))
    there = name("capture", F.col("first"), F.col("digest"), F.lit(""))
    again = (size >= min_revisit_bytes) & (F.col("page") != F.col("first"))
    target = [("WARC-Target-URI", F.nullif("url", F.lit(""))), ("WARC-Date", F.lit(date))]
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    http = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END * 2}")
    response = _record("response", own, [*target, digest], "application/http; msgtype=response", F.concat(http, "payload"))
    revisit = _record("revisit", own, [*target, digest, ("WARC-Refers-To", there), ("WARC-Profile", F.lit(PROFILE))],
                      "application/http; msgtype=response", http)
    with_own = [*target, ("WARC-Concurrent-To", own)]
    request = _record("request", name("request", F.col("page"), F.col("digest"), F.col("url")), with_own, "application/http; msgtype=request",
                      F.concat(F.lit("GET "), "url", F.lit(f" HTTP/1.1{END * 2}")))
    about = _record("metadata", name("metadata", F.col("page"), F.col("digest"), F.col("url")), with_own, "application/warc-fields",
                    F.concat_ws("", F.lit("page: "), F.col("page").cast("string"), F.lit(END)))
    records = rows.select(F.explode(F.array(F.when(again, revisit).otherwise(response), request, about)).alias("value"))
    records.write.option("lineSep", END * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _parse(content: bytes):
    """The records of one archive, by their lengths: payloads may hold anything."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = content.find(b"WARC/")
    while at >= 0:
        body = content.index(b"\r\n\r\n", at) + 4
        lines = content[at:body].decode("utf-8", "replace").split("\r\n")[1:]
        head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}
        end = body + int(head["content-length"])
        block = content[body:end]
        if "application/http" in head.get("content-type", ""):
            block = block.partition(b"\r\n\r\n")[2]
        yield (head.get("warc-record-id"), head.get("warc-type"), head.get("warc-concurrent-to"), head.get("warc-refers-to"),
               head.get("warc-target-uri"), head.get("warc-payload-digest"), block)
        at = content.find(b"WARC/", end)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives (plain or gzipped) in a folder."""
    names = [c.split()[0] for c in RECORD.split(", ")]
    types = [pa.binary() if n == "payload" else pa.string() for n in names]

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for r in _parse(content.as_py()):
                    rows.append(r)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: `capture` (the response or revisit), `request` and `metadata`.

    The parts are structs of the record's columns, null where an archive lacks that record.
    Of several records of one kind for a capture, the smallest id counts.
    """
    whole = F.struct(*records.columns)

    def beside(kind: str) -> DataFrame:
        return (records.filter(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("id"))
                .agg(F.min_by(whole, "id").alias(kind)))

    main = records.filter(F.col("type").isin("response", "revisit")).select("id", whole.alias("capture"))
    return main.join(beside("request"), "id", "left").join(beside("metadata"), "id", "left").drop("id")


def captures_of(spark: SparkSession, path: str) -> DataFrame:
    """Every capture of the archives written above: page_id, payload_bytes, payload_digest,
    record_type and refers_to. Revisits take size and digest from the response they refer to."""
    records = saved(read_records(spark, path).select(
        "id", "type", "concurrent_to", "refers_to", "target", F.octet_length("payload").cast("long").alias("bytes"),
        base32_sha1(F.col("payload")).alias("sha1"), F.when(F.col("type") == "metadata", F.col("payload").cast("string")).alias("fields")))
    page = F.nullif(F.regexp_extract("metadata.fields", r"page: (-?[0-9]+)", 1), F.lit("")).cast("long")
    found = saved(assemble(records).select(page.alias("page_id"), "capture.*"))
    responses = found.filter(F.col("type") == "response").dropDuplicates(["id"]).select(
        F.col("id").alias("refers_to"), F.col("page_id").alias("first"), F.col("bytes").alias("full"), F.col("sha1").alias("full_sha1"))
    revisits = found.filter(F.col("type") == "revisit").join(responses, "refers_to", "left")
    alone = found.filter(F.col("type") == "response").withColumns({
        "first": F.lit(None).cast("long"), "full": F.lit(None).cast("long"), "full_sha1": F.lit(None).cast("string")})
    return alone.unionByName(revisits).select(
        "page_id", F.coalesce("full", "bytes").alias("payload_bytes"), F.coalesce("full_sha1", "sha1").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("first").alias("refers_to"), F.col("target").alias("url"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all crawled pages in the shared folder and list the captures found there."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    write_archives(read(spark, folder, "pages"), path)
    return captures_of(spark, path)
