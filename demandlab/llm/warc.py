"""WARC archives of web pages, written and read as tables of payload chunks.

A payload of more than ``chunk_chars`` characters becomes several records (a first segment
and its continuations), so no reader has to hold it whole: each row of the chunk table is a
record identifier, a chunk number and the chunk's bytes. Digests of chunked payloads are
carried from chunk to chunk; only those chunks are shuffled.

Pages with equal payloads of at least ``least_bytes`` bytes are stored once: the page with the
smallest id is the ``response``, the others are ``revisit`` records that refer to it. A null
page has an empty payload.

Every record starts with the identifier of its archive's description, which is drawn anew for
each archive, so record borders can't be confused with page contents. Each task writes a
compressed file of its own, so reading is spread as writing was.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.plans.storage import has_partitions
from demandlab.session import work_dir

CHUNK_CHARS = 1 << 16
_BORDER = "\r\n\r\n"
_VERSION = "WARC/1.1\r\nWARC-Warcinfo-ID: "
_CHUNKS = ("page_id bigint, chunk int, chunked boolean, record_type string, digest string, "
           "refers_to bigint, full_size bigint, data binary")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hexadecimal: Column) -> Column:
    """A 40-digit hexadecimal digest in upper-case base 32."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, start, size), 16, 32), digits, "0")
             for start, size, digits in ((1, 15, 12), (16, 15, 12), (31, 10, 8))]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _records(pages: DataFrame, least_bytes: int) -> DataFrame:
    """page_id, digest, size and first (the page that keeps the payload) of every page."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", base32(F.sha1(payload)).alias("digest"),
                           F.octet_length(payload).alias("size"))
    first = (digests.where(F.col("size") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    return (digests.join(first, "digest", "left")
            .withColumn("first", F.when(F.col("size") >= least_bytes, F.col("first")))
            .withColumn("first", F.coalesce("first", "page_id")))


def write_archive(pages: DataFrame, path: str, chunk_chars: int = CHUNK_CHARS,
                  least_bytes: int = 0) -> None:
    """Write one record for each page (more for oversized payloads) below ``path``.

    ``pages`` has page_id (unique), url and html.
    """
    archive = f"<urn:uuid:{uuid.uuid4()}>"
    html = F.when(F.col("first") == F.col("page_id"), F.coalesce("html", F.lit(""))).otherwise("")
    # One pass over a long payload, whatever the number of its chunks.
    blocks = F.when(F.length("html") > chunk_chars, F.regexp_extract_all(
        "html", F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))).otherwise(F.array("html"))
    rows = (pages.select("page_id", "url", "html").join(_records(pages, least_bytes), "page_id")
            .withColumn("html", html).withColumn("blocks", blocks)
            .select("page_id", "url", "digest", "size", "first", F.size("blocks").alias("chunks"),
                    F.posexplode("blocks").alias("chunk", "block"))
            .withColumn("chunk", F.col("chunk") + 1))
    revisit = F.col("first") != F.col("page_id")
    kind = (F.when(revisit, "revisit").when(F.col("chunk") > 1, "continuation")
            .otherwise("response"))
    name = lambda page: F.concat(F.lit("<urn:x-page:"), page.cast("string"), F.lit(">"))
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": F.when(F.col("chunk") == 1, name(F.col("page_id"))).otherwise(
            F.concat(F.lit("<urn:x-page:"), F.concat_ws(":", "page_id", "chunk"), F.lit(">"))),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]", ""),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Refers-To": F.when(revisit, name(F.col("first"))),
        "WARC-Profile": F.when(revisit, _PROFILE),
        "WARC-Segment-Number": F.when(F.col("chunks") > 1, F.col("chunk")),
        "WARC-Segment-Origin-ID": F.when(F.col("chunk") > 1, name(F.col("page_id"))),
        "X-Payload-Length": F.when(revisit, F.col("size")),
        "Content-Type": F.lit("text/html; charset=UTF-8"),
        "Content-Length": F.octet_length("block"),
    }
    lines = [F.concat(F.lit(f"\r\n{field}: "), value.cast("string"))
             for field, value in fields.items()]
    (rows
     .select((F.col("chunks") > 1).alias("chunked"),
             F.concat(F.lit(_VERSION + archive), F.concat_ws("", *lines), F.lit(_BORDER),
                      "block").alias("value"))
     .write.partitionBy("chunked").text(path, compression="gzip", lineSep=_BORDER))


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of an archive: page_id, chunk, record_type, header fields and data."""
    if not has_partitions(spark, path, "chunked"):  # an archive without records
        return spark.createDataFrame([], _CHUNKS)
    stored = spark.read.schema("value string, chunked boolean")
    line = (stored.text(path).where(F.col("value").startswith("WARC-Warcinfo-ID: "))
            .select("value").first())
    border = f"{_BORDER}{_VERSION}{line[0].split(': ')[1]}"
    records = spark.read.schema("value string, chunked boolean").text(path, lineSep=border)
    head = F.substring_index("value", _BORDER, 1)
    field = lambda name: F.nullif(F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))
    page = lambda name: F.regexp_extract(field(name), r"<urn:x-page:(-?\d+)", 1)
    data = F.expr("substring(cast(value as binary), octet_length(head) + 5, size)")
    return (records.withColumn("head", head)
            .withColumn("size", field("Content-Length").cast("int"))
            .select(page("WARC-Record-ID").cast("long").alias("page_id"),
                    F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("chunk"),
                    "chunked", field("WARC-Type").alias("record_type"),
                    F.substring(field("WARC-Payload-Digest"), 6, 32).alias("digest"),
                    F.when(field("WARC-Type") == "revisit", page("WARC-Refers-To").cast("long"))
                    .alias("refers_to"),
                    field("X-Payload-Length").cast("long").alias("full_size"),
                    data.alias("data")))


def _carried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and size of each payload from its chunks in order, one chunk at a time."""
    page, digest, size = None, hashlib.sha1(), 0
    done = lambda: pa.RecordBatch.from_pydict(
        {"page_id": pa.array([page], pa.int64()), "digest": [digest.hexdigest()],
         "payload_bytes": pa.array([size], pa.int64())})
    for batch in batches:
        for key, data in zip(batch.column("page_id"), batch.column("data"), strict=True):
            if key.as_py() != page:
                if page is not None:
                    yield done()
                page, digest, size = key.as_py(), hashlib.sha1(), 0
            digest.update(data.as_buffer())
            size += len(data.as_buffer())
    if page is not None:
        yield done()


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """One row for each page of an archive, with size and digest taken from the stored bytes.

    A revisit has no bytes of its own and repeats what its record says about the payload.
    """
    chunks = read_chunks(spark, path)
    revisit = F.col("record_type") == "revisit"
    whole = chunks.where("not chunked").select(
        "page_id", F.when(revisit, F.col("full_size"))
        .otherwise(F.octet_length("data").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(base32(F.sha1("data"))).alias("payload_digest"),
        "record_type", "refers_to")
    parts = (chunks.where("chunked").select("page_id", "chunk", "data")
             .repartition("page_id").sortWithinPartitions("page_id", "chunk")
             .mapInArrow(_carried, "page_id bigint, digest string, payload_bytes bigint")
             .select("page_id", "payload_bytes", base32(F.col("digest")).alias("payload_digest"),
                     F.lit("response").alias("record_type"),
                     F.lit(None).cast("long").alias("refers_to")))
    return whole.unionByName(parts)


def archive_pages(pages: DataFrame, chunk_chars: int = CHUNK_CHARS,
                  least_bytes: int = 0) -> DataFrame:
    """Archive all pages in the shared folder and report what the archive holds."""
    path = work_dir(pages.sparkSession, "archives")
    write_archive(pages, path, chunk_chars, least_bytes)
    return read_payloads(pages.sparkSession, path)
