"""Writing pages to WARC archives in shards, and reading them back.

Records are dealt to ranges of ids, sorted, and written as one gzip member
each; a file ends when its compressed size reaches a limit. Ranges, names and
contents depend on the pages only, not on how the job ran. Archives appear
under a temporary name and get their final one, with a manifest, when complete.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratekit.operators.quantiles import count_below

#: Payloads from this size on are stored once; equal ones refer to it.
LEAST_SHARED_BYTES = 1000

#: A file is closed at this compressed size. Readers load a file at a time.
FILE_BYTES = 32 << 20

#: Uncompressed payload in one range of ids, which one task writes.
RANGE_BYTES = 64 << 20
NULL_RANGES = 16
_SAMPLES_PER_RANGE = 64
_BYTES_AT_ONCE = 8 << 20

_IDS = uuid.UUID("9c5bd1f6-2d5c-5c0e-9d4e-0f5a3c1c7a10")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_IDS, f'{page_id}/{digest}')}>"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, repeat: bool, date: str) -> bytes:
    """One WARC record with headers and digests made anew from the payload.

    A revisit carries no payload, only its digest and size and the page that
    holds it. Characters that a header can't hold are escaped in the URL.
    """
    digest = _sha1(payload)
    block = b"" if repeat else _HTTP % len(payload) + payload
    headers = {
        "WARC-Type": "revisit" if repeat else "response",
        "WARC-Record-ID": _record_id(page_id, digest + ("/again" if repeat else "")),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _sha1(block),
        "X-Page-ID": "" if page_id is None else str(page_id),
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if repeat:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = _record_id(refers_to, digest)
        headers["X-Refers-To-Page"] = "" if refers_to is None else str(refers_to)
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _id_range(page_id: Column, pages: DataFrame, ranges: int) -> Column:
    """Number of the range of ids a page is in. Bounds come from ids drawn by
    their hash, so the same pages always give the same ranges. Pages without
    an id are dealt to ranges of their own."""
    ids = pages.filter(F.col("page_id").isNotNull()).select("page_id")
    every = max(1, ids.count() // (ranges * _SAMPLES_PER_RANGE))
    drawn = ids.filter(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)
    shares = [i / ranges for i in range(1, ranges)]
    bounds = drawn.agg(F.percentile("page_id", F.array(*map(F.lit, shares or [0.5])))).first()[0] or []
    unknown = -1 - F.pmod(F.xxhash64("digest"), F.lit(NULL_RANGES))
    known = count_below(F.array(*map(F.lit, bounds)), page_id, len(bounds)) if shares and bounds else F.lit(0)
    return F.when(page_id.isNull(), unknown).otherwise(known).cast("int")


def _sorted_rows(pages: DataFrame, range_bytes: int) -> DataFrame:
    """Pages in ranges of ids, each after a row that says which page holds its
    payload, if another one does. Payloads are shuffled once."""
    keyed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).select("*", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
    total = keyed.agg(F.sum(F.col("size").cast("long"))).first()[0] or 0
    ranged = keyed.withColumn("range", _id_range(F.col("page_id"), keyed, 1 + total // range_bytes))
    large = ranged.filter(F.col("size") >= LEAST_SHARED_BYTES).select("range", "page_id", "digest", "size")
    shared = large.groupBy("digest", "size").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1")
    referring = large.join(shared, ["digest", "size"]).filter(~F.col("page_id").eqNullSafe(F.col("holder")))
    rows = ranged.select("range", "page_id", "digest", F.lit(1).alias("kind"), "url", "html").unionByName(
        referring.select("range", "page_id", "digest", F.lit(0).alias("kind"), "holder").distinct(), allowMissingColumns=True
    )
    return rows.repartition("range").sortWithinPartitions("range", "page_id", "digest", "kind", "url")


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = FILE_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> None:
    """Write ``page_id``, ``url``, ``html`` as ``*.warc.gz`` files to a new ``folder``.

    Of equal payloads of at least ``LEAST_SHARED_BYTES``, the page with the
    largest id holds the payload and the others refer to it; among repeated
    rows of that page, the first holds it. Null html is an empty payload.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, written, order = None, 0, 0, 0
        held, before = None, None
        for batch in batches:
            files, orders, members = [], [], []
            for row in batch.to_pylist():
                key = (row["page_id"], row["digest"])
                if not row["kind"]:
                    held = (key, row["holder"])
                    continue
                payload = row["html"].encode()
                elsewhere = held is not None and held[0] == key
                repeat = elsewhere or (key == before and len(payload) >= LEAST_SHARED_BYTES)
                before = key
                record = build_record(key[0], row["url"], payload, held[1] if elsewhere else key[0], repeat, date)
                member = _member(record)
                # A member ends in the high byte of its length, 0 below 16 MiB,
                # which the text writer adds as its line separator.
                if member[-1]:
                    member += _member(b"")
                if row["range"] != current:
                    current, number, written = row["range"], 0, 0
                elif written >= file_bytes:
                    number, written = number + 1, 0
                written += len(member)
                order += 1
                files.append(f"pages-{current + NULL_RANGES:06d}-{number:05d}")
                orders.append(order)
                members.append(member[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(files, pa.string()), pa.array(orders, pa.int64()), pa.array(members, pa.binary())],
                names=["file", "order", "member"],
            )

    spark = pages.sparkSession
    staging = f"{folder.rstrip('/')}.writing-{uuid.uuid4().hex}"
    packed = _sorted_rows(pages, range_bytes).mapInArrow(pack, "file string, order long, member binary")
    packed.sortWithinPartitions("file", "order").select("file", F.col("member").cast("string")).write.partitionBy(
        "file"
    ).option("lineSep", "\0").text(f"{staging}/parts")
    _commit(spark, staging, folder)


def _commit(spark: SparkSession, staging: str, folder: str) -> None:
    """Name the files after their contents, list them in a manifest, and
    give the folder its final name in one step."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path(f"{staging}/archive"))
    listed, manifest = files.listFiles(path(f"{staging}/parts"), True), []
    while listed.hasNext():
        status = listed.next()
        part = status.getPath()
        if part.getName().startswith("part-"):
            name = part.getParent().getName().removeprefix("file=") + ".warc.gz"
            files.rename(part, path(f"{staging}/archive/{name}"))
            manifest.append((name, status.getLen()))
    entries = spark.createDataFrame(sorted(manifest), "file string, bytes long")
    entries.coalesce(1).write.json(f"{staging}/archive/manifest")
    if files.exists(path(folder)) or not files.rename(path(f"{staging}/archive"), path(folder)):
        raise FileExistsError(folder)
    files.delete(path(staging), True)


def parse_records(data: bytes) -> Iterator[dict]:
    """Headers and payload of each record of one archive file."""
    with gzip.GzipFile(fileobj=io.BytesIO(data)) as stream:
        while stream.readline():
            headers = {}
            while line := stream.readline().strip():
                name, _, value = line.decode().partition(": ")
                headers[name.rstrip(":")] = value
            block = stream.read(int(headers["Content-Length"]))
            stream.read(4)
            yield {**headers, "payload": block.partition(b"\r\n\r\n")[2]}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: page_id, url, record_type, payload (null for a
    revisit), payload_bytes and payload_digest (SHA-1 in hexadecimal) as the
    headers have them, and refers_to."""
    fields = [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
    ]

    def number(value: str | None) -> int | None:
        return int(value) if value else None

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in parse_records(content.as_py()):
                    revisit = record["WARC-Type"] == "revisit"
                    digest = base64.b32decode(record["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    payload = None if revisit else record["payload"]
                    size = int(record["X-Payload-Length"])
                    refers_to = number(record.get("X-Refers-To-Page"))
                    page_id, url = number(record["X-Page-ID"]), record["WARC-Target-URI"]
                    rows.append((page_id, url, record["WARC-Type"], payload, size, digest, refers_to))
                    held += len(payload or b"")
                    if held > _BYTES_AT_ONCE:
                        yield _batch(rows, fields)
                        rows, held = [], 0
                yield _batch(rows, fields)

    schema = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("content").mapInArrow(unpack, schema)


def _batch(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields]
    )
