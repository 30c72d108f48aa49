"""Deterministic WARC archives: pages sorted by id, files rolled by compressed size,
repeated payloads written once and referred to, and a manifest of complete files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.storage import committed, open_root
from panelspark.session import fresh_dir, materialize

ROLL_BYTES = 512 << 20  # compressed size from which a file is closed
SHARD_BYTES = 16 << 20, 1 << 30  # payload of a task: the first up to MANY_SHARDS tasks, then growing up to the second
MANY_SHARDS = 1000
BOUND_IDS = 32          # ids a shard that are looked at to find where shards end
DATE = "2000-01-01T00:00:00Z"  # a fixed date keeps reruns equal byte for byte
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, part bigint, number bigint, n_records bigint, n_bytes bigint"


class Record(NamedTuple):
    """What the archive says of one page; ``payload`` is None for revisits."""

    page_id: str | None
    kind: str
    digest: str
    length: int
    refers_to: str | None
    url: str
    payload: bytes | None


def record_id(page_id: object, digest: str) -> str:
    """The same id whenever the same page is archived."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def encode_record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object = None,
                  revisit: bool = False, date: str = DATE) -> bytes:
    """One gzip member with a response record, or with a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    sha1 = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    own = record_id(page_id, digest)
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": own, "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else own.strip("<>"),
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "WARC-Profile": PROFILE if revisit else None, "WARC-Refers-To": record_id(refers_to, digest) if revisit else None,
        "X-Page-ID": page_id, "X-Refers-To-Page-ID": refers_to if revisit else None, "X-Payload-Length": len(payload),
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(stream) -> Iterator[Record]:
    """The records of a compressed archive, one in memory at a time. Digests and lengths of
    payloads that the archive holds are taken from the payload itself."""
    with gzip.GzipFile(fileobj=stream) as lines:
        while version := lines.readline():
            if version != b"WARC/1.1\r\n":
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(lines.readline, b"\r\n"))
            block = lines.read(int(fields["Content-Length"]))
            lines.read(4)
            digest, length, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"]), None
            if fields["WARC-Type"] == "response":
                payload = block[block.index(b"\r\n\r\n") + 4:]
                digest, length = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
            yield Record(fields.get("X-Page-ID"), fields["WARC-Type"], digest, length, fields.get("X-Refers-To-Page-ID"),
                         fields["WARC-Target-URI"], payload)


def _pages(batches: Iterable[pa.RecordBatch], least_payload: int) -> Iterator[tuple]:
    """Page rows with what they refer to; the notes on an id come right before its pages."""
    current, notes = object(), {}
    for batch in batches:
        for page_id, order, digest, refers_to, url, body in zip(*(c.to_pylist() for c in batch.columns)):
            if page_id != current:
                current, notes = page_id, {}
            if order == 0:
                notes[digest] = refers_to
                continue
            revisit = digest in notes
            yield page_id, url, body, base64.b32encode(bytes.fromhex(digest)).decode(), notes.get(digest), revisit
            if not revisit and len(body) >= least_payload:
                notes[digest] = page_id  # the same page once more refers to its first copy


def with_shard(rows: DataFrame, pages: DataFrame, id_col: str, body_col: str) -> tuple[DataFrame, int]:
    """Add to rows with an ``id`` the shard that they go to, and return the number of shards.

    Shards are ranges of ids of about equal length. Their number follows from the size of all payloads, and
    their bounds from ids that a hash picks: the same pages always give the same shards.
    """
    n, size = pages.agg(F.count(F.lit(1)), F.sum(F.octet_length(F.col(body_col)))).first()
    size = size or 0
    shards = max(1, min(size // SHARD_BYTES[0], MANY_SHARDS), size // SHARD_BYTES[1])
    every = max(1, n // (BOUND_IDS * shards))
    picked = sorted(r[0] for r in pages.where(F.col(id_col).isNotNull() & (F.pmod(F.xxhash64(id_col), F.lit(every)) == 0)).select(id_col).collect())
    bounds = [picked[i * len(picked) // shards] for i in range(1, shards)] if picked else []

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series([0 if i is None or i != i else bisect_right(bounds, i) for i in ids], dtype="int32")

    return rows.withColumn("shard", shard("id") if bounds else F.lit(0)), shards


def write_archive(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                  body_col: str = "html", least_payload: int = 0, roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Write one record per row in ascending order of the ids, and return the manifest of files.

    Of equal payloads of at least ``least_payload`` bytes, the page with the largest id is
    stored as a response and the others revisit it. Only digests take part in finding
    them; a page's reference then travels as a small row of its own to the page's place in
    the order, so the payloads are shuffled once. Null payloads count as empty. A row that
    repeats both id and payload revisits the first such row; rows with a null id come first
    and are referred to only if no copy has an id.
    """
    spark = pages.sparkSession
    root = folder or fresh_dir(spark, "warc")
    body = F.coalesce(F.col(body_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.lit(1).alias("rank"), F.sha1(body).alias("digest"),
                        F.lit(None).cast(pages.schema[id_col].dataType).alias("refers_to"),
                        F.col(url_col).alias("url"), body.alias("body"))
    payloads = pages.where(F.octet_length(body) >= least_payload).select(F.col(id_col).alias("id"), F.sha1(body).alias("digest"))
    stored = payloads.groupBy("digest").agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1")
    notes = payloads.join(stored, "digest").where(~F.col("id").eqNullSafe(F.col("stored"))).select(
        "id", F.lit(0).alias("rank"), "digest", F.col("stored").alias("refers_to"),
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("body"))

    def write(batches):
        store, base = open_root(root)
        part, number, records = TaskContext.get().partitionId(), 0, _pages(batches, least_payload)
        record = next(records, None)
        while record:
            name, n, size = f"pages-{part:06d}-{number:04d}.warc.gz", 0, 0
            with committed(store, base, name) as out:
                while record and size < roll_bytes:
                    page_id, url, payload, digest, refers_to, revisit = record
                    data = encode_record(page_id, url, payload, digest, refers_to, revisit)
                    out.write(data)
                    n, size, record = n + 1, size + len(data), next(records, None)
            yield pa.RecordBatch.from_pydict(
                {"path": [f"{root}/{name}"], "part": [part], "number": [number], "n_records": [n], "n_bytes": [size]})
            number += 1

    sharded, shards = with_shard(rows.unionByName(notes), pages, id_col, body_col)
    ordered = sharded.repartitionById(shards, F.col("shard")).drop("shard").sortWithinPartitions("id", "rank", "digest", "url")
    return materialize(spark, ordered.mapInArrow(write, MANIFEST), "warc-manifest")


def read_archive(manifest: DataFrame, id_type: str = "bigint") -> DataFrame:
    """One row per record of the files: page id, payload length and digest, type, and the page it refers to."""
    schema = f"page_id {id_type}, payload_bytes bigint, payload_digest string, record_type string, refers_to {id_type}"

    def rows(records: Iterable[Record]) -> pa.RecordBatch:
        columns = list(zip(*((r.page_id, r.length, r.digest, r.kind, r.refers_to) for r in records)))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if i == 1 else pa.string()) for i, c in enumerate(columns)],
            ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, base = open_root(path)
                held = []
                with store.open_input_stream(base, compression=None) as stream:
                    for r in read_records(stream):
                        held.append(r._replace(payload=None))
                        if len(held) == 5000:
                            yield rows(held)
                            held = []
                if held:
                    yield rows(held)

    text = re.sub(rf"(page_id|refers_to) {re.escape(id_type)}", r"\1 string", schema)
    found = manifest.select("path").repartition(max(1, manifest.count()), "path").mapInArrow(read, text)
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archive of all pages holds of each page, read back from its files."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_archive(write_archive(pages), pages.schema["page_id"].dataType.simpleString())
