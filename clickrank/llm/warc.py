"""Write web pages as WARC archives, and read such archives back.

Pages are range-partitioned and sorted by id.  The limits of the ranges are ids
picked by their hash, so the same pages give the same archives however the work
is scheduled.  A partition writes gzip members, one
per record, and starts the next file once a file has reached its compressed
size.  A file is written under a temporary name and renamed when it is whole;
the manifest table, written last, lists the files that count.

A payload that an earlier page already holds is stored once: later pages get a
revisit record that refers to it.  Which pages these are is found on digests
alone; the marks travel to the pages within the shuffle that sorts them.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.sources.tables import new_run_dir, read_table

MIN_REVISIT_BYTES = 100
FILE_BYTES = 512 << 20
PARTITION_BYTES = 1 << 30
GZIP_LEVEL = 6
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20
_PICKED = 30  # ids picked for each range

_MANIFEST = "file string, records long, bytes long, sha256 string"
_RECORD = "id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _record(kind: str, name: str, fields: list[tuple[str, str]], block: bytes) -> bytes:
    lines = [("WARC-Type", kind), ("WARC-Record-ID", f"<{name}>"), *fields, ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines).encode() + b"\r\n" + block + b"\r\n\r\n"


def _page(id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """The response or revisit record of a page; its HTTP header keeps the full payload's length."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)))
    fields.append(("WARC-Payload-Digest", f"sha256:{digest}"))
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    fields += [("WARC-Block-Digest", "sha256:" + hashlib.sha256(block).hexdigest()), ("Content-Type", "application/http; msgtype=response")]
    return _record("response" if refers_to is None else "revisit", f"urn:page:{'' if id is None else id}", fields, block)


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


class _Archive:
    """One archive file: written under a temporary name, renamed by ``close``."""

    def __init__(self, folder: str, name: str, date: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.name, self.records, self.bytes, self.digest = name, 0, 0, hashlib.sha256()
        self.draft = posixpath.join(self.folder, "_drafts", f"{name}.{uuid.uuid4().hex}")
        self.out = self.store.open_output_stream(self.draft, compression=None)
        info = f"format: WARC File Format 1.1\r\nfile: {name}\r\n".encode()
        self._put(_record("warcinfo", f"urn:file:{name}", [("WARC-Date", date), ("Content-Type", "application/warc-fields")], info))

    def _put(self, record: bytes) -> None:
        packed = _member(record)
        self.out.write(packed)
        self.digest.update(packed)
        self.bytes += len(packed)

    def add(self, record: bytes) -> None:
        self._put(record)
        self.records += 1

    def close(self) -> dict:
        self.out.close()
        target = posixpath.join(self.folder, self.name)
        if self.store.get_file_info(target).type != fs.FileType.NotFound:
            self.store.delete_file(target)  # of an earlier attempt at this partition, with the same content
        self.store.move(self.draft, target)
        return {"file": self.name, "records": self.records, "bytes": self.bytes, "sha256": self.digest.hexdigest()}


def _write(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    part, done, archive, current, marks = TaskContext.get().partitionId(), [], None, None, {}
    for batch in batches:
        for id, url, payload, digest, refers_to in zip(*(batch.column(c) for c in ("id", "url", "payload", "digest", "refers_to"))):
            id, refers_to = id.as_py(), refers_to.as_py()
            if id != current:
                current, marks = id, {}
            if refers_to is not None:  # marks come before the pages of their id
                marks[digest.as_py()] = refers_to
                continue
            if archive is None:
                archive = _Archive(folder, f"part-{part:05d}-{len(done):05d}.warc.gz", date)
            payload = payload.as_py() or b""
            own = hashlib.sha256(payload).hexdigest()
            archive.add(_page(id, url.as_py(), payload, own, marks.get(own), date))
            if archive.bytes >= file_bytes:
                done.append(archive.close())
                archive = None
    if archive is not None:
        done.append(archive.close())
    if done:
        yield pa.RecordBatch.from_pylist(done)


def _location(folder: str) -> str:
    """The folder as an address that the workers' file layer knows."""
    if "://" in folder:
        return folder.replace("s3a://", "s3://", 1)
    return f"file://{folder}" if folder.startswith("/") else folder.replace("file:/", "file:///", 1)


def _ranges(rows: DataFrame, partitions: int, count: int):
    """A column function that gives each key the number of its range; null keys are in the first."""
    every = max(1, count // (_PICKED * partitions))
    picked = rows.select("key").where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).distinct().orderBy("key").collect()
    keys = [r.key for r in picked if r.key is not None]
    limits = rows.sparkSession.sparkContext.broadcast([keys[len(keys) * i // partitions] for i in range(1, partitions)] if keys else [])

    @F.arrow_udf("int")
    def number(key: pa.Array) -> pa.Array:
        return pa.array([0 if k is None else bisect_right(limits.value, k) for k in key.to_pylist()], pa.int32())

    return number


def write_warc(
    pages: DataFrame,
    folder: str,
    id: str = "page_id",
    url: str = "url",
    html: str = "html",
    partitions: int | None = None,
    file_bytes: int = FILE_BYTES,
    date: str = DATE,
) -> DataFrame:
    """Write a record per page under ``folder``, which must be new and shared, and return the manifest.

    Of the pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one
    with the smallest id holds the payload and the others refer to it.  A null
    html is an empty payload; a null url is left out of the record; pages with a
    null id keep their payload and read back with a null id.  Repeated rows give
    repeated records; rows that share an id each keep their own payload.  An
    empty table gives an empty manifest.
    ``partitions`` defaults to the cluster's parallelism, or more for large
    inputs; set it to get the same files from clusters of other sizes.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id).alias("key"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload")
    )
    size, count = rows.agg(F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)), F.count(F.lit(1))).first()
    if partitions is None:
        partitions = max(2 * spark.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))
    digests = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("key", F.sha2("payload", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    marks = digests.join(firsts, "digest").where("key > first").select("key", "digest", F.col("first").cast("string").alias("refers_to")).distinct()
    both = rows.withColumns({"digest": F.lit(None).cast("string"), "refers_to": F.lit(None).cast("string")}).unionByName(marks, allowMissingColumns=True)
    placed = (
        both.withColumn("range", _ranges(rows, partitions, count)("key"))
        .repartitionById(partitions, "range")
        .sortWithinPartitions("key", F.col("refers_to").asc_nulls_last(), "url", F.crc32("payload"))
        .select(F.col("key").cast("string").alias("id"), "url", "payload", "digest", "refers_to")
    )
    where = _location(folder)
    store, path = fs.FileSystem.from_uri(where)
    store.create_dir(posixpath.join(path, "_drafts"))
    placed.mapInArrow(lambda x: _write(x, where, file_bytes, date), _MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _headers(stream) -> dict[str, str]:
    out = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().rstrip("\r\n").partition(": ")
        out[name] = value
    return out


def _records(path: str) -> Iterator[dict]:
    store, path = fs.FileSystem.from_uri(path)
    with gzip.GzipFile(fileobj=store.open_input_stream(path, compression=None)) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: a record starts with {line[:40]!r}")
            fields = _headers(stream)
            block = stream.read(int(fields["Content-Length"]))
            stream.read(4)
            if fields["WARC-Type"] == "warcinfo":
                continue
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(http.rpartition(b"Content-Length: ")[2])
            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
            whole = fields["WARC-Type"] == "response"
            if whole and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} is damaged")
            yield {
                "id": fields["WARC-Record-ID"][len("<urn:page:") : -1] or None,
                "url": fields.get("WARC-Target-URI"),
                "record_type": fields["WARC-Type"],
                "refers_to": fields["WARC-Refers-To"][len("<urn:page:") : -1] if "WARC-Refers-To" in fields else None,
                "payload_bytes": size,
                "payload_digest": digest,
                "payload": payload if whole else None,
            }


def _read(batches: Iterator[pa.RecordBatch], folder: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (f.split() for f in _RECORD.split(", "))])
    for batch in batches:
        for name in batch.column("file").to_pylist():
            rows, size = [], 0
            for record in _records(f"{folder}/{name}"):
                size += len(record["payload"] or b"") + 500
                rows.append(record if payloads else record | {"payload": None})
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the page records of the archives that the manifest under ``folder`` lists.

    Lengths and digests are those of full payloads; the payload itself is null
    for revisits, and for all records without ``payloads``.  A damaged payload
    fails the read.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    where = _location(folder)
    return files.repartition(max(1, files.count())).mapInArrow(lambda x: _read(x, where, payloads), _RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report each one's record as read back from the archives."""
    folder = new_run_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder, payloads=False).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )
