"""Web archives: write pages as sharded WARC files and read them back.

Records are sorted by key over all shards.  A task writes its range as
gzip files with one member per record, and starts the next file once one has
reached a given size of compressed data.  A file is written under a temporary
name and moved to its final one when complete; names follow from the shard and
the order in it, so a task that runs again replaces its files by equal ones.
The manifest lists the files that count, and its commit makes the archive valid.

Headers and digests are made anew from the payloads.  Of records with equal
payloads the one with the smallest key is a response, the others revisit it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwise.io import new_shared_dir, write_table
from crashwise.sources.tables import read_table

#: Compressed size at which a file ends, and the payload that one task writes.
ROLL_BYTES = 256 << 20
SHARD_BYTES = 1 << 30
#: Smaller archives are spread over the free cores, as long as each gets this much.
LEAST_SHARD_BYTES = 32 << 20
#: All records carry the date that the caller gives, so that equal input makes equal files.
DEFAULT_DATE = "1970-01-01T00:00:00Z"
MANIFEST = "file string, first_key long, last_key long, records long, bytes long"
RECORDS = "key long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with an HTTP response as its block; a revisit has the response's head alone."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    own = digest(payload)
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {url} {own}')}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha1:{own}", f"WARC-Block-Digest: sha1:{digest(block)}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if key is not None:
        lines.append(f"X-Key: {key}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"X-Refers-To-Key: {refers_to}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Files:
    """The files of one shard."""

    def __init__(self, folder: str, shard: int, attempt: int, roll_bytes: int):
        self.system, self.folder = pa.fs.FileSystem.from_uri(folder)
        self.shard, self.attempt, self.roll_bytes, self.done, self.stream = shard, attempt, roll_bytes, [], None

    def add(self, key: int | None, data: bytes) -> None:
        if self.stream is None:
            name = f"part-{self.shard:05d}-{len(self.done):05d}.warc.gz"
            self.names = f"{self.folder}/.{name}.{self.attempt}", f"{self.folder}/{name}"
            self.stream = self.system.open_output_stream(self.names[0], compression=None)
            self.entry = [name, key, key, 0, 0]
        member = gzip.compress(data, 6, mtime=0)
        self.stream.write(member)
        self.entry[2] = key
        self.entry[3] += 1
        self.entry[4] += len(member)
        if self.entry[4] >= self.roll_bytes:
            self.close()

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.system.move(*self.names)
            self.done.append(self.entry)
            self.stream = None


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  date: str = DEFAULT_DATE, min_revisit_bytes: int = 0, roll_bytes: int = ROLL_BYTES,
                  shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one record per row to a new `folder`; returns the committed manifest.

    `key` is an integer column.  A null payload is empty, a null url becomes
    about:blank.  Rows with a null key come first and are responses, and so are
    all rows that share the smallest key of a payload.  Payloads under
    `min_revisit_bytes` are never revisited.  A task writes about `shard_bytes`
    of payload, in files of about `roll_bytes`.  Other columns are ignored; an
    empty table makes an archive without files.
    """
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload"))
    prints = rows.where("key is not null").select("key", F.sha1("payload").alias("print"),
                                                  F.octet_length("payload").alias("size"))
    first = (prints.where(F.col("size") >= min_revisit_bytes).groupBy("print")
             .agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last"))
    revisits = prints.join(first, "print").where("first < key").select(
        "key", F.lit(None).cast("string").alias("url"), F.col("print").alias("payload"), F.col("first").alias("refers_to"))
    total = rows.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    # What a page refers to travels with it as a row of its own, just ahead in the same order.
    both = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits)
    spread = min(pages.sparkSession.sparkContext.defaultParallelism, total // LEAST_SHARD_BYTES + 1)
    shards = both.repartitionByRange(max(total // shard_bytes + 1, spread), "key").sortWithinPartitions(
        F.asc_nulls_first("key"), F.desc_nulls_last("refers_to"), "url", "payload")
    pa.fs.FileSystem.from_uri(folder)[0].create_dir(pa.fs.FileSystem.from_uri(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files = _Files(folder, task.partitionId(), task.taskAttemptId(), roll_bytes)
        owner, known = None, {}
        for batch in batches:
            for own, address, value, refers_to in zip(
                    batch.column("key").to_pylist(), batch.column("url").to_pylist(), batch.column("payload"),
                    batch.column("refers_to").to_pylist(), strict=True):
                if own != owner:
                    owner, known = own, {}
                if refers_to is not None:
                    known[value.as_py()] = refers_to
                    continue
                data = value.as_py().encode()
                files.add(own, record(own, address, data, known.get(hashlib.sha1(data).hexdigest()) if known else None, date))
        files.close()
        columns = list(zip(*files.done, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
            names=["file", "first_key", "last_key", "records", "bytes"])

    return write_table(shards.mapInArrow(write, MANIFEST), f"{folder}/manifest")


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(headers, HTTP head, payload) of every record of an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record has another length than its header says")
        head, _, payload = block.partition(b"\r\n\r\n")
        yield headers, head, payload


def read_archive(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of an archive's committed files.

    `payload_bytes` and `payload_digest` describe the full payload, for
    revisits as their headers give it.  A response whose payload doesn't have
    its digest raises an error.  `payload` is null for revisits, and for all
    with `with_payload` off.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pa.fs.FileSystem.from_uri(folder)
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = [x.split()[0] for x in RECORDS.split(", ")]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                              names=names)

        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{root}/{file}", compression=None) as raw, \
                        io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) as stream:
                    for headers, head, payload in parse_records(stream):
                        own = headers["warc-payload-digest"].removeprefix("sha1:")
                        revisit = headers["warc-type"] == "revisit"
                        if not revisit and own != digest(payload):
                            raise ValueError(f"damaged payload in {file}")
                        size = int(head.lower().partition(b"content-length:")[2].partition(b"\r\n")[0])
                        refers_to = headers.get("x-refers-to-key")
                        key = headers.get("x-key")
                        rows.append((key and int(key), headers["warc-target-uri"], size, own, headers["warc-type"],
                                     refers_to and int(refers_to), payload if with_payload and not revisit else None))
                        held += len(payload) if with_payload else 100
                        if held > 1 << 22:
                            yield packed(rows)
                            rows, held = [], 0
                if rows:
                    yield packed(rows)

    # Given a number of partitions, Spark leaves these few short rows apart.
    tasks = min(max(manifest.count(), 1), 100 * manifest.sparkSession.sparkContext.defaultParallelism)
    return manifest.select("file").repartition(tasks).mapInArrow(read, RECORDS)


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Write all pages to an archive and list its records."""
    folder = new_shared_dir(spark, "warc")
    manifest = write_archive(read_table(spark, tables_dir, "pages"), folder)
    return read_archive(manifest, folder, with_payload=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
