"""Web archives (WARC) written from and read into a table of payload chunks.

A payload is held as rows of ``record id, chunk number, data``.  Writer and
reader pass one chunk at a time and carry the SHA-1 digest from chunk to chunk,
so neither ever holds a whole payload.  Equal payloads are stored once: the
record with the smallest id has the payload, the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.tables import stored
from ratingkit.llm.workers import map_batches

#: Bytes of a chunk.
CHUNK = 1 << 20
#: An archive file is closed at the end of the record that takes it past this size.
ARCHIVE_BYTES = 256 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"  # pages carry no crawl time


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def payload_chunks(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (``page_id, url, html``) as rows of chunks, each record's in order and in one partition.

    Of records with equal payloads of ``least_bytes`` or more, that with the
    smallest ``page_id`` is a response and the others are revisits that name it
    in ``refers_to``; a revisit has one chunk without data.  A null ``html`` is
    an empty payload.  Rows that repeat ``page_id`` and ``html`` are the same
    record and are written alike; a null ``page_id`` is a revisit if another
    record has its payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    signed = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("sha1")
    )
    copies = (
        signed.filter(F.col("payload_bytes") >= least_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("sha1", "original")
    )
    again = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    records = signed.join(stored(copies, "warc-copies"), "sha1", "left").withColumn("refers_to", F.when(again, F.col("original")))
    pieces = F.when(F.col("refers_to").isNotNull(), F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(F.col("payload_bytes") / CHUNK)))
    chunks = records.withColumn("pieces", pieces.cast("int")).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    data = F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * CHUNK + 1, F.lit(CHUNK)))
    return chunks.select(
        "page_id", "url", "refers_to", "payload_bytes", "sha1", "chunk", (F.col("chunk") == F.col("pieces") - 1).alias("last"), data.alias("data")
    )


def _head(row: dict) -> bytes:
    """The WARC header of a record and the HTTP header that its payload follows."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    name = "" if row["page_id"] is None else row["page_id"]
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    revisit = row["refers_to"] is not None
    length = len(http) + (0 if revisit else row["payload_bytes"])
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {_DATE}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {length}",
    ]
    if row["url"]:
        lines.append(f"WARC-Target-URI: {quote(row['url'], safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write chunk rows as compressed WARC files in ``folder``; returns the list of files (``path, n_records``).

    Each record is a gzip member of its own.  Only files of tasks that ended
    well are in the list, so a task that is run again leaves nothing double.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open_folder(folder)
        system.create_dir(root, recursive=True)
        out, path, records = None, "", 0
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if out is None:
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(path, compression=None)
                if row["chunk"] == 0:
                    packed, digest = zlib.compressobj(6, wbits=31), hashlib.sha1()
                    out.write(packed.compress(_head(row)))
                if row["data"]:
                    digest.update(row["data"])
                    out.write(packed.compress(row["data"]))
                if row["last"]:
                    if row["refers_to"] is None and digest.hexdigest() != row["sha1"]:
                        raise ValueError(f"the chunks of page {row['page_id']} do not make up its payload")
                    out.write(packed.compress(b"\r\n\r\n") + packed.flush())
                    records += 1
                    if out.tell() >= ARCHIVE_BYTES:
                        out.close()
                        yield pa.RecordBatch.from_pylist([{"path": path, "n_records": records}])
                        out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "n_records": records}])

    return stored(chunks.transform(map_batches, run, "path string, n_records long"), "warc-files")


def _records(stream) -> Iterator[tuple[dict[str, str], int]]:
    """The header of each record and the length of its payload, which the caller reads before going on."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        head = {}
        for part in ("", "http-"):
            length = 0
            while (line := stream.readline()) not in (b"\r\n", b""):
                length += len(line)
                name, _, value = line.decode().partition(":")
                head[part + name.lower()] = value.strip()
        yield head, int(head["content-length"]) - length - 2
        stream.read(4)


def read_archives(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the listed archives as chunk rows.

    ``page_id, record_type, refers_to, chunk, last, payload_bytes,
    payload_digest, data``: bytes and digest (base32 SHA-1) cover the payload up
    to and with this chunk, so a record's last row has those of the whole.  A
    revisit has one row with the figures of the payload it refers to.  Without
    ``payloads`` the data are digested but not returned.
    """
    schema = "page_id long, record_type string, refers_to long, chunk int, last boolean, payload_bytes long, payload_digest string, data binary"
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]

    def number(text: str | None) -> int | None:
        found = re.search(r":(-?\d+)>", text or "")
        return int(found[1]) if found else None

    def chunk_rows(path: str) -> Iterator[tuple]:
        system, _ = _open_folder(folder)
        with system.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
            for head, left in _records(stream):
                own = (number(head["warc-record-id"]), head["warc-type"], number(head.get("warc-refers-to")))
                if head["warc-type"] == "revisit":
                    yield *own, 0, True, int(head["http-content-length"]), head["warc-payload-digest"].removeprefix("sha1:"), None
                    continue
                digest, done, chunk = hashlib.sha1(), 0, 0
                while chunk == 0 or left:
                    data = stream.read(min(CHUNK, left))
                    if not data and left:
                        raise EOFError(path)
                    digest.update(data)
                    left, done = left - len(data), done + len(data)
                    yield *own, chunk, not left, done, base64.b32encode(digest.digest()).decode(), data if payloads else None
                    chunk += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

        for part in batches:
            for path in part.column("path").to_pylist():
                for row in chunk_rows(path):
                    rows.append(row)
                    size += len(row[-1] or b"") + 100
                    if size >= 8 * CHUNK:
                        yield batch()
                        rows, size = [], 0
        if rows:
            yield batch()

    return files.select("path").repartition(max(1, files.count())).transform(map_batches, run, schema)
