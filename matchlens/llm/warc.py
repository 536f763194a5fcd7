"""Web archives (WARC): pages written as records and read back as a table of payload chunks.

A payload never has to fit in memory when it is read: each record gives rows
of a record identifier and a chunk number, and every row carries the length
and SHA-1 of the payload up to there. The last row of a record therefore has
those of the whole payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import join_per_key
from ..session import ship_package
from ..sources.store import scratch_dir
from .frames import landed

PRINTABLE = "".join(map(chr, range(33, 127)))
CHUNKS = (
    "record_id string, page_id long, record_type string, refers_to long, chunk int, last boolean, "
    "payload_bytes long, payload_digest string, data binary"
)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _write_record(out, row: dict, payload: memoryview, date: str, chunk_bytes: int) -> None:
    """One record as a gzip member of its own, compressed a chunk at a time."""
    digest, revisit = row["_digest"], row["_refers_to"] is not None
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    head = _head(
        "WARC/1.1",
        {
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": _record_id(row["_page_id"], digest),
            "WARC-Date": date,
            "WARC-Target-URI": None if row["_url"] is None else quote(row["_url"], safe=PRINTABLE),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
            "WARC-Refers-To": _record_id(row["_refers_to"], digest) if revisit else None,
            "X-Page-ID": row["_page_id"],
            "X-Refers-To-Page-ID": row["_refers_to"],
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(http) + (0 if revisit else len(payload)),
        },
    )
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    out.write(packer.compress(head + http))
    if not revisit:
        for at in range(0, len(payload), chunk_bytes):
            out.write(packer.compress(payload[at : at + chunk_bytes]))
    out.write(packer.compress(b"\r\n\r\n") + packer.flush())


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    revisit_bytes: int = 1_000,
    archive_bytes: int = 1 << 30,
    chunk_bytes: int = 1 << 16,
) -> DataFrame:
    """Write one record for each page into ``.warc.gz`` files under ``folder``; returns the files.

    ``folder`` is a path or URI that all executors can write to. Of the pages
    that share a payload of at least ``revisit_bytes`` bytes, the one with the
    largest id is a ``response``; the others become ``revisit`` records that
    refer to it and hold no payload. A null payload is empty. A null id never
    becomes a revisit, and rows that repeat the largest id are all responses.

    The result has ``path`` and ``records`` for each finished file. A task
    that runs twice writes a second file, which the result then leaves out.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("_page_id"),
        F.col(url_col).alias("_url"),
        F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8").alias("_payload"),
    ).withColumn("_digest", F.sha1("_payload"))
    repeated = landed(
        rows.where(F.octet_length("_payload") >= revisit_bytes)
        .groupBy("_digest")
        .agg(F.max("_page_id").alias("_response"), F.min("_page_id").alias("_other"))
        .where("_other < _response")
        .drop("_other"),
        "repeated-payloads",
    )
    planned = join_per_key(rows, repeated, ["_digest"], "left").select(
        "_page_id", "_url", "_digest", F.expr("if(_page_id < _response, _response, null)").alias("_refers_to"), "_payload"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, records, done = None, "", 0, []
        for batch in batches:
            payloads = batch["_payload"]
            for i, row in enumerate(batch.drop_columns(["_payload"]).to_pylist()):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, records = store.open_output_stream(f"{root}/{name}", compression=None), 0
                _write_record(out, row, memoryview(payloads[i].as_buffer()), date, chunk_bytes)
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    done.append((name, records))
                    out = None
        if out is not None:
            out.close()
            done.append((name, records))
        yield pa.RecordBatch.from_pydict(
            {"path": pa.array([f"{folder}/{n}" for n, _ in done], pa.string()), "records": pa.array([r for _, r in done], pa.int64())}
        )

    return landed(planned.mapInArrow(write, "path string, records long"), "archives")


def _fields(stream) -> dict[str, str]:
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_records(stream, chunk_bytes: int = 1 << 16) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` for the records of one archive, read as a stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        head = _fields(stream)
        left = int(head["content-length"])
        page, refers = (int(head[k]) if k in head else None for k in ("x-page-id", "x-refers-to-page-id"))
        own = (head["warc-record-id"], page, head["warc-type"], refers)
        before = stream.tell()
        stream.readline()
        http = _fields(stream)
        left -= stream.tell() - before
        if own[2] == "revisit":
            digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield (*own, 0, True, int(http["content-length"]), digest, b"")
            continue
        sha, size, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(chunk_bytes, left - size))
            if not data and size < left:
                raise ValueError(f"record {own[0]} ends after {size} of {left} bytes")
            sha.update(data)
            size += len(data)
            yield (*own, chunk, size == left, size, sha.hexdigest(), data)
            chunk += 1
            if size == left:
                break


def read_archives(archives: DataFrame, chunk_bytes: int = 1 << 16) -> DataFrame:
    """Chunk rows (``CHUNKS``) of all records in the files that ``archives`` lists in ``path``.

    ``payload_bytes`` and ``payload_digest`` (lower-case hexadecimal SHA-1)
    cover the payload up to the row; the row with ``last`` has the whole. A
    revisit has one row without data and the length and digest of the payload
    that it refers to. A damaged or cut-off record raises an error.
    """
    ship_package(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in CHUNKS.split(", ")]
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for given in batches:
            for path in given["path"].to_pylist():
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_stream(place, compression=None) as raw, gzip.open(raw) as stream:
                    rows, size = [], 0
                    for row in read_records(stream, chunk_bytes):
                        rows.append(row)
                        size += len(row[-1])
                        if size >= 4 << 20 or len(rows) >= 10_000:
                            yield batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch(rows)

    # A number keeps adaptive execution from joining these few short rows into one task.
    spread = archives.select("path").repartitionByRange(max(1, archives.count()), "path")
    return spread.mapInArrow(read, CHUNKS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive the pages in the session's shared folder and list the records found there.

    One row for each page: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``, as read back from the archives.
    """
    archives = write_archives(pages, scratch_dir(pages.sparkSession, "warc"))
    return (
        read_archives(archives)
        .where("last")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )
