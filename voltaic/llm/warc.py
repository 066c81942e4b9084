"""WARC archives with an index: write records, then read any of them by byte range.

Every record is a gzip member of its own, so a reader that knows a record's
offset and length needs nothing else of the file.  The index holds both, with
the URL and the payload's digest.  Reads sort the wanted ranges and fetch
neighbours together.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.memory import lean
from voltaic.llm.storage import written
from voltaic.session import read_table, run_folder

INDEX = ("record_id long, url string, record_type string, refers_to long, payload_digest string, "
         "archive string, offset long, length long")
RECORD = "record_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
RECORD_URN = "urn:record:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def plan_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: for a payload of at least ``min_bytes`` that occurs more than once, the smallest
    ``record_id`` that has it, null on that record itself."""
    keyed = records.withColumn("__sha1", F.sha1("payload"))
    repeated = keyed.where(F.length("payload") >= min_bytes).groupBy("__sha1") \
        .agg(F.min("record_id").alias("__first"), F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n")
    # Written first: the join can then split a payload that a large part of the records share.
    joined = keyed.join(written(repeated, "warc-repeated"), "__sha1", "left")
    return joined.withColumn("refers_to", F.when(~F.col("__first").eqNullSafe(F.col("record_id")), F.col("__first"))) \
        .drop("__sha1", "__first")


def _record(record_id: int | None, url: str | None, refers_to: int | None, payload: bytes, date: str) -> tuple[bytes, str]:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <{RECORD_URN}{'' if record_id is None else record_id}>",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_URN}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", digest


def write_archives(records: DataFrame, archive_bytes: int = 1 << 30, date: str = "2024-01-01T00:00:00Z",
                   min_bytes: int = 0) -> DataFrame:
    """Write ``record_id``, ``url`` and ``payload`` (binary) as WARC files in shared storage and return their index.

    Records with equal payloads of at least ``min_bytes`` are stored once; the others are revisits of the one with
    the smallest id.  A null payload is empty; null ids and URLs are left out of the header.  Each task fills files of
    about ``archive_bytes`` under names of its own, so a task that runs again never touches what another wrote, and
    only files of finished tasks are in the index.  Other columns are ignored.
    """
    folder = run_folder(records.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, name = None, ""
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if out is None or out.tell() >= archive_bytes:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                data, digest = _record(row["record_id"], row["url"], row["refers_to"], row["payload"], date)
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                offset, data = out.tell(), packer.compress(data) + packer.flush()
                out.write(data)
                rows.append((row["record_id"], row["url"], "response" if row["refers_to"] is None else "revisit",
                             row["refers_to"], digest, f"{folder}/{name}", offset, len(data)))
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
            names = [c.split()[0] for c in INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)
        if out is not None:
            out.close()

    records = records.select("record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    planned = plan_revisits(records, min_bytes).select("record_id", "url", "payload", "refers_to")
    return written(planned.mapInArrow(lean(write), INDEX), "warc-index")


def _parse(data: bytes) -> tuple:
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(s) if (s := fields.get(name, "").strip("<>").removeprefix(RECORD_URN)) else None
    url = fields.get("WARC-Target-URI")
    url = url if url is None else re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)) if int(m[1], 16) < 128 else m[0], url)
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return number("WARC-Record-ID"), url, fields["WARC-Type"], number("WARC-Refers-To"), digest, size, None if revisit else payload


def read_records(index: DataFrame, gap: int = 64 << 10, most: int = 16 << 20, task_bytes: int = 128 << 20) -> DataFrame:
    """The records that the rows of ``index`` name, as ``RECORD``; a revisit has the full payload's size and digest but no payload.

    Ranges of one archive that lie within ``gap`` bytes of each other are read together, up to about ``most`` bytes at
    a time.  Any part of an index may be passed.  Rows are dealt out by place to a task for every ``task_bytes`` of
    archive, and to one for each of the session's cores at least, so a large archive is read by many tasks.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
        opened, name = None, None

        def fetch(run: list[tuple[str, int, int]]) -> pa.RecordBatch:
            nonlocal opened, name
            if run[0][0] != name:
                if opened is not None:
                    opened.close()
                name = run[0][0]
                files, path = fs.FileSystem.from_uri(name)
                opened = files.open_input_file(path)
            start = run[0][1]
            data = opened.read_at(max(o + n for _, o, n in run) - start, start)
            rows = [_parse(data[o - start: o - start + n]) for _, o, n in run]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

        run: list[tuple[str, int, int]] = []
        for batch in batches:
            for place in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if run and (place[0] != run[0][0] or place[1] > run[-1][1] + run[-1][2] + gap
                            or place[1] + place[2] - run[0][1] > most):
                    yield fetch(run)
                    run = []
                run.append(place)
        if run:
            yield fetch(run)

    places = index.select("archive", "offset", "length")
    # The index is small beside the archives, so its own size says nothing about the work.
    total = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-total // task_bytes))
    return places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(lean(read), RECORD)


def page_archive_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every web page and report each record as read back from the archives."""
    pages = read_table(spark, tables_dir, "pages")
    index = write_archives(pages.select(F.col("page_id").alias("record_id"), "url", F.encode("html", "UTF-8").alias("payload")))
    return read_records(index).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                      "record_type", "refers_to", "url")
