"""WARC archives in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames.  A bundle ends with a
seek table (a skippable frame listing each frame's compressed and full size), so
any Zstandard tool reads the whole file and a reader can open single frames.  The
index maps each record to its bundle, its frame and its offset in the frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import new_run_dir, saved

FRAME_BYTES = 1 << 20
# Frames read by one task: their rows are small, but each opens to FRAME_BYTES.
FRAMES_PER_TASK = 32
LEVEL = 3
# Values of the Zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

INDEX = ("record_id string, page_id bigint, bundle string, frame_start bigint, frame_size bigint, "
         "record_start bigint, record_size bigint")
RECORDS = ("record_id string, page_id bigint, record_type string, refers_to bigint, target_uri string, "
           "payload_bytes bigint, payload_digest string, payload binary")


def _arrow_schema(ddl: str) -> pa.Schema:
    types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (f.split() for f in ddl.split(", "))])


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _page_id(record: str | None) -> int | None:
    number = (record or "").rpartition(":")[2]
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit of page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first is None else b"")
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", f"<{record_id(page_id)}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if first is not None:
        fields += [("WARC-Refers-To", f"<{record_id(first)}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of a decompressed frame, as rows of ``RECORDS``."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at:head_end - 4].decode().split("\r\n")[1:])
        block_end = head_end + int(fields["Content-Length"])
        http_end = data.index(b"\r\n\r\n", head_end) + 4
        http = dict(line.split(": ", 1) for line in data[head_end:http_end - 4].decode().split("\r\n")[1:])
        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = data[http_end:block_end] if kind == "response" else None
        if payload is not None and payload_digest(payload) != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
        own, other = (fields.get(k, "").strip("<>") for k in ("WARC-Record-ID", "WARC-Refers-To"))
        yield (own, _page_id(own), kind, _page_id(other), fields.get("WARC-Target-URI"),
               int(http["Content-Length"]), digest, payload)
        at = block_end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of ``(compressed, full)`` sizes."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = entries + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(footer)) + footer


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """``(start, compressed, full)`` of each frame, from a bundle's footer."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file does not end with a seek table")
    file.seek(size - 9 - 8 * count)
    out, start = [], 0
    for compressed, full in struct.iter_unpack("<II", file.read(8 * count)):
        out.append((start, compressed, full))
        start += compressed
    return out


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, first``: ``first`` is the smallest page with the
    same payload, or null where the page itself is to hold the payload.

    Payloads under ``min_bytes`` are always held.  A null payload is empty, a null
    ``page_id`` is never another page's ``first``, and of repeated ids all rows
    of the smallest hold the payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"))
    same = rows.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    copies = saved(same.where(F.col("size") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-copies")
    return (rows.withColumn("digest", F.sha1("payload")).join(copies, "digest", "left")
            .select("page_id", "url", "payload",
                    F.when((F.octet_length("payload") >= min_bytes) & (F.col("page_id") > F.col("first")),
                           F.col("first")).alias("first")))


def write_bundles(rows: DataFrame, folder: str, date: str, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write the rows of ``mark_revisits`` as bundles into ``folder``, one per
    task, and return their index.

    ``folder`` is a path or URI that every machine reaches.  A bundle is named for
    its task attempt and the index is written with it: what a lost or repeated
    attempt leaves behind is in no index.
    """
    index = _arrow_schema(INDEX)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, root = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.zst"
        compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=True)
        frames: list[tuple[int, int]] = []
        start, buffer, waiting = 0, bytearray(), []

        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            def end_frame() -> pa.RecordBatch:
                nonlocal start, buffer, waiting
                frame = compressor.compress(bytes(buffer))
                out.write(frame)
                frames.append((len(frame), len(buffer)))
                rows = [(record_id(p), p, name, start, len(frame), at, size) for p, at, size in waiting]
                start, buffer, waiting = start + len(frame), bytearray(), []
                return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), index)], schema=index)

            for batch in batches:
                for page_id, url, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                    record = warc_record(page_id, url, payload, first, date)
                    waiting.append((page_id, len(buffer), len(record)))
                    buffer += record
                    if len(buffer) >= frame_bytes:
                        yield end_frame()
            if waiting:
                yield end_frame()
            out.write(seek_table(frames))

    return saved(rows.select("page_id", "url", "payload", "first").mapInArrow(write, INDEX), "warc-index")


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the frames that ``index`` names (rows of ``RECORDS``).

    Frames are read on their own, so one large bundle spreads over many tasks,
    and a filtered index opens only the frames it needs.
    """
    schema = _arrow_schema(RECORDS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_input_file(f"{root}/{name}") as file:
                    file.seek(start)
                    rows = list(parse_records(zstandard.ZstdDecompressor().decompress(file.read(size))))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    frames = index.select("bundle", "frame_start", "frame_size").distinct()
    return frames.repartition(frames.count() // FRAMES_PER_TASK + 1).mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, date: str, min_bytes: int = 0) -> tuple[DataFrame, str]:
    """Archive ``pages (page_id, url, html)`` under the shared folder; the index and the folder."""
    folder = new_run_dir(pages.sparkSession, "warc")
    return write_bundles(mark_revisits(pages, min_bytes), folder, date), folder
