"""Text files that keep growing, followed as a stream of their complete lines.

Spark's file streams read each file once.  This source remembers how far it has read every
file, in bytes, and takes only what was appended since.  A last line without its line
break waits until it is complete.  Offsets go to the stream's checkpoint, so a restart
goes on where the last batch ended.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from postpulse.schema import POSTS_SCHEMA

_BLOCK = 1 << 20


class Stretch(InputPartition):
    """The lines of ``path`` that start in ``[start, end)``; ``first`` is the start of a line."""

    def __init__(self, path: str, first: int, start: int, end: int):
        self.path, self.first, self.start, self.end = path, first, start, end


def last_line_end(file: pa.NativeFile, start: int, end: int) -> int:
    """The place after the last line break in ``[start, end)``; ``start`` if there is none."""
    while end > start:
        low = max(start, end - _BLOCK)
        file.seek(low)
        found = file.read(end - low).rfind(b"\n")
        if found >= 0:
            return low + found + 1
        end = low
    return start


def lines_from(file: pa.NativeFile, first: int, start: int, end: int) -> Iterator[list[bytes]]:
    """The complete lines that start in ``[start, end)``, in blocks.

    A stretch other than the ``first`` one begins behind the line that runs into it.
    """
    file.seek(at := start if start == first else start - 1)
    held, skip = b"", start != first
    while at < end or held:
        block = file.read(_BLOCK)
        if not block:
            return
        *lines, rest = (held + block).split(b"\n")
        lengths, out = at, []
        for line in lines:
            if skip:
                skip = False
            elif lengths < end:
                out.append(line)
            lengths += len(line) + 1
        at, held = lengths, rest
        if out:
            yield out
        if at >= end:
            return


class GrowingLinesReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self._files, self._folder = fs.FileSystem.from_uri(options["path"])
        self._uri, self._split = options["path"], int(options.get("splitBytes", 64 << 20))

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """How far each file has complete lines."""
        if not hasattr(self, "_ends"):
            self._ends: dict[str, int] = {}
        for info in self._files.get_file_info(fs.FileSelector(self._folder, allow_not_found=True)):
            known = self._ends.get(info.base_name, 0)
            if info.is_file and info.size > known and info.base_name[0] not in "._":
                with self._files.open_input_file(info.path) as file:
                    self._ends[info.base_name] = last_line_end(file, known, info.size)
        return dict(self._ends)

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        return [Stretch(f"{self._folder}/{name}", start.get(name, 0), low, min(low + self._split, high))
                for name, high in end.items() for low in range(start.get(name, 0), high, self._split)]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self._uri)
        with files.open_input_file(partition.path) as file:
            for lines in lines_from(file, partition.first, partition.start, partition.end):
                read_at = pa.array([time.time_ns() // 1000] * len(lines), pa.timestamp("us", "UTC"))
                yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()).cast(pa.string()), read_at], ["value", "read_at"])

    def __getstate__(self) -> dict:
        return {"_uri": self._uri, "_split": self._split}


class GrowingLines(DataSource):
    """Options: ``path``, a folder's URI or absolute path, and ``splitBytes``, the most one task reads."""

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return "value string, read_at timestamp"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return GrowingLinesReader(dict(self.options))


def follow_lines(spark: SparkSession, folder: str, split_bytes: int = 64 << 20) -> DataFrame:
    """``value`` and ``read_at`` of every line appended to the files in ``folder``."""
    spark.dataSource.register(GrowingLines)
    return spark.readStream.format("growing_lines").option("splitBytes", split_bytes).load(folder)


def follow_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed posts from growing files of JSON lines, with the time of reading as ``arrived_at``."""
    post = F.from_json("value", POSTS_SCHEMA, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"})
    lines = follow_lines(spark, folder).where("trim(value) != ''").select(post.alias("post"), "read_at")
    return lines.select(*[F.col("read_at" if c == "arrived_at" else f"post.{c}").alias(c) for c in POSTS_SCHEMA.fieldNames()])
