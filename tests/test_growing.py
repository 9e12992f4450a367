"""Files that grow while they are followed, with lines made up for the test."""

from __future__ import annotations

import json
import random

import pyarrow as pa

from postpulse.sources.growing import last_line_end, lines_from
from postpulse.streaming import jobs


def test_lines_are_read_once_for_any_split():
    draw = random.Random(11)
    lines = [bytes(draw.choices(b"ab", k=draw.choice([0, 1, 5, 40]))) for _ in range(80)]
    data = b"\n".join(lines) + b"\nunfinished"
    file = pa.BufferReader(data)
    end = last_line_end(file, 0, len(data))
    assert end == len(data) - len(b"unfinished")
    for split in (1, 3, 7, 50, 10_000):
        got = [line for low in range(0, end, split) for block in lines_from(file, 0, low, min(low + split, end)) for line in block]
        assert got == lines


def test_appended_lines_arrive_once_each(spark, tmp_path):
    feed, out, ck = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "ck")
    feed.mkdir()

    def line(id):
        return json.dumps({"id": id, "created_at": "2026-03-02T12:00:01Z", "text": f"é\n{id}", "author": {"id": id}}) + "\n"

    def append(name, text):
        with open(feed / name, "ab") as file:
            file.write(text)
        jobs.start_following(spark, str(feed), out, ck, available_now=True).awaitTermination()
        rows = spark.read.parquet(f"{out}/posts").collect()
        assert all(r.arrived_at and r.created_at.minute == 0 and r.text == f"é\n{r.id}" and r.author.id == r.id for r in rows)
        return sorted(r.id for r in rows)

    cut = line(3).encode()
    assert append("a.json", (line(1) + line(2)).encode() + cut[:30]) == [1, 2]
    assert append("a.json", cut[30:]) == [1, 2, 3]
    assert append("b.json", line(4).encode()) == [1, 2, 3, 4]
    assert append("b.json", b"") == [1, 2, 3, 4]
