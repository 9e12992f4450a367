"""Archive records: the loader against a plain-Python reading, and round trips."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from postpulse.schema import POSTS_SCHEMA
from postpulse.sinks import files

START = re.compile(r"\d+\|[^|]*\|\d+\|\d+\|\d+\|")
DATE = re.compile(r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (\w{3}) (\d{2}) (\d{2}):(\d{2}):(\d{2}) (CST|CDT) (\d{4})")
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def python_records(content):
    """Records of one file by the archive's rules, written plainly."""
    if content == "":
        return []
    if content.endswith("\n"):
        content = content[:-1]
    records = []
    for line in content.split("\n"):
        if not records or START.match(line):
            records.append(line)
        else:
            records[-1] += "\n" + line
    return records


def python_clean(raw):
    if raw.count("|") != 18 or not raw.endswith("|"):
        return False
    f = raw.split("|")
    for i, bits in ((0, 63), (2, 31), (3, 31), (4, 31), (8, 63), (11, 63), (13, 31)):
        if f[i] and (not re.fullmatch(r"-?\d+", f[i]) or not -(2 ** bits) <= int(f[i]) < 2 ** bits):
            return False
    m = DATE.fullmatch(f[9])
    return bool(m) and m.group(2) in MONTHS


def invented_posts(spark):
    """Posts made up for the test, with separators, quotes and line breaks in values."""
    base = dt.datetime(2026, 3, 2, 12, 0, 1)
    rows = [
        (2028440190304911360, base, base + dt.timedelta(seconds=2), 'He said "food" | twice\nand\r\nleft',
         "<a>x</a>", 0, None, None, {"latitude": 37.5, "longitude": -0.25}, None, None, [{"text": "food"}],
         {"id": 100000000000000001, "screen_name": "a|b", "name": "N \"q\"", "location": "",
          "lang": "en", "friends_count": 1, "favourites_count": 2, "followers_count": 3}),
        (2, base, base + dt.timedelta(seconds=7), "diet", None, 4, 9, "bob", None,
         {"id": "p", "name": "n", "full_name": "f", "country": "c", "country_code": "cc", "place_type": "t"},
         {"id": 1, "created_at": base, "text": "t", "retweet_count": 1, "author_id": 5}, None,
         {"id": 7, "screen_name": "s", "name": None, "location": None, "lang": None,
          "friends_count": None, "favourites_count": 0, "followers_count": 0}),
    ]
    return spark.createDataFrame(rows, POSTS_SCHEMA)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_archive_round_trip(spark, fmt):
    from postpulse.streaming.jobs import archive_stream
    rows = archive_stream(invented_posts(spark), terms=())
    out = tempfile.mkdtemp(prefix="archive-")
    files.write_archive(rows, os.path.join(out, "a"), fmt)
    files.write_archive(rows, os.path.join(out, "a"), fmt)
    back = files.read_archive(spark, os.path.join(out, "a"), fmt)
    expected = rows.drop("line")
    if fmt == "csv":
        expected = expected.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                                     if t == "string" else F.col(c) for c, t in expected.dtypes])
    assert sorted(back.collect()) == sorted(expected.select(*back.columns).collect())


def test_text_archive_keeps_records_whole(spark):
    from postpulse.streaming.jobs import archive_stream
    rows = archive_stream(invented_posts(spark), terms=())
    out = tempfile.mkdtemp(prefix="archive-")
    files.write_archive(rows, os.path.join(out, "t"), "text")
    back = files.read_archive(spark, os.path.join(out, "t"), "text")
    assert sorted(r.value for r in back.collect()) == sorted(r.line for r in rows.collect())


def much_retweeted(spark):
    """A post made up for the test, retweeted more often than an int can count."""
    return invented_posts(spark).where("id = 2").withColumn("retweet_count", F.lit(3_000_000_000))


@pytest.mark.parametrize("fmt", ["parquet", "csv", "text"])
def test_archive_is_written_with_a_count_beyond_int(spark, tmp_path, fmt):
    from postpulse.streaming.jobs import archive_stream
    files.write_archive(archive_stream(much_retweeted(spark)), str(tmp_path / "a"), fmt)
    row = files.read_archive(spark, str(tmp_path / "a"), fmt).first()
    if fmt == "text":
        assert row.value.split("|")[13] == "3000000000"
    else:
        assert (row.tweet_Id, row.tweet_RetweetCount, row.tweet_Text) == (2, None, "diet")


def test_archive_stream_goes_on_past_a_count_beyond_int(spark, tmp_path):
    from postpulse.streaming import jobs
    invented_posts(spark).unionByName(much_retweeted(spark)).write.parquet(str(tmp_path / "posts"))
    jobs.await_all(jobs.start_archive(spark, str(tmp_path / "posts"), str(tmp_path), str(tmp_path / "ck"), preview=False, available_now=True))
    rows = files.read_archive(spark, str(tmp_path / "archive")).select("tweet_Id", "tweet_RetweetCount").collect()
    assert sorted(map(tuple, rows), key=str) == [(2, 4), (2, None), (2028440190304911360, 0)]


def test_archive_folder_read_back_as_typed_table(spark):
    """Writes archive text files laid out as the archive job does, with
    records made up for the test, and reads them back as a typed view."""
    from postpulse.sources.archive import read_archive as read_archive_folder
    from postpulse.sources.archive import read_archive_files
    root = tempfile.mkdtemp(prefix="archive-files-")
    folder = os.path.join(root, "posts.txt-1772452810000.data")
    os.makedirs(folder)
    good = ("7|sam|1|2|3|en|Town|Sam|42|Mon Mar 02 06:00:05 CST 2026||-1||0||src||hello\nworld|\n")
    shifted = "8|a|1|2|3|en|Lake|side|Al|43|Mon Mar 02 06:00:06 CST 2026||-1||0||src||text|\n"
    with open(os.path.join(folder, "part-00000"), "w") as fh:
        fh.write(good + shifted)
    with open(os.path.join(folder, "_SUCCESS"), "w") as fh:
        fh.write("")
    records = read_archive_folder(spark, root, view="archive_records")
    rows = spark.sql("SELECT clean, tweet_Id, tweet_Text, tweet_CreatedAt FROM archive_records ORDER BY rec_no").collect()
    assert [(r.clean, r.tweet_Id, r.tweet_Text) for r in rows] == [(True, 42, "hello\nworld"), (False, None, None)]
    assert rows[0].tweet_CreatedAt == dt.datetime(2026, 3, 2, 12, 0, 5)
    assert records.count() == 2
    times = {r.batch_time for r in read_archive_files(spark, root).collect()}
    assert times == {dt.datetime(2026, 3, 2, 12, 0, 10)}
