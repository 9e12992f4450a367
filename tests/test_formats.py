"""Output formats checked against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from postpulse.functions import formats
from postpulse.functions.time import archive_date, iso_instant


def python_plain(x: float) -> str:
    """Shortest round-tripping text of a double, as a plain decimal with a point."""
    text = format(Decimal(repr(x)), "f")
    return text if "." in text else text + ".0"


def test_geo_string_matches_python(spark, sf001, odd):
    for folder in (sf001, odd):
        posts = spark.read.parquet(f"{folder}/posts.parquet")
        rows = posts.select("geo", formats.geo_string().alias("s")).collect()
        for r in rows:
            g = r.geo
            if g is None or g.latitude is None or g.longitude is None:
                assert r.s is None
            else:
                assert r.s == f"{python_plain(g.latitude)},{python_plain(g.longitude)}"


def test_plain_double_edge_values(spark):
    values = [0.0, -12.5, 1e-05, 0.0001, 123456789.0, -0.000123, 37.919995, 1e21]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select(formats.plain_double(F.col("x")).alias("s")).collect()]
    assert got == [python_plain(v) for v in values]


def test_time_formats_ignore_session_zone(spark):
    ts = [dt.datetime(2026, 3, 2, 12, 0, 21), dt.datetime(2026, 7, 1, 5, 0, 0), dt.datetime(2026, 11, 1, 6, 30, 0),
          dt.datetime(2026, 11, 1, 7, 30, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        shifted = spark.createDataFrame([(t,) for t in ts], "t timestamp")
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append([(r.a, r.b) for r in shifted.select(iso_instant("t").alias("a"),
                                                           archive_date("t").alias("b")).collect()])
    spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
    assert results[0] == [
        ("2026-03-02T12:00:21Z", "Mon Mar 02 06:00:21 CST 2026"),
        ("2026-07-01T05:00:00Z", "Wed Jul 01 00:00:00 CDT 2026"),
        ("2026-11-01T06:30:00Z", "Sun Nov 01 01:30:00 CDT 2026"),
        ("2026-11-01T07:30:00Z", "Sun Nov 01 01:30:00 CST 2026"),
    ]
    assert df.count() == 4
