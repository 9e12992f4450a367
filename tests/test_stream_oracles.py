"""Streaming queries, run over the table as a finite stream, equal SQL over the
windows that closed before the last arrival minus the watermark delay."""

from __future__ import annotations

import pytest

from postpulse.plans import streams
from postpulse.plans import trends as T
from tests.oracle import assert_same_rows

CASES = [
    (streams.trending_topics, T.TRENDING_TOPICS_SQL),
    (streams.topic_monitor, T.TOPIC_MONITOR_SQL),
    (streams.sliding_trends_stream, T.SLIDING_TRENDS_STREAM_SQL),
    (streams.write_trends, T.WRITE_TRENDS_SQL),
    (streams.feed_hub, streams.FEED_HUB_SQL),
    (streams.live_trend_reports, T.LIVE_TREND_REPORTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)
