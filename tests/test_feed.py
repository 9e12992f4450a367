"""Feed ingestion: each message is a post or gets exactly one reason."""

from __future__ import annotations

import datetime as dt

from postpulse.operators import feed as FD

POST = ('{"id":5,"created_at":"2026-03-02T12:00:01Z","text":"caf\\u00e9 #food","retweet_count":0,'
        '"author":{"id":9,"screen_name":"s","friends_count":1},"extra":true}')

# Raw messages made up for the test, one per rule.
MESSAGES = [
    (0, POST, None),
    (1, "﻿" + POST, None),
    (2, '{"id":6,"created_at":"Mon Mar 02 12:00:01 +0000 2026"}', None),
    (3, "", "empty"),
    (4, '{"id":7,"created_at":"2026-03-02T12:00:01Z","text":"cut', "malformed"),
    (5, "[1, 2]", "malformed"),
    (6, '{"delete":{"status":{"id":1}}}', "notice"),
    (7, '{"limit":{"track":4}}', "notice"),
    (8, '{"id":"8","created_at":"2026-03-02T12:00:01Z"}', "invalid"),
    (9, '{"id":9,"created_at":"2026-03-02T12:00:01Z","retweet_count":"five"}', "invalid"),
    (10, '{"id":null,"created_at":"2026-03-02T12:00:01Z"}', "invalid"),
    (11, '{"id":11,"created_at":"yesterday"}', "invalid"),
    (12, '{"text":"no id"}', "invalid"),
]

# Made-up fields of a wrong JSON type, each in an otherwise valid message.
WRONG_FIELDS = [
    '"text":5', '"source":true', '"author":{"screen_name":5}', '"author":{"id":"9"}', '"author":"me"', '"place":{"name":{"a":1}}',
    '"place":{"id":7}', '"hashtag_entities":[{"text":"ok"},{"text":5}]', '"hashtag_entities":[5]', '"retweeted_status":{"text":1}',
    '"retweeted_status":{"created_at":"never"}', '"geo":{"latitude":"NaN"}', '"geo":{"latitude":"1.5"}', '"retweet_count":1.5',
]
RIGHT_FIELDS = [
    '"text":null', '"author":{"screen_name":null,"more":5}', '"place":null', '"geo":{"latitude":1,"longitude":null}',
    '"hashtag_entities":[]', '"hashtag_entities":[{"text":null},null]', '"name":5', '"retweeted_status":{"text":"t","lang":{"a":1}}',
]


def test_reasons_and_posts(spark):
    t = dt.datetime(2026, 3, 2, 12, 0, 5)
    df = spark.createDataFrame([(o, t, v) for o, v, _ in MESSAGES], "msg_offset bigint, received_at timestamp, value string")
    posts, rejected = FD.ingest(df)
    reasons = {r.msg_offset: r.reason for r in rejected.collect()}
    assert reasons == {o: r for o, _, r in MESSAGES if r is not None}
    got = {r.msg_offset: r for r in posts.collect()}
    assert sorted(got) == [0, 1, 2]
    assert got[0].text == "café #food" and got[0].author.friends_count == 1
    assert got[0].created_at == dt.datetime(2026, 3, 2, 12, 0, 1) and got[0].arrived_at == t
    assert got[2].created_at == dt.datetime(2026, 3, 2, 12, 0, 1)
    assert posts.count() + rejected.count() == len(MESSAGES)


def test_every_field_must_have_its_type(spark):
    t = dt.datetime(2026, 3, 2, 12, 0, 5)
    rows = [(k, t, '{"id":1,"created_at":"2026-03-02T12:00:01Z",' + field + "}") for k, field in enumerate(WRONG_FIELDS + RIGHT_FIELDS)]
    df = spark.createDataFrame(rows, "msg_offset bigint, received_at timestamp, value string")
    posts, rejected = FD.ingest(df)
    assert {(r.msg_offset, r.reason) for r in rejected.collect()} == {(k, "invalid") for k in range(len(WRONG_FIELDS))}
    assert posts.count() == len(RIGHT_FIELDS)


def test_report_law_on_table(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    posts, _ = FD.ingest(messages)
    report = FD.quarantine_report(messages).collect()
    assert posts.count() + sum(r.messages for r in report) == messages.count()
