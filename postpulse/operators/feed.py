"""Parsing raw feed messages into typed posts, with a quarantine for the rest.

A message is a post when it is one JSON object whose ``id`` is a JSON integer,
whose ``created_at`` is an ISO-8601 UTC instant or the feed's
``Mon Mar 02 12:00:01 +0000 2026`` form, and whose present fields all fit the
declared post types.  Unknown keys are ignored.  Every other message gets one
reason: ``empty``, ``malformed`` (not one JSON object), ``notice`` (a delete or
limit notice without an id) or ``invalid``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.schema import POSTS_SCHEMA, RETWEETED_TYPE

_CORRUPT = "_corrupt_record"

# The feed's older date form: day name, month, day, time, offset, year.
FEED_DATE = r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (\w{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4})\z"
ISO_DATE = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:?\d{2})\z"


def _message_schema() -> T.StructType:
    """The post schema as sent by the feed: times as strings, no arrival time."""
    rt = T.StructType([T.StructField(f.name, T.StringType() if f.name == "created_at" else f.dataType)
                       for f in RETWEETED_TYPE.fields])
    fields = []
    for f in POSTS_SCHEMA.fields:
        if f.name == "arrived_at":
            continue
        if f.name == "created_at":
            fields.append(T.StructField("created_at", T.StringType()))
        elif f.name == "retweeted_status":
            fields.append(T.StructField("retweeted_status", rt))
        else:
            fields.append(f)
    fields.append(T.StructField(_CORRUPT, T.StringType()))
    return T.StructType(fields)


MESSAGE_SCHEMA = _message_schema()


def feed_time(text: Column) -> Column:
    """Instant of a feed date string in either accepted form; NULL otherwise."""
    iso = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    old = F.try_to_timestamp(F.regexp_extract(text, FEED_DATE, 1), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return (F.when(text.rlike(ISO_DATE), iso)
            .when(text.rlike(FEED_DATE), old))


def _kinds_fit(value: Column, path: str, declared: T.DataType) -> Column:
    """True where what ``value`` holds at ``path`` has the JSON types of ``declared``, or is missing.

    The typed parse refuses wrong numbers and shapes itself, but turns any value into text and
    the text "NaN" into a number.
    """
    found = F.try_variant_get(value, path, "variant")
    if isinstance(declared, T.StructType):
        return reduce(and_, [_kinds_fit(value, f"{path}.{f.name}", f.dataType) for f in declared.fields])
    if isinstance(declared, T.ArrayType):
        elements = F.try_variant_get(value, path, "array<variant>")
        return F.coalesce(F.forall(elements, lambda e: _kinds_fit(e, "$", declared.elementType)), F.lit(True))
    if isinstance(declared, T.StringType):
        return F.coalesce(F.schema_of_variant(found).isin("STRING", "VOID"), F.lit(True))
    if isinstance(declared, T.DoubleType):
        return F.coalesce(F.schema_of_variant(found) != "STRING", F.lit(True))
    return F.lit(True)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Adds ``body`` (the text without a leading byte-order mark), ``msg`` (the
    parsed struct), ``created`` and ``reason`` (NULL for posts)."""
    body = F.regexp_replace(F.col("value"), "\\A\\uFEFF", "")
    df = messages.withColumn("body", body)
    keys = F.json_object_keys("body")
    parsed = F.from_json("body", MESSAGE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    df = df.withColumn("keys", keys).withColumn("msg", parsed)
    created = feed_time(F.col("msg.created_at"))
    rt_text = F.col("msg.retweeted_status.created_at")
    rt_created = feed_time(rt_text)
    # As the only element of an array, text after the object makes the array invalid or longer.
    df = df.withColumn("json", F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]"))))
    json = F.col("json")
    is_object = F.col("keys").isNotNull() & json.isNotNull() & F.try_variant_get(json, "$[1]", "variant").isNull()
    fits = (F.col(f"msg.{_CORRUPT}").isNull() & F.col("msg.id").isNotNull() & created.isNotNull()
            & (rt_text.isNull() | rt_created.isNotNull()) & _kinds_fit(json, "$[0]", MESSAGE_SCHEMA))

    def has(key: str) -> Column:
        return F.array_contains(F.col("keys"), F.lit(key))

    reason = (F.when(F.col("body") == "", F.lit("empty"))
              .when(~is_object, F.lit("malformed"))
              .when(~has("id") & (has("delete") | has("limit")), F.lit("notice"))
              .when(~fits, F.lit("invalid")))
    return df.withColumns({"created": created, "rt_created": rt_created, "reason": reason}).drop("json")


def parse_posts(classified: DataFrame) -> DataFrame:
    """Typed posts of the messages that are posts; ``arrived_at`` is delivery time."""
    m = F.col("msg")
    r = m["retweeted_status"]
    rt = F.when(r.isNotNull(), F.struct(
        r["id"].alias("id"), F.col("rt_created").alias("created_at"), r["text"].alias("text"),
        r["retweet_count"].alias("retweet_count"), r["author_id"].alias("author_id")))
    cols = []
    for f in POSTS_SCHEMA.fields:
        if f.name == "created_at":
            cols.append(F.col("created").alias("created_at"))
        elif f.name == "arrived_at":
            cols.append(F.col("received_at").alias("arrived_at"))
        elif f.name == "retweeted_status":
            cols.append(rt.alias("retweeted_status"))
        else:
            cols.append(m[f.name].alias(f.name))
    return classified.where(F.col("reason").isNull()).select("msg_offset", *cols)


def quarantine(classified: DataFrame) -> DataFrame:
    """``(msg_offset, received_at, reason, value)`` of every rejected message."""
    return classified.where(F.col("reason").isNotNull()).select("msg_offset", "received_at", "reason", "value")


def ingest(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(posts, rejected)`` from ``(msg_offset, received_at, value)`` messages."""
    classified = classify_messages(messages)
    return parse_posts(classified), quarantine(classified)


def quarantine_report(messages: DataFrame) -> DataFrame:
    """Rejected messages per reason."""
    _, rejected = ingest(messages)
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
