"""Declared schemas of the tables the library reads and writes.

Nothing is inferred: streams and JSON feeds are parsed against these types.
"""

from pyspark.sql import types as T

AUTHOR_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("friends_count", T.IntegerType()),
    T.StructField("favourites_count", T.IntegerType()),
    T.StructField("followers_count", T.IntegerType()),
])

GEO_TYPE = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

PLACE_TYPE = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("id", "name", "full_name", "country", "country_code", "place_type")
])

RETWEETED_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("author_id", T.LongType()),
])

HASHTAG_ENTITIES_TYPE = T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))

# One landed post per row; a post delivered twice appears twice.
POSTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("in_reply_to_user_id", T.LongType()),
    T.StructField("in_reply_to_screen_name", T.StringType()),
    T.StructField("geo", GEO_TYPE),
    T.StructField("place", PLACE_TYPE),
    T.StructField("retweeted_status", RETWEETED_TYPE),
    T.StructField("hashtag_entities", HASHTAG_ENTITIES_TYPE),
    T.StructField("author", AUTHOR_TYPE),
])

POST_COLUMNS = [f.name for f in POSTS_SCHEMA.fields]

# The archive record: 18 fields in the order the archive job writes them.
ARCHIVE_FIELDS = [
    ("tweet_user_Id", T.LongType()),
    ("tweet_user_ScreenName", T.StringType()),
    ("tweet_user_FriendsCount", T.IntegerType()),
    ("tweet_user_FavouritesCount", T.IntegerType()),
    ("tweet_user_FollowersCount", T.IntegerType()),
    ("tweet_user_Lang", T.StringType()),
    ("tweet_user_Location", T.StringType()),
    ("tweet_user_Name", T.StringType()),
    ("tweet_Id", T.LongType()),
    ("tweet_CreatedAt", T.TimestampType()),
    ("tweet_GeoLocation", T.StringType()),
    ("tweet_InReplyToUserId", T.LongType()),
    ("tweet_Place", T.StringType()),
    ("tweet_RetweetCount", T.IntegerType()),
    ("tweet_RetweetedStatus", T.StringType()),
    ("tweet_Source", T.StringType()),
    ("tweet_InReplyToScreenName", T.StringType()),
    ("tweet_Text", T.StringType()),
]
ARCHIVE_COLUMNS = [name for name, _ in ARCHIVE_FIELDS]
ARCHIVE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in ARCHIVE_FIELDS])
ARCHIVE_BATCH_SCHEMA = T.StructType(
    ARCHIVE_SCHEMA.fields + [T.StructField("batch_time", T.TimestampType())])

# Search document built for each post.
DOC_COLUMNS = ["id", "user", "created_at", "location", "text", "hashtags",
               "retweet", "language", "sentiment"]

TREND_SCHEMA = T.StructType([
    T.StructField("window_length", T.IntegerType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("total_topics", T.LongType()),
])

REPORT_SCHEMA = "window_length int, window_end timestamp, line_no int, line string"

PROFILE_FILE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("freq", T.MapType(T.StringType(), T.LongType())),
    T.StructField("n_words", T.ArrayType(T.LongType())),
])
