"""Output formats: archive records, author lines, positions, messages, report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.time import archive_date

# JSON for nested objects in archive rows: compact, NULL fields omitted,
# timestamps as UTC instants with milliseconds.
NESTED_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC",
                       "ignoreNullFields": "true"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nested_json(c) -> Column:
    """A struct as compact JSON; NULL stays NULL."""
    return F.when(_col(c).isNotNull(), F.to_json(_col(c), NESTED_JSON_OPTIONS))


def plain_double(c) -> Column:
    """A double as a plain decimal with at least one digit after the point and
    no exponent: the shortest text that reads back to the same value."""
    x = _col(c)
    s = x.cast("string")
    magnitude = F.abs(x)
    exact = (F.when(magnitude < 1, x.try_cast("decimal(38,37)").cast("string"))
             .when(magnitude < 1e19, x.try_cast("decimal(38,18)").cast("string"))
             .otherwise(x.try_cast("decimal(38,0)").cast("string")))
    exact = F.regexp_replace(exact, r"(\.\d*?)0+$", "$1")
    exact = F.regexp_replace(exact, r"\.$", ".0")
    exact = F.when(exact.contains("."), exact).otherwise(F.concat(exact, F.lit(".0")))
    return F.when(s.contains("E") & exact.isNotNull(), exact).otherwise(s)


def geo_string(geo="geo") -> Column:
    """``lat,lon``; NULL without a position or with either coordinate NULL."""
    g = _col(geo)
    return F.concat(plain_double(g["latitude"]), F.lit(","), plain_double(g["longitude"]))


def author_summary(author="author") -> Column:
    """``name@location@followers@friends@favourites``; NULL prints as ``null``,
    an empty string as nothing, so every line has four separators of its own."""
    a = _col(author)
    parts = [a["name"], a["location"], a["followers_count"], a["friends_count"], a["favourites_count"]]
    return F.concat_ws("@", *[F.coalesce(p.cast("string"), F.lit("null")) for p in parts])


def archive_values(prefix: str = "") -> list[Column]:
    """The 18 archive values of a post row, in archive order, with their types.

    A retweet count above the range of int is NULL.
    """
    def c(name):
        return F.col(prefix + name)
    return [
        c("author.id").alias("tweet_user_Id"),
        c("author.screen_name").alias("tweet_user_ScreenName"),
        c("author.friends_count").alias("tweet_user_FriendsCount"),
        c("author.favourites_count").alias("tweet_user_FavouritesCount"),
        c("author.followers_count").alias("tweet_user_FollowersCount"),
        c("author.lang").alias("tweet_user_Lang"),
        c("author.location").alias("tweet_user_Location"),
        c("author.name").alias("tweet_user_Name"),
        c("id").alias("tweet_Id"),
        c("created_at").alias("tweet_CreatedAt"),
        nested_json(c("geo")).alias("tweet_GeoLocation"),
        F.coalesce(c("in_reply_to_user_id"), F.lit(-1).cast("bigint")).alias("tweet_InReplyToUserId"),
        nested_json(c("place")).alias("tweet_Place"),
        c("retweet_count").try_cast("int").alias("tweet_RetweetCount"),
        nested_json(c("retweeted_status")).alias("tweet_RetweetedStatus"),
        c("source").alias("tweet_Source"),
        c("in_reply_to_screen_name").alias("tweet_InReplyToScreenName"),
        c("text").alias("tweet_Text"),
    ]


def delimited_record(sep: str = "|") -> Column:
    """One archive text record of a post row: 18 fields, each followed by ``sep``.

    NULL and empty print as nothing; nothing is escaped, so separators and line
    breaks inside values stay as they are.
    """
    values = archive_values()
    values[9] = archive_date(F.col("created_at"))
    values[13] = F.col("retweet_count")
    pieces = []
    for v in values:
        pieces.append(F.coalesce(v.cast("string"), F.lit("")))
        pieces.append(F.lit(sep))
    return F.concat(*pieces)


def language_code(language, upper: bool = False) -> Column:
    """The language as shown downstream: ``unknown`` when NULL, optionally upper-cased."""
    code = F.coalesce(_col(language), F.lit("unknown"))
    return F.upper(code) if upper else code


def enrichment_message(text, language, sentiment) -> Column:
    """``text::<text>    language::<LANG>    sentiment::<LABEL>``."""
    return F.concat(F.lit("text::"), F.coalesce(_col(text), F.lit("")),
                    F.lit("    language::"), language_code(language, upper=True),
                    F.lit("    sentiment::"), F.coalesce(_col(sentiment), F.lit("")))


def report_header(length_seconds, total) -> Column:
    """First line of a trend report: a newline, then the window length and its topic count."""
    return F.format_string("\nPopular topics in last %d seconds (%d total):",
                           _col(length_seconds).cast("int"), _col(total).cast("bigint"))


def report_line(tag, n) -> Column:
    return F.format_string("%s (%d tweets)", _col(tag), _col(n).cast("bigint"))
