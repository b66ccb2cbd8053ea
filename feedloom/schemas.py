"""Declared schemas of the inputs and of the tables this library writes.

Nothing is inferred from data: every read names its columns and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("screen_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
    ]
)
PLACE = T.StructType([T.StructField("country_code", T.StringType())])
HASHTAG = T.StructType([T.StructField("text", T.StringType())])
ENTITIES = T.StructType([T.StructField("hashtags", T.ArrayType(HASHTAG))])

# The fields of one post as the provider sends it.  retweet_count is a string
# so that a value such as '100+' survives until it is hashed.
POST_FIELDS = [
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweet_count", T.StringType()),
    T.StructField("user", USER),
    T.StructField("place", PLACE),
    T.StructField("entities", ENTITIES),
]

# Landed posts: one decoded post per row with its landing sequence number.
FEED_POSTS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        *POST_FIELDS,
    ]
)

# One JSON message per line, as received.
FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("connection_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# The JSON layout of a feed message; the provider's own post id is read too.
FEED_MESSAGE = T.StructType([T.StructField("id", T.LongType()), *POST_FIELDS])

STAGED_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

LEXICON = T.StructType(
    [T.StructField("lemma", T.StringType()), T.StructField("pos", T.StringType())]
)

TRACKED_TERMS = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("active", T.BooleanType()),
    ]
)

# The ten stored fields of the raw table, in stored order.
RAW_FIELDS = [
    T.StructField("post_id", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("followers", T.IntegerType()),
    T.StructField("friends", T.IntegerType()),
    T.StructField("time_of_day", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("hashtags", T.StringType()),
    T.StructField("retweets", T.IntegerType()),
    T.StructField("text", T.StringType()),
]
RAW_COLUMNS = [f.name for f in RAW_FIELDS]

# The raw post table: stored fields, the full event time, and the day key.
POSTS_RAW = T.StructType(
    [
        *RAW_FIELDS,
        T.StructField("event_time", T.TimestampType()),
        T.StructField("day", T.DateType()),
    ]
)

# Staged raw rows read from tab-separated files carry no event time.
STAGED_RAW = T.StructType([*RAW_FIELDS, T.StructField("day", T.DateType())])

POST_SENTENCES = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("post_id", T.StringType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("hashtags", T.StringType()),
        T.StructField("retweets", T.IntegerType()),
    ]
)

INDEX_MEASURES = [
    T.StructField("post_count", T.LongType()),
    T.StructField("post_ids", T.StringType()),
    T.StructField("retweet_sum", T.LongType()),
]
WORD_INDEX = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("word", T.StringType()),
        T.StructField("adj", T.BooleanType()),
        T.StructField("adv", T.BooleanType()),
        T.StructField("verb", T.BooleanType()),
        T.StructField("noun", T.BooleanType()),
        *INDEX_MEASURES,
    ]
)
PATTERN_INDEX = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("first", T.StringType()),
        T.StructField("second", T.StringType()),
        T.StructField("last", T.StringType()),
        *INDEX_MEASURES,
    ]
)
HASHTAG_INDEX = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("hashtag", T.StringType()),
        *INDEX_MEASURES,
    ]
)

DERIVED_TABLES = {
    "post_sentences": POST_SENTENCES,
    "word_index": WORD_INDEX,
    "pattern_index": PATTERN_INDEX,
    "hashtag_index": HASHTAG_INDEX,
}

# Tables behind searches and range reports, also partitioned by day.
WORD_POSITIONS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("word", T.StringType()),
        T.StructField("post_id", T.StringType()),
        T.StructField("wording", T.LongType()),
        T.StructField("positions", T.ArrayType(T.IntegerType())),
    ]
)
POST_NUMBERS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("post_number", T.IntegerType()),
        T.StructField("post_id", T.StringType()),
    ]
)
BLOCK_INDEX = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("block_no", T.IntegerType()),
        T.StructField("post_count", T.LongType()),
        T.StructField("post_numbers", T.ArrayType(T.IntegerType())),
        T.StructField("retweet_sum", T.LongType()),
    ]
)
ACCOUNT_SUMMARIES = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("lang", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("posts", T.LongType()),
        T.StructField("accounts", T.BinaryType()),
    ]
)

PARTS_OF_SPEECH = ("adj", "adv", "verb", "noun")
