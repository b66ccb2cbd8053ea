"""Find the post that each retweet passes on, by the account it names and the words it repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import clean_text_col, line_feeds_to_spaces
from feedloom.operators.asof import latest_before
from feedloom.operators.graph import checkpointed

# A retweet marker followed by the account it names, and the text after that name.
RETWEET_OF = r"(?s)(?:^|[ \t])RT:?[ \t]+@([A-Za-z0-9_]+)(.*)"


def _opening(text, length):
    """A digest of the first ``length`` characters; equal openings have equal digests."""
    return F.unhex(F.md5(F.substring(text, F.lit(1), length)))


def retweet_sources(posts: DataFrame) -> DataFrame:
    """(line_id, name, source_line_id, same_text, delay_seconds): one row for each retweet in ``posts``.

    ``posts`` has line_id, screen_name, text and event_time, none of them null.  The source is the
    named account's latest earlier post whose cleaned text starts with the
    retweet's (``same_text``), or else its latest earlier post; of posts written
    in one second the largest line_id counts.  Without any, the last three columns are null.

    No retweet is paired with all posts of its account.  Each post is filed under
    its openings instead, of just the lengths that retweets of the account have,
    and a retweet looks up the latest post under its own text.  The empty opening
    stands for any text.
    """
    text = line_feeds_to_spaces(F.col("text"))
    name = F.nullif(F.regexp_extract(text, RETWEET_OF, 1), F.lit(""))
    cleaned = checkpointed(
        posts.select(
            "line_id",
            "screen_name",
            F.unix_seconds("event_time").alias("seconds"),
            F.coalesce(clean_text_col(text), F.lit("")).alias("clean"),
            name.alias("name"),
            F.when(name.isNotNull(), F.coalesce(clean_text_col(F.regexp_extract(text, RETWEET_OF, 2)), F.lit(""))).alias("repeated"),
        )
    )
    retweets = cleaned.where("name is not null")
    lengths = retweets.groupBy(F.col("name").alias("screen_name")).agg(F.collect_set(F.length("repeated")).alias("lengths"))
    wanted = F.explode(F.array_distinct(F.array(F.lit(0), F.length("repeated"))))
    questions = retweets.select("line_id", F.col("name").alias("account"), "seconds", "repeated", wanted.alias("length"))
    questions = questions.select("line_id", "account", "seconds", "length", _opening(F.col("repeated"), F.col("length")).alias("opening"))

    filed = cleaned.join(lengths, "screen_name").select(F.col("screen_name").alias("account"), "seconds", F.col("line_id").alias("source"), "clean", "lengths")
    any_text = filed.select("account", "seconds", "source", _opening(F.col("clean"), F.lit(0)).alias("opening"))
    fitting = F.explode(F.filter("lengths", lambda n: (n > 0) & (n <= F.length("clean"))))
    openings = filed.select("account", "seconds", "source", "clean", fitting.alias("length"))
    openings = openings.select("account", "seconds", "source", _opening(F.col("clean"), F.col("length")).alias("opening"))
    repeated = openings.join(questions.where("length > 0").select("account", "opening"), ["account", "opening"], "left_semi")

    found = latest_before(questions, any_text.unionByName(repeated), ["account", "opening"], "seconds", "source")
    best = found.groupBy("line_id", "account", "seconds").agg(
        F.max(F.when(F.col("length") > 0, F.col("latest"))).alias("same"), F.max("latest").alias("any")
    )
    source = F.coalesce("same", "any")
    return best.select(
        "line_id",
        F.col("account").alias("name"),
        source["source"].alias("source_line_id"),
        F.when(source.isNotNull(), F.col("same").isNotNull()).alias("same_text"),
        (F.col("seconds") - source["seconds"]).alias("delay_seconds"),
    )
