"""Active accounts over any range of days, from summaries stored once per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 13  # log2 of a sketch's registers: about 1.2% standard error


def summarise_days(posts: DataFrame) -> DataFrame:
    """(day, lang, country, posts, accounts): per group the number of posts and a sketch of their accounts."""
    return posts.groupBy("day", "lang", "country").agg(
        F.count(F.lit(1)).alias("posts"), F.hll_sketch_agg("screen_name", SKETCH_SIZE).alias("accounts")
    )


def active_accounts(summaries: DataFrame, ranges: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Posts and estimated distinct accounts of the ranges that end on each day with posts.

    Returns (last_day, days, grouping, lang, country, posts, accounts_est).
    ``grouping`` is all, lang, country or lang_country; columns outside it are
    null, and null values form a group of their own.  Sketches merge without
    loss, so a range is as exact as a day, and no post is read again.
    """
    last_days = summaries.select(F.col("day").alias("last_day")).distinct()
    spans = F.array(*[F.lit(d) for d in ranges])
    reach = F.flatten(F.transform(spans, lambda d: F.transform(F.sequence(F.lit(0), d - 1), lambda i: F.struct(d.alias("days"), F.date_add("day", i).alias("last_day")))))
    spread = summaries.select("lang", "country", "posts", "accounts", F.inline(reach)).join(last_days, "last_day", "left_semi")
    measures = [F.sum("posts").alias("posts"), F.hll_union_agg("accounts").alias("accounts")]
    finest = spread.groupBy("last_day", "days", "lang", "country").agg(*measures)
    keys = [F.col("last_day"), F.col("days")]
    lang, country = F.col("lang"), F.col("country")
    rolled = finest.groupingSets([keys, [*keys, lang], [*keys, country], [*keys, lang, country]], *keys, lang, country)
    # A grouping set's number has a bit for each column it leaves out.
    names = F.element_at(F.array(*[F.lit(n) for n in ("lang_country", "lang", "country", "all")]), (F.grouping_id() + 1).cast("int"))
    return rolled.agg(names.alias("grouping"), *measures).select(
        "last_day", "days", "grouping", "lang", "country", "posts", F.hll_sketch_estimate("accounts").alias("accounts_est")
    )
