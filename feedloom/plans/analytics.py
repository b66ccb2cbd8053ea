"""Approximate statistics, graphs, profiles, near duplicates and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import mentions_col, split_tags_col
from feedloom import schemas
from feedloom.operators import approx, audience, graph, profiles, retweets
from feedloom.operators import index as ix
from feedloom.operators.ingest import distinct_lines, spread_lines, with_event_time
from feedloom.operators.models import (
    POPULARITY_COLUMNS,
    fit_language_model,
    fit_popularity_model,
    language_label,
    popularity_features,
    predict_language,
    score_popularity,
)
from feedloom.operators.neardup import near_duplicate_groups
from feedloom.operators.reports import folded
from feedloom.operators.text import post_sentences
from feedloom.plans import common
from feedloom.session import fresh_dir
from feedloom.sources.tables import fresh_database, publish_days


def _dated_raw(spark: SparkSession, folder: str) -> DataFrame:
    return common.raw(spark, folder).where(F.col("day").isNotNull())


def approx_distinct_accounts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts (within 5%) and exact raw rows per day."""
    return approx.distinct_accounts_daily(_dated_raw(spark, folder))


def approx_distinct_words_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary (within 2%) and exact word occurrences per day."""
    words = ix.word_occurrences(post_sentences(common.raw(spark, folder)))
    return approx.distinct_words_daily(words)


def active_accounts_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Store day summaries of all posts; from them alone, estimate daily, weekly and monthly active accounts."""
    posts = spread_lines(common.feed_posts(spark, folder).where("text is not null and user.screen_name is not null"))
    country = F.nullif(F.upper("place.country_code"), F.lit(""))
    dated = with_event_time(distinct_lines(posts)).where("day is not null").select("day", "user.screen_name", "user.lang", country.alias("country"))
    table = f"{fresh_database(spark, 'audience')}.account_summaries"
    publish_days(spark, audience.summarise_days(dated), table, schemas.ACCOUNT_SUMMARIES, count=False)
    return audience.active_accounts(spark.table(table))


def approx_follower_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile followers per day within 1% rank error."""
    return approx.follower_quantiles_daily(_dated_raw(spark, folder))


def approx_hashtag_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Case-folded tags holding at least 1% of a day's tag occurrences."""
    occ = ix.hashtag_occurrences(common.raw(spark, folder)).withColumn("hashtag", folded(F.col("hashtag")))
    return approx.heavy_hitters_daily(occ, "hashtag", 0.01)


def _tag_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Nodes (folded tags) and weighted co-occurrence edges over all dated raw posts."""
    raw = _dated_raw(spark, folder)
    tags = F.array_sort(F.array_distinct(F.transform(split_tags_col(F.col("hashtags")), folded)))
    per_post = graph.checkpointed(raw.select("post_id", tags.alias("tags")).where(F.size("tags") >= 1))
    nodes = per_post.select(F.explode("tags").alias("node")).distinct()
    n = F.size("tags")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.sequence(i + 1, n),
                lambda j: F.struct(F.element_at("tags", i).alias("a"), F.element_at("tags", j).alias("b")),
            ),
        )
    )
    pair_posts = per_post.where(n >= 2).select("post_id", F.inline(pairs)).distinct()
    weights = pair_posts.groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return nodes, weights


def hashtag_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected clusters of case-folded tags linked by posts that carry them together."""
    nodes, weights = _tag_graph(spark, folder)
    comps = graph.connected_components(nodes, weights.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("hashtag"), "component", "size")


def hashtag_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of tags in the co-occurrence graph, weighted by shared posts."""
    nodes, weights = _tag_graph(spark, folder)
    both = weights.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        weights.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight")
    )
    ranks = graph.pagerank(nodes, both)
    return ranks.select(F.col("node").alias("hashtag"), "rank")


def mention_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of accounts in the directed who-mentions-whom graph."""
    raw = common.raw(spark, folder)
    mentions = raw.select(
        F.col("screen_name").alias("src"), F.explode(F.array_distinct(mentions_col(F.col("text")))).alias("dst")
    )
    edges = mentions.where(F.col("src") != F.col("dst")).distinct().withColumn("weight", F.lit(1.0))
    authors = raw.select(F.col("screen_name").alias("node")).dropna()
    nodes = authors.unionByName(mentions.select(F.col("dst").alias("node"))).distinct()
    ranks = graph.pagerank(nodes, edges)
    return ranks.select(F.col("node").alias("screen_name"), "rank")


def account_profile_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert posts into a profile table in two arrival batches, re-applying the first."""
    landed = spread_lines(common.feed_posts(spark, folder).where("text is not null and user.screen_name is not null"))
    dated = distinct_lines(with_event_time(landed)).where(F.col("event_time").isNotNull())
    author = ["screen_name", "lang", "time_zone", "followers_count", "friends_count"]
    root = fresh_dir(spark, "profiles")
    dated.select("line_id", "received_at", "event_time", *[f"user.{c}" for c in author]).write.parquet(f"{root}/posts")
    posts = spark.read.parquet(f"{root}/posts")
    bounds = posts.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], profiles.PROFILE).drop("last_line_id")
    middle = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    early = posts.where(F.col("received_at") <= F.lit(middle))
    late = posts.where(F.col("received_at") > F.lit(middle))
    table = spark.createDataFrame([], profiles.PROFILE)
    ledger = spark.createDataFrame([], profiles.LEDGER)
    for step, batch in enumerate([early, late, early]):
        table, counted = profiles.upsert_profiles(table, ledger, batch)
        table.write.parquet(f"{root}/profiles-{step}")
        counted.write.mode("append").partitionBy("received_day").parquet(f"{root}/ledger")
        table = spark.read.schema(profiles.PROFILE).parquet(f"{root}/profiles-{step}")
        ledger = spark.read.schema(profiles.LEDGER).parquet(f"{root}/ledger")
    return table.select("screen_name", "lang", "time_zone", "followers_count", "friends_count", "last_seen", "posts")


def near_duplicate_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of raw posts whose cleaned wording is nearly the same."""
    raw = common.raw(spark, folder)
    return near_duplicate_groups(raw.select("post_id", "text").distinct())


def retweet_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier post that each retweet passes on, posts in any language."""
    posts = spread_lines(common.feed_posts(spark, folder).where("text is not null and user.screen_name is not null"))
    dated = with_event_time(distinct_lines(posts)).where("event_time is not null")
    return retweets.retweet_sources(dated.select("line_id", "user.screen_name", "text", "event_time"))


def held_out():
    """Posts whose line_id ends in 0 are held out of training."""
    return F.col("line_id") % 10 == 0


def text_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of held-out posts from their text alone."""
    posts = distinct_lines(
        common.feed_posts(spark, folder).where(F.col("text").isNotNull()).select(
            "line_id", "text", language_label(F.col("user.lang")).alias("label")
        )
    )
    train = posts.where(~held_out() & F.col("label").isNotNull())
    model = fit_language_model(train)
    return predict_language(model, posts.where(held_out()).drop("label")).select("line_id", "lang_pred")


def retweet_popularity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score held-out raw posts by how likely they reach ten or more retweets."""
    raw = common.raw(spark, folder).where(F.col("retweets").isNotNull())
    # Training passes over the features many times: written once, they come from a plan of their own.
    features = popularity_features(raw.withColumn("label", (F.col("retweets") >= 10).cast("double")))
    labelled = graph.checkpointed(features.select("line_id", "label", "tokens", *POPULARITY_COLUMNS))
    model = fit_popularity_model(labelled.where(~held_out()))
    return score_popularity(model, labelled.where(held_out())).select("line_id", "score")
