"""Ranked search over posts: a stored index of word frequencies, and scores from it.

A post scores high for a query when it uses the query's words often, when few
posts use them, and when it is short (BM25).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.text import clean_text_col, sentences_col, words_col

K1, B = 1.2, 0.75  # how soon repeats stop counting; how much length counts


def text_words(text: Column) -> Column:
    """All words of a text, repeats included, cleaned like post text."""
    return F.flatten(F.transform(sentences_col(clean_text_col(text)), words_col))


def word_frequencies(raw: DataFrame) -> DataFrame:
    """(word, post_id, frequency, post_words): each word of each distinct post with a day.

    Copies of a post under one id are one post.  Words are counted within
    their row: in order, equal words stand side by side, and a word's frequency
    is the distance to the next one.  So no task holds the words of many posts.
    """
    posts = raw.where("day is not null").select("post_id", "text").dropDuplicates(["post_id"])

    def counted(words: Column) -> Column:
        starts = F.array_compact(F.transform(words, lambda w, i: F.when((i == 0) | (w != F.get(words, i - 1)), i)))
        return F.transform(starts, lambda start, n: F.struct(
            F.get(words, start).alias("word"),
            (F.coalesce(F.get(starts, n + 1), F.size(words)) - start).cast("long").alias("frequency"),
            F.size(words).alias("post_words"),
        ))

    # A variable of ``transform`` is worked out once, however often it is used.
    entries = F.flatten(F.transform(F.array(F.sort_array(text_words(F.col("text")))), counted))
    return posts.select("post_id", F.inline(entries)).select("word", "post_id", "frequency", "post_words")


def query_words(queries: DataFrame, key: str, text: str) -> DataFrame:
    """(key, word): the distinct words of each query, cleaned like post text."""
    return queries.select(key, F.explode(F.array_distinct(text_words(F.col(text)))).alias("word"))


def ranked_search(index: DataFrame, queries: DataFrame, key: str, posts: int = 20) -> DataFrame:
    """(key, rank, post_id, score): the posts that match each query best.

    ``index`` comes from ``word_frequencies``, ``queries`` from ``query_words``.
    Only the index entries of query words are scored.  Scores are rounded to six
    decimals; ties go to the smaller post id.
    """
    # A post's frequencies add up to its length, so each post adds one to the sum of shares.
    total = index.agg(F.sum("frequency").alias("words"), F.sum(F.col("frequency") / F.col("post_words")).alias("shares")).first()
    n = round(total.shares or 0)
    mean = total.words / n if n else None
    entries = index.join(queries.select("word").distinct(), "word", "left_semi")
    holding = entries.groupBy("word").agg(F.count("*").alias("holding"))
    weight = F.log(1 + (F.lit(n) - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    weighted = queries.join(holding, "word").select(key, "word", weight.alias("weight"))
    f, length = F.col("frequency"), F.col("post_words") / F.lit(mean).cast("double")
    part = F.col("weight") * (K1 + 1) * f / (f + K1 * (1 - B + B * length))
    scored = entries.join(weighted, "word").groupBy(key, "post_id").agg(F.round(F.sum(part), 6).alias("score"))
    best = Window.partitionBy(key).orderBy(F.desc("score"), "post_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= posts).select(key, "rank", "post_id", "score")
