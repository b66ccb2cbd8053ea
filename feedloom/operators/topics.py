"""What hashtags are about: words that their posts use more than others do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.text import clean_text_col, sentences_col, split_tags_col, words_col


def log_likelihood_ratio(both: Column, first: Column, second: Column, every: Column) -> Column:
    """Twice the sum of O * ln(O / E) over the four cells of two properties; empty cells add 0.

    ``both`` counts the posts with both properties, ``first`` and ``second`` those
    with each, and ``every`` all posts.
    """
    cells = [
        (both, first, second),
        (first - both, first, every - second),
        (second - both, every - first, second),
        (every - first - second + both, every - first, every - second),
    ]
    parts = [F.when(o > 0, o * F.log(o * every / (row.cast("double") * column))).otherwise(0.0) for o, row, column in cells]
    return 2 * sum(parts[1:], parts[0])


def hashtag_topic_words(raw: DataFrame, words: int = 10) -> DataFrame:
    """(hashtag, rank, word, posts, score): the words most characteristic of each tag's posts, all days together.

    Tags are lower-cased.  Tags and words count once for each distinct post with a
    day, and are paired within a post only.  Scores are rounded to four decimals;
    ties go to the word that comes first.
    """
    tags = F.array_distinct(F.transform(split_tags_col(F.col("hashtags")), F.lower))
    used = F.array_distinct(F.flatten(F.transform(sentences_col(clean_text_col(F.col("text"))), words_col)))
    posts = raw.where("day is not null").dropDuplicates(["post_id"]).select(tags.alias("tags"), used.alias("words"))
    posts = posts.withColumns({c: F.coalesce(c, F.array().cast("array<string>")) for c in ("tags", "words")})
    # One row for every tag, word and pair in a post; the one without either counts the posts.
    nothing = F.array(F.lit(None).cast("string"))
    tagged = posts.select("words", F.explode(F.concat(nothing, "tags")).alias("hashtag"))
    counts = tagged.select("hashtag", F.explode(F.concat(nothing, "words")).alias("word")).groupBy("hashtag", "word").agg(F.count("*").alias("posts"))
    return best_words(counts, words)


def best_words(counts: DataFrame, words: int) -> DataFrame:
    """The ``words`` best words of each tag, from counts (hashtag, word, posts) in which null stands for any."""
    from feedloom.operators.graph import checkpointed

    counts = checkpointed(counts)
    every = counts.where("hashtag is null and word is null").select("posts").first()
    n = F.lit(every.posts if every else 0).cast("long")
    of_tag = counts.where("hashtag is not null and word is null").select("hashtag", F.col("posts").alias("tag_posts"))
    of_word = counts.where("hashtag is null and word is not null").select("word", F.col("posts").alias("word_posts"))
    pairs = counts.where("hashtag is not null and word is not null").join(of_tag, "hashtag").join(of_word, "word")
    liked = pairs.where(F.col("posts") * n > F.col("tag_posts") * F.col("word_posts"))
    score = F.round(log_likelihood_ratio(F.col("posts"), F.col("tag_posts"), F.col("word_posts"), n), 4)
    best = Window.partitionBy("hashtag").orderBy(F.desc("score"), "word")
    ranked = liked.withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= words)
    return ranked.select("hashtag", "rank", "word", "posts", "score")
