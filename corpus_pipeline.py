"""Turn a crawled corpus into packed training sequences.

``STAGES`` run in order over the table ``documents``.  Each takes (spark, docs,
folder) and returns a DataFrame, which is stored before the next stage reads
it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import decontamination, language, packing, repeats, simhash
from feedloom.operators.graph import checkpointed
from feedloom.session import fresh_dir

# The lowest score of held-out texts with a known language was 0.41 among ten thousand documents.
LEAST_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: texts without a letter, and those in which none stands out."""
    net = language.fit(docs, F.xxhash64("doc_id"))
    renamed = docs.select(*[F.col(f"`{c}`").alias(f"in_{c}") for c in docs.columns])
    judged = language.predict_language(renamed, net, text="in_text", keep_text=True)
    return judged.where("lang_pred != 'und'").where(F.col("score") >= LEAST_SCORE).select(*[F.col(f"`in_{c}`").alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or any if none has an id.

    Ids may repeat or be missing, so a row is known by its id and a hash of all
    its values.  Only rows equal in everything share that key.
    """
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(*docs.columns).alias("hash"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.select(named.alias("row"), F.struct(*columns).alias("given"), F.col("text"))
    groups = simhash.near_duplicate_groups(keyed, key="row")
    rows = groups.groupBy("row").agg(F.count("*").alias("copies"), F.first("component_id").alias("kept"))
    others = checkpointed(rows.where("row != kept or copies > 1").select("row", (F.col("row") == F.col("kept")).alias("first")))
    single = keyed.join(others, "row", "left_anti")
    copied = keyed.join(others.where("first"), "row", "left_semi").dropDuplicates(["row"])
    return single.select("given.*").union(copied.select("given.*"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut every 200-byte passage that occurs elsewhere too; texts that lose all they had go."""
    given = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("given")
    kept = repeats.remove_repeats(docs.select(given, "text")).where("n_removed = 0 or text != ''")
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return kept.select(*[changed.get(c, F.col("given")[c]).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    # Leaks are known by their text, since ids may repeat or be missing.
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("given"), "text", F.xxhash64("text").alias("text_hash"))
    leaks = decontamination.find_test_items(keyed, items, key="text_hash").select("text_hash").distinct()
    return keyed.join(leaks, "text_hash", "left_anti").select("given.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2048)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the table ``documents``; each stage's result is stored in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stored = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{stored}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
