"""Named jobs over a folder of tables: ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each takes (spark, folder) and returns one row for each row of its table unless
it says otherwise.  Tokenizer files lie in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import alignment, decontamination, filter_audit, language, language_model, packing, pages, repeats, simhash, syncmers, token_counts, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document for held-out tests, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): the language of every document, learnt from the others of four folds."""
    documents = _table(spark, folder, "documents")
    net = language.fit(documents.where(fold(4) != 2), F.xxhash64("doc_id"))
    rows = documents.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "text")
    return language.predict_language(rows, net)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each piece of a document: its place in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), 2048)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256): what remains of every document without repeated passages."""
    return repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page."""
    return pages.extract_text(_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): the toxicity of every document, learnt from the labels of the others of five folds."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where("toxic is not null").select("doc_id", "toxic")
    net = toxicity.fit(documents.select("doc_id", "text").join(labels, "doc_id").where(fold(5) != 0), F.xxhash64("doc_id"))
    rows = documents.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "text")
    return toxicity.score_toxicity(rows, net)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit): token counts, and whether they pass 4096."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), _tokenizer("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its text edited with the next one's, and how alike they are."""
    return syncmers.compare_with_next(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark item that a document contains."""
    return decontamination.find_test_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, fingerprint, component_id): groups of documents whose SimHash fingerprints link them."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document, by a language model learnt from the others of seven folds."""
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    rows = _table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return language_model.score_texts(rows, language_model.fit(rows.where("not held_out")))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, aligned, and how usual the id pairs they link are in the corpus."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    aligned = alignment.align_tokens(documents, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    linked = alignment.link_statistics(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return linked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from ``documents`` at each step of every order, for each language."""
    failed = filter_audit.failures(_table(spark, folder, "documents"), keep=("lang",))
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    marked = failed.join(labels, "doc_id", "left").withColumn("lang", F.coalesce("lang", F.lit("")))
    return filter_audit.interactions(marked, "lang", "good", "bad")
