"""Corpus jobs over stored tables: each takes a session and the folder of ``documents``, ``labels`` and ``pages``."""

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (benchmark_overlap, byte_bpe, class_model, collocations, compression_rules, edits, packing,
                          page_text, repeated_passages, sharded_clusters, similar_texts, toxicity, url_filter)
from shoplake.llm.url_filter import Rule

URL_RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]
TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int):
    """Which of ``parts`` folds a document is in, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens with the corpus's mixture of sources."""
    return packing.pack(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return page_text.extract_text(_table(spark, folder, "pages"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how near an edited copy and an unrelated document come."""
    return edits.compare_with_edits(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a quarter of the ids teaches nothing and serves to measure."""
    docs, held_out = _table(spark, folder, "documents"), F.coalesce(fold(4) == 2, F.lit(False))
    model = toxicity.learn(docs, _table(spark, folder, "labels"), ~held_out)
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of all documents."""
    return compression_rules.judge_quality(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of all pages."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of all documents and the text they decode to, as digests."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.decode_ids(byte_bpe.encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return tokens.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def passages_cut(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without passages of 400 bytes that stand more than once."""
    cut = repeated_passages.cut_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of near copies they belong to."""
    return similar_texts.group_similar(_table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of all documents; a fifth of the ids teaches nothing and serves to measure."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.coalesce(fold(5) != 1, F.lit(True)).alias("learn"))
    return class_model.score_texts(docs).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of all documents lie in passages of ten words that benchmark items have too, and in how many items."""
    found = benchmark_overlap.find_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language in all documents."""
    return collocations.mine_collocations(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, with how tightly each holds together."""
    assigned, centroids = sharded_clusters.find_clusters(_table(spark, folder, "embeddings"))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    of_cluster = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, own)).encode()).hexdigest())
         for c, own in enumerate(centroids.tolist())], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
