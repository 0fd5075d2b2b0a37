"""From raw documents to training sequences, in five stages.

Each stage takes (session, documents, folder of the other tables) and returns
the documents it keeps; the last returns packed sequences. Null texts count as
empty and go in the first stage, as do all with too few words. Repeated rows are
copies of one document. An empty table gives an empty result. Other columns of the
documents stay as they are, whatever their names.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import compression_rules, packing, repeated_passages, similar_texts, toxicity
from shoplake.llm.storage import written

TOXIC_FROM = 0.3
#: A passage counts as repeated from this many words on, or from 400 bytes.
PASSAGE_WORDS = 50


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with too few words, too much repetition or odd compression."""
    return compression_rules.keep_good(docs)


def non_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model learned from the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.learn(docs, labels, F.lit(True)), TOXIC_FROM)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return similar_texts.keep_one(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or 400 bytes that stand more than once out of the documents."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    # in one column, so that their names cannot clash with those of the result
    cut = repeated_passages.cut_repeats(docs.select(F.struct(*others).alias("others"), "text"), columns=("others",), as_text=True,
                                        words=PASSAGE_WORDS)
    return cut.select("others.*", F.col("kept").alias("text"), F.length(F.col("kept")).cast("long").alias("n_chars")).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", quality), ("toxicity", non_toxic), ("near copies", distinct_texts),
          ("repeated passages", without_repeats), ("packing", sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
