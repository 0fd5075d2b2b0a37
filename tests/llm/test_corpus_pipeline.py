"""The stages from documents to sequences, over tables with odd rows and odd column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

own = random.Random(8)
WORDS = ["".join(own.choices("abcdefghijklmnoprstu", k=own.randrange(2, 9))) for _ in range(3000)]
#: Columns named like those that stages make for themselves.
CLASHING = ["_id", "_set", "id", "row", "key", "n_bytes", "kept", "spans", "others", "set_id", "component", "score"]


def prose(n):
    return " ".join(own.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tables(spark):
    """Made up for the test: clean texts, "vile rotten" for abuse, copies, a shared passage, a very long text, nulls."""
    folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/pipeline"
    shared = prose(120)
    texts = [prose(150) + (" vile rotten vile" if i % 5 == 0 else "") for i in range(200)]
    texts += [texts[1], texts[2] + " end", f"{prose(90)} {shared} {prose(90)}", f"{prose(90)} {shared} {prose(90)}",
              prose(300_000), None, "", "too short"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)] + [(None, prose(150), None, None, None), (3, texts[3], "en", "s0", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.lit(c) for c in CLASHING}).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, shared


def test_stages_keep_columns_and_clean_documents(spark, tables):
    folder, shared = tables
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.written(stage(spark, docs, folder))
        assert left.schema.simpleString() == docs.schema.simpleString()
        assert left.where(" OR ".join(f"`{c}` != '{c}'" for c in CLASHING)).count() == 0
        docs, kept[name] = left, sorted(r.doc_id if r.doc_id is not None else -1 for r in left.select("doc_id").collect())
    clean = [-1, *(i for i in range(200) if i % 5)]
    assert kept["quality"] == sorted([*range(205), -1, 3])
    assert kept["toxicity"] == sorted([*clean, 200, 201, 202, 203, 204, 3])
    assert kept["near copies"] == kept["repeated passages"] == [*clean, 202, 203, 204]
    cut = {r.doc_id: r for r in docs.where("doc_id IN (202, 203)").collect()}
    assert all(shared not in r.text and r.n_chars == len(r.text) for r in cut.values())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == len(kept["near copies"])


def test_repeated_passages_of_short_words_are_cut(spark, tables):
    """Made up for the test: 55 words that two documents share and that fill less than 400 bytes."""
    shared = " ".join(own.choices([w for w in WORDS if len(w) < 6], k=55))
    assert len(shared) < 400
    texts = [f"{prose(90)} {shared} {prose(90)}" for _ in range(2)] + [prose(200)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in dict(corpus_pipeline.STAGES)["repeated passages"](spark, docs, tables[0]).collect()}
    assert got == {i: t.replace(shared, "") for i, t in enumerate(texts)}


def test_stages_take_empty_tables(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
