"""Shared passages against a comparison of all windows."""

import random
import re

import pytest

from shoplake.llm import benchmark_overlap


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_rows():
    """Documents and items over a small vocabulary, so that passages of all lengths are shared by chance."""
    own = random.Random(5)
    text = lambda n: "".join(own.choice(["der", "Weg", "été", "x1", "的", "Ru"]) + own.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 12, 10, 9, 5, 4, 1, 0, 40, 25])]
    items += [(10, None), (None, text(15)), (3, text(14)), (0, items[0][1])]
    docs = [(i, text(own.randrange(60))) for i in range(60)] + [(60, None), (61, ""), (None, text(40)), (5, "...")]
    for i, n in ((70, 30), (71, 9), (72, 2000)):
        passage = " ".join(words(items[i % 3][1])[:n])
        docs += [(i, f"{text(20)} {passage.upper()} {text(n)}")] * 2
    return docs, items


@pytest.mark.parametrize("block", [benchmark_overlap.BLOCK, 40])
def test_overlaps_match_all_windows(spark, block):
    docs, items = made_up_rows()
    cut = lambda own, n: [tuple(own[i:i + n]) for i in range(len(own) - n + 1)]
    known = {}
    for key, text in items:
        own = words(text)
        for w in cut(own, min(10, len(own))) if own else []:
            known.setdefault(w, set()).add(key)
    want = []
    for key, text in docs:
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in known}:
            for i, w in enumerate(cut(own, n)):
                if w in known:
                    hit |= set(range(i, i + n))
                    found |= known[w] - {None}
        want.append((key, len(own), sorted(hit), sorted(found)))
    got = benchmark_overlap.find_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), block=block)
    order = lambda rows: sorted(rows, key=repr)
    assert order([tuple(r) for r in got.collect()]) == order(want)
    assert any(w[2] for w in want) and not all(w[2] for w in want)


def test_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlap.find_overlaps(docs, items.limit(0)).collect()] == [(1, 3, [], []), (2, 0, [], [])]
    assert benchmark_overlap.find_overlaps(docs.limit(0), items).count() == 0
