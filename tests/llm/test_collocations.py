"""Phrases against plain counts of all runs of words."""

import collections
import random
import re

import pytest

from shoplake.llm import collocations


def made_up_rows():
    """Texts over a small vocabulary with a few fixed phrases."""
    own = random.Random(11)
    parts = ["New York", "état", "a", "b", "le  Chat\tnoir", "x-1", "of the people by", "ÉTÉ", "的"]
    text = lambda n: "".join(own.choice(parts) + own.choice([" ", " ", " ", ", ", "\n", "\t", "! "]) for _ in range(n))
    rows = [(own.choice(["en", "de", None]), text(own.randrange(40))) for _ in range(150)]
    return [*rows, *rows[:20], ("en", None), (None, None), ("de", ""), ("und", "new york a b"), ("fr", "rien"), ("en", "ha " * 400)]


def plain(rows, order, least, top):
    count, total = collections.Counter(), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(own)
            for size in range(1, order + 1):
                for i in range(len(own) - size + 1):
                    count[lang or "und", tuple(own[i:i + size])] += 1
    found = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    held = {(lang, words[i:j]) for (lang, words), a in found.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
            if j - i < len(words) and a >= found[lang, words[i:j]]}
    ranked = collections.defaultdict(list)
    for (lang, words), a in found.items():
        if (lang, words) not in held:
            cuts = [(1000 * a * total[lang] // (count[lang, words[:k]] * count[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            ranked[lang].append((-score, -a, " ".join(words).encode(), count[lang, words[:k]], count[lang, words[k:]]))
    return {(lang, i, phrase.decode(), -a, left, right, total[lang], -score)
            for lang, own in ranked.items() for i, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)}


@pytest.mark.parametrize("order, least, top", [(5, 8, 2000), (5, 3, 25), (3, 20, 2000)])
def test_phrases_match_plain_counts(spark, order, least, top):
    rows = made_up_rows()
    got = collocations.mine_collocations(spark.createDataFrame(rows, "lang string, text string").repartition(5), order, least, top).collect()
    want = plain(rows, order, least, top)
    assert len(got) == len(want) > 10
    assert {tuple(r) for r in got} == want


def test_products_beyond_64_bits(spark, monkeypatch):
    """Counts as of a corpus with 4 * 10^12 words."""
    rows = [("en", 0, "", 4_000_000_000_007), ("en", 1, "a", 300_000_000_001), ("en", 1, "b", 200_000_000_003), ("en", 2, "a b", 99_999_999_977)]
    counts = spark.createDataFrame(rows, "lang string, size int, phrase string, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    score = 1000 * 99_999_999_977 * 4_000_000_000_007 // (300_000_000_001 * 200_000_000_003)
    assert [r.score for r in collocations.mine_collocations(counts).collect()] == [score]


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
