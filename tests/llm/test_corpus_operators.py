"""Corpus operators on small rows, against plain versions of the same definitions."""

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from shoplake.llm import (byte_bpe, class_model, compression_rules, edits, packing, page_text, repeated_passages,
                          similar_texts, toxicity, url_filter, word_bpe)

random.seed(5)
LETTERS = [random.choice("abcdefg") + random.choice("aeiou") + random.choice("klmn é") for _ in range(300)]
PROSE = [" ".join(random.choice(LETTERS) for _ in range(n)) for n in (60, 200, 40, 90)]
#: Made up for the test: nulls, blanks, copies, near copies and shared passages.
TEXTS = [*PROSE, None, "", " \n ", "one", "Two words", PROSE[0], PROSE[1][:500] + " changed " + PROSE[1][500:],
         PROSE[1][:300] + PROSE[3][50:], "tab\tand  gaps\r\nend ", "x y 　z 12½ don't", "ha " * 60]
#: Made up for the test: plain prose in several scripts.
PROSE_IN = {
    "en": "The ferry left the harbour shortly after six, when the lamps along the quay were still burning. Anna stood at the "
          "rail with a paper cup of coffee and watched the gulls quarrel over a crust of bread. Her brother had promised to "
          "meet her on the island, but his last letter was three weeks old and said little about the house. It mentioned a "
          "leaking roof, two goats, and a neighbour who played the accordion every evening until somebody shouted. She "
          "wondered whether the garden still smelled of thyme, and if the old well had ever been repaired.",
    "de": "Am frühen Morgen öffnete der Bäcker die Tür zu seinem kleinen Laden und stellte zwei Körbe mit frischen Brötchen "
          "ins Fenster. Draußen regnete es seit Stunden, und nur ein Junge mit gelben Stiefeln lief über den Marktplatz. Er "
          "wollte für seine Großmutter ein Roggenbrot kaufen, hatte jedoch das Geld auf dem Küchentisch vergessen. Der alte "
          "Mann lachte, schrieb den Betrag auf einen Zettel und gab ihm noch ein Stück Kuchen dazu. So begann eine "
          "Freundschaft, von der später das halbe Dorf erzählte.",
    "ru": "Поезд остановился на маленькой станции, где никто не выходил уже много лет. Старый смотритель поднял фонарь и "
          "увидел на платформе девушку с чемоданом и клеткой, в которой спала канарейка. Она спросила, далеко ли до озера, и "
          "он молча показал на тропинку за водокачкой. Ветер приносил запах сена, дыма и спелых яблок. К вечеру в доме "
          "лесника снова зажёгся свет, а соседи долго гадали, кто приехал.",
    "zh": "清晨的雾还没有散去，老渔夫已经把小船推进了河里。他的孙女坐在船头，手里拿着一本旧地图，上面画满了红色的圆圈。"
          "爷爷说，每个圆圈都代表一个故事：有的地方藏着大鱼，有的地方曾经住过一位会唱歌的木匠。太阳升起来以后，两岸的竹林"
          "变得很绿，远处传来卖豆腐的声音。他们吃了几块米糕，决定先去看看那座断桥，再顺着水流回家，因为母亲正在准备晚饭。"
          "后来下起了雨，女孩把地图包在衣服里，笑着问明天还能不能再来。",
    "ar": "خرج الطبيب من بيته قبل شروق الشمس وحمل معه حقيبة صغيرة وكتابا قديما عن الأعشاب. كان الطريق إلى القرية طويلا ومليئا "
          "بالحجارة، لكنه أحب رائحة الأرض بعد المطر. التقى قرب النهر براع يبحث عن خروف ضائع، فجلسا معا تحت شجرة تين وشربا "
          "الشاي وتحدثا عن أسعار القمح وأخبار المدينة. وعندما وصل أخيرا وجد الأطفال يلعبون أمام المدرسة والمرضى ينتظرونه بصبر.",
    "hi": "गाँव के किनारे एक पुराना पुस्तकालय था जहाँ दोपहर में बहुत कम लोग आते थे। मीरा हर शनिवार वहाँ बैठकर यात्रियों की डायरियाँ पढ़ती "
          "और अपनी कॉपी में नए शब्द लिखती थी। एक दिन उसे अलमारी के पीछे पीतल की चाबी मिली, जिस पर किसी नदी का नाम खुदा हुआ था। "
          "चौकीदार ने बताया कि यह नाव घर की चाबी है, जो पिछली बाढ़ के बाद से बंद पड़ा है।",
}


@pytest.fixture(scope="module")
def docs(spark):
    path = f"{spark.conf.get('spark.sql.warehouse.dir')}/llm-docs"
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None) for i, t in enumerate(TEXTS)] + [(None, PROSE[2], None, "s1"), (3, PROSE[3], "en", "s0")]
    # an extra column named like one that operators make
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("key", F.lit("k"))
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_quality_counts(docs):
    rows = {r.doc_id: r for r in compression_rules.judge_quality(docs.where("doc_id != 3")).collect()}
    for i, text in enumerate(TEXTS):
        if i != 3:
            own = words(text)
            windows = [tuple(re.findall(r"[^\x20\x09-\x0D]+", text)[j:j + 8]) for j in range(len(own) - 7)]
            seen = collections.Counter(windows)
            covered = {j + k for j, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
            assert (rows[i].n_words, rows[i].n_repeat_words) == (len(own), len(covered))
            assert rows[i].base_failed == (len(own) < 20 or 100 * len(covered) > 30 * len(own))
    assert rows[0].kept and not rows[14].kept and not rows[4].kept


def fits(text):
    return compression_rules.in_bands(text, zstandard.ZstdCompressor(level=compression_rules.LEVEL))[0]


@pytest.mark.parametrize("size", [1000, 1024, 3000, 10000])
def test_encoded_data_and_noise_are_outside_the_bands(size):
    assert not fits(base64.encodebytes(random.randbytes(size))[:size])
    assert not fits(bytes(random.randrange(32, 127) for _ in range(size)))


def test_the_end_of_a_text_is_a_chunk_too():
    prose = "\n".join(PROSE_IN[k] for k in ("ru", "hi", "en")).encode()[:2048]
    assert fits(prose) and not fits(prose + base64.encodebytes(random.randbytes(2047))[:2047])


def test_prose_of_several_languages_is_inside_the_bands():
    texts = [*PROSE_IN.values(), *("\n".join(pair) for pair in zip(PROSE_IN.values(), [*PROSE_IN.values()][1:])),
             "\n".join(PROSE_IN.values())]
    assert all(fits(t.encode()) for t in texts)


def test_similar_texts_match_all_pairs(docs):
    def shingles(text):
        own = words(text)
        return {tuple(own[i:i + 5]) for i in range(len(own) - 4)} if len(own) >= 5 else {tuple(own)} - {()}

    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = collections.Counter()
    for i, (key, own) in enumerate(rows):
        ids = [k for (k, _), g in zip(rows, group) if g == group[i] and k is not None]
        want[key, len(own), (min(ids) if ids else None) if own else key] += 1
    assert collections.Counter(map(tuple, similar_texts.group_similar(docs).collect())) == want


def test_repeated_passages_match_all_windows(docs):
    length = 60
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = collections.Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    want = collections.Counter()
    for key, text in texts:
        cut = {i + k for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for k in range(length)}
        want[key, bytes(b for i, b in enumerate(text) if i not in cut)] += 1
    got = repeated_passages.cut_repeats(docs, length).collect()
    assert collections.Counter((r.doc_id, bytes(r.kept)) for r in got) == want


def test_repeated_passages_of_words_match_all_windows(docs):
    length, words = 200, 7
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    spans = [[m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", t)] for _, t in texts]
    runs = [[tuple(t[a:b] for a, b in own[i:i + words]) for i in range(len(own) - words + 1)] for (_, t), own in zip(texts, spans)]
    seen = collections.Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    seen_runs = collections.Counter(w for own in runs for w in own)
    want, short = collections.Counter(), 0
    for (key, text), own, found in zip(texts, spans, runs):
        cut = {i + k for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for k in range(length)}
        by_words = {k for i, w in enumerate(found) if seen_runs[w] > 1 for k in range(own[i][0], own[i + words - 1][1])}
        short += len(by_words - cut)
        want[key, bytes(b for i, b in enumerate(text) if i not in cut | by_words)] += 1
    got = repeated_passages.cut_repeats(docs, length, words=words).collect()
    assert short and collections.Counter((r.doc_id, bytes(r.kept)) for r in got) == want


def test_byte_bpe_equals_library_and_round_trips(docs, vocabularies):
    import tiktoken

    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    want = collections.Counter((r.doc_id, tuple(library.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in docs.collect())
    assert collections.Counter((r.doc_id, tuple(np.frombuffer(r.ids, np.uint32).tolist()), bytes(r.decoded)) for r in got) == want


def test_packing_places_every_token_once(docs, vocabularies):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack(docs.where("doc_id != 3"), path, sequence=256, quantum=32).collect()
    for i, text in enumerate(TEXTS):
        if i != 3:
            ids, at = library.encode(text or "", add_special_tokens=False).ids + [2], 0
            for piece in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
                part = np.array(ids[at:at + piece.length], dtype="<u4").tobytes()
                assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (at, zlib.crc32(part), len(ids))
                at += piece.length
            assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for piece in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 256


def test_edits_use_the_next_text(docs):
    rows = {r.doc_id: r for r in edits.compare_with_edits(docs.where("doc_id != 3")).collect()}
    keys = [i for i in range(len(TEXTS)) if i != 3]
    for i, following in zip(keys, keys[1:]):
        own, other = TEXTS[i] or "", TEXTS[following] or ""
        cut = len(own) // 4
        edited = own[:len(own) - cut] + other[:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0].fingerprint == rows[9].fingerprint and rows[1].near_edited > rows[1].near_next


def test_language_model_beats_unigrams_on_held_out_text(spark, scratch_dir):
    # made up for the test: two word lists that never mix
    rows = [(i, " ".join(f"{'ab'[i % 2]}{random.randrange(40)}" for _ in range(80)), i % 5 != 1) for i in range(200)] + [(999, None, True)]
    spark.createDataFrame(rows, "doc_id long, text string, learn boolean").write.parquet(f"{scratch_dir}/docs")
    scored = class_model.score_texts(spark.read.parquet(f"{scratch_dir}/docs")).collect()
    held = [r for r in scored if not r.learn]
    assert len(scored) == 201 and all(r.n_tokens == 81 for r in held)
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_clusters_rare_words_by_their_neighbours(spark, scratch_dir):
    # made up for the test: two lists of 2000 words that never mix and share all endings
    own = random.Random(3)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{own.randrange(2000)}" for _ in range(100)), i % 5 != 1) for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string, learn boolean").write.parquet(f"{scratch_dir}/docs")
    held = [r for r in class_model.score_texts(spark.read.parquet(f"{scratch_dir}/docs")).collect() if not r.learn]
    # knowing the list halves the choice of words: log10(2) = 0.30 a token
    assert sum(r.score - r.base_score for r in held) > 0.2 * sum(r.n_tokens for r in held)


def test_toxicity_is_learned_from_positives(spark):
    # made up for the test: "vile" and "rotten" stand for abuse
    rows = [(i, PROSE[i * 7 % 4][i % 37:] + (" vile rotten" if i % 5 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 200)] + [(None, 1), (201, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels, F.lit(True))
    scores = toxicity.score_texts(docs, model).collect()
    assert len(scores) == 401
    assert all((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in scores if r.doc_id is not None)


def test_urls_follow_the_longest_rule(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "shop.com", "/en/")]
    urls = ["http://A.Shop.com/en/1?x=/", "http://shop.com/de", "http://xshop.com/en/", "http://shop.net/en/", "shop.com/en/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for _ in range(2):  # a session may use the same rules again
        got = [r.rule for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
        assert got == ["shop.com/en/", "com/", "com/", None, None, None]


def test_equal_digests_are_confirmed_by_their_strings(scratch_dir):
    url_filter.SortedDigestArray.write(["a", "b"], f"{scratch_dir}/keys", digest=lambda b: 7)
    stored = url_filter.SortedDigestArray(f"{scratch_dir}/keys")
    assert stored.contains([b"a", b"b", b"c"], digest=lambda b: 7).tolist() == [True, True, False]


def test_page_text_leaves_layout_out(spark):
    page = ("<html><head><title>t</title></head><body><nav><ul><li>Home<li>News</ul></nav><div class=ad>Buy now {0}</div>"
            "<article><h1>Head &amp; line {0}</h1><p>{1}<br>more</article><footer>&copy; us</footer></body></html>")
    rows = [(i, f"http://h.test/{i}", page.format(i, PROSE[i % 4])) for i in range(8)] + [(8, None, None)]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[8] == "" and got[5] == f"Head & line 5\n{' '.join(PROSE[1].split())} more"


def test_page_text_keeps_lists_figures_and_rare_layouts(spark):
    # made up for the test: every tenth page has another layout, some articles hold a list or a figure
    def prose(i, n):
        return " ".join(f"w{i}x{j}" for j in range(n))

    rows, want = [], {}
    for i in range(60):
        box = "main" if i % 10 == 3 else "div class=story" if i % 10 == 7 else "article"
        parts = [("h1", f"Head {i}"), ("p", prose(i, 300))]
        parts += [("ul><li", prose(f"{i}l", 30))] if i % 2 else [("figure><figcaption", prose(f"{i}f", 12))]
        parts += [("section><p", prose(f"{i}s", 20))] if i % 10 == 4 else []
        body = "".join(f"<{tag}>{t}</{tag.split('>')[0]}>" for tag, t in parts)
        rows.append((i, f"http://h.test/{i}", f"<nav><ul><li>Home {i}</ul></nav><{box}>{body}<div>Read our terms</div>"
                                              f"<div class=share>Share {i}</div></{box.split()[0]}><footer>us {i}</footer>"))
        want[i] = "\n".join(t for _, t in parts)
    rows.append((60, "http://h.test/60", "<nav><ul><li>Home</ul></nav><footer>us</footer>"))
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == want | {60: ""}


def test_page_text_survives_broken_markup(spark):
    # made up for the test: the same article behind markup that browsers accept
    article = '<article title="a > b" class=story><p>{0}</p></article>'
    shells = ["<html><head><title>t</title><style>p{{}}</style><body>" + article,  # no </head>
              "<form><select><option>One<option selected>Two</form>" + article + "<select><option>x</select>",
              "<title>t<body>" + article + "<script>if (a<b) '<p>no</p>'",
              "<nav><a href='/?a>b'>Home</a></nav><svg/>" + article + "<textarea>no</textarea>",
              article + "<iframe src=x>", "<HEAD><TITLE>t</TITLE></HEAD><noscript><p>no</p></noscript>" + article]
    rows = [(i, "http://h.test/", s.format(f"{PROSE[i % 4]} {i}")) for i, s in enumerate(shells)]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{' '.join(PROSE[i % 4].split())} {i}" for i in range(len(shells))}


def test_page_text_needs_no_telling_names(spark):
    # made up for the test: class names that say nothing
    page = "<div class=qa><ul><li>Home<li>News<li>Contact us</ul></div><div class=qb><p>{}</p></div><div class=qc>All rights reserved</div>"
    rows = [(i, "http://h.test/", page.format(f"{PROSE[i % 4]} {i}")) for i in range(12)]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{' '.join(PROSE[i % 4].split())} {i}" for i in range(12)}


def test_special_tokens_in_texts_are_encoded_like_the_library(vocabularies):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "word_bpe_49k.json")
    texts = ["a <|endoftext|> b", "x<|endoftext|>y<|startoftext|>", "<|ENDOFTEXT|> <|end", "zero\0byte", "plain"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ids, bounds = word_bpe.WordEncoder(path).encode(data, np.cumsum([0, *map(len, texts)]))
    library = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_sequence_holds_the_mixture(spark, vocabularies):
    # made up for the test: five sources, one of them with half of all words
    rows = [(i, " ".join(random.choice(LETTERS) for _ in range(300)), "big" if i % 2 else f"s{i % 8}") for i in range(400)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                          os.path.join(vocabularies, "word_bpe_49k.json")).collect()
    total, size = collections.Counter(), collections.defaultdict(collections.Counter)
    for r in packed:
        total[r.source] += r.length
        size[r.sequence_id][r.source] += r.length
    for sequence in range(max(size)):  # the last one is what remains
        for source, n in total.items():
            assert abs(size[sequence][source] / 4096 - n / total.total()) <= 2 * packing.QUANTUM / 4096


@pytest.mark.parametrize("run", [similar_texts.group_similar, repeated_passages.cut_repeats, compression_rules.judge_quality,
                                 edits.compare_with_edits])
def test_empty_tables(docs, run):
    assert run(docs.where("doc_id < 0")).count() == 0
