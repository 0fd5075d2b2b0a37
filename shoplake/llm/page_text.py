"""Main text of web pages by a site style tree.

Pages of one host share a layout. Their DOM trees are merged into one style
tree whose nodes are containers (``article``, ``div.ad``, ``nav/ul``); each node
collects the child sequences (presentation) and the text blocks (content) it
had on the host's pages. A node matters when both vary: content importance is
the number of words a page finds there, each weighted by how few pages of the
host hold the same block, and presentation importance is the entropy of the
node's child sequences. Both are averages over the pages that have the node, so
a layout used by few pages counts like any other.

Each page is then judged by the branches it has itself: those far below its
most important one are cut, unless they stand inside the article (a list, a
figure) and neither repeat on other pages nor are named like an aside.
"""

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import written
from shoplake.llm.url_filter import host_and_path

#: Elements whose content is never shown as text.
HIDDEN = "script style template noscript svg title textarea select iframe object".split()
#: Elements that end a block of text without being branches of their own.
TEXT_LEVEL = "p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead table pre blockquote figcaption caption hr".split()
#: Elements inside a line of text.
INLINE = ("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
          "strike strong sub sup time tt u var wbr").split()
#: Names that layouts give to everything but the article, and to the article.
ASIDE_NAMES = re.compile(r"(^|[/.\-_ ])(nav|menu|header|footer|aside|sidebar|form|ads?|advert\w*|banner|promo|cookies?|"
                         r"notice|consent|popup|comments?|replies|related|share|social|breadcrumbs?)($|[/.\-_ ])", re.I)
ARTICLE_NAMES = re.compile(r"(^|/)(article|main)($|[/.])", re.I)

#: A quoted value may hold ">".
_ATTRIBUTES = r"""((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)"""
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)" + _ATTRIBUTES + r"(?:>|$)|<[!?/][^>]*(?:>|$)|([^<]+|<)", re.S)
_END_TAGS = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in HIDDEN}
_CHOICES = re.compile(r"(?:[^<]+|</?(?:option|optgroup|span|img)\b[^>]*>)*+(?:</select\b[^>]*>)?", re.I)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?\s*([a-zA-Z][a-zA-Z_\-]*)""", re.I)
_VOID = {"br", "img", "hr", "input", "wbr", "meta", "link", "col", "source", "area", "base", "embed"}
_INLINE, _TEXT, _HIDDEN = set(INLINE), set(TEXT_LEVEL), set(HIDDEN)


def _after_hidden(page: str, tag: str, at: int, unclosed: set[str]) -> int:
    """Where a hidden element ends whose start tag ends ``at``; ``unclosed`` are those without an end tag from here on.

    Without its end tag, an element hides no more than the text up to the next tag, and a list of
    choices no more than those. Only a script runs to the end of the page, as it may hold anything.
    """
    if tag == "select":
        return _CHOICES.match(page, at).end()
    end = None if tag in unclosed else _END_TAGS[tag].search(page, at)
    if end:
        return end.end()
    unclosed.add(tag)
    following = page.find("<", at)
    return len(page) if tag == "script" or following < 0 else following


def read_page(page: str) -> tuple[list[tuple[str, str]], dict[str, str]]:
    """A page's text blocks in order as (branch, text), and each branch's sequence of children."""
    blocks, styles = [], {"": []}
    stack, branch, pieces = [], "", []
    at, unclosed = 0, set()

    def flush():
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((branch, text))
        pieces.clear()

    while at < len(page):
        m = _TOKEN.match(page, at)
        at = m.end()
        closing, tag, attributes, text = m.groups()
        if text is not None:
            pieces.append(text)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in _HIDDEN:
            if not closing and not (tag == "svg" and attributes.endswith("/")):
                at = _after_hidden(page, tag, at, unclosed)
            continue
        if tag in _INLINE:
            if tag in ("br", "img", "input"):
                pieces.append(" ")
            continue
        flush()
        if tag in _TEXT:
            if not closing:
                styles[branch].append(tag)
            continue
        if closing:
            if any(name == tag for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in _VOID and tag not in ("html", "head", "body") and not attributes.endswith("/"):
            name = _CLASS.search(attributes)
            label = f"{tag}.{name[1].lower()}" if name else tag
            styles[branch].append(label)
            stack.append((tag, label))
        branch = "/".join(label for _, label in stack)
        styles.setdefault(branch, [])
    flush()
    return blocks, {b: " ".join(s) for b, s in styles.items()}


def _style_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            blocks, styles = read_page(page)
            rows.extend((host, b, "text", xxhash.xxh64_intdigest(t) - 2**63, n)
                        for b, t, n in {(b, t, t.count(" ") + 1) for b, t in blocks})
            rows.extend((host, b, "style", xxhash.xxh64_intdigest(s) - 2**63, 0) for b, s in styles.items())
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
            pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))], names=["host", "branch", "kind", "item", "words"])


def style_tree(pages: DataFrame, host: Column, page: Column) -> DataFrame:
    """Every branch of every host's style tree, with what decides whether a page keeps it.

    ``own`` is the importance of the branch's own text, ``importance`` that of
    all below it too, so a heading beside the article's container stays;
    ``share`` is ``own`` spread over all pages of the host. ``varied``: the pages
    that have the branch mostly hold different text there. ``aside``: named like a menu or an advert.
    """
    seen = (pages.select(host.alias("host"), page.alias("page"))
            .mapInArrow(_style_rows, "host string, branch string, kind string, item long, words long")
            .groupBy("host", "branch", "kind", "item").agg(F.count(F.lit(1)).alias("n"), F.max("words").alias("words")))
    seen = written(seen)
    style, text = F.col("kind") == "style", F.col("kind") == "text"
    # every page has a root
    site = seen.where(style & (F.col("branch") == "")).groupBy("host").agg(F.sum("n").alias("site_pages"))
    sums = seen.groupBy("host", "branch").agg(
        F.sum(F.when(style, F.col("n"))).alias("pages"),
        F.sum(F.when(style, F.col("n") * F.log2("n"))).alias("same_style"),
        F.coalesce(F.sum(F.when(text, F.col("n") * F.col("words"))), F.lit(0)).alias("words"),
        F.coalesce(F.sum(F.when(text, F.col("n") * F.col("words") * F.log2("n"))), F.lit(0.0)).alias("same_words"))
    # a block or style on n pages weighs 1 - log(n) / log(pages + 1)
    bits = F.log2(F.col("site_pages") + 1)
    content = F.col("words") - F.col("same_words") / bits
    presentation = 1 - F.col("same_style") / bits / F.col("pages")
    aside = F.col("branch").rlike(ASIDE_NAMES.pattern.replace("(^", "(?i)(^", 1))
    prior = F.when(aside, 0.02).when(
        F.col("branch").rlike(ARTICLE_NAMES.pattern.replace("(^", "(?i)(^", 1)), 4.0).otherwise(1.0)
    weighed = sums.join(site, "host").select(
        "host", "branch", "pages", "site_pages", (content * (0.5 + presentation) * prior).alias("total"),
        (F.col("same_words") <= 0.5 * F.col("words") * F.log2(F.col("pages") + 1)).alias("varied"), aside.alias("aside"))
    steps = F.split("branch", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    node = F.when(F.col("above") == F.col("branch"), F.struct("pages", "site_pages", "total", "varied", "aside"))
    return (weighed.withColumn("above", F.explode(F.array_distinct(above)))
            .groupBy("host", F.col("above").alias("branch")).agg(F.sum("total").alias("whole"), F.max(node).alias("node"))
            .select("host", "branch", (F.col("node.total") / F.col("node.pages")).alias("own"),
                    (F.col("whole") / F.col("node.pages")).alias("importance"),
                    (F.col("node.total") / F.col("node.site_pages")).alias("share"), "node.varied", "node.aside"))


def main_branches(found: set[str], tree: dict[str, dict], least: float) -> set[str]:
    """Which of the branches ``found`` on a page hold its main text; ``tree`` has the host's branches.

    The measure is the page's own largest branch; on a page of nothing but
    asides and repeated text, it is the host's.
    """
    largest = max((tree[b]["own"] for b in found if tree[b]["varied"] and not tree[b]["aside"]), default=None)
    limit = least * (max(node["share"] for node in tree.values()) if largest is None else largest)

    def within_article(branch: str) -> bool:
        steps = branch.split("/")
        for i in range(len(steps)):
            above = "/".join(steps[:i])
            node = tree[above]
            holds_text = node["own"] >= limit or re.match(r"(article|main)\b", steps[i - 1] if i else "")
            if holds_text and node["importance"] >= limit and not ASIDE_NAMES.search(branch[len(above):]):
                return True
        return False

    return {b for b in found if tree[b]["importance"] >= limit or (tree[b]["varied"] and within_article(b))}


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html",
                 least: float = 0.15) -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` of every page: its main text, blocks joined by a newline.

    Null pages count as empty and have an empty text. Null and malformed URLs
    form one site. Repeated rows each give a row. Broken markup is read as far
    as it goes: unclosed elements end with their container.
    """
    key_type = pages.schema[key].dataType.simpleString()
    host = host_and_path(F.col(url))[0]
    html_text = F.coalesce(F.col(page), F.lit(""))
    tree = written(style_tree(pages, host, html_text).groupBy("host").agg(
        F.collect_list(F.struct("branch", "own", "importance", "share", "varied", "aside")).alias("tree")))

    def cut_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, nodes in zip(batch.column(2).to_pylist(), batch.column(3)):
                blocks = read_page(source)[0]
                kept = main_branches({b for b, _ in blocks}, {n["branch"]: n for n in nodes.as_py()}, least) if blocks else ()
                texts.append("\n".join(t for b, t in blocks if b in kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=[key, url, "text", "n_chars"])

    rows = pages.select(key, url, html_text.alias("_html"), host.alias("host")).join(tree, "host", "left")
    return (rows.select(key, url, "_html", "tree")
            .mapInArrow(cut_branches, f"`{key}` {key_type}, `{url}` string, text string, n_chars long"))
