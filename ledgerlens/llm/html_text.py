"""The main text of web pages, by boosted trees over the nodes of the document tree.

Every element and every run of text is a node. Its features are its tag, the words in its class and id, its depth,
how dense text and links are below it, and its place among its siblings. Trees give the
log-odds that the node holds some main text. Decisions must not contradict each other: a node is kept only with its
parent, and an element only with a child. Of all such choices the most likely one is found from the leaves up. Kept
runs of text are joined: white space becomes one space within a block, and an empty line stands between blocks.

Training pages come from the stored ones. Inside an article element the main text is known, but for parts
that their tags name otherwise. To teach more layouts than the pages have, copies of a bounded sample get other
containers and usual extra parts (comments, notices, sidebars, forms), whose place is known as they are put in.

Edge cases: null, empty and text-free pages give an empty text. Unclosed and crossing tags are closed as browsers do for
paragraphs, items and cells, else by their parents. Repeated pages are extracted alike. No page is cut or capped.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.boosting import Trees, train_trees
from ledgerlens.llm.storage import refuse_empty, sampled

#: Markup. A quote matters only where a value begins, and a tag may end with the page, so that nothing is scanned twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=(?:\s*(?:"[^"]*"|'[^']*'))?)*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body button dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li label main nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that a new one of the same group ends, and the parents beyond which it does not reach.
_ENDS = {"li": ("li", "ul ol"), "p": ("p", "div article section td li body"), "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tr": ("tr", "table"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select")}
#: Tags with a feature each, and words of class and id that have one each.
TAGS = "#text html head body article main section div p h1 h2 h3 ul ol li table tr td th blockquote pre nav header footer aside form button label select a b i em strong span figure figcaption time address".split()
WORDS = (
    "ad ads advert sponsor promo banner nav menu breadcrumb header footer foot sidebar side aside widget related share social"
    " comment comments reply respond discussion cookie consent notice alert popup modal newsletter subscribe signup login form"
    " search pagination pager tags meta byline author copyright content main article post entry story body text page"
).split()
_KNOWN = frozenset(WORDS)
_PLAIN = 14  # numeric features before the flags
UNWANTED = "nav header footer aside form button select label".split()


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    block: int  # the nearest block element
    words: frozenset[str] = frozenset()
    text: str = ""
    links: int = 0  # characters of the text inside links
    children: list[int] = field(default_factory=list)


def parse(page: str) -> list[Node]:
    """The document tree in page order; the first node stands for the page.

    Inline elements without a telling class are part of the text around them.
    """
    nodes = [Node("#page", 0, 0, 0)]
    at = [("#page", 0)]  # open elements and their nodes
    opened = Counter()  # how many elements of each tag are open

    def close(place: int) -> None:
        opened.subtract(tag for tag, _ in at[place:])
        del at[place:]

    def add(tag: str, words: frozenset[str] = frozenset(), text: str = "") -> int:
        parent, index = at[-1][1], len(nodes)
        nodes.append(Node(tag, parent, nodes[parent].depth + 1, index if tag in BLOCKS else nodes[parent].block, words, text))
        nodes[parent].children.append(index)
        return index

    def text(raw: str) -> None:
        last, parent = nodes[-1], at[-1][1]
        if not raw or raw.isspace():
            if raw and last.tag == "#text" and last.block == nodes[parent].block:
                last.text += " "
            return
        raw = html.unescape(raw)
        if last.tag == "#text" and last.parent == parent:
            last.text += raw
        else:
            last = nodes[add("#text", text=raw)]
        last.links += len(raw) if opened["a"] else 0

    end = 0
    for m in _MARKUP.finditer(page):
        text(page[end : m.start()])
        end = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            text(" ")
        elif tag and m[2]:
            if opened[tag]:
                close(next(i for i in range(len(at) - 1, 0, -1) if at[i][0] == tag))
        elif tag and tag not in VOID:
            same, walls = _ENDS.get(tag, ("p", "div article section td li body") if tag in BLOCKS else ("", ""))
            same, walls = same.split(), walls.split()
            for i in range(len(at) - 1, 0, -1) if any(opened[t] for t in same) else ():
                if at[i][0] in same:
                    close(i)
                    break
                if at[i][0] in walls:
                    break
            named = " ".join(filter(None, (x for g in _NAMED.findall(m[4]) for x in g))) if "=" in m[4] else ""
            words = frozenset(w.lower() for w in _WORD.findall(named))
            index = add(tag, words) if tag in BLOCKS or words & _KNOWN else at[-1][1]
            if not m[4].endswith("/"):
                at.append((tag, index))
                opened[tag] += 1
    text(page[end:])
    return nodes


@cache
def _flags(tag: str, words: frozenset[str], parent: str, above: frozenset[str]) -> np.ndarray:
    return np.array([*(tag == t for t in TAGS), *(w in words for w in WORDS), *(parent == t for t in TAGS), *(w in above for w in WORDS)], np.uint8)


def features(nodes: list[Node]) -> np.ndarray:
    """A row of small integers for each node."""
    n = len(nodes)
    size, links, elements, texts = ([0] * n for _ in range(4))
    for i in range(n - 1, -1, -1):
        node = nodes[i]
        if node.tag == "#text":
            size[i] += len(node.text)
            texts[i] += 1
            links[i] += node.links
        if i:
            p = node.parent
            size[p] += size[i]
            links[p] += links[i]
            elements[p] += elements[i] + (node.tag[0] != "#")
            texts[p] += texts[i]
    scaled = lambda v: min(31, int(v).bit_length() * 2)
    rows = np.zeros((n, _PLAIN + 2 * len(TAGS) + 2 * len(WORDS)), np.uint8)
    place = [0] * n
    for node in nodes:
        for k, c in enumerate(node.children):
            place[c] = k
    named: list[frozenset[str]] = [frozenset()] * n  # words of all elements above
    for i, node in enumerate(nodes):
        p = node.parent
        up = nodes[p]
        named[i] = named[p] | (up.words & _KNOWN)
        brothers = len(up.children)
        rows[i, :_PLAIN] = (
            min(node.depth, 31), min(len(node.children), 31), scaled(size[i]), scaled(size[i] / (elements[i] + 1)), 31 * links[i] // max(size[i], 1),
            31 * size[i] // max(size[0], 1), min(place[i], 31), min(brothers, 31), 31 * place[i] // max(brothers, 1), 31 * size[i] // max(size[p], 1),
            31 * links[p] // max(size[p], 1), scaled(size[p] / (elements[p] + 1)), min(texts[i], 31), min(sum(nodes[c].tag == node.tag for c in up.children[:32]), 31),
        )
        rows[i, _PLAIN:] = _flags(node.tag, node.words & _KNOWN, up.tag, named[i])
    return rows


def decode(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """The most likely choice of nodes in which none is kept without its parent, and no element without a child."""
    n = len(nodes)
    gain = [0.0] * n  # of keeping a node rather than nothing of its subtree
    for i in range(n - 1, -1, -1):
        below = [gain[c] for c in nodes[i].children]
        if nodes[i].tag == "#text":
            gain[i] = log_odds[i]
        elif below:
            good = sum(g for g in below if g > 0)
            gain[i] = log_odds[i] + (good if good > 0 else max(below))
        else:
            gain[i] = -1e9
    chosen = [False] * n
    chosen[0] = gain[0] > 0
    for i in range(n):
        if chosen[i]:
            below = nodes[i].children
            good = [c for c in below if gain[c] > 0] or ([max(below, key=gain.__getitem__)] if below else [])
            for c in good:
                chosen[c] = True
    return chosen


def joined(nodes: list[Node], chosen: list[bool]) -> str:
    """The chosen runs of text, block by block."""
    blocks: list[str] = []
    last = -1
    for node, kept in zip(nodes, chosen, strict=True):
        if node.tag in BLOCKS:
            last = -1
        elif node.tag == "#text" and kept:
            if node.block != last:
                blocks.append("")
                last = node.block
            blocks[-1] += node.text
    return "\n\n".join(t for b in blocks if (t := " ".join(b.split())))


def extract(model: Trees | None, pages: list[str]) -> list[str]:
    """The main text of each page."""
    trees = [parse(p) for p in pages]
    if model is None or not trees:
        return [""] * len(pages)
    rows = [features(t) for t in trees]
    odds = np.split(model.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
    return [joined(t, decode(t, o)) for t, o in zip(trees, odds, strict=True)]


def known_labels(nodes: list[Node]) -> np.ndarray | None:
    """Which nodes hold main text, where an article element tells; null for other pages."""
    inside, good = [False] * len(nodes), np.zeros(len(nodes), np.uint8)
    for i, node in enumerate(nodes):
        own = node.tag in ("article", "main") or "maintext" in node.words
        out = node.tag in UNWANTED or "extra" in node.words
        inside[i] = (inside[node.parent] or own) and not out if i else False
        good[i] = inside[i] and node.tag == "#text"
    for i in range(len(nodes) - 1, 0, -1):
        good[nodes[i].parent] |= good[i]
    return good if good.any() else None


#: Usual wrappers of main text, and of parts beside and inside it; ``{}`` stands for text.
CONTAINERS = ['<article class="{c}">', '<div class="{c}">', '<main id="{c}">', '<section class="{c}">', '<div id="{c}">', "<article>"]
EXTRAS = [
    '<div class="comments"><h3>{}</h3><div class="comment"><b>{}</b><p>{}</p></div><div class="comment"><b>{}</b><p>{}</p></div></div>',
    '<section id="comments"><ol class="comment-list"><li class="comment"><p>{}</p></li><li class="comment"><p>{}</p></li></ol></section>',
    '<div class="cookie-notice"><p>{}</p><button>{}</button></div>', '<div class="notice">{}</div>', '<div class="consent banner" role="alert">{}</div>',
    '<aside class="sidebar"><h2>{}</h2><ul><li><a href="/">{}</a></li><li><a href="/">{}</a></li></ul></aside>', '<div class="sidebar widget"><h3>{}</h3><p>{}</p></div>',
    "<aside><p>{}</p></aside>", '<div class="related"><a href="/">{}</a> <a href="/">{}</a></div>', '<form><label>{}</label><input name="q"><button>{}</button></form>',
    '<div class="newsletter signup"><p>{}</p></div>', '<header><a href="/">{}</a><p>{}</p></header>', '<div class="header">{}</div>', '<div class="menu"><ul><li><a href="/">{}</a></li><li><a href="/">{}</a></li></ul></div>',
    '<div class="ad">{}</div>', '<div class="advert sponsor"><p>{}</p></div>', '<div id="footer"><p>{}</p></div>', '<div class="share social"><a href="/">{}</a></div>', '<ul class="breadcrumb"><li><a href="/">{}</a></li></ul>',
]
#: Other blocks that main text is made of.
CONTENT = [
    "<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>", "<ul><li>{}</li><li>{}</li><li>{}</li></ul>", "<ol><li>{}</li><li>{}</li></ol>", '<ul><li><a href="/x">{}</a></li><li>{}</li></ul>',
    "<ul><li><p>{}</p></li><li><p>{}</p></li></ul>", "<blockquote>{}</blockquote>", "<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>", "<pre><code>{}</code></pre>", "<dl><dt>{}</dt><dd>{}</dd></dl>",
    "<table><tr><th>{}</th><th>{}</th></tr><tr><td>{}</td><td>{}</td></tr></table>", "<table><caption>{}</caption><tbody><tr><td>{}</td><td>{}</td></tr></tbody></table>",
    '<figure><img src="a.png"><figcaption>{}</figcaption></figure>', "<div><p>{}</p></div>", "<div>{}</div>", "<section><h2>{}</h2><p>{}</p></section>",
]


def varied(page: str, spare: list[str], random: np.random.Generator) -> str:
    """The page with another container for its article, other blocks in it, and extra parts around and inside it."""
    opening = str(random.choice(CONTAINERS)).format(c=random.choice(["content", "main", "post", "entry", "story", "article-body", "page text"]))
    tag = opening[1:].split(">")[0].split(" ")[0]
    mark = opening.replace('="', '="maintext ', 1) if "=" in opening else opening

    def filled(part: str) -> str:
        return re.sub(r"\{\}", lambda _: html.escape(str(random.choice(spare))), part)

    def extra() -> str:
        return filled(re.sub(r'^<(\w+)(?: (class|id)="([^"]*)")?', lambda m: f'<{m[1]} {m[2] or "class"}="extra {m[3] or ""}"', str(random.choice(EXTRAS))))

    def content() -> str:
        return "".join(filled(str(part)) for part in random.choice(CONTENT, int(random.integers(0, 4))))

    if random.random() < 0.3:  # an article may be shorter than what stands around it
        page = re.sub(r"(<(?:p|b)>[^<&]{0,20})[^<]*", r"\1", page)
    blocks = re.split(r"(?=<p>)", re.sub(r"</article\s*>", f"{content()}{extra() if random.random() < 0.5 else ''}</{tag}>{extra()}", re.sub(r"<article\b[^>]*>", lambda _: extra() + mark, page)))
    for i in range(1, len(blocks)):  # links and emphasis belong to the text around them
        if random.random() < 0.3:
            blocks[i] = re.sub(r"(?<=[a-z] )([^\W\d]+ [^\W\d]+)(?= )", r'<a href="/x">\1</a>', blocks[i], count=int(random.integers(1, 6)))
    if len(blocks) > 3 and random.random() < 0.5:
        blocks.insert(int(random.integers(2, len(blocks))), extra())
    for i in range(len(blocks) - 1, 0, -1):
        blocks.insert(i, content())
    return "".join(blocks)


def train(pages: list[str]) -> Trees | None:
    """Fit trees on pages with an article element, as they are and with other layouts."""
    random = np.random.default_rng(17)
    spare = [t.strip()[: int(random.integers(8, 300))] for p in pages[:80] for t in re.findall(r"<p>([^<]{8,})", p)[:6]] or ["Read more"]
    rows, labels = [], []
    for page in pages:
        for text in (page, varied(page, spare, random), varied(page, spare, random)):
            nodes = parse(text)
            if (known := known_labels(nodes)) is not None:
                for node in nodes:  # the marks that tell the answer are not features
                    node.words = node.words - {"maintext", "extra"}
                rows.append(features(nodes))
                labels.append(known)
    return train_trees(np.concatenate(rows), np.concatenate(labels), trees=40) if rows else None


def fit(pages: DataFrame, sample: int = 150) -> Trees | None:
    """Train on about ``sample`` stored pages."""
    usable = pages.select("page_id", "html").filter("html IS NOT NULL")
    share = 2 * sample / max(1, pages.count())
    chosen = usable.filter(sampled(share, "page_id")).limit(20 * sample)
    rows = sorted(chosen.select(F.xxhash64("page_id").alias("k"), "html").collect())
    if not rows:
        refuse_empty(chosen, usable)
    return train([r["html"] for r in rows[:sample]])


def extract_main_text(pages: DataFrame, model: Trees | None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page."""
    pages = pages.select("page_id", "url", "html")
    handle = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                texts = extract(handle.value, [h or "" for h in part.column("html").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_main_text(pages, fit(pages))
