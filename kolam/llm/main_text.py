"""The main text of web pages, without what surrounds it.

Each page is parsed into its block elements.  Boosted trees judge every block by
its place and content: how dense its text is, how much of it links hold, what its
tag and attributes are called, how deep it lies and what its siblings look like.
The judgements are then made to agree from the root down: a block can be kept
only inside kept blocks, and the choice with the largest total odds wins.

The trees learn from pages whose structure shows the article (an ``article`` or
``main`` element), seen as they are, with tags and names hidden, so that pages
without them are judged by their shape, and with shapes exchanged, so that tags and
names decide where there are any.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kolam.llm.boosting import Trees, fit_trees
from kolam.llm.frames import column, with_fields, without

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements whose content is no text of the page, and elements without content.
RAW = frozenset("script style title textarea noscript template iframe svg select option object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line; they belong to the block around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: Elements that the next of their kind, or the end of what holds them, closes.
SELF_CLOSING = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

SURROUNDING_TAGS = frozenset("head nav footer aside form button dialog menu header".split())
MAIN_TAGS = frozenset("article main".split())
SURROUNDING_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navigation navbar menu breadcrumb breadcrumbs
    header masthead footer sidebar aside complementary contentinfo widget related recommended share sharing social cookie cookies consent notice popup modal overlay
    newsletter subscribe signup login search comment comments reply replies respond discussion disqus pagination pager toolbar copyright legal disclaimer""".split())
MAIN_NAMES = frozenset("article main content entry post story body text".split())
#: Names with one of these tell a state of the page (``has-sidebar``, ``comments-open``), not what a block is.
STATES = frozenset("no not has have is with without open closed show hide hidden enabled disabled".split())
#: Surroundings, unless they belong to the main text.
HEADERS = frozenset("header masthead".split())
#: The first features say what a block's names tell; the others describe its shape.
NAMED = 5


class Page:
    """Block elements in page order: parent, depth, tag, words of their names, and the pieces of text with their block."""

    def __init__(self, html: str) -> None:
        self.parent, self.depth, self.tags = [-1], [0], ["#page"]
        self.names: list[frozenset[str]] = [frozenset()]
        self.pieces: list[tuple[int, str, bool]] = []
        open_: list[tuple[str, int]] = [("#page", 0)]
        at, links = 0, 0
        while at < len(html):
            token = TOKEN.search(html, at)
            if token is None or token.start() > at:
                self.pieces.append((open_[-1][1], unescape(html[at:token.start() if token else len(html)]), links > 0))
                if token is None:
                    return
            at = token.end()
            tag = (token[2] or "").lower()
            if not tag:
                continue
            if tag in INLINE:
                links = max(links + (-1 if token[1] else 1), 0) if tag == "a" else links
                continue
            self.pieces.append((open_[-1][1], " ", False))
            if tag in VOID:
                continue
            if token[1]:
                depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag), None)
                if depth is not None:
                    del open_[depth:]
                    links = 0
            elif tag in RAW:
                end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            else:
                if open_[-1][0] == "p":
                    open_.pop()
                for i in range(len(open_) - 1, 0, -1) if tag in SELF_CLOSING else ():
                    if open_[i][0] in SELF_CLOSING[tag]:
                        break
                    if open_[i][0] == tag or {open_[i][0], tag} <= {"dt", "dd"} or {open_[i][0], tag} <= {"td", "th"}:
                        del open_[i:]
                        break
                parent, links = open_[-1][1], 0
                named = [frozenset(re.split(r"[^a-z]+", name)) for n in NAMES.findall(token[3]) for name in n.lower().strip("'\"").split()] if "=" in token[3] else ()
                self.names.append(frozenset().union(*[words for words in named if words.isdisjoint(STATES)]))
                self.parent.append(parent)
                self.depth.append(self.depth[parent] + 1)
                self.tags.append(tag)
                open_.append((tag, len(self.tags) - 1))

    def says(self, text: list[int]) -> list[int]:
        """What tag and names tell of each block: 1 main text, -1 surroundings, 0 nothing; ``text`` has their sizes.

        Names of the whole page tell nothing, nor can any rule out what is or holds
        the page's longest article.
        """
        largest = [max((i for i, tag in enumerate(self.tags) if tag == main), key=text.__getitem__, default=0) for main in MAIN_TAGS]
        holds = set()
        for i in largest:
            while i > 0:
                holds.add(i)
                i = self.parent[i]
        out, inside = [0], [False]
        for i in range(1, len(self.tags)):
            tag, names, within = self.tags[i], self.names[i], inside[self.parent[i]]
            around = {tag} & SURROUNDING_TAGS | names & SURROUNDING_NAMES
            if i in holds or tag in ("html", "body") or (within and around <= HEADERS):
                around = frozenset()
            out.append(-1 if around else int(tag in MAIN_TAGS or not (tag in ("html", "body") or MAIN_NAMES.isdisjoint(names))))
            inside.append((within or out[i] > 0) and not around)
        return out

    def marked(self) -> list[int]:
        """What the page's structure proves of each block, by tags alone: 1 article or what holds it, 0 the rest, -1 unknown."""
        holds, out = [tag in MAIN_TAGS for tag in self.tags], [0] * len(self.tags)
        for i in range(len(holds) - 1, 0, -1):
            holds[self.parent[i]] |= holds[i]
        inside = [False] * len(out)
        for i, tag in enumerate(self.tags):
            up = max(self.parent[i], 0)
            inside[i] = (inside[up] or tag in MAIN_TAGS) and (tag not in SURROUNDING_TAGS or tag == "header")
            out[i] = int(inside[i] or holds[i]) if holds[0] else -1
        return out

    def features(self) -> list[list[float]]:
        """What describes each block: first what names tell, then its shape."""
        count = len(self.tags)
        text, linked, blocks, children = [0] * count, [0] * count, [1] * count, [0] * count
        for block, piece, link in self.pieces:
            size = len(piece.strip())
            text[block] += size
            linked[block] += size * link
        position = [0] * count
        for i in range(1, count):
            children[self.parent[i]] += 1
            position[i] = children[self.parent[i]]
        alike: dict[tuple[int, str], int] = {}
        for i in range(count - 1, 0, -1):
            up = self.parent[i]
            text[up] += text[i]
            linked[up] += linked[i]
            blocks[up] += blocks[i]
            alike[up, self.tags[i]] = alike.get((up, self.tags[i]), 0) + 1
        says = self.says(text)
        main = [n > 0 for n in says]
        for i in range(count - 1, 0, -1):
            main[self.parent[i]] |= main[i]
        rows, around, inside = [], [False] * count, [False] * count
        for i in range(count):
            up = max(self.parent[i], 0)
            around[i] = around[up] or says[i] < 0
            inside[i] = (inside[up] or says[i] > 0) and not around[i]
            heading = self.tags[i][0] == "h" and self.tags[i][1:].isdigit()
            rows.append([says[i] < 0, says[i] > 0, around[i], inside[i], main[i], heading,
                         math.log1p(text[i]), linked[i] / (text[i] or 1), math.log1p(text[i] / blocks[i]), self.depth[i],
                         position[i] / (children[up] or 1), alike.get((up, self.tags[i]), 1), text[i] / (text[up] or 1), text[i] / (text[0] or 1)])
        return rows

    def main_text(self, log_odds: list[float]) -> str:
        """The text of the blocks whose odds, with those of all that lies in them, speak for them."""
        gain, keep = list(log_odds), [True] * len(log_odds)
        for i in range(len(gain) - 1, 0, -1):
            gain[self.parent[i]] += max(gain[i], 0)
        for i in range(len(gain)):
            keep[i] = gain[i] > 0 and (i == 0 or keep[self.parent[i]])
        return " ".join("".join(piece for block, piece, _ in self.pieces if keep[block]).split())


def learn_main_text(pages: DataFrame, html: str = "html", most: int = 1000) -> Trees:
    """Fit the trees on at most ``most`` different pages, those whose content has the lowest hashes."""
    hashed = pages.where(column(html).isNotNull()).select(F.xxhash64(column(html)).alias("hash"), column(html).alias("html"))
    # Only hashes meet in one task to find the limit; pages follow once it is known.
    limit = hashed.select("hash").distinct().orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    sample = hashed.where(F.col("hash") <= F.lit(limit)).groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash")
    rows, labels = [], []
    for page in sample.toLocalIterator():
        parsed = Page(page.html)
        rows += parsed.features()
        labels += parsed.marked()
    rows, labels = np.array([*rows, *([[0] * 14] * (not rows))], float), np.array([*labels, *([1] * (not labels))])
    rows, labels = rows[labels >= 0], labels[labels >= 0]
    if not len(rows):
        return fit_trees(np.zeros((1, 14)), np.ones(1))
    unnamed, reshaped = rows.copy(), rows.copy()
    unnamed[:, :NAMED] = 0
    reshaped[:, NAMED:] = np.random.default_rng(1).permuted(rows[:, NAMED:], axis=0)
    return fit_trees(np.concatenate([rows, unnamed, reshaped]), np.tile(labels, 3))


def extract_main_text(pages: DataFrame, trees: Trees, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the whole page, and ``n_chars``, its code points.

    Character references are decoded, white space becomes one space, and blocks
    follow each other in page order with one space between them.  A page without
    main text, empty or null, has an empty text.
    """
    pages = without(pages, ["text", "n_chars"])
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for at in range(0, batch.num_rows, 200):
                parsed = [Page(h or "") for h in batch.column(html).slice(at, 200).to_pylist()]
                rows = [p.features() for p in parsed]
                odds = shared.value.log_odds(np.array([r for page in rows for r in page], float)).tolist()
                ends = np.cumsum([len(r) for r in rows]).tolist()
                texts += [p.main_text(odds[a:b]) for p, a, b in zip(parsed, [0, *ends], ends, strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[*batch.schema.names, "text", "n_chars"])

    return pages.mapInArrow(extracted, with_fields(pages, "text STRING, n_chars BIGINT"))
