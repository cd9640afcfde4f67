"""The main text of web pages, without menus, notices, adverts, comments and the like.

Boosted trees judge every element of a page by its text, links, names and place.  The choice for
the whole page then follows the page's tree: below a dropped element nothing is kept."""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from scorewright.llm.sample_pages import MAIN, sample_pages
from scorewright.session import ship_package

# Markup: comments, elements whose content is no text, tags, declarations.
MARKUP = re.compile(r"""(?isx) <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    | </?[a-z][^>]*+> | <[!?][^>]*+>""")
NAMES = re.compile(r"""(?is)\b(?:class|id|role|aria-label|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("""address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Elements that end when one of these begins inside the same parent.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}

# Words in names of elements, by what such elements hold.
TOKENS = {
    "main": "article content main post entry story text body articlebody prose copy",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs toc pagination pager tabs links",
    "frame": "header footer masthead topbar bottom colophon copyright logo banner sitefooter",
    "side": "sidebar aside widget rail related recommended popular trending complementary more",
    "notice": "cookie consent gdpr notice alert popup modal overlay newsletter subscribe signup login dialog",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion dfp adsense",
    "talk": "comment comments reply replies discussion disqus respond reviews share social sharing",
}
# Names of a state, such as "has-sidebar" or "comments-open": they don't say what an element is.
STATES = re.compile(r"(?<![\w-])(?:has|with|without|no|is|show|hide)[-_][\w-]+|(?<![\w-])[\w-]+[-_](?:open|opened|closed|enabled|disabled|on|off|left|right|free)(?![\w-])")
TOKEN_SETS = [set(words.split()) for words in TOKENS.values()]
TAG_SETS = [{"article", "main"}, {"nav", "menu"}, {"header", "footer"}, {"aside"}, {"form", "button", "label", "fieldset"},
            {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl", "li"}, {"a"}]
FEATURES = ["chars", "link_share", "chars_per_tag", "sentences", "depth", "siblings", "place", "page_share", "begins", "inherited",
            *[f"token_{name}" for name in TOKENS], *[f"tag_{min(tags)}" for tags in TAG_SETS], "in_article"]


class Page:
    """The elements of a page in order of their start, and its pieces of text."""

    def __init__(self, source: str):
        self.parents, self.tags, self.names = [-1], ["html"], [""]
        self.pieces: list[tuple[int, int, str]] = []  # element, block, text
        open_, block, at = [0], 0, 0
        for m in MARKUP.finditer(source):
            if m.start() > at:
                self.pieces.append((open_[-1], block, html.unescape(source[at: m.start()])))
            at, tag = m.end(), (m["tag"] or "").lower()
            if tag == "br" or m["raw"]:
                self.pieces.append((open_[-1], block, " "))
            if not tag or tag in ("html", "br"):
                continue
            block += tag in BLOCKS
            if m["end"]:
                if tag in (self.tags[i] for i in open_[1:]):
                    while self.tags[open_.pop()] != tag:
                        pass
                continue
            for k in range(len(open_) - 1, 0, -1):
                if tag in CLOSED_BY.get(self.tags[open_[k]], ()):
                    del open_[k:]
                    break
                if self.tags[open_[k]] in BLOCKS:
                    break
            self.parents.append(open_[-1])
            self.tags.append(tag)
            self.names.append(" ".join(NAMES.findall(m["attributes"] or "")).lower())
            if tag not in VOID:
                open_.append(len(self.parents) - 1)
        if at < len(source):
            self.pieces.append((open_[-1], block, html.unescape(source[at:])))

    def features(self) -> np.ndarray:
        """One row per element, in order of FEATURES."""
        n, parents = len(self.parents), self.parents
        rows = np.zeros((n, len(FEATURES)))
        chars, linked, tags, stops, depth, begins = [0] * n, [0] * n, [1] * n, [0] * n, [0] * n, [None] * n
        seen = 0
        for element, _, text in self.pieces:
            size = len(text.strip())
            chars[element] += size
            stops[element] += text.count(".") + text.count(",")
            if size and begins[element] is None:
                begins[element] = seen
            seen += size
        children, rank = [0] * n, [0] * n
        for i in range(1, n):
            depth[i] = depth[parents[i]] + 1
            rank[i] = children[parents[i]]
            children[parents[i]] += 1
        for i in range(n - 1, 0, -1):
            p = parents[i]
            if self.tags[i] == "a":
                linked[i] = chars[i]
            for sums in (chars, linked, tags, stops):
                sums[p] += sums[i]
            if begins[i] is not None and (begins[p] is None or begins[i] < begins[p]):
                begins[p] = begins[i]
        kinds = {}
        for i in range(n):
            key = self.tags[i], self.names[i]
            if key not in kinds:
                words = set(re.split(r"[^a-z]+", STATES.sub(" ", self.names[i])))
                kinds[key] = [*(bool(words & known) for known in TOKEN_SETS), *(self.tags[i] in known for known in TAG_SETS)]
            rows[i, 10:-1] = kinds[key]
            rows[i, -1] = self.tags[i] in TAG_SETS[0] or (i > 0 and rows[parents[i], -1])
            # Telling names and tags of other parts than the main one, here or above.  An article's own
            # heading is no other part, nor is what is named for the main part too and holds most text.
            own = any(kinds[key][1:7]) or any(kinds[key][8:12])
            if own and (self.tags[i] == "header" and rows[i, -1] and not any(kinds[key][1:7])
                        or (kinds[key][0] or kinds[key][7] or self.tags[i] == "body") and 2 * chars[i] > seen):
                own = False
            rows[i, 9] = own or (i > 0 and rows[parents[i], 9])
        size = np.array(chars, float)
        # Shares of links in tenths: with many different values, the trees might find no limit between some and all.
        rows[:, 0], rows[:, 1], rows[:, 2] = np.log1p(size), np.round(np.array(linked) / np.maximum(size, 1), 1), size / np.array(tags)
        rows[:, 3], rows[:, 4] = np.array(stops) / np.maximum(size, 1) * 100, depth
        rows[:, 5] = [children[max(p, 0)] for p in parents]
        rows[:, 6] = np.array(rank) / np.maximum(rows[:, 5], 1)
        rows[:, 7], rows[:, 8] = size / max(seen, 1), [(b or 0) / max(seen, 1) for b in begins]
        return rows

    def text(self, kept: np.ndarray) -> str:
        """The text of kept elements: white space inside a block is one space, blocks are lines."""
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.pieces:
            if kept[element]:
                blocks.setdefault(block, []).append(text)
        return "\n".join(line for parts in blocks.values() if (line := " ".join("".join(parts).split())))


class Trees:
    """Boosted trees as arrays, to judge many elements at once."""

    def __init__(self, model: GBTClassificationModel):
        self.weights = list(model.treeWeights)
        self.trees = [self._flat(tree._call_java("rootNode")) for tree in model.trees]

    @staticmethod
    def _flat(root) -> tuple[np.ndarray, ...]:
        """Feature (-1 at a leaf), limit, left, right and value of each node."""
        rows, waiting = [], [root]
        while waiting:
            node = waiting.pop(0)
            if node.getClass().getSimpleName() == "LeafNode":
                rows.append((-1, 0.0, len(rows), len(rows), node.prediction()))
            else:
                left = len(rows) + len(waiting) + 1
                rows.append((node.split().featureIndex(), node.split().threshold(), left, left + 1, 0.0))
                waiting += [node.leftChild(), node.rightChild()]
        return tuple(np.array(column) for column in zip(*rows))

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """Chance of each element to hold main text."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for weight, (feature, limit, left, right, value) in zip(self.weights, self.trees):
            at = np.zeros(len(rows), np.int64)
            while (feature[at] >= 0).any():
                at = np.where(rows[every, feature[at]] <= limit[at], left[at], right[at])
            total += weight * value[at]
        return 1 / (1 + np.exp(-2 * total))


def consistent(parents: list[int], chance: np.ndarray) -> np.ndarray:
    """The most likely choice of kept elements in which every kept one has a kept parent."""
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    keep, drop = np.log(chance), np.log(1 - chance)
    for i in range(len(parents) - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    kept = keep > drop
    kept[0] = True
    for i in range(1, len(parents)):
        kept[i] &= kept[parents[i]]
    return kept


def fit(spark: SparkSession, n_pages: int = 300) -> Trees:
    """Trees fitted on pages whose main text is known because they are made up for it."""
    tables = []
    for source in sample_pages(n_pages):
        page = Page(source)
        held = [MAIN in name for name in page.names]
        for i in range(1, len(held)):
            held[i] |= held[page.parents[i]]
        for i in range(len(held) - 1, 0, -1):
            held[page.parents[i]] |= held[i]
        page.names = [name.replace(MAIN, "") for name in page.names]
        tables.append(pd.DataFrame(page.features(), columns=FEATURES).assign(label=np.array(held, float)))
    table = spark.createDataFrame(pd.concat(tables, ignore_index=True)).coalesce(1)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table).select("features", "label")
    return Trees(GBTClassifier(maxIter=12, maxDepth=5, seed=1).fit(vectors))


def main_text(pages: DataFrame, trees: Trees | None = None) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    ``text`` is the article with character references decoded, white space inside a block as one
    space and one line per block.  A null or empty ``html`` and a page without an article give an
    empty text; repeated rows give repeated rows.  Needs ``page_id, url, html``; an empty table
    gives no row."""
    spark = pages.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(trees or fit(spark))

    def extract(batches):
        for batch in batches:
            parsed = [Page(source.as_py() or "") for source in batch.column("html")]
            texts, chances = [], shared.value.chance(np.concatenate([p.features() for p in parsed])) if parsed else []
            at = 0
            for page in parsed:
                size = len(page.parents)
                texts.append(page.text(consistent(page.parents, chances[at: at + size])))
                at += size
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    kinds = [pages.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars bigint")
