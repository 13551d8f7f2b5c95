"""Main text of web pages, by the shallow features of flat text blocks.

A page is cut into text blocks.  Each is described by its words and link
density, by those of the blocks before and after it, and by the place its
markup claims.  A decision tree, trained on a small labelled table, tells the
article's blocks from the rest.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salecast.llm.common import read_table, text_slices

# Elements whose text no reader sees as text.
HIDDEN = frozenset("head script style noscript template svg math iframe object select textarea button".split())
# Elements that do not break a line of text.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
q s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements and words in class, id or role that stand for page furniture, and for the article.
FURNITURE = frozenset("nav footer aside form menu dialog".split())
FURNITURE_WORDS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disclaimer footer masthead menu modal nav navbar navigation
newsletter notice popup promo promoted related respond share sharing sidebar signup social sponsor sponsored
subscribe toolbar widget""".split())
ARTICLE = frozenset("article main".split())
# Open elements that a start tag ends, as their own end tags may be left out.
ENDED_BY = {tag: ("p",) for tag in """address article aside blockquote center details dialog dir div dl fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary
table ul""".split()} | {
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"),
    "option": ("option",), "optgroup": ("option", "optgroup"), "td": ("td", "th"), "th": ("td", "th"),
    "tr": ("tr",), **dict.fromkeys(("tbody", "thead", "tfoot"), ("tbody", "thead", "tfoot", "tr"))}
# Elements inside which tags don't end such an element further out.
SHIELDS = {"p": ("table", "td", "th", "button", "object"), "li": ("ul", "ol", "menu", "dir", "table"),
           **dict.fromkeys(("dt", "dd"), ("dl", "table")), **dict.fromkeys(("option", "optgroup"), ("select", "datalist")),
           **dict.fromkeys(("td", "th", "tr", "tbody", "thead", "tfoot"), ("table",))}

# Labelled blocks: words, link density, both of the block before, both of the block after, place
# (-1 furniture, 0 unknown, 1 article), and 1 for text of the article.
LABELLED_BLOCKS = """
1 1.0 0 0.0 1 1.0 -1 0
1 1.0 1 1.0 1 1.0 -1 0
2 1.0 1 1.0 2 1.0 0 0
3 1.0 2 1.0 9 0.0 0 0
5 1.0 5 1.0 6 1.0 0 0
12 0.9 8 1.0 10 1.0 0 0
25 0.8 20 0.9 30 0.7 0 0
8 0.0 1 1.0 10 0.0 -1 0
12 0.0 1 1.0 9 0.0 -1 0
15 0.0 120 0.0 0 0.0 -1 0
9 0.0 60 0.0 0 0.0 -1 0
40 0.0 80 0.0 30 0.0 -1 0
70 0.0 5 0.0 65 0.0 -1 0
120 0.0 4 0.5 90 0.0 -1 0
30 0.1 3 1.0 2 1.0 -1 0
55 0.0 1 0.0 0 0.0 -1 0
25 0.0 50 0.0 4 0.0 -1 0
90 0.0 90 0.0 2 0.0 -1 0
18 0.0 0 0.0 9 0.0 -1 0
200 0.0 12 0.0 0 0.0 -1 0
35 0.0 70 0.0 6 1.0 -1 0
6 0.5 90 0.0 4 1.0 0 0
4 0.0 3 1.0 2 1.0 0 0
7 0.1 5 1.0 4 1.0 0 0
5 0.0 2 1.0 0 0.0 0 0
10 0.2 4 1.0 0 0.0 0 0
8 0.0 6 0.6 0 0.0 0 0
3 0.0 1 1.0 5 0.5 0 0
9 0.0 1 1.0 80 0.0 0 1
7 0.0 3 0.0 60 0.0 0 1
45 0.0 9 0.0 70 0.0 0 1
80 0.0 8 0.0 60 0.0 0 1
60 0.1 80 0.0 40 0.1 0 1
35 0.0 60 0.0 12 0.0 0 1
120 0.05 2 1.0 90 0.0 0 1
150 0.3 60 0.1 50 0.1 0 1
12 0.0 70 0.0 55 0.0 0 1
4 0.0 40 0.0 90 0.0 0 1
20 0.1 45 0.0 3 1.0 0 1
200 0.0 0 0.0 0 0.0 0 1
30 0.0 0 0.0 25 0.0 0 1
34 0.0 51 0.0 2 1.0 0 1
50 0.0 80 0.0 1 1.0 0 1
70 0.0 40 0.0 6 0.0 0 1
90 0.0 100 0.0 0 0.0 0 1
140 0.1 90 0.0 8 0.5 0 1
25 0.0 30 0.0 9 0.3 0 1
9 0.0 8 0.0 60 0.0 1 1
10 0.0 1 1.0 4 0.0 1 1
3 0.0 1 1.0 5 0.0 1 1
6 0.0 2 1.0 60 0.0 1 1
2 0.0 1 1.0 3 0.0 1 1
1 0.0 60 0.0 70 0.0 1 1
2 0.0 9 0.0 12 0.0 1 1
5 0.0 10 0.0 15 0.0 1 1
60 0.0 9 0.0 40 0.0 1 1
90 0.1 70 0.0 15 0.0 1 1
12 0.2 50 0.0 40 0.0 1 1
30 0.4 60 0.0 20 0.1 1 1
3 0.0 80 0.0 9 0.0 1 1
3 1.0 60 0.0 4 1.0 1 0
4 1.0 4 1.0 3 1.0 1 0
8 0.9 90 0.0 7 1.0 1 0
"""


class BlockParser(HTMLParser):
    """Collects the text blocks of a page as [text, words, linked words, place]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.parts: list[str] = []
        self.linked: list[str] = []
        self.open: list[tuple[str, int, int]] = []  # tag, hidden depth, place
        self.at: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands

    def place(self) -> int:
        return self.open[-1][2] if self.open else 0

    def end_element(self, tag: str) -> None:
        """Close the innermost such element and all in it, if one is open."""
        at = self.at[tag][-1] if self.at[tag] else -1
        if at < 0 or any(self.at[other] and self.at[other][-1] > at for other in SHIELDS.get(tag, ())):
            return
        while len(self.open) > at:
            self.at[self.open.pop()[0]].pop()

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.blocks.append([" ".join(words), len(words), len("".join(self.linked).split()), self.place()])
        self.parts, self.linked = [], []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag == "br":
            self.parts.append(" ")
        for other in ENDED_BY.get(tag, ()):
            self.end_element(other)
        if tag in VOID:
            return
        if tag == "body":
            self.open, self.at = [], defaultdict(list)  # a head left open ends here
        place, names = self.place(), " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        if tag not in ("body", "html") and place >= 0:
            if tag in ARTICLE or "main" in names.split():
                place = 1
            if tag in FURNITURE or (tag == "header" and not place) or (
                    names and FURNITURE_WORDS & set(re.split(r"[^a-z]+", names.lower()))):
                place = -1
        self.at[tag].append(len(self.open))
        self.open.append((tag, (self.open[-1][1] if self.open else 0) + (tag in HIDDEN), place))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.end_element(tag)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        self.parts.append(data)
        if self.at["a"]:
            self.linked.append(data + " ")


def page_blocks(html: str) -> list[list]:
    """Text blocks of a page in page order: text, words, linked words, place."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[list]) -> np.ndarray:
    """Rows as in :data:`LABELLED_BLOCKS`, without the label."""
    own = np.array([[words, min(1.0, linked / words)] for _, words, linked, _ in blocks]).reshape(-1, 2)
    none = np.zeros((1, 2))
    place = np.array([b[3] for b in blocks], float).reshape(-1, 1)
    return np.hstack([own, np.vstack([none, own])[:-1], np.vstack([own, none])[1:], place])


def train_tree(features: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A decision tree as nested (feature, limit, tree up to the limit, tree above), or a label.

    Each split lowers the Gini impurity most.  Limits lie halfway between values.
    """
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = None
    for column in range(features.shape[1]):
        values = np.unique(features[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = features[:, column] <= limit
            impurity = sum(part.sum() * (p := labels[part].mean()) * (1 - p) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, column, limit, low)
    if best is None:
        return bool(share >= 0.5)
    _, column, limit, low = best
    return (column, float(limit), train_tree(features[low], labels[low], depth - 1),
            train_tree(features[~low], labels[~low], depth - 1))


def classify(tree, features: np.ndarray) -> np.ndarray:
    """The tree's label for every row."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    column, limit, low, high = tree
    return np.where(features[:, column] <= limit, classify(low, features), classify(high, features))


@cache
def article_tree():
    table = np.array([line.split() for line in LABELLED_BLOCKS.split("\n") if line], float)
    return train_tree(table[:, :-1], table[:, -1])


def main_text(html: str | None) -> str:
    """The article's blocks joined by one space; empty if there are none."""
    blocks = page_blocks(html or "")
    if not blocks:
        return ""
    kept = classify(article_tree(), block_features(blocks))
    return " ".join(block[0] for block, keep in zip(blocks, kept) if keep)


def extract_pages(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``, the main text, to every page, replacing the html and a column of that name.

    Null and empty pages, and pages without an article, get an empty text.
    """
    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in batches:
            rows = pa.RecordBatch.from_arrays([html], names=["text"])
            yield pa.array([main_text(page.as_py()) for part in text_slices(rows)
                            for page in part.column("text")], pa.string())
    kept = [c for c in pages.columns if c not in (html_column, "text")]
    return pages.select(*[F.col(f"`{c}`") for c in kept],
                        run(F.col(html_column).cast("string")).alias("text"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return (extract_pages(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
            .withColumn("n_chars", F.length("text").cast("long")))
