"""The main text of web pages.

A page is read into its leaf blocks of text. A linear-chain conditional random field labels them as
article or surroundings from the tags, classes and ids around a block and from its text, trained on
labelled pages and decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.frames import read_table
from tidemart.llm.page_samples import labelled_pages

# Elements whose content is never text of the page.
SILENT = frozenset("head title script style template noscript svg iframe object canvas math audio video".split())
# All that can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("head title script style template noscript base basefont bgsound link meta noframes html".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run along within a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# An opening tag on the left ends an open element on the right, unless one of the fences lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
# What classes, ids and roles of surrounding elements say about a block.
HINTS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toc pagination pager tabs",
    "head": "header masthead banner logo topbar toolbar",
    "foot": "footer foot copyright legal imprint credits contentinfo",
    "side": "sidebar side aside widget related recommended more trending popular complementary",
    "advert": "ad ads advert advertisement adsense sponsor sponsored promo promotion",
    "comment": "comment comments reply replies discussion respond disqus",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup",
    "form": "form search login contact",
    "share": "share sharing social follow",
    "article": "article post content entry story main body text blog news",
}
_GROUP = {word: group for group, words in HINTS.items() for word in words.split()}
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _steps(value: int) -> int:
    return min(int(math.log2(value + 1)), 7)


@dataclass
class Block:
    """A leaf block: its text, its features, and its label where an element around it gives one."""

    text: str
    features: list[str]
    label: int | None


class _Blocks(HTMLParser):
    """Collects the blocks of a page. Open elements carry the features they lend to what they hold."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [("", frozenset(), None)]
        self.silent: list[str] = []  # the open elements without text, from the outside in
        self.parts, self.linked, self.in_link = [], 0, False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, around, label = self.open[-1]
            words = text.count(" ") + 1
            share = min(4, round(4 * self.linked / max(1, sum(map(len, self.parts)))))
            own = [f"tag {tag}", f"words {_steps(words)}", f"links {share}", f"stop {text[-1] in '.!?:;”"»'}",
                   f"commas {_steps(text.count(','))}", "any"]
            if "©" in text:
                own.append("copyright")
            self.blocks.append(Block(text, [*around, *own], label))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent == ["head"] and tag not in IN_HEAD:
            self.silent = []
        if self.silent:
            if tag in SILENT:
                self.silent.append(tag)
        elif tag in SILENT:
            self.end_block()
            self.silent = [tag]
        elif tag in INLINE or tag in VOID:
            self.in_link = self.in_link or tag == "a"
            if tag == "br":
                self.parts.append(" ")
            elif tag == "hr":
                self.end_block()
        else:
            self.end_block()
            ended, fences = ENDS.get(tag, ((), ()))
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in ended or self.open[i][0] == "p":
                    del self.open[i:]
                    break
                if self.open[i][0] in fences or not ended:
                    break
            _, around, label = self.open[-1]
            given = dict(attrs)
            named = " ".join(filter(None, (given.get(k) for k in ("class", "id", "role"))))
            found = {f"in {tag}"} | {f"hint {_GROUP[x]}" for x in map(str.lower, _PARTS.findall(named)) if x in _GROUP}
            if "data-main" in given:
                label = int(given["data-main"] == "1")
            self.open.append((tag, around | found, label))

    def handle_endtag(self, tag: str) -> None:
        if tag in self.silent:
            while self.silent.pop() != tag:
                pass
        elif self.silent:
            if self.silent == ["head"] and tag in ("body", "html"):
                self.silent = []
        elif tag == "a":
            self.in_link = False
        elif tag not in INLINE:
            self.end_block()
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an element in HTML
        if self.silent and self.silent[-1] == tag and ("svg" in self.silent or "math" in self.silent):
            self.silent.pop()  # but it does in drawings and formulas

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) * self.in_link


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, white space within a block as single blanks."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


@dataclass
class Labeller:
    """A two-label chain: ``weights`` lift the article label by feature, ``moves`` score label pairs."""

    weights: dict[str, float]
    moves: list[list[float]]

    def labels(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of all blocks together."""
        best, back = [0.0, 0.0], []
        for block in blocks:
            lift = sum(self.weights.get(f, 0.0) for f in block.features)
            chosen, after = [], []
            for now in (0, 1):
                ways = [best[before] + self.moves[before][now] for before in (0, 1)]
                chosen.append(int(ways[1] > ways[0]))
                after.append(max(ways) + now * lift)
            back.append(chosen)
            best = after
        label, out = int(best[1] > best[0]), []
        for chosen in reversed(back):
            out.append(label)
            label = chosen[label]
        return out[::-1]


def train(pages: list[str], rounds: int = 300, rate: float = 0.1, ridge: float = 0.002) -> Labeller:
    """A labeller from pages whose elements carry ``data-main`` 1 (article) or 0; the nearest counts.

    Maximises the likelihood of the label sequences by gradient steps; the expected labels and label
    pairs come from the forward-backward algorithm, run over all pages at once.
    """
    read = [page for page in map(page_blocks, pages) if page]
    names = {f: i for i, f in enumerate(sorted({f for page in read for b in page for f in b.features}))}
    steps = max(map(len, read))
    cells = [(i * steps + t, names[f]) for i, page in enumerate(read) for t, b in enumerate(page) for f in b.features]
    cell, feature = np.array(cells).T
    truth, valid = np.zeros((len(read), steps), int), np.zeros((len(read), steps))
    for i, page in enumerate(read):
        truth[i, :len(page)] = [b.label or 0 for b in page]
        valid[i, :len(page)] = 1
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:, :-1], truth[:, 1:]), valid[:, 1:])
    speeds = [np.zeros(len(names)), np.zeros((2, 2))]
    for _ in range(rounds):
        lift = np.bincount(cell, weights[feature], truth.size).reshape(truth.shape)
        score = np.stack([np.zeros_like(lift), lift], axis=2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, steps):
            ahead[:, t] = score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
        for t in range(steps - 2, -1, -1):
            on = np.logaddexp.reduce(moves + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(valid[:, t + 1, None] > 0, on, 0)
        whole = np.logaddexp.reduce(ahead + behind, axis=2)
        expected = np.exp((ahead + behind)[:, :, 1] - whole)
        pair = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - whole[:, 1:, None, None])
        gap = ((truth - expected) * valid).reshape(-1)
        slopes = [np.bincount(feature, gap[cell], len(names)) / len(read) - ridge * weights,
                  (seen - (pair * valid[:, 1:, None, None]).sum(axis=(0, 1))) / len(read) - ridge * moves]
        for value, slope, speed in zip((weights, moves), slopes, speeds, strict=True):
            speed += slope * slope
            value += rate * slope / (np.sqrt(speed) + 1e-6)
    return Labeller(dict(zip(names, weights.tolist(), strict=True)), moves.tolist())


def main_text(html: str | None, labeller: Labeller) -> str:
    """The article's blocks, one a line; empty for a page without any."""
    blocks = page_blocks(html or "")
    return "\n".join(b.text for b, label in zip(blocks, labeller.labels(blocks), strict=True) if label)


def with_main_text(pages: DataFrame, labeller: Labeller | None = None, html: str = "html",
                   text: str = "text") -> DataFrame:
    """``pages`` with the column ``text``, the main text of each page; null and empty pages get ''.

    A column of that name is replaced; all rows and other columns stay. Without a ``labeller`` one is
    trained on generated pages of common layouts. Pages count whole, however long.
    """
    labeller = labeller or train(labelled_pages())

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, labeller)).astype(object)

    return pages.withColumn(text, extracted(F.col(html)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page with its length."""
    pages = with_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
