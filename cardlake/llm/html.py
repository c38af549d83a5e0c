"""Main text of web pages by tag-path ratios.

Text length and punctuation are summed per tag path (the tags from the root to the text), smoothed along
the page and fused to one score. Paths above the page's threshold hold content; the
smallest part of the page around these nodes is its main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr td th".split())
ASIDE = set("head title nav header footer aside script style noscript template iframe object svg canvas button select textarea dialog menu".split())
"""Elements that are never part of the main text."""
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice notices alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs"
    " header footer masthead sidebar aside comment comments respond disqus related share sharing social newsletter subscribe login search pagination".split()
)
"""Words in an element's class, id or role that mark it as such a part, unless it holds the page's content."""
IN_HEAD = set("base link meta title style script noscript template".split())
"""Elements that may stand in a page's head; any other one ends it."""
WHOLE = {"html", "body", "main", "article"}
ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PUNCTUATION = re.compile(r"[.,;:!?…。，、]")


class Page(HTMLParser):
    """Elements in page order with their parents, and the blocks of text outside the ``ASIDE`` elements.

    A block has its element, the innermost form or element named like an aside around it (0 for none), and its text.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.last, self.paths = ["#root"], [0], [0], [0]
        self.known: dict[tuple[int, str], int] = {}
        self.open, self.counts, self.hidden = [0], Counter(), 0
        self.blocks: list[tuple[int, int, str]] = []
        self.parts: list[str] = []
        self.holder = 0
        self.named, self.named_in, self.articles = [0], {}, []
        self.titled = False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.holder, self.named[-1], text))
        self.parts = []

    def shut(self) -> None:
        element = self.open.pop()
        if self.named[-1] == element > 0:
            self.end_block()
            self.named.pop()
        self.last[element] = len(self.tags) - 1
        self.counts[self.tags[element]] -= 1
        if self.hidden == element:
            self.hidden = 0

    def end_head(self) -> None:
        """Close a head that has no end tag, at the first thing that cannot be in it."""
        if self.hidden and self.open[-1] == self.hidden and self.tags[self.hidden] == "head":
            self.shut()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE:
            self.end_block()
            while self.counts["p"]:
                self.shut()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        while self.tags[self.open[-1]] in ENDS_ITSELF.get(tag, ()):
            self.shut()
        if tag in VOID:
            return
        element, above = len(self.tags), self.open[-1]
        self.tags.append(tag)
        self.parents.append(above)
        self.last.append(element)
        self.paths.append(self.known.setdefault((self.paths[above], tag), len(self.known) + 1))
        self.open.append(element)
        self.counts[tag] += 1
        if self.hidden:
            return
        if tag in ASIDE:
            self.end_block()
            self.hidden = element
            # An article's own header holds its headline.
            self.titled = tag == "header" and self.counts["article"] > 0
        elif tag not in WHOLE:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
            if tag == "form" or (names and not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names))):
                self.end_block()
                self.named_in.setdefault(self.named[-1], []).append(element)
                self.named.append(element)
        elif tag in ("main", "article"):
            self.articles.append((element, self.named[-1]))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.counts[tag] > 0:
            while self.tags[self.open[-1]] != tag:
                self.shut()
            self.shut()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.hidden or (self.titled and any(self.counts[h] for h in HEADINGS)):
            if not self.parts:
                self.holder = self.open[-1]
            self.parts.append(data)

    def close(self) -> None:
        # A comment without an end hides the rest of the page.
        if self.rawdata.startswith("<!--"):
            self.rawdata = ""
        super().close()
        self.end_block()
        while len(self.open) > 1:
            self.shut()
        self.last[0] = len(self.tags) - 1


def content_blocks(paths: np.ndarray, texts: list[str]) -> np.ndarray:
    """Which blocks lie on a content path: text and punctuation per node of the path, smoothed, fused and cut at the mean less a deviation."""
    nodes = np.bincount(paths)
    per_path = lambda values: (np.bincount(paths, values) / np.maximum(nodes, 1))[paths]
    smooth = lambda v: np.convolve(np.pad(v, 1, "edge"), [0.25, 0.5, 0.25], "valid")
    length = smooth(per_path([len(t) for t in texts]))
    marks = smooth(per_path([len(PUNCTUATION.findall(t)) for t in texts]))
    score = length * (1 + marks)
    return score >= max(score.mean() - score.std(), 0.1 * score.max())


def shown_parts(page: Page) -> set[int]:
    """The elements named like asides that are wrappers of the page's content, and 0 for the page itself.

    From the outside in, such an element is a wrapper if it holds more content than all that is shown already and at least
    a tenth of the page's. It is none beside the page's only main or article element, or beside one of several with a quarter
    as much text.
    """
    chosen = content_blocks(np.array(page.paths)[[h for h, _, _ in page.blocks]], [t for _, _, t in page.blocks])
    content, text = [0] * (len(page.tags) + 1), [0] * (len(page.tags) + 1)
    for (holder, _, words), is_content in zip(page.blocks, chosen):
        content[holder + 1] += len(words) * bool(is_content)
        text[holder + 1] += len(words)
    content, text = list(accumulate(content)), list(accumulate(text))
    inside = lambda element, sums=content: sums[page.last[element] + 1] - sums[element]

    def beside_article(element: int) -> bool:
        sizes, end = [], 0
        for article, around in page.articles:
            if around in shown and article > end and not article < element <= page.last[article] and inside(article, text):
                sizes.append(inside(article, text))
                end = page.last[article]
        return len(sizes) == 1 or any(4 * size >= inside(element, text) for size in sizes)

    shown, level = {0}, page.named_in.get(0, [])
    visible = content[-1] - sum(map(inside, level))
    while level:
        wrappers = [e for e in level if inside(e) > visible and 10 * inside(e) >= content[-1] and not beside_article(e)]
        shown.update(wrappers)
        level = [e for w in wrappers for e in page.named_in.get(w, [])]
        visible += sum(map(inside, wrappers)) - sum(map(inside, level))
    return shown


def main_text(html: str | None) -> str:
    """The blocks of the page's main part, one per line; white space inside a block is one space.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are left out. A form or an element that is only named like one of these stays if it holds the page's content, and so does the headline in an article's own header. NULL, empty and text-free pages give an empty string; broken markup is read as far as it goes.
    """
    page = Page()
    page.feed(html or "")
    page.close()
    shown = shown_parts(page) if any(named for _, named, _ in page.blocks) else {0}
    blocks = [(h, t) for h, named, t in page.blocks if named in shown]
    if not blocks:
        return ""
    holders = np.array([h for h, _ in blocks])
    texts = [t for _, t in blocks]
    chosen = content_blocks(np.array(page.paths)[holders], texts)
    inside = [0] * len(page.tags)
    for holder, text, is_content in zip(holders.tolist(), texts, chosen):
        inside[holder] += len(text) * bool(is_content)
    heir, titled = [0] * len(page.tags), [False] * len(page.tags)
    for element in range(len(page.tags) - 1, 0, -1):
        above = page.parents[element]
        inside[above] += inside[element]
        titled[above] |= page.tags[element] in HEADINGS
        if not heir[above] or inside[element] > inside[heir[above]]:
            heir[above] = element
    part = 0
    while heir[part] and inside[heir[part]] == inside[part] and not titled[part] and page.tags[part] not in ("article", "main"):
        part = heir[part]
    return "\n".join(t for h, t in zip(holders.tolist(), texts) if part <= h <= page.last[part])


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page (page_id, url, html); other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, ["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
