"""The main text of web pages, chosen by how text is spread over their tag paths.

Menus, forms, adverts and the like are left out by their element or by what their class,
id or role says. The remaining text is grouped by tag path, the names from the root to
the text. Article text has long runs with punctuation under few paths, while captions,
links and notices are short and spread over many. Paths that score high mark where the
article is; everything in that part of the page is kept, short paragraphs too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from decoupling.llm.batches import text_slices, texts_of

# Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements that begin and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Elements that never hold article text.
NOISE = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe input math menu nav noscript object option script select style "
    "svg template textarea title video".split()
)

# Words of a class, id or role that mark page furniture, adverts and readers' comments.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification "
    "overlay pager pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription toolbar topbar widget".split()
)

# A start tag ends these open elements, up to the nearest one in the second set.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"})}
_CLOSES |= dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})) | dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"}))

_WORD = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?。、，！？…]")


class _Element:
    __slots__ = ("name", "parent", "label", "noise", "hinted", "holds_article")

    def __init__(self, name: str, parent: _Element | None, attributes: list[tuple[str, str | None]]):
        self.name, self.parent, self.holds_article = name, parent, False
        said = {key: value or "" for key, value in attributes if key in ("class", "id", "role", "hidden", "aria-hidden")} if attributes else {}
        marks = f"{said.get('class', '')} {said.get('id', '')} {said.get('role', '')}".lower() if said else ""
        own = f"{name}.{said['class']}" if "class" in said else name
        self.label = f"{parent.label}/{own}" if parent else own
        hidden = "hidden" in said or said.get("aria-hidden") == "true"
        # An article may have a header of its own, with its title.
        header = (name == "header" or "header" in marks) and not self.inside("article", "main")
        self.noise = hidden or name in NOISE or header and name == "header"
        words = _WORD.findall(marks) if marks.strip() else []
        # "has-sidebar" speaks of the page around the element.
        told = {word for before, word in zip(["", *words], words) if before not in ("has", "with", "no")}
        self.hinted = name not in ("html", "body", "main") and (header or not NOISE_WORDS.isdisjoint(told))

    def ancestors(self) -> Iterator[_Element]:
        element: _Element | None = self
        while element:
            yield element
            element = element.parent

    def inside(self, *names: str) -> bool:
        return self.parent is not None and any(e.name in names for e in self.parent.ancestors())


class _Page(HTMLParser):
    """Collects the page's pieces of text, each with its element and the number of its block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: _Element | None = None
        self.block = 0
        self.texts: list[tuple[int, _Element | None, str]] = []

    def _close(self, names: set[str], within: set[str] | frozenset[str] = frozenset()) -> None:
        for element in self.open.ancestors() if self.open else ():
            if element.name in names:
                self.open = element.parent
                return
            if element.name in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self.block += 1
            self._close({"p"}, {"td", "th", "button", "object", "table"})
        if tag in _CLOSES:
            self._close(*_CLOSES[tag])
        if tag == "br":
            self.texts.append((self.block, self.open, " "))
        if tag in VOID:
            return
        self.open = _Element(tag, self.open, attrs)
        if tag in ("article", "main") and not self.open.hinted:
            for element in self.open.ancestors():
                element.holds_article = True

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # HTML ignores the slash, except where an element has no content anyway.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.block += 1
        self._close({tag})

    def handle_data(self, data: str) -> None:
        self.texts.append((self.block, self.open, data))


def _path_scores(texts: list[tuple[int, _Element | None, str]]) -> dict[str, float]:
    """Characters and punctuation per piece of text of each tag path, fused with what stands around it on the page."""
    labels = [element.label if element else "" for _, element, _ in texts]
    paths = {label: k for k, label in enumerate(dict.fromkeys(labels))}
    of = np.array([paths[label] for label in labels])
    pieces = np.bincount(of)
    chars = np.bincount(of, [len(text) for *_, text in texts]) / pieces
    marks = np.bincount(of, [len(_PUNCTUATION.findall(text)) for *_, text in texts]) / pieces
    ratio = chars * (1 + marks)
    # Along the page, each piece takes part of its neighbours' ratios.
    around = np.convolve(np.pad(ratio[of], 2, mode="edge"), np.array([1, 4, 6, 4, 1]) / 16, mode="valid")
    smooth = np.bincount(of, around) / pieces
    return dict(zip(paths, np.sqrt(ratio * smooth).tolist()))


def _article_part(texts: list[tuple[int, _Element | None, str]]) -> set[int]:
    """The elements, by identity, that hold the article: those marked so, or the smallest one around all high-scoring paths."""
    scores = _path_scores(texts)
    least = min(float(np.std(list(scores.values()))), max(scores.values()))
    high = [element for _, element, _ in texts if element and scores[element.label] >= least]
    marked = {id(e) for element in high for e in element.ancestors() if e.name in ("article", "main")}
    if marked or not high:
        return marked
    shared = [id(e) for e in high[0].ancestors()]
    for element in high[1:]:
        own = {id(e) for e in element.ancestors()}
        shared = [e for e in shared if e in own]
    # A single paragraph stands for the element that it is in.
    names = {id(e): e.name for e in high[0].ancestors()}
    outer = [e for e in shared if names[e] not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre") and names[e] in BLOCK]
    return set((outer or shared)[:1])


def main_text(html: str) -> str:
    """The article of a page: one line for each block of text, '' if there is none."""
    page = _Page()
    page.feed(html)
    page.close()
    texts = [t for t in page.texts if not (t[1] and any(e.noise for e in t[1].ancestors()))]
    plain = [t for t in texts if not (t[1] and any(e.hinted and not e.holds_article for e in t[1].ancestors()))]
    said = [t for t in plain if t[2].strip()]
    if not said:  # names can mislead: a page is more than its adverts
        plain, said = texts, [t for t in texts if t[2].strip()]
    if not said:
        return ""
    in_article = [t for t in said if t[1] and (t[1].name in ("article", "main") or t[1].inside("article", "main"))]
    part = _article_part(in_article or said)
    within = lambda element: not part or element is not None and any(id(e) in part for e in element.ancestors())
    is_title = lambda element: element is not None and (element.name == "h1" or element.inside("h1"))
    # A title may stand in front of the part that holds the paragraphs.
    titled = any(is_title(element) and within(element) for _, element, _ in said)
    blocks: dict[int, list[str]] = {}
    for block, element, text in plain:
        if within(element) or not titled and is_title(element):
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extracted_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    `pages` needs page_id, url and html; other columns are ignored. Returns page_id, url,
    text and n_chars, its characters. References are decoded, white space within a block
    becomes one space, and blocks are joined by line feeds in page order. A page that is
    null, empty or without an article has an empty text; repeated rows return as they are.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            found = [main_text(html) for html in texts_of(batch, "html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
