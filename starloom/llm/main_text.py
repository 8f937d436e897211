"""Main text of web pages by block rules in two passes.

A page is cut into blocks at block-level tags. The first pass decides the clear ones: long
blocks full of stop words are text, blocks made of links or inside menus, footers, adverts,
forms or comments are not. The second pass gives short and unclear blocks the label of
their nearest decided neighbours. Where a page marks its article, only that part counts,
and its edges count as text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import text_blocks
from starloom.sources.tables import read_table

#: Frequent words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have he her his i in is it not of on or that the they this to was we were which with you
au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou par pas plus pour que qui se son sur un une vous
aber als auch auf aus bei das dem den der die ein eine er es für ich im ist mit nicht oder sich sie sind und von war wie wir zu
al como con del el era esta este las lo los más me muy no nos para pero por se sin su sus también una unos y ya
""".split())

#: Elements whose content is never text of the page.
_SKIPPED = ("script", "style", "noscript", "template", "title", "svg", "iframe", "textarea", "select", "object")
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_VOID = frozenset(("hr",))
#: Elements that end where the next one of their kind, or of the kinds listed, begins.
_OPEN_ENDED = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
_ARTICLE = frozenset(("article", "main"))
_APART = frozenset(("nav", "footer", "aside", "form", "menu", "dialog"))
#: Elements that hold the text itself: their names say what the page has, as in "has-sidebar" or "comments-open".
_HOLDERS = frozenset(("html", "body", "main", "article"))
#: Names in class, id and role attributes that mark what surrounds an article.
_APART_NAMES = """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies
disqus footer login menu modal nav navbar navigation newsletter notice pagination popup promo related respond share sharing sidebar
signup social sponsor sponsored subscribe widget""".split()
#: Words that such a name may have before and after it and still name the same thing, as in "site-footer".
_BEFORE = "bottom entry global main page post primary secondary site top".split()
_AFTER = "area bar block box buttons container form inner items links list posts section slot unit wrap wrapper".split()
_APART_NAME = re.compile(rf"""(?:(?:{"|".join(_BEFORE)})[^a-z]+)*(?:{"|".join(_APART_NAMES)})(?:[^a-z]+(?:{"|".join(_APART_NAMES + _AFTER)}))*[^a-z]*""")

#: Attributes of a tag. Quotes count only where a value starts, so an apostrophe inside an unquoted value is a letter.
_ATTRIBUTES = r"""(?>[\s/]+|[^\s/>=]+(?:\s*=\s*(?>"[^"]*"|'[^']*'|[^\s>]*))?|=)*+"""
_TAG = re.compile(rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)

LONG_CHARS = 70
STOP_SHARE = 0.2
LINK_SHARE = 0.5


@dataclass
class Block:
    """One block of a page. place counts the articles seen so far, or is 0 outside of them."""

    text: str
    link_chars: int
    apart: bool
    place: int


def page_blocks(html: str) -> list[Block]:
    """The page's non-empty blocks in order, white space reduced and character references decoded."""
    blocks: list[Block] = []
    pieces: list[str] = []
    links: list[str] = []
    stack: list[tuple[str, bool, int]] = []
    still_open: Counter[str] = Counter()
    articles, in_link, at = 0, False, 0

    def close_block() -> None:
        if text := " ".join("".join(pieces).split()):
            _, apart, place = stack[-1] if stack else ("", False, 0)
            blocks.append(Block(text, len(" ".join("".join(links).split())), apart, place))
        pieces.clear()
        links.clear()

    def leave() -> str:
        name = stack.pop()[0]
        still_open[name] -= 1
        return name

    while at < len(html):
        tag = _TAG.search(html, at)
        text = unescape(html[at : tag.start() if tag else len(html)])
        pieces.append(text)
        if in_link:
            links.append(text)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in _SKIPPED and not tag[1]:
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name == "a":
            in_link = not tag[1]
        elif name == "br":
            pieces.append(" ")
        elif name in _BLOCKS:
            close_block()
            if tag[1]:
                if still_open[name]:
                    while leave() != name:
                        pass
                continue
            while stack and name in _OPEN_ENDED.get(stack[-1][0], ()):
                leave()
            if name in _VOID:
                continue
            _, apart, place = stack[-1] if stack else ("", False, 0)
            names = [word for found in _NAMES.findall(tag[3]) for word in "".join(found).lower().split()]
            apart = apart or name in _APART or (name == "header" and not place) or bool(_HIDDEN.search(tag[3])) \
                or name not in _HOLDERS and any(_APART_NAME.fullmatch(word) for word in names)
            words = {part for word in names for part in re.split(r"[^a-z]+", word)}
            if not place and not apart and (name in _ARTICLE or "main" in words and "role" in tag[3].lower()):
                articles += 1
                place = articles
            stack.append((name, apart, place))
            still_open[name] += 1
    close_block()
    return blocks


def _stop_share(block: Block) -> float:
    words = block.text.lower().split()
    return sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)


def _other_script(text: str) -> bool:
    """Whether most letters are not Latin ones, which take little over a byte each."""
    return len(text.encode("utf-8", "replace")) > 1.5 * len(text)


def _known_language(blocks: list[Block]) -> bool:
    """Whether the stop words fit the page: its long Latin blocks have at least half the share that one of them needs."""
    long = [b for b in blocks if not b.apart and len(b.text) >= LONG_CHARS and b.link_chars <= LINK_SHARE * len(b.text)
            and not _other_script(b.text)]
    return sum(len(b.text) * _stop_share(b) for b in long) >= STOP_SHARE / 2 * sum(len(b.text) for b in long)


def _first_pass(block: Block, known_language: bool) -> bool | None:
    """Whether the block is text; None if that is unclear.

    Where the stop words don't fit the language or script, every long block with few links is text.
    """
    if block.apart:
        return False
    if block.link_chars > LINK_SHARE * len(block.text):
        return None if block.place else False
    if len(block.text) < LONG_CHARS:
        return None
    if not known_language or _stop_share(block) >= STOP_SHARE or _other_script(block.text):
        return True
    return None if block.place else False


def classify(blocks: list[Block]) -> list[bool]:
    """Whether each block belongs to the main text.

    An unclear block takes the label of the nearest decided block on either side, text if
    they are equally near and differ. In a marked article the search ends at its edges.
    """
    known_language = _known_language(blocks)
    labels = [_first_pass(block, known_language) for block in blocks]
    marked = any(block.place and label is not False for block, label in zip(blocks, labels))
    before: list[tuple[int, bool]] = []
    after: list[tuple[int, bool]] = []
    for order, found in ((range(len(blocks)), before), (range(len(blocks) - 1, -1, -1), after)):
        place, distance, label = None, 0, False
        for i in order:
            if blocks[i].place != place:
                place, distance, label = blocks[i].place, 0, bool(blocks[i].place)
            distance += 1
            found.append((distance, label))
            if labels[i] is not None and not (blocks[i].place and labels[i] is False):
                distance, label = 0, labels[i]
    result = []
    for block, label, left, right in zip(blocks, labels, before, reversed(after)):
        if label is None:
            label = left[1] if left[0] < right[0] else right[1] if right[0] < left[0] else left[1] or right[1]
        result.append(label and (bool(block.place) or not marked))
    return result


def main_text(html: str) -> str:
    """The page's main text, one line per block; empty if there is none."""
    blocks = page_blocks(html)
    return "\n".join(block.text for block, keep in zip(blocks, classify(blocks)) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("html")):
            rows = batch.slice(block.first, len(block))
            texts = [main_text(html or "") for html in rows.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    A NULL, empty or text-free page gives the empty text. Nothing is shuffled.
    """
    chosen = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    kind = chosen.schema["page_id"].dataType.simpleString()
    return (chosen.mapInArrow(_extract, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a dataset folder."""
    return extract_main_text(read_table(spark, folder, "pages"))
