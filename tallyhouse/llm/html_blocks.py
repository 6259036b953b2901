"""Single-pass parser that splits a web page into text blocks and tolerates malformed HTML."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from tallyhouse.llm.html_hints import (
    BoilerplateHint,
    HintedElement,
    Region,
    get_boilerplate_hint,
)

# Tags grouped by their effect on the text, following the HTML standard.
RAW_TEXT_TAGS = "script style title textarea noscript noframes noembed iframe".split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("p li dt dd td th tr option a".split())
# Elements treated as a single block rather than a container of blocks.
PARAGRAPH_TAGS = frozenset(
    """p h1 h2 h3 h4 h5 h6 hgroup blockquote pre ul ol li dl dt dd figure figcaption""".split()
)
# Form controls and graphics, whose labels are not part of the page text.
NON_TEXT_TAGS = frozenset("button select label svg template".split())

MARKUP_PATTERN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<closing>/)?(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects very long integer strings, and no valid code point has more than seven digits.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{8})0*(\d{1,8})\d*")


class _OpenElement(NamedTuple):
    """An open element. ``container`` is the page offset of the nearest container element."""

    name: str = ""
    container: int = -1
    hint: BoilerplateHint = BoilerplateHint.NONE
    first_block: int = 0
    in_main: bool = False
    in_article: bool = False
    in_link: bool = False
    hidden: bool = False

    @property
    def region(self) -> Region:
        return Region.ARTICLE if self.in_article else Region(self.in_main)


@dataclass(slots=True)
class Block:
    text: str
    link_density: float
    container: int
    in_main: bool
    in_article: bool
    is_top_heading: bool


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.hinted: list[HintedElement] = []
        self._open = [_OpenElement()]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_letters = 0

    def add_text(self, raw_text: str) -> None:
        current = self._open[-1]
        if not current.hidden:
            text = (
                html.unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._parts.append(text)
            if current.in_link:
                self._link_letters += _count_alphanumeric(text)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                current = self._open[-1]
                link_density = (
                    self._link_letters
                    and self._link_letters / _count_alphanumeric(text)
                )
                flags = current.in_main, current.in_article, self._n_open["h1"] > 0
                self.blocks.append(Block(text, link_density, current.container, *flags))
            self._parts, self._link_letters = [], 0

    def start(self, tag: str, raw_attributes: str, position: int) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.end("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].name == tag:
            self.end(tag)
        if tag == "br":
            self._parts.append(" ")
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and raw_attributes.endswith("/")
        ):
            return
        element = _make_open_element(tag, raw_attributes, position, self._open[-1])
        if element.hint:
            self.end_block()
            element = element._replace(first_block=len(self.blocks))
        self._open.append(element)
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        # A mismatched inline end tag must not close a block element.
        while self._n_open[tag] and (
            tag in BLOCK_TAGS or self._open[-1].name not in BLOCK_TAGS
        ):
            if self._close_innermost() == tag:
                break

    def end_page(self) -> None:
        self.end_block()
        while len(self._open) > 1:
            self._close_innermost()

    def _close_innermost(self) -> str:
        if self._open[-1].hint:
            self.end_block()
        element = self._open.pop()
        self._n_open[element.name] -= 1
        if element.hint and element.first_block < len(self.blocks):
            block_range = element.first_block, len(self.blocks)
            self.hinted.append(
                HintedElement(element.hint, self._open[-1].region, *block_range)
            )
        return element.name


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))


def _make_open_element(
    tag: str, raw_attributes: str, position: int, parent: _OpenElement
) -> _OpenElement:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    # A hidden body is later revealed by scripts, and its classes describe the whole page.
    attributes = {} if tag in ("html", "body", "a") else attributes
    is_main = tag == "main" or attributes.get("role") == "main"
    hint = (
        BoilerplateHint.NONE
        if is_main
        else get_boilerplate_hint(tag, attributes, parent.region)
    )
    is_hidden = (
        tag in NON_TEXT_TAGS
        or "hidden" in attributes
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return _OpenElement(
        tag,
        container=(
            position
            if tag in BLOCK_TAGS and tag not in PARAGRAPH_TAGS
            else parent.container
        ),
        # An inline element only splits a block if it has an unambiguous boilerplate name.
        hint=(
            hint
            if tag in BLOCK_TAGS or "-" in tag or hint is BoilerplateHint.FURNITURE
            else BoilerplateHint.NONE
        ),
        in_main=parent.in_main or is_main,
        in_article=parent.in_article
        or tag == "article"
        or attributes.get("itemprop") == "articleBody",
        in_link=parent.in_link or tag == "a",
        hidden=parent.hidden or bool(is_hidden),
    )


def extract_blocks(page: str) -> tuple[list[Block], list[HintedElement]]:
    """Return a page's visible text blocks and the elements that have a boilerplate hint.

    Blocks are in document order, with character references decoded and whitespace normalized.
    """
    parser, position = _BlockParser(), 0
    for match in MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.end(match["name"].lower())
        elif match["name"]:
            parser.start(match["name"].lower(), match["attributes"], position)
    parser.add_text(page[position:])
    parser.end_page()
    return parser.blocks, parser.hinted
