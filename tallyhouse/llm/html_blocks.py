"""Parse possibly malformed HTML into text blocks annotated with their position in the DOM."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags grouped by function.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
CONTROL_TAGS = frozenset("button input select".split())
CODE_TAGS = frozenset("code pre samp".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense adv advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond share
    sharing side sidebar signup social sponsor sponsored subscribe teaser toolbar topbar
    widget""".split()
)
# Boilerplate words that can also describe a topic, as in "side-effects" and "related-work".
TOPIC_WORDS = frozenset(
    """advertising alert complementary consent copyright discussion foot notice recommended related
    share sharing side social""".split()
)
# Generic words for an element's layout or contents, which do not make a marker ambiguous.
LAYOUT_WORDS = frozenset(
    """area articles bar block box buttons col column container content icons items links list media
    news panel posts section stories this tools wrap wrapper""".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Affixes that sites concatenate with marker words, as in "sitefooter" and "commentlist".
NAME_PREFIXES = "left main page right site sub top".split()
NAME_SUFFIXES = (
    "area banner bar box container dialog form links list section slot wrap".split()
)

FURNITURE = "furniture"
DOUBTFUL = "doubtful"
ARTICLE = "article"

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|noframes|iframe)(?=[\s>])[^>]*+(?<!/)>
        .*?(?:</\1\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names that describe an element's topic or state, such as "has-sidebar" or "comments-open".
_MODIFIER = re.compile(
    r"\b(?:category|tag|topic|has|with|no)[-_]\S+"
    r"|(?<!\S)[a-z]++[-_](?:open|closed|enabled|disabled)\b"
)
_COMPOUND_NAME = re.compile(
    "(?:{})?({})(?:{})?".format(
        *map(
            "|".join,
            (NAME_PREFIXES, ["header", *sorted(BOILERPLATE_WORDS)], NAME_SUFFIXES),
        )
    )
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Element:
    """A DOM node with flags inherited from its ancestors and totals over its subtree's blocks."""

    def __init__(
        self, tag: str = "", parent: Element | None = None, attributes: str = ""
    ):
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        self.tag = tag
        self.parent = parent
        self.classes = attrs.get("class")
        self.in_link = tag == "a" and "href" in attrs
        self.unseen = tag in NON_TEXT_TAGS or "hidden" in attrs
        self.unseen |= bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        self.in_article = tag == "article"
        self.in_main = tag == "main"
        self.depth = self.first = self.n_blocks = self.n_chars = 0
        self.holds_article = self.holds_furniture = False
        self.controls: set[str] = set()
        self.holds_code = tag in CODE_TAGS
        if parent:
            self.in_link |= parent.in_link
            self.unseen |= parent.unseen
            self.in_article |= parent.in_article
            self.in_main |= parent.in_main
            self.depth = parent.depth + 1

        names = _tokenize_element_names(tag, attrs)
        words = {tag}.union(*names)
        # "sidebar" identifies the element itself, while "sidebar-right" may describe its contents.
        self.plainly_named = any(
            _is_unambiguous_marker(name, tag, attrs) for name in names
        )
        self.role = _infer_role(self, words)
        self.in_marked_article = self.role == ARTICLE or bool(
            parent and parent.in_marked_article
        )
        is_block = tag in BLOCK_TAGS or self.role == FURNITURE or not parent
        self.block: Element = self if is_block else parent.block
        # Depth of the innermost block tag. An inline end tag cannot close anything outside it.
        self.block_depth = (
            self.depth if tag in BLOCK_TAGS or not parent else parent.block_depth
        )

    def path(self) -> Iterator[Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent

    def span(self) -> tuple[int, int]:
        """Return the half-open index range of this element's blocks within the page."""
        return self.first, self.first + self.n_blocks


class Block(NamedTuple):
    text: str
    link_density: float
    element: Element
    at: int
    ends_sentence: bool  # ends with sentence punctuation outside a link
    closeness: (
        int  # depth of the lowest common ancestor of this block and the previous one
    )


class Page(NamedTuple):
    """A parsed page. ``elements`` lists those containing a block, parents before children."""

    blocks: list[Block]
    elements: list[Element]

    def within(self, roots: Iterable[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        result = set(roots)
        for element in self.elements if result else ():
            if element.parent in result:
                result.add(element)
        return result


def with_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    result = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result


def _tokenize_element_names(tag: str, attributes: dict[str, str]) -> list[set[str]]:
    """Return a set of words for each of the element's names (class, role, id and so on)."""
    # A heading's id repeats its text and says nothing about its role in the page.
    keys = (
        ("class", "role", "itemprop")
        if tag in HEADINGS
        else ("class", "role", "itemprop", "id")
    )
    names = _MODIFIER.sub("", " ".join(attributes.get(key, "") for key in keys)).split()
    if (label := attributes.get("aria-label", "").lower()) in BOILERPLATE_WORDS:
        names.append(label)
    if attributes.get("role") == "search":
        names.append("navigation")
    return list(filter(None, map(_words, names)))


def _words(name: str) -> set[str]:
    return set(map(_stem, _NAME_WORD.findall(name)))


@lru_cache(maxsize=4096)
def _stem(word: str) -> str:
    match = _COMPOUND_NAME.fullmatch(word.lower())
    return match[1] if match else word.lower()


def _is_unambiguous_marker(
    name: set[str], tag: str, attributes: dict[str, str]
) -> bool:
    """Return whether a tokenized name clearly marks the element as boilerplate.

    Topic words in a section's id do not count, as the id is usually an anchor naming its topic.
    """
    markers = name & BOILERPLATE_WORDS
    if not markers or not name - markers <= LAYOUT_WORDS:
        return False
    is_anchor = tag == "section" and name == _words(attributes.get("id", ""))
    return not (is_anchor and markers <= TOPIC_WORDS)


def _infer_role(element: Element, words: set[str]) -> str | None:
    """Infer an element's role from its tag, name words and ancestors.

    Nested articles are boilerplate: per the HTML standard, they are comments or related content.
    """
    tag = element.tag
    parent = element.parent
    markers = words & BOILERPLATE_WORDS
    if (
        tag in BOILERPLATE_TAGS
        or (tag == "article" and parent.in_article)
        or element.plainly_named
    ):
        return FURNITURE
    if markers and tag not in BLOCK_TAGS and parent.block.tag == "p":
        return None
    if markers - TOPIC_WORDS:
        return FURNITURE
    if markers and tag not in ("article", "main"):
        return DOUBTFUL if parent.in_marked_article or tag == "section" else FURNITURE
    if "header" in words:
        is_article_header = (
            words & (ARTICLE_WORDS - {"main"}) or parent.in_article or parent.in_main
        )
        return None if is_article_header else FURNITURE
    return ARTICLE if words & ARTICLE_WORDS else None


def split_into_blocks(html: str) -> Page:
    """Split visible text at block boundaries, decoding entities and collapsing whitespace."""
    blocks: list[Block] = []
    runs: list[tuple[str, bool]] = []
    builder, position = _TreeBuilder(), 0

    def append_text(text: str) -> None:
        if text and not builder.current.unseen:
            text = (
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            runs.append((text, builder.current.in_link))

    def flush_block(element: Element, closeness: int) -> bool:
        if text := runs and " ".join("".join(run for run, _ in runs).split()):
            link_chars = sum(
                len(" ".join(run.split())) for run, in_link in runs if in_link
            )
            ends_in_link = next(
                in_link for run, in_link in reversed(runs) if run.strip()
            )
            ends_sentence = text[-1] in ".!?" and not ends_in_link
            blocks.append(
                Block(
                    text,
                    link_chars / len(text),
                    element,
                    len(blocks),
                    ends_sentence,
                    closeness,
                )
            )
        runs.clear()
        return bool(text)

    closeness = 0
    for markup in _MARKUP.finditer(html):
        append_text(html[position : markup.start()])
        position = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        prev_block = builder.current.block
        if tag == "br":
            append_text(" ")
        outermost = (
            builder.close(tag)
            if markup["end"]
            else builder.open(tag, markup["attributes"])
        )
        if (
            tag in BLOCK_TAGS or builder.current.block is not prev_block
        ) and flush_block(prev_block, closeness):
            closeness = prev_block.depth
        closeness = min(closeness, outermost.depth)
    append_text(html[position:])
    flush_block(builder.current.block, closeness)
    return Page(blocks, _aggregate_element_totals(builder.elements, blocks))


def _aggregate_element_totals(
    elements: list[Element], blocks: list[Block]
) -> list[Element]:
    """Aggregate block totals bottom-up and return the elements that contain a block."""

    def add_totals(element: Element, first: int, n_blocks: int, n_chars: int) -> None:
        element.first = min(element.first, first) if element.n_blocks else first
        element.n_blocks += n_blocks
        element.n_chars += n_chars

    for block in blocks:
        add_totals(block.element, block.at, 1, len(block.text))
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.holds_code |= element.holds_code
        if element.n_blocks:
            add_totals(parent, element.first, element.n_blocks, element.n_chars)
            element.holds_article |= element.tag in ("h1", "main")
            parent.holds_article |= element.holds_article
            parent.holds_furniture |= (
                element.holds_furniture or element.role == FURNITURE
            )
    return [element for element in elements if element.n_blocks]


class _TreeBuilder:
    """Builds the element tree incrementally. The cost per tag is independent of nesting depth.

    ``open`` and ``close`` return the innermost element still open after any closing the tag causes.
    """

    def __init__(self):
        self.current = Element()
        self.elements = [self.current]
        self._open: dict[str, list[Element]] = defaultdict(list)

    def open(self, tag: str, attributes: str) -> Element:
        if tag in BLOCK_TAGS:
            while (block := self.current.block).tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._leave(block)
        elif tag == "a":
            self.close("a")
        elif tag in CONTROL_TAGS:
            self.current.block.controls.add(tag)
        parent = self.current
        self_closed = tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        if tag not in NON_NESTING_TAGS and not self_closed:
            self.current = Element(tag, parent, attributes)
            self.elements.append(self.current)
            self._alike(tag).append(self.current)
        return parent

    def close(self, tag: str) -> Element:
        """Handle an end tag. Unmatched tags are ignored, and inline tags never close a block."""
        open_elements = self._alike(tag)
        if open_elements and (
            tag in BLOCK_TAGS or open_elements[-1].depth > self.current.block_depth
        ):
            self._leave(open_elements[-1])
        return self.current

    def _alike(self, tag: str) -> list[Element]:
        """Return the stack of open elements that this end tag can close."""
        return self._open["h1" if tag in HEADINGS else tag]

    def _leave(self, element: Element) -> None:
        while self.current is not element.parent:
            self._alike(self.current.tag).pop()
            self.current = self.current.parent
