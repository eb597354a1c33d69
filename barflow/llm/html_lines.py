"""HTML text extraction that produces one line per block of text.

Source newlines are not meaningful, especially in minified pages, so lines break at block
boundaries. The parser accepts any input and runs in a single pass without recursion.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import groupby

# Standard HTML tag names, grouped by how the parser treats them.
_NON_TEXT_TAGS = (
    "script|style|title|textarea|noscript|noembed|noframes|iframe|template|svg"
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body center div footer form header html main nav td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_OTHER_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr"
    " legend li menu ol p pre section summary table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | _HEADING_TAGS | _OTHER_BLOCK_TAGS
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "tr": ("tr",),
} | {cell: ("td", "th", "tr") for cell in ("td", "th")}
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)

# Keywords in an element's class, id or role that mark it as boilerplate or main content.
_BOILERPLATE_WORDS = re.compile(
    r"ads?|adsbygoogle|advert\w*|sponsor\w*|promo\w*|banner|(top|main|site|sub)?(nav|menu)(bar)?"
    r"|navigation|(bread)?crumbs?|pagination|pager|toolbar|topbar|masthead|header|footer"
    r"|sidebar|aside|complementary|widgets?|related|recommended|share|sharing|social|comments?"
    r"|disqus|replies|reply|cookies?|consent|gdpr|notice|alert|modal|popup|dialog|newsletter"
    r"|subscribe|signup|login|search|copyright|contentinfo"
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
# Class names, such as has-sidebar, that describe a state or topic rather than the element itself.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    rf"|<({_NON_TEXT_TAGS})(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element and the metadata used to classify its text."""

    name: str
    parent: "Element | None" = None
    # The element itself if it is block-level, otherwise its nearest block-level ancestor.
    block: "Element | None" = None
    # The nearest enclosing article or, failing that, the nearest layout element containing blocks.
    box: "Element | None" = None
    classes: str = ""
    is_furniture: bool = False
    in_article: bool = False
    in_content: bool = False
    in_link: bool = False
    holds_article: bool = False
    holds_blocks: bool = False
    holds_content: bool = False
    holds_headline: bool = False
    characters: int = 0


@dataclass(frozen=True)
class Line:
    """A block's text, with its enclosing element, link count and link text length."""

    text: str
    element: Element
    links: int
    link_characters: int


def strip_markup(page: str) -> list[Line]:
    """Return a page's text lines in order, excluding hidden and boilerplate elements."""
    elements, text_nodes = _parse_html(page)
    _finalize_elements(elements)
    lines = []
    for _, line_nodes in groupby(text_nodes, key=lambda node: node[0]):
        parts = [
            (text, element)
            for _, text, element in line_nodes
            if not element.is_furniture
        ]
        if text := " ".join("".join(text for text, _ in parts).split()):
            link_lengths = [
                len(part.strip()) for part, element in parts if element.in_link
            ]
            lines.append(
                Line(text, parts[0][1].block, len(link_lengths), sum(link_lengths))
            )
    return lines


def _parse_html(page: str) -> tuple[list[Element], list[tuple[int, str, Element]]]:
    """Return the elements in document order and the text nodes as (line number, text, element)."""
    current = Element("")
    current.block = current
    elements = [current]
    text_nodes = []
    open_tag_counts = Counter()
    line_number = position = 0

    def close_element(tag: str) -> Element:
        element = current
        while element.name != tag:
            open_tag_counts[element.name] -= 1
            element = element.parent
        open_tag_counts[tag] -= 1
        return element.parent

    def add_text(end: int) -> None:
        if end > position:
            text = _unescape_html(page[position:end])
            text_nodes.append((line_number, text, current))
            current.characters += len(text.strip())

    for markup in _MARKUP.finditer(page):
        add_text(markup.start())
        position = markup.end()
        _, is_end_tag, tag, attribute_text = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        is_block = tag in _BLOCK_TAGS
        line_number += is_block
        if is_end_tag:
            if open_tag_counts[tag]:
                current = close_element(tag)
            continue
        while is_block and (
            current.block.name == "p"
            and tag != "br"
            or tag in _IMPLIED_END_TAGS.get(current.block.name, ())
        ):
            current = close_element(current.block.name)
        if tag == "a" and open_tag_counts[tag]:
            current = close_element(tag)
        current.block.holds_blocks |= is_block
        if tag not in _VOID_TAGS:
            current = _create_element(tag, attribute_text, current)
            elements.append(current)
            open_tag_counts[tag] += 1
    add_text(len(page))
    return elements, text_nodes


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integer strings with thousands of digits; no code point is that large.
        return html.unescape(
            re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        )


def _create_element(tag: str, attribute_text: str, parent: Element) -> Element:
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE.findall(attribute_text)
    }
    words = _class_and_id_words(tag, attrs)
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS | set(
        filter(_BOILERPLATE_WORDS.fullmatch, words)
    )
    # An article's header contains its headline, so it is not boilerplate.
    if parent.in_article or not words.isdisjoint(_ARTICLE_WORDS):
        boilerplate_markers.discard("header")
    is_hidden = "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", "")))
    element = Element(
        tag,
        parent,
        classes=attrs.get("class", ""),
        is_furniture=bool(boilerplate_markers)
        or is_hidden
        and tag not in ("html", "body"),
        in_article=parent.in_article or tag in ("article", "main"),
        in_content=parent.in_content or not _CONTENT_WORDS.isdisjoint([tag, *words]),
        in_link=parent.in_link or tag == "a" and "href" in attrs,
    )
    element.block = element if tag in _BLOCK_TAGS else parent.block
    return element


def _class_and_id_words(tag: str, attrs: dict[str, str]) -> set[str]:
    """Return the lowercase words in an element's class, id and role attributes.

    Skips `html` and `body`, whose classes describe the whole page, and heading ids, which repeat
    the heading text.
    """
    if not attrs or tag in ("html", "body"):
        return set()
    keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    names = _MODIFIER_CLASS.sub("", " ".join(attrs.get(key, "") for key in keys))
    return {word.lower() for word in _NAME_WORD.findall(names)}


def _finalize_elements(elements: list[Element]) -> None:
    """Compute the element fields that depend on the fully parsed tree."""
    root, *descendants = elements
    for element in reversed(descendants):
        parent = element.parent
        is_headline = element.name == "h1"
        parent.characters += element.characters
        parent.holds_content |= element.holds_content or element.in_content
        parent.holds_headline |= element.holds_headline or is_headline
        parent.holds_article |= (
            element.holds_article or is_headline and element.in_article
        )
    root.box = root
    for element in descendants:
        parent = element.parent
        is_boilerplate = element.is_furniture and not _is_page_wrapper(element, root)
        element.is_furniture = parent.is_furniture or is_boilerplate
        is_container = (
            element.name in _LAYOUT_TAGS
            and element.holds_blocks
            and parent.box.name != "article"
        )
        element.box = (
            element if is_container or element.name == "article" else parent.box
        )


def _is_page_wrapper(element: Element, root: Element) -> bool:
    """Return whether an element wraps the page's main content.

    Some sites wrap the whole page in a form, or in an element named after its sidebar.
    """
    if element.name not in ("div", "form", "section"):
        return False
    has_main_content = (
        element.holds_headline or element.name == "form" and element.holds_content
    )
    return (
        element.holds_article
        or has_main_content
        and 2 * element.characters > root.characters
    )
