"""Tokenize a web page into tags and text runs, tolerating malformed HTML."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

WORD, LINK_WORD, FURNITURE = "#word", "#link", "#furniture"

# Elements that do not end a block of text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)

# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that are implicitly closed by a sibling's start tag.
OPTIONAL_END_TAGS = frozenset("p li dt dd td th tr option".split())

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and keywords in a class, id or role, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header masthead "
    "menu modal nav navigation newsletter notice pagination popup promo related replies reply respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Boilerplate keywords often have a position prefix or a container suffix: `topnav`, `commentlist`.
_BOILERPLATE_NAME = re.compile(
    rf"(?:top|bottom|left|right|side|site|page|main|user)?({'|'.join(sorted(BOILERPLATE_NAMES))})"
    r"(?:area|bar|block|box|form|list|section|slot|wrap|wrapper)?"
)

# These markers also appear on elements that wrap a whole page: `<form id=page>`, `<div class=sidebar-left>`.
_WRAPPER_MARKERS = frozenset({"form", "sidebar", "widget"})

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (?P<unseen>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=unseen)\s*>|\Z)
        | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
        | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as `has-sidebar` or `tag-social` describe an element without identifying its role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|without|no|and|tag|category)-\S*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z])")
_OVERLONG_NUMERIC_ENTITY = re.compile(r"&#\d{64,};?")


@dataclass(slots=True)
class _Element:
    tag: str
    parent: _Element | None
    container: str = ""
    in_article: bool = False
    in_link: bool = False
    is_furniture: bool = False
    may_wrap_page: bool = False
    holds_article: bool = False
    holds_title: bool = False
    characters: int = 0


class Token(NamedTuple):
    """A tag, a text run, or an entire boilerplate element such as a menu.

    `kind` is the tag name, `WORD`, `LINK_WORD` or `FURNITURE` (boilerplate). `container` identifies the nearest
    named enclosing block, and `in_article` is true if the token is inside the page's marked-up article.
    """

    kind: str
    container: str
    text: str
    ends_block: bool
    in_article: bool


def tokenize_page(page: str) -> list[Token]:
    """Return a page's tokens in document order, skipping comments, scripts and styles. Runs in linear time."""
    elements, events = _parse_html(page)
    if any(element.may_wrap_page for element in elements):
        _mark_article_wrappers(elements, events)
    for element in elements:
        element.is_furniture = element.parent.is_furniture or (
            element.is_furniture and not element.holds_article
        )
    tokens = []
    for element, tag, text in events:
        if not element.is_furniture:
            kind = tag or (LINK_WORD if element.in_link else WORD)
            ends_block = bool(tag) and tag not in INLINE_TAGS
            tokens.append(
                Token(kind, element.container, text, ends_block, element.in_article)
            )
        elif tag == element.tag and not (parent := element.parent).is_furniture:
            tokens.append(
                Token(
                    FURNITURE,
                    parent.container,
                    "",
                    tag not in INLINE_TAGS,
                    parent.in_article,
                )
            )
    return tokens


def _parse_html(page: str) -> tuple[list[_Element], list[tuple[_Element, str, str]]]:
    """Return the elements in document order, and an (element, tag, decoded text) event per tag or text run."""
    current = _Element("", None)
    open_tags = Counter()
    position = 0
    elements, events = [], []
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            events.append(
                (current, "", _decode_entities(page[position : match.start()]))
            )
        position = match.end()
        closing_slash, tag, attributes = match.group("closes", "tag", "attributes")
        if not (tag := tag and tag.lower()):
            continue
        if open_tags[tag] and (
            closing_slash or (tag == current.tag and tag in OPTIONAL_END_TAGS)
        ):
            closed = None
            while not closed or closed.tag != tag:
                closed, current = current, current.parent
                open_tags[closed.tag] -= 1
            events.append((closed, tag, ""))
        elif closing_slash and tag in ("p", "br"):
            events.append((current, tag, ""))
        if not closing_slash:
            elements.append(element := _open_element(tag, attributes, current))
            events.append((element, tag, ""))
            if (
                tag not in VOID_TAGS
                and not attributes.endswith(('"/', "'/", " /"))
                and attributes != "/"
            ):
                current = element
                open_tags[tag] += 1
    if position < len(page):
        events.append((current, "", _decode_entities(page[position:])))
    return elements, events


def _mark_article_wrappers(
    elements: list[_Element], events: list[tuple[_Element, str, str]]
) -> None:
    """Mark a form, sidebar or widget as an article wrapper if it contains an `h1` and most of the page's text."""
    for element, tag, text in events:
        element.holds_title |= tag == "h1"
        element.characters += len(text.strip())
    for element in reversed(elements):
        element.parent.holds_title |= element.holds_title
        element.parent.characters += element.characters
    half_page_chars = elements[0].parent.characters / 2
    for element in elements:
        element.holds_article |= (
            element.may_wrap_page
            and element.holds_title
            and element.characters > half_page_chars
        )


def _open_element(tag: str, attributes: str, parent: _Element) -> _Element:
    name, is_main, markers = _classify_element(
        tag, attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
    )
    element = _Element(
        tag,
        parent,
        name or parent.container,
        parent.in_article or is_main or tag == "article",
    )
    element.in_link = parent.in_link or tag == "a"
    if markers:
        element.is_furniture = not (markers == {"header"} and parent.in_article)
        element.may_wrap_page = markers <= _WRAPPER_MARKERS
    if is_main or (tag == "h1" and parent.in_article):
        # Treat the article's ancestors as wrappers, even if they have boilerplate names or were left unclosed.
        ancestor = element
        while ancestor and not ancestor.holds_article and ancestor.tag != "aside":
            ancestor.holds_article, ancestor = True, ancestor.parent
    return element


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, frozenset[str]]:
    """Return an element's container name, whether it is the main element, and its boilerplate markers."""
    if tag in ("html", "body"):
        return "", False, frozenset()
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    # The id of a heading or inline element is an anchor derived from its text, not a role.
    name_attrs = (
        ("class", "role")
        if tag in HEADING_TAGS or tag in INLINE_TAGS
        else ("class", "id", "role")
    )
    names = _CAMEL_CASE_BOUNDARY.sub(
        "-", " ".join(attrs.get(key, "") for key in name_attrs)
    ).lower()
    words = re.findall("[a-z]+", _DESCRIPTIVE_CLASS.sub("", names))
    markers = BOILERPLATE_TAGS.intersection([tag]) | {
        match[1] for match in map(_BOILERPLATE_NAME.fullmatch, words) if match
    }
    if "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", "").lower()):
        markers |= {"hidden"}
    is_named = tag in ("article", "main") or (words and tag not in INLINE_TAGS)
    is_main = tag == "main" or attrs.get("role", "").lower() == "main"
    return ".".join([tag, *words]) if is_named else "", is_main, markers


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_NUMERIC_ENTITY.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
