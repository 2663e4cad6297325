"""Strip HTML markup from a page, producing text blocks linked to their source elements."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

# HTML tags grouped by layout role.
CONTAINERS = set(
    "article aside center div fieldset footer form header main nav section td".split()
)
PARAGRAPHS = set(
    """address blockquote body br caption dd details dialog dl dt figcaption figure h1 h2 h3 h4 h5
    h6 hgroup hr legend li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
CLOSED_BY_SIBLING = set("a dd dt li option td th tr".split())

# Tags, roles and class name keywords that indicate boilerplate.
BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer form label menu nav object select svg template
    video""".split()
)
BOILERPLATE_NAMES = set(
    """ad ads adsbygoogle advert advertisement advertising alert alertdialog aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar""".split()
)
HEADER_NAMES = {"head", "header"}
ARTICLE_NAMES = {"article", "entry", "post", "story"}
CONTENT_NAMES = {"content", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "has-sidebar" or "tag-social" describe the page, not the element.
_DESCRIPTIVE_NAME = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S+")
_COMMENTS_HEADING = re.compile(
    r"\s*(?:\d+ |reader )?(?:comments|responses|replies|leave a (?:comment|reply))\W*\d*\W*",
    re.IGNORECASE,
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """An HTML element, classified by its own attributes and those of its ancestors."""

    def __init__(self, tag: str, attributes: str = "", parent: Element | None = None):
        attrs = {
            name.lower(): text.strip("\"'")
            for name, text in _ATTRIBUTE.findall(attributes)
        }
        names = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        names = " ".join(
            name for name in names.split() if not _DESCRIPTIVE_NAME.match(name)
        )
        words = {tag, *map(str.lower, _NAME_WORD.findall(names))}
        self.tag = tag
        self.parent = parent
        self.style = attrs.get("class")
        self.block = self if parent is None or _is_block(tag) else parent.block
        self.container = self if tag in CONTAINERS else parent and parent.container
        self.is_hidden = "hidden" in attrs or bool(
            _INVISIBLE.search(attrs.get("style", ""))
        )
        self.in_code = bool(tag in ("pre", "code") or parent and parent.in_code)
        # Classes and ids on headings and highlighted code describe content, not layout role.
        has_boilerplate_name = (
            words & BOILERPLATE_NAMES and tag not in HEADINGS and not self.in_code
        )
        self.is_furniture = tag in BOILERPLATE_TAGS or bool(has_boilerplate_name)
        self.in_header = bool(words & HEADER_NAMES or parent and parent.in_header)
        self.in_link = bool(tag == "a" and "href" in attrs or parent and parent.in_link)
        self.in_main = bool(
            "main" in (tag, attrs.get("role")) or parent and parent.in_main
        )
        self.content = parent and parent.content
        is_content = tag in CONTAINERS and words & CONTENT_NAMES and not self.content
        if is_content or self.in_main and not parent.in_main:
            self.content = self
        self.article = parent and parent.article
        if (
            tag == "article"
            or tag in CONTAINERS
            and words & ARTICLE_NAMES
            and not self.article
        ):
            self.article = self
            self.in_header = bool(words & HEADER_NAMES)
        self.holds_blocks = self.holds_landmark = self.has_headline = False
        self.text_size = 0


@dataclass(frozen=True)
class Block:
    """The text between two block-level tags. `plain_size` is its length excluding link text."""

    text: str
    plain_size: int
    element: Element


def _is_block(tag: str) -> bool:
    return tag in CONTAINERS or tag in PARAGRAPHS


def _tokens(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield `(preceding_text, is_end_tag, tag, attributes)` for each tag in the page."""
    position = 0
    while match := _MARKUP.search(page, position):
        is_end_tag = bool(match[1])
        tag = (match[2] or "").lower()
        attributes = match[3] or ""
        text = page[position : match.start()]
        position = match.end()
        if tag in RAW_TEXT_TAGS and not is_end_tag and not attributes.endswith("/"):
            end = re.compile(rf"</{tag}\b", re.IGNORECASE).search(page, position)
            position = end.start() if end else len(page)
        is_ignored = tag in RAW_TEXT_TAGS or tag in ("html", "head")
        yield text, is_end_tag, "" if is_ignored else tag, (
            "" if tag == "body" else attributes
        )
    yield page[position:], False, "", ""


def _parse(page: str) -> tuple[list[Element], list[tuple[int, str, Element]]]:
    """Parse a page into its elements and `(block_id, text, element)` text nodes.

    As in a browser, missing end tags are implied and unmatched ones are ignored.
    """
    current, block_id = Element(""), 0
    elements, text_nodes, open_by_tag = [current], [], defaultdict(list)

    def close(element: Element) -> None:
        nonlocal current
        while current is not element.parent:
            open_by_tag[current.tag].pop()
            current = current.parent

    for text, is_end_tag, tag, attributes in _tokens(page):
        if text:
            text_nodes.append((block_id, text, current))
            current.text_size += len(text.strip())
            if current.tag in HEADINGS and _COMMENTS_HEADING.fullmatch(text):
                current.parent.is_furniture |= elements[-2] is current.parent
        if not tag:
            continue
        is_block = _is_block(tag)
        block_id += is_block
        open_element = open_by_tag[tag][-1] if open_by_tag[tag] else None
        if is_end_tag:
            ends_blocks = (
                is_block or tag == "a" or open_element and open_element.is_furniture
            )
            if open_element and (ends_blocks or open_element.block is current.block):
                close(open_element)
            continue
        if is_block and tag != "br" and current.block.tag == "p":
            close(current.block)
        if (
            tag in CLOSED_BY_SIBLING
            and open_by_tag[tag]
            and open_element.block is current.block
        ):
            close(open_element)
        current.block.holds_blocks |= is_block
        current.block.has_headline |= tag == "h1"
        if (
            tag not in VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            current = Element(tag, attributes, current)
            elements.append(current)
            open_by_tag[tag].append(current)
    return elements, text_nodes


def _hide_boilerplate(elements: list[Element]) -> None:
    """Mark boilerplate elements (menus, notices, comments, etc.) and their descendants as hidden.

    An element that wraps the headline or the article and most of the text is never boilerplate,
    regardless of its name. Within headers, `_is_visible` keeps only the article's own headings.
    """
    root, *descendants = elements
    landmarks = {element.tag for element in descendants} & {"h1", "main"} or {"article"}
    for element in reversed(descendants):
        element.parent.holds_landmark |= (
            element.tag in landmarks or element.holds_landmark
        )
        element.parent.text_size += element.text_size
    for element in descendants:
        is_wrapper = element.holds_landmark and 2 * element.text_size > root.text_size
        element.is_hidden |= (
            element.parent.is_hidden or element.is_furniture and not is_wrapper
        )


def _is_visible(element: Element) -> bool:
    is_title = (element.article or element.in_main) and element.block.tag in HEADINGS
    return not element.is_hidden and (not element.in_header or bool(is_title))


def _decode_entities(text: str) -> str:
    # Very long numeric references can exceed Python's int digit limit and are out of range anyway.
    return (
        html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text
    )


def extract_text_blocks(page: str) -> list[Block]:
    """Return the non-boilerplate text blocks, with entities decoded and whitespace collapsed."""
    elements, text_nodes = _parse(page)
    _hide_boilerplate(elements)
    blocks = []
    for _, group in groupby(text_nodes, lambda node: node[0]):
        visible = [
            (_decode_entities(text), element)
            for _, text, element in group
            if _is_visible(element)
        ]
        if text := " ".join("".join(text for text, _ in visible).split()):
            non_link_text = "".join(
                text for text, element in visible if not element.in_link
            )
            has_links = any(element.in_link for _, element in visible)
            size = (
                len(re.sub(r"\W+", " ", non_link_text).strip())
                if has_links
                else len(text)
            )
            blocks.append(Block(text, size, visible[0][1].block))
    return blocks
