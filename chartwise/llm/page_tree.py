"""Pages as trees of block elements: what a page's markup says, read in one pass."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

#: Elements whose content is no markup, comments and declarations, then plain tags and a tag cut off at the end.
TOKEN = re.compile(
    r"""<(script|style|title|textarea|xmp|iframe|noembed|noframes)\b[^>]*>.*?(?:</\1\s*>|\Z)
    | <!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>
    | </?[a-z][^>]*\Z""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big center cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: Elements that a new one of the first kind ends, as their end tags are optional.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table", "tr"), "th": ("table", "tr"), "option": ("select",)}
HEAD_TAGS = frozenset("base link meta noscript template".split())

MAIN_TAGS = frozenset(("article", "main"))
NOISE_TAGS = frozenset("aside audio button canvas dialog footer form head header iframe menu nav noscript object select svg template video".split())
#: Words at either end of a class, id or role that tell furniture from content.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer login menu modal nav navbar navigation newsletter notice pager pagination popup promo related search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
PAGE_HEADER = re.compile(r"(?i)(?:(?:site|page|main|global|top)[-_]?)?(?:header|masthead|banner)")

UNKNOWN, MAIN, NOISE = 0, 1, 2
#: Elements nested deeper belong to the one above them, as in browsers.
DEEPEST = 512


class Element(NamedTuple):
    node: int  # identifies elements with the same names on the same way down from the root, on all pages of a site
    parent: int  # index of the parent element, -1 for the outermost
    role: int
    tag: str


def stated_role(tag: str, attributes: str, in_main: bool) -> tuple[int, str]:
    """What an element says about its content, and its name: the tag with classes and ids, without digits."""
    names = [name for found in NAMES.findall(attributes) for name in "".join(found).split()] if attributes else []
    label = " ".join([tag, *sorted({re.sub(r"\d+", "0", name) for name in names})])
    if tag in ("html", "body"):
        return UNKNOWN, label
    for name in names:
        words = [w.lower() for w in NAME_WORDS.findall(name)]
        if words and words[0] not in ("has", "no", "with") and (words[0] in NOISE_WORDS or words[-1] in NOISE_WORDS):
            return NOISE, label
        if not in_main and PAGE_HEADER.fullmatch(name):
            return NOISE, label
    if tag in MAIN_TAGS or "main" in names or "article" in names:
        return MAIN, label
    return NOISE if tag in NOISE_TAGS and not (in_main and tag == "header") else UNKNOWN, label


def read_page(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page, and its blocks of text in order, each with the index of its element.

    Tags may be missing or in any case. White space inside a block becomes one space;
    character references are decoded. Time and memory grow with the length of the page alone.
    """
    elements = [Element(0, -1, UNKNOWN, "")]
    blocks: list[tuple[int, str]] = []
    stack = [0]
    open_at: dict[str, list[int]] = {}  # where in the stack elements of each tag are open
    main_from = 0  # stack size above which content is stated to be the main one; 0 outside
    text: list[str] = []

    def flush() -> None:
        if text and (block := " ".join("".join(text).split())):
            blocks.append((stack[-1], block))
        text.clear()

    def close(depth: int) -> None:
        nonlocal main_from
        while len(stack) > depth:
            open_at[elements[stack.pop()].tag].pop()
        main_from = 0 if len(stack) <= main_from else main_from

    def deepest(*tags: str) -> int:
        return max((open_at[t][-1] for t in tags if open_at.get(t)), default=0)

    at = 0
    for found in TOKEN.finditer(html):
        if found.start() > at:
            piece = html[at : found.start()]
            text.append(unescape(piece) if "&" in piece else piece)
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if found[2]:
            if depth := deepest(tag):
                flush()
                close(depth)
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            text.append(" ")
            continue
        attributes = found[4]
        if tag in INLINE and not open_at.get(tag):
            # Only an inline element that names itself as furniture matters, and then those like it within.
            # In code listings such names are about the code.
            if not attributes or open_at.get("pre") or stated_role(tag, attributes, main_from > 0)[0] != NOISE:
                continue
        flush()
        if tag not in INLINE:
            if (head := deepest("head")) and tag not in HEAD_TAGS:
                close(head)
            if p := deepest("p"):
                close(p)
            if tag in ENDS and (own := deepest(*ENDS[tag])) > deepest(*SCOPES[tag]):
                close(own)
        if len(stack) > DEEPEST:
            continue
        role, label = stated_role(tag, attributes, main_from > 0)
        elements.append(Element(xxh64_intdigest(label, elements[stack[-1]].node) >> 1, stack[-1], role, tag))
        open_at.setdefault(tag, []).append(len(stack))
        stack.append(len(elements) - 1)
        if role == MAIN and not main_from:
            main_from = len(stack) - 1
    if at < len(html):
        text.append(unescape(html[at:]))
    flush()
    return elements, blocks
