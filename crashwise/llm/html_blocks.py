"""Text blocks of HTML pages: the text between block-level tags, with what surrounds it."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*)>", re.S)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not text of the page.
HIDDEN = frozenset("script style template noscript iframe svg title select textarea button object".split())
#: Of these, the ones that hold no elements.  An unclosed one of the first kind takes the rest of the page.
BARE = frozenset("script style textarea iframe".split())
CLOSED_BARE = frozenset("title noscript".split())
#: Elements that stay within a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Open elements that a new one ends where their closing tags are left out.
ENDS = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
        "option": {"option"}, "tbody": {"td", "th", "tr", "tbody", "thead"}, "tfoot": {"td", "th", "tr", "tbody", "thead"}}


@dataclass
class Block:
    """A block's text, the different names of the elements around it, and the share of its text that is links."""

    text: str
    inside: tuple[str, ...]
    link_share: float


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    if "=" not in attributes:
        return (tag,)
    words = " ".join("".join(m) for m in NAMED.findall(attributes)).lower()
    return (tag, *(f".{w}" for w in re.findall(r"[a-z]+", words)))


def _bare_end(html: str, tag: str, at: int) -> int:
    """Where the content from `at` on of an element without elements ends, its closing tag included."""
    if tag in BARE:
        end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
        return end.end() if end else len(html)
    end = re.compile(rf"<(/?){tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
    return end.end() if end and end[1] else at


def _tags(html: str) -> list[tuple[re.Match, int]]:
    """Tags and comments in order, each with the place where the page's text goes on.

    That is behind the closing tag of a hidden element.  One that isn't closed
    hides nothing, unless it takes the rest of the page.
    """
    tags: list[tuple[re.Match, int]] = []
    opened: dict[str, list[int]] = {}
    at = 0
    while match := TOKEN.search(html, at):
        at = match.end()
        tag = (match[2] or "").lower()
        if tag in HIDDEN:
            if match[1]:
                if opened.get(tag):
                    first = opened[tag].pop()
                    tags[first] = (tags[first][0], at)
            elif match[3].endswith("/") and (tag == "svg" or opened.get("svg")):
                pass  # only drawings have elements that close themselves
            elif tag in BARE or tag in CLOSED_BARE:
                at = _bare_end(html, tag, at)
            else:
                opened.setdefault(tag, []).append(len(tags))
        tags.append((match, at))
    return tags


def text_blocks(html: str) -> list[Block]:
    """The page's blocks in order, references decoded and white space made single spaces."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    open_, around = Counter(), Counter()  # tags in the stack, and all names there
    parts: list[str] = []
    linked, at = 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, tuple(around), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def leave() -> str:
        tag, names = stack.pop()
        open_[tag] -= 1
        for name in names:
            around[name] -= 1
            if not around[name]:
                del around[name]
        return tag

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw)
            parts.append(text)
            if open_["a"]:
                linked += len(text.strip())

    for match, text_from in _tags(html):
        if match.start() < at:
            continue
        add(html[at: match.start()])
        at = text_from
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag in HIDDEN:
            if not match[1]:
                parts.append(" ")
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            close()
        if match[1]:
            if open_[tag]:
                while leave() != tag:
                    pass
            continue
        if tag not in INLINE and open_["p"]:
            while leave() != "p":  # a new block ends an open paragraph
                pass
        while stack and stack[-1][0] in ENDS.get(tag, ()):
            leave()
        if tag not in VOID and tag != "head":  # a head may stay unclosed, and its content is hidden by itself
            stack.append((tag, _names(tag, match[3] or "")))
            open_[tag] += 1
            around.update(stack[-1][1])
    add(html[at:])
    close()
    return blocks
