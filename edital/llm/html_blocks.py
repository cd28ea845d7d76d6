"""Blocks of visible text in a web page, with the tags that lead to each."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: Elements whose content is never text of the page. Those of the second kind may close themselves.
HIDDEN = "script|style|template|noscript|iframe|title|select|textarea|button|object|canvas"
HIDDEN_OR_EMPTY = "svg|math"
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements that end an open element of the same kind, up to the given container.
CLOSED_BY_NEXT = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}}
_VOID = {"hr"}
#: Elements that a path holds at most. One that is nested deeper takes the place of the last.
DEEPEST = 100

#: Names up to an equals sign, and values in quotes or without. A quote inside either is a letter like any other.
_VALUE = r"""\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+"""
_ATTRIBUTES = rf"(?=[\s/>]|\Z)(?:[\s/]++|[^\s/>][^\s/>=]*+(?:{_VALUE})?+)*+"
#: An option needs no end tag: it also ends where another option, a block or its list starts or ends.
_AFTER_OPTION = rf"</?(?:option|optgroup|datalist|select|{'|'.join(sorted(BLOCKS))})(?=[\s/>])"
#: A tag or comment that never ends takes the rest of the page, as in browsers. So no part of a page is read twice.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:({HIDDEN}){_ATTRIBUTES}|({HIDDEN_OR_EMPTY}){_ATTRIBUTES}(?<!/))>.*?(?:</(?:\1|\2)(?=[\s/>])[^>]*+>|\Z)"
    rf"|<option{_ATTRIBUTES}>.*?(?={_AFTER_OPTION}|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(class|id|role|itemprop|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """Text of one block; ``path`` holds the tags above it and the words of their class, id and role."""

    text: str
    path: tuple[str, ...]
    linked: int


def _described(tag: str, attributes: str) -> tuple[str, ...]:
    words = []
    for found in _NAMES.finditer(attributes):
        value = found[2] or found[3] or found[4] or found[1]
        words += re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", html.unescape(value)).lower())
    return (tag, *(f".{w}" for w in words))


def page_blocks(page: str) -> list[Block]:
    """Blocks with text, in page order, with character references decoded and white space joined."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    held: list[str] = []
    links = linked = at = 0

    def text(start: int, end: int) -> None:
        nonlocal linked
        if end > start:
            held.append(page[start:end])
            linked += (end - start) * bool(links)

    def flush() -> None:
        nonlocal linked
        if held:
            said = _SPACE.sub(" ", html.unescape("".join(held))).strip()
            if said:
                blocks.append(Block(said, tuple(w for _, ws in stack for w in ws), linked))
            held.clear()
        linked = 0

    for found in _MARKUP.finditer(page):
        text(at, found.start())
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "a":
            links = 0 if found["end"] else 1
        elif tag == "br":
            held.append(" ")
        elif tag in BLOCKS:
            flush()
            names = [name for name, _ in stack]
            if found["end"]:
                if tag in names:
                    del stack[len(names) - 1 - names[::-1].index(tag) :]
                continue
            if names and names[-1] == "p":
                stack.pop()  # a block can't be inside a paragraph
            elif tag in CLOSED_BY_NEXT:
                for k in range(len(names) - 1, -1, -1):
                    if names[k] in CLOSED_BY_NEXT[tag]:
                        break
                    if names[k] == tag:
                        del stack[k:]
                        break
            if tag not in _VOID:
                del stack[DEEPEST - 1 :]
                stack.append((tag, _described(tag, found["attributes"] or "")))
    text(at, len(page))
    flush()
    return blocks
