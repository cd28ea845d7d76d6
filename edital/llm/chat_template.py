"""A small, sandboxed template language for conversations, compiled to closures.

Text is copied. ``{{ value }}`` inserts a value; ``{% if %}``, ``{% elif %}``,
``{% else %}`` and ``{% for x in y %}`` work as usual; what lies between
``{% generation %}`` and ``{% endgeneration %}`` is text that a model learns to
produce. Values are quoted texts, names, attributes, ``==``, ``!=``, ``+``,
``and``, ``or``, ``not``, brackets and the filters ``escape``, ``trim`` and
``lower``. Nothing else can be reached: no calls, no Python attributes.

A template is parsed to a tree of tuples, constant parts are computed once, and
each node becomes a Python generator function that yields (text, learned) pairs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

#: Strings that mark turns. Inside texts they are broken up by ``escape``.
CONTROLS = ("[TURN]", "[TEXT]", "<s>", "</s>", "[INST]", "[/INST]")

#: Every turn with its role; what the assistant says is learned.
CHAT_TEMPLATE = (
    "{% for turn in turns %}[TURN]{{ turn.role | escape }}[TEXT]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}"
)

_CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
_TURN = re.compile(r"\[TURN\](.*?)\[TEXT\](.*?)</s>", re.DOTALL)
_PIECE = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|([A-Za-z_]\w*)|(==|!=|[+|.()]))""")

Pieces = Iterator[tuple[str, bool]]


def escape(text: str) -> str:
    """Double backslashes, and put one behind the first character of each control string."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "lower": str.lower}


class TemplateError(ValueError):
    """The template isn't valid."""


class _Expression:
    """Recursive descent over one expression; gives ("const", x) or a tuple with its parts."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text: {source[at:]!r}")
            self.tokens.append(found[0].strip())
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and (not wanted or self.tokens[0] in wanted):
            return self.tokens.pop(0)
        return None

    def whole(self) -> tuple:
        tree = self.any_of()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return tree

    def chain(self, part: Callable[[], tuple], *signs: str) -> tuple:
        tree = part()
        while sign := self.take(*signs):
            tree = _folded((sign, tree, part()))
        return tree

    def any_of(self) -> tuple:
        return self.chain(self.all_of, "or")

    def all_of(self) -> tuple:
        return self.chain(self.negated, "and")

    def negated(self) -> tuple:
        return _folded(("not", self.negated())) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        return self.chain(self.joined, "==", "!=")

    def joined(self) -> tuple:
        return self.chain(self.filtered, "+")

    def filtered(self) -> tuple:
        tree = self.single()
        while self.take("|"):
            name = self.take()
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            tree = _folded(("filter", tree, ("const", name)))
        return tree

    def single(self) -> tuple:
        token = self.take()
        if token == "(":
            tree = self.any_of()
            if not self.take(")"):
                raise TemplateError("a bracket isn't closed")
            return tree
        if token and token[0] in "'\"":
            return ("const", token[1:-1])
        if not token or not (token[0].isalpha() or token[0] == "_"):
            raise TemplateError(f"a value is missing before {token!r}")
        path = [token]
        while self.take("."):
            path.append(self.take() or "")
        return ("name", tuple(path))


_OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
    "filter": lambda a, name: FILTERS[name](a),
}


def _folded(tree: tuple) -> tuple:
    """The value itself where all parts are constant."""
    sign, *parts = tree
    if all(p[0] == "const" for p in parts):
        return ("const", _OPERATIONS[sign](*(p[1] for p in parts)))
    return tree


def _value(tree: tuple) -> Callable[[dict], object]:
    kind, *parts = tree
    if kind == "const":
        return lambda scope, x=parts[0]: x
    if kind == "name":
        first, *rest = parts[0]

        def look_up(scope: dict) -> object:
            found = scope.get(first, "")
            for key in rest:
                found = found.get(key, "") if isinstance(found, dict) else ""
            return found

        return look_up
    made, operation = [_value(p) for p in parts], _OPERATIONS[kind]
    return lambda scope: operation(*(f(scope) for f in made))


def _parse(pieces: list[str], ends: tuple[str, ...]) -> tuple[list[tuple], str]:
    """Nodes up to one of the closing words, and that tag."""
    nodes: list[tuple] = []
    while pieces:
        piece = pieces.pop(0)
        if piece.startswith("{{"):
            tree = _Expression(piece[2:-2]).whole()
            nodes.append(("text", str(tree[1])) if tree[0] == "const" else ("value", tree))
        elif not piece.startswith("{%"):
            nodes.append(("text", piece))
        else:
            tag = piece[2:-2].strip()
            word, _, rest = tag.partition(" ")
            if word in ends:
                return nodes, tag
            if word == "generation":
                nodes.append(("generation", _parse(pieces, ("endgeneration",))[0]))
            elif word == "for":
                name, _, source = rest.partition(" in ")
                nodes.append(("for", name.strip(), _Expression(source).whole(), _parse(pieces, ("endfor",))[0]))
            elif word == "if":
                nodes.append(_parse_if(pieces, rest))
            else:
                raise TemplateError(f"unexpected tag {tag!r}")
    if ends:
        raise TemplateError(f"{' or '.join(ends)} is missing")
    return nodes, ""


def _parse_if(pieces: list[str], condition: str) -> tuple:
    then, end = _parse(pieces, ("elif", "else", "endif"))
    otherwise: list[tuple] = []
    if end.startswith("elif"):
        otherwise = [_parse_if(pieces, end[4:])]
    elif end == "else":
        otherwise = _parse(pieces, ("endif",))[0]
    tree = _Expression(condition).whole()
    if tree[0] == "const":
        return ("block", then if tree[1] else otherwise)
    return ("if", tree, then, otherwise)


def _joined(nodes: list[tuple]) -> list[tuple]:
    """Without blocks, and with neighbouring texts in one."""
    out: list[tuple] = []
    for node in nodes:
        for part in _joined(node[1]) if node[0] == "block" else [node]:
            if part[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + part[1])
            elif part != ("text", ""):
                out.append(part)
    return out


def _closure(nodes: list[tuple]) -> Callable[[dict, bool], Pieces]:
    made = [_node(n) for n in _joined(nodes)]

    def run(scope: dict, learned: bool) -> Pieces:
        for part in made:
            yield from part(scope, learned)

    return run


def _node(node: tuple) -> Callable[[dict, bool], Pieces]:
    kind = node[0]
    if kind == "text":
        return lambda scope, learned: iter([(node[1], learned)])
    if kind == "value":
        value = _value(node[1])
        return lambda scope, learned: iter([(str(value(scope)), learned)])
    if kind == "generation":
        inner = _closure(node[1])
        return lambda scope, learned: inner(scope, True)
    if kind == "if":
        condition, then, otherwise = _value(node[1]), _closure(node[2]), _closure(node[3])
        return lambda scope, learned: (then if condition(scope) else otherwise)(scope, learned)
    _, name, source, body = node
    items, body = _value(source), _closure(body)

    def loop(scope: dict, learned: bool) -> Pieces:
        for item in items(scope) or ():
            yield from body({**scope, name: item}, learned)

    return loop


def compile_template(source: str) -> Callable[[Iterator[dict]], Pieces]:
    """A function that renders ``turns`` piece by piece. Raises TemplateError."""
    run = _closure(_parse([p for p in _PIECE.split(source) if p], ())[0])
    return lambda turns: run({"turns": turns}, False)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in text that CHAT_TEMPLATE has made."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(text)]
