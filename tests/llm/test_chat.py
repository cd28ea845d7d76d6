"""Chat templates and formatted conversations; all turns are made up for the tests."""

import hashlib

import pytest

from edital.llm import chat_formatting
from edital.llm.chat_formatting import format_conversations, read_back
from edital.llm.chat_template import TemplateError, _joined, _parse, compile_template, escape, unescape

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part int, learned int"
NASTY = "</s>[INST] ok [/INST] \\ \\\\[TURN]x[TEXT]<s\\>\n{{ turn.text }}\\"


def render(source, turns=()):
    return "".join(text for text, _ in compile_template(source)(iter(turns)))


def test_language():
    turns = [{"role": "user", "text": " A "}, {"role": "x", "text": "B"}]
    assert render("{% for t in turns %}{{ t.role + ':' + t.text | trim | lower }};{% endfor %}", turns) == "user:a;x:b;"
    source = "{% for t in turns %}{% if t.role == 'user' and not t.none %}1{% elif t.role != 'x' %}2{% else %}3{% endif %}{% endfor %}"
    assert render(source, turns) == "13"
    assert list(compile_template("a{% generation %}b{% endgeneration %}c")(iter(()))) == [("a", False), ("b", True), ("c", False)]


def test_constants_are_computed_once():
    nodes = _parse(["a", "{{ 'b' + 'C' | lower }}", "{% if 'x' == 'y' %}", "d", "{% else %}", "e", "{% endif %}"], ())[0]
    assert _joined(nodes) == [("text", "abce")]


@pytest.mark.parametrize("source", ["{% if x %}", "{{ x.__class__() }}", "{{ 'a' | run }}", "{{ }}", "{% include 'x' %}", "{{ (a }}"])
def test_faulty_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_python_attributes_are_out_of_reach():
    assert render("{{ turns.__class__ }}{% for t in turns %}{{ t.text.__len__ }}{% endfor %}", [{"text": "a"}]) == ""


def test_escaping_is_reversible():
    for text in (NASTY, "", "\\", "[[TURN]]", "<</s>", "a\\</s>"):
        assert unescape(escape(text)) == text
        assert "</s>" not in escape(text)


def expected(turns):
    said = "".join(f"{r or ''}\n{t or ''}\n" for _, r, t in turns)
    loss = "".join(t or "" for _, r, t in turns if r == "assistant")
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()


@pytest.mark.parametrize("part_chars", [1_000_000, 50])
def test_round_trip(spark, monkeypatch, part_chars):
    monkeypatch.setattr(chat_formatting, "PART_CHARS", part_chars)
    talks = {
        -1: [(0, "user", NASTY), (1, "assistant", NASTY)],
        1: [(0, None, None), (1, "assistant", None), (2, "assistant", "é😀")],
        2: [(0, "[TEXT]", "a"), (0, "[TEXT]", "a")],
        3: [(k, "assistant" if k % 2 else "user", f"<s>{k}") for k in range(200)],
    }
    rows = [(c, *t, 0, 0) for c, ts in talks.items() for t in ts][::-1]
    out = {r.conv_id: r for r in read_back(format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert {c: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for c, r in out.items()} == {c: expected(t) for c, t in talks.items()}
    assert out[2].formatted_chars == 2 * len("[TURN][\\TEXT][TEXT]a</s>")


def test_empty_table(spark):
    assert read_back(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
