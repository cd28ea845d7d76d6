"""The search against the score's definition, worked out for every document and item."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from edital.llm import lexical_search
from edital.llm.lexical_search import search_documents, text_terms

DOCS = "doc_id long, text string, score string, item string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(FOLD))


def ranked(docs, items, most):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    known = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item_id, text in items:
        if item_id is not None:
            wanted.setdefault(item_id, set()).update(terms_of(text))
    out = []
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, c in counts:
            if doc_id is None:
                continue
            m = 10 + 90 * sum(c.values()) * known // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * known + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms if c[t]
            )
            scores.append((-score, doc_id))
        out += [(item_id, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:most]) if s]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(3)
    words = [f"w{k}" for k in range(60)] + ["Água", "ÁGUA", "naïve", "東京", "R2D2", "don't"]
    odds = [1 / (k + 1) for k in range(len(words))]
    texts = [" ".join(draw.choices(words, odds, k=draw.choice([1, 3, 20, 200]))) for _ in range(400)]
    docs = [(k, t) for k, t in enumerate(texts)]
    docs += [(900, None), (901, ""), (902, "--- !"), (None, texts[3]), (5, texts[5]), (903, "W1,w1;w2 " * 40_000), (904, texts[7]), (905, texts[7])]
    items = [(k, " ".join(draw.choices(words, k=12))) for k in range(30)]
    items += [(2, "w3 once more"), (None, "w1"), (50, None), (51, "?"), (52, "nowhere"), (53, "w0 " * 500)]
    return docs, items


@pytest.mark.parametrize("block", [1_000_000, 40])
def test_ranks_and_scores(spark, corpus, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "INDEXED", block)
    docs, items = corpus
    frame = spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(5)
    found = search_documents(frame, spark.createDataFrame(items, "item_id int, text string"), most=4)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 4)


def test_terms_end_with_their_text():
    terms, rows = text_terms(pa.array(["ab", "Cd e", None, "", "-f", "É9"]))
    assert [t.decode() for t in terms.to_pylist()] == ["ab", "cd", "e", "f", "É9"]
    assert rows.tolist() == [0, 1, 1, 4, 5]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(none, items).count() == 0
    assert search_documents(none.union(spark.createDataFrame([(1, "a")])), items.limit(0)).count() == 0
