"""Restoring disguised words, and held-out accuracy of toxicity scores; texts are made up."""

import random
import zlib

import pytest

from edital.llm.deobfuscation import Restorer, count_trigrams
from edital.llm.toxicity import score_toxicity

PLAIN = "the stupid idiot and the pathetic loser were here again with other people that said nothing at all about trash "


@pytest.mark.parametrize(
    "seen, meant",
    [("1d10t", "idiot"), ("$tup1d!!", "stupid"), ("l0$er", "loser"), ("looooser,", "loser"), ("tr-a-sh", "trash"), ("The", "the"), ("path3tic.", "pathetic"), ("12345", "12345")],
)
def test_disguised_words(seen, meant):
    assert Restorer(count_trigrams(PLAIN.encode() * 20)).word(seen) == meant


def test_spaced_words():
    restorer = Restorer(count_trigrams(PLAIN.encode() * 20))
    assert list(restorer.spaced_words("you l.o.s.e.r now, l 0 s e r")) == ["loser", "loser"]


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        words = [f"w{rng.randrange(90)}ab" for _ in range(rng.randrange(5, 60))] + PLAIN.replace("stupid", "").replace("idiot", "").split()[:2]
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["idiot", "stupid", "1diot", "i d i o t", "STUPID!"])
        rows.append((i, " ".join(words), "x", 1.0))
        labels.append((i, int(toxic), 5.0))
    rows += [(1000, None, None, None), (1001, "", None, None)]
    labels += [(None, 1, 0.0), (3, None, 0.0), (5000, 1, 0.0)]
    d = spark.createDataFrame(rows, "doc_id bigint, text string, id string, score double")
    out = {r.doc_id: r for r in score_toxicity(d, spark.createDataFrame(labels, "doc_id bigint, toxic int, id double")).collect()}
    assert len(out) == len(rows)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in out.items())
    held = [r for i, r in out.items() if r.held_out and i < 600]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held) >= 0.97 * len(held)
    assert out[1000].score == out[1001].score < 0.5


def test_no_labels_and_no_documents(spark):
    d = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [r.score for r in score_toxicity(d, none).collect()] == [0.0]
    assert score_toxicity(d.limit(0), none).count() == 0
