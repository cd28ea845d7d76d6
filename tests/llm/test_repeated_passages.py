"""Repeated passages against a plain search for every window; the texts are made up."""

import random

from edital.llm.repeated_passages import remove_repeated_passages


def plain(rows, length=13):
    words = {i: (t or "").replace("\t", " ").replace("\n", " ").split(" ") for i, t in rows}
    words = {i: [w for w in ws if w] for i, ws in words.items()}
    seen, out = set(), {}
    for i in sorted(words):
        ws = words[i]
        windows = [tuple(ws[k : k + length]) for k in range(len(ws) - length + 1)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(length)}
        seen.update(windows)
        out[i] = (len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone))
    return out


def check(spark, rows):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, path string, start int")
    out = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.removed), r.kept_text) for r in remove_repeated_passages(df).collect()}
    assert out == plain(rows)


def test_mixed_passages(spark):
    rng = random.Random(1)
    word = lambda: rng.choice(["the", "of", "é", "W", "w", "x y"]) if rng.random() < 0.5 else f"w{rng.randrange(3000)}"
    passages = [[word() for _ in range(rng.choice([12, 13, 14, 30, 80]))] for _ in range(12)]
    rows = []
    for i in range(150):
        ws = []
        for _ in range(rng.randrange(5)):
            ws += [word() for _ in range(rng.randrange(9))]
            piece = list(rng.choice(passages))
            if rng.random() < 0.3:
                piece[rng.randrange(len(piece))] = "changed"
            ws += piece[rng.randrange(3) :]
        rows.append((i * 3 - 20, rng.choice([" ", "\n\t"]).join(ws)))
    check(spark, rows + [(900, None), (901, ""), (902, " "), (903, "a " * 40), (904, "a " * 30), (905, rows[9][1]), (906, rows[9][1])])


def test_empty_table(spark):
    check(spark, [])


def test_one_word_over_and_over(spark):
    check(spark, [(1, "no " * 3000 + "end"), (2, "so " + "no " * 2500), (3, "no " * 12)])


def test_repetitive_texts_that_differ_in_one_middle_word(spark):
    rows = []
    for i in range(300):
        phrase = [f"p{i}w{k}" for k in range(5 + i % 5)]
        words = phrase * 12
        rows.append((2 * i, " ".join(words)))
        words[len(words) // 2] = f"changed{i}"
        rows.append((2 * i + 1, " ".join(words)))
    check(spark, rows)
