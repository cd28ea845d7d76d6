"""Word hashes against plain splitting; the texts are made up."""

import random

import numpy as np

from edital.llm.words import sequence_hashes, sliding_minimum, text_word_hashes


def test_words_are_hashed_alike_wherever_they_stand():
    rng = random.Random(3)
    words = ["a", "b", "ab", "ba", "é", " ", "\x00", "x" * 300, "The", "the", "\x1c"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "\t\n", "\r", "\x0b\x0c"]) * rng.randrange(3) for _ in range(rng.randrange(30))) for _ in range(200)]
    data = [t.encode() for t in ["", " ", *texts, ""]]
    for fold in (False, True):
        split = [(t.lower() if fold else t).split() for t in data]
        flat = [w for ws in split for w in ws]
        for block in (16, 100, 1 << 19):
            hashes, sizes = text_word_hashes(data, fold, block)
            assert sizes.tolist() == [len(ws) for ws in split]
            assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))
    assert text_word_hashes([])[1].tolist() == [] and text_word_hashes([b""])[1].tolist() == [0]


def test_runs_of_any_length():
    values = np.random.default_rng(0).integers(0, 2**63, 40).astype(np.uint64)
    for length in range(1, 45):
        least = [values[i : i + length].min() for i in range(len(values) - length + 1)]
        assert sliding_minimum(values, length).tolist() == least
        hashes = sequence_hashes(values, length)
        assert len(hashes) == len(least) and hashes[3:].tolist() == sequence_hashes(values[3:], length).tolist()
