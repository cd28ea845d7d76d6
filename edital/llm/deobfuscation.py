"""Restore disguised words: the likeliest plain word behind leetspeak, spacing and repeats.

A noisy channel: every character of a disguised word could stand for some letters or
for nothing, each at a cost. A character language model, counted over the corpus,
says how well letters follow each other, and a Viterbi search finds the cheapest
path through the lattice.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

#: Letters that a character can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
#: Cost, in nats, of a disguise, of a character that stands for nothing, and of dropping a repeated letter.
DISGUISED, NOTHING, REPEATED = 1.0, 2.0, 0.5

#: Codes of characters for the model: 0 is a word's edge, 1 to 26 are letters, 27 is any other letter.
SYMBOLS = 28
_CODES = np.zeros(256, np.int32)
_CODES[ord("a") : ord("z") + 1] = _CODES[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CODES[128:] = 27

_EDGES = ".,;:?!&%#*\"'()[]{}<>$+|=/\\_-"
_SPACED = re.compile(r"(?<!\S)[^\W_](?:[\s.*_-][^\W_]){3,}(?!\S)")


def count_trigrams(text: bytes) -> np.ndarray:
    """Counts of three successive symbols, of which at most the first may be an edge before the word's start."""
    codes = _CODES[np.frombuffer(b"  " + text + b" ", np.uint8)]
    triples = (codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:]
    return np.bincount(triples, minlength=SYMBOLS**3)


def _code(letter: str) -> int:
    return int(_CODES[ord(letter)]) if letter < "\x80" else 27


class Restorer:
    """Decodes words under a character model made of ``count_trigrams`` of a corpus."""

    def __init__(self, trigrams: np.ndarray):
        counts = trigrams.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
        pairs = counts.sum(axis=0) + 0.1
        likely = pairs / pairs.sum(axis=1, keepdims=True)
        context = counts.sum(axis=2, keepdims=True)
        self.cost = -np.log((counts + 5 * likely[None]) / (context + 5))

    def word(self, token: str) -> str:
        """The token in lower case without punctuation around it, decoded if it looks disguised."""
        token = token.lower()
        bare = token.strip(_EDGES)
        if bare.isalpha() and not re.search(r"(.)\1\1", bare):
            at = token.index(bare)
            if at == 0 or token[at - 1] not in LOOKALIKES:
                return bare
        token = token.rstrip(_EDGES).lstrip("".join(c for c in _EDGES if c not in LOOKALIKES))
        letters = sum(c.isalpha() for c in token)
        return self._decode(token) if letters > 1 and 3 * letters >= len(token) else bare

    def _decode(self, token: str) -> str:
        # state: the last two symbols -> (cost, letters so far)
        best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        for k, char in enumerate(token):
            options = [(c, DISGUISED) for c in LOOKALIKES.get(char, "")]
            if char.isalpha():
                options.append((char, 0.0))
                if k and token[k - 1] == char:
                    options.append(("", REPEATED))
            else:
                options.append(("", NOTHING))
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in best.items():
                for letter, price in options:
                    state, total = (a, b), cost + price
                    if letter:
                        state = (b, _code(letter))
                        total += self.cost[a, b, state[1]]
                    if state not in after or total < after[state][0]:
                        after[state] = (total, text + letter)
            best = after
        return min((cost + self.cost[a, b, 0], text) for (a, b), (cost, text) in best.items())[1]

    def spaced_words(self, text: str) -> Iterable[str]:
        """Words written as single characters with separators between them."""
        for found in _SPACED.finditer(text):
            yield self.word(re.sub(r"[\s.*_-]", "", found[0]))
