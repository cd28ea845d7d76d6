"""Main text of web pages: a recurrent network labels every block of a page.

Each block is a vector of its tag path, its words (both hashed) and a few measures. A
bidirectional LSTM reads a page's blocks forwards and backwards, so that every label
depends on the whole page.

Nobody labels the blocks by hand. The network learns from pages that name their parts:
what an ``article`` or ``main`` element holds is text, except for parts named as
something else. For practice on pages with other names, training pages also get invented
menus, notices, forms and comments, and their main element is often renamed.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edital.llm.arrow_texts import bounded_batches
from edital.llm.html_blocks import Block, page_blocks

PATH_SIZE, WORD_SIZE, HIDDEN = 128, 32, 16
INPUTS = PATH_SIZE + WORD_SIZE + 4
#: Blocks, with padding, that are scored in one go; a longer page goes alone.
BLOCKS_AT_ONCE = 20_000

#: Names of elements with the main text, and of parts that don't belong to it.
MAIN_TAGS = ("article", "main")
MAIN_NAMES = ("content", "post", "entry", "story", "text", "body", "article", "main")
OTHER_TAGS = ("nav", "header", "footer", "aside", "form", "menu", "dialog")
OTHER_NAMES = (
    "ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "sidebar", "widget", "related", "recommended", "menu",
    "navigation", "navbar", "breadcrumb", "breadcrumbs", "pagination", "footer", "header", "cookie", "cookies", "consent", "notice",
    "alert", "popup", "modal", "newsletter", "subscribe", "signup", "login", "search", "form", "comment", "comments", "disqus", "reply",
    "replies", "share", "social", "tags", "copyright", "legal", "hidden",
)


def _slot(token: str, size: int) -> int:
    return xxhash.xxh3_64_intdigest(token) % size


def features(blocks: list[Block]) -> np.ndarray:
    """A row of numbers for each block."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, block in zip(out, blocks):
        for token in block.path:
            row[_slot(token, PATH_SIZE)] = 1
        words = block.text.lower().split()
        np.add.at(row, [PATH_SIZE + _slot(w, WORD_SIZE) for w in words], 1 / len(words))
        row[-4:] = np.log1p(len(words)) / 4, block.linked / (len(block.text) + block.linked), block.text[-1] in ".!?…", 1
    return out


def _named_label(block: Block) -> float | None:
    """1 for main text, 0 for other parts, None if the page doesn't say."""
    if any(t in OTHER_TAGS or (t[0] == "." and t[1:] in OTHER_NAMES) for t in block.path):
        return 0.0
    return 1.0 if any(t in MAIN_TAGS for t in block.path) else None


def _practice(blocks: list[Block], rng: random.Random) -> tuple[list[Block], list[float]]:
    """A training page with invented parts, and its labels."""
    rename = rng.random() < 0.5
    instead = ("div", "." + rng.choice(MAIN_NAMES)) if rng.random() < 0.8 else ("main",)
    out: list[tuple[Block, float]] = []
    texts = [b.text for b in blocks]
    inner = next((b.path for b in blocks if _named_label(b) == 1), ("html", "body"))

    def invented() -> None:
        above = inner if rng.random() < 0.5 else ("html", "body")
        part = (rng.choice(OTHER_TAGS),) if rng.random() < 0.3 else (rng.choice(("div", "section", "ul", "p")), "." + rng.choice(OTHER_NAMES))
        for _ in range(rng.randrange(1, 4)):
            said = rng.choice(texts).split()
            said = " ".join(said[: rng.randrange(1, len(said) + 1)])
            path = above + part + rng.choice(((), ("p",), ("li",), ("div",)))
            out.append((Block(said, path, len(said) if rng.random() < 0.3 else 0), 0.0))

    for block in blocks:
        if rng.random() < 0.15:
            invented()
        label = _named_label(block)
        if label is not None:
            out.append((block, label))
    if rng.random() < 0.5:
        invented()
    if rename:
        out = [(Block(b.text, tuple(x for t in b.path for x in (instead if t in MAIN_TAGS else (t,))), b.linked), y) for b, y in out]
    return [b for b, _ in out], [y for _, y in out]


class Labeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        wide = INPUTS + HIDDEN
        self.weights = [rng.normal(0, wide**-0.5, (wide, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        self.biases = [np.zeros(4 * HIDDEN, np.float32) for _ in range(2)]
        for bias in self.biases:
            bias[HIDDEN : 2 * HIDDEN] = 1  # remember at first
        self.output = rng.normal(0, 0.2, 2 * HIDDEN + 1).astype(np.float32)

    def _run(self, x: np.ndarray, mask: np.ndarray, way: int, learning: bool) -> tuple[np.ndarray, list]:
        """States (time, page, HIDDEN) of one direction, and what its gradient needs if ``learning``."""
        weight = self.weights[way]
        ready = x @ weight[:INPUTS] + self.biases[way]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x))[:: -1 if way else 1]:
            z = ready[t] + h @ weight[INPUTS:]
            gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
            i, f, o = np.split(gates, 3, axis=1)
            g, on = np.tanh(z[:, 3 * HIDDEN :]), mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            if learning:
                kept.append((t, h, c, i, f, o, g, squashed, on))
            c = np.where(on, new, c)
            h = np.where(on, o * squashed, h)
            states[t] = h
        return states, kept

    def _back(self, x: np.ndarray, slope: np.ndarray, kept: list, way: int) -> list[np.ndarray]:
        weight, dw, db = self.weights[way], np.zeros_like(self.weights[way]), np.zeros_like(self.biases[way])
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t, h, c, i, f, o, g, tc, on in reversed(kept):
            total = dh + slope[t]
            own, cell = total * on, dc * on + total * on * o * (1 - tc**2)
            dz = np.hstack([cell * g * i * (1 - i), cell * c * f * (1 - f), own * tc * o * (1 - o), cell * i * (1 - g**2)])
            dw[:INPUTS] += x[t].T @ dz
            dw[INPUTS:] += h.T @ dz
            db += dz.sum(axis=0)
            dh, dc = np.where(on, dz @ weight[INPUTS:].T, total), np.where(on, cell * f, dc)
        return [dw, db]

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
        mask = np.zeros(x.shape[:2], bool)
        for k, page in enumerate(pages):
            x[: len(page), k], mask[: len(page), k] = page, True
        return x, mask

    def _forward(self, x: np.ndarray, mask: np.ndarray, learning: bool = True) -> tuple[np.ndarray, np.ndarray, list]:
        runs = [self._run(x, mask, way, learning) for way in (0, 1)]
        both = np.concatenate([runs[0][0], runs[1][0], np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        return 1 / (1 + np.exp(-both @ self.output)), both, [kept for _, kept in runs]

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        x, mask = self._padded(pages)
        p = self._forward(x, mask, learning=False)[0]
        return [p[: len(page), k] for k, page in enumerate(pages)]

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rate: float = 0.01) -> None:
        """One pass of Adam steps over batches of pages."""
        parameters = [self.weights[0], self.biases[0], self.weights[1], self.biases[1], self.output]
        if not hasattr(self, "moments"):
            self.moments, self.steps = [[np.zeros_like(p), np.zeros_like(p)] for p in parameters], 0
        for start in range(0, len(pages), 16):
            x, mask = self._padded(pages[start : start + 16])
            y = self._padded([v[:, None] for v in labels[start : start + 16]])[0][..., 0]
            p, both, kept = self._forward(x, mask)
            slope = ((p - y) * mask / mask.sum()).astype(np.float32)
            into = slope[..., None] * self.output
            found = [*self._back(x, into[..., :HIDDEN], kept[0], 0), *self._back(x, into[..., HIDDEN : 2 * HIDDEN], kept[1], 1)]
            found.append(np.einsum("tp,tph->h", slope, both))
            self.steps += 1
            for parameter, gradient, (first, second) in zip(parameters, found, self.moments):
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient**2 - second)
                parameter -= rate * first / (1 - 0.9**self.steps) / (np.sqrt(second / (1 - 0.99**self.steps)) + 1e-6)


def train_labeller(pages: list[str], passes: int = 12, most_blocks: int = 60, seed: int = 1) -> Labeller:
    """A network trained on ``pages`` that name their parts. Long pages give a stretch of blocks per pass."""
    rng, labeller = random.Random(seed), Labeller(seed)
    read = [b for b in map(page_blocks, pages) if any(_named_label(x) is not None for x in b)]
    for _ in range(passes):
        made = []
        for blocks in read:
            start = rng.randrange(max(1, len(blocks) - most_blocks + 1))
            found, labels = _practice(blocks[start : start + most_blocks], rng)
            if found:
                made.append((features(found), np.array(labels, np.float32)))
        made.sort(key=lambda m: len(m[1]))
        batches = [made[k : k + 16] for k in range(0, len(made), 16)]
        rng.shuffle(batches)
        for batch in batches:
            labeller.train(*map(list, zip(*batch)))
    return labeller


def main_text(labeller: Labeller, pages: list[str]) -> list[str]:
    """The main text of each page. Pages of about the same length are scored together."""
    read = [page_blocks(page) for page in pages]
    texts = [""] * len(read)
    order = sorted((k for k in range(len(read)) if read[k]), key=lambda k: len(read[k]))
    while order:
        # All are padded to the longest, which is the last.
        together = max(1, min(64, BLOCKS_AT_ONCE // len(read[order[-1]])))
        own, order = order[-together:], order[:-together]
        for k, p in zip(own, labeller.probabilities([features(read[k]) for k in own])):
            texts[k] = "\n".join(b.text for b, x in zip(read[k], p) if x >= 0.5)
    return texts


def training_pages(rows: DataFrame, most_pages: int) -> list[str]:
    """The html of the ``most_pages`` rows with the lowest hash of their id.

    Hashes are spread evenly, so a bound on them leaves about twice as many rows, however
    many partitions there are, and only those are sorted.
    """
    share = min(1.0, (2 * most_pages + 50) / max(1, rows.count()))
    low = F.xxhash64("id") <= int(-(2**63) + share * (2**64 - 2**11))
    return [r["html"] for r in rows.where(low).orderBy(F.xxhash64("id"), "html").limit(most_pages).select("html").collect()]


def extract_main_text(pages: DataFrame, most_pages: int = 300, id_col: str = "page_id") -> DataFrame:
    """The main text of every page: its blocks in page order, joined by line feeds.

    The network is trained on the ``most_pages`` pages with the lowest hash of their id.
    Returns, for each row of ``pages``: ``id_col``, url and text (empty if there is none; a
    NULL html counts as empty). Where a block has no text after white space is joined and
    trimmed, it is left out; nothing else is dropped. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    labeller = train_labeller(training_pages(rows, most_pages))
    kind = dict(rows.dtypes)["id"]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "html"):
            texts = pa.array(main_text(labeller, batch["html"].to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], texts], ["id", "url", "text"])

    return rows.mapInArrow(extracted, f"id {kind}, url string, text string").withColumnRenamed("id", id_col)
