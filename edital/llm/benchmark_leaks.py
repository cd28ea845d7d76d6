"""Find documents that contain benchmark items, also when reworded, by latent semantic search.

Terms are hashed to a fixed number of columns and weighted by TF-IDF, counted over all
documents. A randomised SVD, whose products with the passage matrix Spark computes, gives
each term a latent vector; it is fitted on all documents, too. A space of low
rank says what a passage is about but mixes up rare terms, so a random direction of its
own stands for the rest of each term. Passages of the
length of an item slide over every document, and those whose latent vector is near the
item's are candidates. So are those that hold two of an item's rarer words close together:
replaced words can turn a vector away, but no passage that counts as a copy or as reworded
lacks these. A longest common subsequence of words then decides, and for reworded passages
also whether the item's answer, its rarest words, is there.

Items are compared in blocks of bounded size, so the benchmark may grow, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edital.llm.words import mix, small_batches

TERMS, RANK, STEP = 1 << 14, 16, 4
#: Width of the terms' own directions, and the latent part's share of a term. Latent parts of
#: related words add up while their own directions don't, so in a passage the share is
#: larger by the number of its words: about a tenth.
OWN, LATENT = 96, 0.0025
#: Items compared in one pass over the corpus.
ITEMS = 4000
#: Items and starts of passages compared at once.
BLOCK, STARTS = 256, 8192
#: Words in a passage of the matrix that the SVD is made of.
PASSAGE = 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PUNCTUATION = b".,;:!?\"'()[]"
_MARK = np.isin(np.arange(256), list(_PUNCTUATION))
#: Bits of a hash that are no part of a term's column.
_COLUMN = np.uint64(64 - 14)

Batches = Iterator[pa.RecordBatch]


def _word_bounds(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one, A-Z in lower case, where its words start and end, and the number of words of each text."""
    joined = b"\n".join([*texts, b"        "]).lower()
    space = _SPACE[np.frombuffer(joined, np.uint8)]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    ends = np.flatnonzero(~space & np.r_[space[1:], True]) + 1
    limits = np.cumsum([len(t) + 1 for t in texts])
    return joined, starts, ends, np.diff(np.r_[0, np.searchsorted(starts, limits)])


def _word_hashes(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, which follows from its length and its first and last eight bytes."""
    size = (ends - starts).astype(np.uint64)
    eight = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,))
    short = np.minimum(size, 8)
    cut = np.uint64(8) * (np.uint64(8) - short)
    first = eight[starts] << cut
    last = eight[ends - short.astype(np.int64)] << cut
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + mix(last + size))


def term_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Columns of all words, A-Z in lower case, and the number of words of each text."""
    joined, starts, ends, sizes = _word_bounds(texts)
    return (_word_hashes(joined, starts, ends) >> _COLUMN).astype(np.int64), sizes


def _both_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``term_ids`` returns, and between the two the hashes of the words without punctuation around them."""
    joined, starts, ends, sizes = _word_bounds(texts)
    hashes = _word_hashes(joined, starts, ends)
    codes = np.frombuffer(joined, np.uint8)
    marked = np.flatnonzero(_MARK[codes[starts]] | _MARK[codes[ends - 1]])
    inner = np.flatnonzero(~(_MARK | _SPACE)[codes])
    low, high = np.searchsorted(inner, starts[marked]), np.searchsorted(inner, ends[marked])
    some = low < high  # words of punctuation alone stay
    plain = hashes.copy()
    plain[marked[some]] = _word_hashes(joined, inner[low[some]], inner[high[some] - 1] + 1)
    return (hashes >> _COLUMN).astype(np.int64), plain, sizes


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range its number, and the places in it, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)


def _summed(rows: DataFrame, name: str) -> np.ndarray:
    """Sum of equally long float arrays, of which there is one for each task and block."""

    def total(group: pd.DataFrame) -> pd.DataFrame:
        value = sum(np.frombuffer(b, np.float32).astype(float) for b in group[name])
        return group.iloc[:1].assign(**{name: [value.astype(np.float32).tobytes()]})

    # First in 64 shares, so that no group holds an array of every task.
    shares = rows.withColumn("share", F.spark_partition_id() % 64)
    shares = shares.groupBy("block", "share").applyInPandas(total, shares.schema).drop("share")
    found = {r["block"]: np.frombuffer(bytes(r[name]), np.float32) for r in shares.groupBy("block").applyInPandas(total, rows.schema).collect()}
    return np.concatenate([found[k] for k in sorted(found)]) if found else np.empty(0, np.float32)


def _blocks(values: np.ndarray, name: str) -> pa.RecordBatch:
    parts = [p.astype(np.float32).tobytes() for p in np.array_split(values.ravel(), 8)]
    return pa.RecordBatch.from_arrays([pa.array(range(8), pa.int32()), pa.array(parts, pa.binary())], ["block", name])


def _columns(texts: DataFrame) -> DataFrame:
    """The columns of each text's words in two bytes each, written down for the passes over them."""

    def coded(batches: Batches) -> Batches:
        for batch in small_batches(batches):
            ids, sizes = term_ids(batch["text"].to_pylist())
            data, ends = ids.astype(np.uint16).tobytes(), 2 * np.cumsum(sizes)
            parts = [data[end - 2 * size : end] for end, size in zip(ends.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["columns"])

    return texts.select("text").mapInArrow(coded, "columns binary").checkpoint()


def _read_columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Columns of all words, and the number of words of each text."""
    parts = batch["columns"].to_pylist()
    return np.frombuffer(b"".join(parts), np.uint16), np.array([len(p) // 2 for p in parts], np.int64)


def _term_weights(columns: DataFrame, count: int) -> np.ndarray:
    """Inverse document frequency of each column over all texts."""

    def counted(batches: Batches) -> Batches:
        total = np.zeros(TERMS)
        for batch in small_batches(batches):
            ids, sizes = _read_columns(batch)
            pairs = np.sort(np.repeat(np.arange(len(sizes), dtype=np.uint32) * np.uint32(TERMS), sizes) + ids)
            total += np.bincount(pairs[np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)]] % TERMS, minlength=TERMS)
        yield _blocks(total, "df")

    df = _summed(columns.mapInArrow(counted, "block int, df binary"), "df")
    return np.log((count + 1) / ((df if len(df) else np.zeros(TERMS)) + 1)) + 0.01


def _rows_at(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``table[places]``; each row is copied as one item, which is faster."""
    whole = table.view(f"V{table.itemsize * table.shape[1]}").ravel()
    return whole[places].view(table.dtype).reshape(-1, table.shape[1])


def _add_products(total: np.ndarray, ids: np.ndarray, sizes: np.ndarray, weighted: np.ndarray) -> None:
    """Add, for each word, the sum of the weighted rows of its passage to its column of ``total``.

    The last row of ``weighted`` is zero and fills up passages.
    """
    passages = -(-sizes // PASSAGE)
    padded = np.full(int(passages.sum()) * PASSAGE, TERMS)
    padded[_ranges((np.cumsum(passages) - passages) * PASSAGE, sizes)[1]] = ids
    rows = _rows_at(weighted, padded[::PASSAGE])
    for k in range(1, PASSAGE):
        rows += _rows_at(weighted, padded[k::PASSAGE])
    for k, part in enumerate(np.ascontiguousarray(rows.T, float)):
        total[k] += np.bincount(padded, np.repeat(part, PASSAGE), TERMS + 1)[:-1]


def _term_vectors(columns: DataFrame, weights: np.ndarray, passes: int = 3) -> np.ndarray:
    """Leading right singular vectors of the weighted passage matrix, by randomised subspace steps, beside each term's own direction."""
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((TERMS, RANK)))[0].astype(np.float32)
    for _ in range(passes):
        weighted = np.vstack([basis * weights[:, None], np.zeros((1, RANK))]).astype(np.float32)

        def product(batches: Batches, weighted: np.ndarray = weighted) -> Batches:
            total = np.zeros((RANK, TERMS))
            for batch in small_batches(batches):
                ids, sizes = _read_columns(batch)
                if len(ids):
                    _add_products(total, ids, sizes, weighted)
            yield _blocks(total.T * weights[:, None], "product")

        found = _summed(columns.mapInArrow(product, "block int, product binary"), "product")
        if len(found):
            # The small random part keeps columns that no text has apart from each other.
            noise = np.random.default_rng(2).standard_normal((TERMS, RANK)) * np.abs(found).mean()
            basis = np.linalg.qr(found.reshape(TERMS, RANK).astype(float) + noise)[0].astype(np.float32)
    own = np.random.default_rng(3).standard_normal((TERMS, OWN))
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    basis = unit(basis)
    basis = basis - basis.mean(axis=0)  # what all terms have in common tells nothing apart
    return np.hstack([LATENT**0.5 * unit(basis), (1 - LATENT) ** 0.5 * unit(own)])


def common_length(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict[bytes, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _plain(words: list[bytes]) -> list[bytes]:
    return [w.strip(_PUNCTUATION) or w for w in words]


class _Items:
    """Benchmark items as latent vectors, shorter ones first, with what the final checks need."""

    def __init__(self, rows: list, weights: np.ndarray, vectors: np.ndarray, answer: int, copied: float, reworded: float):
        self.ids, self.words, self.answers, latent, hashes, signs = [], [], [], [], [], []
        for row in sorted(rows, key=lambda row: len(bytes(row["text"]).split())):
            text = bytes(row["text"])
            ids, plain, _ = _both_ids([text])
            if not len(ids):
                continue
            words = _plain(text.lower().split())
            rarest = np.argsort(-weights[ids], kind="stable")
            answers = {words[k] for k in rarest[:answer]}
            # So many words can be missing; of two more, two are there. Half of three answers are two as well.
            least = copied if len(answers) > 2 else min(copied, reworded)
            signs.append(np.unique(plain[rarest[: max(answer, int((1 - least) * len(words) + 1e-9) + 2)]]))
            hashes.append(plain)
            self.ids.append(row["id"])
            self.words.append(words)
            self.answers.append(answers)
            latent.append(vectors[ids].sum(axis=0))
        self.latent = np.array(latent, np.float32).reshape(-1, vectors.shape[1])
        self.latent /= np.linalg.norm(self.latent, axis=1, keepdims=True) + 1e-9
        self.sizes = np.array([len(w) for w in self.words], int)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.spans = np.array([max(2, round(len(w) / STEP + 0.5)) for w in self.words], int)
        self.least = min(copied, reworded)
        self.columns = (np.concatenate([*hashes, np.empty(0, np.uint64)]) >> _COLUMN).astype(np.int64)
        #: Items by their rarer words. What the final checks accept holds at least two of an item's.
        found = np.concatenate([*signs, np.empty(0, np.uint64)])
        order = np.argsort(found, kind="stable")
        self.signs, self.signed_items = found[order], np.repeat(np.arange(len(signs)), [len(s) for s in signs])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.signs >> np.uint64(44)] = True

    def held(self, words: np.ndarray, low: np.ndarray, high: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Whether enough of an item's words are among ``words[low:high]``, for each of many such ranges."""
        enough = np.zeros(len(items), bool)
        for k in range(0, len(items), 256):
            part, item = slice(k, k + 256), items[k : k + 256]
            there = np.zeros((len(item), TERMS), bool)
            row, place = _ranges(low[part], (high - low)[part])
            there[row, (words[place] >> _COLUMN).astype(np.int64)] = True
            row, place = _ranges(self.firsts[item], self.sizes[item])
            enough[part] = np.bincount(row, there[row, self.columns[place]], len(item)) >= self.least * self.sizes[item]
        return enough

    def signed(self, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, step and item of the passages that hold two signs of an item and enough of its words."""
        at = np.flatnonzero(self.maybe[words >> np.uint64(44)])
        low = np.searchsorted(self.signs, words[at])
        sign, place = _ranges(low, np.searchsorted(self.signs, words[at], "right") - low)
        at, item = at[sign], self.signed_items[place]
        order = np.lexsort((at, item))
        at, item = at[order], item[order]
        ends = np.cumsum(sizes)
        doc = np.searchsorted(ends, at, "right")
        width = (self.spans[item] + 4) * STEP
        two = np.flatnonzero((item[1:] == item[:-1]) & (doc[1:] == doc[:-1]) & (at[1:] - at[:-1] < width[:-1]))
        one = np.flatnonzero(self.sizes[item] == 1)
        a, b, which = np.r_[at[two], at[one]], np.r_[at[two + 1], at[one]], np.r_[two, one]
        doc, item, width = doc[which], item[which], width[which]
        begin = ends[doc] - sizes[doc]

        enough = self.held(words, np.maximum(begin, b - width + 1), np.minimum(ends[doc], a + width), item)
        a, b, doc, item, width, begin = (x[enough] for x in (a, b, doc, item, width, begin))
        # A passage begins two steps early.
        low = np.maximum(0, -(-(b - begin - width + 1) // STEP) + 2)
        high = np.minimum(-(-sizes[doc] // STEP) - 1, (a - begin) // STEP + 2)
        pair, step = _ranges(low, np.maximum(0, high - low + 1))
        return doc[pair], step, item[pair]


def _sum_lengths(rows: np.ndarray, widths: list[int]) -> dict[int, np.ndarray]:
    """Length of the sum of every so many consecutive rows, by width and start."""
    own = squares = np.einsum("ij,ij->i", rows, rows)
    products, found = np.zeros_like(own), {}
    for width in range(1, max(widths) + 1):
        if width > 1:
            # One more row in front, with its products with those behind it.
            left = len(rows) - width + 1
            products = products[:left] + np.einsum("ij,ij->i", rows[:left], rows[width - 1 :])
            squares = squares[1:] + own[:left] + 2 * products
        if width in widths:
            found[width] = np.sqrt(np.maximum(squares, 0)) + np.float32(1e-9)
    return found


def _near_passages(steps: np.ndarray, known: _Items, cosine: float, more: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, item and cosine of all passages near an item, and of those in ``more``, given by start and item.

    The last steps, as many as the longest item has, are empty, so no passage starts there.
    """
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    widest = int(known.spans[-1])
    for begin in range(0, len(steps) - widest, STARTS):
        rows = steps[begin : begin + STARTS + widest]
        count = len(rows) - widest
        lengths = _sum_lengths(rows, np.unique(known.spans).tolist())
        for low in range(0, len(known.ids), BLOCK):
            # Products with single steps, then with 2, 4, ... of them; a passage is put together from these.
            sums, spans = [known.latent[low : low + BLOCK] @ rows.T], known.spans[low : low + BLOCK]
            while 2 ** len(sums) <= spans[-1]:
                size = 2 ** (len(sums) - 1)
                sums.append(sums[-1][:, :-size] + sums[-1][:, size:])
            for span in np.unique(spans).tolist():
                first, last = np.searchsorted(spans, [span, span + 1])
                near, done, norms = np.float32(0), 0, lengths[span][:count]
                for k in range(len(sums)):
                    if span >> k & 1:
                        part = sums[k][first:last, done : done + count]
                        near, done = near + part if done else part, done + 2**k
                hits = np.flatnonzero(near >= np.float32(cosine) * norms)
                at, items = more[0] - begin, more[1] - low - first
                here = (at >= 0) & (at < count) & (items >= 0) & (items < last - first)
                items, at = np.divmod(np.union1d(hits, items[here] * count + at[here]), count)
                found.append((at + begin, items + low + first, near[items, at] / norms[at]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _search(batches: Batches, known: _Items, vectors: np.ndarray, cosine: float, copied: float, reworded: float) -> Batches:
    """(id, item, start, cosine, common) of the best passage for each document and item found in it.

    Only documents with a passage that holds enough of an item's words are split into words.
    """
    widest = int(known.spans.max())
    for batch in small_batches(batches, 50):
        texts = batch["text"].to_pylist()
        ids, plain, sizes = _both_ids(texts)
        # Documents start at a multiple of STEP words, with empty steps after each.
        steps = -(-sizes // STEP) + widest
        starts = np.cumsum(steps) - steps
        padded = np.full(int(steps.sum()) * STEP, TERMS)
        padded[_ranges(starts * STEP, sizes)[1]] = ids
        sums = _rows_at(vectors, padded[::STEP])
        for k in range(1, STEP):
            sums += _rows_at(vectors, padded[k::STEP])
        docs, places, items = known.signed(plain, sizes)
        at, items, near = _near_passages(sums, known, cosine, (starts[docs] + places, items))
        docs = np.searchsorted(starts, at, "right") - 1
        first = np.maximum(0, (at - starts[docs] - 2) * STEP)
        last = np.minimum(sizes[docs], first + (known.spans[items] + 4) * STEP)
        begins = np.cumsum(sizes) - sizes
        # A common subsequence can't be longer than the number of common words.
        held = np.flatnonzero((first < last) & known.held(plain, begins[docs] + first, begins[docs] + np.maximum(first, last), items))
        split = {doc: _plain(texts[doc].lower().split()) for doc in np.unique(docs[held]).tolist()}
        best: dict[tuple[int, int], tuple] = {}
        for doc, item, start, end, cos in zip(*(x[held].tolist() for x in (docs, items, first, last, near))):
            passage, words = split[doc][start:end], known.words[item]
            common = common_length(words, passage) / len(words)
            answered = 2 * len(known.answers[item].intersection(passage)) >= len(known.answers[item])
            if common >= copied or common >= reworded and answered:
                row = (common, cos, -start)
                best[doc, item] = max(best.get((doc, item), row), row)
        if best:
            out = [(batch["id"][d].as_py(), known.ids[i], -s, c, m) for (d, i), (m, c, s) in best.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("id", "item", "start", "cosine", "common"), r)) for r in out])


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    cosine: float = 0.5,
    copied: float = 0.75,
    reworded: float = 0.6,
    answer: int = 4,
    id_col: str = "doc_id",
    item_col: str = "item_id",
) -> DataFrame:
    """(``id_col``, ``item_col``, start, cosine, common) for each benchmark item found in a document.

    ``common`` is the share of the item's words that occur in the same order in the
    passage that starts near word ``start``. From ``copied`` on, the passage counts as a
    copy; from ``reworded`` on, it must also hold at least half of the item's ``answer``
    rarest words. A document and an item give one row, for the best passage. Letter case
    and punctuation around words don't matter. Texts that are NULL or without words
    give no row. Other columns are ignored.
    """
    binary = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = documents.select(F.col(id_col).alias("id"), binary)
    items = benchmark.select(F.col(item_col).alias("id"), binary).distinct()
    columns = _columns(texts)
    weights = _term_weights(columns, columns.count()).astype(np.float32)
    vectors = _term_vectors(columns, weights) * np.sqrt(weights)[:, None]  # so that a cosine weighs terms by idf
    vectors = np.vstack([vectors, np.zeros((1, RANK + OWN))]).astype(np.float32)  # the last row is padding

    parts = max(1, -(-items.count() // ITEMS))
    key_types = dict(texts.dtypes)["id"], dict(items.dtypes)["id"]
    schema = f"id {key_types[0]}, item {key_types[1]}, start long, cosine double, common double"
    found = documents.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).orderBy("id").collect()
        known = _Items(rows, weights, vectors, answer, copied, reworded)
        if not known.ids:
            continue

        def searched(batches: Batches, known: _Items = known) -> Batches:
            return _search(batches, known, vectors, cosine, copied, reworded)

        found = found.unionByName(texts.mapInArrow(searched, schema))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "start", "cosine", "common")
