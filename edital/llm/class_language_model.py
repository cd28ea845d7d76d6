"""A class-based bigram language model of Brown type, trained and applied by Spark.

The probability of a word is that of its class after the previous word's class, times
that of the word in its class. Exchange clustering finds the classes: in each pass over
the corpus, words move to the class that makes their neighbours' classes likeliest.

The vocabulary of a large corpus has no bound, so clustering has two steps. First the most
frequent words exchange classes, with all others standing in by their endings; that takes
many passes, but a model of fixed size. Then every other word gets a class of its own choice:
one aggregation gathers the classes before and after each word, and the word moves to the
class that makes these likeliest. Classes and counts of rare words stay in a table that is
joined with the documents. Only words that training never saw keep the class of their ending.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edital.llm.checkpoints import checkpointed
from edital.llm.words import WordHashes, lists, slices, small_batches

CLASSES = 32
FREQUENT = 3000
ENDINGS = 1000
#: Words whose counts and classes every task holds; rarer ones are joined.
KNOWN = 150_000
PASSES = 8
BLOCKS = 16

Batches = Iterator[pa.RecordBatch]


def _ending(word: bytes) -> int:
    """The bucket of a word's last three bytes."""
    return xxhash.xxh3_64_intdigest(word[-3:]) % ENDINGS


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over training texts, with words as 64-bit hashes."""

    def counted(batches: Batches) -> Batches:
        hashes, endings = WordHashes(), {}
        for batch in small_batches(batches, 4000):
            words = b" ".join(batch["text"].to_pylist()).lower().split()
            found, first, n = np.unique(hashes.of(words), return_index=True, return_counts=True)
            tails = [words[k][-3:] for k in first.tolist()]
            for tail in set(tails) - endings.keys():
                endings[tail] = _ending(tail)
            ending = np.fromiter(map(endings.__getitem__, tails), np.int32, len(tails))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ending), pa.array(n)], ["word", "ending", "n"])

    rows = texts.where("NOT held_out").select("text").mapInArrow(counted, "word long, ending int, n long")
    return rows.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")).checkpoint()


def most_frequent(words: DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` most frequent rows of ``words``, ties by the lowest hash.

    A histogram of counts, whose size has a bound, says how frequent a word must be. So
    only about as many rows are sorted and sent as are wanted, from however many partitions.
    """
    # Up to 255 each count has a step of its own; above, steps widen by a 64th of a doubling.
    step = F.when(F.col("n") < 256, F.col("n")).otherwise(F.floor(F.log2("n") * 64) - 256).cast("long")
    above = 0
    for row in sorted(words.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        if above + row["words"] >= most:
            chosen = step > row["step"]
            # Words of one count go by their hash, which is spread evenly.
            share = 1.0 if row["step"] >= 256 else min(1.0, (1.1 * (most - above) + 1000) / row["words"])
            low = F.col("word") <= int(-(2**63) + share * (2**64 - 2**11))
            words = words.where(chosen | ((step == row["step"]) & low))
            break
        above += row["words"]
    return words.orderBy(F.col("n").desc(), "word").limit(most).toPandas()


def _encoded(texts: DataFrame, known: np.ndarray) -> DataFrame:
    """Each document as a series of places in ``known``, with the hashes of its other words.

    Those have the place of their ending, after all of ``known``.
    """
    order = np.argsort(known)
    ordered = known[order]

    def rows(batches: Batches) -> Batches:
        hashes, endings = WordHashes(), {}
        for batch in small_batches(batches):
            series, rare = [], []
            for text in batch["text"].to_pylist():
                words = text.lower().split()
                own = hashes.of(words)
                at = np.minimum(np.searchsorted(ordered, own), max(len(known) - 1, 0))
                found = ordered[at] == own if len(known) else np.zeros(len(own), bool)
                places = order[at] if len(known) else np.zeros(len(own), np.int64)
                others = np.flatnonzero(~found)
                for k in others.tolist():
                    tail = words[k][-3:]
                    if tail not in endings:
                        endings[tail] = len(known) + _ending(tail)
                    places[k] = endings[tail]
                series.append(places.astype(np.uint32).tobytes())
                rare.append(own[others].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["held_out"], pa.array(series, pa.binary()), lists(rare, pa.int64())], ["id", "held_out", "places", "rare"]
            )

    return texts.mapInArrow(rows, "id long, held_out boolean, places binary, rare array<long>")


def _neighbours(encoded: DataFrame, types: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each type follows and precedes each class, summed over training documents.

    The sums have a fixed size. Tasks add up their documents, and each block of types
    is summed by a task of its own.
    """
    end, width = len(classes) - 1, len(classes) * 2 * CLASSES

    def counted(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in small_batches(batches):
            parts = [types[np.frombuffer(p, np.uint32)] for p in batch["places"].to_pylist()]
            edge = np.array([end], np.uint16)
            series = np.concatenate([edge, *(x for p in parts for x in (p, edge))]).astype(np.int64)
            own = classes[series]
            total += np.bincount(series[1:] * 2 * CLASSES + own[:-1], minlength=width)
            total += np.bincount(series[:-1] * 2 * CLASSES + CLASSES + own[1:], minlength=width)
        blocks = [b.astype(np.int64).tobytes() for b in np.array_split(total, BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(blocks, pa.binary())], ["block", "sums"])

    def summed(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(b, np.int64) for b in group["sums"])
        return pd.DataFrame({"block": group["block"].iloc[:1], "sums": [total.tobytes()]})

    schema = "block int, sums binary"
    rows = encoded.where("NOT held_out").select("places").mapInArrow(counted, schema).groupBy("block").applyInPandas(summed, schema)
    blocks = {r["block"]: np.frombuffer(bytes(r["sums"]), np.int64) for r in rows.collect()}
    if not blocks:
        return np.zeros((len(classes), 2, CLASSES))
    return np.concatenate([blocks[k] for k in range(BLOCKS)]).reshape(len(classes), 2, CLASSES).astype(float)


def _transitions(around: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Counts of class after class (row: the earlier one)."""
    after = np.zeros((CLASSES, CLASSES))
    np.add.at(after, classes, around[:, 1])
    return after


def _likelihoods(around: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of the probability of a class after a class, and of the classes' sizes."""
    smooth = _transitions(around, classes) + 0.1
    return np.log(smooth / smooth.sum(axis=1, keepdims=True)), np.log(smooth.sum(axis=0))


def _exchanged(around: np.ndarray, classes: np.ndarray, turn: int) -> np.ndarray:
    """Half of the types in their best class, given the classes of all others. The end stays alone."""
    follow, size = _likelihoods(around, classes)
    n = around[:, 0].sum(axis=1)
    # P(class | before) * P(after | class) / size of the class, for each type and class
    gain = around[:, 0] @ follow + around[:, 1] @ follow.T - n[:, None] * size
    best = gain[:, : CLASSES - 1].argmax(axis=1)
    moves = (np.arange(len(classes)) % 2 == turn % 2) & (n > 0)
    moves[-1] = False
    return np.where(moves, best, classes)


def _own_classes(encoded: DataFrame, known: np.ndarray, place_classes: np.ndarray, follow: np.ndarray, size: np.ndarray) -> DataFrame:
    """(word, class) for every training word that isn't among the frequent ones.

    The classes before and after a word are one number, so a word has at most
    CLASSES**2 counts, however often it occurs.
    """
    pairs = CLASSES * CLASSES

    def counted(batches: Batches) -> Batches:
        edge = np.array([CLASSES - 1])
        for batch in small_batches(batches, 4000):
            places = [np.frombuffer(p, np.uint32) for p in batch["places"].to_pylist()]
            chain = np.concatenate([edge, *(x for p in places for x in (place_classes[p], edge))])
            series = np.concatenate([x for p in places for x in (p, edge * 0)])  # an end counts as a frequent word
            words = np.zeros(len(series), np.int64)
            held = series < len(known)
            words[held] = known.view(np.int64)[series[held]]
            words[~held] = np.concatenate(list(slices(batch["rare"])))
            at = np.flatnonzero(series >= FREQUENT)
            found, word = np.unique(words[at], return_inverse=True)
            code, n = np.unique(word * pairs + chain[at] * CLASSES + chain[at + 2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[code // pairs]), pa.array((code % pairs).astype(np.int32)), pa.array(n)], ["word", "pair", "n"])

    gains = (follow[:, None, :] + follow.T[None, :, :] - size).reshape(pairs, CLASSES)[:, : CLASSES - 1]

    def chosen(batches: Batches) -> Batches:
        for batch in small_batches(batches):
            if not batch.num_rows:
                continue
            counts = list(slices(batch["counts"]))
            flat = np.concatenate(counts)
            starts = np.cumsum([0] + [len(c) for c in counts[:-1]])
            best = np.add.reduceat(gains[flat % pairs] * (flat // pairs)[:, None], starts).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(best.astype(np.int32))], ["word", "class"])

    return (
        encoded.where("NOT held_out")
        .select("places", "rare")
        .mapInArrow(counted, "word long, pair int, n long")
        .groupBy("word", "pair")
        .agg(F.sum("n").alias("n"))
        .groupBy("word")
        .agg(F.collect_list(F.col("n") * pairs + F.col("pair")).alias("counts"))
        .mapInArrow(chosen, "word long, class int")
    )


def score_texts(documents: DataFrame, folds: int = 7, held_out_fold: int = 2, id_col: str = "doc_id") -> DataFrame:
    """log10 probability of each whole text under the class model, and under single words.

    Learns from documents whose crc32(id as text) mod ``folds`` isn't ``held_out_fold``.
    Tokens are the words, A-Z in lower case, and one end. Returns ``id_col``, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (add-one
    estimate of single tokens) and score. NULL texts count as empty, which leaves the
    end. Unseen words count as one more word of the class of their ending. Ids are unique integers;
    rows without one are left out. Other columns are ignored.
    """
    fold = F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        (fold == held_out_fold).alias("held_out"),
    )
    counts = _word_counts(texts)
    ends = texts.where("NOT held_out").count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, vocabulary = total + ends, distinct + (ends > 0)
    top = most_frequent(counts, KNOWN)
    known = top["word"].to_numpy(np.int64).view(np.uint64)
    types = FREQUENT + ENDINGS + 1
    # Type of each place: the frequent words, the endings of other known words, then all endings.
    place_types = np.r_[np.arange(len(known)), FREQUENT + np.arange(ENDINGS)].astype(np.uint16)
    place_types[FREQUENT : len(known)] = FREQUENT + top["ending"].to_numpy(np.int64)[FREQUENT:]

    encoded = checkpointed(_encoded(texts, known))
    classes = np.r_[np.arange(types - 1) % (CLASSES - 1), CLASSES - 1]
    for turn in range(PASSES):
        classes = _exchanged(_neighbours(encoded, place_types, classes), classes, turn)
    follow, size = _likelihoods(_neighbours(encoded, place_types, classes), classes)
    place_classes = classes[place_types]
    own = _own_classes(encoded, known, place_classes, follow, size)
    words = checkpointed(counts.select("word", "n").join(own, "word", "left"))

    first = most_frequent(words, KNOWN)  # the known words, in the same order
    place_classes[FREQUENT : len(known)] = first["class"].to_numpy()[FREQUENT:]
    known_logs = np.log10(first["n"].to_numpy(float) + 1)
    totals = np.ones(CLASSES)  # one more for words that training never saw
    np.add.at(totals, place_classes[: len(known)][:FREQUENT], first["n"].to_numpy(float)[:FREQUENT] + 1)
    for row in words.where("class IS NOT NULL").groupBy("class").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        totals[row["class"]] += row["n"]
    emit = -np.log10(totals)  # a word's count is added below
    emit[-1] = 0  # the end is alone in its class
    base = float(np.log10(tokens + vocabulary + 1))
    end_base = float(np.log10(ends + 1))

    rare = (
        encoded.select("id", F.posexplode("rare").alias("at", "word"))
        .join(words, "word")
        .groupBy("id")
        .agg(F.collect_list(F.col("at").cast("long") * CLASSES + F.col("class")).alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"))
    )

    def chained(batches: Batches) -> Batches:
        for batch in small_batches(batches):
            chains, seen, sums = [], [], []
            for raw, found in zip(batch["places"].to_pylist(), slices(batch["found"])):
                places = np.frombuffer(raw, np.uint32)
                chain, held = place_classes[places], places < len(known)
                chain[np.flatnonzero(~held)[found // CLASSES]] = found % CLASSES
                chains.append(chain.astype(np.uint8).tobytes())
                seen.append(int(held.sum()) + len(found))
                sums.append(float(known_logs[places[held]].sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["held_out"], pa.array(chains, pa.binary()), pa.array(seen, pa.int64()), pa.array(sums, pa.float64()), batch["rare_sum"]],
                ["id", "held_out", "chain", "seen", "known_sum", "rare_sum"],
            )

    chains = checkpointed(
        encoded.select("id", "held_out", "places")
        .join(rare, "id", "left")
        .mapInArrow(chained, "id long, held_out boolean, chain binary, seen long, known_sum double, rare_sum double")
    )

    def ended(raw: bytes) -> np.ndarray:
        return np.r_[CLASSES - 1, np.frombuffer(raw, np.uint8), CLASSES - 1].astype(np.int64)

    def followed(batches: Batches) -> Batches:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in small_batches(batches):
            for chain in map(ended, batch["chain"].to_pylist()):
                total += np.bincount(chain[:-1] * CLASSES + chain[1:], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])

    after = np.full(CLASSES * CLASSES, 0.5)
    for row in chains.where("NOT held_out").select("chain").mapInArrow(followed, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        after[row["pair"]] += row["n"]
    after = after.reshape(CLASSES, CLASSES)
    after = np.log10(after / after.sum(axis=1, keepdims=True))

    def scored(batches: Batches) -> Batches:
        for batch in small_batches(batches):
            found = list(map(ended, batch["chain"].to_pylist()))
            n = pa.array([len(c) - 1 for c in found], pa.int64())
            model = pa.array([float(after[c[:-1], c[1:]].sum() + emit[c[1:]].sum()) for c in found], pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["held_out"], n, model, batch["seen"], batch["known_sum"], batch["rare_sum"]],
                ["id", "held_out", "n", "model", "seen", "known_sum", "rare_sum"],
            )

    schema = "id long, held_out boolean, n long, model double, seen long, known_sum double, rare_sum double"
    logs = F.col("known_sum") + F.coalesce("rare_sum", F.lit(0.0))
    return chains.mapInArrow(scored, schema).select(
        F.col("id").alias(id_col), "held_out", F.col("n").alias("n_tokens"),
        (F.col("seen") + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (logs + end_base - F.col("n") * base).alias("base_score"),
        (F.col("model") + logs).alias("score"),
    )
