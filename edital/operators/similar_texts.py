"""Joining texts that have most of their terms in common, exactly.

Similarity is the Jaccard index of two term sets: common terms over all terms. Two texts
that reach a threshold must share one of their rarest terms, so the texts meet on those
(a prefix of each text's terms, rarest first) and are compared there. Each pair comes out
once, at its rarest common term.

A term that many texts have among their rarest would put them all into one task. Such
texts are dealt into tiles: every tile compares a bounded number of texts with as many
others, and all tiles together compare everything. Nothing is left out and no pair is
stored; whoever asks for pairs aggregates them in the tasks that find them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edital.operators.components import connected_components

TILE = 2_000  # texts on each side of a tile


def text_id(group: Column | str, terms: Column | str) -> Column:
    """The same 64-bit number for equal term sets of a group."""
    return F.xxhash64(group, F.array_join(F.array_sort(terms), " "))


def rarest_first(texts: DataFrame, percent: float, alone: bool = True) -> DataFrame:
    """Texts prepared for :func:`similar_pairs`: one row per text and term to meet on.

    ``texts`` has the columns id (unique), group and terms (distinct, not NULL). Texts of
    different groups are never compared; those without terms or a group drop out. Terms
    become numbers, one for each term of a group, which take less room than words. A text
    meets only itself on a term that no other text has; without ``alone`` these rows are
    left out.
    """
    rows = texts.where(F.col("group").isNotNull()).select("id", "group", F.explode("terms").alias("term"))
    # Written down first: Spark can't split a hot term of a side that it has just aggregated,
    # and the numbers have to stay the same.
    counts = rows.groupBy("group", "term").agg(F.count("*").alias("n")).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    ordered = rows.join(counts, ["group", "term"]).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("n", "number"))).alias("ranked")
    )
    size = F.size("ranked")
    # At least this many terms of a text are in any text as similar to it.
    common = F.ceil(size * percent / 100 - 1e-9).cast("int")
    meeting = F.slice("ranked", F.lit(1), size - common + 1)
    met = ordered.select("id", F.col("ranked.number").alias("terms"), F.posexplode(meeting).alias("place", "met"))
    return met.where(F.lit(alone) | (F.col("met.n") > 1)).select(
        "id", "terms", "place", F.col("met.number").alias("term"), F.expr(f"met.n div {TILE} + 1").cast("int").alias("tiles")
    )


def _side(texts: DataFrame, name: str, own: str, other: str) -> DataFrame:
    """The rows of one side, each repeated for every tile that it meets the other side in."""
    kept = [c for c in texts.columns if c not in ("term", "tiles")]
    return texts.select(
        "term", F.pmod(F.xxhash64("id", F.lit(7)), F.col("tiles")).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias(other), *[F.col(c).alias(f"{name}_{c}") for c in kept],
    )


def similar_pairs(left: DataFrame, right: DataFrame, percent: float, unless: Column | None = None) -> DataFrame:
    """Pairs of texts whose similarity is ``percent`` or more, each once.

    Both sides come from one result of :func:`rarest_first`, maybe with further columns.
    All columns return with ``left_`` and ``right_`` before their names; a text on both
    sides is similar to itself. Pairs for which ``unless`` holds are skipped before the
    comparison.
    """
    met = _side(left, "left", "row", "column").join(_side(right, "right", "column", "row"), ["term", "row", "column"])
    a, b = F.size("left_terms"), F.size("right_terms")
    # Terms before the meeting place aren't in common, so this many can be at most.
    most = F.least(a - F.col("left_place"), b - F.col("right_place"))
    if unless is not None:
        met = met.where(~unless)
    enough = percent * (a + b)
    before = F.arrays_overlap(F.slice("left_terms", F.lit(1), F.col("left_place")), F.slice("right_terms", F.lit(1), F.col("right_place")))
    return met.where(
        (most * (100 + percent) >= enough)
        & (F.size(F.array_intersect("left_terms", "right_terms")) * (100 + percent) >= enough)
        & ~before
    ).drop("term", "row", "column", "left_place", "right_place")


def similar_groups(texts: DataFrame, percent: float) -> DataFrame:
    """(id, label): texts linked by similar pairs have one label, the smallest id among them.

    Every group looks for its smallest similar neighbour outside, and groups that find one
    merge. That at least halves the groups with neighbours, so a few passes settle all.
    A group that finds none is complete, so later passes leave its texts out. A pass keeps
    one link per group, however many similar pairs there are.
    """
    searching = rarest_first(texts, percent, alone=False).withColumn("label", F.col("id")).checkpoint()
    labels = texts.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        links = (
            similar_pairs(searching, searching, percent, F.col("left_label") == F.col("right_label"))
            .groupBy(F.col("left_label").alias("a")).agg(F.min("right_label").alias("b")).checkpoint()
        )
        if links.isEmpty():
            return labels
        merged = connected_components(links.select(F.col("a").alias("node")), links).withColumnRenamed("node", "label").checkpoint()
        labels = labels.join(merged, "label", "left").select("id", F.coalesce("component", "label").alias("label")).checkpoint()
        searching = searching.join(merged, "label").drop("label").withColumnRenamed("component", "label").checkpoint()
