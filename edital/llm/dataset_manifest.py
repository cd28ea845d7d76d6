"""A Merkle manifest of a data set: one root that vouches for every row.

Each row is a leaf. The rows of one source form a tree whose runs of 16 nodes are
hashed together until one is left, and the sources' roots form a tree of their own.
A leaf's proof holds the hashes beside its path, so anyone can recompute the root from
a row and its proof and see whether the row is still the one that was published.

A leaf's rank within its source, written in base 16, says where it stands. Blocks of
16**3 leaves meet in one task, which groups the digits away one after another; every
grouping hashes a run and nests its children in the parent's struct. The block roots are
the leaves of the next, 4096 times smaller, tree. On the way down each explode opens one
nesting and adds the hashes beside the opened child, so leaves get their proofs without
being joined to anything. Only whole blocks are joined, to the path above them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edital.llm.checkpoints import checkpointed

ARITY = 16
DIGITS = 3
HEX = 64  # characters of a digest
PROOF = "array<struct<before:string,after:string>>"


def record_digest(values: Sequence[str | Column]) -> Column:
    """SHA-256 of a record: its values with their UTF-8 length before them, ``-`` for NULL."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all hashes of a proof, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def _ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each node's rank in its tree, from 0, and the tree's number of nodes.

    The nodes are sorted over the whole cluster. A node's rank is its place in its
    partition plus what the tree has in the partitions before, so no task ever holds
    a whole tree.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    place = F.monotonically_increasing_id()  # partition number and row number in one
    placed = checkpointed(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)).select(
        "*", F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("row")
    )
    runs = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("row").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    shift = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("total"))
    return placed.join(shift, ["tree", "part"]).withColumn("rank", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _blocks(nodes: DataFrame, depth: int) -> DataFrame:
    """One row per block of nodes (tree, total, rank, node): its root's hash and its nested nodes.

    ``depth`` counts the trees of blocks below. A tree of one node is its own root, so
    levels above a tree's root leave the hash as it is.
    """
    digits = [f"d{k}" for k in reversed(range(DIGITS))]
    rows = nodes.select(
        "tree", "total", "node", F.expr(f"rank div {ARITY**DIGITS}").alias("block"),
        *[F.expr(f"rank div {ARITY**k} % {ARITY}").alias(f"d{k}") for k in range(DIGITS)],
    ).repartition("tree", "block")
    for k in range(DIGITS):
        run = F.array_sort(F.collect_list(F.struct(f"d{k}", "node")))
        grouped = rows.groupBy("tree", "total", "block", *digits[: DIGITS - 1 - k]).agg(
            F.transform(run, lambda child: child["node"]).alias("kids")
        )
        joined = F.sha2(F.array_join(F.transform("kids", lambda kid: kid["hash"]), ""), 256)
        hashed = F.when(F.col("total") > ARITY ** (depth * DIGITS + k), joined).otherwise(F.col("kids")[0]["hash"])
        rows = grouped.withColumn("node", F.struct(hashed.alias("hash"), "kids")).drop("kids")
    return rows


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The trees' blocks, then the blocks of their roots, and so on up to one block per tree."""
    most = nodes.agg(F.max("total")).first()[0] or 0
    levels: list[DataFrame] = []
    while not levels or ARITY ** (len(levels) * DIGITS) < most:
        levels.append(checkpointed(_blocks(nodes, len(levels))))
        nodes = levels[-1].select("tree", "total", F.col("block").alias("rank"), F.struct("node.hash").alias("node"))
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with its proof: (tree, node, proof, and the other columns of ``tops``).

    ``tops`` has one row per tree, whose ``proof`` leads from the tree's root upwards.
    """
    above = tops.withColumn("block", F.lit(0).cast("long"))
    kept = [c for c in above.columns if c not in ("proof", "block")]
    for depth in reversed(range(len(levels))):
        rows = levels[depth].join(above, ["tree", "block"])
        for k in reversed(range(DIGITS)):
            kids = F.col("node.kids")
            run = F.array_join(F.transform(kids, lambda kid: kid["hash"]), "")
            opened = rows.withColumn("run", run).select(
                *kept, "total", "proof", "block", "run", F.posexplode(kids).alias("at", "node")
            )
            beside = F.struct(
                F.substring("run", F.lit(1), F.col("at") * HEX).alias("before"),
                F.substring("run", (F.col("at") + 1) * HEX + 1, F.lit(ARITY * HEX)).alias("after"),
            )
            hashed = F.col("total") > ARITY ** (depth * DIGITS + k)
            rows = opened.select(
                *kept, "total", "node", (F.col("block") * ARITY + F.col("at")).alias("block"),
                F.when(hashed, F.concat(F.array(beside), "proof")).otherwise(F.col("proof")).alias("proof"),
            )
        above = rows.select(*kept, "block", "proof")
    return rows.select(*kept, "node", "proof")


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    source_col: str = "source",
    id_col: str = "doc_id",
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Digest and proof of every row: ``id_col``, leaf, subroot, root, proof.

    A leaf is the digest of ``fields``. Leaves stand in the order of their ids, NULL
    first and equal ids by digest, within their source; sources stand in code point
    order, NULL first. ``root`` is the same in every row. ``carry`` adds columns
    computed from ``documents``. Repeated rows are leaves of their own; other columns
    are ignored, whatever their names; an empty table has no rows and no root.
    """
    carried = dict(carry or {})
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"), record_digest(fields).alias("hash"),
        F.struct(F.lit(0).alias("_none"), *[value.alias(name) for name, value in carried.items()]).alias("carried"),
    )
    # Sorting reads its input twice; the texts should be hashed only once.
    ranked = _ranked(checkpointed(leaves), ["id", "hash"])
    rows = _climb(ranked.select("tree", "total", "rank", F.struct("hash", "id", "carried").alias("node")))
    subroots = rows[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("node.hash").alias("hash"))
    sources = _climb(
        _ranked(subroots, ["source"]).select("tree", "total", "rank", F.struct("hash", "source").alias("node"))
    )
    root = sources[-1].select("tree", F.col("node.hash").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = _descend(sources, root).select(
        F.col("node.source").alias("tree"), F.col("node.hash").alias("subroot"), "root", "proof"
    )
    return _descend(rows, tops).select(
        F.col("node.id").alias(id_col), F.col("node.hash").alias("leaf"), "subroot", "root", "proof",
        *[F.col("node.carried")[name].alias(name) for name in carried],
    )
