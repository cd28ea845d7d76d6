"""The manifest against a plain recursion over small tables."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from edital.llm.dataset_manifest import build_manifest, fold_proof, proof_digest, record_digest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
    return digest(*values)


def tree(hashes):
    """Root, and per leaf the hashes beside its path, by plain recursion."""
    beside = [[] for _ in hashes]
    held = [[k] for k in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(a, min(a + 16, len(hashes))) for a in range(0, len(hashes), 16)]
        for run in runs:
            for k in run:
                for leaf in held[k]:
                    beside[leaf] += [hashes[j] for j in run if j != k]
        held = [[leaf for k in run for leaf in held[k]] for run in runs]
        hashes = [digest(*[hashes[k] for k in run]) for run in runs]
    return hashes[0], beside


def expected(rows):
    """(doc_id, leaf, subroot, root, proof digest) of every row, sorted."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        ordered = sorted(by_source[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[source] = ordered, *tree([leaf_of(r) for r in ordered])
    root, above = tree([trees[s][1] for s in sources])
    return sorted(
        (str(row[0]), leaf_of(row), subroot, root, digest(*beside, *above[k]))
        for k, s in enumerate(sources)
        for ordered, subroot, paths in [trees[s]]
        for row, beside in zip(ordered, paths)
    )


def found(frame):
    rows = frame.select("doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("p")).collect()
    return sorted((str(r[0]), *r[1:]) for r in rows)


@pytest.mark.parametrize("size", [1, 2, 16, 17, 257, 4500])
def test_trees_of_all_heights(spark, size):
    rows = [(k * 3, "one", "pt", k, f"text {k} ção") for k in range(size)]
    rows += [(10**12 + k, f"s{k % 19}", None, None, None) for k in range(40)]
    assert found(build_manifest(spark.createDataFrame(rows, COLUMNS))) == expected(rows)


def test_odd_rows(spark):
    rows = [
        (1, None, None, None, None), (1, None, None, None, None), (2, "", "pt", 0, ""), (None, "a", "pt", 1, "x"),
        (3, "a", "pt", 1, "x"), (3, "a", "pt", 1, "y"), (4, "\U0001f600", "é", -5, "z" * 300_000), (5, "￮", "", 1, "-"),
    ]
    odd = spark.createDataFrame(rows, COLUMNS).withColumns({c: F.lit(1) for c in ("hash", "tree", "rank", "proof", "leaf", "node")})
    assert found(build_manifest(odd)) == expected(rows)


def test_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], COLUMNS)).count() == 0


def test_changed_rows_miss_the_root(spark):
    rows = [(k, f"s{k % 3}", "en", 4, f"Text {k}") for k in range(300)]
    documents = spark.createDataFrame(rows, COLUMNS)
    changed = F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text"))
    seen = record_digest(["doc_id", "source", "lang", "n_chars", changed])
    out = build_manifest(documents, carry={"seen": seen}).withColumn("folded", fold_proof("seen", "proof"))
    failed = {r[0] for r in out.where("folded <> root").select("doc_id").collect()}
    assert failed == {k for k in range(300) if k % 7 == 0}
