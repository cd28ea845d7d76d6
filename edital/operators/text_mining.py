"""Description text: keyword watch, term counts and near-duplicate purchases.

Texts are folded (NFD, combining marks removed, lower case) so accents,
case and Unicode form never matter. Term statistics first deduplicate
(term, notice) pairs, a shuffle spread over both keys, and only then count
per term, so a term found in most notices is pre-aggregated before it
meets its single reducer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edital.functions.text import fold, terms
from edital.operators.similar_texts import similar_groups, text_id

TEXT = "objeto_compra"


def folded_words(spark: SparkSession, words: Iterable[str]) -> dict[str, str]:
    """Each word that isn't empty with its folded form, folded once rather than for every row."""
    words = list(dict.fromkeys(w for w in words if w))
    return dict(zip(words, spark.range(1).select(*[fold(F.lit(w)) for w in words]).first())) if words else {}


def keyword_match_notices(staged: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """(licitacao_id, keyword) for each notice whose description contains a keyword.

    Matching is a substring test on folded text; the keyword is reported as
    given. Repeated notice rows give one output row.
    """
    hits = [F.when(F.instr("text", folded) > 0, F.lit(k)) for k, folded in folded_words(staged.sparkSession, keywords).items()]
    if not hits:
        return staged.sparkSession.createDataFrame([], "licitacao_id bigint, keyword string")
    matched = staged.where(F.col(TEXT).isNotNull()).select("licitacao_id", fold(TEXT).alias("text")).select(
        "licitacao_id", F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull())).alias("keyword")
    )
    return matched.distinct()


def _notice_terms(staged: DataFrame, keys: Sequence[str], min_length: int) -> DataFrame:
    exploded = staged.select(*keys, "licitacao_id", F.explode(terms(TEXT, min_length)).alias("term"))
    return exploded.distinct()


def object_term_counts(staged: DataFrame, min_length: int = 3) -> DataFrame:
    """Per modality and term: how many distinct notices mention the term."""
    pairs = _notice_terms(staged, ["modalidade_id"], min_length)
    return pairs.groupBy("modalidade_id", "term").agg(F.count("licitacao_id").alias("notice_count"))


def top_object_terms(staged: DataFrame, k: int = 20, min_length: int = 3) -> DataFrame:
    """The ``k`` description terms found in the most notices, counted exactly.

    Exact counts cost one deduplicating shuffle of (term, notice) pairs plus
    a map-side combined count per term, and the vocabulary that reaches the
    final top-k is small, so no sketch is needed to meet an error bound.
    """
    pairs = _notice_terms(staged, [], min_length)
    counts = pairs.groupBy("term").agg(F.count("licitacao_id").alias("notice_count"))
    return counts.orderBy(F.col("notice_count").desc(), F.col("term").asc()).limit(k)


def near_duplicate_objects(
    staged: DataFrame,
    threshold: float = 0.8,
    min_length: int = 3,
) -> DataFrame:
    """Notices of one agency whose descriptions are nearly the same.

    Similarity is the Jaccard index of the folded description terms: common terms over
    all terms. Identical texts of an agency collapse to one text first. Every two texts of
    an agency whose similarity reaches ``threshold`` end in one cluster. Output: one row
    per notice in a cluster of two or more notices, with orgao_cnpj, cluster_id,
    cluster_size (notices) and the similarity of its text to the cluster's first text.
    """
    notices = staged.where(F.col("orgao_cnpj").isNotNull() & F.col(TEXT).isNotNull()).select(
        "orgao_cnpj", "licitacao_id", F.array_sort(terms(TEXT, min_length)).alias("terms")
    ).where(F.size("terms") > 0).withColumn("id", text_id("orgao_cnpj", "terms")).checkpoint()
    texts = notices.select("id", F.col("orgao_cnpj").alias("group"), "terms").dropDuplicates(["id"]).checkpoint()
    groups = similar_groups(texts, round(100 * threshold, 6))
    members = notices.drop("terms").join(groups, "id")
    sizes = members.groupBy("label").agg(F.count_distinct("licitacao_id").alias("cluster_size")).where("cluster_size >= 2").checkpoint()
    # Compared once per text; a cluster's first text equals itself.
    heads = texts.select(F.col("id").alias("label"), F.col("terms").alias("first"))
    similarity = F.size(F.array_intersect("terms", "first")) / F.size(F.array_union("terms", "first"))
    others = groups.where("id <> label").join(texts, "id").join(heads, "label").select("id", F.round(similarity, 4).alias("similarity"))
    return members.join(sizes, "label").join(others, "id", "left").select(
        "orgao_cnpj", "licitacao_id", F.col("label").alias("cluster_id"), "cluster_size", F.coalesce("similarity", F.lit(1.0)).alias("similarity")
    ).distinct()
