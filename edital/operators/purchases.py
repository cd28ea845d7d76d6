"""Comparing purchases by what they buy: split purchases and price references."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edital.functions.text import terms
from edital.operators.similar_texts import rarest_first, similar_pairs, text_id
from edital.operators.text_mining import TEXT, near_duplicate_objects

SIMILAR = 50  # percent of common terms from which two descriptions are comparable
VALUES = 100  # distinct amounts that one row of a text carries


def current_notices(staged: DataFrame) -> DataFrame:
    """Each notice once, as it was collected last.

    Rows with the same id are copies. Of several rows with one control number the last
    collected stays, on a tie the one with the greater id. Rows without one all stay.
    """
    notices = staged.dropDuplicates(["licitacao_id"])
    versions = notices.where("numero_controle_pncp is not null")
    last = versions.groupBy("numero_controle_pncp").agg(F.max(F.struct("data_coleta", "licitacao_id")).alias("last"))
    kept = versions.join(last.select(F.col("last.licitacao_id").alias("licitacao_id")), "licitacao_id", "left_semi")
    return notices.where("numero_controle_pncp is null").unionByName(kept)


def split_purchase_audit(staged: DataFrame, modality: int = 8, limit: float = 20_000) -> DataFrame:
    """Direct awards below the yearly limit that exceed it together with similar ones.

    Looks at awards of one agency and year. ``similar_count`` and ``valor_conjunto`` add up
    a notice and all notices similar to it, but not those similar only to these, so a chain
    of ever changing descriptions isn't taken for one purchase. Amounts are summed exactly.
    """
    slim = staged.select(
        "licitacao_id", "numero_controle_pncp", "data_coleta", "modalidade_id", "orgao_cnpj", "ano_publicacao", "valor_total_estimado", TEXT
    )
    value = F.col("valor_total_estimado")
    awards = (
        current_notices(slim)
        .where((F.col("modalidade_id") == modality) & F.col("orgao_cnpj").isNotNull() & F.col("ano_publicacao").isNotNull() & (value > 0) & (value <= limit))
        .select(
            "licitacao_id", "orgao_cnpj", "ano_publicacao", value.cast("decimal(38,18)").alias("value"),
            F.concat_ws("/", F.col("ano_publicacao").cast("string"), "orgao_cnpj").alias("group"), terms(TEXT).alias("terms"),
        )
        .withColumn("id", text_id("group", "terms"))
        .checkpoint()
    )
    # One text per wording: equal descriptions are compared once, with their sums.
    texts = awards.groupBy("id").agg(
        F.first("group").alias("group"), F.first("terms").alias("terms"), F.count("*").alias("rows"), F.sum("value").alias("value")
    ).checkpoint()
    prepared = rarest_first(texts.select("id", "group", "terms"), SIMILAR).checkpoint()
    together = (
        similar_pairs(prepared, prepared.join(texts.select("id", "rows", "value"), "id"), SIMILAR)
        .groupBy(F.col("left_id").alias("id"))
        .agg(F.sum("right_rows").alias("similar_count"), F.sum("right_value").alias("together"))
        .where(F.col("together") > F.lit(limit))
        .checkpoint()
    )
    return awards.join(together, "id").select(
        "licitacao_id", "orgao_cnpj", "ano_publicacao", "similar_count", F.round("together", 2).cast("double").alias("valor_conjunto")
    )


def comparable_awards(enriched: DataFrame) -> DataFrame:
    """For each open notice, what similar past purchases of its modality were awarded for.

    Every open notice has a row: comparable_count and the smallest, median and largest
    awarded amount, NULL without comparable awards. The median is exact: amounts are
    counted per open text where pairs are found, then ranked, so neither pairs nor the
    amounts of a text are ever gathered.
    """
    awarded = F.col("valor_total_homologado")
    notices = enriched.select("licitacao_id", "modalidade_id", "is_ativa", awarded, TEXT).dropDuplicates(["licitacao_id"]).where(
        F.col("is_ativa") | ((awarded > 0) & (awarded < F.lit(math.inf)))
    )
    group = F.col("modalidade_id").cast("string")
    notices = notices.withColumns({"group": group, "terms": terms(TEXT)}).withColumn("text", text_id("group", "terms")).drop(TEXT).checkpoint()
    open_notices, past = notices.where("is_ativa"), notices.where("not is_ativa")

    # A past text carries its distinct amounts, in rows of a bounded number of them.
    amounts = past.groupBy("text", F.col("valor_total_homologado").alias("value")).agg(F.count("*").alias("n")).checkpoint()
    spread = amounts.groupBy("text").agg(F.expr(f"count(*) div {VALUES} + 1").alias("chunks")).checkpoint()
    chunk = F.pmod(F.xxhash64("value"), F.col("chunks"))
    carried = amounts.join(spread, "text").groupBy("text", chunk.alias("chunk")).agg(F.collect_list(F.struct("value", "n")).alias("amounts"))

    texts = notices.select(F.col("text").alias("id"), "group", "terms").dropDuplicates(["id"])
    prepared = rarest_first(texts, SIMILAR).checkpoint()
    wanted = prepared.join(open_notices.select(F.col("text").alias("id")).distinct(), "id", "left_semi")
    offered = prepared.join(carried.select(F.col("text").alias("id"), "amounts"), "id")
    counted = (
        similar_pairs(wanted, offered, SIMILAR)
        .select(F.col("left_id").alias("text"), F.inline("right_amounts"))
        .groupBy("text", "value").agg(F.sum("n").alias("n"))
    )
    of_text = Window.partitionBy("text")
    ranked = counted.select(
        "text", "value", F.sum("n").over(of_text.orderBy("value")).alias("upto"), F.sum("n").over(of_text).alias("total")
    )
    # The middle value, or both of them, are the first that reach these ranks.
    lower = F.min(F.when(F.expr("upto >= (total + 1) div 2"), F.col("value")))
    upper = F.min(F.when(F.expr("upto >= total div 2 + 1"), F.col("value")))
    summary = ranked.groupBy("text").agg(
        F.max("total").alias("comparable_count"), F.min("value").alias("valor_minimo"),
        ((lower + upper) / 2).alias("valor_mediano"), F.max("value").alias("valor_maximo"),
    ).checkpoint()
    return open_notices.join(summary, "text", "left").select(
        "licitacao_id", F.coalesce("comparable_count", F.lit(0)).cast("bigint").alias("comparable_count"), "valor_minimo", "valor_mediano", "valor_maximo"
    )


def recurring_purchases(staged: DataFrame, least_days: int = 3) -> DataFrame:
    """What agencies buy again and again, and when the next notice for it is due.

    A purchase is a group of nearly equal notices of one agency that were published on at
    least ``least_days`` (2 or more) different days. The next one is expected after the
    median gap between these days. If that day has passed, the purchase is overdue or was
    given up.
    """
    members = near_duplicate_objects(staged).select(F.col("cluster_id").alias("group_id"), "orgao_cnpj", "licitacao_id")
    published = staged.select("licitacao_id", F.to_date("data_publicacao_pncp").alias("day")).where("day IS NOT NULL").distinct()
    days = members.join(published, "licitacao_id").select("group_id", "orgao_cnpj", "day").distinct()
    before = F.lag("day").over(Window.partitionBy("group_id", "orgao_cnpj").orderBy("day"))
    return (
        days.withColumn("gap", F.datediff("day", before))
        .groupBy("group_id", "orgao_cnpj")
        .agg(F.count("day").alias("purchase_days"), F.max("day").alias("last_purchase"), F.median("gap").alias("median_gap"))
        .where(F.col("purchase_days") >= max(2, least_days))
        .withColumn("next_expected", F.date_add("last_purchase", F.floor(F.col("median_gap") + 0.5).cast("int")))
    )
