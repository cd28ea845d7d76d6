"""Analytical reports over staged or enriched notices.

Every report is a declarative aggregation that Catalyst combines map-side
before its one shuffle. Amounts are summed as decimals and rounded
half-up; percentages are computed from exact counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edital.functions.dates import hours_between
from edital.functions.numbers import add_sums, as_double, largest_first, less_money, ratio, round_half_up, share, sum_money
from edital.operators.models import as_of_column

AMOUNT = "valor_total_estimado"


def _total_value() -> Column:
    return round_half_up(sum_money(AMOUNT), 2).alias("valor_total")


def _rows() -> Column:
    return F.count(F.lit(1)).alias("total_licitacoes")


def monthly_publication_trend(staged: DataFrame) -> DataFrame:
    """Notices and estimated value per state and publication month."""
    return staged.groupBy("uf", "ano_publicacao", "mes_publicacao").agg(_rows(), _total_value())


def value_band_by_region(enriched: DataFrame) -> DataFrame:
    """Notices and estimated value per region and value band."""
    return enriched.groupBy("regiao", "faixa_valor").agg(_rows(), _total_value())


def award_ratio_by_modality(staged: DataFrame) -> DataFrame:
    """Among awarded notices, awarded against estimated amounts per modality."""
    awarded = staged.where(F.col("valor_total_homologado") > 0)
    agg = awarded.groupBy("modalidade_id", "modalidade_nome").agg(
        F.count(F.lit(1)).alias("awarded_count"),
        sum_money(AMOUNT).alias("_est"),
        sum_money("valor_total_homologado").alias("_hom"),
    )
    return agg.select(
        "modalidade_id",
        "modalidade_nome",
        "awarded_count",
        round_half_up(F.col("_est"), 2).alias("valor_estimado_total"),
        round_half_up(F.col("_hom"), 2).alias("valor_homologado_total"),
        F.when(as_double(F.col("_est")) > 0, ratio(F.col("_hom"), F.col("_est"), 4)).alias("award_ratio"),
    )


def srp_share_by_state(staged: DataFrame) -> DataFrame:
    """Share of price-registration notices per state."""
    agg = staged.groupBy("uf").agg(_rows(), F.count_if(F.col("is_srp")).alias("total_srp"))
    return agg.select("uf", "total_licitacoes", "total_srp", share(F.col("total_srp"), F.col("total_licitacoes"), 1).alias("pct_srp"))


def deadline_calendar(enriched: DataFrame, as_of: dt.date | str | Column | None = None, days: int = 30) -> DataFrame:
    """Per closing day over the next ``days`` days: active notices and value."""
    today = as_of_column(as_of)
    day = F.to_date("data_encerramento")
    window = F.col("is_ativa") & (day >= today) & (day <= F.date_add(today, days - 1))
    return enriched.where(window).groupBy(day.alias("deadline_date")).agg(_rows(), _total_value())


def top_agencies_by_value_per_state(staged: DataFrame, k: int = 10, salt: int = 32) -> DataFrame:
    """The ``k`` agencies with the largest estimated value in each state.

    Ranked by exact total value, ties by tax id. The ranking runs in two
    steps so a state with most agencies is not ranked in one task: each
    state's agencies are split over ``salt`` hash buckets, each bucket keeps
    its top ``k``, and the final rank runs over at most ``salt * k`` rows
    per state.
    """
    per_agency = (
        staged.where(F.col("uf").isNotNull() & F.col("orgao_cnpj").isNotNull())
        .groupBy("uf", "orgao_cnpj")
        .agg(sum_money(AMOUNT).alias("_sum"), _rows())
    )
    order = [*largest_first(F.col("_sum")), F.col("orgao_cnpj").asc()]
    bucket = F.pmod(F.hash("orgao_cnpj"), F.lit(salt))
    local = per_agency.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("uf", "_b").orderBy(*order))
    )
    survivors = local.where(F.col("_r") <= k)
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("uf").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "uf", F.col("rank").cast("int").alias("rank"), "orgao_cnpj", round_half_up(F.col("_sum"), 2).alias("valor_total"), "total_licitacoes"
    )


def dispute_mode_by_modality(staged: DataFrame) -> DataFrame:
    """Notices per modality and dispute mode."""
    return staged.groupBy("modalidade_id", "modo_disputa_nome").agg(_rows())


def legal_basis_distribution(staged: DataFrame) -> DataFrame:
    """Notices and estimated value per legal basis cited."""
    return staged.groupBy("amparo_legal_nome").agg(_rows(), _total_value())


def municipality_rollup(staged: DataFrame) -> DataFrame:
    """Per municipality, with state subtotals and a grand total.

    One ``rollup`` over (uf, municipio); the grouping id tells a subtotal's
    NULL from a NULL municipality. It copies its input once per level, so notices
    are added up per municipality and agency first.
    """
    fine = staged.groupBy("uf", "municipio", "orgao_cnpj").agg(_rows(), sum_money(AMOUNT).alias("_sum"))
    agg = fine.rollup("uf", "municipio").agg(
        F.coalesce(F.sum("total_licitacoes"), F.lit(0)).alias("total_licitacoes"),
        F.count_distinct("orgao_cnpj").alias("total_orgaos"),
        add_sums("_sum").alias("_sum"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "municipio").when(F.col("_g") == 1, "uf").otherwise("all")
    return agg.select(
        level.alias("level"), "uf", "municipio", "total_licitacoes", "total_orgaos", round_half_up(F.col("_sum"), 2).alias("valor_total")
    )


def _lagged(staged: DataFrame) -> DataFrame:
    both = F.col("data_publicacao_pncp").isNotNull() & F.col("data_coleta").isNotNull()
    return staged.where(both).select("uf", hours_between("data_publicacao_pncp", "data_coleta").alias("lag"))


def collection_lag_by_state(staged: DataFrame) -> DataFrame:
    """Per state: rows, mean and largest hours from publication to collection."""
    return _lagged(staged).groupBy("uf").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("lag").alias("mean_lag_hours"), F.max("lag").alias("max_lag_hours")
    )


def agency_activity_span(staged: DataFrame) -> DataFrame:
    """Per agency tax id: volume, publication span, active months, states.

    Notices are first added up per agency, month and state, the grain that the
    distinct counts need.
    """
    months = ["ano_publicacao", "mes_publicacao"]
    return (
        staged.where(F.col("orgao_cnpj").isNotNull())
        .groupBy("orgao_cnpj", "uf", *months)
        .agg(_rows(), F.min("data_publicacao_pncp").alias("_first"), F.max("data_publicacao_pncp").alias("_last"))
        .groupBy("orgao_cnpj")
        .agg(
            F.sum("total_licitacoes").alias("total_licitacoes"),
            F.min("_first").alias("first_publication"),
            F.max("_last").alias("last_publication"),
            F.count_distinct(*months).alias("active_months"),
            F.count_distinct("uf").alias("state_count"),
        )
    )


def high_value_active_watchlist(enriched: DataFrame) -> DataFrame:
    """Open high-value notices, soonest deadline first."""
    return (
        enriched.where(F.col("is_ativa") & F.col("is_alto_valor"))
        .select("licitacao_id", "uf", "orgao_razao_social", "modalidade_nome", AMOUNT, "data_encerramento", "dias_para_encerramento")
        .orderBy(F.col("data_encerramento").asc_nulls_last(), F.col("licitacao_id").asc_nulls_last())
    )


def agency_name_variants(enriched: DataFrame) -> DataFrame:
    """Tax ids that split into several agency-mart rows.

    First reduces to the mart grain (one row per distinct agency, place and
    code combination), then counts per tax id over those few rows.
    """
    grain = ["orgao_cnpj", "orgao_razao_social", "orgao_esfera", "orgao_poder", "uf", "municipio", "regiao"]
    combos = enriched.where(F.col("orgao_cnpj").isNotNull()).select(*grain).distinct()
    return (
        combos.groupBy("orgao_cnpj")
        .agg(
            F.count(F.lit(1)).alias("group_count"),
            F.count_distinct("orgao_razao_social").alias("name_count"),
            F.count_distinct("municipio").alias("municipality_count"),
        )
        .where(F.col("group_count") > 1)
    )


def state_name_variants(staged: DataFrame) -> DataFrame:
    """State codes carried with more than one state name (NULL is a name)."""
    names = F.count_distinct("uf_nome") + F.max(F.col("uf_nome").isNull().cast("int"))
    return (
        staged.groupBy("uf")
        .agg(names.cast("bigint").alias("name_count"), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("name_count") > 1)
    )


def preview(stored: DataFrame, n: int = 5) -> DataFrame:
    """A few stored rows for a quick look after a load (no order)."""
    return stored.select("id", "uf", "orgao_razao_social", "modalidade_nome", AMOUNT, "data_encerramento").limit(n)


def award_savings_by_state(staged: DataFrame) -> DataFrame:
    """Per state, among awarded notices: estimate, award and the saving.

    savings = estimated total - awarded total (exact, half-up to 2 places);
    pct_savings = 100 x savings / estimated total, half-up to 2 places,
    NULL when the estimated total is 0 or less.
    """
    awarded = staged.where(F.col("valor_total_homologado") > 0)
    agg = awarded.groupBy("uf").agg(
        F.count(F.lit(1)).alias("awarded_count"),
        sum_money(AMOUNT).alias("_est"),
        sum_money("valor_total_homologado").alias("_hom"),
    )
    saving = less_money(F.col("_est"), F.col("_hom"))
    pct = F.when(as_double(F.col("_est")) > 0, ratio(saving, F.col("_est"), 2, percent=True))
    return agg.select(
        "uf",
        "awarded_count",
        round_half_up(F.col("_est"), 2).alias("valor_estimado_total"),
        round_half_up(F.col("_hom"), 2).alias("valor_homologado_total"),
        round_half_up(saving, 2).alias("savings"),
        pct.alias("pct_savings"),
    )


def agency_entity_summary(staged: DataFrame, groups: DataFrame) -> DataFrame:
    """Notices and value per agency entity (tax ids linked by shared names).

    ``groups`` maps orgao_cnpj to group_id (see ``agency_entity_groups``);
    it has one row per tax id, far fewer than notices, and joins on the tax
    id. A tax id without any name is an entity of its own. Output: group_id,
    tax_ids, total_licitacoes, valor_total, state_count.
    """
    linked = (
        staged.where(F.col("orgao_cnpj").isNotNull())
        .join(groups.select("orgao_cnpj", "group_id"), "orgao_cnpj", "left")
        .withColumn("group_id", F.coalesce("group_id", "orgao_cnpj"))
    )
    return linked.groupBy("group_id").agg(
        F.count_distinct("orgao_cnpj").alias("tax_ids"),
        _rows(),
        _total_value(),
        F.count_distinct("uf").alias("state_count"),
    )

# Reference SQL (DuckDB) of the reports, over tables named staged and enriched that
# hold the two views; reference day 2025-06-30. DuckDB divides decimals in floating
# point, so half-up rounding goes through integers.
def sql_round_sum(expr: str, scale: int = 2) -> str:
    """Half-up rounded sum of a double column, as a DOUBLE."""
    return f"(round(sum(({expr})::decimal(38,10)), {scale}))::double"


def sql_share(part: str, whole: str, scale: int) -> str:
    """Half-up ``100 * part / whole`` to ``scale`` places; NULL for 0 wholes."""
    f = 10 ** scale
    return f"(case when {whole} = 0 then null else ((2 * ({part})::hugeint * {100 * f} + ({whole})) // (2 * ({whole})))::double / {f} end)"


def _sql_ratio4(num: str, den: str) -> str:
    n = f"(sum(({num})::decimal(38,4)) * 10000)::hugeint"
    d = f"(sum(({den})::decimal(38,4)) * 10000)::hugeint"
    return f"(case when {d} > 0 then ((2 * {n} * 10000 + {d}) // (2 * {d}))::double / 10000 end)"


MONTHLY_PUBLICATION_TREND_SQL = f"""
select uf, ano_publicacao, mes_publicacao, count(*) as total_licitacoes,
    {sql_round_sum('valor_total_estimado')} as valor_total
from staged group by uf, ano_publicacao, mes_publicacao
"""

VALUE_BAND_BY_REGION_SQL = f"""
select regiao, faixa_valor, count(*) as total_licitacoes,
    {sql_round_sum('valor_total_estimado')} as valor_total
from enriched group by regiao, faixa_valor
"""

AWARD_RATIO_BY_MODALITY_SQL = f"""
select modalidade_id, modalidade_nome, count(*) as awarded_count,
    {sql_round_sum('valor_total_estimado')} as valor_estimado_total,
    {sql_round_sum('valor_total_homologado')} as valor_homologado_total,
    {_sql_ratio4('valor_total_homologado', 'valor_total_estimado')} as award_ratio
from staged where valor_total_homologado > 0
group by modalidade_id, modalidade_nome
"""

SRP_SHARE_BY_STATE_SQL = f"""
select uf, count(*) as total_licitacoes, count(*) filter (where is_srp) as total_srp,
    {sql_share('count(*) filter (where is_srp)', 'count(*)', 1)} as pct_srp
from staged group by uf
"""

DEADLINE_CALENDAR_SQL = f"""
select data_encerramento::date as deadline_date, count(*) as total_licitacoes,
    {sql_round_sum('valor_total_estimado')} as valor_total
from enriched
where is_ativa and data_encerramento::date between date '2025-06-30' and date '2025-06-30' + interval 29 day
group by 1
"""

TOP_AGENCIES_BY_VALUE_PER_STATE_SQL = """
with a as (
    select uf, orgao_cnpj, sum(valor_total_estimado::decimal(38,10)) as v, count(*) as total_licitacoes
    from staged where uf is not null and orgao_cnpj is not null group by uf, orgao_cnpj),
r as (select *, row_number() over (partition by uf order by v desc, orgao_cnpj asc) as rank from a)
select uf, rank::int as rank, orgao_cnpj, round(v, 2)::double as valor_total, total_licitacoes
from r where rank <= 10
"""

DISPUTE_MODE_BY_MODALITY_SQL = """
select modalidade_id, modo_disputa_nome, count(*) as total_licitacoes
from staged group by modalidade_id, modo_disputa_nome
"""

LEGAL_BASIS_DISTRIBUTION_SQL = f"""
select amparo_legal_nome, count(*) as total_licitacoes,
    {sql_round_sum('valor_total_estimado')} as valor_total
from staged group by amparo_legal_nome
"""

MUNICIPALITY_ROLLUP_SQL = f"""
select 'municipio' as level, uf, municipio, count(*) as total_licitacoes,
    count(distinct orgao_cnpj) as total_orgaos, {sql_round_sum('valor_total_estimado')} as valor_total
from staged group by uf, municipio
union all
select 'uf', uf, null, count(*), count(distinct orgao_cnpj), {sql_round_sum('valor_total_estimado')}
from staged group by uf
union all
select 'all', null, null, count(*), count(distinct orgao_cnpj), {sql_round_sum('valor_total_estimado')}
from staged
"""

COLLECTION_LAG_BY_STATE_SQL = """
select uf, count(*) as rows,
    avg((epoch_us(data_coleta) - epoch_us(data_publicacao_pncp)) / 3600000000.0) as mean_lag_hours,
    max((epoch_us(data_coleta) - epoch_us(data_publicacao_pncp)) / 3600000000.0) as max_lag_hours
from staged where data_publicacao_pncp is not null and data_coleta is not null
group by uf
"""

AGENCY_ACTIVITY_SPAN_SQL = """
select orgao_cnpj, count(*) as total_licitacoes,
    min(data_publicacao_pncp) as first_publication, max(data_publicacao_pncp) as last_publication,
    count(distinct ano_publicacao * 100 + mes_publicacao) as active_months,
    count(distinct uf) as state_count
from staged where orgao_cnpj is not null group by orgao_cnpj
"""

HIGH_VALUE_ACTIVE_WATCHLIST_SQL = """
select licitacao_id, uf, orgao_razao_social, modalidade_nome, valor_total_estimado,
    data_encerramento, dias_para_encerramento
from enriched where is_ativa and is_alto_valor
order by data_encerramento, licitacao_id
"""

AGENCY_NAME_VARIANTS_SQL = """
select orgao_cnpj,
    count(distinct row(orgao_razao_social, orgao_esfera, orgao_poder, uf, municipio, regiao)) as group_count,
    count(distinct orgao_razao_social) as name_count,
    count(distinct municipio) as municipality_count
from enriched where orgao_cnpj is not null group by orgao_cnpj
having count(distinct row(orgao_razao_social, orgao_esfera, orgao_poder, uf, municipio, regiao)) > 1
"""

STATE_NAME_VARIANTS_SQL = """
select uf, count(distinct uf_nome) + max(case when uf_nome is null then 1 else 0 end) as name_count,
    count(*) as row_count
from staged group by uf
having count(distinct uf_nome) + max(case when uf_nome is null then 1 else 0 end) > 1
"""

AWARD_SAVINGS_BY_STATE_SQL = f"""
with a as (
    select uf, count(*) as awarded_count,
        (sum(valor_total_estimado::decimal(38,4)) * 10000)::hugeint as e,
        (sum(valor_total_homologado::decimal(38,4)) * 10000)::hugeint as h,
        {sql_round_sum('valor_total_estimado')} as valor_estimado_total,
        {sql_round_sum('valor_total_homologado')} as valor_homologado_total
    from staged where valor_total_homologado > 0 group by uf)
select uf, awarded_count, valor_estimado_total, valor_homologado_total,
    (round((e - h)::decimal(38,0) / 10000, 2))::double as savings,
    case when e > 0 then (sign(e - h) * ((2 * abs(e - h) * 10000 + e) // (2 * e)))::double / 100 end as pct_savings
from a
"""
