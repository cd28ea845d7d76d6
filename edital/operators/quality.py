"""Data-quality checks on staged notices and on collected rows.

A check reports failures; it passes when there are none. The not-null and
accepted-value checks share one aggregation pass; the uniqueness check
needs one shuffle on the id. Results are unioned, never joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edital.functions.codes import BRANCH_LABELS, SPHERE_LABELS, STATE_CODES
from edital.functions.json_text import is_json_object
from edital.functions.text import PAYLOAD_WHITESPACE, strip_payload

# Columns the staged-notice contract declares required.
REQUIRED_COLUMNS = [
    "licitacao_id",
    "numero_controle_pncp",
    "uf",
    "orgao_cnpj",
    "modalidade_nome",
    "valor_total_estimado",
]

# Coded columns and the labels each may hold.
ACCEPTED_VALUES = {
    "orgao_esfera": SPHERE_LABELS,
    "orgao_poder": BRANCH_LABELS,
}

UNIQUE_COLUMN = "licitacao_id"


def check_not_null(staged: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per column, the rows where it is NULL (repeated rows count each time)."""
    totals = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return totals.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, failures)")


def check_unique(staged: DataFrame, column: str = UNIQUE_COLUMN) -> DataFrame:
    """Non-NULL values of ``column`` carried by two or more rows, with counts."""
    return (
        staged.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_accepted_values(staged: DataFrame, accepted: dict[str, Sequence[str]] = ACCEPTED_VALUES) -> DataFrame:
    """(column, value, rows) for each non-NULL value outside its accepted list."""
    parts = []
    for column, values in accepted.items():
        c = F.col(column)
        parts.append(
            staged.where(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(column).alias("column_name"), "value", "row_count")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quality_report(
    staged: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    unique: str = UNIQUE_COLUMN,
    accepted: dict[str, Sequence[str]] = ACCEPTED_VALUES,
) -> DataFrame:
    """All declared checks: (check_name, column_name, failures, passed).

    not_null failures are NULL rows; unique failures are distinct repeated
    values; accepted_values failures are distinct values outside the list.
    """
    single = staged.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in required],
        *[
            F.count_distinct(F.when(~F.col(c).isin(list(v)), F.col(c))).alias(f"av_{c}")
            for c, v in accepted.items()
        ],
    )
    rows = [f"'not_null', '{c}', `nn_{c}`" for c in required] + [
        f"'accepted_values', '{c}', `av_{c}`" for c in accepted
    ]
    first = single.selectExpr(f"stack({len(rows)}, {', '.join(rows)}) as (check_name, column_name, failures)")
    repeated = check_unique(staged, unique).agg(F.count(F.lit(1)).alias("failures"))
    second = repeated.select(F.lit("unique").alias("check_name"), F.lit(unique).alias("column_name"), "failures")
    order = {f"not_null:{c}": i for i, c in enumerate(required)}
    order[f"unique:{unique}"] = len(required)
    for i, c in enumerate(accepted):
        order[f"accepted_values:{c}"] = len(required) + 1 + i
    rank = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    report = first.unionByName(second).select(
        "check_name", "column_name", F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )
    # Nine rows at most: ordering them in one partition needs no range sampling.
    return report.coalesce(1).sortWithinPartitions(rank[F.concat_ws(":", "check_name", "column_name")])


def source_schema_validation(source: DataFrame) -> DataFrame:
    """Failing collected rows per rule of the source contract (repeats count).

    Rules: payload_missing, payload_not_object, id_repeated, state_unknown,
    control_number_missing, tax_id_malformed. One pass computes row flags
    and groups by id (for repeats) with map-side partial sums; a second,
    tiny aggregation totals them.
    """
    text = F.col("dados_json")
    blank = text.isNull() | (text == "")
    keys = F.json_object_keys(text)
    is_object = is_json_object(text)
    parsed = F.from_json(text, "numeroControlePNCP string, orgaoEntidade struct<cnpj: string>")
    flags = {
        "payload_missing": blank | (is_object & (F.size(keys) == 0)),
        "payload_not_object": ~blank & ~is_object,
        "state_unknown": F.coalesce(~strip_payload(F.upper(F.col("uf"))).isin(STATE_CODES), F.lit(True)),
        "control_number_missing": parsed.getField("numeroControlePNCP").isNull(),
        "tax_id_malformed": F.coalesce(
            ~parsed.getField("orgaoEntidade").getField("cnpj").rlike("^[0-9]{14}\\z"), F.lit(True)
        ),
    }
    per_id = source.select("id", *[F.coalesce(v, F.lit(False)).cast("int").alias(k) for k, v in flags.items()]).groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(k).alias(k) for k in flags]
    )
    totals = per_id.agg(
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in flags],
        F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows"))), F.lit(0)).alias("id_repeated"),
    )
    rules = ["payload_missing", "payload_not_object", "id_repeated", "state_unknown", "control_number_missing", "tax_id_malformed"]
    pairs = ", ".join(f"'{r}', cast(`{r}` as bigint)" for r in rules)
    return totals.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, failing_rows)")


# Reference SQL (DuckDB) of the nine checks over a view named staged.
QUALITY_REPORT_SQL = """
select 'not_null' as check_name, 'licitacao_id' as column_name, count(*) filter (where licitacao_id is null) as failures from staged
union all select 'not_null', 'numero_controle_pncp', count(*) filter (where numero_controle_pncp is null) from staged
union all select 'not_null', 'uf', count(*) filter (where uf is null) from staged
union all select 'not_null', 'orgao_cnpj', count(*) filter (where orgao_cnpj is null) from staged
union all select 'not_null', 'modalidade_nome', count(*) filter (where modalidade_nome is null) from staged
union all select 'not_null', 'valor_total_estimado', count(*) filter (where valor_total_estimado is null) from staged
union all select 'unique', 'licitacao_id', (select count(*) from (select licitacao_id from staged where licitacao_id is not null group by 1 having count(*) > 1))
union all select 'accepted_values', 'orgao_esfera', count(distinct orgao_esfera) filter (where orgao_esfera not in ('Federal','Estadual','Municipal','Não informado')) from staged
union all select 'accepted_values', 'orgao_poder', count(distinct orgao_poder) filter (where orgao_poder not in ('Executivo','Legislativo','Judiciário','Não informado')) from staged
"""

CHECK_NOT_NULL_SQL = """
select column_name, failures from (
select 1 as o, 'licitacao_id' as column_name, count(*) filter (where licitacao_id is null) as failures from staged
union all select 2, 'numero_controle_pncp', count(*) filter (where numero_controle_pncp is null) from staged
union all select 3, 'uf', count(*) filter (where uf is null) from staged
union all select 4, 'orgao_cnpj', count(*) filter (where orgao_cnpj is null) from staged
union all select 5, 'modalidade_nome', count(*) filter (where modalidade_nome is null) from staged
union all select 6, 'valor_total_estimado', count(*) filter (where valor_total_estimado is null) from staged)
order by o
"""

CHECK_UNIQUE_SQL = """
select licitacao_id, count(*) as row_count from staged
where licitacao_id is not null group by licitacao_id having count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = """
select 'orgao_esfera' as column_name, orgao_esfera as value, count(*) as row_count from staged
where orgao_esfera not in ('Federal','Estadual','Municipal','Não informado') group by orgao_esfera
union all
select 'orgao_poder', orgao_poder, count(*) from staged
where orgao_poder not in ('Executivo','Legislativo','Judiciário','Não informado') group by orgao_poder
"""

QUALITY_REPORT_WITH_STATUS_SQL = "select *, failures = 0 as passed from (" + QUALITY_REPORT_SQL + ")"


def _source_validation_sql() -> str:
    ws = "||".join(f"chr({ord(c)})" for c in PAYLOAD_WHITESPACE)
    codes = ", ".join(f"'{c}'" for c in STATE_CODES)
    return f"""
with r as (
    select id, uf, dados_json,
        dados_json is null or dados_json = '' as blank,
        case when json_valid(dados_json) and json_type(dados_json::json) = 'OBJECT' then dados_json::json end as j
    from notice_source),
f as (
    select *,
        count(*) over (partition by id) as id_rows,
        blank or (j is not null and len(json_keys(j)) = 0) as payload_missing,
        not blank and j is null as payload_not_object,
        coalesce(trim(upper(uf), {ws}) not in ({codes}), true) as state_unknown,
        (j->>'$.numeroControlePNCP') is null as control_number_missing,
        not coalesce(regexp_full_match(j->>'$.orgaoEntidade.cnpj', '[0-9]{{14}}'), false) as tax_id_malformed
    from r)
select 'payload_missing' as rule, count(*) filter (where payload_missing) as failing_rows from f
union all select 'payload_not_object', count(*) filter (where payload_not_object) from f
union all select 'id_repeated', count(*) filter (where id_rows > 1) from f
union all select 'state_unknown', count(*) filter (where state_unknown) from f
union all select 'control_number_missing', count(*) filter (where control_number_missing) from f
union all select 'tax_id_malformed', count(*) filter (where tax_id_malformed) from f
"""


# Reference SQL (DuckDB) of the source-contract validation over notice_source.
SOURCE_VALIDATION_SQL = _source_validation_sql()
