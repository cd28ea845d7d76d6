"""Cleaning collected notices into the 28 typed columns of the stored table.

The payload is parsed once per row with a schema that reads only the 23
paths the table needs; the fields are then flattened, stripped, put in
Unicode NFD and typed, all as JVM-side column expressions. There is no
shuffle: cleaning is one narrow projection per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edital.functions.dates import parse_iso_timestamp, timestamp_is_readable
from edital.functions.numbers import amount_is_readable, parse_amount, parse_integral
from edital.functions.text import nfd, strip_payload
from edital.schemas import PAYLOAD_FIELDS, RAW_COLUMNS, payload_schema

# Stored columns cleaned as free text: stripped, then decomposed (NFD).
NORMALIZED_TEXT = ["objeto", "objeto_compra", "orgao_razao_social", "municipio"]
AMOUNTS = ["valor_total_estimado", "valor_total_homologado"]
TIMESTAMPS = ["data_abertura_proposta", "data_encerramento", "data_publicacao_pncp"]
INTEGRALS = ["modalidade_id", "ano_compra"]


def parse_payload(payload: Column | str, on_bad_payload: str = "null") -> Column:
    """Parse payload text into a struct of the 23 read paths.

    NULL, empty and ``{}`` payloads give NULL fields. Malformed text gives
    NULL fields (``on_bad_payload="null"``) or fails the job (``"fail"``).
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    options = {"mode": "FAILFAST"} if on_bad_payload == "fail" else {"mode": "PERMISSIVE"}
    return F.from_json(payload, payload_schema(), options)


def flatten_payload(parsed: Column) -> list[Column]:
    """The 23 payload fields as columns named like the stored table."""
    return [parsed.getField(path.split(".")[0]).getField(path.split(".")[1]).alias(name)
            if "." in path else parsed.getField(path).alias(name)
            for path, name in PAYLOAD_FIELDS]


def _typed(name: str) -> Column:
    c = F.col(name)
    if name in NORMALIZED_TEXT:
        return nfd(strip_payload(c)).alias(name)
    if name == "uf":
        return strip_payload(F.upper(c)).alias(name)
    if name in AMOUNTS:
        return parse_amount(c).alias(name)
    if name in TIMESTAMPS:
        return parse_iso_timestamp(c).alias(name)
    if name in INTEGRALS:
        return parse_integral(c).alias(name)
    return c.alias(name)


def clean_notices(source: DataFrame, on_bad_payload: str = "null", keep: Sequence[str] = ()) -> DataFrame:
    """Collected notices (six columns) to the 28 cleaned, typed columns.

    One output row per input row, repeats kept. ``dados_json`` may be JSON
    text or an already-parsed struct with the payload's field names. Columns
    named in ``keep`` follow unchanged.
    """
    payload_type = source.schema["dados_json"].dataType
    if isinstance(payload_type, T.StructType):
        parsed = F.col("dados_json")
    else:
        parsed = parse_payload("dados_json", on_bad_payload)
    flat = source.select(
        "id",
        F.col("data_coleta").cast("timestamp_ntz").alias("data_coleta"),
        "identificador_certame",
        "uf",
        "objeto",
        parsed.alias("_payload"),
        *keep,
    ).select("id", "data_coleta", "identificador_certame", "uf", "objeto", *flatten_payload(F.col("_payload")), *keep)
    return flat.select(*[_typed(name) for name in RAW_COLUMNS], *keep)


def payload_text_fields(source: DataFrame) -> DataFrame:
    """id and the 23 payload fields as uncleaned text, for audits."""
    return source.select("id", payload_texts("dados_json", PAYLOAD_FIELDS).alias("_t")).select("id", "_t.*")


def payload_texts(payload: Column | str, fields: Sequence[tuple[str, str]]) -> Column:
    """A struct of payload fields as uncleaned text; ``fields`` are pairs of path and name.

    Strings come as they are; numbers and booleans exactly as written in
    the payload text; JSON null, a missing key or a missing, null or empty
    parent gives NULL. Reading numbers verbatim needs a parser that keeps
    their source text, so this runs the standard-library JSON parser over
    Arrow batches of payloads in the executors' Python workers.
    """
    fields = list(fields)
    out_type = T.StructType([T.StructField(name, T.StringType()) for _, name in fields])

    def make_udf():
        def lookup(obj, path):
            if "." in path:
                parent, child = path.split(".", 1)
                holder = obj.get(parent)
                return holder.get(child) if isinstance(holder, dict) else None
            return obj.get(path)

        def whole_characters(text):
            # Half of a surrogate pair is no character; it becomes U+FFFD.
            return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

        def as_text(value, plain):
            if value is None:
                return None
            if value is True:
                return "true"
            if value is False:
                return "false"
            if isinstance(value, str):
                return whole_characters(value)
            # An object or array leaf: written compactly from an ordinary parse.
            return whole_characters(json.dumps(plain, ensure_ascii=False, separators=(",", ":")))

        def read(payloads: pd.Series) -> pd.DataFrame:
            rows = []
            for text in payloads:
                verbatim = None
                if isinstance(text, str) and text.strip():
                    try:
                        verbatim = json.loads(text, parse_float=str, parse_int=str, parse_constant=str)
                    except ValueError:
                        verbatim = None
                if not isinstance(verbatim, dict):
                    rows.append([None] * len(fields))
                    continue
                plain = None
                row = []
                for path, _ in fields:
                    value = lookup(verbatim, path)
                    if isinstance(value, (dict, list)) and plain is None:
                        plain = json.loads(text)
                    row.append(as_text(value, lookup(plain, path) if plain is not None else None))
                rows.append(row)
            return pd.DataFrame(rows, columns=[name for _, name in fields])

        return F.pandas_udf(read, out_type)

    return make_udf()(payload)


def payload_coercion_report(source: DataFrame) -> DataFrame:
    """Per amount and date field: values present, and values replaced.

    A value is present when the payload holds the key with a non-null
    value; it is coerced when cleaning cannot read it (amounts become 0.0,
    dates NULL). One aggregation pass over the source.
    """
    checked = [
        ("valorTotalEstimado", "amount"),
        ("valorTotalHomologado", "amount"),
        ("dataPublicacaoPncp", "date"),
        ("dataAberturaProposta", "date"),
        ("dataEncerramentoProposta", "date"),
    ]
    parsed = parse_payload("dados_json")
    aggs = []
    for key, kind in checked:
        value = parsed.getField(key)
        readable = amount_is_readable(value) if kind == "amount" else timestamp_is_readable(value)
        aggs.append(F.count_if(value.isNotNull()).alias(f"{key}__present"))
        aggs.append(F.count_if(value.isNotNull() & ~readable).alias(f"{key}__coerced"))
    totals = source.agg(*aggs)
    stack = ", ".join(f"'{key}', `{key}__present`, `{key}__coerced`" for key, _ in checked)
    return totals.selectExpr(f"stack({len(checked)}, {stack}) as (field, present_rows, coerced_rows)")


# DuckDB fragments stating the amount and date reading rules, for the
# reference SQL below; ``v`` is a JSON value.
_SQL_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SQL_ISO = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]{1,9})?)?)"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?"
)


def sql_amount_readable(v: str) -> str:
    text = f"({v}->>'$')"
    return (
        f"((json_type({v}) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') and isfinite(try_cast({v} as double)))"
        f" or (json_type({v}) = 'VARCHAR' and regexp_full_match({text}, '{_SQL_NUMBER}') and isfinite(try_cast({text} as double))))"
    )


def sql_amount_value(v: str) -> str:
    text = f"({v}->>'$')"
    value = f"(case when json_type({v}) = 'VARCHAR' then try_cast({text} as double) else try_cast({v} as double) end)"
    return f"(case when coalesce({sql_amount_readable(v)}, false) then {value} else 0.0 end)"


def sql_date_readable(v: str) -> str:
    text = f"({v}->>'$')"
    stamp = (
        f"try_cast(regexp_extract({text}, '^{_SQL_ISO}$', 1) || ' ' || "
        f"coalesce(nullif(replace(regexp_extract({text}, '^{_SQL_ISO}$', 2), ',', '.'), ''), '00:00:00') as timestamp)"
    )
    return f"(json_type({v}) = 'VARCHAR' and regexp_full_match({text}, '{_SQL_ISO}') and not starts_with({text}, '0000') and {stamp} is not null)"


def _coercion_sql() -> str:
    amounts = ["valorTotalEstimado", "valorTotalHomologado"]
    dates = ["dataPublicacaoPncp", "dataAberturaProposta", "dataEncerramentoProposta"]
    parts = [
        f"select '{key}' as field, {'true' if key in amounts else 'false'} as is_amount, json_extract(j, '$.{key}') as v from p"
        for key in amounts + dates
    ]
    present = "(v is not null and json_type(v) <> 'NULL')"
    readable = f"case when is_amount then {sql_amount_readable('v')} else {sql_date_readable('v')} end"
    return (
        "with p as (select case when json_valid(dados_json) then dados_json::json end as j from notice_source), f as ("
        + " union all ".join(parts)
        + f") select field, count(*) filter (where {present}) as present_rows,"
        + f" count(*) filter (where {present} and not coalesce({readable}, false)) as coerced_rows"
        + " from f group by field"
    )


# Reference SQL (DuckDB) of the payload coercion report over notice_source.
PAYLOAD_COERCION_SQL = _coercion_sql()
