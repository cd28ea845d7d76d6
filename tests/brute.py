"""Plain-Python statements of what the jobs compute, row by row.

They follow the written rules directly, with no Spark, so the tests can
compare whole tables against an independent computation.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import unicodedata

PLAIN_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:[.,]([0-9]{1,9}))?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?"
)

FIELDS = [
    ("numeroControlePNCP", "numero_controle_pncp"),
    ("objetoCompra", "objeto_compra"),
    ("modalidadeNome", "modalidade_nome"),
    ("modalidadeId", "modalidade_id"),
    ("situacaoCompraNome", "situacao_compra_nome"),
    ("valorTotalEstimado", "valor_total_estimado"),
    ("valorTotalHomologado", "valor_total_homologado"),
    ("dataAberturaProposta", "data_abertura_proposta"),
    ("dataEncerramentoProposta", "data_encerramento"),
    ("dataPublicacaoPncp", "data_publicacao_pncp"),
    ("anoCompra", "ano_compra"),
    ("numeroCompra", "numero_compra"),
    ("processo", "processo"),
    ("srp", "srp"),
    ("modoDisputaNome", "modo_disputa_nome"),
    ("linkSistemaOrigem", "link_sistema_origem"),
    ("orgaoEntidade.cnpj", "orgao_cnpj"),
    ("orgaoEntidade.razaoSocial", "orgao_razao_social"),
    ("orgaoEntidade.esferaId", "orgao_esfera"),
    ("orgaoEntidade.poderId", "orgao_poder"),
    ("unidadeOrgao.municipioNome", "municipio"),
    ("unidadeOrgao.ufNome", "uf_nome"),
    ("amparoLegal.nome", "amparo_legal_nome"),
]

RAW_COLUMNS = [
    "id", "numero_controle_pncp", "identificador_certame", "ano_compra", "uf", "uf_nome", "municipio",
    "orgao_cnpj", "orgao_razao_social", "orgao_esfera", "orgao_poder", "modalidade_id", "modalidade_nome",
    "situacao_compra_nome", "objeto", "objeto_compra", "valor_total_estimado", "valor_total_homologado", "srp",
    "modo_disputa_nome", "processo", "numero_compra", "amparo_legal_nome", "data_publicacao_pncp",
    "data_abertura_proposta", "data_encerramento", "data_coleta", "link_sistema_origem",
]


def load_payload(text):
    if not isinstance(text, str) or not text.strip():
        return {}
    try:
        obj = json.loads(text)
    except ValueError:
        return {}
    return obj if isinstance(obj, dict) else {}


def get_path(obj, path):
    if "." in path:
        parent, child = path.split(".", 1)
        holder = obj.get(parent)
        return holder.get(child) if isinstance(holder, dict) else None
    return obj.get(path)


def amount(v):
    if isinstance(v, bool) or v is None:
        return 0.0
    if isinstance(v, (int, float)):
        f = float(v)
    elif isinstance(v, str) and PLAIN_NUMBER.fullmatch(v):
        f = float(v)
    else:
        return 0.0
    return f if math.isfinite(f) else 0.0


def integral(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        if not PLAIN_NUMBER.fullmatch(v):
            return None
        v = float(v)
    f = float(v)
    if math.isfinite(f) and f == math.floor(f) and abs(f) <= 2147483647:
        return int(f)
    return None


def timestamp(v):
    if not isinstance(v, str):
        return None
    m = ISO.fullmatch(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        micros = int((frac or "0")[:6].ljust(6, "0"))
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micros)
    except ValueError:
        return None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else v


def clean_row(row: dict) -> dict:
    """One collected row to the 28 stored columns, as the cleaning rules say."""
    obj = load_payload(row["dados_json"])
    out = {"id": row["id"], "data_coleta": row["data_coleta"], "identificador_certame": row["identificador_certame"]}
    uf = row["uf"]
    out["uf"] = uf.upper().strip() if isinstance(uf, str) else None
    obj_text = row["objeto"]
    out["objeto"] = unicodedata.normalize("NFD", obj_text.strip()) if isinstance(obj_text, str) else None
    for path, col in FIELDS:
        v = get_path(obj, path)
        if col in ("objeto_compra", "orgao_razao_social", "municipio"):
            out[col] = unicodedata.normalize("NFD", v.strip()) if isinstance(v, str) else text(v)
        elif col in ("valor_total_estimado", "valor_total_homologado"):
            out[col] = amount(v)
        elif col in ("data_abertura_proposta", "data_encerramento", "data_publicacao_pncp"):
            out[col] = timestamp(v)
        elif col in ("modalidade_id", "ano_compra"):
            out[col] = integral(v)
        elif col == "srp":
            out[col] = v if isinstance(v, bool) else None
        else:
            out[col] = text(v)
    return {c: out[c] for c in RAW_COLUMNS}


def classify_line(line: str):
    """('blank' | 'good' | reason, parsed object or None) for one export line."""
    body = line[1:] if line.startswith("\ufeff") else line
    if not body.strip():
        return "blank", None
    try:
        obj = json.loads(body)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    i = obj.get("id")
    if isinstance(i, bool):
        return "bad_id", None
    if isinstance(i, int) or (isinstance(i, str) and re.fullmatch(r"[0-9]+", i)):
        return "good", obj
    return "bad_id", None


def fold(s: str) -> str:
    return re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", s)).lower()
