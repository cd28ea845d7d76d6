"""Schemas of the notice tables and the payload paths the jobs read.

Column names keep the Portuguese spelling of the stored tables, because
they are the data contract shared with downstream users.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Collected notices as the collector stores them: six columns, one JSON
# payload per row.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("data_coleta", T.TimestampNTZType()),
        T.StructField("identificador_certame", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("objeto", T.StringType()),
        T.StructField("dados_json", T.StringType()),
    ]
)

# JSON-lines export of a collection: one line of a file per row.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# (payload path, stored column) for the 23 payload values the jobs read,
# in the order the payload flattening emits them.
PAYLOAD_FIELDS: list[tuple[str, str]] = [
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


def payload_schema(boolean_paths: tuple[str, ...] = ("srp",)) -> T.StructType:
    """Parse schema of the payload: every leaf is text except the booleans.

    Text leaves accept any JSON token (numbers arrive as their text), so
    one malformed value never nulls its neighbours; typed reading happens
    afterwards, column by column.
    """
    top: list[T.StructField] = []
    nested: dict[str, list[T.StructField]] = {}
    for path, _ in PAYLOAD_FIELDS:
        leaf_type = T.BooleanType() if path in boolean_paths else T.StringType()
        if "." in path:
            parent, child = path.split(".", 1)
            nested.setdefault(parent, []).append(T.StructField(child, leaf_type))
        else:
            top.append(T.StructField(path, leaf_type))
    for parent, children in nested.items():
        top.append(T.StructField(parent, T.StructType(children)))
    return T.StructType(top)


# The stored notice table: 28 typed, cleaned columns in load order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("numero_controle_pncp", T.StringType()),
        T.StructField("identificador_certame", T.StringType()),
        T.StructField("ano_compra", T.IntegerType()),
        T.StructField("uf", T.StringType()),
        T.StructField("uf_nome", T.StringType()),
        T.StructField("municipio", T.StringType()),
        T.StructField("orgao_cnpj", T.StringType()),
        T.StructField("orgao_razao_social", T.StringType()),
        T.StructField("orgao_esfera", T.StringType()),
        T.StructField("orgao_poder", T.StringType()),
        T.StructField("modalidade_id", T.IntegerType()),
        T.StructField("modalidade_nome", T.StringType()),
        T.StructField("situacao_compra_nome", T.StringType()),
        T.StructField("objeto", T.StringType()),
        T.StructField("objeto_compra", T.StringType()),
        T.StructField("valor_total_estimado", T.DoubleType()),
        T.StructField("valor_total_homologado", T.DoubleType()),
        T.StructField("srp", T.BooleanType()),
        T.StructField("modo_disputa_nome", T.StringType()),
        T.StructField("processo", T.StringType()),
        T.StructField("numero_compra", T.StringType()),
        T.StructField("amparo_legal_nome", T.StringType()),
        T.StructField("data_publicacao_pncp", T.TimestampNTZType()),
        T.StructField("data_abertura_proposta", T.TimestampNTZType()),
        T.StructField("data_encerramento", T.TimestampNTZType()),
        T.StructField("data_coleta", T.TimestampNTZType()),
        T.StructField("link_sistema_origem", T.StringType()),
    ]
)

RAW_COLUMNS: list[str] = RAW_SCHEMA.fieldNames()
