"""Agency entity groups: tax ids that share agency names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edital.functions.text import name_key
from edital.operators.components import connected_components


def agency_entity_groups(staged: DataFrame) -> DataFrame:
    """Tax ids linked through shared agency names, grouped transitively.

    Two tax ids are linked when rows give them the same name key (NFD,
    marks removed, upper case, white space collapsed). Output: orgao_cnpj,
    group_id (smallest tax id of its component) and group_size.
    """
    pairs = (
        staged.where(F.col("orgao_cnpj").isNotNull() & F.col("orgao_razao_social").isNotNull())
        .select("orgao_cnpj", name_key("orgao_razao_social").alias("key"))
        .distinct()
    )
    # Link every tax id of a name to the name's smallest tax id: a star per
    # name, linear in its members, which yields the same components.
    centers = pairs.groupBy("key").agg(F.min("orgao_cnpj").alias("center"))
    edges = pairs.join(centers, "key").select(F.col("orgao_cnpj").alias("a"), F.col("center").alias("b"))
    nodes = pairs.select(F.col("orgao_cnpj").alias("node"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("orgao_cnpj"), F.col("component").alias("group_id"), "group_size"
    )
