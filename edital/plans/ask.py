"""Ad-hoc SQL over the three stored marts, and nothing else."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edital.operators.marts import MARTS
from edital.plans.build import stored_mart
from edital.session import new_folder

log = logging.getLogger(__name__)

ANSWERS = "question_no int, status string, row_no bigint, column_name string, value string"

# Question used to check the answering path: the modality (or modalities,
# on a tie) with the largest total estimated value.
TOP_MODALITY_BY_VALUE = """
select modalidade_id, modalidade_nome, valor_total
from mart_por_modalidade
where valor_total = (select max(valor_total) from mart_por_modalidade)
"""


def _refuse_other_tables(session: SparkSession, sql: str) -> None:
    """Raise unless the query reads the marts and its own WITH queries only.

    Spark parses the text without looking anything up; the parsed plan, with all
    nested queries, names every relation. Statements other than queries don't parse.
    """
    plan = session._jsparkSession.sessionState().sqlParser().parseQuery(sql).toString()
    if "UnresolvedIdentifier" in plan:
        raise PermissionError("IDENTIFIER() may not name tables in a question")
    if re.search(r"(?i)'(\w+\.)*(try_reflect|reflect|java_method)\(", plan):
        raise PermissionError("a question may not call Java methods")
    if "UnresolvedTableValuedFunction" in plan or "UnresolvedTVF" in plan:
        raise PermissionError("a question may not read from table functions")
    own = {name.strip().lower() for names in re.findall(r"CTE \[(.*?)\]", plan) for name in names.split(",")}
    for name in re.findall(r"UnresolvedRelation \[(.*?)\], ", plan):
        if name.lower() in MARTS:
            continue
        # A catalog table of the same name would be read outside the WITH query's scope.
        if name.lower() not in own or session.catalog.tableExists(f"`{name}`"):
            raise PermissionError(f"{name!r} is not one of the marts: {', '.join(MARTS)}")


def ask_marts(spark: SparkSession, marts_dir: str, sql: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run a caller's query over the three marts, registered under their names.

    Any other table, view or file path is refused before the query is analysed. It
    runs in a session of its own, which has none of the caller's temporary views.
    """
    scoped = spark.newSession()
    _refuse_other_tables(scoped, sql)
    for name in MARTS:
        stored_mart(scoped, marts_dir, name).createOrReplaceTempView(name)
    return scoped.sql(sql, args=args)


def _cells(answer: DataFrame, number: int) -> DataFrame:
    """One row per cell of an answer, its rows numbered in their order.

    The order of a sorted result is that of its partitions and the rows in them, so rows
    are numbered by their place in their partition and the sizes of those before.
    """
    values = answer.toDF(*[f"c{k}" for k in range(len(answer.columns))])
    place = F.monotonically_increasing_id()
    placed = values.select(*[F.col(c).cast("string").alias(c) for c in values.columns], place.alias("place")).checkpoint()
    placed = placed.withColumn("part", F.shiftright("place", 33))
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    numbered = placed.join(sizes.select("part", before.alias("before")), "part")
    cells = F.array(
        *[F.struct(F.lit(name).alias("column_name"), F.col(c).alias("value")) for c, name in zip(values.columns, answer.columns)]
    )
    row = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return numbered.select(F.lit(number).alias("question_no"), F.lit("answered").alias("status"), row.alias("row_no"), F.inline(cells))


def answer_questions(spark: SparkSession, marts_dir: str, texts: Sequence[str]) -> DataFrame:
    """Answers to SQL texts from outside, one row per cell.

    Texts are numbered from 1 and judged one by one. One valid query over the marts is
    answered. Anything else is refused, also a query that fails while it runs; a refused
    text changes nothing and stops no other. It gives one row whose last three columns are
    NULL, as does an answer without rows. Why a text was refused is logged.
    """
    folder = new_folder(spark, "answers")
    single, answered = [], []
    for number, text in enumerate(texts, 1):
        try:
            path = f"{folder}/{number}"
            _cells(ask_marts(spark, marts_dir, text), number).write.parquet(path)
        except (PermissionError, PySparkException, Py4JJavaError) as error:
            log.warning("question %d refused: %s", number, str(error).split("\n")[0])
            single.append((number, "refused", None, None, None))
            continue
        if spark.read.parquet(path).isEmpty():
            single.append((number, "answered", None, None, None))
        else:
            answered.append(path)
    found = spark.createDataFrame(single, ANSWERS)
    return found.unionByName(spark.read.schema(ANSWERS).parquet(*answered)) if answered else found
