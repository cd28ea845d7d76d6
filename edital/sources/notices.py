"""Reading collected notices: whole table, one state, the first n ids.

Sources are read with the declared six-column schema; a table whose
columns differ is rejected instead of being read with inferred types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edital.schemas import LINES_SCHEMA, RAW_SCHEMA, SOURCE_SCHEMA


# File formats whose files store their own schema.
SELF_DESCRIBING = ("parquet", "orc", "avro")


class SchemaMismatch(ValueError):
    """A table's columns or types differ from its declared schema."""


def _comparable(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless names and types match in order."""
    if _comparable(found) != _comparable(declared):
        raise SchemaMismatch(
            f"{what}: expected columns {_comparable(declared)}, found {_comparable(found)}"
        )


def read_table(spark: SparkSession, path: str, schema: T.StructType, what: str, fmt: str = "parquet") -> DataFrame:
    """Read a table and check that it carries exactly its declared schema.

    The stored schema comes from file metadata (one footer for Parquet);
    when it matches the declared names and types in order, the scan is the
    declared table. Files are listed once. Formats that carry no schema
    (JSON, CSV) are read with the declared schema instead of inferring one.
    """
    if fmt not in SELF_DESCRIBING:
        return spark.read.format(fmt).schema(schema).load(path)
    df = spark.read.format(fmt).load(path)
    check_schema(df.schema, schema, what)
    return df


def read_source(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Collected notices (six columns), every row, values unchanged."""
    return read_table(spark, path, SOURCE_SCHEMA, "notice source", fmt)


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A stored 28-column notice table written by an earlier load."""
    return read_table(spark, path, RAW_SCHEMA, "stored notices", fmt)


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A JSON-lines export held as (file_name, line_no, line) rows."""
    return read_table(spark, path, LINES_SCHEMA, "line export", fmt)


def read_source_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Collected notices from a database, range-partitioned on ``id``.

    Each of ``num_partitions`` tasks reads one id range over its own
    connection. A JSON column should be cast to text in the database
    (for example through a view), since Spark reads it as a string.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = (
        reader.option("partitionColumn", "id")
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("preferTimestampNTZ", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMA.fields])


SOURCE_COLUMNS = "id, data_coleta, identificador_certame, uf, objeto, dados_json"


def first_n_query(table: str, n: int) -> str:
    """SQL that returns the ``n`` lowest-id rows of ``table`` from the database.

    Standard ``FETCH FIRST`` syntax, so the database sorts and cuts before
    any row reaches Spark.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    return f"select {SOURCE_COLUMNS} from {table} order by id fetch first {int(n)} rows only"


def read_first_n_jdbc(
    spark: SparkSession, url: str, table: str, n: int = 500, properties: dict[str, str] | None = None
) -> DataFrame:
    """The ``n`` lowest-id collected notices, ordered and limited in the database.

    A plain JDBC read would scan every row into Spark before its top-k, so
    the order and limit travel inside the source query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", first_n_query(table, n))
    reader = reader.option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMA.fields])


def extract_by_state(source: DataFrame, state: str) -> DataFrame:
    """Rows whose collected state code equals ``state`` exactly.

    The comparison is on the uncleaned code, so ' SP ' and 'sp' do not
    match 'SP'. The filter reaches the Parquet scan (or the database).
    """
    return source.where(F.col("uf") == F.lit(state))


def extract_first_n(source: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` rows with the smallest ids (a debug extract, not a sample).

    Planned as a top-k (each partition keeps its n smallest), so it never
    sorts the whole table.
    """
    return source.orderBy(F.col("id").asc_nulls_last()).limit(n)


def sort_by_id(source: DataFrame) -> DataFrame:
    """Rows in ascending id order, for callers that ask for an ordered extract."""
    return source.orderBy(F.col("id").asc_nulls_last())


# Reference SQL (DuckDB) of the ordered source read.
SOURCE_BY_ID_SQL = "select id, data_coleta, identificador_certame, uf, objeto, dados_json from notice_source order by id"
