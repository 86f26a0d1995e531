"""Discover table folders and register them in the Spark catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, NullType, StructField, StructType

from quejario import model
from quejario.functions.text import quote_identifier
from quejario.operators.star import StarSchema
from quejario.session import run_concurrently
from quejario.sources.warehouse import FACT_PARTITION, Warehouse
from quejario.storage import files


def register_tables(
    spark: SparkSession, root: str, database: str | None = None
) -> list[str]:
    """Register each Parquet folder in `root` as a temp view of the same name, and return the names.

    Schemas and partitions are inferred from the folders and existing entries are replaced, so rerun
    this after a load. If `database` is given, the folders are also registered there as external
    tables, visible to every session that shares the catalog. Only the external fact table exposes
    each row's bucket, as a tenth column.
    """
    warehouse = Warehouse(spark, root)
    warehouse.require_finished()
    names = files.list_subfolders(spark, root)
    if not names:
        raise FileNotFoundError(f"no table folder in {root}")
    tables = run_concurrently(
        spark,
        lambda name: _read_with_inferred_schema(spark, warehouse.path(name)),
        names,
    )
    for name, df in tables.items():
        df.drop(FACT_PARTITION).createOrReplaceTempView(quote_identifier(name))
        if database:
            _register_external(
                df, database, name, files.qualify_uri(spark, warehouse.path(name))
            )
    return names


def register_star(star: StarSchema) -> None:
    """Register a star schema's five tables as temp views, regardless of how they are stored."""
    for name in model.STAR_SCHEMAS:
        star.table(name).createOrReplaceTempView(name)


def _read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder. All-null partition columns have no inferable type and default to int."""
    df = spark.read.parquet(path)
    fields = [
        (
            StructField(field.name, IntegerType())
            if field.dataType == NullType()
            else field
        )
        for field in df.schema
    ]
    if fields == df.schema.fields:
        return df
    return spark.read.schema(StructType(fields)).parquet(path)


def _register_external(df: DataFrame, database: str, name: str, path: str) -> None:
    spark = df.sparkSession
    table = f"{quote_identifier(database)}.{quote_identifier(name)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is no external table; replacing it could delete its data"
            )
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)


def run_query(spark: SparkSession, text: str, **parameters: object) -> DataFrame:
    """Run ad hoc SQL on the registered tables, binding `parameters` to its `:name` markers.

    Non-query statements, which could modify the warehouse, raise a ParseException.
    """
    spark.sql(f"DESCRIBE QUERY {text}", args=parameters)
    return spark.sql(text, args=parameters)


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """Return one row per column with its type, row count and null count, in one scan per table."""
    return reduce(DataFrame.unionByName, [_describe(spark, name) for name in names])


def _describe(spark: SparkSession, name: str) -> DataFrame:
    df = spark.table(quote_identifier(name))
    column_stats = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(quote_identifier(column)).isNull()).alias("null_count"),
        )
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
