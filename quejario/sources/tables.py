"""Readers for the input tables in a data folder, each stored as `<name>.parquet`.

- `quejas_raw`, `quejas_next`: two successive full extracts, as strings, with file order in `pos`.
- `csv_files`: delivered CSV files, one per row.
- `quejas_feed`: the change feed.
- `wh_fact_quejas` and `wh_dim_*`: a published star schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quejario import model
from quejario.operators.cleaning import clean_rows
from quejario.operators.star import StarSchema
from quejario.sources.warehouse import Warehouse

EXTRACT = "quejas_raw"
NEXT_EXTRACT = "quejas_next"
DELIVERIES = "csv_files"
FEED = "quejas_feed"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str = EXTRACT) -> DataFrame:
    """Read an extract without enforcing a schema, so that its actual columns can be validated."""
    return spark.read.parquet(table_path(data_dir, name))


def read_clean(spark: SparkSession, data_dir: str, name: str = EXTRACT) -> DataFrame:
    return clean_rows(read_extract(spark, data_dir, name))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(model.DELIVERY_SCHEMA).parquet(
        table_path(data_dir, DELIVERIES)
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(model.FEED_SCHEMA).parquet(table_path(data_dir, FEED))


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the star schema from a data folder or from a warehouse published by a load."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.note():
        return warehouse.star()

    def read_table(name: str) -> DataFrame:
        path = table_path(data_dir, f"wh_{name}")
        return spark.read.schema(model.STAR_SCHEMAS[name]).parquet(path)

    return StarSchema(read_table)
