"""Reading the stored tables of a market data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import BAR_SCHEMA, FOREST_SCHEMA, MESSAGE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) in a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table with its declared schema."""
    return _conform(spark.read.schema(BAR_SCHEMA).parquet(table_path(tables_dir, "bars")), BAR_SCHEMA)


def spread(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Round-robin a batch frame over the cluster's cores when its scan yields fewer splits.

    JSON decoding and tree walks are CPU-bound per row. A large table already arrives in
    many splits and is left alone (no shuffle); a table stored as a few large row groups
    would otherwise be decoded by a few tasks.
    """
    parallelism = parallelism or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def read_messages(spark: SparkSession, tables_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """A dump of a message topic (tick_messages or prediction_messages)."""
    df = _conform(spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, name)), MESSAGE_SCHEMA)
    return spread(df) if spread_rows else df


def read_forest(spark: SparkSession, tables_dir: str, name: str = "forest_trees") -> DataFrame:
    """A table of saved forest versions, one tree per row."""
    return _conform(spark.read.schema(FOREST_SCHEMA).parquet(table_path(tables_dir, name)), FOREST_SCHEMA)
