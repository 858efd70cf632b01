"""Parquet tables under one root folder, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closepass.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; known tables use their declared schema, so nothing is inferred."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))
