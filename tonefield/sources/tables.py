"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``<base>/<name>.parquet`` as a DataFrame (filters and projections push into the scan)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
