"""Session helpers: storage locations and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a side that may be broadcast when its size is only
# known at run time (stop lists, rule tables, vocabularies).
BROADCAST_ROW_LIMIT = 200_000


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, checkpoint_dir: str | None = None
) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stores, sinks and checkpoints.

    The cluster's checkpoint dir if one is set, else a folder in the SQL warehouse, which executors
    share too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints").rstrip("/")


def fresh_location(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/tonefield/{kind}/{uuid.uuid4().hex}"


def written(df: DataFrame, kind: str, **options: str) -> DataFrame:
    """``df`` as a table in the storage root: computed once, and safe from lost executors."""
    path = fresh_location(df.sparkSession, kind)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the side; larger sides use a shuffled join."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so lost executors recompute nothing upstream."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(storage_root(df.sparkSession) + "/tonefield/rdd-checkpoints")
    # Writing a checkpoint recomputes its input unless that input is cached.
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
