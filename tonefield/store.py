"""Versioned stores for vocabularies and models in the shared storage folder.

A store location holds one folder per saved version, ``v-<time>-<id>``, and a version counts once
its ``_COMMITTED`` marker exists. Saving never deletes: it writes a new version and commits it,
and readers take the latest committed version, so a reader sees exactly one model (the last one
saved) and a save that dies half-way leaves the previous version in force.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import SparkSession

from tonefield.session import storage_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def store_key(**params) -> str:
    """A short stable name for a set of parameters."""
    blob = json.dumps(params, sort_keys=True, default=str).encode()
    return hashlib.sha256(blob).hexdigest()[:20]


def store_home(spark: SparkSession, kind: str, **params) -> str:
    return f"{storage_root(spark)}/tonefield/{kind}/{store_key(**params)}"


def new_version(home: str) -> str:
    return f"{home}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, version_path: str) -> None:
    fs, p, jvm = _fs(spark, f"{version_path}/_COMMITTED")
    fs.create(p, True).close()


def latest_version(spark: SparkSession, home: str) -> str | None:
    """The newest committed version under ``home``, or None."""
    fs, p, jvm = _fs(spark, home)
    if not fs.exists(p):
        return None
    versions = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith("v-")),
        reverse=True,
    )
    for name in versions:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{home}/{name}/_COMMITTED")):
            return f"{home}/{name}"
    return None
