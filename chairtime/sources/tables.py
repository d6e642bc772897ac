"""Typed table scans and table writes.

``read_raw`` reads an exported table with its declared schema; ``read_table``
also turns time-of-day text into seconds. ``Tables`` is a lazy bundle of the
tables under one folder, so a job only scans (and Catalyst only prunes) what it
uses.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chairtime.functions.timeofday import tod_seconds
from chairtime.schema import RAW, TIME_COLUMNS
from chairtime.session import checkpoint_root

T = TypeVar("T")


def table_path(base: str, table: str) -> str:
    return os.path.join(base, f"{table}.parquet")


def read_raw(spark: SparkSession, base: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan a table with its declared schema (never inferred)."""
    return spark.read.format(fmt).schema(RAW[table]).load(table_path(base, table))


def with_time_seconds(df: DataFrame, table: str) -> DataFrame:
    """Replace the table's time-of-day text columns by integer seconds."""
    cols = TIME_COLUMNS.get(table, [])
    if not cols:
        return df
    return df.withColumns({c: tod_seconds(c) for c in cols})


def read_table(spark: SparkSession, base: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan: declared schema, times of day as seconds."""
    return with_time_seconds(read_raw(spark, base, table, fmt), table)


class Tables:
    """Lazy, typed access to the tables stored under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in RAW:
            raise AttributeError(table)
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.base, table)
        return self._cache[table]

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.base, table)


def run_together(jobs: Iterable[Callable[[], T]], at_once: int = 4) -> list[T]:
    """The results of independent Spark jobs, a few of which run at a time, so that short ones don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(job)) for job in jobs]]


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> DataFrame:
    """Store ``df`` at ``path`` and return what was stored (read back lazily)."""
    w = df.write.mode(mode).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return df.sparkSession.read.parquet(path)


def insert_missing(existing: DataFrame, rows: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``rows`` whose key is absent from ``existing``, once per key.

    Appending only these makes a retried insert a no-op.
    """
    fresh = rows.join(existing.select(key), on=key, how="left_anti")
    return fresh.dropDuplicates([key])


def append_missing(rows: DataFrame, path: str, key: str = "id") -> DataFrame:
    """Append to the Parquet table at ``path`` the rows whose key it lacks.

    The table is created on first use; a rerun with the same rows appends
    nothing. Returns the rows that were appended.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    if path_exists(spark, path):
        existing = spark.read.schema(rows.schema).parquet(path)
        fresh = insert_missing(existing, rows, key)
    else:
        fresh = rows.dropDuplicates([key])
    # Cut lineage to the reliable checkpoint folder so the anti-join is settled
    # before this append adds files to the table it read.
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return fresh


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
