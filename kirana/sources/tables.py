"""Reading the back-office tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kirana.schemas import INTAKE_TABLES, TABLES
from kirana.session import path_exists

SCHEMAS = TABLES | INTAKE_TABLES


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` with its declared schema.

    Selecting ``columns`` here keeps the Parquet read schema narrow; filters applied
    later are pushed into the scan by the optimizer.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the tables under one root folder: ``Tables(spark, root).billing_lines``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table as written. New table
    versions go to new paths, so a job never overwrites the data it is reading."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` unless a completed write is already there.

    Used for per-batch folders of streaming jobs: a micro-batch replayed after a restart
    finds its committed folder (``_SUCCESS``) and writes nothing; an attempt that failed
    before committing left only uncommitted temporary files, so appending is safe.
    Nothing is ever deleted.
    """
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("append").partitionBy(*partition_by or []).parquet(path)


def stored_rows(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of the Parquet table at ``path``; none if it doesn't exist yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def missing_rows(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys`` the table at ``path`` doesn't hold. Appending them there
    completes a write that was stopped halfway, and repeats nothing."""
    held = stored_rows(df.sparkSession, path, df.select(*keys).schema)
    return df.join(held, keys, "left_anti")
