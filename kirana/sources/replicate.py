"""Copying tables into another store, upserting keyed tables and replacing the rest.

Tables with a key lie in folders by a hash of it. Checksums of both sides tell which folders
differ, and only these are written. The others are folders of versions (``v00001``, ``v00002``,
...): a run writes the next version and never overwrites the one it reads, so an interrupted run
leaves the previous version intact.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.session import list_dirs, path_exists
from kirana.sources.keyed import KeyedTable


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest version that was written to its end; what an interrupted run left is passed over."""
    versions = [d for d in list_dirs(spark, table_dir) if d.startswith("v") and path_exists(spark, f"{table_dir}/{d}/_SUCCESS")]
    return f"{table_dir}/{max(versions)}" if versions else None


def next_version(spark: SparkSession, table_dir: str) -> str:
    versions = [int(d[1:]) for d in list_dirs(spark, table_dir) if d.startswith("v") and d[1:].isdigit()]
    return f"{table_dir}/v{(max(versions) + 1 if versions else 1):05d}"


def replicate_tables(spark: SparkSession, sources: Mapping[str, DataFrame], dst: str,
                     keys: Mapping[str, Sequence[str]], exclude: Iterable[str] = (),
                     tables: Iterable[str] | None = None) -> DataFrame:
    """Copy each table (``tables``, else every destination table, else every source) minus
    ``exclude`` into ``dst``. Tables with a key are upserted on it; the others are
    replaced whole. Returns (table, rows_written) counted from the destination."""
    names = list(tables) if tables is not None else (list_dirs(spark, dst) or list(sources))
    skip = set(exclude)
    counts = []
    for name in names:
        if name in skip or name not in sources:
            continue
        src = sources[name]
        if keys.get(name):
            table = KeyedTable(spark, f"{dst}/{name}", src.schema, keys[name])
            if table.exists():
                table.copy_from(src, keys[name])
            else:
                table.create(src)
            copied = table.read()
        else:
            target = next_version(spark, f"{dst}/{name}")
            src.write.mode("errorifexists").parquet(target)
            copied = spark.read.parquet(target)
        counts.append(copied.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("table"), "rows_written"))
    if not counts:
        return spark.createDataFrame([], "table string, rows_written bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
