"""Tables stored in buckets of a key, so that joins and sums on it need no shuffle.

Lines are read by document again and again. Stored in buckets of their document, each join with
documents moves only the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` to the folder ``path`` in buckets of ``key``, sorted by it, as the table ``name`` of the session's
    catalog. Rows are brought together first, so there is one file for each bucket. Choose ``buckets`` so that one
    holds some hundred megabytes; tables that are joined should have equally many."""
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).format("parquet").saveAsTable(name))
    return df.sparkSession.table(name)


def open_bucketed(spark: SparkSession, name: str, path: str, schema, key: str, buckets: int) -> DataFrame:
    """The table in ``path``, written by ``write_bucketed``, in a session whose catalog doesn't know it yet."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
