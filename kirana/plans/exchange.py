"""Table exchange jobs: replicating the back-office tables to another store, the typed
key-value export of the app catalogue, and all tables as CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.schemas import INTAKE_TABLES, KEYED_TABLES, TABLES
from kirana.session import new_run_dir
from kirana.sources import Tables
from kirana.sources.files import NESTED, read_csv, write_csv
from kirana.sources.kv import read_kv_export, write_kv_export
from kirana.sources.replicate import replicate_tables


def run_replicate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Copy every table except the pick stream into a fresh destination."""
    t = Tables(spark, root)
    sources = {name: t[name] for name in TABLES}
    dst = new_run_dir(spark, "replicate_tables")
    # The destination starts empty, so its listing falls back to every source table.
    return replicate_tables(spark, sources, dst, KEYED_TABLES, exclude=["picks"])


def kv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a typed key-value export and read it back with its schema."""
    write_kv_export(df, path)
    return read_kv_export(df.sparkSession, path, df.schema)


def run_kv_export_round_trip(spark: SparkSession, root: str) -> DataFrame:
    variants = Tables(spark, root).app_variants
    return kv_round_trip(variants, new_run_dir(spark, "kv_export") + "/app_variants")


# The round trip must give back the table itself.
KV_EXPORT_ROUND_TRIP_SQL = "SELECT * FROM app_variants"

REPLICATE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*) AS rows_written FROM {name}" for name in TABLES if name != "picks")


COMPARED_PARTS = 256        # by a hash of the row; only parts that differ are compared row by row


def count_differences(table: DataFrame, copy: DataFrame) -> int:
    """The rows, repeats counted, that only one of two tables of the same columns holds.

    Rows are compared by a digest. Each part of the digests is first added up to a few checksums, for which no
    row is shuffled; the rows themselves are only brought together in parts whose checksums differ.
    """
    def marked(df: DataFrame, side: int) -> DataFrame:
        values = [F.to_json(F.struct(f.name), {"ignoreNullFields": "false"}) if isinstance(f.dataType, NESTED) else F.col(f.name).cast("string")
                  for f in df.schema.fields]
        whole = F.to_json(F.struct(*[v.alias(f"c{k}") for k, v in enumerate(values)]), {"ignoreNullFields": "false"})
        return df.select(F.sha2(whole, 256).alias("row"), F.lit(side).cast("bigint").alias("side"))

    rows = marked(table, 1).union(marked(copy, -1)).withColumns({"a": F.xxhash64("row"), "b": F.xxhash64(F.lit(1), "row")})
    rows = rows.withColumn("part", F.pmod("a", F.lit(COMPARED_PARTS)))
    # Halves of 32 bits, whose sums stay within 64 bits.
    halves = [half for h in ("a", "b") for half in (F.shiftrightunsigned(h, 32), F.col(h).bitwiseAND(0xFFFFFFFF))]
    sums = rows.groupBy("part").agg(F.sum("side").alias("n"), *[F.sum(F.col("side") * half).alias(f"s{k}") for k, half in enumerate(halves)])
    differing = [r.part for r in sums.where("n != 0 or s0 != 0 or s1 != 0 or s2 != 0 or s3 != 0").select("part").collect()]
    if not differing:
        return 0
    return (rows.where(F.col("part").isin(differing)).groupBy("row").agg(F.abs(F.sum("side")).alias("n"))
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first().n)


def compare_copy(name: str, table: DataFrame, copy: DataFrame) -> DataFrame:
    """Per column of ``copy``: its rows, nulls and total text length, and the rows that only one of the two
    tables holds (see ``count_differences``)."""
    texts = {f.name for f in table.schema.fields if f.dataType.typeName() == "string"}
    zero = F.lit(0).cast("bigint")
    counts = copy.agg(F.count(F.lit(1)).alias("rows"), *[F.struct(
        F.count_if(F.col(c).isNull()).alias("nulls"), (F.coalesce(F.sum(F.length(c)), zero) if c in texts else F.lit(None).cast("bigint")).alias("length"))
        .alias(f"_{k}") for k, c in enumerate(copy.columns)])
    columns = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("row_count"), F.col(f"_{k}.nulls").alias("null_count"),
                                          F.col(f"_{k}.length").alias("text_length")) for k, c in enumerate(copy.columns)]))
    return counts.select(F.lit(name).alias("table_name"), columns).withColumn("differences", F.lit(count_differences(table, copy)).cast("bigint"))


def export_tables_csv(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each table as headed CSV files under ``out`` and compare what is read back with the table."""
    found = []
    for name, table in tables.items():
        write_csv(table, f"{out}/{name}")
        found.append(compare_copy(name, table, read_csv(spark, f"{out}/{name}", table.schema, by="name")))
    return reduce(DataFrame.union, found)


def run_export_tables_csv(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return export_tables_csv(spark, {name: t[name] for name in TABLES | INTAKE_TABLES}, new_run_dir(spark, "tables_csv"))


def _column_counts_sql(name: str, column: str, kind: str) -> str:
    length = f"coalesce(sum(length({column})), 0)" if kind == "string" else "NULL"
    return (f"SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {column} IS NULL) AS null_count, "
            f"CAST({length} AS BIGINT) AS text_length, CAST(0 AS BIGINT) AS differences FROM {name}")


EXPORT_TABLES_CSV_SQL = "\nUNION ALL\n".join(
    _column_counts_sql(name, f.name, f.dataType.typeName()) for name, schema in (TABLES | INTAKE_TABLES).items() for f in schema.fields)


def delivery_stats(acks: DataFrame, most: int = 10_000) -> DataFrame:
    """Per delivery run: successes (status 200), failures, the mean latency, the number of replies per
    status, and the failed keys in send order. A run has a row for every ``most`` requests (``part``, counted
    from its first ``seq``) with failures among them, so that no list outgrows ``most``; one without failures has one row with an empty list."""
    failed = F.col("status") != 200
    per_status = acks.groupBy("run", "status").agg(F.count(F.lit(1)).alias("n")).groupBy("run").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("status").cast("string"), "n"))))
        .alias("replies_by_status"))
    stats = acks.groupBy("run").agg(
        F.count_if(~failed).alias("successes"), F.count_if(failed).alias("failures"),
        F.avg("seconds").cast("decimal(18,6)").alias("mean_seconds"), F.min("seq").alias("first_seq"))
    part = F.floor((F.col("seq") - F.col("first_seq")) / most).cast("bigint")
    keys = acks.where(failed).join(stats.select("run", "first_seq"), "run").groupBy("run", part.alias("part")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seq", "key"))), lambda x: x["key"]).alias("failed_keys"))
    return (stats.drop("first_seq").join(per_status, "run").join(keys, "run", "left")
            
            .withColumns({"part": F.coalesce("part", F.lit(0).cast("bigint")), "failed_keys": F.coalesce("failed_keys", F.array().cast("array<string>"))}))
