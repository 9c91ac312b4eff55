"""Global ranks, running totals and batch numbers without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one task, and a
window partitioned by a hot key sends that key's rows to one task. Here the rows are
range-partitioned on the grouping and sort keys instead, ranked and summed inside each
range, and shifted by the totals of the preceding ranges of the same group. The ranges
are materialised in the shared checkpoint folder first, so retried tasks see the same
partitions and the results are stable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import cut_lineage


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                   sums: Mapping[str, str], position: str | None = "position", count: str | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Per group of ``by``, in ``order`` (a total order within the group): the 1-based
    ``position``, the group size ``count`` and, for each ``col -> name`` of ``sums``, the
    running sum of ``col`` up to and including the row."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by, ocols = list(by), _cols(order)
    ranged = cut_lineage(df.repartitionByRange(n, *[F.col(b) for b in by], *ocols)
                         .withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part", *by).orderBy(*ocols)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumn("_lpos", F.row_number().over(local))
    for col, name in sums.items():
        ranked = ranked.withColumn(f"_l_{name}", F.sum(col).over(upto))
    stats = ranged.groupBy("_part", *by).agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(col).alias(f"_t_{name}") for col, name in sums.items()])
    before = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    offsets = stats.select(
        "_part", *by, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_o_cnt"),
        F.sum("_cnt").over(whole).alias("_n"),
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums.values()])
    if not by:
        offsets = F.broadcast(offsets)  # one row per range partition
    cond = reduce(lambda a, b: a & b, [ranked[c].eqNullSafe(offsets[c]) for c in ["_part", *by]])
    j = ranked.join(offsets, cond).drop(offsets["_part"])
    for b in by:
        j = j.drop(offsets[b])
    if position:
        j = j.withColumn(position, (F.col("_o_cnt") + F.col("_lpos")).cast("bigint"))
    if count:
        j = j.withColumn(count, F.col("_n").cast("bigint"))
    for name in sums.values():
        j = j.withColumn(name, F.col(f"_o_{name}") + F.col(f"_l_{name}"))
    drop = ["_part", "_lpos", "_o_cnt", "_n", *[f"_{p}_{name}" for name in sums.values() for p in ("l", "o")]]
    return j.drop(*drop)


def global_rank(df: DataFrame, order: Sequence[str | Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``, which must be a total order
    (unique on the rows) so the result is deterministic."""
    return running_totals(df, by=[], order=order, sums={}, position=name, partitions=partitions)


def assign_batches(df: DataFrame, order: Sequence[str | Column], size: int, name: str = "batch",
                   rank: str | None = None) -> DataFrame:
    """Cut the rows, taken in ``order``, into consecutive batches of ``size`` numbered from 1;
    the last batch may be short."""
    r = rank or "_batch_rank"
    out = global_rank(df, order, r).withColumn(name, (F.floor((F.col(r) - 1) / F.lit(size)) + 1).cast("bigint"))
    return out if rank else out.drop(r)
