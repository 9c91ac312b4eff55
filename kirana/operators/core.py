"""Row selection, ordered collection and table mutations as aggregates and joins.

First-wins and last-wins rules are aggregates (``min_by`` / ``max_by`` over a struct of
the whole row) rather than windows: the aggregate combines map-side, so a key holding a
large share of the rows never has to be sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return cols[0] if len(cols) == 1 else F.struct(*cols)


def _pick_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], fn) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = fn(F.struct(*[F.col(c) for c in rest]), _order_struct(order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The row with the greatest ``order`` per key (a later row overwrites an earlier one).
    ``order`` must break all ties, e.g. end with a unique column."""
    return _pick_by(df, keys, order, F.max_by)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The row with the smallest ``order`` per key (the first row wins)."""
    return _pick_by(df, keys, order, F.min_by)


def collect_ordered(df: DataFrame, keys: Sequence[str], value: str | Column, order: Sequence[str | Column],
                    name: str = "values") -> DataFrame:
    """The list of ``value`` per key in ``order``, duplicates kept."""
    v = F.col(value) if isinstance(value, str) else value
    pairs = F.collect_list(F.struct(_order_struct(order).alias("o"), v.alias("v")))
    return df.groupBy(*keys).agg(F.transform(F.array_sort(pairs), lambda x: x["v"]).alias(name))


def split_rejects(df: DataFrame, checks: Sequence[tuple[str, Column]],
                  reason: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Tag every row with the name of its first failing check; returns (accepted, rejected).
    Accepted plus rejected is the input, row for row."""
    expr = F.lit(None).cast("string")
    for name, failed in reversed(list(checks)):
        expr = F.when(failed, F.lit(name)).otherwise(expr)
    tagged = df.withColumn(reason, expr)
    return tagged.where(F.col(reason).isNull()).drop(reason), tagged.where(F.col(reason).isNotNull())


def upsert(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The next version of ``target``: rows whose key appears in ``rows`` are replaced whole,
    new keys are added, all other rows stay."""
    kept = target.join(rows.select(*keys), list(keys), "left_anti").select(*target.columns)
    return kept.unionByName(rows.select(*target.columns))


def apply_patch(target: DataFrame, patch: DataFrame, keys: Sequence[str], fields: Sequence[str],
                changed: str | None = "changed") -> DataFrame:
    """Set only the named fields of matching rows, possibly to null.

    ``patch`` holds the keys, the new values under the field names and, when ``changed``
    is given, an array naming the fields to set on each row; without it every listed
    field is set. Rows of ``target`` without a patch row are untouched.
    """
    p = patch.select(*keys, *[F.col(f).alias(f"_new_{f}") for f in fields],
                     *([F.col(changed).alias("_changed")] if changed else []), F.lit(True).alias("_hit"))
    j = target.join(p, list(keys), "left")
    out = []
    for c in target.columns:
        if c in fields:
            sel = F.col("_hit").isNotNull()
            if changed:
                sel = sel & F.coalesce(F.array_contains(F.col("_changed"), F.lit(c)), F.lit(False))
            out.append(F.when(sel, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def delete_matching(target: DataFrame, keys: DataFrame, on: Sequence[str], pred: Column | None = None) -> DataFrame:
    """Remove the rows of ``target`` whose ``on`` columns appear in ``keys`` and that satisfy
    ``pred``, a condition on the target row (all listed rows when it is omitted)."""
    listed = keys.select(*on).distinct()
    if pred is None:
        return target.join(listed, list(on), "left_anti").select(*target.columns)
    flagged = target.join(listed.withColumn("_listed", F.lit(True)), list(on), "left")
    doomed = F.coalesce(F.col("_listed"), F.lit(False)) & F.coalesce(pred, F.lit(False))
    return flagged.where(~doomed).select(*target.columns)


def hot_keys(df: DataFrame, key: str | Sequence[str], share: float | None = None) -> DataFrame:
    """Keys holding at least ``share`` of the rows of ``df``: at most ``1 / share`` keys, so
    the result is small enough to broadcast whatever the size of ``df``. Without ``share``,
    a key is hot from half a shuffle partition's part of the rows, or 1%. Counts combine
    map-side and are compared with the one-row total."""
    if share is None:
        share = min(0.01, 0.5 / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = [key] if isinstance(key, str) else list(key)
    known = reduce(and_, [F.col(k).isNotNull() for k in keys])
    counts = df.where(known).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))     # also read for the total
    total = counts.agg(F.sum("_n").alias("_total"))
    return (counts.crossJoin(F.broadcast(total)).where(F.col("_n") >= F.lit(share) * F.col("_total"))
            .select(*keys))


def salted_lookup(big: DataFrame, dim: DataFrame, key: str | Sequence[str], how: str = "left", buckets: int = 32,
                  share: float | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Join ``big`` with ``dim`` (one row per key) so that no key of ``big`` lands in one
    task: rows of hot keys (see ``hot_keys``) are spread over ``buckets`` salt values and
    only those keys' ``dim`` rows are repeated once per salt value; other keys keep salt 0.
    The hot-key list is bounded by ``1 / share`` rows and broadcast. Hotness only balances
    load, so ``hot`` may come from a cheaper source than ``big`` itself, such as the raw
    key column of the table ``big`` was derived from."""
    keys = [key] if isinstance(key, str) else list(key)
    hot = F.broadcast((hot if hot is not None else hot_keys(big, keys, share)).withColumn("_hot", F.lit(True)))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(buckets))
    no_key = reduce(or_, [F.col(k).isNull() for k in keys])      # matches nothing, so it may go anywhere
    b = (big.join(hot, keys, "left")
         .withColumn("_salt", F.when(F.col("_hot") | no_key, spread).otherwise(F.lit(0)).cast("int")).drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    d = dim.join(hot, keys, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return b.join(d, [*keys, "_salt"], how).drop("_salt")
