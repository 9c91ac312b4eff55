"""Helpers shared by the text operators: table access, ASCII case, linked groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.session import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, whatever the session's locale; other letters stay."""
    return F.translate(text, UPPER, UPPER.lower())


def and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None, for code that holds back an unfinished group."""
    yield from batches
    yield None


def raw_texts(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null texts are empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of the linked positions a[i] and b[i]; a group's label is its
    smallest position. ``labels`` holds every position's label so far."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while not np.array_equal(up := parent[parent], parent):
            parent = up
        labels = parent[labels]


def linked_groups(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node that can
    be reached over the links.

    Alternating star contraction: every node's neighbours are attached to the smallest
    node that it sees, until nothing changes, which takes a number of rounds that grows with
    the logarithm of the longest chain. The minima are aggregates (combined before the
    shuffle) and are written to the checkpoint folder, so that a hub with a large share of
    all links joins plain shuffled rows, which adaptive execution can split.
    """
    def smallest(e: DataFrame) -> DataFrame:
        return cut_lineage(e.groupBy("a").agg(F.min("b").alias("m")))

    def tidy(e: DataFrame) -> DataFrame:
        return cut_lineage(e.where("a > b").distinct())

    e = tidy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = None
    while True:
        both = e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("a", F.least("a", "m").alias("m"))
        # every larger neighbour b of a now points at the smallest node seen from a
        e = tidy(e.select(F.col("b").alias("a"), F.col("a").alias("v")).join(low, "a")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")))
        low = smallest(e)
        e = tidy(e.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low))
        now = e.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            break
        state = now
    return e.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        e.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_totals(numbers: Column) -> Column:
    """For each entry of an array, the total up to and with it. Totals of chunks as long as
    the array's square root are added first, which keeps very long arrays affordable."""
    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0), lambda s, x: s + x)

    def of_chunks(chunks: Column) -> Column:
        return let(F.transform(chunks, total), lambda sums: F.flatten(F.transform(chunks, lambda chunk, k: let(
            total(F.slice(sums, F.lit(1), k)), lambda before: F.transform(
                chunk, lambda _, i: before + total(F.slice(chunk, F.lit(1), i + 1)))))))

    def chunked(width: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), width)
        return of_chunks(F.transform(starts, lambda s: F.slice(numbers, s, width)))

    return F.when(F.size(numbers) > 0, let(F.ceil(F.sqrt(F.size(numbers))).cast("int"), chunked)).otherwise(
        F.array().cast("array<int>"))


def around(gaps: Column, i: Column, reach: int = 40) -> Column:
    """The text just before and just after match ``i``, on a line each, at most ``reach`` long and not
    reaching into other matches; ``gaps`` is what stands before, between and after the matches."""
    return F.concat(F.right(F.get(gaps, i), F.lit(reach)), F.lit("\n"), F.left(F.get(gaps, i + 1), F.lit(reach)))


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of ``pattern``: array of (start, end, value,
    context), counted in code points, end exclusive; context is the text ``around`` a match."""
    def located(hits: Column, gaps: Column) -> Column:
        steps = F.transform(hits, lambda h, i: F.length(h) + F.length(F.get(gaps, i)))
        return let(running_totals(steps), lambda ends: F.transform(hits, lambda h, i: F.struct(
            (F.get(ends, i) - F.length(h)).alias("start"), F.get(ends, i).alias("end"), h.alias("value"),
            around(gaps, i).alias("context"))))

    none = F.array().cast("array<struct<start:int,end:int,value:string,context:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) > 0, let(F.split(text, pattern, -1), lambda gaps: located(hits, gaps))).otherwise(none))
