"""Near-duplicate embeddings by an exact range join in metric cells.

Cosine similarity of at least c is Euclidean distance of at most r = sqrt(2 - 2c) between
unit vectors. Pivot vectors divide the space: a vector's home is the cell of its nearest
pivot. By the triangle inequality a vector can only have a partner in another cell if that
cell's pivot is at most 2r farther away than its own, so it is copied to those cells and no
others; then each cell joins its own vectors with its visitors, independently.

Cells are cut into blocks of bounded size, so a cell with a third of all vectors is spread
over many tasks. Visitors stream past a block's own vectors, which are all that a task
holds in memory. Where vectors have no structure (every distance about the same), the bound
cannot exclude cells and the join compares all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.common import linked_groups, merge_labels, read
from kirana.session import cut_lineage

BLOCK = 8192            # own vectors held by one task
FEWEST, MOST = 16, 1024  # pivots


def _unit(vectors: pa.Array) -> np.ndarray:
    """The rows of a list column as unit vectors in double precision."""
    v = np.asarray(vectors.flatten()).astype(np.float64).reshape(len(vectors), -1)
    v = v / np.abs(v).max(1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _away(vectors: pa.Array, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * _unit(vectors) @ pivots.T))


def _homes(pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector's home cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                home = _away(batch.column(1).slice(at, 1024), pivots).argmin(1)
                yield pa.RecordBatch.from_arrays([pa.array(home.astype(np.int32))], names=["cell"])

    return run


def _copies(pivots: np.ndarray, reach: float, blocks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A copy of each vector for every block of every cell that may hold a partner; in its
    home cell, its id decides which block it belongs to, and it visits the others."""
    first = np.cumsum(blocks) - blocks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                away = _away(part.column(1), pivots)
                rows, cells = np.nonzero(away <= away.min(1, keepdims=True) + 2 * reach + 1e-9)
                copies = blocks[cells]
                rows, cells = np.repeat(rows, copies), np.repeat(cells, copies)
                block = np.arange(len(rows)) - np.repeat(np.cumsum(copies) - copies, copies)
                ids = np.asarray(part.column(0).fill_null(0)).astype(np.int64).view(np.uint64)
                turn = ((ids * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64)
                own = (cells == away.argmin(1)[rows]) & (block == turn[rows] % blocks[cells])
                yield pa.RecordBatch.from_arrays(
                    [pa.array((first[cells] + block).astype(np.int32)), pa.array(~own), part.column(0).take(pa.array(rows)),
                     part.column(1).take(pa.array(rows))], names=["block", "visitor", "id", "vector"])

    return run


class _Block:
    """A block's own vectors, the number of links of each, and groups of those linked."""

    def __init__(self, ids: pa.Array, vectors: pa.Array, least: float):
        self.ids, self.unit, self.least = ids, _unit(vectors), least
        self.single = self.unit.astype(np.float32)
        self.links = np.zeros(len(vectors), dtype=np.int64)
        self.labels = np.arange(len(vectors))

    def meet(self, ids: pa.Array, vectors: pa.Array) -> pa.RecordBatch | None:
        """Count the links of the rows given with the block's own. Single precision finds the
        candidates, double precision decides those near the limit. Returns one link for each row that has any."""
        unit = _unit(vectors)
        cosine = self.single @ unit.astype(np.float32).T
        near = cosine >= self.least - 1e-5
        if not near.any():
            return None
        a, b = np.nonzero(near & (cosine < self.least + 1e-5))
        for at in range(0, len(a), 65536):
            x, y = a[at:at + 65536], b[at:at + 65536]
            near[x, y] = np.einsum("ij,ij->i", self.unit[x], unit[y]) >= self.least
        self.links += near.sum(1)
        seen = np.flatnonzero(near.any(0))
        first = near[:, seen].argmax(0)
        own, other = np.nonzero(near[:, seen])
        self.labels = merge_labels(self.labels, first[other], own)
        return pa.RecordBatch.from_arrays([ids.take(pa.array(seen)), self.ids.take(pa.array(first)),
                                           pa.nulls(len(seen), pa.int64())], names=["a", "b", "links"])

    def end(self) -> pa.RecordBatch:
        """Each own vector with its number of links besides itself and a member of its group."""
        return pa.RecordBatch.from_arrays([self.ids, self.ids.take(pa.array(self.labels)), pa.array(self.links - 1)],
                                          names=["a", "b", "links"])


def _join(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows arrive sorted by block, a block's own vectors before its visitors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, own, block = None, [], None
        for batch in batches:
            keys = np.asarray(batch.column(0)).astype(np.int64) * 2 + np.asarray(batch.column(1).cast(pa.int8()))
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for s, e in zip(cuts, cuts[1:]):
                if e == s:
                    continue
                part = batch.slice(s, e - s)
                if now != keys[s] // 2:
                    yield from _finish(block, own, least)
                    now, own, block = keys[s] // 2, [], None
                if keys[s] % 2 == 0:
                    own.append(part)
                    continue
                if block is None and own:
                    block = yield from _start(own, least)
                if block is not None:
                    yield from _pass(block, part)
        yield from _finish(block, own, least)

    return run


def _pass(block: _Block, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, part.num_rows, 512):
        some = part.slice(at, 512)
        if (links := block.meet(some.column(2), some.column(3))) is not None:
            yield links


def _start(own: list[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(own).combine_chunks().to_batches()[0]
    block = _Block(table.column(2), table.column(3), least)
    yield from _pass(block, table)
    return block


def _finish(block: _Block | None, own: list[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    if block is None and own:
        block = yield from _start(own, least)
    if block is not None:
        yield block.end()


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   least_cosine: float = 0.9) -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links`` (other rows with a cosine of at least
    ``least_cosine``, exact in double precision), ``component_id`` (smallest id reachable over
    links, itself included) and ``kept`` (id = component_id).

    Vectors that are null, zero, or hold a null or non-finite component link with nothing.
    Vectors of different lengths, as of different models, are compared among their like, one
    length after another. Repeated rows count as others. A row with a null id counts as
    a partner but has no component (null) and is not kept. Other columns are not read; an
    empty table gives an empty result.
    """
    if not 0 < least_cosine <= 1:
        raise ValueError("least_cosine must be above 0 and at most 1")
    v = F.col("_v")
    single = dict(vectors.dtypes)[vector_col] == "array<float>"
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"),
                          F.col(vector_col).cast("array<float>" if single else "array<double>").alias("_v"))
    sound = (F.coalesce(F.size(v), F.lit(0)) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(v, lambda x: x != 0)
    sound = F.coalesce(sound, F.lit(False))
    alone = rows.where(~sound).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    lengths = sorted(r.n for r in rows.where(sound).select(F.size("_v").alias("n")).distinct().collect())
    parts = [_linked(rows.where(sound & (F.size("_v") == n)), least_cosine) for n in lengths]
    return reduce(DataFrame.union, parts, alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def _linked(rows: DataFrame, least_cosine: float) -> DataFrame:
    """(id, n_links, component_id) of vectors that all have one length."""
    packed = cut_lineage(rows.select("id", F.col("_v").alias("vector")))
    wanted = min(MOST, max(FEWEST, math.ceil(packed.count() / BLOCK)))
    chosen = packed.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(wanted).collect()
    pivots = _unit(pa.array([r.vector for r in chosen], pa.list_(pa.float64())))
    sizes = {r.cell: r["count"] for r in packed.mapInArrow(_homes(pivots), "cell int").groupBy("cell").count().collect()}
    blocks = np.array([max(1, math.ceil(sizes.get(i, 0) / BLOCK)) for i in range(len(pivots))])
    reach = math.sqrt(2 - 2 * least_cosine)
    kind = dict(packed.dtypes)["vector"]
    copies = packed.mapInArrow(_copies(pivots, reach, blocks), f"block int, visitor boolean, id bigint, vector {kind}")
    found = cut_lineage(copies.repartition("block").sortWithinPartitions("block", "visitor")
                        .mapInArrow(_join(least_cosine), "a bigint, b bigint, links bigint"))
    groups = cut_lineage(linked_groups(found.where("a <> b").select("a", "b")))
    counted = found.where("links is not null").select(F.col("a").alias("id"), F.col("links").alias("n_links"))
    return counted.join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "n_links", F.coalesce("root", "id").alias("component_id"))


def run_linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all embeddings at a cosine of 0.9."""
    return linked_vectors(read(spark, root, "embeddings"))
