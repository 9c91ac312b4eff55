"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint summarises a text's word shingles in 64 bits; near copies differ in few
bits. Linked pairs are found exactly, without comparing all pairs:

- The 64 bits are cut into pieces such that two fingerprints within ``max_bits`` are within
  a piece's own small threshold in at least one piece (thresholds 1, 0, 0, ... add up to
  just enough for that).
- The anchors of a piece are the words of a covering code: every value lies within the
  code's covering radius of an anchor. A fingerprint is copied to every anchor within
  radius + threshold, so both sides of a linked pair meet at the anchor nearest to either.
- Each anchor's fingerprints are compared on all 64 bits, independently of other anchors.

The piece with threshold 1 uses a Hamming code (radius 1: an eighth to a sixteenth of the
values are anchors), which takes a third fewer copies than one anchor for each value; pieces
with threshold 0 use every value as an anchor (radius 0, one copy).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.common import and_end, linked_groups, merge_labels, raw_texts, read
from kirana.session import cut_lineage

SEED = 42
FIRST_PIECE = 22        # bits of the piece that may differ in one bit
HAMMING = 15            # of these, the bits under the Hamming code
BLOCK = 2048            # an anchor with more fingerprints is compared in pairs of blocks of this size


def text_fingerprint(text: bytes, shingle: int = 4) -> int:
    """The 64-bit fingerprint of a UTF-8 text: lower-case A-Z, words between ASCII white
    space, XXH64 of every run of ``shingle`` words (the whole text if it has fewer); a bit is
    set if it is set in over half of the hashes. A text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    count = len(words) - shingle + 1
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 1 << 16):
        runs = zip(*(words[at + k:min(at + (1 << 16), count) + k] for k in range(shingle)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 4) -> DataFrame:
    """(id_col, fingerprint) for every row of ``docs``; the fingerprint is a signed long."""
    source = docs.select(F.col(id_col).alias(id_col), F.col(text_col).cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_fingerprint(t, shingle) for t in raw_texts(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=[id_col, "fingerprint"])

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, fingerprint bigint")


def _pieces(max_bits: int) -> list[tuple[int, int, int]]:
    """(lowest bit, bits, threshold) of each piece. With the thresholds plus one adding up to
    more than ``max_bits``, a linked pair cannot exceed the threshold in every piece."""
    if not 0 <= max_bits <= 8:
        raise ValueError("max_bits must be between 0 and 8")
    if max_bits < 2:
        widths = [32, 32][:max_bits + 1]
        return [(32 * i, w, 0) for i, w in enumerate(widths)]
    cuts = np.linspace(FIRST_PIECE, 64, max_bits).round().astype(int).tolist()
    return [(0, FIRST_PIECE, 1), *((a, b - a, 0) for a, b in zip(cuts, cuts[1:]))]


def _errors() -> list[np.ndarray]:
    """For each Hamming syndrome, the changes of at most two bits (radius 1 + threshold 1)
    that lead from a value with this syndrome to an anchor (an anchor's syndrome is 0)."""
    single = [1 << i for i in range(FIRST_PIECE)]
    changes = np.array([0, *single, *(a | b for a in single for b in single if a < b)], dtype=np.int64)
    return [changes[_syndrome(changes) == s] for s in range(HAMMING + 1)]


def _syndrome(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), dtype=np.int64)
    for i in range(HAMMING):
        out ^= ((values >> i) & 1) * (i + 1)
    return out


def _anchors(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    pieces, errors = _pieces(max_bits), _errors()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                prints = np.asarray(whole.column(0).slice(at, 4096)).astype(np.int64)
                cells, copies = [], []
                for n, (low, bits, threshold) in enumerate(pieces):
                    part = (prints.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << bits) - 1)
                    if not threshold:
                        cells.append(part | n << 40)
                        copies.append(prints)
                        continue
                    kind = _syndrome(part)
                    for s, change in enumerate(errors):
                        own = np.flatnonzero(kind == s)
                        cells.append((part[own, None] ^ change).ravel() | n << 40)
                        copies.append(np.repeat(prints[own], len(change)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells)), pa.array(np.concatenate(copies))],
                                                 names=["anchor", "fingerprint"])

    return run


def _forest(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect everything within ``max_bits`` in ``prints``: each fingerprint that
    has links, with the first one of its group."""
    labels = np.arange(len(prints))
    bits = prints.view(np.uint64)
    for at in range(0, len(prints), 512):
        a, b = np.nonzero(np.bitwise_count(bits[at:at + 512, None] ^ bits[None, at + 1:]) <= max_bits)
        later = a <= b                     # each pair once, none with itself
        if later.any():
            labels = merge_labels(labels, a[later] + at, b[later] + at + 1)
    linked = np.flatnonzero(labels != np.arange(len(prints)))
    return prints[linked], prints[labels[linked]]


def _compare(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the fingerprints of each group; rows arrive sorted by (anchor, one, two)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in and_end(batches):
            new = None if batch is None else [np.asarray(c) for c in batch.columns]
            rows = new if held is None else held if new is None else [np.concatenate(x) for x in zip(held, new)]
            if rows is None or not len(rows[0]):
                continue
            starts = np.flatnonzero(np.concatenate([[True], np.any([np.diff(k) != 0 for k in rows[:3]], axis=0)]))
            ends = np.append(starts[1:], len(rows[0]))
            if batch is not None:          # the last group may go on in the next batch
                held = [r[starts[-1]:] for r in rows]
                starts, ends = starts[:-1], ends[:-1]
            a, b = [], []
            for s, e in zip(starts.tolist(), ends.tolist()):
                if e - s > 1:
                    x, y = _forest(rows[3][s:e], max_bits)
                    if len(x):
                        a.append(x)
                        b.append(y)
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of ``prints`` that connect all pairs
    differing in at most ``max_bits`` bits: the groups are exact, a dense group is given by
    a tree of its links instead of all pairs."""
    cells = prints.select("fingerprint").distinct().mapInArrow(_anchors(max_bits), "anchor bigint, fingerprint bigint")
    crowded = cells.groupBy("anchor").count().where(F.col("count") > BLOCK)
    spread = cut_lineage(crowded.select("anchor", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    # A crowded anchor is cut into blocks, and each pair of blocks is a group of its own.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    groups = (cells.join(spread, "anchor", "left")
              .withColumn("own", F.coalesce(own, F.lit(0)))
              .withColumn("other", F.explode(F.when(F.col("blocks") > 1, F.expr(
                  "filter(sequence(0, blocks - 1), i -> i <> own)")).otherwise(F.array(F.lit(0)))))
              .select("anchor", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "fingerprint"))
    return (groups.repartition("anchor", "one", "two").sortWithinPartitions("anchor", "one", "two")
            .mapInArrow(_compare(max_bits), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (signed long) and ``component_id``, the
    smallest id that can be reached over links of at most ``max_bits`` differing bits.

    Null and empty texts have fingerprint 0 and are linked like any others. Repeated rows
    share a fingerprint, so they fall into one component. Rows with a null id keep it; a
    component of such rows alone has a null id. Other columns are not read. An empty table
    gives an empty result.
    """
    own = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    groups = linked_groups(fingerprint_links(own, max_bits))
    first = cut_lineage(own.groupBy("fingerprint").agg(F.min(id_col).alias("_first")))
    rooted = cut_lineage(first.join(groups, F.col("fingerprint") == F.col("node"), "left")
                         .select("fingerprint", F.coalesce("root", "fingerprint").alias("_root"), "_first"))
    smallest = cut_lineage(rooted.groupBy("_root").agg(F.min("_first").alias("component_id")))
    members = cut_lineage(rooted.join(smallest, "_root").select("fingerprint", "component_id"))
    return own.join(members, "fingerprint").select(id_col, "fingerprint", "component_id")


def run_near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: 4-word shingles, at most 4 bits."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
