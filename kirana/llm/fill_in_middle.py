"""Texts rearranged so that a model learns to fill in their middle.

Each text is cut at two unit boundaries (of lines or of characters) into prefix, middle and
suffix, and the middle is moved to the end behind marks. Where a batch's texts may be cut is held
as one compressed set of byte positions, in blocks of 65,536: a block keeps a sorted array, a
bitmap or runs, whichever is smallest, and the number of boundaries before it. The k-th boundary
of a text is then found by searching the blocks' counts and selecting inside one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.common import read

BLOCK = 1 << 16
ROWS_AT_ONCE = 1024


class Boundaries:
    """A set of positions, built from a mask: ``rank`` counts the members below a position, ``select``
    gives the k-th member (from 0)."""

    def __init__(self, mask: np.ndarray):
        self.blocks = []
        counts = [0]
        for start in range(0, len(mask), BLOCK):
            part = mask[start:start + BLOCK]
            size = int(np.count_nonzero(part))
            edges = np.flatnonzero(np.diff(part.view(np.int8), prepend=0, append=0))
            if 2 * len(edges) < min(2 * size, BLOCK // 8):        # a run takes two numbers, a bitmap an eighth of the block
                runs = edges.reshape(-1, 2)
                self.blocks.append(("runs", runs[:, 0], np.cumsum(np.append(0, runs[:, 1] - runs[:, 0]))))
            elif 2 * size <= BLOCK // 8:
                self.blocks.append(("array", np.flatnonzero(part).astype(np.uint16), None))
            else:
                bits = np.packbits(part)
                self.blocks.append(("bitmap", bits, np.cumsum(np.append(0, np.bitwise_count(bits)), dtype=np.int64)))
            counts.append(size)
        self.before = np.cumsum(counts)

    def __len__(self) -> int:
        return int(self.before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """How many members lie below each position. Positions ascend."""
        out = np.empty(len(positions), dtype=np.int64)
        for k, here in _by_block(positions // BLOCK):
            if k >= len(self.blocks):
                out[here] = len(self)
                continue
            kind, members, sums = self.blocks[k]
            at = positions[here] - k * BLOCK
            if kind == "array":
                below = np.searchsorted(members, at)
            elif kind == "runs":
                run = np.searchsorted(members, at, side="right") - 1
                below = np.where(run < 0, 0, np.minimum(sums[run] + at - members[run], sums[run + 1]))
            else:
                byte = np.minimum(at // 8, len(members) - 1)
                below = sums[byte] + np.bitwise_count(members[byte] & ~(0xFF >> (at - byte * 8)) & 0xFF)
            out[here] = self.before[k] + below
        return out

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members with these ranks, each from 0 and below the set's size. Ranks ascend."""
        out = np.empty(len(ranks), dtype=np.int64)
        for k, here in _by_block(np.searchsorted(self.before, ranks, side="right") - 1):
            kind, members, sums = self.blocks[k]
            at = ranks[here] - self.before[k]
            if kind == "array":
                found = members[at].astype(np.int64)
            elif kind == "runs":
                run = np.searchsorted(sums, at, side="right") - 1
                found = members[run] + at - sums[run]
            else:
                byte = np.searchsorted(sums, at, side="right") - 1
                bits = np.cumsum(np.unpackbits(members[byte][:, None], axis=1), axis=1)
                found = byte * 8 + np.argmax(bits == (at - sums[byte] + 1)[:, None], axis=1)
            out[here] = k * BLOCK + found
        return out


def _by_block(blocks: np.ndarray) -> Iterator[tuple[int, slice]]:
    """(block, where it stands) for ascending block numbers."""
    edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
    return ((int(blocks[a]), slice(a, b)) for a, b in zip(edges, edges[1:]) if b > a)


@dataclass(frozen=True)
class Plan:
    """How texts are rearranged. ``unit``: cut between ``lines`` or ``characters``. ``share``: percent of texts
    that are rearranged at all, ``suffix_first``: percent of these that start with the suffix. ``marks`` stand
    before prefix, suffix and middle; a text that holds one of them stays as it is."""
    unit: str = "lines"
    share: int = 100
    suffix_first: int = 50
    marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    seed: int = 7

    def __post_init__(self):
        if self.unit not in ("lines", "characters"):
            raise ValueError(f"unit must be 'lines' or 'characters', not {self.unit!r}")
        if len(set(self.marks)) < 3 or any(m[:1] in other[1:] for m in self.marks for other in self.marks):
            raise ValueError("marks must differ and not hold a mark's first character again")


def boundaries(texts: np.ndarray, ends: np.ndarray, unit: str) -> Boundaries:
    """The last byte of each unit, for texts that follow each other in UTF-8 and end before ``ends``."""
    if unit == "lines":
        last = texts == ord("\n")
    else:
        last = np.append((texts[1:] & 0xC0) != 0x80, True)[:len(texts)]      # the next byte starts a character
    last[ends[ends > 0] - 1] = True
    return Boundaries(last)


def _choices(ids: list, seed: int) -> np.ndarray:
    """Four numbers for each row, which depend on its id alone."""
    hashes = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(hashes, ">u4").reshape(-1, 4).astype(np.int64)


def rearrange_texts(ids: list, texts: list[bytes], plan: Plan) -> list[tuple]:
    """(text, form, units, length of prefix, length of middle) for each text, lengths in code points."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    held = boundaries(np.frombuffer(b"".join(texts), np.uint8), ends[sizes > 0], plan.unit)
    first = held.rank(starts)
    units = held.rank(ends) - first
    choice = _choices(ids, plan.seed)
    cuts = np.sort(choice[:, :2] % (units + 1)[:, None], axis=1)     # how many units come before each cut
    wanted = (first[:, None] + cuts - 1).ravel()
    offsets = np.repeat(starts, 2)
    inside = cuts.ravel() > 0
    offsets[inside] = held.select(wanted[inside]) + 1
    offsets = (offsets.reshape(-1, 2) - starts[:, None]).tolist()

    marks = [m.encode() for m in plan.marks]
    out = []
    for text, n, (a, b), (_, _, whether, form) in zip(texts, units.tolist(), offsets, choice.tolist()):
        if not text or whether % 100 >= plan.share or any(m in text for m in marks):
            out.append((text, "plain", n, None, None))
            continue
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        spm = form % 100 < plan.suffix_first
        made = (marks[1], suffix, marks[0], prefix) if spm else (marks[0], prefix, marks[1], suffix)
        out.append((b"".join([*made, marks[2], middle]), "spm" if spm else "psm", n, len(prefix.decode()), len(middle.decode())))
    return out


def rearrange(docs: DataFrame, plan: Plan = Plan(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, text, form, units, prefix_chars and middle_chars.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain: the text as it was,
    without lengths. Null texts are empty, and empty texts are plain. Cuts and form depend on the id and
    the seed alone, so repeated ids are cut alike and a repeated run gives the same texts. Other columns
    are not read.
    """
    arrow = docs.select(id_col).limit(0).toArrow().schema.field(0).type
    names = [id_col, "text", "form", "units", "prefix_chars", "middle_chars"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(k, ROWS_AT_ONCE)
                ids = part.column(0).to_pylist()
                texts = [t or b"" for t in part.column(1).cast(pa.large_binary()).to_pylist()]
                columns = zip(*rearrange_texts(ids, texts, plan))
                text = pa.array(next(columns), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow), text, *(pa.array(c, t) for c, t in zip(columns, kinds[1:]))], names=names)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {dict(docs.dtypes)[id_col]}, text string, form string, units bigint, prefix_chars bigint, middle_chars bigint")


def restore(text: Column, form: Column, marks: tuple[str, str, str] = Plan.marks) -> Column:
    """The text as it was before ``rearrange``."""
    quoted = "|".join(r"\Q" + m + r"\E" for m in marks)
    parts = F.split(text, quoted, -1)
    first, second, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(text)


def run_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged, with digests of the new text and of the text restored from it."""
    made = rearrange(read(spark, root, "documents"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
