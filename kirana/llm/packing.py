"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence fill whole sequences first; what is left of each is a piece
shorter than a sequence. Every task packs its own rows:

1. The pieces' lengths, rounded up to units, form a histogram.
2. All combinations of up to three lengths that fill a sequence are listed, and non-negative
   least squares finds how often to repeat each of them to use up the histogram.
3. The repeats are rounded down and filled with pieces of the histogram.
4. The remaining pieces are packed greedily, the longest first, each into the fullest
   sequence with room for it.

Nothing is shuffled, and a task recomputed after a lost executor gives the same sequences,
as they depend on its own rows alone. A sequence is padded to full length unless its tokens
are exactly a power of two; a few last sequences are cut at powers of two to save padding.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from kirana.llm.common import raw_texts, read

UNITS = 64              # lengths are rounded up to 1/64 of a sequence for the histogram
HELD_TOKENS = 8 << 20   # tokens packed at a time by one task
WORDS_KEPT = 700_000    # words whose ids a task remembers


class WordIds(dict):
    """The ids of each word (lower-case UTF-8) under a lower-casing tokenizer that treats white
    space as a separator only, worked out when first asked for. Ids are little-endian unsigned
    32-bit integers."""

    PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize, self.runs = self.tokenizer.model.tokenize, {}
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: split.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100) if c != 0xF7}
        probes = ["a", "word", "déjà!", "straßen,", "ÿes***", "x-", "thetion..."]
        self.direct = all(self._plain(*self.PLAIN.fullmatch(w).groups()) == self._any(w) for w in probes)

    def _any(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _plain(self, letters: str, marks: str) -> bytes:
        """A word of Latin letters with marks after it, straight from the tokenizer's model."""
        ids = [t.id for t in self.tokenize(letters if letters.isascii() else letters.translate(self.letters))]
        out = struct.pack(f"<{len(ids)}I", *ids)
        if not marks:
            return out
        if marks not in self.runs:
            self.runs[marks] = b"".join(struct.pack("<I", t.id) for t in self.tokenize(marks))
        return out + self.runs[marks]

    def __missing__(self, raw: bytes) -> bytes:
        word = raw.decode("utf-8", "replace")
        plain = self.direct and self.PLAIN.fullmatch(word)
        self[raw] = out = self._plain(*plain.groups()) if plain else self._any(word)
        return out

    def of(self, text: bytes) -> bytes:
        """The ids of a text. A special token's name is matched before lower-casing, so a text
        that may hold one keeps its case."""
        if len(self) > WORDS_KEPT:
            self.clear()
            self.runs.clear()
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


@cache
def combinations(units: int = UNITS) -> np.ndarray:
    """All combinations of up to three lengths of 1 to ``units`` that add up to ``units``: a column
    for each, holding how many pieces of each length it takes."""
    found = [(units,), *((a, units - a) for a in range(1, units // 2 + 1)),
             *((a, b, units - a - b) for a in range(1, units // 3 + 1) for b in range(a, (units - a) // 2 + 1))]
    out = np.zeros((units, len(found)))
    for k, lengths in enumerate(found):
        for x in lengths:
            out[x - 1, k] += 1
    return out


def repeats(histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to repeat each combination so that the pieces used
    come close to ``histogram``. Accelerated projected gradient; rounded down, never using more
    pieces than there are."""
    a = combinations(len(histogram))
    step = 1 / np.linalg.norm(a @ a.T, 2)
    x = y = np.zeros(a.shape[1])
    momentum = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - step * (a.T @ (a @ y - histogram)))
        after = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        y, x, momentum = new + (momentum - 1) / after * (new - x), new, after
    counts, left = np.zeros(len(x), dtype=np.int64), histogram.astype(np.int64)
    for k in np.argsort(-x, kind="stable"):
        if x[k] < 0.5:
            break
        need = a[:, k].astype(np.int64)
        used = need > 0
        n = min(int(x[k] + 0.5), int((left[used] // need[used]).min()))
        counts[k] = n
        left -= n * need
    return counts


def pack(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths`` (each from 1 to ``size``); every piece lies in one."""
    units = np.ceil(lengths * UNITS / size).astype(int)
    waiting: dict[int, list[int]] = defaultdict(list)
    for i in np.argsort(lengths, kind="stable").tolist():
        waiting[int(units[i])].append(i)
    a, out = combinations(), []
    for k, n in enumerate(repeats(np.bincount(units - 1, minlength=UNITS)).tolist()):
        takes = [(u + 1, int(a[u, k])) for u in np.flatnonzero(a[:, k])] if n else []
        out += [[waiting[u].pop() for u, m in takes for _ in range(m)] for _ in range(n)]
    room: dict[int, list[list[int]]] = defaultdict(list)    # open sequences by free tokens
    for i in sorted((i for held in waiting.values() for i in held), key=lambda i: (-lengths[i], i)):
        need = int(lengths[i])
        free = min((r for r, held in room.items() if held and r >= need), default=None)
        target = [] if free is None else room[free].pop()
        if free is None:
            out.append(target)
        target.append(i)
        room[(size if free is None else free) - need].append(target)
    return out


def _pieces(docs: list[tuple[int, int]], size: int) -> list[tuple[int, int, int]]:
    """(document's position, start, length): whole sequences, then the rest."""
    return [(d, s, min(size, n - s)) for d, n in docs for s in range(0, n, size)]


def _sequences(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (piece, start in it, length). Those less than half full are joined and cut
    again at powers of two, which need no padding."""
    full, loose = [], []
    for s in pack(np.array(lengths, dtype=np.int64), size):
        (full if 2 * sum(lengths[i] for i in s) > size else loose).append([(i, 0, lengths[i]) for i in s])
    parts = [p for s in loose for p in s]
    left = sum(p[2] for p in parts)
    while left:
        take = min(size, 1 << (left.bit_length() - 1))
        left -= take
        now = []
        while take:
            i, start, n = parts.pop()
            now.append((i, start, min(n, take)))
            if n > take:
                parts.append((i, start + take, n - take))
            take -= now[-1][2]
        full.append(now)
    return full


def _packer(tokenizer: str, size: int, end_id: int, make: Callable[[list[tuple]], pa.RecordBatch]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = WordIds(tokenizer).of, np.array([end_id], dtype="<u4").tobytes()
        number = TaskContext.get().partitionId() << 40
        ids: list = []
        texts: list[bytes] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            pieces = _pieces([(i, len(t) // 4) for i, t in enumerate(texts)], size)
            rows = []
            for s in _sequences([p[2] for p in pieces], size):
                at = 0
                for piece, start, n in s:
                    doc, first, _ = pieces[piece]
                    first += start
                    rows.append((ids[doc], first, n, texts[doc][4 * first:4 * (first + n)], len(texts[doc]) // 4, number, at))
                    at += n
                number += 1
            for k in range(0, len(rows), 4096):
                yield make(rows[k:k + 4096])

        held = 0
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                new = [ids_of(t) + end for t in raw_texts(part.column(1))]
                ids += part.column(0).to_pylist()
                texts += new
                held += sum(map(len, new)) // 4
                if held >= HELD_TOKENS:
                    yield from packed()
                    ids, texts, held = [], [], 0
        if texts:
            yield from packed()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048,
                   end_id: int = 1, digest: bool = False) -> DataFrame:
    """One row per piece: id, start, length, ids, doc_tokens, sequence_id, offset.

    A document is its text's ids followed by ``end_id``; start counts the ids before the piece,
    doc_tokens all of the document's. Pieces of a sequence follow each other from offset 0. Null
    and empty texts are documents of the one id ``end_id``. Rows with repeated or null ids are
    packed like others. Other columns are not read.

    ``tokenizer``: path of a tokenizer file (JSON) that separates words by white space. ``digest``:
    return ids_crc32 (CRC-32 of the little-endian ids) instead of the ids, for comparing runs.
    """
    if size < UNITS or size & (size - 1):
        raise ValueError(f"size must be a power of two of at least {UNITS}")
    kind = dict(docs.dtypes)[id_col]
    names = [id_col, "start", "length", "ids_crc32" if digest else "ids", "doc_tokens", "sequence_id", "offset"]
    arrow = docs.select(id_col).limit(0).toArrow().schema.field(0).type

    def make(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        if digest:
            tokens = pa.array([zlib.crc32(x) for x in columns[3]], pa.int64())
        else:
            ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in columns[3]])]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(columns[3]), "<u4").astype(np.int32)))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], arrow), *(pa.array(columns[k], pa.int64()) for k in (1, 2)), tokens,
                                           *(pa.array(columns[k], pa.int64()) for k in (4, 5, 6))], names=names)

    schema = f"`{id_col}` {kind}, start bigint, length bigint, {names[3]} {'bigint' if digest else 'array<int>'}, " \
             "doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(_packer(tokenizer, size, end_id, make), schema)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a digest of each piece's ids."""
    return pack_documents(read(spark, root, "documents"), default_tokenizer(), digest=True)
