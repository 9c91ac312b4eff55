"""Benchmark decontamination: BM25 search of every training passage in an index of test items.

The index holds the test items' words. Every text is read as overlapping passages, each twice
as long as the longest item, so that an item copied into a text lies whole in one passage.
Block-max WAND retrieves all items above their threshold for a passage: posting lists know the
largest weight in each block of items, and items that cannot reach the threshold are skipped
without being scored. Passages for which this holds of every block are set aside first. An item's threshold is the lowest score that a passage holding enough
of its word runs can have, so retrieval loses nothing that the check after it would accept.

A retrieved item counts as leaked if the passage holds at least the given share of the
question's five-word runs and, if the items have answers, of the answer's words too.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.common import read

RUN = 5                 # words of a run
K1, B = 1.2, 0.75       # BM25
BLOCK = 8               # items in a block
PART = 50_000           # items in one index; more items make more indexes
MARKS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The text's words in lower case: runs of ASCII letters and digits and of all other scripts' characters."""
    return (text or "").lower().encode("utf-8", "replace").translate(MARKS).split()


def runs_of(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """All runs of ``RUN`` words; of fewer words, the whole."""
    return set(zip(*(words[k:] for k in range(RUN)))) if len(words) >= RUN else {tuple(words)} if words else set()


def most_lost(weights: list[float], broken: int) -> float:
    """The largest weight of words that can be missing from an item while at most ``broken`` of its
    runs are. Missing words in the item's middle break four runs more than they are words; at
    its ends, as many as they are."""
    budget = broken + RUN - 1
    never = np.full(budget + 1, -np.inf)
    kept, gone = never.copy(), never.copy()
    kept[0], first = 0.0, True
    for w in weights:
        new = never.copy()
        new[1:] = gone[:-1]
        opening = 1 if first else RUN
        new[opening:] = np.maximum(new[opening:], kept[:budget + 1 - opening])
        kept, gone, first = np.maximum(kept, gone), new + w, False
    return float(max(0.0, kept[:broken + 1].max(), gone.max()))


class Index:
    """An inverted index of test items; weights are divided by the item's threshold, so an item
    is retrieved when its score reaches 1."""

    def __init__(self, items: list[tuple[int, str, str | None]], share: float):
        self.share = share
        self.items = [(i, words_of(q), words_of(a)) for i, q, a in items]
        self.items = [x for x in self.items if x[1]]
        self.runs = [runs_of(q) for _, q, _ in self.items]
        self.half = max((len(q) for _, q, _ in self.items), default=1)
        holders = Counter(w for _, q, _ in self.items for w in set(q))
        mean = sum(len(q) for _, q, _ in self.items) / max(1, len(self.items))
        postings: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        for n, (_, q, _) in enumerate(self.items):
            weights = {}
            for w, times in Counter(q).items():
                rare = math.log(1 + (len(self.items) - holders[w] + 0.5) / (holders[w] + 0.5))
                weights[w] = rare * times * (K1 + 1) / (times + K1 * (1 - B + B * len(q) / mean))
            broken = int((1 - share) * len(self.runs[n]) + 1e-9)
            least = max(sum(weights.values()) - most_lost([weights[w] for w in q], broken), min(weights.values()))
            for w, x in weights.items():
                postings[w].append((n, x / least))
        self.number = {w: k for k, w in enumerate(postings)}
        self.lists = []                            # items, weights, largest weight by block of items
        for p in postings.values():
            most: dict[int, float] = defaultdict(float)
            for n, x in p:
                most[n // BLOCK] = max(most[n // BLOCK], x)
            self.lists.append(([n for n, _ in p], [x for _, x in p], most))
        self.bound = [max(most.values()) for _, _, most in self.lists]
        # the blocks' largest weights once more, for all lists in a row: number of the block of items, weight
        peaks = [list(most.items()) for _, _, most in self.lists]
        self.first = np.cumsum([0, *map(len, peaks), 0])
        self.block = np.array([b for p in peaks for b, _ in p], dtype=np.int64)
        self.peak = np.array([x for p in peaks for _, x in p])

    def promising(self, terms: np.ndarray, passages: int) -> np.ndarray:
        """The passages in which some block of items may hold one that reaches its threshold. Passage
        k covers the k-th stretch of ``half`` words and the next."""
        stretch, none = np.arange(len(terms)) // self.half, len(self.lists)
        pairs = np.unique(np.concatenate([stretch * (none + 1) + terms, (stretch - 1) * (none + 1) + terms]))
        at, term = np.divmod(pairs, none + 1)
        use = (at >= 0) & (at < passages) & (term < none)
        at, term = at[use], term[use]
        counts = self.first[term + 1] - self.first[term]
        entry = np.arange(counts.sum()) + np.repeat(self.first[term] - np.cumsum(counts) + counts, counts)
        blocks = -(-len(self.items) // BLOCK)
        sums = np.bincount(np.repeat(at, counts) * blocks + self.block[entry], self.peak[entry], minlength=passages * blocks)
        return np.flatnonzero((sums.reshape(passages, blocks) >= 1 - 1e-6).any(1))

    def retrieve(self, terms: list[int]) -> Iterator[int]:
        """Every item with a score of at least 1 for a passage with these terms."""
        end = len(self.items)
        open_lists = [[self.lists[t][0][0], 0, *self.lists[t], self.bound[t]] for t in terms]   # item, position, items, weights, blocks, bound
        while open_lists:
            open_lists.sort(key=lambda x: x[0])
            reach, pivot = 0.0, -1
            for k, x in enumerate(open_lists):
                reach += x[5]
                if reach >= 1 - 1e-9:
                    pivot = k
                    break
            if pivot < 0:
                return
            item = open_lists[pivot][0]
            while pivot + 1 < len(open_lists) and open_lists[pivot + 1][0] == item:
                pivot += 1
            front = open_lists[:pivot + 1]
            for x in front:                        # move to the pivot item, or past it
                x[1] = _seek(x[2], x[1], item)
            block = item // BLOCK
            if sum(x[4].get(block, 0.0) for x in front) < 1 - 1e-9:
                # nothing in this block of items can reach it, unless another list joins in
                following = open_lists[pivot + 1][0] if pivot + 1 < len(open_lists) else end
                beyond = max(item + 1, min((block + 1) * BLOCK, following))
            else:
                if sum(x[3][x[1]] for x in front if x[1] < len(x[2]) and x[2][x[1]] == item) >= 1 - 1e-9:
                    yield item
                beyond = item + 1
            for x in front:
                x[1] = _seek(x[2], x[1], beyond)
                x[0] = x[2][x[1]] if x[1] < len(x[2]) else end
            open_lists = [x for x in open_lists if x[0] < end]

    def leaks(self, text: str | None) -> list[dict]:
        """The items leaked into ``text``: item, and the shares of the question and of the answer found."""
        words = words_of(text)
        none = len(self.lists)
        if not words or not self.items:
            return []
        terms = np.fromiter(map(self.number.get, words, repeat(none)), dtype=np.int64, count=len(words))
        found: dict[int, dict] = {}
        passages = max(1, -(-len(words) // self.half) - 1)
        some = max(1, (1 << 21) // (len(self.items) // BLOCK + 1))      # bounds the table of passages and blocks
        promising = (at + self.promising(terms[at * self.half:(at + some + 1) * self.half], min(some, passages - at))
                     for at in range(0, passages, some))
        for k in chain.from_iterable(x.tolist() for x in promising):
            s, e = k * self.half, min(len(words), (k + 2) * self.half)
            distinct = np.unique(terms[s:e])
            runs = None
            for n in self.retrieve([t for t in distinct.tolist() if t != none]):
                runs = runs or runs_of(words[s:e])
                item, question, answer = self.items[n]
                own = self.runs[n]
                if len(question) < RUN:
                    part = float(any(tuple(words[k:k + len(question)]) == tuple(question) for k in range(s, e)))
                else:
                    part = len(own & runs) / len(own)
                near = set(words[max(0, s - self.half):e + self.half])
                answered = sum(w in near for w in set(answer)) / len(set(answer)) if answer else None
                if part >= self.share and (answered is None or answered >= self.share):
                    if n not in found or part > found[n]["overlap"]:
                        found[n] = {"item": item, "overlap": part, "answer_overlap": answered}
        return [found[n] for n in sorted(found)]


def _seek(items: list[int], at: int, item: int) -> int:
    """The first position from ``at`` on with an item of at least ``item``."""
    step = 1
    while at + step < len(items) and items[at + step] < item:
        step *= 2
    low, high = at, min(len(items), at + step + 1)
    while low < high:
        mid = (low + high) // 2
        if items[mid] < item:
            low = mid + 1
        else:
            high = mid
    return low


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               question_col: str = "text", answer_col: str | None = None, share: float = 0.8, leaks_col: str = "leaks") -> DataFrame:
    """``docs`` with ``leaks_col``: array of (item, overlap, answer_overlap) for every test item leaked
    into the text, empty if there is none. All rows and other columns stay.

    Null and empty texts have no leaks; items without words or with a null id are not searched for.
    Repeated items are reported as often as they are listed. An empty benchmark finds nothing.
    Items are read in parts of bounded size, each with its own index and pass over the texts.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    kind = "array<struct<item:bigint,overlap:double,answer_overlap:double>>"
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("bigint").alias("i"), F.col(question_col).alias("q"), answer.alias("a"))
    parts = -(-items.count() // PART)
    found = [F.array().cast(kind)]
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("i", "q"), F.lit(parts)) == k).collect()
        index = docs.sparkSession.sparkContext.broadcast(Index(sorted((r.i, r.q or "", r.a) for r in rows), share))

        def search(batches: Iterator[pa.Array], index=index) -> Iterator[pa.Array]:
            arrow = pa.list_(pa.struct([("item", pa.int64()), ("overlap", pa.float64()), ("answer_overlap", pa.float64())]))
            for texts in batches:
                yield pa.array([index.value.leaks(t) for t in texts.to_pylist()], arrow)

        found.append(F.arrow_udf(search, kind, F.ArrowUDFType.SCALAR_ITER)(F.col(text_col).cast("string")))
    return docs.withColumn(leaks_col, F.concat(*found))


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, once for each such item."""
    found = find_leaks(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", F.col("leak.item").alias("item_id"), "leak.overlap")
