"""The cheapest edits that give damaged conversations the structure of a chat again.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Each row may be kept, given another role or deleted, and empty turns may be
inserted, at a price for each edit.

A row only matters by its role and its fault, so a conversation is a sequence of few different
symbols. Recursive pairing (Re-Pair) turns the sequences of many conversations into one grammar:
a rule stands for two symbols that often follow each other. For each rule, a matrix holds the
cheapest edits from every structural state before its rows to every one after them. It is the
min-plus product of the matrices of the rule's two sides, so it is worked out once for all
conversations that hold these rows. The edits are kept as ropes, which share what the sides hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators.ordering import running_totals
from kirana.session import cut_lineage

WHITE = " \t\n\x0b\f\r"
INITIALS = "sua-"               # system, user, assistant, any other role
FAULTS = ("none", "truncated", "blank", "duplicate")
SYMBOLS = "abcdefghijklmnop"    # of a row: 4 * fault + initial
LEGAL = {"su", "ua", "au"}      # initials that may follow each other
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3

START, SYSTEM, USER, ASSISTANT = range(4)       # what the repaired conversation ends with so far
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
LEAF = 64                       # letters up to which a rope is a plain string
RULES_KEPT = 200_000
BLOCK = 1 << 16                 # rows of a conversation that are brought together at first

Rope = str | tuple              # a string, or (length, left, right)
Matrix = dict[tuple[int, int], tuple[int, Rope]]        # (state before, state after): cost and edits


def _length(x: Rope) -> int:
    return len(x) if isinstance(x, str) else x[0]


def join(a: Rope, b: Rope) -> Rope:
    n = _length(a) + _length(b)
    if isinstance(a, str) and isinstance(b, str) and n <= LEAF:
        return a + b
    return (n, a, b) if a and b else a or b


def precedes(a: Rope, b: Rope) -> bool:
    """Whether ``a`` comes before ``b`` in ASCII order. What both share at the same place is passed over."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x < y
            left += [x[n:]] * (len(x) > n)
            right += [y[n:]] * (len(y) > n)
        elif isinstance(y, str) or not isinstance(x, str) and x[0] >= y[0]:
            left += [x[2], x[1]]
            right.append(y)
        else:
            left.append(x)
            right += [y[2], y[1]]
    return bool(right)


def letters(rope: Rope) -> str:
    out, todo = [], [rope]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            out.append(x)
        else:
            todo += [x[2], x[1]]
    return "".join(out)


def _offer(m: Matrix, at: tuple[int, int], cost: int, edits: Rope) -> None:
    """Keep the cheaper way, of equal ones the first in ASCII order. Equally dear edits of the same rows never
    begin with one another, so this order stays the same whatever follows."""
    old = m.get(at)
    if old is None or cost < old[0] or cost == old[0] and precedes(edits, old[1]):
        m[at] = cost, edits


def times(a: Matrix, b: Matrix) -> Matrix:
    out: Matrix = {}
    for (i, j), (cost, edits) in a.items():
        for k in range(4):
            if more := b.get((j, k)):
                total, old = cost + more[0], out.get((i, k))
                if old is None or total <= old[0]:
                    _offer(out, (i, k), total, join(edits, more[1]))
    return out


def _inserts() -> Matrix:
    """Turns inserted in one place: none, one or two, as more would only come back to the same state."""
    out: Matrix = {(i, i): (0, "") for i in range(4)}
    one: Matrix = {(i, k): (INSERT, "I") for (i, c), k in NEXT.items() if c != "s"}
    for m in (one, times(one, one)):
        for at, way in m.items():
            _offer(out, at, *way)
    return out


INSERTS = _inserts()


def row_matrix(symbol: str) -> Matrix:
    """All edits of one row, after any insertions before it."""
    fault, initial = divmod(SYMBOLS.index(symbol), 4)
    out: Matrix = {(i, i): (DELETE, "D") for i in range(4)}
    if FAULTS[fault] in ("none", "truncated"):
        extra = TRUNCATED * (FAULTS[fault] == "truncated")
        for (i, c), k in NEXT.items():
            if c == INITIALS[initial]:
                _offer(out, (i, k), extra, "K")
            if c != "s":
                _offer(out, (i, k), extra + REROLE, "R")
    return times(INSERTS, out)


class Grammar:
    """Rules met so far, with their matrices."""

    def __init__(self):
        self.matrices = [row_matrix(s) for s in SYMBOLS]
        self.rules: dict[tuple[int, int], int] = {}

    def rule(self, left: int, right: int) -> int:
        if (left, right) not in self.rules:
            self.rules[left, right] = len(self.matrices)
            self.matrices.append(times(self.matrices[left], self.matrices[right]))
        return self.rules[left, right]

    def compress(self, sequences: list[str]) -> list[int | None]:
        """The one symbol that each sequence comes down to (None for an empty one).

        In every round, pairs that occur more than once are replaced wherever no more frequent pair
        overlaps them. What then still is a sequence is paired evenly."""
        text = "".join(sequences).encode()
        symbol = np.frombuffer(text, np.uint8).astype(np.int64) - ord(SYMBOLS[0])
        owner = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
        while len(symbol) > 1:
            pairs = np.where(owner[1:] == owner[:-1], (symbol[:-1] << 32) + symbol[1:], -1)
            kinds, kind, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            counts = np.where((kinds >= 0) & (counts > 1), counts, 0)
            if not counts.any():
                break
            rank = np.empty(len(kinds), dtype=np.int64)
            rank[np.argsort(counts, kind="stable")] = np.arange(1, len(kinds) + 1)
            rank = np.where(counts > 0, rank, 0)[kind]
            around = np.pad(rank, 1)
            hits = np.flatnonzero((rank > 0) & (rank >= around[:-2]) & (rank >= around[2:]))
            # in a run of one repeated symbol the pairs overlap: every second one counts, from the left
            first = np.append(True, np.diff(hits) != 1)
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
            new = {k: self.rule(int(kinds[k]) >> 32, int(kinds[k]) & 0xFFFFFFFF) for k in np.unique(kind[hits]).tolist()}
            symbol[hits] = [new[k] for k in kind[hits].tolist()]
            stay = np.ones(len(symbol), dtype=bool)
            stay[hits + 1] = False
            symbol, owner = symbol[stay], owner[stay]
        out: list[int | None] = [None] * len(sequences)
        ends = np.flatnonzero(np.diff(owner, append=-1)) + 1
        for a, b in zip([0, *ends.tolist()], ends.tolist()):
            rest = symbol[a:b].tolist()
            while len(rest) > 1:
                rest = [self.rule(*rest[k:k + 2]) if k + 1 < len(rest) else rest[k] for k in range(0, len(rest), 2)]
            out[int(owner[a])] = rest[0]
        return out

    def solve(self, sequences: list[str]) -> list[tuple[int, str]]:
        """Cost and edits of the cheapest repair of each sequence."""
        out = []
        for found in self.compress(sequences):
            ways = INSERTS if found is None else times(self.matrices[found], INSERTS)
            best: Matrix = {}
            for end in (START, ASSISTANT):
                if (START, end) in ways:
                    _offer(best, (0, 0), *ways[START, end])
            out.append((best[0, 0][0], letters(best[0, 0][1])))
        return out


def illegal(sequence: str) -> int:
    """How often a row's role may not follow the one before."""
    initials = [INITIALS[SYMBOLS.index(s) % 4] for s in sequence]
    return sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))


def _solver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grammar = Grammar()
    for batch in batches:
        sequences = batch.column(1).to_pylist()
        if len(grammar.rules) > RULES_KEPT:
            grammar = Grammar()
        distinct = list(dict.fromkeys(sequences))
        solved = {s: (*(sum(map(s.count, SYMBOLS[4 * k:4 * k + 4])) for k in (2, 3, 1)), illegal(s), *way)
                  for s, way in zip(distinct, grammar.solve(distinct))}
        rows = list(zip(*(solved[s] for s in sequences))) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in rows[:5]), pa.array(rows[5], pa.string())],
            names=["conv", "symbols", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def turns_left(symbols: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """(place of the row, new role) of each turn of the repaired conversation: no place if it is inserted, no
    role if the row keeps its own."""
    place, state = 0, START
    for edit in audit:
        place += edit != "I"
        if edit == "D":
            continue
        system = edit == "K" and SYMBOLS.index(symbols[place - 1]) % 4 == 0
        role = "system" if system else "assistant" if state == USER else "user"
        state = NEXT[state, role[0]]
        yield place if edit != "I" else None, None if edit == "K" else role


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def made(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        ids, *rest = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), *(pa.array(c, t) for c, t in zip(rest, (pa.int64(), pa.int64(), pa.string())))],
                                          names=["conv", "position", "place", "new_role"])

    for batch in batches:
        rows: list[tuple] = []
        for conv, symbols, audit in zip(*(c.to_pylist() for c in batch.columns)):
            for position, (place, role) in enumerate(turns_left(symbols, audit), 1):
                rows.append((conv, position, place, role))
                if len(rows) == BLOCK:
                    yield made(rows, batch.schema.field(0).type)
                    rows = []
        if rows:
            yield made(rows, batch.schema.field(0).type)


def _symbol(role: Column, text: Column, seen: Column) -> Column:
    """A row's symbol; its first fault counts."""
    end = F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1))
    fault = F.when(end == "", 2).when(seen, 3).when(~end.isin(".", "!", "?"), 1).otherwise(0)
    initial = F.left(role, F.lit(1))
    at = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.substr(F.lit(SYMBOLS), 4 * fault + at + 1, F.lit(1))


class Repair(NamedTuple):
    summary: DataFrame
    turns: DataFrame


def repair(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> Repair:
    """The cheapest repair of each conversation.

    ``summary`` has a row for each conversation: its id, gaps (turn numbers missing between the first and the
    last), rows by their first fault (blank, duplicate of an earlier row, truncated), illegal (roles that may
    not follow each other), cost, and audit: a letter for each edit in order (K keep, R other role, D delete,
    I insert). Of equally cheap repairs, the audit that comes first in ASCII order is taken.
    ``turns`` has the repaired conversations: id, position from 1, role, text and place, the number of the row
    that a turn comes from (null if it is inserted).

    Rows are taken by turn, those without one first; rows of one turn by role and text. Blank rows and
    duplicates are always deleted. Null roles and texts are empty, rows without an id are one conversation,
    and other columns are not read. A conversation may hold any share of all rows: its rows are numbered,
    compared and rebuilt in many tasks. Only its symbols and edits, a byte for each row, come together.
    """
    kind = conversations.schema[id_col].dataType
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = running_totals(conversations.select(F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), blank(role_col).alias("role"),
                                               blank(text_col).alias("text")), ["conv"], ["turn", "role", "text"], {}, "place")
    slim = rows.select("conv", "place", F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256).alias("what"),
                       _symbol(F.col("role"), F.col("text"), F.lit(False)).alias("alone"), _symbol(F.col("role"), F.col("text"), F.lit(True)).alias("again"))
    firsts = slim.groupBy(F.col("conv").alias("c"), F.col("what").alias("w")).agg(F.min("place").alias("first"))
    marked = slim.join(firsts, F.col("conv").eqNullSafe(F.col("c")) & (F.col("what") == F.col("w"))).select(
        "conv", "place", F.when(F.col("place") > F.col("first"), F.col("again")).otherwise(F.col("alone")).alias("symbol"))

    def in_order(df: DataFrame, keys: list[str], order: str) -> DataFrame:
        held = F.array_sort(F.collect_list(F.struct(order, "symbol")))
        return df.groupBy(*keys).agg(F.array_join(F.transform(held, lambda x: x["symbol"]), "").alias("symbol"))

    blocks = in_order(marked.withColumn("block", F.floor((F.col("place") - 1) / BLOCK)), ["conv", "block"], "place")
    struct = T.StructType([T.StructField("conv", kind), T.StructField("symbols", T.StringType()),
                           *(T.StructField(c, T.LongType()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")), T.StructField("audit", T.StringType())])
    solved = cut_lineage(in_order(blocks, ["conv"], "block").mapInArrow(_solver, struct))

    turns = rows.groupBy(F.col("conv").alias("c")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    summary = solved.join(turns, F.col("conv").eqNullSafe(F.col("c"))).select(
        F.col("conv").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    struct = T.StructType([T.StructField("conv", kind), T.StructField("position", T.LongType()), T.StructField("place", T.LongType()),
                           T.StructField("new_role", T.StringType())])
    left = solved.select("conv", "symbols", "audit").mapInArrow(_turns, struct)
    own = rows.select(F.col("conv").alias("c"), F.col("place").alias("p"), "role", "text")
    repaired = left.join(own, F.col("conv").eqNullSafe(F.col("c")) & (F.col("place") == F.col("p")), "left").select(
        F.col("conv").alias(id_col), "position", F.coalesce("new_role", "role").alias(role_col), F.coalesce("text", F.lit("")).alias(text_col), "place")
    return Repair(summary, repaired)


def digests(turns: DataFrame, id_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """A digest of each conversation's turns, for comparing runs: SHA-256 of ``role:text``, joined by line breaks."""
    lines = F.array_sort(F.collect_list(F.struct("position", F.concat(role_col, F.lit(":"), text_col).alias("line"))))
    return turns.groupBy(id_col).agg(F.sha2(F.array_join(F.transform(lines, lambda x: x["line"]), "\n"), 256).alias("repaired_sha256"))
