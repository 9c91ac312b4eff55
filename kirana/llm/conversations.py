"""Training conversations from reply trees.

Messages point at the message they answer. Self-joins follow these pointers, each round
doubling how far back a message sees, so a tree of depth n takes log2(n) rounds. What is added up
on the way is the score and the number of messages; no path is stored. The messages without a reply
end the tree's branches. From the end of the best one, the same pointers mark all messages before
it. The branch is written as a single text, in which turns are marked and everything that could be
taken for a mark is escaped reversibly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kirana.session import cut_lineage

TURN = re.compile(r'<turn role="([^"<]*)">([^<]*)</turn>\n')
ESCAPES = {"\\": "\\\\", "<": "\\l", '"': "\\q"}
LEARNT = "assistant"            # the role whose texts count in the loss


def escape(text: str) -> str:
    return re.sub(r'[\\<"]', lambda m: ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"\\": "\\", "l": "<", "q": '"'}[m[1]], text, flags=re.S)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and (start, end) of each text that counts in the loss, in code points."""
    out, at, spans = [], 0, []
    for role, text in turns:
        head, body = f'<turn role="{escape(role)}">', escape(text)
        if role == LEARNT:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, "</turn>\n"]
        at += len(head) + len(body) + len("</turn>\n")
    return "".join(out), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns of a text made by ``write_turns``."""
    return [(unescape(role), unescape(body)) for role, body in TURN.findall(text)]


def _same(tree: str = "tree", node: str = "node") -> Column:
    """Joins columns of one side with ``t`` and ``n`` of the other."""
    return F.col(tree).eqNullSafe(F.col("t")) & (F.col(node) == F.col("n"))


def best_branches(messages: DataFrame) -> DataFrame:
    """(tree, node, place) of every message on its tree's best branch, by place from the root on: the branch with the
    highest score, of equal ones the longest, then the one with the smallest last node.

    ``messages`` has tree, node, parent (null or unknown: a root) and score (null counts as 0). A node should be
    listed once in its tree. Messages that answer each other in a circle hang on no root and are in no branch.
    """
    known = cut_lineage(messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score")))
    ids = known.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    steps = cut_lineage(known.join(ids, _same(node="parent"), "left").select("tree", "node", F.col("n").alias("up"), "score", F.lit(1).cast("long").alias("place")))
    jumps = []
    for _ in range(known.count().bit_length()):         # after that, only circles go on
        if (open_ := steps.where("up is not null")).isEmpty():
            break
        jumps.append(open_.select(F.col("tree").alias("t"), F.col("node").alias("n"), "up"))
        back = steps.select(F.col("tree").alias("t"), F.col("node").alias("n"), F.col("up").alias("u"), F.col("score").alias("s"), F.col("place").alias("p"))
        longer = open_.join(back, _same(node="up")).select("tree", "node", F.col("u").alias("up"), F.col("score") + F.col("s"), F.col("place") + F.col("p"))
        steps = cut_lineage(steps.where("up is null").union(longer))
    rooted = steps.where("up is null").select("tree", "node", "score", "place")
    answered = known.select(F.col("tree").alias("t"), F.col("parent").alias("n")).where("n is not null").distinct()
    ends = rooted.join(answered, _same(), "left_anti")
    found = cut_lineage(ends.groupBy("tree").agg(F.max_by("node", F.struct("score", "place", -F.col("node"))).alias("node")))
    for jump in reversed(jumps):
        found = cut_lineage(found.union(found.join(jump, _same()).select("tree", F.col("up").alias("node"))))
    return rooted.join(found.select(F.col("tree").alias("t"), F.col("node").alias("n")), _same()).select("tree", "node", "place")


def format_best_branches(messages: DataFrame) -> DataFrame:
    """One row per tree: tree, text (its best branch, see ``best_branches``) and ``loss``, the (start, end) spans
    that count in the loss.

    ``messages`` has the columns of ``best_branches``, role and text; null roles and texts are empty.
    Other columns are not read. A tree without a root gives no row.
    """
    places = best_branches(messages).select(F.col("tree").alias("t"), F.col("node").alias("n"), "place")
    own = messages.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = own.join(places, _same()).groupBy("tree").agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    kind = T.StructType([turns.schema["tree"], T.StructField("text", T.StringType()),
                         T.StructField("loss", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            made = [write_turns([(t["role"], t["text"]) for t in ts]) for ts in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t for t, _ in made], pa.string()), pa.array(
                [[{"start": a, "end": b} for a, b in s] for _, s in made], spans)], names=["tree", "text", "loss"])

    return turns.mapInArrow(write, kind)


def messages_of(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Conversations without branches (id, turn, role, text) as messages that answer the turn before.
    Rows of one turn are ordered by role and text; repeated rows stay."""
    order = Window.partitionBy(id_col).orderBy(turn_col, "role", "text")
    rows = conversations.select(F.col(id_col).alias("tree"), F.row_number().over(order).cast("long").alias("node"), "role", "text")
    return cut_lineage(rows.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0)))


def digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What can be read back from ``formatted`` (as from ``format_best_branches``): the number of turns and a digest of
    them, the length and digest of all text under the loss, and the length of the formatted text."""
    import hashlib

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sha(x: str) -> str:
            return hashlib.sha256(x.encode("utf-8", "replace")).hexdigest()

        for batch in batches:
            rows = []
            for text, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(text)
                learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
                rows.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt), sha(learnt), len(text)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[k] for r in rows], kinds[k]) for k in range(5))],
                                             names=[id_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = dict(formatted.dtypes)["tree"]
    return formatted.mapInArrow(read_back, f"`{id_col}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                           "loss_sha256 string, formatted_chars bigint")
