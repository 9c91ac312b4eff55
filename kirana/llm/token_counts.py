"""Token counts of texts under a byte-level BPE tokenizer, without building the tokens.

A text is split into words as the tokenizer splits it. Words not met before are merged together
as ragged arrays: all their bytes lie in one array, and in every round each word merges its
lowest-ranked pair wherever it stands, until no word has a pair left. The symbols that survive
are the word's tokens. A task remembers the counts of words, so most are looked up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kirana.llm.common import read

WORDS_KEPT = 1_000_000      # words whose counts a task remembers
BYTES_AT_ONCE = 4 << 20     # bytes of new words merged together, unless a single word is longer
NONE = np.iinfo(np.int32).max

# How byte-level BPE splits a text: letters, contractions, numbers, other marks, white space.
WORDS = regex.compile(r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the tokenizer's file: printable Latin-1 characters for
    themselves, the others for characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class Merges:
    """The merge rules of a tokenizer as sorted arrays: pairs of symbols, their ranks and results."""

    def __init__(self, model: dict):
        ids = model["vocab"]
        self.size = max(ids.values()) + 1
        self.of_byte = np.array([ids[c] for c in byte_letters()], dtype=np.int64)
        sides = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in sides], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[order]
        self.ranks = order.astype(np.int32)
        self.result = np.array([ids[a + b] for a, b in sides], dtype=np.int64)     # by rank

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, NONE where no rule joins them."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NONE)

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each word (none of them empty)."""
        counts = np.ones(len(words), dtype=np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbol = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        joined = np.append(word[1:] == word[:-1], False)        # whether a symbol has a right neighbour in its word
        ranks = np.full(len(symbol), NONE, dtype=np.int32)      # of the pair that starts at a symbol
        at = np.flatnonzero(joined)
        ranks[at] = self.rank(symbol[at], symbol[at + 1])
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(ranks, starts)
            if (done := lowest == NONE).any():
                counts[word[starts[done]]] = lengths[done]
                stay = np.repeat(~done, lengths)
                symbol, word, ranks = symbol[stay], word[stay], ranks[stay]
                lengths, lowest = lengths[~done], lowest[~done]
                if not len(symbol):
                    break
            lowest = np.repeat(lowest, lengths)
            hits = np.flatnonzero(ranks == lowest)
            # in a run of one repeated symbol the pairs overlap: every second one counts, from the left
            first = np.append(True, np.diff(hits) != 1)
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
            symbol[hits] = self.result[ranks[hits]]
            stay = np.ones(len(symbol), dtype=bool)
            stay[hits + 1] = False
            moved = np.cumsum(stay) - 1
            symbol, word, ranks = symbol[stay], word[stay], ranks[stay]
            new = moved[hits]
            changed = np.zeros(len(symbol), dtype=bool)
            changed[new] = changed[new[new > 0] - 1] = True
            new = np.flatnonzero(changed)       # pairs with a new side
            last = np.append(word[1:] != word[:-1], True)[new]
            ranks[new[last]] = NONE
            new = new[~last]
            ranks[new] = self.rank(symbol[new], symbol[new + 1])
        return counts


class TokenCounter:
    """Counts the tokens of texts under the tokenizer in ``path`` (JSON, byte-level BPE)."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as f:
            made = json.load(f)
        split = made["pre_tokenizer"] or {}
        if (made["model"]["type"] != "BPE" or made["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
                or not split.get("use_regex", True) or made["model"].get("ignore_merges")):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in made["added_tokens"]):
            raise ValueError(f"{path} has added tokens that take in what stands beside them")
        self.merges = Merges(made["model"])
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        names = sorted((t["content"] for t in made["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.known: dict[str, int] = {}
        self.met: set[str] = set()      # characters beyond ASCII compared so far
        self.odd: set[str] = set()      # those that the tokenizer takes for another kind of character than WORDS

    def _is_odd(self, text: str) -> bool:
        """Whether a text has characters that WORDS and the tokenizer, made for different versions of
        Unicode, split differently."""
        if text.isascii():
            return False
        letters = set(text)
        for c in letters - self.met:
            probe = f"a{c}a1{c}1.{c}. {c}"
            if not c.isascii() and [span for _, span in self.split(probe)] != [m.span() for m in WORDS.finditer(probe)]:
                self.odd.add(c)
        self.met |= letters
        return not self.odd.isdisjoint(letters)

    def words(self, text: str) -> list[str]:
        if self._is_odd(text):
            return [text[a:b] for _, (a, b) in self.split(text)]
        return WORDS.findall(text)

    def _learn(self, words: set[str]) -> None:
        part, size = [], 0
        for w in sorted(words, key=len):        # words of like length need a like number of rounds
            part.append(w)
            size += len(w)
            if size >= BYTES_AT_ONCE:
                self.known.update(zip(part, self.merges.count([x.encode() for x in part]).tolist()))
                part, size = [], 0
        if part:
            self.known.update(zip(part, self.merges.count([x.encode() for x in part]).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; the name of a special token counts as that token."""
        split, special = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            special.append(len(parts) - 1)
            split.append([w for part in parts for w in self.words(part)] if len(parts) > 1 else self.words(text))
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        self._learn({w for words in split for w in words}.difference(self.known))
        of = self.known.__getitem__
        return [n + sum(map(of, words)) for n, words in zip(special, split)]


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens of a text column; null texts have none. ``tokenizer`` is the path of a
    file (JSON) that every executor can read."""
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = TokenCounter(tokenizer).count
        for batch in batches:
            found: list[int] = []
            for k in range(0, len(batch), 256):
                found += count([t or "" for t in batch.slice(k, 256).to_pylist()])
            yield pa.array(found, pa.int64())

    return F.arrow_udf(counts, "long", F.ArrowUDFType.SCALAR_ITER)(text.cast("string"))


def with_token_counts(docs: DataFrame, tokenizer: str, text_col: str = "text", limit: int = 512) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit: whether a text has more than ``limit`` tokens.

    Whole texts count, however long; null and empty texts have 0 bytes and tokens. All rows and other
    columns stay, repeated ones too; columns with the three names are replaced.
    """
    text = F.col(text_col).cast("string")
    found = docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": token_count(text, tokenizer)})
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and which documents exceed a context of 512."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return with_token_counts(docs, default_tokenizer()).select("doc_id", "n_bytes", "n_tokens", "over_limit")
