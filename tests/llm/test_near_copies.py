"""SimHash groups and embedding links against comparing all pairs."""

import random

import numpy as np
import pytest

from kirana.llm import embedding_links, simhash
from kirana.llm.common import linked_groups


def groups_of(keys, near):
    """Smallest key reachable for each key, by comparing all pairs."""
    label = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if near(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_linked_groups_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    found = {r.node: r.root for r in linked_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 103: 100}


@pytest.mark.parametrize("max_bits", [1, 2, 4, 6])
def test_pairs_within_the_distance_meet_at_an_anchor(max_bits):
    import pyarrow as pa
    rng = random.Random(max_bits)
    pairs = []
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(1, max_bits)):
            b ^= 1 << bit
        pairs.append((a, b))
    prints = np.array([x for p in pairs for x in p], dtype=np.uint64).view(np.int64)
    cells = {}
    for out in simhash._anchors(max_bits)(iter([pa.RecordBatch.from_arrays([pa.array(prints)], names=["fingerprint"])])):
        for cell, x in zip(*(c.to_pylist() for c in out.columns)):
            cells.setdefault(x, set()).add(cell)
    signed = prints.tolist()
    assert all(cells[a] & cells[b] for a, b in zip(signed[::2], signed[1::2]))


@pytest.mark.parametrize("block", [2048, 4])
def test_near_copies_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [[rng.choice(words) for _ in range(60)] for _ in range(12)]
    rows = [(5000, None), (5001, ""), (5002, " \n"), (5003, "one"), (5004, "one two three"), (None, "one")]
    for i in range(150):
        text = list(rng.choice(base))
        if rng.random() < 0.7:
            text[rng.randrange(60)] = rng.choice(words)
        rows.append((i, " ".join(text)))
    rows += rows[10:14]                             # repeated rows
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, fingerprint int")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    prints = {simhash.text_fingerprint((t or "").encode()) for _, t in rows}
    label = groups_of(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 4)
    first = {}
    for i, t in rows:
        if i is not None:
            root = label[simhash.text_fingerprint((t or "").encode())]
            first[root] = min(i, first.get(root, i))
    for r in found:
        assert r.component_id == first[label[r.fingerprint % 2 ** 64]]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [8192, 16])
def test_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + 0.35 * rng.normal(size=8)).tolist()) for i in range(200)]
    rows += [(300 + i, rows[0][1]) for i in range(5)] + [(0, rows[0][1])]       # copies, a repeated row
    odd = [(400, None), (401, [0.0] * 8), (402, [None] + [1.0] * 7), (403, [float("nan")] * 8), (404, [1.0]), (405, [])]
    found = embedding_links.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    assert sorted((r.vec_id, r.n_links) for r in found) == sorted(
        [(i, int(n) - 1) for (i, _), n in zip(rows, near.sum(1))] + [(i, 0) for i, _ in odd])
    linked = {(rows[a][0], rows[b][0]) for a, b in zip(*np.nonzero(near))}
    label = groups_of([i for i, _ in rows + odd], lambda a, b: (a, b) in linked)
    assert all(r.component_id == label[r.vec_id] and r.kept == (label[r.vec_id] == r.vec_id) for r in found)


def test_vectors_of_another_length_are_compared_among_their_like(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.01, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 0.0]), (5, [2.0, 0.0]), (6, [1.0])]
    found = embedding_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6)}


def test_tables_without_usable_vectors(spark):
    only_odd = spark.createDataFrame([(1, None), (None, [0.0])], "vec_id long, embedding array<float>")
    assert sorted((r.vec_id or 0, r.n_links, r.kept) for r in embedding_links.linked_vectors(only_odd).collect()) == [(0, 0, False), (1, 0, True)]
    assert embedding_links.linked_vectors(only_odd.limit(0)).count() == 0
