"""Texts cut and rearranged, against plain code. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from kirana.llm import fill_in_middle as fim


@pytest.mark.parametrize("density", [0, 0.0005, 0.05, 0.5, 0.999, 1])
def test_boundaries_match_a_plain_list(density):
    rng = np.random.default_rng(5)
    mask = rng.random(3 * fim.BLOCK + 77) < density
    mask[fim.BLOCK:2 * fim.BLOCK] = rng.random(fim.BLOCK) < 0.01       # blocks of different kinds
    members = np.flatnonzero(mask)
    held = fim.Boundaries(mask)
    positions = np.sort(np.append(rng.integers(0, len(mask) + 1, 4000), [0, fim.BLOCK, len(mask)]))
    assert len(held) == len(members)
    assert np.array_equal(held.rank(positions), np.searchsorted(members, positions))
    ranks = np.arange(len(members))
    assert np.array_equal(held.select(ranks), members)
    assert np.array_equal(held.select(ranks[::1000]), members[::1000])


def test_blocks_take_the_smallest_form():
    kinds = lambda mask: {kind for kind, _, _ in fim.Boundaries(np.array(mask)).blocks}
    assert kinds([True] * fim.BLOCK) == {"runs"}
    assert kinds(([True] + [False] * 99) * 655) == {"array"}
    assert kinds([True, False] * (fim.BLOCK // 2)) == {"bitmap"}


def plainly(doc_id, text, unit, share, suffix_first):
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "lines" else list(text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= share:
        return text, "plain", len(units), None, None
    if h[3] % 100 < suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


@pytest.mark.parametrize("unit, share, suffix_first", [("lines", 100, 50), ("characters", 60, 20)])
def test_texts_match_plain_code_and_come_back(spark, monkeypatch, unit, share, suffix_first):
    monkeypatch.setattr(fim, "ROWS_AT_ONCE", 50)
    rng = random.Random(2)
    pieces = ["word ", "é", "漢", "🎉", "\n", "\n\n", "\r\n", " ", "<", "<S", ">", "\\E", "\0"]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.choice([0, 1, 3, 40])))) for i in range(300)]
    rows += [(900, None), (901, "a <P> b\nc"), (902, "<M>"), (903, "line\n" * 50_000), (904, "x" * 200_000), (904, "same id"), (904, "same id")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, form string")
    made = fim.rearrange(docs, fim.Plan(unit, share, suffix_first))
    key = lambda r: tuple(map(repr, r))
    assert sorted((tuple(r) for r in made.collect()), key=key) == sorted(
        ((i, *plainly(i, t or "", unit, share, suffix_first)) for i, t in rows), key=key)
    back = made.select("doc_id", fim.restore(made.text, made.form)).collect()
    assert sorted(tuple(r) for r in back) == sorted((i, t or "") for i, t in rows)
    assert fim.rearrange(docs.limit(0)).count() == 0


def test_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "one\ntwo\n"), (None, None)], "doc_id string, text string")
    made = fim.rearrange(docs)
    assert sorted(r[0] for r in made.select(fim.restore(made.text, made.form)).collect()) == ["", "one\ntwo\n"]


def test_unclear_settings_are_refused():
    for wrong in ({"unit": "words"}, {"marks": ("<P>", "<P>", "<M>")}, {"marks": ("aa", "b", "c")}, {"marks": ("", "b", "c")}):
        with pytest.raises(ValueError):
            fim.Plan(**wrong)


def test_documents_of_a_folder(spark, workdir):
    rows = [(1, "one\ntwo\nthree"), (2, None), (3, "<S>")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    expected = []
    for i, t in rows:
        text, form, n, prefix, middle = plainly(i, t or "", "lines", 100, 50)
        expected.append((i, n, form, prefix, middle, sha(text), sha(t or "")))
    assert [tuple(r) for r in fim.run_fill_in_middle(spark, workdir).orderBy("doc_id").collect()] == expected
