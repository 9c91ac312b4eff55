"""Repairs of conversations against a search over all edits. All turns are made up for the tests."""

import itertools
import random
import re

import pytest

from kirana.llm import conversation_repair as cr

GOAL = re.compile(r"(s?(ua)+)?")
CODE = {(i, f): cr.SYMBOLS[4 * cr.FAULTS.index(f) + cr.INITIALS.index(i)] for i in cr.INITIALS for f in cr.FAULTS}


def cheapest(rows, longest=4):
    """(cost, audit, turns) of the best repair, by listing the edits of every row and up to two insertions at every place."""
    best = None
    found = {("", ""): 0}        # (initials so far, audit): cost

    def inserted(found):
        out = dict(found)
        for more in ("u", "a", "ua", "au"):
            for (roles, audit), cost in found.items():
                if re.fullmatch(r"s?(ua)*u?", roles + more):
                    at = roles + more, audit + "I" * len(more)
                    out[at] = min(out.get(at, 99), cost + 3 * len(more))
        return out

    for initial, fault in rows:
        new = {}
        for (roles, audit), cost in inserted(found).items():
            ways = [("", "D", 4)]
            if fault in ("none", "truncated"):
                extra = 3 * (fault == "truncated")
                ways += [(initial, "K", extra), ("u", "R", 3 + extra), ("a", "R", 3 + extra)]
            for role, edit, price in ways:
                if re.fullmatch(r"s?(ua)*u?", roles + role):
                    at = roles + role, audit + edit
                    new[at] = min(new.get(at, 99), cost + price)
        found = new
    for (roles, audit), cost in inserted(found).items():
        if GOAL.fullmatch(roles) and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, roles
    return best


def test_repairs_match_a_search_over_all_edits():
    rng = random.Random(6)
    kinds = list(itertools.product(cr.INITIALS, ["none", "none", "truncated", "blank"]))
    rows = [[*r] for n in (0, 1, 2) for r in itertools.product(kinds, repeat=n)]
    rows += [[rng.choice(kinds) for _ in range(rng.randrange(3, 6))] for _ in range(150)]
    sequences = ["".join(CODE[r] for r in s) for s in rows]
    for s, (cost, audit), expected in zip(sequences, cr.Grammar().solve(sequences), map(cheapest, rows)):
        assert (cost, audit) == expected[:2], s
        turns = list(cr.turns_left(s, audit))
        roles = "".join(role[0] if role else cr.INITIALS[cr.SYMBOLS.index(s[place - 1]) % 4] for place, role in turns)
        assert roles == expected[2]


def one_row_at_a_time(sequence):
    m = cr.INSERTS
    for s in sequence:
        m = cr.times(m, cr.row_matrix(s))
    m = cr.times(m, cr.INSERTS)
    return min((m[0, end][0], cr.letters(m[0, end][1])) for end in (cr.START, cr.ASSISTANT) if (0, end) in m)


@pytest.mark.parametrize("length", [700, 3000])
def test_long_conversations_match_rows_taken_one_at_a_time(length):
    rng = random.Random(length)
    sequences = ["".join(rng.choice("bc") for _ in range(length)), "".join(rng.choice(cr.SYMBOLS) for _ in range(length)), "bc" * length, "b" * length]
    assert cr.Grammar().solve(sequences) == [one_row_at_a_time(s) for s in sequences]


def plainly(rows):
    """The row of ``summary`` and the turns of one conversation's (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    seen, kinds = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "none" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        kinds.append((role[:1] if role[:1] in ("s", "u", "a") else "-", fault))
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(kinds, kinds[1:]))
    cost, audit, roles = cheapest(kinds)
    texts, left = [], iter(rows)
    for edit in audit:
        row = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            role = {"s": "system", "u": "user", "a": "assistant"}[roles[len(texts)]]
            texts.append((row[1] if edit == "K" else role, row[2]))
    faults = [sum(f == name for _, f in kinds) for name in ("blank", "duplicate", "truncated")]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *faults, illegal, cost, audit), texts


def test_tables_match_plain_code(spark, monkeypatch):
    monkeypatch.setattr(cr, "BLOCK", 2)
    rng = random.Random(1)
    texts = ["Yes.", "Why?", "No", "", None, " \n", "Well! \t", "é", "Sure "]
    rows = [(c, rng.choice([None, *range(6)]), rng.choice(["user", "user", "assistant", "assistant", "system", None, "tool", "u2"]), rng.choice(texts))
            for c in (None, *range(60)) for _ in range(rng.randrange(1, 6))]
    rows += [(70, 0, "user", "Hello."), (70, 1, "assistant", "Hi!")]
    found = cr.repair(spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, place int, conv string"))
    expected = {c: plainly([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert {r[0]: tuple(r)[1:] for r in found.summary.collect()} == {c: s for c, (s, _) in expected.items()}
    turns = {}
    for r in found.turns.orderBy("conv_id", "position").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.position == len(turns[r.conv_id])
    assert turns == {c: t for c, (_, t) in expected.items() if t}
    assert turns[70] == [("user", "Hello."), ("assistant", "Hi!")]


def test_no_conversations(spark):
    found = cr.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.summary.count() == found.turns.count() == 0
