"""Conversations, test items, packing, main texts and quality. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kirana.llm import conversations, decontamination, main_text, packing, quality


@given(st.lists(st.tuples(st.text(), st.text())))
def test_turns_come_back_from_the_text(turns):
    text, loss = conversations.write_turns(turns)
    assert conversations.read_turns(text) == turns
    assert [conversations.unescape(text[a:b]) for a, b in loss] == [t for r, t in turns if r == conversations.LEARNT]


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 2.0), (1, 4, 3, "user", None, 1.0),
            (1, 5, 2, "user", "why", 0.5), (2, 1, 9, None, "parent unknown", None), (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0),
            (None, 1, None, "user", "no tree", 1.0), (3, 5, 1, "user", "on the circle", 1.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    found = {r.tree: conversations.read_turns(r.text) for r in conversations.format_best_branches(messages).collect()}
    assert found == {1: [("user", "q"), ("assistant", "good"), ("user", "")], 2: [("", "parent unknown")], None: [("user", "no tree")]}
    assert conversations.format_best_branches(messages.limit(0)).count() == 0


def test_branches_match_listing_all_paths(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for tree in range(25):
        size = rng.randrange(1, 40)
        parent = {n: rng.choice([None, *range(max(1, n - 5), n)]) if n > 1 else None for n in range(1, size + 1)}
        score = {n: rng.choice([0.0, 0.5, 1.0]) for n in parent}
        paths = []
        for leaf in parent.keys() - set(parent.values()):
            path = [leaf]
            while parent[path[0]]:
                path.insert(0, parent[path[0]])
            paths.append((sum(score[n] for n in path), len(path), -leaf, path))
        expected[tree] = max(paths)[-1]
        rows += [(tree, n, p, "user", str(n), score[n], "x", 1, 2) for n, p in parent.items()]
    rows += [(99, n, n - 1 or None, "user", str(n), 0.0, "x", 1, 2) for n in range(1, 700)]
    expected[99] = list(range(1, 700))
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double, t string, n int, place int")
    found = {r.tree: [int(t) for _, t in conversations.read_turns(r.text)] for r in conversations.format_best_branches(messages).collect()}
    assert found == expected


@pytest.mark.parametrize("part", [50_000, 7])
def test_leaks_match_comparing_all_runs(spark, monkeypatch, part):
    monkeypatch.setattr(decontamination, "PART", part)
    rng = random.Random(4)
    words = ["the", "of", "and", "to"] * 20 + [f"w{i}" for i in range(400)]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, line(rng.choice([3, 12, 40, 70]))) for i in range(40)] + [(90, None), (91, ""), (None, "no id here at all")]
    docs = []
    for i in range(200):
        text = line(rng.choice([0, 30, 500])).split()
        if i % 3 == 0:
            copy = rng.choice(items[:40])[1].split()
            for _ in range(rng.choice([0, 0, 1, 3])):
                copy[rng.randrange(len(copy))] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = copy
        docs.append((i, " ".join(text).upper() + "."))
    docs += [(900, None), (901, "")]
    runs = {i: decontamination.runs_of(decontamination.words_of(t)) for i, t in items[:40]}
    found = decontamination.find_leaks(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, leaks int"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    texts = dict(docs)
    for r in found:
        own = decontamination.words_of(texts[r.doc_id])
        held = decontamination.runs_of(own)
        expected = {i for i, x in runs.items() if (len(x & held) / len(x) >= 0.8 if len(next(iter(x))) == 5 else
                                                   any(tuple(own[k:k + 3]) == next(iter(x)) for k in range(len(own))))}
        assert {x["item"] for x in r.leaks} == expected, r.doc_id


def test_answers_must_be_found_too(spark):
    items = spark.createDataFrame([(1, "which river runs through the old town of bern", "the aare river")], "item_id long, question string, answer string")
    docs = spark.createDataFrame([(1, "quiz: which river runs through the old town of Bern? The Aare river."), (2, "which river runs through the old town of bern")],
                                 "doc_id long, text string")
    found = decontamination.find_leaks(docs, items, question_col="question", answer_col="answer").collect()
    assert {r.doc_id: len(r.leaks) for r in found} == {1: 1, 2: 0}


def test_packing_loses_and_doubles_nothing(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["word", "Straße,", "x1y2", "it's", "漢字", "<|endoftext|>", "naïve!!", "\x85"]) for _ in range(rng.choice([0, 1, 30, 300, 3000])))
             for _ in range(120)] + [None, ""]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string").repartition(3)
    path = packing.default_tokenizer()
    pieces = packing.pack_documents(rows, path, size=512).collect()
    tool = Tokenizer.from_file(path)
    ids = [[*tool.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    held = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(held.setdefault(p.doc_id, [])) and p.length == len(p.ids) and p.doc_tokens == len(ids[p.doc_id])
        held[p.doc_id] += p.ids
    assert [held[i] for i in range(len(texts))] == ids
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 512
    padding = sum(512 - n for n in filled.values() if n & (n - 1))
    assert padding < 0.05 * sum(filled.values())
    digests = packing.pack_documents(rows, path, size=512, digest=True).collect()
    assert sorted((p.doc_id, p.start, p.ids_crc32) for p in digests) == sorted(
        (p.doc_id, p.start, zlib.crc32(np.array(p.ids, "<u4").tobytes())) for p in pieces)
    assert packing.pack_documents(rows.limit(0), path).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header class="site"><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site, as you know very well by now.</div>%s
<aside>Also read these other stories of the day.</aside><form><input name="q"><p>Search</p></form>
<div id="comments"><p>First reader comment, rather long, with many words.</p></div><footer>&copy; site</footer></body></html>"""


def test_main_text_of_pages():
    body = "<h1>Head &amp; line</h1><p><b>Bold<br>start<p>Second  par&shy;t</p><div class='ad'>Buy this thing now</div><p>Last <i>wo</i>rd.</p><!-- x -->"
    expected = "Head & line\nBold start\nSecond par\xadt\nLast word."
    assert main_text.main_text(PAGE % f"<article>{body}</article>") == expected
    assert main_text.main_text(PAGE % f"<div class='content'>{body}</div>") == expected
    assert main_text.main_text((PAGE % f"<main>{body}").split("<aside")[0]) == expected     # cut short
    for empty in (None, "", "<p></p>", "<script>x", "<"):
        assert main_text.main_text(empty) in ("", "<")
    assert main_text.main_text("just text & more") == "just text & more"
    assert len(main_text.main_text("<div>" * 20_000 + "deep")) == 4
    assert main_text.main_text("<a b='" * 50_000) == ""


@pytest.mark.parametrize("wrapper", ["div class='content-area has-sidebar'", "div class='no-sidebar'", "div class='post-body related'", "form action='/'", "div id='page' class='widget'"])
def test_main_text_inside_a_wrapper_with_a_doubtful_name(wrapper):
    body = "<h1>A walk</h1><p>We went along the river until evening came.</p><div class='ad'>Buy this now</div><p>Then it rained.</p><form>Your name</form>"
    expected = "A walk\nWe went along the river until evening came.\nThen it rained."
    for inner in (body, f"<article>{body}</article>", f"<main>{body}</main>"):
        page = PAGE % f"<{wrapper}>{inner}</{wrapper.split()[0]}>"
        assert main_text.main_text(page) == expected
    assert main_text.main_text(f"<{wrapper}>{PAGE % body}</{wrapper.split()[0]}>") == expected


STORY = "<h1>A walk</h1><p>We went along the river until evening came and the lamps were lit.</p><p>Then it rained.</p>"
STORY_TEXT = "A walk\nWe went along the river until evening came and the lamps were lit.\nThen it rained."


@pytest.mark.parametrize("page", [
    "<body>Home News Sport{}Imprint Contact Terms</body>",
    "<body><div>Home News Sport</div>{}<div>Imprint Contact Terms</div></body>",
    "<body><a href='/'>Home</a> <a href='/n'>News and more news from here</a>{}<p><a href='/i'>Imprint</a> <a href='/c'>Contact</a></p></body>",
    "<body>{}<div><a href='/1'>A long story about other things</a><a href='/2'>One more long story to read</a></div></body>",
    "<body>{}<div><ul><li><a href='/1'>A long story about other things</a></li><li><a href='/2'>One more long story</a></li></ul></div></body>",
    "<body><div><ul><li>Home</li><li>News</li></ul></div><div>{}</div></body>"])
def test_the_region_bounds_the_text_of_pages_without_an_article_element(page):
    assert main_text.main_text(page.format(STORY)) == STORY_TEXT


def test_content_beside_the_region_stays():
    wrapped = STORY.replace("<h1>A walk</h1>", "<div class='top'><div><h1>A walk</h1></div></div>")
    assert main_text.main_text(f"<body>{wrapped}<ul><li>rain</li><li>wind</li></ul></body>") == STORY_TEXT + "\nrain\nwind"
    far = "<div>" * 20 + "<p>On the next day we walked back over the hills and saw the sea.</p>" + "</div>" * 20
    assert main_text.main_text(f"<body>{STORY}<p>It was late.</p></body>") == STORY_TEXT + "\nIt was late."
    assert STORY_TEXT in main_text.main_text(f"<body>{STORY * 3}{far}</body>")


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_content_region_matches_comparing_all_stretches(scores):
    first, last = main_text.content_region(scores)
    assert sum(scores[first:last + 1]) == max([0, *(sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))])


def test_long_comments_are_no_main_text():
    comments = "<div id='comments'>" + "<article class='comment'><p>I was there too and saw it all.</p></article>" * 9 + "</div>"
    for tag in ("article", "div"):
        assert main_text.main_text(PAGE % f"<{tag}><p>We went along the river until evening came.</p></{tag}>{comments}") == "We went along the river until evening came."


def test_main_text_keeps_all_rows(spark):
    pages = spark.createDataFrame([(1, PAGE % "<article><p>One two three.</p></article>", "x"), (2, None, "y")], "page_id long, html string, main_text string")
    assert {r.page_id: r.main_text for r in main_text.extract(pages).collect()} == {1: "One two three.", 2: ""}
    assert main_text.extract(pages.limit(0)).count() == 0


def test_quality_on_held_out_texts(spark):
    rng = random.Random(9)
    good = lambda: " ".join(rng.choice(["river", "walked", "evening", "the", "quiet", "house", "and"]) for _ in range(40))
    bad = lambda: " ".join(rng.choice(["BUY!!", "click$$", "the", "win%%", "free!!"]) for _ in range(40))
    rows = [(i, good() if i % 4 else bad(), 1 if i % 4 else 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (None, "the river")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (900, None)], "doc_id long, quality int")
    found = quality.score(docs, quality.fit(docs, labels.where(quality.learnable()))).collect()
    assert len(found) == 403 and all(0 <= r.score <= 1 for r in found)
    truth = {i: y for i, _, y in rows if zlib.crc32(str(i).encode()) % 4 == 2}
    right = [(r.score >= 0.5) == truth[r.doc_id] for r in found if r.doc_id in truth]
    assert len(right) > 50 and np.mean(right) > 0.97
    one_label = quality.fit(docs, labels.where("quality = 1"))
    assert {r.score for r in quality.score(docs, one_label).collect()} == {0.5}


def test_tokenizer_folder_is_named_by_the_environment():
    assert packing.default_tokenizer().startswith(os.environ["TOKENIZER_DIR"])
