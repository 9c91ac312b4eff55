"""The corpus pipeline stage by stage. All texts, labels and items are made up for the tests."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row int, leaks string, score string"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(1)
    good = lambda n=60: " ".join(rng.choice(["river", "walked", "evening", "quiet", "house", "garden", "stone", "window"]) + str(rng.randrange(40)) for _ in range(n))
    bad = lambda: " ".join(rng.choice(["BUY!!", "click$$", "win%%", "free!!"]) for _ in range(40))
    texts = {i: good() if i % 4 else bad() for i in range(200)}
    item = "which old bridge crosses the northern river near the market town of the valley"
    texts[1], texts[2] = texts[3], f"{good(20)} {item} {good(20)}"
    texts[5] += " write to someone@example.org or pay with 4111 1111 1111 1111 12/26"
    rows = [(i, t, "en", "web", len(t), 0, "x", "y") for i, t in texts.items()]
    rows += [(7, good(), None, None, None, None, None, None), (None, good(), "en", "web", 1, 1, "", ""), (None, good(), "en", "web", 1, 1, "", "")]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, root):
    return spark.read.parquet(f"{root}/documents.parquet")


def test_bad_texts_go_and_good_ones_stay(spark, root, docs):
    kept = corpus_pipeline.keep_good_texts(spark, docs, root)
    assert rows_of(kept) == rows_of(docs.where("doc_id is null or doc_id % 4 > 0"))


def test_one_of_each_group_of_copies_stays(spark, root, docs):
    odd = docs.where("doc_id is null or doc_id in (1, 3, 6, 7)")
    odd = odd.union(odd.where("doc_id = 6")).union(odd.where("doc_id = 6").selectExpr("99", "null", *docs.columns[2:]))
    kept = corpus_pipeline.keep_one_of_near_copies(spark, odd, root)
    found = [r.doc_id for r in kept.collect()]
    assert sorted(str(i) for i in found if i not in (1, 3)) == ["6", "7", "7", "99", "None", "None"]      # different texts of one id both stay
    assert len([i for i in found if i in (1, 3)]) == 1
    assert kept.columns == docs.columns


def test_texts_with_test_items_go(spark, root, docs):
    assert rows_of(corpus_pipeline.drop_benchmark_leaks(spark, docs, root)) == rows_of(docs.where("doc_id is null or doc_id <> 2"))


def test_personal_data_are_masked(spark, root, docs):
    masked = corpus_pipeline.mask_personal_data(spark, docs, root)
    text = masked.where("doc_id = 5").first()
    assert text.text.endswith("write to <email> or pay with <card_number> 12/26") and text.n_chars == len(text.text)
    assert masked.count() == docs.count()


def test_stages_take_empty_tables(spark, root, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0


def test_the_whole_pipeline(spark, root):
    pieces = corpus_pipeline.run(spark, root).collect()
    ids = {p.doc_id for p in pieces}
    assert ids >= {5, 6, 7, None} and 2 not in ids and len(ids & {1, 3}) == 1 and not any(i is not None and i % 4 == 0 for i in ids)
