"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, root) and returns what goes on: documents that pass the quality
classifier, one of each group of near copies, without test items, with personal data masked,
and at last packed into sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import decontamination, packing, pii, quality, simhash
from kirana.llm.common import read
from kirana.session import cut_lineage, new_run_dir


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column is called that."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, fitted on the labels, does not reject: a score of at least one half."""
    model, score = quality.fit(docs, read(spark, root, "labels")), unused(docs, "score")
    return quality.score(docs, model, score_col=score).where(F.col(score) >= 0.5).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by SimHash (4-word shingles, 4 bits). Rows are told apart by a number
    of their own, so different texts with one id, or without an id, all stay."""
    row = unused(docs, "row")
    rows = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()))
    kept = simhash.near_duplicates(rows, id_col=row).where(F.col(row) == F.col("component_id")).select(row)
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a copy of any benchmark item."""
    leaks = unused(docs, "leaks")
    found = decontamination.find_leaks(docs, read(spark, root, "benchmark"), leaks_col=leaks)
    return found.where(F.size(leaks) == 0).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document, with personal data replaced by its kind and n_chars brought in line."""
    return pii.mask_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of 2048 tokens, one row per piece, with its ids."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents``; each stage's result is written to the shared run folder and read again."""
    folder, docs = new_run_dir(spark, "corpus"), read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
