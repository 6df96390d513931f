"""Corpus preparation: from raw documents to token ids.

Each stage takes (spark, documents, folder of tables) and returns the documents it
keeps, with the same columns; the last one returns token ids. Between stages the
documents are written as Parquet, so a stage reads exactly what the last one kept.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F

from silvertide.llm import bpe
from silvertide.llm.decontamination import drop_contaminated
from silvertide.llm.quality import keep_good
from silvertide.llm.repeats import keep_first_copies
from silvertide.llm.simhash import keep_one_of_each
from silvertide.plans.storage import checkpoint_root


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops short, repetitive and junk documents."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each(docs, shingle=4, distance=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that stand earlier in the corpus out of the texts."""
    return keep_first_copies(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, ids and n_tokens of each document."""
    coded = docs.select("doc_id", bpe.encode(F.col("text"), bpe.word_bpe()).alias("ids"))
    return coded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark passages", benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` on. What stages keep is written under
    the folder that spark.checkpoint.dir names."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES):
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    return docs
