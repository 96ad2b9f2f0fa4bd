"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate class stays, passages that
still repeat are cut from all texts but one, and what remains is packed into sequences
of fixed length. Each stage reads the table that the one before it wrote, so a lost
executor or a failed stage costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.near_duplicates import drop_near_duplicates
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.passages import cut_repeated_passages
from ledgerflow.llm.staging import written
from ledgerflow.llm.toxicity import drop_toxic


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model learnt from the labels beside them."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passages that several share left in one of them."""
    return cut_repeated_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every text with its place in a training sequence."""
    return pack_documents(docs, with_text=True)


STAGES = [
    ("toxicity", keep_clean),
    ("near_duplicates", keep_one_of_each),
    ("passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
