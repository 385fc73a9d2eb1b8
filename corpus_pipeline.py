"""From raw documents to packed training sequences, in stages.

Each stage takes the documents the one before it kept. ``run`` writes every stage's
result to the shared checkpoint folder and reads it back, so a lost executor or a
failed stage never repeats the ones before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.llm import mixing, packing, quality, secrets, simhash
from rxledger.llm.tokens import default_tokenizer
from rxledger.sources.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return quality.apply_quality_rules(docs, labels).filter("quality.kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_copies(docs, shingle=3, radius=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated so that their sources reach their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, with the sequence and offset of every piece."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_near_copies),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
