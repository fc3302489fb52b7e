"""Turns raw documents into token ids for training, one written stage after the other.

Toxic documents go, one of each group of similar documents stays, documents
with benchmark passages go, secrets are blacked out, and what is left is
encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import credentials, decontamination, similar, tokenizer, toxicity
from marketlens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Learns from the labels of the documents at hand and keeps those that do not score as toxic; NULL texts stay."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.not_toxic(docs, toxicity.fit(toxicity.labelled_texts(docs, labels)))


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its five-word shingles; texts without words stay."""
    return similar.one_per_group(docs, percent=80, size=5)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents without any passage of the benchmark; NULL texts stay."""
    return decontamination.decontaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps all documents and blacks out the secrets in their texts; NULL texts stay NULL."""
    return credentials.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turns every text into token ids; NULL texts have none."""
    return tokenizer.encode_documents(docs, verify=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar_documents", drop_similar),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; returns ids and tokens of the documents that stay."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
