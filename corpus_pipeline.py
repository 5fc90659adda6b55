"""Cleaning a training corpus in five stages.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before it kept, and the folder with
the other tables. It returns documents with the same columns; the last adds what it drew by. ``run``
writes each stage's result to the shared folder and reads it again, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.decontaminate import cut_benchmark_text
from starweave.llm.exact_copies import drop_exact_copies
from starweave.llm.jaccard_join import drop_near_copies
from starweave.llm.mixing import mix_documents
from starweave.llm.quality import fit_quality, quality_score
from starweave.session import work_folder


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    trees = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_score(spark, F.col("text"), trees) >= 0.5)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_copies(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return cut_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def target_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents towards even shares of sources, languages and topics."""
    return mix_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact deduplication", one_of_equal_texts),
    ("near-copy deduplication", one_of_near_copies),
    ("benchmark decontamination", no_benchmark_text),
    ("source mixture", target_mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        result = stage(spark, docs, folder)
        out = work_folder(spark, "corpus")
        result.write.parquet(out)
        docs = spark.read.schema(result.schema).parquet(out)
    return docs
