"""Prepare a training corpus from a folder of documents, in five stages.

Each stage works on all that the one before it kept. What every stage returns is written to the
shared folder and read back, so a stage can be run again without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.llm.decontamination import without_benchmark
from tally.llm.mixing import repeat_sources
from tally.llm.near_copies import one_of_each
from tally.llm.sharing import stored
from tally.llm.toxicity import learn_toxicity, without_toxic
from tally.llm.training_order import vocabulary, write_training_order
from tally.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, judged by a model of the folder's ``labels``."""
    return without_toxic(docs, learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the folder's ``benchmark``."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of smaller sources up to twice."""
    return repeat_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards in training order in a new shared folder; returns where each sequence is."""
    return write_training_order(docs, fresh_folder(spark, "training-order"), vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
