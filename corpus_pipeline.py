"""Prepare a document collection for training a language model.

Each stage reads what the one before it wrote: toxic documents go, one document of
each group of near duplicates stays, contaminated documents go, sources are mixed to
target weights in training order, and the mix is cut into shards that keep this order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.decontamination import decontaminated
from creditlens.llm.mixing import mixed_documents
from creditlens.llm.sharding import sharded_documents, written_order
from creditlens.llm.shingle_join import without_near_duplicates
from creditlens.llm.toxicity import usable_for_fitting, without_toxic
from creditlens.sources.tables import job_output_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return without_toxic(docs, read_table(spark, data_dir, "labels"), usable_for_fitting(F.col("doc_id")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents until sources have their weights, in training order."""
    return mixed_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document of the mix a shard and a slot; slots follow the training order."""
    return sharded_documents(docs, order=written_order(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the sharded mix."""
    docs, folder = read_table(spark, data_dir, "documents"), job_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
