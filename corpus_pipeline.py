"""Prepares the documents of a folder for training, stage by stage.

Each stage takes the documents that the one before it kept. All but the last return them
with the columns they came with.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.content_sort import without_copies
from pluvio.llm.decontaminate import without_benchmark
from pluvio.llm.near_duplicates import near_duplicate_groups
from pluvio.llm.piece_lattice import sampled_pieces
from pluvio.llm.toxicity import train_on_labels, with_toxicity
from pluvio.session import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# On held-out labels, documents scoring this much hold 110 of 120 toxic ones and 6 of 870 others;
# from a score of 0.3 it would be 111 and 11. A clean document lost is lost for good.
TOXIC_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose most toxic passage scores under TOXIC_SCORE."""
    network = train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_toxicity(docs, network, "_toxicity").where(F.col("_toxicity") < TOXIC_SCORE).drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal documents, the one with the smallest identifier."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 on five-word shingles.

    An identifier that several rows share goes only if none of its rows is kept.
    """
    groups = near_duplicate_groups(docs, words=5, percent=80)
    gone = groups.where("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item, whole or edited."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of each document: doc_id, pieces, restored."""
    return sampled_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
