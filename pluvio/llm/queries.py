"""Jobs that apply the corpus operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.content_sort import copy_groups
from pluvio.llm.decontaminate import benchmark_matches
from pluvio.llm.lexical_search import ranked_documents
from pluvio.llm.near_duplicates import near_duplicate_groups
from pluvio.llm.personal_data import fit_field, personal_data
from pluvio.llm.piece_lattice import sampled_pieces
from pluvio.llm.ring import ring_shards
from pluvio.llm.token_store import encode_and_read
from pluvio.llm.toxicity import train_on_labels, with_toxicity
from pluvio.llm.warc import archive_and_read


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a test item, whole or edited, and how closely."""
    return benchmark_matches(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents on eight shards whose row counts differ by at most one."""
    content = F.coalesce("text", F.lit(""))
    rows = _table(spark, base, "documents").select(
        "doc_id", (F.octet_length(content) + 1).cast("bigint").alias("size"), F.crc32(content).alias("text_crc32")
    )
    placed = ring_shards(rows, "doc_id", ["size", "text_crc32"], shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "ring_shard",
    )


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of equal documents; the one with the largest identifier stays."""
    return copy_groups(_table(spark, base, "documents"), keep="largest")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 on two-word shingles."""
    return near_duplicate_groups(_table(spark, base, "documents"), words=2, percent=80)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    return archive_and_read(_table(spark, base, "pages"))


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of all documents, written to indexed shards and read back by document."""
    return encode_and_read(_table(spark, base, "documents"), _tokenizer("byte_bpe_50k.json"))


def sampled_segmentations(spark: SparkSession, base: str) -> DataFrame:
    """A reproducible sampled segmentation of every document, checked to decode to its text."""
    encoded = sampled_pieces(_table(spark, base, "documents"), _tokenizer("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out of training."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = train_on_labels(docs, _table(spark, base, "labels").where(~held_out))
    return with_toxicity(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every document."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return personal_data(docs, fit_field(docs))


def documents_by_item(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each test item's words best, among all documents."""
    return ranked_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"), best=10)
