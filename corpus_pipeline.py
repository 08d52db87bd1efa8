"""Build a training corpus from raw documents, one written stage after another.

Every stage reads what the one before it kept and returns rows with the columns of ``documents``;
the last one returns the encoded corpus.  Stages are written as Parquet in the shared checkpoint
folder and read again, so a lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.llm import mixing, piece_coding, quality, secrets, simhash
from cadence.llm.common import read_documents
from cadence.workspace import job_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest doc_id."""
    return simhash.keep_one_of_each_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of passwords, keys and random strings."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn to the sources' target weights; one used in several passes has several rows."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every text, in parts of bounded length, with the text that they decode to."""
    return piece_coding.encode_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("SimHash near-dedup", keep_one_copy),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the encoded corpus."""
    docs = read_documents(spark, folder)
    out = job_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{out}/{place}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
