"""From raw documents to token ids for training, in five stages over whole tables.

Each stage is a function of (spark, docs, base_dir). It gets what the stage
before it kept, and all but the last return the columns of ``documents``.
``run`` writes every stage's result to the shared working folder, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironbook.llm import bpe, line_dedup, simhash, source_mixing, toxicity
from ironbook.llm.queries import TOXIC_FROM, byte_bpe, held_out, read
from ironbook.session import ensure_checkpoint_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't flag; it learns from ``labels`` outside the held-out third."""
    model = toxicity.fit(docs, read(spark, base_dir, "labels").where(~held_out()))
    return toxicity.reject(docs, model, TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without lines that repeat or nearly repeat an earlier one."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights; one that is taken twice is there twice."""
    return source_mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit integers), their number, and the text that they decode to."""
    encoded = bpe.encode(docs, byte_bpe(), keep=["doc_id", "lang", "source"])
    return bpe.decode(encoded, byte_bpe()).select(
        "doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.col("decoded").alias("text"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in order over ``documents``, each written as Parquet and read again."""
    docs = read(spark, base_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
