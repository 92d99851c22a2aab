"""The corpus operators with production parameters, each over the whole tables of a folder.

Every query is a function of (spark, base_dir) that reads ``documents``,
``labels`` or ``embeddings`` there and returns its complete result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ironbook.llm import (bpe, embedding_dedup, exact_dedup, license_scan, line_dedup, quality, secret_scan, simhash,
                          source_mixing, token_counts, toxicity)
from ironbook.session import ensure_checkpoint_dir

#: A document is flagged as toxic from this probability on.
TOXIC_FROM = 0.7
#: Texts of more tokens don't fit the context of the models that are trained on them.
TOKEN_LIMIT = 512


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def byte_bpe() -> str:
    """The tokenizer file, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """True for the third of the documents whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside the held-out third."""
    documents = read(spark, base_dir, "documents")
    model = toxicity.fit(documents, read(spark, base_dir, "labels").where(~held_out()))
    return toxicity.score(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels outside the held-out third."""
    statistics = quality.document_statistics(read(spark, base_dir, "documents")).checkpoint()
    model = quality.fit(statistics, read(spark, base_dir, "labels").where(~held_out()))
    return quality.score(statistics, model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the token ids of every document, and of the text that they decode to."""
    encoded = bpe.encode(read(spark, base_dir, "documents"), byte_bpe(), keep=["doc_id"])
    return bpe.decode(encoded, byte_bpe()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds the token limit."""
    counted = token_counts.count_tokens(read(spark, base_dir, "documents"), byte_bpe())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and its group of near duplicates within 4 bits."""
    found = simhash.near_duplicates(read(spark, base_dir, "documents"), shingle_words=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with the number of others at a cosine of 0.95 or more, and the group they form."""
    found = embedding_dedup.near_duplicates(read(spark, base_dir, "embeddings"), threshold=0.95)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    sizes, sources = source_mixing.plan_mix(read(spark, base_dir, "documents"))
    return source_mixing.times_taken(sizes, sources).select(
        "row.doc_id", "row.size", "source_size", "target", (F.col("row.size") * F.col("times")).alias("taken"))


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document, and a digest of those that the fixed patterns find."""
    found = secret_scan.find_secrets(read(spark, base_dir, "documents"))
    names = F.array(*[F.lit(x) for x in secret_scan.KINDS])
    learned = secret_scan.KINDS.index("learned")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[number(k).alias(f"n_{name}") for k, name in enumerate(secret_scan.KINDS)],
        F.sha2(listed(F.filter("found", lambda x: x["kind"] != learned)), 256).alias("base_sha256"), listed("found").alias("spans"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the one that stays of all with its text, after runs of white space became single spaces."""
    documents = read(spark, base_dir, "documents")
    return exact_dedup.mark_duplicates(documents, f"{ensure_checkpoint_dir(spark)}/text-index-{uuid.uuid4().hex}")


def unique_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that repeat, or nearly repeat, an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(read(spark, base_dir, "documents")).select("doc_id", "text")


def license_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence phrases and notices of every document, with the part of a notice that stands there at best."""
    found = license_scan.find_licenses(read(spark, base_dir, "documents"))

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        listed(F.col("phrases.label")).alias("base_labels"),
        listed(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0))).alias("score"))
