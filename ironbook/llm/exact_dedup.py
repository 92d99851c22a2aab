"""Exact duplicates through an extendible-hash index kept in shared files.

A text's key is a 64-bit hash. Keys that start with the same bits share a
bucket, and a bucket with too many keys is split by one more bit, which
doubles the directory there; many copies of one text are one key and never
overfill a bucket. Every row is sent to the bucket that the directory names.
The tasks that own a range of keys there build one entry for each key. Rows
with an equal key are compared by their bytes, and different texts are chained
within the entry. A document then finds its group by looking up its key in its
bucket. Only built-in functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironbook.functions.joins import broadcast_if_few

#: The directory looks at so many leading bits of a key at most.
DEPTH = 12
#: Keys in a bucket before it is split, by an estimate within a few per cent.
CAPACITY = 50_000


def text_key(text: str | Column) -> Column:
    return F.xxhash64(text)


def normalised(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def directory(keys: DataFrame) -> DataFrame:
    """(prefix, bucket) for the leading bits of all ``keys`` (key, repeats allowed): at most 2^DEPTH rows.

    A bucket is named by the bits that its keys share. It has the fewest bits
    with which it holds no more than CAPACITY different keys.
    """
    prefixes = keys.groupBy(_prefix().alias("prefix")).agg(F.approx_count_distinct("key").alias("keys"))
    shared = F.expr(f"substring(lpad(bin(prefix), {DEPTH}, '0'), 1, depth)")
    buckets = (prefixes.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(DEPTH)))).withColumn("bits", shared)
               .groupBy("depth", "bits").agg(F.sum("keys").alias("keys"), F.collect_list("prefix").alias("prefixes"))
               .where((F.col("keys") <= CAPACITY) | (F.col("depth") == DEPTH)))
    return (buckets.select(F.explode("prefixes").alias("prefix"), "depth", "bits")
            .groupBy("prefix").agg(F.concat(F.lit("b"), F.min_by("bits", "depth")).alias("bucket")))


def _prefix() -> Column:
    return F.shiftrightunsigned("key", 64 - DEPTH)


def _route(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """The rows with the bucket of their key."""
    return rows.withColumn("prefix", _prefix()).join(F.broadcast(buckets), "prefix").drop("prefix")


def write_index(documents: DataFrame, routed: DataFrame, path: str) -> DataFrame:
    """Write the index of all texts to ``path``, a folder for each bucket, and read it.

    ``routed`` has (doc_id, bucket, key, text_sha256) for every row of
    ``documents`` (doc_id, text). The index has one row for each key: bucket,
    key, and the chain of its different texts (text_sha256, keep_id, group_size).
    """
    slots = routed.groupBy("bucket", "key").agg(
        F.count("*").alias("group_size"), F.min("doc_id").alias("keep_id"), F.min("text_sha256").alias("text_sha256")).checkpoint()
    single, several = (slots.where(x) for x in ("group_size = 1", "group_size > 1"))
    # Grouping by the text itself compares its bytes; copies are added up before they leave a task.
    texts = documents.select("doc_id", normalised("text").alias("text")).withColumn("key", text_key("text"))
    compared = (texts.join(broadcast_if_few(several.select("bucket", "key")), "key").groupBy("bucket", "key", "text")
                .agg(F.count("*").alias("group_size"), F.min("doc_id").alias("keep_id"))
                .withColumn("text_sha256", F.sha2("text", 256)))
    columns = ["bucket", "key", "text_sha256", "keep_id", "group_size"]
    (single.select(*columns).unionByName(compared.select(*columns)).repartitionByRange("bucket", "key")
     .groupBy("bucket", "key").agg(F.collect_list(F.struct("text_sha256", "keep_id", "group_size")).alias("chain"))
     .write.partitionBy("bucket").parquet(path))
    return documents.sparkSession.read.parquet(path)


def mark_duplicates(documents: DataFrame, path: str) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``documents`` (doc_id, text).

    Texts are equal if they are after ``normalised``; text_sha256 is the hash
    of that form. Of equal texts the row with the smallest doc_id is kept; rows
    that repeat this doc_id are kept with it. Rows without a doc_id count in
    group_size, and stay only if no equal text has an id. The index is written
    to ``path``, a new folder that all executors share.
    """
    keyed = (documents.select("doc_id", normalised("text").alias("text"))
             .select("doc_id", text_key("text").alias("key"), F.sha2("text", 256).alias("text_sha256")).checkpoint())
    if keyed.isEmpty():
        return keyed.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"),
                            F.lit(True).alias("kept"), "text_sha256")
    buckets = directory(keyed).checkpoint()
    routed = _route(keyed, buckets)
    index = write_index(documents, routed, path)
    same = F.filter("chain", lambda x: x["text_sha256"] == F.col("text_sha256"))
    found = routed.join(index, ["bucket", "key"]).withColumn("entry", F.get(same, F.lit(0)))
    return found.select("doc_id", "entry.keep_id", "entry.group_size",
                        F.col("doc_id").eqNullSafe(F.col("entry.keep_id")).alias("kept"), "text_sha256")
