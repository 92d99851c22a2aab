"""Near-duplicate embeddings: sign hashing in several tables, exact cosine, connected components.

Random hyperplanes cut the space; the sides on which a vector lies are its
code in a table. Vectors with an equal code in some table are compared by
exact cosine. The length of the codes follows the number of vectors, so that
buckets keep their size as the data grows, and the number of tables follows
from the length of the codes and the recall asked for.

Equal vectors are handled as one. A bucket that is still large, as around a
vector with many near copies, is cut into tiles that are compared pair by pair
in separate tasks. Only counts and links to one vector each leave a task,
never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironbook.llm.components import Forest, connected_components

#: Vectors in a bucket of random ones, about; vectors in a tile of a large bucket, about.
BUCKET, TILE = 256, 2048
#: Pairs compared in one numpy operation.
_PAIRS = 1 << 20


def tables_for(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """(bits of a code, tables) that find a pair at the threshold with the given probability."""
    bits = max(1, round(math.log2(max(2, vectors) / BUCKET)))
    equal = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - equal)))


def _unit(column: pa.Array) -> np.ndarray:
    """The vectors of a list column of equal lengths as unit vectors in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _codes(x: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The code of each vector in each table; the hyperplanes depend on the vectors' length alone."""
    planes = np.random.default_rng(x.shape[1]).standard_normal((x.shape[1], tables * bits))
    return ((x @ planes > 0).reshape(len(x), tables, bits) * (1 << np.arange(bits))).sum(axis=2)


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of vectors of one length each."""
    for batch in batches:
        sizes = batch.column("size").to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            yield batch.filter(pa.array(sizes == size))


def _hash(bits: int, tables: int, columns: list[str]):
    """A row for each vector and table, with the code there and the given columns."""
    def run(batches):
        for batch in _by_size(batches):
            codes = _codes(_unit(batch.column("vector")), bits, tables)
            for table in range(tables):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), table, np.int32)), pa.array(codes[:, table]), *map(batch.column, columns)],
                    ["table", "code", *columns])

    return run


def _compare(threshold: float, bits: int, tables: int):
    """A bucket, or two tiles of it, to (id, first, links): the vectors linked there for the first time."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        table, low, high = (key[i].as_py() for i in (0, 3, 4))
        rows = rows.combine_chunks()
        part = rows.column("part").to_numpy()
        ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
        x = _unit(rows.column("vector").combine_chunks())
        codes = _codes(x, bits, tables)[:, :table]
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        links, forest, step = np.zeros(len(ids), np.int64), Forest(len(ids)), max(1, _PAIRS // max(1, len(right)))
        for i in range(0, len(left), step):
            a, b = np.nonzero(x[left[i:i + step]] @ x[right].T >= threshold)
            a, b = left[i + a], right[b]
            # Within one tile each pair comes up twice; pairs that share an earlier bucket were counted there.
            new = (a < b) if low == high else np.ones(len(a), bool)
            for earlier in range(table):
                new &= codes[a, earlier] != codes[b, earlier]
            a, b = a[new], b[new]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
            forest.link(a, b)
        linked = links > 0
        return pa.table({"id": ids[linked], "first": forest.lowest(ids)[linked], "links": links[linked]})

    return run


def near_duplicates(embeddings: DataFrame, threshold: float = 0.95, recall: float = 0.999) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``embeddings`` (vec_id, embedding).

    Two vectors are linked when their cosine is at least ``threshold``; a pair
    at the threshold is found with probability ``recall``, closer ones more
    often, and equal vectors always. n_links counts the other rows linked
    directly, component_id is the smallest vec_id that links lead to. Vectors
    that are null, empty or zero, or have null or non-finite components, are
    linked with nothing, and so are vectors of different lengths. Rows that
    repeat a vec_id count as separate rows. Rows without a vec_id count as
    links of others; a component is null if none of its vectors has an id.
    """
    usable = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists("embedding", lambda x: x != 0)
    # Two 64-bit hashes stand for a vector, so that its copies can be found again without it.
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.when(usable, F.col("embedding")).alias("vector")).select(
        "vec_id", "vector", *[F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(i), "vector")).alias(f"key{i}")
                              for i in (1, 2)])
    keys = ["key1", "key2"]
    classes = (rows.dropna(subset=["vector"]).groupBy(*keys)
               .agg(F.min("vec_id").alias("name"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
               .withColumn("size", F.size("vector")).withColumn("id", F.monotonically_increasing_id()).checkpoint())
    bits, tables = tables_for(classes.count(), threshold, recall)

    kind = classes.schema["vector"].dataType.simpleString()
    counts = (classes.mapInArrow(_hash(bits, tables, ["size"]), "table int, code long, size int")
              .groupBy("table", "code", "size").agg(F.ceil(F.count("*") / TILE).alias("parts")).where("parts > 1"))
    tiles = (classes.mapInArrow(_hash(bits, tables, ["size", "id", "copies", "vector"]),
                              f"table int, code long, size int, id long, copies long, vector {kind}")
             .join(counts, ["table", "code", "size"], "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    found = (tiles.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .groupBy("table", "code", "size", "low", "high")
             .applyInArrow(_compare(threshold, bits, tables), "id long, first long, links long").checkpoint())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    names = (components.join(classes.select("id", "name"), F.col("node") == F.col("id"))
             .groupBy("component").agg(F.min("name").alias("component_id")))
    known = (classes.drop("vector", "size").join(links, "id", "left")
             .join(components.join(names, "component"), F.col("id") == F.col("node"), "left")
             .select(*keys, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "name").alias("component_id")))
    return rows.drop("vector").join(known, keys, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
