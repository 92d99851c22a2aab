"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Vectors are scaled to whole numbers, and their inner products are exact. The
products of whole blocks come from fast float32 matrix products: components are
reduced modulo a few small primes, small enough that float32 sums stay exact,
and the remainders of a product modulo each prime give the product itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Remainders lie within 510 of zero, so sums of DEPTH products of two stay below 2^24, where float32 is exact.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
DEPTH = 64
#: Vectors up to this squared length take part: a hundred times their products still fits a long.
_LONGEST = 2.0 ** 56
#: Anchors compared at once, and bytes of vectors in a block of rows.
ANCHORS, _BLOCK_BYTES = 4096, 4 << 20
#: Anchor blocks that are broadcast at most (4 MB each for vectors of 256 components).
_BROADCAST_BLOCKS = 8
#: Scores held at once.
_SCORES = 1 << 21
_BLOCK = "dim int, ids binary, labels binary, vectors binary"


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of all rows of ``a`` with all rows of ``b``, as long integers.

    As many primes are used as the longest rows call for.
    """
    longest = [int((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) + 1 for x in (a, b)]
    bound, product = 2 * isqrt(2 * longest[0] * longest[1]) + 3, 1
    total = np.zeros((len(a), len(b)), np.int64)
    for prime in PRIMES:
        half = prime // 2
        x, y = (((v.astype(np.int64) + half) % prime - half).astype(np.float32) for v in (a, b))
        rest = -total
        for i in range(0, a.shape[1], DEPTH):
            rest += (x[:, i:i + DEPTH] @ y[:, i:i + DEPTH].T).astype(np.int64)
        # The next digit of the product, in a number system whose places are worth products of the primes.
        digit = (rest % prime * pow(product, -1, prime) + half) % prime - half
        total += digit * product
        product *= prime
        if product > bound:
            break
    return total


def _first(which: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``most`` highest scores in each row among ``which``; smaller ids first among equals."""
    if which.shape[1] > most and np.count_nonzero(which) > 8 * most * len(which):
        low = np.where(which, scores, np.iinfo(np.int64).min)
        which = which & (low >= np.partition(low, -most, axis=1)[:, -most, None])
    row, column = np.nonzero(which)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[first], column[first]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (vec_id, label, vector) to blocks of vectors of one length."""
    for batch in batches:
        vectors = batch.column("vector")
        sizes = np.diff(vectors.offsets.to_numpy())
        ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
        for dim in np.unique(sizes):
            at = np.flatnonzero(sizes == dim)
            step = max(1, _BLOCK_BYTES // (4 * max(1, int(dim))))
            for some in (at[i:i + step] for i in range(0, len(at), step)):
                values = vectors.take(pa.array(some)).flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([dim], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (ids[some], labels[some], values))],
                    ["dim", "ids", "labels", "vectors"])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(anchors, their ids, their limits, row ids, whether labels are equal, scores) in parts of about _SCORES scores."""
    for batch in batches:
        for block in batch.to_pylist():
            ids, labels = (np.frombuffer(block[c], np.int64) for c in ("ids", "labels"))
            vectors = np.frombuffer(block["vectors"], np.int32).reshape(len(ids), block["dim"])
            anchors = block["anchors"]
            for i in range(0, len(anchors), max(1, _SCORES // len(ids))):
                some = anchors[i:i + max(1, _SCORES // len(ids))]
                own = np.array([x["vector"] for x in some], np.int32).reshape(len(some), block["dim"])
                same = np.array([x["label"] for x in some])[:, None] == labels
                yield some, np.array([x["vec_id"] for x in some]), ids, same, exact_products(own, vectors)


def _positives(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own, ids, same, scores in _tiles(batches):
            row, column = _first(same & (own[:, None] != ids), scores, ids, most)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own[row], ids[column], scores[row, column])],
                                             ["anchor_id", "id", "score"])

    return run


def _negatives(most: int, least_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, own, ids, same, scores in _tiles(batches):
            for k in range(max(len(x["positives"]) for x in anchors)):
                some = np.array([i for i, x in enumerate(anchors) if len(x["positives"]) > k])
                positive, limit = (np.array([anchors[i]["positives"][k][c] for i in some]) for c in ("id", "score"))
                at, high = scores[some], limit[:, None]
                row, column = _first(~same[some] & (at <= high) & (100 * at >= least_percent * high), at, ids, most)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (own[some][row], positive[row], limit[row], ids[column], at[row, column])],
                    ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return run


def _best(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _paired(anchors: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each block of rows with each group of anchors of the same vector length."""
    parts = max(1, -(-anchors.count() // ANCHORS))
    groups = (anchors.groupBy(F.size("vector").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(parts).cast("long")).alias("part"))
              .agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors")))
    pairs = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return pairs.join(F.broadcast(groups) if parts <= _BROADCAST_BLOCKS else groups, ["dim", "part"])


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from ``vectors`` (vec_id, label, embedding).

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product of two such vectors. An anchor's positives are the rows of
    its own label with the highest scores. For each of them, the negatives are
    the rows of other labels that score highest without scoring above the
    positive, or below ``least_percent`` of its score. Among equal scores the
    smaller vec_id comes first. Anchors without a positive, and positives
    without a negative, have no rows.

    Rows without a vec_id, label or vector take no part, nor do vectors with
    null or non-finite components, or with a length beyond 2^28 after scaling.
    Vectors of different lengths aren't compared. Of rows that repeat a
    vec_id, the one with the smallest label and vector counts.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    # A null component makes the sum null, and a non-finite one puts it out of range.
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")) * scale ** 2
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (squares <= _LONGEST))
            .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), scaled.cast("array<int>").alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector").checkpoint())
    blocks = rows.mapInArrow(_pack, _BLOCK).checkpoint()
    anchors = rows.where(is_anchor).checkpoint()
    near = _best(_paired(anchors, blocks).mapInArrow(_positives(positives), "anchor_id long, id long, score long"), ["anchor_id"], positives)
    found = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    hard = _paired(anchors.join(found, "vec_id").checkpoint(), blocks).mapInArrow(
        _negatives(negatives, least_percent), "anchor_id long, positive_id long, positive_score long, id long, score long")
    return _best(hard, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
