"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has 64 bits: each is the majority of that bit over the hashes
of all word shingles of the text. Equal fingerprints are handled as one. The
distinct ones are compared exactly, in tiles of a few thousand: exclusive or,
then a count of the bits. Two fingerprints within the radius can't differ by
more than the radius in how many of their bits are set, so tiles are made of
fingerprints with equal counts (in the upper and in the lower half), and only
tiles with near counts are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironbook.functions.joins import broadcast_if_few
from ironbook.llm.components import Forest, connected_components
from ironbook.llm.text import slices

_SEED = 42
#: Texts are split into words in blocks of about so many bytes.
_BLOCK = 1 << 20
_GAP = re.compile(rb"\s")
#: Fingerprints in a tile, about.
TILE = 4096
#: Pairs compared in one numpy operation.
_PAIRS = 1 << 17


def _set_bits(shingles: list[bytes]) -> np.ndarray:
    """How many of the shingles' hashes have each bit set, from the highest bit down."""
    digests = b"".join([xxhash.xxh64_digest(x, _SEED) for x in shingles])
    return np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text as an unsigned number; 0 for a text without words."""
    bits, total, rest, at = np.zeros(64, np.int64), 0, [], 0
    while at < len(text):
        gap = _GAP.search(text, at + _BLOCK)
        end = gap.start() if gap else len(text)
        rest += text[at:end].lower().split()
        at = end
        n = len(rest) - shingle_words + 1
        for i in range(0, n, _PAIRS):
            some = rest[i:min(n, i + _PAIRS) + shingle_words - 1]
            joined, ends = b" ".join(some), np.cumsum([len(x) + 1 for x in some])
            starts = [0, *ends[:-shingle_words].tolist()]
            bits += _set_bits([joined[a:b] for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())])
        if n > 0:
            total, rest = total + n, rest[n:]
    if rest and not total:
        bits, total = _set_bits([b" ".join(rest)]), 1
    return int.from_bytes(np.packbits(2 * bits > total).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, version, fingerprint) for every row of ``documents`` (doc_id, text), the fingerprint as a signed long.

    ``version`` is a hash of the text and tells apart the texts of one doc_id.

    ASCII letters count in lower case, and words end at ASCII white space. A
    text with fewer words than a shingle is one shingle; one without words,
    null included, has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(x or b"", shingle_words) for x in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), pa.array(found.view(np.int64))],
                                             ["doc_id", "version", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").mapInArrow(
        run, "doc_id long, version long, fingerprint long")


def _compare(radius: int):
    """Tile pairs to links (a, b) from each document to the first one of those it is tied to in these tiles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, left_ids, right_ids, same in zip(*(
                    batch.column(c) for c in ("left", "right", "left_ids", "right_ids", "same"))):
                x, y = (np.asarray(v.values).view(np.uint64) for v in (left, right))
                ids = np.concatenate([np.asarray(v.values) for v in ([left_ids] if same.as_py() else [left_ids, right_ids])])
                forest, step = Forest(len(ids)), max(1, _PAIRS // len(y))
                for i in range(0, len(x), step):
                    row, column = np.nonzero(np.bitwise_count(x[i:i + step, None] ^ y) <= radius)
                    forest.link(row + i, column + len(ids) - len(y))
                first = forest.lowest(ids)
                linked = first != ids
                if linked.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(first[linked])], ["a", "b"])

    return run


def near_links(classes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that tie together all rows of ``classes`` (fingerprint, first_id) within ``radius`` bits.

    The links within a pair of tiles form stars, so a large group of near
    copies gives a number of links in proportion to its size.
    """
    counted = classes.select(
        "fingerprint", "first_id",
        F.bit_count(F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).alias("low"),
        F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high"))
    # At most 33 x 33 rows.
    cells = counted.groupBy("low", "high").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = (counted.join(F.broadcast(cells), ["low", "high"])
             .groupBy("low", "high", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
             .agg(F.collect_list(F.struct("fingerprint", "first_id")).alias("rows"))
             .select("low", "high", "part", F.col("rows.fingerprint").alias("prints"), F.col("rows.first_id").alias("ids"))
             .checkpoint())
    steps = [(a, b) for a in range(radius + 1) for b in range(-radius, radius + 1)
             if a + abs(b) <= radius and (a, b) >= (0, 0)]
    near = F.explode(F.array(*[F.struct(F.lit(a).alias("low"), F.lit(b).alias("high")) for a, b in steps]))
    left = tiles.withColumn("step", near).select(
        (F.col("low") + F.col("step.low")).alias("low"), (F.col("high") + F.col("step.high")).alias("high"),
        ((F.col("step.low") == 0) & (F.col("step.high") == 0)).alias("cell"), F.col("part").alias("left_part"),
        F.col("prints").alias("left"), F.col("ids").alias("left_ids"))
    pairs = (left.join(tiles, ["low", "high"]).where("not cell or left_part <= part")
             .select("left", "left_ids", F.col("prints").alias("right"), F.col("ids").alias("right_ids"),
                     (F.col("cell") & (F.col("left_part") == F.col("part"))).alias("same")))
    return pairs.mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``radius``
    bits, and component_id is the smallest doc_id that links lead to, the
    document's own included. Rows that repeat a doc_id are in the component of
    each of their texts. A row without a doc_id is linked to others of its own
    fingerprint only; component_id is null if none of these has an id.
    """
    found = fingerprints(documents, shingle_words).checkpoint()
    classes = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    components = connected_components(near_links(classes.dropna(), radius))
    named = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row of ``documents`` for each group of near duplicates, with all its columns.

    The row with the smallest doc_id stays, one without a doc_id only if no
    other has any. Each text of a doc_id belongs to its own group, and of rows
    that repeat both doc_id and text one stays.
    """
    found = fingerprints(documents, shingle_words).checkpoint()
    classes = found.select("fingerprint", F.col("fingerprint").alias("first_id")).distinct().checkpoint()
    components = connected_components(near_links(classes, radius))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    rows = (found.join(components, F.col("fingerprint") == F.col("node"), "left")
            .select("doc_id", "version", F.coalesce("component", "fingerprint").alias("group")))
    firsts = rows.groupBy("group").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    grouped = (rows.join(broadcast_if_few(firsts), "group").groupBy("doc_id", "version")
               .agg(F.first(~order.eqNullSafe(F.col("first"))).alias("later"), F.count("*").alias("n")).checkpoint())

    texts = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")).select(
        "row", F.col("row.doc_id").cast("long").alias("doc_id"), F.xxhash64("row.text").alias("version"))

    def among(left: DataFrame, which: DataFrame, how: str) -> DataFrame:
        some = broadcast_if_few(which.select(F.col("doc_id").alias("id"), F.col("version").alias("text_version")))
        return left.join(some, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("text_version")), how)

    repeated = grouped.where("not later and n > 1")
    kept = among(texts, grouped.where("later or n > 1"), "left_anti")
    return kept.union(among(texts, repeated, "left_semi").dropDuplicates(["doc_id", "version"])).select("row.*")
