"""Repeated and nearly repeated lines, by the rarest word pairs that they share.

A line nearly repeats an earlier one if changing up to a fifth of its words
(one at least) makes them equal. An edit changes at most two pairs of
neighbouring words, so two near lines keep some pairs in common. If all lines
list their pairs in one order, two near lines even share one among the first of
each. The order puts rare pairs first, so few other lines share those. No near
line is missed.

Each listed pair carries the line's place, its length and a small sketch of its
words. Lines that share a pair meet in one group, where length and sketch rule
out nearly all that aren't near. Only the others are compared word by word:
first with the earliest line that may be near, which settles most copies of a
common line, and the few that are left with all earlier ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironbook.functions.joins import broadcast_if_few
from ironbook.llm.text import mix, powers, slices, span_hashes, utf8, words
from ironbook.session import ensure_checkpoint_dir

#: Word pairs are counted in 2^18 classes; counts only set the order of pairs, and never which lines are near.
_COUNT_BITS = 18
#: Pairs that meet in one group, about.
_GROUP = 1 << 20
#: Up to so many lines with one pair are listed with all others at once.
_FEW = 64
_SKETCHED = np.uint64((1 << 32) - 1)
_WIDE = ("s0", "s1", "s2", "s3")
_OTHER_THAN_LINE_END = np.arange(256) == 10
#: What is known of a line for each of its rarest pairs; the longest lines count as 65,535 words.
_ENTRY = {"pair": np.uint32, "doc_id": np.int64, "line": np.int32, "low": np.uint64, "high": np.uint64, "words": np.uint16}
_MEMBERS = "pair long, doc_id long, line int, low long, high long, words int, first struct<doc_id: long, line: int>"


class Lines(NamedTuple):
    """Lines with enough words: their document, number there, and words starts[i]:ends[i]; then sums of word hashes."""

    document: np.ndarray
    number: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def value(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A polynomial in the hashes of the words a:b."""
        return (self.sums[b] - self.sums[a]) * powers(len(self.sums))[1][a]

    def take(self, at: np.ndarray) -> Lines:
        return Lines(*(x[at] for x in self[:4]), self.sums)


def _lines(texts: pa.Array, min_words: int, kind: int = 0) -> Lines:
    """The lines of all texts; another ``kind`` gives independent word hashes."""
    data, offsets = utf8(texts)
    lines, found = words(data, offsets, _OTHER_THAN_LINE_END), words(data, offsets)
    starts, ends = np.searchsorted(found.starts, lines.starts), np.searchsorted(found.starts, lines.ends)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    document = lines.documents()
    number = breaks[lines.starts] - breaks[offsets[document]]
    hashes = span_hashes(data, found.starts, found.ends)
    if kind:
        hashes = mix(hashes + np.uint64(kind))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(len(hashes) + 1)[0][:len(hashes)], out=sums[1:])
    return Lines(document, number, starts, ends, sums).take(np.flatnonzero(ends - starts >= min_words))


def edits_allowed(n_words):
    """How many words may differ between a line of so many words and an earlier one that it nearly repeats."""
    return np.maximum(1, n_words // 5)


def _word_pairs(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """(line, hash) of each two neighbouring words."""
    size = lines.ends - lines.starts - 1
    line = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(line)) - np.repeat(np.cumsum(size) - size - lines.starts, size)
    return line, mix(lines.value(at, at + 2))


def _count_rows(near_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNT_BITS, np.int64)
        for batch in slices(batches):
            pairs = _word_pairs(_lines(batch.column("text"), near_words))[1]
            counts += np.bincount((pairs >> np.uint64(64 - _COUNT_BITS)).astype(np.int64), minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], ["at", "n"])

    return run


def _pair_counts(texts: DataFrame, near_words: int) -> np.ndarray:
    rows = texts.select("text").mapInArrow(_count_rows(near_words), "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << _COUNT_BITS, np.uint64)
    counts[rows.column("at").to_numpy()] = rows.column("n").to_numpy()
    return np.minimum(counts, np.uint64((1 << 24) - 1))


def _rarest_pairs(lines: Lines, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line, pair): the first distinct pairs of each line, as many as two near lines need to share one."""
    line, pair = _word_pairs(lines)
    rank = counts[pair >> np.uint64(64 - _COUNT_BITS)] << np.uint64(40) | pair & np.uint64((1 << 40) - 1)
    order = np.lexsort((rank, line))
    line, rank = line[order], rank[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (rank[1:] != rank[:-1])
    line, rank = line[new], rank[new]
    # A line one word longer may allow one more edit, and has one more pair itself.
    size = lines.ends - lines.starts
    enough = np.maximum(2 * edits_allowed(size) + 1, 2 * edits_allowed(size + 1))
    first = np.arange(len(line)) - np.searchsorted(line, line) < enough[line]
    return line[first], mix(rank[first])


def _by_bytes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones, and so on: bytes that hardly vary compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _from_bytes(parts: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(size, -1).T).view(kind).ravel() for x in parts])


def _sketches(lines: Lines, classes: int) -> list[np.ndarray]:
    """Which of so many classes hold an odd number of a line's words, as the bits of several numbers."""
    at = np.arange(len(lines.sums) - 1)
    kind = mix(lines.value(at, at + 1)) % np.uint64(classes)
    bit = np.uint64(1) << (kind & np.uint64(63))
    odd = [np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(np.where(kind >> np.uint64(6) == i, bit, np.uint64(0)))])
           for i in range(-(-classes // 64))]
    return [x[lines.ends] ^ x[lines.starts] for x in odd]


def _pair_rows(near_words: int, counts: np.ndarray, group_bits: int):
    """(part, one column of packed values for each field of an entry): the rarest pairs of all lines, by their upper bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = _lines(batch.column("text"), near_words)
            # Of equal lines in these documents, only the earliest can be near to others: the rest are repeats.
            doc_id = batch.column("doc_id").to_numpy()[lines.document]
            order = np.lexsort((lines.number, doc_id))
            earliest = order[np.unique(mix(lines.value(lines.starts, lines.ends))[order], return_index=True)[1]]
            lines, doc_id = lines.take(earliest), doc_id[earliest]
            line, pair = _rarest_pairs(lines, counts)
            order = np.argsort(pair)
            pair, line = pair[order], line[order]
            low, high = _sketches(lines, 96)
            # The upper half of the second number tells equal lines from near ones.
            high |= mix(lines.value(lines.starts, lines.ends)) & ~_SKETCHED
            fields = {"pair": pair >> np.uint64(32 - group_bits), "doc_id": doc_id[line], "line": lines.number[line],
                      "low": low[line], "high": high[line], "words": np.minimum(lines.ends - lines.starts, 65535)[line]}
            fields = [fields[name].astype(kind) for name, kind in _ENTRY.items()]
            cuts = np.searchsorted(pair >> np.uint64(64 - group_bits), np.arange((1 << group_bits) + 1))
            some = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(some.astype(np.int32)), *(pa.array([_by_bytes(x[cuts[i]:cuts[i + 1]]) for i in some], pa.binary()) for x in fields)],
                ["part", *_ENTRY])

    return run


def _may_be_near(words: np.ndarray, sketch: tuple, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether the lines y can be within the edits that the lines x allow; an edit changes the classes of two words at most."""
    most = edits_allowed(words[x])
    differ = sum(np.bitwise_count(part[x] ^ part[y]).astype(np.int32) for part in sketch)
    return (np.abs(words[x] - words[y]) <= most) & (differ <= 2 * most)


def _members(part: tuple, rows: pa.Table) -> pa.Table:
    """Lines with an earlier one (``first``) that has the same pair and that they may be near to.

    Few lines with a pair are listed with each such earlier one, without the
    pair. Of many, each is listed with the earliest only, and the pair tells
    which others there are; those without an earlier one have none in ``first``.
    """
    pair, doc_id, line, low, high, n_words = (_from_bytes(rows.column(name).to_pylist(), kind) for name, kind in _ENTRY.items())
    # Equal lines are repeats already. The earliest stands for all of them, so large groups of copies don't meet each other.
    order = np.lexsort((line, doc_id, n_words, high, low, pair))
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[order][1:] != x[order][:-1] for x in (n_words, high, low, pair)], axis=0)
    order = order[new]
    order = order[np.lexsort((line[order], doc_id[order], pair[order]))]
    pair, doc_id, line, low, high, n_words = (x[order] for x in (pair, doc_id, line, low, high & _SKETCHED, n_words.astype(np.int32)))
    begin = np.searchsorted(pair, pair)
    rank, many = np.arange(len(pair)) - begin, np.searchsorted(pair, pair, "right") - begin > _FEW
    first, member = np.full(len(pair), -1), np.zeros(len(pair), bool)
    later, back, listed = np.flatnonzero(rank > 0), 1, []
    while len(later):
        near = later[_may_be_near(n_words, (low, high), later, later - back)]
        near = near[(doc_id[near] != doc_id[near - back]) | (line[near] != line[near - back])]
        some = near[~many[near]]
        listed.append((some, some - back))
        near = near[many[near]]
        first[near] = near - back
        member[near] = member[near - back] = True
        back += 1
        later = later[rank[later] >= back]
    some = np.flatnonzero(member)
    x, y = (np.concatenate(v) for v in zip((some, first[some]), *listed))
    shared = np.arange(len(x)) < len(some)
    place = pa.StructArray.from_arrays([pa.array(v[y]) for v in (doc_id, line)], ["doc_id", "line"], mask=pa.array(y < 0))
    return pa.table({"pair": pa.array(pair[x].astype(np.int64) + (part[0].as_py() << 32), mask=~shared), "doc_id": doc_id[x], "line": line[x],
                     "low": low[x].view(np.int64), "high": high[x].view(np.int64), "words": n_words[x], "first": place})


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines with a wider sketch: which of 256 classes hold an odd number of their words."""
    for batch in slices(batches):
        lines = _lines(batch.column("text"), 1)
        wanted = batch.column("lines")
        span = int(lines.number.max(initial=0)) + 1
        asked = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy())) * span + np.minimum(wanted.flatten().to_numpy(), span - 1)
        lines = lines.take(np.flatnonzero(np.isin(lines.document * span + lines.number, asked)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(lines.document)), pa.array(lines.number.astype(np.int32)), pa.array((lines.ends - lines.starts).astype(np.int32)),
             *(pa.array(x.view(np.int64)) for x in _sketches(lines, 256))], ["doc_id", "line", "words", *_WIDE])


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with words: two hashes and its place. Lines that repeat one of the same batch are marked and have their own hashes."""
    for batch in slices(batches):
        lines, other = (_lines(batch.column("text"), 1, kind) for kind in (0, 1))
        if not len(lines.starts):
            continue
        key, check = (mix(x.value(x.starts, x.ends)).view(np.int64) for x in (lines, other))
        doc_id, version = (batch.column(c).to_numpy()[lines.document] for c in ("doc_id", "version"))
        order = np.lexsort((version, lines.number, doc_id, check, key))
        same = np.append(False, (key[order][1:] == key[order][:-1]) & (check[order][1:] == check[order][:-1]))
        # Lines at one place are texts of the same document, which don't repeat each other.
        head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
        again = same & ((doc_id[order] != doc_id[order][head]) | (lines.number[order] != lines.number[order][head]))
        repeated = np.zeros(len(order), bool)
        repeated[order[again]] = True
        key = np.where(repeated, mix((doc_id * 31 + lines.number).view(np.uint64)).view(np.int64), key)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (key, check, doc_id, version, lines.number.astype(np.int32), repeated)],
            ["key", "check", "doc_id", "version", "line", "repeated"])


def within_edits(a: list, b: list, most: int) -> bool:
    """Whether at most so many words inserted, deleted or exchanged make the two equal.

    Columns of the usual table of distances are kept as the bits of two
    integers, which tell where a column rises and where it falls.
    """
    if abs(len(a) - len(b)) > most:
        return False
    shorter = min(len(a), len(b))
    start = next((i for i in range(shorter) if a[i] != b[i]), shorter)
    end = next((i for i in range(shorter - start) if a[-1 - i] != b[-1 - i]), shorter - start)
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if not a or not b:
        return True
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = every, 0, len(a)
    for left, y in enumerate(b, 1 - len(b)):
        equal = places.get(y, 0)
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | (every & ~(across | up)), up & across
        distance += bool(more & last) - bool(less & last)
        if distance + left > most:
            return False
        more, less = more << 1 | 1, less << 1
        up, down = every & (less | ~(equal | down | more)), every & more & (equal | down)
    return distance <= most


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(batch.column("text").to_pylist(), batch.column("other_text").to_pylist())
        near = [within_edits(x, y, int(edits_allowed(len(x)))) for x, y in ((a.encode().split(), b.encode().split()) for a, b in texts)]
        yield batch.drop_columns(["text", "other_text"]).append_column("near", pa.array(near, pa.bool_()))


def _with_lines(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The documents of ``texts`` that hold lines of ``pairs``, with the numbers of these lines."""
    wanted = pairs.select("place.*").union(pairs.select("other.*")).groupBy("doc_id").agg(F.collect_set("line").alias("lines")).checkpoint()
    return texts.join(broadcast_if_few(wanted), "doc_id")


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` that may still be near by their wider sketches."""
    found = _with_lines(pairs, texts).select("doc_id", "text", "lines").mapInArrow(
        _sketch_rows, f"doc_id long, line int, words int, {', '.join(f'{c} long' for c in _WIDE)}")
    found = found.select(F.struct("doc_id", "line").alias("place"), "words", *_WIDE).checkpoint()
    other = found.select(F.col("place").alias("other"), *[F.col(c).alias(f"other_{c}") for c in ("words", *_WIDE)])
    differ: Column = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in _WIDE), F.lit(0))
    most = F.greatest(F.lit(1), F.floor(F.col("words") / 5))
    return (pairs.join(found, "place").join(other, "other")
            .where((F.abs(F.col("words") - F.col("other_words")) <= most) & (differ <= 2 * most)).select("place", "other").distinct().checkpoint())


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(doc_id, version, line) for the lines of ``pairs`` (place, other) that are near one of their others."""
    pairs = _alike(pairs, texts)
    found = (_with_lines(pairs, texts).select("doc_id", "version", "lines", F.posexplode(F.split("text", "\n")).alias("line", "text"))
             .where(F.array_contains("lines", F.col("line")))
             .select(F.struct("doc_id", "line").alias("place"), "version", "text").distinct().checkpoint())
    return (pairs.join(found, "place").join(found.select(F.col("place").alias("other"), F.col("text").alias("other_text")), "other")
            .select("place.*", "version", "text", "other_text")
            .mapInArrow(_verify, "doc_id long, line int, version long, near boolean")
            .where("near").select("doc_id", "version", "line").distinct().checkpoint())


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared working folder and read again: Parquet takes a fraction of a checkpoint's space."""
    path = f"{ensure_checkpoint_dir(rows.sparkSession)}/lines-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _near_repeats(texts: DataFrame, near_words: int) -> DataFrame:
    """(doc_id, version, line) of the lines near an earlier one that isn't equal, but for some that also equal one."""
    counts = _pair_counts(texts, near_words)
    group_bits = max(4, int(counts.sum() // _GROUP).bit_length())
    entries = texts.select("doc_id", "text").mapInArrow(
        _pair_rows(near_words, counts, group_bits), f"part int, {', '.join(f'{name} binary' for name in _ENTRY)}")
    members = _stored(entries.groupBy("part").applyInArrow(_members, _MEMBERS)).withColumn("place", F.struct("doc_id", "line"))
    later = members.where("first is not null")
    settled = _compared(_stored(later.select("place", F.col("first").alias("other")).distinct()), texts)
    # Of lines with a common pair, those that aren't near the earliest one are compared with all others.
    common = members.where("pair is not null")
    if common.isEmpty():
        return settled
    # Where a doc_id has several texts, one line at a place may be settled and another one not.
    several = texts.groupBy("doc_id").agg(F.min("version").alias("a"), F.max("version").alias("b")).where("a != b").select("doc_id").checkpoint()
    done = settled.join(broadcast_if_few(several), "doc_id", "left_anti").select("doc_id", "line")
    left = later.where("pair is not null").join(broadcast_if_few(done.distinct().checkpoint()), ["doc_id", "line"], "left_anti")
    others = common.select("pair", F.col("place").alias("other"), *[F.col(c).alias(f"other_{c}") for c in ("low", "high", "words")])
    differ: Column = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in ("low", "high")), F.lit(0))
    most = F.greatest(F.lit(1), F.floor(F.col("words") / 5))
    rest = _stored(left.join(others, "pair").where(
        (F.col("other") < F.col("place")) & (F.col("other") != F.col("first")) & (F.abs(F.col("words") - F.col("other_words")) <= most)
        & (differ <= 2 * most)).select("place", "other").distinct())
    return settled.union(_compared(rest, texts))


def repeated_lines(documents: DataFrame, near_words: int = 5) -> DataFrame:
    """(doc_id, version, line): the lines of ``documents`` (doc_id, version, text) that repeat an earlier one.

    Lines are counted from 0 and ordered by doc_id and number; ``version`` tells
    apart the texts of rows that repeat a doc_id, whose lines of one number
    don't count as repeats of each other. A line with any words goes if an
    earlier line has the same ones. One of ``near_words`` or more also goes if
    an earlier such line differs in at most a fifth of its words, or in one.
    """
    texts = documents.select("doc_id", "version", "text").where("doc_id is not null")
    lines = texts.mapInArrow(_line_rows, "key long, check long, doc_id long, version long, line int, repeated boolean")
    # A common line comes once from each batch of documents, so no window holds all its places.
    place = F.struct("doc_id", "line")
    first = F.min(place).over(Window.partitionBy("key", "check"))
    repeated = lines.withColumn("first", first).where(F.col("repeated") | (place > F.col("first"))).select(
        "doc_id", "version", "line").checkpoint()
    return repeated.union(_near_repeats(texts, near_words)).distinct()


def drop_repeated_lines(documents: DataFrame, near_words: int = 5) -> DataFrame:
    """``documents`` with the lines of ``repeated_lines`` taken out of the column text, and all other columns as they are.

    The earliest line stays, and so do lines without words. A text whose lines all go becomes empty, and its
    row stays. Null texts, and rows without a doc_id, stay as they are. Rows
    that repeat a doc_id count as one document in another state: lines at the
    same place don't count as repeats of each other.
    """
    columns = documents.columns
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    version = F.xxhash64("row.text").alias("version")
    places = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    gone = (repeated_lines(places, near_words)
            .groupBy("doc_id", "version").agg(F.collect_set("line").alias("gone")).checkpoint())
    left = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    return (rows.select("row", F.col("row.doc_id").cast("long").alias("doc_id"), version)
            .join(broadcast_if_few(gone), ["doc_id", "version"], "left")
            .select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in columns]))
