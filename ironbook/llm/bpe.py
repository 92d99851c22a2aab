"""Byte-level BPE encoding and decoding of whole texts.

A text is cut at spaces where the tokenizer's own rules always split, and
each distinct piece is encoded once per stretch of documents. What is left
whole can still be very long: an encoded image, a table without spaces, a row
of dashes. Such unsplit text is encoded as a tree. Its parts are encoded in
parallel, and neighbours are joined level by level: a window around the join
is encoded again and grows until its first token is one of the left side and
its last token one of the right side. BPE tokens are right exactly when every
two neighbours are, so the joined tokens are those of the whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironbook.llm.text import slices
from ironbook.llm.vocabulary import CHUNK, load, spans, tokenizer

_SLICE_BYTES = 4 << 20
#: Unsplit text of more characters is encoded in parts of at most so many.
PART = 1024
#: Tokens on each side of a join in its first window.
_WINDOW = 4


@lru_cache(maxsize=2)
def _token_bytes(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and the offsets of each id.

    Byte-level vocabularies write a byte as a character: printable Latin-1
    ones as themselves, the others in order as the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    made = tokenizer(definition)
    names = {i: name for name, i in made.get_vocab(with_added_tokens=True).items()}
    tokens = [bytes(byte[c] for c in names[i]) if i in names and all(c in byte for c in names[i])
              else names.get(i, "").encode() for i in range(max(names, default=-1) + 1)]
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def _gather(values: np.ndarray, offsets: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs values[offsets[i]:offsets[i + 1]] for each i of ``at`` in a row, and their new offsets."""
    size = offsets[at + 1] - offsets[at]
    ends = np.cumsum(size)
    return values[np.repeat(offsets[at] - (ends - size), size) + np.arange(size.sum())], np.concatenate([[0], ends])


def _ids(definition: str, texts: list[str]) -> list[list[int]]:
    return [x.ids for x in tokenizer(definition).encode_batch_fast(texts, add_special_tokens=False)]


def _join(definition: str, pairs: list[tuple[list[int], list[int]]]) -> list[list[int]]:
    """The tokens of each pair's text from the tokens of its two sides."""
    data, offsets = _token_bytes(definition)
    joined: list[list[int]] = [[]] * len(pairs)
    width = {i: _WINDOW for i in range(len(pairs))}

    def starts_character(token: int) -> bool:
        return data[offsets[token]] & 0xC0 != 0x80

    while width:
        windows = {}
        for i, w in width.items():
            left, right = pairs[i]
            a, b = max(0, len(left) - w), min(len(right), w)
            while a and not starts_character(left[a]):
                a -= 1
            while b < len(right) and not starts_character(right[b]):
                b += 1
            windows[i] = a, b, _gather(data, offsets, np.array(left[a:] + right[:b]))[0].tobytes().decode()
        for (i, (a, b, _)), new in zip(windows.items(), _ids(definition, [text for *_, text in windows.values()])):
            left, right = pairs[i]
            if (not a or new[0] == left[a]) and (b == len(right) or new[-1] == right[b - 1]):
                joined[i] = left[:a] + new + right[b:]
                del width[i]
            else:
                width[i] *= 2
    return joined


def _unsplit(definition: str, text: str) -> list[int]:
    """The tokens of a text that the tokenizer doesn't split, from the tree of its parts."""
    level = _ids(definition, [text[i:i + PART] for i in range(0, len(text), PART)])
    while len(level) > 1:
        level = _join(definition, list(zip(level[::2], level[1::2]))) + level[len(level) // 2 * 2:]
    return level[0]


def encode_long(definition: str, text: str) -> list[int]:
    """The tokens of a text with few or no spaces; its unsplit parts may have any length."""
    made = tokenizer(definition)
    added = {x.content: i for i, x in made.get_added_tokens_decoder().items()}
    ids: list[int] = []
    while text:
        # Added tokens come first, the leftmost and then the longest.
        start, _, content = min(((text.find(x), -len(x), x) for x in added if x in text), default=(len(text), 0, ""))
        run, before = 0, []
        for _, (a, b) in made.pre_tokenizer.pre_tokenize_str(text[:start]):
            if b - a > PART:
                # How white space is cut depends on what follows it, so each piece is encoded as it was cut in the whole text.
                ids += [i for piece in _ids(definition, before) for i in piece] + _unsplit(definition, text[a:b])
                run, before = b, []
            else:
                before.append(text[a:b])
        ids += _ids(definition, [text[run:start]])[0] + ([added[content]] if content else [])
        text = text[start + len(content):]
    return ids


def _encode_distinct(definition: str, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts in a row, and the offsets of each text."""
    ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
    for i in range(0, len(distinct), CHUNK):
        chunk = distinct[i:i + CHUNK]
        found = _ids(definition, [x if len(x) <= PART else "" for x in chunk])
        for k, text in enumerate(chunk):
            if len(text) > PART:
                found[k] = encode_long(definition, text)
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter((x for ids in found for x in ids), np.uint32, int(sizes[-1].sum())))
    return np.concatenate(ids), np.cumsum(np.concatenate(sizes))


def encode(documents: DataFrame, tokenizer_path: str, keep: Sequence[str] | None = None) -> DataFrame:
    """``documents`` (with a text column) and their token ids as ``ids``, little-endian unsigned 32-bit integers.

    The ids are those of the tokenizer in the file, without begin or end
    tokens, truncation or padding; strings of special tokens inside a text
    become these tokens. A null text counts as empty and has no ids. The
    columns named in ``keep`` stay, by default all; one named ids is replaced.
    """
    definition = load(tokenizer_path)
    kept = [c for c in (documents.columns if keep is None else keep) if c != "ids"]

    def run(batches):
        for part in slices(batches, "text", _SLICE_BYTES):
            distinct, place, bounds = spans(part.column("text"))
            ids, offsets = _gather(*_encode_distinct(definition, distinct.to_pylist()), place)
            blobs = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                None, pa.py_buffer((offsets[bounds] * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), blobs], [*kept, "ids"])

    schema = documents.select(*kept).withColumn("ids", F.lit(b"")).schema
    return documents.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer_path: str, keep: Sequence[str] | None = None) -> DataFrame:
    """``encoded`` (with the ids of ``encode``) and the text they stand for as ``decoded``.

    Special tokens are written out. Null or no ids give an empty text; bytes
    that aren't UTF-8 become U+FFFD; ids outside the vocabulary raise an error.
    The columns named in ``keep`` stay, by default all; one named decoded is
    replaced.
    """
    # The bytes of all tokens are a few hundred KB, so the tasks need no tokenizer.
    data, offsets = _token_bytes(load(tokenizer_path))
    kept = [c for c in (encoded.columns if keep is None else keep) if c != "decoded"]

    def run(batches):
        for part in slices(batches, "ids", _SLICE_BYTES):
            texts = [_gather(data, offsets, np.frombuffer(x or b"", "<u4").astype(np.int64))[0].tobytes()
                     .decode("utf-8", "replace") for x in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(texts, pa.string())], [*kept, "decoded"])

    schema = encoded.select(*kept).withColumn("decoded", F.lit("")).schema
    return encoded.select(*dict.fromkeys([*kept, "ids"])).mapInArrow(run, schema)
