"""A byte-level BPE tokenizer shipped to tasks, and the cut of whole texts into spans that encode on their own."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ironbook.llm.text import utf8

#: So many texts go to the tokenizer at once.
CHUNK = 5000
#: Lead bytes of U+0080..00BF and U+1000..3FFF, which hold all white space beyond ASCII.
_MAYBE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def load(path: str) -> str:
    """The definition of a byte-level BPE tokenizer file, for ``tokenizer`` in the tasks.

    Raises ValueError for kinds of tokenizers whose texts can't be cut at
    spaces: with a normaliser, with another pre-tokenizer than byte-level BPE's
    own, or with added tokens that hold or swallow white space.
    """
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    made = tokenizer(definition)
    split = made.pre_tokenizer.pre_tokenize_str("a b") if made.pre_tokenizer else []
    added = made.get_added_tokens_decoder().values()
    if (made.normalizer is not None or [x for x, _ in split] != ["a", "Ġb"]
            or any(x.lstrip or x.rstrip or x.single_word or any(c.isspace() for c in x.content) for x in added)):
        raise ValueError(f"{path} doesn't define a plain byte-level BPE tokenizer")
    return definition


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> Tokenizer:
    # A task has one core; a second thread helps with the parts of very long texts.
    os.environ.setdefault("RAYON_NUM_THREADS", "2")
    made = Tokenizer.from_str(definition)
    made.no_truncation()
    made.no_padding()
    return made


def spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct spans, the span at each place, the places' bounds by text); a null text counts as empty.

    A new span starts at each space between two characters that aren't white
    space. The pre-tokenizer always splits there, so the tokens of a text are
    those of its spans in turn. Characters that could be white space beyond
    ASCII leave the spans around them joined.
    """
    data, offsets = utf8(texts)
    at = np.flatnonzero(data[1:-1] == 32) + 1
    after, before = data[at + 1], data[at - 1]
    at = at[(after > 32) & (before > 32) & ~_MAYBE_SPACE[after]
            & ~_MAYBE_SPACE[data[np.maximum(at - 2, 0)]] & ~_MAYBE_SPACE[data[np.maximum(at - 3, 0)]]]
    inside = np.ones(len(data) + 1, bool)
    inside[offsets] = False
    at = at[inside[at] & inside[at + 1]]
    starts = np.union1d(at, offsets[:-1][np.diff(offsets) > 0])
    cuts = np.append(starts, len(data)).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))])
    coded = found.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, offsets)
