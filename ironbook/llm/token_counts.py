"""Token counts of whole texts, without making their token ids.

Most words of a corpus repeat, and a word has the same number of pieces
wherever it stands. So each distinct stretch of text between two spaces is
counted once, and the counts are joined to the stretches of each document and
summed. Distinct stretches are collected per stretch of documents inside a
task, so nothing is shuffled and memory doesn't grow with the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ironbook.llm.text import slices
from ironbook.llm.vocabulary import CHUNK, load, spans, tokenizer

_SLICE_BYTES = 8 << 20


def _pieces(definition: str, distinct: list[str]) -> np.ndarray:
    """The number of pieces of each text."""
    encode = tokenizer(definition).encode_batch_fast
    counts = [np.zeros(0, np.int64)]
    for i in range(0, len(distinct), CHUNK):
        counts.append(np.array([len(x) for x in encode(distinct[i:i + CHUNK], add_special_tokens=False)], np.int64))
    return np.concatenate(counts)


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row, as the tokenizer in the file encodes the whole text.

    No begin or end tokens are added, and nothing is truncated or padded; the
    strings of special tokens inside a text count as these tokens. A null text
    counts as empty, with 0 bytes and tokens. Repeated rows and null ids are
    counted like any other row.
    """
    definition = load(tokenizer_path)

    def run(batches):
        for batch in slices(batches, limit=_SLICE_BYTES):
            texts = batch.column("text")
            distinct, at, bounds = spans(texts)
            total = np.concatenate([[0], np.cumsum(_pieces(definition, distinct.to_pylist())[at])])
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), size, pa.array(np.diff(total[bounds]))], ["doc_id", "n_bytes", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
