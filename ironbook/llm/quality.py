"""Document quality from a regularised quadratic discriminant over document statistics.

Every text is reduced to a short vector of statistics: its length, the make-up
of its characters, and how much its words, word pairs and lines repeat, each
transformed to be closer to normal. The two classes get a mean and a
covariance each, shrunk towards the pooled covariance, and a text's score is
the difference of the two log densities as a probability. Bad text takes many
forms while good text looks alike, which two covariances express and one
shared covariance (a linear rule) can't.

Learning needs sums of the vectors and of their products only. Every task
sends one small row per class, so all labelled rows count at any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironbook.llm.text import slices, span_hashes, utf8, words

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_POINT = np.isin(_BYTES, list(b".,;:!?'\"()-"))
_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_SYMBOL = ~(_LETTER | _DIGIT | _POINT | _SPACE)
_NO_LINE_END = _BYTES == 10

#: What the statistics of a text say, in order.
STATISTICS = ("words", "word length", "upper case", "digits", "punctuation", "symbols", "spaces",
              "words ending in no letter", "distinct words", "distinct word pairs", "repeated neighbours",
              "distinct lines", "words per line")


@dataclass(frozen=True)
class QualityModel:
    """For labels 0 and 1: class means, lower Cholesky factors of the covariances, and log weights."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray


def _distinct(document: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many distinct hashes each document has."""
    keys = np.sort((document.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=n)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; a null text counts as empty."""
    data, offsets = utf8(texts)
    n, size = len(texts), np.diff(offsets)
    count = {}
    for name, kind in (("upper", _UPPER), ("letter", _LETTER), ("digit", _DIGIT), ("point", _POINT),
                       ("symbol", _SYMBOL), ("space", _SPACE)):
        sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        count[name] = np.diff(sums[offsets])
    found = words(data, offsets)
    hashes, document, total = span_hashes(data, found.starts, found.ends), found.documents(), np.diff(found.bounds)
    no_letter = np.bincount(document, ~_LETTER[data[found.ends - 1]], n)
    same = document[1:] == document[:-1]
    pairs = (hashes[1:] * np.uint64(3) + hashes[:-1])[same]
    twice = np.bincount(document[1:], (hashes[1:] == hashes[:-1]) & same, n)
    lines = words(data, offsets, _NO_LINE_END)
    n_lines = np.diff(lines.bounds)
    line_hashes = span_hashes(data, lines.starts, lines.ends)

    def share(part, whole):
        return np.sqrt((part + 0.0) / np.maximum(whole, 1))

    def variety(distinct, whole):
        return np.log1p(distinct) / np.log1p(np.maximum(whole, 1))

    return np.column_stack([
        np.log1p(total), np.log1p(size / np.maximum(total, 1)), share(count["upper"], count["letter"]),
        share(count["digit"], size), share(count["point"], size), share(count["symbol"], size),
        share(count["space"], size), share(no_letter, total), variety(_distinct(document, hashes, n), total),
        variety(_distinct(document[1:][same], pairs, n), total - 1), share(twice, total),
        variety(_distinct(lines.documents(), line_hashes, n), n_lines), np.log1p(total / np.maximum(n_lines, 1)),
    ])


def document_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, statistics) for every row of ``documents`` (doc_id, text), in one pass without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = pa.array(statistics(batch.column("text")).ravel())
            at = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(at, values)],
                                             ["doc_id", "statistics"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, statistics array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    d = len(STATISTICS) + 1
    sums = np.zeros((2, d, d))
    for batch in batches:
        x = np.column_stack([np.ones(batch.num_rows), _matrix(batch.column("statistics"))])
        label = batch.column("quality").to_numpy(zero_copy_only=False)
        for y in (0, 1):
            sums[y] += x[label == y].T @ x[label == y]
    yield pa.RecordBatch.from_arrays([pa.array([sums.ravel().tolist()])], ["sums"])


def fit(statistics: DataFrame, labels: DataFrame, towards_pooled: float = 0.1, ridge: float = 0.01) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and ``statistics`` (doc_id, statistics).

    Each class covariance moves by ``towards_pooled`` towards the covariance
    of both classes, and ``ridge`` is added to the variance of every
    standardised statistic, so a class of few or equal rows still has a
    density. Labels or ids that are null, and labels without a document, are
    ignored. A class without rows gets the moments of the other one and an
    even weight; without any usable label every text scores 0.5.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
    parts = (statistics.join(known, "doc_id").select("quality", "statistics")
             .mapInArrow(_moments, "sums array<double>").toArrow().column("sums").to_pylist())
    d = len(STATISTICS)
    sums = np.sum([np.zeros(2 * (d + 1) ** 2), *sorted(parts)], axis=0).reshape(2, d + 1, d + 1)
    count, both = sums[:, 0, 0], sums.sum(axis=0)
    total = max(both[0, 0], 1.0)
    centre = both[0, 1:] / total
    scale = np.sqrt(np.maximum(np.diag(both)[1:] / total - centre ** 2, 1e-8))

    def moments(part):
        mean = part[0, 1:] / max(part[0, 0], 1.0)
        return (mean - centre) / scale, (part[1:, 1:] / max(part[0, 0], 1.0) - np.outer(mean, mean)) / np.outer(scale, scale)

    classes = [moments(part if part[0, 0] else both) for part in sums]
    pooled = sum(max(n, 0) * c for n, (_, c) in zip(count, classes)) / total
    factors = [np.linalg.cholesky((1 - towards_pooled) * c + towards_pooled * pooled + ridge * np.eye(d))
               for _, c in classes]
    weights = np.log(count / total) if count.all() else np.zeros(2)
    return QualityModel(centre, scale, np.array([m for m, _ in classes]), np.array(factors), weights)


def _probability(model: QualityModel, rows: np.ndarray) -> np.ndarray:
    """Of label 1, from the difference of the classes' log densities."""
    x = (rows - model.centre) / model.scale
    density = []
    for mean, factor, weight in zip(model.means, model.factors, model.weights):
        distance = (np.linalg.solve(factor, (x - mean).T) ** 2).sum(axis=0)
        density.append(weight - distance / 2 - np.log(np.diag(factor)).sum())
    return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def score(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, quality_score) for every row of ``statistics``: the probability that the text is good.

    Empty and null texts are scored from the statistics of an empty text.
    """
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                scores = _probability(model, _matrix(batch.column("statistics")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "quality_score"])

    kind = statistics.schema["doc_id"].dataType.simpleString()
    return statistics.select("doc_id", "statistics").mapInArrow(run, f"doc_id {kind}, quality_score double")
