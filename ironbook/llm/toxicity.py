"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A document's features are its distinct words, word pairs, and pairs with one
or two words left out between them, each hashed to 32 bits. FTRL-proximal
learns with a rate of its own for every feature and an L1 penalty, which
leaves weights for a few features only. That short table goes to all tasks,
and scoring is one pass over the texts without a shuffle.

Letter case and punctuation don't count: a word is a run of ASCII letters,
digits and non-ASCII characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironbook.llm.calibration import calibrate, sigmoid
from ironbook.llm.text import mix, slices, span_hashes, utf8, words

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER_CASE = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_SEPARATOR = ~(_UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128))
#: Distances between the two words of a feature: neighbours, one left out, two left out.
_GAPS = (1, 2, 3)
_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that the L1 penalty left; ``features`` is sorted."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, the 32-bit hashes and their documents, repeats included."""
    data, offsets = utf8(texts)
    data = _LOWER_CASE[data]
    found = words(data, offsets, _SEPARATOR)
    hashes, document = span_hashes(data, found.starts, found.ends), found.documents()
    yield (hashes >> np.uint64(32)).astype(np.uint32), document
    for gap in _GAPS:
        same = document[gap:] == document[:-gap]
        pair = mix(hashes[:-gap] * np.uint64(2 * gap + 1) + (hashes[gap:] ^ np.uint64(gap)))
        yield (pair[same] >> np.uint64(32)).astype(np.uint32), document[gap:][same]


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        kinds = list(_features(batch.column("text")))
        keys = np.unique(np.concatenate([(d.astype(np.uint64) << np.uint64(32)) | f for f, d in kinds]))
        cuts = np.searchsorted(keys, np.arange(1, batch.num_rows, dtype=np.uint64) << np.uint64(32))
        rows = [part.astype("<u4").tobytes() for part in np.split(keys, cuts)]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.binary())], ["toxic", "features"])


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal for logistic regression; feature 0 is the bias, which carries no L1 penalty."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.0
    epochs: int = 4

    def learn(self, rows: list[np.ndarray], target: np.ndarray, size: int) -> np.ndarray:
        """The weights of ``size`` features, from the features present in each row."""
        z, n, penalty = np.zeros(size), np.zeros(size), np.full(size, self.l1)
        penalty[0] = 0

        def weights(at):
            kept = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
            return -kept / ((self.beta + np.sqrt(n[at])) / self.alpha + self.l2)

        for _ in range(self.epochs):
            for at, label in zip(rows, target):
                w = weights(at)
                gradient = sigmoid(w.sum()) - label
                root = np.sqrt(n[at])
                n[at] += gradient ** 2
                z[at] += gradient - (np.sqrt(n[at]) - root) / self.alpha * w
        return weights(np.arange(size))


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 9000, min_share: float = 0.001,
        learner: Ftrl = Ftrl()) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``documents`` (doc_id, text).

    At most ``max_rows`` labels are used, picked by a hash of doc_id, so the
    training data has a fixed bound at any corpus size; of documents that repeat
    a doc_id, the first text by code point is taken. Features in fewer than
    three of these texts, or in less than ``min_share`` of them, are left out.
    Two models of half the rows each score the other half, which calibrates
    the probabilities of the model of all rows. Labels or ids that are null,
    and labels without a document, are ignored. Without any usable label every
    text scores 0.5.
    """
    picked = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    rows = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select("toxic", "text")
            .mapInArrow(_feature_rows, "toxic int, features binary").toArrow())
    # The order of learning follows the rows' content, not the order in which tasks end.
    rows = sorted(zip(rows.column("features").to_pylist(), rows.column("toxic").to_pylist()),
                  key=lambda x: (hashlib.md5(x[0]).digest(), x[1]))
    if not rows:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), 0.0)
    found, target = [np.frombuffer(x, "<u4") for x, _ in rows], np.array([float(y > 0) for _, y in rows])
    features, counts = np.unique(np.concatenate(found), return_counts=True)
    features = features[counts >= max(3, min_share * len(rows))]
    known = []
    for x in found:
        at = np.searchsorted(features, x)
        known.append(np.append(at[np.append(features, 0)[at] == x] + 1, 0))

    margin = np.zeros(len(rows))
    for half in (0, 1):
        w = learner.learn(known[half::2], target[half::2], len(features) + 1)
        margin[1 - half::2] = [w[at].sum() for at in known[1 - half::2]]
    slope, offset = calibrate(margin, target)
    w = learner.learn(known, target, len(features) + 1)
    left = np.flatnonzero(w[1:])
    return ToxicityModel(features[left], slope * w[1:][left], slope * float(w[0]) + offset)


def _scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[model.features >> np.uint32(32 - _FILTER_BITS)] = True
    keys = [np.zeros(0, np.int64)]
    for features, document in _features(texts):
        hit = np.flatnonzero(maybe[features >> np.uint32(32 - _FILTER_BITS)])
        at = np.searchsorted(model.features, features[hit])
        exact = model.features[np.minimum(at, len(model.features) - 1)] == features[hit] if len(hit) else hit > 0
        keys.append(document[hit][exact] * len(model.features) + at[exact])
    document, feature = np.divmod(np.unique(np.concatenate(keys)), max(1, len(model.features)))
    return sigmoid(model.bias + np.bincount(document, model.weights[feature], len(texts)))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, toxicity) for every row; toxicity is the probability of label 1, from the whole text.

    A null text counts as empty and gets the score of a text without
    features. Repeated rows and null ids are scored like any other row.
    """
    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_scores(model, batch.column("text")))], ["doc_id", "toxicity"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, toxicity double")


def reject(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``documents`` that score under ``threshold``, with all their columns in place."""
    columns = documents.columns
    at = columns.index("text")

    def run(batches):
        for batch in batches:
            named = batch.rename_columns([f"c{i}" for i in range(len(columns))])
            for part in slices(iter([named]), f"c{at}"):
                kept = part.filter(pa.array(_scores(model, part.column(at)) < threshold))
                yield kept.rename_columns(columns)

    return documents.mapInArrow(run, documents.schema)
