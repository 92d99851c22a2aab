"""Secrets in texts: fixed patterns, and a character convolutional network for what these don't know.

Patterns find assignments to names such as password or token, access keys with
a fixed prefix, and long hexadecimal strings. All other strings that could be
a key (long, without spaces, digits or case mixed) are candidates. A small
network reads each of them whole, with the characters around it. It learns
from labelled findings, and its threshold is the highest one that keeps the
recall asked for on findings that it hasn't seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironbook.llm.calibration import calibrate, sigmoid
from ironbook.llm.text import slices

#: Kinds of findings, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Candidates, with the padding of base64; access keys and hexadecimal strings lie within them.
_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
_CONTEXT = 20
#: Characters that the network sees at once, and those in one of its patterns.
_CHUNK, _WIDTH = 64, 5
#: A space of the context, as the network sees it.
_BLANK = 128 + 32
_CANDIDATES = "array<struct<start:long,end:long,before:string,value:string,after:string,known:boolean>>"
_SCHEMA = f"doc_id long, found array<struct<start:long,kind:int,end:long>>, candidates {_CANDIDATES}"


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything that the fixed patterns find, in order; positions are code points."""
    found = []
    lower = text.lower()
    if any(x in lower for x in _ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in _RUN.finditer(text):
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text, run.start(), run.end()) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text, run.start(), run.end())]
    return sorted(found)


def _candidates(text: str, found: list[tuple[int, int, int]]) -> list[dict]:
    rows, at = [], 0
    for run in _RUN.finditer(text):
        if _MIXED.search(run[0]):
            while at < len(found) and found[at][2] <= run.start():
                at += 1
            rows.append({"start": run.start(), "end": run.end(), "before": text[max(0, run.start() - _CONTEXT):run.start()],
                         "value": run[0], "after": text[run.end():run.end() + _CONTEXT],
                         "known": at < len(found) and found[at][0] < run.end()})
    return rows


def scan(documents: DataFrame) -> DataFrame:
    """(doc_id, found, candidates) for every row of ``documents`` (doc_id, text), in one pass over the whole texts.

    A candidate is known if it overlaps something that the fixed patterns
    found. Null and empty texts hold nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [known_spans(x or "") for x in batch.column("text").to_pylist()]
            rows = [_candidates(x or "", y) for x, y in zip(batch.column("text").to_pylist(), found)]
            spans = [[{"start": a, "kind": k, "end": b} for a, k, b in x] for x in found]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "kind": pa.int32(), "end": pa.int64()}))),
                pa.array(rows, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "before": pa.string(),
                                                   "value": pa.string(), "after": pa.string(), "known": pa.bool_()}))),
            ], ["doc_id", "found", "candidates"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SCHEMA)


@dataclass
class SecretModel:
    """Pattern weights by place, character and pattern; then the weight of each pattern's best match."""

    patterns: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float
    threshold: float = 0.5

    def _match(self, chunks: np.ndarray) -> np.ndarray:
        steps = chunks.shape[1] - _WIDTH + 1
        return sum(self.patterns[k][chunks[:, k:k + steps]] for k in range(_WIDTH)) + self.offsets

    def margins(self, rows: list[dict]) -> np.ndarray:
        """The log-odds that each candidate is a secret."""
        parts = [_chunks(x) for x in rows]
        chunks, first = np.concatenate(parts), np.cumsum([0, *map(len, parts)])[:-1]
        best = np.concatenate([self._match(chunks[i:i + 2048]).max(axis=1) for i in range(0, len(chunks), 2048)])
        return np.maximum(np.maximum.reduceat(best, first), 0) @ self.weights + self.bias


def _chunks(row: dict) -> np.ndarray:
    """The characters of a candidate and its context as numbers, in chunks that overlap by a pattern less one.

    ASCII characters are themselves, others 127; those of the context count 128 more.
    """
    def numbers(text, more):
        return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 127) + more

    x = np.concatenate([numbers(row["before"].rjust(_CONTEXT), 128), numbers(row["value"], 0), numbers(row["after"], 128)])
    step = _CHUNK - _WIDTH + 1
    n = max(1, -(-(len(x) - _WIDTH + 1) // step))
    x = np.pad(x, (0, n * step + _WIDTH - 1 - len(x)), constant_values=_BLANK)
    return np.lib.stride_tricks.sliding_window_view(x, _CHUNK)[::step]


def _learn(rows: list[dict], target: np.ndarray, filters: int, epochs: int, rate: float) -> SecretModel:
    """Train by Adam; a pattern learns where it matches best, in any chunk of the candidate.

    Half of the time the context is blanked out, so that the network also
    knows keys by themselves, wherever they turn up.
    """
    random = np.random.default_rng(0)
    model = [random.normal(0, 0.1, (_WIDTH, 256, filters)), np.zeros(filters), random.normal(0, 0.3, filters), np.zeros(1)]
    first, second, step = [np.zeros_like(x) for x in model], [np.zeros_like(x) for x in model], 0
    parts = [_chunks(x) for x in rows]
    weight = np.where(target > 0, 0.5 / max(target.mean(), 1e-9), 0.5 / max(1 - target.mean(), 1e-9))
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for some in np.array_split(order, -(-len(order) // 64)):
            blank = random.random(len(some)) < 0.5
            chunks = np.concatenate([np.where((parts[i] >= 128) & x, _BLANK, parts[i]) for i, x in zip(some, blank)])
            starts = np.cumsum([0, *(len(parts[i]) for i in some)])
            match = SecretModel(*model[:3], 0)._match(chunks)
            where = [divmod(match[a:b].reshape(-1, filters).argmax(axis=0), match.shape[1]) for a, b in zip(starts, starts[1:])]
            chunk, place = (np.array([w[k] for w in where]) for k in (0, 1))
            chunk += starts[:-1, None]
            best = match[chunk, place, np.arange(filters)]
            error = (sigmoid(np.maximum(best, 0) @ model[2] + model[3]) - target[some]) * weight[some] / len(some)
            back = error[:, None] * model[2] * (best > 0)
            gradient = [np.zeros_like(model[0]), back.sum(axis=0), np.maximum(best, 0).T @ error, error.sum(keepdims=True)]
            for k in range(_WIDTH):
                np.add.at(gradient[0][k], (chunks[chunk, place + k], np.arange(filters)[None]), back)
            step += 1
            for i, g in enumerate(gradient):
                first[i] += 0.1 * (g - first[i])
                second[i] += 0.001 * (g * g - second[i])
                model[i] -= rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return SecretModel(*model[:3], float(model[3][0]))


def sample(findings: DataFrame, max_rows: int) -> tuple[list[dict], np.ndarray]:
    """Up to ``max_rows`` different findings of each label, and which of them are kept aside: all with a third of the values."""
    columns = ("before", "value", "after")
    different = findings.select(*columns, "secret").dropna().distinct()
    rows = [x.asDict() for label in (True, False)
            for x in different.where(F.col("secret") == label).orderBy(F.xxhash64(*columns), *columns).limit(max_rows).collect()]
    aside: dict[str, bool] = {}
    for label in (True, False):
        new = dict.fromkeys(x["value"] for x in rows if x["secret"] == label and x["value"] not in aside)
        aside |= {value: i % 3 == 0 for i, value in enumerate(new)}
    return rows, np.array([aside[x["value"]] for x in rows], bool)


def fit(findings: DataFrame, recall: float = 0.98, max_rows: int = 2000, filters: int = 16, epochs: int = 12,
        rate: float = 0.01) -> SecretModel | None:
    """Learn from ``findings`` (before, value, after, secret): strings with their context, and whether they are secrets.

    At most ``max_rows`` different ones of each label are used, picked by a
    hash. A third of their values is kept aside and calibrates the
    probabilities. The threshold is 0.5, or lower if the share ``recall`` of
    the secrets aside asks for it. Returns None if either label has fewer than
    two findings aside or four others, too few to calibrate.
    """
    rows, aside = sample(findings, max_rows)
    target = np.array([float(x["secret"]) for x in rows])
    if any(np.sum(aside & (target == label)) < 2 or np.sum(~aside & (target == label)) < 4 for label in (0, 1)):
        return None
    model = _learn([x for x, y in zip(rows, aside) if not y], target[~aside], filters, epochs, rate)
    unseen = model.margins([x for x, y in zip(rows, aside) if y])
    slope, offset = calibrate(unseen, target[aside])
    secrets = np.sort(sigmoid(slope * unseen[target[aside] > 0] + offset))
    return SecretModel(model.patterns, model.offsets, slope * model.weights, slope * model.bias + offset,
                       min(0.5, float(secrets[int((1 - recall) * len(secrets))])))


def add_learned(scanned: DataFrame, model: SecretModel | None) -> DataFrame:
    """(doc_id, found) for every row of ``scanned``, with the candidates that the network takes for secrets as well."""
    def run(batches):
        for batch in batches:
            rows = batch.column("candidates").to_pylist()
            unknown = [(i, x) for i, row in enumerate(rows) for x in row if not x["known"]]
            spans = batch.column("found").to_pylist()
            if unknown and model:
                for (i, x), score in zip(unknown, sigmoid(model.margins([x for _, x in unknown]))):
                    if score >= model.threshold:
                        spans[i].append({"start": x["start"], "kind": 3, "end": x["end"]})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, batch.schema.field("found").type)], ["doc_id", "found"])

    schema = scanned.select("doc_id", "found").schema
    return scanned.mapInArrow(run, schema).withColumn("found", F.array_sort("found"))


def find_secrets(documents: DataFrame, recall: float = 0.98) -> DataFrame:
    """(doc_id, found) for every row of ``documents`` (doc_id, text): all secrets as (start, kind, end), in order.

    Kinds are places in ``KINDS``, positions are code points, ends exclusive.
    What the fixed patterns find is always in the result, and serves as the
    labelled findings too: candidates that they know are secrets, others not.
    """
    scanned = scan(documents).checkpoint()
    findings = scanned.select(F.explode("candidates").alias("x")).select(
        "x.before", "x.value", "x.after", F.col("x.known").alias("secret"))
    return add_learned(scanned, fit(findings, recall))
