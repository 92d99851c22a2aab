import math
import random

import numpy as np

from ironbook.llm import quality, toxicity
from tests.llm.corpus import documents, odd_documents, sentence

#: Invented words that mark a text of the tests as toxic.
MARKS = ["grumblo", "snarkoid", "blechtig"]


def labelled(spark, seed, n, make):
    rng = random.Random(seed)
    labels = [rng.randint(0, 1) for _ in range(n)]
    docs = documents(spark, [(i, make(rng, y)) for i, y in enumerate(labels)])
    return docs, labels


def toxic_text(rng, label):
    words = sentence(rng, rng.randint(20, 200)).split()
    if label:
        for mark in rng.sample(MARKS, 2):
            words.insert(rng.randrange(len(words)), rng.choice([mark, mark.upper() + "!!"]))
    return " ".join(words)


def test_toxicity_on_texts_that_it_has_not_seen(spark):
    docs, labels = labelled(spark, 1, 900, toxic_text)
    table = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    model = toxicity.fit(docs, table.where("doc_id < 600"))
    scores = {r.doc_id: r.toxicity for r in toxicity.score(docs, model).collect()}
    right = [(scores[i] >= 0.7) == bool(labels[i]) for i in range(600, 900)]
    assert sum(right) / len(right) > 0.97
    assert len(model.features) < 200
    left = toxicity.reject(docs, model)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, s in scores.items() if s < 0.7}
    again = toxicity.fit(docs.union(docs.where("doc_id < 9")).repartition(7), table.where("doc_id < 600"))
    assert again.bias == model.bias and (again.weights == model.weights).all()


def test_learner_equals_plain_ftrl():
    rng = random.Random(4)
    rows = [np.array([0, *rng.sample(range(1, 30), 6)]) for _ in range(200)]
    target = np.array([float(3 in x or 7 in x) for x in rows])
    alpha, beta, l1, l2 = 0.5, 1.0, 2.0, 0.1
    z, n = [0.0] * 30, [0.0] * 30

    def weight(i):
        limit = l1 if i else 0.0
        if abs(z[i]) <= limit:
            return 0.0
        return -(z[i] - math.copysign(limit, z[i])) / ((beta + math.sqrt(n[i])) / alpha + l2)

    for _ in range(2):
        for x, y in zip(rows, target):
            w = {i: weight(i) for i in x}
            g = 1 / (1 + math.exp(-sum(w.values()))) - y
            for i in x:
                z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / alpha * w[i]
                n[i] += g * g
    learned = toxicity.Ftrl(alpha, beta, l1, l2, epochs=2).learn(rows, target, 30)
    assert np.allclose(learned, [weight(i) for i in range(30)])
    assert set(np.argsort(-learned)[:2]) == {3, 7} and (learned == 0).any()


def test_toxicity_of_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, None), (None, 1), (5, 1), (6, 0), (999, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        model = toxicity.fit(docs, known)
        rows = toxicity.score(docs, model).collect()
        assert len(rows) == docs.count() and all(0 <= r.toxicity <= 1 for r in rows)
    assert toxicity.score(docs.where("false"), model).count() == 0


def quality_text(rng, label):
    text = sentence(rng, rng.randint(20, 200))
    return text if label else rng.choice([text.upper() + "!!", text.replace(" ", " ### "), " ".join(text.split()[:5] * 20)])


def test_quality_on_texts_that_it_has_not_seen(spark):
    docs, labels = labelled(spark, 2, 900, quality_text)
    statistics = quality.document_statistics(docs)
    table = spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")
    model = quality.fit(statistics, table.where("doc_id < 600"))
    scores = {r.doc_id: r.quality_score for r in quality.score(statistics, model).collect()}
    right = [(scores[i] >= 0.5) == bool(labels[i]) for i in range(600, 900)]
    assert sum(right) / len(right) > 0.97


def test_quality_of_odd_rows(spark):
    docs = odd_documents(spark)
    statistics = quality.document_statistics(docs)
    labels = spark.createDataFrame([(1, None), (None, 1), (5, 1), (6, 0), (7, 1), (999, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("quality = 1"), labels.where("false")):
        rows = quality.score(statistics, quality.fit(statistics, known)).collect()
        assert len(rows) == docs.count() and all(0 <= r.quality_score <= 1 for r in rows)
    assert {r.quality_score for r in rows} == {0.5}
    assert quality.score(statistics.where("false"), quality.fit(statistics.where("false"), labels)).count() == 0
