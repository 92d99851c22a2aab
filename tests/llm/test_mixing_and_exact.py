import hashlib
import random
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ironbook.llm import exact_dedup, source_mixing
from ironbook.session import ensure_checkpoint_dir
from tests.llm.corpus import documents, odd_documents, sentence


def plain_targets(sizes, weights, budget):
    names = sorted(sizes, key=lambda x: (x is None, x))
    weight = {x: weights[i % len(weights)] for i, x in enumerate(names)}
    full = set()
    while True:
        left = budget * sum(sizes.values()) - sum(2 * sizes[x] for x in full)
        total = sum(weight[x] for x in names if x not in full)
        target = {x: 2 * sizes[x] if x in full else left * weight[x] / total for x in names}
        over = {x for x in names if target[x] > 2 * sizes[x] + 1e-6}
        if not over:
            return target
        full |= over


def test_mix_meets_the_targets(spark):
    rng = random.Random(1)
    counts = {"b": 3000, "a": 40, "é": 300, "c": 30, None: 200, "d": 500}
    rows = [(i, sentence(rng, rng.randint(1, 30)), s) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    docs = documents(spark, rows)
    sizes, sources = source_mixing.plan_mix(docs)
    got = source_mixing.times_taken(sizes, sources).select("row.*", "source_size", "target", "times").collect()
    assert len(got) == len(rows)
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.size * r.times
        target[r.source] = r.target
        assert 0 <= r.times <= 2
    assert target == pytest.approx(plain_targets(size, (3, 1, 2), 1.5))
    assert all(abs(taken[s] - target[s]) <= 31 for s in counts)
    mixed = source_mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.times for r in got if r.times})


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    sizes, sources = source_mixing.plan_mix(docs)
    rows = source_mixing.times_taken(sizes, sources).select("row.*", "times").collect()
    assert len(rows) == docs.count()
    assert source_mixing.mix(docs).where("text is null or text = ''").count() == 0
    for none in (docs.where("false"), docs.where("text is null")):
        assert source_mixing.mix(none).count() == 0


def mark(docs, spark):
    return exact_dedup.mark_duplicates(docs, f"{ensure_checkpoint_dir(spark)}/index-{uuid.uuid4().hex}")


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("capacity", [3, 50_000])
def test_exact_groups(spark, monkeypatch, capacity):
    monkeypatch.setattr(exact_dedup, "CAPACITY", capacity)
    rng = random.Random(2)
    texts = [sentence(rng, 4) for _ in range(60)]
    rows = [(i, rng.choice(texts).replace(" ", rng.choice([" ", "\n", " \t ", "  "]))) for i in rng.sample(range(10_000), 400)]
    got = {r.doc_id: r for r in mark(documents(spark, rows), spark).collect()}
    assert len(got) == len(rows)
    groups = {}
    for i, text in rows:
        groups.setdefault(normal(text), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(ids), len(ids), i == min(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("capacity", [1, 50_000])
def test_texts_that_share_a_key_stay_apart(spark, monkeypatch, capacity):
    monkeypatch.setattr(exact_dedup, "CAPACITY", capacity)
    monkeypatch.setattr(exact_dedup, "text_key", lambda text: F.shiftleft(F.length(text).cast("long"), 58))
    rows = [(1, "one"), (2, "two"), (3, "one"), (4, "four"), (5, "two"), (6, "one"), (7, None), (8, "six")]
    got = {r.doc_id: (r.keep_id, r.group_size) for r in mark(documents(spark, rows), spark).collect()}
    assert got == {1: (1, 3), 2: (2, 2), 3: (1, 3), 4: (4, 1), 5: (2, 2), 6: (1, 3), 7: (7, 1), 8: (8, 1)}


def test_directory_splits_only_full_buckets(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "CAPACITY", 10)
    # Nine keys that start with bit 0, and forty that start with bit 1.
    keys = [(i << 55,) for i in range(9)] + [(-(i << 57) - 1,) for i in range(40)]
    rows = exact_dedup.directory(spark.createDataFrame(keys, "key long")).collect()
    assert {r.bucket for r in rows if r.prefix < 2048} == {"b0"}
    assert min(len(r.bucket) for r in rows if r.prefix >= 2048) > 2


def test_exact_groups_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = mark(docs, spark).collect()
    assert len(rows) == docs.count()
    assert {r.group_size for r in rows if r.doc_id in (0, 1)} == {3}
    assert all(r.kept for r in rows if r.doc_id == 5)
    assert mark(docs.where("false"), spark).count() == 0
