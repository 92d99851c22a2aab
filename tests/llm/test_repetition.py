import random

import pytest

from ironbook.llm.repetition import find_runs
from tests.llm.corpus import documents, odd_documents


def plain_runs(words, min_words, repeats):
    """All stretches with equal words a period apart, period by period; longer periods of the same stretch don't count."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(min_words, repeats * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(x for i, x in enumerate(words) if i not in gone)


def repeating(rng):
    """Words with repeated blocks, also of repeated blocks, so that runs lie in and across each other."""
    words = []
    for _ in range(rng.randint(0, 8)):
        words += [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 7))] * rng.choice([1, 1, 2, 4, 5, 9])
        if rng.random() < 0.3:
            words += words[-rng.randint(1, len(words)):] * rng.randint(1, 4)
    return words


@pytest.mark.parametrize("min_words, repeats", [(6, 4), (12, 5)])
def test_runs_equal_a_search_period_by_period(spark, min_words, repeats):
    rng = random.Random(min_words)
    texts = {i: rng.choice(["", " \n"]) + rng.choice([" ", "\t\n"]).join(repeating(rng)) for i in range(300)}
    texts |= {300 + i: texts[i] for i in range(20)}
    got = {r.doc_id: r for r in find_runs(documents(spark, list(texts.items())), min_words, repeats).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        want = plain_runs(text.split(), min_words, repeats)
        assert [tuple(x) for x in got[i].runs] == sorted(want, key=lambda x: (x[0], x[2])), text
        assert got[i].collapsed == plain_collapsed(text.split(), want)


def test_long_periods_and_one_endless_run(spark):
    rng = random.Random(1)
    block = [f"w{rng.randrange(10 ** 6)}" for _ in range(3000)]
    rows = [(1, " ".join(block * 4 + block[:7])), (2, "a " * 50_000), (3, " ".join(block * 3))]
    got = {r.doc_id: r for r in find_runs(documents(spark, rows)).collect()}
    assert [tuple(x) for x in got[1].runs] == [(0, 12_007, 3000)] and got[1].collapsed == " ".join(block)
    assert [tuple(x) for x in got[2].runs] == [(0, 50_000, 1)] and got[2].collapsed == "a"
    assert got[3].runs == [] and got[3].collapsed == rows[2][1]


def test_odd_rows_and_no_rows(spark):
    docs = odd_documents(spark)
    space = " \t\n\v\f\r"
    want = []
    for row in docs.collect():
        words = [x for x in "".join(" " if c in space else c for c in row.text or "").split(" ") if x]
        runs = plain_runs(words, 6, 4)
        want.append((row.doc_id is None, row.doc_id, runs, plain_collapsed(words, runs)))
    got = [(r.doc_id is None, r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert find_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        find_runs(docs, repeats=3)
