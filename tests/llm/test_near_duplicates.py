import random
import re

import numpy as np
import xxhash

from ironbook.llm import embedding_dedup, simhash
from ironbook.llm.components import connected_components
from tests.llm.corpus import components, documents, odd_documents, sentence


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 160)]
    cycle = [(200 + i, 200 + (i + 1) % 30) for i in range(30)]
    names = list(range(300))
    rng.shuffle(names)
    links = [(names[a], names[b]) for a, b in chain + star + cycle]
    rows = connected_components(spark.createDataFrame([*links, (5, 5), (7, None)], "a long, b long")).collect()
    nodes = {x for link in links for x in link}
    assert {r.node: r.component for r in rows} == components(nodes, links)


def plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    rng = random.Random(2)
    rows, base = [], [sentence(rng, 300) for _ in range(6)]
    for i in range(150):
        words = rng.choice(base).split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(300)] = "edited"
        rows.append((1000 - i, " ".join(words)))
    rows += [(i, sentence(rng, rng.randint(0, 9))) for i in range(40)]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, rows), 4, 4).collect()}
    prints = {i: plain_fingerprint(t, 4) for i, t in rows}
    assert {i: r.fingerprint % 2 ** 64 for i, r in got.items()} == prints
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == components(prints, links)


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = sentence(random.Random(3), 400) + "  \n A"
    monkeypatch.setattr(simhash, "_BLOCK", 100)
    assert simhash.fingerprint(text.encode(), 4) == plain_fingerprint(text, 4)
    assert simhash.fingerprint(text.encode(), 1) == plain_fingerprint(text, 1)


def test_simhash_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert {r.component_id for r in rows if r.doc_id in (0, 1, 2, 3, 4) or r.fingerprint == 0} == {0}
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(12)
    a, b, c, d = (sentence(rng, 400) for _ in range(4))
    docs = documents(spark, [(1, a), (5, a + " end"), (5, b), (6, c), (6, c), (None, d), (None, d + " end"), (None, a), (7, b)])
    got = simhash.drop_near_duplicates(docs)
    assert got.columns == docs.columns
    rows = [(r.doc_id, r.text.removesuffix(" end")) for r in got.collect()]
    assert len(rows) == 4 and set(rows) == {(1, a), (5, b), (6, c), (None, d)}
    assert simhash.drop_near_duplicates(docs.where("false")).count() == 0


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 20)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(5, 16))
    vectors = [(centre[i % 5] + rng.normal(size=16) * 0.09).tolist() for i in range(120)]
    vectors += [vectors[3]] * 30 + rng.normal(size=(100, 16)).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1e-200] * 16, [2.0], [3.0]]
    ids = rng.permutation(len(vectors) + len(odd)).tolist()
    table = spark.createDataFrame([(i, v, 1) for i, v in zip(ids, vectors + odd)], "vec_id long, embedding array<double>, links int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(table, 0.95).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))] + [(ids[-1], ids[-2])]
    assert {i: r.component_id for i, r in got.items()} == components(ids, links)
    assert [got[i].n_links for i in ids] == [*near.sum(axis=1).tolist(), *[0] * 7, 1, 1]


def test_embedding_tables_reach_the_recall_asked_for():
    for n in (300, 50_000, 10 ** 8):
        bits, tables = embedding_dedup.tables_for(n, 0.95, 0.99)
        rng = np.random.default_rng(n)
        a, b = (np.linalg.qr(rng.normal(size=(32, 2)))[0].T for _ in range(1)).__next__()
        pairs = np.array([a, 0.95 * a + np.sqrt(1 - 0.95 ** 2) * b])
        turned = np.stack([pairs @ np.linalg.qr(rng.normal(size=(32, 32)))[0] for _ in range(400)])
        codes = embedding_dedup._codes(turned.reshape(-1, 32), bits, tables).reshape(400, 2, tables)
        assert (codes[:, 0] == codes[:, 1]).any(axis=1).mean() > 0.96


def test_empty_embeddings(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_without_an_id_count_as_neighbours(spark):
    rows = [(8, [1.0, 0.0]), (None, [1.0, 0.1]), (3, [1.0, 0.2]), (None, [0.0, 1.0]), (None, [0.1, 1.0]), (9, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(embedding_dedup.near_duplicates(table, 0.99).collect(), key=str)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (8, 1, 3), (None, 2, 3), (3, 1, 3), (None, 1, None), (None, 1, None), (9, 0, 9)]))
