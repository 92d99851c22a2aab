"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, score string, key string"

#: Texts that are null, empty, white space, very short, very long, without spaces, or in other scripts. All invented.
ODD_TEXTS = [None, "", " ", "\n\n", "\t \r\n", "a", "word", "two words", "é è ñ", " non breaking  space", "数据 处理 测试",
             "🙂 🙂🙂", "x" * 5000, "ab " * 4000, "line\n" * 300, "it's 'they'll  I'd end ", "<|endoftext|> in <|endoftext|>text",
             "tail space ", "\x00\x1c control \x7f", "-" * 3000 + "é" * 3000 + "9" * 3000]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text) or (doc_id, text, source), with further columns named like results of the operators."""
    full = [(*row, *["s"] * (3 - len(row)), "other", "column") for row in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """The odd texts, some of them repeated with the same doc_id, and some without a doc_id or source."""
    rows = [(i, text, None if i % 3 == 0 else "s") for i, text in enumerate(ODD_TEXTS)]
    return documents(spark, [*rows, *rows[5:9], (None, "no id"), (None, None, None)])


def components(nodes, links) -> dict:
    """The smallest node that each node reaches, by plain union-find."""
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in nodes}
