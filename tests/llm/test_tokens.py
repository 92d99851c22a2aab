import os
import random
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ironbook.llm import bpe, token_counts, vocabulary
from tests.llm.corpus import ODD_TEXTS, odd_documents


@pytest.fixture(scope="module")
def path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


plain = lru_cache(Tokenizer.from_file)
definition = lru_cache(vocabulary.load)


def expected(path, text):
    return plain(path).encode(text or "", add_special_tokens=False).ids


def test_encode_and_decode_agree_with_the_tokenizer(spark, path):
    docs = odd_documents(spark)
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = expected(path, row.text)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == plain(path).decode(ids, skip_special_tokens=False) == (row.text or "")
        assert row.score == "other"


def test_counts_agree_with_the_tokenizer(spark, path):
    docs = odd_documents(spark)
    text = {i: x for i, x in enumerate(ODD_TEXTS)}
    rows = token_counts.count_tokens(docs, path).where("doc_id is not null").collect()
    assert len(rows) == docs.where("doc_id is not null").count()
    for row in rows:
        assert (row.n_bytes, row.n_tokens) == (len((text[row.doc_id] or "").encode()), len(expected(path, text[row.doc_id])))


def test_empty_table(spark, path):
    docs = odd_documents(spark).where("false")
    assert bpe.decode(bpe.encode(docs, path), path).count() == 0
    assert token_counts.count_tokens(docs, path).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="abeorst", min_size=1, max_size=40), st.integers(0, 10 ** 6))
def test_tree_joins_equal_one_encoding(path, syllables, seed):
    rng = random.Random(seed)
    text = "".join(rng.choice([syllables, syllables[::-1], "th", "er", "é"]) for _ in range(rng.randint(400, 1500)))
    assert bpe.encode_long(definition(path), text) == expected(path, text)


@pytest.mark.parametrize("run", ["-" * 1500, "x" * 1500, "7" * 1500, " " + "=" * 1500])
@pytest.mark.parametrize("before", ["foo\n\n", "\n\n\n", "a b  \t", "foo\n\nbar's\n \n", "é\u3000\u3000", "<|endoftext|>\n\n"])
def test_white_space_before_a_long_run(path, before, run):
    text = f"{before}{run}\n\n{run}  end"
    assert bpe.encode_long(definition(path), text) == expected(path, text)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", " ", "　", "a", "Wort", "'s", "12", "!?", "é", "<|endoftext|>", "\x85", "\x1f"]), max_size=60))
def test_any_white_space(path, parts):
    text = "".join(parts)
    distinct, at, bounds = vocabulary.spans(pa.array([text, None, text]))
    spans = [distinct[int(i)].as_py() for i in at]
    assert "".join(spans[bounds[0]:bounds[1]]) == text and bounds[1] == bounds[2]
    assert [i for x in spans[bounds[2]:] for i in bpe.encode_long(definition(path), x)] == expected(path, text)


def test_other_kinds_of_tokenizers_are_refused(path):
    with pytest.raises(ValueError):
        vocabulary.load(os.path.join(os.path.dirname(path), "word_bpe_49k.json"))
