import random
import re

from ironbook.llm.license_scan import Automaton, find_licenses
from ironbook.llm.license_texts import NOTICES, PHRASES
from tests.llm.corpus import documents, odd_documents, sentence


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def plain_phrases(text):
    words = plain_words(text)
    return sorted((i, label) for label, phrase in PHRASES.items()
                  for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())


def test_longest_stretches_and_their_places_equal_a_search_of_all():
    rng = random.Random(3)
    for _ in range(300):
        sequences = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 9))] for _ in range(rng.randint(1, 4))]
        known = {tuple(s[i:j]) for s in sequences for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
        text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(30)]
        automaton = Automaton(sequences)
        for end, (length, state) in enumerate(automaton.read(text), 1):
            assert length == max((n for n in range(1, end + 1) if tuple(text[end - n:end]) in known), default=0)
            if length:
                assert sorted(automaton.ends[state]) == [(k, i + length) for k, s in enumerate(sequences)
                                                         for i in range(len(s)) if s[i:i + length] == text[end - length:end]]


def test_phrases_are_found_wherever_their_words_stand(spark):
    rng = random.Random(4)
    parts = ["CC-BY", "cc by", "cc", "by", "General Public License", "general public", "license", "All rights\nreserved.", "all", "rights",
             "É", "licensé", "under the", "word", "mit license"]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))) for i in range(200)]
    got = {r.doc_id: r for r in find_licenses(documents(spark, rows)).collect()}
    for i, text in rows:
        assert [(x.start, x.label) for x in got[i].phrases] == plain_phrases(text), text
        assert got[i].n_words == len(plain_words(text))


def test_notices_are_found_whole_shortened_or_reworded(spark):
    rng = random.Random(5)
    known = [(label, text) for label, texts in NOTICES.items() for text in texts]
    rows, want = [], {}
    for i, (label, text) in enumerate(known):
        words = text.split()
        n = len(plain_words(text))
        before = sentence(rng, 30)
        rows.append((3 * i, f"{before}\n{text}\n{sentence(rng, 9)}"))
        want[3 * i] = (label, 30, 30 + n, 1.0)
        if n > 12:
            reworded = [x if k % 9 else "changed" for k, x in enumerate(words)]
            rows += [(3 * i + 1, f"{before} {' '.join(reworded)}"), (3 * i + 2, " ".join(words[:len(words) // 3]))]
    got = {r.doc_id: r for r in find_licenses(documents(spark, rows)).collect()}
    for i, (label, text) in enumerate(known):
        assert want[3 * i] in [tuple(x) for x in got[3 * i].notices]
        if 3 * i + 1 in got:
            [found] = [x for x in got[3 * i + 1].notices if x.label == label and x.end - x.start > 12]
            assert found.start >= 30 and 0.5 <= found.covered < 1
            assert not any(x.label == label and x.end - x.start > 12 for x in got[3 * i + 2].notices)


def test_odd_rows_clean_texts_and_no_rows(spark):
    docs = odd_documents(spark)
    got = find_licenses(docs).collect()
    assert sorted((r.n_words, len(r.phrases), len(r.notices)) for r in got) == sorted(
        (len(plain_words(r.text)), 0, 0) for r in docs.collect())
    assert find_licenses(docs.limit(0)).collect() == []
    plain = documents(spark, [(1, "He got a license to drive, and a copy of the software for free. All is well; rights are reserved.")])
    assert [(r.phrases, r.notices) for r in find_licenses(plain).collect()] == [([], [])]
