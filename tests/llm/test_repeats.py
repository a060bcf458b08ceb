"""Removed bytes against brute force."""

import random
from collections import Counter

import pytest

from gridframe.llm import repeats


def plain(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield bytes(c for c, g in zip(text, gone) if not g), sum(gone), runs


@pytest.mark.parametrize("length, crowded", [(200, 4000), (100, 4000), (101, 3)])
def test_equals_brute_force(spark, monkeypatch, length, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "SHARD", 5000)
    rng = random.Random(length)
    word = lambda n: "".join(rng.choices("abcdé fgh\n", k=n))
    shared = [word(rng.randrange(length - 5, 3 * length)) for _ in range(6)]
    texts = [None, "", "short", "x" * (3 * length), "ab" * length, word(length), "\0" * length]
    for _ in range(60):
        texts.append("".join(rng.choice([word(rng.randrange(1, 300)), rng.choice(shared)]) for _ in range(rng.randrange(1, 5))))
    texts += [texts[9], texts[10], shared[0]]
    rows = [(i, t, "extra", 1) for i, t in enumerate(texts)] + [(None, "no id " + shared[1], "extra", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ROW string, n_bytes int").repartition(4)
    got = repeats.without_repeats(docs, length=length).collect()
    want = plain([(r[1] or "").encode() for r in rows], length)
    assert sorted((str(r.doc_id), bytes(r.kept), r.n_removed, r.n_spans) for r in got) == sorted(
        (str(r[0]), *w) for r, w in zip(rows, want))


def test_no_rows(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_anchors_are_sparse_and_move_with_the_text():
    rng = random.Random(7)
    text = bytes(rng.choices(b"abcdefgh ", k=300_000))
    _, first, last, mark = repeats.anchors([b"other text " * 30, text], 200)
    _, first2, last2, mark2 = repeats.anchors([text[1234:]], 200)
    assert len(mark) < 3 * len(text) / 161
    assert set(mark2[1:].tolist()) <= set(mark.tolist())
