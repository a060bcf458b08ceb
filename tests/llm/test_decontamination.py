"""Benchmark passages in documents against brute force."""

import random
import re

import pytest

from gridframe.llm import decontamination

DOCUMENTS, BENCHMARK = "doc_id long, text string, item_id string, token int", "item_id long, text string, words string"


def cut(text):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(docs, items, length):
    for doc_id, text in docs:
        words, hit, found = cut(text), set(), set()
        for item_id, item in items:
            own = cut(item)
            size = min(length, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ()
            places = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
            hit.update(p for i in places for p in range(i, i + size))
            if places and item_id is not None:
                found.add(str(item_id))
        yield doc_id, len(words), len(hit), sorted(found)


@pytest.mark.parametrize("length, most", [(10, 1000), (4, 60)])
def test_equals_brute_force(spark, length, most):
    rng = random.Random(length)
    text = lambda n: "".join(rng.choice(["A", "b", "É", "é", "c1", "straße", "日本", "x"]) + rng.choice([" ", ", ", "\n", "_", "\t"]) for _ in range(n))
    items = [(i, text(rng.randrange(1, 3 * length))) for i in range(25)]
    items += [(None, text(length)), (3, "Other text"), (4, items[4][1]), (40, items[5][1]), (41, None), (42, ""), (43, "..."), (44, "b")]
    docs = [(i, "".join(rng.choice([text(rng.randrange(1, 9)), rng.choice(items)[1] or ""]) for _ in range(rng.randrange(1, 6)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, " ?! "), (63, "B"), (None, "ab ab " + items[0][1]), (None, "ab ab " + items[0][1]), docs[7], (64, "b " * 3000 + text(3000))]
    rows = spark.createDataFrame([(*d, "clash", 1) for d in docs], DOCUMENTS).repartition(5)
    passages = spark.createDataFrame([(*i, "clash") for i in items], BENCHMARK)
    got = decontamination.matches(rows, passages, length=length, most=most).collect()
    want = list(brute_force(docs, items, length))
    assert sorted(map(str, ((r.id, r.n_words, r.n_hit, list(r["items"])) for r in got))) == sorted(map(str, want))


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "a b", "")], BENCHMARK)
    assert decontamination.matches(none, items).count() == 0
    docs = spark.createDataFrame([(1, "a b", "", 1)], DOCUMENTS)
    assert [tuple(r) for r in decontamination.matches(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
