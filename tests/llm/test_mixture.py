"""Targets and taken words against a plain computation."""

import re
from collections import defaultdict

from gridframe.llm.mixture import mix


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else level * weight[s]
            left -= target[s] if full else 0
        open_ = open_ - full if full else set()
    return target


def test_mix_meets_targets(spark):
    rows = [(i, ["a", "b", "é", "Z", None, "hot", "hot", "hot"][i % 8], "w\u00a0x y\x0bz " * (i % 13), 5) for i in range(4000)]
    rows += [(4000, "empty", None, 1), (4001, "tiny", "one two", 1), (None, "b", "a b c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, SIZE int").drop("SIZE")
    got = mix(docs).collect()
    source = {r[0]: r[1] for r in rows}
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[2] or "")) for r in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r[1]] += words[r[0]]
    target = plain_targets(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert r.size == words[r.id] and r.source_size == sizes[source[r.id]] and 0 <= r.copies <= 2
        assert abs(r.target - target[source[r.id]]) < 1e-6
        taken[source[r.id]] += r.size * r.copies
    assert all(abs(taken[s] - target[s]) <= 40 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mix(docs.repartition(7)).collect()))


def test_a_larger_share_holds_the_smaller(spark):
    docs = spark.createDataFrame([(i, "s" if i % 3 else "t", "w " * (i % 7 + 1)) for i in range(900)],
                                 "doc_id long, source string, text string")
    small = {r.id: r.copies for r in mix(docs, share=0.4).collect()}
    large = {r.id: r.copies for r in mix(docs, share=0.7).collect()}
    assert all(small[i] <= large[i] for i in small)


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
