"""Exact shard sizes, gapless slots and few split groups."""

import zlib
from collections import Counter, defaultdict

from gridframe.llm.shards import balanced_shards


def check(rows, got, shards):
    assert len(got) == len(rows)
    counts = Counter(r.shard for r in got)
    assert max(counts.values()) - min(counts[s] for s in range(shards)) <= 1
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_groups_stay_together(spark):
    texts = [f"copy {i // 6}" if i < 900 else f"own {i}" for i in range(2400)]
    rows = [*enumerate(texts), (None, None), (None, None), (5, "copy 0"), (9999, ""), (10000, "ü" * 70000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, shard int, link string")
    got = balanced_shards(docs, 8).collect()
    check(rows, got, 8)
    assert Counter((r.id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    where = defaultdict(set)
    for r in got:
        where[r.text_crc32].add(r.shard)
    split = sum(len(where[zlib.crc32(f"copy {g}".encode())]) > 1 for g in range(150))
    assert split <= 8


def test_a_group_larger_than_a_shard(spark):
    rows = [(i, "same" if i % 3 else f"own {i}") for i in range(3000)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    check(rows, got, 8)
    held = Counter(r.shard for r in got if r.id % 3)
    assert len(held) <= 8 and max(held.values()) == 375


def test_few_rows_and_none(spark):
    few = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    check([1, 2, 3], balanced_shards(few, 16).collect(), 16)
    assert balanced_shards(few.limit(0), 16).count() == 0
