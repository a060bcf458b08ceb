"""Phrases and their scores against brute force."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gridframe.llm import phrases
from gridframe.llm.common import batches_of

ROWS = "lang string, text string, n string, phrase int, shard int"


def brute_force(rows, least, longest, share, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        low = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        held = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= share * found[p[i:j]]}
        out = []
        for p, a in frequent.items():
            if p not in held:
                score, k = min((1000 * a * sizes[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                out.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, first, rest) in enumerate(sorted(out)[:top], 1):
            yield lang, rank, p.decode(), -a, first, rest, sizes[lang], -score


@pytest.mark.parametrize("least, longest, share, top, shard", [(5, 5, 100, 2000, 3000), (3, 4, 80, 30, 200), (4, 2, 100, 9, 10**6)])
def test_equals_brute_force(spark, monkeypatch, least, longest, share, top, shard):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    monkeypatch.setattr(phrases, "TOGETHER", 50)
    rng = random.Random(least)
    vocabulary = ["a", "B", "c", "É", "é", "日本", "\x0bx", "y\x1c", "_", "dd", *(f"w{i}" for i in range(60))]
    fixed = ["new york city hall", "A b a b a", "é É é", "one  two\tthree four five six"]
    text = lambda n: "".join(rng.choice([rng.choice(vocabulary), rng.choice(vocabulary[:4]), rng.choice(fixed)]) + rng.choice([" ", " ", " ", "  ", ". ", "\n", "\t"]) for _ in range(n))
    rows = [(rng.choice(["en", "en", "de", None]), text(rng.randrange(0, 60))) for _ in range(150)]
    rows += [rows[3]] * 4 + [("en", None), ("en", ""), ("en", " .\t"), ("fr", "only once"), ("und", "joins those without"), ("en", text(3000))]
    df = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], ROWS).repartition(4)
    got = phrases.collocations(df, least=least, longest=longest, share=share, top=top).collect()
    want = sorted(brute_force(rows, least, longest, share, top))
    assert len(want) > 20 and sorted(map(tuple, got)) == want


def test_scores_beyond_64_bits(spark):
    big = spark.createDataFrame([(3 * 10**12, 7 * 10**12, 4 * 10**12, 5 * 10**12)], "a long, n long, l long, r long")
    whole = [f"cast({c} as decimal(20,0))" for c in "anlr"]
    got = big.selectExpr(f"div(cast(1000 as decimal(4,0)) * {whole[0]} * {whole[1]}, {whole[2]} * {whole[3]}) as score").first()
    assert got.score == 1000 * 3 * 10**12 * 7 * 10**12 // (4 * 10**12 * 5 * 10**12)


def test_no_frequent_phrase(spark):
    assert phrases.collocations(spark.createDataFrame([], ROWS)).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", "a b c", "", 1, 2)], ROWS)).count() == 0


def test_counts_of_one_sequence():
    rng = np.random.default_rng(1)
    sequence = rng.integers(-1, 4, 500)
    for size, (found, counts) in enumerate(phrases.count_phrases(sequence, 5), 1):
        runs = [tuple(sequence[i : i + size].tolist()) for i in range(len(sequence) - size + 1)]
        assert dict(zip(map(tuple, found.tolist()), counts.tolist())) == Counter(r for r in runs if -1 not in r)


def test_counting_takes_little_memory_for_each_word():
    sequence = np.random.default_rng(3).integers(-1, 300, 200_000).astype(np.int32)
    tracemalloc.start()
    for found, counts in phrases.count_phrases(sequence, 2):
        assert found.dtype == np.int32 and counts.sum() <= len(sequence)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * len(sequence)


def test_phrases_of_a_whole_shard_fit_beside_another():
    sequence = np.random.default_rng(4).integers(-1, 30, phrases.SHARD_WORDS).astype(np.int32)
    tracemalloc.start()
    assert sum(len(shares) for shares in phrases.phrase_shares(sequence, 5, 100)) == 300
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 350 << 20


def test_batches_of_large_rows(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [len(batch)]})

    found = lambda: [r.rows for r in spark.range(0, 5, 1, 1).mapInArrow(sizes, "rows long").collect()]
    with batches_of(spark, 1):
        assert found() == [1] * 5
    assert found() == [5]


def test_numbers_of_words_reach_each_shard_in_one_row():
    at = [[{"shard": 7, "place": 0}, {"shard": 2, "place": 5}], [{"shard": 7, "place": 3}]]
    batch = pa.RecordBatch.from_arrays([pa.array([40, 41], pa.int32()), pa.array(at, pa.list_(pa.struct({"shard": pa.int64(), "place": pa.int32()})))], ["id", "at"])
    (dealt,) = phrases.deal_numbers([batch])
    unpacked = [(r["of"], *(np.frombuffer(r[c], np.int32).tolist() for c in ("places", "ids"))) for r in dealt.to_pylist()]
    assert unpacked == [(2, [5], [40]), (7, [0, 3], [40, 41])]
    assert [b.num_rows for b in phrases.deal_numbers([batch.slice(0, 0)])] == [0]


def test_longer_phrases_travel_in_few_rows():
    sequence = np.random.default_rng(5).integers(-1, 6, 20_000).astype(np.int32)
    shares = pa.Table.from_batches(phrases.phrase_shares(sequence, 5, 7))
    assert len(shares) == 3 * 7
    doubled, found = pa.concat_tables([shares, shares]), {}
    for key in {(r["share"], r["size"]) for r in shares.to_pylist()}:
        rows = doubled.filter(pa.array([(r["share"], r["size"]) == key for r in doubled.to_pylist()]))
        found |= {tuple(r["phrase"]): r["n"] for r in phrases.add_counts(rows, 10).to_pylist()}
    runs = Counter(tuple(sequence[i : i + k].tolist()) for k in (3, 4, 5) for i in range(len(sequence) - k + 1))
    assert found == {r: 2 * n for r, n in runs.items() if -1 not in r and 2 * n >= 10}
