"""Fingerprints, Golay keys and groups against brute force."""

import numpy as np
import xxhash

from gridframe.llm.simhash import Golay, fingerprint_links, golay_keys, near_duplicates


def plain_fingerprint(text, words):
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    runs = [b" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_word_is_within_three_bits_of_its_codeword():
    code, rng = Golay(), np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 5000)
    error = code.error[code.low[words & 0xFFF] ^ code.high[words >> 12]]
    assert np.bitwise_count(error).max() == 3
    fixed = words ^ error
    assert (code.error[code.low[fixed & 0xFFF] ^ code.high[fixed >> 12]] == 0).all()


def test_marks_four_bits_apart_share_a_key():
    code, rng = Golay(), np.random.default_rng(2)
    marks = rng.integers(-(2**63), 2**63 - 1, 3000)
    other = marks.copy()
    for i in range(len(marks)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            other[i] ^= np.int64(np.uint64(1 << int(bit)).view(np.int64))
    (ka, ra), (kb, rb) = golay_keys(marks, code), golay_keys(other, code)
    shared = set(zip(ka.tolist(), ra.tolist())) & set(zip(kb.tolist(), rb.tolist()))
    assert {r for _, r in shared} == set(range(len(marks)))


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vocabulary = [f"Word{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "short text", "x" * 50_000]
    for _ in range(12):
        base = [str(w) for w in rng.choice(vocabulary, 150)]
        texts += [" ".join(base)] * 2
        for _ in range(4):
            near = list(base)
            near[rng.integers(150)] = "changed"
            texts.append("  ".join(near[:2]) + " " + "\n".join(near[2:]))
    rows = [(i * 7 % 1009, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[8]], "doc_id long, text string, fingerprint string")
    got = {r.id: (r.fingerprint & (2**64 - 1), r.component) for r in near_duplicates(docs, words=4).collect()}
    marks = {i: plain_fingerprint(t, 4) for i, t, _ in rows}
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if (marks[i] ^ marks[j]).bit_count() <= 4 and group[j] < group[i]:
                    group[i], changed = group[j], True
    assert got == {i: (marks[i], group[i]) for i in marks}


def test_dense_group_and_empty_table(spark):
    marks = [(1 << a) | (1 << b) for a in range(40) for b in range(a)]
    edges = fingerprint_links(spark.createDataFrame([(m,) for m in marks], "fingerprint long")).collect()
    reached, todo = set(), [marks[0]]
    while todo:
        node = todo.pop()
        if node not in reached:
            reached.add(node)
            todo += [e.b if e.a == node else e.a for e in edges if node in (e.a, e.b)]
    assert reached == set(marks)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
