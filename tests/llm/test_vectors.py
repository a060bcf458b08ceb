"""Links and neighbours of embeddings against brute force."""

import numpy as np

from gridframe.llm.near_vectors import near_duplicates
from gridframe.llm.neighbours import nearest


def made(n=1500, seed=1):
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((n, 16))
    base[n // 2 :] = base[rng.integers(0, n // 8, n - n // 2)] + rng.normal(0, 0.04, (n - n // 2, 16))
    base[:20] = base[20]
    return [(int(i), [float(np.float32(x)) for x in v], int(i % 2)) for i, v in enumerate(base)]


ODD = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] + [1.0] * 15, 1), (9003, [None] + [1.0] * 15, 1),
       (9004, [1.0] * 16, None), (9005, [1.0] * 3, 0), (9006, [float("inf")] * 16, 0), (9007, [], 0)]
SCHEMA = "vec_id long, embedding array<float>, label int"


def cosines(rows):
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_links_and_groups(spark):
    rows = made()
    label = np.array([r[2] for r in rows])
    link = (cosines(rows) >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(link, False)
    group = np.arange(len(rows))
    while True:
        least = np.minimum(group, np.where(link, group, len(rows)).min(1))
        if (least == group).all():
            break
        group = least
    got = {r.id: r for r in near_duplicates(spark.createDataFrame(rows + ODD, SCHEMA), passes=6, block=128).collect()}
    assert len(got) == len(rows) + len(ODD)
    assert all(got[r[0]].links == 0 and got[r[0]].component == r[0] for r in ODD)
    links = np.array([got[i].links for i in range(len(rows))])
    assert (links <= link.sum(1)).all() and links.sum() >= 0.98 * link.sum()
    assert np.mean([got[i].component == group[i] for i in range(len(rows))]) > 0.98
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_group_far_larger_than_a_block(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((3600, 16))
    base[:3000] = base[0] / np.linalg.norm(base[0]) * 4 + rng.normal(0, 0.14, (3000, 16))
    rows = [(int(i), [float(np.float32(x)) for x in v], 1) for i, v in enumerate(base)]
    link = cosines(rows) >= 0.98
    np.fill_diagonal(link, False)
    assert 0.2 < link[:3000, :3000].mean() < 0.95
    table = spark.createDataFrame(rows, SCHEMA)
    for piece in (700, 5000):
        got = {r.id: r for r in near_duplicates(table, block=64, piece=piece).collect()}
        assert [got[i].links for i in range(len(rows))] == link.sum(1).tolist()
        assert all(got[i].component == (0 if link[i].any() else i) for i in range(3000))


def test_neighbours(spark):
    rows = made()
    table = spark.createDataFrame(rows + ODD + rows[:3], SCHEMA)
    got = nearest(table, table.where("vec_id % 50 = 0"), 5).collect()
    near = cosines(rows)
    np.fill_diagonal(near, -2)
    hits = 0
    for query in range(0, len(rows), 50):
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - near[query, r.id]) < 1e-12 for r in mine)
        hits += len({r.id for r in mine} & set(np.lexsort((np.arange(len(rows)), -near[query].round(12)))[:5].tolist()))
    assert {r.query_id for r in got} == set(range(0, len(rows), 50))
    assert hits == len(got)
    few = spark.createDataFrame(rows[:3], SCHEMA)
    assert nearest(few, few, 5).count() == 6
    apart = spark.createDataFrame(rows[100:104], SCHEMA)
    assert nearest(apart, apart, 5).count() == 12
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert nearest(apart, apart, 5).count() == 12
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert nearest(few.limit(0), few.limit(0), 5).count() == 0
