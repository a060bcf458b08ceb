"""Each stage's decisions take effect on the next; made-up insults serve as toxic texts."""

import random

import corpus_pipeline


def test_stages(spark, scratch_dir):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    text = lambda n=80: " ".join(word() for _ in range(n))
    passage, copied = text(60), text(200)
    texts = {i: text() for i in range(200)}
    texts |= {i: text() + " stupid idiot " + text(20) for i in range(200, 300)}
    texts |= {300: copied, 301: copied, 302: copied, 303: f"{text()} {passage} {text()}", 304: f"{text()} {passage} {text()}",
              305: None, 306: ""}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(200 <= i < 300)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.checkpoint()
        left[name] = {r.doc_id: r for r in docs.collect()}
    assert set(left["toxicity"]) == set(texts) - set(range(200, 300))
    assert set(left["near duplicates"]) == set(left["toxicity"]) - {301, 302, 306}
    cut = left["repeated strings"]
    assert set(cut) == set(left["near duplicates"]) and passage[:200] not in cut[303].text
    assert all(cut[i].text == texts[i] for i in range(200)) and cut[305].text is None and all(r.n_chars == len(r.text or "") for r in cut.values() if r.text)
    result = corpus_pipeline.run(spark, scratch_dir)
    assert result.where("not exact").isEmpty() and {r.doc_id for r in result.collect()} <= set(cut)


def test_near_duplicates_with_missing_and_repeated_ids(spark, scratch_dir):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(80)) for _ in range(9)]
    ids = [None, None, None, 7, 7, 7, 8, None, 5]
    rows = [*zip(ids, texts), (None, texts[0]), (9, texts[1]), (7, texts[3]), (6, texts[4]), (3, texts[6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert left.columns == docs.columns
    named = dict(zip(texts, ids)) | {texts[1]: 9, texts[4]: 6, texts[6]: 3}
    assert sorted((r.text, r.doc_id) for r in left.collect()) == sorted(named.items())


def test_cut_repeats_leaves_other_columns_and_empty_texts(spark, scratch_dir):
    passage = "a passage that two texts share " * 10
    rows = [(1, passage + "one", 7, 8, "x"), (2, "two:" + passage, 9, 10, "y"), (3, "", 11, 12, None), (4, None, 13, 14, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int, n_bytes int, missing string")
    left = {r.doc_id: tuple(r) for r in corpus_pipeline.cut_repeats(spark, docs, scratch_dir).collect()}
    assert left == {1: (1, "one", 7, 8, "x"), 2: (2, "two:", 9, 10, "y"), 3: rows[2], 4: rows[3]}
