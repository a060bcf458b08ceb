"""Held-out accuracy on documents, and odd rows.  Insults in made-up rows are for the test only."""

import pytest
from pyspark.sql import functions as F

from gridframe.llm import languages, toxicity


@pytest.fixture(scope="module")
def docs(spark, root):
    return spark.read.parquet(f"{root}/sf0.1/documents.parquet")


def test_toxicity_held_out(spark, root, docs):
    labels = spark.read.parquet(f"{root}/sf0.1/labels.parquet").select("doc_id", "toxic")
    found = toxicity.toxicity_scores(spark, f"{root}/sf0.1")
    assert found.count() == docs.count()
    rows = found.where("held_out").join(labels, "doc_id").where("toxic is not null").select("predicted", "toxic", "score").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits / max(1, sum(r.predicted for r in rows)) > 0.97
    assert hits / sum(r.toxic for r in rows) > 0.9
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_odd_rows(spark):
    lexicon = toxicity.Lexicon({" idiot ": 3.0, " trash ": 3.0}, scale=0.5)
    texts = [None, "", "?!", "you 1d1оt", "the trash can", "trash", "kind words " * 20000, "(idiot)", "idiotic"]
    rows = spark.createDataFrame([(i, t, 0.1) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r.doc_id: r.score >= toxicity.CUT for r in toxicity.score(rows, lexicon).collect()}
    assert [i for i in got if got[i]] == [3, 5, 7]
    none = rows.limit(0).select("text", F.lit(1).alias("toxic"))
    assert toxicity.score(rows, toxicity.learn(none)).where("score > 0").count() == 0


def test_languages_held_out(spark, root, docs):
    found = languages.document_languages(spark, f"{root}/sf0.1")
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_languages_odd_rows(spark):
    known = spark.createDataFrame([("the cat and the dog " * 3, "en"), ("der Hund und die Katze " * 3, "de"), (None, "de"),
                                   ("unlabelled", None)], "text string, lang string")
    model = languages.learn(known)
    texts = [None, "", "123 !?", "the dog", "die KATZE", "the cat " * 50000]
    rows = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.id: r.lang for r in languages.identify(rows, model).collect()}
    assert [got[i] for i in range(6)] == ["und", "und", "und", "en", "de", "en"]
    assert languages.identify(rows, languages.learn(known.limit(0))).where("lang <> 'und'").count() == 0


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(i, f"{a} {b} {a}", a) for i, (a, b) in enumerate([("en", "the and"), ("fr", "le la")] * 9)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "½ ² ①"), (2, "the and"), (3, None)], "doc_id long, text string")
    found = languages.identify(asked, languages.learn(docs.select("text", "lang")))
    assert {r.id: r.lang for r in found.collect()} == {1: "und", 2: "en", 3: "und"}


def test_marks_after_words_and_many_harmless_phrases():
    # Made-up insults for the test.
    lexicon = toxicity.Lexicon({" idiot ": 3.0, " trash ": 2.0})
    automaton = lexicon.automaton()
    scores = [lexicon.density(toxicity.fold(t), automaton) for t in ("you idiot", "you idiot!!", "you !d!ot!", "you idiot! no")]
    assert scores[0] == scores[1] == scores[2] > scores[3] > 0
    assert lexicon.density(toxicity.fold("trash can " * 100_000), automaton) == 0
