"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its byte trigrams, hashed to a fixed width and
normalised.  Each language's training vectors are clustered; a text takes the
language of the centroid with the largest cosine.  Texts far from every centroid
are marked as rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import checkpointed, read
from gridframe.llm.toxicity import held_out

WIDTH = 4096
#: Training documents of each language, at most.
SAMPLE = 1000
CENTROIDS = 4
#: Texts whose sequences are counted together, which bounds the memory used.
TOGETHER = 128


def trigram_counts(texts: list[str]) -> np.ndarray:
    """One row of hashed trigram counts per text; digits and signs count as spaces."""
    parts = [b" " + re.sub(r"[\W\d_]+", " ", t.lower()).encode() + b"  " for t in texts]
    codes = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    mixed = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * np.uint32(2654435761) >> np.uint32(20)
    rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])[:-2]
    return np.bincount(rows * WIDTH + mixed, minlength=len(parts) * WIDTH).reshape(len(parts), WIDTH)


def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weighed = np.log1p(counts).astype(np.float32) * rarity
    return weighed / np.maximum(np.linalg.norm(weighed, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, turns: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids; starts from the vectors farthest from those chosen."""
    chosen = [vectors.mean(0)]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(vectors[np.argmin((vectors @ np.array(chosen).T).max(1))])
    centres = np.array(chosen)
    for _ in range(turns):
        nearest = (vectors @ centres.T).argmax(1)
        centres = np.array([vectors[nearest == i].mean(0) for i in np.unique(nearest)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


@dataclass
class Centroids:
    languages: list[str]
    centres: np.ndarray
    rarity: np.ndarray
    #: Smallest cosine to the own language's centroids seen in all but a hundredth of the training texts.
    reach: float


def learn(labelled: DataFrame, centroids: int = CENTROIDS) -> Centroids:
    """Centroids from the rows (text, lang), a bounded sample per language."""
    labelled = checkpointed(labelled.where("lang is not null and text is not null"))

    def presence(batches):
        for batch in batches:
            texts = batch.column(0).to_pylist()
            seen = sum(((trigram_counts(texts[i : i + TOGETHER]) > 0).sum(0) for i in range(0, len(texts), TOGETHER)),
                       np.zeros(WIDTH, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(WIDTH)), pa.array(seen), pa.array(np.full(WIDTH, len(texts)))],
                                             ["i", "texts", "total"])

    seen = labelled.select("text").mapInArrow(presence, "i long, texts long, total long").groupBy("i").agg(
        F.sum("texts").alias("texts"), F.sum("total").alias("total")).orderBy("i").toPandas()
    if seen.empty:
        return Centroids([], np.zeros((0, WIDTH), np.float32), np.ones(WIDTH, np.float32), 0.0)
    rarity = np.log((1 + seen.total) / (1 + seen.texts)).to_numpy(np.float32) + 0.1

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        texts = group.text.tolist()
        vectors = np.concatenate([weigh(trigram_counts(texts[i : i + TOGETHER]), rarity) for i in range(0, len(texts), TOGETHER)])
        centres = cluster(vectors, centroids)
        reach = float(np.quantile((vectors @ centres.T).max(1), 0.01))
        return pd.DataFrame({"lang": group.lang.iloc[0], "centre": [c.tolist() for c in centres], "reach": reach})

    fitted = labelled.select("lang", "text").groupBy("lang").applyInPandas(
        fit, "lang string, centre array<float>, reach double").toPandas().sort_values("lang", kind="stable")
    return Centroids(fitted.lang.tolist(), np.array(fitted.centre.tolist(), np.float32), rarity, float(fitted.reach.min()))


def identify(docs: DataFrame, model: Centroids, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang, score, rejected) of every row.

    ``score`` is the cosine to the nearest centroid, from 0 to 1.  ``rejected``
    marks texts farther away than training texts are.  Null texts and those without a
    letter are ``und`` with score 0.  Repeated rows stay; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            for i in range(0, len(batch), TOGETHER):
                part = batch.slice(i, TOGETHER)
                texts = [t or "" for t in part.column(1).to_pylist()]
                letters = np.array([bool(model.languages) and any(map(str.isalpha, t)) for t in texts])
                if model.languages:
                    near = weigh(trigram_counts(texts), model.rarity) @ model.centres.T
                    names, best = np.array(model.languages, object)[near.argmax(1)], np.clip(near.max(1), 0, 1)
                else:
                    names, best = np.full(len(texts), "und", object), np.zeros(len(texts))
                best = np.where(letters, best, 0).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.where(letters, names, "und"), pa.string()), pa.array(best),
                     pa.array(best < model.reach)], ["id", "lang", "score", "rejected"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang string, score double, rejected boolean")


def training_rows(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Text and language of up to ``sample`` documents per language, lowest id hash
    first; a third of the ids, by another hash, is held out."""
    known = docs.where(F.col("lang").isNotNull() & ~held_out())
    langs = [r.lang for r in known.select("lang").distinct().collect()]
    chosen = None
    for lang in langs:
        ids = known.where(F.col("lang") == lang).select("doc_id", F.lit(lang).alias("of")).orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = ids if chosen is None else chosen.unionByName(ids)
    if chosen is None:
        return known.select("text", "lang")
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", F.col("of").alias("lang"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    docs = read(spark, data_dir, "documents")
    found = identify(docs, learn(training_rows(docs)))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("lang").alias("lang_pred"),
                        "score", "rejected")
