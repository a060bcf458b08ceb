"""Toxicity by a weighted lexicon that is learned from labelled documents.

Texts are folded first: letters of other scripts that look Latin, and digits
and signs that stand for letters, become those letters.  The lexicon holds whole
words and word beginnings with their log odds; one Aho-Corasick pass finds them
all.  A match inside an exception phrase doesn't count.  The weight found is
normalised by text length and scaled so that 0.7 parts the training labels best.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import checkpointed, read

#: Cyrillic and Greek letters, then digits and signs, with the Latin letters they stand for.
LOOKALIKES = str.maketrans("авекмнорстухіјѕԁαβεικνορτυχ" + "0134578@$!", "abekmhopctyxijsdabeikvoptux" + "oieastbasi")
CUT = 0.7
#: Harmless uses of words that are also insults.
EXCEPTIONS = ("trash can", "trash bag", "clown fish", "circus clown", "pond scum", "soap scum")
#: Labelled documents of each label that the lexicon is learned from, at most.
SAMPLE = 6000


def fold(text: str | None) -> str:
    """Lower-case letters with single spaces between, before and after words.

    An exclamation mark stands for a letter only where another one follows."""
    marked = re.sub(r"!+(?![^\W_])", " ", (text or "").lower())
    return " " + re.sub(r"[\W_]+", " ", marked.translate(LOOKALIKES)).strip() + " "


@dataclass
class Lexicon:
    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    scale: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(folded := fold(phrase), (len(folded), None))
        found.make_automaton()
        return found

    def density(self, folded: str, automaton: ahocorasick.Automaton) -> float:
        """Summed weight of the words hit, each by its strongest term, over the root of the word count."""
        words: dict[int, float] = {}
        harmless: set[int] = set()
        for end, (size, weight) in automaton.iter(folded):
            start = end - size + 1
            if weight is None:
                harmless.update(range(start, end))
            else:
                words[start] = max(weight, words.get(start, 0.0))
        total = sum(w for at, w in words.items() if at not in harmless)
        return total / folded.count(" ") ** 0.5


def beginnings(words: set[str]) -> set[str]:
    """Each word between spaces, and its first three to seven letters after a space."""
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(3, 8) if len(w) >= n}


def learn(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS, least: int = 4, share: float = 0.005,
          odds: float = 20.0) -> Lexicon:
    """Lexicon from the rows (text, toxic), a bounded sample.

    Keeps terms that at least ``least`` toxic texts and ``share`` of them hold, so
    that a few copies of one text add none, and that are ``odds`` times as
    frequent there; of a word's beginnings only the shortest such one.
    """
    def count(batches):
        for batch in batches:
            texts, marks = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            terms = [(t, m) for text, m in zip(texts, marks) for t in beginnings(set(fold(text).split()))]
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in terms]), pa.array([m for _, m in terms], pa.int32())],
                                             ["term", "toxic"])

    labelled = checkpointed(labelled.select("text", F.col("toxic").cast("int").alias("toxic")))
    sizes = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    terms = labelled.mapInArrow(count, "term string, toxic int").groupBy("term").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    ratio = (F.col("bad") / max(bad, 1)) / ((F.col("good") + 0.5) / max(good, 1))
    kept = {r.term: float(np.log(r.ratio)) for r in terms.where(F.col("bad") >= max(least, share * bad)).withColumn("ratio", ratio)
            .where(F.col("ratio") >= odds).collect()}
    short = {t: w for t, w in kept.items() if not any(t[:n] in kept for n in range(4, len(t)))}
    lexicon = Lexicon(short, exceptions)
    marks = [(r.density, r.toxic) for r in densities(labelled, lexicon, "toxic").select("density", "toxic").collect()]
    lexicon.scale = best_cut(marks)
    return lexicon


def best_cut(marks: list[tuple[float, int]]) -> float:
    """The density that parts the labels with the fewest errors, midway between neighbours."""
    marks = sorted(marks)
    values, toxic = np.array([m[0] for m in marks] or [0.0]), np.array([m[1] for m in marks] or [0])
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum((1 - toxic)[::-1])[::-1], [0]])
    edges = np.concatenate([[values[0]], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    real = np.concatenate([[True], values[1:] > values[:-1], [True]]) & (edges > 0)
    return float(edges[real][np.argmin(errors[real])])


def densities(docs: DataFrame, lexicon: Lexicon, id_col: str, text_col: str = "text") -> DataFrame:
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))

    def run(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            found = [lexicon.density(fold(t.as_py()), automaton) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], [id_col, "density"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, density double")


def score(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row; 0 to 1, from ``CUT`` on toxic.  Null, empty and
    wordless texts score 0.  Repeated rows stay; other columns are ignored."""
    level = F.col("density") / (F.col("density") + lexicon.scale * (1 - CUT) / CUT)
    return densities(docs, lexicon, id_col, text_col).select(F.col(id_col), level.alias("score"))


def clean(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``CUT``, with the same columns."""
    def run(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            kept = [lexicon.density(fold(t.as_py()), automaton) < lexicon.scale for t in batch.column(place)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    place = docs.columns.index(text_col)
    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id"):
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def training_rows(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Text and label of up to ``sample`` documents for each label, lowest id hash
    first; a third of the ids, by another hash, is held out."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", "toxic")
    chosen = [known.where(F.col("toxic") == m).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for m in (0, 1)]
    return docs.select("doc_id", "text").join(chosen[0].unionByName(chosen[1]), "doc_id").select("text", "toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of those not held out."""
    docs = read(spark, data_dir, "documents")
    lexicon = learn(training_rows(docs, read(spark, data_dir, "labels")))
    return score(docs, lexicon).select("doc_id", held_out().alias("held_out"), "score",
                                       (F.col("score") >= CUT).cast("int").alias("predicted"))
