"""Prepares a text corpus for training: filter, deduplicate, mix and encode.

Each stage takes the documents that the one before it kept.  ``run`` writes every
stage's rows to the shared checkpoint folder and reads them back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm import mixture, pieces, repeats, simhash, toxicity
from gridframe.llm.common import noted, read, remove, saved

#: Folders that the latest stage wrote for its own use.
SCRATCH: list[str] = []


def stage(work: Callable) -> Callable:
    """A stage that first removes what the stage before it wrote for its own use.

    That is no longer needed, since the documents passed in were written in between.
    """
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove(spark, SCRATCH)
        with noted(SCRATCH):
            return work(spark, docs, sf_dir)

    return run_stage


@stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity cut."""
    lexicon = toxicity.learn(toxicity.training_rows(docs, read(spark, sf_dir, "labels")))
    return toxicity.clean(docs, lexicon)


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates.

    Ids may be missing or repeat, so each document is known by a key of its own.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    keyed = saved(docs.withColumn("_key", key), "keyed-documents")
    found = simhash.near_duplicates(keyed, id_col="_key", words=4, max_bits=4)
    kept = found.where(F.col("id.row") == F.col("component.row")).select(F.col("id.row").alias("_row"))
    return keyed.join(kept, F.col("_key.row") == F.col("_row"), "left_semi").select(docs.columns)


@stage
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes that occur elsewhere too."""
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("rest")
    left = repeats.without_repeats(docs.select("doc_id", "text", F.col("text").isNull().alias("missing"), rest), characters=True)
    text = F.when(~F.col("missing"), F.col("kept"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return left.select(*(new.get(c, F.col("rest").getField(c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


@stage
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixture.mixed(docs)


@stage
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return pieces.encode_with_default(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeats),
    ("source mixture", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the encoded documents."""
    docs = read(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = saved(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    remove(spark, SCRATCH)
    return docs
