"""Shared helpers: table reading, cuts of lineage, and components of a link graph."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.session import checkpoint_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


#: Folders of the tables that ``saved`` wrote, and of those written since ``noted`` began.
FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
NOTES: list[list[str]] = []


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs nothing but its running tasks.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    FOLDERS[table] = path
    for notes in NOTES:
        notes.append(path)
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``saved`` wrote, once all that reads them is saved itself."""
    for table in tables:
        remove(table.sparkSession, [FOLDERS.pop(table)])


def remove(spark: SparkSession, folders: list[str]) -> None:
    """Empty a list of folders that ``saved`` made, and remove them; some may be gone already."""
    while folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def noted(folders: list[str]) -> Iterator[None]:
    """Adds the folders of all tables that ``saved`` writes meanwhile to ``folders``."""
    NOTES.append(folders)
    try:
        yield
    finally:
        NOTES.pop()


@contextmanager
def setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Jobs run meanwhile with another value of one setting."""
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def batches_of(spark: SparkSession, rows: int):
    """Jobs run meanwhile hand Python so many rows at a time, for tables whose rows are large."""
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` with the shared folder set; for narrow tables."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class Forest:
    """Union-find over nodes 0..n-1 that merges arrays of pairs at once."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while True:
                up = self.root[self.root]
                if np.array_equal(up, self.root):
                    break
                self.root = up


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected edges (a, b): rows (node, component).

    ``component`` is the smallest node reachable.  Nodes without an edge to
    another node are absent.  Every round hangs each node's larger neighbours,
    then its smaller ones, under the smallest (large-star and small-star), so the
    number of rounds grows with the logarithm of the longest path.  Minima
    combine before the shuffle and adaptive execution splits joins on hubs.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = checkpointed(edges.where("a <> b").select(a, b).distinct())
    before = None
    while True:
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if state == before or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = checkpointed(small.unionByName(least.withColumnRenamed("m", "b")).distinct())
