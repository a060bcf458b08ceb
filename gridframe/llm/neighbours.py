"""Nearest neighbours by exact comparison.

Rows and queries are cut into cells and groups of bounded size.  Each pair of them is
a task that returns its best candidates by cosine; the candidates of all cells are
merged.  Every query meets every row, so no neighbour is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.llm.common import read, saved
from gridframe.llm.vectors import matrix, usable, vector_size

CELL_ROWS, QUERY_ROWS = 4096, 1024


def nearest(rows: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each query the ``k`` nearest other rows, all if there are fewer.

    ``queries`` has the columns of ``rows``.  Score is the cosine in double precision;
    ties go to the smaller id.  Rows without id and vectors that are null, zero, of
    another length than most or hold null or non-finite components take no part.
    Repeated rows count once.  Other columns are ignored.
    """
    size = vector_size(rows, vector_col)

    def prepared(df: DataFrame, name: str) -> DataFrame:
        df = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        return saved(df.where(usable(F.col("vector"), size) & F.col("id").isNotNull()).dropDuplicates(), name)

    rows, queries = prepared(rows, "index-rows"), prepared(queries, "queries")

    parts = -(-rows.count() // CELL_ROWS) or 1
    query_parts = -(-queries.count() // QUERY_ROWS) or 1
    # Both sides' keys are int: equal numbers of another type are hashed to other partitions.
    cell, group = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (parts, query_parts))
    left = rows.withColumn("cell", cell).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))
    right = queries.withColumn("group", group).withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def best(found: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if len(found) and len(asked):
            ids, wanted = found["id"].to_numpy(), asked["id"].to_numpy()
            scores = matrix(asked["vector"], size) @ matrix(found["vector"], size).T
            scores[wanted[:, None] == ids] = -np.inf
            least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            for query, row, low in zip(wanted.tolist(), scores, least):
                seen = np.flatnonzero((row >= low) & (row > -np.inf))
                top = seen[np.lexsort((ids[seen], -row[seen]))[:k]]
                out["query_id"] += [query] * len(top)
                out["id"] += ids[top].tolist()
                out["score"] += row[top].tolist()
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))

    found = left.groupBy("cell", "group").cogroup(right.groupBy("cell", "group")).applyInArrow(
        best, "query_id long, id long, score double")
    merged = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = read(spark, data_dir, "embeddings")
    return nearest(rows, rows.where("vec_id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")
