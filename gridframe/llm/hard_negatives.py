"""Hard negatives for contrastive training, by vertical scans of vector blocks.

A row's score is the inner product of its whole-number vector with the anchor's.  Rows
stand in blocks by column.  For each anchor a block's columns are read in order of the
anchor's magnitudes, largest first.  What the columns still to come can add lies between
the sums of their least and greatest products in the block, so after every few columns
the rows drop out that can no longer be among those sought.

The first scan finds each anchor's best rows of its own label, its positives.  Their scores set
the range in which the second scan looks for rows of other labels.  Anchors meet
every block, in groups, and each pair of a group and a block is a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.llm.common import saved

#: Rows of a block, anchors of a group, and columns read between two prunings.
BLOCK_ROWS, GROUP_ANCHORS, STEP = 8192, 4096, 8


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components as floor(scale * x); null for vectors that are null, empty or hold null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when((F.size(vector) > 0) & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def columns(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """An array of the vectors' columns.  Doubles multiply fastest and are exact up to 2**53."""
    table = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size).T
    most = int(np.abs(table).max(initial=0))
    return np.ascontiguousarray(table, np.float64 if most * most * size < 1 << 53 else np.int64)


class Block:
    """Vectors by column, with each column's least and greatest value."""

    def __init__(self, vectors: pa.ChunkedArray, size: int):
        self.columns = columns(vectors, size)
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The rows, and their scores, that ``keep`` never drops.

        ``keep`` gets the lowest and the highest score that each row left can reach.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        one, two = anchor * self.least, anchor * self.greatest
        low = np.concatenate([np.cumsum(np.minimum(one, two)[order][::-1])[::-1], [0]])
        high = np.concatenate([np.cumsum(np.maximum(one, two)[order][::-1])[::-1], [0]])
        score = np.zeros(len(rows), np.result_type(anchor, self.columns))
        for at in range(0, len(order), STEP):
            if not len(rows):
                break
            read = order[at : at + STEP]
            score = score + anchor[read] @ (self.columns[read] if len(rows) == self.columns.shape[1] else self.columns[np.ix_(read, rows)])
            end = min(at + STEP, len(order))
            kept = keep(score + low[end], score + high[end])
            rows, score = rows[kept], score[kept]
        return rows, score


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def kth(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def mine(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
         block_rows: int = BLOCK_ROWS, group_anchors: int = GROUP_ANCHORS) -> DataFrame:
    """(anchor, positive, rank, negative, positive_score, negative_score).

    Components count as floor(``scale`` * x).  An anchor's positives are the rows of its label with
    the highest inner product, ``positives`` at most.  For each of them the ``negatives`` best rows
    of other labels follow whose score is ``low`` to ``high`` per cent of the positive's.  Ties go
    to the smaller id.  ``is_anchor`` is a condition on the columns of ``rows``.

    Rows take no part without id or label or if the vector is null, empty or holds null
    or non-finite components.  Vectors of different lengths never meet.  Of rows that repeat an id
    the one of smallest label and vector counts.  An empty table gives no rows, and so does an
    anchor without positives or without fitting negatives.  Scores must fit a long.
    """
    named = rows.select(F.col(id_col).alias("id"), F.struct(F.col(label_col).alias("label"), whole_numbers(F.col(vector_col), scale).alias("vector"),
                                                            F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
    whole = "id is not null and row.label is not null and row.vector is not null"
    index = saved(named.where(whole).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "whole-vectors")
    anchors = saved(index.where("anchor").select("id", "label", "vector"), "anchors")
    blocks = -(-index.count() // block_rows) or 1
    groups = -(-anchors.count() // group_anchors) or 1
    # Both sides' keys have one type: equal numbers of another type are hashed to other partitions.
    block, group = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (blocks, groups))
    every_group, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (groups, blocks))
    keys = [F.size("vector").alias("size"), "block", "group"]
    left = index.select("id", "label", "vector", block.alias("block"), every_group.alias("group")).groupBy(*keys)

    def meet(asked: DataFrame, search: Callable, kind: str) -> DataFrame:
        """Runs ``search`` for every anchor and block."""
        fields = [f.split() for f in kind.split(", ")]

        def run(found: pa.Table, wanted: pa.Table) -> pa.Table:
            out = [[] for _ in fields]
            size = len(found["vector"][0]) if len(found) else 0
            if len(found) and len(wanted):
                at = Block(found["vector"], size)
                ids, labels = found["id"].to_numpy(), found["label"].to_numpy(zero_copy_only=False)
                vectors = columns(wanted["vector"], size).T
                for i, anchor in enumerate(vectors):
                    for one in search(at, ids, labels, anchor, {c: wanted[c][i].as_py() for c in wanted.column_names if c != "vector"}):
                        for column, value in zip(out, one):
                            column.append(value)
            return pa.table({n: pa.array(c, pa.int64()) for (n, _), c in zip(fields, out)})

        right = asked.withColumns({"group": group, "block": every_block}).groupBy(*keys)
        return left.cogroup(right).applyInArrow(run, kind)

    def same_label(block: Block, ids, labels, anchor, row):
        def keep(lowest, highest):
            return highest >= kth(lowest, positives)

        found, score = block.scan(anchor, np.flatnonzero((labels == row["label"]) & (ids != row["id"])), keep)
        for i in best(score, ids[found], positives):
            yield row["id"], ids[found[i]], int(score[i])

    def other_labels(block: Block, ids, labels, anchor, row):
        ranges = [(p["id"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in row["positives"]]

        def keep(lowest, highest):
            kept = np.zeros(len(lowest), bool)
            for _, first, last in ranges:
                sure = lowest[(lowest >= first) & (highest <= last)]
                kept |= (highest >= max(first, kth(sure, negatives))) & (lowest <= last)
            return kept

        found, score = block.scan(anchor, np.flatnonzero(labels != row["label"]), keep)
        for positive, first, last in ranges:
            fits = np.flatnonzero((score >= first) & (score <= last))
            for i in fits[best(score[fits], ids[found[fits]], negatives)]:
                yield row["id"], positive, ids[found[i]], int(score[i])

    def first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = first(meet(anchors, same_label, "id long, other long, score long"), ["id"], positives)
    near = near.groupBy("id").agg(F.collect_list(F.struct(F.col("other").alias("id"), "score")).alias("positives"))
    near = saved(near, "positives")
    found = first(meet(anchors.join(near, "id"), other_labels, "id long, positive long, other long, score long"), ["id", "positive"], negatives)
    scores = near.select("id", F.explode("positives").alias("p")).select("id", F.col("p.id").alias("positive"), F.col("p.score").alias("positive_score"))
    return found.join(scores, ["id", "positive"]).select(
        F.col("id").alias("anchor"), "positive", "rank", F.col("other").alias("negative"), "positive_score", F.col("score").alias("negative_score"))
