"""Near-duplicate embeddings by sorted projection passes.

Each pass orders the vectors by label and by the concatenated signs of random
projections, so near vectors mostly lie close together, and links each block of
the order with itself and the next block.  Passes differ in their projections.
The links join vectors into groups.  A group can be far larger than a block, so
links are counted afterwards, between all vectors of a group: large groups are cut
into pieces, and each pair of pieces is a task of its own.  Equal vectors are
compared once, with their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.llm.common import Forest, components, read, saved
from gridframe.llm.vectors import matrix, usable, vector_size

PASSES, SIGNS, BLOCK = 8, 40, 512
#: Most vectors of a group's piece, about; vectors of small groups that share a task; vectors compared with a piece at once.
PIECE, SHARED, SLICE = 8192, 1024, 256


def sign_keys(unit: np.ndarray, number: int) -> np.ndarray:
    """The signs of ``SIGNS`` random projections of pass ``number``, first sign highest."""
    planes = np.random.default_rng(number).standard_normal((unit.shape[1], SIGNS))
    return (unit @ planes > 0) @ (1 << np.arange(SIGNS - 1, -1, -1))


def blocks(vectors: DataFrame, size: int, passes: int, block: int) -> DataFrame:
    """(id, pass, cell): for each vector the number of its block in every pass.

    Sorted rows are numbered within their partition; the partitions' counts give
    the offsets, so blocks don't depend on how the rows are partitioned.
    """
    def keys(batches):
        for batch in batches:
            unit = matrix(batch.column("vector"), size)
            for number in range(passes):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(unit), number, np.int32)), batch.column("label"), pa.array(sign_keys(unit, number)),
                     batch.column("id")], ["pass", "label", "key", "id"])

    def number(batches):
        at = 0
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.arange(at, at + len(batch)))], ["pass", "id", "part", "at"])
            at += len(batch)

    kind = vectors.schema["label"].dataType.simpleString()
    rows = vectors.mapInArrow(keys, f"pass int, label {kind}, key long, id long")
    order = ["pass", "label", "key", "id"]
    ordered = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "pass", "id", F.spark_partition_id().alias("part")).mapInArrow(number, "pass int, id long, part int, at long"), "order")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.floor((F.col("offset") + F.col("at")) / block)
    return ordered.join(offsets, "part").select("id", "pass", place.alias("cell"))


def link_counts(vectors: DataFrame, groups: DataFrame, size: int, cosine: float, piece: int) -> DataFrame:
    """(id, links) of the vectors in ``groups`` (id, component), each compared with all others of its group.

    Groups of over ``piece`` vectors are cut by a hash of the id; every vector goes to
    the tiles that pair its piece with each piece of the group.
    """
    large = groups.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > piece)
    tasks = -(-groups.count() // SHARED) or 1
    own, other = F.col("own"), F.col("other")
    # Component numbers aren't negative, so small groups' shared tasks are numbered below zero.
    home = F.when(F.col("n").isNull(), -1 - F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.col("component"))
    pieces = F.coalesce(F.ceil(F.col("n") / piece), F.lit(1))
    members = vectors.join(groups.join(F.broadcast(large), "component", "left"), "id").select(
        "id", "component", "copies", "vector", home.alias("home"), F.pmod(F.xxhash64("id"), pieces).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("other"))
    tiles = members.select("id", "component", "copies", "vector", "home", F.least(own, other).alias("first"),
                           F.greatest(own, other).alias("second"), (own > other).cast("int").alias("late"))

    def count(table: pa.Table) -> pa.Table:
        """Links between a tile's two pieces, or within its only one."""
        table = table.sort_by([("late", "ascending"), ("component", "ascending")])
        unit, group, copies = matrix(table["vector"], size), table["component"].to_numpy(), table["copies"].to_numpy().astype(float)
        first = int(np.sum(table["late"].to_numpy() == 0))
        start = first if table["first"][0] != table["second"][0] else 0
        links, at = np.zeros(len(table)), np.arange(len(table))
        for low in range(0, first, SLICE):
            a = slice(low, min(low + SLICE, first))
            b = slice(start + np.searchsorted(group[start:], group[low]), start + np.searchsorted(group[start:], group[a.stop - 1], "right"))
            near = (unit[a] @ unit[b].T >= cosine) & (group[a, None] == group[b]) & (at[a, None] < at[b])
            links[a] += near @ copies[b]
            links[b] += copies[a] @ near
        return pa.table({"id": table["id"], "links": links.astype(np.int64)})

    counted = tiles.groupBy("home", "first", "second").applyInArrow(count, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicates(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    cosine: float = 0.98, passes: int = PASSES, block: int = BLOCK,
                    piece: int = PIECE) -> DataFrame:
    """(id, links, component) of every row.

    Vectors of one label link when their cosine is at least ``cosine``.  ``links``
    is the number of other rows linked directly, ``component`` the smallest id
    reachable.  Rows without id or label, and vectors that are null, zero, of
    another length than most or hold null or non-finite components, link with
    nothing.  Repeated rows count each.  Other columns are ignored.
    """
    size = vector_size(rows, vector_col)
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    fits = usable(F.col("vector"), size) & F.col("label").isNotNull() & F.col("id").isNotNull()
    distinct = saved(rows.where(fits).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                     .withColumn("id", F.monotonically_increasing_id()), "vectors")
    cells = distinct.join(blocks(distinct, size, passes, block), "id").withColumn("late", F.explode(F.array(F.lit(0), F.lit(1))))
    cells = cells.select("id", "label", "vector", "late", "pass", (F.col("cell") + F.col("late")).alias("cell"))

    def compare(table: pa.Table) -> pa.Table:
        """Joins what links in the cell's own block and between it and the block before."""
        table = table.sort_by([("late", "ascending"), ("id", "ascending")])
        own = int(np.sum(table["late"].to_numpy() == 0))
        unit, ids, label = matrix(table["vector"], size), table["id"].to_numpy(), table["label"].to_numpy()
        a, b = np.nonzero(unit[:own] @ unit.T >= cosine)
        kept = (a < b) & (label[a] == label[b])
        forest = Forest(len(ids))
        forest.join(a[kept], b[kept])
        child = np.flatnonzero(forest.root != np.arange(len(ids)))
        return pa.table({"a": ids[child], "b": ids[forest.root[child]]})

    groups = components(cells.groupBy("pass", "cell").applyInArrow(compare, "a long, b long")).withColumnRenamed("node", "id")
    counts = saved(link_counts(distinct, groups, size, cosine, piece), "links")
    linked = distinct.join(counts, "id", "left").join(groups, "id", "left")
    linked = linked.withColumn("component", F.coalesce("component", "id"))
    first = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    result = linked.join(first, "component").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.col("smallest").alias("component"))
    apart = rows.where(~fits).select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    return rows.where(fits).join(result, ["label", "vector"]).select("id", "links", "component").unionByName(apart)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings, by label; ``kept`` marks one of each group."""
    return near_duplicates(read(spark, data_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
