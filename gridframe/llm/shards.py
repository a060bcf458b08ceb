"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: documents start in a shard by hash of their id; in
each round linked documents move to the shard that holds more of their group, as
far as that shard has room.  Rows of one group and starting shard move as one, so
a round joins a few rows per group however many copies it has.  At the end every
shard gets exactly its count: what exceeds it takes the free seats elsewhere,
unlinked documents first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.llm.common import checkpointed, read, saved

ROUNDS = 12
#: Rows that one task numbers at a time.
RUN_ROWS = 50_000


def propagate(cells: DataFrame, shards: int, room: int) -> DataFrame:
    """Move the cells (link, start, rows) of linked documents; adds ``shard``.

    A cell moves to the shard with most of its group if that holds more than
    the cell's own shard (ties: the lower number) and has room.  Where more ask
    than fit, a hash of group and round decides, so loads stay near ``room``.
    """
    now = checkpointed(cells.withColumn("shard", F.col("start")))
    for turn in range(ROUNDS):
        load = {r.shard: r.n for r in now.groupBy("shard").agg(F.sum("rows").alias("n")).collect()}
        free = F.array(*(F.lit(max(0, room - load.get(s, 0))).cast("long") for s in range(shards)))
        held = now.groupBy("link", "shard").agg(F.sum("rows").alias("held"))
        best = held.where(F.get(free, "shard") > 0).groupBy("link").agg(
            F.max(F.struct("held", (-F.col("shard")).alias("tie"))).alias("best"))
        asked = now.join(held, ["link", "shard"]).join(best, "link", "left").withColumn("to", -F.col("best.tie"))
        asked = asked.withColumn("moves", F.coalesce(
            F.struct("held", (-F.col("shard")).alias("tie")) < F.struct("best.held", "best.tie"), F.lit(False)))
        asked = checkpointed(asked.select("link", "start", "rows", "shard", "to", "moves"))
        wanted = {r.to: r.n for r in asked.where("moves").groupBy("to").agg(F.sum("rows").alias("n")).collect()}
        if not wanted:
            break
        chance = F.array(*(F.lit(min(1.0, max(0, room - load.get(s, 0)) / wanted[s]) if s in wanted else 0.0)
                           for s in range(shards)))
        drawn = F.pmod(F.xxhash64("link", "start", F.lit(turn)), F.lit(1 << 20)) / float(1 << 20)
        now = asked.select("link", "start", "rows", F.when(
            F.col("moves") & (drawn < F.get(chance, "to")), F.col("to")).otherwise(F.col("shard")).alias("shard"))
    return now


def numbered(rows: DataFrame, count: int, by: list[str], order: list[str], out: str) -> DataFrame:
    """Number the rows of each group ``by`` from 0 without a gap, lower ``order`` values first.

    Rows are numbered in hashed runs of about ``RUN_ROWS``; run totals give each
    run its offset, so no task holds a whole group.
    """
    keys = [*by, *order, "run"]
    rows = rows.withColumn("run", F.pmod(F.xxhash64("id", "place"), F.lit(1 + count // RUN_ROWS)))
    totals = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    before = Window.partitionBy(*by).orderBy(*order, "run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy("id", "place"))
    return rows.withColumn("within", within).join(offsets, keys).withColumn(
        out, F.col("offset") + F.col("within") - 1).drop("run", "within", "offset")


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row of ``docs``.

    Row counts of the shards differ by one at most; slots run from 0 without a
    gap.  Documents of equal text are linked; a null text counts as empty.  A
    group larger than a shard fills as few as it can.  Repeated rows and null ids
    are rows like any other.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link"), F.monotonically_increasing_id().alias("place")), "shard-rows")
    rows = rows.withColumn("start", F.pmod(F.xxhash64("id", "place"), F.lit(shards)).cast("int"))
    count = rows.count()
    least, more = divmod(count, shards)
    cells = rows.groupBy("link", "start").agg(F.count("*").alias("rows"))
    groups = cells.groupBy("link").agg(F.sum("rows").alias("n")).where("n > 1").select("link")
    placed = propagate(cells.join(groups, "link"), shards, least)
    rows = rows.join(placed.select("link", "start", "shard"), ["link", "start"], "left").select(
        "id", "size", "text_crc32", "place", F.coalesce("shard", "start").alias("shard"), F.col("shard").isNull().cast("int").alias("alone"))
    rows = saved(numbered(rows, count, ["shard"], ["alone"], "slot"), "shard-slots")

    load = {r.shard: r.n for r in rows.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    seats = [least + (s < more) for s in range(shards)]
    over = F.col("slot") >= F.get(F.array(*map(F.lit, seats)), "shard")
    moved = numbered(rows.where(over).drop("shard", "slot"), count, [], [], "seat")
    first, target, slot = 0, F.lit(None).cast("int"), F.lit(None).cast("long")
    for s in range(shards):
        free = max(0, seats[s] - load.get(s, 0))
        here = (F.col("seat") >= first) & (F.col("seat") < first + free)
        target = F.when(here, s).otherwise(target)
        slot = F.when(here, F.col("seat") - first + load.get(s, 0)).otherwise(slot)
        first += free
    columns = ["id", "size", "text_crc32", "shard", "slot"]
    return rows.where(~over).select(columns).unionByName(
        moved.withColumns({"shard": target, "slot": slot}).select(columns))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, equal texts together."""
    return balanced_shards(read(spark, data_dir, "documents"), 16).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
