"""Mix sources to target weights by hash thresholds, without sorting the documents.

Each document has a fixed 40-bit hash of its id.  A source's share beyond whole
copies is taken from the documents below a threshold, so a larger share always
holds the smaller one.  The threshold comes from histograms: words per source
and hash bucket, then the same for the boundary bucket alone, eight bits at a
time.  Everything is plain DataFrame work on one narrow table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.llm.common import checkpointed, read, saved

WORD = r"[^\x20\x09-\x0D]+"
STEP_BITS, LEVELS = 8, 5
#: Sources up to which their cuts are broadcast; a row takes about 100 bytes.
BROADCAST_SOURCES = 50_000


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to the rows (source, source_size).

    Sources take ``weights`` in turn, by code point with null last, and divide
    ``share`` of all words by them.  No target exceeds ``most`` times its
    source; what that frees goes to the others by weight.  In order of size per
    weight the sources that reach their limit come first, so the common level of
    the rest follows from running sums over the sources.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    weighed = weighed.withColumn("limit", most * F.col("source_size")).withColumn("ratio", F.col("limit") / F.col("weight"))
    rising = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    below, after = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    budget = F.least(share * F.sum("source_size").over(everything), F.sum("limit").over(everything))
    level = (budget - F.coalesce(F.sum("limit").over(below), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = weighed.withColumn("level", level)
    common = F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "level"))).over(everything)["level"]
    return levelled.select("source", "source_size",
                           F.least("limit", F.coalesce(common, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the whole copies, the hash cut of one more copy, and whether the
    documents right at the cut are taken, which brings the words nearer the target."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("copies", copies).withColumn("cut", F.lit(0).cast("long")).withColumn(
        "left", F.col("target") - F.col("copies") * F.col("source_size")).withColumn("at_cut", F.lit(False))
    keys = [c for c in state.columns if c != "at_cut"]
    for level in range(1, LEVELS + 1):
        shift = STEP_BITS * (LEVELS - level)
        inside = same_source(sized, state).where(F.shiftright("hash", shift + STEP_BITS) == F.col("cut"))
        buckets = inside.groupBy(*keys, F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        edge = F.min(F.when(F.col("so_far") > F.col("left"), F.struct("bucket", "words", "so_far")))
        found = buckets.withColumn("so_far", so_far).groupBy(*keys).agg(edge.alias("edge"), F.max("bucket").alias("last"))
        rest = F.col("left") - (F.col("edge.so_far") - F.col("edge.words"))
        state = found.select(*[c for c in keys if c not in ("cut", "left")],
                             F.coalesce("edge.bucket", "last").alias("cut"),  # last: a source without words
                             F.coalesce(rest, F.lit(0.0)).alias("left"),
                             F.coalesce(2 * rest > F.col("edge.words"), F.lit(False)).alias("at_cut"))
    return state.drop("left")


def same_source(sized: DataFrame, state: DataFrame) -> DataFrame:
    state = state.withColumnRenamed("source", "of")
    return sized.join(state, sized["source"].eqNullSafe(state["of"])).drop("of")


def hashed(id_col: str) -> Column:
    return F.xxhash64(id_col).bitwiseAND(F.lit((1 << STEP_BITS * LEVELS) - 1))


def planned(docs: DataFrame, id_col: str, source_col: str, text_col: str, weights: tuple[float, ...], share: float,
            most: float) -> tuple[DataFrame, DataFrame]:
    """The narrow table of sizes and hashes, and the cuts of its sources."""
    size: Column = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
                              hashed(id_col).alias("hash")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, thresholds(sized, source_targets(sources, weights, share, most))


def copies(most: float) -> Column:
    extra = (F.col("hash") < F.col("cut")) | (F.col("at_cut") & (F.col("hash") == F.col("cut")))
    return F.least(F.col("copies") + extra.cast("int"), F.lit(int(most))).cast("int")


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2) -> DataFrame:
    """(id, size, source_size, target, copies) of every row: how often the mix takes it.

    Size is the number of words; a null text has none.  Null sources form one
    source.  Rows that repeat an id are taken or left together.  Reruns agree,
    since only ids, sources and sizes decide.  Other columns are ignored.
    """
    sized, cuts = planned(docs, id_col, source_col, text_col, weights, share, most)
    return same_source(sized, cuts).select("id", "size", "source_size", "target", copies(most).alias("copies"))


def mixed(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
          weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it, with the same columns.

    Texts stay where they are if the table of sources is small enough to send round.
    """
    cuts = checkpointed(planned(docs, id_col, source_col, text_col, weights, share, most)[1])
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), hashed(id_col).alias("hash"))
    times = same_source(rows, cuts).select("doc", copies(most).alias("copies")).where("copies > 0")
    return times.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mix(read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
