"""Benchmark passages in documents, found by a prefix-filtered join of word windows.

A document holds a window only if it holds the window's rarest word.  So the words that
benchmark items use are counted over all documents, each window joins on its rarest word
alone, and the join's positions say where the window would lie.  What fits into the
document there is compared word by word.

Windows travel to the documents, never the other way round: texts aren't shuffled.
A benchmark of more than ``MOST`` windows is joined in parts of that size.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import read, saved

#: What parts words: every ASCII character but letters and digits.
BETWEEN_WORDS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
#: Windows that every task holds, at most.
MOST = 500_000


def words(text: Column) -> Column:
    """The lower-cased words of a text: runs of letters, digits and characters beyond ASCII."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + BETWEEN_WORDS, string.ascii_lowercase + " " * len(BETWEEN_WORDS))
    return F.array_remove(F.split(plain, " "), "")


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """(item, window): each run of ``length`` words of an item, or all words of a shorter one."""
    item = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words"))
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))))
    return item.where(F.size("words") > 0).select("item", "words", start.alias("start")).select(
        "item", F.slice("words", F.col("start"), length).alias("window")).distinct()


def by_rarest_word(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """``windows`` (number, window) with ``token``, the word that is rarest in all texts, and
    ``offset``, its place in the window.  Windows with a word that no text holds are left out.
    """
    used = windows.select(F.explode("window").alias("token")).distinct()
    counts = texts.select(F.explode_outer("words").alias("token")).join(F.broadcast(used), "token").groupBy("token").count()
    places = windows.select("number", "window", F.posexplode("window").alias("offset", "token"))
    ranked = places.join(counts, "token", "left").groupBy("number").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token", "offset")).alias("least"), F.first("window").alias("window"))
    return ranked.where("least.count > 0").select("number", "window", "least.token", "least.offset")


def matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
            item_text_col: str = "text", length: int = 10, most: int = MOST) -> DataFrame:
    """(id, n_words, n_hit, items) of every document.

    ``n_hit`` counts the words inside any window of ``length`` item words that the document
    holds, ``items`` lists in order the ids, as strings, of the items that such windows come from.
    Shorter items are a window of their own.  Null and empty texts have no words, and an
    item without id marks words but isn't listed.  Repeated documents count each, items
    of equal id as one.  No benchmark hits nothing.  Other columns are ignored.
    """
    sources = saved(benchmark_windows(items, item_id_col, item_text_col, length), "window-items")
    windows = saved(sources.select("window").distinct().withColumn("number", F.monotonically_increasing_id()), "windows")
    parts = -(-windows.count() // most) or 1
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if parts > 1:
        rows = saved(rows, "numbered-texts")
    texts = rows.select("row", "id", words(F.col("text")).alias("words"))
    # Outer: an inner explode is planned with a filter on the array's size, which would cut every text twice.
    each = texts.select("row", "id", "words", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("at", "token"))

    found = None
    for part in range(parts):
        some = windows.where(F.pmod(F.xxhash64("number"), F.lit(parts)) == part)
        tokens = saved(by_rarest_word(some, texts), "rarest-words")
        start, size = F.col("at") - F.col("offset"), F.size("window")
        inside = (start >= 0) & (start + size <= F.size("words"))
        same = inside & (F.slice("words", F.greatest(start + 1, F.lit(1)), F.greatest(size, F.lit(0))) == F.col("window"))
        hit = F.when(same, F.struct(start.alias("start"), (start + size).alias("end"), "number"))
        # The first place of each document stays, so that documents without a hit do too.
        here = each.join(F.broadcast(tokens), "token", "left").select("row", "id", "n_words", "at", hit.alias("hit")).where("hit is not null or coalesce(at, 0) = 0")
        found = here if found is None else found.unionByName(here)
    found = saved(found.groupBy("row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"),
                                           F.array_sort(F.collect_set("hit")).alias("hits")), "window-hits")

    def cover(done: Column, hit: Column) -> Column:
        """Adds the words of a hit that the hits before it, in order of their starts, don't cover."""
        end = F.greatest(done["end"], hit["end"])
        return F.struct(end.alias("end"), (done["n"] + end - F.greatest(done["end"], F.least(hit["start"], end))).alias("n"))

    covered = F.aggregate("hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), cover)
    listed = found.where(F.size("hits") > 0).select("row", F.explode(F.array_distinct("hits.number")).alias("number"))
    listed = listed.join(windows, "number").join(sources, "window").groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return found.join(listed, "row", "left").select(
        "id", F.col("n_words").cast("long").alias("n_words"), covered["n"].cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in how many of its items."""
    found = matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
