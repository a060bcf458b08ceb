"""Row generators and row-set operators: padding, densifying, variants,
lifetimes, calendars, ordered labels, repeated keys and key-set differences.

All are built from DataFrame operations; generated rows come from
``sequence``/``explode`` or ``inline`` inside each row, so none needs a
driver loop, and the small generated sides (years, hours) are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.functions.calendar import day_of_week, hour_of_year


def cyclic_pad(df: DataFrame, keys: Sequence[str], index: str, n: int) -> DataFrame:
    """Append copies of each key's first ``n`` index positions after its last
    one, numbered on from the key's greatest index (indexes are consecutive)."""
    w = Window.partitionBy(*keys)
    top = df.withColumns({"_lo": F.min(index).over(w), "_top": F.max(index).over(w)})
    pad = top.where(F.col(index) < F.col("_lo") + n).withColumn(
        index, F.col(index) - F.col("_lo") + F.col("_top") + 1)
    return top.unionByName(pad).drop("_lo", "_top")


def densify(df: DataFrame, keys: Sequence[str], periods: DataFrame) -> DataFrame:
    """Every distinct key combined with every row of ``periods`` (a small table
    of period columns), with ``df``'s values attached where present."""
    grid = df.select(*keys).distinct().crossJoin(F.broadcast(periods))
    return grid.join(df, [*keys, *periods.columns], "left")


def derive_variants(df: DataFrame, label: str, variants: Mapping[str, float | None],
                    value: str | None = None) -> DataFrame:
    """Each row once per variant: ``label`` set to the variant's name and, when
    the variant has a factor, ``value`` scaled by it."""
    structs = [F.struct(F.lit(name).alias("_label"), F.lit(factor).cast("double").alias("_f"))
               for name, factor in variants.items()]
    out = df.select("*", F.inline(F.array(*structs)))
    out = out.withColumn(label, F.col("_label"))
    if value is not None:
        out = out.withColumn(value, F.when(F.col("_f").isNotNull(), F.col(value) * F.col("_f"))
                             .otherwise(F.col(value)))
    return out.drop("_label", "_f")


def explode_lifetime(df: DataFrame, begin: str, end: str, rule: str = "overlap",
                     year: str = "year") -> DataFrame:
    """A row per year a lifetime covers: ``overlap`` counts any year it touches,
    ``jan1`` only years whose 1 January lies inside it.  Rows whose end comes
    before their beginning give nothing (``sequence`` would count down)."""
    b, e = F.col(begin), F.col(end)
    first = F.year(b)
    if rule == "jan1":
        first = F.when(b == F.make_date(F.year(b), F.lit(1), F.lit(1)), F.year(b)).otherwise(F.year(b) + 1)
    elif rule != "overlap":
        raise ValueError(f"unknown lifetime rule {rule!r}")
    last = F.year(e)
    return df.where(b.isNotNull() & e.isNotNull() & (first <= last)).withColumn(
        year, F.explode(F.sequence(first, last)))


def hour_calendar(spark: SparkSession, years: Sequence[int]) -> DataFrame:
    """Hours of the given years: year, hour_of_year from 1, ts, month, day,
    hour_of_day 0-23 and day_of_week (Monday = 1); 8,784 rows in leap years."""
    ys = spark.createDataFrame([(int(y),) for y in years], "year int")
    start = F.make_timestamp_ntz(F.col("year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.col("year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hours = F.sequence(start, F.timestamp_add("HOUR", F.lit(-1), end), F.expr("INTERVAL 1 HOUR"))
    t = F.col("ts")
    return ys.select("year", F.explode(hours).alias("ts")).select(
        "year", hour_of_year(t).alias("hour_of_year"), "ts", F.month(t).cast("int").alias("month"),
        F.dayofmonth(t).cast("int").alias("day"), F.hour(t).cast("int").alias("hour_of_day"),
        day_of_week(t).alias("day_of_week"))


def week_grid(spark: SparkSession) -> DataFrame:
    """The 168 hours of a week: day_of_week (Monday = 1), hour_of_day and
    hour_of_week = (day_of_week - 1) * 24 + hour_of_day + 1."""
    r = spark.range(168).select(F.col("id").cast("int").alias("i"))
    return r.select((F.col("i") / 24).cast("int").alias("d"), (F.col("i") % 24).alias("hour_of_day"),
                    (F.col("i") + 1).alias("hour_of_week")).select(
        (F.col("d") + 1).alias("day_of_week"), "hour_of_day", "hour_of_week")


def ordered_concat(df: DataFrame, keys: Sequence[str], label: str, order: Column,
                   sep: str = ", ", alias: str | None = None) -> DataFrame:
    """Per key, the distinct labels joined by ``sep`` in ``order`` (then label)."""
    pairs = df.select(*keys, order.alias("_o"), F.col(label).alias("_l")).where(F.col("_l").isNotNull()).distinct()
    agg = pairs.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_o", "_l"))).alias("_s"))
    return agg.select(*keys, F.array_join(F.transform("_s", lambda s: s["_l"]), sep).alias(alias or label))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with their row count (nulls are a key value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def key_set_diff(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 sides: tuple[str, str] = ("in_left", "in_right")) -> DataFrame:
    """Keys present on one side only, flagged by side; empty when the sets are
    equal.  Null keys are left out."""
    lk = left.select(*keys).dropna().distinct().withColumn("_l", F.lit(True))
    rk = right.select(*keys).dropna().distinct().withColumn("_r", F.lit(True))
    j = lk.join(rk, list(keys), "full_outer")
    return j.select(*keys, F.coalesce("_l", F.lit(False)).alias(sides[0]),
                    F.coalesce("_r", F.lit(False)).alias(sides[1])).where(
        F.col(sides[0]) != F.col(sides[1]))
