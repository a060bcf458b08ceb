"""Register plants that analysts' assumptions mean, although names are written longer or shorter.

A name and a plant match if either text contains the other.  Comparing all pairs would be
far too many, so a text is looked up by one short run of characters: whoever contains the text
also contains the run.  An equi-join on runs gives the candidates, which are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.text import clean_text, text_key
from gridframe.operators.reshape import file_positions
from gridframe.plans.sqltext import clean, key
from gridframe.session import checkpoint_dir
from gridframe.sources.tables import read_table

#: Characters of a run; shorter texts are a run of their own.
RUN = 4


def runs(texts: DataFrame, text: str, size: Column) -> DataFrame:
    """``texts`` with a row for each run of ``size`` characters in ``text``: its place ``at``, and ``run``."""
    places = texts.withColumn("size", size).where(F.char_length(text) >= F.col("size")).select(
        text, "size", F.explode(F.sequence(F.lit(1), F.char_length(text) - F.col("size") + 1)).alias("at"))
    return places.select(text, "at", F.substring(text, F.col("at"), F.col("size")).alias("run"))


def containing(short: DataFrame, long: DataFrame) -> DataFrame:
    """(short, long) of the texts, where the second contains the first.

    ``short`` and ``long`` have one column of that name with distinct, non-empty texts.  A
    short text is looked up by the run that is rarest in the long ones.  Only the run's place is
    kept for each text: a number, so that no task sorts all the runs of its texts."""
    size = F.least(F.char_length("short"), F.lit(RUN))
    sizes = short.select(size.alias("size")).agg(F.collect_set("size")).scalar()
    held = runs(long.select("long", sizes.alias("sizes")).select("long", F.explode("sizes").alias("size")), "long", F.col("size"))
    counts = held.groupBy("run").count()
    rarest = runs(short, "short", size).join(counts, "run").groupBy("short").agg(F.min_by("at", "count").alias("at"))
    rarest = rarest.select("short", F.substring("short", F.col("at"), size).alias("run"))
    return rarest.join(held, "run").where(F.contains("long", "short")).select("short", "long").distinct()


def match_named_plants(sheets: DataFrame, register: DataFrame) -> DataFrame:
    """Plants by the assumption name that means them, and names that mean none.

    ``sheets`` has its rows' places in ``row_no``.  A plant takes the matching name that comes first."""
    checkpoint_dir(register.sparkSession)
    named = sheets.where(text_key("level") == "plant").select("row_no", clean_text("level_name").alias("level_name"), text_key("level_name").alias("key"))
    names = named.where("key <> ''").groupBy("key").agg(F.min(F.struct("row_no", "level_name")).alias("first"))
    plants = register.select("plant_id", "name", text_key("name").alias("plant"))
    texts = plants.select("plant").where("plant <> ''").distinct()
    longer = containing(names.select(F.col("key").alias("short")), texts.select(F.col("plant").alias("long"))).toDF("key", "plant")
    shorter = containing(texts.select(F.col("plant").alias("short")), names.select(F.col("key").alias("long"))).toDF("plant", "key")
    taken = longer.unionByName(shorter).join(names, "key").groupBy("plant").agg(F.min(F.struct("first", "key")).alias("taken"))
    taken = taken.checkpoint()
    found = plants.join(taken, "plant").select("taken.key", "taken.first.level_name", "plant_id", "name", (F.col("plant") == F.col("taken.key")).alias("same_name"))
    unused = names.join(taken.select("taken.key").distinct(), "key", "left_anti").select("first.level_name")
    return found.drop("key").unionByName(unused, allowMissingColumns=True)


def match_named_plants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_named_plants(file_positions(read_table(spark, data_dir, "assumption_sheets")), read_table(spark, data_dir, "plant_register"))


# DuckDB statement that compares all pairs, over views named as the input tables.
MATCH_NAMED_PLANTS_SQL = f"""
WITH src AS (SELECT *, row_number() OVER () AS rid FROM assumption_sheets),
names AS (
  SELECT {key('level_name')} AS k, min(rid) AS rid, arg_min({clean('level_name')}, rid) AS level_name
  FROM src WHERE {key('level')} = 'plant' AND {key('level_name')} <> '' GROUP BY 1),
hits AS (
  SELECT n.level_name, n.rid, p.plant_id, p.name, {key('p.name')} = n.k AS same_name
  FROM plant_register p JOIN names n ON {key('p.name')} <> '' AND (contains({key('p.name')}, n.k) OR contains(n.k, {key('p.name')}))
  QUALIFY row_number() OVER (PARTITION BY p.plant_id ORDER BY n.rid) = 1)
SELECT level_name, plant_id, name, same_name FROM hits
UNION ALL
SELECT level_name, NULL, NULL, NULL FROM names WHERE rid NOT IN (SELECT rid FROM hits)
"""
