"""Analyst assumptions: sheets to one long table, and narrowest-level lookups.

An assumption is scoped by level: Plant, ModelZone, ModelMarket, Country or
All.  The narrowest level with a value wins.  Lookups resolve every attribute
with one left join per level against a small pivoted rule table, so the plant
side is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.text import blank_to_null, clean_text, text_key
from gridframe.operators.joins import resolve_levels
from gridframe.operators.reshape import carry_forward_years, file_positions
from gridframe.sources.tables import read_table, year_columns
from gridframe.plans.sqltext import blank_null, clean, key

LEVELS_NARROW_FIRST = ["Plant", "ModelZone", "ModelMarket", "Country", "All"]

# Attributes a plant takes from the assumption sheets, with their output names.
PLANT_ATTRIBUTES = {
    "PlantLife": "life",
    "VOM": "vom",
    "HeatRate": "heat_rate_assumed",
    "CapacityFactor": "capacity_factor",
}


def normalise_level(c) -> F.Column:
    """Level name without spaces, so ``Model Market`` reads as ``ModelMarket``."""
    return F.regexp_replace(clean_text(c), " ", "")


def ingest_assumptions(sheets: DataFrame, numbered: bool = True) -> DataFrame:
    """Long assumptions with carried-forward years, type keys and attributes.
    ``numbered=False`` leaves ``row_no`` null, for lookups that do not need
    sheet positions (numbering reads the sheet twice)."""
    years = year_columns(sheets)
    numbered = file_positions(sheets) if numbered else sheets.withColumn("row_no", F.lit(None).cast("long"))
    ptype = blank_to_null("plant_type")
    tech = F.coalesce(blank_to_null("plant_tech"), ptype)
    pollutant = blank_to_null("pollutant")
    labelled = numbered.select(
        "row_no",
        normalise_level("level").alias("level"),
        clean_text("level_name").alias("level_name"),
        ptype.alias("plant_type"),
        tech.alias("plant_tech"),
        F.when(pollutant.isNotNull(), F.concat(clean_text("sheet"), F.lit("_"), pollutant))
        .otherwise(clean_text("sheet")).alias("attribute"),
        *years,
    ).withColumn(
        "type_key",
        F.when(F.col("plant_type").isNull(), F.lit(None).cast("string"))
        .when(F.col("plant_type") == F.col("plant_tech"), F.col("plant_type"))
        .otherwise(F.concat(F.col("plant_type"), F.lit("-"), F.col("plant_tech"))),
    )
    ids = ["row_no", "level", "level_name", "plant_type", "plant_tech", "type_key", "attribute"]
    return carry_forward_years(labelled, ids, years).select(
        *ids, F.col("year").cast("int"), "value"
    )


def duplicate_assumptions(long: DataFrame) -> DataFrame:
    """Keys defined more than once at one level (level names case-folded)."""
    keyed = long.withColumn("level_name", F.lower(F.col("level_name")))
    return (
        keyed.groupBy("attribute", "level", "level_name", "type_key", "year")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("value").alias("distinct_values"))
        .where(F.col("rows") > 1)
    )


def rule_table(long: DataFrame, attributes: dict[str, str], levels=LEVELS_NARROW_FIRST) -> DataFrame:
    """Pivot ``attributes`` into columns per (level, level_key, type_key,
    year), averaging repeated rows; the result is small and broadcast."""
    return (
        long.where(F.col("attribute").isin(list(attributes)) & F.col("level").isin(list(levels)))
        .withColumn("level_key", F.when(F.col("level") == "All", F.lit("*")).otherwise(text_key("level_name")))
        .groupBy("level", "level_key", "type_key", "year")
        .pivot("attribute", list(attributes))
        .avg("value")
        .withColumnsRenamed(attributes)
    )


def assign_attributes(plants: DataFrame, long: DataFrame) -> DataFrame:
    """Life, variable cost, heat rate and capacity factor per plant at its
    start year, from the narrowest level that has a value."""
    rules = rule_table(long, PLANT_ATTRIBUTES)
    levels = [
        ("Plant", text_key("name")),
        ("ModelZone", text_key("zone")),
        ("ModelMarket", text_key("market")),
        ("Country", text_key("country")),
        ("All", F.lit("*")),
    ]
    keys = [(F.col("type_key"), "type_key"), (F.col("start_year"), "year")]
    out = resolve_levels(plants, rules, levels, keys, list(PLANT_ATTRIBUTES.values()))
    return out.select("plant_id", *PLANT_ATTRIBUTES.values())


def ingest_assumptions_job(spark: SparkSession, data_dir: str, numbered: bool = True) -> DataFrame:
    return ingest_assumptions(read_table(spark, data_dir, "assumption_sheets"), numbered)


def duplicate_assumptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_assumptions(ingest_assumptions_job(spark, data_dir, False))


def assign_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridframe.plans.plants import existing_plants_job

    return assign_attributes(existing_plants_job(spark, data_dir), ingest_assumptions_job(spark, data_dir, False))


# ------------------------------------------------------------- reference SQL
# DuckDB statements of what the assumption jobs return, over views named as the
# input tables.  ``rid`` is a sheet row's position; the sheet is small and read in
# one piece, so scan order is file order.


ASSUMPTIONS_CTE = f"""
WITH src AS (SELECT *, row_number() OVER () - 1 AS rid FROM assumption_sheets),
lab AS (
  SELECT rid, replace({clean('level')}, ' ', '') AS level, {clean('level_name')} AS level_name,
         {blank_null('plant_type')} AS plant_type,
         coalesce({blank_null('plant_tech')}, {blank_null('plant_type')}) AS plant_tech,
         CASE WHEN {blank_null('pollutant')} IS NOT NULL
              THEN {clean('sheet')} || '_' || {blank_null('pollutant')} ELSE {clean('sheet')} END AS attribute,
         COLUMNS('^y[0-9]{{4}}$')
  FROM src),
wide AS (
  SELECT *, CASE WHEN plant_type IS NULL THEN NULL WHEN plant_type = plant_tech THEN plant_type
                 ELSE plant_type || '-' || plant_tech END AS type_key
  FROM lab),
filled AS (
  SELECT rid, level, level_name, plant_type, plant_tech, type_key, attribute,
         CAST(substr(name, 2) AS INT) AS year,
         last_value(value IGNORE NULLS) OVER (
           PARTITION BY rid ORDER BY CAST(substr(name, 2) AS INT)
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
  FROM wide UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^y[0-9]{{4}}$')))),
assumptions AS (SELECT * FROM filled WHERE value IS NOT NULL)
"""

INGEST_ASSUMPTIONS_SQL = ASSUMPTIONS_CTE + """
SELECT rid AS row_no, level, level_name, plant_type, plant_tech, type_key, attribute, year, value
FROM assumptions
"""

DUPLICATE_ASSUMPTIONS_SQL = ASSUMPTIONS_CTE + """
SELECT attribute, level, lower(level_name) AS level_name, type_key, year,
       count(*) AS rows, count(DISTINCT value) AS distinct_values
FROM assumptions GROUP BY attribute, level, lower(level_name), type_key, year
HAVING count(*) > 1
"""


def resolve_sql(rows: str, attributes: dict[str, str], levels: list[tuple[str, str]], match: str) -> str:
    """SQL resolving ``attributes`` for each row of the CTE ``rows`` (keyed by
    ``rid``): the narrowest of ``levels`` (level, expression on ``r`` giving
    its name) with a value, the mean where a level holds several rows.
    ``match`` adds the rule keys (type_key, year) to the join."""
    ranks = " ".join(f"WHEN '{lv}' THEN {i}" for i, (lv, _) in enumerate(levels))
    conds = " OR ".join(
        f"(g.level = '{lv}' AND g.lk = {key(expr)})" if expr else f"g.level = '{lv}'"
        for lv, expr in levels)
    names = ", ".join(f"'{a}'" for a in attributes)
    return f""",
rules AS (
  SELECT level, CASE WHEN level = 'All' THEN '*' ELSE {key('level_name')} END AS lk,
         type_key, year, attribute, avg(value) AS v
  FROM assumptions WHERE attribute IN ({names})
  GROUP BY level, CASE WHEN level = 'All' THEN '*' ELSE {key('level_name')} END, type_key, year, attribute),
cand AS (
  SELECT r.rid, g.attribute, g.v, CASE g.level {ranks} END AS rnk
  FROM {rows} r JOIN rules g ON {match} AND ({conds})),
best AS (SELECT rid, attribute, arg_min(v, rnk) AS v FROM cand GROUP BY rid, attribute)
"""
