"""Scoped yearly series of fixed cost and CO2 emissions, each plant's pointer
to its series, and the emission rate and price tables.

Each assumption scope (level, level name, type key) of the attributes
FixedCost, EmissionRate_CO2 and EmissionPrice_CO2 is one yearly series named
``<attribute>_<type>`` (global) or ``<attribute>_<level name>_<type>``; the
type part is left out when the sheet row has no type.  A plant points at the
series of the narrowest scope that matches it (``yr_<series id>``); the
emission price matches on the plant's country, else the global series,
ignoring plant type.  Lookups are one broadcast join per level, as for the
plant attributes, so the plant side is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.text import text_key
from gridframe.operators.joins import resolve_levels
from gridframe.plans.assumptions import LEVELS_NARROW_FIRST
from gridframe.plans.assumptions import ASSUMPTIONS_CTE
from gridframe.plans.plants import _EXISTING
from gridframe.plans.sqltext import key

MODEL_YEARS = (2011, 2060)
# Attributes that become yearly series, with the pointer column each plant gets.
SERIES_ATTRIBUTES = {
    "FixedCost": "fixed_cost_series",
    "EmissionRate_CO2": "emission_rate_series",
    "EmissionPrice_CO2": "emission_price_series",
}
TYPED_ATTRIBUTES = ["FixedCost", "EmissionRate_CO2"]
PRICE_ATTRIBUTE = "EmissionPrice_CO2"


def _series_rows(long: DataFrame) -> DataFrame:
    """Assumption rows of the series attributes with their series ID."""
    rows = long.where(F.col("attribute").isin(list(SERIES_ATTRIBUTES)) & F.col("level").isin(LEVELS_NARROW_FIRST))
    scope = F.when(F.col("level") == "All", F.lit(None)).otherwise(F.col("level_name"))
    sid = F.concat_ws("_", F.col("attribute"), scope, F.col("type_key"))
    return rows.withColumns({
        "series_id": sid,
        "level_key": F.when(F.col("level") == "All", F.lit("*")).otherwise(text_key("level_name")),
    })


def assumption_series(long: DataFrame) -> DataFrame:
    """One row per series and model year, later years of the sheet included: the mean of the scope's values that
    year (repeated sheet rows averaged), 0 where the series has no value."""
    rows = _series_rows(long)
    vals = rows.groupBy("series_id", "year").agg(F.avg("value").alias("value"))
    heads = rows.groupBy("series_id").agg(
        F.min("attribute").alias("attribute"), F.min("level").alias("level"),
        F.min("type_key").alias("type_key"))
    last = F.greatest(F.lit(MODEL_YEARS[1]), vals.agg(F.max("year").cast("int")).scalar())
    grid = heads.select("*", F.explode(F.sequence(F.lit(MODEL_YEARS[0]), last)).alias("year"))
    out = grid.join(vals, ["series_id", "year"], "left")
    return out.select("series_id", "attribute", "level", "type_key", F.col("year").cast("int"),
                      F.coalesce(F.col("value"), F.lit(0.0)).alias("value"))


def _pointer_rules(long: DataFrame, attributes: list[str], typed: bool) -> DataFrame:
    """(level, level_key, type_key, one pointer column per attribute); the
    smallest series ID wins where one key has several spellings."""
    rows = _series_rows(long).where(F.col("attribute").isin(attributes))
    type_col = F.col("type_key") if typed else F.lit("*")
    keyed = rows.select("level", "level_key", type_col.alias("type_key"), "attribute",
                        F.concat(F.lit("yr_"), F.col("series_id")).alias("ptr")).distinct()
    return keyed.groupBy("level", "level_key", "type_key").pivot("attribute", attributes).agg(F.min("ptr")) \
        .withColumnsRenamed({a: SERIES_ATTRIBUTES[a] for a in attributes})


def plant_series(plants: DataFrame, long: DataFrame) -> DataFrame:
    """Each plant's pointers to its fixed cost, emission rate and emission
    price series (null where no scope matches)."""
    typed = _pointer_rules(long, TYPED_ATTRIBUTES, typed=True)
    levels = [
        ("Plant", text_key("name")), ("ModelZone", text_key("zone")), ("ModelMarket", text_key("market")),
        ("Country", text_key("country")), ("All", F.lit("*")),
    ]
    out = resolve_levels(plants, typed, levels, [(F.col("type_key"), "type_key")],
                         [SERIES_ATTRIBUTES[a] for a in TYPED_ATTRIBUTES])
    price = _pointer_rules(long, [PRICE_ATTRIBUTE], typed=False)
    out = resolve_levels(out, price, [("Country", text_key("country")), ("All", F.lit("*"))],
                         [(F.lit("*"), "type_key")], [SERIES_ATTRIBUTES[PRICE_ATTRIBUTE]])
    return out.select("plant_id", *SERIES_ATTRIBUTES.values())


def _emission_id(ptr: F.Column) -> F.Column:
    """``yr_<x>`` becomes ``ER_<x>``."""
    return F.concat(F.lit("ER_"), F.regexp_extract(ptr, r"^yr_(.*)$", 1))


def emission_rates(series: DataFrame) -> DataFrame:
    """Distinct CO2 emission rate rows: ID ``ER_<x>`` pointing at series ``yr_<x>``."""
    p = series.where(F.col("emission_rate_series").isNotNull()).select("emission_rate_series").distinct()
    return p.select(_emission_id(F.col("emission_rate_series")).alias("emission_id"),
                    F.lit("CO2").alias("pollutant"), F.col("emission_rate_series").alias("rate_series"))


def emission_prices(series: DataFrame) -> DataFrame:
    """Distinct CO2 price rows: ID ``ER_<x>``, price series ``yr_<x>``, limit 0."""
    p = series.where(F.col("emission_price_series").isNotNull()).select("emission_price_series").distinct()
    return p.select(_emission_id(F.col("emission_price_series")).alias("emission_id"),
                    F.lit("CO2").alias("pollutant"), F.col("emission_price_series").alias("price_series"),
                    F.lit(0.0).alias("limit"))


def _long(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridframe.plans.assumptions import ingest_assumptions_job

    return ingest_assumptions_job(spark, data_dir, False)


def assumption_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assumption_series(_long(spark, data_dir))


def plant_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridframe.plans.plants import existing_plants_job

    return plant_series(existing_plants_job(spark, data_dir), _long(spark, data_dir))


def emission_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return emission_rates(plant_series_job(spark, data_dir))


def emission_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return emission_prices(plant_series_job(spark, data_dir))


# ------------------------------------------------------------- reference SQL
# DuckDB statements of the series table and the plant pointers, over views
# named as the input tables.


_SERIES_ROWS = """,
srows AS (
  SELECT *, concat_ws('_', attribute, CASE WHEN level = 'All' THEN NULL ELSE level_name END, type_key)
              AS series_id
  FROM assumptions
  WHERE attribute IN ('FixedCost', 'EmissionRate_CO2', 'EmissionPrice_CO2')
    AND level IN ('Plant', 'ModelZone', 'ModelMarket', 'Country', 'All'))
"""

ASSUMPTION_SERIES_SQL = ASSUMPTIONS_CTE + _SERIES_ROWS + """,
vals AS (SELECT series_id, year, avg(value) AS value FROM srows GROUP BY series_id, year),
heads AS (SELECT series_id, min(attribute) AS attribute, min(level) AS level, min(type_key) AS type_key
          FROM srows GROUP BY series_id)
SELECT h.series_id, h.attribute, h.level, h.type_key, CAST(y AS INT) AS year, coalesce(v.value, 0) AS value
FROM heads h CROSS JOIN range(2011, 2061) t(y)
LEFT JOIN vals v ON v.series_id = h.series_id AND v.year = y
"""

PLANT_SERIES_SQL = ASSUMPTIONS_CTE + _SERIES_ROWS + "," + _EXISTING + f""",
rules AS (
  SELECT level, CASE WHEN level = 'All' THEN '*' ELSE {key('level_name')} END AS lk, type_key, attribute,
         min('yr_' || series_id) AS ptr
  FROM srows GROUP BY ALL),
cand AS (
  SELECT e.plant_id, r.attribute, r.ptr,
         CASE r.level WHEN 'Plant' THEN 0 WHEN 'ModelZone' THEN 1 WHEN 'ModelMarket' THEN 2
                      WHEN 'Country' THEN 3 ELSE 4 END AS rnk
  FROM existing e JOIN rules r ON r.attribute <> 'EmissionPrice_CO2' AND r.type_key = e.type_key AND (
       (r.level = 'Plant' AND r.lk = {key('e.name')}) OR (r.level = 'ModelZone' AND r.lk = {key('e.zone')})
    OR (r.level = 'ModelMarket' AND r.lk = {key('e.market')}) OR (r.level = 'Country' AND r.lk = {key('e.country')})
    OR r.level = 'All')
  UNION ALL
  SELECT e.plant_id, r.attribute, r.ptr, CASE r.level WHEN 'Country' THEN 0 ELSE 1 END
  FROM existing e JOIN (SELECT level, lk, attribute, min(ptr) AS ptr FROM rules
                        WHERE attribute = 'EmissionPrice_CO2' GROUP BY ALL) r
    ON (r.level = 'Country' AND r.lk = {key('e.country')}) OR r.level = 'All'),
best AS (SELECT plant_id, attribute, arg_min(ptr, rnk) AS ptr FROM cand GROUP BY plant_id, attribute)
SELECT e.plant_id,
       max(b.ptr) FILTER (WHERE b.attribute = 'FixedCost') AS fixed_cost_series,
       max(b.ptr) FILTER (WHERE b.attribute = 'EmissionRate_CO2') AS emission_rate_series,
       max(b.ptr) FILTER (WHERE b.attribute = 'EmissionPrice_CO2') AS emission_price_series
FROM existing e LEFT JOIN best b USING (plant_id) GROUP BY e.plant_id
"""

EMISSION_RATES_SQL = PLANT_SERIES_SQL.replace("\nSELECT e.plant_id,\n", "\n, ps AS (SELECT e.plant_id,\n", 1) + """)
SELECT DISTINCT 'ER_' || substr(emission_rate_series, 4) AS emission_id, 'CO2' AS pollutant,
       emission_rate_series AS rate_series
FROM ps WHERE emission_rate_series IS NOT NULL
"""

EMISSION_PRICES_SQL = PLANT_SERIES_SQL.replace("\nSELECT e.plant_id,\n", "\n, ps AS (SELECT e.plant_id,\n", 1) + """)
SELECT DISTINCT 'ER_' || substr(emission_price_series, 4) AS emission_id, 'CO2' AS pollutant,
       emission_price_series AS price_series, 0.0 AS "limit"
FROM ps WHERE emission_price_series IS NOT NULL
"""
