"""Plant fleet: existing plants, vintage cohorts, storage and capacity outlook.

Vintage aggregation turns units into cohort resources with a yearly capacity
series.  Units that share a group, cohort block, start and end are summed
before their active years are generated, so the row explosion is bounded by
distinct lifetimes per group rather than by the number of units; the group
sums then combine map-side before the shuffle, which keeps a hot zone from
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.functions.text import blank_to_null, clean_text, text_key
from gridframe.operators.joins import bounded_broadcast, resolve_levels
from gridframe.sources.tables import read_table
from gridframe.plans.assumptions import ASSUMPTIONS_CTE, resolve_sql
from gridframe.plans.sqltext import clean, key

# Status values (compared trimmed and case-folded) left out of the existing fleet.
EXCLUDED_STATUS = ["frozen", "temp shut down", "cancelled"]
# Technologies whose type key is ``<type>-<technology>``.
TECH_KEYED = ["CC", "CHP_Gas", "STCoal", "CHP_Coal"]
# Plant types that keep zero-capacity cohort years (storage).
STORAGE_TYPES = ["BA", "BA_PV", "BA_OW", "BA_WT", "Hydro_PS"]
FIRST_MODEL_YEAR = 2000

GROUP = ["type_key", "plant_tech", "fuel", "zone", "market", "zone_id", "plant_type"]


def type_key(plant_type: F.Column, plant_tech: F.Column) -> F.Column:
    """The plant type, followed by the technology where that matters."""
    return F.when(plant_tech.isin(TECH_KEYED), F.concat(plant_type, F.lit("-"), plant_tech)).otherwise(plant_type)


def existing_plants(register: DataFrame, zones: DataFrame) -> DataFrame:
    """Operating-fleet rows in model layout, zones mapped to the zone table."""
    status = text_key("status")
    kept = register.where(status.isNotNull() & ~status.isin(EXCLUDED_STATUS))
    z = bounded_broadcast(zones.select(
        F.col("zone").alias("_zone"), "zone_id", text_key("zone").alias("_zkey")))
    joined = kept.join(z, text_key("zone") == F.col("_zkey"))
    ptype = blank_to_null("plant_type")
    tech = F.coalesce(blank_to_null("plant_tech"), ptype)
    start = F.year("start_date")
    return joined.select(
        "plant_id", "name",
        type_key(ptype, tech).alias("type_key"),
        ptype.alias("plant_type"), tech.alias("plant_tech"),
        "fuel", "second_fuel", F.col("_zone").alias("zone"), "zone_id", "market", "country",
        F.when(start.isNotNull(), F.greatest(start, F.lit(FIRST_MODEL_YEAR))).cast("int").alias("start_year"),
        F.year("end_date").cast("int").alias("end_year"),
        "available_mw", "heat_rate",
        F.year("start_date").cast("int").alias("_start_raw"), "start_date", "end_date",
    )


def _cohort_years(plants: DataFrame, first: int, last: int, step: int) -> DataFrame:
    """Capacity per cohort block, group and active year, with block bounds.

    Units sharing group, block and lifetime are summed first, combining
    map-side, so a hot zone is reduced before it moves.  The distinct
    lifetimes are then hash-partitioned on (group, block) once: the bounds
    window, the year explosion and the yearly sum all run in that
    partitioning without another shuffle or a second scan."""
    p = plants.where(F.col("_start_raw").isNotNull() & F.col("end_year").isNotNull())
    s = F.col("_start_raw")
    block = F.when(s <= first, F.lit(0)).otherwise(F.ceil((s - first) / F.lit(step)).cast("int"))
    p = p.where(s <= last).withColumn("block", block)
    lifetimes = p.groupBy(*GROUP, "block", "_start_raw", "end_year").agg(
        F.sum(F.coalesce(F.col("available_mw"), F.lit(0.0))).alias("mw")
    ).repartition(*GROUP, "block")
    w = Window.partitionBy(*GROUP, "block")
    bounded = lifetimes.withColumns({"c_start": F.min("_start_raw").over(w), "c_end": F.max("end_year").over(w)})
    years = bounded.where(F.col("_start_raw") <= F.col("end_year")).select(
        *GROUP, "block", "c_start", "c_end", "mw",
        F.explode(F.sequence(F.col("_start_raw"), F.col("end_year"))).alias("year"),
    )
    return years.groupBy(*GROUP, "block", "c_start", "c_end", "year").agg(F.sum("mw").alias("capacity_mw"))


def aggregate_vintages_with_type(
    plants: DataFrame, first: int = 2020, last: int = 2060, step: int = 1, prefix: str = "Existing"
) -> DataFrame:
    """Cohort rows (name, year) with the plant type kept for later rules."""
    c = _cohort_years(plants, first, last, step)
    c = c.where((F.col("year") >= FIRST_MODEL_YEAR) & (F.col("year") <= last))
    c = c.where((F.col("capacity_mw") != 0) | F.col("plant_type").isin(STORAGE_TYPES))
    start = F.greatest(F.col("c_start"), F.lit(FIRST_MODEL_YEAR))
    c = c.withColumn("start_year", start.cast("int")).withColumn(
        "name",
        F.concat_ws("_", F.lit(prefix), F.col("zone"), F.col("fuel"), F.col("type_key"),
                    F.col("start_year").cast("string")),
    )
    # A name shared by several groups keeps the greatest end and the per-year
    # maximum.  One shuffle by name serves both the per-year grouping and the
    # per-name end; a name holds at most one row per group and year.
    per_year = c.repartition("name").groupBy("name", "year").agg(
        F.min("zone").alias("zone"), F.min("fuel").alias("fuel"), F.min("type_key").alias("type_key"),
        F.min("plant_type").alias("plant_type"), F.min("start_year").alias("start_year"),
        F.max("capacity_mw").alias("capacity_mw"), F.max("c_end").alias("_end"),
    )
    return per_year.withColumn("end_year", F.max("_end").over(Window.partitionBy("name")).cast("int")).select(
        "name", "zone", "fuel", "type_key", "plant_type", "start_year", "end_year",
        F.col("year").cast("int"), "capacity_mw",
    )


def aggregate_vintages(plants: DataFrame, first: int = 2020, last: int = 2060, step: int = 1) -> DataFrame:
    return aggregate_vintages_with_type(plants, first, last, step).drop("plant_type")


def is_storage_cohort(type_key: F.Column) -> F.Column:
    """Cohorts that store energy: batteries (type key starting BA) and pumped hydro."""
    return type_key.startswith("BA") | (type_key == "Hydro_PS")


def storage_hours(type_key: F.Column) -> F.Column:
    """Hours of storage per MW: 24 for pumped hydro, 4 for batteries."""
    return F.when(type_key == "Hydro_PS", F.lit(24.0)).otherwise(F.lit(4.0))


def cohort_storage(cohorts: DataFrame) -> DataFrame:
    """Stored energy: capacity x 4 hours, x 24 for pumped hydro."""
    storage = cohorts.where(is_storage_cohort(F.col("type_key")))
    return storage.select(
        "name", "year", (F.col("capacity_mw") * storage_hours(F.col("type_key"))).alias("storage_mwh"),
        F.concat(F.lit("yr_StorageMax_"), F.col("name")).alias("series"),
    )


def negative_capacity(cohorts: DataFrame) -> DataFrame:
    return cohorts.where(F.col("capacity_mw") < 0).select("name", "year", "capacity_mw")


def fuel_class(plant_type: F.Column, fuel: F.Column) -> F.Column:
    """The fuel, except distributed solar and the wind types, which have classes of their own."""
    return (
        F.when(plant_type == "PV_D", F.lit("Sun_Dist"))
        .when(plant_type.isin("Wind_Onshore", "WT_BA"), F.lit("Wind_Onshore"))
        .when(plant_type.isin("Wind_Offshore", "OW_BA"), F.lit("Wind_Offshore"))
        .otherwise(fuel)
    )


def resource_groups(cohorts_with_type: DataFrame) -> DataFrame:
    """Distinct groups ``<fuel class>_<zone>`` with report flag 0."""
    d = cohorts_with_type.select("zone", "fuel", "plant_type").distinct()
    d = d.withColumn("fuel_class", fuel_class(F.col("plant_type"), F.col("fuel")))
    d = d.withColumn("group_name", F.concat(F.col("fuel_class"), F.lit("_"), F.col("zone")))
    return d.groupBy("group_name").agg(
        F.min("fuel_class").alias("fuel_class"), F.min("zone").alias("zone")
    ).withColumn("report", F.lit(0))


def storage_duration_series(cohorts: DataFrame, zones: DataFrame, long: DataFrame) -> DataFrame:
    """Battery energy per year from the country's (else the global) duration."""
    from gridframe.plans.assumptions import rule_table

    batteries = cohorts.where(F.col("type_key").startswith("BA"))
    z = bounded_broadcast(zones.select("zone", "country"))
    batteries = batteries.join(z, "zone", "left")
    rules = rule_table(long, {"StorageDuration": "duration_h"}, ["Country", "All"])
    levels = [("Country", text_key("country")), ("All", F.lit("*"))]
    keys = [(F.col("type_key"), "type_key"), (F.col("year"), "year")]
    out = resolve_levels(batteries, rules, levels, keys, ["duration_h"])
    return out.where(F.col("duration_h").isNotNull()).select(
        "name", "year", "duration_h",
        (F.col("capacity_mw") * F.col("duration_h")).alias("storage_mwh"),
        F.concat(F.lit("yr_StorageMax_"), F.col("name")).alias("series"),
    )


def capacity_outlook(register: DataFrame) -> DataFrame:
    """Capacity alive on 1 January per zone, year and plant type."""
    p = register.where(
        F.coalesce(text_key("status") != "cancelled", F.lit(True))
        & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    )
    sy = F.year("start_date")
    first = F.when(F.col("start_date") == F.make_date(sy, F.lit(1), F.lit(1)), sy).otherwise(sy + 1)
    p = p.select(
        clean_text("zone").alias("zone"), "plant_type",
        first.alias("first_y"), F.year("end_date").alias("last_y"),
        F.coalesce(F.col("available_mw"), F.lit(0.0)).alias("mw"),
    ).where(F.col("first_y") <= F.col("last_y"))
    spans = p.groupBy("zone", "plant_type", "first_y", "last_y").agg(
        F.sum("mw").alias("mw"), F.count(F.lit(1)).alias("n")
    )
    years = spans.select(
        "zone", "plant_type", "mw", "n",
        F.explode(F.sequence(F.col("first_y"), F.col("last_y"))).alias("year"),
    )
    return years.groupBy("zone", F.col("year").cast("int").alias("year"), "plant_type").agg(
        F.sum("mw").alias("capacity_mw"), F.sum("n").alias("plants")
    )


# ------------------------------------------------------------------ job wrappers


def existing_plants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return existing_plants(read_table(spark, data_dir, "plant_register"), read_table(spark, data_dir, "grid_zones"))


def _cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_vintages_with_type(existing_plants_job(spark, data_dir))


def aggregate_vintages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohorts(spark, data_dir).drop("plant_type")


def cohort_storage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_storage(_cohorts(spark, data_dir))


def negative_capacity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_capacity(_cohorts(spark, data_dir))


def resource_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resource_groups(_cohorts(spark, data_dir))


def storage_duration_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridframe.plans.assumptions import ingest_assumptions_job

    return storage_duration_series(
        _cohorts(spark, data_dir), read_table(spark, data_dir, "grid_zones"),
        ingest_assumptions_job(spark, data_dir, False),
    )


def capacity_outlook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity_outlook(read_table(spark, data_dir, "plant_register"))


EXISTING_COLUMNS = [
    "plant_id", "name", "type_key", "plant_type", "plant_tech", "fuel", "second_fuel", "zone",
    "zone_id", "market", "country", "start_year", "end_year", "available_mw", "heat_rate",
]


def existing_plants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing fleet in its published columns."""
    return existing_plants_job(spark, data_dir).select(*EXISTING_COLUMNS)


# ------------------------------------------------------------- reference SQL
# DuckDB statements of what the plant jobs return, over views named as the
# input tables.


_EXISTING = f"""
existing AS (
  SELECT p.plant_id, p.name,
         CASE WHEN coalesce(p.plant_tech, p.plant_type) IN ('CC', 'CHP_Gas', 'STCoal', 'CHP_Coal')
              THEN p.plant_type || '-' || coalesce(p.plant_tech, p.plant_type) ELSE p.plant_type END AS type_key,
         p.plant_type, coalesce(p.plant_tech, p.plant_type) AS plant_tech, p.fuel, p.second_fuel,
         z.zone, z.zone_id, p.market, p.country,
         CASE WHEN p.start_date IS NOT NULL THEN greatest(year(p.start_date), 2000) END::INT AS start_year,
         year(p.end_date)::INT AS end_year, p.available_mw, p.heat_rate,
         year(p.start_date)::INT AS raw_start
  FROM plant_register p JOIN grid_zones z ON {key('p.zone')} = {key('z.zone')}
  WHERE p.status IS NOT NULL AND {key('p.status')} NOT IN ('frozen', 'temp shut down', 'cancelled'))
"""

EXISTING_PLANTS_SQL = "WITH" + _EXISTING + """
SELECT plant_id, name, type_key, plant_type, plant_tech, fuel, second_fuel, zone, zone_id, market,
       country, start_year, end_year, available_mw, heat_rate FROM existing
"""

_COHORTS = """,
units AS (
  SELECT *, CASE WHEN raw_start <= 2020 THEN 0 ELSE ceil((raw_start - 2020) / 1)::INT END AS block
  FROM existing WHERE raw_start IS NOT NULL AND end_year IS NOT NULL AND raw_start <= 2060),
bounded AS (
  SELECT *, min(raw_start) OVER g AS c_start, max(end_year) OVER g AS c_end FROM units
  WINDOW g AS (PARTITION BY type_key, plant_tech, fuel, zone, market, zone_id, plant_type, block)),
cap AS (
  SELECT type_key, plant_tech, fuel, zone, market, zone_id, plant_type, block, c_start, c_end,
         y AS year, sum(coalesce(available_mw, 0)) AS capacity_mw
  FROM bounded, generate_series(raw_start, end_year) t(y)
  GROUP BY type_key, plant_tech, fuel, zone, market, zone_id, plant_type, block, c_start, c_end, y),
kept AS (
  SELECT *, greatest(c_start, 2000)::INT AS start_year,
         'Existing_' || zone || '_' || fuel || '_' || type_key || '_' || greatest(c_start, 2000) AS name
  FROM cap
  WHERE year BETWEEN 2000 AND 2060
    AND (capacity_mw <> 0 OR plant_type IN ('BA', 'BA_PV', 'BA_OW', 'BA_WT', 'Hydro_PS'))),
ends AS (SELECT name, max(c_end)::INT AS end_year FROM kept GROUP BY name),
cohorts AS (
  SELECT k.name, k.zone, k.fuel, k.type_key, k.start_year, e.end_year, k.year::INT AS year,
         max(k.capacity_mw) AS capacity_mw
  FROM kept k JOIN ends e USING (name)
  GROUP BY k.name, k.zone, k.fuel, k.type_key, k.start_year, e.end_year, k.year),
typed AS (SELECT DISTINCT name, zone, fuel, type_key, plant_type FROM kept)
"""

AGGREGATE_VINTAGES_SQL = "WITH" + _EXISTING + _COHORTS + "SELECT * FROM cohorts"

COHORT_STORAGE_SQL = "WITH" + _EXISTING + _COHORTS + """
SELECT name, year, capacity_mw * CASE WHEN type_key = 'Hydro_PS' THEN 24 ELSE 4 END AS storage_mwh,
       'yr_StorageMax_' || name AS series
FROM cohorts WHERE type_key LIKE 'BA%' OR type_key = 'Hydro_PS'
"""

NEGATIVE_CAPACITY_SQL = "WITH" + _EXISTING + _COHORTS + """
SELECT name, year, capacity_mw FROM cohorts WHERE capacity_mw < 0
"""

RESOURCE_GROUPS_SQL = "WITH" + _EXISTING + _COHORTS + """,
classed AS (
  SELECT zone, CASE WHEN plant_type = 'PV_D' THEN 'Sun_Dist'
                    WHEN plant_type IN ('Wind_Onshore', 'WT_BA') THEN 'Wind_Onshore'
                    WHEN plant_type IN ('Wind_Offshore', 'OW_BA') THEN 'Wind_Offshore'
                    ELSE fuel END AS fuel_class
  FROM typed)
SELECT fuel_class || '_' || zone AS group_name, min(fuel_class) AS fuel_class, min(zone) AS zone, 0 AS report
FROM classed GROUP BY fuel_class || '_' || zone
"""

STORAGE_DURATION_SERIES_SQL = ASSUMPTIONS_CTE + "," + _EXISTING + _COHORTS + """,
batteries AS (
  SELECT row_number() OVER () AS rid, c.*, z.country
  FROM cohorts c LEFT JOIN grid_zones z ON z.zone = c.zone WHERE c.type_key LIKE 'BA%')
""" + resolve_sql(
    "batteries", {"StorageDuration": "duration_h"}, [("Country", "r.country"), ("All", "")],
    "g.type_key = r.type_key AND g.year = r.year",
) + """
SELECT b.name, b.year, s.v AS duration_h, b.capacity_mw * s.v AS storage_mwh,
       'yr_StorageMax_' || b.name AS series
FROM batteries b JOIN best s USING (rid)
"""

ASSIGN_ATTRIBUTES_SQL = ASSUMPTIONS_CTE + "," + _EXISTING + """,
plants AS (SELECT plant_id AS rid, * FROM existing)
""" + resolve_sql(
    "plants", {"PlantLife": "life", "VOM": "vom", "HeatRate": "heat_rate_assumed",
               "CapacityFactor": "capacity_factor"},
    [("Plant", "r.name"), ("ModelZone", "r.zone"), ("ModelMarket", "r.market"),
     ("Country", "r.country"), ("All", "")],
    "g.type_key = r.type_key AND g.year = r.start_year",
) + """
SELECT p.plant_id,
       max(b.v) FILTER (WHERE b.attribute = 'PlantLife') AS life,
       max(b.v) FILTER (WHERE b.attribute = 'VOM') AS vom,
       max(b.v) FILTER (WHERE b.attribute = 'HeatRate') AS heat_rate_assumed,
       max(b.v) FILTER (WHERE b.attribute = 'CapacityFactor') AS capacity_factor
FROM plants p LEFT JOIN best b USING (rid) GROUP BY p.plant_id
"""

CAPACITY_OUTLOOK_SQL = f"""
WITH p AS (
  SELECT {clean('zone')} AS zone, plant_type, start_date, end_date, coalesce(available_mw, 0) AS mw
  FROM plant_register
  WHERE (status IS NULL OR {key('status')} <> 'cancelled')
    AND start_date IS NOT NULL AND end_date IS NOT NULL)
SELECT zone, y::INT AS year, plant_type, sum(mw) AS capacity_mw, count(*) AS plants
FROM p, generate_series(year(start_date), year(end_date)) t(y)
WHERE start_date <= make_date(y, 1, 1) AND make_date(y, 1, 1) <= end_date
GROUP BY zone, y, plant_type
"""
