"""Model resources from vintage cohorts: fuel class and group, scoped fuel,
storage parameters, unique IDs, and the storage table linking hybrid
batteries to their generators.

The rules are applied in a fixed order, each as its own projection, so each
reads the previous one's result.  Fuel IDs are resolved against the fuel
table by one broadcast equi-join per scope (zone, market, country, global);
cohort rows are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.operators.joins import bounded_broadcast, derived_self_join, resolve_scoped_key
from gridframe.operators.reshape import number_rows
from gridframe.operators.rules import apply_rules
from gridframe.plans.plants import STORAGE_TYPES, aggregate_vintages_with_type, existing_plants_job, fuel_class
from gridframe.sources.tables import read_table
from gridframe.plans.fuel import _FUEL
from gridframe.plans.plants import _COHORTS, _EXISTING

# Round-trip efficiency of every storage row, and the shared row for stand-alone batteries.
STORAGE_EFFICIENCY = 0.8
STAND_ALONE = "Stand_Alone"
# Name rewrites from a hybrid battery cohort to its generator cohort, applied in order;
# the last one turns any remaining ``_BA_<x>_`` into ``_<x>_BA_``.
GENERATOR_REWRITES = [
    ("_Storage_BA_PV_", "_Sun_PV_BA_"),
    ("_Storage_BA_OW_", "_Wind_OW_BA_"),
    ("_Storage_BA_WT_", "_Wind_WT_BA_"),
]
HYBRID_TYPES = ["BA_PV", "BA_OW", "BA_WT"]

# Must-run floors by market, applied in order (a later rule overrides an earlier one):
# (country, column matched, values, zones it is limited to or None, minimum capacity in per cent).
MUST_RUN_RULES = [
    ("China", "plant_type", ["PV", "PV_D", "PV_BA", "WT_BA", "OW_BA", "Wind_Onshore", "Wind_Offshore"], None, 10.0),
    ("Indonesia", "plant_type", ["CC"], None, 40.0),
    ("Vietnam", "plant_type", ["CC"], ["South Vietnam"], 55.0),
    ("Australia", "fuel_class", ["Gas"], ["WA", "VIC"], 10.0),
    ("Australia", "fuel_class", ["Gas"], ["SA"], 20.0),
    ("Australia", "fuel_class", ["Diesel"], ["WA"], 50.0),
    ("India", "fuel_class", ["Gas"], None, 10.0),
    ("Taiwan", "fuel_class", ["FuelOil"], None, 10.0),
    ("Taiwan", "plant_type", ["PV", "PV_D", "Wind_Onshore", "Wind_Offshore"], None, 10.0),
    ("Pakistan", "fuel_class", ["FuelOil"], None, 10.0),
    ("Pakistan", "plant_type", ["PV", "PV_D", "Wind_Onshore", "Wind_Offshore"], None, 10.0),
]

RESOURCE_COLUMNS = [
    "resource_id", "name", "zone", "zone_id", "market", "country", "plant_type", "type_key", "fuel", "fuel_class",
    "group_name", "fuel_id", "second_fuel", "start_year", "end_year", "capacity_series", "recharge_capacity",
    "storage_max", "initial_contents", "storage_id", "must_run", "min_capacity",
]


def cohort_resources(cohorts: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per cohort name with its zone attributes (from the zone table)."""
    heads = cohorts.groupBy("name", "zone", "fuel", "type_key", "plant_type").agg(
        F.min("start_year").alias("start_year"), F.max("end_year").alias("end_year"))
    z = bounded_broadcast(zones.select("zone", "zone_id", "market", "country"))
    return heads.join(z, "zone", "left")


def finalize_resources(resources: DataFrame, fuels: DataFrame) -> DataFrame:
    """Fuel class and group, scoped fuel ID, storage parameters and a unique
    ``<row number>_<name>`` ID (row numbers follow the name order)."""
    r = resources.withColumn("fuel_class", fuel_class(F.col("plant_type"), F.col("fuel")))
    r = r.withColumn("group_name", F.concat(F.col("fuel_class"), F.lit("_"), F.col("zone")))
    r = resolve_scoped_key(r, fuels.select(F.col("fuel_id").alias("id")), "fuel", ["zone", "market", "country"],
                           out="fuel_id")
    ptype = F.col("plant_type")
    storage = ptype.isin(STORAGE_TYPES)
    r = apply_rules(r.withColumn("second_fuel", F.lit(None).cast("string")), [
        (F.col("fuel").contains("Gas"), {"second_fuel": F.lit("LNG")}),
        (F.col("fuel").contains("Storage"), {"fuel_id": F.lit("Storage")}),
        (F.col("fuel").contains("DSM"), {"fuel_id": F.lit("DSM")}),
        (ptype == "Hydro_PS", {"fuel_id": F.lit("PumpedStorage")}),
        (ptype == "PV_D", {"fuel_id": F.lit("Sun_Dist")}),
    ])
    cap = F.concat(F.lit("yr_Capacity_"), F.col("name"))
    r = r.withColumns({
        "capacity_series": cap,
        "recharge_capacity": F.when(storage, cap),
        "storage_max": F.when(storage, F.concat(F.lit("yr_StorageMax_"), F.col("name"))),
        "initial_contents": F.when(storage, F.lit(0.5)),
        "storage_id": F.when(ptype == "BA", F.lit(STAND_ALONE)).when(ptype == "Hydro_PS", F.lit(None))
        .when(storage, F.col("name")),
    })
    r = market_rules(r)
    numbered = number_rows(r, ["name"], "_n")
    return numbered.withColumn(
        "resource_id", F.concat((F.col("_n") + 1).cast("string"), F.lit("_"), F.col("name"))
    ).select(*RESOURCE_COLUMNS)


def market_rules(resources: DataFrame, rules=MUST_RUN_RULES) -> DataFrame:
    """Must-run flag (0/1) and minimum capacity from the ordered market rules;
    resources no rule matches run freely (0, null)."""
    r = resources.withColumns({"must_run": F.lit(0), "min_capacity": F.lit(None).cast("double")})
    ordered = []
    for country, column, values, zones, floor in rules:
        cond = (F.col("country") == country) & F.col(column).isin(values)
        if zones:
            cond = cond & F.col("zone").isin(zones)
        ordered.append((cond, {"must_run": F.lit(1), "min_capacity": F.lit(floor)}))
    return apply_rules(r, ordered)


def generator_name(name: F.Column) -> F.Column:
    out = name
    for old, new in GENERATOR_REWRITES:
        out = F.replace(out, F.lit(old), F.lit(new))
    return F.regexp_replace(out, "_BA_([^_]+)_", "_$1_BA_")


def storage_table(resources: DataFrame) -> DataFrame:
    """Each hybrid battery with its generator cohort (null if that cohort does
    not exist) and efficiency, plus one shared stand-alone row."""
    linked = derived_self_join(resources.select("name", "plant_type"), "name", generator_name, ["name"],
                               prefix="generator_")
    hybrids = linked.where(F.col("plant_type").isin(HYBRID_TYPES)).select(
        F.col("name").alias("storage_id"), F.col("generator_name").alias("generator"),
        F.lit(STORAGE_EFFICIENCY).alias("efficiency"))
    spark = resources.sparkSession
    stand = spark.createDataFrame([(STAND_ALONE, None, STORAGE_EFFICIENCY)],
                                  "storage_id string, generator string, efficiency double")
    return hybrids.unionByName(stand)


def _resources(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridframe.plans.fuel import fuel_prices_job

    zones = read_table(spark, data_dir, "grid_zones")
    cohorts = aggregate_vintages_with_type(existing_plants_job(spark, data_dir))
    return finalize_resources(cohort_resources(cohorts, zones), fuel_prices_job(spark, data_dir))


def resource_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resources(spark, data_dir)


def storage_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage_table(_resources(spark, data_dir))


# ------------------------------------------------------------- reference SQL
# DuckDB statements of the resource and storage tables (fuels scoped for China),
# over views named as the input tables.  Rules that override earlier ones come
# first in each CASE.

def _must_run_case(column: str) -> str:
    whens = []
    for country, col, values, zones, floor in reversed(MUST_RUN_RULES):
        cond = f"country = '{country}' AND {col} IN ({', '.join(repr(v) for v in values)})"
        if zones:
            cond += f" AND zone IN ({', '.join(repr(z) for z in zones)})"
        whens.append(f"WHEN {cond} THEN {floor if column == 'min_capacity' else 1}")
    default = "NULL" if column == "min_capacity" else "0"
    return f"CASE {' '.join(whens)} ELSE {default} END"


_RESOURCES = _FUEL + "," + _EXISTING + _COHORTS + f""",
heads AS (
  SELECT c.name, min(c.zone) AS zone, min(c.fuel) AS fuel, min(c.type_key) AS type_key,
         min(t.plant_type) AS plant_type, min(c.start_year) AS start_year, max(c.end_year) AS end_year
  FROM cohorts c JOIN (SELECT name, min(plant_type) AS plant_type FROM typed GROUP BY name) t USING (name)
  GROUP BY c.name),
ids AS (SELECT DISTINCT fuel_id FROM prices),
res0 AS (
  SELECT h.*, z.zone_id, z.market, z.country,
         CASE WHEN h.plant_type = 'PV_D' THEN 'Sun_Dist'
              WHEN h.plant_type IN ('Wind_Onshore', 'WT_BA') THEN 'Wind_Onshore'
              WHEN h.plant_type IN ('Wind_Offshore', 'OW_BA') THEN 'Wind_Offshore'
              ELSE h.fuel END AS fuel_class,
         CASE WHEN h.zone || '_' || h.fuel IN (SELECT fuel_id FROM ids) THEN h.zone || '_' || h.fuel
              WHEN z.market || '_' || h.fuel IN (SELECT fuel_id FROM ids) THEN z.market || '_' || h.fuel
              WHEN z.country || '_' || h.fuel IN (SELECT fuel_id FROM ids) THEN z.country || '_' || h.fuel
              ELSE h.fuel END AS scoped_fuel
  FROM heads h LEFT JOIN grid_zones z ON z.zone = h.zone),
res AS (
  SELECT row_number() OVER (ORDER BY name) || '_' || name AS resource_id, name, zone, zone_id, market, country,
         plant_type, type_key, fuel, fuel_class, fuel_class || '_' || zone AS group_name,
         CASE WHEN plant_type = 'PV_D' THEN 'Sun_Dist' WHEN plant_type = 'Hydro_PS' THEN 'PumpedStorage'
              WHEN fuel LIKE '%DSM%' THEN 'DSM' WHEN fuel LIKE '%Storage%' THEN 'Storage'
              ELSE scoped_fuel END AS fuel_id,
         CASE WHEN fuel LIKE '%Gas%' THEN 'LNG' END AS second_fuel,
         start_year, end_year, 'yr_Capacity_' || name AS capacity_series,
         CASE WHEN plant_type IN ('BA', 'BA_PV', 'BA_OW', 'BA_WT', 'Hydro_PS') THEN 'yr_Capacity_' || name END
           AS recharge_capacity,
         CASE WHEN plant_type IN ('BA', 'BA_PV', 'BA_OW', 'BA_WT', 'Hydro_PS') THEN 'yr_StorageMax_' || name END
           AS storage_max,
         CASE WHEN plant_type IN ('BA', 'BA_PV', 'BA_OW', 'BA_WT', 'Hydro_PS') THEN 0.5 END AS initial_contents,
         CASE WHEN plant_type = 'BA' THEN 'Stand_Alone' WHEN plant_type = 'Hydro_PS' THEN NULL
              WHEN plant_type IN ('BA_PV', 'BA_OW', 'BA_WT') THEN name END AS storage_id,
         {_must_run_case('must_run')} AS must_run,
         {_must_run_case('min_capacity')} AS min_capacity
  FROM res0)
"""

RESOURCE_TABLE_SQL = _RESOURCES + "SELECT * FROM res"

STORAGE_TABLE_SQL = _RESOURCES + r""",
gen AS (
  SELECT name, plant_type,
         regexp_replace(replace(replace(replace(name, '_Storage_BA_PV_', '_Sun_PV_BA_'),
                                        '_Storage_BA_OW_', '_Wind_OW_BA_'), '_Storage_BA_WT_', '_Wind_WT_BA_'),
                        '_BA_([^_]+)_', '_\1_BA_', 'g') AS g
  FROM res)
SELECT gen.name AS storage_id, r.name AS generator, 0.8 AS efficiency
FROM gen LEFT JOIN (SELECT DISTINCT name FROM res) r ON r.name = gen.g
WHERE gen.plant_type IN ('BA_PV', 'BA_OW', 'BA_WT')
UNION ALL SELECT 'Stand_Alone', NULL, 0.8
"""
