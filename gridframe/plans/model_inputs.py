"""All model input tables of one country from the source tables, and the
shared yearly series table that many of them point into.

``model_inputs`` returns lazy DataFrames by table name; nothing runs until a
table is written or read.  ``annual_series`` is the one table several
producers feed (links, cohorts, storage, cost and emission assumptions, fuel
prices and limits); it is built as one union, so it is written in one job,
and each row carries its producer so that ``prune_stale_ids`` can drop the
series a producer no longer makes without touching the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.plans import (
    assumptions, emissions, fuel, load, plants, profiles, resources, topology, transmission,
)
from gridframe.sources.tables import read_table

def annual_series(links: DataFrame, cohorts: DataFrame, assumption_rows: DataFrame,
                  prices: DataFrame, limits: DataFrame) -> DataFrame:
    """One row per series and year: (series_id, producer, year, value).

    Each producer's rows come from one projection of its table (``inline``
    of its series), so a table feeding two series is read once: a cohort
    gives its capacity series and, for storage types, its storage series."""
    def rows(*items):
        return F.inline(F.array(*[F.struct(i.alias("series_id"), v.cast("double").alias("value"))
                                  for i, v in items]))

    link_rows = links.select(F.lit("links").alias("producer"), "year", rows(
        (F.col("capacity_series"), F.col("capacity_mw")), (F.col("wheeling_series"), F.col("wheeling"))))
    storage = plants.is_storage_cohort(F.col("type_key"))
    cohort_rows = cohorts.select("year", "type_key", rows(
        (F.concat(F.lit("Capacity_"), F.col("name")), F.col("capacity_mw")),
        (F.when(storage, F.concat(F.lit("StorageMax_"), F.col("name"))),
         F.col("capacity_mw") * plants.storage_hours(F.col("type_key"))),
    )).where(F.col("series_id").isNotNull()).select(
        F.when(F.col("series_id").startswith("StorageMax_"), F.lit("storage")).otherwise(F.lit("cohorts"))
        .alias("producer"), "year", "series_id", "value")
    parts = [
        link_rows,
        cohort_rows,
        assumption_rows.select(F.lit("assumptions").alias("producer"), "year", "series_id", "value"),
        prices.where(F.col("year").isNotNull()).select(
            F.lit("fuels").alias("producer"), "year", F.col("series").alias("series_id"), F.col("price").alias("value")),
        limits.select(F.lit("fuels").alias("producer"), "year", F.col("constraint_id").alias("series_id"),
                      F.col("limit").alias("value")),
    ]
    out = parts[0].select("producer", "year", "series_id", "value")
    for p in parts[1:]:
        out = out.unionByName(p.select("producer", "year", "series_id", "value"))
    return out.select("series_id", "producer", F.col("year").cast("int"), "value")


def model_inputs(spark: SparkSession, data_dir: str, country: str = "China") -> dict[str, DataFrame]:
    """Every model input table, by name, for ``country`` (lazy plans)."""
    zones = read_table(spark, data_dir, "grid_zones")
    long = assumptions.ingest_assumptions_job(spark, data_dir, False)
    hourly = load.hourly_load(read_table(spark, data_dir, "load_readings"), zones)
    monthly = load.demand_monthly_peak(hourly)
    lines = read_table(spark, data_dir, "line_register")
    tariffs = read_table(spark, data_dir, "wheeling_tariffs")
    links = transmission.transmission_links(
        transmission.corridor_rows(transmission.corridor_series(lines, tariffs), zones), zones)
    fuel_long = fuel.ingest_fuel(read_table(spark, data_dir, "fuel_sheet"))
    prices = fuel.fuel_prices(spark, fuel_long, zones, country)
    limits = fuel.fuel_constraints(fuel_long, zones, country)
    cohorts = plants.aggregate_vintages_with_type(plants.existing_plants(
        read_table(spark, data_dir, "plant_register"), zones))
    storage = plants.cohort_storage(cohorts)
    res = resources.finalize_resources(resources.cohort_resources(cohorts, zones), prices)
    plant_rows = plants.existing_plants(read_table(spark, data_dir, "plant_register"), zones)
    pointers = emissions.plant_series(plant_rows, long)
    scaled = profiles.scale_profiles(profiles.typical_week(profiles.ingest_profiles(
        read_table(spark, data_dir, "renewable_shapes"))), zones, long)
    return {
        "topology": topology.topology(zones, country),
        "demand_monthly_peak": monthly,
        "demand_monthly": load.demand_monthly(monthly),
        "demand_hourly_shape": load.demand_hourly_shape(hourly),
        "transmission_links": links,
        "weekly_series": profiles.weekly_series(scaled),
        "monthly_pointers": profiles.monthly_pointers(scaled),
        "resources": res,
        "resource_groups": plants.resource_groups(cohorts),
        "cohort_storage": storage,
        "storage": resources.storage_table(res),
        "plant_series": pointers,
        "emission_rates": emissions.emission_rates(pointers),
        "emission_prices": emissions.emission_prices(pointers),
        "fuels": prices,
        "fuel_constraints": limits,
        "fuel_links": fuel.link_fuel_constraints(prices, limits),
        "annual_series": annual_series(links, cohorts, emissions.assumption_series(long), prices, limits),
    }


def annual_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_inputs(spark, data_dir)["annual_series"]


# DuckDB statement of the shared series table: the union of each producer's
# own reference statement (each a complete statement used as a subquery).
ANNUAL_SERIES_SQL = f"""
SELECT capacity_series AS series_id, 'links' AS producer, year, capacity_mw AS value
FROM ({transmission.TRANSMISSION_LINKS_SQL}) l
UNION ALL SELECT wheeling_series, 'links', year, wheeling FROM ({transmission.TRANSMISSION_LINKS_SQL}) w
UNION ALL SELECT 'Capacity_' || name, 'cohorts', year, capacity_mw FROM ({plants.AGGREGATE_VINTAGES_SQL}) c
UNION ALL SELECT substr(series, 4), 'storage', year, storage_mwh FROM ({plants.COHORT_STORAGE_SQL}) s
UNION ALL SELECT series_id, 'assumptions', year, value FROM ({emissions.ASSUMPTION_SERIES_SQL}) a
UNION ALL SELECT series, 'fuels', year, price FROM ({fuel.FUEL_PRICES_SQL}) p WHERE year IS NOT NULL
UNION ALL SELECT constraint_id, 'fuels', year, "limit" FROM ({fuel.FUEL_CONSTRAINTS_SQL}) f
"""
