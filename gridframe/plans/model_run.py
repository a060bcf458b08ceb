"""The whole model-input run: check the sources, build every table, publish them together."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe import session
from gridframe.plans import fuel, hydro, load, model_resources, new_builds, plants, profiles, topology, transmission
from gridframe.plans.checks import check_inputs, require_inputs
from gridframe.sources.tables import read_raw, read_table
from gridframe.sources.versions import TableStore

SOURCES = ["grid_zones", "assumption_sheets", "fuel_sheet", "line_register", "wheeling_tariffs", "renewable_shapes",
           "plant_register", "load_readings", "newbuild_sheet", "hydro_sheets", "market_rules"]
TABLES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "demand_hourly_shape": load.demand_hourly_shape_job,
    "demand_monthly_peak": load.demand_monthly_peak_job,
    "demand_monthly": load.demand_monthly_job,
    "transmission_links": transmission.transmission_links_job,
    "hydro_monthly": hydro.hydro_monthly_job,
    "weekly_series": profiles.weekly_series_job,
    "monthly_pointers": profiles.monthly_pointers_job,
    "aggregate_vintages": plants.aggregate_vintages_job,
    "cohort_storage": plants.cohort_storage_job,
    "resource_groups": plants.resource_groups_job,
    "finalize_new_builds": new_builds.new_builds,
    "resource_attributes": model_resources.resource_attributes_job,
    "resource_fuels": model_resources.resource_fuels_job,
    "hydro_links": hydro.hydro_links_job,
    "apply_market_rules": model_resources.apply_market_rules_job,
}
#: Tables made for one country at a time.
BY_COUNTRY: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "topology": topology.topology_job,
    "fuel_prices": fuel.fuel_prices_job,
    "fuel_constraints": fuel.fuel_constraints_job,
}


def model_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every model table by name; those made by country hold the distinct rows of all countries."""
    countries = [r.country for r in read_table(spark, data_dir, "grid_zones").select("country").distinct().orderBy("country").collect()]
    tables = {name: job(spark, data_dir) for name, job in TABLES.items()}
    for name, job in BY_COUNTRY.items():
        tables[name] = reduce(DataFrame.unionByName, [job(spark, data_dir, c) for c in countries]).distinct()
    return tables


def unresolved(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, reference) of the distinct references that lead nowhere."""
    pointers = tables["monthly_pointers"].select(F.explode(F.array(*(f"m{m}" for m in range(1, 13)))).alias("reference"))
    series = tables["weekly_series"].select(F.concat(F.lit("wk_"), "series_id").alias("reference")).distinct()
    priced = tables["fuel_prices"].select(F.col("fuel_id").alias("reference")).distinct()
    fuels = {"resource_fuels": F.array("fuel", "second_fuel"), "apply_market_rules": F.array("fuel")}
    found = {
        "monthly_pointers": pointers.join(series, "reference", "left_anti"),
        "hydro_links": tables["hydro_links"].where("not has_vector").select(F.col("hydro_vector").alias("reference")),
    } | {name: tables[name].select(F.explode(ids).alias("reference")).join(priced, "reference", "left_anti") for name, ids in fuels.items()}
    return reduce(DataFrame.unionByName, [
        df.where("reference is not null").distinct().select(F.lit(name).alias("table_name"), "reference") for name, df in found.items()])


def model_input_run(store: TableStore, sources: dict[str, DataFrame], build: Callable[[], dict[str, DataFrame]], label: str) -> DataFrame:
    """(table_name, row_count, unresolved) of the tables published.

    A source that is empty or lacks columns stops the run before anything is built.  Readers get the new
    tables together or keep the earlier ones.  Each table is replaced as a whole, so series that no producer
    makes any more are gone, and a table of unchanged content isn't written again.  ``unresolved_references``,
    published after the tables, lists what leads nowhere."""
    spark = store.spark
    require_inputs(check_inputs(spark, sources))
    tables = build()
    records = store.publish(tables, label)
    missing = unresolved({name: spark.read.parquet(records[name]["folder"]) for name in tables})
    store.publish({"unresolved_references": missing}, label)
    counts = store.read("unresolved_references").groupBy("table_name").agg(F.count("*").alias("unresolved"))
    published = spark.createDataFrame([(name, records[name]["row_count"]) for name in tables], "table_name string, row_count long")
    return published.join(counts, "table_name", "left").select("table_name", "row_count", F.coalesce("unresolved", F.lit(0)).cast("long").alias("unresolved"))


def model_input_run_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    store = TableStore(spark, store_dir or session.run_dir(spark, "model_input_run"))
    sources = {name: read_raw(spark, data_dir, name) for name in SOURCES}
    return model_input_run(store, sources, lambda: model_tables(spark, data_dir), session.run_time().isoformat())
