"""Can the planned system meet its peak?  Running costs in order, and zones that can supply each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe import session
from gridframe.functions.text import text_key
from gridframe.plans.assumptions import ingest_assumptions_job
from gridframe.plans.fuel import ingest_fuel_job
from gridframe.plans.load import load_targets
from gridframe.plans.model_resources import (
    EMISSION_PRICE, apply_market_rules, fuel_costs, model_resources, priced_fuels, resource_fuels, rule_hits, scope_name,
    scoped_assumptions, with_assumptions,
)
from gridframe.plans.new_builds import capacity_margin_job, forecast_peaks, new_builds
from gridframe.plans.plants import aggregate_vintages_with_type, existing_plants_job
from gridframe.plans.transmission import transmission_links_job
from gridframe.sources.tables import read_table

EMISSION_RATE = "EmissionRate_CO2"


def alive_at_peak(peaks: DataFrame, existing: DataFrame, planned: DataFrame) -> DataFrame:
    """(zone, year, peak_mw, name, capacity_mw) of every resource alive in a year with a forecast peak."""
    peaks = peaks.where("peak_mw is not null")
    now = peaks.join(existing.select("zone", "year", "name", "capacity_mw"), ["zone", "year"])
    new = peaks.join(planned.select("zone", "name", "capacity_mw", "start_year", "end_year"), "zone").where("year between start_year and end_year")
    return now.unionByName(new.drop("start_year", "end_year"))


def yearly_assumption(df: DataFrame, long: DataFrame, attribute: str, name: str, typed: bool) -> DataFrame:
    """``df`` with the year's value of an assumption as ``name``, made at the level in ``at_<attribute>``.

    Repeated values are averaged.  Unless ``typed``, it holds for every plant type."""
    keys = ["level", "level_key", "year", *(["type_key"] if typed else [])]
    values = scoped_assumptions(long).where(F.col("attribute") == attribute).groupBy(*keys).agg(F.avg("value").alias(name))
    level = F.col(f"at_{attribute}")
    placed = df.withColumns({"level": level, "level_key": F.when(level == "All", F.lit("*")).otherwise(text_key(scope_name(level)))})
    return placed.join(values, keys, "left").drop("level", "level_key")


def variable_cost(heat_rate: Column, fuel_price: Column, vom: Column, co2_rate: Column, co2_price: Column) -> Column:
    """Cost of one more MWh.  What is missing costs nothing, but a priced fuel needs a heat rate."""
    def known(c: Column) -> Column:
        return F.coalesce(c, F.lit(0.0))

    fuel = F.when(fuel_price.isNull(), F.lit(0.0)).otherwise(heat_rate * fuel_price)
    return fuel + known(vom) + known(co2_rate) * known(co2_price)


def merit_order(alive: DataFrame, resources: DataFrame, long: DataFrame, fuels: DataFrame, costs: DataFrame) -> DataFrame:
    """The resources of each zone and year from the cheapest to run to the dearest, and which the peak needs.

    ``fuels`` names each resource's fuel and ``costs`` the fuels' prices by country (see ``fuel_costs``).  Equal
    costs, to four decimals, go by name; unknown costs come last."""
    known = with_assumptions(resources.drop("fuel"), long).join(fuels.select("name", "fuel"), "name")
    rows = alive.join(known.drop("zone").withColumn("fuel_key", F.lower("fuel")), "name")
    rows = yearly_assumption(rows, long, EMISSION_RATE, "co2_rate", True)
    rows = yearly_assumption(rows, long, EMISSION_PRICE, "co2_price", False)
    rows = rows.join(costs.where("year is not null"), ["country", "fuel_key", "year"], "left")
    rows = rows.join(costs.where("year is null").select("country", "fuel_key", F.col("price").alias("any_year")), ["country", "fuel_key"], "left")
    cost = variable_cost(F.col("assumed_heat_rate"), F.coalesce("price", "any_year"), F.col("assumed_vom"), F.col("co2_rate"), F.col("co2_price"))
    order = Window.partitionBy("zone", "year").orderBy(F.round("variable_cost", 4).asc_nulls_last(), "name")
    before = F.sum("capacity_mw").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("variable_cost", cost).select(
        "zone", "year", "name", "fuel", "capacity_mw", "variable_cost", F.row_number().over(order).alias("rank"),
        F.sum("capacity_mw").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cumulative_mw"),
        (F.coalesce(before, F.lit(0.0)) < F.col("peak_mw")).alias("needed_at_peak"))


def connected_zones(links: DataFrame) -> DataFrame:
    """(year, zone_id, area_id) of all zones with a link in a year; ``links`` holds (year, a, b) zone IDs.

    An area is all zones that links lead to, whatever their direction, and is known by its least zone ID.
    One pass over a year's distinct links merges areas.  The zone table bounds a year's links."""
    yearly = links.groupBy("year").agg(F.collect_set(F.struct("a", "b")).alias("links"))
    ends = F.array_distinct(F.concat(F.col("links.a"), F.col("links.b")))

    def merge(areas: Column, link: Column) -> Column:
        met = F.array_sort(F.array(F.element_at(areas, link["a"]), F.element_at(areas, link["b"])))
        # An array of one names the two areas, so that they are looked up once and not for every zone.
        return F.transform(F.array(met), lambda two: F.transform_values(
            areas, lambda _, area: F.when(area == two[1], two[0]).otherwise(area)))[0]

    return yearly.select("year", F.explode(F.aggregate("links", F.map_from_arrays(ends, ends), merge)).alias("zone_id", "area_id"))


def supply_areas(links: DataFrame, zones: DataFrame, margin: DataFrame) -> DataFrame:
    """Every zone and year with the area that can supply it, and that area's peak, firm capacity and margin."""
    places = zones.groupBy("zone").agg(F.min("zone_id").cast("int").alias("zone_id"))
    side = {end: places.select(F.col("zone").alias(f"{zone}_zone"), F.col("zone_id").alias(end)) for end, zone in (("a", "from"), ("b", "to"))}
    used = links.where("capacity_mw > 0").join(side["a"], "from_zone").join(side["b"], "to_zone")
    years = margin.agg(F.collect_set("year")).scalar()
    every = places.select("zone", "zone_id", F.explode(years).alias("year"))
    placed = every.join(connected_zones(used), ["year", "zone_id"], "left").withColumn("area_id", F.coalesce("area_id", "zone_id"))
    placed = placed.join(margin.select("zone", "year", "peak_mw", "firm_mw"), ["zone", "year"], "left")
    area = Window.partitionBy("year", "area_id")
    summed = placed.select("zone", "year", "area_id", F.count("*").over(area).cast("int").alias("zones"),
                           *(F.coalesce(F.sum(c).over(area), F.lit(0.0)).alias(c) for c in ("peak_mw", "firm_mw")))
    return summed.withColumn("reserve_margin", F.when(F.col("peak_mw") != 0, F.col("firm_mw") / F.col("peak_mw") - 1))


# ------------------------------------------------------------------ job wrappers


def merit_order_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keeps the cohorts and the resources' fuels in ``out_dir``, since both are used more than once."""
    out_dir = out_dir or session.run_dir(spark, "merit_order")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    zones = read_table(spark, data_dir, "grid_zones")
    existing = kept(aggregate_vintages_with_type(existing_plants_job(spark, data_dir)), "cohorts")
    planned = kept(new_builds(spark, data_dir), "new_builds")
    prices = ingest_fuel_job(spark, data_dir)
    resources = model_resources(existing, planned, zones).withColumn("cohort_fuel", F.col("fuel"))
    fuelled = kept(resource_fuels(resources, priced_fuels(prices, zones)), "resources")
    chosen = apply_market_rules(fuelled, rule_hits(fuelled, read_table(spark, data_dir, "market_rules")))
    peaks = forecast_peaks(load_targets(read_table(spark, data_dir, "demand_outlook"), zones))
    return merit_order(alive_at_peak(peaks, existing, planned), fuelled, ingest_assumptions_job(spark, data_dir, False), chosen,
                       fuel_costs(prices, zones))


def supply_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply_areas(transmission_links_job(spark, data_dir), read_table(spark, data_dir, "grid_zones"), capacity_margin_job(spark, data_dir))
