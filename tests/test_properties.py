"""Properties the jobs must keep whatever the data: ratios average to one,
scaled profiles average to their capacity factor, cohorts conserve capacity,
and the partitioning of the input changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridframe.plans import assumptions, load, plants, profiles
from gridframe.sources.tables import read_table


def test_monthly_ratios_average_one(spark, root):
    out = load.demand_monthly_job(spark, f"{root}/sf0.01")
    per = out.where(F.col("month") <= 12).groupBy("zone", "year").agg(F.avg("value").alias("m"))
    bad = per.where(F.abs(F.col("m") - 1.0) > 1e-9).count()
    assert per.count() > 0 and bad == 0


def test_scaled_profiles_average_to_capacity_factor(spark, root):
    data_dir = f"{root}/sf0.01"
    scaled = profiles.scale_profiles_job(spark, data_dir)
    zones = read_table(spark, data_dir, "grid_zones")
    cf = profiles.capacity_factors(zones, assumptions.ingest_assumptions_job(spark, data_dir, False))
    means = scaled.groupBy("zone", "plant_type", "year").agg(F.avg("scaled").alias("m"))
    j = means.join(cf, ["zone", "plant_type", "year"])
    assert j.count() == means.count() > 0
    assert j.where(F.abs(F.col("m") - F.col("cf")) > 1e-9).count() == 0


def test_cohorts_conserve_capacity(spark, root):
    data_dir = f"{root}/sf0.01"
    units = plants.existing_plants_job(spark, data_dir).where(
        F.col("_start_raw").isNotNull() & F.col("end_year").isNotNull() & (F.col("_start_raw") <= 2060))
    # A unit ending before it starts is active in no year (``sequence`` would count down).
    active = units.where(F.col("_start_raw") <= F.col("end_year"))
    years = active.select("type_key", "zone", "fuel", F.coalesce("available_mw", F.lit(0.0)).alias("mw"),
                         F.explode(F.sequence("_start_raw", "end_year")).alias("year")).where(
        F.col("year").between(2000, 2060))
    want = years.groupBy("zone", "fuel", "type_key", "year").agg(F.sum("mw").alias("mw"))
    cohorts = plants.aggregate_vintages_with_type(plants.existing_plants_job(spark, data_dir))
    # Names clash only when several groups share zone, fuel and type key; keep the others.
    single = units.groupBy("zone", "fuel", "type_key").agg(
        F.countDistinct(*plants.GROUP).alias("groups")).where("groups = 1").drop("groups")
    got = cohorts.join(single, ["zone", "fuel", "type_key"], "left_semi").groupBy(
        "zone", "fuel", "type_key", "year").agg(F.sum("capacity_mw").alias("mw"))
    diff = got.alias("g").join(want.alias("w"), ["zone", "fuel", "type_key", "year"], "left").where(
        F.col("w.mw").isNull() | (F.abs(F.col("g.mw") - F.col("w.mw")) > 1e-6))
    assert got.count() > 0 and diff.count() == 0
    # Every kept unit-year reaches its cohort: no capacity is lost outside zero rows.
    lost = want.join(single, ["zone", "fuel", "type_key"], "left_semi").alias("w").join(
        got.alias("g"), ["zone", "fuel", "type_key", "year"], "left_anti").where(F.abs("mw") > 1e-6)
    assert lost.count() == 0


def test_repartitioning_changes_nothing(spark, root):
    data_dir = f"{root}/sf0.01"
    zones = read_table(spark, data_dir, "grid_zones")
    readings = read_table(spark, data_dir, "load_readings")
    a = load.demand_monthly(load.demand_monthly_peak(load.hourly_load(readings, zones)))
    shuffled = readings.repartition(37, "area").orderBy(F.rand(3))
    b = load.demand_monthly(load.demand_monthly_peak(load.hourly_load(shuffled, zones)))
    rows_a = sorted((r.zone, r.year, r.month, round(r.value, 9)) for r in a.collect())
    rows_b = sorted((r.zone, r.year, r.month, round(r.value, 9)) for r in b.collect())
    assert rows_a == rows_b
