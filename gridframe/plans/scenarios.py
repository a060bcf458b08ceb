"""Scenarios: copies of the market rules, with all they refer to, that can be changed on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe import session
from gridframe.functions.text import blank_to_null, text_key
from gridframe.operators.reshape import number_rows
from gridframe.plans.fuel import BUILT_IN_FUELS, ingest_fuel_job
from gridframe.sources.tables import read_table
from gridframe.sources.versions import TableStore

RULE = ["country", "market", "zone", "plant_type", "fuel", "min_capacity_pct"]


def country_prices(long: DataFrame, zones: DataFrame, countries: DataFrame) -> DataFrame:
    """(country, fuel_id, fuel_type, units, series, year, price) of the fuels each country can use.

    ``countries`` has one column ``country``, in comparison form.  A country sees global fuels, its own
    and those of its zones; the built-in fuels have no year."""
    level = F.lower(F.regexp_replace("level", " ", ""))
    rows = long.where(text_key("metric") == "price").withColumns(
        {"_level": level, "_key": F.when(level == "all", F.lit("*")).otherwise(text_key("level_name"))})
    places = countries.select("country", F.inline(F.array(
        F.struct(F.lit("all").alias("_level"), F.lit("*").alias("_key")), F.struct(F.lit("country").alias("_level"), F.col("country").alias("_key")))))
    own = zones.select(text_key("country").alias("country"), F.lit("modelzone").alias("_level"), text_key("zone").alias("_key"))
    places = places.unionByName(own.join(countries, "country", "left_semi").distinct())
    name = F.when(F.col("_level") == "all", F.col("fuel_name")).otherwise(F.concat("level_name", F.lit("_"), "fuel_name"))
    priced = rows.join(places, ["_level", "_key"]).groupBy("country", name.alias("fuel_id"), "year").agg(
        F.avg("value").alias("price"), F.min("fuel_type").alias("fuel_type"), F.min("units").alias("units"))
    priced = priced.withColumn("series", F.concat(F.lit("Price_"), "fuel_id"))
    built_in = long.sparkSession.createDataFrame(BUILT_IN_FUELS, "fuel_id string, fuel_type string, units string, series string, price double")
    each = countries.withColumn("fuel", F.explode(F.lit([f[0] for f in BUILT_IN_FUELS])))
    return priced.unionByName(each.join(built_in, F.col("fuel") == F.col("fuel_id")).drop("fuel"), allowMissingColumns=True)


def clone_rule_set(rules: DataFrame, long: DataFrame, zones: DataFrame, scenario: str = "Test") -> dict[str, DataFrame]:
    """The scenario's own rules, fuels, yearly price series, and the overrides that name no fuel.

    Copied rules are numbered after the greatest existing rule.  Every pointer leads to a copy: rules name
    copied fuels, and copied fuels name copied series, also where the original shares another fuel's series."""
    asked = rules.withColumns({"_country": F.coalesce(text_key("country"), F.lit("")), "_fuel": F.lower(blank_to_null("fuel_override"))})
    # A short table that all results read, so it is worked out once.
    session.checkpoint_dir(rules.sparkSession)
    prices = country_prices(long, zones, asked.select(F.col("_country").alias("country")).distinct()).checkpoint()
    known = prices.groupBy(F.col("country").alias("_country"), text_key("fuel_id").alias("_fuel")).agg(F.min("fuel_id").alias("fuel_id"))
    linked = asked.join(known, ["_country", "_fuel"], "left")

    named = linked.where("fuel_id is not null").groupBy("fuel_id").agg(F.min("_country").alias("country"))
    copy = F.concat(F.lit(f"{scenario}_"), "fuel_id")
    fuels = prices.join(named, ["country", "fuel_id"]).groupBy("country", "fuel_id").agg(
        F.min("fuel_type").alias("fuel_type"), F.min("units").alias("units"), F.min("series").alias("original_series"),
        F.min(F.when(F.col("year").isNull(), F.col("price"))).alias("price"))
    fuels = fuels.withColumns({"copy_id": copy, "series": F.when(F.col("original_series").isNotNull(), F.concat(F.lit("Price_"), copy))})
    yearly = prices.where("year is not null").select("country", F.col("series").alias("original_series"), "year", F.col("price").alias("value"))

    first = rules.agg(F.max("rule_no")).first()[0] or 0
    pointers = linked.join(fuels.select("fuel_id", "copy_id", "series"), "fuel_id", "left").select(
        F.col("rule_no").alias("source_rule_no"), *RULE, F.col("copy_id").alias("fuel_override"), F.col("series").alias("price_series"))
    numbered = number_rows(pointers, pointers.columns, "_position")
    return {
        "rules": numbered.select("source_rule_no", (F.col("_position") + first + 1).alias("rule_no"), *RULE, "fuel_override", "price_series"),
        "fuels": fuels.select(F.col("copy_id").alias("fuel_id"), "fuel_type", "units", "series", "price"),
        "fuel_prices": fuels.drop("price").join(yearly, ["country", "original_series"]).select("series", "year", F.col("value").alias("price")),
        "unknown_overrides": linked.where("_fuel is not null and fuel_id is null").select("rule_no", "country", "fuel_override"),
    }


def clone_rule_set_job(spark: SparkSession, data_dir: str, scenario: str = "Test", store_dir: str | None = None) -> DataFrame:
    """Writes the scenario to a store of its own in one commit and returns its rules."""
    store = TableStore(spark, store_dir or session.run_dir(spark, "clone_rule_set"))
    store.publish(clone_rule_set(read_table(spark, data_dir, "market_rules"), ingest_fuel_job(spark, data_dir),
                                 read_table(spark, data_dir, "grid_zones"), scenario), scenario)
    return store.read("rules")
