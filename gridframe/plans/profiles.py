"""Renewable profiles: hourly shapes to typical weeks and model outage series.

A profile series is one ``shape_name`` (a zone or country and a resource
type).  Its rows are bounded by the hours it covers, so per-series windows
are small whatever the number of series.  Capacity factors are resolved per
zone, plant type and year before they meet the hourly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.functions.calendar import day_of_week, hours_in_year, month_abbr
from gridframe.functions.text import text_key
from gridframe.operators.joins import bounded_broadcast, resolve_levels
from gridframe.sources.tables import read_table
from gridframe.plans.assumptions import ASSUMPTIONS_CTE, resolve_sql
from gridframe.plans.sqltext import hours_in_year as sql_hours_in_year, key

MODEL_YEARS = (2011, 2060)
# Plant types fed by each shape type.
SHAPE_TYPE_PLANTS = {
    "Sun": ["PV", "PV_BA"],
    "Sun_Dist": ["PV_D"],
    "Wind_Onshore": ["Wind_Onshore"],
    "Wind_Offshore": ["Wind_Offshore"],
}


def ingest_profiles(shapes: DataFrame) -> DataFrame:
    """Rows with calendar parts and an hour number per series in time order."""
    t = F.col("ts")
    w = Window.partitionBy("shape_name").orderBy("ts")
    return shapes.select(
        "shape_name", "level", "level_name", "shape_type", "ts", "shape",
        F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month"),
        F.dayofmonth(t).cast("int").alias("day"), F.hour(t).cast("int").alias("hour_of_day"),
        day_of_week(t).alias("day_of_week"), F.date_format(t, "EEEE").alias("day_name"),
        F.row_number().over(w).cast("long").alias("hour_number"),
    )


def profile_gaps(shapes: DataFrame) -> DataFrame:
    """Missing hours, blank values and values outside 0-1 per series and year."""
    y = F.year("ts").cast("int")
    g = shapes.groupBy("shape_name", y.alias("year")).agg(
        F.count_distinct("ts").alias("hours_present"),
        F.sum(F.when(F.col("shape").isNull(), 1).otherwise(0)).cast("long").alias("blank"),
        F.sum(F.when((F.col("shape") < 0) | (F.col("shape") > 1), 1).otherwise(0)).cast("long").alias("out_of_range"),
    )
    return g.select(
        "shape_name", "year", "hours_present", hours_in_year(F.col("year")).alias("hours_expected"),
        (hours_in_year(F.col("year")) - F.col("hours_present")).cast("long").alias("missing"),
        "blank", "out_of_range",
    )


def newest_year(profiles: DataFrame) -> DataFrame:
    w = Window.partitionBy("shape_name")
    return profiles.withColumn("_ny", F.max("year").over(w)).where(F.col("year") == F.col("_ny")).drop("_ny")


def typical_week(profiles: DataFrame) -> DataFrame:
    """Mean shape per month, weekday and hour of each series' newest year."""
    rows = newest_year(profiles).where(F.col("shape").isNotNull())
    g = rows.groupBy("shape_name", "shape_type", "level", "level_name", "year", "month",
                     "day_of_week", "hour_of_day").agg(F.avg("shape").alias("shape"))
    return g.withColumn(
        "hour_of_week", ((F.col("day_of_week") - 1) * 24 + F.col("hour_of_day") + 1).cast("int")
    ).select("shape_name", "shape_type", "level", "level_name", "year", "month",
             "day_of_week", "hour_of_day", "hour_of_week", "shape")


def _plant_types() -> F.Column:
    m = F.create_map(*[x for k, v in SHAPE_TYPE_PLANTS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    return m


def zone_series(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows of ModelZone series mapped to a grid zone, one row per plant type."""
    z = bounded_broadcast(zones.select("zone", "country", text_key("zone").alias("_zkey")))
    s = df.where(F.regexp_replace(F.col("level"), " ", "") == "ModelZone")
    s = s.join(z, text_key("level_name") == F.col("_zkey")).drop("_zkey")
    return s.withColumn("plant_type", F.explode(F.element_at(_plant_types(), F.col("shape_type"))))


def capacity_factors(zones: DataFrame, long: DataFrame) -> DataFrame:
    """Capacity factor per (zone, country, plant_type) and model year:
    the zone's value, else the country's, else the global one.  Keys come
    from the zone table (zones x profile plant types x years), a small side
    that never forks the profile rows."""
    from gridframe.plans.assumptions import rule_table

    types = sorted({t for v in SHAPE_TYPE_PLANTS.values() for t in v})
    years = zones.select("zone", "country").distinct().select(
        "*", F.explode(F.array(*map(F.lit, types))).alias("plant_type"),
        F.explode(F.sequence(F.lit(MODEL_YEARS[0]), F.lit(MODEL_YEARS[1]))).alias("year"))
    rules = rule_table(long, {"CapacityFactor": "cf"}, ["ModelZone", "Country", "All"])
    levels = [("ModelZone", text_key("zone")), ("Country", text_key("country")), ("All", F.lit("*"))]
    out = resolve_levels(years, rules, levels, [(F.col("plant_type"), "type_key"), (F.col("year"), "year")], ["cf"])
    return out.where(F.col("cf").isNotNull())


def relative_shapes(series: DataFrame, *hour: str) -> DataFrame:
    """Each hour's share of its series' mean, as ``share``, per zone and plant type.

    Where a zone has several series for one plant type their shares are averaged."""
    mean = F.avg("shape").over(Window.partitionBy("shape_name", "plant_type"))
    rows = series.withColumn("_mean", mean).where(F.col("_mean") != 0)
    return rows.groupBy("zone", "country", "plant_type", *hour).agg(F.avg(F.col("shape") / F.col("_mean")).alias("share"))


def scale_profiles(week: DataFrame, zones: DataFrame, long: DataFrame) -> DataFrame:
    """Typical weeks scaled so each averages to the year's capacity factor."""
    s = relative_shapes(zone_series(week.drop("year"), zones), "month", "hour_of_week")
    cf = capacity_factors(zones, long)
    j = s.join(cf, ["zone", "country", "plant_type"])
    return j.select(
        "zone", "plant_type", F.col("year").cast("int"), "month", "hour_of_week",
        (F.col("share") * F.col("cf")).alias("scaled"),
    )


def _series_id(year, zone, ptype, month) -> F.Column:
    return F.concat_ws("_", year.cast("string"), zone, ptype, month_abbr(month))


def weekly_series(scaled: DataFrame) -> DataFrame:
    """168 outage values per series; hours without a row mean no output (100).

    One grouping per series gathers its (at most 168) hour values as a map and
    the week is generated from it, so the scaled rows are computed once."""
    sid = _series_id(F.col("year"), F.col("zone"), F.col("plant_type"), F.col("month"))
    per_series = scaled.groupBy(sid.alias("series_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("hour_of_week", "scaled"))).alias("_m"))
    week = per_series.select("series_id", "_m", F.explode(F.sequence(F.lit(1), F.lit(168))).alias("hour_of_week"))
    scaled_h = F.coalesce(F.try_element_at(F.col("_m"), F.col("hour_of_week")), F.lit(0.0))
    value = F.greatest(F.lit(0.0), 100.0 * (1.0 - scaled_h))
    return week.select("series_id", F.col("hour_of_week").cast("int"), value.alias("value"))


def _scaled_hours(profiles: DataFrame, zones: DataFrame, long: DataFrame) -> DataFrame:
    """The newest year's hours of each zone's profiles with every model year's capacity factor."""
    s = relative_shapes(zone_series(newest_year(profiles), zones), "month", "day", "hour_of_day")
    cf = capacity_factors(zones, long).withColumnRenamed("year", "model_year")
    return s.join(cf, ["zone", "country", "plant_type"])


def hourly_series(profiles: DataFrame, zones: DataFrame, long: DataFrame) -> DataFrame:
    """Unfloored hourly outage values per series, day and hour."""
    scaled = F.col("share") * F.col("cf")
    return _scaled_hours(profiles, zones, long).select(
        _series_id(F.col("model_year"), F.col("zone"), F.col("plant_type"), F.col("month")).alias("series_id"),
        "day", "hour_of_day", (100.0 * (1.0 - scaled)).alias("value"),
    )


def monthly_pointers(scaled: DataFrame) -> DataFrame:
    """Per zone, type and year, the weekly series pointer of each month."""
    keys = scaled.select("zone", "plant_type", "year", "month").distinct()
    keys = keys.withColumns({
        "shape_key": F.concat(F.col("zone"), F.lit("_"), F.col("plant_type")),
        "ptr": F.concat(F.lit("wk_"), _series_id(F.col("year"), F.col("zone"), F.col("plant_type"), F.col("month"))),
    })
    wide = keys.groupBy("shape_key", "year").pivot("month", list(range(1, 13))).agg(F.first("ptr"))
    return wide.select("shape_key", "year", *[F.col(str(m)).alias(f"m{m}") for m in range(1, 13)])


def hourly_pointers(profiles: DataFrame, zones: DataFrame, long: DataFrame) -> DataFrame:
    """Per zone, type and year, the hourly series of each month; plants refer to ``maintenance_id``."""
    series = _scaled_hours(profiles, zones, long).select("zone", "plant_type", F.col("model_year").alias("year"), "month").distinct()
    key = F.concat_ws("_", "zone", "plant_type")
    pointer = F.concat(F.lit("hr_"), _series_id(F.col("year"), F.col("zone"), F.col("plant_type"), F.col("month")))
    months = [F.max(F.when(F.col("month") == m, pointer)).alias(f"m{m}") for m in range(1, 13)]
    return series.groupBy(key.alias("shape_key"), F.concat(F.lit("mn_"), key).alias("maintenance_id"), F.col("year").cast("int").alias("year")).agg(*months)


# ------------------------------------------------------------------ job wrappers


def _shapes(spark, data_dir):
    return read_table(spark, data_dir, "renewable_shapes")


def ingest_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_profiles(_shapes(spark, data_dir))


def profile_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_gaps(_shapes(spark, data_dir))


def typical_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return typical_week(ingest_profiles_job(spark, data_dir))


def scale_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridframe.plans.assumptions import ingest_assumptions_job

    return scale_profiles(typical_week_job(spark, data_dir), read_table(spark, data_dir, "grid_zones"),
                          ingest_assumptions_job(spark, data_dir, False))


def weekly_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_series(scale_profiles_job(spark, data_dir))


def hourly_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridframe.plans.assumptions import ingest_assumptions_job

    return hourly_series(ingest_profiles_job(spark, data_dir), read_table(spark, data_dir, "grid_zones"),
                         ingest_assumptions_job(spark, data_dir, False))


def hourly_pointers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridframe.plans.assumptions import ingest_assumptions_job

    return hourly_pointers(ingest_profiles_job(spark, data_dir), read_table(spark, data_dir, "grid_zones"),
                           ingest_assumptions_job(spark, data_dir, False))


def monthly_pointers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_pointers(scale_profiles_job(spark, data_dir))


# ------------------------------------------------------------- reference SQL
# DuckDB statements of what the profile jobs return, over views named as the
# input tables.


_PROFILES = """
profiles AS (
  SELECT shape_name, level, level_name, shape_type, ts, shape, year(ts)::INT AS year,
         month(ts)::INT AS month, day(ts)::INT AS day, hour(ts)::INT AS hour_of_day,
         isodow(ts)::INT AS day_of_week, dayname(ts) AS day_name,
         row_number() OVER (PARTITION BY shape_name ORDER BY ts) AS hour_number
  FROM renewable_shapes),
newest AS (SELECT * FROM profiles QUALIFY year = max(year) OVER (PARTITION BY shape_name)),
week AS (
  SELECT shape_name, shape_type, level, level_name, year, month, day_of_week, hour_of_day,
         ((day_of_week - 1) * 24 + hour_of_day + 1)::INT AS hour_of_week, avg(shape) AS shape
  FROM newest WHERE shape IS NOT NULL
  GROUP BY shape_name, shape_type, level, level_name, year, month, day_of_week, hour_of_day),
plant_types AS (
  SELECT * FROM (VALUES ('Sun', 'PV'), ('Sun', 'PV_BA'), ('Sun_Dist', 'PV_D'),
                        ('Wind_Onshore', 'Wind_Onshore'), ('Wind_Offshore', 'Wind_Offshore')) v(shape_type, plant_type))
"""

INGEST_PROFILES_SQL = "WITH" + _PROFILES + """
SELECT shape_name, level, level_name, shape_type, ts, shape, year, month, day, hour_of_day,
       day_of_week, day_name, hour_number FROM profiles
"""

PROFILE_GAPS_SQL = f"""
SELECT shape_name, year(ts)::INT AS year, count(DISTINCT ts) AS hours_present,
       {sql_hours_in_year('year(ts)')}::INT AS hours_expected,
       {sql_hours_in_year('year(ts)')} - count(DISTINCT ts) AS missing,
       count(*) FILTER (WHERE shape IS NULL) AS blank,
       count(*) FILTER (WHERE shape < 0 OR shape > 1) AS out_of_range
FROM renewable_shapes GROUP BY shape_name, year(ts)
"""

TYPICAL_WEEK_SQL = "WITH" + _PROFILES + "SELECT * FROM week"

_SCALED = ASSUMPTIONS_CTE + "," + _PROFILES + f""",
zs AS (
  SELECT w.*, z.zone, z.country, pt.plant_type, avg(w.shape) OVER (PARTITION BY w.shape_name) AS m
  FROM week w JOIN grid_zones z ON {key('w.level_name')} = {key('z.zone')}
  JOIN plant_types pt ON pt.shape_type = w.shape_type
  WHERE replace(w.level, ' ', '') = 'ModelZone'),
keys AS (
  SELECT row_number() OVER () AS rid, k.*, y AS year, k.plant_type AS type_key
  FROM (SELECT DISTINCT zone, country, plant_type FROM zs) k, generate_series(2011, 2060) t(y))
""" + resolve_sql(
    "keys", {"CapacityFactor": "cf"}, [("ModelZone", "r.zone"), ("Country", "r.country"), ("All", "")],
    "g.type_key = r.type_key AND g.year = r.year",
) + """,
cf AS (SELECT k.zone, k.country, k.plant_type, k.year, b.v AS cf FROM keys k JOIN best b USING (rid)),
scaled AS (
  SELECT zs.zone, zs.plant_type, cf.year::INT AS year, zs.month, zs.hour_of_week,
         zs.shape / zs.m * cf.cf AS scaled
  FROM zs JOIN cf USING (zone, country, plant_type) WHERE zs.m <> 0),
series AS (
  SELECT DISTINCT zone, plant_type, year, month,
         year || '_' || zone || '_' || plant_type || '_' || strftime(make_date(2000, month, 1), '%b') AS series_id
  FROM scaled)
"""

SCALE_PROFILES_SQL = _SCALED + "SELECT * FROM scaled"

WEEKLY_SERIES_SQL = _SCALED + """
SELECT s.series_id, h::INT AS hour_of_week, greatest(0.0, 100 * (1 - coalesce(v.scaled, 0))) AS value
FROM series s CROSS JOIN range(1, 169) t(h)
LEFT JOIN scaled v ON v.zone = s.zone AND v.plant_type = s.plant_type AND v.year = s.year
  AND v.month = s.month AND v.hour_of_week = h
"""

MONTHLY_POINTERS_SQL = _SCALED + """
SELECT zone || '_' || plant_type AS shape_key, year,
""" + ",\n".join(
    f"       max('wk_' || series_id) FILTER (WHERE month = {m}) AS m{m}" for m in range(1, 13)
) + """
FROM series GROUP BY zone || '_' || plant_type, year
"""

HOURLY_SERIES_SQL = ASSUMPTIONS_CTE + "," + _PROFILES + f""",
hz AS (
  SELECT n.*, z.zone, z.country, pt.plant_type, avg(n.shape) OVER (PARTITION BY n.shape_name) AS m
  FROM newest n JOIN grid_zones z ON {key('n.level_name')} = {key('z.zone')}
  JOIN plant_types pt ON pt.shape_type = n.shape_type
  WHERE replace(n.level, ' ', '') = 'ModelZone'),
keys AS (
  SELECT row_number() OVER () AS rid, k.*, y AS year, k.plant_type AS type_key
  FROM (SELECT DISTINCT zone, country, plant_type FROM hz) k, generate_series(2011, 2060) t(y))
""" + resolve_sql(
    "keys", {"CapacityFactor": "cf"}, [("ModelZone", "r.zone"), ("Country", "r.country"), ("All", "")],
    "g.type_key = r.type_key AND g.year = r.year",
) + """,
cf AS (SELECT k.zone, k.country, k.plant_type, k.year, b.v AS cf FROM keys k JOIN best b USING (rid))
SELECT cf.year || '_' || hz.zone || '_' || hz.plant_type || '_' || strftime(make_date(2000, hz.month, 1), '%b')
         AS series_id,
       hz.day, hz.hour_of_day, 100 * (1 - hz.shape / hz.m * cf.cf) AS value
FROM hz JOIN cf USING (zone, country, plant_type) WHERE hz.m <> 0
"""
