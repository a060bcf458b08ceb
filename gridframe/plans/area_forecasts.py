"""Load forecasts for zones that lack part of the data a forecast needs.

``combined_load_forecast`` takes the shape of one zone, the load factor of a second and the
energy of a third.  ``load_from_moments`` needs no load factor: a zone's hours get the relative
spread of a well-metered zone.  Both keep what they know in lasting tables, so that a new run
computes only what has changed.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridframe import session
from gridframe.functions.calendar import hours_in_year
from gridframe.functions.text import text_key
from gridframe.plans import load
from gridframe.sources.tables import read_table
from gridframe.sources.versions import TableStore

COMBINATION = ["shape_zone", "assumption_zone", "zone"]
FORECAST = [*COMBINATION, "year", "hour_of_year", "month", "day", "hour_of_day", "demand_mw"]
PROBLEM = [*COMBINATION, "year", "hour_of_year", "problem", "demand_mw"]


# ------------------------------------------------------------ combinations of zones


def default_combinations(zones: DataFrame, country: str = "China", shape_zone: str = "Kestrel Bay") -> DataFrame:
    """Every zone of a country with one zone's shape and the load factor of its market's first zone."""
    first = zones.groupBy("market").agg(F.min_by("zone", "zone_id").alias("assumption_zone"))
    return zones.where(text_key("country") == country.lower()).join(first, "market").select(
        F.lit(shape_zone).alias("shape_zone"), "assumption_zone", "zone")


def known_combinations(wanted: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Combinations with their zones' own spelling, each once, and those that name an unknown zone."""
    out = wanted.select(*COMBINATION)
    for column in COMBINATION:
        names = zones.groupBy(text_key("zone").alias(f"_key_{column}")).agg(F.min("zone").alias(f"_{column}"))
        out = out.join(names, text_key(column) == F.col(f"_key_{column}"), "left")
    known = reduce(lambda a, b: a & b, (F.col(f"_{c}").isNotNull() for c in COMBINATION))
    return (out.where(known).select(*(F.col(f"_{c}").alias(c) for c in COMBINATION)).distinct(),
            out.where(~known).select(*COMBINATION).distinct())


def combined_targets(combinations: DataFrame, values: DataFrame) -> DataFrame:
    """Energy of each combination's own zone and load factor of its assumption zone, for years with both."""
    energy = values.select("zone", "year", "gwh")
    factor = values.select(F.col("zone").alias("assumption_zone"), "year", "load_factor")
    return load.forecastable(combinations.join(energy, "zone").join(factor, ["assumption_zone", "year"]))


def combined_hours(targets: DataFrame, shapes: DataFrame) -> DataFrame:
    """Hourly forecast of each combination and year.  Each shape is laid out once for every kind of
    year, however many combinations use it."""
    by_shape = targets.withColumnsRenamed({"zone": "energy_zone", "shape_zone": "zone"})
    return load.load_forecast(by_shape, shapes).withColumnsRenamed({"zone": "shape_zone", "energy_zone": "zone"}).select(*FORECAST)


def with_signature(targets: DataFrame, shapes: DataFrame) -> DataFrame:
    """Targets that have a shape, with a hash of all that their forecast depends on."""
    hour = F.xxhash64("shape_len", "shape_dow", "idx", "d").cast("decimal(20,0)")
    prints = shapes.groupBy(F.col("zone").alias("shape_zone")).agg(F.sum(hour).alias("_shape"))
    return targets.join(prints, "shape_zone").withColumn("signature", F.xxhash64("gwh", "load_factor", "_shape")).drop("_shape")


def combination_problems(combinations: DataFrame, unknown: DataFrame, targets: DataFrame, shapes: DataFrame,
                         forecast: DataFrame) -> DataFrame:
    """What to review: combinations without a forecast and why, energy too high for the peak, negative hours."""
    spans = shapes.groupBy(F.col("zone").alias("shape_zone")).agg((F.max("d") == F.min("d")).alias("flat"))
    shaped = combinations.join(spans, "shape_zone", "left")
    mean, peak = F.col("gwh") * 1000 / hours_in_year(F.col("year")), F.col("gwh") / 8.76 / F.col("load_factor")
    parts = {
        "unknown_zone": unknown,
        "incomplete_shape": shaped.where("flat is null"),
        "flat_shape": shaped.where("flat"),
        "no_energy_or_load_factor": combinations.join(targets, COMBINATION, "left_anti"),
        "energy_at_or_above_peak": targets.where(mean >= peak).select(*COMBINATION, "year"),
        "negative_hour": forecast.where("demand_mw < 0").select(*COMBINATION, "year", "hour_of_year", "demand_mw"),
    }
    rows = [df.drop("flat").withColumn("problem", F.lit(name)) for name, df in parts.items()]
    # The last part has every column, so it comes first and the others are filled with nulls.
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reversed(rows)).select(*PROBLEM)


def combined_load_forecast(store: TableStore, hourly: DataFrame, outlook: DataFrame, zones: DataFrame,
                           wanted: DataFrame, label: str = "forecast") -> DataFrame:
    """Forecast the wanted combinations, replace their earlier forecasts and return their rows.

    ``forecast`` is the current table of all combinations ever asked for, ``inputs`` says what each
    of its years was made from, and ``problems`` lists what to review.  Years whose inputs are the
    same as before are kept, all others computed.  The history of ``forecast`` is the archive of all runs."""
    combinations, unknown = known_combinations(wanted, zones)
    session.checkpoint_dir(store.spark)
    combinations = combinations.checkpoint()
    shapes = load.saved_shapes(load.reference_load(hourly))
    targets = combined_targets(combinations, load.outlook_values(outlook, zones)).checkpoint()
    signed = with_signature(targets, shapes).checkpoint()

    current, inputs = store.read("forecast"), store.read("inputs")
    key = [*COMBINATION, "year"]
    fresh, kept = signed, None
    if inputs is not None:
        same = inputs.join(signed, [*key, "signature"], "left_semi")
        kept = inputs.join(combinations, COMBINATION, "left_anti").unionByName(same)
        fresh = signed.join(same, key, "left_anti")
    # A few targets become millions of hours, so these are spread over the cores before they are written.
    forecast = combined_hours(fresh.drop("signature"), shapes).repartition(store.spark.sparkContext.defaultParallelism, *key)
    made_from = fresh.select(*key, "signature")
    if kept is not None:
        forecast = current.join(kept, key, "left_semi").unionByName(forecast)
        made_from = kept.unionByName(made_from)
    store.publish({"forecast": forecast, "inputs": made_from}, label)
    asked = store.read("forecast").join(combinations, COMBINATION, "left_semi").select(*FORECAST)
    store.publish({"problems": combination_problems(combinations, unknown, targets, shapes, asked)}, label)
    return asked


def combined_load_forecast_job(spark: SparkSession, data_dir: str, combinations: DataFrame | None = None,
                               store_dir: str | None = None) -> DataFrame:
    """``combinations`` has the columns shape_zone, assumption_zone and zone."""
    zones = read_table(spark, data_dir, "grid_zones")
    store = TableStore(spark, store_dir or session.run_dir(spark, "combined_load_forecast"))
    hourly = load.hourly_load(read_table(spark, data_dir, "load_archive"), zones)
    return combined_load_forecast(store, hourly, read_table(spark, data_dir, "demand_outlook"), zones,
                                  default_combinations(zones) if combinations is None else combinations)


# ------------------------------------------------------------ mean and deviation


def monthly_moments(hourly: DataFrame) -> DataFrame:
    """Hours, mean, sum of squared deviations and maximum per zone and month; months merge into years."""
    return hourly.groupBy("zone", "year", "month").agg(
        F.count("*").alias("hours"), F.avg("demand_mw").alias("mean_mw"),
        (F.var_pop("demand_mw") * F.count("*")).alias("squares"), F.max("demand_mw").alias("max_mw"))


def yearly_moments(monthly: DataFrame) -> DataFrame:
    """Hours, mean, population standard deviation and maximum per zone and year."""
    year = Window.partitionBy("zone", "year")
    mean = F.sum(F.col("hours") * F.col("mean_mw")).over(year) / F.sum("hours").over(year)
    # A month adds its own squares and those of its mean's distance from the year's.
    squares = F.col("squares") + F.col("hours") * (F.col("mean_mw") - F.col("_mean")) ** 2
    return monthly.withColumn("_mean", mean).groupBy("zone", "year").agg(
        F.sum("hours").alias("hours"), F.first("_mean").alias("mean_mw"),
        F.sqrt(F.sum(squares) / F.sum("hours")).alias("deviation_mw"), F.max("max_mw").alias("max_mw"))


def saved_readings(store: TableStore) -> DataFrame | None:
    """All readings loaded so far, or None; a load's files are sorted by time, so a filter on ``ts`` skips most of them."""
    folders = [r.folder for r in store.versions().where("table = 'readings'").select("folder").distinct().collect()]
    return store.spark.read.parquet(*folders) if folders else None


def in_months(months: list) -> Column:
    """Whether ``ts`` lies in one of the months, given by their first days, as ranges a file scan can use."""
    start = [F.lit(m).cast("timestamp_ntz") for m in months]
    return reduce(or_, ((F.col("ts") >= s) & (F.col("ts") < s + F.expr("interval 1 month")) for s in start), F.lit(False))


def add_readings(store: TableStore, readings: DataFrame, zones: DataFrame, label: str) -> None:
    """Load new readings and bring ``moments`` (hours, mean, deviation, maximum per zone and year) up to date.

    Only months that the new readings touch are computed again, from their own readings: a revision
    takes the place of a value that is already part of the month's moments."""
    months = [r.m for r in readings.select(F.trunc("ts", "month").alias("m")).where("m is not null").distinct().collect()]
    old, kept = saved_readings(store), store.read("monthly_moments")
    every = readings if old is None else old.where(in_months(months)).unionByName(readings)
    monthly = monthly_moments(load.hourly_load(every, zones))
    if kept is not None:
        monthly = kept.where(~F.make_date("year", "month", F.lit(1)).isin(months)).unionByName(monthly)
    session.checkpoint_dir(store.spark)
    monthly = monthly.checkpoint()
    store.publish({"readings": readings.repartitionByRange("ts").sortWithinPartitions("ts"),
                   "monthly_moments": monthly, "moments": yearly_moments(monthly)}, label)


def relative_spread(moments: DataFrame, zone: str) -> float | None:
    """Deviation over mean of a zone's latest year; None unless that year has all its hours."""
    last = moments.where(text_key("zone") == zone.lower()).orderBy(F.desc("year")).limit(1)
    row = last.where(F.col("hours") == hours_in_year("year")).select(F.try_divide("deviation_mw", "mean_mw").alias("r")).first()
    return row.r if row else None


def load_from_moments(energy: DataFrame, shapes: DataFrame, spread: float | None) -> DataFrame:
    """Hourly load per zone and year that sums to its energy and deviates from its mean by ``spread``.

    Flat shapes give no rows, and without a spread there are none at all."""
    t, chosen = load.target_hours(energy, shapes, aligned=False)
    key = ["zone", "n", "w"]
    stats = chosen.groupBy(*key).agg(F.avg("d").alias("m"), F.stddev_pop("d").alias("s"), F.max("d").alias("most"), F.min("d").alias("least"))
    rows = t.join(stats.where("most > least"), key).join(chosen.select(*key, "h", "d"), key)
    r = F.lit(spread).cast("double")
    demand = F.col("gwh") * 1000 / F.col("n") * (1 + r * (F.col("d") - F.col("m")) / F.col("s"))
    return rows.where(r.isNotNull()).select("zone", F.col("year").cast("int").alias("year"), (F.col("h") + 1).cast("int").alias("hour_of_year"),
                                            demand.alias("demand_mw"))


def load_from_moments_job(spark: SparkSession, data_dir: str, spread_zone: str = "Kestrel Bay", store_dir: str | None = None) -> DataFrame:
    """Adds the archive's readings to the store, then forecasts from all that it holds."""
    zones = read_table(spark, data_dir, "grid_zones")
    store = TableStore(spark, store_dir or session.run_dir(spark, "load_from_moments"))
    add_readings(store, read_table(spark, data_dir, "load_archive"), zones, "load_archive")
    moments = store.read("moments")
    # No zone's latest year begins before this one, so earlier readings needn't be read.
    first = moments.groupBy("zone").agg(F.max("year").alias("year")).agg(F.min("year")).first()[0]
    recent = saved_readings(store).where(F.col("ts") >= F.make_timestamp_ntz(F.lit(first), *(F.lit(i) for i in (1, 1, 0, 0, 0))))
    shapes = load.saved_shapes(load.reference_load(load.hourly_load(recent, zones)))
    values = load.outlook_values(read_table(spark, data_dir, "demand_outlook"), zones)
    return load_from_moments(values.where("gwh is not null and year >= 2000"), shapes, relative_spread(moments, spread_zone))


# ------------------------------------------------------------- reference SQL
# DuckDB statements of both forecasts with their default parameters, over views named as the input tables.

_ARCHIVE_CTE = load._FORECAST_CTE.replace("load_readings", "load_archive") + """
given AS (
  SELECT zone, year, avg(value) FILTER (WHERE metric = 'energy') AS gwh, avg(value) FILTER (WHERE metric = 'loadfactor') AS lf,
         CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784 ELSE 8760 END AS n, isodow(make_date(year, 1, 1)) AS w
  FROM long WHERE year >= 2000 GROUP BY zone, year),
"""

COMBINED_LOAD_FORECAST_SQL = _ARCHIVE_CTE + f"""
firsts AS (SELECT market, arg_min(zone, zone_id) AS assumption_zone FROM grid_zones GROUP BY market),
wanted AS (
  SELECT 'Kestrel Bay' AS shape_zone, assumption_zone, e.zone, e.year, e.gwh, a.lf, e.n, e.w
  FROM grid_zones z JOIN firsts USING (market) JOIN given e ON e.zone = z.zone
  JOIN given a ON a.zone = assumption_zone AND a.year = e.year
  WHERE z.country = 'China' AND a.lf > 0 AND e.gwh IS NOT NULL),
hours AS (
  SELECT t.*, h, {load._ALIGNED_SRC} AS src
  FROM (SELECT * FROM wanted JOIN (SELECT DISTINCT zone AS shape_zone, r_len, r_dow FROM shape) USING (shape_zone)) t, range(0, 8784) r(h)
  WHERE h < n),
picked AS (SELECT hours.*, s.d FROM hours JOIN shape s ON s.zone = shape_zone AND s.idx = src),
stats AS (SELECT shape_zone, assumption_zone, zone, year, max(d) AS dmax, min(d) AS dmin, avg(d) AS dmean FROM picked GROUP BY ALL)
SELECT shape_zone, assumption_zone, zone, year::INT AS year, (h + 1)::INT AS hour_of_year,
       month(ts)::INT AS month, day(ts)::INT AS day, hour(ts)::INT AS hour_of_day,
       gwh / 8.76 / lf - (gwh / 8.76 / lf - gwh * 1000 / n) * (dmax - d) / (dmax - dmean) AS demand_mw
FROM (SELECT *, make_timestamp(year, 1, 1, 0, 0, 0) + h * INTERVAL 1 HOUR AS ts FROM picked)
JOIN stats USING (shape_zone, assumption_zone, zone, year) WHERE dmax > dmin
"""

LOAD_FROM_MOMENTS_SQL = _ARCHIVE_CTE + """
spread AS (SELECT stddev_pop(d) / avg(d) AS r FROM shape WHERE zone = 'Kestrel Bay'),
picked AS (
  SELECT g.*, h, s.d FROM given g JOIN (SELECT DISTINCT zone, r_len FROM shape) l USING (zone), range(0, 8784) t(h), shape s
  WHERE h < g.n AND s.zone = g.zone AND s.idx = h % l.r_len AND gwh IS NOT NULL),
stats AS (SELECT zone, year, avg(d) AS m, stddev_pop(d) AS s FROM picked GROUP BY zone, year HAVING max(d) > min(d))
SELECT zone, year::INT AS year, (h + 1)::INT AS hour_of_year, gwh * 1000 / n * (1 + r * (d - m) / s) AS demand_mw
FROM picked JOIN stats USING (zone, year), spread WHERE r IS NOT NULL
"""
