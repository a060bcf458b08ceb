"""Metered load: hourly zone load, demand model inputs and the load forecast.

Raw readings arrive per metering channel, out of hour order, with copies,
revisions and late rows.  ``hourly_load`` keeps the latest reading of each
channel-hour and sums channels into zone-hours.  Everything downstream reads
that hourly table, whose size is bounded by zones x hours however large the
raw feed grows, so per-zone windows on it stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe import session
from gridframe.functions.calendar import (
    hours_in_year,
    jan1_weekday,
    with_calendar,
)
from gridframe.functions.text import clean_text, text_key
from gridframe.operators.joins import bounded_broadcast
from gridframe.sources import sinks
from gridframe.sources.tables import read_table

HOURLY_COLUMNS = [
    "zone", "zone_id", "ts", "demand_mw", "channels", "year", "month", "day",
    "hour_of_day", "day_of_week", "hour_of_year",
]


def zone_keys(zones: DataFrame) -> DataFrame:
    """The zone dimension with its comparison key, marked for broadcast."""
    return bounded_broadcast(
        zones.select("zone_id", "zone", "market", "country", "province", text_key("zone").alias("_zkey"))
    )


def latest_readings(readings: DataFrame, keys=("channel_id", "ts")) -> DataFrame:
    """One row per (channel_id, ts): the reading loaded last, the greatest
    reading_id on a tie.  Repeated copies of a reading collapse here too.

    A ``row_number`` window needs one shuffle on the channel-hour and one sort
    inside each partition; an aggregate over a struct would be sort-based on
    both sides of the shuffle.  Spark keeps only the first row per key in each
    task before the shuffle (a partial group limit), so many copies of one
    reading move as one row per task.  A hot zone spreads over its channels
    and hours."""
    w = Window.partitionBy(*keys).orderBy(F.col("loaded_at").desc(), F.col("reading_id").desc())
    return readings.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_reason(kept: DataFrame, zones: DataFrame) -> DataFrame:
    """Readings matched to zones, with the ``reason`` why one can't be used, or null."""
    matched = kept.join(zone_keys(zones).select("zone_id", "zone", "_zkey"),
                        text_key("area") == F.col("_zkey"), "left").drop("_zkey")
    reason = (
        F.when(F.col("area").isNull(), "null_area")
        .when(F.col("zone_id").isNull(), "unmatched_area")
        .when(F.col("demand_mw").isNull(), "null_demand")
    )
    return matched.withColumn("reason", reason)


def split_usable(kept: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match kept readings to zones; return (usable, quarantined with a reason)."""
    tagged = with_reason(kept, zones)
    usable = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull()).drop("zone", "zone_id")
    return usable, quarantine


def hourly_load(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean hourly load per zone with calendar parts (quarantined rows left out)."""
    usable, _ = split_usable(latest_readings(readings), zones)
    return hourly_from_usable(usable)


def hourly_from_usable(usable: DataFrame) -> DataFrame:
    summed = usable.groupBy("zone", "zone_id", "ts").agg(
        F.sum("demand_mw").alias("demand_mw"), F.count(F.lit(1)).cast("int").alias("channels")
    )
    return with_calendar(summed).select(*HOURLY_COLUMNS)


def ingest_load_history(
    spark: SparkSession, readings: DataFrame, zones: DataFrame, out_dir: str,
    user: str | None = None,
) -> DataFrame:
    """Write the hourly table partitioned by zone and year, stamped with the
    run user and whole-second run time, and the quarantined readings beside it.
    Returns the written hourly table read back.

    The kept reading of each channel-hour is written once (``channel_hours``)
    and both outputs are derived from it, so the raw readings are shuffled
    and sorted once and a lost executor resumes from written rows."""
    kept_path = f"{out_dir}/channel_hours"
    sinks.write_table(latest_readings(readings), kept_path)
    kept = spark.read.schema(readings.schema).parquet(kept_path)
    usable, quarantine = split_usable(kept, zones)
    hourly = hourly_from_usable(usable)
    stamp = {
        "run_user": F.lit(user or session.run_user(spark)),
        "run_ts": F.lit(session.run_time()).cast("timestamp_ntz"),
    }
    sinks.write_partitioned(hourly.withColumns(stamp), f"{out_dir}/hourly_load", ["zone", "year"])
    sinks.write_table(quarantine.withColumns(stamp), f"{out_dir}/quarantine")
    back = sinks.read_partitioned(spark, f"{out_dir}/hourly_load", hourly.schema, stamp_columns=True)
    return back.select(*HOURLY_COLUMNS)


def ingest_load_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or session.run_dir(spark, "ingest_load_history")
    return ingest_load_history(
        spark, read_table(spark, data_dir, "load_readings"),
        read_table(spark, data_dir, "grid_zones"), out_dir,
    )


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_load(read_table(spark, data_dir, "load_readings"), read_table(spark, data_dir, "grid_zones"))


# ---------------------------------------------------------------- demand inputs


def demand_monthly_peak(hourly: DataFrame) -> DataFrame:
    """Monthly mean and peak load and hours present per zone."""
    return hourly.groupBy("zone", "zone_id", "year", "month").agg(
        F.avg("demand_mw").alias("mean_mw"),
        F.max("demand_mw").alias("peak_mw"),
        F.count(F.lit(1)).cast("int").alias("hours"),
    )


def demand_monthly(monthly: DataFrame) -> DataFrame:
    """Months 1-12 as ratios to the mean of monthly means (month 13), and the
    annual peak as month 14, per zone and year.

    One grouping per zone-year gathers its (at most twelve) months with the
    year's mean and peak, and one ``inline`` emits all fourteen rows, so the
    hourly pipeline beneath runs once rather than once per output branch."""
    per_year = monthly.groupBy("zone", "year").agg(
        F.collect_list(F.struct(F.col("month").cast("int").alias("month"),
                                F.col("mean_mw").alias("value"))).alias("ms"),
        F.avg("mean_mw").alias("m"), F.max("peak_mw").alias("peak"),
    )
    m = F.col("m")
    ratios = F.transform("ms", lambda s: F.struct(
        s["month"].alias("month"), F.when(m != 0, s["value"] / m).alias("value")))
    extra = F.array(
        F.struct(F.lit(13).alias("month"), m.alias("value")),
        F.struct(F.lit(14).alias("month"), F.col("peak").alias("value")),
    )
    return per_year.select("zone", F.col("year").cast("int").alias("year"),
                           F.inline(F.concat(ratios, extra)))


def demand_hourly_shape(hourly: DataFrame, base_year: int = 2023, pad_hours: int = 192) -> DataFrame:
    """Normalised load of ``base_year`` per zone over hours 1..N, gaps 0, with
    the first ``pad_hours`` hours repeated after hour N.

    One grouping per zone gathers its peak and an hour-to-load map (at most
    one year of hours, however large the feed), and the N + pad hours are
    generated from it, so the hourly pipeline runs once."""
    base = hourly.where(F.col("year") == base_year)
    per_zone = base.groupBy("zone").agg(
        F.max("demand_mw").alias("zmax"),
        F.map_from_entries(F.collect_list(F.struct("hour_of_year", "demand_mw"))).alias("_m"),
    )
    n = hours_in_year(F.lit(base_year))
    h = F.col("hour_of_year")
    src = F.when(h > n, h - n).otherwise(h)
    grid = per_zone.select("zone", "zmax", "_m",
                           F.explode(F.sequence(F.lit(1), n + pad_hours)).alias("hour_of_year"))
    return grid.select(
        "zone", h.cast("int").alias("hour_of_year"),
        F.coalesce(F.try_divide(F.try_element_at(F.col("_m"), src), F.col("zmax")), F.lit(0.0)).alias("value"),
    )


# ------------------------------------------------------------------- forecasting


def reference_load(hourly: DataFrame) -> DataFrame:
    """Each zone's newest year of hourly load, divided by that year's peak."""
    w = Window.partitionBy("zone")
    latest = hourly.withColumn("_last", F.max("year").over(w)).where(F.col("year") == F.col("_last"))
    wy = Window.partitionBy("zone", "year")
    return latest.withColumn("_max", F.max("demand_mw").over(wy)).select(
        "zone", "year", "ts", "hour_of_year", "demand_mw",
        F.when(F.col("_max") > 0, F.col("demand_mw") / F.col("_max")).alias("shape"),
    )


def outlook_values(outlook: DataFrame, zones: DataFrame) -> DataFrame:
    """Annual energy (GWh) and load factor per zone and year, null where not given,
    from the newest update cycle of each zone's Total rows."""
    from gridframe.operators.reshape import unpivot_years

    total = outlook.where(text_key("sector") == "total")
    z = zone_keys(zones).select("zone", "_zkey")
    matched = total.join(z, text_key("area") == F.col("_zkey")).drop("_zkey")
    latest = matched.withColumn("_cyc", F.max("update_cycle").over(Window.partitionBy("zone"))).where(
        F.col("update_cycle") == F.col("_cyc")
    )
    long = unpivot_years(latest.withColumn("metric_key", text_key("metric")), ["zone", "metric_key"])
    return long.groupBy("zone", "year").agg(
        F.avg(F.when(F.col("metric_key") == "energy", F.col("value"))).alias("gwh"),
        F.avg(F.when(F.col("metric_key") == "loadfactor", F.col("value"))).alias("load_factor"),
    )


def load_targets(outlook: DataFrame, zones: DataFrame, first_year: int = 2000) -> DataFrame:
    """Zones and years with both energy and load factor."""
    return forecastable(outlook_values(outlook, zones), first_year)


def forecastable(values: DataFrame, first_year: int = 2000) -> DataFrame:
    """The rows that have all a forecast by energy and peak needs."""
    return values.where(
        F.col("gwh").isNotNull() & F.col("load_factor").isNotNull()
        & (F.col("load_factor") > 0) & (F.col("year") >= first_year)
    )


def shape_hours(reference: DataFrame) -> DataFrame:
    """Reference shapes of zones whose shape year is complete: (zone, idx from
    0 in time order, d = demand_mw), plus the shape length and first weekday."""
    # The reference rows of a zone are one year, so a window over the zone
    # counts them in the partitioning the reference already has.
    counted = reference.withColumn("_r", F.count(F.lit(1)).over(Window.partitionBy("zone")))
    return counted.where(F.col("_r") == hours_in_year(F.col("year"))).select(
        "zone", F.col("_r").cast("int").alias("shape_len"),
        jan1_weekday(F.col("year")).alias("shape_dow"),
        (F.col("hour_of_year") - 1).alias("idx"), F.col("demand_mw").alias("d"),
    )


def saved_shapes(reference: DataFrame) -> DataFrame:
    """``shape_hours`` saved to the checkpoint folder.  The forecast reads the
    shapes several times (lengths, hours, statistics, violations); they are at
    most a year of hours per zone, so saving them once is cheap and keeps the
    raw readings from being read again for each use."""
    session.checkpoint_dir(reference.sparkSession)
    return shape_hours(reference).checkpoint(eager=True)


def target_hours(targets: DataFrame, shapes: DataFrame, aligned: bool) -> tuple[DataFrame, DataFrame]:
    """The targets with the length ``n`` and first weekday ``w`` of their year, and the shape
    hours (zone, n, w, h from 0, d) that years of that kind take."""
    meta = shapes.select("zone", "shape_len", "shape_dow").distinct()
    t = targets.join(meta, "zone").withColumns({
        "n": hours_in_year(F.col("year")),
        "w": jan1_weekday(F.col("year")) if aligned else F.lit(1),
    })
    variants = t.select("zone", "shape_len", "shape_dow", "n", "w").distinct()
    h = F.col("h")
    r = F.col("shape_len")
    if aligned:
        p = (F.col("shape_dow") - 1) * 24
        i = (F.col("w") - 1) * 24 + h
        src = F.when(i < p, 168 - p + i).when(i < p + r, i - p).otherwise(i - p - 168)
    else:
        src = F.pmod(h, r)
    chosen = variants.select(
        "zone", "n", "w", "shape_len", "shape_dow",
        F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("h"),
    ).withColumn("idx", src)
    # The shape side holds at most one year of hours per zone of the zone table;
    # the planner and adaptive execution size this join from the actual rows.
    d = shapes.select("zone", "idx", "d")
    return t, chosen.join(d, ["zone", "idx"])


def _extra(targets: DataFrame) -> list[str]:
    """Columns of the targets that a forecast passes on."""
    return [c for c in targets.columns if c not in ("zone", "year", "gwh", "load_factor")]


def _curve(targets: DataFrame, shapes: DataFrame, aligned: bool) -> DataFrame:
    """Shared body of the two forecasts; see ``load_curve_factor``."""
    h = F.col("h")
    t, chosen = target_hours(targets, shapes, aligned)
    stats = chosen.groupBy("zone", "n", "w").agg(F.max("d").alias("dmax"), F.min("d").alias("dmin"), F.avg("d").alias("dmean"))
    t = t.join(stats, ["zone", "n", "w"]).where(F.col("dmax") > F.col("dmin")).drop("dmin")
    t = t.withColumns({
        "e": F.col("gwh") * 1000.0,
        "p": F.col("gwh") / 8.76 / F.col("load_factor"),
    })
    rows = t.join(chosen.select("zone", "n", "w", "h", "d"), ["zone", "n", "w"])
    load = F.col("p") - (F.col("p") - F.col("e") / F.col("n")) * (F.col("dmax") - F.col("d")) / (
        F.col("dmax") - F.col("dmean")
    )
    return rows.select(
        *_extra(targets), "zone", F.col("year").cast("int"), (h + 1).cast("int").alias("hour_of_year"),
        "h", load.alias("demand_mw"), "e", "p", "n",
    )


def load_curve_factor(targets: DataFrame, shapes: DataFrame) -> DataFrame:
    """Hourly load per zone and target year meeting energy E and peak P, from the
    shape used in time order (repeated from its start when shorter)."""
    return _curve(targets, shapes, aligned=False).select("zone", "year", "hour_of_year", "demand_mw")


def load_forecast(targets: DataFrame, shapes: DataFrame) -> DataFrame:
    """Weekday-aligned hourly forecast with calendar columns of the target year.

    ``zone`` is the zone whose shape is used; other columns of the targets are passed on."""
    out = _curve(targets, shapes, aligned=True)
    ts = F.timestamp_add("HOUR", F.col("h"), F.make_timestamp_ntz(
        F.col("year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    return out.withColumn("_ts", ts).select(
        *_extra(targets), "zone", "year", "hour_of_year",
        F.month("_ts").cast("int").alias("month"), F.dayofmonth("_ts").cast("int").alias("day"),
        F.hour("_ts").cast("int").alias("hour_of_day"), "demand_mw",
    )


def forecast_violations(targets: DataFrame, shapes: DataFrame, forecast: DataFrame) -> DataFrame:
    """Rows to review: negative forecast hours, flat shapes and E/N >= P."""
    neg = forecast.where(F.col("demand_mw") < 0).select(
        "zone", "year", "hour_of_year", F.lit("negative_hour").alias("violation"), "demand_mw")
    flat_stats = shapes.groupBy("zone").agg(F.max("d").alias("a"), F.min("d").alias("b"))
    flat = flat_stats.where(F.col("a") == F.col("b")).select(
        "zone", F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("hour_of_year"),
        F.lit("flat_shape").alias("violation"), F.lit(None).cast("double").alias("demand_mw"))
    low = targets.where(
        (F.col("gwh") * 1000.0 / hours_in_year(F.col("year"))) >= F.col("gwh") / 8.76 / F.col("load_factor")
    ).select("zone", "year", F.lit(None).cast("int").alias("hour_of_year"),
             F.lit("energy_at_or_above_peak").alias("violation"),
             F.lit(None).cast("double").alias("demand_mw"))
    return neg.unionByName(flat).unionByName(low)


def load_forecast_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    current: str | None = None,
) -> DataFrame:
    """Forecast, replace earlier forecasts of the same zones in the current
    table, archive the run under its update cycle and dataset, and write the
    violations.  Returns the forecast as written."""
    out_dir = out_dir or session.run_dir(spark, "load_forecast")
    zones = read_table(spark, data_dir, "grid_zones")
    outlook = read_table(spark, data_dir, "demand_outlook")
    hourly = hourly_load(read_table(spark, data_dir, "load_readings"), zones)
    targets = load_targets(outlook, zones)
    shapes = saved_shapes(reference_load(hourly))
    forecast = load_forecast(targets, shapes)
    labels = _forecast_labels(outlook, zones)
    written = f"{out_dir}/forecast_batch"
    sinks.write_table(forecast, written)
    batch = spark.read.parquet(written)
    if current:
        merged = sinks.replace_by_key(spark.read.parquet(current), batch, ["zone"])
        sinks.write_table(merged, f"{out_dir}/forecast_current")
    else:
        sinks.write_table(batch, f"{out_dir}/forecast_current")
    sinks.archive(batch.join(F.broadcast(labels), "zone"), f"{out_dir}/forecast_archive",
                  ["cycle", "dataset"])
    sinks.write_table(forecast_violations(targets, shapes, batch), f"{out_dir}/forecast_violations")
    return spark.read.parquet(f"{out_dir}/forecast_current").select(
        "zone", "year", "hour_of_year", "month", "day", "hour_of_day", "demand_mw")


def _forecast_labels(outlook: DataFrame, zones: DataFrame) -> DataFrame:
    z = zone_keys(zones).select("zone", "_zkey")
    total = outlook.where(text_key("sector") == "total").join(z, text_key("area") == F.col("_zkey"))
    return total.groupBy("zone").agg(
        F.max(F.struct("update_cycle", clean_text("dataset_name").alias("dataset_name"))).alias("s")
    ).select("zone", F.col("s.update_cycle").alias("cycle"), F.col("s.dataset_name").alias("dataset"))


# ------------------------------------------------------------------ job wrappers


def demand_monthly_peak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_monthly_peak(_hourly(spark, data_dir))


def demand_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_monthly(demand_monthly_peak(_hourly(spark, data_dir)))


def demand_hourly_shape_job(spark: SparkSession, data_dir: str, base_year: int = 2023) -> DataFrame:
    return demand_hourly_shape(_hourly(spark, data_dir), base_year)


def reference_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference_load(_hourly(spark, data_dir))


def _targets_shapes(spark: SparkSession, data_dir: str):
    zones = read_table(spark, data_dir, "grid_zones")
    hourly = hourly_load(read_table(spark, data_dir, "load_readings"), zones)
    targets = load_targets(read_table(spark, data_dir, "demand_outlook"), zones)
    return targets, saved_shapes(reference_load(hourly))


def load_curve_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_curve_factor(*_targets_shapes(spark, data_dir))


def annual_peak(forecast: DataFrame) -> DataFrame:
    """Peak of the forecast per zone and year, in long form."""
    return forecast.groupBy("zone", "year").agg(F.max("demand_mw").alias("peak_mw"))


def annual_peak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_peak(load_forecast(*_targets_shapes(spark, data_dir)))


def load_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_forecast_job(spark, data_dir)


# ------------------------------------------------------------- reference SQL
# Independent DuckDB statements of what the load jobs return, over views named
# as the input tables.  The tests compare each job with its statement.

_KEY = "lower(trim(replace({c}, chr(160), ' ')))"

_HOURLY_CTE = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel_id, ts
                               ORDER BY loaded_at DESC, reading_id DESC) AS rn
  FROM load_readings),
usable AS (
  SELECT z.zone, z.zone_id, k.ts, k.demand_mw
  FROM ranked k JOIN grid_zones z ON {_KEY.format(c='k.area')} = {_KEY.format(c='z.zone')}
  WHERE k.rn = 1 AND k.demand_mw IS NOT NULL),
hourly AS (
  SELECT zone, zone_id, ts, sum(demand_mw) AS demand_mw, count(*)::INT AS channels,
         year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day,
         hour(ts)::INT AS hour_of_day, isodow(ts)::INT AS day_of_week,
         ((dayofyear(ts) - 1) * 24 + hour(ts) + 1)::INT AS hour_of_year
  FROM usable GROUP BY zone, zone_id, ts),
monthly AS (
  SELECT zone, zone_id, year, month, avg(demand_mw) AS mean_mw, max(demand_mw) AS peak_mw,
         count(*)::INT AS hours
  FROM hourly GROUP BY zone, zone_id, year, month)
"""

HOURLY_LOAD_SQL = _HOURLY_CTE + """
SELECT zone, zone_id, ts, demand_mw, channels, year, month, day, hour_of_day, day_of_week,
       hour_of_year FROM hourly
"""

DEMAND_MONTHLY_PEAK_SQL = _HOURLY_CTE + "SELECT * FROM monthly"

DEMAND_MONTHLY_SQL = _HOURLY_CTE + """,
yearly AS (SELECT zone, year, avg(mean_mw) AS m, max(peak_mw) AS peak FROM monthly GROUP BY zone, year)
SELECT m.zone, m.year, m.month, CASE WHEN y.m <> 0 THEN m.mean_mw / y.m END AS value
FROM monthly m JOIN yearly y USING (zone, year)
UNION ALL SELECT zone, year, 13, m FROM yearly
UNION ALL SELECT zone, year, 14, peak FROM yearly
"""

DEMAND_HOURLY_SHAPE_SQL = _HOURLY_CTE + """,
base AS (SELECT * FROM hourly WHERE year = 2023),
peaks AS (SELECT zone, max(demand_mw) AS zmax FROM base GROUP BY zone),
grid AS (SELECT zone, zmax, h::INT AS hour_of_year,
                (CASE WHEN h > 8760 THEN h - 8760 ELSE h END)::INT AS src
         FROM peaks, range(1, 8760 + 192 + 1) t(h))
SELECT g.zone, g.hour_of_year, coalesce(b.demand_mw / g.zmax, 0.0) AS value
FROM grid g LEFT JOIN base b ON b.zone = g.zone AND b.hour_of_year = g.src
"""

_REFERENCE_CTE = _HOURLY_CTE + """,
latest AS (SELECT zone, max(year) AS year FROM hourly GROUP BY zone),
rows AS (SELECT h.* FROM hourly h JOIN latest USING (zone, year)),
peak AS (SELECT zone, max(demand_mw) AS mx FROM rows GROUP BY zone),
ref AS (
  SELECT r.zone, r.year, r.ts, r.hour_of_year, r.demand_mw,
         CASE WHEN p.mx > 0 THEN r.demand_mw / p.mx END AS shape
  FROM rows r JOIN peak p USING (zone))
"""

REFERENCE_LOAD_SQL = _REFERENCE_CTE + "SELECT * FROM ref"

_FORECAST_CTE = _REFERENCE_CTE + f""",
complete AS (
  SELECT zone, min(year) AS shape_year, count(*) AS r_len FROM ref GROUP BY zone
  HAVING count(*) = (CASE WHEN (min(year) % 4 = 0 AND min(year) % 100 <> 0) OR min(year) % 400 = 0
                     THEN 8784 ELSE 8760 END)),
shape AS (SELECT ref.zone, ref.hour_of_year - 1 AS idx, ref.demand_mw AS d, c.r_len,
                 isodow(make_date(c.shape_year, 1, 1)) AS r_dow
          FROM ref JOIN complete c USING (zone)),
outlook AS (
  SELECT o.*, z.zone FROM demand_outlook o
  JOIN grid_zones z ON {_KEY.format(c='o.area')} = {_KEY.format(c='z.zone')}
  WHERE {_KEY.format(c='o.sector')} = 'total'),
newest AS (SELECT * FROM outlook WHERE update_cycle = (SELECT max(update_cycle) FROM outlook x WHERE x.zone = outlook.zone)),
long AS (
  SELECT zone, {_KEY.format(c='metric')} AS metric, CAST(substr(name, 2) AS INT) AS year, value
  FROM (UNPIVOT newest ON COLUMNS('^y[0-9]{{4}}$') INTO NAME name VALUE value)),
targets AS (
  SELECT zone, year, avg(value) FILTER (WHERE metric = 'energy') AS gwh,
         avg(value) FILTER (WHERE metric = 'loadfactor') AS lf
  FROM long GROUP BY zone, year
  HAVING gwh IS NOT NULL AND lf IS NOT NULL AND lf > 0 AND year >= 2000),
tgt AS (
  SELECT t.*, s.r_len, s.r_dow,
         (CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784 ELSE 8760 END) AS n,
         isodow(make_date(year, 1, 1)) AS w
  FROM targets t JOIN (SELECT DISTINCT zone, r_len, r_dow FROM shape) s USING (zone)),
"""

_HOURS = "hours AS (SELECT tgt.*, h, {src} AS src FROM tgt, range(0, 8784) t(h) WHERE h < n)\n"

_CURVE_BODY = """,
picked AS (SELECT hours.*, s.d FROM hours JOIN shape s ON s.zone = hours.zone AND s.idx = hours.src),
stats AS (SELECT zone, year, max(d) AS dmax, min(d) AS dmin, avg(d) AS dmean FROM picked GROUP BY zone, year),
curve AS (
  SELECT p.zone, p.year::INT AS year, (p.h + 1)::INT AS hour_of_year, p.h,
         (p.gwh / 8.76 / p.lf) - ((p.gwh / 8.76 / p.lf) - p.gwh * 1000.0 / p.n)
           * (s.dmax - p.d) / (s.dmax - s.dmean) AS demand_mw
  FROM picked p JOIN stats s USING (zone, year) WHERE s.dmax > s.dmin)
"""

LOAD_CURVE_FACTOR_SQL = _FORECAST_CTE + _HOURS.format(src="h % r_len") + _CURVE_BODY + """
SELECT zone, year, hour_of_year, demand_mw FROM curve
"""

_ALIGNED_SRC = """(CASE WHEN (w - 1) * 24 + h < (r_dow - 1) * 24
        THEN 168 - (r_dow - 1) * 24 + (w - 1) * 24 + h
      WHEN (w - 1) * 24 + h < (r_dow - 1) * 24 + r_len
        THEN (w - 1) * 24 + h - (r_dow - 1) * 24
      ELSE (w - 1) * 24 + h - (r_dow - 1) * 24 - 168 END)"""

LOAD_FORECAST_SQL = _FORECAST_CTE + _HOURS.format(src=_ALIGNED_SRC) + _CURVE_BODY + """
SELECT zone, year, hour_of_year,
       month(make_timestamp(year, 1, 1, 0, 0, 0) + h * INTERVAL 1 HOUR)::INT AS month,
       day(make_timestamp(year, 1, 1, 0, 0, 0) + h * INTERVAL 1 HOUR)::INT AS day,
       hour(make_timestamp(year, 1, 1, 0, 0, 0) + h * INTERVAL 1 HOUR)::INT AS hour_of_day,
       demand_mw
FROM curve
"""

ANNUAL_PEAK_SQL = _FORECAST_CTE + _HOURS.format(src=_ALIGNED_SRC) + _CURVE_BODY + """
SELECT zone, year, max(demand_mw) AS peak_mw FROM curve GROUP BY zone, year
"""
