"""Reports on dispatch-model results: zone prices, group output, fuel output.

Results are keyed by model run; every report groups by run first, so runs
never mix.  Sums and means combine map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe import session
from gridframe.functions.text import base_fuel, split_group_name
from gridframe.sources import sinks
from gridframe.sources.tables import read_raw, read_table, table_path

PRICE_KEY = ["run_id", "name", "condition", "report_year", "report_month", "report_hour"]


def reduce_price_keys(prices: DataFrame) -> DataFrame:
    """One price per key: the greatest non-null one (null if all are null)."""
    return prices.groupBy(*PRICE_KEY).agg(F.max("price").alias("price"))


def zone_price_matrix(prices: DataFrame) -> DataFrame:
    """Average-condition price per run, year, month, hour and zone (long form)."""
    avg = prices.where(F.col("condition") == "Average")
    return reduce_price_keys(avg).select(
        "run_id", "report_year", "report_month", "report_hour", F.col("name").alias("zone"), "price")


def zone_price_wide(matrix: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Display form of the matrix: one column per zone in ``zones``."""
    return matrix.groupBy("run_id", "report_year", "report_month", "report_hour").pivot(
        "zone", list(zones)).agg(F.max("price"))


def zone_price_summary(prices: DataFrame) -> DataFrame:
    """Monthly average, peak-condition and maximum prices per run and zone."""
    p = reduce_price_keys(prices)
    is_avg = F.col("condition") == "Average"
    is_peak = F.col("condition") == "Peak"
    return p.groupBy("run_id", F.col("name").alias("zone"), "report_year", "report_month").agg(
        F.avg(F.when(is_avg, F.col("price"))).alias("avg_price"),
        F.avg(F.when(is_peak, F.col("price"))).alias("peak_price"),
        F.max(F.when(is_avg, F.col("price"))).alias("max_price"),
        F.sum(F.when(is_avg & (F.col("price") < 0), 1).otherwise(0)).cast("long").alias("negative_hours"),
    )


def group_report(output: DataFrame) -> DataFrame:
    """Capacity and output per run, period, technology and zone of the group name.

    Rows are summed per name first, so that names are shuffled and split once for each period,
    and counting the rows left counts the distinct names."""
    period = ["run_id", "time_period", "report_year", "report_month"]
    by_name = output.groupBy(*period, "name").agg(
        F.sum("capacity_mw").alias("capacity_mw"), F.sum("output_mwh").alias("output_mwh"))
    tech, zone = split_group_name("name")
    return by_name.groupBy(*period, tech.alias("technology"), zone.alias("zone")).agg(
        F.sum("capacity_mw").alias("capacity_mw"),
        F.coalesce(F.sum("output_mwh"), F.lit(0.0)).alias("output_mwh"),
        F.count("name").alias("groups"),
    )


def fuel_report(output: DataFrame) -> DataFrame:
    """Generation per run, period, zone and base fuel."""
    g = output.withColumn("base_fuel", base_fuel("primary_fuel"))
    return g.groupBy("run_id", "time_period", "report_year", "report_month", "zone", "base_fuel").agg(
        F.coalesce(F.sum("output_mwh"), F.lit(0.0)).alias("generation_mwh"),
        F.count(F.lit(1)).alias("rows"),
    )


def group_revenue(output: DataFrame, summary: DataFrame) -> DataFrame:
    """Monthly output of each resource group, valued at its zone's average price in the same run.

    Zones compare without spaces; groups without a price stay."""
    keys = ["run_id", "report_year", "report_month"]
    prices = summary.groupBy(*keys, _zone_key("zone").alias("_zone")).agg(F.avg("avg_price").alias("price"))
    monthly = output.where(F.col("time_period") == "Monthly").groupBy(*keys, "name", "zone").agg(F.sum("output_mwh").alias("output_mwh"))
    return monthly.withColumn("_zone", _zone_key("zone")).join(prices, [*keys, "_zone"], "left").select(
        *keys, "name", "zone", "output_mwh", "price", (F.col("output_mwh") * F.col("price")).alias("revenue"))


def run_changes(output: DataFrame, summary: DataFrame) -> DataFrame:
    """Yearly generation and price of each run and zone, and their change since the run before.

    The run before is the last earlier one with any result for the zone and year.  Zones compare
    without spaces and are returned that way."""
    key = ["run_id", "zone", "report_year"]
    made = output.where(F.col("time_period") == "Annual").groupBy("run_id", _zone_key("zone").alias("zone"), "report_year").agg(
        F.sum("output_mwh").alias("generation_mwh"))
    paid = summary.groupBy("run_id", _zone_key("zone").alias("zone"), "report_year").agg(F.avg("avg_price").alias("price"))
    both = made.unionByName(paid, allowMissingColumns=True).groupBy(*key).agg(
        F.max("generation_mwh").alias("generation_mwh"), F.max("price").alias("price"))
    runs = Window.partitionBy("zone", "report_year").orderBy("run_id")
    return both.select(*key, "generation_mwh", "price", F.lag("run_id").over(runs).alias("previous_run_id"),
                       *((F.col(c) - F.lag(c).over(runs)).alias(name) for c, name in (("generation_mwh", "generation_change"), ("price", "price_change"))))


def _zone_key(zone: str) -> F.Column:
    return F.lower(F.translate(zone, " \u00a0", ""))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def export_reports(
    spark: SparkSession, data_dir: str, out_dir: str,
    tables: Sequence[str] = ("zone_prices", "group_output"), years: Sequence[int] = (2030, 2040),
) -> DataFrame:
    """Write each existing result table's rows for ``years`` as quoted CSV
    with a header, one folder per table; return rows written per table."""
    written = []
    for name in tables:
        if not _exists(spark, table_path(data_dir, name)):
            continue
        df = read_raw(spark, data_dir, name).where(F.col("report_year").isin(list(years)))
        target = f"{out_dir}/{name}"
        sinks.export_csv(df, target)
        written.append(df.agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("table_name"), "rows"))
    if not written:
        return spark.createDataFrame([], "table_name string, rows bigint")
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out


def zone_price_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_price_matrix(read_table(spark, data_dir, "zone_prices"))


def zone_price_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_price_summary(read_table(spark, data_dir, "zone_prices"))


def group_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_revenue(read_table(spark, data_dir, "group_output"), zone_price_summary_job(spark, data_dir))


def run_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_changes(read_table(spark, data_dir, "group_output"), zone_price_summary_job(spark, data_dir))


def group_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_report(read_table(spark, data_dir, "group_output"))


def fuel_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuel_report(read_table(spark, data_dir, "group_output"))


def export_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_reports(spark, data_dir, session.run_dir(spark, "export_reports"))


# ------------------------------------------------------------- reference SQL
# DuckDB statements of what the report jobs return, over views named as the
# result tables.

_REDUCED = """
WITH reduced AS (
  SELECT run_id, name, condition, report_year, report_month, report_hour, max(price) AS price
  FROM zone_prices GROUP BY run_id, name, condition, report_year, report_month, report_hour)
"""

ZONE_PRICE_MATRIX_SQL = _REDUCED + """
SELECT run_id, report_year, report_month, report_hour, name AS zone, price
FROM reduced WHERE condition = 'Average'
"""

ZONE_PRICE_SUMMARY_SQL = _REDUCED + """
SELECT run_id, name AS zone, report_year, report_month,
       avg(price) FILTER (WHERE condition = 'Average') AS avg_price,
       avg(price) FILTER (WHERE condition = 'Peak') AS peak_price,
       max(price) FILTER (WHERE condition = 'Average') AS max_price,
       count(*) FILTER (WHERE condition = 'Average' AND price < 0) AS negative_hours
FROM reduced GROUP BY run_id, name, report_year, report_month
"""

RUN_CHANGES_SQL = ZONE_PRICE_SUMMARY_SQL.replace("SELECT run_id, name AS zone", ", summary AS (SELECT run_id, name AS zone") + """),
made AS (
  SELECT run_id, lower(replace(replace(zone, ' ', ''), chr(160), '')) AS zone, report_year, sum(output_mwh) AS generation_mwh
  FROM group_output WHERE time_period = 'Annual' GROUP BY ALL),
paid AS (
  SELECT run_id, lower(replace(replace(zone, ' ', ''), chr(160), '')) AS zone, report_year, avg(avg_price) AS price
  FROM summary GROUP BY ALL),
results AS (SELECT * FROM made FULL JOIN paid USING (run_id, zone, report_year)),
before AS (
  SELECT a.run_id, a.zone, a.report_year, max(b.run_id) AS previous_run_id
  FROM results a JOIN results b ON a.zone = b.zone AND a.report_year = b.report_year AND b.run_id < a.run_id GROUP BY ALL)
SELECT r.run_id, r.zone, r.report_year, r.generation_mwh, r.price, previous_run_id,
       r.generation_mwh - p.generation_mwh AS generation_change, r.price - p.price AS price_change
FROM results r LEFT JOIN before b USING (run_id, zone, report_year)
LEFT JOIN results p ON p.run_id = previous_run_id AND p.zone = r.zone AND p.report_year = r.report_year
"""

GROUP_REPORT_SQL = """
WITH parts AS (
  SELECT *, length(name) - length(replace(name, '_', '')) AS n, strpos(name, '_') AS p1
  FROM group_output),
split AS (
  SELECT *, p1 + strpos(substr(name, p1 + 1), '_') AS p2 FROM parts)
SELECT run_id, time_period, report_year, report_month,
       CASE WHEN n >= 2 THEN substr(name, 1, p2 - 1) WHEN n = 1 THEN substr(name, 1, p1 - 1) ELSE name END
         AS technology,
       CASE WHEN n >= 2 THEN substr(name, p2 + 1) WHEN n = 1 THEN substr(name, p1 + 1) END AS zone,
       sum(capacity_mw) AS capacity_mw, coalesce(sum(output_mwh), 0) AS output_mwh,
       count(DISTINCT name) AS groups
FROM split GROUP BY ALL
"""

FUEL_REPORT_SQL = """
SELECT run_id, time_period, report_year, report_month, zone,
       CASE WHEN primary_fuel = 'Sun_Dist' OR strpos(primary_fuel, '_') = 0 THEN primary_fuel
            ELSE substr(primary_fuel, strpos(primary_fuel, '_') + 1) END AS base_fuel,
       coalesce(sum(output_mwh), 0) AS generation_mwh, count(*) AS rows
FROM group_output GROUP BY ALL
"""

EXPORT_REPORTS_SQL = """
SELECT 'zone_prices' AS table_name, count(*) AS rows FROM zone_prices WHERE report_year IN (2030, 2040)
UNION ALL
SELECT 'group_output', count(*) FROM group_output WHERE report_year IN (2030, 2040)
"""
