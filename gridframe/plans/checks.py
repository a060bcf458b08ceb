"""Input checks run before a job, and the metered-load quality report."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridframe.functions.text import clean_text, text_key
from gridframe.operators.joins import bounded_broadcast
from gridframe.sources.tables import REQUIRED, read_raw, read_table
from gridframe.plans.sqltext import clean, key

INPUT_TABLES = [
    "grid_zones", "assumption_sheets", "fuel_sheet", "demand_outlook", "line_register",
    "wheeling_tariffs", "renewable_shapes", "plant_register", "register_edits", "load_readings",
]

PROBLEM_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("problem", T.StringType()),
    T.StructField("column", T.StringType()),
])


class InputProblems(RuntimeError):
    """Raised to stop a run when an input fails its checks."""


def _name_key(name: str) -> str:
    return re.sub(r"\s+", " ", name.replace(" ", " ")).strip().lower()


def check_inputs(spark: SparkSession, tables: dict[str, DataFrame],
                 required: dict[str, Sequence[str]] = REQUIRED) -> DataFrame:
    """One row per (table, problem): a missing required column or an empty table.

    Column names match ignoring case and repeated or surrounding spaces.
    Emptiness is tested with one ``limit(1)`` per table in a single job."""
    rows = []
    for name, df in tables.items():
        have = {_name_key(c) for c in df.columns}
        for col in required.get(name, []):
            if _name_key(col) not in have:
                rows.append((name, "missing_column", col))
    problems = spark.createDataFrame(rows, PROBLEM_SCHEMA)
    present = None
    for name, df in tables.items():
        one = df.limit(1).select(F.lit(name).alias("table_name"))
        present = one if present is None else present.unionByName(one)
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    empty = names.join(present, "table_name", "left_anti").select(
        "table_name", F.lit("empty").alias("problem"), F.lit(None).cast("string").alias("column"))
    return problems.unionByName(empty)


def require_inputs(problems: DataFrame) -> None:
    """Stop the run when any problem was reported."""
    found = problems.collect()
    if found:
        raise InputProblems("; ".join(f"{r.table_name}: {r.problem} {r.column or ''}".strip() for r in found))


def check_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_inputs(spark, {n: read_raw(spark, data_dir, n) for n in INPUT_TABLES})


def load_quality_report(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Per channel and year: rows, copies, revisions, blank and negative
    values, hours present and missing, and rows with no zone.

    Only the distinct readings and hours must be told apart across tasks, so
    their keys alone are shuffled.  Everything else, the area's text among it,
    adds up per channel, year and area where it is read, which leaves a few
    rows to match with zones.  Each grouping combines map-side before its
    shuffle: a hot channel or a reading copied many times moves as a few rows,
    never as one oversized partition."""
    z = bounded_broadcast(zones.select(text_key("zone").alias("_zkey")).distinct()).withColumn("_zone", F.lit(True))
    year = F.year("ts").cast("int").alias("year")
    per_area = readings.groupBy("channel_id", year, "area").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("demand_mw").isNull()).alias("null_values"),
        F.count_if(F.col("demand_mw") < 0).alias("negative_values"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.max(F.struct("loaded_at", "reading_id")).alias("_loaded"),
    ).join(z, text_key("area") == F.col("_zkey"), "left").withColumns({
        "unmatched": F.when(F.col("_zone").isNull(), F.col("rows")).otherwise(0),
        "last": F.when(F.col("area").isNotNull(), F.struct("_loaded", clean_text("area").alias("a"))),
    }).drop("area", "_loaded", "_zkey", "_zone")
    per_hour = readings.select("channel_id", "ts", "reading_id").distinct().groupBy("channel_id", "ts").agg(
        F.count(F.lit(1)).alias("_ids"))
    per_year = per_hour.groupBy("channel_id", year).agg(F.sum("_ids").alias("_ids"), F.count(F.lit(1)).alias("hours"))
    sums = ["rows", "null_values", "negative_values", "unmatched", "_ids", "hours"]
    out = per_area.unionByName(per_year, allowMissingColumns=True).groupBy("channel_id", "year").agg(
        *(F.sum(c).alias(c) for c in sums),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.max("last").alias("last"),
    )
    # Subtracted as they stand: through the session's time zone, clock changes would add or lose hours.
    between = F.col("_last") - F.col("_first")
    span = F.extract(F.lit("DAY"), between).cast("long") * 24 + F.extract(F.lit("HOUR"), between) + 1
    return out.select(
        "channel_id", "year", F.col("last.a").alias("area"),
        F.col("rows").cast("long"), (F.col("rows") - F.col("_ids")).cast("long").alias("repeated"),
        (F.col("_ids") - F.col("hours")).cast("long").alias("revised"),
        F.col("null_values").cast("long"), F.col("negative_values").cast("long"),
        F.col("hours").cast("long"), (span - F.col("hours")).cast("long").alias("missing_hours"),
        F.col("unmatched").cast("long"),
    )


def load_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_quality_report(read_table(spark, data_dir, "load_readings"), read_table(spark, data_dir, "grid_zones"))



# ------------------------------------------------------------- reference SQL
# DuckDB statement of the metered-load quality report.


LOAD_QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT l.*, year(l.ts)::INT AS year, z.zk IS NOT NULL AS matched
  FROM load_readings l LEFT JOIN (SELECT DISTINCT {key('zone')} AS zk FROM grid_zones) z
    ON {key('l.area')} = z.zk)
SELECT channel_id, year,
       max({{'l': loaded_at, 'r': reading_id, 'a': {clean('area')}}}) FILTER (WHERE area IS NOT NULL).a AS area,
       count(*) AS rows, count(*) - count(DISTINCT reading_id) AS repeated,
       count(DISTINCT reading_id) - count(DISTINCT ts) AS revised,
       count(*) FILTER (WHERE demand_mw IS NULL) AS null_values,
       count(*) FILTER (WHERE demand_mw < 0) AS negative_values,
       count(DISTINCT ts) AS hours,
       CAST((epoch(max(ts)) - epoch(min(ts))) / 3600 AS BIGINT) + 1 - count(DISTINCT ts) AS missing_hours,
       count(*) FILTER (WHERE NOT matched) AS unmatched
FROM r GROUP BY channel_id, year
"""


def _check_inputs_sql() -> str:
    """Required columns absent from each input view (names compared in
    lower case with runs of spaces made one), and empty input tables."""
    required = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS col" for t in INPUT_TABLES for c in REQUIRED.get(t, []))
    empty = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, 'empty' AS problem, NULL::VARCHAR AS \"column\" "
        f"WHERE NOT EXISTS (SELECT 1 FROM {t})" for t in INPUT_TABLES)
    return f"""
WITH required AS ({required}),
have AS (
  SELECT table_name, lower(trim(regexp_replace(replace(column_name, chr(160), ' '), '\\s+', ' ', 'g'))) AS col
  FROM information_schema.columns)
SELECT r.table_name, 'missing_column' AS problem, r.col AS "column"
FROM required r WHERE NOT EXISTS (
  SELECT 1 FROM have h WHERE h.table_name = r.table_name AND h.col = lower(r.col))
UNION ALL {empty}
"""


CHECK_INPUTS_SQL = _check_inputs_sql()
