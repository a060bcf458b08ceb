"""Readers for the planning tables, each with a declared schema.

Long tables are read with the schema below, so a changed upstream file fails
at the scan instead of deep in a job.  Wide analyst sheets have a fixed set of
label columns plus one nullable double column per year (``y2011`` ...); the
labels are declared and the year columns are whatever ``y<4 digits>`` columns
the file holds.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "grid_zones": _schema(
        ("zone_id", I), ("zone", S), ("province", S), ("market", S), ("country", S)
    ),
    "line_register": _schema(
        ("line_id", S), ("line_name", S), ("status", S), ("interconnection", S),
        ("from_province", S), ("from_region", S), ("to_province", S), ("to_region", S),
        ("profile", S), ("adjusted_cap", D), ("model_start", S), ("remarks", S),
    ),
    "renewable_shapes": _schema(
        ("level", S), ("level_name", S), ("shape_type", S), ("shape_name", S),
        ("ts", TS), ("shape", D),
    ),
    "plant_register": _schema(
        ("plant_id", L), ("name", S), ("plant_type", S), ("plant_tech", S), ("fuel", S),
        ("second_fuel", S), ("status", S), ("start_date", DT), ("end_date", DT),
        ("available_mw", D), ("heat_rate", D), ("province", S), ("zone", S),
        ("market", S), ("country", S), ("updated_at", TS),
    ),
    "register_edits": _schema(
        ("edit_id", L), ("batch_id", L), ("action", S), ("plant_id", L), ("name", S),
        ("plant_type", S), ("plant_tech", S), ("fuel", S), ("status", S),
        ("start_date", DT), ("end_date", DT), ("available_mw", D), ("heat_rate", D),
        ("zone", S), ("market", S), ("country", S), ("submitted_at", TS),
    ),
    "load_readings": _schema(
        ("reading_id", L), ("channel_id", L), ("area", S), ("ts", TS),
        ("demand_mw", D), ("quality", S), ("loaded_at", TS),
    ),
    "load_archive": _schema(
        ("reading_id", L), ("channel_id", L), ("area", S), ("ts", TS),
        ("demand_mw", D), ("quality", S), ("loaded_at", TS),
    ),
    "hydro_sheets": _schema(
        ("sheet", S), ("level_name", S), ("level", S), ("shape_name", S), ("shape_year", I),
        *((f"m{m}", D) for m in range(1, 13)), ("country", S), ("minimum", D), ("maximum", D),
        ("energy_shift_method", S), ("sus_maximum", D), ("sus_number", I),
    ),
    "market_rules": _schema(
        ("rule_no", L), ("country", S), ("market", S), ("zone", S), ("plant_type", S), ("fuel", S),
        ("min_capacity_pct", D), ("fuel_override", S),
    ),
    "zone_prices": _schema(
        ("result_id", L), ("run_id", L), ("name", S), ("condition", S),
        ("time_period", S), ("report_year", I), ("report_month", I),
        ("report_hour", I), ("price", D),
    ),
    "group_output": _schema(
        ("result_id", L), ("run_id", L), ("name", S), ("zone", S), ("primary_fuel", S),
        ("time_period", S), ("report_year", I), ("report_month", I),
        ("capacity_mw", D), ("output_mwh", D),
    ),
}

# Label columns of the wide sheets; the year columns follow them.
WIDE_LABELS: dict[str, T.StructType] = {
    "assumption_sheets": _schema(
        ("sheet", S), ("level_name", S), ("level", S), ("plant_type", S),
        ("plant_tech", S), ("pollutant", S),
    ),
    "fuel_sheet": _schema(
        ("level_name", S), ("level", S), ("fuel_name", S), ("description", S),
        ("fuel_type", S), ("metric", S), ("units", S),
    ),
    "demand_outlook": _schema(
        ("dataset_id", L), ("update_cycle", S), ("dataset_name", S), ("country", S),
        ("area", S), ("metric", S), ("sector", S), ("units", S),
    ),
    "newbuild_sheet": _schema(
        ("zone", S), ("plant_type", S), ("plant_tech", S), ("fuel", S), ("build_group", S),
    ),
    "wheeling_tariffs": _schema(
        ("link_name", S), ("source_province", S), ("source_grid", S),
        ("destination_province", S), ("destination_grid", S),
    ),
}

# Columns every input must carry (year columns excluded), checked before a run.
REQUIRED: dict[str, list[str]] = {
    **{name: [f.name for f in schema.fields] for name, schema in SCHEMAS.items()},
    **{name: [f.name for f in schema.fields] for name, schema in WIDE_LABELS.items()},
}

YEAR_COLUMN = re.compile(r"^y(\d{4})$")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def year_columns(df: DataFrame) -> list[str]:
    """Names of the ``y<year>`` columns of a wide sheet, in year order."""
    cols = [c for c in df.columns if YEAR_COLUMN.match(c)]
    return sorted(cols, key=lambda c: int(c[1:]))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table.  Long tables use their declared schema; wide sheets get
    their declared labels plus the file's year columns cast to double."""
    path = table_path(data_dir, name)
    if name in SCHEMAS:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    if name in WIDE_LABELS:
        raw = spark.read.parquet(path)
        years = year_columns(raw)
        schema = T.StructType(
            list(WIDE_LABELS[name].fields) + [T.StructField(y, D, True) for y in years]
        )
        return spark.read.schema(schema).parquet(path)
    return spark.read.parquet(path)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema its file declares (used by input checks)."""
    return spark.read.parquet(table_path(data_dir, name))
