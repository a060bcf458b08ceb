"""Transmission lines read out of many analysts' sheets, each laid out a little differently.

Sheets come as one cell table (see ``gridframe.sources.sheets``).  Titles may stand above the
header, rows and columns may be empty, and columns come in any order and under several names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.text import blank_to_null
from gridframe.plans.transmission import lenient_start_year
from gridframe.sources.sheets import SHEET

COLUMNS = ["line_id", "line_name", "status", "interconnection", "from_province", "from_region", "to_province", "to_region",
           "profile", "adjusted_cap", "model_start", "remarks"]
#: Other headings of a column.
ALSO_CALLED = {
    "Source province": "from_province", "Destination province": "to_province",
    "Source regional grid": "from_region", "Destination regional grid": "to_region",
}
#: Columns without which a sheet can't be used.
REQUIRED = ["from_province", "to_province", "adjusted_cap", "model_start"]
PROVINCES = ["from_province", "to_province"]
#: The header stands within so many rows that aren't empty.
HEADER_WITHIN = 15


def plain(heading: str) -> str:
    """Letters and digits of a heading, in lower case."""
    return "".join(c for c in heading.lower() if c.isascii() and c.isalnum())


def column_name(heading: Column) -> Column:
    """The column that a heading stands for, whatever its case and spacing; null if none."""
    known = {plain(c): c for c in COLUMNS} | {plain(h): c for h, c in ALSO_CALLED.items()}
    names = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    return F.try_element_at(names, F.regexp_replace(F.lower(heading), "[^a-z0-9]", ""))


def line_headers(cells: DataFrame) -> DataFrame:
    """(file, sheet, header_row) of each sheet whose first rows hold one that names a province column."""
    first = cells.where(F.col("name").isin(PROVINCES)).groupBy(*SHEET).agg(F.min("row").alias("header_row"))
    above = cells.join(first, SHEET).where("row <= header_row").groupBy(*SHEET, "header_row").agg(F.count_distinct("row").alias("n"))
    return above.where(F.col("n") <= HEADER_WITHIN).drop("n")


def line_columns(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """(file, sheet, col, name, body_row) of each known column, and the row its values begin at.

    A heading that is blank in the header row may stand in the row below, which then holds no line.
    Of columns with one heading the first counts."""
    top = cells.join(headers, SHEET).where("row between header_row and header_row + 1")
    heading = F.min_by(F.struct("row", "name"), "row")
    found = top.groupBy(*SHEET, "header_row", "col").agg(heading.alias("h")).where("h.name is not null")
    named = found.groupBy(*SHEET, "header_row", F.col("h.name").alias("name")).agg(F.min("col").alias("col"), F.max("h.row").alias("last"))
    ends = named.groupBy(*SHEET).agg((F.max("last") + 1).alias("body_row"))
    return named.join(ends, SHEET).select(*SHEET, "col", "name", "body_row")


def read_line_sheets(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of all usable sheets, and (file, sheet, missing) of the others.

    ``missing`` lists the required columns a sheet lacks, or says ``header``.  Every row with a
    value in a known column is a line, repeats included."""
    filled = cells.withColumn("value", blank_to_null("value")).where("value is not null").withColumn("name", column_name(F.col("value")))
    columns = line_columns(filled, line_headers(filled))
    has = columns.groupBy(*SHEET).agg(F.collect_set("name").alias("has"))
    lacks = F.array_except(F.array(*map(F.lit, REQUIRED)), F.coalesce("has", F.array().cast("array<string>")))
    missing = F.when(F.col("has").isNull(), F.lit("header")).otherwise(F.array_join(lacks, ", "))
    judged = cells.select(*SHEET).distinct().join(has, SHEET, "left").select(*SHEET, missing.alias("missing"))
    usable = columns.join(judged.where("missing = ''").select(*SHEET), SHEET)
    body = filled.drop("name").join(usable, [*SHEET, "col"]).where("row >= body_row")
    rows = body.groupBy(*SHEET, "row").pivot("name", COLUMNS).agg(F.first("value"))
    kept = {"adjusted_cap": F.col("adjusted_cap").try_cast("double").alias("adjusted_cap"), "model_start": lenient_start_year("model_start").alias("start_year")}
    return rows.select(*(kept.get(c, F.col(c)) for c in COLUMNS)), judged.where("missing <> ''")


def ingest_line_sheets(cells: DataFrame, out_dir: str) -> DataFrame:
    """Writes the lines and the sheets set aside to ``out_dir``, and returns the lines."""
    lines, unusable = read_line_sheets(cells)
    unusable.write.parquet(f"{out_dir}/unusable_sheets")
    lines.write.parquet(f"{out_dir}/lines")
    return cells.sparkSession.read.parquet(f"{out_dir}/lines")
