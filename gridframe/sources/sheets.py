"""Analyst sheets as a cell table: choosing sheets, finding headers, cutting
regions and turning them into rows.

A cell table has one row per non-empty cell: ``file``, ``sheet``, ``row`` and
``col`` (0-based) and the cell's text ``value``.  Many workbooks become one
such table, so every operator here works per (file, sheet) in one plan, with
no loop over files on the driver.  Header rows are found with an aggregate,
header names are joined back on (file, sheet, col), and the final pivot
takes the column names as explicit values, so the schema is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHEET = ["file", "sheet"]


def scan_sheets(cells: DataFrame, pattern: str) -> DataFrame:
    """Cells of every sheet whose name matches the regular expression."""
    return cells.where(F.col("sheet").rlike(pattern))


def detect_header(cells: DataFrame, pattern: str) -> DataFrame:
    """Per (file, sheet), the header row: the first row
    holding a cell that matches ``pattern``.  Sheets without one are absent."""
    hit = cells.where(F.trim(F.col("value")).rlike(pattern))
    return hit.groupBy(*SHEET).agg(F.min("row").alias("header_row"))


def header_names(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """(file, sheet, col, name) of each header column.  A blank header cell
    takes its name from the row below."""
    h = cells.join(F.broadcast(headers), SHEET)
    top = h.where(F.col("row") == F.col("header_row")).select(*SHEET, "col", F.trim("value").alias("_top"))
    below = h.where(F.col("row") == F.col("header_row") + 1).select(*SHEET, "col", F.trim("value").alias("_below"))
    j = top.join(below, [*SHEET, "col"], "full_outer")
    name = F.when(F.coalesce(F.col("_top"), F.lit("")) == "", F.col("_below")).otherwise(F.col("_top"))
    return j.select(*SHEET, "col", name.alias("name")).where(F.coalesce(F.col("name"), F.lit("")) != "")


def sheet_region(cells: DataFrame, headers: DataFrame, names: DataFrame, skip: int = 1,
                 first_col: int | None = None, last_col: int | None = None) -> DataFrame:
    """Long rows (file, sheet, row, name, value) of the block below the header:
    rows from ``header_row + skip`` on, columns in [first_col, last_col] that
    have a header name."""
    body = cells.join(F.broadcast(headers), SHEET).where(F.col("row") >= F.col("header_row") + skip)
    if first_col is not None:
        body = body.where(F.col("col") >= first_col)
    if last_col is not None:
        body = body.where(F.col("col") <= last_col)
    return body.join(names, [*SHEET, "col"]).select(*SHEET, "row", "name", "value")


def to_table(region: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (file, sheet, row) with a text column per name in
    ``columns`` (explicit pivot values; absent cells are null)."""
    return region.groupBy(*SHEET, "row").pivot("name", list(columns)).agg(F.first("value"))


def two_row_header(cells: DataFrame, entity_row: int = 0, metric_row: int = 1, key_col: int = 0) -> DataFrame:
    """A sheet whose first header row names entities (merged across their
    columns, so blanks repeat the entity to the left) and whose second names
    metrics, with keys (e.g. years) in ``key_col``: long rows (file, sheet,
    key, entity, metric, value)."""
    w = Window.partitionBy(*SHEET).orderBy("col").rowsBetween(Window.unboundedPreceding, 0)
    ent = cells.where((F.col("row") == entity_row) & (F.col("col") != key_col)).select(
        *SHEET, "col", F.trim("value").alias("entity"))
    cols = cells.where(F.col("row") == metric_row).select(*SHEET, "col").distinct()
    ent = cols.join(ent, [*SHEET, "col"], "left").withColumn(
        "entity", F.last(F.nullif(F.col("entity"), F.lit("")), ignorenulls=True).over(w))
    met = cells.where((F.col("row") == metric_row) & (F.col("col") != key_col)).select(
        *SHEET, "col", F.trim("value").alias("metric"))
    heads = ent.join(met, [*SHEET, "col"])
    keys = cells.where((F.col("row") > max(entity_row, metric_row)) & (F.col("col") == key_col)).select(
        *SHEET, "row", F.trim("value").alias("key"))
    body = cells.where((F.col("row") > max(entity_row, metric_row)) & (F.col("col") != key_col))
    return body.join(heads, [*SHEET, "col"]).join(keys, [*SHEET, "row"]).select(
        *SHEET, "key", "entity", "metric", "value")


def table_to_cells(df: DataFrame, file: str, sheet: str, header_row: int = 0) -> DataFrame:
    """The cell table of ``df`` laid out as a sheet: its column names in
    ``header_row`` and its rows below in scan order; empty cells are left
    out.  Used to test the readers by round trip."""
    from gridframe.operators.reshape import with_row_number

    numbered = with_row_number(df, "_r")
    names = df.columns
    head = df.sparkSession.createDataFrame(
        [(file, sheet, header_row, i, n) for i, n in enumerate(names)],
        "file string, sheet string, row int, col int, value string")
    pairs = F.array(*[F.struct(F.lit(i).alias("col"), F.col(f"`{n}`").cast("string").alias("value"))
                      for i, n in enumerate(names)])
    body = numbered.select((F.col("_r") + header_row + 1).cast("int").alias("row"), F.inline(pairs)).where(
        F.col("value").isNotNull())
    return head.unionByName(body.select(F.lit(file).alias("file"), F.lit(sheet).alias("sheet"), "row", "col",
                                        "value"))
