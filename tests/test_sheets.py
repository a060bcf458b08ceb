"""Sheet readers over a cell table, checked by exact round trip: shipped
sheet tables are laid out as cells (with notes above the header), then read
back with header detection and region cutting."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridframe.sources import sheets
from gridframe.sources.tables import read_raw


def _with_notes(spark, cells, file, sheet):
    # Made-up notes above the header, as analysts leave them in workbooks.
    notes = spark.createDataFrame([(file, sheet, 0, 0, "Fuel outlook, draft"), (file, sheet, 1, 3, "see tab 2")],
                                  "file string, sheet string, row int, col int, value string")
    return cells.unionByName(notes)


def test_round_trip_of_two_sheets_in_one_plan(spark, root):
    data_dir = f"{root}/sf0.01"
    fuel = read_raw(spark, data_dir, "fuel_sheet")
    outlook = read_raw(spark, data_dir, "demand_outlook")
    cells = _with_notes(spark, sheets.table_to_cells(fuel, "a.xlsx", "Fuel", header_row=3), "a.xlsx", "Fuel")
    cells = cells.unionByName(sheets.table_to_cells(outlook, "b.xlsx", "Demand", header_row=0))
    cells = cells.unionByName(spark.createDataFrame([("b.xlsx", "Notes", 0, 0, "level_name")],
                                                    "file string, sheet string, row int, col int, value string"))
    chosen = sheets.scan_sheets(cells, "^(Fuel|Demand)$")
    headers = sheets.detect_header(chosen, r"^(level_name|dataset_id)$")
    got = {(r.file, r.sheet): r.header_row for r in headers.collect()}
    assert got == {("a.xlsx", "Fuel"): 3, ("b.xlsx", "Demand"): 0}
    names = sheets.header_names(chosen, headers)
    region = sheets.sheet_region(chosen, headers, names)
    for (file, sheet), src in [(("a.xlsx", "Fuel"), fuel), (("b.xlsx", "Demand"), outlook)]:
        part = region.where((F.col("file") == file) & (F.col("sheet") == sheet))
        table = sheets.to_table(part, src.columns).orderBy("row").select(
            *[F.col(c).cast(t).alias(c) for c, t in src.dtypes])
        assert table.exceptAll(src).count() == 0 and src.exceptAll(table).count() == 0


def test_blank_header_takes_the_name_below(spark):
    cells = spark.createDataFrame(
        [("f", "s", 0, 0, "Year"), ("f", "s", 1, 1, "Zone"), ("f", "s", 0, 1, " "), ("f", "s", 2, 0, "2020"),
         ("f", "s", 2, 1, "North")], "file string, sheet string, row int, col int, value string")
    headers = sheets.detect_header(cells, "^Year$")
    names = {r.col: r.name for r in sheets.header_names(cells, headers).collect()}
    assert names == {0: "Year", 1: "Zone"}
    rows = sheets.to_table(sheets.sheet_region(cells, headers, sheets.header_names(cells, headers), skip=2),
                           ["Year", "Zone"]).collect()
    assert [(r.Year, r.Zone) for r in rows] == [("2020", "North")]


def test_two_row_header(spark):
    # Made-up load sheet: areas merged over two metric columns each, years down the side.
    raw = [(0, 1, "North"), (0, 3, "South"), (1, 0, "Year"), (1, 1, "GWh"), (1, 2, "LF"), (1, 3, "GWh"),
           (1, 4, "LF"), (2, 0, "2030"), (2, 1, "100"), (2, 2, "0.6"), (2, 3, "50"), (2, 4, "0.7"),
           (3, 0, "2031"), (3, 1, "110"), (3, 3, "55"), (3, 4, "0.71")]
    cells = spark.createDataFrame([("f", "load", r, c, v) for r, c, v in raw],
                                  "file string, sheet string, row int, col int, value string")
    got = sorted((r.key, r.entity, r.metric, r.value) for r in sheets.two_row_header(cells).collect())
    assert got == sorted([("2030", "North", "GWh", "100"), ("2030", "North", "LF", "0.6"),
                          ("2030", "South", "GWh", "50"), ("2030", "South", "LF", "0.7"),
                          ("2031", "North", "GWh", "110"), ("2031", "South", "GWh", "55"),
                          ("2031", "South", "LF", "0.71")])
