"""Line sheets of several layouts, made up for the test."""

from __future__ import annotations

from gridframe.plans.line_sheets import COLUMNS, ingest_line_sheets

CELLS = "file string, sheet string, row int, col int, value string"


def cells(spark, sheets):
    return spark.createDataFrame([(f, "Lines", r, c, v) for f, rows in sheets.items() for r, row in rows.items() for c, v in enumerate(row) if v is not None], CELLS)


def test_layouts(spark, scratch_dir):
    plain = {0: ["Lines of the north"], 2: [None, "From Province", "TO  PROVINCE", "adjusted cap", "Model_Start", "notes", "Remarks"],
             3: [None, " Ash ", " Elm", "100.5", "2030-05-01", "x", " "], 5: [None, "Ash", "Elm", "100.5", "2031.0"], 6: [None, "Ash", "Elm", "100.5", "2031.0"],
             7: ["only a note"]}
    two = {1: ["Model start", " ", "Destination province", "", "Adjusted Cap"], 2: [None, "Source province", None, "Source regional grid", "MW"],
           3: ["2029", "Oak", "Fir", "West", "7"], 4: [None, "Oak", None, None, "many"]}
    deep = {i: [f"note {i}"] for i in range(15)} | {20: plain[2], 21: plain[3]}
    last = {i: [f"note {i}"] for i in range(14)} | {20: plain[2], 21: plain[3]}
    no_capacity = {0: ["From province", "To province", "Model start"], 1: ["Yew", "Elm", "2030"]}
    found = ingest_line_sheets(cells(spark, {"plain": plain, "two": two, "deep": deep, "last": last, "short": no_capacity, "none": {0: ["x"]}}), scratch_dir)
    assert found.columns == [c.replace("model_start", "start_year") for c in COLUMNS]
    got = sorted((tuple(r[c] for c in ("from_province", "to_province", "from_region", "adjusted_cap", "start_year", "remarks")) for r in found.collect()), key=str)
    assert got == sorted([("Ash", "Elm", None, 100.5, 2030, None)] * 2 + [("Ash", "Elm", None, 100.5, 2031, None)] * 2
                         + [("Oak", "Fir", "West", 7.0, 2029, None), ("Oak", None, None, None, None, None)], key=str)
    unusable = {r.file: r.missing for r in spark.read.parquet(f"{scratch_dir}/unusable_sheets").collect()}
    assert unusable == {"deep": "header", "none": "header", "short": "adjusted_cap"}
    assert ingest_line_sheets(cells(spark, {"x": plain}).limit(0), f"{scratch_dir}/empty").count() == 0
