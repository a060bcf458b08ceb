"""Resources, their fuels, attributes and rules, hydro and name matching, on small tables with known results."""

from __future__ import annotations

import random

import pytest
from gridframe.plans import named_plants, reports

LONG = "level string, level_name string, fuel_name string, metric string"


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(1, "Tokyo", "P", "East", "Japan"), (2, "Delhi", "P", "North", "India"), (3, "Osaka", "P", "West", "Japan")]
    return spark.createDataFrame(rows, "zone_id int, zone string, province string, market string, country string")


def resources(spark, rows):
    return spark.createDataFrame(rows, "name string, zone string, market string, country string, fuel string, plant_type string, type_key string, start_year int")


def test_names_that_contain_each_other(spark):
    names = ["North Hill ", "north hill", "Hill", "Lake Station Unit 1", "É", "none of them", " ", None]
    sheets = spark.createDataFrame([(i, "Plant", n) for i, n in enumerate(names)] + [(99, "Country", "Lake")], "row_no long, level string, level_name string")
    plants = ["NORTH HILL Power Station Unit 2", "Uphill", "lake station", "éa", "", "Other", "none of them", "ake"]
    register = spark.createDataFrame(list(enumerate(plants)), "plant_id long, name string")
    got = sorted(map(tuple, named_plants.match_named_plants(sheets, register).collect()), key=str)
    assert got == sorted([("North Hill", 0, plants[0], False), ("Hill", 1, "Uphill", False), ("Lake Station Unit 1", 2, "lake station", False), ("É", 3, "éa", False),
                          ("none of them", 6, "none of them", True), ("Lake Station Unit 1", 7, "ake", False)], key=str)


def test_runs_of_a_text_are_not_sorted(spark):
    short = spark.createDataFrame([("hill",), ("lake",), ("x",)], "short string")
    found = named_plants.containing(short, spark.createDataFrame([("hill by hill",), ("blake",), ("hil",)], "long string"))
    assert sorted(map(tuple, found.collect())) == [("hill", "hill by hill"), ("lake", "blake")]
    assert "SortAggregate" not in found._jdf.queryExecution().toString()


def test_group_revenue(spark):
    output = spark.createDataFrame([(1, 2030, 1, "Gas_A", "NewTown", "Monthly", 5.0), (1, 2030, 1, "Gas_A", "NewTown", "Monthly", None), (1, 2030, 1, "Gas_A", "NewTown", "Annual", 9.0), (2, 2030, 1, "Gas_A", "NewTown", "Monthly", 5.0)],
                                   "run_id long, report_year int, report_month int, name string, zone string, time_period string, output_mwh double")
    prices = spark.createDataFrame([(1, "New Town", 2030, 1, -2.0)], "run_id long, zone string, report_year int, report_month int, avg_price double")
    assert list(tuple(r)[5:] for r in reports.group_revenue(output, prices).orderBy("run_id").collect()) == [(5.0, -2.0, -10.0), (5.0, None, None)]
