"""What the load quality and group reports shuffle, and their results on odd rows."""

from __future__ import annotations

import datetime as dt
import re

from gridframe.plans.checks import load_quality_report
from gridframe.plans.reports import group_report

READING = "reading_id long, channel_id long, area string, ts timestamp_ntz, demand_mw double, quality string, loaded_at timestamp_ntz"
OUTPUT = "run_id long, name string, time_period string, report_year int, report_month int, capacity_mw double, output_mwh double"


def _shuffles(df) -> list[str]:
    """The columns and the partitioning of each shuffle in the plan."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    return re.findall(r"\(\d+\) Exchange\n(Input.*\nArguments: hashpartitioning.*)", plan)


def test_quality_report_shuffles_only_keys_by_reading(spark):
    zones = spark.createDataFrame([("North",)], "zone string")
    by_hour = [s for s in _shuffles(load_quality_report(spark.createDataFrame([], READING), zones)) if re.search(r"hashpartitioning\(.*\bts#", s)]
    assert by_hour and all(s.startswith("Input [3]") for s in by_hour)  # channel, hour, and the reading or the count of them


def test_quality_report_on_odd_rows(spark):
    zones = spark.createDataFrame([("North",), (" north",), (None,)], "zone string")
    h0, h1, h5, late = (dt.datetime(2024, 1, 1, h) for h in (0, 1, 5, 9))
    rows = [
        (1, 7, "North", h0, 5.0, "A", h0), (1, 7, "North", h0, 5.0, "A", h0),  # a copy
        (2, 7, " b", h0, -1.0, "R", late), (3, 7, "\u00a0NORTH ", h5, None, "A", late),  # a revision; a tie in load time
        (4, 7, None, h1, 2.0, "A", dt.datetime(2025, 1, 1)), (None, 7, "North", h1, 2.0, "A", None),
        (5, None, None, None, None, None, None), (6, None, None, None, 1.0, None, None),
        (7, 8, "b", h0, 1.0, "A", h0), (7, 8, "a", h0, 1.0, "A", h0), (7, 8, " c", dt.datetime(2023, 1, 1), 1.0, "A", h0),
    ]
    got = {tuple(r) for r in load_quality_report(spark.createDataFrame(rows, READING), zones).collect()}
    assert got == {
        (7, 2024, "NORTH", 6, 1, 2, 1, 1, 3, 3, 2), (None, None, None, 2, 0, 1, 1, 0, 1, None, 2),
        (8, 2024, "b", 2, 1, 0, 0, 0, 1, 0, 2), (8, 2023, "c", 1, 0, 0, 0, 0, 1, 0, 1),
    }


def test_group_report_shuffles_names_without_their_parts(spark):
    shuffles = _shuffles(group_report(spark.createDataFrame([], OUTPUT)))
    assert shuffles and not [s for s in shuffles if "name#" in s and "technology#" in s]


def test_group_report_on_odd_names(spark):
    # Made up for this test: repeated, missing and broken names; the parts of a name can't tell all line breaks apart.
    names = ["Coal_North", "Coal_North", "Coal_North\n", "Coal", "", None, None, "_", "Gas_A\nB", "Gas_A\nC"]
    rows = [(1, n, "Annual", 2030, None, 1.0, None if n is None else 2.0) for n in names]
    got = {(r.technology, r.zone, r.capacity_mw, r.output_mwh, r.groups) for r in group_report(spark.createDataFrame(rows, OUTPUT)).collect()}
    assert got == {("Coal", "North", 3.0, 6.0, 2), ("Coal", None, 1.0, 2.0, 1), ("", None, 1.0, 2.0, 1), (None, None, 2.0, 0.0, 0), ("", "", 3.0, 6.0, 3)}
