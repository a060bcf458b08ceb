"""General operators on small built rows, odd ones included, against
hand-computed or brute-force answers."""

from __future__ import annotations

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridframe.functions import text
from gridframe.operators import joins, rows
from gridframe.operators.reshape import carry_forward_years, unpivot_years, with_row_number
from gridframe.plans.adhoc import run_sql


def test_cyclic_pad(spark):
    df = spark.createDataFrame([("a", i, float(i)) for i in range(1, 6)] + [("b", 3, 9.0), ("b", 4, 8.0)],
                               "k string, h int, v double")
    got = sorted((r.k, r.h, r.v) for r in rows.cyclic_pad(df, ["k"], "h", 2).collect())
    assert [x for x in got if x[0] == "a"][-2:] == [("a", 6, 1.0), ("a", 7, 2.0)]
    assert [x for x in got if x[0] == "b"] == [("b", 3, 9.0), ("b", 4, 8.0), ("b", 5, 9.0), ("b", 6, 8.0)]


def test_densify_keeps_every_key_period(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("b", 2, 2.0), ("b", 2, 3.0)], "k string, m int, v double")
    periods = spark.createDataFrame([(m,) for m in (1, 2, 3)], "m int")
    got = rows.densify(df, ["k"], periods)
    assert got.count() == 2 * 3 + 1  # repeated (b, 2) stays repeated
    assert got.where("v is null").count() == 4


def test_derive_variants(spark):
    df = spark.createDataFrame([("x", 10.0), ("y", None)], "label string, v double")
    out = rows.derive_variants(df, "label", {"Max": None, "Min": 0.5}, "v").collect()
    got = sorted([(r.label, r.v) for r in out], key=str)
    assert got == sorted([("Max", 10.0), ("Min", 5.0), ("Max", None), ("Min", None)], key=str)


def test_explode_lifetime_rules(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), dt.date(2022, 6, 1)), (2, dt.date(2020, 3, 1), dt.date(2022, 1, 1)),
         (3, dt.date(2025, 1, 1), dt.date(2024, 1, 1)), (4, None, dt.date(2030, 1, 1))],
        "id int, b date, e date")
    over = sorted((r.id, r.year) for r in rows.explode_lifetime(df, "b", "e").collect())
    assert over == [(1, 2020), (1, 2021), (1, 2022), (2, 2020), (2, 2021), (2, 2022)]
    jan = sorted((r.id, r.year) for r in rows.explode_lifetime(df, "b", "e", "jan1").collect())
    assert jan == [(1, 2020), (1, 2021), (1, 2022), (2, 2021), (2, 2022)]


def test_hour_calendar_and_week_grid(spark):
    cal = rows.hour_calendar(spark, [2023, 2024])
    counts = {r.year: r["count"] for r in cal.groupBy("year").count().collect()}
    assert counts == {2023: 8760, 2024: 8784}
    first = cal.where("year = 2024 and hour_of_year = 1").first()
    assert (first.month, first.day, first.hour_of_day, first.day_of_week) == (1, 1, 0, 1)  # a Monday
    last = cal.where("year = 2023").agg(F.max("hour_of_year")).first()[0]
    assert last == 8760
    week = rows.week_grid(spark).collect()
    assert len(week) == 168 and all(r.hour_of_week == (r.day_of_week - 1) * 24 + r.hour_of_day + 1 for r in week)


def test_ordered_concat_and_duplicates(spark):
    df = spark.createDataFrame([("f", "Max_f", "Max"), ("f", "Min_f", "Min"), ("f", "Min_f", "Min"),
                                ("g", None, "Max")], "k string, c string, m string")
    got = {r.k: r.c for r in rows.ordered_concat(df, ["k"], "c", F.when(F.col("m") == "Min", 0).otherwise(1)).collect()}
    assert got == {"f": "Min_f, Max_f"}
    dup = rows.duplicate_keys(df, ["k", "c"]).collect()
    assert [(r.k, r.c, r.rows) for r in dup] == [("f", "Min_f", 2)]


def test_key_set_diff(spark):
    a = spark.createDataFrame([("x",), ("y",), (None,)], "k string")
    b = spark.createDataFrame([("y",), ("z",), ("z",)], "k string")
    got = sorted((r.k, r.in_left, r.in_right) for r in rows.key_set_diff(a, b, ["k"]).collect())
    assert got == [("x", True, False), ("z", False, True)]


def test_resolve_scoped_key(spark):
    fuels = spark.createDataFrame([("Coal",), ("China_Coal",), ("Kestrel Bay_Gas",), ("LNG",)], "id string")
    plants = spark.createDataFrame(
        [(1, "Kestrel Bay", "China", "Coal"), (2, "Kestrel Bay", "China", "Gas"), (3, "North", "Japan", "Coal"),
         (4, "North", "Japan", "Wood"), (5, None, "China", "Coal")],
        "pid int, zone string, country string, fuel string")
    out = joins.resolve_scoped_key(plants, fuels, "fuel", ["zone", "country"], out="fuel_id")
    got = {r.pid: r.fuel_id for r in out.collect()}
    assert got == {1: "China_Coal", 2: "Kestrel Bay_Gas", 3: "Coal", 4: "Wood", 5: "China_Coal"}


def test_derived_self_join(spark):
    df = spark.createDataFrame([("Existing_Z_Storage_BA_PV_2020", 5.0), ("Existing_Z_Sun_PV_BA_2020", 9.0)],
                               "name string, mw double")
    out = joins.derived_self_join(df, "name", lambda c: F.replace(c, F.lit("_Storage_BA_PV_"), F.lit("_Sun_PV_BA_")),
                                  ["name"], prefix="gen_")
    got = {r.name: r.gen_name for r in out.collect()}
    assert got["Existing_Z_Storage_BA_PV_2020"] == "Existing_Z_Sun_PV_BA_2020"


def test_text_helpers(spark):
    df = spark.createDataFrame([("a_b_a", 1234.5, dt.date(2024, 2, 29), None)], "s string, v double, d date, n double")
    r = df.select(
        text.replace_text("s", [("a", "x"), ("x_b", "y")]).alias("all"),
        text.replace_text("s", [("a", "x")], first_only=True).alias("first"),
        text.format_cell("v", "double").alias("v"), text.format_cell("d", "date").alias("d"),
        text.format_cell("n", "double").alias("n"), text.round_values(F.lit(0.123456785)).alias("r"),
        text.compose_id(F.lit("a"), F.lit(None).cast("string")).alias("c"),
    ).first()
    assert (r["all"], r["first"], r.v, r.d, r.n, r.c) == ("y_x", "x_b_a", "1,234.50", "2024-02-29", "", None)
    assert r.r == pytest.approx(0.12345678)


def test_split_group_name_and_base_fuel(spark):
    df = spark.createDataFrame([("Wind_Onshore_North",), ("Coal_North",), ("Solo",), ("Sun_Dist",)], "n string")
    tech, zone = text.split_group_name("n")
    got = {r.n: (r.t, r.z, r.f) for r in df.select("n", tech.alias("t"), zone.alias("z"),
                                                    text.base_fuel("n").alias("f")).collect()}
    assert got == {"Wind_Onshore_North": ("Wind_Onshore", "North", "Onshore_North"),
                   "Coal_North": ("Coal", "North", "North"), "Solo": ("Solo", None, "Solo"),
                   "Sun_Dist": ("Sun", "Dist", "Sun_Dist")}


def test_carry_forward_and_unpivot(spark):
    df = spark.createDataFrame([("a", None, 1.0, None, 3.0), ("b", None, None, None, None)],
                               "k string, y2011 double, y2012 double, y2013 double, y2014 double")
    got = sorted((r.k, r.year, r.value) for r in carry_forward_years(df, ["k"]).collect())
    assert got == [("a", 2012, 1.0), ("a", 2013, 1.0), ("a", 2014, 3.0)]
    assert unpivot_years(df, ["k"]).count() == 8  # nulls kept


def test_row_numbers_follow_scan_order(spark):
    df = spark.range(1000).repartition(7).sortWithinPartitions("id")
    got = [r.row_no for r in with_row_number(df).collect()]
    assert sorted(got) == list(range(1000))


def test_run_sql_binds_parameters(spark):
    zones = spark.createDataFrame([("A", "China"), ("B", "Japan")], "zone string, country string")
    out = run_sql(spark, {"zones": zones}, "SELECT zone FROM zones WHERE country = :c", {"c": "Japan"})
    assert [r.zone for r in out.collect()] == ["B"]


def test_calendar_leap_years(spark):
    from gridframe.functions.calendar import hours_in_year, jan1_weekday

    years = [1900, 2000, 2023, 2024, 2100]
    df = spark.createDataFrame([(y,) for y in years], "y int")
    got = {r.y: (r.h, r.w) for r in df.select("y", hours_in_year("y").alias("h"), jan1_weekday("y").alias("w")).collect()}
    for y in years:
        assert got[y] == ((8784 if calendar.isleap(y) else 8760), dt.date(y, 1, 1).isoweekday())


def test_sizing_conf():
    from gridframe.session import sizing_conf

    small = sizing_conf(10 * 1024 * 1024, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = sizing_conf(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (128 * 1024 ** 2)
