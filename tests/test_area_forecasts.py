"""Forecasts of combined zones and from mean and deviation, on a made-up archive of four zones.

Kestrel Bay and South Hill have a whole year, Flat Plain a whole year of one value, and Gap Ridge
lacks hours."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from compare import assert_same_rows, duck
from gridframe.plans import area_forecasts as forecasts
from gridframe.plans import load
from gridframe.sources.tables import read_table

READING = "reading_id long, channel_id long, area string, ts timestamp_ntz, demand_mw double, quality string, loaded_at timestamp_ntz"
OUTLOOK = "dataset_id long, update_cycle string, dataset_name string, country string, area string, metric string, sector string, units string, y2025 double, y2028 double"


@pytest.fixture(scope="module")
def built_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("archive"))
    zones = [(101, "South Hill", "P1", "M1", "China"), (102, "Kestrel Bay", "P2", "M1", "China"), (103, "Gap Ridge", "P3", "M2", "China"),
             (104, "Flat Plain", "P4", "M3", "Testland")]
    spark.createDataFrame(zones, "zone_id int, zone string, province string, market string, country string").toPandas().to_parquet(f"{d}/grid_zones.parquet")
    rows = []
    for channel, (area, year, gaps) in enumerate([(" south hill", 2024, 0), ("Kestrel Bay ", 2023, 0), ("Gap Ridge", 2023, 7), ("Flat Plain", 2023, 0)]):
        start, hours = dt.datetime(year, 1, 1), (8784 if year == 2024 else 8760) - gaps
        for h in range(hours):
            value = 80.0 if area == "Flat Plain" else 500 + 90 * channel * math.sin(h / 24 * 2 * math.pi) + h % 168
            rows.append((len(rows), channel, area, start + dt.timedelta(hours=h), value, "A", start + dt.timedelta(hours=h)))
    # Revisions, one of them to a null value that a later one mends, and a repeated row.
    rows += [(100_000, 1, "Kestrel Bay", dt.datetime(2023, 2, 3, 4), None, "R", dt.datetime(2023, 5, 1)),
             (100_001, 1, "Kestrel Bay", dt.datetime(2023, 2, 3, 4), 900.0, "R", dt.datetime(2023, 6, 1)), rows[-1]]
    pd.DataFrame(rows, columns=[c.split()[0] for c in READING.split(", ")]).astype({"ts": "datetime64[us]", "loaded_at": "datetime64[us]"}).to_parquet(
        f"{d}/load_archive.parquet")
    outlook = [("South Hill", "Energy", 4000.0, 4500.0), ("South Hill", "LoadFactor", 0.6, 0.7), (" KESTREL BAY", "Energy", 9000.0, 9900.0),
               ("Gap Ridge", "Energy", 700.0, 800.0), ("Gap Ridge", "LoadFactor", None, 0.55), ("Flat Plain", "Energy", 50.0, 60.0)]
    spark.createDataFrame([(i, "2024H2", "d", "x", a, m, "Total", "u", v, w) for i, (a, m, v, w) in enumerate(outlook)], OUTLOOK).toPandas().to_parquet(
        f"{d}/demand_outlook.parquet")
    return d


def test_default_combinations_match_sql(spark, built_dir):
    df = forecasts.combined_load_forecast_job(spark, built_dir)
    assert_same_rows(df, duck(built_dir), forecasts.COMBINED_LOAD_FORECAST_SQL, ["zone", "year", "hour_of_year"])
    # Gap Ridge has no metered year of its own and a load factor for 2028 only.
    assert {(r.zone, r.year) for r in df.select("zone", "year").distinct().collect()} == {
        ("South Hill", 2025), ("South Hill", 2028), ("Kestrel Bay", 2025), ("Kestrel Bay", 2028), ("Gap Ridge", 2028)}


def test_forecast_from_moments_matches_sql(spark, built_dir):
    df = forecasts.load_from_moments_job(spark, built_dir)
    assert_same_rows(df, duck(built_dir), forecasts.LOAD_FROM_MOMENTS_SQL, ["zone", "year", "hour_of_year"])
    assert {r.zone for r in df.select("zone").distinct().collect()} == {"Kestrel Bay", "South Hill"}
    assert forecasts.load_from_moments_job(spark, built_dir, spread_zone="Gap Ridge").count() == 0
