"""Load forecasts on built tables where zones have complete shape years.

The shipped tables have no zone whose newest year is complete, so the
forecast is checked here on small tables built by the test: two zones with
a full year of hourly readings (one leap year, one not), one zone with a
flat shape, and one whose newest year has a gap.
"""

from __future__ import annotations

import datetime as dt
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, duck
from gridframe.plans import load


def _hours(year: int) -> list[dt.datetime]:
    start = dt.datetime(year, 1, 1)
    n = 8784 if (year % 4 == 0 and year % 100 != 0) or year % 400 == 0 else 8760
    return [start + dt.timedelta(hours=h) for h in range(n)]


def write_tables(d) -> None:
    """Write the built grid_zones, load_readings and demand_outlook into ``d``."""
    zones = pa.table({
        "zone_id": pa.array([101, 102, 103, 104], pa.int32()),
        "zone": ["North Bay", "South Hill", "Flat Plain", "Gap Ridge"],
        "province": ["P1", "P2", "P3", "P4"], "market": ["M1", "M1", "M2", "M2"],
        "country": ["Testland"] * 4,
    })
    pq.write_table(zones, d / "grid_zones.parquet")
    rows = {"reading_id": [], "channel_id": [], "area": [], "ts": [], "demand_mw": [], "quality": [], "loaded_at": []}
    rid = 0

    def add(ch, area, ts, v, loaded):
        nonlocal rid
        rid += 1
        for k, x in zip(rows, (rid, ch, area, ts, v, "A", loaded)):
            rows[k].append(x)

    for h, ts in enumerate(_hours(2021)):
        add(1, " north bay ", ts, 500 + 200 * math.sin(h / 24 * 2 * math.pi) + 50 * math.sin(h / 8760 * 6.28), ts)
        add(3, "Flat Plain", ts, 123.4, ts)
    for h, ts in enumerate(_hours(2020)):
        add(2, "SOUTH HILL", ts, 300 + 100 * math.cos(h / 168 * 2 * math.pi) + (h % 24), ts)
    for h, ts in enumerate(_hours(2022)[:-5]):
        add(4, "Gap Ridge", ts, 50 + (h % 24), ts)
    readings = pa.table(rows, schema=pa.schema([
        ("reading_id", pa.int64()), ("channel_id", pa.int64()), ("area", pa.string()),
        ("ts", pa.timestamp("us")), ("demand_mw", pa.float64()), ("quality", pa.string()),
        ("loaded_at", pa.timestamp("us"))]))
    pq.write_table(readings, d / "load_readings.parquet")
    years = {f"y{y}": [] for y in range(2019, 2051)}
    meta = {k: [] for k in ["dataset_id", "update_cycle", "dataset_name", "country", "area", "metric", "sector", "units"]}
    did = 0
    for area, cycle, gwh, lf in [("North Bay", "2024H1", 4000.0, 0.6), ("North Bay", "2024H2", 4200.0, 0.65),
                                 ("South Hill", "2024H2", 2500.0, 0.55), ("Flat Plain", "2024H2", 700.0, 0.7),
                                 ("Gap Ridge", "2024H2", 400.0, 0.6)]:
        for metric, base in [("Energy", gwh), ("LoadFactor", lf)]:
            did += 1
            for k, v in zip(meta, (did, cycle, f"{area} {cycle}", "Testland", area, metric, "Total", "x")):
                meta[k].append(v)
            for y in range(2019, 2051):
                grow = base * (1 + 0.02 * (y - 2019)) if metric == "Energy" else base
                years[f"y{y}"].append(None if y in (2019, 2031) else grow)
    pq.write_table(pa.table({**meta, **years}), d / "demand_outlook.parquet")


@pytest.fixture(scope="module")
def built_dir(tmp_path_factory):
    d = tmp_path_factory.mktemp("forecast")
    write_tables(d)
    return str(d)


def test_factor_curve_matches_sql(spark, built_dir):
    df = load.load_curve_factor_job(spark, built_dir)
    assert df.count() > 0
    assert_same_rows(df, duck(built_dir), load.LOAD_CURVE_FACTOR_SQL, ["zone", "year", "hour_of_year"])


def test_aligned_forecast_matches_sql(spark, built_dir):
    targets, shapes = load._targets_shapes(spark, built_dir)
    df = load.load_forecast(targets, shapes)
    assert_same_rows(df, duck(built_dir), load.LOAD_FORECAST_SQL, ["zone", "year", "hour_of_year"])


def test_forecast_meets_energy_and_peak(spark, built_dir):
    targets, shapes = load._targets_shapes(spark, built_dir)
    f = load.load_forecast(targets, shapes)
    stats = {(r.zone, r.year): r for r in f.groupBy("zone", "year").agg(
        {"demand_mw": "sum", "*": "count"}).withColumnsRenamed(
        {"sum(demand_mw)": "e", "count(1)": "n"}).join(
        load.annual_peak(f), ["zone", "year"]).collect()}
    tg = {(r.zone, r.year): r for r in targets.collect()}
    assert {z for z, _ in stats} == {"North Bay", "South Hill"}  # flat and gapped zones give nothing
    for key, r in stats.items():
        t = tg[key]
        leap = (key[1] % 4 == 0 and key[1] % 100 != 0) or key[1] % 400 == 0
        assert r.n == (8784 if leap else 8760)
        assert math.isclose(r.e, t.gwh * 1000, rel_tol=1e-9)
        assert math.isclose(r.peak_mw, t.gwh / 8.76 / t.load_factor, rel_tol=1e-9)
    assert tg[("North Bay", 2030)].gwh == pytest.approx(4200 * 1.22)  # newest cycle wins


def test_forecast_job_writes_current_archive_and_violations(spark, built_dir, scratch_dir):
    out = load.load_forecast_job(spark, built_dir, out_dir=f"{scratch_dir}/run1")
    n = out.count()
    assert n > 0
    again = load.load_forecast_job(spark, built_dir, out_dir=f"{scratch_dir}/run2",
                                   current=f"{scratch_dir}/run1/forecast_current")
    assert again.count() == n
    archive = spark.read.parquet(f"{scratch_dir}/run1/forecast_archive")
    assert {(r.cycle, r.dataset) for r in archive.select("cycle", "dataset").distinct().collect()} == {
        ("2024H2", "North Bay 2024H2"), ("2024H2", "South Hill 2024H2")}
    violations = spark.read.parquet(f"{scratch_dir}/run1/forecast_violations")
    kinds = {r.violation for r in violations.select("violation").distinct().collect()}
    assert "flat_shape" in kinds
