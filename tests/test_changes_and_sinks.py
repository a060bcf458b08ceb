"""Fingerprints, change manifests, input checks, merges, archives, exports and
the hourly load stream, checked by their properties."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from gridframe.plans import checks, load, register, reports, runs, topology
from gridframe.sources.tables import read_table
from gridframe.streaming.load_stream import process_batch, read_hourly_output, start_hourly_load_stream


def test_fingerprint_is_stable_across_runs(spark, root):
    first = {r.table_name: r.fingerprint for r in runs.fingerprint_tables_job(spark, f"{root}/sf0.001").collect()}
    again = {r.table_name: r.fingerprint for r in runs.fingerprint_tables_job(spark, f"{root}/sf0.001").collect()}
    assert first == again and len(first) == len(runs.FINGERPRINTED)


def test_check_inputs_reports_missing_columns_and_empty_tables(spark, root):
    data_dir = f"{root}/sf0.001"
    assert checks.check_inputs_job(spark, data_dir).count() == 0
    zones = read_table(spark, data_dir, "grid_zones")
    tables = {
        "grid_zones": zones.withColumnRenamed("zone_id", " Zone_ID ").drop("market"),
        "line_register": read_table(spark, data_dir, "line_register").limit(0),
    }
    got = {(r.table_name, r.problem, r.column) for r in checks.check_inputs(spark, tables).collect()}
    assert got == {("grid_zones", "missing_column", "market"), ("line_register", "empty", None)}
    with pytest.raises(checks.InputProblems):
        checks.require_inputs(checks.check_inputs(spark, tables))


def test_upsert_is_idempotent(spark, root):
    data_dir = f"{root}/sf0.001"
    reg = read_table(spark, data_dir, "plant_register")
    edits = read_table(spark, data_dir, "register_edits")
    once = register.upsert_register(reg, edits).drop("origin")
    twice = register.upsert_register(once, edits).drop("origin")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_csv_export_round_trip(spark, root, scratch_dir):
    data_dir = f"{root}/sf0.01"
    out = reports.export_reports(spark, data_dir, f"{scratch_dir}/csv", tables=("zone_prices", "missing_table"))
    assert [r.table_name for r in out.collect()] == ["zone_prices"]
    src = read_table(spark, data_dir, "zone_prices").where(F.col("report_year").isin(2030, 2040))
    back = spark.read.schema(src.schema).option("header", True).csv(f"{scratch_dir}/csv/zone_prices")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    first_file = sorted(glob.glob(f"{scratch_dir}/csv/zone_prices/*.csv"))[0]
    with open(first_file, newline="") as fh:
        assert next(csv.reader(fh)) == src.columns


def test_topology_extra_zones(spark, root):
    zones = read_table(spark, f"{root}/sf0.001", "grid_zones")
    other = zones.where(F.col("country") != "China").first()
    base = topology.topology(zones).count()
    extra = topology.topology(zones, extra_zones=[other.zone, "No Such Zone"])
    assert extra.count() == base + 1


def test_search_is_case_blind_and_empty_matches_all(spark, root):
    reg = read_table(spark, f"{root}/sf0.001", "plant_register")
    a = {r.plant_id for r in register.register_search(reg, "KesTrel").collect()}
    b = {r.plant_id for r in register.register_search(reg, "kestrel").collect()}
    assert a == b and a
    assert register.register_search(reg, "").count() == reg.count()


def _land(readings_path: str, landing: str, parts: int) -> list[str]:
    """Cut the readings into ``parts`` files by load time; return the file paths."""
    t = pq.read_table(readings_path).sort_by("loaded_at")
    n = t.num_rows
    os.makedirs(landing, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = f"{landing}/part-{i:03d}.parquet"
        paths.append(p)
        pq.write_table(chunk, p)
    return paths


def test_stream_restarts_without_loss_or_double_counting(spark, root, scratch_dir):
    data_dir = f"{root}/sf0.001"
    staged = f"{scratch_dir}/staged"
    files = _land(f"{data_dir}/load_readings.parquet", staged, 4)
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    os.makedirs(landing)
    zones = read_table(spark, data_dir, "grid_zones")
    for i, f in enumerate(files):
        os.link(f, f"{landing}/{os.path.basename(f)}")
        if i in (1, 3):  # stop and restart from the saved progress after the second and last file
            start_hourly_load_stream(spark, landing, zones, out, ckpt).awaitTermination()
    got = read_hourly_output(spark, out)
    want = load.hourly_load(read_table(spark, data_dir, "load_readings"), zones).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_new_checkpoint_over_the_same_output(spark, root, scratch_dir):
    data_dir = f"{root}/sf0.001"
    zones, out = read_table(spark, data_dir, "grid_zones"), f"{scratch_dir}/out"
    for i, f in enumerate(_land(f"{data_dir}/load_readings.parquet", f"{scratch_dir}/staged", 3)):
        run = min(i, 1)  # the first file has a checkpoint of its own, the others share one
        os.makedirs(f"{scratch_dir}/landing{run}", exist_ok=True)
        os.link(f, f"{scratch_dir}/landing{run}/{os.path.basename(f)}")
    for run in (0, 1):
        start_hourly_load_stream(spark, f"{scratch_dir}/landing{run}", zones, out, f"{scratch_dir}/ckpt{run}").awaitTermination()
    got = read_hourly_output(spark, out)
    want = load.hourly_load(read_table(spark, data_dir, "load_readings"), zones).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert os.listdir(f"{scratch_dir}/ckpt1/staging") == ["batch=1"]


def test_replayed_batch_changes_nothing(spark, root, scratch_dir):
    data_dir = f"{root}/sf0.001"
    zones = read_table(spark, data_dir, "grid_zones")
    readings = spark.read.parquet(f"{data_dir}/load_readings.parquet")
    out = f"{scratch_dir}/out"
    process_batch(spark, readings, 0, zones, out)
    first = read_hourly_output(spark, out).collect()
    process_batch(spark, readings, 0, zones, out)
    process_batch(spark, readings.orderBy("reading_id").limit(500), 1, zones, out)
    assert sorted(read_hourly_output(spark, out).collect()) == sorted(first)


def test_stream_month_without_usable_readings_is_emptied(spark, scratch_dir):
    zones = spark.createDataFrame([(1, "North")], "zone_id int, zone string").selectExpr(
        "*", "'P' as province", "'M' as market", "'X' as country")
    schema = "reading_id long, channel_id long, area string, ts timestamp_ntz, demand_mw double, quality string, loaded_at timestamp_ntz"
    may, june, later = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    out = f"{scratch_dir}/emptied"
    first = [(1, 7, "North", may, 5.0, "A", may), (2, 7, "North", june, 6.0, "A", june)]
    for number, rows in enumerate([first, [(3, 7, "North", may, None, "R", later)]]):
        process_batch(spark, spark.createDataFrame(rows, schema), number, zones, out)
    assert [(r.ts, r.demand_mw) for r in read_hourly_output(spark, out).collect()] == [(june, 6.0)]


def test_stream_batch_reads_only_the_months_it_touches(spark, scratch_dir):
    schema = "reading_id long, channel_id long, area string, ts timestamp_ntz, demand_mw double, quality string, loaded_at timestamp_ntz"
    zones = spark.createDataFrame([(1, "A", "M", "C", "P")], "zone_id int, zone string, market string, country string, province string")
    may, june = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)
    out = f"{scratch_dir}/months"
    first = [(1, 1, "A", may, 5.0, "ok", may), (2, 2, "A", may, 1.0, "ok", may), (3, 1, "A", june, 6.0, "ok", june), (4, 1, "A", None, 6.0, "ok", june)]
    process_batch(spark, spark.createDataFrame(first, schema), 0, zones, out)
    for path in glob.glob(f"{out}/channel_hours/year=2024/month=6/*.parquet"):
        with open(path, "w") as f:
            f.write("made up for this test: a file that can't be read")
    later = [(5, 1, "A", may, 7.0, "ok", june), (6, 2, "B", may, 9.0, "ok", june), (7, 2, "A", None, 9.0, "ok", june)]
    for number, rows in enumerate([later, [(8, 1, "A", None, 9.0, "ok", june)]], 1):
        process_batch(spark, spark.createDataFrame(rows, schema), number, zones, out)
    assert sorted(tuple(r) for r in read_hourly_output(spark, out).collect()) == [("A", 1, may, 7.0, 1), ("A", 1, june, 6.0, 1)]


def test_stream_stages_only_merged_channel_hours(spark, scratch_dir):
    schema = "reading_id long, channel_id long, area string, ts timestamp_ntz, demand_mw double, quality string, loaded_at timestamp_ntz"
    zones = spark.createDataFrame([(1, "A", "M", "C", "P")], "zone_id int, zone string, market string, country string, province string")
    day = dt.datetime(2024, 1, 1)
    rows = [(1, 1, "a ", day, 5.0, "ok", day), (2, 1, "A", day, 7.0, "ok", day), (3, None, "A", day, 9.0, "ok", day), (4, 2, "B", day, 9.0, "ok", day)]
    out = f"{scratch_dir}/one-copy"
    process_batch(spark, spark.createDataFrame(rows, schema), 0, zones, out)
    assert os.listdir(f"{out}/_staging/batch=0") == ["channel_hours"]
    assert [tuple(r) for r in read_hourly_output(spark, out).collect()] == [("A", 1, day, 7.0, 1)]
