"""Edit batches against a brute-force sequential application in plain Python.

The brute force walks batches in order, checks each against the register as
it stands before the batch, applies the updates, then appends the new plants.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridframe.plans import register

UPD = register.UPDATE_COLUMNS


def _key(s):
    return None if s is None else s.replace(" ", " ").strip().lower()


def brute_force(reg_rows: list[dict], edits: list[dict]) -> dict[int, dict]:
    reg = {r["plant_id"]: {c: r.get(c) for c in register.REGISTER_COLUMNS} for r in reg_rows}
    next_id = max(reg) if reg else 0
    for b in sorted({e["batch_id"] for e in edits}):
        rows = sorted((e for e in edits if e["batch_id"] == b), key=lambda e: e["edit_id"])
        upd = [e for e in rows if _key(e["action"]) == "update"]
        new = [e for e in rows if _key(e["action"]) == "new"]
        ids = [e["plant_id"] for e in upd]
        upd_ok = all(i is not None for i in ids) and len(set(ids)) == len(ids) and all(i in reg for i in ids)
        names = {_key(r["name"]) for r in reg.values()}
        new_keys = [_key(e["name"]) for e in new]
        new_ok = all(k not in names and new_keys.count(k) == 1 for k in new_keys)
        if upd_ok:
            for e in upd:
                reg[e["plant_id"]].update({c: e[c] for c in UPD})
        if new_ok:
            for e in new:
                next_id += 1
                row = {c: None for c in register.REGISTER_COLUMNS}
                row.update({c: e[c] for c in UPD})
                row["plant_id"] = next_id
                reg[next_id] = row
    return reg


def _spark_rows(df) -> dict[int, dict]:
    return {r["plant_id"]: r.asDict() for r in df.collect()}


def _register_table(rows):
    cols = {c: [r.get(c) for r in rows] for c in register.REGISTER_COLUMNS + ["updated_at"]}
    types = {"plant_id": pa.int64(), "start_date": pa.date32(), "end_date": pa.date32(),
             "available_mw": pa.float64(), "heat_rate": pa.float64(), "updated_at": pa.timestamp("us")}
    return pa.table({c: pa.array(v, types.get(c, pa.string())) for c, v in cols.items()})


def _edits_table(rows):
    names = ["edit_id", "batch_id", "action", "plant_id", *UPD[:-3], "zone", "market", "country", "submitted_at"]
    types = {"edit_id": pa.int64(), "batch_id": pa.int64(), "plant_id": pa.int64(), "start_date": pa.date32(),
             "end_date": pa.date32(), "available_mw": pa.float64(), "heat_rate": pa.float64(),
             "submitted_at": pa.timestamp("us")}
    return pa.table({c: pa.array([r.get(c) for r in rows], types.get(c, pa.string())) for c in names})


def _plant(pid, name, mw):
    return {"plant_id": pid, "name": name, "plant_type": "Coal", "plant_tech": "ST", "fuel": "Coal",
            "second_fuel": "Oil", "status": "Operating", "start_date": dt.date(2001, 1, 1),
            "end_date": dt.date(2040, 1, 1), "available_mw": mw, "heat_rate": 9.5, "province": "P",
            "zone": "Z", "market": "M", "country": "C", "updated_at": dt.datetime(2024, 1, 1)}


def _edit(eid, batch, action, pid, name, mw=None):
    return {"edit_id": eid, "batch_id": batch, "action": action, "plant_id": pid, "name": name,
            "plant_type": "Gas", "plant_tech": None, "fuel": "Gas", "status": " Planned ",
            "start_date": None, "end_date": dt.date(2050, 1, 1), "available_mw": mw, "heat_rate": None,
            "zone": "Z", "market": "M", "country": "C", "submitted_at": dt.datetime(2024, 6, eid)}


# Made-up register and edit batches for the test, with the cases that matter:
# a repeated update ID, an unknown ID, a name clash with the register and within
# a batch, an update of a plant created by an earlier batch, a rename that frees
# a name for a later batch, and actions with odd case, spaces or none at all.
REGISTER = [_plant(1, "Alpha", 100.0), _plant(2, "Beta", 200.0), _plant(5, "Gamma", None)]
EDITS = [
    _edit(1, 10, "Update", 1, "Alpha", 110.0),
    _edit(2, 10, " new", None, "Delta", 50.0),
    _edit(3, 20, "update", 2, "Beta2", None),
    _edit(4, 20, "Update", 2, "Beta3", 5.0),
    _edit(5, 30, "New", None, " beta ", 1.0),
    _edit(6, 40, "Update", 6, "Delta renamed", 55.0),
    _edit(7, 40, "UPDATE", 2, "Beta", 7.0),
    _edit(8, 50, "New", None, "Epsilon", 1.0),
    _edit(9, 50, "New", None, "EPSILON", 2.0),
    _edit(10, 60, "Update", 99, "Ghost", 1.0),
    _edit(11, 60, "New", None, "Zeta", 3.0),
    _edit(12, 70, None, 1, "Nobody", 1.0),
    _edit(13, 70, "Retire", 1, "Nobody", 1.0),
    _edit(14, 80, "New", None, "Delta", 4.0),
    _edit(15, 90, "Update", 1, "Alpha", None),
    _edit(16, 90, "Update", None, "Alpha", None),
]


def _compare(spark_reg: dict, brute: dict):
    assert set(spark_reg) == set(brute)
    for pid, row in brute.items():
        assert spark_reg[pid] == row, pid


def test_batches_match_brute_force(spark, tmp_path):
    pq.write_table(_register_table(REGISTER), tmp_path / "plant_register.parquet")
    pq.write_table(_edits_table(EDITS), tmp_path / "register_edits.parquet")
    out = register.apply_project_changes_job(spark, str(tmp_path), out_dir=str(tmp_path / "run"))
    _compare(_spark_rows(out), brute_force(REGISTER, EDITS))
    rejected = {r.batch_id for r in spark.read.parquet(str(tmp_path / "run/rejected_batches")).collect()}
    assert rejected == {20, 30, 50, 60, 90}
    assert spark.read.parquet(str(tmp_path / "run/register_archive")).count() == len(brute_force(REGISTER, EDITS))


def test_batches_on_shipped_tables(spark, root, scratch_dir):
    data_dir = f"{root}/sf0.001"
    reg = pq.read_table(f"{data_dir}/plant_register.parquet").to_pylist()
    edits = pq.read_table(f"{data_dir}/register_edits.parquet").to_pylist()
    out = register.apply_project_changes_job(spark, data_dir, out_dir=f"{scratch_dir}/run")
    _compare(_spark_rows(out), brute_force(reg, edits))


@pytest.mark.skipif(not os.environ.get("TEST_DATA_DIR"), reason="TEST_DATA_DIR is not set")
def test_batches_on_odd_tables(spark, root, scratch_dir):
    data_dir = f"{root}/odd"
    if not os.path.isdir(data_dir):
        pytest.skip("no odd tables")
    reg = pq.read_table(f"{data_dir}/plant_register.parquet").to_pylist()
    edits = pq.read_table(f"{data_dir}/register_edits.parquet").to_pylist()
    out = register.apply_project_changes_job(spark, data_dir, out_dir=f"{scratch_dir}/run")
    _compare(_spark_rows(out), brute_force(reg, edits))


def test_no_archive_when_nothing_changes(spark, tmp_path):
    # Made-up batch that only repeats a plant's current values and an ignored row.
    same = dict(REGISTER[0])
    edit = {"edit_id": 1, "batch_id": 1, "action": "Update", "plant_id": 1,
            **{c: same[c] for c in UPD}, "submitted_at": dt.datetime(2024, 1, 2)}
    ignored = _edit(2, 2, "Retire", 2, "Beta", 1.0)
    pq.write_table(_register_table(REGISTER), tmp_path / "plant_register.parquet")
    pq.write_table(_edits_table([edit, ignored]), tmp_path / "register_edits.parquet")
    out = register.apply_project_changes_job(spark, str(tmp_path), out_dir=str(tmp_path / "run"))
    assert out.count() == len(REGISTER)
    assert not (tmp_path / "run" / "register_archive").exists()


def test_search_reads_numbers_in_plain_form(spark):
    from gridframe.plans.register import register_search

    rows = [(1, "a", "z", "s", 1e30), (2, "b", "z", "s", 1200.0), (3, "c", "z", "s", 0.125), (4, "d", "z", "s", None)]
    register = spark.createDataFrame(rows, "plant_id long, name string, zone string, status string, available_mw double")
    found = lambda text: [r.plant_id for r in register_search(register, text).collect()]
    assert (found("1" + "0" * 30), found("e"), found("1200"), found("1200."), found("0.125"), found("null")) == ([1], [], [2], [], [3], [])
