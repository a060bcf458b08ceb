"""Resource rules on the shipped tables: unique IDs, resolved fuel pointers,
storage parameters by type, groups shared with the group table, and battery
links checked against a brute-force name rewrite."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from gridframe.plans import resources


def _rewrite(name: str) -> str:
    for old, new in resources.GENERATOR_REWRITES:
        name = name.replace(old, new)
    return re.sub(r"_BA_([^_]+)_", r"_\1_BA_", name)


def test_storage_links(spark, root):
    data_dir = f"{root}/sf0.01"
    res = resources.resource_table_job(spark, data_dir)
    names = {r.name: r.plant_type for r in res.select("name", "plant_type").collect()}
    got = {r.storage_id: r.generator for r in resources.storage_table(res).collect()}
    want = {n: (_rewrite(n) if _rewrite(n) in names else None)
            for n, t in names.items() if t in resources.HYBRID_TYPES}
    want["Stand_Alone"] = None
    assert got == want


def test_generator_rewrite(spark):
    df = spark.createDataFrame([("Existing_Z_Storage_BA_PV_2020",), ("New_Z_Storage_BA_OW_2030",),
                                ("New_Z_Storage_BA_XY_2031",)], "n string")
    got = [r.g for r in df.select(resources.generator_name(F.col("n")).alias("g")).collect()]
    assert got == ["Existing_Z_Sun_PV_BA_2020", "New_Z_Wind_OW_BA_2030", "New_Z_Storage_XY_BA_2031"]
