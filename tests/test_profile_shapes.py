"""Several renewable shapes of one zone and plant type count as one."""

from __future__ import annotations

import pytest

from gridframe.plans import profiles


def test_two_shapes_of_a_zone_are_averaged(spark):
    zones = spark.createDataFrame([(1, "North", "P", "M", "China")], "zone_id int, zone string, province string, market string, country string")
    rows = [("a", 1, 0.2), ("a", 2, 0.6), ("b", 1, 0.3), ("b", 2, 0.1), ("dark", 1, 0.0)]
    week = spark.createDataFrame([(n, "Sun_Dist", "ModelZone", "north ", 2019, 1, h, s) for n, h, s in rows],
                                 "shape_name string, shape_type string, level string, level_name string, year int, month int, hour_of_week int, shape double")
    long = spark.createDataFrame([("All", "", "PV_D", "CapacityFactor", 2030, 0.5)], "level string, level_name string, type_key string, attribute string, year int, value double")
    scaled = profiles.scale_profiles(week, zones, long)
    # Shares of the means: 0.5 and 1.5 for one shape, 1.5 and 0.5 for the other.
    assert {(r.year, r.hour_of_week): r.scaled for r in scaled.collect()} == {(2030, 1): pytest.approx(0.5), (2030, 2): pytest.approx(0.5)}
    outage = {r.hour_of_week: r.value for r in profiles.weekly_series(scaled).collect()}
    assert len(outage) == 168 and outage[1] == pytest.approx(50.0) and outage[3] == 100.0
