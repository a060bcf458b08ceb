"""Merit order and supply areas: small systems worked out by hand, and random grids against brute force."""

from __future__ import annotations

import random

import pytest

from gridframe.plans import adequacy


def test_areas_of_random_grids(spark):
    rng = random.Random(3)
    zones = [(101 + i, f"Z{i}") for i in range(12)]
    links = [(f"Z{rng.randrange(12)}", f"Z{rng.randrange(12)}", year, rng.choice([0.0, 5.0, 5.0, -1.0, None])) for year in range(2030, 2040) for _ in range(year - 2027)]
    margin = [(f"Z{i}", year, float(i), 2.0 * i) for year in range(2029, 2040) for i in range(10) if rng.random() < 0.8]
    want = {}
    for year in {m[1] for m in margin}:
        area = {z: i for i, z in zones}
        for _ in zones:
            for a, b, y, mw in links:
                if y == year and mw and mw > 0:
                    area[a] = area[b] = min(area[a], area[b])
        for _, z in zones:
            same = [o for o in area if area[o] == area[z]]
            peak, firm = (sum(m[i] for m in margin if m[1] == year and m[0] in same) for i in (2, 3))
            want[z, year] = (area[z], len(same), peak, firm, firm / peak - 1 if peak else None)
    got = adequacy.supply_areas(
        spark.createDataFrame(links, "from_zone string, to_zone string, year int, capacity_mw double"), spark.createDataFrame(zones, "zone_id int, zone string"),
        spark.createDataFrame(margin, "zone string, year int, peak_mw double, firm_mw double")).collect()
    assert {(r.zone, r.year): tuple(r)[2:] for r in got} == want and len(got) == len(want)
