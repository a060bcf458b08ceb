"""Model topology: the zones of one country plus named neighbours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.sources.tables import read_table


def topology(zones: DataFrame, country: str = "China", extra_zones: Sequence[str] = ()) -> DataFrame:
    """Zones of ``country`` and the zones named in ``extra_zones`` (exact
    names), once each, with the zone ID as area and demand number."""
    keep = F.col("country") == country
    if extra_zones:
        keep = keep | F.col("zone").isin(list(extra_zones))
    return (
        zones.where(keep)
        .select("zone_id", "zone", "market", "country")
        .distinct()
        .withColumns({"area_number": F.col("zone_id"), "demand_number": F.col("zone_id")})
    )


def topology_job(spark: SparkSession, data_dir: str, country: str = "China",
                 extra_zones: Sequence[str] = ()) -> DataFrame:
    return topology(read_table(spark, data_dir, "grid_zones"), country, extra_zones)


# DuckDB statement of the topology of China with no extra zones.
TOPOLOGY_SQL = """
SELECT DISTINCT zone_id, zone, market, country, zone_id AS area_number, zone_id AS demand_number
FROM grid_zones WHERE country = 'China'
"""
