"""Run bookkeeping: input fingerprints and the decision of what changed.

A run fingerprints its inputs, compares them with the manifest saved by the
last successful run, does its work, and only then saves the new manifest.
A run that fails leaves the old manifest, so the next run sees the same
changes again.  Forcing a run only bypasses the comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators.changes import Manifest, changed_tables, fingerprint_tables
from gridframe.sources.tables import read_raw

FINGERPRINTED = [
    "plant_register", "register_edits", "line_register", "wheeling_tariffs",
    "demand_outlook", "assumption_sheets", "fuel_sheet", "grid_zones",
]


def input_fingerprints(spark: SparkSession, data_dir: str, tables: Sequence[str] = FINGERPRINTED) -> DataFrame:
    return fingerprint_tables({t: read_raw(spark, data_dir, t) for t in tables})


def fingerprint_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_fingerprints(spark, data_dir)


def run_if_changed(
    spark: SparkSession, data_dir: str, manifest_path: str,
    work: Callable[[DataFrame], None], force: bool = False,
) -> DataFrame:
    """Compare inputs with the manifest, call ``work(changes)``, and save the
    new fingerprints only if ``work`` returned without raising."""
    # One row per table, saved so the comparison and the manifest see the same rows.
    from gridframe import session

    session.checkpoint_dir(spark)
    current = input_fingerprints(spark, data_dir).checkpoint(eager=True)
    manifest = Manifest(spark, manifest_path)
    changes = changed_tables(current, manifest.load(), force)
    work(changes)
    manifest.save(current)
    return changes
