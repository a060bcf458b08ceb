"""Reference SQL of each query, by query name, for DuckDB over views named as
the input tables.  Each statement is kept beside its job; this module only
gathers them.  Jobs whose result depends on a run (fingerprints, manifests,
input checks of altered tables, register batches) have no statement here and
are tested by their properties instead.
"""

from __future__ import annotations

from gridframe.plans import model_inputs
from gridframe.plans import (
    assumptions, checks, emissions, load, named_plants, plants, profiles, register, reports,
    resources, topology,
)

STREAM_SQL = load._HOURLY_CTE + "SELECT zone, zone_id, ts, demand_mw, channels FROM hourly"

ORACLE_SQL: dict[str, str] = {
    "topology": topology.TOPOLOGY_SQL,
    "ingest_load_history": load.HOURLY_LOAD_SQL,
    "load_readings_stream": STREAM_SQL,
    "demand_monthly_peak": load.DEMAND_MONTHLY_PEAK_SQL,
    "demand_monthly": load.DEMAND_MONTHLY_SQL,
    "demand_hourly_shape": load.DEMAND_HOURLY_SHAPE_SQL,
    "reference_load": load.REFERENCE_LOAD_SQL,
    "load_curve_factor": load.LOAD_CURVE_FACTOR_SQL,
    "load_forecast": load.LOAD_FORECAST_SQL,
    "annual_peak": load.ANNUAL_PEAK_SQL,
    "load_quality_report": checks.LOAD_QUALITY_REPORT_SQL,
    "ingest_assumptions": assumptions.INGEST_ASSUMPTIONS_SQL,
    "duplicate_assumptions": assumptions.DUPLICATE_ASSUMPTIONS_SQL,
    "existing_plants": plants.EXISTING_PLANTS_SQL,
    "assign_attributes": plants.ASSIGN_ATTRIBUTES_SQL,
    "aggregate_vintages": plants.AGGREGATE_VINTAGES_SQL,
    "cohort_storage": plants.COHORT_STORAGE_SQL,
    "negative_capacity": plants.NEGATIVE_CAPACITY_SQL,
    "resource_groups": plants.RESOURCE_GROUPS_SQL,
    "storage_duration_series": plants.STORAGE_DURATION_SERIES_SQL,
    "capacity_outlook": plants.CAPACITY_OUTLOOK_SQL,
    "edit_batch_checks": register.EDIT_BATCH_CHECKS_SQL,
    "merge_update_register": register.MERGE_UPDATE_REGISTER_SQL,
    "upsert_register": register.UPSERT_REGISTER_SQL,
    "assign_new_ids": register.ASSIGN_NEW_IDS_SQL,
    "register_search": register.REGISTER_SEARCH_SQL,
    "register_page": register.REGISTER_PAGE_SQL,
    "ingest_profiles": profiles.INGEST_PROFILES_SQL,
    "profile_gaps": profiles.PROFILE_GAPS_SQL,
    "typical_week": profiles.TYPICAL_WEEK_SQL,
    "scale_profiles": profiles.SCALE_PROFILES_SQL,
    "weekly_series": profiles.WEEKLY_SERIES_SQL,
    "hourly_series": profiles.HOURLY_SERIES_SQL,
    "monthly_pointers": profiles.MONTHLY_POINTERS_SQL,
    "zone_price_matrix": reports.ZONE_PRICE_MATRIX_SQL,
    "zone_price_summary": reports.ZONE_PRICE_SUMMARY_SQL,
    "group_report": reports.GROUP_REPORT_SQL,
    "fuel_report": reports.FUEL_REPORT_SQL,
    "export_reports": reports.EXPORT_REPORTS_SQL,
    "assumption_series": emissions.ASSUMPTION_SERIES_SQL,
    "plant_series": emissions.PLANT_SERIES_SQL,
    "emission_rates": emissions.EMISSION_RATES_SQL,
    "emission_prices": emissions.EMISSION_PRICES_SQL,
    "resource_table": resources.RESOURCE_TABLE_SQL,
    "storage_table": resources.STORAGE_TABLE_SQL,
    "check_inputs": checks.CHECK_INPUTS_SQL,
    "annual_series": model_inputs.ANNUAL_SERIES_SQL,
    "run_changes": reports.RUN_CHANGES_SQL,
    "match_named_plants": named_plants.MATCH_NAMED_PLANTS_SQL,
}
