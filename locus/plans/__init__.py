"""Pipelines and jobs.

Pipelines compose operators and write their outputs; jobs take
(spark, data_dir), read the landed tables under data_dir and return one
DataFrame. Some jobs have reference SQL (DuckDB dialect) in a `.sql` file
beside them, stating what they return; `reference_sql` loads it.
"""

from __future__ import annotations

from importlib import resources

# Query name -> file of its reference SQL in this folder.
REFERENCE_SQL = {
    "duplicate_registry_ids": "repeated_registry_ids",
    "extract_places": "survey_place_names",
    "flatten_area_tree": "tree_nodes",
    "coerce_staff_counts": "staff_counts",
    "clean_text_nulls": "export_text_nulls",
    "load_enrolment_lines": "enrolment_line_order",
    "upsert_counts": "survey_upsert_counts",
    "area_tree_level_report": "tree_level_report",
    "sorted_level_names": "sorted_tree_names",
    "node_ids": "tree_node_ids",
    "registry_replace_upsert": "survey_replace_upsert",
    "unified_place_codes": "unified_place_codes",
    "camel_case_names": "camel_case_school_names",
    "clean_place_names": "enrolment_place_spellings",
    "distinct_counts": "institution_distinct_counts",
    "clean_facility_officer_names": "facility_officer_names",
    "clean_survey_places": "survey_place_cleaning",
    "normalize_facility_names": "normalized_facility_names",
    "facility_ids": "facility_keys",
    "strip_place_qualifiers": "stripped_place_names",
    "assign_location_codes": "enrolment_location_codes",
    "assign_subcounty_codes": "institution_location_codes",
    "master_check_report": "master_check_by_delivery",
    "nearest_health_facility": "nearest_facilities",
}


def reference_sql(file_name: str) -> str:
    """The text of `<file_name>.sql` beside the jobs."""
    return resources.files(__name__).joinpath(f"{file_name}.sql").read_text(encoding="utf-8")
