"""Each job against its reference SQL in DuckDB over the same parquet tables.

Runs on the small set and on the odd set (NULLs, repeated rows, repeated keys).
"""

import pytest

from compare import assert_same, data_dir, duck, run_sql
from lexicode.operators import (
    audit, conditions, locations, organisations, publishers, reports, roles, topics, vocab,
)
from lexicode.plans import jobs
from lexicode.sources import tables

CASES = [
    ("prepare_org_aliases", vocab.PREPARE_ORG_ALIASES_SQL),
    ("prepare_country_aliases", vocab.PREPARE_COUNTRY_ALIASES_SQL),
    ("prepare_city_aliases", vocab.PREPARE_CITY_ALIASES_SQL),
    ("alias_conflicts", vocab.ALIAS_CONFLICTS_SQL),
    ("alias_usage", vocab.ALIAS_USAGE_SQL),
    ("code_study_organisations", organisations.CODE_STUDY_ORGANISATIONS_SQL),
    ("recode_study_organisations_all", organisations.RECODE_STUDY_ORGANISATIONS_ALL_SQL),
    ("code_study_organisations_test_subset", organisations.CODE_STUDY_ORGANISATIONS_TEST_SUBSET_SQL),
    ("code_data_objects", organisations.CODE_DATA_OBJECTS_SQL),
    ("recode_data_objects_all", organisations.RECODE_DATA_OBJECTS_ALL_SQL),
    ("unmatched_study_organisations", reports.UNMATCHED_STUDY_ORGANISATIONS_SQL),
    ("unmatched_data_objects", reports.UNMATCHED_DATA_OBJECTS_SQL),
    ("unmatched_publishers", reports.UNMATCHED_PUBLISHERS_SQL),
    ("unmatched_location_countries", reports.UNMATCHED_LOCATION_COUNTRIES_SQL),
    ("unmatched_cities", reports.UNMATCHED_CITIES_SQL),
    ("unmatched_topics", reports.UNMATCHED_TOPICS_SQL),
    ("unmatched_conditions", reports.UNMATCHED_CONDITIONS_SQL),
    ("coverage_organisations", reports.COVERAGE_ORGANISATIONS_SQL),
    ("coverage_locations", reports.COVERAGE_LOCATIONS_SQL),
    ("coverage_topics", reports.COVERAGE_TOPICS_SQL),
    ("coverage_conditions", reports.COVERAGE_CONDITIONS_SQL),
    ("scan_source_tables", tables.SCAN_SOURCE_TABLES_SQL),
    ("merge_roles_by_id", roles.MERGE_ROLES_BY_ID_SQL),
    ("merge_roles_by_name", roles.MERGE_ROLES_BY_NAME_SQL),
    ("role_merge_candidates", roles.ROLE_MERGE_CANDIDATES_SQL),
    ("merge_roles_to_fixpoint", roles.MERGE_ROLES_TO_FIXPOINT_SQL),
    ("merge_sponsor_funder_roles", roles.MERGE_SPONSOR_FUNDER_ROLES_SQL),
    ("code_facilities", locations.CODE_FACILITIES_SQL),
    ("locate_by_facility", locations.LOCATE_BY_FACILITY_SQL),
    ("code_location_countries", locations.CODE_LOCATION_COUNTRIES_SQL),
    ("code_location_cities", locations.CODE_LOCATION_CITIES_SQL),
    ("code_study_locations", locations.CODE_STUDY_LOCATIONS_SQL),
    ("recode_study_locations_all", locations.RECODE_STUDY_LOCATIONS_ALL_SQL),
    ("move_topics_to_conditions", topics.MOVE_TOPICS_TO_CONDITIONS_SQL),
    ("tag_geographic_topics", topics.TAG_GEOGRAPHIC_TOPICS_SQL),
    ("code_topics_mesh", topics.CODE_TOPICS_MESH_SQL),
    ("process_topics", topics.PROCESS_TOPICS_SQL),
    ("recode_topics_all", topics.RECODE_TOPICS_ALL_SQL),
    ("code_conditions_by_code", conditions.CODE_CONDITIONS_BY_CODE_SQL),
    ("code_conditions_by_term", conditions.CODE_CONDITIONS_BY_TERM_SQL),
    ("split_compound_conditions", conditions.SPLIT_COMPOUND_CONDITIONS_SQL),
    ("process_conditions", conditions.PROCESS_CONDITIONS_SQL),
    ("recode_conditions_all", conditions.RECODE_CONDITIONS_ALL_SQL),
    ("clear_publishers", publishers.CLEAR_PUBLISHERS_SQL),
    ("code_journal_publishers", publishers.CODE_JOURNAL_PUBLISHERS_SQL),
    ("propagate_publisher_to_objects", publishers.PROPAGATE_PUBLISHER_TO_OBJECTS_SQL),
    ("code_object_managing_orgs", publishers.CODE_OBJECT_MANAGING_ORGS_SQL),
    ("recode_publishers_all", publishers.RECODE_PUBLISHERS_ALL_SQL),
    ("test_study_list", audit.TEST_STUDY_LIST_SQL),
    ("test_objects_of_studies", audit.TEST_OBJECTS_OF_STUDIES_SQL),
    ("test_object_list", audit.TEST_OBJECT_LIST_SQL),
    ("stamp_study_ledger", audit.STAMP_STUDY_LEDGER_SQL),
    ("stamp_object_ledger", audit.STAMP_OBJECT_LEDGER_SQL),
    ("coding_event_summary", audit.CODING_EVENT_SUMMARY_SQL),
    ("org_review_queue", reports.ORG_REVIEW_QUEUE_SQL),
    ("code_organisation_mentions", organisations.CODE_ORGANISATION_MENTIONS_SQL),
    ("replace_review_slice", reports.REPLACE_REVIEW_SLICE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_set(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, table_set, name, sql):
    folder, con = table_set
    got = getattr(jobs, name)(spark, folder)
    assert_same(got, run_sql(con, sql))
