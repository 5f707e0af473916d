"""Declared schemas of the tables the coder reads and writes.

Sources are read against these declarations (see ``lexicode.sources.tables``):
a table missing a declared column, or holding it with another type, fails the
job instead of being silently coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SITE = _struct(("city_id", I), ("city", S), ("country_id", I), ("country", S))

# Tables being coded, one per registry table.
STUDIES = _struct(
    ("id", L), ("data_source_id", I), ("sd_sid", S), ("display_title", S),
    ("for_testing", B), ("last_coding_id", I), ("last_coded", TS),
)
STUDY_ORGANISATIONS = _struct(
    ("id", L), ("data_source_id", I), ("sd_sid", S), ("contrib_type_id", I),
    ("organisation_id", I), ("organisation_name", S), ("organisation_ror_id", S), ("coded_on", TS),
)
STUDY_LOCATIONS = _struct(
    ("id", L), ("data_source_id", I), ("sd_sid", S), ("facility", S), ("facility_org_id", I),
    ("facility_ror_id", S), ("city_id", I), ("city_name", S), ("country_id", I),
    ("country_name", S), ("coded_on", TS),
)
STUDY_COUNTRIES = _struct(
    ("id", L), ("data_source_id", I), ("sd_sid", S), ("country_id", I), ("country_name", S),
    ("coded_on", TS),
)
STUDY_TOPICS = _struct(
    ("id", L), ("data_source_id", I), ("sd_sid", S), ("topic_type_id", I), ("original_value", S),
    ("original_ct_type_id", I), ("original_ct_code", S), ("mesh_code", S), ("mesh_value", S),
    ("coded_on", TS),
)
STUDY_CONDITIONS = _struct(
    ("id", L), ("data_source_id", I), ("sd_sid", S), ("original_value", S),
    ("original_ct_type_id", I), ("original_ct_code", S), ("icd_code", S), ("icd_name", S),
    ("added_on", TS), ("coded_on", TS),
)
DATA_OBJECTS = _struct(
    ("id", L), ("data_source_id", I), ("sd_oid", S), ("sd_sid", S), ("display_title", S),
    ("object_type_id", I), ("managing_org", S), ("managing_org_id", I), ("managing_org_ror_id", S),
    ("coded_on", TS), ("for_testing", B), ("last_coding_id", I), ("last_coded", TS),
)
JOURNAL_DETAILS = _struct(
    ("sd_oid", S), ("data_source_id", I), ("journal_nlm_id", S), ("journal_title", S),
    ("publisher_id", I), ("publisher", S), ("coded_on", TS),
)
STUDY_IDENTIFIERS = _struct(
    ("id", L), ("data_source_id", I), ("sd_sid", S), ("identifier_type_id", I),
    ("identifier_value", S), ("source", S), ("source_id", I), ("source_ror_id", S), ("coded_on", TS),
)
OBJECT_IDENTIFIERS = _struct(
    ("id", L), ("data_source_id", I), ("sd_oid", S), ("identifier_type_id", I),
    ("identifier_value", S), ("source", S), ("source_id", I), ("source_ror_id", S), ("coded_on", TS),
)
# The rows of four tables that name an organisation; source_table says which.
ORGANISATION_MENTIONS = _struct(
    ("id", L), ("data_source_id", I), ("source_table", S), ("sd_id", S), ("contrib_type_id", I),
    ("person_full_name", S), ("organisation_id", I), ("organisation_name", S),
    ("organisation_ror_id", S), ("coded_on", TS),
)

# Keywords of data objects, for sources that have them.
OBJECT_TOPICS = _struct(*[("sd_oid" if f.name == "sd_sid" else f.name, f.dataType) for f in STUDY_TOPICS])

# One row per data source: its type and flags saying which tables it has (NULL means false).
SOURCE_PARAMETERS = _struct(("id", I), ("source_type", S), *[(f"has_{name}", B) for name in (
    "study_tables", "study_organisations", "study_people", "study_locations", "study_topics",
    "study_conditions", "object_identifiers", "object_instances", "object_people",
    "object_organisations", "journal_details")])

# Controlled vocabularies.
ORGANISATIONS = _struct(("id", I), ("default_name", S), ("ror_id", S), ("sites", T.ArrayType(SITE)))
ORG_NAMES = _struct(("org_id", I), ("name", S), ("qualifier_id", I))
GEO_NAMES = _struct(
    ("geoname_id", I), ("feature", S), ("std_name", S), ("alt_name", S), ("country_id", I),
)
CODE_LOOKUPS = _struct(("vocabulary", S), ("entry", S), ("entry_type_id", I), ("code", S), ("term", S))
PERIODICALS = _struct(("nlm_unique_id", S), ("publisher_id", I), ("publisher", S), ("title", S))

DECLARED: dict[str, T.StructType] = {
    "study_identifiers": STUDY_IDENTIFIERS,
    "object_identifiers": OBJECT_IDENTIFIERS,
    "organisation_mentions": ORGANISATION_MENTIONS,
    "study_countries": STUDY_COUNTRIES,
    "object_topics": OBJECT_TOPICS,
    "source_parameters": SOURCE_PARAMETERS,
    "studies": STUDIES,
    "study_organisations": STUDY_ORGANISATIONS,
    "study_locations": STUDY_LOCATIONS,
    "study_topics": STUDY_TOPICS,
    "study_conditions": STUDY_CONDITIONS,
    "data_objects": DATA_OBJECTS,
    "journal_details": JOURNAL_DETAILS,
    "organisations": ORGANISATIONS,
    "org_names": ORG_NAMES,
    "geo_names": GEO_NAMES,
    "code_lookups": CODE_LOOKUPS,
    "periodicals": PERIODICALS,
}

# Row key of each source table, used for size reports.
ROW_KEY = {
    "studies": "id",
    "study_organisations": "id",
    "study_locations": "id",
    "study_topics": "id",
    "study_conditions": "id",
    "data_objects": "id",
    "journal_details": "sd_oid",
}

SOURCE_TABLES = tuple(ROW_KEY)
VOCABULARY_TABLES = ("organisations", "org_names", "geo_names", "code_lookups", "periodicals")

# Conditions after compound codes are split: the origin row id and the position
# within it replace the row id until new ids are assigned at write time.
SPLIT_CONDITIONS = _struct(
    ("origin_id", L), ("position", I), ("data_source_id", I), ("sd_sid", S),
    ("original_value", S), ("original_ct_type_id", I), ("original_ct_code", S),
    ("icd_code", S), ("icd_name", S), ("added_on", TS), ("coded_on", TS),
)

# Run record of one coding run of one data source.
CODING_EVENT = _struct(
    ("id", I), ("data_source_id", I), ("time_started", TS), ("time_ended", TS), ("comments", S),
    ("num_orgs_to_match", I), ("num_countries_to_match", I), ("num_cities_to_match", I),
    ("num_topics_to_match", I), ("num_conditions_to_match", I), ("num_publishers_to_match", I),
)
EVENT_COLUMNS = tuple(CODING_EVENT.names)
