"""Review queues and coverage figures.

A review queue lists, per data source, the values still without a code and how
often each occurs, for manual curation.  It always covers the whole table,
whatever the scope of the run.  Counting uses ``count(value)``, not
``count(*)``: queues that keep the NULL group report it once with 0.

Both kinds of report are hash aggregates with a partial (map-side) step, so a
very frequent value such as one dominant country is pre-counted in every task
and the shuffle carries one row per task and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Role left out of the organisation review queue (collaborators).
COLLABORATOR_ROLE = 70


def review_queue(
    df: DataFrame,
    value: Column,
    unmatched: Column,
    value_name: str,
    keep_null_group: bool,
    source_table: str | None = None,
) -> DataFrame:
    """Unmatched values of ``df`` per data source, with their frequency."""
    rows = df.filter(unmatched)
    if not keep_null_group:
        rows = rows.filter(value.isNotNull())
    out = (
        rows.select("data_source_id", value.alias(value_name))
        .groupBy("data_source_id", value_name)
        .agg(F.count(value_name).alias("number_of"))
    )
    if source_table is None:
        return out
    return out.select(
        "data_source_id", F.lit(source_table).alias("source_table"), value_name, "number_of"
    )


def unmatched_study_organisations(study_organisations: DataFrame) -> DataFrame:
    role = F.col("contrib_type_id")
    return review_queue(
        study_organisations,
        F.col("organisation_name"),
        F.col("organisation_id").isNull() & role.isNotNull() & (role != COLLABORATOR_ROLE),
        "org_name",
        keep_null_group=False,
        source_table="study_organisations",
    )


def unmatched_data_objects(data_objects: DataFrame) -> DataFrame:
    return review_queue(
        data_objects,
        F.col("managing_org"),
        F.col("managing_org_id").isNull(),
        "org_name",
        keep_null_group=False,
        source_table="data_objects",
    )


def unmatched_publishers(journal_details: DataFrame) -> DataFrame:
    return review_queue(
        journal_details,
        F.col("publisher"),
        F.col("publisher_id").isNull(),
        "org_name",
        keep_null_group=True,
        source_table="journal_details",
    )


def unmatched_location_countries(study_locations: DataFrame) -> DataFrame:
    return review_queue(
        study_locations,
        F.col("country_name"),
        F.col("country_id").isNull(),
        "country_name",
        keep_null_group=True,
        source_table="study_locations",
    )


def unmatched_cities(study_locations: DataFrame) -> DataFrame:
    return review_queue(
        study_locations,
        F.col("city_name"),
        F.col("city_id").isNull(),
        "city_name",
        keep_null_group=True,
        source_table="study_locations",
    )


def unmatched_topics(study_topics: DataFrame) -> DataFrame:
    return review_queue(
        study_topics,
        F.col("original_value"),
        F.col("mesh_code").isNull(),
        "topic_value",
        keep_null_group=True,
    )


def unmatched_conditions(study_conditions: DataFrame) -> DataFrame:
    return review_queue(
        study_conditions,
        F.lower("original_value"),
        F.col("icd_code").isNull(),
        "condition_value",
        keep_null_group=True,
    )


def _org_queue(df: DataFrame, name: str, id_col: str, table: str) -> DataFrame:
    return review_queue(df, F.col(name), F.col(id_col).isNull(), "org_name",
                        keep_null_group=False, source_table=table)


def unmatched_study_identifiers(study_identifiers: DataFrame) -> DataFrame:
    return _org_queue(study_identifiers, "source", "source_id", "study_identifiers")


def unmatched_object_identifiers(object_identifiers: DataFrame) -> DataFrame:
    return _org_queue(object_identifiers, "source", "source_id", "object_identifiers")


def unmatched_mentions(mentions: DataFrame) -> DataFrame:
    """Names in people, object organisations and instances, each under its own source table."""
    rows = mentions.filter("organisation_id IS NULL AND organisation_name IS NOT NULL")
    return (rows.groupBy("data_source_id", "source_table", F.col("organisation_name").alias("org_name"))
            .agg(F.count(F.lit(1)).alias("number_of")))


def unmatched_countries(study_countries: DataFrame) -> DataFrame:
    return review_queue(study_countries, F.col("country_name"), F.col("country_id").isNull(),
                        "country_name", keep_null_group=True, source_table="study_countries")


def _pct(coded: str, total: str) -> Column:
    return F.col(coded).cast("double") * F.lit(100.0) / F.col(total).cast("double")


def coverage(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Per data source and field: total rows, rows with the coded column set, percentage.

    ``fields`` maps the reported field name to the column that must be non-NULL.
    All fields are counted in one aggregation, then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count(F.col(c)).alias(f"coded_{i}") for i, c in enumerate(fields.values())]
    wide = df.groupBy("data_source_id").agg(*aggs)
    stacked = wide.unpivot(
        ["data_source_id", "total"],
        [F.struct(F.lit(name).alias("field"), F.col(f"coded_{i}").alias("coded")).alias(f"f{i}")
         for i, name in enumerate(fields)],
        "which",
        "cell",
    )
    return stacked.select(
        "data_source_id", "cell.field", "total", F.col("cell.coded").alias("coded")
    ).withColumn("pct", _pct("coded", "total"))


def coverage_locations(study_locations: DataFrame) -> DataFrame:
    return coverage(
        study_locations,
        {"facility": "facility_org_id", "city": "city_id", "country": "country_id"},
    )


def coverage_topics(study_topics: DataFrame) -> DataFrame:
    return coverage(study_topics, {"mesh_code": "mesh_code"})


def coverage_conditions(study_conditions: DataFrame) -> DataFrame:
    return coverage(study_conditions, {"icd_code": "icd_code"})


def coverage_countries(study_countries: DataFrame) -> DataFrame:
    return coverage(study_countries, {"country_id": "country_id"})


def coverage_organisations(study_organisations: DataFrame, data_objects: DataFrame) -> DataFrame:
    def one(df: DataFrame, table: str, id_col: str, ror_col: str) -> DataFrame:
        return (
            df.groupBy("data_source_id")
            .agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count(F.col(id_col)).alias("id_rows"),
                F.count(F.col(ror_col)).alias("ror_rows"),
            )
            .select(
                "data_source_id",
                F.lit(table).alias("table_name"),
                "total_rows",
                "id_rows",
                _pct("id_rows", "total_rows").alias("id_pct"),
                "ror_rows",
                _pct("ror_rows", "total_rows").alias("ror_pct"),
            )
        )

    return one(
        study_organisations, "study_organisations", "organisation_id", "organisation_ror_id"
    ).unionByName(one(data_objects, "data_objects", "managing_org_id", "managing_org_ror_id"))


UNMATCHED_STUDY_ORGANISATIONS_SQL = """
SELECT data_source_id, 'study_organisations' AS source_table, organisation_name AS org_name,
       count(*) AS number_of
FROM study_organisations
WHERE organisation_id IS NULL AND organisation_name IS NOT NULL
  AND contrib_type_id IS NOT NULL AND contrib_type_id <> 70
GROUP BY data_source_id, organisation_name
"""

UNMATCHED_DATA_OBJECTS_SQL = """
SELECT data_source_id, 'data_objects' AS source_table, managing_org AS org_name, count(*) AS number_of
FROM data_objects
WHERE managing_org_id IS NULL AND managing_org IS NOT NULL
GROUP BY data_source_id, managing_org
"""

UNMATCHED_PUBLISHERS_SQL = """
SELECT data_source_id, 'journal_details' AS source_table, publisher AS org_name,
       count(publisher) AS number_of
FROM journal_details WHERE publisher_id IS NULL
GROUP BY data_source_id, publisher
"""

UNMATCHED_LOCATION_COUNTRIES_SQL = """
SELECT data_source_id, 'study_locations' AS source_table, country_name, count(country_name) AS number_of
FROM study_locations WHERE country_id IS NULL
GROUP BY data_source_id, country_name
"""

UNMATCHED_CITIES_SQL = """
SELECT data_source_id, 'study_locations' AS source_table, city_name, count(city_name) AS number_of
FROM study_locations WHERE city_id IS NULL
GROUP BY data_source_id, city_name
"""

UNMATCHED_TOPICS_SQL = """
SELECT data_source_id, original_value AS topic_value, count(original_value) AS number_of
FROM study_topics WHERE mesh_code IS NULL
GROUP BY data_source_id, original_value
"""

UNMATCHED_CONDITIONS_SQL = """
SELECT data_source_id, lower(original_value) AS condition_value, count(original_value) AS number_of
FROM study_conditions WHERE icd_code IS NULL
GROUP BY data_source_id, lower(original_value)
"""

COVERAGE_ORGANISATIONS_SQL = """
SELECT data_source_id, 'study_organisations' AS table_name, count(*) AS total_rows,
       count(organisation_id) AS id_rows, 100.0 * count(organisation_id)::DOUBLE / count(*) AS id_pct,
       count(organisation_ror_id) AS ror_rows, 100.0 * count(organisation_ror_id)::DOUBLE / count(*) AS ror_pct
FROM study_organisations GROUP BY data_source_id
UNION ALL
SELECT data_source_id, 'data_objects', count(*), count(managing_org_id),
       100.0 * count(managing_org_id)::DOUBLE / count(*),
       count(managing_org_ror_id), 100.0 * count(managing_org_ror_id)::DOUBLE / count(*)
FROM data_objects GROUP BY data_source_id
"""

COVERAGE_LOCATIONS_SQL = """
WITH c AS (
  SELECT data_source_id, count(*) AS total, count(facility_org_id) AS f, count(city_id) AS ci,
         count(country_id) AS co
  FROM study_locations GROUP BY data_source_id
)
SELECT data_source_id, 'facility' AS field, total, f AS coded, 100.0 * f::DOUBLE / total AS pct FROM c
UNION ALL SELECT data_source_id, 'city', total, ci, 100.0 * ci::DOUBLE / total FROM c
UNION ALL SELECT data_source_id, 'country', total, co, 100.0 * co::DOUBLE / total FROM c
"""

COVERAGE_TOPICS_SQL = """
SELECT data_source_id, 'mesh_code' AS field, count(*) AS total, count(mesh_code) AS coded,
       100.0 * count(mesh_code)::DOUBLE / count(*) AS pct
FROM study_topics GROUP BY data_source_id
"""

COVERAGE_CONDITIONS_SQL = """
SELECT data_source_id, 'icd_code' AS field, count(*) AS total, count(icd_code) AS coded,
       100.0 * count(icd_code)::DOUBLE / count(*) AS pct
FROM study_conditions GROUP BY data_source_id
"""


def _org_review_queue_sql() -> str:
    from lexicode.functions.sqltext import over
    from lexicode.operators.publishers import CODE_JOURNAL_PUBLISHERS_SQL, CODE_OBJECT_MANAGING_ORGS_SQL
    from lexicode.operators.roles import MERGE_SPONSOR_FUNDER_ROLES_SQL

    parts = [
        over("study_organisations", MERGE_SPONSOR_FUNDER_ROLES_SQL, UNMATCHED_STUDY_ORGANISATIONS_SQL),
        over("data_objects", CODE_OBJECT_MANAGING_ORGS_SQL, UNMATCHED_DATA_OBJECTS_SQL),
        over("journal_details", CODE_JOURNAL_PUBLISHERS_SQL, UNMATCHED_PUBLISHERS_SQL),
    ]
    return "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)


ORG_REVIEW_QUEUE_SQL = _org_review_queue_sql()


def _replace_review_slice_sql(source: int) -> str:
    from lexicode.functions.sqltext import over
    from lexicode.operators.organisations import CODE_STUDY_ORGANISATIONS_SQL

    new_slice = over("study_organisations", CODE_STUDY_ORGANISATIONS_SQL,
                     UNMATCHED_STUDY_ORGANISATIONS_SQL)
    return (f"SELECT * FROM ({UNMATCHED_STUDY_ORGANISATIONS_SQL}) WHERE data_source_id <> {source}\n"
            f"UNION ALL SELECT * FROM ({new_slice}) WHERE data_source_id = {source}")


# Slice of the first study registry refreshed.
REPLACE_REVIEW_SLICE_SQL = _replace_review_slice_sql(301001)
