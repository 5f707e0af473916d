"""Review queues kept current by their changes: values that vanished, appeared or changed in number.

All queues share one form here: (data_source_id, queue, value, number_of).  A NULL value is
a group of its own, always with 0, so it shows only when it enters or leaves a queue.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicode.functions.sqltext import over
from lexicode.operators import conditions, locations, organisations, publishers, reports, roles, topics

KEY = ("data_source_id", "queue", "value")


def joint_queue(tables: dict[str, DataFrame], mentions: DataFrame) -> DataFrame:
    """All queues of ``tables`` in one, with the queue of organisation ``mentions``."""
    queues = {
        "study_organisations": reports.unmatched_study_organisations(tables["study_organisations"]),
        "data_objects": reports.unmatched_data_objects(tables["data_objects"]),
        "publishers": reports.unmatched_publishers(tables["journal_details"]),
        "location_countries": reports.unmatched_location_countries(tables["study_locations"]),
        "cities": reports.unmatched_cities(tables["study_locations"]),
        "topics": reports.unmatched_topics(tables["study_topics"]),
        "conditions": reports.unmatched_conditions(tables["study_conditions"]),
    }
    parts = [df.select("data_source_id", F.lit(name).alias("queue"), F.col(df.columns[-2]).alias("value"), "number_of")
             for name, df in queues.items()]
    parts.append(mentions.select("data_source_id", F.col("source_table").alias("queue"),
                                 F.col("org_name").alias("value"), "number_of"))
    return reduce(DataFrame.unionByName, parts)


def queue_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one queue holds, or both with different numbers."""
    nothing = F.lit(None).cast("bigint")
    both = before.select(*KEY, F.col("number_of").alias("number_before"), nothing.alias("number_after")).unionByName(
        after.select(*KEY, nothing.alias("number_before"), F.col("number_of").alias("number_after")))
    return (both.groupBy(*KEY).agg(F.max("number_before").alias("number_before"),
                                   F.max("number_after").alias("number_after"))
            .filter(~F.col("number_before").eqNullSafe(F.col("number_after"))))


def apply_changes(queue: DataFrame, changes: DataFrame) -> DataFrame:
    """``queue`` with its changed rows replaced, new ones added and vanished ones removed."""
    rows = queue.select(*KEY, F.struct(F.lit(0).alias("changed"), "number_of").alias("state")).unionByName(
        changes.select(*KEY, F.struct(F.lit(1).alias("changed"), F.col("number_after").alias("number_of")).alias("state")))
    return (rows.groupBy(*KEY).agg(F.max("state").alias("state"))
            .select(*KEY, "state.number_of").filter("number_of IS NOT NULL"))


_OBJECT_IDENTIFIERS_SQL = "WITH " + organisations._ALIAS_KEYS_SQL + f""",
published AS (
  SELECT sd_oid, publisher_id, publisher FROM ({publishers.CODE_JOURNAL_PUBLISHERS_SQL})
  QUALIFY row_number() OVER (PARTITION BY sd_oid ORDER BY publisher_id NULLS LAST, publisher NULLS LAST) = 1
)
SELECT i.data_source_id, 'object_identifiers' AS source_table,
       CASE WHEN i.coded_on IS NULL AND i.identifier_type_id = 34 AND p.sd_oid IS NOT NULL
            THEN p.publisher ELSE i.source END AS org_name,
       CASE WHEN i.coded_on IS NULL AND i.identifier_type_id = 34 AND p.sd_oid IS NOT NULL THEN p.publisher_id
            WHEN i.coded_on IS NULL THEN coalesce(i.source_id, a.org_id) ELSE i.source_id END AS org_id
FROM object_identifiers i LEFT JOIN published p USING (sd_oid) LEFT JOIN alias_keys a ON lower(i.source) = a.k
"""

_CONDITIONS_SQL = f"""SELECT * FROM study_conditions UNION ALL BY NAME
SELECT origin_topic_id AS id, * EXCLUDE (origin_topic_id) FROM ({topics.MOVE_TOPICS_TO_CONDITIONS_SQL})"""


def _changes_sql() -> str:
    # Per queue: the table, the SQL that codes it, the queue's own SQL and its value.
    queues = {
        "study_organisations": ("study_organisations", roles.MERGE_SPONSOR_FUNDER_ROLES_SQL,
                                reports.UNMATCHED_STUDY_ORGANISATIONS_SQL, "org_name"),
        "data_objects": ("data_objects", publishers.CODE_OBJECT_MANAGING_ORGS_SQL,
                         reports.UNMATCHED_DATA_OBJECTS_SQL, "org_name"),
        "publishers": ("journal_details", publishers.CODE_JOURNAL_PUBLISHERS_SQL,
                       reports.UNMATCHED_PUBLISHERS_SQL, "org_name"),
        "location_countries": ("study_locations", locations.CODE_STUDY_LOCATIONS_SQL,
                               reports.UNMATCHED_LOCATION_COUNTRIES_SQL, "country_name"),
        "cities": ("study_locations", locations.CODE_STUDY_LOCATIONS_SQL, reports.UNMATCHED_CITIES_SQL, "city_name"),
        "topics": ("study_topics", topics.PROCESS_TOPICS_SQL, reports.UNMATCHED_TOPICS_SQL, "topic_value"),
        "conditions": ("study_conditions", over("study_conditions", _CONDITIONS_SQL, conditions.PROCESS_CONDITIONS_SQL),
                       reports.UNMATCHED_CONDITIONS_SQL, "condition_value"),
    }

    def joint(coded: bool) -> str:
        return "\nUNION ALL ".join(
            f"SELECT data_source_id, '{name}' AS queue, {value} AS value, number_of FROM "
            f"({over(table, coding, queue) if coded else queue})"
            for name, (table, coding, queue, value) in queues.items())

    given = """SELECT data_source_id, 'study_identifiers' AS source_table, source AS org_name, source_id AS org_id
FROM study_identifiers UNION ALL SELECT data_source_id, 'object_identifiers', source, source_id FROM object_identifiers
UNION ALL SELECT data_source_id, source_table, organisation_name, organisation_id FROM organisation_mentions"""
    coded = f"""SELECT data_source_id, source_table, org_name, org_id
FROM ({organisations.CODE_ORGANISATION_MENTIONS_SQL}) UNION ALL SELECT * FROM ({_OBJECT_IDENTIFIERS_SQL})"""
    names = """SELECT data_source_id, source_table, org_name, count(*) FROM ({})
WHERE org_id IS NULL AND org_name IS NOT NULL GROUP BY ALL"""
    return f"""
WITH old_queue AS ({joint(False)} UNION ALL {names.format(given)}),
new_queue AS ({joint(True)} UNION ALL {names.format(coded)})
SELECT coalesce(o.data_source_id, n.data_source_id) AS data_source_id, coalesce(o.queue, n.queue) AS queue,
       coalesce(o.value, n.value) AS value, o.number_of AS number_before, n.number_of AS number_after
FROM old_queue o FULL JOIN new_queue n ON o.data_source_id IS NOT DISTINCT FROM n.data_source_id
     AND o.queue = n.queue AND o.value IS NOT DISTINCT FROM n.value
WHERE o.number_of IS DISTINCT FROM n.number_of
"""


QUEUE_CHANGES_SQL = _changes_sql()
