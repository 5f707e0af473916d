"""Test key lists, ledger stamps and the run record of each coding run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Id of the first coding event ever recorded.
FIRST_EVENT_ID = 10001


def _flagged(df: DataFrame) -> Column:
    return F.coalesce(F.col("for_testing"), F.lit(False))


def test_study_list(studies: DataFrame) -> DataFrame:
    """Distinct ``sd_sid`` of studies flagged for testing (NULL flag is false)."""
    return studies.filter(_flagged(studies)).select("sd_sid").distinct()


def test_objects_of_studies(data_objects: DataFrame, studies: DataFrame) -> DataFrame:
    """Distinct ``sd_oid`` of objects whose study is flagged for testing."""
    return (
        data_objects.filter(F.col("sd_sid").isNotNull())
        .join(test_study_list(studies), "sd_sid", "left_semi")
        .select("sd_oid")
        .distinct()
    )


def test_object_list(data_objects: DataFrame) -> DataFrame:
    """Distinct ``sd_oid`` of objects flagged for testing themselves."""
    return data_objects.filter(_flagged(data_objects)).select("sd_oid").distinct()


def stamp_ledger(df: DataFrame, data_source_id: int, event_id: int, run_ts: Column) -> DataFrame:
    """Set ``last_coding_id`` and ``last_coded`` on every row of one data source."""
    mine = F.col("data_source_id") == F.lit(data_source_id)
    return df.withColumns({
        "last_coding_id": F.when(mine, F.lit(event_id).cast("int")).otherwise(F.col("last_coding_id")),
        "last_coded": F.when(mine, run_ts).otherwise(F.col("last_coded")),
    })


def queue_counters(queues: dict[str, DataFrame]) -> DataFrame:
    """Per data source, the number of review-queue rows of each domain.

    ``queues`` maps a counter column (``num_orgs_to_match`` ...) to one or more
    queue DataFrames unioned under it; rows are distinct values, so the NULL
    group counts 1.
    """
    parts = [q.select("data_source_id", F.lit(counter).alias("counter"))
             for counter, q in queues.items()]
    allq = parts[0]
    for p in parts[1:]:
        allq = allq.unionByName(p)
    return allq.groupBy("data_source_id").agg(*[
        F.count_if(F.col("counter") == c).cast("int").alias(c) for c in dict.fromkeys(queues)
    ])


COUNTERS = (
    "num_orgs_to_match", "num_countries_to_match", "num_cities_to_match",
    "num_topics_to_match", "num_conditions_to_match", "num_publishers_to_match",
)


def event_rows(sources: DataFrame, counters: DataFrame, last_event_id: int | None) -> DataFrame:
    """Coding events: one per data source in ``sources``, numbered in ascending source order.

    ``sources`` holds one row per data source, so the numbering window runs over
    a table the size of the source registry, not over coded rows.
    """
    first = (last_event_id + 1) if last_event_id is not None else FIRST_EVENT_ID
    numbered = sources.select("data_source_id").distinct().withColumn(
        "id", (F.lit(first - 1) + F.row_number().over(Window.orderBy("data_source_id"))).cast("int")
    )
    out = numbered.join(counters, "data_source_id", "left")
    return out.select(
        "id",
        "data_source_id",
        F.lit(None).cast("timestamp").alias("time_started"),
        F.lit(None).cast("timestamp").alias("time_ended"),
        F.lit(None).cast("string").alias("comments"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in COUNTERS],
    )


TEST_STUDY_LIST_SQL = "SELECT DISTINCT sd_sid FROM studies WHERE coalesce(for_testing, false)"

TEST_OBJECTS_OF_STUDIES_SQL = """
SELECT DISTINCT sd_oid FROM data_objects
WHERE sd_sid IN (SELECT sd_sid FROM studies WHERE coalesce(for_testing, false))
"""

TEST_OBJECT_LIST_SQL = "SELECT DISTINCT sd_oid FROM data_objects WHERE coalesce(for_testing, false)"

# Ledger stamps of the first study registry and of the bibliographic source by
# event 10001, at the default run time.
STAMP_STUDY_LEDGER_SQL = """
SELECT id, data_source_id, sd_sid, display_title, for_testing,
       CASE WHEN data_source_id = 301001 THEN 10001 ELSE last_coding_id END AS last_coding_id,
       CASE WHEN data_source_id = 301001 THEN $run_ts ELSE last_coded END AS last_coded
FROM studies
"""

STAMP_OBJECT_LEDGER_SQL = """
SELECT id, data_source_id, sd_oid, sd_sid, display_title, object_type_id, managing_org,
       managing_org_id, managing_org_ror_id, coded_on, for_testing,
       CASE WHEN data_source_id = 309001 THEN 10001 ELSE last_coding_id END AS last_coding_id,
       CASE WHEN data_source_id = 309001 THEN $run_ts ELSE last_coded END AS last_coded
FROM data_objects
"""


def _coding_event_summary_sql() -> str:
    from lexicode.operators import reports as r

    queues = [
        ("num_orgs_to_match", r.UNMATCHED_STUDY_ORGANISATIONS_SQL),
        ("num_orgs_to_match", r.UNMATCHED_DATA_OBJECTS_SQL),
        ("num_countries_to_match", r.UNMATCHED_LOCATION_COUNTRIES_SQL),
        ("num_cities_to_match", r.UNMATCHED_CITIES_SQL),
        ("num_topics_to_match", r.UNMATCHED_TOPICS_SQL),
        ("num_conditions_to_match", r.UNMATCHED_CONDITIONS_SQL),
        ("num_publishers_to_match", r.UNMATCHED_PUBLISHERS_SQL),
    ]
    union = "\nUNION ALL\n".join(
        f"SELECT data_source_id, '{c}' AS counter FROM ({q})" for c, q in queues
    )
    sources = "\nUNION\n".join(
        f"SELECT data_source_id FROM {t}" for t in (
            "study_organisations", "study_locations", "study_topics", "study_conditions",
            "data_objects", "journal_details")
    )
    counters = ",\n".join(
        f"(count(*) FILTER (WHERE q.counter = '{c}'))::INTEGER AS {c}" for c in COUNTERS
    )
    return f"""
WITH q AS ({union}),
s AS ({sources}),
c AS (SELECT s.data_source_id, {counters}
      FROM s LEFT JOIN q ON s.data_source_id = q.data_source_id GROUP BY s.data_source_id)
SELECT (10000 + row_number() OVER (ORDER BY data_source_id))::INTEGER AS id, data_source_id,
       NULL::TIMESTAMPTZ AS time_started, NULL::TIMESTAMPTZ AS time_ended, NULL::VARCHAR AS comments,
       {", ".join(COUNTERS)}
FROM c
"""


CODING_EVENT_SUMMARY_SQL = _coding_event_summary_sql()
