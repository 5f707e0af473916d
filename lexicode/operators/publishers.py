"""Publisher coding of journal articles and its propagation to data objects.

1. ``clear_publishers`` (full recode only) erases publisher coding;
2. ``code_journal_publishers`` takes the publisher of a journal from the
   catalogue (``nlm_unique_id``);
3. ``propagate_publisher_to_objects`` copies each article's publisher to its
   data object as the managing organisation, and stamps it even when the
   publisher is NULL, so that incremental name coding then skips the object;
4. ``propagate_publisher_to_identifiers`` does the same for publisher
   identifiers (type 34) of sources that have object identifiers.

Step 3 joins two fact tables on ``sd_oid``.  The article side is first reduced
to one row per object by a partial + final aggregate; the planner then picks
a broadcast or a sort-merge join from the measured size of that reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicode.functions.lookup import lookup_update, one_row_per_key
from lexicode.functions.scope import UNCODED, Scope

# Identifier type of a publisher's identifier.
PUBLISHER_IDENTIFIER_TYPE = 34


def clear_publishers(journal_details: DataFrame) -> DataFrame:
    return journal_details.withColumns({
        "publisher_id": F.lit(None).cast("int"),
        "publisher": F.lit(None).cast("string"),
        "coded_on": F.lit(None).cast("timestamp"),
    })


def code_journal_publishers(journal_details: DataFrame, catalogue: DataFrame, run_ts: Column,
                            scope: Scope = UNCODED, hit_flag: str | None = None) -> DataFrame:
    """``catalogue`` is ``vocab.periodical_keys(periodicals)``."""
    jd = scope.prepare(journal_details)
    out = lookup_update(
        jd,
        catalogue,
        on={"nlm_unique_id": F.col("journal_nlm_id")},
        assign={"publisher_id": "publisher_id", "publisher": "publisher", "coded_on": run_ts},
        guard=scope.eligible(),
        hit_flag=hit_flag,
    )
    return scope.finish(out)


def publisher_per_object(journal_details: DataFrame) -> DataFrame:
    """One publisher per ``sd_oid``: the smallest ``(publisher_id, publisher)``, NULL last."""
    return one_row_per_key(
        journal_details.select("sd_oid", "publisher_id", "publisher"),
        ["sd_oid"], ["publisher_id", "publisher"],
    )


def propagate_publisher_to_objects(data_objects: DataFrame, journal_details: DataFrame,
                                   run_ts: Column, scope: Scope = UNCODED,
                                   hit_flag: str | None = None) -> DataFrame:
    do = scope.prepare(data_objects)
    out = lookup_update(
        do,
        publisher_per_object(journal_details),
        on={"sd_oid": F.col("sd_oid")},
        assign={"managing_org_id": "publisher_id", "managing_org": "publisher", "coded_on": run_ts},
        guard=scope.eligible(),
        hit_flag=hit_flag,
    )
    return scope.finish(out)


def propagate_publisher_to_identifiers(object_identifiers: DataFrame, journal_details: DataFrame,
                                       run_ts: Column, scope: Scope = UNCODED) -> DataFrame:
    oi = scope.prepare(object_identifiers)
    out = lookup_update(
        oi,
        publisher_per_object(journal_details),
        on={"sd_oid": F.col("sd_oid")},
        assign={"source_id": "publisher_id", "source": "publisher", "coded_on": run_ts},
        guard=scope.eligible() & (F.col("identifier_type_id") == PUBLISHER_IDENTIFIER_TYPE),
    )
    return scope.finish(out)


_JD_COLS = "sd_oid, data_source_id, journal_nlm_id, journal_title, publisher_id, publisher, coded_on"
_DO_COLS = ("id, data_source_id, sd_oid, sd_sid, display_title, object_type_id, managing_org, "
            "managing_org_id, managing_org_ror_id, coded_on, for_testing, last_coding_id, last_coded")

CLEAR_PUBLISHERS_SQL = """
SELECT sd_oid, data_source_id, journal_nlm_id, journal_title, NULL::INTEGER AS publisher_id,
       NULL::VARCHAR AS publisher, NULL::TIMESTAMPTZ AS coded_on
FROM journal_details
"""

_CATALOGUE_SQL = """cat AS (
  SELECT nlm_unique_id, publisher_id, publisher FROM periodicals
  QUALIFY row_number() OVER (PARTITION BY nlm_unique_id ORDER BY publisher_id NULLS LAST, publisher NULLS LAST) = 1
)"""

CODE_JOURNAL_PUBLISHERS_SQL = "WITH " + _CATALOGUE_SQL + """
SELECT j.sd_oid, j.data_source_id, j.journal_nlm_id, j.journal_title,
       CASE WHEN j.coded_on IS NULL AND c.nlm_unique_id IS NOT NULL THEN c.publisher_id ELSE j.publisher_id END AS publisher_id,
       CASE WHEN j.coded_on IS NULL AND c.nlm_unique_id IS NOT NULL THEN c.publisher ELSE j.publisher END AS publisher,
       CASE WHEN j.coded_on IS NULL AND c.nlm_unique_id IS NOT NULL THEN $run_ts ELSE j.coded_on END AS coded_on
FROM journal_details j LEFT JOIN cat c ON j.journal_nlm_id = c.nlm_unique_id
"""

PROPAGATE_PUBLISHER_TO_OBJECTS_SQL = """
WITH pub AS (
  SELECT sd_oid, publisher_id, publisher FROM journal_details
  QUALIFY row_number() OVER (PARTITION BY sd_oid ORDER BY publisher_id NULLS LAST, publisher NULLS LAST) = 1
)
SELECT d.id, d.data_source_id, d.sd_oid, d.sd_sid, d.display_title, d.object_type_id,
       CASE WHEN d.coded_on IS NULL AND p.sd_oid IS NOT NULL THEN p.publisher ELSE d.managing_org END AS managing_org,
       CASE WHEN d.coded_on IS NULL AND p.sd_oid IS NOT NULL THEN p.publisher_id ELSE d.managing_org_id END AS managing_org_id,
       d.managing_org_ror_id,
       CASE WHEN d.coded_on IS NULL AND p.sd_oid IS NOT NULL THEN $run_ts ELSE d.coded_on END AS coded_on,
       d.for_testing, d.last_coding_id, d.last_coded
FROM data_objects d LEFT JOIN pub p ON d.sd_oid = p.sd_oid
"""

PROPAGATE_PUBLISHER_TO_ALL_OBJECTS_SQL = PROPAGATE_PUBLISHER_TO_OBJECTS_SQL.replace(
    "d.coded_on IS NULL AND ", "")


def _composed(full: bool) -> str:
    from lexicode.functions.sqltext import over
    from lexicode.operators.organisations import CODE_DATA_OBJECTS_SQL, RECODE_DATA_OBJECTS_ALL_SQL

    if full:
        jd = over("journal_details", CLEAR_PUBLISHERS_SQL, CODE_JOURNAL_PUBLISHERS_SQL)
        objects = over("journal_details", jd, PROPAGATE_PUBLISHER_TO_ALL_OBJECTS_SQL)
        return over("data_objects", objects, RECODE_DATA_OBJECTS_ALL_SQL)
    objects = over("journal_details", CODE_JOURNAL_PUBLISHERS_SQL, PROPAGATE_PUBLISHER_TO_OBJECTS_SQL)
    return over("data_objects", objects, CODE_DATA_OBJECTS_SQL)


CODE_OBJECT_MANAGING_ORGS_SQL = _composed(full=False)
RECODE_PUBLISHERS_ALL_SQL = _composed(full=True)
