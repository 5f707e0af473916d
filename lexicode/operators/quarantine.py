"""Imported rows that cannot be coded soundly: their parent or their source's profile is missing.

A row has the problem ``no_parent`` if the study or data object that it names does not
exist (a NULL key names none), and ``not_in_profile`` if its data source is unknown or is
flagged as not having the row's table.  A row may have both.  Repeated rows each count.

Missing parents are found from the tables' distinct keys alone.  They are few, so the rows
themselves are marked where they are read and need no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicode.functions.lookup import key_flag, lookup_update
from lexicode.session import written

NO_PARENT, NOT_IN_PROFILE = "no_parent", "not_in_profile"

# The column of each table that names its parent: a study (sd_sid) or a data object (sd_oid).
PARENT_KEY = {
    "study_organisations": "sd_sid", "study_locations": "sd_sid", "study_topics": "sd_sid",
    "study_conditions": "sd_sid", "study_identifiers": "sd_sid", "object_identifiers": "sd_oid",
    "journal_details": "sd_oid", "organisation_mentions": "sd_id",
}


def source_table(name: str) -> Column:
    """The table that a row belongs to; mentions of organisations come from several."""
    return F.col("source_table") if name == "organisation_mentions" else F.lit(name)


def lacking_tables(source_parameters: DataFrame) -> DataFrame:
    """Per data source, the tables that its flags deny; a source listed twice has what either row grants."""
    flags = [c for c in source_parameters.columns if c.startswith("has_")]
    granted = source_parameters.groupBy("id").agg(*[F.max(F.coalesce(c, F.lit(False))).alias(c) for c in flags])
    return granted.select("id", F.array_compact(F.array(*[
        F.when(~F.col(c), F.lit(c.removeprefix("has_"))) for c in flags])).alias("lacking"))


def with_problems(name: str, rows: DataFrame, studies: DataFrame, data_objects: DataFrame,
                  source_parameters: DataFrame) -> DataFrame:
    """``rows`` of table ``name`` with the array ``problems``, empty for sound rows."""
    column = PARENT_KEY[name]
    key = F.col(column)
    study_keys = studies.select(F.lit("study").alias("kind"), F.col("sd_sid").alias("parent"))
    object_keys = data_objects.select(F.lit("object").alias("kind"), F.col("sd_oid").alias("parent"))
    if column == "sd_id":
        parents = study_keys.unionByName(object_keys)
        on = {"kind": F.when(F.col("source_table") == "study_people", "study").otherwise("object"), "parent": key}
    else:
        parents, on = study_keys if column == "sd_sid" else object_keys, {"parent": key}
    named = rows.where(key.isNotNull()).select(*[c.alias(k) for k, c in on.items()]).distinct()
    missing = written(named.join(parents, [*on], "left_anti"), "missing_parents")
    found = key_flag(rows, missing, on, "__missing")
    found = lookup_update(found, lacking_tables(source_parameters), {"id": "data_source_id"},
                          {"__lacking": "lacking"}, hit_flag="__known")
    denied = ~F.col("__known") | F.coalesce(F.array_contains("__lacking", source_table(name)), F.lit(False))
    return found.select(*rows.columns, F.array_compact(F.array(
        F.when(key.isNull() | F.col("__missing"), NO_PARENT), F.when(denied, NOT_IN_PROFILE))).alias("problems"))


def count_problems(quarantined: dict[str, DataFrame]) -> DataFrame:
    """Rows per data source, table and problem."""
    rows = reduce(DataFrame.unionByName, [
        df.select("data_source_id", source_table(name).alias("source_table"), F.explode("problems").alias("problem"))
        for name, df in quarantined.items()])
    return rows.groupBy("data_source_id", "source_table", "problem").agg(F.count(F.lit(1)).alias("number_of"))


def _quarantine_sql() -> str:
    rows = "\nUNION ALL ".join(
        f"SELECT data_source_id, {'source_table' if key == 'sd_id' else repr(name)} AS source_table, "
        f"{key} AS parent, {repr(key)} AS key_name FROM {name}" for name, key in PARENT_KEY.items())
    return f"""
WITH checked AS ({rows}),
flags AS (
  UNPIVOT (SELECT id, coalesce(COLUMNS('has_.*'), false) FROM source_parameters)
  ON COLUMNS('has_.*') INTO NAME flag VALUE granted
),
judged AS (
  SELECT data_source_id, source_table,
         CASE WHEN key_name = 'sd_sid' OR (key_name = 'sd_id' AND source_table IS NOT DISTINCT FROM 'study_people')
              THEN NOT EXISTS (SELECT 1 FROM studies s WHERE s.sd_sid = parent)
              ELSE NOT EXISTS (SELECT 1 FROM data_objects d WHERE d.sd_oid = parent) END AS no_parent,
         NOT EXISTS (SELECT 1 FROM source_parameters p WHERE p.id = data_source_id)
         OR EXISTS (SELECT 1 FROM flags f WHERE f.id = data_source_id AND f.flag = 'has_' || source_table
                    AND NOT f.granted) AS not_in_profile
  FROM checked
)
SELECT data_source_id, source_table, 'no_parent' AS problem, count(*) AS number_of
FROM judged WHERE no_parent GROUP BY ALL
UNION ALL
SELECT data_source_id, source_table, 'not_in_profile', count(*) FROM judged WHERE not_in_profile GROUP BY ALL
"""


QUARANTINE_SQL = _quarantine_sql()
