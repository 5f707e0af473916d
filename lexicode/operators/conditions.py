"""Condition coding to ICD codes, and splitting of compound codes.

1. ``code_conditions_by_code``: the registry code and its code system
   (``original_ct_code``, ``original_ct_type_id``) crosswalk to an ICD code and
   name, exactly (case-sensitive);
2. ``code_conditions_by_term``: the lower-cased condition name matched against
   lower-cased ICD entry terms;
3. ``split_compound_conditions``: a row whose ICD code holds several codes
   separated by ``//`` becomes one row per position, names split in step.

Step 3 is a ``posexplode`` of two zipped arrays, a narrow transformation: the
split rows stay in the task of their origin row and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicode.functions.lookup import lookup_update
from lexicode.functions.scope import UNCODED, Scope
from lexicode.operators import vocab

# Separator of compound ICD codes and names.
COMPOUND_SEPARATOR = "//"

SPLIT_COLUMNS = (
    "origin_id", "position", "data_source_id", "sd_sid", "original_value", "original_ct_type_id",
    "original_ct_code", "icd_code", "icd_name", "added_on", "coded_on",
)


@dataclass(frozen=True)
class ConditionVocabulary:
    by_code: DataFrame  # (entry, entry_type_id) -> code, term
    by_term: DataFrame  # lower(entry) -> code, term

    @classmethod
    def build(cls, code_lookups: DataFrame) -> "ConditionVocabulary":
        return cls(vocab.icd_code_keys(code_lookups), vocab.icd_term_keys(code_lookups))


def code_conditions_by_code(df: DataFrame, cv: ConditionVocabulary, run_ts: Column,
                            scope: Scope = UNCODED, hit_flag: str | None = None) -> DataFrame:
    df = scope.prepare(df)
    out = lookup_update(
        df,
        cv.by_code,
        on={"entry": F.col("original_ct_code"), "entry_type_id": F.col("original_ct_type_id")},
        assign={"icd_code": "code", "icd_name": "term", "coded_on": run_ts},
        guard=scope.eligible(),
        hit_flag=hit_flag,
    )
    return scope.finish(out)


def code_conditions_by_term(df: DataFrame, cv: ConditionVocabulary, run_ts: Column,
                            scope: Scope = UNCODED, hit_flag: str | None = None) -> DataFrame:
    df = scope.prepare(df)
    out = lookup_update(
        df,
        cv.by_term,
        on={"entry": F.lower("original_value")},
        assign={"icd_code": "code", "icd_name": "term", "coded_on": run_ts},
        guard=scope.eligible(),
        hit_flag=hit_flag,
    )
    return scope.finish(out)


def _space_trim(c: Column) -> Column:
    return F.btrim(c, F.lit(" "))


def split_compound_conditions(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per position of a compound ICD code; other rows get position 0.

    Codes and names are cut at every ``//`` and trimmed of U+0020 spaces; the
    shorter list is padded with NULL.  A NULL or empty name gives no names.
    ``origin_id`` carries the input row id; extra columns of ``df`` (such as
    step flags) are kept.
    """
    compound = F.coalesce(F.col("icd_code").contains(COMPOUND_SEPARATOR), F.lit(False))
    names = F.when(
        F.col("icd_name").isNull() | (F.col("icd_name") == ""), F.array().cast("array<string>")
    ).otherwise(F.split(F.col("icd_name"), COMPOUND_SEPARATOR, -1))
    parts = F.when(
        compound,
        F.arrays_zip(
            F.split(F.col("icd_code"), COMPOUND_SEPARATOR, -1).alias("code"), names.alias("name")
        ),
    ).otherwise(F.array(F.struct(F.col("icd_code").alias("code"), F.col("icd_name").alias("name"))))
    others = [c for c in df.columns if c not in (id_col, "icd_code", "icd_name")]
    exploded = df.select(
        F.col(id_col).alias("origin_id"), compound.alias("__compound"), *others,
        F.posexplode(parts).alias("__pos", "__part"),
    )
    out = exploded.select(
        "origin_id",
        F.when(F.col("__compound"), F.col("__pos") + 1).otherwise(F.lit(0)).cast("int").alias("position"),
        *others,
        F.when(F.col("__compound"), _space_trim(F.col("__part.code")))
        .otherwise(F.col("__part.code")).alias("icd_code"),
        F.when(F.col("__compound"), _space_trim(F.col("__part.name")))
        .otherwise(F.col("__part.name")).alias("icd_name"),
    )
    ordered = [c for c in SPLIT_COLUMNS if c in out.columns]
    return out.select(*ordered, *[c for c in out.columns if c not in SPLIT_COLUMNS])


def process_conditions(df: DataFrame, cv: ConditionVocabulary, run_ts: Column,
                       scope: Scope = UNCODED, with_flags: bool = False) -> DataFrame:
    """By code, then by term, then split; the scope is re-tested at each step."""
    df = code_conditions_by_code(df, cv, run_ts, scope, "__code_coded" if with_flags else None)
    df = code_conditions_by_term(df, cv, run_ts, scope, "__term_coded" if with_flags else None)
    return split_compound_conditions(df)


_COND_COLS = ("id, data_source_id, sd_sid, original_value, original_ct_type_id, original_ct_code, "
              "icd_code, icd_name, added_on, coded_on")

_COND_DICTS_SQL = """
bycode AS (
  SELECT entry, entry_type_id, code, term FROM code_lookups WHERE vocabulary = 'icd_code'
  QUALIFY row_number() OVER (PARTITION BY entry, entry_type_id ORDER BY code, term) = 1
),
byterm AS (
  SELECT lower(entry) AS entry, code, term FROM code_lookups WHERE vocabulary = 'icd_term'
  QUALIFY row_number() OVER (PARTITION BY lower(entry) ORDER BY code, term) = 1
)"""

_BY_CODE_SQL = """c1 AS (
  SELECT c.* REPLACE (
    CASE WHEN {g} AND b.entry IS NOT NULL THEN b.code ELSE c.icd_code END AS icd_code,
    CASE WHEN {g} AND b.entry IS NOT NULL THEN b.term ELSE c.icd_name END AS icd_name,
    CASE WHEN {g} AND b.entry IS NOT NULL THEN $run_ts ELSE c.coded_on END AS coded_on)
  FROM {src} c LEFT JOIN bycode b ON c.original_ct_code = b.entry AND c.original_ct_type_id = b.entry_type_id
)"""

_BY_TERM_SQL = """c2 AS (
  SELECT c.* REPLACE (
    CASE WHEN {g} AND b.entry IS NOT NULL THEN b.code ELSE c.icd_code END AS icd_code,
    CASE WHEN {g} AND b.entry IS NOT NULL THEN b.term ELSE c.icd_name END AS icd_name,
    CASE WHEN {g} AND b.entry IS NOT NULL THEN $run_ts ELSE c.coded_on END AS coded_on)
  FROM {src} c LEFT JOIN byterm b ON lower(c.original_value) = b.entry
)"""

# Splitting in SQL: codes and names as lists, one output row per position of
# the longer list.
_SPLIT_SQL = """
SELECT id AS origin_id, 0 AS position, data_source_id, sd_sid, original_value, original_ct_type_id,
       original_ct_code, icd_code, icd_name, added_on, coded_on
FROM {src} WHERE icd_code IS NULL OR NOT contains(icd_code, '//')
UNION ALL
SELECT id, p::INTEGER, data_source_id, sd_sid, original_value, original_ct_type_id, original_ct_code,
       trim(codes[p], ' '), trim(names[p], ' '), added_on, coded_on
FROM (
  SELECT *, string_split(icd_code, '//') AS codes,
         CASE WHEN icd_name IS NULL OR icd_name = '' THEN []::VARCHAR[] ELSE string_split(icd_name, '//') END AS names
  FROM {src} WHERE contains(icd_code, '//')
) s, range(1, greatest(len(codes), len(names)) + 1) r(p)
"""

SPLIT_COMPOUND_CONDITIONS_SQL = _SPLIT_SQL.format(src="study_conditions")

CODE_CONDITIONS_BY_CODE_SQL = ("WITH " + _COND_DICTS_SQL + ",\n"
                               + _BY_CODE_SQL.format(g="c.coded_on IS NULL", src="study_conditions")
                               + f"\nSELECT {_COND_COLS} FROM c1")

CODE_CONDITIONS_BY_TERM_SQL = ("WITH " + _COND_DICTS_SQL + ",\n"
                               + _BY_TERM_SQL.format(g="c.coded_on IS NULL", src="study_conditions")
                               + f"\nSELECT {_COND_COLS} FROM c2")


def _process_sql(g: str) -> str:
    return ("WITH " + _COND_DICTS_SQL + ",\n" + _BY_CODE_SQL.format(g=g, src="study_conditions")
            + ",\n" + _BY_TERM_SQL.format(g=g, src="c1") + _SPLIT_SQL.format(src="c2"))


PROCESS_CONDITIONS_SQL = _process_sql("c.coded_on IS NULL")
RECODE_CONDITIONS_ALL_SQL = _process_sql("TRUE")
