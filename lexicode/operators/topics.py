"""Topic coding: condition-like topics moved out, geographic topics tagged, MeSH coding.

The three steps run in this order, each on what the previous one left:

1. ``move_topics_to_conditions``: a topic whose lower-cased value equals a
   lower-cased ICD entry term becomes one coded condition row per matching
   entry (no tie-break: this is the one lookup that multiplies rows) and is
   removed from the topics, every copy of it;
2. ``tag_geographic_topics``: a topic whose value equals a country alias
   exactly (no case folding) gets topic type 16, without a stamp;
3. ``code_topics_mesh``: the lower-cased value matched against the MeSH entry
   as stored sets the MeSH code and term, and stamps the row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicode.functions.lookup import key_flag, lookup_update
from lexicode.functions.scope import UNCODED, Scope
from lexicode.operators import vocab

GEOGRAPHIC_TOPIC = 16

MOVED_CONDITION_COLUMNS = (
    "origin_topic_id", "data_source_id", "sd_sid", "original_value", "original_ct_type_id",
    "original_ct_code", "icd_code", "icd_name", "added_on", "coded_on",
)


@dataclass(frozen=True)
class TopicVocabulary:
    icd_terms: DataFrame  # entry (lower-cased), code, term: every row, not reduced
    country_names: DataFrame  # alt_name, exact
    mesh: DataFrame  # entry -> code, term

    @classmethod
    def build(cls, code_lookups: DataFrame, geo_names: DataFrame) -> "TopicVocabulary":
        terms = vocab.code_entries(code_lookups, "icd_term").select(
            F.lower("entry").alias("entry"), "code", "term"
        )
        return cls(terms, vocab.country_alt_names(geo_names), vocab.mesh_keys(code_lookups))


def move_topics_to_conditions(topics: DataFrame, tv: TopicVocabulary, run_ts: Column,
                              scope: Scope = UNCODED) -> tuple[DataFrame, DataFrame]:
    """Split topics into (remaining topics, new condition rows)."""
    topics = scope.prepare(topics)
    guard = scope.eligible() & F.col("original_value").isNotNull()
    flagged = key_flag(
        topics, tv.icd_terms.select("entry"), {"entry": F.lower("original_value")}, "__moved", guard
    )
    moved = flagged.filter(F.col("__moved"))
    remaining = scope.finish(flagged.filter(~F.col("__moved")).drop("__moved"))
    conditions = moved.join(
        tv.icd_terms, F.lower(moved["original_value"]) == tv.icd_terms["entry"], "inner"
    ).select(
        F.col("id").alias("origin_topic_id"),
        "data_source_id", "sd_sid", "original_value", "original_ct_type_id", "original_ct_code",
        F.col("code").alias("icd_code"),
        F.col("term").alias("icd_name"),
        F.lit(None).cast("timestamp").alias("added_on"),
        run_ts.alias("coded_on"),
    )
    return remaining, conditions


def tag_geographic_topics(topics: DataFrame, tv: TopicVocabulary, scope: Scope = UNCODED,
                          hit_flag: str | None = None) -> DataFrame:
    """Topics equal to a country alias (exact, case-sensitive) get topic type 16."""
    topics = scope.prepare(topics)
    out = lookup_update(
        topics,
        tv.country_names,
        on={"alt_name": F.col("original_value")},
        assign={"topic_type_id": F.lit(GEOGRAPHIC_TOPIC)},
        guard=scope.eligible(),
        hit_flag=hit_flag,
    )
    return scope.finish(out)


def code_topics_mesh(topics: DataFrame, tv: TopicVocabulary, run_ts: Column,
                     scope: Scope = UNCODED, hit_flag: str | None = None) -> DataFrame:
    """Lower-cased topic value to MeSH code and term; stamps the row."""
    topics = scope.prepare(topics)
    out = lookup_update(
        topics,
        tv.mesh,
        on={"entry": F.lower("original_value")},
        assign={"mesh_code": "code", "mesh_value": "term", "coded_on": run_ts},
        guard=scope.eligible(),
        hit_flag=hit_flag,
    )
    return scope.finish(out)


def process_topics(topics: DataFrame, tv: TopicVocabulary, run_ts: Column,
                   scope: Scope = UNCODED, move_conditions: bool = True,
                   with_flags: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Move, tag, code; returns (remaining topics, moved condition rows or None)."""
    moved = None
    if move_conditions:
        topics, moved = move_topics_to_conditions(topics, tv, run_ts, scope)
    topics = tag_geographic_topics(topics, tv, scope, "__tagged" if with_flags else None)
    topics = code_topics_mesh(topics, tv, run_ts, scope, "__mesh_coded" if with_flags else None)
    return topics, moved


_TOPIC_COLS = ("id, data_source_id, sd_sid, topic_type_id, original_value, original_ct_type_id, "
               "original_ct_code, mesh_code, mesh_value, coded_on")

_TOPIC_DICTS_SQL = """
terms AS (SELECT lower(entry) AS entry, code, term FROM code_lookups WHERE vocabulary = 'icd_term'),
ctry AS (SELECT DISTINCT alt_name FROM geo_names WHERE feature = 'country' AND alt_name IS NOT NULL),
mesh AS (
  SELECT entry, code, term FROM code_lookups WHERE vocabulary = 'mesh'
  QUALIFY row_number() OVER (PARTITION BY entry ORDER BY code, term) = 1
)"""

_MOVE_SQL = """moved AS (
  SELECT t.* FROM study_topics t
  WHERE {g} AND t.original_value IS NOT NULL AND lower(t.original_value) IN (SELECT entry FROM terms)
),
remaining AS (
  SELECT t.* FROM study_topics t
  WHERE NOT ({g} AND t.original_value IS NOT NULL AND lower(t.original_value) IN (SELECT entry FROM terms))
)"""

_TAG_SQL = """tagged AS (
  SELECT t.* REPLACE (CASE WHEN {g} AND t.original_value IN (SELECT alt_name FROM ctry) THEN 16
                           ELSE t.topic_type_id END AS topic_type_id)
  FROM {src} t
)"""

_MESH_SQL = """meshed AS (
  SELECT t.* REPLACE (
    CASE WHEN {g} AND m.entry IS NOT NULL THEN m.code ELSE t.mesh_code END AS mesh_code,
    CASE WHEN {g} AND m.entry IS NOT NULL THEN m.term ELSE t.mesh_value END AS mesh_value,
    CASE WHEN {g} AND m.entry IS NOT NULL THEN $run_ts ELSE t.coded_on END AS coded_on)
  FROM {src} t LEFT JOIN mesh m ON lower(t.original_value) = m.entry
)"""

MOVE_TOPICS_TO_CONDITIONS_SQL = "WITH " + _TOPIC_DICTS_SQL + ",\n" + _MOVE_SQL.format(
    g="t.coded_on IS NULL") + """
SELECT m.id AS origin_topic_id, m.data_source_id, m.sd_sid, m.original_value, m.original_ct_type_id,
       m.original_ct_code, e.code AS icd_code, e.term AS icd_name, NULL::TIMESTAMPTZ AS added_on,
       $run_ts AS coded_on
FROM moved m JOIN terms e ON lower(m.original_value) = e.entry
"""

TAG_GEOGRAPHIC_TOPICS_SQL = ("WITH " + _TOPIC_DICTS_SQL + ",\n"
                             + _TAG_SQL.format(g="t.coded_on IS NULL", src="study_topics")
                             + f"\nSELECT {_TOPIC_COLS} FROM tagged")

CODE_TOPICS_MESH_SQL = ("WITH " + _TOPIC_DICTS_SQL + ",\n"
                        + _MESH_SQL.format(g="t.coded_on IS NULL", src="study_topics")
                        + f"\nSELECT {_TOPIC_COLS} FROM meshed")


def _process_sql(g: str) -> str:
    return ("WITH " + _TOPIC_DICTS_SQL + ",\n" + _MOVE_SQL.format(g=g) + ",\n"
            + _TAG_SQL.format(g=g, src="remaining") + ",\n" + _MESH_SQL.format(g=g, src="tagged")
            + f"\nSELECT {_TOPIC_COLS} FROM meshed")


PROCESS_TOPICS_SQL = _process_sql("t.coded_on IS NULL")
RECODE_TOPICS_ALL_SQL = _process_sql("TRUE")
