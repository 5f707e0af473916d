"""Organisation coding: free-text names to organisation ids, default names and ROR ids.

Every organisation-bearing table is coded by the same two steps, configured by
the ``OrgColumns`` of the table:

1. the lower-cased name is looked up in the alias keys and sets the id (either
   replacing an existing id, or only filling a missing one);
2. a row whose id (new or old) is an organisation gets that organisation's
   default name and ROR id and, unless told otherwise, the run stamp.

Both steps are map-side joins against fixed-size dictionaries, so the coded
table keeps its partitioning and no fact row is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicode.functions.lookup import lookup_update
from lexicode.functions.scope import UNCODED, Scope
from lexicode.operators import vocab


@dataclass(frozen=True)
class OrgColumns:
    """Names of the name, id and ROR id columns of one table."""

    name: str
    id: str
    ror: str | None
    replace_ids: bool  # step 1 overwrites an existing id (True) or only fills a missing one
    stamp: bool = True
    key_col: str = "sd_sid"  # key matched by a test-subset scope


STUDY_IDENTIFIERS = OrgColumns("source", "source_id", "source_ror_id", replace_ids=True)
STUDY_ORGANISATIONS = OrgColumns(
    "organisation_name", "organisation_id", "organisation_ror_id", replace_ids=True
)
STUDY_PEOPLE = OrgColumns(
    "organisation_name", "organisation_id", "organisation_ror_id", replace_ids=False
)
OBJECT_IDENTIFIERS = OrgColumns(
    "source", "source_id", "source_ror_id", replace_ids=False, key_col="sd_oid"
)
OBJECT_ORGANISATIONS = OrgColumns(
    "organisation_name", "organisation_id", "organisation_ror_id", replace_ids=False,
    key_col="sd_oid",
)
OBJECT_PEOPLE = OBJECT_ORGANISATIONS
DATA_OBJECTS = OrgColumns(
    "managing_org", "managing_org_id", "managing_org_ror_id", replace_ids=False, key_col="sd_oid"
)
OBJECT_INSTANCES = OrgColumns("system", "system_id", None, replace_ids=False, key_col="sd_oid")
STUDY_FACILITIES = OrgColumns(
    "facility", "facility_org_id", "facility_ror_id", replace_ids=True, stamp=False
)

# Tables whose rows each name one organisation, apart from the gathered mentions.
NAMED_TABLES = {
    "study_identifiers": STUDY_IDENTIFIERS, "study_organisations": STUDY_ORGANISATIONS,
    "data_objects": DATA_OBJECTS, "object_identifiers": OBJECT_IDENTIFIERS,
}


@dataclass(frozen=True)
class OrgVocabulary:
    """The two dictionaries organisation coding joins against."""

    alias_keys: DataFrame  # name (lower-cased) -> org_id
    defaults: DataFrame  # id -> default_name, ror_id

    @classmethod
    def build(cls, org_names: DataFrame, organisations: DataFrame) -> "OrgVocabulary":
        return cls(vocab.org_alias_keys(org_names), vocab.organisation_defaults(organisations))


def code_organisation_names(
    df: DataFrame,
    cols: OrgColumns,
    org_vocab: OrgVocabulary,
    run_ts: Column,
    scope: Scope = UNCODED,
    hit_flags: tuple[str, str] | None = None,
) -> DataFrame:
    """Apply both organisation coding steps to ``df`` under ``scope``.

    ``hit_flags`` names two boolean columns to add, telling which rows each
    step changed (for step row counts).
    """
    scope = scope.on_key(cols.key_col)
    df = scope.prepare(df)
    name, oid = F.col(cols.name), F.col(cols.id)
    guard = scope.eligible() & name.isNotNull()
    if not cols.replace_ids:
        guard = guard & oid.isNull()
    df = lookup_update(
        df,
        org_vocab.alias_keys,
        on={"name": F.lower(name)},
        assign={cols.id: "org_id"},
        guard=guard,
        hit_flag=hit_flags[0] if hit_flags else None,
    )
    assign: dict[str, str | Column] = {cols.name: "default_name"}
    if cols.ror is not None:
        assign[cols.ror] = "ror_id"
    if cols.stamp:
        assign["coded_on"] = run_ts
    df = lookup_update(
        df,
        org_vocab.defaults,
        on={"id": F.col(cols.id)},
        assign=assign,
        guard=scope.eligible(),
        hit_flag=hit_flags[1] if hit_flags else None,
    )
    return scope.finish(df)


def code_study_organisations(df, org_vocab, run_ts, scope: Scope = UNCODED, hit_flags=None):
    """Code sponsor, funder and collaborator names of ``study_organisations``."""
    return code_organisation_names(df, STUDY_ORGANISATIONS, org_vocab, run_ts, scope, hit_flags)


def code_data_objects(df, org_vocab, run_ts, scope: Scope = UNCODED, hit_flags=None):
    """Code managing organisations of ``data_objects``, filling missing ids only."""
    return code_organisation_names(df, DATA_OBJECTS, org_vocab, run_ts, scope, hit_flags)


def code_mentions(mentions, org_vocab, run_ts, scope: Scope = UNCODED):
    """Code the organisations named in people, object organisations and instances.

    Object instances have no ROR id to set, so theirs stays as it is.
    """
    before = mentions.withColumn("__ror", F.col("organisation_ror_id"))
    coded = code_organisation_names(before, replace(STUDY_PEOPLE, key_col="sd_id"), org_vocab, run_ts, scope)
    instance = F.coalesce(F.col("source_table") == "object_instances", F.lit(False))
    return coded.withColumn("organisation_ror_id", F.when(instance, F.col("__ror")).otherwise(
        F.col("organisation_ror_id"))).drop("__ror")


def code_mentions_of(source_tables, mentions, org_vocab, run_ts, by_study: Scope, by_object: Scope):
    """Code the mentions of these source tables and keep all others as they are.

    The two scopes differ only in a test subset, which lists studies or objects.
    """
    table = F.coalesce(F.col("source_table"), F.lit(""))
    out = mentions.filter(~table.isin(*source_tables))
    of_studies = table == "study_people"
    for scope, key, rows in ((by_study, "sd_sid", of_studies), (by_object, "sd_oid", ~of_studies)):
        if scope.keys is not None:
            scope = replace(scope, keys=scope.keys.select(F.col(key).alias("sd_id")))
        part = mentions.filter(rows & table.isin(*source_tables))
        out = out.unionByName(code_mentions(part, org_vocab, run_ts, scope))
    return out


def code_organisation_mentions(study_identifiers, mentions, org_vocab, run_ts, scope: Scope = UNCODED):
    """Coded study identifiers and mentions, with the same columns, and ``source_table``
    naming each row's table."""
    identifiers = code_organisation_names(study_identifiers, STUDY_IDENTIFIERS, org_vocab, run_ts, scope)
    others = code_mentions(mentions, org_vocab, run_ts, scope)
    return identifiers.select(
        F.lit("study_identifiers").alias("source_table"), "id", "data_source_id", F.col("source").alias("org_name"),
        F.col("source_id").alias("org_id"), F.col("source_ror_id").alias("org_ror_id"), "coded_on",
    ).unionByName(others.select(
        "source_table", "id", "data_source_id", F.col("organisation_name").alias("org_name"),
        F.col("organisation_id").alias("org_id"), F.col("organisation_ror_id").alias("org_ror_id"), "coded_on"))


# Reference SQL of the organisation coding steps, for DuckDB over the same
# tables.  ``$run_ts`` is replaced by a timestamp literal.
_ALIAS_KEYS_SQL = """
alias_keys AS (
  SELECT lower(name) AS k, min(org_id) AS org_id FROM org_names
  WHERE qualifier_id IS NOT NULL AND qualifier_id <> 10 AND name IS NOT NULL
  GROUP BY lower(name)
),
orgs AS (
  SELECT id, default_name, ror_id FROM organisations
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY default_name NULLS LAST, ror_id NULLS LAST) = 1
)"""

CODE_STUDY_ORGANISATIONS_SQL = """
WITH """ + _ALIAS_KEYS_SQL + """,
step1 AS (
  SELECT s.id, s.data_source_id, s.sd_sid, s.contrib_type_id,
         CASE WHEN s.coded_on IS NULL AND a.org_id IS NOT NULL THEN a.org_id ELSE s.organisation_id END AS organisation_id,
         s.organisation_name, s.organisation_ror_id, s.coded_on
  FROM study_organisations s LEFT JOIN alias_keys a ON lower(s.organisation_name) = a.k
)
SELECT s.id, s.data_source_id, s.sd_sid, s.contrib_type_id, s.organisation_id,
       CASE WHEN s.coded_on IS NULL AND o.id IS NOT NULL THEN o.default_name ELSE s.organisation_name END AS organisation_name,
       CASE WHEN s.coded_on IS NULL AND o.id IS NOT NULL THEN o.ror_id ELSE s.organisation_ror_id END AS organisation_ror_id,
       CASE WHEN s.coded_on IS NULL AND o.id IS NOT NULL THEN $run_ts ELSE s.coded_on END AS coded_on
FROM step1 s LEFT JOIN orgs o ON s.organisation_id = o.id
"""

RECODE_STUDY_ORGANISATIONS_ALL_SQL = """
WITH """ + _ALIAS_KEYS_SQL + """,
step1 AS (
  SELECT s.id, s.data_source_id, s.sd_sid, s.contrib_type_id,
         coalesce(a.org_id, s.organisation_id) AS organisation_id,
         s.organisation_name, s.organisation_ror_id, s.coded_on
  FROM study_organisations s LEFT JOIN alias_keys a ON lower(s.organisation_name) = a.k
)
SELECT s.id, s.data_source_id, s.sd_sid, s.contrib_type_id, s.organisation_id,
       CASE WHEN o.id IS NOT NULL THEN o.default_name ELSE s.organisation_name END AS organisation_name,
       CASE WHEN o.id IS NOT NULL THEN o.ror_id ELSE s.organisation_ror_id END AS organisation_ror_id,
       CASE WHEN o.id IS NOT NULL THEN $run_ts ELSE s.coded_on END AS coded_on
FROM step1 s LEFT JOIN orgs o ON s.organisation_id = o.id
"""

CODE_STUDY_ORGANISATIONS_TEST_SUBSET_SQL = """
WITH """ + _ALIAS_KEYS_SQL + """,
test_studies AS (SELECT DISTINCT sd_sid FROM studies WHERE for_testing),
flagged AS (
  SELECT s.*, s.sd_sid IN (SELECT sd_sid FROM test_studies) AS in_test FROM study_organisations s
),
step1 AS (
  SELECT s.id, s.data_source_id, s.sd_sid, s.contrib_type_id,
         CASE WHEN s.in_test AND a.org_id IS NOT NULL THEN a.org_id ELSE s.organisation_id END AS organisation_id,
         s.organisation_name, s.organisation_ror_id, s.coded_on, s.in_test
  FROM flagged s LEFT JOIN alias_keys a ON lower(s.organisation_name) = a.k
)
SELECT s.id, s.data_source_id, s.sd_sid, s.contrib_type_id, s.organisation_id,
       CASE WHEN s.in_test AND o.id IS NOT NULL THEN o.default_name ELSE s.organisation_name END AS organisation_name,
       CASE WHEN s.in_test AND o.id IS NOT NULL THEN o.ror_id ELSE s.organisation_ror_id END AS organisation_ror_id,
       CASE WHEN s.in_test AND o.id IS NOT NULL THEN $run_ts ELSE s.coded_on END AS coded_on
FROM step1 s LEFT JOIN orgs o ON s.organisation_id = o.id
"""

_DATA_OBJECTS_TEMPLATE = """
WITH """ + _ALIAS_KEYS_SQL + """,
step1 AS (
  SELECT d.* REPLACE (
    CASE WHEN {guard} AND d.managing_org_id IS NULL AND a.org_id IS NOT NULL
         THEN a.org_id ELSE d.managing_org_id END AS managing_org_id)
  FROM data_objects d LEFT JOIN alias_keys a ON lower(d.managing_org) = a.k
)
SELECT d.id, d.data_source_id, d.sd_oid, d.sd_sid, d.display_title, d.object_type_id,
       CASE WHEN {guard} AND o.id IS NOT NULL THEN o.default_name ELSE d.managing_org END AS managing_org,
       d.managing_org_id,
       CASE WHEN {guard} AND o.id IS NOT NULL THEN o.ror_id ELSE d.managing_org_ror_id END AS managing_org_ror_id,
       CASE WHEN {guard} AND o.id IS NOT NULL THEN $run_ts ELSE d.coded_on END AS coded_on,
       d.for_testing, d.last_coding_id, d.last_coded
FROM step1 d LEFT JOIN orgs o ON d.managing_org_id = o.id
"""

CODE_DATA_OBJECTS_SQL = _DATA_OBJECTS_TEMPLATE.format(guard="d.coded_on IS NULL")
RECODE_DATA_OBJECTS_ALL_SQL = _DATA_OBJECTS_TEMPLATE.format(guard="TRUE")

CODE_ORGANISATION_MENTIONS_SQL = """
WITH """ + _ALIAS_KEYS_SQL + """,
named AS (
  SELECT 'study_identifiers' AS source_table, id, data_source_id, source AS org_name, source_id AS org_id,
         source_ror_id AS org_ror_id, coded_on, true AS replaces FROM study_identifiers
  UNION ALL
  SELECT source_table, id, data_source_id, organisation_name, organisation_id, organisation_ror_id,
         coded_on, false FROM organisation_mentions
),
step1 AS (
  SELECT n.* REPLACE (CASE WHEN n.coded_on IS NULL AND a.org_id IS NOT NULL AND (n.replaces OR n.org_id IS NULL)
                           THEN a.org_id ELSE n.org_id END AS org_id)
  FROM named n LEFT JOIN alias_keys a ON lower(n.org_name) = a.k
)
SELECT s.source_table, s.id, s.data_source_id,
       CASE WHEN s.coded_on IS NULL AND o.id IS NOT NULL THEN o.default_name ELSE s.org_name END AS org_name,
       s.org_id,
       CASE WHEN s.coded_on IS NULL AND o.id IS NOT NULL AND s.source_table IS DISTINCT FROM 'object_instances'
            THEN o.ror_id ELSE s.org_ror_id END AS org_ror_id,
       CASE WHEN s.coded_on IS NULL AND o.id IS NOT NULL THEN $run_ts ELSE s.coded_on END AS coded_on
FROM step1 s LEFT JOIN orgs o ON s.org_id = o.id
"""
