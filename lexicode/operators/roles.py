"""Merging an organisation listed as both sponsor and funder of one study.

A *group* is one study with one organisation, identified either by its id
(coded rows) or by its exact name (rows without an id).  A group qualifies when
it holds at least one sponsor (role 54) and one funder (role 58) and its study
exists.  Merging turns the smallest-id sponsor into a joint-role row (112) and
removes the smallest-id funder.

Plan shape: the qualifying groups come from one hash aggregate with a partial
step (a hot group is pre-aggregated in every task), which yields a small table
of *actions keyed by row id*.  The table is then joined once on ``id``, a
unique key, so the join cannot skew whatever the group sizes.

The id pass only touches rows with an id and the name pass only rows without
one, so both passes can be derived from the same input and applied in a
single join; the result equals running them one after the other.

The fixpoint variant needs the k smallest ids of a role within a group; it
ranks them with ``rank_within`` (stretches of ids plus the counts of earlier
stretches), so a very large group is ranked across many tasks rather than in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPONSOR, FUNDER, SPONSOR_AND_FUNDER = 54, 58, 112
# A stretch of ids, numbered by one task at most, holds this many (as a power of two).
RANK_STRETCH_BITS = 16


def _candidates(so: DataFrame, studies: DataFrame) -> DataFrame:
    """Sponsor and funder rows of existing studies, with their group key.

    A coded row groups by ``(sd_sid, organisation_id)`` and an uncoded named
    row by ``(sd_sid, organisation_name)``: both kinds are one grouping on
    ``(sd_sid, g_org, g_name)`` with the other key NULL, so one aggregation
    (or one window) serves both merge passes.
    """
    role, oid, name = F.col("contrib_type_id"), F.col("organisation_id"), F.col("organisation_name")
    return (
        so.filter(role.isin(SPONSOR, FUNDER) & (oid.isNotNull() | name.isNotNull()))
        .join(studies.select("sd_sid").distinct(), "sd_sid", "left_semi")
        .select(
            "id", "sd_sid", "contrib_type_id",
            oid.alias("g_org"),
            F.when(oid.isNull(), name).alias("g_name"),
        )
    )


def _match_type() -> Column:
    return F.when(F.col("g_org").isNotNull(), F.lit("id")).otherwise(F.lit("name"))


def qualifying_groups(so: DataFrame, studies: DataFrame) -> DataFrame:
    """Groups holding both roles: first sponsor and funder row ids and role counts."""
    role = F.col("contrib_type_id")
    return (
        _candidates(so, studies)
        .groupBy("sd_sid", "g_org", "g_name")
        .agg(
            F.min(F.when(role == SPONSOR, F.col("id"))).alias("sponsor_row_id"),
            F.min(F.when(role == FUNDER, F.col("id"))).alias("funder_row_id"),
            F.count_if(role == SPONSOR).alias("sponsors"),
            F.count_if(role == FUNDER).alias("funders"),
        )
        .filter((F.col("sponsors") >= 1) & (F.col("funders") >= 1))
        .withColumn("match_type", _match_type())
    )


def role_merge_candidates(so: DataFrame, studies: DataFrame) -> DataFrame:
    """The pairs one merge pass would join, by id and by exact name."""
    return qualifying_groups(so, studies).select(
        "sd_sid", "match_type",
        F.col("g_org").alias("organisation_id"),
        F.col("g_name").alias("organisation_name"),
        "sponsor_row_id", "funder_row_id", "sponsors", "funders",
    )


def _actions(so: DataFrame, studies: DataFrame, match_types) -> DataFrame:
    return _pair_actions(qualifying_groups(so, studies).filter(F.col("match_type").isin(*match_types)))


def _pair_actions(groups: DataFrame) -> DataFrame:
    """``(id, __promote)``: the first sponsor of a group is promoted, its first funder dropped."""
    pair = F.explode(F.array(
        F.struct(F.col("sponsor_row_id").alias("id"), F.lit(True).alias("__promote")),
        F.struct(F.col("funder_row_id").alias("id"), F.lit(False).alias("__promote")),
    ))
    return groups.select(pair.alias("a")).select("a.id", "a.__promote")


def _apply(so: DataFrame, actions: DataFrame) -> DataFrame:
    """Promote or delete the rows named by ``actions`` (id, __promote)."""
    # Every candidate row belongs to exactly one group, so each id occurs in at
    # most one action and the join keeps one output row per input row.
    joined = so.join(actions, "id", "left")
    promote = F.coalesce(F.col("__promote"), F.lit(False))
    kept = joined.filter(F.col("__promote").isNull() | promote)
    return kept.withColumn(
        "contrib_type_id",
        F.when(promote, F.lit(SPONSOR_AND_FUNDER)).otherwise(F.col("contrib_type_id")),
    ).select(*so.columns)


def merge_roles_by_id(so: DataFrame, studies: DataFrame) -> DataFrame:
    """One merge pass over coded rows (same study, same organisation id)."""
    return _apply(so, _actions(so, studies, ["id"]))


def merge_roles_by_name(so: DataFrame, studies: DataFrame) -> DataFrame:
    """One merge pass over rows without an id (same study, identical name)."""
    return _apply(so, _actions(so, studies, ["name"]))


def merge_sponsor_funder_roles(so: DataFrame, studies: DataFrame) -> DataFrame:
    """The id pass, then the name pass, applied in one join (see module note)."""
    return _apply(so, _actions(so, studies, ["id", "name"]))


def merge_groups(so: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge the pair that each of ``groups`` names by sponsor_row_id and funder_row_id."""
    return _apply(so, _pair_actions(groups))


def rank_within(df: DataFrame, group: list[str], order: str) -> DataFrame:
    """``__rank``: 1-based position of each row by ``order`` within its ``group``.

    ``order`` must be a unique whole number.  Its values are cut into stretches
    of 2 ** ``RANK_STRETCH_BITS``; each row is numbered within its group and stretch, and
    the group's rows in earlier stretches are added from a count table.  So no
    group has to meet in one task, and the stretch, being computed from the row
    itself, is the same wherever it is used.  ``group`` must identify groups
    with no NULL-ambiguity (a single non-NULL key column).
    """
    placed = df.withColumn("__stretch", F.shiftright(F.col(order).cast("long"), RANK_STRETCH_BITS))
    counts = placed.groupBy(*group, "__stretch").agg(F.count(F.lit(1)).alias("__c"))
    before = Window.partitionBy(*group).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "__stretch",
                            F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__off"))
    local = placed.withColumn(
        "__local", F.row_number().over(Window.partitionBy(*group, "__stretch").orderBy(order)))
    return local.join(offsets, [*group, "__stretch"]).withColumn(
        "__rank", F.col("__off") + F.col("__local")).drop("__stretch", "__off", "__local")


def merge_roles_to_fixpoint(so: DataFrame, studies: DataFrame) -> DataFrame:
    """Repeat both passes until no group holds both roles, in closed form.

    Each pass removes one sponsor/funder pair of every qualifying group, the
    smallest remaining ids of each role; repeating until a role runs out turns
    the k = min(sponsors, funders) smallest sponsors into joint rows and removes
    the k smallest funders.  k comes from one aggregation per group; the ranks
    within (group, role) come from ``rank_within``, which spreads a large group
    over many tasks.
    """
    role = F.col("contrib_type_id")
    # One exact, NULL-free key per group: the id group or the name group of a study.
    cand = _candidates(so, studies).withColumn(
        "__group", F.to_json(F.struct("sd_sid", "g_org", "g_name")))
    k = (
        cand.groupBy("__group")
        .agg(F.least(F.count_if(role == SPONSOR), F.count_if(role == FUNDER)).alias("__k"))
        .filter(F.col("__k") > 0)
    )
    qualifying = cand.join(k, "__group").select("id", "__group", "contrib_type_id", "__k")
    ranked = rank_within(qualifying.withColumn("__part", F.concat_ws(
        "|", F.col("contrib_type_id").cast("string"), F.col("__group"))), ["__part"], "id")
    actions = ranked.filter(F.col("__rank") <= F.col("__k")).select(
        "id", (role == SPONSOR).alias("__promote")
    )
    return _apply(so, actions)


_CANDIDATES_SQL = """
cand AS (
  SELECT * FROM study_organisations
  WHERE contrib_type_id IN (54, 58) AND sd_sid IN (SELECT sd_sid FROM studies)
),
g_id AS (
  SELECT sd_sid, organisation_id, min(id) FILTER (WHERE contrib_type_id = 54) AS sponsor_row_id,
         min(id) FILTER (WHERE contrib_type_id = 58) AS funder_row_id,
         count(*) FILTER (WHERE contrib_type_id = 54) AS sponsors,
         count(*) FILTER (WHERE contrib_type_id = 58) AS funders
  FROM cand WHERE organisation_id IS NOT NULL GROUP BY sd_sid, organisation_id
  HAVING count(*) FILTER (WHERE contrib_type_id = 54) >= 1 AND count(*) FILTER (WHERE contrib_type_id = 58) >= 1
),
g_name AS (
  SELECT sd_sid, organisation_name, min(id) FILTER (WHERE contrib_type_id = 54) AS sponsor_row_id,
         min(id) FILTER (WHERE contrib_type_id = 58) AS funder_row_id,
         count(*) FILTER (WHERE contrib_type_id = 54) AS sponsors,
         count(*) FILTER (WHERE contrib_type_id = 58) AS funders
  FROM cand WHERE organisation_id IS NULL AND organisation_name IS NOT NULL
  GROUP BY sd_sid, organisation_name
  HAVING count(*) FILTER (WHERE contrib_type_id = 54) >= 1 AND count(*) FILTER (WHERE contrib_type_id = 58) >= 1
)"""

ROLE_MERGE_CANDIDATES_SQL = "WITH " + _CANDIDATES_SQL + """
SELECT sd_sid, 'id' AS match_type, organisation_id, NULL::VARCHAR AS organisation_name,
       sponsor_row_id, funder_row_id, sponsors, funders FROM g_id
UNION ALL
SELECT sd_sid, 'name', NULL::INTEGER, organisation_name, sponsor_row_id, funder_row_id, sponsors, funders
FROM g_name
"""

_APPLY_SQL = """
SELECT s.id, s.data_source_id, s.sd_sid,
       CASE WHEN s.id IN (SELECT sponsor_row_id FROM {groups}) THEN 112 ELSE s.contrib_type_id END AS contrib_type_id,
       s.organisation_id, s.organisation_name, s.organisation_ror_id, s.coded_on
FROM study_organisations s
WHERE s.id NOT IN (SELECT funder_row_id FROM {groups})
"""

MERGE_ROLES_BY_ID_SQL = "WITH " + _CANDIDATES_SQL + _APPLY_SQL.format(groups="g_id")
MERGE_ROLES_BY_NAME_SQL = "WITH " + _CANDIDATES_SQL + _APPLY_SQL.format(groups="g_name")

MERGE_ROLES_TO_FIXPOINT_SQL = """
WITH cand AS (
  SELECT * FROM study_organisations
  WHERE contrib_type_id IN (54, 58) AND sd_sid IN (SELECT sd_sid FROM studies)
),
keyed AS (
  SELECT id, sd_sid, contrib_type_id,
         CASE WHEN organisation_id IS NOT NULL THEN 'i:' || organisation_id::VARCHAR
              ELSE 'n:' || organisation_name END AS gkey
  FROM cand WHERE organisation_id IS NOT NULL OR organisation_name IS NOT NULL
),
ranked AS (
  SELECT id, contrib_type_id,
         least(sum(CASE WHEN contrib_type_id = 54 THEN 1 ELSE 0 END) OVER (PARTITION BY sd_sid, gkey),
               sum(CASE WHEN contrib_type_id = 58 THEN 1 ELSE 0 END) OVER (PARTITION BY sd_sid, gkey)) AS k,
         row_number() OVER (PARTITION BY sd_sid, gkey, contrib_type_id ORDER BY id) AS rnk
  FROM keyed
),
acts AS (SELECT id, contrib_type_id = 54 AS promote FROM ranked WHERE rnk <= k)
SELECT s.id, s.data_source_id, s.sd_sid,
       CASE WHEN s.id IN (SELECT id FROM acts WHERE promote) THEN 112 ELSE s.contrib_type_id END AS contrib_type_id,
       s.organisation_id, s.organisation_name, s.organisation_ror_id, s.coded_on
FROM study_organisations s
WHERE s.id NOT IN (SELECT id FROM acts WHERE NOT promote)
"""


def _composed_merge_sql() -> str:
    from lexicode.functions.sqltext import over
    from lexicode.operators.organisations import CODE_STUDY_ORGANISATIONS_SQL

    coded_then_by_id = over("study_organisations", CODE_STUDY_ORGANISATIONS_SQL, MERGE_ROLES_BY_ID_SQL)
    return over("study_organisations", coded_then_by_id, MERGE_ROLES_BY_NAME_SQL)


MERGE_SPONSOR_FUNDER_ROLES_SQL = _composed_merge_sql()
