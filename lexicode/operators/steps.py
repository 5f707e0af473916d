"""Rows changed by each coding step of an incremental run, per data source.

Each lookup step can mark the rows it matched (``hit_flag``), which are the
rows whose values it assigned, as an ``UPDATE`` reports affected rows.  The
flags are counted in one aggregation per table and unpivoted to
``(data_source_id, table_name, step, rows)``.  Steps that remove rows (role
merges, topics moved to conditions) are counted as the difference in rows,
and the condition table also reports its row count after splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicode.functions.scope import UNCODED
from lexicode.operators import conditions, locations, publishers, roles, topics
from lexicode.operators import organisations as orgs


def _count_flags(df: DataFrame, table: str, flags: dict[str, str]) -> DataFrame:
    wide = df.groupBy("data_source_id").agg(
        *[F.count_if(F.col(c)).alias(step) for step, c in flags.items()]
    )
    return wide.unpivot("data_source_id", list(flags), "step", "rows").select(
        "data_source_id", F.lit(table).alias("table_name"), "step", F.col("rows").cast("long")
    )


def _count_rows(df: DataFrame, table: str, step: str) -> DataFrame:
    return df.groupBy("data_source_id").agg(F.count(F.lit(1)).alias("rows")).select(
        "data_source_id", F.lit(table).alias("table_name"), F.lit(step).alias("step"),
        F.col("rows").cast("long"))


def _removed(before: DataFrame, after: DataFrame, table: str, step: str) -> DataFrame:
    b = before.groupBy("data_source_id").agg(F.count(F.lit(1)).alias("b"))
    a = after.groupBy("data_source_id").agg(F.count(F.lit(1)).alias("a"))
    return b.join(a, "data_source_id", "left").select(
        "data_source_id", F.lit(table).alias("table_name"), F.lit(step).alias("step"),
        (F.col("b") - F.coalesce(F.col("a"), F.lit(0))).cast("long").alias("rows"))


def step_row_counts(t: dict[str, DataFrame], v, run_ts) -> DataFrame:
    """Per data source, table and step: rows the step changed (``v`` as in a run)."""
    parts = []
    so = orgs.code_study_organisations(t["study_organisations"], v.org, run_ts, UNCODED,
                                       ("__named", "__coded"))
    parts.append(_count_flags(so, "study_organisations",
                              {"name_matched": "__named", "defaults_applied": "__coded"}))
    merged = roles.merge_sponsor_funder_roles(so.drop("__named", "__coded"), t["studies"])
    parts.append(_removed(so, merged, "study_organisations", "sponsor_funder_pairs_merged"))

    jd = publishers.code_journal_publishers(t["journal_details"], v.catalogue, run_ts, UNCODED,
                                            "__pub")
    parts.append(_count_flags(jd, "journal_details", {"publisher_coded": "__pub"}))
    do = publishers.propagate_publisher_to_objects(t["data_objects"], jd.drop("__pub"), run_ts,
                                                   UNCODED, "__copied")
    do = orgs.code_data_objects(do, v.org, run_ts, UNCODED, ("__named", "__coded"))
    parts.append(_count_flags(do, "data_objects", {
        "publisher_copied": "__copied", "name_matched": "__named", "defaults_applied": "__coded"}))

    sl = locations.code_study_locations(t["study_locations"], v.org, v.sites, v.geo, run_ts,
                                        UNCODED, with_flags=True)
    parts.append(_count_flags(sl, "study_locations", {
        "facility_matched": "__facility_named", "facility_defaults": "__facility_coded",
        "located_by_facility": "__located", "country_matched": "__country_named",
        "country_defaults": "__country_coded", "city_matched": "__city_named",
        "city_defaults": "__city_coded"}))

    st, moved = topics.process_topics(t["study_topics"], v.topics, run_ts, UNCODED,
                                      move_conditions=True, with_flags=True)
    parts.append(_removed(t["study_topics"], st, "study_topics", "moved_to_conditions"))
    parts.append(_count_flags(st, "study_topics",
                              {"geographic_tagged": "__tagged", "mesh_coded": "__mesh_coded"}))

    sc = t["study_conditions"].unionByName(
        moved.withColumnsRenamed({"origin_topic_id": "id"}).select(*t["study_conditions"].columns))
    sc = conditions.code_conditions_by_code(sc, v.conditions, run_ts, UNCODED, "__by_code")
    sc = conditions.code_conditions_by_term(sc, v.conditions, run_ts, UNCODED, "__by_term")
    parts.append(_count_flags(sc, "study_conditions",
                              {"coded_by_code": "__by_code", "coded_by_term": "__by_term"}))
    parts.append(_count_rows(conditions.split_compound_conditions(sc.drop("__by_code", "__by_term")),
                             "study_conditions", "rows_after_split"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
