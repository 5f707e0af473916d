"""Studies registered several times: which registrations are one study, and its joint record.

A registry id that a study gives for itself links it to the study that bears this id in
another registry.  Links form groups of any size, also along chains; ``components`` finds
them in a number of rounds that grows with the logarithm of a group, without gathering it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicode.functions.components import components
from lexicode.session import written

# Identifier type of an id given by a registry.
REGISTRY_IDENTIFIER_TYPE = 11
# Roles of a sponsor, alone or together with being the funder.
SPONSOR_ROLES = (54, 112)


def registration_groups(studies: DataFrame, study_identifiers: DataFrame) -> DataFrame:
    """(sd_sid, group_sid) of every study; a group bears the smallest of its ids."""
    known = studies.select("sd_sid").distinct()
    links = (
        study_identifiers.filter(F.col("identifier_type_id") == REGISTRY_IDENTIFIER_TYPE)
        .select(F.col("sd_sid").alias("a"), F.col("identifier_value").alias("b")).filter("a <> b").distinct()
        .join(known.withColumnRenamed("sd_sid", "a"), "a", "left_semi")
        .join(known.withColumnRenamed("sd_sid", "b"), "b", "left_semi")
    )
    groups = components(links).withColumnRenamed("node", "sd_sid")
    return known.join(groups, "sd_sid", "left").select(
        "sd_sid", F.coalesce("component", "sd_sid").alias("group_sid"))


def link_registrations(studies: DataFrame, study_identifiers: DataFrame) -> DataFrame:
    """Every study with its group, the group's size and the number of its data sources."""
    groups = written(registration_groups(studies, study_identifiers), "registration_groups")
    sources = studies.select("sd_sid", "data_source_id").distinct().join(groups, "sd_sid")
    sizes = groups.groupBy("group_sid").agg(F.count("*").alias("group_size")).join(
        sources.groupBy("group_sid").agg(F.count_distinct("data_source_id").alias("n_sources")), "group_sid")
    return groups.join(sizes, "group_sid").select("sd_sid", "group_sid", "group_size", "n_sources")


def consolidate(groups: DataFrame, study_organisations: DataFrame, study_locations: DataFrame,
                study_conditions: DataFrame) -> DataFrame:
    """One record a group: its members, and the sponsors, countries and ICD codes of them all.

    Values are made distinct before they are gathered, so a record holds no more than there
    are organisations, countries and codes.
    """
    columns = {"sponsor_ids": "int", "country_ids": "int", "icd_codes": "string"}
    found = (
        study_organisations.filter(F.col("contrib_type_id").isin(*SPONSOR_ROLES))
        .select("sd_sid", F.col("organisation_id").alias("sponsor_ids"))
        .unionByName(study_locations.select("sd_sid", F.col("country_id").alias("country_ids")), True)
        .unionByName(study_conditions.select("sd_sid", F.col("icd_code").alias("icd_codes")), True)
        .filter(F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull()).distinct()
    )
    values = found.join(groups, "sd_sid").groupBy("group_sid").agg(
        *[F.sort_array(F.collect_set(c)).alias(c) for c in columns])
    members = groups.groupBy("group_sid").agg(F.sort_array(F.collect_set("sd_sid")).alias("sd_sids"))
    return members.join(values, "group_sid", "left").select(
        "group_sid", "sd_sids",
        *[F.coalesce(F.col(c), F.array().cast(f"array<{kind}>")).alias(c) for c, kind in columns.items()])
