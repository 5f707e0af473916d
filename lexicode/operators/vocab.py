"""Dictionaries derived from the controlled vocabularies.

Matching is exact equality after ``lower()`` on the side(s) each rule names;
nothing is trimmed.  Each ``*_keys`` dictionary holds one row per key so that
lookups never multiply fact rows; ties resolve to the smallest id (or the
smallest ``(code, term)``), the same choice every coding step makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicode.functions.lookup import one_row_per_key

# Qualifier of aliases that must never be used for matching.
EXCLUDED_QUALIFIER = 10


def _usable_aliases(org_names: DataFrame) -> DataFrame:
    q = F.col("qualifier_id")
    return org_names.filter(q.isNotNull() & (q != EXCLUDED_QUALIFIER))


def prepare_org_aliases(org_names: DataFrame) -> DataFrame:
    """Distinct ``(org_id, lower(name))`` of aliases usable for matching."""
    return (
        _usable_aliases(org_names)
        .select("org_id", F.lower("name").alias("name"))
        .distinct()
    )


def org_alias_keys(org_names: DataFrame) -> DataFrame:
    """Alias key ``name`` (lower-cased) to the smallest ``org_id`` holding it."""
    return (
        _usable_aliases(org_names)
        .filter(F.col("name").isNotNull())
        .groupBy(F.lower("name").alias("name"))
        .agg(F.min("org_id").alias("org_id"))
    )


def alias_conflicts(org_names: DataFrame) -> DataFrame:
    """Alias keys held by several organisations, and the one coding picks."""
    pairs = prepare_org_aliases(org_names).filter(F.col("name").isNotNull())
    return (
        pairs.groupBy(F.col("name").alias("alias_key"))
        .agg(
            F.count(F.lit(1)).alias("n_orgs"),
            F.min("org_id").alias("chosen_org_id"),
            F.array_sort(F.collect_list("org_id")).alias("org_ids"),
        )
        .filter(F.col("n_orgs") >= 2)
    )


def alias_usage(org_names: DataFrame, named_columns: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per alias key, how many rows of each table carry a name equal to it after ``lower()``.

    ``named_columns`` maps an output column to ``(table, name column)``.  Names
    are counted per table first (a partial + final aggregate, so a dominant
    name is pre-counted in every task), then attached to the alias keys with
    a left join that keeps keys no row uses (count 0).
    """
    keys = org_alias_keys(org_names)
    out = keys
    for col_name, (df, name_col) in named_columns.items():
        counts = (
            df.filter(F.col(name_col).isNotNull())
            .groupBy(F.lower(name_col).alias("name"))
            .agg(F.count(F.lit(1)).alias(col_name))
        )
        out = out.join(counts, "name", "left")
    return out.select(
        F.col("name").alias("alias_key"), "org_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in named_columns],
    )


def organisation_defaults(organisations: DataFrame) -> DataFrame:
    """Organisation id to default name and ROR id (one row per id)."""
    return one_row_per_key(organisations, ["id"], ["default_name", "ror_id"])


def organisation_sites(organisations: DataFrame) -> DataFrame:
    """Organisation id to its chosen site: smallest by city_id, city, country_id, country.

    NULL sorts last in each field; NULL entries of ``sites`` are ignored.
    """
    sites = (
        organisations.select("id", F.explode("sites").alias("site"))
        .filter(F.col("site").isNotNull())
        .select("id", "site.city_id", "site.city", "site.country_id", "site.country")
    )
    return one_row_per_key(sites, ["id"], ["city_id", "city", "country_id", "country"])


def prepare_country_aliases(geo_names: DataFrame) -> DataFrame:
    """Distinct ``(geoname_id, country_name, lower(alt_name))`` of countries."""
    return (
        geo_names.filter((F.col("feature") == "country") & F.col("alt_name").isNotNull())
        .select(
            "geoname_id",
            F.col("std_name").alias("country_name"),
            F.lower("alt_name").alias("name"),
        )
        .distinct()
    )


def prepare_city_aliases(geo_names: DataFrame) -> DataFrame:
    """Distinct ``(geoname_id, city_name, lower(alt_name), country_id)`` of cities."""
    return (
        geo_names.filter((F.col("feature") == "city") & F.col("alt_name").isNotNull())
        .select(
            "geoname_id",
            F.col("std_name").alias("city_name"),
            F.lower("alt_name").alias("name"),
            "country_id",
        )
        .distinct()
    )


def country_keys(geo_names: DataFrame) -> DataFrame:
    """Lower-cased country alias to the smallest geoname id."""
    return (
        geo_names.filter((F.col("feature") == "country") & F.col("alt_name").isNotNull())
        .groupBy(F.lower("alt_name").alias("name"))
        .agg(F.min("geoname_id").alias("geoname_id"))
    )


def city_keys(geo_names: DataFrame) -> DataFrame:
    """``(lower(alt_name), country_id)`` of a city to the smallest geoname id."""
    return (
        geo_names.filter(
            (F.col("feature") == "city") & F.col("alt_name").isNotNull()
            & F.col("country_id").isNotNull()
        )
        .groupBy(F.lower("alt_name").alias("name"), "country_id")
        .agg(F.min("geoname_id").alias("geoname_id"))
    )


def default_geo_names(geo_names: DataFrame, feature: str) -> DataFrame:
    """Geoname id of a country or city to its default name."""
    rows = geo_names.filter(F.col("feature") == feature).select("geoname_id", "std_name")
    return one_row_per_key(rows, ["geoname_id"], ["std_name"])


def country_alt_names(geo_names: DataFrame) -> DataFrame:
    """Distinct exact (case-sensitive) alternative names of countries."""
    return (
        geo_names.filter((F.col("feature") == "country") & F.col("alt_name").isNotNull())
        .select("alt_name")
        .distinct()
    )


def code_entries(code_lookups: DataFrame, vocabulary: str) -> DataFrame:
    """Rows of one code vocabulary: ``mesh``, ``icd_term`` or ``icd_code``."""
    return code_lookups.filter(F.col("vocabulary") == vocabulary)


def mesh_keys(code_lookups: DataFrame) -> DataFrame:
    """MeSH entry (as stored) to the smallest ``(code, term)``."""
    return one_row_per_key(code_entries(code_lookups, "mesh"), ["entry"], ["code", "term"])


def icd_term_keys(code_lookups: DataFrame) -> DataFrame:
    """Lower-cased ICD entry term to the smallest ``(code, term)``."""
    rows = code_entries(code_lookups, "icd_term").withColumn("entry", F.lower("entry"))
    return one_row_per_key(rows, ["entry"], ["code", "term"])


def icd_code_keys(code_lookups: DataFrame) -> DataFrame:
    """``(entry, entry_type_id)`` registry code to the smallest ``(code, term)``."""
    return one_row_per_key(
        code_entries(code_lookups, "icd_code"), ["entry", "entry_type_id"], ["code", "term"]
    )


def periodical_keys(periodicals: DataFrame) -> DataFrame:
    """Journal catalogue key to the smallest ``(publisher_id, publisher)``, NULL last."""
    return one_row_per_key(periodicals, ["nlm_unique_id"], ["publisher_id", "publisher"])


PREPARE_ORG_ALIASES_SQL = """
SELECT DISTINCT org_id, lower(name) AS name
FROM org_names
WHERE qualifier_id IS NOT NULL AND qualifier_id <> 10
"""

PREPARE_COUNTRY_ALIASES_SQL = """
SELECT DISTINCT geoname_id, std_name AS country_name, lower(alt_name) AS name
FROM geo_names
WHERE feature = 'country' AND alt_name IS NOT NULL
"""

PREPARE_CITY_ALIASES_SQL = """
SELECT DISTINCT geoname_id, std_name AS city_name, lower(alt_name) AS name, country_id
FROM geo_names
WHERE feature = 'city' AND alt_name IS NOT NULL
"""

ALIAS_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT org_id, lower(name) AS alias_key
  FROM org_names
  WHERE qualifier_id IS NOT NULL AND qualifier_id <> 10 AND name IS NOT NULL
)
SELECT alias_key, count(*) AS n_orgs, min(org_id) AS chosen_org_id,
       list_sort(list(org_id)) AS org_ids
FROM pairs
GROUP BY alias_key
HAVING count(*) >= 2
"""

ALIAS_USAGE_SQL = """
WITH keys AS (
  SELECT lower(name) AS k, min(org_id) AS org_id FROM org_names
  WHERE qualifier_id IS NOT NULL AND qualifier_id <> 10 AND name IS NOT NULL GROUP BY lower(name)
),
so AS (SELECT lower(organisation_name) AS k, count(*) AS n FROM study_organisations
       WHERE organisation_name IS NOT NULL GROUP BY 1),
dob AS (SELECT lower(managing_org) AS k, count(*) AS n FROM data_objects
        WHERE managing_org IS NOT NULL GROUP BY 1),
fac AS (SELECT lower(facility) AS k, count(*) AS n FROM study_locations
        WHERE facility IS NOT NULL GROUP BY 1)
SELECT keys.k AS alias_key, keys.org_id, coalesce(so.n, 0) AS study_organisation_rows,
       coalesce(dob.n, 0) AS data_object_rows, coalesce(fac.n, 0) AS facility_rows
FROM keys LEFT JOIN so ON keys.k = so.k LEFT JOIN dob ON keys.k = dob.k LEFT JOIN fac ON keys.k = fac.k
"""
