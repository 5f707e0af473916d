"""Geographic coding of study sites and study countries.

The site cascade runs four steps, each on the previous result, with the scope
re-tested at every step:

1. ``code_facilities``: the facility name is coded as an organisation (no stamp);
2. ``locate_by_facility``: a coded facility takes the city and country of its
   organisation's chosen site, and the row is stamped;
3. ``code_location_countries``: the country name is coded where no country id
   is set, then replaced by the default country name (no stamp);
4. ``code_location_cities``: the city name is coded within the row's country,
   replaced by the default city name, and the row is stamped.

A row stamped in step 2 is therefore not recoded by name in an incremental run,
and a row whose country is coded but whose city is not stays unstamped.  All
dictionaries are vocabulary-sized; the seven lookups are map-side joins that
keep the site table's partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicode.functions.lookup import lookup_update
from lexicode.functions.scope import UNCODED, Scope
from lexicode.operators import organisations as orgs
from lexicode.operators import vocab


@dataclass(frozen=True)
class GeoVocabulary:
    country_keys: DataFrame  # name -> geoname_id
    countries: DataFrame  # geoname_id -> std_name
    city_keys: DataFrame  # (name, country_id) -> geoname_id
    cities: DataFrame  # geoname_id -> std_name

    @classmethod
    def build(cls, geo_names: DataFrame) -> "GeoVocabulary":
        return cls(
            vocab.country_keys(geo_names),
            vocab.default_geo_names(geo_names, "country"),
            vocab.city_keys(geo_names),
            vocab.default_geo_names(geo_names, "city"),
        )


def code_facilities(df, org_vocab: orgs.OrgVocabulary, scope: Scope = UNCODED, hit_flags=None):
    """Facility name to organisation id, default name and ROR id; no stamp."""
    return orgs.code_organisation_names(
        df, orgs.STUDY_FACILITIES, org_vocab, F.lit(None).cast("timestamp"), scope, hit_flags
    )


def locate_by_facility(df: DataFrame, sites: DataFrame, run_ts: Column,
                       scope: Scope = UNCODED, hit_flag: str | None = None) -> DataFrame:
    """A coded facility's chosen site overwrites city and country; the row is stamped."""
    df = scope.prepare(df)
    df = lookup_update(
        df,
        sites,
        on={"id": F.col("facility_org_id")},
        assign={
            "city_id": "city_id",
            "city_name": "city",
            "country_id": "country_id",
            "country_name": "country",
            "coded_on": run_ts,
        },
        guard=scope.eligible(),
        hit_flag=hit_flag,
    )
    return scope.finish(df)


def code_countries(df: DataFrame, geo: GeoVocabulary, scope: Scope = UNCODED,
                   stamp: Column | None = None, hit_flags=None) -> DataFrame:
    """Country name to id where no id is set, then the default country name.

    Sites are not stamped here; ``stamp`` is given for tables (such as
    ``study_countries``) whose country is their only coded value.
    """
    df = scope.prepare(df)
    df = lookup_update(
        df,
        geo.country_keys,
        on={"name": F.lower("country_name")},
        assign={"country_id": "geoname_id"},
        guard=scope.eligible() & F.col("country_id").isNull(),
        hit_flag=hit_flags[0] if hit_flags else None,
    )
    assign: dict = {"country_name": "std_name"}
    if stamp is not None:
        assign["coded_on"] = stamp
    df = lookup_update(
        df,
        geo.countries,
        on={"geoname_id": F.col("country_id")},
        assign=assign,
        guard=scope.eligible(),
        hit_flag=hit_flags[1] if hit_flags else None,
    )
    return scope.finish(df)


def code_location_cities(df: DataFrame, geo: GeoVocabulary, run_ts: Column,
                         scope: Scope = UNCODED, hit_flags=None) -> DataFrame:
    """City name within the row's country to id, then default name and stamp."""
    df = scope.prepare(df)
    df = lookup_update(
        df,
        geo.city_keys,
        on={"name": F.lower("city_name"), "country_id": F.col("country_id")},
        assign={"city_id": "geoname_id"},
        guard=scope.eligible() & F.col("city_id").isNull(),
        hit_flag=hit_flags[0] if hit_flags else None,
    )
    df = lookup_update(
        df,
        geo.cities,
        on={"geoname_id": F.col("city_id")},
        assign={"city_name": "std_name", "coded_on": run_ts},
        guard=scope.eligible(),
        hit_flag=hit_flags[1] if hit_flags else None,
    )
    return scope.finish(df)


def code_study_locations(df: DataFrame, org_vocab: orgs.OrgVocabulary, sites: DataFrame,
                         geo: GeoVocabulary, run_ts: Column, scope: Scope = UNCODED,
                         with_flags: bool = False) -> DataFrame:
    """The four site steps in order (see module note).

    ``with_flags`` adds one boolean column per lookup telling which rows it changed.
    """
    pair = (lambda a, b: (a, b)) if with_flags else (lambda a, b: None)
    df = code_facilities(df, org_vocab, scope, pair("__facility_named", "__facility_coded"))
    df = locate_by_facility(df, sites, run_ts, scope, "__located" if with_flags else None)
    df = code_countries(df, geo, scope, None, pair("__country_named", "__country_coded"))
    return code_location_cities(df, geo, run_ts, scope, pair("__city_named", "__city_coded"))


def code_study_countries(df: DataFrame, geo: GeoVocabulary, run_ts: Column,
                         scope: Scope = UNCODED) -> DataFrame:
    """``study_countries``: country name to id, then default name and stamp."""
    return code_countries(df, geo, scope, stamp=run_ts)


_LOC_COLS = ("id, data_source_id, sd_sid, facility, facility_org_id, facility_ror_id, city_id, "
             "city_name, country_id, country_name, coded_on")

# Reference SQL of the site steps; ``{g}`` is the eligibility guard, re-tested
# against each step's input.
_LOC_DICTS_SQL = """
alias_keys AS (
  SELECT lower(name) AS k, min(org_id) AS org_id FROM org_names
  WHERE qualifier_id IS NOT NULL AND qualifier_id <> 10 AND name IS NOT NULL GROUP BY lower(name)
),
orgs AS (
  SELECT id, default_name, ror_id FROM organisations
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY default_name NULLS LAST, ror_id NULLS LAST) = 1
),
sites AS (
  SELECT id, s.city_id, s.city, s.country_id, s.country FROM (
    SELECT id, unnest(sites) AS s FROM organisations) WHERE s IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY s.city_id NULLS LAST, s.city NULLS LAST,
                                                     s.country_id NULLS LAST, s.country NULLS LAST) = 1
),
ckeys AS (
  SELECT lower(alt_name) AS k, min(geoname_id) AS gid FROM geo_names
  WHERE feature = 'country' AND alt_name IS NOT NULL GROUP BY lower(alt_name)
),
countries AS (SELECT geoname_id, min(std_name) AS std_name FROM geo_names WHERE feature = 'country' GROUP BY geoname_id),
citykeys AS (
  SELECT lower(alt_name) AS k, country_id, min(geoname_id) AS gid FROM geo_names
  WHERE feature = 'city' AND alt_name IS NOT NULL AND country_id IS NOT NULL GROUP BY lower(alt_name), country_id
),
cities AS (SELECT geoname_id, min(std_name) AS std_name FROM geo_names WHERE feature = 'city' GROUP BY geoname_id)"""

_FAC1 = """fac1 AS (
  SELECT l.* REPLACE (CASE WHEN {g} AND a.org_id IS NOT NULL THEN a.org_id ELSE l.facility_org_id END AS facility_org_id)
  FROM {src} l LEFT JOIN alias_keys a ON lower(l.facility) = a.k
),
fac2 AS (
  SELECT l.* REPLACE (
    CASE WHEN {g} AND o.id IS NOT NULL THEN o.default_name ELSE l.facility END AS facility,
    CASE WHEN {g} AND o.id IS NOT NULL THEN o.ror_id ELSE l.facility_ror_id END AS facility_ror_id)
  FROM fac1 l LEFT JOIN orgs o ON l.facility_org_id = o.id
)"""

_LOC = """loc AS (
  SELECT l.* REPLACE (
    CASE WHEN {g} AND s.id IS NOT NULL THEN s.city_id ELSE l.city_id END AS city_id,
    CASE WHEN {g} AND s.id IS NOT NULL THEN s.city ELSE l.city_name END AS city_name,
    CASE WHEN {g} AND s.id IS NOT NULL THEN s.country_id ELSE l.country_id END AS country_id,
    CASE WHEN {g} AND s.id IS NOT NULL THEN s.country ELSE l.country_name END AS country_name,
    CASE WHEN {g} AND s.id IS NOT NULL THEN $run_ts ELSE l.coded_on END AS coded_on)
  FROM {src} l LEFT JOIN sites s ON l.facility_org_id = s.id
)"""

_CTRY = """ctry1 AS (
  SELECT l.* REPLACE (CASE WHEN {g} AND l.country_id IS NULL AND c.gid IS NOT NULL THEN c.gid ELSE l.country_id END AS country_id)
  FROM {src} l LEFT JOIN ckeys c ON lower(l.country_name) = c.k
),
ctry2 AS (
  SELECT l.* REPLACE (CASE WHEN {g} AND c.geoname_id IS NOT NULL THEN c.std_name ELSE l.country_name END AS country_name)
  FROM ctry1 l LEFT JOIN countries c ON l.country_id = c.geoname_id
)"""

_CITY = """city1 AS (
  SELECT l.* REPLACE (CASE WHEN {g} AND l.city_id IS NULL AND c.gid IS NOT NULL THEN c.gid ELSE l.city_id END AS city_id)
  FROM {src} l LEFT JOIN citykeys c ON lower(l.city_name) = c.k AND l.country_id = c.country_id
),
city2 AS (
  SELECT l.* REPLACE (
    CASE WHEN {g} AND c.geoname_id IS NOT NULL THEN c.std_name ELSE l.city_name END AS city_name,
    CASE WHEN {g} AND c.geoname_id IS NOT NULL THEN $run_ts ELSE l.coded_on END AS coded_on)
  FROM city1 l LEFT JOIN cities c ON l.city_id = c.geoname_id
)"""


_STEPS_SQL = {"facility": (_FAC1, "fac2"), "locate": (_LOC, "loc"),
              "country": (_CTRY, "ctry2"), "city": (_CITY, "city2")}


def _loc_sql(steps: list[str], guard: str) -> str:
    parts, src = [], "study_locations"
    for step in steps:
        template, out = _STEPS_SQL[step]
        parts.append(template.format(g=f"({guard})", src=src))
        src = out
    return "WITH " + _LOC_DICTS_SQL + ",\n" + ",\n".join(parts) + f"\nSELECT {_LOC_COLS} FROM {src}"


CODE_FACILITIES_SQL = _loc_sql(["facility"], "l.coded_on IS NULL")
LOCATE_BY_FACILITY_SQL = _loc_sql(["locate"], "l.coded_on IS NULL")
CODE_LOCATION_COUNTRIES_SQL = _loc_sql(["country"], "l.coded_on IS NULL")
CODE_LOCATION_CITIES_SQL = _loc_sql(["city"], "l.coded_on IS NULL")
CODE_STUDY_LOCATIONS_SQL = _loc_sql(["facility", "locate", "country", "city"], "l.coded_on IS NULL")
RECODE_STUDY_LOCATIONS_ALL_SQL = _loc_sql(["facility", "locate", "country", "city"], "TRUE")
