"""Packaged jobs: each reads a catalogue folder and returns one result DataFrame.

Every function here takes ``(spark, tables_dir)`` plus optional parameters and
builds a lazy plan over the whole tables of that folder.  They are the units a
scheduler or notebook calls; the DataFrame-level operators they compose live
in ``lexicode.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicode import schemas
from lexicode.functions.scope import ALL, UNCODED, test_subset
from lexicode.operators import (
    audit,
    conditions,
    curation,
    locations,
    proposals,
    publishers,
    quarantine,
    queue_changes,
    registrations,
    reports,
    roles,
    steps,
    study_choice,
    topics,
    vocab,
    vocabulary_changes,
)
from lexicode.operators import organisations as orgs
from lexicode.operators.audit import test_study_list as _test_study_list
from lexicode.operators.conditions import ConditionVocabulary
from lexicode.operators.locations import GeoVocabulary
from lexicode.operators.organisations import OrgVocabulary
from lexicode.operators.topics import TopicVocabulary
from lexicode.plans import runs
from lexicode.plans.runs import Vocabularies
from lexicode.session import run_timestamp
from lexicode.sources.sinks import RunStore, default_output_root, replace_slice
from lexicode.sources.tables import TableSource, as_source, scan_source_tables as _scan
from lexicode.streaming import organisations as streaming


def _src(spark: SparkSession, tables_dir) -> TableSource:
    """``tables_dir`` is a catalogue folder, or a source object (e.g. JDBC tables)."""
    return as_source(spark, tables_dir)


def _org_vocab(src: TableSource) -> OrgVocabulary:
    return OrgVocabulary.build(src.read("org_names"), src.read("organisations"))


# Vocabulary dictionaries -------------------------------------------------------

def prepare_org_aliases(spark, tables_dir) -> DataFrame:
    """Organisation alias dictionary: lower-cased names of usable aliases."""
    return vocab.prepare_org_aliases(_src(spark, tables_dir).read("org_names"))


def prepare_country_aliases(spark, tables_dir) -> DataFrame:
    """Country name dictionary: every alternative name, lower-cased."""
    return vocab.prepare_country_aliases(_src(spark, tables_dir).read("geo_names"))


def prepare_city_aliases(spark, tables_dir) -> DataFrame:
    """City name dictionary: every alternative name, lower-cased, with its country."""
    return vocab.prepare_city_aliases(_src(spark, tables_dir).read("geo_names"))


def alias_conflicts(spark, tables_dir) -> DataFrame:
    """Aliases held by several organisations, and the one coding picks."""
    return vocab.alias_conflicts(_src(spark, tables_dir).read("org_names"))


def alias_usage(spark, tables_dir) -> DataFrame:
    """Rows each alias key matches in study organisations, data objects and site facilities."""
    src = _src(spark, tables_dir)
    return vocab.alias_usage(src.read("org_names"), {
        "study_organisation_rows": (src.read("study_organisations"), "organisation_name"),
        "data_object_rows": (src.read("data_objects"), "managing_org"),
        "facility_rows": (src.read("study_locations"), "facility"),
    })


# Organisations -----------------------------------------------------------------

def code_study_organisations(spark, tables_dir, run_ts: dt.datetime | None = None) -> DataFrame:
    """Incremental coding of study organisation names (rows not yet coded)."""
    src = _src(spark, tables_dir)
    return orgs.code_study_organisations(
        src.read("study_organisations"), _org_vocab(src), run_timestamp(run_ts), UNCODED
    )


def recode_study_organisations_all(spark, tables_dir, run_ts=None) -> DataFrame:
    """Full recode of study organisation names, whatever their coding state."""
    src = _src(spark, tables_dir)
    return orgs.code_study_organisations(
        src.read("study_organisations"), _org_vocab(src), run_timestamp(run_ts), ALL
    )


def code_study_organisations_test_subset(spark, tables_dir, run_ts=None) -> DataFrame:
    """Recode organisation names of studies flagged for testing only."""

    src = _src(spark, tables_dir)
    scope = test_subset(_test_study_list(src.read("studies")), "sd_sid")
    return orgs.code_study_organisations(
        src.read("study_organisations"), _org_vocab(src), run_timestamp(run_ts), scope
    )


def code_data_objects(spark, tables_dir, run_ts=None) -> DataFrame:
    """Incremental coding of data object managing organisations (fill-only ids)."""
    src = _src(spark, tables_dir)
    return orgs.code_data_objects(
        src.read("data_objects"), _org_vocab(src), run_timestamp(run_ts), UNCODED
    )


def recode_data_objects_all(spark, tables_dir, run_ts=None) -> DataFrame:
    """Full recode of data object managing organisations."""
    src = _src(spark, tables_dir)
    return orgs.code_data_objects(
        src.read("data_objects"), _org_vocab(src), run_timestamp(run_ts), ALL
    )


# Review queues and coverage ----------------------------------------------------

def code_object_identifiers(spark, tables_dir, run_ts=None) -> DataFrame:
    """Publishers' identifiers get the article's publisher, all others an organisation by name."""
    src = _src(spark, tables_dir)
    ts = run_timestamp(run_ts, whole_seconds=True)
    journals = code_journal_publishers(spark, tables_dir, run_ts)
    published = publishers.propagate_publisher_to_identifiers(src.read("object_identifiers"), journals, ts)
    return orgs.code_organisation_names(published, orgs.OBJECT_IDENTIFIERS, _org_vocab(src), ts)


def code_organisation_mentions(spark, tables_dir, run_ts=None) -> DataFrame:
    """Organisations named in study identifiers, people, object organisations and instances."""
    src = _src(spark, tables_dir)
    return orgs.code_organisation_mentions(
        src.read("study_identifiers"), src.read("organisation_mentions"), _org_vocab(src), run_timestamp(run_ts))


def unmatched_organisation_mentions(spark, tables_dir, run_ts=None) -> DataFrame:
    """Review queue of the names that both jobs above leave without an organisation."""
    src, ts = _src(spark, tables_dir), run_timestamp(run_ts)
    ov = _org_vocab(src)
    identifiers = orgs.code_organisation_names(
        src.read("study_identifiers"), orgs.STUDY_IDENTIFIERS, ov, ts)
    return (reports.unmatched_study_identifiers(identifiers)
            .unionByName(reports.unmatched_object_identifiers(code_object_identifiers(spark, tables_dir, run_ts)))
            .unionByName(reports.unmatched_mentions(orgs.code_mentions(src.read("organisation_mentions"), ov, ts))))


def _given_mentions_queue(src) -> DataFrame:
    """The same queue of the tables as given."""
    return (reports.unmatched_object_identifiers(src.read("object_identifiers"))
            .unionByName(reports.unmatched_study_identifiers(src.read("study_identifiers")))
            .unionByName(reports.unmatched_mentions(src.read("organisation_mentions"))))


def unmatched_study_organisations(spark, tables_dir) -> DataFrame:
    """Organisation review queue slice of study_organisations."""
    return reports.unmatched_study_organisations(_src(spark, tables_dir).read("study_organisations"))


def unmatched_data_objects(spark, tables_dir) -> DataFrame:
    """Organisation review queue slice of data_objects."""
    return reports.unmatched_data_objects(_src(spark, tables_dir).read("data_objects"))


def unmatched_publishers(spark, tables_dir) -> DataFrame:
    """Organisation review queue slice of journal publishers."""
    return reports.unmatched_publishers(_src(spark, tables_dir).read("journal_details"))


def unmatched_location_countries(spark, tables_dir) -> DataFrame:
    """Country review queue of study sites."""
    return reports.unmatched_location_countries(_src(spark, tables_dir).read("study_locations"))


def unmatched_cities(spark, tables_dir) -> DataFrame:
    """City review queue of study sites."""
    return reports.unmatched_cities(_src(spark, tables_dir).read("study_locations"))


def unmatched_topics(spark, tables_dir) -> DataFrame:
    """Topic review queue."""
    return reports.unmatched_topics(_src(spark, tables_dir).read("study_topics"))


def unmatched_conditions(spark, tables_dir) -> DataFrame:
    """Condition review queue (lower-cased names)."""
    return reports.unmatched_conditions(_src(spark, tables_dir).read("study_conditions"))


def coverage_organisations(spark, tables_dir) -> DataFrame:
    """Share of organisation mentions with an id and with a ROR id."""
    src = _src(spark, tables_dir)
    return reports.coverage_organisations(src.read("study_organisations"), src.read("data_objects"))


def coverage_locations(spark, tables_dir) -> DataFrame:
    """Share of study sites with a coded facility, city and country."""
    return reports.coverage_locations(_src(spark, tables_dir).read("study_locations"))


def coverage_topics(spark, tables_dir) -> DataFrame:
    """Share of study topics with a MeSH code."""
    return reports.coverage_topics(_src(spark, tables_dir).read("study_topics"))


def coverage_conditions(spark, tables_dir) -> DataFrame:
    """Share of study conditions with an ICD code, before compound codes are split."""
    return reports.coverage_conditions(_src(spark, tables_dir).read("study_conditions"))


def scan_source_tables(spark, tables_dir) -> DataFrame:
    """Read the seven source tables with declared schemas and report their sizes."""

    return _scan(_src(spark, tables_dir).tables(schemas.SOURCE_TABLES))


# Role merges -------------------------------------------------------------------

def merge_roles_by_id(spark, tables_dir) -> DataFrame:
    """One sponsor/funder merge pass over coded study organisation rows."""

    src = _src(spark, tables_dir)
    return roles.merge_roles_by_id(src.read("study_organisations"), src.read("studies"))


def merge_roles_by_name(spark, tables_dir) -> DataFrame:
    """One sponsor/funder merge pass over rows without an id, by exact name."""

    src = _src(spark, tables_dir)
    return roles.merge_roles_by_name(src.read("study_organisations"), src.read("studies"))


def role_merge_candidates(spark, tables_dir) -> DataFrame:
    """The sponsor/funder pairs a merge pass would join, for review."""

    src = _src(spark, tables_dir)
    return roles.role_merge_candidates(src.read("study_organisations"), src.read("studies"))


def merge_roles_to_fixpoint(spark, tables_dir) -> DataFrame:
    """Sponsor/funder merges repeated until no group holds both roles."""

    src = _src(spark, tables_dir)
    return roles.merge_roles_to_fixpoint(src.read("study_organisations"), src.read("studies"))


def merge_sponsor_funder_roles(spark, tables_dir, run_ts=None) -> DataFrame:
    """Incremental organisation coding followed by both merge passes."""

    src = _src(spark, tables_dir)
    coded = orgs.code_study_organisations(
        src.read("study_organisations"), _org_vocab(src), run_timestamp(run_ts), UNCODED
    )
    return roles.merge_sponsor_funder_roles(coded, src.read("studies"))


# Locations ---------------------------------------------------------------------

def _geo(src):

    return GeoVocabulary.build(src.read("geo_names"))


def code_facilities(spark, tables_dir) -> DataFrame:
    """Facility names of study sites to organisations (no stamp)."""

    src = _src(spark, tables_dir)
    return locations.code_facilities(src.read("study_locations"), _org_vocab(src), UNCODED)


def locate_by_facility(spark, tables_dir, run_ts=None) -> DataFrame:
    """City and country of coded facilities from their organisation's site."""

    src = _src(spark, tables_dir)
    return locations.locate_by_facility(
        src.read("study_locations"), vocab.organisation_sites(src.read("organisations")),
        run_timestamp(run_ts), UNCODED,
    )


def code_location_countries(spark, tables_dir) -> DataFrame:
    """Country names of study sites to country ids and default names (no stamp)."""

    src = _src(spark, tables_dir)
    return locations.code_countries(src.read("study_locations"), _geo(src), UNCODED)


def code_location_cities(spark, tables_dir, run_ts=None) -> DataFrame:
    """City names of study sites within their country; stamps coded rows."""

    src = _src(spark, tables_dir)
    return locations.code_location_cities(
        src.read("study_locations"), _geo(src), run_timestamp(run_ts), UNCODED
    )


def _study_locations(spark, tables_dir, run_ts, scope) -> DataFrame:

    src = _src(spark, tables_dir)
    return locations.code_study_locations(
        src.read("study_locations"), _org_vocab(src),
        vocab.organisation_sites(src.read("organisations")), _geo(src),
        run_timestamp(run_ts), scope,
    )


def code_study_locations(spark, tables_dir, run_ts=None) -> DataFrame:
    """Incremental site coding: facility, location from facility, country, city."""
    return _study_locations(spark, tables_dir, run_ts, UNCODED)


def recode_study_locations_all(spark, tables_dir, run_ts=None) -> DataFrame:
    """Full recode of study sites."""
    return _study_locations(spark, tables_dir, run_ts, ALL)


# Topics ------------------------------------------------------------------------

def _topic_vocab(src):

    return TopicVocabulary.build(src.read("code_lookups"), src.read("geo_names"))


def move_topics_to_conditions(spark, tables_dir, run_ts=None) -> DataFrame:
    """Condition rows made from topics that match ICD entry terms."""

    src = _src(spark, tables_dir)
    _, moved = topics.move_topics_to_conditions(
        src.read("study_topics"), _topic_vocab(src), run_timestamp(run_ts), UNCODED
    )
    return moved


def tag_geographic_topics(spark, tables_dir) -> DataFrame:
    """Study topics naming a country tagged as geographic."""

    src = _src(spark, tables_dir)
    return topics.tag_geographic_topics(src.read("study_topics"), _topic_vocab(src), UNCODED)


def code_topics_mesh(spark, tables_dir, run_ts=None) -> DataFrame:
    """Study topics coded to MeSH descriptors."""

    src = _src(spark, tables_dir)
    return topics.code_topics_mesh(
        src.read("study_topics"), _topic_vocab(src), run_timestamp(run_ts), UNCODED
    )


def process_topics(spark, tables_dir, run_ts=None) -> DataFrame:
    """All topic steps; returns the topics that remain after the move."""

    src = _src(spark, tables_dir)
    remaining, _ = topics.process_topics(
        src.read("study_topics"), _topic_vocab(src), run_timestamp(run_ts), UNCODED
    )
    return remaining


def recode_topics_all(spark, tables_dir, run_ts=None) -> DataFrame:
    """Full recode of study topics; returns the topics that remain."""

    src = _src(spark, tables_dir)
    remaining, _ = topics.process_topics(
        src.read("study_topics"), _topic_vocab(src), run_timestamp(run_ts), ALL
    )
    return remaining


# Conditions --------------------------------------------------------------------

def _cond_vocab(src):

    return ConditionVocabulary.build(src.read("code_lookups"))


def code_conditions_by_code(spark, tables_dir, run_ts=None) -> DataFrame:
    """Conditions coded through their registry code and code system."""

    src = _src(spark, tables_dir)
    return conditions.code_conditions_by_code(
        src.read("study_conditions"), _cond_vocab(src), run_timestamp(run_ts), UNCODED
    )


def code_conditions_by_term(spark, tables_dir, run_ts=None) -> DataFrame:
    """Conditions coded by their lower-cased name."""

    src = _src(spark, tables_dir)
    return conditions.code_conditions_by_term(
        src.read("study_conditions"), _cond_vocab(src), run_timestamp(run_ts), UNCODED
    )


def split_compound_conditions(spark, tables_dir) -> DataFrame:
    """Compound ICD codes split into one row per code."""

    return conditions.split_compound_conditions(_src(spark, tables_dir).read("study_conditions"))


def process_conditions(spark, tables_dir, run_ts=None) -> DataFrame:
    """Incremental condition coding: by code, by name, then split."""

    src = _src(spark, tables_dir)
    return conditions.process_conditions(
        src.read("study_conditions"), _cond_vocab(src), run_timestamp(run_ts), UNCODED
    )


def recode_conditions_all(spark, tables_dir, run_ts=None) -> DataFrame:
    """Full recode of conditions: by code, by name (the name wins), then split."""

    src = _src(spark, tables_dir)
    return conditions.process_conditions(
        src.read("study_conditions"), _cond_vocab(src), run_timestamp(run_ts), ALL
    )


# Publishers --------------------------------------------------------------------

def clear_publishers(spark, tables_dir) -> DataFrame:
    """Journal details with all publisher coding erased."""

    return publishers.clear_publishers(_src(spark, tables_dir).read("journal_details"))


def code_journal_publishers(spark, tables_dir, run_ts=None) -> DataFrame:
    """Publishers of journal articles from the journal catalogue."""

    src = _src(spark, tables_dir)
    return publishers.code_journal_publishers(
        src.read("journal_details"), vocab.periodical_keys(src.read("periodicals")),
        run_timestamp(run_ts, whole_seconds=True), UNCODED,
    )


def propagate_publisher_to_objects(spark, tables_dir, run_ts=None) -> DataFrame:
    """Each article's publisher copied to its data object."""

    src = _src(spark, tables_dir)
    return publishers.propagate_publisher_to_objects(
        src.read("data_objects"), src.read("journal_details"),
        run_timestamp(run_ts, whole_seconds=True), UNCODED,
    )


def _managing_orgs(src, run_ts, full: bool):

    ts = run_timestamp(run_ts, whole_seconds=True)
    scope = ALL if full else UNCODED
    jd = src.read("journal_details")
    if full:
        jd = publishers.clear_publishers(jd)
    jd = publishers.code_journal_publishers(
        jd, vocab.periodical_keys(src.read("periodicals")), ts, scope
    )
    objects = publishers.propagate_publisher_to_objects(src.read("data_objects"), jd, ts, scope)
    objects = orgs.code_data_objects(objects, _org_vocab(src), ts, scope)
    return jd, objects


def code_object_managing_orgs(spark, tables_dir, run_ts=None) -> DataFrame:
    """Incremental: publishers from the catalogue, copied to objects, then name coding."""
    return _managing_orgs(_src(spark, tables_dir), run_ts, full=False)[1]


def recode_publishers_all(spark, tables_dir, run_ts=None) -> DataFrame:
    """Full publisher recode: clear, re-derive, copy to objects, recode objects."""
    return _managing_orgs(_src(spark, tables_dir), run_ts, full=True)[1]


# Test lists, ledger, run record ------------------------------------------------

def test_study_list(spark, tables_dir) -> DataFrame:
    """Studies flagged for testing."""

    return audit.test_study_list(_src(spark, tables_dir).read("studies"))


def test_objects_of_studies(spark, tables_dir) -> DataFrame:
    """Data objects of studies flagged for testing."""

    src = _src(spark, tables_dir)
    return audit.test_objects_of_studies(src.read("data_objects"), src.read("studies"))


def test_object_list(spark, tables_dir) -> DataFrame:
    """Data objects flagged for testing."""

    return audit.test_object_list(_src(spark, tables_dir).read("data_objects"))


def choose_test_studies(spark, tables_dir, run_ts=None, out_root: str | None = None) -> DataFrame:
    """Few studies that together show every case of coding; their cases are written first."""
    src, root = _src(spark, tables_dir), _out(spark, out_root)
    coded = {
        "study_organisations": merge_sponsor_funder_roles, "study_locations": code_study_locations,
        "study_topics": process_topics, "study_conditions": process_conditions,
    }
    cases = [study_choice.row_cases(name, src.read(name), job(spark, tables_dir, run_ts),
                                    "origin_id" if name == "study_conditions" else "id")
             for name, job in coded.items()]
    sets = RunStore(spark, root).write_work(root, "study_cases", study_choice.study_cases(src.read("studies"), cases))
    return spark.createDataFrame(study_choice.choose_studies(sets), "step int, sd_sid string, new_cases bigint")


def stamp_study_ledger(spark, tables_dir, data_source_id: int = 301001, event_id: int = 10001,
                       run_ts=None) -> DataFrame:
    """Studies of one source stamped with the coding run that processed them."""

    return audit.stamp_ledger(
        _src(spark, tables_dir).read("studies"), data_source_id, event_id, run_timestamp(run_ts)
    )


def stamp_object_ledger(spark, tables_dir, data_source_id: int = 309001, event_id: int = 10001,
                        run_ts=None) -> DataFrame:
    """Data objects of one source without studies stamped with the coding run."""

    return audit.stamp_ledger(
        _src(spark, tables_dir).read("data_objects"), data_source_id, event_id,
        run_timestamp(run_ts),
    )


def coding_event_summary(spark, tables_dir, last_event_id: int | None = None) -> DataFrame:
    """Run record per data source: next event id and review-queue sizes per domain."""

    src = _src(spark, tables_dir)
    so, sl = src.read("study_organisations"), src.read("study_locations")
    st, sc = src.read("study_topics"), src.read("study_conditions")
    do, jd = src.read("data_objects"), src.read("journal_details")
    counters = audit.queue_counters({
        "num_orgs_to_match": reports.unmatched_study_organisations(so)
        .unionByName(reports.unmatched_data_objects(do)),
        "num_countries_to_match": reports.unmatched_location_countries(sl),
        "num_cities_to_match": reports.unmatched_cities(sl),
        "num_topics_to_match": reports.unmatched_topics(st),
        "num_conditions_to_match": reports.unmatched_conditions(sc),
        "num_publishers_to_match": reports.unmatched_publishers(jd),
    })
    sources = so.select("data_source_id")
    for df in (sl, st, sc, do, jd):
        sources = sources.unionByName(df.select("data_source_id"))
    sources = sources.distinct()
    return audit.event_rows(sources, counters, last_event_id)


# Whole runs --------------------------------------------------------------------

def _out(spark, out_root):

    return out_root or default_output_root(spark)


def code_study_source(spark, tables_dir, data_source_id: int = 301001, run_ts=None,
                      out_root: str | None = None) -> DataFrame:
    """Incremental run of one study registry; returns its coding event."""

    return runs.code_source(spark, tables_dir, _out(spark, out_root), data_source_id,
                            runs.Scopes(), run_ts)


def code_object_source(spark, tables_dir, data_source_id: int = 309001, run_ts=None,
                       out_root: str | None = None) -> DataFrame:
    """Incremental run of a bibliographic source; returns its coding event."""

    return runs.code_source(spark, tables_dir, _out(spark, out_root), data_source_id,
                            runs.Scopes(), run_ts)


def full_recode_study_source(spark, tables_dir, data_source_id: int = 301001, run_ts=None,
                             out_root: str | None = None) -> DataFrame:
    """Full recode of one study registry; returns its coding event."""

    return runs.code_source(spark, tables_dir, _out(spark, out_root), data_source_id,
                            runs.Scopes.uniform(2), run_ts)


ALL_SOURCES = (301001, 301002, 301003, 301004, 309001)


def code_many_sources(spark, tables_dir, sources=ALL_SOURCES, scopes=None, run_ts=None,
                      out_root: str | None = None, invocation: str | None = None) -> DataFrame:
    """Validate the request, then code each source in turn; returns the coding events."""

    return runs.code_many_sources(spark, tables_dir, _out(spark, out_root), list(sources),
                                  scopes or runs.Scopes(), run_ts, invocation)


def code_profiled_sources(spark, tables_dir, scopes=None, run_ts=None, out_root: str | None = None,
                          invocation: str | None = None) -> DataFrame:
    """Code all tables that each source has by its profile; returns the coding events."""

    return runs.code_profiled_sources(spark, tables_dir, _out(spark, out_root),
                                      scopes or runs.Scopes(), run_ts, invocation)


def recode_test_subset(spark, tables_dir, sources=ALL_SOURCES, run_ts=None,
                       out_root: str | None = None) -> DataFrame:
    """Recode flagged studies and objects of every source; no ledger, no event.

    Returns per source the review-queue sizes after the recode (the event row
    a normal run would record, with a NULL id).
    """

    root = _out(spark, out_root)
    scopes = runs.Scopes(2, 2, 2, 2, 2, test_subset=True)
    runs.validate_request(sources, scopes)
    out = None
    for s in sources:
        ev = runs.code_source(spark, tables_dir, root, int(s), scopes, run_ts)
        out = ev if out is None else out.unionByName(ev)
    return out


# Organisation review queue -------------------------------------------------------

def org_review_queue(spark, tables_dir, run_ts=None) -> DataFrame:
    """The organisation curation queue after coding and merging, all sources and tables."""

    src = _src(spark, tables_dir)
    ts = run_timestamp(run_ts)
    ov = _org_vocab(src)
    so = orgs.code_study_organisations(src.read("study_organisations"), ov, ts, UNCODED)
    so = roles.merge_sponsor_funder_roles(so, src.read("studies"))
    jd, objects = _managing_orgs(src, run_ts, full=False)
    return (
        reports.unmatched_study_organisations(so)
        .unionByName(reports.unmatched_data_objects(objects))
        .unionByName(reports.unmatched_publishers(jd))
    )


def replace_review_slice(spark, tables_dir, data_source_id: int = 301001,
                         run_ts=None) -> DataFrame:
    """The organisation queue with one source's study_organisations slice refreshed.

    The prior queue here is the queue of the table as given; a run replaces
    the slice in the queue it last committed (``lexicode.sources.sinks``).
    """

    src = _src(spark, tables_dir)
    so = src.read("study_organisations")
    prior = reports.unmatched_study_organisations(so)
    coded = orgs.code_study_organisations(
        so.filter(so.data_source_id == data_source_id), _org_vocab(src),
        run_timestamp(run_ts), UNCODED,
    )
    return replace_slice(prior, reports.unmatched_study_organisations(coded), data_source_id,
                         "study_organisations")


def update_review_queues(spark, tables_dir, run_ts=None, out_root: str | None = None) -> DataFrame:
    """What an incremental run changes in the curation queues of all domains.

    Writes the changes and the queues brought up to date by them below ``out_root``.
    """
    src, ts = _src(spark, tables_dir), run_timestamp(run_ts)
    given = src.tables(schemas.SOURCE_TABLES)
    before = queue_changes.joint_queue(given, _given_mentions_queue(src))
    journals, objects = _managing_orgs(src, run_ts, full=False)
    left, coded_conditions = _topics_and_conditions(src, ts)
    after = queue_changes.joint_queue({
        "study_organisations": merge_sponsor_funder_roles(spark, tables_dir, run_ts),
        "data_objects": objects, "journal_details": journals,
        "study_locations": code_study_locations(spark, tables_dir, run_ts),
        "study_topics": left, "study_conditions": coded_conditions,
    }, unmatched_organisation_mentions(spark, tables_dir, run_ts))
    root = _out(spark, out_root)
    store = RunStore(spark, root)
    changes = store.write_queue(root, "changes", queue_changes.queue_changes(before, after))
    store.write_queue(root, "current", queue_changes.apply_changes(before, changes), ("queue",))
    return changes


# Checks before coding ------------------------------------------------------------

def quarantine_unlinked_rows(spark, tables_dir, out_root: str | None = None) -> DataFrame:
    """Set aside rows without their study or object, or of a table their source should not have.

    Writes them with their problems to ``<out_root>/quarantine``, and all tables that a coding
    run reads, without these rows, to ``<out_root>/tables``; returns the number of rows per
    problem.
    """
    src, root = _src(spark, tables_dir), _out(spark, out_root)
    parents = src.tables(("studies", "data_objects", "source_parameters"))
    for name, df in parents.items():
        df.write.parquet(f"{root}/tables/{name}.parquet")
    set_aside = {}
    for name in quarantine.PARENT_KEY:
        rows = quarantine.with_problems(name, src.read(name), **parents)
        path = f"{root}/quarantine/{name}.parquet"
        rows.filter(F.size("problems") > 0).write.parquet(path)
        rows.filter(F.size("problems") == 0).drop("problems").write.parquet(f"{root}/tables/{name}.parquet")
        set_aside[name] = spark.read.schema(rows.schema).parquet(path)
    return quarantine.count_problems(set_aside)


# Streaming ---------------------------------------------------------------------

def stream_code_study_organisations(spark, tables_dir, out_root: str | None = None) -> DataFrame:
    """Study organisation rows coded as they arrive (file stream of the table)."""

    return streaming.stream_code_study_organisations(spark, tables_dir, _out(spark, out_root))


def stream_unmatched_org_counts(spark, tables_dir, out_root: str | None = None) -> DataFrame:
    """Organisation review queue kept current while rows stream in."""

    return streaming.stream_unmatched_org_counts(spark, tables_dir, _out(spark, out_root))


def stream_merge_sponsor_funder_roles(spark, tables_dir, out_root: str | None = None) -> DataFrame:
    """Study organisations coded and their sponsor and funder roles merged while rows stream in."""

    return streaming.stream_merge_sponsor_funder_roles(spark, tables_dir, _out(spark, out_root))


# Curation aids -------------------------------------------------------------------

def approx_unmatched_name_frequencies(spark, tables_dir) -> DataFrame:
    """Frequent unmatched organisation names per source, with bounded-error counts."""

    return curation.approx_unmatched_name_frequencies(
        _src(spark, tables_dir).read("study_organisations"))


def approx_distinct_unmatched_values(spark, tables_dir) -> DataFrame:
    """Estimated number of distinct values awaiting curation, per source and domain."""

    src = _src(spark, tables_dir)
    return curation.approx_distinct_unmatched_values(
        src.read("study_organisations"), src.read("study_locations"),
        src.read("study_topics"), src.read("study_conditions"))


def suggest_org_matches(spark, tables_dir) -> DataFrame:
    """A likely organisation for each name in the organisation review queue."""

    src = _src(spark, tables_dir)
    so, do = src.read("study_organisations"), src.read("data_objects")
    queue = reports.unmatched_study_organisations(so).unionByName(reports.unmatched_data_objects(do))
    return curation.suggest_org_matches(
        queue, src.read("org_names"), src.read("organisations"), so, do)


def organisation_curation_worklist(spark, tables_dir) -> DataFrame:
    """Unmatched organisation names of all tables, alike names together."""
    src = _src(spark, tables_dir)
    queue = (
        reports.unmatched_study_organisations(src.read("study_organisations"))
        .unionByName(reports.unmatched_data_objects(src.read("data_objects")))
        .unionByName(reports.unmatched_publishers(src.read("journal_details")))
        .unionByName(_given_mentions_queue(src))
    )
    return proposals.curation_worklist(queue, src.read("org_names"))


def suggest_city_corrections(spark, tables_dir, run_ts=None) -> DataFrame:
    """Cities whose name differs by one character at most from an unmatched site city."""
    return proposals.suggest_cities(code_study_locations(spark, tables_dir, run_ts),
                                    _src(spark, tables_dir).read("geo_names"))


def find_terms_in_unmatched_text(spark, tables_dir, run_ts=None) -> DataFrame:
    """Codes for unmatched conditions and topics, from vocabulary terms inside their text."""
    src, ts = _src(spark, tables_dir), run_timestamp(run_ts)
    left, coded = _topics_and_conditions(src, ts)
    out = None
    for domain, vocabulary, rows in (("condition", "icd_term", coded.filter("icd_code IS NULL")),
                                     ("topic", "mesh", left.filter("mesh_code IS NULL"))):
        found = proposals.find_terms(rows.select(F.lower("original_value").alias("text_value")),
                                     vocab.code_entries(src.read("code_lookups"), vocabulary))
        found = found.select(F.lit(domain).alias("domain"), *found.columns)
        out = found if out is None else out.unionByName(found)
    return out


def _topics_and_conditions(src, ts) -> tuple[DataFrame, DataFrame]:
    """Coded topics, and coded conditions with the topics moved to them."""
    left, moved = topics.process_topics(src.read("study_topics"), _topic_vocab(src), ts, UNCODED)
    rows = src.read("study_conditions").unionByName(
        moved.withColumnRenamed("origin_topic_id", "id"), allowMissingColumns=True)
    return left, conditions.process_conditions(rows, _cond_vocab(src), ts, UNCODED)


# Several registrations of one study ----------------------------------------------

def link_cross_registered_studies(spark, tables_dir) -> DataFrame:
    """Which registrations are one study, by the registry ids that they give for each other."""
    src = _src(spark, tables_dir)
    return registrations.link_registrations(src.read("studies"), src.read("study_identifiers"))


def consolidate_registered_studies(spark, tables_dir, run_ts=None) -> DataFrame:
    """One record for each study, from its coded registrations in all registries."""
    src, ts = _src(spark, tables_dir), run_timestamp(run_ts)
    return registrations.consolidate(
        registrations.registration_groups(src.read("studies"), src.read("study_identifiers")),
        merge_sponsor_funder_roles(spark, tables_dir, run_ts), code_study_locations(spark, tables_dir, run_ts),
        _topics_and_conditions(src, ts)[1])


# New releases of the organisation vocabulary ---------------------------------------

def organisation_vocabulary_drift(spark, tables_dir) -> DataFrame:
    """Organisations whose coded rows no longer agree with the vocabulary."""
    src = _src(spark, tables_dir)
    names = (*orgs.NAMED_TABLES, "study_locations", "organisation_mentions")
    return vocabulary_changes.vocabulary_drift(src.tables(names), src.read("organisations"))


def recode_after_vocabulary_update(spark, tables_dir, earlier: DataFrame, run_ts=None,
                                   out_root: str | None = None) -> DataFrame:
    """Recode the rows whose name leads to another organisation than in the ``earlier`` aliases.

    Writes the tables, with all other rows as they were, as a new snapshot below
    ``out_root``; returns the recoded rows.
    """
    src, ts = _src(spark, tables_dir), run_timestamp(run_ts)
    root = _out(spark, out_root)
    store, recoded = RunStore(spark, root), {}
    changed = vocabulary_changes.changed_aliases(earlier, src.read("org_names")).persist()
    try:
        for name in (*orgs.NAMED_TABLES, "organisation_mentions"):
            rows, others = vocabulary_changes.recode_changed_names(
                name, src.read(name), changed, src.read("organisations"), ts)
            recoded[name] = store.write_work(root, name, rows)
            store.write_table(root, name, others.unionByName(recoded[name]))
    finally:
        changed.unpersist()
    return vocabulary_changes.named_rows(recoded)


def step_row_counts(spark, tables_dir, run_ts=None) -> DataFrame:
    """Rows changed by each step of an incremental run, per data source and table."""

    src = _src(spark, tables_dir)
    t = src.tables(schemas.SOURCE_TABLES)
    return steps.step_row_counts(t, Vocabularies.read(src), run_timestamp(run_ts))
