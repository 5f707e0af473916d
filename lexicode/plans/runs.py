"""Whole coding runs: one data source at a time, every domain in its fixed order.

A run reads one source's tables (from its latest committed snapshot if it has
one, else from the catalogue folder), codes them as one lazy plan per table,
writes the coded tables, computes the source's review-queue slices from what
was written, stamps the ledger and appends the coding event last.  See
``lexicode.sources.sinks`` for the folder layout and why a stopped run can
simply be run again.

What a source has, its profile, decides the steps.  They go in this order: journal
publishers and their propagation to data objects and identifiers; organisation names of all
tables that hold some, with sponsor/funder merges; study sites and countries; topics
(condition-like study topics join the conditions); conditions.  Profiles are read from the
table of sources; two plain ones, for study registries and bibliographic sources, are built in.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lexicode import schemas
from lexicode.functions.ids import number_rows
from lexicode.functions.scope import Scope, from_level, test_subset
from lexicode.operators import audit, conditions, locations, publishers, reports, roles, topics
from lexicode.operators import organisations as orgs
from lexicode.operators import vocab
from lexicode.session import DEFAULT_RUN_TS, run_timestamp
from lexicode.sources.sinks import RunStore
from lexicode.sources.tables import TableSource, as_source

# Data sources the coder knows: four study registries and one bibliographic source.
STUDY_REGISTRIES = (301001, 301002, 301003, 301004)
BIBLIOGRAPHIC_SOURCES = (309001,)

DOMAINS = ("organisations", "locations", "topics", "conditions", "publishers")

# New rows of a run take ids from a range of their own: the run's number times
# 2**40, split rows in the upper half of it.  Test runs use up a number too.  A
# run fails if a row already has an id in its range or beyond, or a half is full.
ID_RANGE_BITS = 40

# What a condition row keeps of where it came from, over all later runs.
ORIGINS = {"origin_id": "long", "position": "int", "origin_topic_id": "long"}


@dataclass(frozen=True)
class SourceProfile:
    """Which tables a data source has, which decides the steps that run."""

    data_source_id: int
    source_type: str  # "study" or "object"
    tables: tuple[str, ...]
    mentions: tuple[str, ...] = ()  # those of organisation_mentions

    @property
    def has_studies(self) -> bool:
        return "studies" in self.tables


def profile(data_source_id: int) -> SourceProfile:
    """The plain profile of a known source: the tables that its kind has at least."""
    if data_source_id in STUDY_REGISTRIES:
        return SourceProfile(data_source_id, "study", (
            "studies", "study_organisations", "study_locations", "study_topics",
            "study_conditions", "data_objects",
        ))
    if data_source_id in BIBLIOGRAPHIC_SOURCES:
        return SourceProfile(data_source_id, "object", ("data_objects", "journal_details"))
    raise ValueError(f"unknown data source {data_source_id}")


def _full_profile(row: Row) -> SourceProfile:
    """A source's profile from its row of flags; a NULL flag means false."""
    flags = row.asDict()

    def having(*names: str) -> list[str]:
        return [name for name in names if flags[f"has_{name}"]]

    tables = ["data_objects", *having("journal_details", "study_locations", "study_conditions")]
    if flags["has_study_tables"]:
        tables += ["studies", "study_identifiers", *having("study_organisations")]
        mentions = [*having("study_people"), "object_instances"]
    else:
        tables += having("object_identifiers")
        mentions = having("object_instances", "object_people", "object_organisations")
    if row.source_type == "study":
        tables += having("study_topics")
    if mentions:
        tables.append("organisation_mentions")
    return SourceProfile(row.id, row.source_type, tuple(tables), tuple(mentions))


def read_profiles(src: TableSource) -> list[SourceProfile]:
    """The profiles of all sources, in ascending order; one row a source reaches the driver."""
    return [_full_profile(row) for row in src.read("source_parameters").orderBy("id").collect()]


@dataclass(frozen=True)
class Scopes:
    """Scope level per domain: 0 skip, 1 incremental, 2 full recode."""

    organisations: int = 1
    locations: int = 1
    topics: int = 1
    conditions: int = 1
    publishers: int = 1
    test_subset: bool = False

    def validate(self) -> None:
        for d in DOMAINS:
            level = getattr(self, d)
            if level not in (0, 1, 2):
                raise ValueError(f"scope of {d} must be 0, 1 or 2, not {level!r}")

    @classmethod
    def uniform(cls, level: int) -> "Scopes":
        return cls(level, level, level, level, level)


@dataclass
class Vocabularies:
    org: orgs.OrgVocabulary
    sites: DataFrame
    geo: locations.GeoVocabulary
    topics: topics.TopicVocabulary
    conditions: conditions.ConditionVocabulary
    catalogue: DataFrame

    @classmethod
    def read(cls, src: TableSource) -> "Vocabularies":
        organisations = src.read("organisations")
        geo_names, code_lookups = src.read("geo_names"), src.read("code_lookups")
        return cls(
            orgs.OrgVocabulary.build(src.read("org_names"), organisations),
            vocab.organisation_sites(organisations),
            locations.GeoVocabulary.build(geo_names),
            topics.TopicVocabulary.build(code_lookups, geo_names),
            conditions.ConditionVocabulary.build(code_lookups),
            vocab.periodical_keys(src.read("periodicals")),
        )

    def frames(self) -> list[DataFrame]:
        return [self.org.alias_keys, self.org.defaults, self.sites, self.geo.country_keys,
                self.geo.countries, self.geo.city_keys, self.geo.cities, self.topics.icd_terms,
                self.topics.country_names, self.topics.mesh, self.conditions.by_code,
                self.conditions.by_term, self.catalogue]

    def persisted(self) -> "Vocabularies":
        """The same dictionaries, kept in memory while a run writes its several tables.

        They are vocabulary-sized; a lost executor recomputes its blocks from the
        vocabulary files.
        """
        def keep(df):
            return df.persist()

        return Vocabularies(
            orgs.OrgVocabulary(keep(self.org.alias_keys), keep(self.org.defaults)),
            keep(self.sites),
            locations.GeoVocabulary(keep(self.geo.country_keys), keep(self.geo.countries),
                                    keep(self.geo.city_keys), keep(self.geo.cities)),
            topics.TopicVocabulary(keep(self.topics.icd_terms), keep(self.topics.country_names),
                                   keep(self.topics.mesh)),
            conditions.ConditionVocabulary(keep(self.conditions.by_code),
                                           keep(self.conditions.by_term)),
            keep(self.catalogue),
        )

    def release(self) -> None:
        for df in self.frames():
            df.unpersist()


def _read_source_tables(src, store: RunStore, prof: SourceProfile):
    """The source's tables and where each lives.

    From the latest committed attempt's manifest if the source has one, else
    from the catalogue, as are tables that no earlier run had in its profile.  A
    location is ``(path, filtered)``: ``filtered`` when the path holds every
    source and must be read for this one only.
    """
    attempt = dict(store.latest_attempts()).get(prof.data_source_id)
    known = store.manifest(attempt) if attempt is not None else {}
    tables, where = {}, {}
    for t in prof.tables:
        if t not in known:
            tables[t] = src.read(t, prof.data_source_id)
            if isinstance(src, TableSource):
                where[t] = (src.path(t), True)
            continue
        path, filtered = where[t] = known[t]
        df = store.read_path(path, schemas.DECLARED[t],
                             tuple(ORIGINS) if t == "study_conditions" else ())
        tables[t] = df.filter(F.col("data_source_id") == prof.data_source_id) if filtered else df
    return tables, where


def _scope(level: int, scopes: Scopes, keys: DataFrame | None, key_col: str) -> Scope | None:
    if level == 0:
        return None
    if scopes.test_subset:
        return test_subset(keys, key_col)
    return from_level(level)


def _with_origins(sc: DataFrame, run_number: int) -> DataFrame:
    """Conditions with what earlier runs recorded of their origin, else NULL.

    ``origin_id`` and ``position`` wait as ``first_origin_id`` and ``first_position``
    while the split step makes its own.
    """
    base = F.lit(run_number << ID_RANGE_BITS)
    for name, kind in ORIGINS.items():
        if name not in sc.columns:
            sc = sc.withColumn(name, F.lit(None).cast(kind))
    return sc.withColumnsRenamed({"origin_id": "first_origin_id", "position": "first_position"}).withColumn(
        "id", F.when(F.col("id") < base, F.col("id")).otherwise(
            F.raise_error(F.lit("a condition id lies in the range of new rows")).cast("long")))


def _condition_table(coded: DataFrame, run_number: int) -> DataFrame:
    """Conditions as written: rows split from a compound code under new ids.

    ``coded`` is the split output (``origin_id``, ``position``); unsplit rows
    keep their id, and the origin and position that an earlier split gave them.
    A row split again keeps its first origin.
    """
    half = 1 << (ID_RANGE_BITS - 1)
    cols = [c for c in schemas.STUDY_CONDITIONS.names if c != "id"]
    origin = F.coalesce("first_origin_id", "origin_id").alias("origin_id")
    whole = coded.filter(F.col("position") == 0).select(
        F.col("origin_id").alias("id"), *cols, origin,
        F.coalesce("first_position", "position").alias("position"), "origin_topic_id",
    )
    split = number_rows(
        coded.filter(F.col("position") > 0).select(*cols, origin, "position", "origin_topic_id"),
        None, (run_number << ID_RANGE_BITS) + half, most=half,
    ).select(*whole.columns)
    return whole.unionByName(split)


def _unsplit(sc: DataFrame) -> DataFrame:
    """Conditions as the split step would emit them when no row is split."""
    return sc.select(
        F.col("id").alias("origin_id"), F.lit(0).cast("int").alias("position"),
        *[c for c in sc.columns if c != "id"],
    )


def _moved_as_conditions(moved: DataFrame, run_number: int) -> DataFrame:
    """Topic rows moved to conditions, numbered from the run's id range."""
    numbered = number_rows(moved, None, run_number << ID_RANGE_BITS, most=1 << (ID_RANGE_BITS - 1))
    return numbered.select(*schemas.STUDY_CONDITIONS.names, "origin_topic_id")


def _coded_conditions(work, sc: DataFrame, moved: DataFrame | None, v: Vocabularies, ts,
                      scope: Scope | None, run_number: int) -> DataFrame:
    """Conditions, with the topics moved to them, as they are written.

    Both parts of the numbering read their input twice, so ``work`` writes it once first.
    """
    sc = _with_origins(sc, run_number)
    if moved is not None:
        sc = sc.unionByName(_moved_as_conditions(work("moved_topics", moved), run_number),
                            allowMissingColumns=True)
    sc = _unsplit(sc) if scope is None else conditions.process_conditions(sc, v.conditions, ts, scope)
    return _condition_table(work("coded_conditions", sc), run_number)


def code_tables(prof: SourceProfile, t: dict[str, DataFrame], v: Vocabularies, scopes: Scopes,
                run_ts, run_number: int, work, test_keys: dict | None = None) -> dict:
    """Functions that make the coded tables of one source, for those tables that a domain changes.

    ``work(name, df)`` writes an intermediate table and returns it read back.
    """
    ts = run_timestamp(run_ts, whole_seconds=prof.source_type == "object")
    keys = test_keys or {}
    out: dict[str, DataFrame] = {}

    def scope(domain: str, key: str) -> Scope | None:
        return _scope(getattr(scopes, domain), scopes, keys.get(key), key)

    by_study, by_object = scope("organisations", "sd_sid"), scope("organisations", "sd_oid")
    published = scope("publishers", "sd_oid")
    if "journal_details" in t and published is not None:
        jd = t["journal_details"]
        if scopes.publishers == 2 and not scopes.test_subset:
            jd = publishers.clear_publishers(jd)
        jd = out["journal_details"] = publishers.code_journal_publishers(jd, v.catalogue, ts, published)
        out["data_objects"] = publishers.propagate_publisher_to_objects(t["data_objects"], jd, ts, published)
        if "object_identifiers" in t:
            out["object_identifiers"] = publishers.propagate_publisher_to_identifiers(
                t["object_identifiers"], jd, ts, published)
    if by_study is not None:
        for name, columns in orgs.NAMED_TABLES.items():
            if name in t:
                out[name] = orgs.code_organisation_names(
                    out.get(name, t[name]), columns, v.org, ts, by_study if columns.key_col == "sd_sid" else by_object)
        if "study_organisations" in t:
            out["study_organisations"] = roles.merge_sponsor_funder_roles(out["study_organisations"], t["studies"])
        if "organisation_mentions" in t:
            out["organisation_mentions"] = orgs.code_mentions_of(
                prof.mentions, t["organisation_mentions"], v.org, ts, by_study, by_object)
    located = scope("locations", "sd_sid")
    if located is not None and "study_locations" in t:
        out["study_locations"] = locations.code_study_locations(
            t["study_locations"], v.org, v.sites, v.geo, ts, located)
    if located is not None and "study_countries" in t:
        out["study_countries"] = locations.code_study_countries(t["study_countries"], v.geo, ts, located)
    moved = None
    for name, key in (("study_topics", "sd_sid"), ("object_topics", "sd_oid")):
        found = scope("topics", key)
        if found is not None and name in t:
            out[name], taken = topics.process_topics(
                t[name], v.topics, ts, found, move_conditions=name == "study_topics" and "study_conditions" in t)
            moved = taken if taken is not None else moved
    made = {name: (lambda df=df: df) for name, df in out.items()}
    judged = scope("conditions", "sd_sid")
    if "study_conditions" in t and (judged is not None or moved is not None):
        made["study_conditions"] = lambda: _coded_conditions(
            work, t["study_conditions"], moved, v, ts, judged, run_number)
    return made


# The review queue that each table feeds.
_QUEUES = {
    "study_identifiers": ("orgs", reports.unmatched_study_identifiers),
    "study_organisations": ("orgs", reports.unmatched_study_organisations),
    "data_objects": ("orgs", reports.unmatched_data_objects),
    "object_identifiers": ("orgs", reports.unmatched_object_identifiers),
    "organisation_mentions": ("orgs", reports.unmatched_mentions),
    "journal_details": ("orgs", reports.unmatched_publishers),
    "study_countries": ("study_countries", reports.unmatched_countries),
    "study_locations": ("countries", reports.unmatched_location_countries),
    "study_topics": ("topics", reports.unmatched_topics),
    "object_topics": ("object_topics", reports.unmatched_topics),
    "study_conditions": ("conditions", reports.unmatched_conditions),
}

# Which domain a counter belongs to, and the queues whose rows it counts.
_COUNTERS = {
    "num_orgs_to_match": ("organisations", ("orgs",)),
    "num_publishers_to_match": ("publishers", ("orgs",)),
    "num_countries_to_match": ("locations", ("countries", "study_countries")),
    "num_cities_to_match": ("locations", ("cities",)),
    "num_topics_to_match": ("topics", ("topics", "object_topics")),
    "num_conditions_to_match": ("conditions", ("conditions",)),
}


def _queues(prof: SourceProfile, written: dict[str, DataFrame]) -> dict[str, DataFrame]:
    out: dict[str, DataFrame] = {}
    for table, (name, queue) in _QUEUES.items():
        if table in written:
            rows = written[table]
            if table == "organisation_mentions":
                rows = rows.filter(F.col("source_table").isin(*prof.mentions))
            found = queue(rows)
            out[name] = out[name].unionByName(found) if name in out else found
    if "study_locations" in written:
        out["cities"] = reports.unmatched_cities(written["study_locations"])
    return out


def _event(spark: SparkSession, prof: SourceProfile, event_id: int, queues: dict,
           scopes: Scopes, started: dt.datetime) -> DataFrame:
    """The run's coding event; counters of skipped domains are 0."""
    sizes: dict[str, DataFrame] = {}
    for counter, (domain, names) in _COUNTERS.items():
        for name in names:
            if name not in queues or not getattr(scopes, domain):
                continue
            rows = queues[name]
            if name == "orgs":
                of_journals = F.col("source_table") == "journal_details"
                rows = rows.filter(of_journals if domain == "publishers" else ~of_journals)
            rows = rows.select("data_source_id")
            sizes[counter] = sizes[counter].unionByName(rows) if counter in sizes else rows
    row = {"id": event_id, "data_source_id": prof.data_source_id} | dict.fromkeys(audit.COUNTERS, 0)
    counts = audit.queue_counters(sizes).first() if sizes else None  # the queues hold this source only
    if counts is not None:
        row |= {counter: int(counts[counter]) for counter in sizes}
    row["time_started"] = started
    row["time_ended"] = dt.datetime.now(dt.timezone.utc)
    row["comments"] = None
    return spark.createDataFrame([row], schemas.CODING_EVENT).select(*schemas.EVENT_COLUMNS)


def _concurrently(tasks: dict) -> dict:
    """Run independent Spark jobs (one per table) from parallel driver threads.

    The coded tables of a run depend only on the inputs, so their writes are
    submitted together and the cluster's slots are shared among them; the
    first failure is raised once all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    return {name: f.result() for name, f in futures.items()}


def _test_keys(src: TableSource, prof: SourceProfile) -> dict:
    studies = src.read("studies")
    objects = src.read("data_objects")
    if prof.has_studies:
        return {"sd_sid": audit.test_study_list(studies),
                "sd_oid": audit.test_objects_of_studies(objects, studies)}
    return {"sd_oid": audit.test_object_list(objects)}


def code_source(spark: SparkSession, tables_dir: str, out_root: str, data_source_id: int,
                scopes: Scopes = Scopes(), run_ts: dt.datetime | None = None,
                invocation: str | None = None, position: int | None = None,
                prof: SourceProfile | None = None) -> DataFrame:
    """Code one data source end to end and return its coding event (one row).

    Without a profile, the source has the plain one of its kind.

    A test-subset run rewrites queues and tables under its attempt folder but
    stamps no ledger and records no event; it returns the event row with a
    NULL id.
    """
    scopes.validate()
    prof = prof or profile(data_source_id)
    started = dt.datetime.now(dt.timezone.utc)
    run_ts = run_ts or DEFAULT_RUN_TS
    src = as_source(spark, tables_dir)
    store = RunStore(spark, out_root)
    last = store.last_event_id()
    event_id = (last + 1) if last is not None else audit.FIRST_EVENT_ID
    tables, where = _read_source_tables(src, store, prof)
    v = Vocabularies.read(src).persisted()
    try:
        return _run(spark, src, store, prof, tables, where, v, scopes, run_ts, event_id,
                    started, invocation, position)
    finally:
        v.release()


def _run(spark, src, store, prof, tables, where, v, scopes, run_ts, event_id, started,
         invocation, position) -> DataFrame:
    data_source_id = prof.data_source_id
    run_number = audit.FIRST_EVENT_ID + store.commit_count()
    test_keys = _test_keys(src, prof) if scopes.test_subset else None
    attempt = store.new_attempt(data_source_id, event_id if not scopes.test_subset else 0)
    to_write = code_tables(prof, tables, v, scopes, run_ts, run_number,
                           lambda name, df: store.write_work(attempt, name, df), test_keys)
    if not scopes.test_subset:
        ts = run_timestamp(run_ts, whole_seconds=prof.source_type == "object")
        ledger = "studies" if prof.has_studies else "data_objects"
        base = to_write.get(ledger, lambda: tables[ledger])
        to_write[ledger] = lambda: audit.stamp_ledger(base(), data_source_id, event_id, ts)
    # Tables no step changed are referenced where they are, unless their home
    # cannot be referenced by path (e.g. a database), in which case they are copied.
    for name in prof.tables:
        if name not in to_write and name not in where:
            to_write[name] = lambda df=tables[name]: df
    written = _concurrently({
        name: (lambda n=name, make=make: store.write_table(attempt, n, make()))
        for name, make in to_write.items()
    })
    manifest = {name: (f"{attempt}/tables/{name}", False) for name in written}
    for name in prof.tables:
        if name not in manifest:
            manifest[name] = where[name]
            written[name] = tables[name]
    store.write_manifest(attempt, manifest)
    queues = _concurrently({
        qname: (lambda n=qname, d=q: store.write_queue(
            attempt, n, d, ("source_table",) if "source_table" in d.columns else ()))
        for qname, q in _queues(prof, written).items()
    })
    event = _event(spark, prof, event_id, queues, scopes, started)
    if scopes.test_subset:
        store.commit_test_run(data_source_id, attempt)
        return event.withColumn("id", F.lit(None).cast("int"))
    store.append_events(event, attempt, invocation, position)
    return store.history().filter(F.col("output_path") == attempt).select(*schemas.EVENT_COLUMNS)


def validate_request(sources, scopes: Scopes) -> None:
    """Reject unknown sources and invalid scopes before anything is written."""
    scopes.validate()
    if not sources:
        raise ValueError("no data source given")
    for s in sources:
        profile(int(s))


def _in_turn(spark: SparkSession, tables_dir: str, out_root: str, profiles: list[SourceProfile],
             scopes: Scopes, run_ts: dt.datetime | None, invocation: str | None) -> DataFrame:
    """Code sources one after another; returns the coding events of this invocation.

    Each call is an invocation of its own unless it names one.  A restart with
    the same ``invocation`` skips the list positions that already have an event
    and resumes with the first that has none.  A source that fails ends the call,
    without an event of its own.
    """
    invocation = invocation or uuid.uuid4().hex
    store = RunStore(spark, out_root)
    done = {
        r["position"]
        for r in store.history().filter(F.col("invocation") == invocation)
        .select("position").collect()
    }
    for pos, prof in enumerate(profiles):
        if pos not in done:
            code_source(spark, tables_dir, out_root, prof.data_source_id, scopes, run_ts,
                        invocation, pos, prof)
    return store.history().filter(F.col("invocation") == invocation).select(
        *schemas.EVENT_COLUMNS
    ).orderBy("id")


def code_many_sources(spark: SparkSession, tables_dir: str, out_root: str, sources,
                      scopes: Scopes = Scopes(), run_ts: dt.datetime | None = None,
                      invocation: str | None = None) -> DataFrame:
    """Code each listed source in turn under the plain profile of its kind."""
    validate_request(sources, scopes)
    return _in_turn(spark, tables_dir, out_root, [profile(int(s)) for s in sources], scopes, run_ts,
                    invocation)


def code_profiled_sources(spark: SparkSession, tables_dir: str, out_root: str,
                          scopes: Scopes = Scopes(), run_ts: dt.datetime | None = None,
                          invocation: str | None = None) -> DataFrame:
    """Code every source of the table of sources, in ascending order: all tables that it has."""
    scopes.validate()
    profiles = read_profiles(as_source(spark, tables_dir))
    return _in_turn(spark, tables_dir, out_root, profiles, scopes, run_ts, invocation)
