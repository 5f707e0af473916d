"""Hand-built cases for the coding rules that are easy to get wrong.

All names, ids and codes below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lexicode import schemas
from lexicode.functions.scope import ALL, UNCODED
from lexicode.operators import conditions, locations, publishers, reports, roles, topics, vocab
from lexicode.operators import organisations as orgs
from lexicode.session import run_timestamp

TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
OLD = dt.datetime(2020, 5, 5, tzinfo=dt.timezone.utc)


def frame(spark, name, rows):
    """Rows as dicts; missing columns are NULL."""
    schema = schemas.DECLARED[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.fixture
def org_vocab(spark):
    org_names = frame(spark, "org_names", [
        {"org_id": 7, "name": "Acme Ltd", "qualifier_id": 2},
        {"org_id": 9, "name": "Shared Alias", "qualifier_id": 2},
        {"org_id": 7, "name": "Shared Alias", "qualifier_id": 1},
        {"org_id": 11, "name": "Excluded Name", "qualifier_id": 10},
        {"org_id": 12, "name": "No Qualifier", "qualifier_id": None},
        {"org_id": 12, "name": "", "qualifier_id": 3},
    ])
    organisations = frame(spark, "organisations", [
        {"id": 7, "default_name": "Acme", "ror_id": None,
         "sites": [(None, "Lyon", 3017382, "France"), (2988507, "Paris", 3017382, "France")]},
        {"id": 9, "default_name": "Nine Org", "ror_id": "ror9", "sites": []},
        {"id": 12, "default_name": "Twelve", "ror_id": "ror12", "sites": None},
    ])
    return orgs.OrgVocabulary.build(org_names, organisations), organisations


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_alias_case_and_no_trimming(spark, org_vocab):
    ov, _ = org_vocab
    so = frame(spark, "study_organisations", [
        {"id": 1, "data_source_id": 1, "sd_sid": "s1", "contrib_type_id": 54,
         "organisation_name": "ACME LTD", "organisation_ror_id": "stale"},
        {"id": 2, "data_source_id": 1, "sd_sid": "s1", "contrib_type_id": 54,
         "organisation_name": " Acme Ltd"},
        {"id": 3, "data_source_id": 1, "sd_sid": "s1", "contrib_type_id": 54,
         "organisation_name": "shared alias"},
        {"id": 4, "data_source_id": 1, "sd_sid": "s1", "contrib_type_id": 54,
         "organisation_name": "Excluded Name"},
        {"id": 5, "data_source_id": 1, "sd_sid": "s1", "contrib_type_id": 54,
         "organisation_name": "No Qualifier"},
        {"id": 6, "data_source_id": 1, "sd_sid": "s1", "contrib_type_id": 54,
         "organisation_name": ""},
        {"id": 8, "data_source_id": 1, "sd_sid": "s1", "contrib_type_id": 54,
         "organisation_name": "ACME LTD", "coded_on": OLD},
    ])
    out = by_id(orgs.code_study_organisations(so, ov, run_timestamp(TS), UNCODED))
    assert (out[1]["organisation_id"], out[1]["organisation_name"]) == (7, "Acme")
    assert out[1]["organisation_ror_id"] is None  # a NULL payload overwrites
    assert out[1]["coded_on"] == TS.replace(tzinfo=None)
    assert out[2]["organisation_id"] is None and out[2]["coded_on"] is None
    assert out[3]["organisation_id"] == 7  # ambiguous alias: smallest id
    assert out[4]["organisation_id"] is None  # qualifier 10 excluded
    assert out[5]["organisation_id"] is None  # NULL qualifier excluded
    assert out[6]["organisation_id"] == 12  # empty name matches an empty alias
    assert out[8]["organisation_id"] is None and out[8]["coded_on"] == OLD.replace(tzinfo=None)


def test_fill_only_keeps_existing_id_in_full_recode(spark, org_vocab):
    ov, _ = org_vocab
    do = frame(spark, "data_objects", [
        {"id": 1, "data_source_id": 2, "sd_oid": "o1", "managing_org": "Acme Ltd",
         "managing_org_id": 9},
    ])
    out = by_id(orgs.code_data_objects(do, ov, run_timestamp(TS), ALL))
    assert (out[1]["managing_org_id"], out[1]["managing_org"]) == (9, "Nine Org")
    so = frame(spark, "study_organisations", [
        {"id": 1, "data_source_id": 1, "sd_sid": "s", "organisation_name": "Acme Ltd",
         "organisation_id": 9},
    ])
    out = by_id(orgs.code_study_organisations(so, ov, run_timestamp(TS), ALL))
    assert out[1]["organisation_id"] == 7  # study organisations replace the id


def test_alias_conflicts_report(spark):
    names = frame(spark, "org_names", [
        {"org_id": 3, "name": "X", "qualifier_id": 1},
        {"org_id": 2, "name": "x", "qualifier_id": 2},
        {"org_id": 2, "name": "x", "qualifier_id": 2},
        {"org_id": 5, "name": "y", "qualifier_id": 1},
    ])
    rows = vocab.alias_conflicts(names).collect()
    assert [(r.alias_key, r.n_orgs, r.chosen_org_id, r.org_ids) for r in rows] == [("x", 2, 2, [2, 3])]


def _so(spark, rows):
    base = {"data_source_id": 1}
    return frame(spark, "study_organisations", [{**base, **r} for r in rows])


def test_merge_one_pair_per_pass_and_fixpoint(spark):
    studies = frame(spark, "studies", [{"id": 1, "data_source_id": 1, "sd_sid": "s"}])
    so = _so(spark, [
        {"id": 1, "sd_sid": "s", "contrib_type_id": 54, "organisation_id": 5},
        {"id": 2, "sd_sid": "s", "contrib_type_id": 54, "organisation_id": 5},
        {"id": 3, "sd_sid": "s", "contrib_type_id": 58, "organisation_id": 5},
        {"id": 4, "sd_sid": "s", "contrib_type_id": 58, "organisation_id": 5},
        {"id": 5, "sd_sid": "s", "contrib_type_id": 54, "organisation_name": "Foo"},
        {"id": 6, "sd_sid": "s", "contrib_type_id": 58, "organisation_name": "foo"},
        {"id": 7, "sd_sid": "s", "contrib_type_id": 54, "organisation_name": ""},
        {"id": 8, "sd_sid": "s", "contrib_type_id": 58, "organisation_name": ""},
        {"id": 9, "sd_sid": "missing", "contrib_type_id": 54, "organisation_id": 6},
        {"id": 10, "sd_sid": "missing", "contrib_type_id": 58, "organisation_id": 6},
        {"id": 11, "sd_sid": "s", "contrib_type_id": 54},
        {"id": 12, "sd_sid": "s", "contrib_type_id": 58},
    ])
    one = {r.id: r.contrib_type_id for r in roles.merge_sponsor_funder_roles(so, studies).collect()}
    assert one == {1: 112, 2: 54, 4: 58, 5: 54, 6: 58, 7: 112, 9: 54, 10: 58, 11: 54, 12: 58}
    fix = {r.id: r.contrib_type_id for r in roles.merge_roles_to_fixpoint(so, studies).collect()}
    assert fix == {1: 112, 2: 112, 5: 54, 6: 58, 7: 112, 9: 54, 10: 58, 11: 54, 12: 58}
    again = {r.id: r.contrib_type_id
             for r in roles.merge_roles_to_fixpoint(roles.merge_roles_to_fixpoint(so, studies),
                                                    studies).collect()}
    assert again == fix


def test_site_cascade(spark, org_vocab):
    ov, organisations = org_vocab
    geo = frame(spark, "geo_names", [
        {"geoname_id": 3017382, "feature": "country", "std_name": "France", "alt_name": "France"},
        {"geoname_id": 3017382, "feature": "country", "std_name": "France", "alt_name": "FR"},
        {"geoname_id": 2921044, "feature": "country", "std_name": "Germany", "alt_name": "Deutschland"},
        {"geoname_id": 2988507, "feature": "city", "std_name": "Paris", "alt_name": "Paris",
         "country_id": 3017382},
        {"geoname_id": 4717560, "feature": "city", "std_name": "Paris", "alt_name": "Paris",
         "country_id": 6252001},
    ])
    gv = locations.GeoVocabulary.build(geo)
    sl = frame(spark, "study_locations", [
        {"id": 1, "data_source_id": 1, "sd_sid": "s", "facility": "acme ltd", "city_name": "x"},
        {"id": 2, "data_source_id": 1, "sd_sid": "s", "facility": "Research Site 0421",
         "city_name": "Nowhere", "country_name": "fr"},
        {"id": 3, "data_source_id": 1, "sd_sid": "s", "city_name": "PARIS", "country_name": "FR"},
        {"id": 4, "data_source_id": 1, "sd_sid": "s", "city_name": "Paris", "country_name": " FR"},
    ])
    out = by_id(locations.code_study_locations(
        sl, ov, vocab.organisation_sites(organisations), gv, run_timestamp(TS), UNCODED))
    # Facility coded, site chosen by smallest city_id with NULL last, row stamped.
    assert (out[1]["facility"], out[1]["facility_org_id"], out[1]["city_id"], out[1]["city_name"]) == (
        "Acme", 7, 2988507, "Paris")
    assert out[1]["coded_on"] is not None
    # Country coded, city not: country name defaulted, row left unstamped.
    assert (out[2]["country_id"], out[2]["country_name"], out[2]["coded_on"]) == (3017382, "France", None)
    # City matched within its country among two cities of the same name.
    assert (out[3]["city_id"], out[3]["country_id"]) == (2988507, 3017382)
    assert out[3]["coded_on"] is not None
    # No trimming: ' FR' matches nothing, so the city has no country to match in.
    assert (out[4]["country_id"], out[4]["city_id"]) == (None, None)


def test_topics_move_tag_and_mesh(spark):
    lookups = frame(spark, "code_lookups", [
        {"vocabulary": "icd_term", "entry": "Asthma", "code": "J45", "term": "Asthma"},
        {"vocabulary": "icd_term", "entry": "asthma", "code": "J46", "term": "Status asthmaticus"},
        {"vocabulary": "mesh", "entry": "fever", "code": "D005334", "term": "Fever"},
        {"vocabulary": "mesh", "entry": "France", "code": "D005602", "term": "France"},
    ])
    geo = frame(spark, "geo_names", [
        {"geoname_id": 3017382, "feature": "country", "std_name": "France", "alt_name": "France"},
    ])
    tv = topics.TopicVocabulary.build(lookups, geo)
    st = frame(spark, "study_topics", [
        {"id": 1, "data_source_id": 1, "sd_sid": "s", "original_value": "ASTHMA"},
        {"id": 1, "data_source_id": 1, "sd_sid": "s", "original_value": "ASTHMA"},
        {"id": 2, "data_source_id": 1, "sd_sid": "s", "original_value": "France"},
        {"id": 3, "data_source_id": 1, "sd_sid": "s", "original_value": "france"},
        {"id": 4, "data_source_id": 1, "sd_sid": "s", "original_value": "Fever"},
    ])
    remaining, moved = topics.process_topics(st, tv, run_timestamp(TS), UNCODED)
    assert sorted((r.origin_topic_id, r.icd_code) for r in moved.collect()) == [
        (1, "J45"), (1, "J45"), (1, "J46"), (1, "J46")]
    rem = {r.id: r for r in remaining.collect()}
    assert set(rem) == {2, 3, 4}
    assert (rem[2].topic_type_id, rem[3].topic_type_id) == (16, None)
    assert rem[2].mesh_code is None  # MeSH entries holding capitals match nothing
    assert rem[4].mesh_code == "D005334" and rem[4].coded_on is not None


def test_condition_code_beats_term_only_incrementally(spark):
    lookups = frame(spark, "code_lookups", [
        {"vocabulary": "icd_code", "entry": "C1", "entry_type_id": 11, "code": "A", "term": "a"},
        {"vocabulary": "icd_term", "entry": "Name", "code": "B", "term": "b"},
    ])
    cv = conditions.ConditionVocabulary.build(lookups)
    sc = frame(spark, "study_conditions", [
        {"id": 1, "data_source_id": 1, "sd_sid": "s", "original_value": "name",
         "original_ct_type_id": 11, "original_ct_code": "C1"},
    ])
    inc = conditions.process_conditions(sc, cv, run_timestamp(TS), UNCODED).first()
    full = conditions.process_conditions(sc, cv, run_timestamp(TS), ALL).first()
    assert (inc.icd_code, full.icd_code) == ("A", "B")


def test_split_compound_codes(spark):
    sc = frame(spark, "study_conditions", [
        {"id": 1, "data_source_id": 1, "sd_sid": "s", "icd_code": "A // B", "icd_name": "x"},
        {"id": 2, "data_source_id": 1, "sd_sid": "s", "icd_code": "A//B", "icd_name": None},
        {"id": 3, "data_source_id": 1, "sd_sid": "s", "icd_code": "A//B", "icd_name": ""},
        {"id": 4, "data_source_id": 1, "sd_sid": "s", "icd_code": " C ", "icd_name": " c "},
        {"id": 5, "data_source_id": 1, "sd_sid": "s", "icd_code": None, "icd_name": "n"},
        {"id": 6, "data_source_id": 1, "sd_sid": "s", "icd_code": "D//E", "icd_name": "d // e // f"},
    ])
    rows = sorted((r.origin_id, r.position, r.icd_code, r.icd_name)
                  for r in conditions.split_compound_conditions(sc).collect())
    assert rows == [
        (1, 1, "A", "x"), (1, 2, "B", None),
        (2, 1, "A", None), (2, 2, "B", None),
        (3, 1, "A", None), (3, 2, "B", None),
        (4, 0, " C ", " c "),
        (5, 0, None, "n"),
        (6, 1, "D", "d"), (6, 2, "E", "e"), (6, 3, None, "f"),
    ]


def test_publisher_stamp_blocks_name_coding(spark, org_vocab):
    ov, _ = org_vocab
    periodicals = frame(spark, "periodicals", [
        {"nlm_unique_id": "J1", "publisher_id": None, "publisher": None, "title": "t"},
    ])
    jd = frame(spark, "journal_details", [
        {"sd_oid": "o1", "data_source_id": 9, "journal_nlm_id": "J1"},
        {"sd_oid": "o2", "data_source_id": 9, "journal_nlm_id": "unknown"},
    ])
    do = frame(spark, "data_objects", [
        {"id": 1, "data_source_id": 9, "sd_oid": "o1", "managing_org": "Acme Ltd"},
        {"id": 2, "data_source_id": 9, "sd_oid": "o3", "managing_org": "Acme Ltd"},
    ])
    ts = run_timestamp(TS, whole_seconds=True)
    jd2 = publishers.code_journal_publishers(jd, vocab.periodical_keys(periodicals), ts, UNCODED)
    objects = publishers.propagate_publisher_to_objects(do, jd2, ts, UNCODED)
    out = by_id(orgs.code_data_objects(objects, ov, ts, UNCODED))
    assert (out[1]["managing_org"], out[1]["managing_org_id"]) == (None, None)
    assert out[1]["coded_on"] is not None and out[1]["managing_org_ror_id"] is None
    assert (out[2]["managing_org_id"], out[2]["managing_org"]) == (7, "Acme")


def test_queues_keep_null_group_with_zero(spark):
    sl = frame(spark, "study_locations", [
        {"id": 1, "data_source_id": 1, "sd_sid": "s"},
        {"id": 2, "data_source_id": 1, "sd_sid": "s"},
        {"id": 3, "data_source_id": 1, "sd_sid": "s", "country_name": "Atlantis"},
    ])
    rows = sorted((r.country_name or "", r.number_of)
                  for r in reports.unmatched_location_countries(sl).collect())
    assert rows == [("", 0), ("Atlantis", 1)]


def test_lookup_keeps_row_count_and_partitioning(spark, org_vocab):
    ov, _ = org_vocab
    so = frame(spark, "study_organisations", [
        {"id": i, "data_source_id": 1, "sd_sid": "s", "organisation_name": "shared alias"}
        for i in range(200)
    ]).repartition(7)
    out = orgs.code_study_organisations(so, ov, run_timestamp(TS), UNCODED)
    assert out.count() == 200
    assert out.filter(F.col("organisation_id") == 7).count() == 200


def test_queue_configurations_for_other_tables(spark):
    from pyspark.sql import types as T

    # Made-up identifier rows of a table shape the catalogue may hold.
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("id", T.LongType()), ("data_source_id", T.IntegerType()), ("sd_oid", T.StringType()),
        ("source", T.StringType()), ("source_id", T.IntegerType())]])
    rows = spark.createDataFrame([(1, 9, "o", "Org A", None), (2, 9, "o", "Org A", None),
                                  (3, 9, "o", None, None), (4, 9, "o", "Org B", 5)], schema)
    out = {(r.source_table, r.org_name): r.number_of
           for r in reports.unmatched_object_identifiers(rows).collect()}
    assert out == {("object_identifiers", "Org A"): 2}


def test_configurations_for_tables_without_jobs(spark, org_vocab):
    from pyspark.sql import types as T

    ov, _ = org_vocab
    ts = run_timestamp(TS)
    # Made-up rows shaped like identifier, people and instance tables.
    ident = spark.createDataFrame(
        [(1, "s", "acme ltd", 9, "x", None, 34), (2, "s", "acme ltd", None, None, None, 11)],
        "id long, sd_oid string, source string, source_id int, source_ror_id string, "
        "coded_on timestamp, identifier_type_id int")
    out = by_id(orgs.code_organisation_names(ident, orgs.OBJECT_IDENTIFIERS, ov, ts, UNCODED))
    assert (out[1]["source_id"], out[1]["source"]) == (9, "Nine Org")  # fill-only keeps 9
    assert (out[2]["source_id"], out[2]["source"], out[2]["source_ror_id"]) == (7, "Acme", None)
    studies_ident = by_id(orgs.code_organisation_names(
        ident.withColumnRenamed("sd_oid", "sd_sid"), orgs.STUDY_IDENTIFIERS, ov, ts, UNCODED))
    assert studies_ident[1]["source_id"] == 7  # study identifiers replace the id
    instances = spark.createDataFrame([(1, "o", "Acme Ltd", None, None)],
                                      "id long, sd_oid string, system string, system_id int, "
                                      "coded_on timestamp")
    inst = orgs.code_organisation_names(instances, orgs.OBJECT_INSTANCES, ov, ts, UNCODED).first()
    assert (inst.system_id, inst.system, inst.coded_on is not None) == (7, "Acme", True)
    # Publisher identifiers: only type 34 takes the article's publisher.
    jd = frame(spark, "journal_details", [
        {"sd_oid": "s", "data_source_id": 9, "publisher_id": 5, "publisher": "Pub"}])
    pub = by_id(publishers.propagate_publisher_to_identifiers(ident, jd, ts, ALL))
    assert (pub[1]["source_id"], pub[1]["source"]) == (5, "Pub")
    assert pub[2]["source_id"] is None
    # Study countries are stamped when their country is coded.
    geo = frame(spark, "geo_names", [
        {"geoname_id": 3017382, "feature": "country", "std_name": "France", "alt_name": "FR"}])
    countries = spark.createDataFrame([(1, 1, "s", None, "fr", None), (2, 1, "s", None, "xx", None)],
                                      "id long, data_source_id int, sd_sid string, country_id int, "
                                      "country_name string, coded_on timestamp")
    c = by_id(locations.code_study_countries(countries, locations.GeoVocabulary.build(geo), ts))
    assert (c[1]["country_id"], c[1]["country_name"], c[1]["coded_on"] is not None) == (
        3017382, "France", True)
    assert c[2]["coded_on"] is None
    assert [r.country_name for r in reports.unmatched_countries(
        countries.withColumn("data_source_id", F.lit(1))).collect()] in (["fr", "xx"], ["xx", "fr"])


def test_delete_matching(spark):
    from lexicode.functions.lookup import delete_matching

    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, k string")
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert sorted(r.id for r in delete_matching(df, keys, ["k"]).collect()) == [2, 3]


def test_number_rows_is_dense_unique_and_repeatable(spark):
    from lexicode.functions.ids import number_rows

    # Made-up rows with repeats, to be numbered from 1000.
    rows = [(i % 37, f"v{i % 11}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string")
    first = number_rows(df.repartition(3), None, 1000, buckets=16)
    again = number_rows(df.repartition(7, "b"), None, 1000, buckets=16)
    ids = sorted(r.id for r in first.collect())
    assert ids == list(range(1000, 1500))
    assert sorted(first.collect()) == sorted(again.collect())
