"""Whole coding runs: outputs, event numbering, restarts and request validation."""

import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from lexicode.plans import jobs, runs


@pytest.fixture
def out_root():
    return tempfile.mkdtemp(prefix="lexicode-run-")


def test_many_sources_resumes_after_stop(spark, out_root):
    d = data_dir("sf0.001")
    # The first invocation stops after its first source.
    runs.code_source(spark, d, out_root, 301002, runs.Scopes(), None, "inv", 0)
    events = jobs.code_many_sources(spark, d, [301002, 309001, 301002], out_root=out_root,
                                    invocation="inv").collect()
    assert sorted((e.id, e.data_source_id) for e in events) == [
        (10001, 301002), (10002, 309001), (10003, 301002)]


def test_skipped_domain_has_zero_counter(spark, out_root):
    ev = runs.code_source(spark, data_dir("sf0.001"), out_root, 301003,
                          runs.Scopes(topics=0, conditions=0)).first()
    assert (ev.num_topics_to_match, ev.num_conditions_to_match) == (0, 0)
    assert ev.num_orgs_to_match > 0


def test_run_counters_agree_with_standalone_jobs(spark, out_root):
    from lexicode.operators import reports

    d = data_dir("odd")
    s = 301003
    ev = runs.code_source(spark, d, out_root, s).first()
    mine = F.col("data_source_id") == s
    orgs = (reports.unmatched_study_organisations(jobs.merge_sponsor_funder_roles(spark, d).filter(mine))
            .count()
            + reports.unmatched_data_objects(jobs.code_data_objects(spark, d).filter(mine)).count())
    sites = jobs.code_study_locations(spark, d).filter(mine)
    topics_left = jobs.process_topics(spark, d).filter(mine)
    assert ev.num_orgs_to_match == orgs
    assert ev.num_countries_to_match == reports.unmatched_location_countries(sites).count()
    assert ev.num_cities_to_match == reports.unmatched_cities(sites).count()
    assert ev.num_topics_to_match == reports.unmatched_topics(topics_left).count()


def test_numbering_fails_beyond_its_range(spark):
    from lexicode.functions.ids import number_rows

    rows = spark.range(5).withColumnRenamed("id", "n")
    assert number_rows(rows, None, 7, most=5).agg(F.max("id")).first()[0] == 11
    with pytest.raises(Exception, match="more than 4 new rows"):
        number_rows(rows, None, 7, most=4).collect()
