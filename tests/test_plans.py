"""Plan shape: no Python UDFs or Cartesian products, vocabulary joins map-side,
filters pushed to the scan, and results independent of partitioning."""

import pytest

from compare import assert_same, data_dir
from lexicode.plans import jobs

CODING_JOBS = [
    "code_study_organisations", "code_study_locations", "process_topics", "process_conditions",
    "code_object_managing_orgs", "merge_sponsor_funder_roles", "org_review_queue",
    "coverage_locations", "unmatched_cities", "merge_roles_to_fixpoint",
    "approx_unmatched_name_frequencies", "suggest_org_matches", "alias_usage",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CODING_JOBS)
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    allowed_python = name == "suggest_org_matches"  # Arrow-batched name normalisation
    bad_ops = ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
               "Exchange SinglePartition"]
    if not allowed_python:
        bad_ops.append("ArrowEvalPython")
    for bad in bad_ops:
        assert bad not in plan, f"{name} plan holds {bad}"


def test_site_lookups_are_broadcast_and_keep_the_fact_unshuffled(spark):
    df = jobs.code_study_locations(spark, data_dir("sf0.01"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("BroadcastHashJoin") == 7  # the seven site lookups
    assert "SortMergeJoin" not in plan


def test_source_filter_reaches_the_scan(spark):
    from lexicode.sources.tables import TableSource

    df = TableSource(spark, data_dir("sf0.001")).read("study_locations", 301001).select("id")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(data_source_id), EqualTo(data_source_id,301001)]" in plan
    assert "ReadSchema: struct<id:bigint,data_source_id:int>" in plan


def test_result_does_not_depend_on_partitioning(spark):
    from lexicode.operators.organisations import OrgVocabulary, code_study_organisations
    from lexicode.session import run_timestamp
    from lexicode.sources.tables import TableSource

    src = TableSource(spark, data_dir("sf0.01"))
    ov = OrgVocabulary.build(src.read("org_names"), src.read("organisations"))
    so = src.read("study_organisations")
    a = code_study_organisations(so, ov, run_timestamp())
    b = code_study_organisations(so.repartition(13, "organisation_name"), ov, run_timestamp())
    assert_same(a, b.toPandas())


def test_lookups_without_broadcast_give_the_same_rows(spark):
    d = data_dir("sf0.001")
    expected = jobs.code_study_locations(spark, d).toPandas()
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = jobs.code_study_locations(spark, d)
        df.write.format("noop").mode("overwrite").save()
        plan = plan_text(df)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert_same(df, expected)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
