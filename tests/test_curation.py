"""Approximate summaries against exact brute force; suggestions on held-out names."""

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from lexicode import schemas
from lexicode.operators import curation
from lexicode.plans import jobs

UNMATCHED = """organisation_id IS NULL AND organisation_name IS NOT NULL
               AND contrib_type_id IS NOT NULL AND contrib_type_id <> 70"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_frequent_names_meet_their_bounds(spark, sf):
    d = data_dir(sf)
    est = {(r.data_source_id, r.org_name): r.est_count
           for r in jobs.approx_unmatched_name_frequencies(spark, d).collect()}
    exact = duckdb.sql(f"""
        SELECT data_source_id, organisation_name, count(*) AS c,
               sum(count(*)) OVER (PARTITION BY data_source_id) AS n
        FROM '{d}/study_organisations.parquet' WHERE {UNMATCHED} GROUP BY 1, 2""").fetchall()
    for ds, name, c, n in exact:
        e = est.get((ds, name))
        if c >= 0.001 * n:
            assert e is not None, (ds, name)
        if c < 0.0005 * n:
            assert e is None, (ds, name)
        if e is not None:
            assert abs(e - c) <= 0.0005 * n


def test_small_summaries_undercount_within_bound(spark):
    # Few counters and many tasks force repeated reductions.
    so = spark.read.parquet(f"{data_dir('sf0.01')}/study_organisations.parquet").repartition(16)
    k = 10
    est = {(r.data_source_id, r.org_name): r.est_count
           for r in curation.approx_unmatched_name_frequencies(so, k=k, share=0.0).collect()}
    exact = duckdb.sql(f"""
        SELECT data_source_id, organisation_name, count(*) AS c,
               sum(count(*)) OVER (PARTITION BY data_source_id) AS n
        FROM '{data_dir('sf0.01')}/study_organisations.parquet' WHERE {UNMATCHED} GROUP BY 1, 2
    """).fetchall()
    for ds, name, c, n in exact:
        e = est.get((ds, name), 0)
        assert e <= c and c - e <= n / (k + 1)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, sf):
    d = data_dir(sf)
    got = {(r.data_source_id, r.domain): r.approx_distinct
           for r in jobs.approx_distinct_unmatched_values(spark, d).collect()}
    exact_sql = f"""
      SELECT data_source_id, 'organisation', count(DISTINCT organisation_name)
      FROM '{d}/study_organisations.parquet' WHERE {UNMATCHED} GROUP BY 1
      UNION ALL SELECT data_source_id, 'country', count(DISTINCT country_name)
      FROM '{d}/study_locations.parquet' WHERE country_id IS NULL GROUP BY 1
      UNION ALL SELECT data_source_id, 'city', count(DISTINCT city_name)
      FROM '{d}/study_locations.parquet' WHERE city_id IS NULL GROUP BY 1
      UNION ALL SELECT data_source_id, 'topic', count(DISTINCT original_value)
      FROM '{d}/study_topics.parquet' WHERE mesh_code IS NULL GROUP BY 1
      UNION ALL SELECT data_source_id, 'condition', count(DISTINCT lower(original_value))
      FROM '{d}/study_conditions.parquet' WHERE icd_code IS NULL GROUP BY 1"""
    exact = {(ds, dom): n for ds, dom, n in duckdb.sql(exact_sql).fetchall()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


def test_suggestions_recover_held_out_variants(spark):
    def frame(name, rows):
        schema = schemas.DECLARED[name]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    # Made-up organisations and name variants.
    org_names = frame("org_names", [
        {"org_id": 1, "name": "Hôpital Saint-Éloi", "qualifier_id": 1},
        {"org_id": 2, "name": "Northfield University Hospital", "qualifier_id": 1},
        {"org_id": 3, "name": "Kestrel Pharma", "qualifier_id": 10},
    ])
    organisations = frame("organisations", [
        {"id": 1, "default_name": "Hôpital Saint-Éloi"},
        {"id": 2, "default_name": "Northfield University Hospital"},
        {"id": 3, "default_name": "Kestrel Pharma"},
    ])
    coded = frame("study_organisations", [
        {"id": 1, "data_source_id": 1, "sd_sid": "s", "organisation_id": 3,
         "organisation_name": "Kestrel Pharma"},
    ])
    objects = frame("data_objects", [{"id": 1, "data_source_id": 1, "sd_oid": "o"}])
    queue = spark.createDataFrame(
        [(1, "study_organisations", "HOPITAL SAINT ELOI", 2),
         (1, "study_organisations", "University Hospital, Northfield", 1),
         (1, "study_organisations", "kestrel  pharma.", 1),
         (1, "study_organisations", "Unrelated Name", 1)],
        "data_source_id int, source_table string, org_name string, number_of bigint")
    out = {r.org_name: (r.suggested_org_id, r.method) for r in curation.suggest_org_matches(
        queue, org_names, organisations, coded, objects).collect()}
    assert out["HOPITAL SAINT ELOI"] == (1, "normalised_name")
    assert out["University Hospital, Northfield"] == (2, "word_set")
    assert out["kestrel  pharma."] == (3, "normalised_name")
    assert out["Unrelated Name"] == (None, None)


def test_suggestions_on_held_out_coded_rows(spark):
    """Hide the ids of a fifth of the rows that carry one; suggest them from the rest."""
    d = data_dir("sf0.01")
    so = spark.read.parquet(f"{d}/study_organisations.parquet")
    known = so.filter("organisation_id IS NOT NULL AND organisation_name IS NOT NULL")
    held = known.filter(F.pmod(F.xxhash64("id"), F.lit(5)) == 0)
    train = so.join(held.select("id"), "id", "left_anti")
    queue = held.groupBy("data_source_id", F.lit("study_organisations").alias("source_table"),
                         F.col("organisation_name").alias("org_name")).agg(
        F.count(F.lit(1)).alias("number_of"))
    truth = held.groupBy("organisation_name").agg(F.min("organisation_id").alias("true_id"))
    out = curation.suggest_org_matches(
        queue, spark.read.parquet(f"{d}/org_names.parquet"),
        spark.read.parquet(f"{d}/organisations.parquet"), train,
        spark.read.parquet(f"{d}/data_objects.parquet"),
    ).join(truth, F.col("org_name") == F.col("organisation_name"))
    r = out.agg(F.count(F.lit(1)).alias("n"), F.count("suggested_org_id").alias("made"),
                F.count_if(F.col("suggested_org_id") == F.col("true_id")).alias("right")).first()
    assert r.n > 50
    assert r.right / r.made >= 0.9
    assert r.right / r.n >= 0.85
