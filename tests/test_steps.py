"""Step row counts agree with the coded tables they describe."""

from pyspark.sql import functions as F

from compare import data_dir
from lexicode.plans import jobs


def test_step_counts_match_coded_tables(spark):
    d = data_dir("sf0.001")
    counts = {(r.data_source_id, r.table_name, r.step): r.rows
              for r in jobs.step_row_counts(spark, d).collect()}
    raw = spark.read.parquet(f"{d}/study_organisations.parquet")
    coded = jobs.code_study_organisations(spark, d)
    stamped = coded.join(raw.select("id", F.col("coded_on").alias("was")), "id").filter(
        F.col("was").isNull() & F.col("coded_on").isNotNull())
    for r in stamped.groupBy("data_source_id").count().collect():
        assert counts[(r.data_source_id, "study_organisations", "defaults_applied")] == r["count"]
    merged = jobs.merge_sponsor_funder_roles(spark, d)
    for r in raw.groupBy("data_source_id").count().collect():
        after = merged.filter(F.col("data_source_id") == r.data_source_id).count()
        assert counts[(r.data_source_id, "study_organisations", "sponsor_funder_pairs_merged")] == (
            r["count"] - after)
    topics_left = jobs.process_topics(spark, d).groupBy("data_source_id").count().collect()
    before = {r.data_source_id: r["count"] for r in
              spark.read.parquet(f"{d}/study_topics.parquet").groupBy("data_source_id").count().collect()}
    for r in topics_left:
        assert counts[(r.data_source_id, "study_topics", "moved_to_conditions")] == (
            before[r.data_source_id] - r["count"])
