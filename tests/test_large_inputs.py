"""Results that must not depend on the size of the input or on how a table is stored."""

import shutil

from pyspark.sql import functions as F

from lexicode.functions.lookup import lookup_update
from lexicode.operators import roles
from lexicode.plans import jobs


def test_ranks_of_a_dominant_group(spark):
    rows = spark.range(0, 300_000, 1, 8).select(
        (F.col("id") * 7).alias("id"), F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("g"))
    ranked = roles.rank_within(rows, ["g"], "id")
    wrong = ranked.where(F.col("__rank") != F.when(
        F.col("g") == "b", F.col("id") / 70 + 1).otherwise(F.col("id") / 7 - F.floor(F.col("id") / 70)))
    assert ranked.count() == 300_000 and wrong.count() == 0


def test_streams_read_a_table_stored_as_a_folder(spark, small_dir, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("org_names.parquet", "organisations.parquet"):
        shutil.copyfile(f"{small_dir}/{name}", tables / name)
    rows = spark.read.parquet(f"{small_dir}/study_organisations.parquet")
    rows.repartition(3).write.parquet(f"{tables}/study_organisations.parquet")
    coded = jobs.stream_code_study_organisations(spark, str(tables))
    assert coded.count() == rows.count()
    assert jobs.stream_unmatched_org_counts(spark, str(tables)).count() > 0


def test_streams_read_a_table_stored_as_one_file(spark, small_dir):
    coded = jobs.stream_code_study_organisations(spark, small_dir)
    assert coded.count() == spark.read.parquet(f"{small_dir}/study_organisations.parquet").count()
    assert jobs.stream_unmatched_org_counts(spark, small_dir).count() > 0


def test_rows_without_a_key_are_spread(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        facts = spark.range(4000).selectExpr("id", "cast(null as string) name", "id % 7 other", "0 code")
        names = spark.createDataFrame([("x", 1)], "alias string, value int")
        out = lookup_update(facts, names, {"alias": F.col("name")}, {"code": "value"})
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) > 1 and max(sizes) < 2000


def test_each_call_codes_its_sources(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    first = jobs.code_many_sources(spark, small_dir, [301001], out_root=out)
    second = jobs.code_many_sources(spark, small_dir, [301002], out_root=out)
    assert (first.count(), second.count()) == (1, 1)
    assert first.first() != second.first()
