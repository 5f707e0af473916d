"""Streaming coding: every arriving row coded once, restarts lose and repeat nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from lexicode.functions.scope import UNCODED
from lexicode.operators import reports, roles
from lexicode.operators.organisations import OrgVocabulary, code_study_organisations
from lexicode.plans import jobs
from lexicode.sources.tables import TableSource
from lexicode.streaming import organisations as streaming


def _land(spark, rows, folder, parts):
    """Write ``rows`` as ``parts`` new parquet files into the landing folder."""
    tmp = tempfile.mkdtemp(prefix="land-")
    rows.repartition(parts).write.parquet(tmp, mode="overwrite")
    for name in sorted(os.listdir(tmp)):
        if name.endswith(".parquet"):
            os.rename(os.path.join(tmp, name), os.path.join(folder, f"{len(os.listdir(folder))}-{name}"))


def test_stream_codes_each_row_once_across_restarts(spark):
    d = data_dir("sf0.001")
    so = spark.read.parquet(f"{d}/study_organisations.parquet")
    first, second = so.filter("id % 2 = 0"), so.filter("id % 2 = 1")
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-out-")
    queue_out = tempfile.mkdtemp(prefix="stream-queue-")
    _land(spark, first, landing, 3)
    streaming.stream_code_study_organisations(spark, d, out, landing, "*.parquet", 1)
    streaming.stream_unmatched_org_counts(spark, d, queue_out, landing, "*.parquet", 2)
    # Both streams stop; more rows arrive; they are started again from their checkpoints.
    _land(spark, second, landing, 2)
    coded = streaming.stream_code_study_organisations(spark, d, out, landing, "*.parquet", 1)
    assert coded.count() == so.count()
    assert coded.select("id").distinct().count() == so.count()
    batch = jobs.code_study_organisations(spark, d)
    cols = [c for c in batch.columns if c != "coded_on"]
    a = coded.select(*cols, F.col("coded_on").isNotNull().alias("stamped"))
    b = batch.select(*cols, F.col("coded_on").isNotNull().alias("stamped"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    q = streaming.stream_unmatched_org_counts(spark, d, queue_out, landing, "*.parquet", 2)
    expected = reports.unmatched_study_organisations(batch)
    assert q.exceptAll(expected).count() == 0 and expected.exceptAll(q).count() == 0


def test_stream_merges_roles_in_any_order_of_arrival(spark):
    d = data_dir("sf0.001")
    so = spark.read.parquet(f"{d}/study_organisations.parquet")
    # Made-up second roles, so that many studies name one organisation as both, some more than once.
    more = so.filter("contrib_type_id in (54, 58)")
    top = so.agg(F.max("id")).first()[0]
    so = so.unionByName(more.withColumn("id", F.col("id") + top).withColumn(
        "contrib_type_id", (112 - F.col("contrib_type_id")).cast("int")))
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-roles-")
    _land(spark, so.filter(f"id > {top} or id % 3 = 0"), landing, 2)
    streaming.stream_merge_sponsor_funder_roles(spark, d, out, landing, "*.parquet", 1)
    # Rows with smaller ids arrive after a restart and take the place of earlier ones.
    _land(spark, so.filter(f"id <= {top} and id % 3 <> 0"), landing, 1)
    merged = streaming.stream_merge_sponsor_funder_roles(spark, d, out, landing, "*.parquet", 1)
    src = TableSource(spark, d)
    ov = OrgVocabulary.build(src.read("org_names"), src.read("organisations"))
    batch = roles.merge_sponsor_funder_roles(
        code_study_organisations(so, ov, F.current_timestamp(), UNCODED), src.read("studies"))
    a, b = merged.drop("coded_on"), batch.drop("coded_on")
    assert a.filter("contrib_type_id = 112").count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("run, checkpoint", [
    (streaming.stream_code_study_organisations, "coded"),
    (streaming.stream_unmatched_org_counts, "queue"),
    (streaming.stream_merge_sponsor_funder_roles, "roles"),
])
def test_small_files_share_a_micro_batch(spark, tmp_path, run, checkpoint):
    d, landing = data_dir("sf0.001"), tempfile.mkdtemp(prefix="landing-")
    _land(spark, spark.read.parquet(f"{d}/study_organisations.parquet"), landing, 5)
    run(spark, d, str(tmp_path), landing, "*.parquet")
    done = os.listdir(f"{tmp_path}/checkpoints/{checkpoint}/commits")
    assert [name for name in done if name.isdigit()] == ["0"]
