"""Coded tables read over JDBC (an in-process database), vocabularies from parquet."""

import uuid

from compare import assert_same, data_dir
from lexicode.plans import jobs
from lexicode.sources.tables import CombinedSource, JdbcTableSource, TableSource


def test_jdbc_tables_code_like_parquet(spark):
    d = data_dir("sf0.001")
    url = f"jdbc:derby:memory:lexicode{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    for name in ("study_organisations", "studies", "journal_details"):
        spark.read.parquet(f"{d}/{name}.parquet").write.jdbc(url, name, properties=props)
    jdbc = JdbcTableSource(spark, url, props, partitions=4)
    so = jdbc.read("study_organisations")
    assert so.rdd.getNumPartitions() == 4
    src = CombinedSource(jdbc, TableSource(spark, d))
    assert_same(jobs.code_study_organisations(spark, src),
                jobs.code_study_organisations(spark, d).toPandas())
    assert_same(jobs.merge_sponsor_funder_roles(spark, src),
                jobs.merge_sponsor_funder_roles(spark, d).toPandas())
    assert_same(jobs.unmatched_publishers(spark, src), jobs.unmatched_publishers(spark, d).toPandas())
