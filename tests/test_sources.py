"""Reads fail on tables that do not match their declared schema."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from lexicode.plans import jobs
from lexicode.sources.tables import SchemaMismatch, TableSource


def test_retyped_or_missing_column_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="catalogue-")
    so = spark.read.parquet(f"{data_dir('sf0.001')}/study_organisations.parquet")
    so.withColumn("organisation_id", F.col("organisation_id").cast("string")).write.parquet(
        f"{folder}/study_organisations.parquet")
    so.drop("coded_on").write.parquet(f"{folder}/studies.parquet")
    src = TableSource(spark, folder)
    with pytest.raises(SchemaMismatch, match="organisation_id is string"):
        src.read("study_organisations")
    with pytest.raises(SchemaMismatch, match="missing column"):
        src.read("studies")
    with pytest.raises(SchemaMismatch, match="cannot be read"):
        src.read("study_locations")
    with pytest.raises(SchemaMismatch):
        jobs.scan_source_tables(spark, folder)


def test_extra_columns_are_ignored(spark):
    folder = tempfile.mkdtemp(prefix="catalogue-")
    spark.read.parquet(f"{data_dir('sf0.001')}/org_names.parquet").withColumn(
        "note", F.lit("x")).write.parquet(f"{folder}/org_names.parquet")
    assert TableSource(spark, folder).read("org_names").columns == ["org_id", "name", "qualifier_id"]
