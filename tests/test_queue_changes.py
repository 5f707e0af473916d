"""Changes of the review queues, and rows set aside before coding."""

import pytest

from compare import assert_same, data_dir, duck, run_sql
from lexicode.operators import quarantine, queue_changes
from lexicode.plans import jobs, runs
from lexicode.sources.tables import CombinedSource, TableSource

QUEUE = "data_source_id int, queue string, value string, number_of bigint"


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_queue_changes_match_reference_sql(spark, table_set):
    folder = data_dir(table_set)
    assert assert_same(jobs.update_review_queues(spark, folder), run_sql(duck(folder), queue_changes.QUEUE_CHANGES_SQL))


def test_changes_turn_the_old_queue_into_the_new_one(spark):
    before = [(1, "cities", "Pariss", 3), (1, "cities", None, 0), (1, "topics", "Pariss", 1), (None, "cities", "Rom", 2),
              (2, "cities", "Pariss", 1)]
    after = [(1, "cities", "Pariss", 2), (1, "topics", "Pariss", 1), (None, "cities", "Rom", 2), (2, "topics", None, 0)]
    old, new = spark.createDataFrame(before, QUEUE), spark.createDataFrame(after, QUEUE)
    changes = queue_changes.queue_changes(old, new)
    assert {tuple(r) for r in changes.collect()} == {
        (1, "cities", "Pariss", 3, 2), (1, "cities", None, 0, None), (2, "cities", "Pariss", 1, None),
        (2, "topics", None, None, 0)}
    assert {tuple(r) for r in queue_changes.apply_changes(old, changes).collect()} == set(after)
    empty = old.limit(0)
    assert queue_changes.apply_changes(old, queue_changes.queue_changes(old, empty)).count() == 0
    assert queue_changes.queue_changes(new, new).count() == 0


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_quarantine_matches_reference_sql_and_loses_no_row(spark, table_set, tmp_path):
    folder = data_dir(table_set)
    found = jobs.quarantine_unlinked_rows(spark, folder, str(tmp_path))
    assert_same(found, run_sql(duck(folder), quarantine.QUARANTINE_SQL))
    for name in quarantine.PARENT_KEY:
        kept = spark.read.parquet(f"{tmp_path}/tables/{name}.parquet")
        aside = spark.read.parquet(f"{tmp_path}/quarantine/{name}.parquet").drop("problems")
        given = TableSource(spark, folder).read(name)
        assert kept.unionByName(aside).exceptAll(given).count() == 0
        assert kept.count() + aside.count() == given.count()


def test_problems_of_made_up_rows(spark):
    studies = spark.createDataFrame([("A",), ("A",), (None,)], "sd_sid string")
    objects = spark.createDataFrame([("O",)], "sd_oid string")
    profiles = spark.createDataFrame([(1, True, None), (2, False, True)],
                                     "id int, has_study_people boolean, has_object_people boolean")
    rows = spark.createDataFrame([
        (1, "study_people", "A"), (1, "study_people", "O"), (1, "object_people", "O"), (2, "study_people", None),
        (2, "object_people", "A"), (3, "object_people", "O"), (None, "other", "O"), (1, "other", "O")],
        "data_source_id int, source_table string, sd_id string")
    marked = quarantine.with_problems("organisation_mentions", rows, studies, objects, profiles)
    assert {tuple(r[:3]): r.problems for r in marked.collect()} == {
        (1, "study_people", "A"): [], (1, "study_people", "O"): ["no_parent"],
        (1, "object_people", "O"): ["not_in_profile"], (2, "study_people", None): ["no_parent", "not_in_profile"],
        (2, "object_people", "A"): ["no_parent"], (3, "object_people", "O"): ["not_in_profile"],
        (None, "other", "O"): ["not_in_profile"], (1, "other", "O"): []}


def test_rows_are_checked_where_they_are_read(spark, tmp_path, capsys):
    def table(name, *columns):
        spark.range(20000).selectExpr(*columns).write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    studies = table("studies", "concat('study', id) sd_sid")
    rows = table("rows", "1 data_source_id", "concat('study', id + 5) sd_sid")
    profiles = table("profiles", "int(id % 2) id", "true has_study_topics").limit(2)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, 20000)  # the studies are larger, the missing ones are not
    try:
        marked = quarantine.with_problems("study_topics", rows, studies, studies.toDF("sd_oid"), profiles)
        marked.explain()
        assert marked.where("size(problems) > 0").count() == 5
    finally:
        spark.conf.set(threshold, before)
    assert "Exchange hashpartitioning(__key0" not in capsys.readouterr().out


def test_a_run_codes_the_tables_that_passed(spark, small_dir, tmp_path):
    jobs.quarantine_unlinked_rows(spark, small_dir, f"{tmp_path}/checked")
    passed = CombinedSource(TableSource(spark, f"{tmp_path}/checked/tables"), TableSource(spark, small_dir))
    assert runs.code_source(spark, passed, f"{tmp_path}/runs", 309001, runs.Scopes()).count() == 1
