"""The choice of test studies against plain Python."""

import random

import pytest

from compare import data_dir
from lexicode.operators import study_choice
from lexicode.plans import jobs

CODED = {"study_organisations": jobs.merge_sponsor_funder_roles, "study_locations": jobs.code_study_locations,
         "study_topics": jobs.process_topics, "study_conditions": jobs.process_conditions}


def greedy(sets):
    shown, chosen = set(), []
    while True:
        gains = sorted((-len(cases - shown), study) for study, cases in sets.items())
        if not gains or gains[0][0] == 0:
            return chosen
        gain, study = gains[0]
        chosen.append((len(chosen) + 1, study, -gain))
        shown |= sets[study]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_choice_equals_plain_python(spark, table_set):
    folder = data_dir(table_set)
    sets = {row.sd_sid: set() for row in spark.read.parquet(f"{folder}/studies.parquet").collect()}
    for name, job in CODED.items():
        after = {}
        for row in job(spark, folder).collect():
            after.setdefault(row.origin_id if name == "study_conditions" else row.id, []).append(row)
        for row in spark.read.parquet(f"{folder}/{name}.parquet").collect():
            coded = after.get(row.id, []) if row.id is not None else []
            codes = [c for c in study_choice.CODES if c in row.asDict()]
            case = (name, row.data_source_id, min(len(coded), 2),
                    *[(row[c] is None, all(x[c] is None for x in coded)) for c in codes])
            if row.sd_sid in sets and row.sd_sid is not None:
                sets[row.sd_sid].add(case)
    sets.pop(None, None)
    got = [tuple(row) for row in jobs.choose_test_studies(spark, folder).orderBy("step").collect()]
    assert got == greedy(sets) and got


def test_few_candidates_at_once_choose_the_same(spark):
    rng = random.Random(2)
    sets = {f"S{i}": set(rng.sample([f"c{n}" for n in range(25)], rng.randrange(8))) for i in range(60)}
    table = spark.createDataFrame([(s, sorted(c)) for s, c in sets.items()], "sd_sid string, cases array<string>")
    assert study_choice.choose_studies(table, 4) == study_choice.choose_studies(table) == greedy(sets)
    assert study_choice.choose_studies(table.limit(0)) == []
