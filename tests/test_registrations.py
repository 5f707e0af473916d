"""Groups of registrations against union-find in plain Python."""

import random

import pytest

from compare import data_dir
from lexicode import schemas
from lexicode.operators import registrations
from lexicode.plans import jobs


def union_find(sids, links):
    root = {s: s for s in sids}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        if a in root and b in root:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {s: find(s) for s in sids}


def expected(studies, identifiers):
    groups = union_find({r.sd_sid for r in studies},
                        [(r.sd_sid, r.identifier_value) for r in identifiers if r.identifier_type_id == 11])
    members, sources = {}, {}
    for sid, group in groups.items():
        members.setdefault(group, set()).add(sid)
    for r in studies:
        sources.setdefault(groups[r.sd_sid], set()).add(r.data_source_id)
    return {s: (g, len(members[g]), len(sources[g])) for s, g in groups.items()}


def test_chain_star_and_links_to_itself(spark):
    rng = random.Random(4)
    sids = [f"S{i:04d}" for i in range(900)] + ["s0001", "S0001 "]
    links = [(f"S{i + 1:04d}", f"S{i:04d}") for i in range(100, 180)]  # a chain
    links += [("S0899", f"S{i:04d}") for i in range(300, 800)]  # a star
    links += [("S0005", "S0005"), ("S0006", "unknown"), ("S0007", None), ("S0100", "S0180"), ("S0101", "S0100")]
    rng.shuffle(links)
    studies = spark.createDataFrame([(i, 301001 + i % 3, s, None, None, None, None) for i, s in enumerate(sids)], schemas.STUDIES)
    identifiers = spark.createDataFrame(
        [(i, 301001, a, 11, b, None, None, None, None) for i, (a, b) in enumerate(links)]
        + [(9999, 301001, "S0001", 14, "S0002", None, None, None, None)], schemas.STUDY_IDENTIFIERS)
    got = {r.sd_sid: tuple(r)[1:] for r in registrations.link_registrations(studies, identifiers).collect()}
    assert got == expected(studies.collect(), identifiers.collect())
    assert got["S0180"][:2] == ("S0100", 81) and got["S0899"][:2] == ("S0300", 501)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_given_studies_and_their_records(spark, tables):
    folder = data_dir(tables)
    studies, identifiers = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("studies", "study_identifiers"))
    groups = expected(studies, identifiers)
    found = jobs.link_cross_registered_studies(spark, folder).collect()
    assert {r.sd_sid: tuple(r)[1:] for r in found} == groups and len(found) == len(groups)
    sponsors = {}
    for r in jobs.merge_sponsor_funder_roles(spark, folder).collect():
        if r.sd_sid in groups and r.contrib_type_id in (54, 112) and r.organisation_id is not None:
            sponsors.setdefault(groups[r.sd_sid][0], set()).add(r.organisation_id)
    records = {r.group_sid: r for r in jobs.consolidate_registered_studies(spark, folder).collect()}
    assert {s: g for g, r in records.items() for s in r.sd_sids} == {s: g for s, (g, _, _) in groups.items()}
    assert all(r.sponsor_ids == sorted(sponsors.get(g, ())) for g, r in records.items())
    assert any(r.icd_codes for r in records.values()) and any(r.country_ids for r in records.values())
