"""Organisation coding against a brute-force model, on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexicode import schemas
from lexicode.functions.scope import ALL, UNCODED
from lexicode.operators import organisations as orgs
from lexicode.session import run_timestamp

TS = dt.datetime(2027, 1, 1)
OLD = dt.datetime(2020, 1, 1)

# Made-up names drawn from a tiny alphabet so that collisions, case variants,
# spaces and empty strings occur often.
names = st.one_of(st.none(), st.sampled_from(["", "a", "A", "b", " a", "a b", "Ä", "ä", "B"]))
alias_rows = st.lists(st.tuples(st.integers(1, 4), names.filter(lambda x: x is not None),
                                st.sampled_from([None, 1, 2, 10])), max_size=8)
org_rows = st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["Org1", "Org2", None]),
                              st.sampled_from(["r1", None])), max_size=5, unique_by=lambda r: r[0])
fact_rows = st.lists(st.tuples(names, st.sampled_from([None, 1, 3, 9]), st.booleans()),
                     min_size=1, max_size=12)


def model(facts, aliases, organisations, replace_ids, full):
    keys = {}
    for org_id, name, q in aliases:
        if q is not None and q != 10:
            k = name.lower()
            keys[k] = min(keys.get(k, org_id), org_id)
    defaults = {oid: (n, r) for oid, n, r in organisations}
    out = []
    for i, (name, oid, coded) in enumerate(facts):
        coded_on = OLD if coded else None
        eligible = full or coded_on is None
        if eligible and name is not None and (replace_ids or oid is None) and name.lower() in keys:
            oid = keys[name.lower()]
        ror = "old"
        if eligible and oid in defaults:
            name, ror = defaults[oid]
            coded_on = TS
        out.append((i, oid, name, ror, coded_on))
    return sorted(out, key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts=fact_rows, aliases=alias_rows, organisations=org_rows,
       replace_ids=st.booleans(), full=st.booleans())
def test_two_step_coding_matches_model(spark, facts, aliases, organisations, replace_ids, full):
    so = spark.createDataFrame(
        [(i, 1, "s", 54, oid, name, "old", OLD if coded else None)
         for i, (name, oid, coded) in enumerate(facts)], schemas.STUDY_ORGANISATIONS)
    org_names = spark.createDataFrame(aliases, schemas.ORG_NAMES)
    organisations_df = spark.createDataFrame(
        [(oid, n or "x", r, None) for oid, n, r in organisations], schemas.ORGANISATIONS)
    ov = orgs.OrgVocabulary.build(org_names, organisations_df)
    cols = orgs.OrgColumns("organisation_name", "organisation_id", "organisation_ror_id",
                           replace_ids=replace_ids)
    got = orgs.code_organisation_names(so, cols, ov, run_timestamp(TS), ALL if full else UNCODED)
    rows = sorted(((r.id, r.organisation_id, r.organisation_name, r.organisation_ror_id, r.coded_on)
                   for r in got.collect()), key=repr)
    want = model(facts, aliases, [(o, n or "x", r) for o, n, r in organisations], replace_ids, full)
    assert rows == want


# Made-up compound codes and names, with odd spacing and empty parts.
code_parts = st.sampled_from(["A", " B", "C ", "", " D "])
compound = st.one_of(st.none(), st.lists(code_parts, min_size=1, max_size=4).map("//".join))


def split_model(rows):
    out = []
    for rid, code, name in rows:
        if code is None or "//" not in code:
            out.append((rid, 0, code, name))
            continue
        codes = code.split("//")
        names = [] if name is None or name == "" else name.split("//")
        for i in range(max(len(codes), len(names))):
            c = codes[i].strip(" ") if i < len(codes) else None
            n = names[i].strip(" ") if i < len(names) else None
            out.append((rid, i + 1, c, n))
    return sorted(out, key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(compound, compound), min_size=1, max_size=8))
def test_split_matches_model(spark, rows):
    from lexicode.operators.conditions import split_compound_conditions

    data = [(i, code, name) for i, (code, name) in enumerate(rows)]
    df = spark.createDataFrame(
        [(i, 1, "s", None, None, None, code, name, None, None) for i, code, name in data],
        schemas.STUDY_CONDITIONS)
    got = sorted(((r.origin_id, r.position, r.icd_code, r.icd_name)
                  for r in split_compound_conditions(df).collect()), key=repr)
    assert got == split_model(data)


def merge_model(rows, studies, fixpoint):
    """Repeated single passes, exactly as the rules describe them."""
    rows = {r[0]: list(r) for r in rows}
    while True:
        groups = {}
        for rid, sid, role, oid, name in rows.values():
            if role not in (54, 58) or sid not in studies:
                continue
            if oid is not None:
                key = (sid, "id", oid)
            elif name is not None:
                key = (sid, "name", name)
            else:
                continue
            groups.setdefault(key, []).append((rid, role))
        changed = False
        for members in groups.values():
            sponsors = sorted(r for r, role in members if role == 54)
            funders = sorted(r for r, role in members if role == 58)
            if sponsors and funders:
                rows[sponsors[0]][2] = 112
                del rows[funders[0]]
                changed = True
        if not fixpoint or not changed:
            return sorted((r[0], r[2]) for r in rows.values())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["s1", "s2", "s9"]), st.sampled_from([54, 58, 70, None]),
                               st.sampled_from([None, 1, 2]),
                               st.sampled_from([None, "Foo", "foo", ""])), min_size=1, max_size=14),
       fixpoint=st.booleans())
def test_role_merges_match_model(spark, rows, fixpoint):
    from lexicode.operators import roles

    data = [(i, sid, role, oid, name) for i, (sid, role, oid, name) in enumerate(rows)]
    so = spark.createDataFrame([(i, 1, sid, role, oid, name, None, None)
                                for i, sid, role, oid, name in data], schemas.STUDY_ORGANISATIONS)
    studies = spark.createDataFrame([(1, 1, "s1", None, None, None, None),
                                     (2, 1, "s2", None, None, None, None)], schemas.STUDIES)
    op = roles.merge_roles_to_fixpoint if fixpoint else roles.merge_sponsor_funder_roles
    got = sorted((r.id, r.contrib_type_id) for r in op(so, studies).collect())
    assert got == merge_model(data, {"s1", "s2"}, fixpoint)
