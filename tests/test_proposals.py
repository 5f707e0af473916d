"""Curators' worklist, city suggestions and terms in texts, against plain Python."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from compare import data_dir, duck
from lexicode.operators import proposals
from lexicode.plans import jobs


def test_worklist_of_alike_names(spark):
    # Made-up names: one far more frequent than the rest, a tie, and some without letters.
    rows = [(1, "a", "Café  du-Nord", 5000), (2, "b", "CAFE DU NORD", 5000), (2, "a", "café du nord.", 3),
            (1, "a", "...", 9), (1, "a", "", 2), (1, "a", None, 0), (1, "a", "known", 7), (3, "a", "Ⅷ x²", 1)]
    queue = spark.createDataFrame(rows, "data_source_id int, source_table string, org_name string, number_of long")
    names = spark.createDataFrame([(1, "KNOWN", 1), (1, "...", 10)], "org_id int, name string, qualifier_id int")
    got = {r.name_key: tuple(r)[1:] for r in proposals.curation_worklist(queue, names).collect()}
    assert got == {"cafe du nord": (10003, 3, "CAFE DU NORD", 2), "x": (1, 1, "Ⅷ x²", 1)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_worklist_counts_every_mention(spark, tables):
    con = duck(data_dir(tables))
    names = con.execute("""
        WITH m AS (
          SELECT data_source_id d, organisation_name n FROM study_organisations WHERE organisation_id IS NULL AND contrib_type_id <> 70
          UNION ALL SELECT data_source_id, managing_org FROM data_objects WHERE managing_org_id IS NULL
          UNION ALL SELECT data_source_id, publisher FROM journal_details WHERE publisher_id IS NULL
          UNION ALL SELECT data_source_id, source FROM study_identifiers WHERE source_id IS NULL
          UNION ALL SELECT data_source_id, source FROM object_identifiers WHERE source_id IS NULL
          UNION ALL SELECT data_source_id, organisation_name FROM organisation_mentions WHERE organisation_id IS NULL)
        SELECT d, n FROM m WHERE n IS NOT NULL
          AND lower(n) NOT IN (SELECT lower(name) FROM org_names WHERE qualifier_id <> 10 AND name IS NOT NULL)""").fetchall()
    groups = defaultdict(list)
    for source, name in names:
        plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] != "M")
        key = re.sub(r"[\W_]+", " ", plain).strip()
        if key:
            groups[key].append((source, name))
    expected = {}
    for key, own in groups.items():
        spellings = Counter(name for _, name in own)
        top = min(spellings, key=lambda x: (-spellings[x], x.encode()))
        expected[key] = (len(own), len(spellings), top, len({source for source, _ in own}))
    got = jobs.organisation_curation_worklist(spark, data_dir(tables)).collect()
    assert {r.name_key: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def near(a, b):
    """Whether one character at most is to be inserted, deleted or replaced."""
    if a == b:
        return 0
    shared = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return 1 if b[shared + 1:] == a[shared + 1:] or b[shared:] == a[shared + 1:] or b[shared + 1:] == a[shared:] else None


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_all_cities_within_one_character(spark, tables):
    folder = data_dir(tables)
    left = Counter((r.country_id, r.city_name.lower()) for r in jobs.code_study_locations(spark, folder).where(
        "city_id IS NULL AND city_name IS NOT NULL AND country_id IS NOT NULL").collect())
    cities = spark.read.parquet(f"{folder}/geo_names.parquet").where("feature = 'city'").collect()
    names, by_country = defaultdict(set), defaultdict(set)
    for r in cities:
        names[r.geoname_id].add(r.std_name)
        if r.alt_name is not None:
            by_country[r.country_id].add((r.geoname_id, r.alt_name.lower()))
    expected = {}
    for (country, key), rows in left.items():
        for city, name in by_country[country]:
            distance = near(key, name)
            if distance is not None:
                old = expected.get((country, key, city), (0, 9))[1]
                expected[country, key, city] = (min(names[city]), min(old, distance), rows)
    got = jobs.suggest_city_corrections(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected and len(got) == len(expected)
    assert expected


def test_terms_inside_texts(spark):
    texts = ["acute asthma, severe", "asthma", "asthmatic", "(asthma)", "xacute asthma", "asthma2", "a b c", "asthmá", "", None]
    rows = spark.createDataFrame([(t,) for t in texts + texts[:1]], "text_value string")
    entries = spark.createDataFrame(
        [("Asthma", "J2", "B"), ("ASTHMA", "J1", "C"), ("acute asthma", "J3", "A"), ("a b", "X", "x"), ("b c", "Y", "y"), ("", "Z", "z")],
        "entry string, code string, term string")
    got = {(r.text_value, r.term): (r.code, r.code_term, r.number_of) for r in proposals.find_terms(rows, entries).collect()}
    assert got == {("acute asthma, severe", "acute asthma"): ("J3", "A", 2), ("asthma", "asthma"): ("J1", "C", 1),
                   ("(asthma)", "asthma"): ("J1", "C", 1), ("xacute asthma", "asthma"): ("J1", "C", 1),
                   ("a b c", "a b"): ("X", "x", 1), ("a b c", "b c"): ("Y", "y", 1)}
    assert proposals.find_terms(rows, entries.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_terms_equal_a_search_for_each(spark, tables):
    folder = data_dir(tables)
    entries = {r.entry.lower() for r in spark.read.parquet(f"{folder}/code_lookups.parquet").where("vocabulary = 'mesh'").collect()}
    texts = {r.original_value.lower() for r in jobs.process_topics(spark, folder).where(
        "mesh_code IS NULL AND original_value IS NOT NULL").collect()}
    expected = set()
    for text in texts:
        spans = [(m.start(), m.start() + len(e), e) for e in entries if e and e in text
                 for m in re.finditer(f"(?={re.escape(e)})", text)]
        whole = [s for s in spans if not re.match(r"[^\W_]", text[s[0] - 1:s[0]] if s[0] else "") and not re.match(r"[^\W_]", text[s[1]:s[1] + 1])]
        expected |= {(text, e) for a, b, e in whole if not any(x <= a and b <= y and (x, y) != (a, b) for x, y, _ in whole)}
    got = jobs.find_terms_in_unmatched_text(spark, folder)
    assert {(r.text_value, r.term) for r in got.where("domain = 'topic'").collect()} == expected


def test_only_changed_names_are_recoded(spark, small_dir, tmp_path):
    names = spark.read.parquet(f"{small_dir}/org_names.parquet")
    recoded = jobs.recode_after_vocabulary_update(spark, small_dir, names.where("org_id % 7 <> 0"), out_root=str(tmp_path / "out"))
    given = {r.id: r for r in spark.read.parquet(f"{small_dir}/study_organisations.parquet").collect()}
    full = {r.id: r for r in jobs.recode_study_organisations_all(spark, small_dir).collect()}
    changed = {r.id for r in recoded.where("source_table = 'study_organisations'").collect()}
    now = {r.id: r for r in spark.read.parquet(str(tmp_path / "out/tables/study_organisations")).collect()}
    assert 0 < len(changed) < len(given) and now == given | {i: full[i] for i in changed}
