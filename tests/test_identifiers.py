"""Coding of object identifiers, checked row by row against the tables in plain Python."""

from collections import Counter

from lexicode.plans import jobs


def test_object_identifiers_and_queue(spark, small_dir):
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet").collect()
    aliases: dict[str, int] = {}
    for row in read("org_names"):
        if row.name is not None and row.qualifier_id not in (None, 10):
            key = row.name.lower()
            aliases[key] = min(aliases.get(key, row.org_id), row.org_id)
    names = {row.id: row for row in read("organisations")}
    last = lambda x: (x[0] is None, x[0] or 0, x[1] is None, x[1] or "")
    published: dict[str, tuple] = {}
    for row in jobs.code_journal_publishers(spark, small_dir).collect():
        own = (row.publisher_id, row.publisher)
        published[row.sd_oid] = min(published.get(row.sd_oid, own), own, key=last)
    expected = {}
    for row in read("object_identifiers"):
        source, source_id, ror, coded = row.source, row.source_id, row.source_ror_id, row.coded_on is not None
        if not coded and row.identifier_type_id == 34 and row.sd_oid in published:
            (source_id, source), coded = published[row.sd_oid], True
        if not coded and source_id is None and source is not None:
            source_id = aliases.get(source.lower())
        if not coded and source_id in names:
            source, ror, coded = names[source_id].default_name, names[source_id].ror_id, True
        expected[row.id] = (source, source_id, ror, coded)
    got = jobs.code_object_identifiers(spark, small_dir).collect()
    assert {r.id: (r.source, r.source_id, r.source_ror_id, r.coded_on is not None) for r in got} == expected
    assert len(got) == len(expected)
    queue = jobs.unmatched_organisation_mentions(spark, small_dir).where("source_table = 'object_identifiers'")
    left = Counter(source for source, source_id, _, _ in expected.values() if source_id is None and source is not None)
    found = Counter()
    for row in queue.collect():
        found[row.org_name] += row.number_of
    assert found == left
