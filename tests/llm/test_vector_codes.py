"""Vector codes against a brute-force version."""

import hashlib
import random

import numpy as np
import pytest

from lexicode.llm import vector_codes


def brute_force(vectors, parts, entries, rounds):
    """Codes, errors and books of whole-number vectors in order of their ids."""
    rows = np.array(vectors).reshape(len(vectors), parts, -1)
    books = rows[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        gaps = ((rows[:, :, None] - books[None]) ** 2).sum(3)
        best = gaps.argmin(2)
        if last:
            return best, gaps.min(2).sum(1), books
        for part in range(parts):
            for entry in range(books.shape[1]):
                own = rows[best[:, part] == entry, part]
                if len(own):
                    books[part, entry] = np.floor_divide(own.sum(0), len(own))


@pytest.mark.parametrize("spread, n, entries", [(300, 900, 256), (2, 500, 100), (100000, 60, 70)])
def test_codes_equal_brute_force(spark, spread, n, entries):
    rng = random.Random(spread)
    vectors = [[round(rng.gauss(i % 5, 1) * spread) for _ in range(12)] for i in range(n)]
    rows = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], "vec_id long, vector array<long>, found string")
    books = vector_codes.fit(rows.repartition(5), entries=entries)
    best, errors, expected = brute_force(vectors, 4, entries, 4)
    assert (books.entries == expected).all()
    got = vector_codes.encode(rows, books).orderBy("vec_id").collect()
    assert [r.code for r in got] == [bytes(x.tolist()).hex() for x in best]
    assert [r.error for r in got] == errors.tolist() and got[0].found == "clash"


def test_odd_vectors(spark):
    rows = spark.createDataFrame(
        [(1, [1, 2, 3, 4, 5]), (1, [1, 2, 3, 4, 5]), (2, [7]), (3, []), (4, None), (None, [9, 9, 9, 9, 9, 9])],
        "vec_id long, vector array<long>")
    got = vector_codes.encode(rows, vector_codes.fit(rows, entries=5)).collect()
    assert sorted((r.vec_id or 0, r.error) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 0), (3, 0)]
    assert {r.code for r in got if r.vec_id == 1} == {"00000000"}
    for none in (rows.limit(0), rows.where("vec_id = 4")):
        assert vector_codes.encode(none, vector_codes.fit(none)).count() == 0


def test_errors_of_labels(spark, odd_dir):
    got = vector_codes.embedding_codes(spark, odd_dir).collect()
    given = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    kept = sorted((r.vec_id, [int(np.floor(1024 * float(x))) for x in r.embedding], r.label) for r in given
                  if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding))
    best, errors, books = brute_force([v for _, v, _ in kept], 4, 256, 4)
    totals = {}
    for (_, _, label), error in zip(kept, errors.tolist()):
        totals[label] = totals.get(label, 0) + error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert sorted(map(tuple, got)) == [
        (i, bytes(x.tolist()).hex(), e, totals[label], digest)
        for (i, _, label), x, e in zip(kept, best, errors.tolist())]
