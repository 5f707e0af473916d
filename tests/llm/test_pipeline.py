"""The stages from documents to tokens, on rows made up here."""

import random

import pytest

import corpus_pipeline

# The last four columns clash with names that the stages use themselves.
DOCS = ("doc_id long, text string, lang string, source string, n_chars long, "
        "lang_pred string, score string, token_ids string, decoded_text string")
SYLLABLES = {"en": "the ing and ter ment ough wh ess", "fi": "kää nen sti yö mää ssa lla tta"}
STOCK = "Subscribe to our letter and never miss a story"


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = []
    for i in range(60):
        lang = "en" if i % 2 else "fi"
        made.append([i, f"{STOCK}\n" + "\n".join(sentence(rng, lang, 30) for _ in range(3)), lang, "site"])
    made[8][2] = None                                   # its language is filled in
    made.append([100, made[5][1] + " once more", "en", "other"])      # a near copy of 5
    made.append(list(made[6]))                          # a repeated row
    made.append([101, None, None, None])
    made.append([102, "", "en", "site"])
    made.append([103, "12 + 34 = 46", None, "site"])
    made.append([104, sentence(rng, "en", 20_000), "en", "other"])    # a very long text
    made.append([None, sentence(rng, "fi", 40), None, None])
    return [(*row, len(row[1] or ""), "given", "given", "given", "given") for row in made]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    leaked = rows[7][1].split("\n")[2]
    spark.createDataFrame([("b1", leaked), ("b2", None), ("b3", "")], "item_id string, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def test_all_stages_in_turn(spark, rows, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [c for c in DOCS.replace(",", "").split()[::2] if c != "token_ids"] + [
        "token_ids", "n_tokens", "decodes"]
    found = out.collect()
    by_id = {row.doc_id: row for row in found}
    assert len(found) == len(by_id)
    # 7 holds a benchmark item, 100 is a near copy, 101 to 103 have no letters.
    assert set(by_id) == {*range(60), 104, None} - {7}
    assert by_id[8].lang == "fi" and by_id[None].lang == "fi"
    assert all(row.decodes and row.n_tokens == len(row.token_ids) > 0 for row in found)
    assert {(row.lang_pred, row.score, row.decoded_text) for row in found} == {("given",) * 3}
    given = {row[0]: row[1] for row in rows}
    for doc_id in set(by_id) - {104, None}:
        assert by_id[doc_id].text.strip() == given[doc_id].removeprefix(STOCK).strip()
        assert by_id[doc_id].n_chars == len(by_id[doc_id].text)
    assert by_id[104].text == given[104]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_a_stage_on_no_rows_and_on_null_rows(spark, folder, name, stage):
    empty = spark.createDataFrame([], DOCS)
    nulls = spark.createDataFrame([(None,) * 9, (None,) * 9, (1,) + (None,) * 8], DOCS)
    assert stage(spark, empty, folder).count() == 0
    assert stage(spark, nulls, folder).count() == (0 if name == "language" else 3)
