"""Infilling against a plain version in Python, and exact round trips."""

import hashlib
import random
import re

from lexicode.llm import infilling


def plain_version(key, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    n = len(units)
    drawn = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    a, b, c, d = (int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return n, "plain", None, None, text
    if d % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_a_plain_version_and_come_back(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["ab", "Z", " ", "\n", "é", "😀", "中", "<", "P>", "S", "1"]) for _ in range(rng.randrange(40)))
             for _ in range(400)]
    texts += ["", None, "<P>", "x<S>y", "<<M>", "<", "S>", "a" * 5000, "word " * 300_000, "é", "\r\n\0"]
    rows = [(i, t, "clash", 5) for i, t in enumerate(texts)] + [(3, texts[3], "clash", 5), (None, "no key here", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, found int")
    made = infilling.rearrange(docs)
    assert made.columns == ["doc_id", "text", "form", "found", "n", "prefix_chars", "middle_chars", "infilling_text", "sha256"]
    got = made.withColumn("again", infilling.restored("infilling_text", "form")).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = r.text or ""
        expected = plain_version("" if r.doc_id is None else r.doc_id, text)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.infilling_text) == expected
        assert r.again == text and r.sha256 == hashlib.sha256(r.infilling_text.encode()).hexdigest()
    assert infilling.rearrange(docs.limit(0)).count() == 0


def test_digests_of_given_documents(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for r in infilling.infilling_digests(spark, odd_dir).collect():
        n, form, prefix, middle, out = plain_version(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(out.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
