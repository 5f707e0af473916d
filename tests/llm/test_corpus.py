"""Each corpus operator against a brute-force version on small rows, most of them made up here."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexicode.llm import (
    ball_tree,
    bpe,
    decontaminate,
    language,
    near_copies,
    page_text,
    piece_counts,
    site_lines,
    url_filter,
)
from lexicode.functions.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, found string, component long"


def made_up_words(rng, n):
    return [rng.choice("ka lo mi nu re").strip() + rng.choice(["na", "to", "vi", "sel", "dor"]) + str(rng.randrange(40))
            for _ in range(n)]


def documents(spark, texts):
    """Rows with clashing extra columns; the last rows repeat, and have nulls."""
    rows = [(i, t, "en" if i % 2 else "de", "a", len(t or ""), "x", 7) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, "ka lo mi", None, None, None, None, None), (900, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(5)
    texts = ["", " \n ", "One two", "one  TWO", "!!!"]
    for _ in range(12):
        base = made_up_words(rng, rng.choice([6, 30, 90]))
        for _ in range(4):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
    return texts


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_near_copies_equal_brute_force(spark, copies):
    docs = documents(spark, copies)
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for row in rows:
        words = re.findall("[^\x20\x09-\x0d]+", lower(row.text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    least = {}
    for i, row in enumerate(rows):
        if row.doc_id is not None:
            least[find(i)] = min(least.get(find(i), row.doc_id), row.doc_id)
    expected = sorted(((r.doc_id, len(s), least.get(find(i))) for i, (r, s) in enumerate(zip(rows, sets))), key=str)
    found = near_copies.link_near_copies(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == expected
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({find(i) for i, s in enumerate(sets) if s}) + sum(not s for s in sets)


def test_edited_copies_that_differ_too_much_are_not_compared(spark):
    rng = random.Random(12)
    base = made_up_words(rng, 150)
    texts = []
    for i in range(40):
        own = list(base)
        for k in rng.sample(range(10, 140), 1 + i % 3):
            own[k] = f"changed{i}"
        texts.append(" ".join(own))
    shingles, text = near_copies.shingle_sets(pa.array(texts))
    own = [shingles[text == i].view("int64") for i in range(len(texts))]
    sets = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(own)], "node bigint, shingles array<bigint>")
    limits = near_copies._limits(sets, near_copies.estimate_frequencies(sets)).withColumn("component", F.col("node"))
    x, y = (limits.select(F.struct("*").alias(name)) for name in "xy")
    compared = {(r.a, r.b) for r in x.join(y, near_copies._may_be_similar(F.col("x"), F.col("y")))
                .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).collect()}
    similar = {(a, b) for a, b in itertools.combinations(range(len(own)), 2)
               if 100 * len(set(own[a]) & set(own[b])) >= 80 * len(set(own[a]) | set(own[b]))}
    assert similar <= compared
    assert len(compared - similar) <= len(similar) / 10


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = dict(map(tuple, components(edges).collect()))
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_contamination_equals_brute_force(spark, copies):
    rng = random.Random(6)
    items = [" ".join(made_up_words(rng, n)) for n in (25, 12, 10, 7, 3)] + ["", None, "..."]
    texts = copies[:10] + [
        "Before, " + items[0].upper() + " after", " ".join(items[0].split()[5:16]), items[1] + " " + items[1],
        "x " + items[3] + " y", items[4], " ".join(items[2].split()[:9]), items[0][:60] + " " + items[4] * 2,
    ]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(0, items[0])], "item_id long, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    expected = []
    for row in docs.collect():
        words, hit, found = word.findall(lower(row.text or "")), set(), set()
        for i, item in enumerate(items):
            own = word.findall(lower(item or ""))
            n = min(10, len(own))
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if own else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(str(i))
        expected.append((row.doc_id, len(words), len(hit), sorted(found), bool(hit)))
    got = decontaminate.mark_contaminated(docs, benchmark).drop("text_hash").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert decontaminate.drop_contaminated(docs, benchmark).count() == sum(not x[-1] for x in expected)


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(7)
    texts = ["".join(rng.choice("aab  \n\t'sédž中😀.,!1") for _ in range(rng.randrange(50))) for _ in range(300)]
    texts += ["ab" * 31, "ab" * 32 + "a", "é" * 64, "中" * 65, "=-" * 90]  # about as long as encoded together
    texts += ["", "a" * 3000, " " * 500, "x<|endoftext|>  <|endoftext|> y ", "it's  two   three\n four"]
    docs = documents(spark, texts)
    vocabulary = bpe.default_vocabulary()
    coded = bpe.encode_and_decode(docs, vocabulary)
    for row in coded.withColumn("again", bpe.decoder(spark, vocabulary)("token_ids")).collect():
        assert row.again == row.decoded_text
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded_text == (row.text or "")


def test_piece_counts_equal_greedy_cutting(spark):
    first, others = [b"un", b"a", b"abc", b"wor"], [b"a", b"b", b"c", b"bcd", b"k", b"ab", b"d"]
    words = ["".join(x) for n in range(1, 6) for x in itertools.product("abcd", repeat=n)] + ["unk", "work", "zz"]

    def greedy(word):
        at, count, pieces = 0, 0, first
        while at < len(word):
            fits = [len(p) for p in pieces if word.encode().startswith(p, at)]
            if not fits:
                return 1
            at, count, pieces = at + max(fits), count + 1, others
        return count

    docs = spark.createDataFrame([(w,) for w in words] + [(None,), ("",), (" ".join(words),)], "text string")
    for row in piece_counts.count_pieces(docs, first, others).collect():
        own = (row.text or "").split()
        assert (row.n_words, row.n_pieces) == (len(own), sum(map(greedy, own)))


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = language.document_languages(spark, sf_dir).where("held_out").join(docs, "doc_id")
    total, right = found.count(), found.where("lang = lang_pred").count()
    assert total > 100 and right / total > 0.98
    odd = language.identify(documents(spark, ["", "12 34", "The of and"]), language.train(docs))
    assert {r.text: r.lang_pred for r in odd.collect()}["12 34"] == language.UNDETERMINED
    assert {r.score for r in odd.where("text IS NULL OR text = ''").collect()} == {0.0}
    assert language.train(docs.where("lang IS NULL")) is None


def test_url_rules(spark):
    urls = ["http://a.NET/x", "https://Example.net/en/1?q", "http://b.example.net/en", "x://notexample.com/de/",
            "http://www.example.com/de/#a", "ftp://org/fr/", "http://net", "net/", None, "", "http://a.net?x=/", "://"]
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, url_filter.RULES).collect()}
    assert got["http://a.NET/x"] == ("a.net", "/x", "net/", "block")
    assert got["https://Example.net/en/1?q"] == ("example.net", "/en/1", "example.net/en/", "allow")
    assert got["http://b.example.net/en"] == ("b.example.net", "/en", "net/", "block")
    assert got["x://notexample.com/de/"][2:] == (None, "allow")
    assert got["http://www.example.com/de/#a"][2:] == ("example.com/de/", "block")
    assert got["ftp://org/fr/"][2:] == ("org/fr/", "allow")
    assert got["http://net"] == ("net", "", None, "allow") and got["http://a.net?x=/"] == ("a.net", "", None, "allow")
    assert got[None] == got["net/"] == got[""] == got["://"] == ("", "", None, "allow")


def test_cascade_is_exact_for_many_rules(spark):
    pages = spark.range(4000).selectExpr("concat('http://h', id, '.org/p/', id) url")
    rules = {f"h{i}.org/": url_filter.BLOCK for i in range(0, 4000, 3)}
    got = url_filter.judge(pages, rules).collect()
    assert all((r.verdict == "block") == (int(r.host[1:-4]) % 3 == 0) for r in got)


def test_site_lines(spark):
    menu = [(i, f"Home\nown {i}\n\nlast", "a") for i in range(20)]
    copied = [(100 + i, "copied\ntext", "b") for i in range(30)] + [(200 + i, f"t{i}", "b") for i in range(20)]
    docs = spark.createDataFrame(menu + copied + [(None, None, None), (1, "", None)], "id long, text string, source string")
    got = site_lines.drop_boilerplate(docs, dropped="n")
    assert {r.text for r in got.where("source = 'a'").collect()} == {f"own {i}\n" for i in range(20)}
    assert got.where("source = 'b' AND n > 0").count() == 0
    assert got.count() == docs.count() and got.where("text IS NULL").count() == 1


def test_stock_lines_on_few_pages_of_a_site(spark):
    rows = [(f"own {i}, {i} words\n" + ("Sign up here" if i % 25 == 0 else f"end {i}"), "a") for i in range(200)]
    got = site_lines.drop_boilerplate(spark.createDataFrame(rows, "text string, source string"), dropped="n")
    assert {r.text for r in got.where("n > 0").collect()} == {f"own {i}, {i} words" for i in range(0, 200, 25)}


def test_lines_of_near_copies_stay(spark):
    rng = random.Random(11)
    article = [made_up_words(rng, 12) for _ in range(12)]
    rows = [(" ".join(made_up_words(rng, 30)) + f"\nMenu\npage {i}", "a") for i in range(60)]
    for i in range(40):
        own = [list(line) for line in article]
        for _ in range(2):
            rng.choice(own)[rng.randrange(12)] = f"changed{i}"
        rows.append((".\n".join(map(" ".join, own)) + "\nMenu", "a"))
    got = site_lines.drop_boilerplate(spark.createDataFrame(rows, "text string, source string"), dropped="n").collect()
    assert [r.n for r in got] == [1] * 100


def test_page_text(spark):
    page = ("<title>T</title><nav><li>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>one <b>t</b>wo"
            "<br>three<p>four &lt;x&gt;<div id=comments><p>nice</div><script>if (a < b) '</p>'</script></article><footer>f</footer>")
    plain = "<div>Shared words of every page here</div><div>{0} {0}a {0}b {0}c {0}d</div>"
    rows = [(1, "http://s/1", page), (2, "http://s/2", plain.format("two")), (3, "http://s/3", plain.format("three")),
            (4, None, None), (5, "http://s/5", "<p"), (1, "http://s/1", page)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page int, url string, html string"))
    texts = {r.page: r.text for r in got.collect()}
    assert texts[1] == "A & B\none two three\nfour <x>"
    assert texts[2].startswith("two twoa") and texts[3].startswith("three threea")
    assert texts[4] == "" and got.count() == 6


def test_ordinary_phrases_of_a_large_site_stay(spark):
    rng = random.Random(14)
    phrases = [" ".join(made_up_words(rng, 7)) for _ in range(1200)]
    own = [" ".join(rng.sample(phrases, 3)) for _ in range(400)]
    rows = [(f"http://s/{i}", f"<div>Read more news on our other pages</div><div>{x}</div>") for i, x in enumerate(own)]
    got = page_text.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    kept = {r.url: r.text for r in got}
    assert sum(kept[f"http://s/{i}"] == x for i, x in enumerate(own)) > 390
    assert not any("Read more" in x for x in kept.values())


def test_suffix_array_equals_brute_force():
    rng = random.Random(15)
    for n, letters in ((1, 1), (9, 1), (60, 2), (300, 3)):
        text = [rng.randrange(letters) for _ in range(n)]
        order, common = page_text.suffix_array(np.array(text, np.uint64))
        right = sorted(range(n), key=lambda i: text[i:])
        assert order.tolist() == right
        assert common.tolist() == [0] + [
            next(k for k in range(n + 1) if text[a:a + k + 1] != text[b:b + k + 1] or max(a, b) + k >= n)
            for a, b in zip(right, right[1:])]


def test_long_strings_of_a_site_go_and_copied_texts_stay(spark):
    rng = random.Random(16)
    phrases = [" ".join(made_up_words(rng, 7)) for _ in range(100)]
    notice = " ".join(made_up_words(rng, 30))
    copied = [" ".join(made_up_words(rng, 40)) for _ in range(3)]
    own = [[" ".join(rng.sample(phrases, 4) + made_up_words(rng, 2))] for _ in range(150)] + [copied] * 12
    rows = [(f"http://s/{i}", "".join(f"<div>{x}</div>" for x in (*texts, f"{notice} {i}"))) for i, texts in enumerate(own)]
    got = page_text.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.url: r.text for r in got} == {f"http://s/{i}": "\n".join(texts) for i, texts in enumerate(own)}


def test_nearest_vectors_equal_brute_force(spark):
    rng = random.Random(10)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(700)] + [(700, [0.5] * 6), (701, [0.5] * 6)]
    odd = [(800, None), (801, [None] + [1.0] * 5), (802, [float("nan")] * 6), (803, [float("inf")] * 6), (804, [])]
    docs = spark.createDataFrame(rows + odd, "vec_id long, e array<double>").select(
        "vec_id", ball_tree.whole_numbers(ball_tree.F.col("e")).alias("vector"))
    got = ball_tree.top_inner_products(docs, docs.where("vec_id % 100 = 0"), 10, 128, 3).collect()
    whole = {i: [int((1024 * x) // 1) for x in v] for i, v in rows} | {804: []}
    for query in range(0, 800, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:10]
        assert [(r.rank, r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == [
            (n, i, -s) for n, (s, i) in enumerate(scores, 1)]


def test_queries_equal_their_sql(spark, odd_dir):
    import duckdb

    for run, sql, table in ((site_lines.documents_without_boilerplate, site_lines.DOCUMENTS_WITHOUT_BOILERPLATE_SQL, "documents"),
                            (url_filter.judged_pages, url_filter.JUDGED_PAGES_SQL, "pages")):
        base = duckdb.connect()
        base.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{odd_dir}/{table}.parquet')")
        expected = base.execute(sql).fetchall()
        assert sorted(map(tuple, run(spark, odd_dir).collect()), key=str) == sorted(expected, key=str)


def test_digests(spark, small_dir):
    row = bpe.token_digests(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id").first()
    assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
