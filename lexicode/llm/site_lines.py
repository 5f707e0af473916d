"""Removal of lines that a site repeats on too many of its pages.

Copies and near copies of a page within a site count together as about one page, so a
site's copies of an article don't make its lines boilerplate.  A line that is blank is never removed.  Rows without a site
form a site of their own; a null text stays null and an emptied one becomes "".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicode.llm.batches import unused
from lexicode.session import written

#: A line is boilerplate on more than this share of a site's pages.  An article's own lines
#: were on up to 0.1 % of a large site's pages, stock lines on 0.2 % to 13 % ...
MAX_SHARE = 0.002
#: ... if so many pages hold it; below that, a share says nothing.
LEAST_PAGES = 5

#: Near copies are told by so many of their longest parts between these marks.
PARTS = 9
PART_ENDS = "[.,;:!?\n]+"

#: The weight of a page; a multiple of all numbers up to 16, so that shares of it add up.
WHOLE = 720720


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _longest_parts(text: Column) -> Column:
    """Hashes of the longest parts of a text between punctuation marks."""
    parts = F.filter(F.split(text, PART_ENDS), lambda x: F.trim(x) != "")
    sized = F.transform(parts, lambda x: F.struct(F.length(x).alias("size"), x.alias("part")))
    longest = F.slice(F.sort_array(F.array_distinct(sized), asc=False), 1, PARTS)
    return F.transform(longest, lambda x: F.xxhash64(x["part"]))


def _copy_weights(pages: DataFrame) -> DataFrame:
    """(page, weight) of the pages that are near copies; any other page weighs WHOLE.

    Of a page's longest parts, a quarter may be its own.  The rarest of the others tells how
    many copies there are, and each weighs its share of one page.
    """
    parts = pages.select("site", "page", F.explode("parts").alias("part")).distinct().select(
        "page", F.xxhash64("site", "part").alias("part"))
    common = written(parts.groupBy("part").agg(F.count("*").alias("held")).where("held > 1"), "common_parts")
    counts = parts.join(common, "part", "left").groupBy("page").agg(
        F.sort_array(F.collect_list(F.coalesce("held", F.lit(1)))).alias("held"))
    copies = F.element_at("held", (F.floor(F.size("held") / 4) + 1).cast("int"))
    return counts.select("page", F.floor(F.lit(WHOLE) / copies).alias("weight")).where(F.col("weight") < WHOLE)


def boilerplate(docs: DataFrame, site: str = "source", text: str = "text",
                max_share: float = MAX_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(site, lines): hashes of each site's boilerplate lines.

    A site has no more of them than its pages have lines on average, divided by max_share.
    """
    pages = written(docs.where(F.col(text).isNotNull()).select(
        F.col(site).alias("site"), F.xxhash64(site, text).alias("page"),
        F.array_distinct(F.transform(
            F.filter(_lines(F.col(text)), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)
        )).alias("lines"), _longest_parts(F.col(text)).alias("parts"),
    ), "pages")
    weights = written(_copy_weights(pages), "copy_weights")
    weight = F.sum(F.coalesce("weight", F.lit(WHOLE)))
    totals = (pages.select("site", "page").distinct().join(weights, "page", "left")
              .groupBy("site").agg(weight.alias("pages")))
    held = (pages.select("site", "page", F.explode("lines").alias("line")).distinct()
            .join(weights, "page", "left").groupBy("site", "line").agg(weight.alias("held"))
            .where(F.col("held") >= least_pages * WHOLE))
    found = held.alias("h").join(totals.alias("t"), F.col("h.site").eqNullSafe(F.col("t.site")))
    return (found.where(F.col("held") > F.col("pages") * max_share)
            .groupBy("h.site").agg(F.collect_set("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text",
                     max_share: float = MAX_SHARE, least_pages: int = LEAST_PAGES,
                     dropped: str | None = None) -> DataFrame:
    """docs with those lines removed from text; dropped names a column for their number."""
    key, lines = unused(docs, "site"), unused(docs, "lines")
    found = written(boilerplate(docs, site, text, max_share, least_pages), "boilerplate")
    found = found.toDF(key, lines)
    joined = docs.join(found, docs[site].eqNullSafe(found[key]), "left")
    kept = F.filter(_lines(docs[text]), lambda x: (F.trim(x) == "")
                    | ~F.array_contains(F.col(lines), F.xxhash64(x)))
    cleaned = F.when(F.col(lines).isNull(), docs[text]).otherwise(F.array_join(kept, "\n"))
    columns = [cleaned.alias(c) if c == text else docs[c] for c in docs.columns if c != dropped]
    if dropped:
        count = F.when(F.col(lines).isNull() | docs[text].isNull(), 0).otherwise(
            F.size(_lines(docs[text])) - F.size(kept))
        columns.append(count.cast("long").alias(dropped))
    return joined.select(*columns)


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without its source's boilerplate lines, and how many went."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    return drop_boilerplate(docs, dropped="n_dropped")


#: The same for DuckDB, over a view named documents.
DOCUMENTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH pages AS (
    SELECT row_number() OVER () AS page, source, text,
           list_slice(list_reverse_sort(list_distinct(list_transform(
               list_filter(string_split_regex(text, '[.,;:!?\\n]+'), lambda x: trim(x) <> ''),
               lambda x: {{'size': length(x), 'part': x}}))), 1, {PARTS}) AS parts
    FROM (SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL)
), parts AS (
    SELECT source, page, unnest(parts).part AS part FROM pages
), counted AS (
    SELECT page, count(*) OVER (PARTITION BY source, part) AS held FROM parts
), weights AS (
    SELECT page, {WHOLE} // list_sort(list(held))[count(*) // 4 + 1] AS weight FROM counted GROUP BY page
), weighed AS (
    SELECT p.page, p.source, p.text, coalesce(w.weight, {WHOLE}) AS weight
    FROM pages p LEFT JOIN weights w ON p.page = w.page
), lines AS (
    SELECT DISTINCT source, page, weight, unnest(string_split(text, chr(10))) AS line FROM weighed
), totals AS (
    SELECT source, sum(weight) AS pages FROM weighed GROUP BY source
), boilerplate AS (
    SELECT l.source, l.line
    FROM lines l JOIN totals t ON l.source IS NOT DISTINCT FROM t.source
    WHERE trim(l.line) <> ''
    GROUP BY l.source, l.line, t.pages
    HAVING sum(l.weight) >= {LEAST_PAGES * WHOLE} AND sum(l.weight) > t.pages * {MAX_SHARE}
), sites AS (
    SELECT source, list(line) AS lines FROM boilerplate GROUP BY source
)
SELECT d.doc_id, d.source,
       array_to_string(list_filter(string_split(d.text, chr(10)),
                                   lambda x: NOT coalesce(list_contains(s.lines, x), false)), chr(10)) AS text,
       coalesce(len(list_filter(string_split(d.text, chr(10)), lambda x: list_contains(s.lines, x))), 0) AS n_dropped
FROM documents d LEFT JOIN sites s ON d.source IS NOT DISTINCT FROM s.source
"""
