"""Benchmark passages in training documents, found by winnowing.

A window is SPAN consecutive words of a benchmark item, or all words of a shorter one.  From
every window of an item and of a document, the smallest hash of its k-grams is kept as a
fingerprint.  Equal windows have equal fingerprints, so a join of the fingerprints misses
none; neighbouring windows mostly share theirs, so few are kept.  Documents that share one
are then compared with the item word by word, which extends each hit to all its windows.

Words are runs of a-z, 0-9 and signs beyond ASCII, after A-Z is lower-cased.  A null text
has none.  An item without words matches nothing; one without an id marks words but isn't
counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicode.llm.batches import slices
from lexicode.llm.words import ALNUM, gram_hashes, split_words, starts_within
from lexicode.session import written

SPAN = 10
GRAM = 5

#: The same words as ALNUM's, for Spark.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def window_fingerprints(hashes: np.ndarray, first: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest gram hash of each window, once for a run of windows that share it, and
    the text it is in."""
    k = min(GRAM, span)
    grams = gram_hashes(hashes, k)
    at, text = starts_within(first, span)
    least = grams[at]
    for i in range(1, span - k + 1):
        np.minimum(least, grams[at + i], out=least)
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    return least[new], text[new]


def _fingerprints(rows: DataFrame, spans: list[int], own_span: bool) -> DataFrame:
    """rows, which end in text, with a list of fingerprints instead.

    own_span: a text shorter than SPAN is one window.
    """
    names = rows.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column("text")):
                part = batch.slice(start, length)
                words = split_words(part.column("text"), ALNUM)
                found, texts = [], []
                for span in spans:
                    prints, text = window_fingerprints(words.hashes, words.first, span)
                    if own_span:
                        fits = np.minimum(words.counts(), SPAN)[text] == span
                        prints, text = prints[fits], text[fits]
                    # Windows of different lengths have nothing to do with each other.
                    found.append(prints ^ np.uint64(span))
                    texts.append(text)
                text = np.concatenate(texts)
                order = np.argsort(text, kind="stable")
                ends = np.searchsorted(text[order], np.arange(length + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)[order].view(np.int64)))
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), lists], [*names, "prints"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{fields}, prints array<bigint>")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the words of documents that lie in a window of one of their candidate items."""
    for batch in batches:
        n_hit, items = [], []
        for start, length in slices(batch.column("text")):
            part = batch.slice(start, length)
            words = split_words(part.column("text"), ALNUM)
            for i, candidates in enumerate(part.column("items").to_pylist()):
                own = words.hashes[words.first[i]:words.first[i + 1]]
                item_words = split_words(pa.array([x["item_text"] for x in candidates], pa.string()), ALNUM)
                edge = np.zeros(len(own) + 1, np.int64)
                found = set()
                spans = np.minimum(item_words.counts(), SPAN)
                for span in set(spans.tolist()) - {0}:
                    at, item = starts_within(item_words.first, span)
                    of_span = spans[item] == span
                    windows, item = gram_hashes(item_words.hashes, span)[at[of_span]], item[of_span]
                    grams = gram_hashes(own, span)
                    hits = np.flatnonzero(np.isin(grams, windows))
                    np.add.at(edge, hits, 1)
                    np.add.at(edge, hits + span, -1)
                    found.update(item[np.isin(windows, grams[hits])].tolist())
                n_hit.append(int((np.cumsum(edge[:-1]) > 0).sum()))
                items.append(sorted({str(candidates[j]["item_id"]) for j in found
                                     if candidates[j]["item_id"] is not None}))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(n_hit, pa.int64()),
             pa.array(items, pa.list_(pa.string()))],
            ["doc_id", "text_hash", "n_hit", "items"])


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_hit, items) of the documents in which a window of an item occurs.

    docs has doc_id and text, benchmark item_id and text.  A repeated document is found once;
    text_hash, xxhash64 of the text, tells documents of one id apart.
    """
    docs = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    benchmark = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    lengths = F.least(F.regexp_count("text", F.lit(WORD)), F.lit(SPAN))
    spans = sorted(x.n for x in benchmark.select(lengths.alias("n")).distinct().collect() if x.n)
    item = benchmark.select("item_id", F.col("text").alias("item_text"), "text")
    prints = written(
        _fingerprints(item, spans or [SPAN], True)
        .select(F.explode(F.array_distinct("prints")).alias("print"), "item_id",
                F.xxhash64("item_text").alias("item_hash")), "item_fingerprints")
    texts = written(item.select("item_id", F.xxhash64("text").alias("item_hash"), "item_text"), "items")
    shared = (_fingerprints(docs, spans or [SPAN], False)
              .select("doc_id", "text_hash", F.explode("prints").alias("print"))
              .join(prints, "print").select("doc_id", "text_hash", "item_id", "item_hash").distinct())
    same_item = shared.item_id.eqNullSafe(texts.item_id) & (shared.item_hash == texts.item_hash)
    candidates = written(
        shared.join(texts, same_item).groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct(texts.item_id, "item_text")).alias("items")), "candidates")
    pairs = docs.join(
        candidates.toDF("id", "hash", "items"),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    found = pairs.select("doc_id", "text_hash", "text", "items").mapInArrow(
        _compare, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash bigint, "
                  "n_hit bigint, items array<string>")
    return found.where(F.col("n_hit") > 0).dropDuplicates(["doc_id", "text_hash"])


def mark_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_words, n_hit, items and contaminated of every document."""
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                          F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    found = written(find_items(docs, benchmark), "contaminated").toDF("id", "hash", "n_hit", "items")
    return counted.join(
        found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left"
    ).select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
             F.coalesce("items", F.array().cast("array<string>")).alias("items"),
             F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without those in which a window of an item occurs."""
    found = written(find_items(docs, benchmark), "contaminated").select("doc_id", "text_hash")
    return docs.join(found, docs.doc_id.eqNullSafe(found.doc_id)
                     & (F.xxhash64(docs.text) == found.text_hash), "left_anti")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages of which benchmark items."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return mark_contaminated(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
