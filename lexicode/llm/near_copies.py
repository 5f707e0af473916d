"""Near copies: documents whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

The join compares prefixes.  All sets are put in one order of shingles, rare ones first.
Two similar sets share at least one shingle among the first n - ceil(0.8 n) + 1 of each,
and at least l of them if both prefixes are l - 1 longer.  Each set lengthens its prefix as
far as the estimated number of candidates falls by it, so sets with frequent shingles need
several in common before they are compared.

1. Frequencies are estimated by a table of counters over all shingles of all documents.
   They only choose the order and the prefixes; the result doesn't depend on them.
2. Documents with equal sets are one node from here on.  Nodes whose prefixes have too few
   shingles in common with any others are done with.
3. The others' prefixes are chosen anew, by frequencies among themselves.  Where nodes share
   a shingle, each is compared with one of them, and with others for other shingles, which
   joins groups of near copies by a linear number of comparisons.
4. Nodes that share a shingle and are still in different components are compared in pairs,
   unless the shingles that only one of them has show that they can't be similar, or the
   sketches of their sets do.  A sketch tells for each of 1024 groups of shingles if the set
   has an odd number of them, so two sets differ in as many shingles as sketches in bits at
   least.  That is close to the true difference for sets of up to some 700 shingles.

Words are runs without white space, with A-Z lower-cased.  A text of fewer than five words
has one shingle, the whole; one without words has none and is a copy of nothing.  Shingles
and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicode.llm.batches import slices
from lexicode.functions.components import components
from lexicode.llm.words import NOT_SPACE, gram_hashes, mix, split_words, starts_within
from lexicode.session import written

SHINGLE = 5

#: Counters of the frequency estimate, and how many of them travel together.
COUNTERS = 1 << 21
PART = 1 << 15

#: How much a prefix may be extended beyond the least, and the cost of comparing two sets
#: against that of one entry in a group.
EXTENSIONS = 4
COMPARISON = 1

#: 64-bit parts of a set's sketch.
SKETCH_PARTS = 16

#: Nodes that each member of a large group of near copies is compared with at first.
CENTRES = 8

#: Of so many shingles in a set, the first prefixes ask for one common one.
MATCH_EVERY = 12

#: Prefix shingles packed at a time, and in each bucket of the join on average.  Sorting them
#: takes some hundred bytes each, in every worker.
CHUNK = 1 << 18
BUCKET = 1 << 19


def least_overlap(n):
    """The least number of common shingles of a set of n and a similar one."""
    return (4 * n + 4) // 5


def least_matches(n):
    """The least number of prefix shingles that a set of n must share.

    More than one, as a few phrases are common to texts that are no copies."""
    return 1 + n // MATCH_EVERY


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order of text and hash, and the text of each."""
    words = split_words(texts, NOT_SPACE)
    at, text = starts_within(words.first, SHINGLE)
    shingles = [gram_hashes(words.hashes, SHINGLE)[at]]
    holders = [text]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(words.counts() == n)
        shingles.append(gram_hashes(words.hashes, n)[words.first[short]] ^ np.uint64(n))
        holders.append(short)
    shingle, text = np.concatenate(shingles), np.concatenate(holders)
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[new], text[new]


def _read_sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of rows with a text, or with the shingles of one, and their sets."""
    if "text" in batch.schema.names:
        for part in slices(batch.column("text")):
            rows = batch.slice(*part)
            yield rows, *shingle_sets(rows.column("text"))
    else:
        lists = batch.column("shingles")
        yield batch, lists.flatten().to_numpy().view(np.uint64), np.repeat(
            np.arange(len(lists)), lists.value_lengths().to_numpy())


def estimate_frequencies(docs: DataFrame) -> np.ndarray:
    """log2 of the number of rows that hold the shingles of each counter.

    A table of fixed size, summed up by Spark from one table a task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, shingles, _ in _read_sets(batch):
                counters += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        counters = np.minimum(counters, 0xFFFF).astype(np.uint16)
        parts = [counters[i:i + PART].tobytes() for i in range(0, COUNTERS, PART)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts)],
                                         ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.uint16).astype(np.uint64)
        levels = [np.log2(x + np.uint64(1)).astype(np.uint8).tobytes() for x in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(levels, pa.binary())],
                                         ["part", "levels"])

    rows = (docs.mapInArrow(count, "part int, counts binary").repartition("part")
            .mapInArrow(add, "part int, levels binary").collect())
    out = np.zeros(COUNTERS, np.uint8)
    for row in rows:
        out[row.part * PART:(row.part + 1) * PART] = np.frombuffer(row.levels, np.uint8)
    return out


def choose_prefixes(shingles: np.ndarray, text: np.ndarray, rows: int, levels: np.ndarray, screen: bool):
    """Reorder each text's shingles, rare ones first; how many form its prefix, and how many
    of them a similar set must share.  screen: ask for least_matches at least, else for one."""
    level = levels[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
    order = np.lexsort((shingles, level, text))
    shingles, level = shingles[order], level[order]
    n = np.bincount(text, minlength=rows)
    first = np.cumsum(n) - n
    usual = np.median(levels)
    # Documents beyond those that a counter has by chance.
    others = np.where(level > usual + 1, np.exp2(level.astype(np.float64)), 0)
    total = np.concatenate(([0], np.cumsum(others)))
    fewest = least_matches(n) if screen else np.ones(rows, np.int64)
    matches = fewest
    least = np.full(rows, np.inf)
    for m in (fewest + i for i in range(EXTENSIONS)):
        possible = least_overlap(n) >= m
        entries = total[first + np.where(possible, n - least_overlap(n) + m, 0)] - total[first]
        cost = np.where(possible, entries * (1 + COMPARISON / m), np.inf)
        matches = np.where(cost < least, m, matches)
        least = np.minimum(least, cost)
    length = np.where(n > 0, n - least_overlap(n) + matches, 0)
    return shingles, n, first, length, matches


def _set_ids(shingles: np.ndarray, n: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5E7)))))
    return mix((total[first + n] - total[first]) ^ n.astype(np.uint64)).view(np.int64)


def describe_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, node, n) of every document; an empty set's node is null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shingles, text in _read_sets(batch):
                n = np.bincount(text, minlength=rows.num_rows)
                nodes = pa.array(_set_ids(shingles, n, np.cumsum(n) - n), pa.int64(), mask=n == 0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_hash"), nodes, pa.array(n)],
                    ["doc_id", "text_hash", "node", "n"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, f"doc_id {kind}, text_hash bigint, node bigint, n bigint")


def _distinct(shingle: np.ndarray, node: np.ndarray, known: np.ndarray):
    """Entries sorted, without repeats, and which of them begin a shingle and share it."""
    order = np.lexsort((~known, node, shingle))
    shingle, node, known = shingle[order], node[order], known[order]
    new = np.ones(len(node), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])
    shingle, node, known = shingle[new], node[new], known[new]
    begins = np.ones(len(node), bool)
    begins[1:] = shingle[1:] != shingle[:-1]
    shared = ~begins
    shared[:-1] |= ~begins[1:]
    return shingle, node, known | shared, begins


def set_sketches(shingles: np.ndarray, text: np.ndarray, rows: int) -> np.ndarray:
    """For each text, the groups of shingles of which it has an odd number, as bits."""
    out = np.zeros(rows * SKETCH_PARTS, np.uint64)
    part = (shingles >> np.uint64(6)) % np.uint64(SKETCH_PARTS)
    np.bitwise_xor.at(out, text * SKETCH_PARTS + part.astype(np.int64), np.uint64(1) << (shingles & np.uint64(63)))
    return out.reshape(rows, SKETCH_PARTS)


def measure_sets(sets: DataFrame, levels: np.ndarray) -> DataFrame:
    """(node, n, rest, sketch): the size of each set, how many of its shingles follow its
    prefix, and its sketch."""
    sent = sets.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shingles, text in _read_sets(batch):
                _, n, _, length, _ = choose_prefixes(shingles, text, rows.num_rows, sent.value, False)
                bits = pa.array(set_sketches(shingles, text, rows.num_rows).ravel().view(np.int64))
                sketches = pa.ListArray.from_arrays(
                    np.arange(0, len(bits) + 1, SKETCH_PARTS, dtype=np.int32), bits)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node"), pa.array(n), pa.array(n - length), sketches], ["node", "n", "rest", "sketch"])

    return sets.mapInArrow(run, "node bigint, n bigint, rest bigint, sketch array<bigint>")


def shared_shingles(docs: DataFrame, levels: np.ndarray, buckets: int, screen: bool) -> DataFrame:
    """(shingle, node): the prefix shingles that two nodes or more have in their prefixes.

    Entries travel packed, as one row for each chunk of a task and bucket of shingles.  Of
    the nodes that share a shingle within a chunk, one goes to the shingle's bucket to tell
    the others of it; the rest are known to share it and go to any bucket.  So a shingle
    that a large part of all documents has doesn't gather in one task.
    """
    sent = docs.sparkSession.sparkContext.broadcast(levels)
    names = ["bucket", "shingles", "nodes", "places", "known"]

    def packed(shingle: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        shingle, node, known, begins = _distinct(shingle, node, np.zeros(len(node), bool))
        nodes, place = np.unique(node, return_inverse=True)
        bucket = np.where(begins, mix(shingle), mix(node.view(np.uint64))) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        rows = []
        for own in np.split(order, cuts):
            used, at = np.unique(place[own], return_inverse=True)
            rows.append((int(bucket[own[0]]), shingle[own].tobytes(), nodes[used].tobytes(),
                         at.astype(np.uint32).tobytes(), known[own].tobytes()))
        kinds = [pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for rows, shingles, text in _read_sets(batch):
                shingles, n, first, length, _ = choose_prefixes(
                    shingles, text, rows.num_rows, sent.value, screen)
                ends = np.cumsum(length)
                take = np.arange(length.sum()) + np.repeat(first - (ends - length), length)
                waiting.append((shingles[take], np.repeat(_set_ids(shingles, n, first), length)))
                size += len(take)
                if size >= CHUNK:
                    yield packed(*map(np.concatenate, zip(*waiting)))
                    waiting, size = [], 0
        if size:
            yield packed(*map(np.concatenate, zip(*waiting)))

    def unpacked(rows: list[dict]) -> pa.RecordBatch:
        shingle = np.concatenate([np.frombuffer(x["shingles"], np.uint64) for x in rows])
        node = np.concatenate([np.frombuffer(x["nodes"], np.int64)[np.frombuffer(x["places"], np.uint32)]
                               for x in rows])
        known = np.concatenate([np.frombuffer(x["known"], bool) for x in rows])
        shingle, node, known, _ = _distinct(shingle, node, known)
        return pa.RecordBatch.from_arrays([pa.array(shingle[known].view(np.int64)), pa.array(node[known])],
                                          ["shingle", "node"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]  # rows are large
                if waiting and waiting[0]["bucket"] != row["bucket"]:
                    yield unpacked(waiting)
                    waiting = []
                waiting.append(row)
        if waiting:
            yield unpacked(waiting)

    return (docs.mapInArrow(pack, "bucket int, shingles binary, nodes binary, places binary, known binary")
            .repartition(buckets, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(unpack, "shingle bigint, node bigint"))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    size_fits = F.least("a_n", "b_n") * 5 >= F.greatest("a_n", "b_n") * 4
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"), F.size("shingles").alias("a_n"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"), F.size("shingles").alias("b_n"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(a, "a").join(b, "b").where(size_fits)
            .where(common * 100 >= (F.col("a_n") + F.col("b_n") - common) * 80).select("a", "b"))


def _likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows (doc_id, text) whose doc_id is in ids (column id), and few others.

    Its table has a fixed size.  With more ids than COUNTERS it lets most others pass too,
    which then only means more rows in the join that follows.
    """
    levels = estimate_frequencies(ids.select(F.array(F.xxhash64("id")).alias("shingles")))
    sent = docs.sparkSession.sparkContext.broadcast(levels > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("key").to_numpy().view(np.uint64) % np.uint64(COUNTERS)
            yield batch.filter(pa.array(sent.value[places.astype(np.int64)])).select(["doc_id", "text"])

    rows = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    return rows.mapInArrow(run, docs.select("doc_id", "text").schema)


def _limits(sets: DataFrame, levels: np.ndarray) -> DataFrame:
    """(node, n, own, most, rest, sketch) of the sets that can have a similar one among the rest.

    own counts the shingles that no other set has.  A similar set lacks them, so the more
    there are, the smaller it must be: most is its largest size.  rest counts the shingles
    after the prefix.
    """
    held = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("sets"), F.first("node").alias("node"))
    own = held.where("sets = 1").groupBy("node").agg(F.count("*").alias("own"))
    return (measure_sets(sets, levels).dropDuplicates(["node"]).join(own, "node", "left")
            .select("node", "n", F.coalesce("own", F.lit(0)).alias("own"), "rest", "sketch")
            .withColumn("most", F.floor((5 * F.col("n") - 9 * F.col("own")) / 4)).where("most * 5 >= n * 4"))


def _may_be_similar(x: Column, y: Column) -> Column:
    """Whether sets of two components can be similar, given their sizes, own shingles and sketches."""
    differ = sum((F.bit_count(F.get(x["sketch"], F.lit(i)).bitwiseXOR(F.get(y["sketch"], F.lit(i))))
                  for i in range(SKETCH_PARTS)), F.lit(0))
    lacking = F.greatest(x["own"], y["own"] + x["n"] - y["n"])  # of x, at least, in y
    return ((x["component"] < y["component"]) & (x["n"] <= y["most"]) & (y["n"] <= x["most"])
            & ((x["n"] - lacking) * 5 >= (y["n"] + lacking) * 4)
            & (differ * 9 <= x["n"] + y["n"]))


def link_near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component, component_id) of every document.

    docs has doc_id and text.  component numbers what is linked, null for a text without
    words; component_id is its least doc_id.  text_hash is the text's xxhash64.
    """
    docs = docs.select("doc_id", "text")
    texts = docs.select("text")
    described = written(describe_sets(docs), "shingle_sets")
    nodes = written(described.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n")), "nodes")
    buckets = 1 + (nodes.agg(F.sum("n")).first()[0] or 0) // (4 * BUCKET)
    held = written(shared_shingles(texts, estimate_frequencies(texts), buckets, True), "shared_shingles").distinct()
    # A partner may have four fifths of a set's shingles, and ask for as many fewer matches.
    enough = 1 + F.floor(F.ceil(F.col("n") * 4 / 5) / MATCH_EVERY)
    wanted = written(
        held.groupBy("node").agg(F.count("*").alias("held")).join(nodes, "node").where(F.col("held") >= enough)
        .select(F.col("node").alias("wanted"), F.col("doc_id").alias("id")), "wanted")

    # Texts are read again for the few nodes that have so much in common with others.  Among
    # these, frequencies are known better, so shorter prefixes do.
    likely = _likely(docs, wanted.select("id"))
    again = likely.join(wanted, likely.doc_id.eqNullSafe(F.col("id"))).select("wanted", "text")
    sets = written(_full_sets(again), "full_sets")
    levels = estimate_frequencies(sets)
    held = written(shared_shingles(sets, levels, buckets, False), "rare_shingles").distinct()

    # The fewer shingles of a prefix are a node's own, the closer it is to all of its group.
    common = held.groupBy("node").agg(F.count("*").alias("common"))
    order = F.struct("common", F.xxhash64(F.pmod("shingle", F.lit(CENTRES)), "node"))
    centres = held.join(common, "node").groupBy("shingle").agg(F.max_by("node", order).alias("centre"))
    stars = held.join(centres, "shingle").where("centre <> node").select(
        F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct()
    links = written(_similar(stars, sets), "links")
    found = components(links)

    fields = ["component", "n", "own", "most", "rest"]
    limits = written(_limits(sets, levels), "limits")
    placed = held.join(limits.drop("sketch"), "node").join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node")).select("shingle", "node", *fields)
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = written(placed.join(mixed.where("low <> high").select("shingle"), "shingle")
                     .join(limits.select("node", "sketch"), "node"), "mixed_shingles")
    one, two = (placed.select("shingle", F.struct("node", "sketch", *fields).alias(x)) for x in "xy")
    shared = (one.join(two, (one.shingle == two.shingle) & _may_be_similar(F.col("x"), F.col("y")))
              .groupBy(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
              .agg(F.count("*").alias("common"), F.first(F.greatest("x.rest", "y.rest")).alias("rest"),
                   F.first(F.col("x.n") + F.col("y.n")).alias("both")))
    # Beyond the shared part of their prefixes, two sets have no more in common than the rest of one.
    pairs = shared.where((F.col("common") + F.col("rest")) * 9 >= F.col("both") * 4).select("a", "b")
    more = _similar(pairs.join(stars, ["a", "b"], "left_anti"), sets)
    found = written(components(links.unionByName(more)), "components")

    placed = described.select("doc_id", "text_hash", "node", "n").join(found, "node", "left").select(
        "doc_id", "text_hash", "n", F.coalesce("component", "node").alias("component"))
    first = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(first, "component", "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"), "component",
        F.coalesce("component_id", "doc_id").alias("component_id"))


def _full_sets(texts: DataFrame) -> DataFrame:
    """(node, shingles) of rows (wanted, text) whose text has the wanted set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                rows = batch.slice(*part)
                shingles, text = shingle_sets(rows.column("text"))
                n = np.bincount(text, minlength=rows.num_rows)
                first = np.cumsum(n) - n
                lists = pa.ListArray.from_arrays(np.append(first, len(text)).astype(np.int32),
                                                 pa.array(shingles.view(np.int64)))
                made = pa.RecordBatch.from_arrays([rows.column("wanted"), lists], ["node", "shingles"])
                yield made.filter(pa.array(_set_ids(shingles, n, first) == rows.column("wanted").to_numpy()))

    return texts.mapInArrow(run, "node bigint, shingles array<bigint>")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """docs with one document of each component, the one with the least id.

    Texts without words are copies of nothing, so all of them stay.
    """
    linked = link_near_copies(docs).where("component IS NOT NULL")
    rows = written(linked.groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("rows")), "linked")
    first = rows.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    own = F.struct("doc_id", "text_hash")
    others = written(rows.join(first, "component").where(own != F.col("first"))
                     .select("doc_id", "text_hash"), "other_copies")
    repeated = written(rows.where("rows > 1").select("doc_id", "text_hash"), "repeated_rows")

    def same(found: DataFrame):
        return docs.doc_id.eqNullSafe(found.doc_id) & (F.xxhash64(docs.text) == found.text_hash)

    kept = docs.join(others, same(others), "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same(repeated), "left_anti").unionByName(once)


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's number of shingles and the first document of its near copies."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return link_near_copies(docs).select("doc_id", "n_shingles", "component_id")
