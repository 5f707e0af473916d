"""Vectors compressed to a few bytes: each part of a vector becomes the number of an entry
of a codebook, the nearest one.

The nearest entry is found by bit masks.  Each dimension of a codebook has its coordinates
in ascending order and, for each place in it, the mask of the entries before.  Two such
masks give the entries whose coordinate lies within a radius, and the masks of all
dimensions together those in a cube around the vector.  No entry outside is nearer than the
radius, so once the best inside is as near, it is the answer; until then the radius grows.

Codebooks start with the vectors of the smallest ids and move to the mean of what is
assigned to them.  All components are whole numbers, so results are exact and the same
however the rows are dealt.  They stay exact while components are below 2 ** 28.

Rows whose vector is null are left out.  A vector shorter than the longest, or of a length
that can't be cut evenly, counts as filled up with zeros.  Of equally near entries the first
is taken.  A repeated row counts as often as it occurs; a null id comes after all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicode.llm.ball_tree import whole_numbers
from lexicode.llm.batches import unused
from lexicode.session import written

PARTS = 4
ENTRIES = 256  # at most, as an entry's number takes one byte
ROUNDS = 4
_BATCH = 2048


class Codebook:
    """Entries by dimensions, with the masks that find the nearest entry."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.ascending = np.take_along_axis(entries, order, axis=0)
        self.before = np.zeros((width, count + 1, -(-count // 64)), np.uint64)
        places = np.arange(1, count + 1)
        for masks, own in zip(self.before, order.T):
            masks[places, own // 64] = np.uint64(1) << (own % 64).astype(np.uint64)
            np.bitwise_or.accumulate(masks, axis=0, out=masks)
        # Half of all entries have another this near: a fair guess for other vectors.
        gaps = ((entries[:, None] - entries) ** 2).sum(2)
        np.fill_diagonal(gaps, gaps.max(initial=0))
        self.radius = 1 + int(np.sqrt(np.median(gaps.min(1))))

    def _within(self, rows: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Rows by entries: whether the entry lies in the cube around the row."""
        masks = np.full((len(rows), self.before.shape[2]), ~np.uint64(0))
        for column, ascending, before in zip(rows.T, self.ascending.T, self.before):
            low = np.searchsorted(ascending, column - radius, "left")
            high = np.searchsorted(ascending, column + radius, "right")
            masks &= before[low] ^ before[high]
        bits = np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return bits[:, :len(self.entries)]

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each row's nearest entry, and its squared distance."""
        number, square = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        left, radius = np.arange(len(rows)), np.full(len(rows), self.radius)
        while len(left):
            row, entry = np.nonzero(self._within(rows[left], radius))
            gaps = rows[left[row]] - self.entries[entry]
            gaps = np.einsum("ij,ij->i", gaps, gaps)
            some, first = np.unique(row, return_index=True)
            radius *= 2
            if len(some):
                least = np.minimum.reduceat(gaps, first)
                best = np.flatnonzero(gaps == np.repeat(least, np.diff(np.append(first, len(row)))))
                best = best[np.unique(row[best], return_index=True)[1]]
                done = least <= (radius[some] // 2) ** 2
                number[left[some[done]]], square[left[some[done]]] = entry[best[done]], least[done]
                radius[some] = np.ceil(np.sqrt(least)).astype(np.int64) + 1
                open_ = np.ones(len(left), bool)
                open_[some[done]] = False
                left, radius = left[open_], radius[open_]
        return number, square


@dataclass
class Codebooks:
    """entries: parts by entries by dimensions."""

    entries: np.ndarray

    def __post_init__(self):
        self._books = None

    def __getstate__(self):
        return self.__dict__ | {"_books": None}

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Rows by parts by dimensions, filled up with zeros."""
        parts, _, width = self.entries.shape
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        out = np.zeros((len(vectors), parts * width), np.int64)
        out[np.arange(parts * width) < sizes[:, None]] = flat
        return out.reshape(len(vectors), parts, width)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows by parts: numbers of the nearest entries, and squared distances."""
        if self._books is None:
            self._books = [Codebook(x) for x in self.entries]
        found = [book.nearest(rows[:, i]) for i, book in enumerate(self._books)]
        return np.stack([x for x, _ in found], 1), np.stack([x for _, x in found], 1)

    def sha256(self) -> str:
        """Digest of all components in decimal, by part, entry and dimension."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """The books with each entry at the mean, rounded down, of what is nearest to it.

    A task returns one sum for each component of the books, so neither the number of
    vectors nor a popular entry makes the exchange larger.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(books)
    parts, count, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, count, width + 1), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _BATCH):
                rows = sent.value.matrix(batch.column(0).slice(start, _BATCH))
                numbers, _ = sent.value.nearest(rows)
                for i in range(parts):
                    np.add.at(total[i, :, :width], numbers[:, i], rows[:, i])
                    total[i, :, width] += np.bincount(numbers[:, i], minlength=count)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

    total = np.zeros((parts, count, width + 1), np.int64)
    for cell, value in (vectors.mapInArrow(sums, "cell long, total long")
                        .groupBy("cell").agg(F.sum("total")).collect()):
        total.flat[cell] = value
    used = total[:, :, width:]
    return Codebooks(np.where(used > 0, total[:, :, :width] // np.maximum(used, 1), books.entries))


def fit(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for rows with vec_id and vector, an array of long, fitted to all of them.

    Only the books and the first vectors, as many as a book has entries, reach the driver.
    """
    rows = rows.where(F.col("vector").isNotNull())
    first = rows.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    books = Codebooks(np.zeros((parts, len(first), -(-longest // parts)), np.int64))
    start = books.matrix(pa.array([x.vector for x in first], pa.list_(pa.int64())))
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)))
    for _ in range(rounds if first else 0):
        books = _moved(rows.select("vector"), books)
    return books


def encode(rows: DataFrame, books: Codebooks) -> DataFrame:
    """rows that have a vector, with code (two hex digits a part) and error, its squared
    distance from what the code stands for; columns of these names are replaced."""
    sent = rows.sparkSession.sparkContext.broadcast(books)

    @F.arrow_udf("code string, error long")
    def coded(vectors: pa.Array) -> pa.Array:
        codes, errors = [], []
        for start in range(0, len(vectors), _BATCH):
            numbers, squares = sent.value.nearest(sent.value.matrix(vectors.slice(start, _BATCH)))
            codes += [bytes(x).hex() for x in numbers.astype(np.uint8)]
            errors.append(squares.sum(1))
        return pa.StructArray.from_arrays(
            [pa.array(codes, pa.string()), pa.array(np.concatenate(errors or [np.zeros(0, np.int64)]))],
            ["code", "error"])

    found = unused(rows, "found")
    return (rows.where(F.col("vector").isNotNull()).withColumn(found, coded("vector"))
            .withColumns({"code": F.col(found).code, "error": F.col(found).error}).drop(found))


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """The code of each embedding, its error, and the error of all embeddings of its label."""
    rows = written(spark.read.parquet(f"{tables}/embeddings.parquet").select(
        "vec_id", "label", whole_numbers(F.col("embedding")).alias("vector")).where("vector IS NOT NULL"), "vectors")
    books = fit(rows)
    coded = written(encode(rows, books).drop("vector"), "codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
