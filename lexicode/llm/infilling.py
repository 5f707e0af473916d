"""Documents rearranged so that a model learns to fill in a missing middle.

A document is cut at two of its units (words of letters A-Z, or single other characters)
into prefix, middle and suffix.  It becomes a piece table: descriptors of stretches of two
buffers that never change, its text and the marks.  Cutting splits a descriptor, a form
puts descriptors in another order, and texts and digests are made by running through them.
The marks in a rearranged text give the cuts back, and the form's order, inverted, the text.

Which form a document gets, and where it is cut, follow from a digest of its key, so they
are the same in every run.  A null text counts as an empty one and a null key as an empty
string; an empty text, or one that holds a mark, stays as it is.  Repeated rows each give
the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicode.llm.batches import slices, unused
from lexicode.llm.words import text_bytes

PREFIX, MIDDLE, SUFFIX = range(3)
#: The mark before each part, and the order of the parts in each form.
MARKS = (b"<P>", b"<M>", b"<S>")
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"

#: Of 100 documents, how many are rearranged, and how many of those start with the suffix.
REARRANGED = 90
SUFFIX_FIRST = 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True

Piece = tuple[bytes | memoryview, int, int]  # buffer, start, stop


def cut(piece: Piece, *places: int) -> list[Piece]:
    """The piece split at ascending places of its buffer."""
    buffer, start, stop = piece
    edges = (start, *places, stop)
    return [(buffer, a, b) for a, b in zip(edges, edges[1:])]


def arrange(parts: list[Piece], order: tuple[int, ...]) -> list[Piece]:
    """The parts in that order, each after its mark."""
    return [piece for i in order for piece in ((MARKS[i], 0, len(MARKS[i])), parts[i])]


def restore(text: bytes, form: str) -> list[Piece]:
    """The pieces of a rearranged text that make up the document, in its own order."""
    if form == PLAIN:
        return [(text, 0, len(text))]
    order, at, parts = ORDERS[form], 0, {}
    starts = []
    for i in order:
        at = text.index(MARKS[i], at) + len(MARKS[i])
        starts.append(at)
    stops = [start - len(MARKS[i]) for start, i in zip(starts[1:], order[1:])] + [len(text)]
    for i, start, stop in zip(order, starts, stops):
        parts[i] = (text, start, stop)
    return [parts[i] for i in (PREFIX, MIDDLE, SUFFIX)]


def joined(pieces: list[Piece]) -> bytes:
    return b"".join(memoryview(buffer)[a:b] for buffer, a, b in pieces)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of what the pieces spell, without joining them."""
    out = hashlib.sha256()
    for buffer, a, b in pieces:
        out.update(memoryview(buffer)[a:b])
    return out.hexdigest()


def _rearrange(texts: pa.Array, keys: list[str | None], salt: str) -> list[tuple]:
    data, at = text_bytes(texts)
    begins = data & 0xC0 != 0x80
    chars = np.concatenate(([0], np.cumsum(begins)))
    letter = _LETTER[data]
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[at[:-1][np.diff(at) > 0]] = True
    units = np.append(np.flatnonzero(begins), len(data))
    first = np.searchsorted(units[:-1], at)
    whole, out = data.tobytes(), []
    for i, key in enumerate(keys):
        start, stop, n = int(at[i]), int(at[i + 1]), int(first[i + 1] - first[i])
        drawn = hashlib.sha256(f"{salt}:{key or ''}".encode()).hexdigest()
        a, b, c, d = (int(drawn[k:k + 8], 16) for k in (0, 8, 16, 24))
        pieces, form, sizes = [(whole, start, stop)], PLAIN, (None, None)
        if n and c % 100 < REARRANGED and all(whole.find(x, start, stop) < 0 for x in MARKS):
            form = "spm" if d % 100 < SUFFIX_FIRST else "psm"
            low, high = (int(units[first[i] + k]) for k in sorted((a % (n + 1), b % (n + 1))))
            pieces = arrange(cut(pieces[0], low, high), ORDERS[form])
            sizes = int(chars[low] - chars[start]), int(chars[high] - chars[low])
        out.append((n, form, *sizes, joined(pieces).decode(), digest(pieces)))
    return out


_KIND = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                   ("middle_chars", pa.int64()), ("infilling_text", pa.string()), ("sha256", pa.string())])


def rearrange(docs: DataFrame, key: str = "doc_id", text: str = "text", salt: str = "1") -> DataFrame:
    """docs with n (units), form, prefix_chars, middle_chars, infilling_text and its sha256.

    Columns of these names are replaced.  prefix_chars and middle_chars are null in plain texts.
    """
    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, infilling_text string, sha256 string")
    def made(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            for start, size in slices(texts):
                rows = _rearrange(texts.slice(start, size), keys.slice(start, size).to_pylist(), salt)
                yield pa.StructArray.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows), _KIND)], fields=list(_KIND))

    found = unused(docs, "found")
    return (docs.withColumn(found, made(F.col(text), F.col(key).cast("string")))
            .withColumns({field.name: F.col(found)[field.name] for field in _KIND}).drop(found))


@F.arrow_udf(T.StringType())
def restored(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """A column function of (infilling_text, form): the document's own text."""
    for texts, forms in batches:
        for start, size in slices(texts):
            rows = zip(texts.slice(start, size).to_pylist(), forms.slice(start, size).to_pylist())
            yield pa.array([joined(restore(text.encode(), form)).decode() for text, form in rows], pa.string())


def infilling_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's form and cuts, and digests of its rearranged and its restored text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return rearrange(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("sha256").alias("output_sha256"),
        F.sha2(restored("infilling_text", "form").cast("binary"), 256).alias("restored_sha256"))
