"""Language identification by a string kernel.

The kernel of two texts is the number of byte n-grams (1 to 3 bytes) that both hold, over
the root of the product of their own numbers.  A Nystrom approximation expresses it by a
few landmark texts; kernel ridge regression, one language against the rest, gives each
landmark a weight per language.  Texts are scored in batches by two matrix products:
presence of n-grams times landmarks, times weights.

Letters A-Z are lower-cased; other ASCII signs count as a space.  A text that is null or
has no letter is UNDETERMINED, with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexicode.llm.batches import made_once, slices, unused
from lexicode.llm.words import text_bytes
from lexicode.session import written

UNDETERMINED = "und"
LONGEST = 3

#: Labelled texts of each language that the model is fitted to, and how many are landmarks.
TRAINING_TEXTS = 400
LANDMARKS = 24
RIDGE = 1e-3

_SIGNS = np.full(256, 0x20, np.uint8)
_SIGNS[0x80:] = np.arange(0x80, 0x100)
_SIGNS[0x41:0x5B] = _SIGNS[0x61:0x7B] = np.arange(0x61, 0x7B)


def _grams(texts: pa.Array):
    """For n = 1 to LONGEST: a number for each n-gram of each text, and the text it is in."""
    raw, at = text_bytes(texts)
    data = _SIGNS[raw].astype(np.int32)
    text = np.repeat(np.arange(len(at) - 1, dtype=np.int32), np.diff(at))
    codes = np.zeros(len(data), np.int32)
    for n in range(1, LONGEST + 1):
        codes = codes[:len(data) - n + 1] << 8 | data[n - 1:]
        whole = text[:len(codes)] == text[n - 1:]
        yield n, codes[whole], text[:len(codes)][whole]


def gram_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct n-grams of each text; the length of one stands above its bytes."""
    found = [[] for _ in texts]
    for n, codes, text in _grams(texts):
        for i, part in enumerate(np.split(codes, np.searchsorted(text, np.arange(1, len(texts))))):
            found[i].append(np.unique(part) + (n << 24))
    return [np.concatenate(x) if x else np.zeros(0, np.int32) for x in found]


@dataclass
class Model:
    """grams: all that landmarks hold, sorted; landmarks: grams by landmarks, scaled;
    weights: landmarks by languages."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        self._next = None

    def _tree(self) -> np.ndarray:
        """For each n-gram (rows from 1, and a last row for none yet) and next byte: the row of
        the longer n-gram, or 0.  With each n-gram the landmarks hold what it starts with."""
        size = self.grams >> 24
        above = np.searchsorted(self.grams, (size - 1 << 24) + ((self.grams & 0xFFFFFF) >> 8)) + 1
        rows = np.where(size == 1, len(self.grams) + 1, above)
        out = np.zeros((len(self.grams) + 2, 256), np.int32)
        out[rows, self.grams & 0xFF] = np.arange(1, len(self.grams) + 1)
        return out

    def _presence(self, texts: pa.Array) -> np.ndarray:
        if self._next is None:
            self._next = self._tree()
        raw, at = text_bytes(texts)
        data = _SIGNS[raw]
        text = np.repeat(np.arange(len(at) - 1, dtype=np.int32), np.diff(at))
        out = np.zeros((len(texts), len(self.grams)), np.float32)
        row = np.full(len(data), len(self.grams) + 1, np.int32)
        for n in range(1, LONGEST + 1):
            row = self._next[row[:len(data) - n + 1], data[n - 1:]]
            known = np.flatnonzero((row > 0) & (text[:len(row)] == text[n - 1:]))
            out[text[known], row[known] - 1] = 1
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Texts by languages: about 1 for the language of a text and 0 for the others."""
        present = self._presence(texts)
        size = np.maximum(present.sum(1), 1)
        return (present @ self.landmarks) / np.sqrt(size)[:, None] @ self.weights


def fit(sets: list[np.ndarray], labels: list[str], landmarks: int = LANDMARKS,
        ridge: float = RIDGE) -> Model:
    """Fit to the n-gram sets of labelled texts; the first of each language are landmarks."""
    languages = sorted(set(labels))
    seen = dict.fromkeys(languages, 0)
    chosen = []
    for i, label in enumerate(labels):
        seen[label] += 1
        if seen[label] <= landmarks:
            chosen.append(i)
    grams = np.unique(np.concatenate([sets[i] for i in chosen]))
    present = np.zeros((len(sets), len(grams)), np.float32)
    for row, own in zip(present, sets):
        row[np.searchsorted(grams, own[np.isin(own, grams)])] = 1
    present /= np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
    marks = present[chosen]
    kernel = (present @ marks.T).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[chosen])
    good = values > 1e-6 * values[-1]
    whiten = vectors[:, good] / np.sqrt(values[good])
    features = kernel @ whiten
    targets = np.array([[label == x for x in languages] for label in labels], np.float64)
    solved = np.linalg.solve(features.T @ features + ridge * len(labels) * np.eye(features.shape[1]),
                             features.T @ targets)
    return Model(languages, grams, np.ascontiguousarray(marks.T),
                 (whiten @ solved).astype(np.float32))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of documents that no model is fitted to."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, texts_a_language: int = TRAINING_TEXTS) -> Model | None:
    """Fit to a bounded number of labelled whole texts of each language; None if there are none.

    The driver gets their sets of n-grams, not the texts.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
                          & ~held_out(F.col("doc_id")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = written(
        labelled.select("lang", "doc_id", F.row_number().over(order).alias("n"))
        .where(F.col("n") <= texts_a_language).select("lang", "doc_id").distinct(), "languages")

    @F.arrow_udf("binary")
    def grams(texts: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for part in slices(texts) for x in gram_sets(texts.slice(*part))],
                        pa.binary())

    rows = (labelled.where(F.col("text").rlike(r"\p{L}")).join(chosen, ["lang", "doc_id"])
            .select("lang", F.xxhash64("doc_id").alias("n"), grams("text").alias("grams")).collect())
    rows.sort(key=lambda x: (x.lang, x.n, x.grams))
    return fit([np.frombuffer(x.grams, np.int32) for x in rows], [x.lang for x in rows]) if rows else None


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """docs with lang_pred and score (0 to 1); columns of these names are replaced."""
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    sent = docs.sparkSession.sparkContext.broadcast(tuple(vars(model)[x.name] for x in fields(model)))

    @F.arrow_udf("struct<language:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        known = made_once(Model, sent)
        parts = [known.scores(texts.slice(*part)) for part in slices(texts)]
        scores = np.concatenate(parts) if parts else np.zeros((0, 1), np.float32)
        names = pa.array(known.languages).take(pa.array(scores.argmax(1)))
        return pa.StructArray.from_arrays(
            [names, pa.array(np.clip(scores.max(1).astype(np.float64), 0, 1))], ["language", "score"])

    found = unused(docs, "found")
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(found, predict("text")).withColumns({
        "lang_pred": F.when(has_letter, F.col(found).language).otherwise(UNDETERMINED),
        "score": F.when(has_letter, F.col(found).score).otherwise(0.0),
    }).drop(found)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's language, by a model fitted to three quarters of the labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return identify(docs.select("doc_id", "text"), train(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
