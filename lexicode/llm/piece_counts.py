"""Lengths of texts in word pieces, without making the pieces.

A word is cut greedily into the longest pieces that the vocabulary has, from its left.
The automaton is a trie of all pieces.  Where it cannot go on with the next byte, a failure
link leads to what is left after the pieces that are certain by then; how many these are
is computed once for every node.  So a word takes time in proportion to its length.

A null text has no words; a word that the vocabulary cannot spell counts as one piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicode.llm.batches import made_once, slices, unused
from lexicode.llm.bpe import read_vocabulary

#: Words whose piece numbers a worker remembers.
REMEMBERED = 60_000


class Remembered(dict):
    """Results of a function by argument, for short texts.

    When it is full, what was not used since the time before is forgotten.
    """

    def __init__(self, function):
        self.function = function
        self.older: dict = {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.function(key)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        if len(key) <= 64:
            self[key] = found
        return found


class PieceCounter:
    """Piece numbers of words, computed when first asked for.

    first: pieces that can begin a word; others: pieces that can follow.
    """

    START, GO_ON = 0, 1

    def __init__(self, first: Iterable[bytes], others: Iterable[bytes]):
        self.next: dict[int, int] = {}
        whole: set[int] = set()
        nodes = 2
        for root, pieces in ((self.START, first), (self.GO_ON, others)):
            for piece in pieces:
                node = root
                for byte in piece:
                    edge = node << 8 | byte
                    if edge not in self.next:
                        self.next[edge] = nodes
                        nodes += 1
                    node = self.next[edge]
                if piece:
                    whole.add(node)
        self.link = [-1] * nodes
        self.popped = [0] * nodes
        # Edges were numbered parent first, but a link leads to a node of any number that
        # is less deep, so nodes are taken by depth.
        level = [self.START, self.GO_ON]
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, node in self.next.items():
            children.setdefault(edge >> 8, []).append((edge & 255, node))
        while level:
            below = []
            for parent in level:
                for byte, node in children.get(parent, ()):
                    below.append(node)
                    if node in whole:
                        self.link[node], self.popped[node] = self.GO_ON, 1
                        continue
                    at, count = self.link[parent], self.popped[parent]
                    while at >= 0 and (at << 8 | byte) not in self.next:
                        count += self.popped[at]
                        at = self.link[at]
                    if at >= 0:
                        self.link[node], self.popped[node] = self.next[at << 8 | byte], count
            level = below
        self.words = Remembered(self.count)

    def count(self, word: str) -> int:
        at, pieces = self.START, 0
        for byte in word.encode():
            while (at << 8 | byte) not in self.next:
                pieces += self.popped[at]
                at = self.link[at]
                if at < 0:
                    return 1
            at = self.next[at << 8 | byte]
        while at not in (self.START, self.GO_ON):
            pieces += self.popped[at]
            at = self.link[at]
            if at < 0:
                return 1
        return pieces


def count_pieces(docs: DataFrame, first: list[bytes], others: list[bytes]) -> DataFrame:
    """docs with n_words (runs without white space) and n_pieces; such columns are replaced."""
    sent = docs.sparkSession.sparkContext.broadcast((first, others))

    @F.arrow_udf("struct<words:bigint,pieces:bigint>")
    def count(texts: pa.Array) -> pa.Array:
        known = made_once(PieceCounter, sent).words.__getitem__
        words, pieces = [], []
        for part in slices(texts):
            for text in texts.slice(*part).to_pylist():
                own = text.split() if text else []
                words.append(len(own))
                pieces.append(sum(map(known, own)))
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(pieces, pa.int64())],
                                          ["words", "pieces"])

    found = unused(docs, "found")
    return docs.withColumn(found, count("text")).withColumns(
        {"n_words": F.col(found).words, "n_pieces": F.col(found).pieces}).drop(found)


def word_pieces(path: str) -> tuple[list[bytes], list[bytes]]:
    """Pieces of a byte-level vocabulary file: those with a space in front begin a word, and
    so can every single byte."""
    tokens = [t for t in read_vocabulary(path).tokens if t and b" " not in t[1:]]
    return ([t[1:] for t in tokens if t[:1] == b" " and len(t) > 1] + [t for t in tokens if len(t) == 1],
            [t for t in tokens if t[:1] != b" "])


def document_piece_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How many words and word pieces each document has."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_pieces(docs, *word_pieces(path)).select("doc_id", "n_words", "n_pieces")
