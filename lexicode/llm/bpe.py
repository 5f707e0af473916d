"""Byte-level byte-pair encoding and decoding of whole text columns.

The encoder takes, at each place, the longest token an Aho-Corasick automaton finds there,
and keeps it if it is compatible with the token before: if merging the bytes of the two by
rank gives just these two.  A sequence whose neighbours are all compatible is the one that
merging by rank gives, so the encoder shortens a token that does not fit, steps back where
no token fits, and marks such a place so that it is never tried twice.  The work is linear
in the text.  Words not met before are encoded together, as array operations on all of them.  Decoding copies each token's bytes from one string by a table of offsets.

A null text has no tokens, as an empty one; text that spells a special token becomes it.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicode.llm.batches import made_once, slices, unused

#: Contractions, then letters, digits or other signs with a space before them, then white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space before a space, and the spaces that follow another sign.
SPACES = re.compile(r"\s ")
CUT = re.compile(r"(?<=\S) ")

#: Words whose ids a worker remembers; beyond that, it keeps those of its last slice of texts.
REMEMBERED = 60_000

#: Words and pieces up to this length are remembered, and encoded many at a time.
SHORT = 64

#: Letters of short pieces that are encoded at a time; arrays made from them take some fifty times as much.
AT_A_TIME = 1 << 18

#: Stands between pieces; it is no byte, so no token goes across.
BORDER = "\u0100"

#: Later than every merge.
NEVER = 2**31 - 1


@dataclass(frozen=True)
class Vocabulary:
    """tokens: each id's bytes; merges: pair of ids to the id they make, lower ids first;
    special: texts that are one token wherever they stand."""

    tokens: tuple[bytes, ...]
    merges: dict[tuple[int, int], int]
    special: dict[str, int]


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    letters, ids = byte_letters(), saved["model"]["vocab"]
    special = {x["content"]: x["id"] for x in saved["added_tokens"]}
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for text, i in ids.items():
        tokens[i] = bytes(letters[c] for c in text)
    for text, i in special.items():
        tokens[i] = text.encode()
    pairs = (x.split(" ") if isinstance(x, str) else x for x in saved["model"]["merges"])
    merges = {(ids[a], ids[b]): ids[a + b] for a, b in pairs}
    return Vocabulary(tuple(tokens), merges, special)


def default_vocabulary() -> Vocabulary:
    """The 50k-token byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


class Fits:
    """Which pairs of tokens are compatible: no merge joins the two.

    A merge would if it came while both of its parts exist.  Those parts are at the edges of
    the two tokens as they are merged from bytes, so every edge of one is looked up with
    every edge of the other; of two equal merges that overlap, the one further left comes first.
    """

    def __init__(self, merges: dict[tuple[int, int], int], n_tokens: int):
        pairs = np.array([*merges], np.int64).reshape(-1, 2)
        made = np.fromiter(merges.values(), np.int64, len(merges))
        self.n_tokens = n_tokens
        keys = pairs[:, 0] * n_tokens + pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.made = keys[order], made[order]
        self.maybe = np.zeros(1 << 22, bool)  # most pairs are no merge, as one look here shows
        self.maybe[self._slot(keys)] = True
        self.right_edges = self._edges(pairs[:, 1], made)
        self.left_edges = self._edges(pairs[:, 0], made)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def _edges(self, part: np.ndarray, made: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where each token's edges start, how many it has, the edges, and the merge that ends each."""
        inner = np.full(self.n_tokens, -1)
        inner[made] = part
        token = edge = np.arange(self.n_tokens)
        ends = np.full(self.n_tokens, NEVER)
        found = []
        while len(edge):
            found.append((token, edge, ends))
            more = inner[edge] >= 0
            token, edge, ends = token[more], inner[edge[more]], edge[more]
        tokens, edges, ends = map(np.concatenate, zip(*found))
        order = np.argsort(tokens, kind="stable")
        counts = np.bincount(tokens, minlength=self.n_tokens)
        return np.cumsum(counts) - counts, counts, edges[order], ends[order]

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair, if it is compatible; a left of -1 is the start of a piece."""
        start_l, count_l, edge_l, ends_l = self.right_edges
        start_r, count_r, edge_r, ends_r = self.left_edges
        across = count_r[right]
        n = np.where(left < 0, 0, count_l[left] * across)
        pair = np.repeat(np.arange(len(left)), n)
        at_l, at_r = np.divmod(np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n), across[pair])
        at_l += start_l[left[pair]]
        at_r += start_r[right[pair]]
        keys = edge_l[at_l] * self.n_tokens + edge_r[at_r]
        maybe = np.flatnonzero(self.maybe[self._slot(keys)])
        place = np.searchsorted(self.keys, keys[maybe]).clip(max=len(self.keys) - 1)
        made = self.made[place]
        joins = ((self.keys[place] == keys[maybe]) & (made < ends_l[at_l[maybe]])
                 & (made <= ends_r[at_r[maybe]]))
        fits = np.ones(len(left), bool)
        fits[pair[maybe[joins]]] = False
        return fits


class Encoder:
    """Ids of texts.  A worker makes one and keeps it for all its batches."""

    def __init__(self, vocabulary: Vocabulary):
        self.special = vocabulary.special
        special_ids = set(vocabulary.special.values())
        ids = {t: i for i, t in enumerate(vocabulary.tokens) if t and i not in special_ids}
        self.size = np.array([*map(len, vocabulary.tokens), 0])  # the last is for -1, no token
        self.automaton = ahocorasick.Automaton()
        self.shorter = np.full(len(self.size), -1)
        for token, i in ids.items():
            self.automaton.add_word(token.decode("latin-1"), i)
            self.shorter[i] = next((ids[token[:n]] for n in range(len(token) - 1, 0, -1)
                                    if token[:n] in ids), -1)
        self.automaton.make_automaton()
        self.fits = Fits(vocabulary.merges, len(self.size))
        self.known: dict[str, bytes] = {}
        self.pieces = regex.compile(PIECES)
        self.splitter = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None

    def _longest(self, letters: str) -> np.ndarray:
        """The longest token that starts at each place, or -1."""
        found = np.fromiter(chain.from_iterable(self.automaton.iter(letters)), np.int32)
        last, token = found[::2], found[1::2]
        longest = np.full(len(letters) + 1, -1)
        # Of several tokens from one place, the longest ends last and so is the one that stays.
        longest[last + 1 - self.size[token]] = token
        return longest

    def encode_short(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece.  All pieces go on by one step at a time, so the longest sets the steps."""
        letters = BORDER.join(piece.encode().decode("latin-1") for piece in pieces) + BORDER
        longest, size = self._longest(letters), self.size
        stops = np.flatnonzero(np.frombuffer(letters.encode("utf-16-le"), np.uint16) == ord(BORDER))
        starts = np.concatenate(([0], stops[:-1] + 1))
        before = np.full(len(letters) + 1, -1)  # the token that ends at each place
        dead = np.zeros(len(letters) + 1, bool)
        at, stop = starts, stops
        token = longest[at]
        while len(at):
            none = token < 0
            end = at + size[token]
            good = ~(none | dead[end])
            good[good] = self.fits(before[at[good]], token[good])
            back = before[at]
            dead[at[none]] = True
            before[end[good]] = token[good]
            token = np.where(good, longest[end], np.where(none, back, self.shorter[token]))
            at = np.where(good, end, np.where(none, at - size[back], at))
            more = at < stop
            at, stop, token = at[more], stop[more], token[more]
        ids = np.full(len(letters), -1, np.int32)
        at, start = stops, starts
        while len(at):
            token = before[at]
            at = at - size[token]
            ids[at] = token
            more = at > start
            at, start = at[more], start[more]
        cuts = np.concatenate(([0], 4 * np.cumsum(ids >= 0)[stops])).tolist()
        data = ids[ids >= 0].tobytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_long(self, piece: str) -> bytes:
        """The ids of one piece of any length, in the same way."""
        longest, size, shorter = self._longest(piece.encode().decode("latin-1")).tolist(), self.size, self.shorter
        fits = lru_cache(SHORT * SHORT)(lambda *pair: bool(self.fits(*np.array(pair).reshape(2, 1))[0]))
        out = [-1]
        dead = set()
        at, token = 0, longest[0]
        while at < len(longest) - 1:
            while token >= 0 and (at + size[token] in dead or not fits(out[-1], token)):
                token = int(shorter[token])
            if token < 0:
                dead.add(at)
                token = out.pop()
                at -= int(size[token])
                continue
            out.append(token)
            at += int(size[token])
            token = longest[at]
        return array("i", out[1:]).tobytes()

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """The ids, as the bytes of 32-bit integers, of each piece."""
        ids, short = {}, []
        for piece in pieces:
            if len(piece) > SHORT:
                ids[piece] = self.encode_long(piece)
            else:
                short.append(piece)
        step = AT_A_TIME // SHORT
        short.sort(key=len)
        for i in range(0, len(short), step):
            ids.update(zip(short[i:i + step], self.encode_short(short[i:i + step])))
        return ids

    def encode_all(self, texts: Iterable[str | None]) -> pa.Array:
        """The ids of each text.

        No piece goes on past a space that follows another sign, so texts are cut there, and
        each word is looked up with the space before it.  Words not met before are encoded together.
        """
        cut: list[list] = []  # for each text, special tokens' ids and lists of words
        for text in texts:
            parts = self.splitter.split(text or "") if self.splitter else [text or ""]
            cut.append([array("i", [self.special[part]]).tobytes() if i % 2 else
                        CUT.split(part) if SPACES.search(part) else part.split(" ")
                        for i, part in enumerate(parts)])
        runs = [part for parts in cut for part in parts if isinstance(part, list)]
        used = {word for words in runs for word in words[1:]}
        new = {word: self.pieces.findall(" " + word) for word in used if word not in self.known}
        first = {words[0]: self.pieces.findall(words[0]) for words in runs}
        ids = self.encode_pieces({piece for found in (new, first) for pieces in found.values() for piece in pieces})
        known = self.known
        known.update((word, b"".join(map(ids.__getitem__, pieces))) for word, pieces in new.items())
        out = [b"".join(x for part in parts for x in (
            [part] if isinstance(part, bytes) else
            [*map(ids.__getitem__, first[part[0]]), *map(known.__getitem__, part[1:])])) for parts in cut]
        kept = known if len(known) <= REMEMBERED else used
        self.known = {word: known[word] for word in kept if len(word) <= SHORT}
        ends = np.cumsum([0, *map(len, out)]) // 4
        return pa.LargeListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(out), np.int32)))


class Decoder:
    """Texts of ids: all tokens' bytes in one string, and where each token starts in it."""

    def __init__(self, vocabulary: Vocabulary):
        self.data = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self.start = np.cumsum([0, *map(len, vocabulary.tokens)], dtype=np.int32)

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """Bytes that are no UTF-8 become U+FFFD; a null list gives an empty text."""
        counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        first = self.start[flat]
        size = self.start[flat + 1] - first
        ends = np.zeros(len(flat) + 1, np.int32)
        np.cumsum(size, out=ends[1:])
        take = np.repeat(first - ends[:-1], size)
        take += np.arange(ends[-1], dtype=np.int32)
        data = self.data.take(take).tobytes()
        cuts = ends[np.concatenate(([0], np.cumsum(counts)))]
        return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])],
                        pa.string())


def decoder(spark: SparkSession, vocabulary: Vocabulary):
    """A column function: token ids to text."""
    sent = spark.sparkContext.broadcast((vocabulary,))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tool = made_once(Decoder, sent)
        step = 256
        parts = [tool.decode_all(ids.slice(i, step)) for i in range(0, len(ids), step)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode


def coder(spark: SparkSession, vocabulary: Vocabulary):
    """A column function: text to its token ids and the text that they decode to.

    One function, as Spark would encode a second time for a decoder that takes the ids.
    """
    sent = spark.sparkContext.broadcast((vocabulary,))
    kind = pa.struct([("token_ids", pa.list_(pa.int32())), ("decoded_text", pa.string())])

    @F.arrow_udf("token_ids array<int>, decoded_text string")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        to_ids, to_text = made_once(Encoder, sent), made_once(Decoder, sent)
        for texts in batches:
            for part in slices(texts):  # each goes back at once, so that a worker holds no more
                ids = to_ids.encode_all(texts.slice(*part).to_pylist())
                yield pa.StructArray.from_arrays(
                    [ids.cast(kind[0].type), to_text.decode_all(ids)], fields=list(kind))

    return code


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the ids in decimal, joined by commas."""
    return F.sha2(F.array_join(ids, ",").cast("binary"), 256)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """docs with token_ids and decoded_text; columns of these names are replaced."""
    coded = unused(docs, "coded")
    return (docs.withColumn(coded, coder(docs.sparkSession, vocabulary)("text"))
            .withColumns({name: F.col(coded)[name] for name in ("token_ids", "decoded_text")})
            .drop(coded))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text they decode to."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, default_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
