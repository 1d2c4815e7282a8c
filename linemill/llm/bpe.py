"""Byte-level BPE in linear time, exactly as merging by rank would give it.

A byte string maps one to one to a Latin-1 string, so an Aho-Corasick
automaton over the vocabulary finds every token at every position in one
pass.  The encoder takes the longest token at each position and steps back
to a shorter one when two neighbours don't fit: two tokens may stand next to
each other exactly if merging their joined bytes by rank gives the two of
them again.  An encoding whose neighbours all fit is the encoding that
merging gives, and a position from which no fitting token leads on never has
to be tried twice.  The answer for each pair of tokens is remembered.

Rows are independent, so Spark only maps.  Each Python worker keeps the
encodings of recent words, up to a fixed number.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.arrow import add_columns
from linemill.llm.columns import by_position, with_names

#: How text is split before encoding; tokens never cross a match.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Longest word, in characters, whose encoding is remembered, and how many are.
WORD_CHARS, WORDS = 48, 400_000
#: Pairs of tokens whose answer is remembered.
TOKEN_PAIRS = 1_000_000
#: A space that no visible character follows.
LOOSE_SPACE = re.compile(r" (?!\S)").search


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Remembered(dict):
    """Results of a function, kept for short strings and up to a fixed number."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> bytes:
        value = self.function(key)
        if len(key) <= WORD_CHARS:
            if len(self) >= WORDS:
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Encode and decode with one rank table.

    Encodings are packed little-endian 32-bit token ids, so that those of
    words can be joined as bytes.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.fit: dict[int, bool] = {}
        self.finder = ahocorasick.Automaton()
        for token, i in ranks.items():
            self.finder.add_word(token.decode("latin-1"), (i, len(token)))
        self.finder.make_automaton()
        self.lengths = {i: len(token) for token, i in ranks.items()}
        # Of each token the longest other one that it starts with, or -1.
        self.shorter = {i: next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), -1)
                        for token, i in ranks.items()}
        self.split = regex.compile(SPLIT).findall
        self.words = Remembered(self.encode_word)
        self.spaced = Remembered(self.encode_spaced)

    def last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``.

        None for single bytes and for tokens that merging never reaches.
        """
        if token not in self.halves:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(a + b, token), i)
                              for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank >= token:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = (
                (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None)
        return self.halves[token]

    def reachable(self, token: int) -> bool:
        return len(self.tokens[token]) == 1 or self.last_merge(token) is not None

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the two again.

        Undoes their merges, latest first.  If at some stage the tokens that
        touch could have been joined before the merge just undone, merging
        would have joined them, and the two tokens can't stand side by side.
        """
        pair = left * len(self.ranks) + right
        known = self.fit.get(pair)
        if known is None:
            if len(self.fit) >= TOKEN_PAIRS:
                self.fit.clear()
            known = self.reachable(left) and self.reachable(right) and self._fits(left, right)
            self.fit[pair] = known
        return known

    def _fits(self, left: int, right: int) -> bool:
        before = len(self.ranks)
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < before:
                return False
            undo_left, undo_right = self.last_merge(left), self.last_merge(right)
            if undo_left and (left > right or not undo_right):
                before, left = left, undo_left[1]
            elif undo_right:
                # Of equal ranks the leftmost is merged first.
                before, right = right + 1, undo_right[0]
            else:
                return True

    def encode_word(self, word: str) -> bytes:
        """One match of the split pattern."""
        data = word.encode()
        i = self.ranks.get(data)
        return array("I", [i] if i is not None else self.backtrack(data)).tobytes()

    def backtrack(self, data: bytes) -> list[int]:
        """Token ids of one word that is no token itself."""
        size = len(data)
        longest = [-1] * (size + 1)  # the longest token from each position on
        for last, (i, length) in self.finder.iter(data.decode("latin-1")):
            longest[last + 1 - length] = i
        usable = bytearray(b"\x01") * (size + 1)
        lengths, shorter, fit, count = self.lengths, self.shorter, self.fit.get, len(self.ranks)
        chosen: list[int] = []
        at, i = 0, longest[0]
        while at < size:
            while i >= 0:
                end = at + lengths[i]
                if usable[end]:
                    fits = not chosen or fit(chosen[-1] * count + i)
                    if fits is None:
                        fits = self.fits(chosen[-1], i)
                    if fits:
                        chosen.append(i)
                        at, i = end, longest[end]
                        break
                i = shorter[i]
            else:
                usable[at] = 0
                if not chosen:
                    raise ValueError("the vocabulary lacks a byte of this text")
                at -= lengths[chosen[-1]]
                i = shorter[chosen.pop()]
        return chosen

    def encode_chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(chunk)))

    def encode_spaced(self, chunk: str) -> bytes:
        """A chunk with the space before it; a single word isn't remembered twice."""
        words = self.split(" " + chunk)
        return self.encode_word(words[0]) if len(words) == 1 else b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """Packed token ids of a text.

        The split pattern always starts a match at a space before a visible
        character.  So texts are cut there first, and most chunks are words
        that were seen before.
        """
        if LOOSE_SPACE(text):
            return self.encode_chunk(text)
        first, *spaced = text.split(" ")
        return self.encode_chunk(first) + b"".join(map(self.spaced.__getitem__, spaced))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_ENCODERS: dict[str, Encoder] = {}


def encoder_of(name: str, ranks) -> Encoder:
    """This worker's encoder for a broadcast rank table, built once."""
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = Encoder(ranks.value)
    return _ENCODERS[name]


def vocabulary_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Tokenizer:
    """Encode and decode columns with one vocabulary.

    The rank table (some megabytes, whatever the data) is read once on the
    driver and broadcast.
    """

    def __init__(self, spark, path: str | None = None):
        ranks = read_ranks(path or vocabulary_path())
        self.ranks = spark.sparkContext.broadcast(ranks)
        # Named by content: a worker that has met the vocabulary keeps its encoder.
        self.name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    def encode(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``tokens``: the ids of ``text`` as little-endian 32-bit integers.

        Null and empty texts have no tokens.  Special tokens' strings are
        ordinary text.  All other columns are kept.
        """
        return self._map(docs, "text", lambda e, x: [e.encode(x or "")], "tokens")

    def decode(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``decoded``: the bytes that ``tokens`` stand for; null gives none."""
        return self._map(docs, "tokens", lambda e, x: [e.decode(x or b"")], "decoded")

    def encode_and_decode(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``tokens`` of ``text`` and ``decoded``, the bytes that those stand for.

        One pass: chained, the two steps would hold two Python workers per task.
        """
        def both(encoder: Encoder, text: str | None) -> list[bytes]:
            tokens = encoder.encode(text or "")
            return [tokens, encoder.decode(tokens)]

        return self._map(docs, "text", both, "tokens", "decoded")

    def _map(self, docs: DataFrame, column: str, one, *added: str) -> DataFrame:
        frame, at = by_position(docs, column)
        ranks, encoder_name, name = self.ranks, self.name, at[column]

        def of_batch(batch: pa.RecordBatch) -> Iterable[pa.Array]:
            encoder = encoder_of(encoder_name, ranks)
            rows = [one(encoder, x.as_py()) for x in batch.column(name)]
            return [pa.array(values, pa.binary()) for values in zip(*rows)]

        made = add_columns(frame, ", ".join(f"made_{a} binary" for a in added), of_batch)
        return with_names(made, docs.columns, **{a: F.col(f"made_{a}") for a in added})
