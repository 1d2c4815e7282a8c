"""SentencePiece BPE through a table of each prefix's last token.

Merging characters by score gives every prefix of a text one last token: the
one that ends there, starts where another prefix ends, and fits behind that
prefix's own last token.  Two tokens fit if merging their joined characters
gives the two of them again.  One pass of an Aho-Corasick automaton lists the
pieces that end at each place, so the table fills from left to right, without
ever going back; the ids are then read off it from the end.

Pieces hold a word mark only at their start, so texts are cut before each run
of marks and each Python worker keeps the ids of recent words, up to a fixed
number.  Rows are independent: Spark only maps.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.arrow import add_columns
from linemill.llm.columns import by_position, with_names

#: What stands for a space inside pieces.
MARK = "▁"
#: A rank behind all others.
NEVER = 1 << 30
#: Longest word, in characters, whose ids are remembered; how many are, and how many pairs of pieces.
WORD_CHARS, WORDS, PAIRS = 48, 400_000, 1_000_000


class PieceCodec:
    """Encode and decode with one model: byte-fallback BPE without text normalization."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        if processor.normalize(" a  ½ ") != f"{MARK}{MARK}a{MARK}{MARK}½{MARK}":
            raise ValueError("only models that keep texts as they are can be used")
        ids = range(processor.get_piece_size())
        spelled = {i: processor.id_to_piece(i) for i in ids}
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(processor.is_byte, self.byte_ids)):
            raise ValueError("the model has no pieces for single bytes")
        special = {i for i in ids if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)}
        self.ids = {spelled[i]: i for i in ids if i not in special}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("a piece of this model goes over the start of a word")
        # Smaller ranks merge first; a few pieces share one, and then the leftmost pair does.
        scores = Counter(processor.get_score(i) for i in self.ids.values())
        places = {score: place for place, score in enumerate(sorted(scores, reverse=True))}
        self.rank = {piece: places[processor.get_score(i)] for piece, i in self.ids.items()}
        self.tied = {piece for piece, i in self.ids.items() if scores[processor.get_score(i)] > 1}

        letters = set("".join(self.ids))
        # Merging never reaches a few pieces, so no text is encoded with them.
        self.halves = {piece: self.last_merge(piece) for piece in self.ids if len(piece) > 1}
        self.packed = {piece: self.pack([i]) for piece, i in self.ids.items() if self.halves.get(piece, True)}
        self.packed |= {c: self.bytes_of(c) for c in letters if c not in self.ids}
        self.finder = ahocorasick.Automaton()
        self.names = ["", *self.packed]  # pieces by number; the first stands for the start of a word
        self.codes = [b"", *self.packed.values()]
        for number, piece in enumerate(self.names[1:], 1):
            self.finder.add_word(piece, (number, len(piece)))
        self.finder.make_automaton()
        inside = re.escape("".join(sorted(letters - {MARK})))
        # A word with the marks before it, marks alone, or one character that no piece has.
        self.words_of = re.compile(f"{MARK}*[{inside}]+|{MARK}+|.", re.DOTALL).findall

        self.pieces = set(self.ids.values())
        self.said = {i: spelled[i].replace(MARK, " ").encode() for i in self.ids.values()}
        self.said |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.said |= {i: b"" if processor.is_control(i) else " ⁇ ".encode() for i in special - set(self.byte_ids)}
        self.words: dict[str, bytes] = {}
        self.fit: dict[int, bool] = {}

    @staticmethod
    def pack(ids: list[int]) -> bytes:
        return array("i", ids).tobytes()

    def bytes_of(self, text: str) -> bytes:
        return self.pack([self.byte_ids[b] for b in text.encode()])

    def merges(self, text: str) -> Iterator[list[str]]:
        """The parts of ``text`` before each merge by rank, from single characters on, and at the end."""
        parts = list(text)
        while True:
            yield parts
            ranks = [self.rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            if min(ranks, default=NEVER) == NEVER:
                return
            i = ranks.index(min(ranks))
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2:]]

    def last_merge(self, piece: str) -> list[str] | None:
        """The two pieces whose merge makes this one; None if merging never reaches it."""
        *_, before, after = self.merges(piece)
        return before if after == [piece] else None

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the characters of two pieces side by side gives the two again."""
        if left in self.tied or right in self.tied:
            *_, merged = self.merges(left + right)
            return merged == [left, right]
        return self.stay_apart(left, right)

    def stay_apart(self, left: str, right: str) -> bool:
        """Take the merges of two pieces back, latest first, looking for an earlier merge across the border."""
        before = NEVER
        while True:
            if self.rank.get(left + right, NEVER) < before:
                return False
            of_left = self.rank[left] if len(left) > 1 else -1
            of_right = self.rank[right] if len(right) > 1 else -1
            if of_left == of_right == -1:
                return True
            if of_left > of_right:
                before, left = of_left, self.halves[left][1]
            else:  # a merge across the border is further left, so it also wins a tie
                before, right = of_right + 1, self.halves[right][0]

    def encode_word(self, word: str) -> bytes:
        """Packed ids of one piece of text that ``words_of`` cuts out."""
        if word in self.packed:
            return self.packed[word]
        if len(word) == 1:
            return self.bytes_of(word)
        last: list[int | None] = [0, *[None] * len(word)]
        fit, size = self.fit.get, len(self.names)
        for end, (piece, length) in self.finder.iter(word):
            end += 1
            if last[end] is None:
                before = last[end - length]
                if before is not None:
                    fits = fit(before * size + piece)
                    if fits is None:
                        fits = self.remember_fit(before, piece)
                    if fits:
                        last[end] = piece
        found, end = [], len(word)
        while end:
            found.append(self.codes[last[end]])
            end -= len(self.names[last[end]])
        return b"".join(reversed(found))

    def remember_fit(self, left: int, right: int) -> bool:
        """``fits`` by piece numbers; anything fits at the start of a word."""
        if len(self.fit) >= PAIRS:
            self.fit.clear()
        fits = not left or self.fits(self.names[left], self.names[right])
        self.fit[left * len(self.names) + right] = fits
        return fits

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed 32-bit integers; an empty text has none."""
        if not text:
            return b""
        ids, words = [], self.words
        for word in self.words_of(MARK + text.replace(" ", MARK)):
            known = words.get(word)
            if known is None:
                known = self.encode_word(word)
                if len(word) <= WORD_CHARS:
                    if len(words) >= WORDS:
                        words.clear()
                    words[word] = known
            ids.append(known)
        return b"".join(ids)

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, without the space that encoding puts first.

        Bytes that are no UTF-8 become U+FFFD, each by itself.
        """
        said = b"".join(map(self.said.__getitem__, ids))
        if said.startswith(b" ") and next(i for i in ids if self.said[i]) in self.pieces:
            said = said[1:]
        try:
            return said.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", said.decode(errors="surrogateescape"))


_CODECS: dict[str, PieceCodec] = {}


def codec_of(name: str, model) -> PieceCodec:
    """This worker's codec for a broadcast model, built once."""
    if name not in _CODECS:
        _CODECS.clear()
        _CODECS[name] = PieceCodec(model.value)
    return _CODECS[name]


class PieceTokenizer:
    """Encode and decode columns with one SentencePiece model.

    The model file (under a megabyte, whatever the data) is read once on the
    driver and broadcast.  Its default place is the folder that the environment
    names in TOKENIZER_DIR.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
            model = file.read()
        self.model = spark.sparkContext.broadcast(model)
        self.name = hashlib.sha256(model).hexdigest()

    def encode_and_decode(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``tokens``, the ids of ``text``, and ``decoded``, the text they stand for.

        Null and empty texts have no tokens.  Strings such as ``<s>`` are
        ordinary text.  Rows are mapped one by one, so repeated rows stay; other
        columns are kept, but for two of the added names.
        """
        frame, at = by_position(docs, "text")
        model, name, column = self.model, self.name, at["text"]

        def of_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            codec = codec_of(name, model)
            packed = [codec.encode(text.as_py() or "") for text in batch.column(column)]
            ids = np.frombuffer(b"".join(packed), np.int32)
            ends = np.array([0, *accumulate(len(p) // 4 for p in packed)], np.int32)
            decoded = [codec.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(decoded, pa.string())]

        made = add_columns(frame, "made_tokens array<int>, made_decoded string", of_batch)
        return with_names(made, docs.columns, tokens=F.col("made_tokens"), decoded=F.col("made_decoded"))
