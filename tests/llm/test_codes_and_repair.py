"""Piece tokens, vector codes and conversation repair against plain versions of the same results."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from linemill.llm.pieces import PieceCodec, PieceTokenizer
from linemill.llm.repair import DELETE, INSERT, NAMES, NEXT, REROLE, Turn, cheapest_repair, repair_conversations
from linemill.llm.vector_codes import VectorCoder


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def odd_texts(count: int) -> list[str]:
    chance = random.Random(7)
    parts = ["▁", " ", "  ", "     ", "a", "the", "ing", "\n", "\t", "\r", "é", "漢", "😀", "\0", "</s>", "<s>",
             "<0x0A>", "<unk>", "٣", "1", "23", ".", "́", "안녕"]
    return ["".join(chance.choices(parts, k=chance.randrange(40))) for _ in range(count)] + [
        " " * n + tail for n in range(70) for tail in ("", "the", "漢")]


def test_pieces_equal_the_library(model):
    ours, theirs = PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in odd_texts(5000):
        ids = theirs.encode(text)
        assert np.frombuffer(ours.encode(text), np.int32).tolist() == ids, repr(text)
        assert ours.decode(ids) == theirs.decode(ids), repr(text)


def test_piece_columns_of_odd_rows(spark, model):
    theirs = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [None, "", "Two words", "Two words", "long " * 50_000]
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, TEXT string, tokens int")
    found = PieceTokenizer(spark).encode_and_decode(docs)
    assert found.columns == ["doc_id", "text", "TEXT", "tokens", "decoded"]
    rows = {r[0]: (r[3], r[4]) for r in found.collect()}
    assert rows == {i: (theirs.encode(t or ""), t or "") for i, t in enumerate(texts)}
    assert PieceTokenizer(spark).encode_and_decode(docs.limit(0)).count() == 0


def plain_codes(vectors: list, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    points = np.floor(np.array(vectors, np.float64) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].swapaxes(0, 1).copy()
    for last in range(rounds + 1):
        away = ((points[:, :, None] - books) ** 2).sum(3)
        owner = away.argmin(2)
        if last == rounds:
            return owner, away.min(2).sum(1), books
        for part, entry in np.ndindex(books.shape[:2]):
            mine = points[owner[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(0) // len(mine)


@pytest.mark.parametrize("count", [1, 5, 700])
def test_vector_codes_equal_plain_comparison(spark, count):
    chance = np.random.default_rng(count)
    middles = chance.normal(size=(30, 16))
    vectors = [[float(np.float32(x)) for x in middles[i % 30] + 0.1 * chance.normal(size=16)] for i in range(count)]
    vectors[count // 2:] = vectors[:count - count // 2]  # half of them twice
    nan, inf = float("nan"), float("inf")
    bad = [None, [nan] * 16, [inf] * 16, [None] * 16]
    table = spark.createDataFrame(
        [(i, v, "x", 5) for i, v in enumerate(vectors + bad)], "vec_id long, embedding array<float>, name string, code int")
    coder = VectorCoder(table.repartition(3), parts=4, entries=6, rounds=3)
    owner, error, books = plain_codes(vectors, 4, 6, 3)
    assert (coder.codebooks == books).all()
    got = coder.encode()
    assert got.columns == ["vec_id", "name", "code", "error"]
    assert {tuple(r) for r in got.collect()} == {
        (i, "x", bytes(row.tolist()).hex(), int(error[i])) for i, row in enumerate(owner)}


def test_no_vectors_and_vectors_that_do_not_fit(spark):
    kind = "vec_id long, embedding array<float>"
    assert VectorCoder(spark.createDataFrame([(1, None)], kind)).encode().count() == 0
    with pytest.raises(ValueError, match="one length"):
        VectorCoder(spark.createDataFrame([(1, [1.0] * 12)], kind))


def every_repair(turns: list[Turn], last: int = 0, inserted: int = 0) -> list[tuple[int, str]]:
    """All repairs with at most two insertions in a row, as (cost, audit)."""
    found = [(0, "")] if not turns and last in (0, 3) else []

    def then(name: str, cost: int, rest: list[Turn], role: int, inserts: int = 0) -> None:
        found.extend((cost + c, name + a) for c, a in every_repair(rest, role, inserts))

    if inserted < 2:
        then("I", INSERT, turns, NEXT[last], inserted + 1)
    if turns:
        turn, *rest = turns
        then("D", DELETE, rest, last)
        if turn.fault not in ("blank", "duplicate"):
            left = int(turn.fault == "truncated")
            then("R", REROLE + left, rest, NEXT[last])
            if turn.role == NAMES[NEXT[last]]:
                then("K", left, rest, NEXT[last])
            if turn.role == "system" and last == 0:
                then("K", left, rest, 1)
    return found


def test_repair_is_the_best_of_all():
    chance = random.Random(2)
    for _ in range(300):
        turns = [Turn(chance.choice(["user", "assistant", "system", "tool"]), "x",
                      chance.choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(chance.randrange(5))]
        assert cheapest_repair(turns) == min(every_repair(turns))


def test_repair_of_odd_conversations(spark):
    # Made-up chats: a missing and a repeated turn, nulls, and one that was never said.
    chats = [
        (1, [(0, "system", "Be kind."), (1, "user", "Hi."), (1, "user", "Hi."), (4, "assistant", "Hello")]),
        (2, [(None, None, None), (3, "assistant", "Yes.")]), (3, []), (4, None),
        (5, [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(6000)])]
    kind = "conv_id long, turns array<struct<turn: long, role: string, text: string>>, COST string"
    table = spark.createDataFrame([(i, t, "extra") for i, t in chats], kind)
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    said = {i: [tuple(t) for t in r.repaired] for i, r in got.items()}
    assert said[1] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello")]
    assert (got[1].gaps, got[1].duplicate, got[1].truncated, got[1].illegal, got[1].cost, got[1].audit) == (
        2, 1, 1, 1, 4, "KKDK")
    assert (got[2].blank, got[2].cost, got[2].audit) == (1, 5, "DIK") and said[2] == [("user", ""), ("assistant", "Yes.")]
    assert said[3] == said[4] == [] and got[4].audit == "" and got[4].cost == 0
    assert got[5].cost == 0 and len(said[5]) == 6000
