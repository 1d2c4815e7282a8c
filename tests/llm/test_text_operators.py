"""Operators on documents against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from linemill.llm import bpe, repeats, toxicity
from linemill.llm.line_dedup import drop_common_lines
from linemill.llm.mixing import mix_plan, mix_sources
from linemill.llm.near_dedup import mark_near_duplicates
from linemill.llm.repeats import drop_repeats, first_equal

DOCS = "doc_id long, text string, source string, TEXT string, n_lines long"


def documents(spark, texts, sources=None):
    """Rows with extra columns whose names clash with needed and with added ones."""
    rows = [(i, t, (sources or ["s"] * len(texts))[i], "other", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def words(seed: int, count: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghij", k=5)) for _ in range(count))


def test_common_lines_go_except_from_the_last_document(spark):
    shared = "This line is in every one of these documents."
    texts = [f"{i}\n  {shared.upper() if i % 2 else shared}\t\nend" for i in range(6)] + [None, "", "short"]
    got = {r.doc_id: r for r in drop_common_lines(documents(spark, texts)).select(
        "doc_id", "n_dropped", F.col("n_lines"), F.expr("*")).select("doc_id", "n_dropped", "n_lines").collect()}
    assert [got[i].n_dropped for i in range(9)] == [1] * 5 + [0] * 4
    assert [got[i].n_lines for i in range(9)] == [3] * 6 + [1] * 3
    assert drop_common_lines(documents(spark, texts).limit(0)).count() == 0


def test_mix_keeps_to_targets_and_limits(spark):
    sources = [["a", "b", "c", None][i % 4] for i in range(400)]
    docs = documents(spark, [words(i, 20 + i % 30) for i in range(399)] + [None], sources)
    plan = mix_plan(docs).select("source", "size", "target", "source_size", "copies").collect()
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(1.5 * sum(r.size for r in plan))
    for source in ("a", "b", "c", None):
        rows = [r for r in plan if r.source == source]
        assert sum(r.copies * r.size for r in rows) == pytest.approx(rows[0].target, rel=0.03)
        assert rows[0].target <= 2 * rows[0].source_size and max(r.copies for r in rows) <= 2
    assert mix_sources(docs).count() == sum(r.copies for r in plan)
    assert mix_sources(docs.limit(0)).count() == 0


def test_bpe_equals_the_reference_tokenizer():
    ranks = bpe.read_ranks(bpe.vocabulary_path())
    ours, theirs = bpe.Encoder(ranks), tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "1", "²", "é", "漢", "😀", "<|endoftext|>"]
    chance = random.Random(1)
    for text in ["", "ab" * 5000, *("".join(chance.choices(pieces, k=12)) for _ in range(3000))]:
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()


def test_bpe_in_one_pass_equals_two(spark):
    texts = ["two words, two words", None, "", "  \n x" * 3000, "é漢😀"]
    docs, tokenizer = documents(spark, texts), bpe.Tokenizer(spark)
    once = tokenizer.encode_and_decode(docs).select("doc_id", "tokens", "decoded").collect()
    twice = tokenizer.decode(tokenizer.encode(docs)).select("doc_id", "tokens", "decoded").collect()
    assert sorted(once) == sorted(twice)
    assert [bytes(r.decoded).decode() for r in sorted(once)] == [t or "" for t in texts]
    assert tokenizer.encode_and_decode(docs.limit(0)).count() == 0


def test_near_duplicates_are_grouped(spark):
    base = words(1, 200).split()
    edited = [" ".join(base[:k * 30] + ["changed"] + base[k * 30 + 1:]) for k in range(1, 6)]
    texts = [" ".join(base), *edited, words(2, 200), words(3, 3), words(3, 3).upper(), None, "", words(4, 4)]
    got = {r.doc_id: (r.group_id, r.kept) for r in mark_near_duplicates(documents(spark, texts)).select(
        "doc_id", "group_id", "kept").collect()}
    assert [got[i][0] for i in range(12)] == [0] * 6 + [6, 7, 7, 9, 10, 11]
    assert [i for i in got if got[i][1]] == [i for i in got if got[i][0] == i]
    assert mark_near_duplicates(documents(spark, texts).limit(0)).count() == 0


@pytest.fixture(params=["true", "false"])
def joined_ranges(spark, request):
    """Small ranges joined into one task, then left in several, with their borders between equal rows."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_repeated_strings_are_cut_like_brute_force(spark, joined_ranges):
    chance, long = random.Random(5), words(9, 60)
    texts = [long, "x" + long[40:260] + "é" * 80, "ab" * 200, None, "", long, words(8, 10) + long[:99]]
    texts += [words(i, 20) + long[a:a + 150] + words(i + 50, 9) for i, a in ((i, chance.randrange(200)) for i in range(20))]
    seen, wanted = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            window = data[k:k + 100]
            gone[k:k + 100] |= window in seen
            seen.add(window)
        wanted[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    got = {r.doc_id: bytes(r.kept) for r in drop_repeats(documents(spark, texts)).select("doc_id", "kept").collect()}
    assert got == wanted


def test_blind_tries_find_equal_windows():
    data = bytes(random.Random(2).choices(b"ab", k=300)) * 3
    starts = np.arange(len(data) - 99)
    first: dict[bytes, int] = {}
    wanted = [first.setdefault(data[i:i + 100], i) for i in starts.tolist()]
    assert first_equal(data, starts).tolist() == wanted


def test_toxicity_reads_gapped_insults(spark):
    # The insults and the labels are made up for the test.
    chance, insults = random.Random(3), ["grimblat", "zworpel", "kruntzig"]
    texts, labels = [], []
    for i in range(300):
        text = words(i, 40).split()
        if i % 5 == 0:
            text.insert(chance.randrange(40), chance.choice(insults))
        texts.append(" ".join(text))
        labels.append(int(i % 5 == 0))
    model = toxicity.fit(list(map(toxicity.Sample.of, texts, labels)), landmarks=60)
    bad = model.scores(["so grimblat", "z.w.o.r.p.e.l", "k r u n t z i g", "grimmblat"])
    good = model.scores([words(i, 50) for i in range(900, 950)] + [""])
    assert (bad >= 0.5).all() and (good < 0.5).all()
    scored = toxicity.score_toxicity(documents(spark, [None, "", "a grimblat"]), model)
    assert [r.predicted for r in scored.orderBy("doc_id").select("predicted").collect()] == [0, 0, 1]


def test_toxicity_reads_insults_with_a_letter_put_in():
    # The insults and the labels are made up for the test.
    chance, insults = random.Random(4), ["zwop", "grimb", "krunt", "vix"]
    texts = [words(i, 40) + (" " + chance.choice(insults) if i % 5 == 0 else "") for i in range(400)]
    model = toxicity.fit([toxicity.Sample.of(text, i % 5 == 0) for i, text in enumerate(texts)])
    for insult in insults:
        for at in range(1, len(insult)):
            spelled = [insult[:at] + chr(97 + k) + insult[at:] for k in range(26)]
            assert (model.scores(spelled) >= 0.5).mean() > 0.8, (insult, at)
    assert (model.scores([words(i, 50) for i in range(900, 950)]) < 0.5).all()


def test_labels_of_one_kind_or_none_give_a_constant_model(spark):
    docs = documents(spark, ["one text", "another", None, ""])
    for toxic, predicted in ((0, 0), (1, 1), (None, 0)):
        labels = spark.createDataFrame([(i, toxic) for i in range(4)], "doc_id long, toxic int")
        scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).select("score", "predicted").collect()
        assert {r.predicted for r in scored} == {predicted} and all(0 <= r.score <= 1 for r in scored)
    nothing = toxicity.train(docs.limit(0), labels.limit(0))
    assert toxicity.score_toxicity(docs.limit(0), nothing).count() == 0


def test_edges_of_a_passage_in_every_document(spark, joined_ranges):
    shared = words(1, 60)
    texts = [words(i + 10, 20) + shared + words(i + 500, 20) for i in range(200)]
    docs = documents(spark, texts + texts[:50])
    got = {r.doc_id: r for r in drop_repeats(docs.union(docs.limit(20))).select("doc_id", "n_removed", "n_bytes").collect()}
    assert got[0].n_removed == 0
    assert all(len(shared) <= got[i].n_removed < len(shared) + 10 for i in range(1, 200))
    assert all(got[i].n_removed == got[i].n_bytes for i in range(200, 250))
    assert drop_repeats(docs.limit(0)).count() == 0


def test_a_crowded_anchor_is_sorted_in_slices(monkeypatch):
    monkeypatch.setattr(repeats, "SLICE", 3000)
    sizes, sort = [], repeats.repeats_among
    monkeypatch.setattr(repeats, "repeats_among", lambda rows, names: sizes.append(len(rows)) or sort(rows, names))
    runs = [(words(i, 4) + words(0, 20) + words(i + 500, 1)).encode() for i in range(300)]
    batches = [pa.RecordBatch.from_pydict({
        "anchor": [7] * 10, "doc_id": range(i, i + 10), "start": [0] * 10, "bytes": runs[i:i + 10]})
        for i in range(0, 300, 10)]
    found = [r for b in repeats.sort_windows(iter(batches)) for r in b.to_pylist()]
    places = [(r["doc_id"], s) for r in found for s in range(r["start"], r["stop"] - 99)]
    assert sorted(places) == [(i, s) for i, run in enumerate(runs) for s in range(len(run) - 99)]
    assert len(sizes) > 5 and max(sizes) <= 30
    # A window is left over once from each slice at most.
    left = [runs[r["doc_id"]][r["start"]:r["stop"]] for r in found if r["one"] is not None]
    assert max(map(left.count, left)) == len(sizes)


def test_windows_at_the_edges_of_a_common_passage_are_settled_in_their_slice(monkeypatch):
    monkeypatch.setattr(repeats, "SLICE", 3000)
    # Before, after or around the anchor the texts differ; some are the same again.
    anchor, chance = words(0, 6)[:32].encode(), random.Random(8)
    sides = [(words(chance.randrange(40), 12)[:68], words(chance.randrange(40) + 99, 12)[:68]) for _ in range(100)]
    sides += [(words(i + 200, 12)[:68], words(1, 12)[:68]) for i in range(200)]
    sides += [(words(1, 12)[:68], words(i + 500, 12)[:68]) for i in range(200)]
    chance.shuffle(sides)
    texts = [a.encode() + anchor + b.encode() for a, b in sides]
    runs = [{"anchor": 7, "doc_id": i, "start": 0, "lead": 68, "bytes": text} for i, text in enumerate(texts)]
    seen, wanted = {}, set()
    for i, text in enumerate(texts):
        for k in range(69):
            if seen.setdefault(text[k:k + 100], (i, k)) != (i, k):
                wanted.add((i, k))

    found = set()
    for ahead in (True, False):
        runs.sort(key=lambda r: r["bytes"][r["lead"]:] if ahead else r["bytes"][:r["lead"]][::-1])
        batches = [pa.RecordBatch.from_pylist(runs[i:i + 10]) for i in range(0, len(runs), 10)]
        rows = [r for b in repeats.settle_windows(ahead)(iter(batches)) for r in b.to_pylist()]
        found |= {(r["doc_id"], k) for r in rows if r["anchor"] is None for k in range(r["start"], r["stop"] - 99)}
        runs = [r for r in rows if r["anchor"] is not None]
        assert all(texts[r["doc_id"]][r["start"]:r["stop"]] == r["bytes"] for r in runs)
    left = {}
    for r in sorted(runs, key=lambda r: (r["doc_id"], r["start"])):
        for k in range(r["start"], r["stop"] - 99):
            if left.setdefault(texts[r["doc_id"]][k:k + 100], (r["doc_id"], k)) != (r["doc_id"], k):
                found.add((r["doc_id"], k))
    assert found == wanted
    # Of 34,500 windows, nearly all different, no more are left than the first and last runs of the 25 slices have.
    assert sum(len(r["bytes"]) - 99 for r in runs) <= 25 * 2 * 69
