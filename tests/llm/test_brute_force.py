"""Line dedup, chat folding and source targets against plain Python on random small rows."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linemill.llm.chat import fold_events, format_chats, read_turns
from linemill.llm.line_dedup import drop_common_lines
from linemill.llm.mixing import mix_plan
from linemill.llm.near_dedup import SLOTS, compare_crowd

BLANKS = " \t\n\v\f\r"


def plainly_without_common_lines(docs: dict[int, str]) -> dict[int, str]:
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(BLANKS).translate(upper)
    holders = defaultdict(set)
    for i, text in docs.items():
        for line in text.split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    gone = lambda i, line: len(holders.get(key(line), ())) >= 5 and i != max(holders[key(line)])
    return {i: "\n".join(line for line in text.split("\n") if not gone(i, line)) for i, text in docs.items()}


def test_line_dedup_keeps_exactly_the_other_lines(spark):
    chance = random.Random(11)
    lines = [f"Line {i} is long enough to count as a common line." for i in range(12)] + [
        "short", "", " \t", "É" * 39, "É" * 40, "k" * 40 + " "]
    texts = {i: "\n".join(
        chance.choice(["", "  ", "\t"]) + chance.choice([str.upper, str.lower, str])(chance.choice(lines)) + chance.choice(["", " \r"])
        for _ in range(chance.randrange(8))) for i in range(60)}
    texts[60] = "\n".join(lines * 2000)  # a long text
    df = spark.createDataFrame([(i, t) for i, t in texts.items()] + [(3, texts[3])], "doc_id long, text string")
    got = drop_common_lines(df).select("doc_id", "text").collect()
    assert {r.doc_id: r.text for r in got} == plainly_without_common_lines(texts) and len(got) == len(texts) + 1


def test_chats_are_folded_like_a_log_read_in_order(spark):
    # Made-up logs: streamed pieces, discarded drafts and edits of a few chats.
    chance, events, want = random.Random(12), [], defaultdict(list)
    for chat in range(30):
        seq = 0
        for message in range(chance.randrange(1, 6)):
            role, said = chance.choice(["user", "assistant", "system"]), ""
            for step in range(chance.randrange(1, 7)):
                kind = chance.choice(["delta", "delta", "edit", "regenerate"])
                text = chance.choice(["", "a", "</s>", "[INST]", "<\\/s>", "é\n", None])
                said = (said if kind == "delta" else "") + (text or "")
                events.append((chat, seq, f"m{message}", kind, role if step == 0 else None, text))
                seq += 1
            want[chat].append((role, said))
    chance.shuffle(events)
    log = spark.createDataFrame(events, "conv_id long, seq long, message_id string, kind string, role string, text string")
    folded = defaultdict(list)
    for r in fold_events(log).orderBy("conv_id", "seq").collect():
        folded[r.conv_id].append((r.role, r.text))
    assert folded == want
    read = format_chats(log).select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == want


@pytest.mark.parametrize("length", [0, 1, 6, 400])
def test_crowd_links_are_those_of_all_pairs(length):
    chance, ids = random.Random(length), list(range(12))
    base = [f"w{i}" for i in range(length)]
    texts = []
    for i in ids:  # some of them near each other, some not
        edited = list(base)
        for _ in range(i * length // 150):
            edited[chance.randrange(length)] = f"x{chance.random()}"
        texts.append(" ".join(edited))
    tile = pa.table({"low": [0] * 12, "high": [1] * 12, "doc_id": ids, "component": ids, "block": [i % 2 for i in ids],
                     "alone": [True] * 12, "text": texts})
    rarity = SimpleNamespace(value=np.ones(SLOTS, np.float32))
    got = compare_crowd(rarity, 0.8)(tile)

    shingles = [{" ".join(t.split()[k:k + 5]) for k in range(max(1, len(t.split()) - 4))} - {""} for t in texts]
    near = lambda a, b: (union := len(shingles[a] | shingles[b])) and len(shingles[a] & shingles[b]) >= 0.8 * union
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids[::2]:
            for b in ids[1::2]:
                if near(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    linked = dict(zip(got["a"].to_pylist(), got["b"].to_pylist()))
    if length:
        assert {i: linked.get(i, i) for i in ids} == root and len(set(root.values())) < 12


def plain_targets(sizes: dict) -> dict:
    """Shares by weight 3, 1, 2 and so on; what goes beyond twice a source's size is dealt again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, full = Fraction(3 * sum(sizes.values()), 2), {}
    while True:
        open_ = {s: w for s, w in weights.items() if s not in full}
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = {s: Fraction(2 * sizes[s]) for s in share if share[s] > 2 * sizes[s]}
        if not over:
            return full | share
        full |= over
        left -= sum(over.values())


def test_targets_of_uneven_sources(spark):
    chance = random.Random(13)
    sources = ["b", "a", None, "B", "é", "zz", "c"]
    docs = [(i, "w " * chance.randrange(1, 60), sources[int(chance.random() ** 3 * 7)]) for i in range(500)]
    docs += [(500, None, "a"), (501, "   x", "b"), (501, "   x", "b")]
    sizes = defaultdict(int)
    for _, text, source in docs:
        sizes[source] += len([w for w in (text or "").split(" ") if w])
    plan = mix_plan(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    want = plain_targets(sizes)
    assert len(plan) == len(docs)
    assert {r.source: r.source_size for r in plan} == sizes
    for r in plan:
        assert r.target == pytest.approx(float(want[r.source])) and 0 <= r.copies <= 2
    for source, target in want.items():
        taken = sum(r.copies * r.size for r in plan if r.source == source)
        assert abs(taken - target) <= 2 * 60
