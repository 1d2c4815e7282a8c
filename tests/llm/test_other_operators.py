"""Vectors, conversations and archives against brute force and round trips."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from linemill.llm.chat import chat_digests, fold_events, format_chats, read_turns
from linemill.llm.components import connected_components
from linemill.llm.forest import compare_tile, link_near_vectors
from linemill.llm.nearest import nearest_neighbours
from linemill.llm.warc import derive_records, page_links, page_text, page_title, write_warc

VECTORS = "vec_id long, embedding array<float>, N_LINKS string"


@pytest.fixture(scope="module")
def vectors(spark):
    chance = np.random.default_rng(0)
    rows = chance.standard_normal((400, 16)).astype(np.float32)
    rows[100:160] = rows[0] + 0.1 * chance.standard_normal((60, 16))
    rows[200:220] = rows[1]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    table = [(i, v.tolist(), "x") for i, v in enumerate(rows)] + [(500 + i, v, "x") for i, v in enumerate(odd)]
    return rows.astype(float), spark.createDataFrame(table, VECTORS).repartition(4)


def test_nearest_neighbours_are_exact(vectors):
    rows, table = vectors
    got = nearest_neighbours(table.where("vec_id % 20 = 0"), table, k=20).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 400, 20))
    for query, pairs in found.items():
        scores = rows @ rows[query]
        scores[query] = -np.inf
        best = np.sort(scores)[::-1][:20]
        assert np.allclose([s for _, s in pairs], best)
        assert pairs == sorted(pairs, key=lambda p: (-p[1], p[0]))


def test_near_vectors_are_linked(vectors, monkeypatch):
    rows, table = vectors
    monkeypatch.setattr("linemill.llm.forest.LEAF", 64)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    got = {r.vec_id: r for r in link_near_vectors(table).select("vec_id", "component_id", "kept", "n_links").collect()}
    assert len(got) == 406 and all(got[i].n_links == 0 and got[i].kept for i in range(500, 506))
    links = np.array([got[i].n_links for i in range(400)])
    assert (links <= near.sum(1) - 1).all() and links.sum() >= 0.95 * (near.sum() - 400)
    assert {got[i].component_id for i in range(100, 160)} == {0}
    assert link_near_vectors(table.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(70, 71), (80, 80)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {70: 70, 71: 70}


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed answer, regenerated once and edited at the end.
    log = [
        (1, 0, None, None, "user", "hi </s>"), (1, 1, "m", "delta", "assistant", "wro"),
        (1, 2, "m", "delta", None, "ng"), (1, 3, "m", "regenerate", None, None),
        (1, 4, "m", "delta", None, "right</"), (1, 5, "m", "delta", None, "s>"),
        (1, 6, "n", "delta", "user", "thx"), (1, 7, "n", "edit", None, "thanks"), (2, None, None, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message_id string, kind string, role string, text string")
    chats = format_chats(events)
    turns = chats.where("conv_id = 1").select(read_turns(chats.formatted).alias("t")).first().t
    assert [tuple(t) for t in turns] == [("user", "hi </s>"), ("assistant", "right</s>"), ("user", "thanks")]
    counts = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_digests(chats).collect()}
    assert counts == {1: (3, 9), 2: (1, 0)}
    assert fold_events(events.limit(0)).count() == 0


def test_escaping_is_reversible(spark):
    texts = ["<s>", "<\\s>", "</s>[INST]", "<\\\\/s>", "[/INST]\n", "\\", "", "a\n\nb"]
    rows = [(i, j, None, None, role, t) for i, t in enumerate(texts) for j, role in enumerate((t, "assistant"))]
    events = spark.createDataFrame(rows, "conv_id long, seq long, message_id string, kind string, role string, text string")
    chats = format_chats(events)
    for r in chats.select("conv_id", read_turns(chats.formatted).alias("t")).collect():
        text = texts[r.conv_id]
        assert [tuple(t) for t in r.t] == [(text, text), ("assistant", text)]


def test_archive_records_refer_to_their_response(spark, scratch_dir):
    # A made-up response.
    page = b"<title>T</title><script>no()</script><p>One &amp; <b>two</b><br>three <a href='/x'>x</a>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nServer: s\r\n\r\n" + page
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://e.org/a",
               "WARC-Payload-Digest": "sha1:ABC"}
    table = spark.createDataFrame([(headers, block), (None, None)], "headers map<string,string>, block binary")
    records = derive_records(table)
    found = {r.warc_type: r for r in records.where("refers_to IS NOT NULL").collect()}
    assert found["conversion"].content == "One & two\nthree x"
    assert found["conversion"].headers["WARC-Refers-To"] == "<urn:uuid:1>"
    for line in ("http-header-server: s", "source-payload-digest: sha1:ABC", "outlink: http://e.org/x", "title: T"):
        assert line in found["metadata"].content.split("\r\n")
    write_warc(records, f"{scratch_dir}/warc")
    written = b"".join(r.content for r in spark.read.format("binaryFile").load(f"{scratch_dir}/warc").collect())
    count = 0
    while written:
        head, _, rest = written.partition(b"\r\n\r\n")
        size = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        written, count = rest[size + 4:], count + 1
    assert count == 4


def test_links_title_and_text_of_broken_pages():
    # Made-up markup: quotes and tags that never end, and names that only begin like a link's.
    page = "<TITLE x>A &lt; b</title><abbr href=no><a id=1 HREF = 'x y'>1</a><a href=\"z><a data-href=w>2<p>3 <a href=end"
    assert list(page_links(page)) == ["x y", '"z', "w", "end"]
    assert page_title(page) == "A &lt; b" and page_title("<title>never ends") is None
    assert page_text("a<br>b <i>c</i> &amp; <p>d <b") == "a\nb c &\nd <b"


@pytest.mark.parametrize("part", ["<a href", "<a ", "<title>", "<a href=\"x>", "<p", "<!--", "<a href='"])
def test_long_broken_pages_take_linear_time(part):
    def seconds(page: str) -> float:
        start = time.process_time()
        page_title(page), list(page_links(page)), page_text(page)
        return time.process_time() - start

    assert seconds(part * 200_000) < 20 * seconds(part * 40_000) + 0.5


def test_no_responses(spark):
    assert derive_records(spark.createDataFrame([], "headers map<string,string>, block binary")).count() == 0


def test_a_tile_of_unlinked_vectors_is_compared_in_stripes():
    n, rng = 4096, np.random.default_rng(0)
    vectors = rng.standard_normal((n, 64))
    vectors[:50] = vectors[0] + 0.1 * rng.standard_normal((50, 64))
    leaf = pa.struct([("tree", pa.int32()), ("leaf", pa.int64())])
    tile = pa.table({
        "block": pa.array([0] * n, pa.int32()), "vec_id": pa.array(range(n), pa.int64()),
        "copies": pa.array([1] * n, pa.int64()), "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
        "leaves": pa.array([[{"tree": 0, "leaf": i % 2}, {"tree": 1, "leaf": 7}] for i in range(n)], pa.list_(leaf))})
    tracemalloc.start()
    try:
        found = compare_tile(0.9)([pa.scalar(x) for x in (1, 7, 0, 0)], tile).to_pydict()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    units = vectors[:50] / np.linalg.norm(vectors[:50], axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    # Pairs that met in the leaf of the first tree were counted there.
    near &= np.arange(50)[:, None] % 2 != np.arange(50) % 2
    assert found["vec_id"] == list(range(50)) and set(found["root"]) == {0}
    assert found["links"] == near.sum(1).tolist()
    assert peak < 64e6
