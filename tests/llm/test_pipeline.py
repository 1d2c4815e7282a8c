"""The stages from documents to tokens on small odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_text_operators import words

KIND = "doc_id long, text string, source string, n_chars long, kept string, SCORE string, drops int, n_lines int"


def test_stages_on_odd_rows(spark, scratch_dir):
    # Texts, labels and the insult are made up for the test.
    chance, line = random.Random(1), "This line stands in each of a good many documents."
    texts = [words(i, 60) + (" grimblat" if i % 6 == 0 else "") + "\n" + line for i in range(60)]
    texts += ["more " + texts[1], None, "", "\U0001f600 é"]
    rows = [(i, t, chance.choice("ab"), len(t or ""), "x", "y", 3, 4) for i, t in enumerate(texts)]
    rows += [rows[2], (None, words(90, 50), None, 1, "x", "y", 3, 4), (None, words(90, 50), None, 1, "x", "y", 3, 4)]
    docs = spark.createDataFrame(rows, KIND)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")

    clean = corpus_pipeline.drop_toxic(spark, docs, scratch_dir)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {None, *range(64)} - {i for i in range(60) if i % 6 == 0}
    lean = corpus_pipeline.drop_boilerplate(spark, docs, scratch_dir)
    assert [r.doc_id for r in lean.collect() if line in (r.text or "")] == [60] and lean.count() == docs.count()
    once = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir).collect()
    assert sorted(r.doc_id for r in once if r.doc_id is not None) == [i for i in range(64) if i != 60]
    assert sum(r.doc_id is None for r in once) == 2 and {(r.kept, r.SCORE, r.drops) for r in once} == {("x", "y", 3)}
    assert corpus_pipeline.mix(spark, docs, scratch_dir).columns == docs.columns
    tokens = corpus_pipeline.run(spark, scratch_dir)
    assert tokens.where("NOT decodes").count() == 0 < tokens.count()


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], KIND).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
