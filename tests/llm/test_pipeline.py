"""The corpus pipeline on small rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, n_words string, target string, kept string, copy string, row string"


def _text(rng: random.Random, words: int) -> str:
    return "\n".join(" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(10)) for _ in range(words // 10))


def test_stages_take_effect_and_keep_the_callers_columns(spark, tmp_path):
    rng = random.Random(3)
    texts = {i: _text(rng, 100) for i in range(20)}
    texts |= {20: texts[3], 21: texts[4].replace("\n", " "), 22: "too short", 23: None}
    item = _text(rng, 30)
    texts[24] = f"{_text(rng, 60)}\n{item}"
    rows = [(i, text, "s", 0, f"w{i}", f"t{i}", f"k{i}", f"c{i}", f"r{i}") for i, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.simpleString() == "struct<" + SCHEMA.replace(" string", ":string").replace(" bigint", ":bigint").replace(", ", ",") + ">"
        kept.append({row.doc_id: row for row in docs.collect()})
    quality, lines, near, clean = kept
    assert set(quality) == set(texts) - {22, 23}
    assert set(lines) == set(quality) - {20} and set(near) == set(lines) - {21}
    assert set(clean) == set(range(20))
    assert all((r.n_words, r.target, r.kept, r.copy, r.row, r.n_chars) == (f"w{i}", f"t{i}", f"k{i}", f"c{i}", f"r{i}", len(r.text)) for i, r in clean.items())
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= set(range(20)) and 20 <= len(mixed) <= 40
    assert all(r.copy == f"c{r.doc_id}" for r in mixed)
