"""Mixed corpora whose columns are named like those of the plan, and a whole pipeline over a small corpus.

All texts are made up for the tests, the insulting ones too.
"""

import random
from collections import Counter

import corpus_pipeline
from eventide.llm import mixing

WORDS = "river stone cloud paper green window market north silver garden engine letter bridge summer copper signal".split()


def test_mix_keeps_clashing_columns_and_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randint(5, 60))), "abc"[i % 3], i, -i, "x", 1.5) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target long, copies long, source_size string, _size double")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    taken, size = Counter(), Counter()
    for r in mixed.collect():
        assert tuple(r) == rows[r["doc_id"]]
        taken[r["source"]] += len(r["text"].split())
    for row in rows:
        size[row[2]] += len(row[1].split())
    for source, weight in zip("abc", (5, 2, 1), strict=True):
        assert abs(taken[source] / (size.total() * weight / 8) - 1) < 0.05


def test_pipeline_drops_what_its_stages_reject(spark, tmp_path):
    rng = random.Random(9)
    item = "which of the nine planets has a ring that anyone can see tonight"
    texts = [" ".join(rng.choices(WORDS, k=80)) for _ in range(60)]
    texts += [texts[0], texts[1], texts[2] + " " + item, None, ""]
    texts += ["you vile moronic scum, vile moronic scum " + " ".join(rng.choices(WORDS, k=20)) for _ in range(30)]
    documents = [(i, t, "en", "web", 0) for i, t in enumerate(texts)]
    tables = {"documents": (documents, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(i, 1, int("vile" in (t or ""))) for i, t in enumerate(texts)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not ids & {60, 61, 62} and not any(i >= 65 for i in ids)
    assert len(ids & set(range(60))) >= 57
