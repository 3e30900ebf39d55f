"""The corpus pipeline over small made-up tables: every stage's decision takes effect."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from feedlens.llm.packing import encoding, vocabulary_path

#: Columns no stage needs, with names that stages use for their own.
MORE = ("toxicity", "document", "row", "text_key", "place", "count", "label", "leaking")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with the three tables, and what each document is."""
    rng = random.Random(11)
    words = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    item = words(40)
    texts = {i: (f"{words(30)} rotten scoundrel {words(30)}", "toxic") for i in range(300)}  # made-up insults
    texts |= {i: (words(60), "clean") for i in range(300, 900)}
    copied = texts[500][0]
    texts |= {900: (copied, "copy"), 901: (f"{words(20)} {item} {words(20)}", "leak"), 902: (None, "clean"), 903: ("", "copy")}
    texts[904] = f"{words(30)} mail to jo.smith@mail.example.com now", "clean"
    texts[None] = words(50), "clean"
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "s", len(text or ""), *range(len(MORE))) for i, (text, _) in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in MORE)
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i < 300)) for i in range(900)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_stages_drop_what_they_find_and_keep_the_rest(spark, corpus):
    folder, texts = corpus
    tokens = {}
    for piece in corpus_pipeline.run(spark, folder).collect():
        tokens.setdefault(piece.doc_id, []).append(piece)
    kept = {i for i, (_, kind) in texts.items() if kind == "clean"}
    assert set(tokens) == kept
    codec = encoding(vocabulary_path())
    for i in (300, 902, 904, None):
        ids = [x for p in sorted(tokens[i], key=lambda p: p.start) for x in memoryview(p.tokens).cast("I")]
        assert ids[-1] == 1 and (codec.decode(ids[:-1]) == (texts[i][0] or "")) == (i != 904)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_all_columns_and_take_empty_tables(spark, corpus, name, stage):
    folder, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id >= 880 or doc_id is null")
    kept = stage(spark, docs, folder)
    assert sorted(kept.dtypes) == sorted(docs.dtypes)
    assert {tuple(r) for r in kept.select(*MORE).collect()} == {tuple(range(len(MORE)))}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_rows_with_missing_or_repeated_ids_are_judged_by_their_text(spark, tmp_path):
    rng = random.Random(12)
    words = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    item, clean = words(40), [words(60) for _ in range(5)]
    rows = [(None, f"{words(9)} {item}"), (None, clean[0]), (None, clean[1]), (7, clean[2]), (7, clean[3]), (7, f"{item} {words(9)}")]
    rows += [(8, clean[4]), (8, clean[4]), (None, clean[4])]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks):
        docs = stage(spark, docs, str(tmp_path))
    want = [(None, clean[0]), (None, clean[1]), (7, clean[2]), (7, clean[3]), (8, clean[4])]
    assert sorted(map(tuple, docs.collect()), key=str) == sorted(want, key=str)
