"""SentencePiece ids and texts against the sentencepiece library itself."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from feedlens.llm import piece_codec

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def assert_as_library(texts):
    library = piece_codec.processor(MODEL)
    ids = piece_codec.encode(pa.array(texts, pa.string()), piece_codec.vocabulary(MODEL))
    want = library.encode([text or "" for text in texts], num_threads=1)
    assert ids.to_pylist() == want
    assert piece_codec.decode(ids, MODEL).to_pylist() == library.decode(want)


def test_odd_texts():
    assert_as_library([None, "", " ", "  a", "▁x", "\0a", "a\n", "ab  ", "é ß 日本 🙂", "<s> </s> <unk> <0x41>", "\t\n\n  \n   x"])


def test_runs_of_spaces():
    assert_as_library([" " * n + end for n in range(70) for end in ("", "a", "日")])


def test_random_texts():
    rng, letters = random.Random(1), "abcdetheinging  \n▁'0123é日🙂"
    assert_as_library(["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(5000)])


@pytest.mark.parametrize("word", ["x" * 300_000, " " * 1_200_000, "the" * 30_000, "ing" * 30_000, "thequickbrownfox" * 3000])
def test_very_long_words(word):
    assert_as_library([word])


def test_long_word_without_pattern():
    rng = random.Random(2)
    assert_as_library(["".join(rng.choice("etaoinshrdlu") for _ in range(50_000))])


def test_bytes_that_are_no_text_decode_as_in_the_library():
    library = piece_codec.processor(MODEL)
    ids = [[3 + 0xE6, 3 + 0x97], [3 + 0xFF, 1000], [1, 1000, 2]]
    assert piece_codec.decode(pa.array(ids, pa.list_(pa.int32())), MODEL).to_pylist() == library.decode(ids)


def test_columns_and_empty_tables(spark):
    schema = "doc_id long, text string, piece_ids string, `a.b` int"
    docs = spark.createDataFrame([(1, "one two", "old", 5), (1, "one two", "old", 5), (None, None, None, None)], schema)
    rows = piece_codec.encode_texts(docs, MODEL).collect()
    assert sorted((r["doc_id"] or 0, r["text"], r["decoded"], len(r["piece_ids"]), r["a.b"]) for r in rows) == [
        (0, None, "", 0, None),
        (1, "one two", "one two", 2, 5),
        (1, "one two", "one two", 2, 5),
    ]
    assert piece_codec.encode_texts(docs.limit(0), MODEL).count() == 0
