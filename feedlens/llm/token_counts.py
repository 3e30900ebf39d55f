"""Token counts of documents from counts per distinct pre-token, without materialising ids."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm.tables import read

TOKEN_LIMIT = 512
#: The byte-level tokenizer's special string: one token wherever it stands in a text.
SPECIAL = "<|endoftext|>"
#: How the tokenizer splits ordinary text into pieces that no merge crosses.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REMEMBERED = 1 << 20


@cache
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def count_tokens(text: str, counts: dict[str, int], codec: Tokenizer) -> int:
    """Tokens of ``text``: its pre-token frequencies joined to ``counts`` and summed.

    ``counts`` has the tokens of each pre-token met so far; new ones are counted once and added.
    """
    parts = text.split(SPECIAL)
    frequencies = Counter(piece for part in parts for piece in PRE_TOKEN.findall(part))
    new = [piece for piece in frequencies if piece not in counts]
    if new:
        counts.update(zip(new, (len(x) for x in codec.encode_batch_fast(new, add_special_tokens=False))))
    return len(parts) - 1 + sum(counts[piece] * n for piece, n in frequencies.items())


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    The join of pre-token frequencies and counts happens inside each task, which counts a distinct
    pre-token once: a join across tasks would shuffle more rows than the corpus has words. The
    remembered counts start afresh at REMEMBERED entries, which bounds a task's memory.

    A null text counts as empty: no bytes, no tokens. Repeated rows and null ids are kept as they
    are, other columns are ignored, and an empty table gives an empty result.
    """

    def counted(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, counts = tokenizer(tokenizer_path), {}
        for frame in frames:
            totals = []
            for text in frame.column("text"):
                if len(counts) > REMEMBERED:
                    counts.clear()
                totals.append(count_tokens(text.as_py() or "", counts, codec))
            columns = {name: frame.column(name) for name in ("doc_id", "n_bytes")}
            yield pa.record_batch({**columns, "n_tokens": pa.array(totals, pa.int64())})

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rows = documents.select(F.col("doc_id").cast("long"), size, "text")
    rows = rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents`` under the 50,000-entry byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read(spark, folder, "documents"), path)
