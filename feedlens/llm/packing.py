"""Training sequences without padding or mixed documents: binary-length pieces of each document."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm.tables import read

MAX_TOKENS = 2048
END_OF_DOCUMENT = 1
LONG_SPACE = 1000
SPECIAL = {"<|endoftext|>": 50256}
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary at ``path``, loaded once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@cache
def plain_encoder(path: str) -> Tokenizer:
    """The same vocabulary, slower, but for texts of any kind; it lies beside the other as .json."""
    return Tokenizer.from_file(f"{os.path.splitext(path)[0]}.json")


def token_ids(text: str, path: str) -> list[int]:
    """Ids of ``text``; very long runs of white space overflow the fast encoder's stack."""
    if len(text) > LONG_SPACE and regex.search(rf"\s{{{LONG_SPACE}}}", text):
        return plain_encoder(path).encode(text, add_special_tokens=False).ids
    return encoding(path).encode(text, allowed_special="all")


def binary_lengths(total: int, longest: int = MAX_TOKENS) -> list[int]:
    """Powers of two, largest first and none above ``longest``, that add up to ``total``."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(documents: DataFrame, vocabulary: str | None = None, longest: int = MAX_TOKENS) -> DataFrame:
    """Cut every document's tokens into pieces whose lengths are powers of two.

    Each piece is a sequence of its own: batches are drawn from one length at a time, so nothing is
    padded and no sequence joins two documents. ``longest`` must be a power of two.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens`` (with the closing token), ``sequence_id`` (unique), ``offset`` (always 0) and
    ``tokens`` (little-endian unsigned 32-bit ids). A null or empty text is one piece holding only
    the closing token. Repeated rows give repeated pieces in sequences of their own; a null
    ``doc_id`` stays null; other columns are ignored; an empty table gives an empty result.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError(f"longest must be a power of two, not {longest}")
    path = vocabulary or vocabulary_path()

    def pieces(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            owners, starts, lengths, totals, tokens = [], [], [], [], []
            for row, text in enumerate(frame.column("text")):
                ids = token_ids(text.as_py() or "", path) + [END_OF_DOCUMENT]
                data, at = np.array(ids, "<u4").tobytes(), 0
                for length in binary_lengths(len(ids), longest):
                    owners.append(row)
                    starts.append(at)
                    lengths.append(length)
                    totals.append(len(ids))
                    tokens.append(data[4 * at : 4 * (at + length)])
                    at += length
            yield pa.record_batch(
                {
                    "doc_id": frame.column("doc_id").take(pa.array(owners, pa.int64())),
                    "start": pa.array(starts, pa.int64()),
                    "length": pa.array(lengths, pa.int64()),
                    "doc_tokens": pa.array(totals, pa.int64()),
                    "tokens": pa.array(tokens, pa.binary()),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, tokens binary"
    cut = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)
    return cut.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_by_length(pieces: DataFrame, folder: str) -> None:
    """Write pieces as Parquet with one folder per length, the buckets that batches are drawn from."""
    pieces.write.partitionBy("length").parquet(folder)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document went, with a checksum of its tokens."""
    pieces = pack(read(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
