"""What each of five quality filters removes, alone and in every order in which they can be applied.

Filters overlap: what one removes, another would have removed too. The audit counts, for each part of
a corpus, each order and each step, how many documents go there and whether good or toxic ones are
among them, so that useless or harmful filters show before a costly run.

Word counts come from a sparse document-term matrix. It is kept in shards, each with the rows of one
batch of documents in compressed form, and numbers words alike in all of them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.tables import read
from feedlens.llm.texts import split_words
from feedlens.llm.words import portions
from feedlens.session import new_run_dir

#: The filters: few words, repeated words, capital letters, symbols, copy of an earlier document.
FILTERS = "ABCDE"
FEWEST_WORDS = 200
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BITS = {name: 1 << place for place, name in enumerate(FILTERS)}
#: Every step of every order, with the bits of its filter and of those before it.
STEPS = [
    {"filter_order": "".join(order), "step": at + 1, "own": BITS[order[at]], "earlier": sum(BITS[x] for x in order[:at])}
    for order in permutations(FILTERS)
    for at in range(len(FILTERS))
]


def _shards(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch of documents: its words, and the matrix rows with columns counted by them."""
    for frame in portions(frames):
        words, first = split_words(frame.column("text"))
        coded = words.dictionary_encode()
        row = np.repeat(np.arange(frame.num_rows), np.diff(first))
        cells = np.sort(row * max(len(coded.dictionary), 1) + coded.indices.to_numpy())
        begins = np.flatnonzero(np.diff(cells, prepend=-1))
        row, column = np.divmod(cells[begins], max(len(coded.dictionary), 1))
        lists = (
            frame.column("row"),
            coded.dictionary.cast(pa.binary()),
            pa.array(np.searchsorted(row, np.arange(frame.num_rows + 1)), pa.int32()),
            pa.array(column, pa.int32()),
            pa.array(np.diff(begins, append=len(cells)), pa.int32()),
        )
        columns = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
        yield pa.record_batch(columns, ["rows", "words", "row_starts", "columns", "counts"])


def document_terms(documents: DataFrame, keep: list[Column]) -> DataFrame:
    """The sparse document-term matrix of ``documents``, one shard per row.

    ``rows`` has the columns ``keep`` of a shard's documents. Document i has the cells from
    ``row_starts[i]`` to ``row_starts[i + 1]``: ``counts`` is how often it has the word at ``columns`` in the
    shard's ``words``, whose number in the whole corpus is at the same place in ``terms``.

    A word's number is its 64-bit hash, so every task gives the same one without asking others. Cells
    are told apart by the words themselves; should two words ever share a number, no count changes.
    A shard has a few megabytes of text, or one document if that is longer.
    """
    spark, out = documents.sparkSession, new_run_dir(documents.sparkSession, "document-terms")
    rows = documents.select(F.struct(*keep).alias("row"), "text")
    lists = T.StructType.fromDDL("words array<binary>, row_starts array<int>, columns array<int>, counts array<int>")
    schema = T.StructType([T.StructField("rows", T.ArrayType(rows.schema["row"].dataType)), *lists.fields])
    rows.mapInArrow(_shards, schema).write.parquet(f"{out}/shards")
    return spark.read.parquet(f"{out}/shards").withColumn("terms", F.transform("words", lambda word: F.xxhash64(word)))


def dictionary(matrix: DataFrame) -> DataFrame:
    """``term`` and ``word`` for every word of the corpus."""
    return matrix.select(F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("words").alias("word")))).distinct()


def _row_sums(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for frame in frames:
        for shard in range(frame.num_rows):
            rows, starts, counts = (frame.column(name)[shard].values for name in ("rows", "row_starts", "counts"))
            starts = starts.to_numpy()
            sums = np.concatenate([[0], np.cumsum(counts.to_numpy(), dtype=np.int64)])[starts]
            columns = {"row": rows, "n_words": np.diff(sums), "n_distinct": np.diff(starts).astype(np.int64)}
            yield pa.record_batch(columns)


def word_counts(matrix: DataFrame) -> DataFrame:
    """Each document's row of ``matrix``, with ``n_words`` (the row's sum) and ``n_distinct`` (its filled cells)."""
    row = T.StructField("row", matrix.schema["rows"].dataType.elementType)
    schema = T.StructType([row, *T.StructType.fromDDL("n_words long, n_distinct long").fields])
    sums = matrix.select("rows", "row_starts", "counts").mapInArrow(_row_sums, schema)
    return sums.select("row.*", "n_words", "n_distinct")


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``failed`` of every document: a bit for each filter, A = 1.

    A: under FEWEST_WORDS words. B: more than half of the words are repeats. C: over 2 % capital
    letters A-Z. D: one of the symbols # $ % & * |. E: the same text as a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    keep = [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"),
        (100 * capitals > 2 * F.length(text)).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("same"),
    ]
    counted = word_counts(document_terms(documents, keep))
    failed = {"A": F.col("n_words") < FEWEST_WORDS, "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"), "C": F.col("C"), "D": F.col("D")}
    bits = sum(F.when(failed[name], BITS[name]).otherwise(0) for name in "ABCD")
    checked = counted.select("doc_id", "part", "same", bits.alias("failed")).checkpoint()
    # Joining on the id as well spreads the copies of one text over all tasks.
    firsts = checked.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    bits = F.col("failed") + F.when(copy, BITS["E"]).otherwise(0)
    return checked.join(firsts, ["doc_id", "same"], "left").select("doc_id", "part", bits.alias("failed"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How the filters act on each source in each of the 120 orders, one row per step.

    ``part``, ``filter_order`` and ``step`` (from 1; the filter is that letter of the order), and counts
    of documents: ``kept`` after the step, ``removed`` in it, ``redundant`` (the filter would remove them,
    but an earlier one did), ``unique_fails`` (no other filter would), ``good_lost`` and ``toxic_lost``
    (removed here, labelled so), and ``shapley``, what the filter removes summed over all orders.

    Null texts count as empty, null sources as an empty name. A document without an id is never taken
    for a copy and has no labels. Of repeated rows, all with the smallest id pass filter E. A document
    counts as good or toxic if any of its label rows says so. Further columns are ignored; an empty
    table gives an empty result.
    """
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(x) == 1).cast("int")).alias(x) for x in ("quality", "toxic")])
    rows = failed_filters(documents).join(marks.where("doc_id is not null"), "doc_id", "left")
    labelled = [F.sum(F.coalesce(x, F.lit(0))).alias(x) for x in ("quality", "toxic")]
    # At most 32 groups per part, each of which meets every step.
    groups = rows.groupBy("part", "failed").agg(F.count("*").alias("rows"), *labelled)
    steps = F.from_json(F.lit(json.dumps(STEPS)), "array<struct<filter_order:string,step:int,own:int,earlier:int>>")
    met = groups.select("*", F.inline(steps))

    fails, gone = (F.col("failed").bitwiseAND(F.col(x)) != 0 for x in ("own", "earlier"))
    orders = F.lit(len(STEPS) // len(FILTERS))

    def total(condition: Column, value: str | Column = "rows") -> Column:
        return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(0)).cast("long")

    return met.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "quality").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in the same number of orders.
        total(fails, F.col("rows") * orders / F.bit_count("failed")).alias("shapley"),
    )


def corpus_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all ``documents`` with their ``labels``."""
    return audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))
