"""Score texts with a context-mixing language model and, as a base, with word frequencies.

Spark counts, over all training texts, which characters follow which hashed
contexts, and how often each word occurs. The context tables have a fixed size.
Each task adds up its own texts' tables and sends them in segments, which are
summed as a stream, first by salted segment, then by segment.

How far each context is to be trusted shows only on texts that the tables have
not counted. So fold 1 is counted last: its texts first set the mixer's weights,
all of them, against the tables of the other folds.

The vocabulary grows with the corpus. The ``HEAD_WORDS`` most frequent words travel
to the tasks; a word outside them makes up at most one in HEAD_WORDS of all
words, so the join that looks the others up has no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.bit_mixing import TABLE_ENDS, MixingModel, read_stream, symbol_cells
from panelspark.llm.labelled import fold_of
from panelspark.llm.storage import checkpointed
from panelspark.llm.textblocks import FOLD_TABLE, hash_units, text_blocks, units

HEAD_WORDS = 1_000_000
SEGMENT = 1 << 16
# Scoring makes some 200 bytes of arrays for each byte that it reads at a time.
SCORED_BYTES = 1 << 17
SALTS = 16
END_OF_TEXT = 0


def _packed(counts: np.ndarray) -> bytes:
    """Counts of a segment in 32 bits each where they fit, else in 64."""
    return counts.astype(np.uint32 if counts.max() < 1 << 32 else np.int64).tobytes()


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, np.uint32 if len(counts) == 4 * SEGMENT else np.int64).astype(np.int64)


def _count_characters(texts: DataFrame, counts: np.ndarray) -> None:
    """Add to ``counts`` the classes by context and slot (one table after another), and then the raw bytes, of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, raw = np.zeros(TABLE_ENDS[-1], np.int64), np.zeros(SEGMENT, np.int64)
        tables = np.split(total, TABLE_ENDS[:-1])
        salt = 0
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                for table, cells in zip(tables, symbol_cells(read_stream(block)), strict=True):
                    np.add.at(table, cells.astype(np.intp), 1)
                raw[:256] += np.bincount(FOLD_TABLE[block.data], minlength=256)
                salt += len(block.data)
        segments = [*total.reshape(-1, SEGMENT), raw]
        for number, segment in enumerate(segments):
            if segment.any():
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([salt % SALTS]), pa.array([_packed(segment)])], names=["segment", "salt", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for (number, salt), group in groupby(rows, key=lambda row: (row[0].as_py(), row[1].as_py())):
            total = np.zeros(SEGMENT, np.int64)
            for _, _, counts in group:
                total += _unpacked(counts.as_py())
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([salt]), pa.array([_packed(total)])], names=["segment", "salt", "counts"])

    schema = "segment long, salt long, counts binary"
    # Sorted, so that a task holds the sum of one segment at a time.
    salted = texts.select("text").mapInArrow(count, schema).repartition("segment", "salt").sortWithinPartitions("segment", "salt").mapInArrow(add, schema)
    summed = salted.withColumn("salt", F.lit(0).cast("long")).repartition("segment").sortWithinPartitions("segment").mapInArrow(add, schema)
    for row in summed.toLocalIterator():
        counts[row.segment * SEGMENT : (row.segment + 1) * SEGMENT] += _unpacked(row.counts)


def _count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every word hash, A-Z read as a-z, and of the end of a text: ``word``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.full(batch.num_rows, END_OF_TEXT, np.uint64)]
            for block in text_blocks(batch.column("text")):
                found.append(hash_units(block.data, *units(block), FOLD_TABLE))
            words, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _fit_weights(texts: DataFrame, model: MixingModel) -> np.ndarray:
    """The mixer's weights that suit all ``texts`` best, none of which ``model`` has counted."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(shared.value.evidence(block) for batch in batches for block in text_blocks(batch.column("text"), SCORED_BYTES))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["evidence"])

    found = [np.frombuffer(row.evidence) for row in texts.select("text").mapInArrow(weigh, "evidence binary").collect()]
    shared.destroy()
    return model.weighted(sum(found).reshape(*model.weights.shape, -1)) if found else model.weights


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 10) -> DataFrame:
    """log10 probability of every row's whole text, learned from rows outside fold 0.

    Returns per input row ``id_col``, ``held_out`` (its id's fold is 0),
    ``n_tokens`` (words and one end), ``n_known`` (of these, seen in training),
    ``train_tokens``, ``base_score`` (word frequencies, each count raised by
    0.1), ``score`` (the mixing model) and ``bits_per_byte`` (null for an empty
    text). Null texts read as empty. Null ids belong to fold 0. Repeated rows are
    scored alike; other columns are ignored. The context tables count all
    training texts, and all texts of fold 1 set the mixer's first weights. An
    empty table gives an empty result.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), fold_of(docs[id_col], folds).alias("fold"))
    context = docs.sparkSession.sparkContext
    # Tasks send whole tables, so the few texts of fold 1 are counted by fewer tasks.
    last = rows.where("fold = 1")
    counts = np.zeros(TABLE_ENDS[-1] + SEGMENT, np.float32)
    tables, raw = np.split(counts, TABLE_ENDS[-1:])
    _count_characters(rows.where("fold > 1"), counts)
    weights = _fit_weights(last, MixingModel.build(tables, raw))
    _count_characters(last.coalesce(max(context.defaultParallelism, last.rdd.getNumPartitions() // folds)), counts)
    model = context.broadcast(replace(MixingModel.build(tables, raw, in_place=True), weights=weights))
    del counts, tables, raw
    words = checkpointed(_count_words(rows.where("fold > 0")))
    spread = sorted((row.n, row["count"]) for row in words.groupBy("n").count().collect())
    train_tokens, distinct = sum(n * times for n, times in spread), sum(times for _, times in spread)
    least, room = 1 << 62, HEAD_WORDS
    for n, times in reversed(spread):
        room -= times
        if room < 0:
            break
        least = n
    head = words.where(F.col("n") >= least).toArrow()
    order = np.argsort(head.column("word").to_numpy())
    known = context.broadcast((head.column("word").to_numpy()[order], np.log10(head.column("n").to_numpy()[order] + 0.1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head_words, head_scores = known.value
        for batch in batches:
            for block in text_blocks(batch.column("text"), SCORED_BYTES):
                count = len(block)
                bits = model.value.read(block)
                starts, ends = units(block)
                found = np.concatenate((hash_units(block.data, starts, ends, FOLD_TABLE), np.full(count, END_OF_TEXT, np.uint64))).view(np.int64)
                owner = np.concatenate((block.row_of(starts), np.arange(count)))
                distinct_words, place = np.unique(found, return_inverse=True)
                at = np.minimum(np.searchsorted(head_words, distinct_words), max(len(head_words) - 1, 0))
                listed = head_words[at] == distinct_words if len(head_words) else np.zeros(len(distinct_words), bool)
                values = np.where(listed, head_scores[at], 0.0) if len(head_words) else np.zeros(len(distinct_words))
                inside = listed[place]
                rest, rest_owner = found[~inside], owner[~inside]
                order = np.argsort(rest_owner, kind="stable")
                cuts = np.searchsorted(rest_owner[order], np.arange(count + 1)).astype(np.int32)
                part = batch.slice(block.rows.start, count)
                columns = [
                    part.column("id"), part.column("fold"),
                    pa.array(np.bincount(owner, minlength=count)), pa.array(np.bincount(owner[inside], minlength=count)),
                    pa.array(np.bincount(owner, values[place], count)), pa.array(bits * -np.log10(2)), pa.array(np.diff(block.offsets)),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(rest[order])),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "fold", "n_tokens", "head_known", "head_score", "score", "bytes", "rest"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, fold int, n_tokens long, head_known long, head_score double, score double, bytes long, rest array<long>"
    scored = checkpointed(rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    rare = words.where(F.col("n") < least)
    lookups = scored.select("row", F.explode("rest").alias("word")).join(rare, "word", "left")
    tails = lookups.groupBy("row").agg(F.count("n").alias("tail_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("tail_score"))
    unit = float(np.log10(train_tokens + 0.1 * (distinct + 1)))
    return scored.join(tails, "row", "left").select(
        F.col("id").alias(id_col),
        (F.col("fold") == 0).alias("held_out"),
        "n_tokens",
        (F.col("head_known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("head_score") + F.coalesce("tail_score", F.lit(0.0)) - F.col("n_tokens") * unit).alias("base_score"),
        "score",
        F.when(F.col("bytes") > 0, F.col("score") / F.col("bytes") / -float(np.log10(2))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of the documents table."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
