"""Delete passages that repeat across documents, keeping the first copy.

Documents are read as sequences of lines (a line ends at a line break or a
sentence end), each named by a hash. Prefix doubling names longer runs: the name
of 2**(k+1) lines joins the names of its two halves of 2**k. Suffixes with equal
names of their first ``min_words`` words share a common prefix of that length, so
the groups of equal names are the intervals of the suffix array whose longest
common prefix is long enough. Runs are named from every line on and up to every
line's end, so a longer repeated run is the union of named ones, its last lines
included, and deeper sorting would not change what is deleted. In each
interval the first place in document order stays and the others are deleted.

Names depend on content alone, so tasks name their documents without exchange.
A task sends at most one place for a name, so a passage that stands in a third
of all documents still sends only one row a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelspark.llm.textblocks import TextBlock, byte_table, hash_units, mix, text_blocks, units

# A repeated passage may begin and end inside a line, and those partial lines do not count. So this lies far below the
# length of a passage worth deleting, and above that of the one-line notices that many clean texts share.
MIN_WORDS = 15

SENTENCE_ENDS = byte_table(b".!?")


def repeated_run_names(block: TextBlock, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shortest runs of ``min_words`` words that begin or end with each line: row, name, first byte and end of each."""
    starts, ends = units(block)
    none = np.empty(0, np.int64)
    if not len(starts):
        return none, none.astype(np.uint64), none, none
    rows = block.row_of(starts)
    breaks = np.concatenate(([0], np.cumsum(block.data == ord("\n"))))
    closes = np.ones(len(starts), bool)
    closes[:-1] = SENTENCE_ENDS[block.data[ends[:-1] - 1]] | (breaks[starts[1:]] > breaks[ends[:-1]]) | (rows[1:] != rows[:-1])
    last = np.flatnonzero(closes)
    first = np.concatenate(([0], last[:-1] + 1))
    names = [hash_units(block.data, starts[first], ends[last])]
    line_rows = rows[first]
    lines = np.arange(len(last))
    stop = np.searchsorted(last + 1, first + min_words)
    start = np.searchsorted(first, last + 1 - min_words, side="right") - 1
    onward, back = stop < len(last), start >= 0
    begin, stop = np.concatenate((lines[onward], start[back])), np.concatenate((stop[onward], lines[back]))
    inside = line_rows[begin] == line_rows[stop]
    begin, stop = np.divmod(np.unique(begin[inside] * len(last) + stop[inside]), len(last))
    length = stop - begin + 1
    level = np.frexp(length)[1] - 1
    for depth in range(int(level.max(initial=0))):
        half = names[-1]
        longer = half.copy()
        step = 1 << depth
        longer[:-step] = mix(half[:-step] * np.uint64(3) + half[step:])
        names.append(longer)
    table = np.stack(names)
    tail = stop + 1 - (1 << level)
    name = mix(table[level, begin] * np.uint64(5) + table[level, tail] + length.astype(np.uint64))
    end_of_run = np.append(starts, len(block.data))[last[stop] + 1]
    end_of_run = np.minimum(end_of_run, block.offsets[line_rows[begin] + 1])
    base = block.offsets[line_rows[begin]]
    return line_rows[begin], name, starts[first[begin]] - base, end_of_run - base


def _places(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of all documents. A run that an earlier document of the same task holds too is marked ``copy`` at once."""

    def name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            ranks, keys = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("rank", "key"))
            for block in text_blocks(batch.column("text")):
                rows, name, begin, end = repeated_run_names(block, min_words)
                parts.append((name, ranks[block.rows][rows], keys[block.rows][rows], begin, end))
        if not parts:
            return
        name, rank, key, begin, end = (np.concatenate(columns) for columns in zip(*parts, strict=True))
        parts.clear()
        order = np.lexsort((begin, key, rank, name))
        name, rank, key, begin, end = (column[order] for column in (name, rank, key, begin, end))
        new = np.ones(len(name), bool)
        new[1:] = name[1:] != name[:-1]
        group = np.flatnonzero(new)[np.cumsum(new) - 1] if len(name) else np.empty(0, np.int64)
        copy = (rank != rank[group]) | (key != key[group]) | (begin != begin[group])
        # Known copies need no comparison; a name of their own spreads them evenly.
        name = np.where(copy, mix(name + key.astype(np.uint64) + begin.astype(np.uint64)), name).view(np.int64)
        for low in range(0, len(name), 100_000):
            part = slice(low, low + 100_000)
            columns = (name[part], rank[part], key[part], begin[part].astype(np.int32), end[part].astype(np.int32), copy[part])
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["name", "rank", "key", "begin", "end", "copy"])

    return docs.select("rank", "key", "text").mapInArrow(name_runs, "name long, rank long, key long, begin int, end int, copy boolean")


def delete_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs cut out of ``text_col``; all rows and columns stay.

    Adds ``deleted_bytes``, in place of an input column of that name. Copies are deleted within one document too. The
    copy with the smallest integer id stays (null ids come last). Rows with
    equal id and text are one document and keep equal texts. A document that is
    a copy as a whole keeps no word. Null texts stay null; texts
    below ``min_words`` words are never changed.
    """
    rank = F.coalesce(docs[id_col].cast("long"), F.lit(2**63 - 1))
    rows = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("row"), rank.alias("rank"), F.xxhash64(docs[id_col], docs[text_col]).alias("key"), docs[text_col].alias("text"))
    places = _places(rows, min_words)
    order = F.rank().over(W.partitionBy("name").orderBy("rank", "key", "begin"))
    copies = places.withColumn("order", order).where("copy or order > 1")
    cuts = copies.groupBy(F.col("key").alias("cut_key")).agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("cuts"))
    text = F.encode("text", "UTF-8")
    # No run lies inside another unless they share an end, so both ends grow together: what stays lies between one run's end and the next one's start.
    begins = F.concat(F.array(F.lit(0)), F.col("cuts.end"))
    ends = F.concat(F.col("cuts.begin"), F.array(F.octet_length("text")))
    pieces = F.zip_with(begins, ends, lambda begin, end: F.when(end > begin, F.decode(F.substring(text, begin + 1, end - begin), "UTF-8")).otherwise(""))
    cleaned = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    joined = rows.join(cuts, F.col("key") == F.col("cut_key"), "left").select("row", "text", cleaned.alias("cleaned"))
    columns = [F.col("cleaned").alias(name) if name == text_col else F.col("row").getField(name).alias(name) for name in docs.columns if name != "deleted_bytes"]
    return joined.select(*columns, (F.coalesce(F.octet_length("text"), F.lit(0)) - F.coalesce(F.octet_length("cleaned"), F.lit(0))).alias("deleted_bytes"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without later copies of repeated runs: ``doc_id``, ``text``, ``deleted_bytes``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return delete_repeated_runs(docs)
