"""Find benchmark passages in documents, verbatim or slightly edited.

The q-gram lemma: a passage of m bytes that occurs with at most k edits shares at
least m - q + 1 - k * q of its q-grams with the place. Edits shift the shared
q-grams by at most k positions, so they lie in a narrow band of diagonals
(position in the document minus position in the passage). Shared q-grams are
counted in overlapping bands; bands that reach the bound are verified by an
alignment restricted to the band.

Passages are taken in blocks of bounded size. A block travels to the tasks, and
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.textblocks import TextBlock, text_blocks

GRAM = 12
EDIT_RATE = 0.05
BLOCK_PASSAGE_BYTES = 4 << 20
FILTER_BITS = 22
# Shared q-grams are counted in pieces of about this many, since a long rule of dashes shares each of its q-grams with every place of another.
MATCHES_AT_ONCE = 1 << 20


def gram_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for the GRAM bytes from each position."""
    count = len(data) - GRAM + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    data = np.ascontiguousarray(data)
    head = np.ndarray((count,), "<u8", data, 0, (1,))
    tail = np.ndarray((count,), "<u8", data, GRAM - 8, (1,))
    codes = head * np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(29)
    codes += tail
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    return codes


def count_columns(keys: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of ``keys``, sorted from the last row to the first, and the sum of ``seen`` for each."""
    order = np.lexsort(keys)
    keys = keys[:, order]
    new = np.ones(keys.shape[1], bool)
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    begin = np.flatnonzero(new)
    return keys[:, begin], np.diff(np.append(0, np.cumsum(seen[order]))[np.append(begin, len(order))])


@dataclass(frozen=True)
class Passages:
    """An index of passages: their bytes, edit budgets, and where each q-gram stands."""

    texts: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    codes: np.ndarray
    owners: np.ndarray
    positions: np.ndarray
    filter: np.ndarray

    @staticmethod
    def index(texts: list[str], edit_rate: float) -> Passages:
        folded = [np.frombuffer(text.strip().encode(), np.uint8) for text in texts]
        sizes = np.array([len(text) for text in folded], np.int64)
        # The budget stops where the lemma's bound would vanish.
        edits = np.maximum(np.minimum(np.floor(edit_rate * sizes), (sizes - GRAM) // GRAM), 0).astype(np.int64)
        grams = [gram_codes(text) for text in folded]
        codes = np.concatenate([*grams, np.empty(0, np.uint64)])
        owners = np.repeat(np.arange(len(grams)), [len(gram) for gram in grams])
        positions = np.concatenate([*(np.arange(len(gram)) for gram in grams), np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(codes, kind="stable")
        present = np.zeros(1 << FILTER_BITS, bool)
        present[(codes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
        return Passages(folded, edits, sizes - GRAM + 1 - GRAM * edits, codes[order], owners[order], positions[order], present)

    def search(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, passages and edit distances of all occurrences within the budget; the best one for each row and passage."""
        data = block.data
        codes = gram_codes(data)
        at = np.flatnonzero(self.filter[(codes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        low, high = (np.searchsorted(self.codes, codes[at], side=side) for side in ("left", "right"))
        piece = np.cumsum(high - low) // MATCHES_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(at)]
        keys, count = np.empty((3, 0), np.int64), np.empty(0, np.int64)
        for first, last in pairwise(edges):
            found, seen = self._shared(block, at[first:last], low[first:last], high[first:last])
            keys, count = count_columns(np.concatenate((keys, found), axis=1), np.concatenate((count, seen)))
        rows, owner, band = keys[:, count >= self.needed[keys[1]]]
        distance = np.empty(len(rows), np.int64)
        for first in range(0, len(rows), 256):
            part = slice(first, first + 256)
            distance[part] = self._align(data, block.offsets, rows[part], owner[part], band[part])
        good = distance <= self.edits[owner]
        rows, owner, distance = rows[good], owner[good], distance[good]
        order = np.lexsort((distance, owner, rows))
        rows, owner, distance = rows[order], owner[order], distance[order]
        best = np.ones(len(rows), bool)
        best[1:] = (rows[1:] != rows[:-1]) | (owner[1:] != owner[:-1])
        return rows[best], owner[best], distance[best]

    def _shared(self, block: TextBlock, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row, passage and band of the q-grams at ``at``, whose postings are ``low`` to ``high``, and how many share each."""
        times = high - low
        at = np.repeat(at, times)
        posting = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        owner = self.owners[posting]
        rows = block.row_of(at)
        inside = at + GRAM <= block.offsets[rows + 1]
        at, owner, rows, posting = at[inside], owner[inside], rows[inside], posting[inside]
        width = self.edits[owner] + 1
        band = (at - self.positions[posting]) // width
        # Bands cover two widths and overlap by one, so any shift of up to one width lies whole in one of them.
        keys = np.stack((np.tile(rows, 2), np.tile(owner, 2), np.concatenate((band, band - 1))))
        return count_columns(keys, np.ones(keys.shape[1], np.int64))

    def _align(self, data: np.ndarray, offsets: np.ndarray, rows: np.ndarray, owner: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Fewest edits that turn each passage into a part of its row, along the band's diagonals."""
        sizes = np.array([len(self.texts[passage]) for passage in owner])
        edits = self.edits[owner]
        begin = band * (edits + 1) - edits
        diagonals = int(4 * edits.max() + 3)
        longest = int(sizes.max())
        passage = np.zeros((len(rows), longest), np.uint8)
        for row, text in enumerate(owner):
            passage[row, : sizes[row]] = self.texts[text]
        places = begin[:, None] + np.arange(longest + diagonals)
        valid = (places >= offsets[rows][:, None]) & (places < offsets[rows + 1][:, None])
        # Byte 255 never occurs in UTF-8, so nothing matches beyond the row.
        region = np.where(valid, data[np.clip(places, 0, len(data) - 1)], 255)
        steps = np.arange(diagonals)
        cost = np.zeros((len(rows), diagonals), np.int64)
        out = np.zeros(len(rows), np.int64)
        for at in range(longest):
            change = cost + (region[:, at : at + diagonals] != passage[:, at : at + 1])
            change[:, :-1] = np.minimum(change[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(change - steps, axis=1) + steps
            done = sizes == at + 1
            out[done] = cost[done].min(axis=1)
        return out


def _passage_blocks(passages: DataFrame, limit: int) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in passages.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size > limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(
    docs: DataFrame,
    passages: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    passage_id_col: str = "item_id",
    passage_text_col: str = "text",
    edit_rate: float = EDIT_RATE,
    block_bytes: int = BLOCK_PASSAGE_BYTES,
) -> DataFrame:
    """Every pair of a document and a passage that occurs in it: ``id_col``, ``passage_id_col``, ``edits``.

    Upper and lower case count as equal. The edit budget is ``edit_rate`` of the
    passage's bytes. Passages under GRAM bytes and null or empty texts match
    nothing. Repeated rows give repeated pairs; null ids are kept; other columns
    are ignored.
    """
    texts = docs.select(docs[id_col].alias("id"), F.lower(docs[text_col]).alias("text"))
    wanted = passages.select(passages[passage_id_col], F.lower(passages[passage_text_col])).where(F.octet_length(passages[passage_text_col]) >= GRAM)
    kind, passage_kind = texts.schema["id"].dataType.simpleString(), wanted.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {kind}, `{passage_id_col}` {passage_kind}, edits long"

    def search(block: list[tuple]) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(Passages.index([text for _, text in block], edit_rate))
        names = pa.array([name for name, _ in block])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_blocks(batch.column("text")):
                    rows, owner, distance = index.value.search(part)
                    if len(rows):
                        ids = batch.column("id").slice(part.rows.start, len(part)).take(pa.array(rows))
                        yield pa.RecordBatch.from_arrays([ids, names.take(pa.array(owner)), pa.array(distance)], names=[id_col, passage_id_col, "edits"])

        return texts.mapInArrow(run, schema)

    found = [search(block) for block in _passage_blocks(wanted, block_bytes)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark passages found in them."""
    return find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
