"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its score depends on features of the line and of the
lines before and after it; a second set of weights ties neighbouring lines'
states together. Lines of a labelled document carry the document's label in
training. A document's quality is the mean probability of its lines being good,
weighted by their length, put on the scale of the labels by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.labelled import fold_of, labelled_sample
from panelspark.llm.textblocks import FOLD_TABLE, SPACE_TABLE, TextBlock, byte_table, hash_units, text_blocks, units

MAX_LABELLED = 6_000
THRESHOLD = 0.3
STEPS = 200

LINE_BREAKS = byte_table(b"\n")
LETTERS = byte_table(bytes(b for b in range(256) if b >= 128 or chr(b).isalpha()))
CAPITALS = byte_table(bytes(range(ord("A"), ord("Z") + 1)))
DIGITS = byte_table(b"0123456789")
MARKS = byte_table(b"#*$%&|<>{}[]~^_=+\\")
EXCLAMATIONS = byte_table(b"!")


@dataclass(frozen=True)
class Lines:
    """The lines of a block in order: the row each belongs to, its features and its length in bytes."""

    rows: np.ndarray
    features: np.ndarray
    lengths: np.ndarray


def _repeated(order_keys: tuple[np.ndarray, ...], size: int) -> np.ndarray:
    order = np.lexsort(order_keys)
    same = np.ones(max(size - 1, 0), bool)
    for key in order_keys:
        same &= key[order][1:] == key[order][:-1]
    out = np.zeros(size, bool)
    out[order[1:][same]] = True
    return out


def line_features(block: TextBlock) -> Lines:
    """Features of every non-empty line: rates of letters, capitals, digits and marks, word lengths, repetition."""
    starts, ends = units(block, LINE_BREAKS)
    rows, size = block.row_of(starts), len(starts)
    lengths = ends - starts

    def rate(table: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(table[block.data], dtype=np.int64)))
        return (total[ends] - total[starts]) / np.maximum(lengths, 1)

    words, word_ends = units(block, SPACE_TABLE)
    line_of = np.searchsorted(starts, words, side="right") - 1
    hashes = hash_units(block.data, words, word_ends, FOLD_TABLE)
    count = np.bincount(line_of, minlength=size) if size else np.zeros(0, int)
    again = _repeated((hashes, line_of), len(words))
    repeated_words = np.bincount(line_of[again], minlength=size) / np.maximum(count, 1)
    followed = _repeated((hashes[1:], hashes[:-1], rows[line_of[1:]]), max(len(words) - 1, 0))
    repeated_pairs = np.bincount(line_of[1:][followed], minlength=size) / np.maximum(count, 1)
    copies = _repeated((hash_units(block.data, starts, ends), rows), size)
    columns = (
        rate(LETTERS), rate(CAPITALS), rate(DIGITS), np.sqrt(rate(MARKS)), np.sqrt(rate(EXCLAMATIONS)),
        np.log1p(count), np.log1p(lengths / np.maximum(count, 1)), repeated_words, repeated_pairs, copies.astype(float),
    )
    own = np.stack(columns, axis=1) if size else np.zeros((0, len(columns)))
    return Lines(rows, own, lengths)


def with_neighbours(lines: Lines) -> np.ndarray:
    """Features of each line, of the line before and of the line after (zeros beyond the document), and a constant."""
    before, after = np.zeros_like(lines.features), np.zeros_like(lines.features)
    joined = (lines.rows[1:] == lines.rows[:-1])[:, None]
    before[1:] = lines.features[:-1] * joined
    after[:-1] = lines.features[1:] * joined
    return np.hstack((lines.features, before, after, np.ones((len(lines.rows), 1))))


def forward_backward(scores: np.ndarray, rows: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being good, and the expected count of each pair of neighbouring states.

    ``scores`` favour good over bad for each line, ``links`` is the 2x2 table of
    pair weights. All documents advance together, one line a step.
    """
    size = len(scores)
    if not size:
        return np.zeros(0), np.zeros((2, 2))
    first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    length = np.diff(np.append(first, size))
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0]), side="left")
    good = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    local = np.stack((1 - good, good), axis=1) + 1e-12
    weights = np.exp(links)
    ahead, behind = np.empty((size, 2)), np.ones((size, 2))
    for step, alive in enumerate(active):
        at = first[:alive] + step
        value = local[at] if step == 0 else (ahead[at - 1] @ weights) * local[at]
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    for step in range(len(active) - 1, 0, -1):
        at = first[: active[step]] + step
        value = (local[at] * behind[at]) @ weights.T
        behind[at - 1] = value / value.sum(axis=1, keepdims=True)
    both = ahead * behind
    both /= both.sum(axis=1, keepdims=True)
    after = np.flatnonzero(rows[1:] == rows[:-1]) + 1
    pairs = ahead[after - 1][:, :, None] * weights * (local[after] * behind[after])[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return both[:, 1], pairs.sum(axis=0)


@dataclass(frozen=True)
class LineField:
    """A fitted field: feature scaling, weights, pair weights and the final logistic curve."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    links: np.ndarray
    curve: tuple[float, float]

    def quality(self, lines: Lines, rows: int) -> np.ndarray:
        """Length-weighted mean probability of good lines per row; 0 for a row without lines."""
        inputs = (with_neighbours(lines) - self.centre) / self.spread
        good, _ = forward_backward(inputs @ self.weights, lines.rows, self.links)
        total = np.bincount(lines.rows, lines.lengths, rows)
        return np.bincount(lines.rows, good * lines.lengths, rows) / np.maximum(total, 1)

    def score(self, quality: np.ndarray) -> np.ndarray:
        slope, shift = self.curve
        return 1 / (1 + np.exp(-np.clip(slope * quality + shift, -30, 30)))

    @staticmethod
    def fit(lines: Lines, labels: np.ndarray, steps: int = STEPS) -> LineField:
        """Maximise the likelihood of the lines' labels (Adam, all documents at once); ``labels`` are the documents'."""
        inputs = with_neighbours(lines)
        centre, spread = inputs.mean(axis=0), inputs.std(axis=0)
        centre[-1], spread[-1] = 0.0, 1.0
        spread[spread < 1e-9] = 1.0
        inputs = (inputs - centre) / spread
        state = labels[lines.rows].astype(int)
        joined = lines.rows[1:] == lines.rows[:-1]
        seen = np.zeros((2, 2))
        np.add.at(seen, (state[:-1][joined], state[1:][joined]), 1)
        # A document's lines share one label, which would tie neighbours without limit; the pull to zero bounds it.
        values, count = np.zeros(inputs.shape[1] + 4), len(state)
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            good, pairs = forward_backward(inputs @ values[:-4], lines.rows, values[-4:].reshape(2, 2))
            slope = np.concatenate((inputs.T @ (state - good), (seen - pairs).ravel())) / count
            slope -= np.concatenate((np.full(inputs.shape[1], 1e-3), np.full(4, 0.05))) * values
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            values += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        field = LineField(centre, spread, values[:-4], values[-4:].reshape(2, 2), (1.0, 0.0))
        return LineField(field.centre, field.spread, field.weights, field.links, _logistic(field.quality(lines, len(labels)), labels))


def _logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope (kept positive) and shift of the curve that maps values to label probabilities (Newton steps)."""
    inputs, found = np.stack((values, np.ones_like(values)), axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (labels - guess) - 1e-2 * found
        bend = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        found = np.clip(found + np.linalg.solve(bend, slope), -50, 50)
    return max(float(found[0]), 1e-3), float(found[1])


def fit_line_field(sample: DataFrame) -> LineField | None:
    """Fit on a bounded sample of ``text`` and ``label``; None unless both labels occur and a text has lines.

    Spark computes the line features; only these reach the driver.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                lines = line_features(block)
                labels = batch.column("label").to_numpy(zero_copy_only=False)[block.rows]
                for row in range(len(block)):
                    low, high = np.searchsorted(lines.rows, (row, row + 1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([labels[row]]), pa.array([lines.features[low:high].tobytes()]), pa.array([lines.lengths[low:high].tobytes()])],
                        names=["label", "features", "lengths"],
                    )

    table = sample.select("label", "text").mapInArrow(features, "label double, features binary, lengths binary").toArrow()
    labels = table.column("label").to_numpy()
    if len(np.unique(labels)) < 2:
        return None
    lengths = [np.frombuffer(value, np.int64) for value in table.column("lengths").to_pylist()]
    rows = np.repeat(np.arange(len(labels)), [len(value) for value in lengths])
    if not len(rows):
        return None
    values = np.frombuffer(b"".join(table.column("features").to_pylist()))
    lines = Lines(rows, values.reshape(len(rows), -1), np.concatenate(lengths))
    return LineField.fit(lines, labels)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Fit on labelled documents and score every row's whole text.

    Returns per input row ``id_col``, ``held_out`` (fold 0 of five, never
    learned from), ``score`` from 0 to 1 and ``predicted`` (score >= 0.3). At
    most ``max_labelled`` labelled rows are learned from. A null or empty text
    has no good line and gets the lowest score. If the labelled rows do not
    hold both classes, or are all empty, all scores are 0. Repeated rows and null ids are kept;
    other columns are ignored.
    """
    field = fit_line_field(labelled_sample(docs, labels, label_col, max_labelled, id_col, text_col))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                scores = field.score(field.quality(line_features(block), len(block))) if field else np.zeros(len(block))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(block.rows.start, len(block)), pa.array(scores)], names=["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").select(
        F.col("id").alias(id_col),
        (fold_of(F.col("id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the documents table, learned from ``labels.quality``."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
