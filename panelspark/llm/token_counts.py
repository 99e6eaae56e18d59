"""Exact token counts of whole documents, however long.

A text longer than ``chunk_chars`` is encoded in overlapping chunks. Two
neighbouring chunks are spliced where both start a word at the same character:
word splitting runs left to right, so two scans that once start a word at the
same place agree from there on. A margin before the left chunk's end keeps
words out that its cut may have changed. If the overlap holds no common word
start, it is doubled until one is found or both chunks have become one.

Shorter texts are encoded by the same tokenizer in pieces cut before a space
that precedes a non-space character. A byte-level tokenizer always starts a new
word there, so the counts add up, and each task encodes a repeated piece once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9
CACHED_PIECES = 1_000_000
TOKEN_LIMIT = 1024

_CUT = re.compile(r" (?=\S)")
_loaded: dict[str, TokenCounter] = {}


class TokenCounter:
    """Counts tokens of texts with one tokenizer file; keeps the counts of short pieces between batches."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        splitter = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens") or []
        self.margin = 4 + max((len(token["content"]) for token in added), default=0)
        self.cuts_at_spaces = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not spec.get("normalizer")
            and not any(" " in token["content"] or token["lstrip"] or token["rstrip"] for token in added)
        )
        self.first: dict[str, int] = {}
        self.later: dict[str, int] = {}

    def encoded_lengths(self, texts: list[str]) -> list[int]:
        return [len(encoding) for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, known: dict[str, int], pieces: set[str], prefix: str) -> None:
        if len(known) > CACHED_PIECES:
            known.clear()
        new = [piece for piece in pieces if piece not in known]
        known.update(zip(new, self.encoded_lengths([prefix + piece for piece in new]), strict=True))

    def count(self, texts: list[str], chunk_chars: int, overlap_chars: int) -> list[int]:
        """Tokens of each text."""
        counts = [0] * len(texts)
        short = [row for row, text in enumerate(texts) if len(text) <= chunk_chars]
        for row in set(range(len(texts))) - set(short):
            counts[row] = self.count_spliced(texts[row], chunk_chars, overlap_chars)
        if not self.cuts_at_spaces:
            for row, length in zip(short, self.encoded_lengths([texts[row] for row in short]), strict=True):
                counts[row] = length
            return counts
        for low in range(0, len(short), 256):
            rows = short[low : low + 256]
            pieces = [_CUT.split(texts[row]) for row in rows]
            self._learn(self.first, {words[0] for words in pieces}, "")
            self._learn(self.later, {word for words in pieces for word in words[1:]}, " ")
            for row, words in zip(rows, pieces, strict=True):
                counts[row] = self.first[words[0]] + sum(map(self.later.__getitem__, words[1:]))
        return counts

    def word_starts(self, text: str, begin: int, end: int) -> tuple[dict[int, int], int]:
        """Of text[begin:end]: for each word start but the first its token index, and the number of tokens."""
        encoding = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        starts, words, offsets = {}, encoding.word_ids, encoding.offsets
        for token in range(1, len(words)):
            if words[token] != words[token - 1]:
                starts[begin + offsets[token][0]] = token
        return starts, len(words)

    def count_spliced(self, text: str, chunk_chars: int, overlap_chars: int) -> int:
        """Tokens of a long text from overlapping chunks."""
        begin, end = 0, min(chunk_chars, len(text))
        starts, length = self.word_starts(text, begin, end)
        total, used = 0, 0
        while end < len(text):
            overlap = overlap_chars
            while True:
                next_begin = max(begin, end - overlap)
                next_end = min(len(text), end + chunk_chars)
                next_starts, next_length = self.word_starts(text, next_begin, next_end)
                if next_begin == begin:
                    break
                common = [at for at in next_starts if at <= end - self.margin and starts.get(at, -1) >= used]
                if common:
                    splice = max(common)
                    total += starts[splice] - used
                    used = next_starts[splice]
                    break
                overlap *= 2
            begin, end, starts, length = next_begin, next_end, next_starts, next_length
        return total + length - used


def _counter(path: str) -> TokenCounter:
    if path not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _loaded[path] = TokenCounter(path)
    return _loaded[path]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = TOKEN_LIMIT,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Bytes and tokens of every row's whole text; no special tokens are added, nothing is cut off.

    Returns ``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens), one row per input row, so repeated rows stay repeated. A
    null or empty text has 0 bytes and tokens; a null id is kept. Other columns
    are ignored. ``tokenizer_path`` must be readable on every executor.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens = counter.count(texts, chunk_chars, overlap_chars)
            sizes = [len(text.encode()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the documents table under the 50k byte-level vocabulary in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
