"""Links between the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes, so each is a sparse 0/1 matrix with
one row for each token and one column for each byte. Row products ``A Bᵀ``
(each row of A gathers the rows of Bᵀ that its columns name, and equal columns
are added up) give the overlap links: pairs of tokens and the bytes they share.
Byte offsets at which tokens of both sides end cut the text into groups; the
same product of the token-by-group matrices links all tokens of a group.

Neither tokenizer joins bytes across a single space between two other
characters, so texts are aligned in pieces cut there. Each task aligns a
repeated piece once, many new ones at a time, and its memory doesn't grow with
a text's length.

Two tokens that end at the same byte are suffixes of one another. So the
number of different linked id pairs is at most the total length of both
vocabularies, whatever the corpus holds, and their counts may be broadcast.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.writers import shared_root

CACHED_PIECES = 200_000
# Pieces that are encoded as one text.
JOINED_PIECES = 1024
BLOCK_BYTES = 1 << 18
PRODUCT_ENTRIES = 1 << 20

_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
_loaded: dict[tuple[str, str], TokenAligner] = {}


@dataclass(frozen=True)
class Csr:
    """A 0/1 matrix in compressed rows: row i has its ones in columns ``indices[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    indices: np.ndarray

    @classmethod
    def of_lengths(cls, lengths: np.ndarray) -> Csr:
        """Row i covers the next ``lengths[i]`` columns."""
        starts = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        return cls(starts, np.arange(starts[-1]))

    def row_of_entries(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self, columns: int) -> Csr:
        order = np.argsort(self.indices, kind="stable")
        return Csr(np.concatenate(([0], np.cumsum(np.bincount(self.indices, minlength=columns)))), self.row_of_entries()[order])

    def times(self, other: Csr) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The product's non-zero entries by row, then column (rows, columns, values), in blocks of rows of bounded size."""
        lengths = np.diff(other.starts)[self.indices]
        gathered = np.concatenate(([0], np.cumsum(lengths)))[self.starts]
        owners = self.row_of_entries()
        first = 0
        while first < len(self.starts) - 1:
            last = max(first + 1, int(np.searchsorted(gathered, gathered[first] + PRODUCT_ENTRIES, side="right")) - 1)
            entries = slice(self.starts[first], self.starts[last])
            taken = lengths[entries]
            offsets = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken)
            columns = other.indices[np.repeat(other.starts[self.indices[entries]], taken) + offsets]
            width = int(columns.max(initial=0)) + 1
            cells = np.repeat(owners[entries], taken) * width + columns
            # Tokens lie in order, so there is mostly nothing to sort, which a stable sort makes use of.
            cells.sort(kind="stable")
            firsts = np.flatnonzero(np.diff(cells, prepend=-1))
            found = cells[firsts]
            yield found // width, found % width, np.diff(firsts, append=len(cells))
            first = last


def overlap_links(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Token pairs that share bytes of one text, and how many, from the tokens' byte lengths."""
    return Csr.of_lengths(a_lengths).times(Csr.of_lengths(b_lengths).transposed(int(b_lengths.sum())))


def group_links(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Token pairs that lie in the same group of one text (each with value 1)."""
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    common = np.intersect1d(a_ends, b_ends)
    a, b = (Csr(np.arange(len(ends) + 1), np.searchsorted(common, ends)) for ends in (a_ends, b_ends))
    return a.times(b.transposed(len(common)))


class TokenAligner:
    """Aligns a byte-level tokenizer (A) with a sentencepiece model (B) that falls back to bytes; keeps short pieces between batches."""

    def __init__(self, a_path: str, b_path: str) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        coded = byte_level_alphabet()
        self.a_bytes = [bytes(coded.get(c, 0) for c in self.a.id_to_token(at) or "") for at in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(at) for at in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(at) else piece.replace("▁", " ").encode() for at, piece in enumerate(pieces)]
        self.a_lengths, self.b_lengths = (np.array([len(token) for token in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        self.cuts_at_spaces = not any("▁" in piece.lstrip("▁") for piece in pieces)
        ids = [str(at).encode() for at in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.digits = np.array(ids).view(np.uint8).reshape(len(ids), -1)
        self.forget()

    def forget(self) -> None:
        """Start without known pieces. Each has a number, or -1 if a side's bytes differ from it."""
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        # Of each piece: tokens of A and of B, linked pairs, and where these begin among all pairs.
        self.sizes, self.pairs = array("q"), array("q")

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of both sides for texts that start with a space (B adds it itself); None if a side's bytes differ from the text."""
        a_ids = (encoding.ids for encoding in self.a.encode_batch_fast(texts, add_special_tokens=False))
        b_ids = self.b.encode([text[1:] for text in texts], num_threads=1)
        found = []
        for text, a, b in zip(texts, a_ids, b_ids, strict=True):
            same = b"".join(map(self.a_bytes.__getitem__, a)) == text.encode() == b"".join(map(self.b_bytes.__getitem__, b))
            found.append((np.array(a, np.int64), np.array(b, np.int64)) if same else None)
        return found

    def encode_joined(self, pieces: list[str]) -> tuple[np.ndarray, ...] | None:
        """Ids of both sides for all pieces in a row, and where each piece ends among them; None if bytes differ or a token spans two pieces."""
        encoded = self.encode(["".join(pieces)])[0]
        if encoded is None:
            return None
        ends, cuts = np.cumsum([len(piece.encode()) for piece in pieces]), []
        for ids, lengths in zip(encoded, (self.a_lengths, self.b_lengths), strict=True):
            reached = np.cumsum(lengths[ids])
            last = np.searchsorted(reached, ends)
            if (reached[last] != ends).any():
                return None
            cuts.append(last + 1)
        return *encoded, *cuts

    def align(self, keys: list[str]) -> None:
        """Learn the pieces that ``cut`` names so."""
        joined, single = [], []
        for key in keys:
            text = key if key[0] == " " else f" {key}"
            # These are cut from their neighbours in any text.
            (joined if text[-1] != " " and not text[1].isspace() else single).append((key, text))
        for low in range(0, len(joined), JOINED_PIECES):
            names, texts = zip(*joined[low : low + JOINED_PIECES], strict=True)
            encoded = self.encode_joined(texts)
            if encoded:
                self._learn(names, *encoded)
            else:
                single += joined[low : low + JOINED_PIECES]
        for low in range(0, len(single), JOINED_PIECES):
            names, texts = zip(*single[low : low + JOINED_PIECES], strict=True)
            encoded = self.encode(texts)
            self.known.update((name, -1) for name, ids in zip(names, encoded, strict=True) if ids is None)
            kept = [(name, *ids) for name, ids in zip(names, encoded, strict=True) if ids is not None]
            if kept:
                names, a, b = zip(*kept, strict=True)
                self._learn(names, np.concatenate(a), np.concatenate(b), np.cumsum([len(ids) for ids in a]), np.cumsum([len(ids) for ids in b]))

    def _learn(self, names: tuple[str, ...], a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> None:
        """Keep the linked id pairs and the groups, as text, of pieces whose tokens follow one another."""
        a_lengths, b_lengths = self.a_lengths[a], self.b_lengths[b]
        ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
        together = [(rows[last], columns[last]) for rows, columns, _ in overlap_links(a_lengths, b_lengths) for last in [ends[0][rows] == ends[1][columns]]]
        rows, columns = map(np.concatenate, zip(*together, strict=True))
        # Pieces end where tokens of both sides end, so groups and links stay within a piece.
        link_ends = np.searchsorted(rows, a_ends)
        links = np.diff(link_ends, prepend=0)
        sizes = np.stack((np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0), links, len(self.pairs) + link_ends - links), axis=1)
        # A group's tokens of A stand before its tokens of B; each id is followed by a sign.
        a_at = np.arange(len(a)) + np.repeat(np.concatenate(([0], columns[:-1] + 1)), np.diff(rows, prepend=-1))
        b_at = np.arange(len(b)) + np.repeat(rows + 1, np.diff(columns, prepend=-1))
        shown = np.zeros((len(a) + len(b), self.digits.shape[1] + 1), np.uint8)
        shown[a_at, :-1], shown[b_at, :-1], shown[:, -1] = self.digits[a], self.digits[b], ord(",")
        shown[a_at[rows], -1], shown[b_at[columns], -1] = ord("|"), ord(";")
        used = shown > 0
        text = shown[used].tobytes().decode()
        text_ends = np.cumsum(used.sum(axis=1))[a_ends + b_ends - 1].tolist()
        self.known.update(zip(names, range(len(self.groups), len(self.groups) + len(names)), strict=True))
        self.groups += [text[low : high - 1] for low, high in zip([0, *text_ends], text_ends, strict=False)]
        self.sizes.frombytes(sizes.astype(np.int64).tobytes())
        self.pairs.frombytes((a[rows] * len(self.b_bytes) + b[columns]).tobytes())

    def cut(self, texts: list[str | None]) -> list[list[str]]:
        """Each text, with a space before it, cut before single spaces.

        Pieces are named without their first space, but with it in texts that
        also hold other white space next to a space.
        """
        if not self.cuts_at_spaces:
            return [[f" {text}"] if text else [] for text in texts]
        cut = [text.split(" ") if text else [] for text in texts]
        uncut = {piece for piece in set().union(*cut) - self.known.keys() if not piece or piece[0].isspace()}
        if not uncut:
            return cut
        return [pieces if uncut.isdisjoint(pieces) else [f" {piece}" for piece in _CUT.split(text)] for text, pieces in zip(texts, cut, strict=True)]

    def align_texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """For each text: tokens of A and of B, and linked pairs, which are as many as groups; the id pairs of all texts; each text's groups as text."""
        if len(self.known) > CACHED_PIECES:
            self.forget()
        cut = self.cut(texts)
        self.align(list(set().union(*cut) - self.known.keys()))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64)
        owners = np.repeat(np.arange(len(cut)), [len(pieces) for pieces in cut])
        differs = np.zeros(len(cut), bool)
        differs[owners[numbers < 0]] = True
        kept = ~differs[owners]
        numbers, owners = numbers[kept], owners[kept]
        ends = np.searchsorted(owners, np.arange(len(cut) + 1))
        sizes = np.frombuffer(self.sizes, np.int64).reshape(-1, 4)[numbers]
        sums = np.concatenate((np.zeros((1, 3), np.int64), np.cumsum(sizes[:, :3], axis=0)))
        links, first = sizes[:, 2], sizes[:, 3]
        at = np.arange(sums[-1, 2]) + np.repeat(first - sums[:-1, 2], links)
        groups = list(map(self.groups.__getitem__, numbers.tolist()))
        shown = [";".join(groups[low:high]) for low, high in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        return *np.diff(sums[ends], axis=0).T, np.frombuffer(self.pairs, np.int64)[at], shown


def bounded_blocks(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with at most ``BLOCK_BYTES`` together; a longer text is alone."""
    low, held = 0, 0
    for at, size in enumerate(sizes):
        if held and held + size > BLOCK_BYTES:
            yield low, at
            low, held = at, 0
        held += size
    if low < len(sizes):
        yield low, len(sizes)


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones stand for themselves, the rest follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + at): byte for at, byte in enumerate(others)}


def _aligner(a_path: str, b_path: str) -> TokenAligner:
    if (a_path, b_path) not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _loaded[a_path, b_path] = TokenAligner(a_path, b_path)
    return _loaded[a_path, b_path]


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every row's whole text, read with a space before it.

    Returns ``id_col``, ``n_a``, ``n_b`` (tokens of each side), ``n_groups``,
    ``links`` (for each pair of tokens that end together, A's id times B's
    vocabulary size plus B's id) and ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of
    A and B, group by group). A null or empty text has no tokens, nor has one
    that either side doesn't give back byte by byte. Repeated rows and null ids
    are kept; other columns are ignored. Both files must be readable on every
    executor.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_path, b_path)
        for batch in batches:
            ids, texts = batch.column("id"), batch.column("text")
            for low, high in bounded_blocks(pc.binary_length(texts).fill_null(0).to_pylist()):
                a, b, groups, pairs, shown = aligner.align_texts(texts.slice(low, high - low).to_pylist())
                links = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(groups))), pa.int32()), pa.array(pairs))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(low, high - low), *map(pa.array, (a, b, groups)), links, pa.array(shown, pa.string())],
                    names=[id_col, "n_a", "n_b", "n_groups", "links", "groups"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(align, f"`{id_col}` {kind}, n_a long, n_b long, n_groups long, links array<long>, groups string")


def token_links(docs: DataFrame, a_path: str, b_path: str, kind: str = "overlap", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The links themselves, one row for each pair of tokens of a text.

    ``kind`` is ``overlap`` (tokens that share bytes) or ``group`` (tokens of
    one group; their number is the product of the group's sizes). Returns
    ``id_col``, ``a_at``, ``b_at`` (token numbers from 0), ``a_id``, ``b_id``
    and ``shared`` (shared bytes; 1 for groups). Texts are read, and rows
    without tokens treated, as in ``align_tokens``.
    """
    product = {"overlap": overlap_links, "group": group_links}[kind]
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("text <> ''")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_path, b_path)
        for batch in batches:
            for row, text in enumerate(batch.column("text").to_pylist()):
                encoded = aligner.encode([f" {text}"])[0]
                if encoded is None:
                    continue
                a, b = encoded
                for a_at, b_at, shared in product(aligner.a_lengths[a], aligner.b_lengths[b]):
                    owner = batch.column("id").take(pa.array(np.full(len(a_at), row)))
                    yield pa.RecordBatch.from_arrays([owner, *map(pa.array, (a_at, b_at, a[a_at], b[b_at], shared))], names=[id_col, "a_at", "b_at", "a_id", "b_id", "shared"])

    return rows.mapInArrow(link, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, a_at long, b_at long, a_id long, b_id long, shared long")


def rate_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """Replace ``links`` by how common they are in the whole table.

    A pair's count is the number of links that hold it. Adds ``n_links``,
    ``n_best`` (links whose pair is the most common one of its B id, ties
    included) and ``count_sum`` (the counts of all links). ``aligned`` is read
    twice, so it should be a stored table.
    """
    counted = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values("pair")
    pairs, n = counted["pair"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)
    highest = np.zeros(b_size, np.int64)
    np.maximum.at(highest, pairs % b_size, n)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, n, n == highest[pairs % b_size]))
    kept = aligned.drop("links").columns

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            links = batch.column("links")
            ends = links.offsets.to_numpy().astype(np.int64)
            at = np.searchsorted(pairs, links.values.to_numpy()[ends[0] : ends[-1]])
            found = [np.diff(ends)]
            for values in (best, n):
                sums = np.concatenate(([0], np.cumsum(values[at], dtype=np.int64)))
                found.append(sums[ends[1:] - ends[0]] - sums[ends[:-1] - ends[0]])
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, found)], names=[*kept, "n_links", "n_best", "count_sum"])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in aligned.drop("links").schema)
    return aligned.mapInArrow(rate, f"{fields}, n_links long, n_best long, count_sum long")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of every document under the 50k byte-level and the 32k piece vocabulary in ``$TOKENIZER_DIR``.

    The alignment is stored in the shared folder before links are counted, so
    a lost executor costs no second encoding.
    """
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), a_path, b_path)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    stored = f"{shared_root(spark)}/token_alignment-{uuid4().hex}"
    aligned.withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(stored)
    rated = rate_links(spark.read.parquet(stored), len(_aligner(a_path, b_path).b_bytes))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
