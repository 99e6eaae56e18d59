"""Language of whole texts, from one filter that holds the letter trigrams of every language.

Every letter of a text, with its two neighbours, makes one trigram (anything
that is no letter reads as a gap). A language *has* a trigram if the trigram
makes up at least ``MIN_SHARE`` of the language's training text and is not
merely quoted there, that is, no other language uses it over ``QUOTED`` times
as often. So a language has at most ``1 / MIN_SHARE`` trigrams, whatever the
corpus holds, which bounds the filter.

The filter is a Bloom filter cut into bit slices: each slot is a bit mask with
one bit for each language, and ANDing a trigram's slots gives all languages
that have it. A text's hits for a language are the set bits in its column. As
full columns also answer yes by chance, hits are corrected by the column's
rate of false positives before the languages are compared.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.labelled import fold_of
from panelspark.llm.textblocks import mix

MIN_SHARE = 2e-5
QUOTED = 20
PROBES = 3
SLOTS_PER_TRIGRAM = 8
PIECE_CHARS = 1 << 19
FOLDS, HELD_OUT_FOLD = 4, 2


@cache
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((unicodedata.category(chr(code))[0] == "L" for code in range(0x110000)), bool, 0x110000)


def trigram_blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The trigrams of lower-cased texts and the text (from 0) that each belongs to, in blocks of bounded size."""
    pieces, owners, held = [], [], 0

    def block() -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(piece) for piece in pieces])
        centre = letter_table()[codes]
        spelled = np.where(centre, codes, 0).astype(np.uint64)
        # A piece's first and last characters only lend context.
        centre[ends - 1] = False
        centre[np.concatenate(([0], ends[:-1]))] = False
        at = np.flatnonzero(centre)
        grams = spelled[at - 1] << np.uint64(42) | spelled[at] << np.uint64(21) | spelled[at + 1]
        return grams, np.array(owners)[np.searchsorted(ends, at, side="right")]

    for row, text in enumerate(texts):
        padded = f"\n{(text or '').lower()}\n"
        for start in range(0, len(padded) - 2, PIECE_CHARS):
            pieces.append(padded[start : start + PIECE_CHARS + 2])
            owners.append(row)
            held += len(pieces[-1])
            if held >= PIECE_CHARS:
                yield block()
                pieces, owners, held = [], [], 0
    if pieces:
        yield block()


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filter: ``slots[s, w]`` holds the bits of languages 64 * w to 64 * w + 63."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], owner: np.ndarray, grams: np.ndarray) -> LanguageFilter:
        """Insert ``grams[i]`` for the language numbered ``owner[i]``."""
        largest = int(np.bincount(owner, minlength=1).max()) if len(owner) else 1
        size = 1 << max(10, (SLOTS_PER_TRIGRAM * largest - 1).bit_length())
        built = cls(languages, np.zeros((size, len(languages) // 64 + 1), np.uint64))
        bits = np.uint64(1) << (owner % 64).astype(np.uint64)
        for at in built.probes(grams):
            np.bitwise_or.at(built.slots, (at, owner // 64), bits)
        return built

    def probes(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        """The slots of each trigram, one array for each probe."""
        mixed = mix(grams)
        step = mixed >> np.uint64(32) | np.uint64(1)
        for probe in range(PROBES):
            yield ((mixed + np.uint64(probe) * step) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """For each trigram the mask of all languages that have it."""
        found = None
        for at in self.probes(grams):
            found = self.slots[at] if found is None else found & self.slots[at]
        return found

    def column(self, masks: np.ndarray, language: int) -> np.ndarray:
        return masks[:, language // 64] >> np.uint64(language % 64) & np.uint64(1)

    def false_positive_rates(self) -> np.ndarray:
        return np.array([self.column(self.slots, at).mean() for at in range(len(self.languages))]) ** PROBES

    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language and the share of its trigrams that the language has, chance hits taken off."""
        total = np.zeros(len(texts))
        hits = np.zeros((len(self.languages), len(texts)))
        for grams, rows in trigram_blocks(texts):
            total += np.bincount(rows, minlength=len(texts))
            masks = self.masks(grams)
            for at in range(len(self.languages)):
                hits[at] += np.bincount(rows, self.column(masks, at), minlength=len(texts))
        chance = self.false_positive_rates()[:, None]
        share = np.clip((hits / np.maximum(total, 1) - chance) / (1 - chance), 0, 1)
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        best = share.argmax(axis=0)
        names = [self.languages[at] if n else "und" for at, n in zip(best, total, strict=True)]
        return names, np.where(total > 0, share.max(axis=0), 0.0)


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageFilter:
    """Count the trigrams of all texts with a language, and build the filter.

    Tasks count before anything is shuffled, so a language that holds most of
    the corpus costs no more than its distinct trigrams. Rows without a
    language or text teach nothing; without any, the filter knows no language.
    Languages are numbered by the size of their text, largest first (then by
    name), which settles ties between equally good languages.
    """
    rows = docs.select(docs[lang_col].alias("lang"), docs[text_col].alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, owner = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            for grams, texts in trigram_blocks(batch.column("text").to_pylist()):
                spoken = owner[texts]
                for at in np.unique(spoken):
                    found, n = np.unique(grams[spoken == at], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([languages[at]] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))], names=["lang", "gram", "n"]
                    )

    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n")).persist()
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("size"))
    languages = [row["lang"] for row in sizes.orderBy(F.desc("size"), "lang").collect()]
    share = counts.join(F.broadcast(sizes), "lang").select("gram", "lang", (F.col("n") / F.col("size")).alias("share")).where(F.col("share") >= MIN_SHARE)
    highest = share.groupBy("gram").agg(F.collect_list(F.struct("lang", "share")).alias("users"), F.max("share").alias("top"))
    had = highest.select("gram", F.explode("users").alias("user"), "top").where(F.col("user.share") * QUOTED >= F.col("top"))
    table = had.select("gram", F.col("user.lang").alias("lang")).toPandas()
    counts.unpersist()
    number = {name: at for at, name in enumerate(languages)}
    return LanguageFilter.build(languages, table["lang"].map(number).to_numpy(np.int64), table["gram"].to_numpy(np.int64).astype(np.uint64))


def identify_languages(docs: DataFrame, known: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every row's whole text: ``id_col``, ``lang_pred``, ``score``.

    ``score`` (0 to 1) is the share of the text's trigrams that the predicted
    language has. A null text, one without letters, and any text under a
    filter that knows no language give ``und`` and 0. Repeated rows and null
    ids are kept; other columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.judge(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[id_col, "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"`{id_col}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from all documents outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = fold_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    known = learn_languages(docs.where(~held_out))
    return identify_languages(docs, known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
