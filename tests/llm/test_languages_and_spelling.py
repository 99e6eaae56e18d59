"""Language identification, spelling variants and token alignment against plain statements of their results.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from panelspark.llm import language_id as lang
from panelspark.llm import token_alignment as tok
from panelspark.llm.spelling_variants import document_words, group_variants, near_pairs

SCHEMA = "doc_id long, text string, lang string, n long, score double, word string"
STEMS = {"en": "the and ing tion was wher", "de": "der und schaft lich ein über", "fr": "le et eaux ique êtr une"}


def prose(language: str, seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(STEMS[language].split(), k=draw.randint(1, 3))) for _ in range(words))


def docs_of(spark, rows):
    return spark.createDataFrame([(doc_id, text, language, 1, 0.5, "x") for doc_id, text, language in rows], SCHEMA)


# ---------------------------------------------------------------- languages


@pytest.fixture(scope="module")
def speakers(spark):
    """Three languages, one of them in three quarters of the rows; null, empty and letterless texts; a repeated row; a null id."""
    names = ["en", "en", "en", "en", "de", "fr"]
    rows = [(at, prose(names[at % 6], at, 40), names[at % 6]) for at in range(180)]
    return docs_of(spark, [*rows, rows[0], (500, None, "en"), (501, "", "de"), (502, "12 — 34!", "fr"), (503, prose("de", 7, 20), None), (None, prose("fr", 8, 20), "fr")])


def test_held_out_texts_get_their_language(speakers):
    known = lang.learn_languages(speakers.where("doc_id % 3 <> 0"))
    assert known.languages[0] == "en" and set(known.languages) == {"en", "de", "fr"}
    rows = lang.identify_languages(speakers, known).collect()
    assert len(rows) == speakers.count()
    found = {row.doc_id: (row.lang_pred, row.score) for row in rows}
    assert all(found[at][0] == ["en", "en", "en", "en", "de", "fr"][at % 6] for at in range(180))
    assert {found[at] for at in (500, 501, 502)} == {("und", 0.0)}
    assert found[503][0] == "de" and found[None][0] == "fr"
    assert all(0 <= score <= 1 for _, score in found.values())


def test_no_training_text_means_no_language(speakers):
    known = lang.learn_languages(speakers.limit(0))
    assert {row.lang_pred for row in lang.identify_languages(speakers, known).collect()} == {"und"}
    assert lang.identify_languages(speakers.limit(0), known).count() == 0


def test_filter_has_every_inserted_trigram_and_counts_pieces_once(monkeypatch):
    draw = np.random.default_rng(3)
    owner, grams = draw.integers(0, 70, 4000), draw.integers(1, 1 << 60, 4000).astype(np.uint64)
    known = lang.LanguageFilter.build([str(at) for at in range(70)], owner, grams)
    masks = known.masks(grams)
    assert all(known.column(masks[[at]], owner[at])[0] for at in range(4000))
    text = prose("fr", 1, 300)
    whole = np.concatenate([found for found, _ in lang.trigram_blocks([text, "a", None])])
    monkeypatch.setattr(lang, "PIECE_CHARS", 50)
    assert np.array_equal(whole, np.concatenate([found for found, _ in lang.trigram_blocks([text, "a", None])]))
    assert len(whole) == sum(map(str.isalpha, text)) + 1


# ---------------------------------------------------------------- spelling


def one_edit(a: str, b: str) -> bool:
    """Whether ``b`` is ``a`` with one code point inserted, deleted or replaced."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:at] + b[at + 1 :] == a for at in range(len(b)))


def test_near_pairs_equal_brute_force(spark):
    draw = random.Random(4)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(4, 8))) for _ in range(700)} | {"aaaaa", "aaaaaa", "aaaaaaa"})
    found = near_pairs(spark.createDataFrame([(word, 1) for word in words], "word string, n long")).collect()
    expected = {(a, b) for at, a in enumerate(words) for b in words[at + 1 :] if one_edit(a, b)}
    assert Counter(frozenset((row.a, row.b)) for row in found) == Counter(map(frozenset, expected))


def test_variants_lead_to_the_most_frequent_form(spark):
    counts = {"colour": 40, "color": 12, "colors": 4, "colout": 20, "colouy": 20, "banana": 5, "kitten": 3, "sitten": 3, "rare1": 9, "éclair": 8, "Éclair": 3}
    rows = [(1, f"{word}, ", None) for word, n in counts.items() for _ in range(n)] + [(2, None, None), (3, "", None), (None, "banana!", None)]
    found = {row.word: tuple(row)[1:] for row in group_variants(document_words(docs_of(spark, rows))).collect()}
    assert found == {
        "colour": (None, "colour", 40, 3, None),
        "color": ("colour", "colour", 12, 2, 40),
        "colors": ("color", "colour", 4, 1, 12),
        "colout": ("colour", "colour", 20, 2, 40),
        "colouy": ("colour", "colour", 20, 2, 40),
        "banana": (None, "banana", 6, 0, None),
        "kitten": (None, "kitten", 3, 1, None),
        "sitten": (None, "sitten", 3, 1, None),
        "éclair": (None, "éclair", 8, 1, None),
        "Éclair": ("éclair", "éclair", 3, 1, 8),
    }
    assert group_variants(document_words(docs_of(spark, rows).limit(0))).count() == 0


# ---------------------------------------------------------------- tokens


def test_products_equal_dense_matrices(monkeypatch):
    draw = np.random.default_rng(5)
    a, b = draw.integers(1, 5, 40), draw.integers(1, 7, 60)
    a, b = np.append(a, max(0, b.sum() - a.sum()) + 1), np.append(b, max(0, a.sum() - b.sum()) + 1)
    dense = [np.repeat(np.eye(len(lengths), dtype=int), lengths, axis=1) for lengths in (a, b)]
    overlaps = dense[0] @ dense[1].T
    cuts = sorted(set(np.cumsum(a)) & set(np.cumsum(b)))
    a_group, b_group = (np.searchsorted(cuts, np.cumsum(lengths)) for lengths in (a, b))
    for limit in (1 << 20, 7):
        monkeypatch.setattr(tok, "PRODUCT_ENTRIES", limit)
        found = np.zeros_like(overlaps)
        for rows, columns, values in tok.overlap_links(a, b):
            found[rows, columns] += values
        assert np.array_equal(found, overlaps)
        links = {pair for rows, columns, _ in tok.group_links(a, b) for pair in zip(rows.tolist(), columns.tolist(), strict=True)}
        assert links == {(i, j) for i, j in product(range(len(a)), range(len(b))) if a_group[i] == b_group[j]}


needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def vocabularies() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@needs_tokenizers
def test_alignment_equals_whole_encodings(spark):
    """Each text encoded as a whole, its groups and links found with dictionaries."""
    aligner = tok.TokenAligner(*vocabularies())
    texts = [prose("de", 1, 80), "a  b   c\n d\t e ", "  lead", "<|endoftext|> é🙂 don't", "x" * 3000, "under▁score", "", None, " ", prose("de", 1, 80)]
    rows = docs_of(spark, list(zip(range(10), texts, ["en"] * 10, strict=True)))
    expected, counts = {}, Counter()
    for at, text in enumerate(texts):
        expected[at] = (0, 0, "", [])
        encoded = aligner.encode([f" {text}"])[0] if text else None
        if encoded:
            a, b = (ids.tolist() for ids in encoded)
            ends = [np.cumsum(lengths[ids]).tolist() for lengths, ids in ((aligner.a_lengths, a), (aligner.b_lengths, b))]
            common = sorted(set(ends[0]) & set(ends[1]))
            groups = ["|".join(",".join(str(i) for i, end in zip(ids, side, strict=True) if low < end <= high) for ids, side in zip((a, b), ends, strict=True)) for low, high in zip([0, *common], common, strict=False)]
            links = [(a[ends[0].index(end)], b[ends[1].index(end)]) for end in common]
            counts.update(links)
            expected[at] = (len(a), len(b), ";".join(groups), links)
    aligned = tok.align_tokens(rows, *vocabularies()).persist()
    assert {row.doc_id: (row.n_a, row.n_b, row.groups) for row in aligned.collect()} == {at: found[:3] for at, found in expected.items()}
    assert expected[5][0] == 0 and expected[3][0] > 0
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rated = {row.doc_id: (row.n_links, row.n_best, row.count_sum) for row in tok.rate_links(aligned, len(aligner.b_bytes)).collect()}
    assert rated == {at: (len(links), sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links)) for at, (*_, links) in expected.items()}
    overlaps = tok.token_links(rows, *vocabularies()).where("doc_id = 0").groupBy("a_at").sum("shared").collect()
    assert len(overlaps) == expected[0][0]
    assert tok.token_links(rows, *vocabularies(), kind="group").where("doc_id = 0").count() == sum(len(re.split(",", a)) * len(re.split(",", b)) for a, b in (group.split("|") for group in expected[0][2].split(";")))


@needs_tokenizers
def test_new_words_are_encoded_together(monkeypatch):
    aligner, encoded = tok.TokenAligner(*vocabularies()), []
    whole = aligner.encode
    monkeypatch.setattr(aligner, "encode", lambda texts: encoded.extend(texts) or whole(texts))
    text = " ".join(f"w{at}" for at in range(3000))
    a, b, groups, pairs, _ = aligner.align_texts([text, text])
    assert a[0] == a[1] > 3000 and b[0] == b[1] > 3000 and groups.sum() == len(pairs)
    assert len(encoded) == 3
    # B reads the mark in the word as a space, so its bytes differ: only texts with this word have no tokens.
    a, *_, shown = aligner.align_texts(["new under▁score words", "new words"])
    assert a.tolist() == [0, 2] and shown[0] == ""


@needs_tokenizers
def test_empty_table_has_no_alignment(spark):
    aligned = tok.align_tokens(docs_of(spark, [(1, "a", "en")]).limit(0), *vocabularies())
    assert tok.rate_links(aligned, 32000).count() == 0
