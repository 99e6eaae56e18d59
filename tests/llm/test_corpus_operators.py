"""Operators on documents, each against a plain statement of its result or a planted signal, with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import textwrap
import tracemalloc
from collections import Counter
from dataclasses import replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from panelspark.llm import decontamination
from panelspark.llm.bit_mixing import TABLE_ENDS, MixingModel, read_stream, symbol_cells
from panelspark.llm.components import connected_components
from panelspark.llm.context_mixing import score_texts
from panelspark.llm.decontamination import find_passages
from panelspark.llm.license_scan import TEMPLATES, scan_licenses
from panelspark.llm.line_dedup import delete_repeated_runs
from panelspark.llm.line_quality import forward_backward, score_quality
from panelspark.llm.near_duplicates import near_duplicates, run_length
from panelspark.llm.source_mixing import mix_blocks, mix_sources, permuted
from panelspark.llm.textblocks import text_blocks, units
from panelspark.llm.token_counts import TokenCounter, count_tokens
from panelspark.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, word string"
SYLLABLES = "ka to mi re lu sen dor vi pa ne".split()


def prose(seed: int, words: int) -> str:
    """Made-up sentences."""
    draw = random.Random(seed)
    out = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]
    for at in range(7, words, 8):
        out[at] += "."
    return " ".join(out)


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids and texts, an empty and a blank text, a repeated row, a repeated id, a very long text; a column named like results."""
    rows = [(1, prose(1, 120), "en", "b", "x"), (2, None, None, None, None), (3, "", "en", "a", "x"), (4, " \n\t ", "de", "a", "x"),
            (5, prose(5, 80), "en", "a", "x"), (5, prose(5, 80), "en", "a", "x"), (5, "other text", "en", "c", "x"),
            (None, prose(7, 60), "fr", "c", "x"), (8, prose(8, 40_000), "en", "b", "x"), (9, "é" * 50, "fr", None, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def docs_of(spark, texts, first=1):
    return spark.createDataFrame([(at, text, "en", "a", "x") for at, text in enumerate(texts, first)], SCHEMA)


def test_blocks_cover_every_byte_once():
    column = pa.array([None, "", "a bc", "d", " e "])
    blocks = list(text_blocks(column, 3))
    assert sum(len(block) for block in blocks) == 5
    found = [bytes(block.data[a:b]).decode() for block in blocks for a, b in zip(*units(block), strict=True)]
    assert found == ["a", "bc", "d", "e"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_counts_equal_whole_encodings(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter = TokenCounter(path)
    texts = [prose(1, 500), "a" * 3000, " " * 900, "x <|endoftext|>" * 90, "\n \n  foo" * 200, "é'ré 12 don't\t \t" * 90, ""]
    whole = counter.encoded_lengths(texts)
    assert counter.count(texts, 1 << 16, 512) == whole
    assert counter.count(texts, 300, 20) == whole
    rows = count_tokens(odd, path).collect()
    assert len(rows) == odd.count()
    assert {row.n_tokens for row in rows if row.doc_id in (2, 3)} == {0}


def test_license_phrases_and_notices(spark, odd):
    texts = ["So CC-BY it is.\nAll rights reserved", "Released under the MIT License.", "general public", "the license of general public libraries"]
    rows = {row.doc_id: row for row in scan_licenses(docs_of(spark, texts)).collect()}
    assert (rows[1].n_words, rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (8, 2, 1, 5, "cc-by,reserved")
    assert (rows[2].labels, rows[2].base_labels, rows[2].score) == ("mit", "", 1.0)
    assert (rows[3].labels, rows[4].labels) == ("", "")
    assert scan_licenses(odd).count() == odd.count()


def test_license_notices_are_found_across_line_breaks(spark):
    notices = {label: notice for label, notice in TEMPLATES if len(notice) > 100}
    texts = [prose(1, 40) + "\n" + textwrap.fill(notice, 72, initial_indent=" * ", subsequent_indent=" * ") + "\n" + prose(2, 40) for notice in notices.values()]
    scattered = "\n".join(f"{word} {prose(at, 9)}" for at, word in enumerate(notices["mit"].split()))
    rows = {row.doc_id: (row.labels, row.score) for row in scan_licenses(docs_of(spark, [*texts, scattered]), phrases={"all rights reserved": "reserved"}).collect()}
    assert rows == {at: (label, 1.0) for at, label in enumerate(notices, 1)} | {len(texts) + 1: ("", 0.0)}


def test_toxicity_finds_planted_words(spark, odd):
    texts = [prose(at, 60) + (" you idiot, stupid scum" if at % 3 == 0 else "") for at in range(400)]
    docs = docs_of(spark, texts, 0)
    labels = spark.createDataFrame([(at, int(at % 3 == 0)) for at in range(400)], "doc_id long, toxic int")
    held = [row for row in score_toxicity(docs, labels).collect() if row.held_out]
    assert sum(row.predicted == (row.doc_id % 3 == 0) for row in held) >= 0.95 * len(held)
    assert {row.score for row in score_toxicity(odd, labels.limit(0)).collect()} == {0.0}


def test_line_dedup_keeps_the_first_copy(spark, odd):
    shared = prose(99, 80)
    texts = [prose(1, 40) + " end. " + shared + " " + prose(2, 40), prose(3, 40) + " end. " + shared + " " + prose(4, 40), prose(5, 90)]
    rows = {row.doc_id: row for row in delete_repeated_runs(docs_of(spark, texts)).collect()}
    assert rows[1].text == texts[0] and rows[3].text == texts[2]
    assert rows[2].deleted_bytes >= 0.9 * len(shared)
    assert rows[2].text.startswith(prose(3, 40)) and rows[2].text.endswith(prose(4, 40)[-100:])
    cleaned = delete_repeated_runs(odd)
    assert cleaned.columns == [*odd.columns, "deleted_bytes"]
    assert Counter(row.doc_id for row in cleaned.collect()) == Counter(row.doc_id for row in odd.collect())
    assert {row.text for row in cleaned.where("doc_id = 5").collect()} == {prose(5, 80), "other text"}


def test_line_dedup_deletes_the_last_lines_of_a_copy(spark):
    words = prose(98, 42).replace(".", "").split()
    lines, at = [], 0
    for length in (15, 12, 10, 5):
        lines.append(" ".join(words[at : at + length]))
        at += length
    shared = "\n".join(lines)
    texts = [shared, shared, f"{prose(1, 40)}\n{shared}\n{prose(2, 40)}", f"{lines[3]}\n{prose(3, 40)}"]
    rows = {row.doc_id: row.text for row in delete_repeated_runs(docs_of(spark, texts)).collect()}
    assert rows == {1: shared, 2: "", 3: f"{prose(1, 40)}\n{prose(2, 40)}", 4: texts[3]}


def later_copies_deleted(texts: list[list[str]], min_words: int) -> list[str]:
    """Every line that lies in a run of at least ``min_words`` words found at an earlier place is deleted; all runs are compared."""
    seen, kept = set(), []
    for lines in texts:
        deleted = set()
        for first in range(len(lines)):
            for stop in range(first + 1, len(lines) + 1):
                run = tuple(lines[first:stop])
                if sum(len(line.split()) for line in run) >= min_words:
                    if run in seen:
                        deleted.update(range(first, stop))
                    seen.add(run)
        kept.append("".join(line + "\n" for at, line in enumerate(lines) if at not in deleted))
    return kept


@pytest.mark.parametrize("min_words", [1, 4, 15])
def test_line_dedup_equals_a_comparison_of_all_runs(spark, min_words):
    draw = random.Random(min_words)
    lines = [prose(at, words).replace(".", "") for at, words in enumerate((1, 2, 3, 5, 8, 13, 21))]
    texts = [draw.choices(lines, k=draw.randint(0, 9)) for _ in range(60)]
    docs = docs_of(spark, ["".join(line + "\n" for line in text) for text in texts]).repartition(5)
    rows = {row.doc_id: row.text for row in delete_repeated_runs(docs, min_words=min_words).collect()}
    assert [rows[at] for at in range(1, 61)] == later_copies_deleted(texts, min_words)


def test_shared_grams_are_counted_alike_in_pieces(monkeypatch):
    passages = [prose(1, 40), prose(2, 20) + "-" * 300 + prose(3, 20), prose(4, 30)]
    texts = [prose(5, 50) + passages[1] + "-" * 2000, "-" * 5000, passages[0][3:] + passages[2].replace("ka", "k", 2), ""]
    index = decontamination.Passages.index(passages, 0.05)
    block = next(text_blocks(pa.array(texts)))
    whole = [column.tolist() for column in index.search(block)]
    monkeypatch.setattr(decontamination, "MATCHES_AT_ONCE", 1000)
    assert [column.tolist() for column in index.search(block)] == whole
    assert list(zip(*whole[:2], strict=True)) == [(0, 1), (2, 0), (2, 2)]


def test_passages_are_found_with_few_edits(spark, odd):
    passage = prose(50, 30)
    edited = passage[:40] + passage[41:90] + "zz" + passage[90:]
    texts = [prose(1, 50) + passage + prose(2, 9), edited.upper(), prose(3, 200), passage[: len(passage) // 2]]
    items = spark.createDataFrame([(7, passage), (8, None), (9, "tiny")], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.edits for row in find_passages(docs_of(spark, texts), items).collect()}
    assert found == {(1, 7): 0, (2, 7): 3}
    assert find_passages(odd, items.limit(0)).count() == 0


def test_mixing_model_beats_uniform_and_base_is_exact(spark, odd):
    rows = score_texts(docs_of(spark, [prose(at, 120) for at in range(80)])).collect()
    held = [row for row in rows if row.held_out]
    assert held and all(0 < row.bits_per_byte < 4 for row in held)
    assert all(row.n_tokens == 121 for row in rows)
    assert score_texts(odd).count() == odd.count()


def test_mixing_model_counts_the_texts_that_set_its_weights(spark):
    """All training texts lie in fold 1 here, and the held-out text repeats one of them."""
    training = [at for at in range(900) if crc32(str(at).encode()) % 10 == 1]
    held = next(at for at in range(900) if crc32(str(at).encode()) % 10 == 0)
    texts = [(at, prose(at, 120)) for at in training] + [(held, prose(training[0], 120))]
    rows = {row.doc_id: row for row in score_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows[held].held_out and rows[held].bits_per_byte < 3


def test_mixer_weights_suit_all_unseen_texts():
    """Every block adds to the weights, which then cost fewer bits than the first ones."""
    def block(first: int, last: int):
        return next(text_blocks(pa.array([prose(at, 200) for at in range(first, last)])))

    counts, raw = np.zeros(TABLE_ENDS[-1], np.float32), np.zeros(256)
    for table, cells in zip(np.split(counts, TABLE_ENDS[:-1]), symbol_cells(read_stream(block(0, 60))), strict=True):
        np.add.at(table, cells, 1)
    model = MixingModel.build(counts, raw)
    unseen = [block(60, 80), block(80, 100)]
    fitted = replace(model, weights=model.weighted(sum(map(model.evidence, unseen))))
    assert not np.allclose(fitted.weights, model.weighted(model.evidence(unseen[0])))
    assert all(fitted.read(one).sum() < model.read(one).sum() for one in unseen)


def test_building_a_model_takes_little_more_memory_than_it_holds():
    counts = np.random.default_rng(1).poisson(0.5, TABLE_ENDS[-1]).astype(np.float32)
    tracemalloc.start()
    try:
        model = MixingModel.build(counts, np.ones(256))
        assert tracemalloc.get_traced_memory()[1] < 1.2 * counts.nbytes
        tracemalloc.reset_peak()
        held = tracemalloc.get_traced_memory()[0]
        last = MixingModel.build(counts, np.ones(256), in_place=True)
        assert tracemalloc.get_traced_memory()[1] < held + 0.2 * counts.nbytes
    finally:
        tracemalloc.stop()
    assert all(map(np.array_equal, model.logits, last.logits)) and all(map(np.array_equal, model.known, last.known))


def test_components_of_chains_and_stars(spark):
    chain = [(at, at + 1) for at in range(10, 60)]
    star = [(100, at) for at in range(101, 140)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {at: 10 for at in range(10, 61)} | {at: 100 for at in range(100, 140)}


def test_near_duplicates_equal_all_pairs(spark, odd):
    draw, texts = random.Random(4), []
    for family in range(12):
        words = prose(family, draw.choice((8, 30, 150))).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [{tuple(text.split()[at : at + 3]) for at in range(len(text.split()) - 2)} for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if one == high else one for one in group]
    found = {row.doc_id: row.component_id for row in near_duplicates(docs_of(spark, texts, 0), width=3, similarity=0.85).collect()}
    smallest = {one: min(at for at, other in enumerate(group) if other == one) for one in group}
    assert found == {at: smallest[one] for at, one in enumerate(group)}
    assert near_duplicates(odd).count() == odd.count()
    assert (run_length(0.85), run_length(0.8)) == (4, 3)


def test_mix_meets_targets_and_limits(spark, odd):
    rows = spark.createDataFrame([(at, prose(at, 50 + at % 90), "en", "abc"[min(at % 9, 2)], "x") for at in range(900)], SCHEMA)
    mixed = mix_sources(rows).collect()
    for size in {row.source_size for row in mixed}:
        own = [row for row in mixed if row.source_size == size]
        assert sum(row.taken for row in own) == pytest.approx(own[0].target, rel=0.03)
    assert all(row.taken <= 3 * row.size for row in mixed)
    assert sorted(mixed) == sorted(mix_sources(rows).collect())
    assert mix_sources(odd).count() == odd.count()
    assert mix_sources(odd.limit(0)).count() == 0


def test_mix_holds_the_text_of_every_drawn_block(spark, odd):
    texts = {at: f" \n{prose(at, 50 + at % 90)}\n\t" for at in range(300)} | {300: prose(300, 3000)}
    rows = spark.createDataFrame([(at, text, "en", "abc"[min(at % 9, 2)], "x") for at, text in texts.items()], SCHEMA)
    parts = mix_blocks(rows).collect()
    taken, slots = Counter(), {}
    for row in parts:
        assert row.text.split() == texts[row.doc_id].split()[row.first_word : row.first_word + row.n_words]
        assert row.text in texts[row.doc_id]
        taken[row.doc_id] += row.n_words
        slots.setdefault((row.shard, row.slot), []).append((row.offset, row.n_words, row.source))
    assert taken == Counter({row.doc_id: row.taken for row in mix_sources(rows).collect()})
    for block in slots.values():
        block.sort()
        assert [offset for offset, _, _ in block] == [sum(words for _, words, _ in block[:at]) for at in range(len(block))]
        assert len({source for _, _, source in block}) == 1 and sum(words for _, words, _ in block) <= 64
    shards = Counter(shard for shard, _ in slots)
    assert set(slots) == {(shard, slot) for shard, count in shards.items() for slot in range(count)}
    assert sorted(parts) == sorted(mix_blocks(rows.repartition(7)).collect())
    assert sum(row.n_words for row in mix_blocks(odd).collect()) == sum(row.taken for row in mix_sources(odd).collect())


def test_index_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    frame = spark.range(999_983).select(permuted(F.col("id"), F.lit(999_983).cast("long"), F.lit(3)).alias("to"))
    assert tuple(frame.agg(F.countDistinct("to"), F.min("to"), F.max("to")).first()) == (999_983, 0, 999_982)


def test_line_field_marginals_equal_enumeration():
    scores, links = np.array([0.3, -1.2, 0.8]), np.array([[0.5, -0.4], [0.1, 0.9]])
    weight = {}
    for states in np.ndindex(2, 2, 2):
        weight[states] = np.exp(sum(s * x for s, x in zip(states, scores, strict=True)) + links[states[0], states[1]] + links[states[1], states[2]])
    total = sum(weight.values())
    good, _ = forward_backward(scores, np.zeros(3, int), links)
    assert good == pytest.approx([sum(w for s, w in weight.items() if s[at]) / total for at in range(3)], abs=1e-6)


def test_line_quality_separates_marked_up_junk(spark, odd):
    texts = [prose(at, 60) if at % 4 else re.sub(" ", "### ", prose(at, 60)) for at in range(300)]
    labels = spark.createDataFrame([(at, int(at % 4 > 0)) for at in range(300)], "doc_id long, quality int")
    held = [row for row in score_quality(docs_of(spark, texts, 0), labels).collect() if row.held_out]
    assert all(row.predicted == (row.doc_id % 4 > 0) for row in held)
    assert score_quality(odd, labels).count() == odd.count()


def test_notice_words_scattered_over_a_long_line_are_no_notice(spark):
    scattered = " ".join(f"{word} {prose(at, 60)}" for at, word in enumerate("Released under the MIT License".split()))
    inside = f"{prose(1, 200)} Released under the MIT License. {prose(2, 200)}"
    rows = {row.doc_id: (row.labels, row.score) for row in scan_licenses(docs_of(spark, [scattered, inside])).collect()}
    assert rows == {1: ("", 0.0), 2: ("mit", 1.0)}


def test_word_base_equals_a_plain_count(spark):
    texts = [prose(at, 30 + at % 7) + (" Zz" if at % 5 == 0 else "") for at in range(60)]
    rows = {row.doc_id: row for row in score_texts(docs_of(spark, texts)).collect()}
    tokens = {at: [*text.lower().split(), None] for at, text in enumerate(texts, 1)}
    counts = Counter(token for at in tokens if not rows[at].held_out for token in tokens[at])
    total = sum(counts.values())
    assert any(row.held_out for row in rows.values())
    for at, found in tokens.items():
        base = sum(np.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))) for token in found)
        assert rows[at].base_score == pytest.approx(base)
        assert (rows[at].n_tokens, rows[at].n_known, rows[at].train_tokens) == (len(found), sum(counts[token] > 0 for token in found), total)


def test_empty_tables_and_empty_training_texts(spark, odd):
    assert score_texts(odd.limit(0)).count() == 0
    empty = docs_of(spark, [""] * 40, 0)
    labels = spark.createDataFrame([(at, at % 2) for at in range(40)], "doc_id long, quality int")
    assert {row.score for row in score_quality(empty, labels).collect()} == {0.0}


def test_line_dedup_replaces_a_column_of_its_own_name(spark):
    docs = docs_of(spark, [prose(1, 90), prose(1, 90)]).withColumnRenamed("word", "deleted_bytes")
    rows = {row.doc_id: row for row in delete_repeated_runs(docs).collect()}
    assert rows[1].deleted_bytes == 0 and rows[2].deleted_bytes > 0
