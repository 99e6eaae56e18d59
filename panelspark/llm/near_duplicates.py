"""Near-duplicate documents by bottom-k sketches, confirmed by exact Jaccard similarity.

A document is the set of its word shingles, each hashed once. The smallest
``SKETCH`` hashes are its sketch. Of two similar sets, most of the smallest
hashes of the union belong to both, so both sketches hold a run of consecutive
common values. Inverted lists of such runs bring candidates together: single
values would do too, but a passage that stands in many documents would then join
all of them. Documents that share lists, directly or through others, form a
family. Within a family the sketches estimate each similarity, and pairs that may
reach the threshold are confirmed on the full sets.

Equal sets are one class from the start, so exact copies cost nothing. Pairs are
never emitted: a task returns only as many links as connect its documents.
Families above ``TILE`` classes are split into tiles of two blocks each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.components import connected_components
from panelspark.llm.storage import checkpointed
from panelspark.llm.textblocks import FOLD_TABLE, TextBlock, hash_units, mix, text_blocks, units, windows

SKETCH = 48
MISS_RATE = 1e-5
TILE = 1024
SMALL_SET = 9


def run_length(similarity: float, sketch: int = SKETCH, miss_rate: float = MISS_RATE) -> int:
    """The longest run that two sketches of this similarity share but for ``miss_rate`` of all cases (at most 4)."""
    for length in (4, 3, 2):
        state = np.zeros(length)
        state[0] = 1.0
        for _ in range(sketch):
            state = np.concatenate(([state.sum() * (1 - similarity)], state[:-1] * similarity))
        if state.sum() <= miss_rate:
            return length
    return 1


def shingle_sets(block: TextBlock, width: int) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its runs of ``width`` words, A-Z read as a-z; a shorter text is one run."""
    starts, ends = units(block)
    rows = block.row_of(starts)
    hashes = hash_units(block.data, starts, ends, FOLD_TABLE)
    shingles, first = windows(hashes, rows, width)
    owners = rows[first]
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    shingles, owners = shingles[new], owners[new]
    cuts = np.searchsorted(owners, np.arange(len(block) + 1))
    words = np.searchsorted(rows, np.arange(len(block) + 1))
    sets = []
    for row in range(len(block)):
        if words[row] < words[row + 1] < words[row] + width:
            short = np.uint64(words[row + 1] - words[row])
            for value in hashes[words[row] : words[row + 1]]:
                short = mix(np.array([short]))[0] ^ value
            sets.append(mix(np.array([short])))
        else:
            sets.append(shingles[cuts[row] : cuts[row + 1]])
    return sets


def _runs(values: np.ndarray, length: int) -> np.ndarray:
    same_row = np.zeros(len(values), np.int64)
    return windows(values, same_row, min(length, len(values)))[0]


def list_keys(shingles: np.ndarray, length: int) -> np.ndarray:
    """The inverted lists that a set enters. Small sets also enter those of pairs, as one change splits their runs."""
    if not len(shingles):
        return np.empty(0, np.int64)
    keys = _runs(shingles[:SKETCH], length)
    if len(shingles) <= SMALL_SET:
        keys = np.concatenate((keys, _runs(shingles, 2)))
    return keys.view(np.int64)


def _profiles(docs: DataFrame, width: int, length: int) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets = shingle_sets(block, width)
                names = [int(mix(np.array([np.bitwise_xor.reduce(mix(values)) + np.uint64(len(values))]))[0].astype(np.int64)) if len(values) else None for values in sets]
                part = batch.slice(block.rows.start, len(block))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("row_key"), pa.array(names, pa.int64()), pa.array([len(values) for values in sets], pa.int64()), pa.array([list_keys(values, length) for values in sets], pa.list_(pa.int64()))],
                    names=["id", "row_key", "class", "n_shingles", "keys"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(profile, f"id {kind}, row_key long, class long, n_shingles long, keys array<long>")


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
    shared = np.bincount(place, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    keep = shared[place]
    owner, place = owner[keep], column[place[keep]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 2048):
        part = slice(*np.searchsorted(place, (low, low + 2048)))
        table = np.zeros((len(sets), 2048), np.float32)
        table[owner[part], place[part] - low] = 1
        out += table @ table.T
    return out


def confirmed_links(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all sets whose Jaccard similarity reaches the threshold, at most one fewer than sets."""
    sizes = np.array([len(one) for one in sets], np.float64)
    kept = np.arange(len(sets))
    if len(sets) > 16:
        # The sketches' overlap estimates a similarity within a few hundredths; six deviations lose none.
        sketches = [one[:SKETCH] for one in sets]
        least = np.minimum(sizes[:, None], SKETCH)
        overlap = _common(sketches)
        estimate = overlap / (np.maximum(least, least.T) * 2 - overlap)
        hopeful = estimate >= similarity - 6 * np.sqrt(similarity * (1 - similarity) / SKETCH) - 0.1
        np.fill_diagonal(hopeful, False)
        kept = np.flatnonzero(hopeful.any(axis=1))
    if len(kept) < 2:
        return []
    common = _common([sets[one] for one in kept])
    union = sizes[kept][:, None] + sizes[kept] - common
    linked = common * 100.0 >= np.round(similarity * 100, 6) * union
    links, open_rows = [], np.ones(len(kept), bool)
    for root in range(len(kept)):
        if not open_rows[root]:
            continue
        open_rows[root] = False
        front = [root]
        while front:
            row = front.pop()
            found = np.flatnonzero(linked[row] & open_rows)
            open_rows[found] = False
            links += [(int(kept[row]), int(kept[other])) for other in found]
            front += found.tolist()
    return links


def _confirm(members: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links between classes, from ``class``, ``text``, ``family``, ``tile``."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                part = batch.slice(block.rows.start, len(block))
                packed = pa.array([values.tobytes() for values in shingle_sets(block, width)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("class"), part.column("family"), part.column("size"), packed], names=["class", "family", "size", "shingles"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, family in group.drop_duplicates(["family", "class"]).groupby("family"):
            names = family["class"].to_numpy()
            sets = [np.frombuffer(value, np.uint64) for value in family["shingles"]]
            found += [(names[a], names[b]) for a, b in confirmed_links(sets, similarity)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    sets = members.select("class", "family", "size", "text").mapInArrow(shingle, "class long, family long, size long, shingles binary")
    blocks = F.ceil(F.col("size") / TILE)
    own = F.pmod(F.xxhash64("class"), blocks)
    tiles = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    # Small families share groups of about TILE classes; a large one has a group for each pair of its blocks.
    tiles = tiles.select(
        "class", "family", "shingles",
        F.when(blocks > 1, F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other"))).otherwise(F.pmod(F.xxhash64("family"), F.lit(1 << 10))).alias("tile"),
    )
    return tiles.groupBy("tile").applyInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Group rows whose texts share enough word shingles, directly or through others.

    Returns per input row ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id of its group) and ``kept`` (it has that id). Two texts are linked
    if their sets' Jaccard similarity is at least ``similarity``. Texts without
    words, null included, are linked with nothing and kept. Repeated rows share
    a group and its verdict. A null id counts only if the whole group has none.
    Other columns are ignored.
    """
    length = run_length(similarity)
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[id_col], docs[text_col]).alias("row_key"), docs[text_col].alias("text"))
    profiles = checkpointed(_profiles(rows, width, length))
    classes = profiles.where("class is not null").groupBy("class").agg(F.min("row_key").alias("row_key"), F.first("keys").alias("keys"))
    lists = classes.select("class", F.explode("keys").alias("key"))
    hubs = lists.groupBy("key").agg(F.min("class").alias("hub"), F.max("class").alias("last")).where("hub <> last")
    near = lists.join(hubs, "key").select(F.col("class").alias("a"), F.col("hub").alias("b"))
    families = connected_components(near)
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    chosen = classes.select("class", F.col("row_key").alias("chosen_key"))
    members = families.join(sizes, "component").join(chosen, F.col("node") == F.col("class")).select("class", F.col("component").alias("family"), "size", "chosen_key")
    texts = rows.join(members, F.col("row_key") == F.col("chosen_key"))
    groups = connected_components(_confirm(texts, width, similarity))
    labelled = profiles.drop("keys", "row_key").join(groups, F.col("class") == F.col("node"), "left").withColumn("group", F.coalesce("component", "class"))
    smallest = labelled.where("group is not null").groupBy(F.col("group").alias("of_group")).agg(F.min("id").alias("smallest"))
    found = labelled.join(smallest, F.col("group") == F.col("of_group"), "left").withColumn("component_id", F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("smallest")))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, similarity=0.85)
