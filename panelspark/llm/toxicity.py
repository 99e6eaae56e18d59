"""Toxicity scores from gradient-boosted trees over dense text features, calibrated by isotonic regression.

Features are rates over a whole text: words of a stated lexicon, words that begin
with a stem learned from labels, stated words in disguised spelling, abusive words near a
second-person pronoun, capitals, exclamation marks and other punctuation. Three
disjoint parts of a bounded labelled sample serve to learn the lexicon, to fit
the trees and to calibrate them, so no step is judged on what it was fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.labelled import fold_of, labelled_sample
from panelspark.llm.storage import checkpointed
from panelspark.llm.textblocks import FOLD_TABLE, TextBlock, byte_table, contained, hash_units, text_blocks, units, word_hashes

MAX_LABELLED = 20_000
MAX_STEMS = 500
STEM_BYTES = 7
NEAR_WORDS = 6
TREES = 20

# Common insults in the languages of the corpus.
LEXICON = """
    idiot idiots idiotic moron morons moronic stupid dumb dumbass loser losers scum trash garbage worthless pathetic
    disgusting clown fool foolish imbecile jerk creep freak pig filth filthy ugly liar coward bastard bitch asshole
    crap damn shit fuck fucking hate kill vermin parasite retard
    dummkopf trottel arschloch blöd dumm abschaum versager
    connard imbécile crétin salaud ordure merde nul
    idiota estúpido estúpida imbécil basura mierda cabrón asqueroso
""".split()

# Second-person pronouns of the same languages.
PRONOUNS = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes vosotros".split()

WORD_BREAKS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum() and chr(b) not in "@$*"))

# Characters that stand in for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
PLAIN_TABLE = FOLD_TABLE.copy()
for _mark, _letter in DISGUISES.items():
    PLAIN_TABLE[ord(_mark)] = ord(_letter)

CAPITALS = byte_table(bytes(range(ord("A"), ord("Z") + 1)))
EXCLAMATIONS = byte_table(b"!?")
PUNCTUATION = byte_table(bytes(b for b in range(33, 127) if not chr(b).isalnum()))
FEATURES = ("stated", "learned", "hits", "disguised", "near_you", "starred", "capitals", "exclamations", "punctuation", "length")


def dense_features(block: TextBlock, stated: np.ndarray, learned: np.ndarray, pronouns: np.ndarray) -> np.ndarray:
    """The features of each row, in the order of FEATURES; an empty text has zeros."""
    size = len(block)
    starts, ends = units(block, WORD_BREAKS)
    rows = block.row_of(starts)
    hashes = hash_units(block.data, starts, ends, FOLD_TABLE)
    stems = hash_units(block.data, starts, np.minimum(ends, starts + STEM_BYTES), FOLD_TABLE)
    listed, found = contained(hashes, stated), contained(stems, learned)
    plain = hash_units(block.data, starts, ends, PLAIN_TABLE)
    disguised = (plain != hashes) & contained(plain, stated)
    abusive = listed | found | disguised
    you = np.flatnonzero(contained(hashes, pronouns))
    hits = np.flatnonzero(abusive)
    near = np.zeros(len(hits), bool)
    if len(you):
        after = np.searchsorted(you, hits)
        for side in (np.minimum(after, len(you) - 1), np.maximum(after - 1, 0)):
            near |= (np.abs(you[side] - hits) <= NEAR_WORDS) & (rows[you[side]] == rows[hits])
    stars = np.concatenate(([0], np.cumsum(block.data == ord("*"))))
    starred = (stars[ends] > stars[starts]) & (stars[ends] - stars[starts] < ends - starts)

    def count(which: np.ndarray) -> np.ndarray:
        return np.bincount(rows[which], minlength=size)

    words = np.maximum(np.bincount(rows, minlength=size), 1)
    length = np.maximum(np.diff(block.offsets), 1)
    columns = [
        100 * count(listed) / words,
        100 * count(found) / words,
        np.log1p(count(abusive)),
        100 * count(disguised) / words,
        100 * count(hits[near]) / words,
        100 * count(starred) / words,
        block.sums(CAPITALS[block.data]) / length,
        block.sums(EXCLAMATIONS[block.data]) / length,
        block.sums(PUNCTUATION[block.data]) / length,
        np.log1p(np.bincount(rows, minlength=size)),
    ]
    return np.stack(columns, axis=1)


def with_features(texts: DataFrame, learned_stems: list[bytes]) -> DataFrame:
    """Replace ``text`` by ``features`` (array of double); all other columns stay."""
    stated, learned, pronouns = word_hashes(LEXICON), word_hashes(learned_stems), word_hashes(PRONOUNS)
    kept = [name for name in texts.columns if name != "text"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                values = dense_features(block, stated, learned, pronouns)
                part = batch.slice(block.rows.start, len(block))
                bounds = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), lists], names=[*kept, "features"])

    fields = ", ".join(f"`{name}` {texts.schema[name].dataType.simpleString()}" for name in kept)
    return texts.mapInArrow(compute, f"{fields}, features array<double>")


def learn_stems(sample: DataFrame, limit: int = MAX_STEMS) -> list[bytes]:
    """First bytes of words that at least 2% of toxic texts hold, and six times as many of them as of others."""
    totals = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1.0, 0), totals.get(0.0, 0)
    words = F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    stems = F.array_distinct(F.transform(words, lambda word: F.substring(F.encode(word, "UTF-8"), 1, STEM_BYTES)))
    counts = sample.select("label", F.explode(stems).alias("stem")).groupBy("stem").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    common = (F.length("stem") > 2) & (F.col("toxic") >= max(3, 0.02 * toxic)) & (F.col("toxic") * (clean + 1) >= 6 * (F.col("clean") + 1) * (toxic + 1))
    return [bytes(row.stem) for row in counts.where(common).orderBy(F.desc("toxic"), "stem").limit(limit).collect()]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = MAX_LABELLED,
    seed: int = 7,
) -> DataFrame:
    """Fit on labelled documents and score every row's whole text.

    Returns per input row ``id_col``, ``held_out`` (fold 0 of five, never
    learned from), ``score`` from 0 to 1 and ``predicted`` (score >= 0.5). At
    most ``max_labelled`` labelled rows are learned from. Null texts count as
    empty and get the score of their features like any other. If the labelled
    rows do not hold both classes, all scores are 0. Repeated rows and null ids
    are kept; other columns are ignored.
    """
    part = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(3))
    sample = checkpointed(labelled_sample(docs, labels, label_col, max_labelled, id_col, text_col).withColumn("part", part))
    learned = learn_stems(sample.where("part = 0"))
    featured = checkpointed(with_features(sample.where("part > 0"), learned).withColumn("vector", array_to_vector("features")).coalesce(4))
    classes = {(row.part, row.label) for row in featured.select("part", "label").distinct().collect()}
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    scored = with_features(texts, learned)
    if len(classes) < 4:
        result = scored.withColumn("score", F.lit(0.0))
    else:
        trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=TREES, maxDepth=3, stepSize=0.3, minInstancesPerNode=10, seed=seed).fit(featured.where("part = 1"))
        raw = _tree_scores(trees, featured.where("part = 2"))
        steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(raw)
        calibrated = steps.transform(_tree_scores(trees, scored.withColumn("vector", array_to_vector("features"))))
        # The step function ties many texts; a thousandth of the trees' own score keeps their order.
        result = calibrated.withColumn("score", F.col("calibrated") * 0.999 + F.col("raw") * 0.001)
    return result.select(
        F.col("id").alias(id_col),
        (fold_of(F.col("id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _tree_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the documents table, learned from ``labels.toxic``."""
    return score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
