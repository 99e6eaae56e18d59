"""Spelling variants: words one letter apart, each led to the most frequent form near it.

Near words are found by asymmetric chunks. Of two words, the shorter one
contributes its two halves, which are disjoint: one inserted, deleted or
replaced letter damages at most one half, so the other stands whole in the
longer word. That word contributes its positional grams of a half's length,
each with the start it has in the shorter word. An edit moves what follows it
by the difference in length, which is at most one, so only grams within that
shift can be a whole half, and only those are made.

Common beginnings and endings would still bring thousands of words together.
Therefore the damaged rest is halved once more by the same rule, and the join
key holds the whole half and the whole quarter. Words that share a key differ
in one quarter only; their edit distance is then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.storage import checkpointed

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE = 2

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of letters in every whole text, one row for each occurrence: ``id_col``, ``word``.

    Only A-Z are lower-cased. Null and empty texts have no words; a null id is
    kept and repeated rows repeat their words. Other columns are ignored.
    """
    runs = docs.select(docs[id_col].alias("id"), F.explode(F.split(docs[text_col], f"[^{LETTERS}]+")).alias("run")).where("run <> ''")
    # lower() would also fold accented capitals, but it is fast and right where a run is all ASCII.
    plain = F.octet_length("run") == F.char_length("run")
    return runs.select(F.col("id").alias(id_col), F.when(plain, F.lower("run")).otherwise(F.translate("run", UPPER, UPPER.lower())).alias("word"))


def _without_quarters(shorter_length: Column) -> Column:
    """Keys of ``word`` as partner of a word of ``shorter_length`` letters: what stays whole if the edit lies in each quarter.

    The quarters are those of the shorter word. The word itself may be one
    letter longer, which lengthens the damaged quarter and moves the later ones.
    """
    half = F.floor(shorter_length / 2).cast("int")
    bounds = [F.lit(0), F.floor(half / 2).cast("int"), half, (half + F.floor((shorter_length - half) / 2)).cast("int"), shorter_length]
    word, extra = F.col("word"), F.char_length("word") - shorter_length

    def whole(quarter: int) -> Column:
        before = F.substring(word, F.lit(1), bounds[quarter])
        after = F.substring(word, bounds[quarter + 1] + extra + 1, shorter_length)
        return F.xxhash64(shorter_length, F.lit(quarter), before, after)

    return F.array(*[whole(quarter) for quarter in range(4)])


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of distinct words one edit apart, each once: ``a``, ``n_a``, ``b``, ``n_b`` (``b`` is longer, or later in order).

    ``words`` holds distinct words of at least four letters with their counts ``n``.
    """
    length = F.char_length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(_without_quarters(length)).alias("key"))
    equal = words.select("word", "n", F.explode(_without_quarters(length)).alias("key"))
    longer = words.select("word", "n", F.explode(_without_quarters(length - 1)).alias("key"))
    grams = equal.unionByName(longer).select(F.col("word").alias("b"), F.col("n").alias("n_b"), "key")
    ordered = (F.char_length("b") > F.char_length("a")) | (F.col("b") > F.col("a"))
    verified = F.levenshtein("a", "b", 1) == 1
    return chunks.join(grams, "key").where(ordered & verified).select("a", "n_a", "b", "n_b").distinct()


def follow_forms(words: DataFrame) -> DataFrame:
    """Add ``root``: from each ``word`` along ``form`` to the last one.

    Each pass doubles the distance covered. A form is always more frequent
    than its word, so there are no circles.
    """
    steps = checkpointed(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(occurrences: DataFrame, word_col: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, dominance: float = DOMINANCE) -> DataFrame:
    """Group spelling variants among the words that occur at least ``min_count`` times.

    Returns one row for each distinct word of at least ``min_length`` (four or
    more) letters: ``word``, ``form`` (the most frequent near word, the first
    in code-point order on ties, if it is at least ``dominance`` times as
    frequent; else null), ``root`` (from the word along the forms to the last
    one), ``n``, ``n_near`` (number of near words) and ``form_n`` (the form's
    ``n``, or null). Null words are ignored; no rows give an empty result.
    """
    if min_length < 4 or dominance <= 1:
        raise ValueError("min_length must be at least 4 and dominance above 1")
    word = occurrences[word_col]
    counted = occurrences.where(F.char_length(word) >= min_length).groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))
    words = checkpointed(counted.where(F.col("n") >= min_count))
    pairs = near_pairs(words)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))).alias("side"))
    best = both.select("side.*").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    dominant = -F.col("best.rank") >= dominance * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word",
        F.when(dominant, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, -F.col("best.rank")).alias("form_n"),
    )
    return follow_forms(checkpointed(formed)).select("word", "form", "root", "n", "n_near", "form_n")
