"""Mix sources of documents to target shares by drawing fixed-length blocks of words.

The words of each source, in a pseudorandom but fixed order of its documents,
are packed into blocks of ``block_words``. A source is drawn as many times as
its target asks for; every draw falls into a pseudorandom output shard, so the
counts of the sources in a shard are multinomial given the sources' totals.
The draws of a source run through a pseudorandom permutation of its blocks, again
from the start once all are used, so no block is drawn a second time before
every block was drawn once. Draws and blocks meet in a join on the block's index,
whose result is the mix: the text of every drawn block, by shard and slot.

Word positions come from two levels of running sums, over hash buckets and
within each bucket, so no window holds a whole source. All of it is column
arithmetic on integers, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelspark.llm.storage import checkpointed

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BLOCK_WORDS = 64
MAX_REPEATS = 3
BUCKETS = 4096
SHARD_BLOCKS = 4096
DRAWS_PER_ROW = 1 << 14

# Primes below 2**20: a source's multiplier is the first that does not divide its number of blocks.
MULTIPLIERS = (999_983, 999_979, 999_961, 999_959, 999_953)


def count_words(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    words = F.split(F.coalesce(text, F.lit("")), WHITE_SPACE)
    empty_ends = (F.get(words, F.lit(0)) == "").cast("int") + ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    return (F.size(words) - empty_ends).cast("long")


def split_words(text: Column) -> Column:
    """The words that ``count_words`` counts, each with the white space after it; joined they give the text from its first word on."""
    return F.split(F.regexp_replace(text, f"^{WHITE_SPACE}", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")


def mixing_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, from ``source`` and ``source_size``; adds ``target``.

    Sources in code point order, null last, weigh ``weights``, repeating, and
    share the sum of all sizes by weight. A target stops at ``max_repeats``
    times the source's size, and what is left over is shared anew. Sorted by
    size for weight, the sources that reach their limit come first, so running
    sums give the final share of one unit of weight.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), place)).withColumn("most", F.col("source_size") * float(max_repeats))
    order = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    after = order.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy()
    unit = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    shares = weighed.withColumn("unit", unit).withColumn("free", F.col("unit") * F.col("weight") <= F.col("most"))
    final = F.min(F.when(F.col("free"), F.struct(F.col("most") / F.col("weight"), F.col("unit")))).over(everything)["unit"]
    return shares.select("source", "source_size", F.least("most", final * F.col("weight")).alias("target"))


def permuted(index: Column, count: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0..count-1, for counts below 2**43.

    Multiplying by a prime that does not divide ``count`` permutes the indexes;
    so does changing the low bits of those below the largest power of two by a
    hash of their high bits. Two rounds of both mix well.
    """
    multiplier = F.coalesce(*(F.when(count % prime != 0, F.lit(prime)) for prime in MULTIPLIERS)).cast("long")
    bits = F.greatest(F.length(F.bin(count)) - 1, F.lit(0))
    half = F.floor(bits / 2).cast("int")
    low = F.call_function("shiftleft", F.lit(1).cast("long"), half) - 1
    for turn in range(2):
        index = (index * multiplier + F.pmod(F.xxhash64(seed, F.lit(turn)), count)) % count
        noise = F.xxhash64(F.call_function("shiftright", index, half), seed, F.lit(turn)).bitwiseAND(low)
        index = F.when(index < F.call_function("shiftleft", F.lit(1).cast("long"), bits), index.bitwiseXOR(noise)).otherwise(index)
    return index


def draw_blocks(plan: DataFrame, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """One row a draw: ``source_key``, ``block``, ``shard``, ``slot``; from ``source_key``, ``blocks`` and ``draws`` of each source.

    Slots number the draws of a shard from 0, in a pseudorandom order.
    """
    total = plan.agg(F.sum("draws").alias("all_draws"))
    steps = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("draws") - 1) / DRAWS_PER_ROW)))
    chunks = plan.where("draws > 0").crossJoin(F.broadcast(total)).withColumn("step", steps)
    first = F.col("step") * DRAWS_PER_ROW
    last = F.least(first + DRAWS_PER_ROW, F.col("draws")) - 1
    # A stated number of partitions: the few rows before the explode would otherwise be merged into one task.
    tasks = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draws = chunks.repartition(tasks, "source_key", "step").withColumn("draw", F.explode(F.sequence(first, last)))
    shards = draws.withColumn("shard", F.pmod(F.xxhash64("source_key", "draw"), F.ceil(F.col("all_draws") / shard_blocks)))
    inside = W.partitionBy("shard").orderBy(F.xxhash64("draw", "source_key"), "source_key", "draw")
    return shards.select(
        "source_key",
        permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.col("source_key")).alias("block"),
        "shard",
        (F.row_number().over(inside) - 1).alias("slot"),
    )


def _drawn_pieces(
    docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[float, ...], max_repeats: int, block_words: int, with_text: bool
) -> tuple[DataFrame, DataFrame]:
    """The sources' plan, and every document's part of every block once a draw of that block.

    A part that is never drawn, or a document without words, has one row whose
    ``shard`` is null. ``source_key``, ``bucket`` and ``place`` name the document.
    """
    source_key = F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull())
    read = docs.select(docs[id_col].alias("id"), docs[source_col].cast("string").alias("source"), count_words(docs[text_col]).alias("size"), docs[text_col].alias("text"))
    read = read.withColumn("source_key", source_key).withColumn("turn", F.xxhash64("id", "text")).withColumn("bucket", F.pmod("turn", F.lit(BUCKETS)))
    rows = checkpointed(read.drop("text"))
    buckets = rows.groupBy("source_key", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = W.partitionBy("source_key").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = buckets.withColumn("offset", F.coalesce(F.sum("bucket_size").over(before), F.lit(0))).drop("bucket_size")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = mixing_targets(sizes, weights, max_repeats).withColumn("source_key", source_key)
    blocks = F.ceil(F.col("source_size") / block_words)
    wanted = F.when(F.col("source_size") > 0, F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0).cast("long")
    plan = checkpointed(targets.withColumn("blocks", blocks).withColumn("draws", wanted).drop("source"))

    inside = W.partitionBy("source_key", "bucket").orderBy("turn", "id", "size")
    placed = (
        (read if with_text else rows)
        .join(offsets, ["source_key", "bucket"])
        .withColumn("place", F.row_number().over(inside))
        .withColumn("start", F.col("offset") + F.sum("size").over(inside.rowsBetween(W.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("end", F.col("start") + F.col("size"))
    )
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)
    # Documents without words get negative blocks of their own, so that they do not meet in one task.
    unused = -(F.col("place").cast("long") * BUCKETS + F.col("bucket"))
    touched = F.when(F.col("size") > 0, F.sequence(first, last)).otherwise(F.array(unused))

    def begin(block: Column) -> Column:
        return F.greatest(F.col("start"), block * block_words)

    def length(block: Column) -> Column:
        return F.when(F.col("size") > 0, F.least(F.col("end"), (block + 1) * block_words) - begin(block)).otherwise(0)

    def cut(words: Column) -> Column:
        def part(block: Column) -> Column:
            taken = F.slice(words, (begin(block) - F.col("start") + 1).cast("int"), length(block).cast("int"))
            return F.struct(block.alias("block"), F.array_join(taken, "").alias("text"))

        return F.transform(touched, part)

    kept = ["id", "source", "source_key", "bucket", "place", "size", "start", "end"]
    if with_text:
        # As the element of an array the words are split once a document, not once a block.
        parts = F.get(F.transform(F.array(split_words(F.coalesce("text", F.lit("")))), cut), F.lit(0))
        pieces = placed.select(*kept, F.inline(parts))
    else:
        pieces = placed.select(*kept, F.explode(touched).alias("block"))
    block = F.col("block")
    pieces = pieces.withColumn("first_word", begin(block) - F.col("start")).withColumn("n_words", length(block)).withColumn("offset", begin(block) - block * block_words)
    # Draws come from a few rows, by whose size they would be taken for a small table and sent whole to every task.
    draws = draw_blocks(plan.select("source_key", "blocks", "draws")).hint("merge")
    return plan, pieces.drop("start", "end").join(draws, ["source_key", "block"], "left")


def mix_blocks(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The mix itself: the text of all drawn blocks.

    A block's words may come from several documents; each gives one row:
    ``shard`` and ``slot`` of the draw, ``offset`` (words of the block before
    this row's), ``source_col``, ``id_col``, ``first_word`` (from 0 in the
    document), ``n_words`` and ``text_col``, the words with the white space after
    each. Sorted by shard, slot and offset the rows read as the mix. Documents
    are treated as in ``mix_sources``, which counts these rows' words.
    """
    _, pieces = _drawn_pieces(docs, id_col, text_col, source_col, weights, max_repeats, block_words, with_text=True)
    return pieces.where("shard is not null").select(
        "shard", "slot", "offset", F.col("source").alias(source_col), F.col("id").alias(id_col), "first_word", "n_words", F.col("text").alias(text_col)
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """How many words the mix (see ``mix_blocks``) takes from every row.

    Returns per input row ``id_col``, ``size`` (its words), ``source_size``,
    ``target`` (see ``mixing_targets``) and ``taken``, repeats counted, at most
    ``max_repeats`` times its size. What a source gives differs from its target
    by less than a block or two. A null text has no words, null is a source of
    its own, repeated rows and null ids are rows like others, other columns are
    ignored. An empty table gives an empty result.
    """
    plan, pieces = _drawn_pieces(docs, id_col, text_col, source_col, weights, max_repeats, block_words, with_text=False)
    drawn = F.when(F.col("shard").isNotNull(), F.col("n_words")).otherwise(0)
    taken = pieces.groupBy("source_key", "bucket", "place", "id", "size").agg(F.sum(drawn).alias("taken"))
    return taken.join(plan, "source_key").select(F.col("id").alias(id_col), "size", "source_size", "target", "taken")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each row of the documents table."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
