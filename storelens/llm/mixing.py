"""Mixing the sources of a corpus to target weights, with Spark's functions only.

The words of each source are laid end to end and packed into blocks of fixed
length. A source's target gives it a number of slots in the mix. How many of them each
output shard gets is a multinomial draw whose counts add up to exactly the target. A
shard takes its count of slots from where the shard before it stopped. Slots are
mapped to blocks through a pseudorandom permutation of the source's block numbers, a
new one for each pass over the source, and joined with the blocks by number. Within a
pass no block comes twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.tables import corpus_table, once_each, stored

SPACES = r"\x20\x09-\x0D"
BLOCK_WORDS = 1024
SLOTS_PER_SHARD = 4096
# Documents are laid out in lanes, so that no task sorts a whole source.
LANES = 4096
# Slots that one task makes.
RUN = 1 << 14
ROUNDS = 32
SEED = 20


def words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(f"[^{SPACES}]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Each source's target number of words.

    `sizes` holds `source` and `source_size`. Sources in code point order, null
    last, take the weights in turn and share `share` times all words. No target
    exceeds `most` times its source's size; what is cut off is shared among the
    others by weight until none is above. With sources ordered by how soon they
    reach their limit, the final level is that of the first one that doesn't.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(order)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (number - 1) % len(weights) + 1)
    numbered = sizes.select("source", "source_size", number.alias("number"), weight.alias("weight"))
    limit = F.col("source_size") * F.lit(float(most))
    soonest = Window.orderBy(limit / F.col("weight"), "number")
    whole = Window.partitionBy()
    level = (
        F.sum("source_size").over(whole) * F.lit(float(share))
        - F.coalesce(F.sum(limit).over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = numbered.withColumn("level", level).withColumn("limit", limit)
    free = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(limit / F.col("weight"), "number", "level"))
    return levels.withColumn("final", F.min(free).over(whole)["level"]).select(
        "source",
        "source_size",
        "number",
        F.least("limit", F.coalesce(F.col("final") * F.col("weight"), "limit")).alias("target"),
    )


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 to size - 1, evaluated at `index`.

    Every round pairs the numbers that add up to a random constant and swaps each
    pair or leaves it, by a hash that both members share.
    """

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, turn), size) - at, size)
        return F.when(F.xxhash64(seed, turn, F.greatest(at, partner)) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def _passes(targets: DataFrame, block_words: int) -> DataFrame:
    """Every pass over a source with its `budget` of words and number of `slots`, and the mix's number of `shards`.

    A source is passed over as often as its target holds it; the last pass stops at the
    word that meets the target.
    """
    left = F.floor("target") - F.col("pass") * F.col("source_size")
    all_slots = F.ceil(F.sum("target").over(Window.partitionBy()) / block_words)
    return (
        targets.filter(F.col("source_size") > 0)
        .withColumn("shards", F.ceil(all_slots / SLOTS_PER_SHARD))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.floor(F.col("target") / F.col("source_size")).cast("int"))))
        .withColumn("budget", F.least(left, "source_size"))
        .filter(F.col("budget") > 0)
        .withColumn("slots", F.ceil(F.col("budget") / block_words))
    )


def draw_counts(passes: DataFrame, seed: int = SEED) -> DataFrame:
    """How many slots of each pass every shard gets, one independent draw a slot: `shard`, `number`, `pass`, `count`."""
    runs = passes.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / RUN))))
    tasks = (runs.count() or 1) + 1
    draw = F.explode(F.sequence(F.col("run") * RUN, F.least((F.col("run") + 1) * RUN, "slots") - 1))
    drawn = runs.repartition(tasks, "number", "pass", "run").select("number", "pass", "shards", draw.alias("draw"))
    shard = F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "number", "pass", "draw"), "shards")
    return drawn.groupBy("number", "pass", shard.alias("shard")).agg(F.count(F.lit(1)).alias("count"))


def mix_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """All slots of the mix: `shard`, source `number`, `pass`, `block` and the `taken_words` of it."""
    passes = stored(_passes(targets, block_words), "mix-passes")
    counts = stored(draw_counts(passes, seed), "mix-counts")
    before = Window.partitionBy("number", "pass").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    shares = counts.withColumn("end", F.sum("count").over(before)).join(passes, ["number", "pass"])
    tasks = (passes.agg(F.sum("slots")).first()[0] or 0) // RUN + 1
    slot = F.explode(F.sequence(F.col("end") - F.col("count"), F.col("end") - 1))
    slots = shares.repartition(tasks, "shard", "number", "pass").withColumn("slot", slot)
    full = F.floor(F.col("source_size") / block_words)
    key = F.xxhash64(F.lit(seed), "number", "pass")
    return slots.select(
        "shard",
        "number",
        "pass",
        # The source's last block is shorter and keeps its place at the end of the pass.
        F.when(F.col("slot") < full, permuted(F.col("slot"), full, key)).otherwise(F.col("slot")).alias("block"),
        F.least(F.lit(block_words), F.col("budget") - F.col("slot") * block_words).alias("taken_words"),
    )


def pack_blocks(sizes: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The pieces of documents in each source's blocks.

    `sizes` holds `row`, `doc_id`, `number` and `size`. Returns `row`, `number`,
    `block`, `from_word` and `piece` (where the piece starts in its document, and
    its length), and `skip` (where it starts in the block).
    """
    laned = sizes.filter(F.col("size") > 0).withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(LANES)))
    before = Window.partitionBy("number").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        laned.groupBy("number", "lane")
        .agg(F.sum("size").alias("words"))
        .select("number", "lane", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("number", "lane").orderBy("doc_id", "size", "row")
    start = F.col("offset") + F.col("through") - F.col("size")
    pieces = (
        laned.withColumn("through", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(offsets, ["number", "lane"])
        .withColumn("start", start)
        .withColumn("end", start + F.col("size"))
        .withColumn(
            "block",
            F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))),
        )
    )
    first = F.greatest("start", F.col("block") * block_words)
    return pieces.select(
        "row",
        "number",
        "block",
        (first - F.col("start")).alias("from_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - first).alias("piece"),
        (first - F.col("block") * block_words).alias("skip"),
    )


def mix_pieces(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """The measured documents and the pieces of them that the mix takes.

    Reads `doc_id`, `source` and `text`. The first table holds one row per input
    row: `row` (a number unique in this run), `doc_id`, `source`, `number`, `size`,
    `source_size` and `target`. The second holds `row`, `pass`, `shard`, `from_word`
    and `taken` for every piece. Null texts have no words and are never taken; a
    null source is a source of its own.
    """
    measured = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_a"), words(F.col("text")).alias("size")
        ),
        "mix-sizes",
    )
    totals = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, share, most), "mix-targets")
    wanted = targets.withColumnRenamed("source", "_source")
    placed = measured.join(wanted, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    taken = F.least("piece", F.col("taken_words") - F.col("skip"))
    pieces = (
        pack_blocks(placed, block_words)
        # The slots grow with the corpus, though they are made from a few rows.
        .join(mix_slots(targets, block_words).hint("merge"), ["number", "block"])
        .withColumn("taken", taken)
        .filter(F.col("taken") > 0)
        .select("row", "pass", "shard", "from_word", "taken")
    )
    return placed, pieces


def mixed_words(docs: DataFrame, **settings) -> DataFrame:
    """How many words of every document the mix takes.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` and `shards`, the output
    shards that its words go to, one row per input row. See `mix_pieces` for what it
    reads and how it treats missing values.
    """
    placed, pieces = mix_pieces(docs, **settings)
    taken = pieces.groupBy("row").agg(F.sum("taken").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards"))
    return placed.join(taken, "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("shards", F.array().cast("array<long>")).alias("shards"),
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: a row for each document, pass and output shard that the mix takes words for.

    Keeps all columns of `docs` and adds `shard`. A document taken whole keeps its text;
    of others the row holds the taken words with the white space before them. Equal rows
    of `docs` are taken each by itself.
    """
    columns = docs.columns
    placed, pieces = mix_pieces(docs, **settings)
    ranges = F.array_sort(F.collect_list(F.struct("from_word", "taken")))
    named = placed.select("row", F.col("doc_id").alias("_doc_id"), F.col("text_a").alias("_text_a"), F.col("size").alias("_size"))
    passes = (
        pieces.groupBy("row", "pass", "shard")
        .agg(ranges.alias("_ranges"), F.sum("taken").alias("_taken"))
        .join(named, "row")
        .withColumnRenamed("shard", "_shard")
        .drop("row", "pass")
    )
    # All rows of the mix meet one of the equal rows that they come from.
    repeated = placed.filter(F.col("size") > 0).groupBy(F.col("doc_id").alias("_id"), F.col("text_a").alias("_hash")).count()
    repeated = stored(repeated.filter("count > 1").select("_id", "_hash"), "repeated-rows")
    texts = once_each(docs.withColumns({"_id": F.col("doc_id"), "_hash": F.xxhash64("text")}), repeated, ["_id", "_hash"])
    spaced = F.regexp_extract_all("text", F.lit(f"[{SPACES}]*[^{SPACES}]+"), F.lit(0))
    part = F.array_join(
        F.flatten(F.transform("_ranges", lambda x: F.slice("_words", x["from_word"] + 1, x["taken"]))), ""
    )
    whole = F.col("_taken") == F.col("_size")
    return (
        texts.join(passes, F.col("_id").eqNullSafe(F.col("_doc_id")) & (F.col("_hash") == F.col("_text_a")))
        .withColumn("_words", F.when(~whole, spaced))
        .withColumn("text", F.when(whole, F.col("text")).otherwise(part))
        .select(*(name for name in columns if name != "shard"), F.col("_shard").alias("shard"))
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all documents takes from each, at weights 3, 1, 2 and 150% of the corpus."""
    return mixed_words(corpus_table(spark, folder, "documents"))
