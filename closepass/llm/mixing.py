"""Mix the documents of several sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and this stream is cut into blocks of equal
word counts. A schedule of slots says which source gives the next block: slot ``k`` is the ``k``-th point of
a golden-ratio sequence in [0, 1), and the source whose stretch of the cumulative weights holds the point gets the
slot. Such points fill every stretch evenly at every length of the schedule, so any part of the mix has the
target proportions. A source that must give more than it has starts again at its first block.

Everything is built-in DataFrame work. A source that holds a large part of all rows is no hot group: its documents
and slots are numbered in many small groups, whose totals give each group its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closepass.llm.common import WORD, stage

#: 2**31 divided by the golden ratio, to the nearest odd number: multiples modulo 2**31 are the points.
GOLDEN_STEP, POINTS = 1_327_217_885, 2**31


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words that the mix takes from each source, from one row (source, source_size) per source.

    Sources in code-point order, null last, get ``weights`` in turn and share the sum of all sizes by them. No target
    exceeds ``max_repeats`` times the source's size; what is cut off goes to the others by weight, until none is above.
    The common level ``sum left / weights left`` over sources in the order of their limits is highest where the
    last limit that binds has been passed, which gives the result in one pass over the sources.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(everything) - 1) % len(weights) + 1)
    limit = F.col("source_size") * float(max_repeats)
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sizes.withColumn("weight", turn.cast("double")).withColumn("_level", level)
            .withColumn("target", F.least(limit, F.max("_level").over(whole) * F.col("weight")))
            .select("source", "source_size", "weight", "target"))


def running_start(df: DataFrame, part: str, order: list, amount: Column, start: str) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over the rows of the same source before this one.

    Rows are in the order of ``part``, then of ``order``. Only the totals of the parts meet per source.
    """
    earlier = Window.partitionBy("source").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    inner = Window.partitionBy("source", part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = (df.groupBy("source", part).agg(F.sum(amount).alias("_part"))
              .select(F.col("source").alias("_source"), F.col(part).alias("_in"),
                      F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_before")))
    return (df.withColumn("_upto", F.sum(amount).over(inner))
            .join(totals, F.col("source").eqNullSafe(F.col("_source")) & (F.col(part) == F.col("_in")))
            .withColumn(start, F.col("_before") + F.col("_upto") - amount)
            .drop("_source", "_in", "_before", "_upto"))


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The schedule: one row (slot, source, pass, block, words) per block that the mix takes, in slot order.

    ``targets`` has one row per source. A source needs a known number of slots; should the sequence give it
    fewer, the rest come last, and slots beyond the number are left out, so each source meets its target.
    """
    spark = targets.sparkSession
    blocks, taken = F.ceil(F.col("source_size") / block_words), F.floor(F.col("target") + 1e-6)
    rest = taken % F.col("source_size")
    needs = (targets.where("source_size > 0")
             .withColumn("blocks", blocks).withColumn("words", taken)
             .withColumn("slots", F.floor(taken / F.col("source_size")) * blocks + F.ceil(rest / block_words))
             .where("slots > 0"))
    whole, upto = Window.partitionBy(F.lit(0)), Window.orderBy(F.col("source").asc_nulls_last())
    needs = stage(needs.withColumn("all_slots", F.sum("slots").over(whole))
                  .withColumn("high", F.floor(F.sum("slots").over(upto) / F.col("all_slots") * POINTS))
                  .withColumn("low", F.coalesce(F.lag("high").over(upto), F.lit(0))), "mix-needs")
    total, sources = needs.agg(F.coalesce(F.max("all_slots"), F.lit(0)), F.count(F.lit(1))).first()
    # A cell is a short stretch of [0, 1): points meet the few sources that reach into their cell.
    cell = POINTS // (1 << max(10, int(sources).bit_length()))
    points = (spark.range(total).withColumnRenamed("id", "slot")
              .withColumn("point", F.col("slot") % POINTS * GOLDEN_STEP % POINTS)
              .withColumn("cell", F.floor(F.col("point") / cell)))
    stretches = needs.where("high > low").select("source", "low", "high", F.explode(
        F.sequence(F.floor(F.col("low") / cell), F.floor((F.col("high") - 1) / cell))).alias("cell"))
    given = (points.join(stretches, "cell").where("point >= low AND point < high")
             .select("slot", "source", F.floor(F.col("slot") / 8192).alias("part")))
    given = stage(running_start(given, "part", ["slot"], F.lit(1), "rank").select("slot", "source", "rank"), "mix-slots")
    counts = given.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("_given"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    missing = (needs.join(counts, same, "left").withColumn("_given", F.coalesce("_given", F.lit(0)))
               .where("_given < slots")
               .select("source", F.explode(F.sequence("_given", F.col("slots") - 1)).alias("rank"))
               .select((F.col("rank") + total).alias("slot"), "source", "rank"))
    needs = needs.withColumnRenamed("source", "_source")
    start = F.col("pass") * F.col("source_size") + F.col("block") * block_words
    return (given.unionByName(missing).join(needs, same).where("rank < slots")
            .withColumn("pass", F.floor(F.col("rank") / F.col("blocks"))).withColumn("block", F.col("rank") % F.col("blocks"))
            .withColumn("words", F.least(F.lit(block_words), F.col("words") - start))
            .select("slot", "source", "pass", "block", "words"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                block_words: int = 1024) -> DataFrame:
    """Which words of which document the mix takes at each slot.

    ``docs`` has doc_id, text and source; other columns are ignored. Returns one row per slot and document in it:
    row_key (tells rows apart, also repeated ones), content_key (hash of id and text), doc_id, source, size, source_size, target, slot,
    pass (0 for the first time through the source), first_word (in the document, from 0) and words. A
    document of which nothing is taken has one row with null slot and 0 words. Null or empty texts
    have size 0; a null source is a source of its own. An empty table gives no rows. Reruns give the same rows.
    """
    placed = (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                          F.xxhash64("doc_id", "text").alias("content_key"))
              .withColumn("part", F.pmod("content_key", F.lit(4096))))
    placed = stage(placed, "mix-sizes")
    targets = stage(source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats),
                    "mix-targets")
    slots = slot_schedule(targets, block_words)
    order = ["content_key", "doc_id", "size"]
    number = F.row_number().over(Window.partitionBy("source", "part").orderBy(*order))
    placed = running_start(placed.withColumn("number", number), "part", ["number"], F.col("size"), "start")
    last = F.floor((F.col("start") + F.greatest(F.col("size"), F.lit(1)) - 1) / block_words)
    pieces = (placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)))
              .withColumn("from", F.greatest("start", F.col("block") * block_words))
              .withColumn("to", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)))
    slots = slots.select("slot", "pass", F.col("source").alias("_source"), F.col("block").alias("_block"),
                         F.col("words").alias("_words"))
    totals = targets.select(F.col("source").alias("_of"), "source_size", "target")
    words = F.greatest(F.lit(0), F.least("to", F.col("block") * block_words + F.coalesce("_words", F.lit(0))) - F.col("from"))
    return (pieces.join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
            .join(totals, F.col("source").eqNullSafe(F.col("_of")))
            .select(F.struct("part", "number", "source").alias("row_key"), "content_key", "doc_id", "source", "size", "source_size",
                    "target", "slot", "pass", (F.col("from") - F.col("start")).alias("first_word"),
                    words.cast("long").alias("words")))


def mixed_amounts(mix: DataFrame) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and taken, the words that the mix takes of it."""
    return (mix.groupBy("row_key", "doc_id", "source", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken")).drop("row_key"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: one row for each time that a document is taken.

    Where a source's share ends inside a document, it is taken whole or not at all, whichever is nearer the share. Of repeated rows,
    each is taken as often as the one taken most.
    """
    amounts = (mix_sources(docs, weights, max_repeats).groupBy("row_key", "content_key", "doc_id", "size").agg(F.sum("words").alias("taken"))
               .groupBy("content_key", F.col("doc_id").alias("_id"), "size").agg(F.max("taken").alias("taken")).where("taken > 0"))
    same = (F.xxhash64("doc_id", "text") == F.col("content_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    times = F.floor(F.col("taken") / F.col("size") + 0.5)
    amounts = amounts.select("content_key", "_id", times.alias("_times")).where("_times > 0")
    return (docs.join(amounts, same).withColumn("_pass", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*docs.columns))
