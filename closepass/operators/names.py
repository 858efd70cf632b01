"""Registry owners of objects that are known only by name.

Names are compared by their distinct pieces of three characters. A pair as alike as asked for must share one of the rarest pieces of each name, so
only those are joined, and only within equal digits: members of a fleet differ by their numbers alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closepass.functions.text import upper_clean

LIKENESS = 0.8


def compared(name: Column) -> Column:
    """Upper case, no white space at the ends, and one space for each run of it."""
    return F.regexp_replace(upper_clean(name), r"(?U)[\s\x{1c}-\x{1f}]+", " ")


def with_pieces(names: DataFrame, column: str) -> DataFrame:
    """Add ``digits`` and ``pieces``. A name of under three characters is one piece, which only an equal name has."""
    text = compared(F.col(column))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("text") - 2))
    return (names.withColumn("text", text).withColumn("digits", F.regexp_replace("text", "[^0-9]", ""))
            .withColumn("pieces", F.array_distinct(F.transform(starts, lambda at: F.substring(F.col("text"), at, F.lit(3))))).drop("text"))


def rarest_pieces(names: DataFrame, column: str, counts: DataFrame, least: float) -> DataFrame:
    """One row per name and piece that a name at least ``least`` alike may share: all but so many of the most frequent ones."""
    ranked = (names.select(column, "digits", "pieces", F.explode("pieces").alias("piece")).join(counts, "piece")
              .groupBy(column, "digits", "pieces").agg(F.array_sort(F.collect_list(F.struct("times", "piece"))).alias("ranked")))
    size = F.size("pieces")
    # A tiny amount keeps rounding from dropping a piece.
    wanted = size - F.ceil(size * F.lit(least) - 1e-9).cast("int") + 1
    return ranked.select(column, "digits", "pieces", F.explode(F.slice("ranked.piece", F.lit(1), wanted)).alias("piece"))


def match_names(names: DataFrame, satcat: DataFrame, least: float = LIKENESS) -> DataFrame:
    """The registry name most like each name (column ``name``), at least ``least``, with the owners listed under it.

    One row per different name: name, registry_name, likeness and owners; without a match null, null and an empty list. Of equally alike
    registry names the first by code point is taken.
    """
    wanted = with_pieces(names.select("name").where("name is not null").distinct(), "name")
    listed = with_pieces(satcat.select("object_name").where("object_name is not null").distinct(), "object_name")
    counts = listed.select(F.explode("pieces").alias("piece")).union(wanted.select(F.explode("pieces"))).groupBy("piece").agg(F.count(F.lit(1)).alias("times"))
    a, b = rarest_pieces(wanted, "name", counts, least), rarest_pieces(listed, "object_name", counts, least).withColumnRenamed("pieces", "others")
    both = F.size(F.array_intersect("pieces", "others"))
    alike = (a.join(b, ["digits", "piece"]).withColumn("likeness", both / (F.size("pieces") + F.size("others") - both)).where(F.col("likeness") >= least)
             .groupBy("name").agg(F.min(F.struct((-F.col("likeness")).alias("unlike"), "object_name")).alias("best"))
             .select("name", F.col("best.object_name").alias("registry_name"), (-F.col("best.unlike")).alias("likeness")))
    owner = upper_clean(F.col("owner"))
    owners = satcat.groupBy(F.col("object_name").alias("registry_name")).agg(F.array_sort(F.collect_set(F.when(owner != "", owner))).alias("owners"))
    return (wanted.select("name").join(alike, "name", "left").join(owners, "registry_name", "left")
            .select("name", "registry_name", "likeness", F.coalesce("owners", F.array().cast("array<string>")).alias("owners")))


def match_quality(matches: DataFrame, events: DataFrame, satcat: DataFrame) -> DataFrame:
    """Precision and recall of the matches on events whose ids are known: one row with precision, recall and the number of (id, name) pairs judged.

    A match is right if the registry lists the object's id under that name; ids that it doesn't list are left out.
    """
    known = events.select("obj1", "obj1_name").union(events.select("obj2", "obj2_name")).toDF("satnum", "name").where("name is not null").distinct()
    listed = satcat.groupBy(F.col("norad_cat_id").alias("satnum")).agg(F.collect_set("object_name").alias("listed"))
    right = F.count_if(F.array_contains("listed", F.col("registry_name")))
    return known.join(listed, "satnum").join(matches, "name").agg(
        F.try_divide(right, F.count("registry_name")).alias("precision"), F.try_divide(right, F.count(F.lit(1))).alias("recall"), F.count(F.lit(1)).alias("pairs"))
