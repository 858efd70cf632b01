"""Global dense rank without funnelling all rows through one task.

``dense_rank()`` over a window with no partition moves every row to a single task. Here the
distinct values are cut into value ranges at approximate quantiles, each range is ranked on its
own task, and each range's offset (the number of distinct values in the ranges before it) is
added. The offsets table has one row per range, so it is broadcast with a known size bound. The
result equals ``dense_rank()`` whatever the cut points are; the quantiles only balance the work.

The input is read three times (cut points, ranks, the final join), so it is first checkpointed
to the shared folder: whatever produced it runs once, and a lost executor does not re-run it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closepass.config import shared_dir


def dense_rank_by(df: DataFrame, value: str, out: str, ranges: int | None = None,
                  rel_error: float | None = None) -> DataFrame:
    """Add ``out``: dense rank of ``value`` ascending over all rows (1 for the least, ties share
    a rank, no gaps). Nulls get a null rank. The cuts' error follows the number of ranges, so that they stay distinct."""
    spark = df.sparkSession
    shared_dir(spark)
    df = df.checkpoint()
    n = ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    values = df.select(F.col(value).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    cuts: list[float] = []
    if n > 1:
        probs = [i / n for i in range(1, n)]
        cuts = sorted(set(values.approxQuantile("_v", probs, rel_error or 1 / (4 * n))))
    cut_array = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    bucket = F.size(F.filter(cut_array, lambda c: c <= F.col("_v")))
    bucketed = values.withColumn("_b", bucket)
    local = bucketed.withColumn("_local", F.row_number().over(Window.partitionBy("_b").orderBy("_v")))
    counts = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_b", F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)).alias("_off"))
    ranked = (local.join(F.broadcast(offsets), "_b")
              .select(F.col("_v"), (F.col("_off") + F.col("_local")).cast("int").alias(out)))
    return df.join(ranked, df[value] == ranked["_v"], "left").drop("_v")
