"""Neighbouring rows of an ordered sequence, without one task per sequence.

``lag``/``lead`` over ``Window.partitionBy(group)`` puts a whole group (a whole feed file) in one
task. Here the order key is cut into fixed-width buckets; neighbours are found inside each
(group, bucket) window, and only the few rows near a bucket edge (the first and last ``reach``
rows of each bucket) are looked up in a second, much smaller window over the whole group. A row
whose neighbour lies in another bucket takes it from that edge table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, group: str, order: str, values: list[str], reach: int = 2,
                    bucket_width: int = 4096) -> DataFrame:
    """Add ``prev{k}_{v}`` and ``next{k}_{v}`` for k = 1..reach and each column v in
    ``values`` (the order column may be among them): the value k rows before or after in
    ``order`` within ``group``, or null at the ends of the group."""
    b = F.floor(F.col(order) / F.lit(bucket_width))
    local_w = Window.partitionBy(group, "_bucket").orderBy(order)
    back_w = Window.partitionBy(group, "_bucket").orderBy(F.col(order).desc())
    staged = df.withColumn("_bucket", b) \
        .withColumn("_rn", F.row_number().over(local_w)) \
        .withColumn("_rrn", F.row_number().over(back_w))
    for k in range(1, reach + 1):
        for v in values:
            staged = staged.withColumn(f"_lp{k}_{v}", F.lag(v, k).over(local_w)) \
                           .withColumn(f"_ln{k}_{v}", F.lead(v, k).over(local_w))

    edge = staged.filter((F.col("_rn") <= reach) | (F.col("_rrn") <= reach)) \
        .select(group, order, *[v for v in values if v != order])
    edge_w = Window.partitionBy(group).orderBy(order)
    edge_cols = []
    for k in range(1, reach + 1):
        for v in values:
            edge_cols.append(F.lag(v, k).over(edge_w).alias(f"_ep{k}_{v}"))
            edge_cols.append(F.lead(v, k).over(edge_w).alias(f"_en{k}_{v}"))
    edge_n = edge.select(F.col(group).alias("_eg"), F.col(order).alias("_eo"), *edge_cols)

    joined = staged.join(edge_n, (staged[group] == edge_n["_eg"]) & (staged[order] == edge_n["_eo"]),
                         "left")
    out = joined
    for k in range(1, reach + 1):
        for v in values:
            out = out.withColumn(f"prev{k}_{v}", F.when(F.col("_rn") > k, F.col(f"_lp{k}_{v}"))
                                 .otherwise(F.col(f"_ep{k}_{v}")))
            out = out.withColumn(f"next{k}_{v}", F.when(F.col("_rrn") > k, F.col(f"_ln{k}_{v}"))
                                 .otherwise(F.col(f"_en{k}_{v}")))
    drop = ["_bucket", "_rn", "_rrn", "_eg", "_eo"]
    for k in range(1, reach + 1):
        for v in values:
            drop += [f"_lp{k}_{v}", f"_ln{k}_{v}", f"_ep{k}_{v}", f"_en{k}_{v}"]
    return out.drop(*drop)
