"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Several tables each hash a vector by a few random projections, cut into cells of fixed width. A query visits its own bucket
and those next to it, in the order in which they are likely to hold neighbours: a cell whose border is close to the
query's projection comes first. What the tables find is merged and ranked by exact inner products. An added coordinate makes
all indexed vectors equally long, so that the largest inner product is the least distance. Equal vectors are hashed
and compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closepass.llm.common import stage, whole_groups

ROWS = "part long, bucket long, query boolean, rep long, vector array<double>"


def cells(vectors: np.ndarray, table: int, projections: int, width: float) -> np.ndarray:
    """Projections of ``vectors`` in table ``table``, in units of the cells' width: the whole part is the cell.

    ``width`` is a number of typical projections, which for unit vectors shrink with the root of their dimensions.
    """
    rng = np.random.default_rng([table, vectors.shape[1]])
    directions = rng.normal(size=(vectors.shape[1], projections))
    return (vectors @ (directions / np.linalg.norm(directions, axis=0))) * (np.sqrt(vectors.shape[1] - 1) / width) + rng.random(projections)


def bucket_ids(cell: np.ndarray, dimensions: int) -> np.ndarray:
    """One number per row of cells; vectors of different length never share one."""
    out = np.full(cell.shape[:-1], dimensions, np.int64)
    for i in range(cell.shape[-1]):
        out = out * 4096 + cell[..., i] + 2048 if i < 4 else (out * 1_000_003) ^ cell[..., i]
    return out


def visits(place: np.ndarray, probes: int) -> np.ndarray:
    """Cells that queries at ``place`` visit, likeliest first: (query, probe, projection).

    The squared distances to the borders that a step crosses, added up, order the steps.
    """
    steps = np.array(list(product((0, -1, 1), repeat=place.shape[1])))
    cell = np.floor(place)
    past = place - cell
    cost = (steps == -1) @ (past ** 2).T + (steps == 1) @ ((1 - past) ** 2).T
    order = np.argsort(cost.T, axis=1, kind="stable")[:, :probes]
    return (cell[:, None, :] + steps[order]).astype(np.int64)


def hashed(vectors: DataFrame, longest: float, tables: int, projections: int, width: float, probes: int) -> DataFrame:
    """Rows (part, bucket, query, rep, vector) of every table: where vectors lie, and where queries look."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["vector"]).to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                own = batch.take(pa.array(at))
                found = own["vector"].flatten().to_numpy().reshape(len(at), size)
                norm, query = np.linalg.norm(found, axis=1), own["query"].to_numpy(zero_copy_only=False)
                scale = np.where(query, norm, longest)
                rest = np.where(query, 0, np.sqrt(np.maximum(0, 1 - (norm / scale) ** 2)))
                level = np.column_stack([found / scale[:, None], rest])
                for table in range(tables):
                    place = cells(level, table, projections, width)
                    for rows, buckets in ((np.flatnonzero(~query), np.floor(place[~query])[:, None].astype(np.int64)),
                                          (np.flatnonzero(query), visits(place[query], probes))):
                        take = pa.array(np.repeat(rows, buckets.shape[1]))
                        ids = bucket_ids(buckets, size).ravel()
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(ids), table)), pa.array(ids), own["query"].take(take), own["rep"].take(take),
                             own["vector"].take(take)], ["part", "bucket", "query", "rep", "vector"])

    return vectors.select("query", "rep", "vector").mapInArrow(run, ROWS)


def nearest_in_buckets(rows: DataFrame, k: int, limit: int) -> DataFrame:
    """The ``k`` best (query, candidate, score) of each query in each bucket; large buckets are met in tiles."""
    sizes = (rows.groupBy("part", "bucket").agg(F.count_if("query").alias("_q"), F.count_if(~F.col("query")).alias("_v"))
             .where("_q > 0 AND _v > 0")
             .select("part", "bucket", F.ceil(F.col("_q") / limit).alias("_q"), F.ceil(F.col("_v") / limit).alias("_v")))
    own, others = F.when(F.col("query"), F.col("_q")).otherwise(F.col("_v")), F.when(F.col("query"), F.col("_v")).otherwise(F.col("_q"))
    mine = F.pmod(F.xxhash64("rep"), own)
    tile = F.transform(F.sequence(F.lit(0), others - 1), lambda o: F.when(F.col("query"), mine * others + o).otherwise(o * own + mine))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["part", "bucket", "tile"]):
            query, rep, width = table["query"].to_numpy(), table["rep"].to_numpy(), pc.list_value_length(table["vector"]).to_numpy()
            values = table["vector"].combine_chunks().flatten().to_numpy()
            ends = np.cumsum(width)
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(rep)], strict=True):
                held = values[ends[a] - width[a]:ends[b - 1]].reshape(b - a, -1)
                q, v = np.flatnonzero(query[a:b]), np.flatnonzero(~query[a:b])
                for block in np.array_split(q, len(q) * len(v) // 4_000_000 + 1) if len(v) else ():
                    score = held[block] @ held[v].T
                    best = np.argpartition(-score, k - 1, axis=1)[:, :k] if len(v) > k else np.tile(np.arange(len(v)), (len(block), 1))
                    left, right = np.repeat(block, best.shape[1]), v[best.ravel()]
                    exact = (held[left] * held[right]).sum(axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(rep[a:b][left]), pa.array(rep[a:b][right]), pa.array(exact)],
                                                     ["asked", "found", "score"])

    dealt = rows.join(sizes, ["part", "bucket"]).select("part", "bucket", F.explode(tile).alias("tile"), "query", "rep", "vector")
    return (dealt.repartition("part", "bucket", "tile").sortWithinPartitions("part", "bucket", "tile")
            .mapInArrow(search, "asked long, found long, score double"))


def best(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "found"))
    return pairs.groupBy("asked", "found").agg(F.max("score").alias("score")).withColumn("rank", rank).where(F.col("rank") <= k)


def nearest(embeddings: DataFrame, is_query: Column, k: int = 20, tables: int = 8, projections: int = 4, width: float = 2.0,
            probes: int = 5, limit: int = 8192) -> DataFrame:
    """The ``k`` nearest other rows found for each query: query_id, rank (from 1), vec_id and score, the exact inner product.

    ``embeddings`` has vec_id and embedding; ``is_query`` marks the queries, which are candidates too. Ties go to the smaller
    id. Vectors that are null, zero or hold null or non-finite components take no part, nor do rows without an id; a row given
    twice counts once; only vectors of equal length are compared. A query for which the tables
    find fewer than ``k`` is compared with all rows, in blocks.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = stage(embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("query"))
                 .where(F.col("vec_id").isNotNull() & sound).distinct(), "vectors")
    # Of equal vectors, no answer can name more than the k + 1 smallest ids.
    number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    same = rows.withColumn("_n", number).where(F.col("_n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    same = stage(same.withColumn("rep", F.col("ids")[0]), "distinct-vectors")
    asked = stage(rows.where("query").join(same.select("vector", "rep"), "vector").select("vec_id", "rep"), "queries")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    longest, total = same.agg(F.max(norm), F.count(F.lit(1))).first()
    reps = same.join(asked.select("rep").distinct(), "rep", "left_semi")
    both = same.select("rep", "vector", F.lit(False).alias("query")).union(reps.select("rep", "vector", F.lit(True)))
    found = stage(best(nearest_in_buckets(stage(hashed(both, longest or 1.0, tables, projections, width, probes), "buckets"), k + 1, limit), k + 1), "found")
    few = reps.join(found.where(F.col("rank") == k + 1), F.col("rep") == F.col("asked"), "left_anti")
    blocks = total // limit + 1

    def block(n: Column) -> Column:
        return (F.size("vector") * blocks + n).cast("long")

    whole = (same.select(F.lit(-1).cast("long").alias("part"), block(F.pmod(F.xxhash64("rep"), F.lit(blocks))).alias("bucket"), F.lit(False).alias("query"), "rep", "vector")
             .union(few.select(F.lit(-1), F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), block)), F.lit(True), "rep", "vector")))
    rest = best(nearest_in_buckets(whole, k + 1, limit), k + 1)
    pairs = found.join(few, F.col("asked") == F.col("rep"), "left_anti").unionByName(rest)
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asked.withColumnRenamed("vec_id", "query_id").join(pairs, F.col("rep") == F.col("asked"))
            .select("query_id", "found", "score").join(same.select(F.col("rep").alias("found"), F.explode("ids").alias("vec_id")), "found")
            .where("vec_id <> query_id").withColumn("rank", order).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
