"""Helpers shared by the corpus operators: staged tables and groups of bounded size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closepass.config import fresh_dir, shuffles_freed

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_folders: WeakKeyDictionary = WeakKeyDictionary()


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder below the cluster's shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it, and its shuffle files can go at once.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, purpose)
    with shuffles_freed(spark):
        df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    _folders[out] = path
    return out


def discard(*staged: DataFrame) -> None:
    """Delete the folders of tables that :func:`stage` wrote, once nothing reads them any more."""
    for df in staged:
        path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(df))
        path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``folds``. A null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def tiles(df: DataFrame, keys: list[str], order: Column, limit: int, both: bool = True) -> DataFrame:
    """Split groups of more than ``limit`` rows so that no task ever needs a whole large group.

    Each group is dealt into chunks of about ``limit`` rows by the hash ``order``. With ``both``, a row
    is copied to every tile (its chunk, any chunk), so each pair of rows of a group meets in at least
    one tile of at most about ``2 * limit`` rows. Without it, a row stays in its own chunk, and ``chunks`` tells
    how many there are. Adds ``tile`` and ``chunks``; groups within the limit have the one tile 0.
    """
    large = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > limit)
             .select(*keys, F.ceil(F.col("_rows") / limit).cast("int").alias("_chunks")))
    out = (df.join(large, keys, "left")
           .withColumn("chunks", F.coalesce("_chunks", F.lit(1)))
           .withColumn("_own", F.pmod(order, F.col("chunks")).cast("int")).drop("_chunks"))
    if not both:
        return out.withColumnRenamed("_own", "tile")
    pair = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                       lambda other: F.least("_own", other) * F.col("chunks") + F.greatest("_own", other))
    return out.withColumn("tile", F.explode(pair)).drop("_own")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted record batches so that no group of equal ``keys`` is cut between two tables.

    Yields each table with the positions at which its groups start.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        starts = group_starts(table, keys)
        if len(starts) > 1:
            last = int(starts[-1])
            yield table.slice(0, last), starts[:-1]
            held = table.slice(last).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, group_starts(table, keys)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions where the value of any of the integer columns ``keys`` differs from the row before."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def by_size(values: list, limit: int, size=len) -> Iterator[list[int]]:
    """Positions of ``values`` in blocks of similar size, each of at most ``limit`` in all or one value."""
    order = sorted(range(len(values)), key=lambda i: size(values[i]))
    block: list[int] = []
    total = 0
    for i in order:
        n = size(values[i])
        if block and total + n > limit:
            yield block
            block, total = [], 0
        block.append(i)
        total += n
    if block:
        yield block


def joined_sha256(rows: DataFrame, key: str, order: list[str], value: str, between: str, name: str) -> DataFrame:
    """SHA-256 of each key's values, joined in order: one row per key with its lowercase hex digest as ``name``.

    Values stream through the hash one by one, so a key with very many of them takes time but no memory. A null value is empty.
    """
    kind, mark = rows.schema[key].dataType.simpleString(), between.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = digest = column = None
        for batch in batches:
            done, column = [], batch.schema.field(0).type
            for found, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                if digest is None or found != held:
                    done.append((held, digest))
                    held, digest = found, hashlib.sha256(text)
                else:
                    digest.update(mark)
                    digest.update(text)
            yield result(column, done)
        if digest is not None:
            yield result(column, [(held, digest)])

    def result(column: pa.DataType, done: list) -> pa.RecordBatch:
        done = [(found, digest.hexdigest()) for found, digest in done if digest is not None]
        return pa.RecordBatch.from_arrays([pa.array([found for found, _ in done], column), pa.array([text for _, text in done], pa.string())], [key, name])

    return (rows.select(key, F.coalesce(F.col(value).cast("binary"), F.lit(b"")).alias("_value"), *order).repartition(key).sortWithinPartitions(key, *order)
            .select(key, "_value").mapInArrow(run, f"{key} {kind}, {name} string"))
