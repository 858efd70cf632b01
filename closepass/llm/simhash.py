"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint keeps, for each of 64 bits, the majority among the hashes of a text's word shingles; texts that share most
shingles differ in few bits. Fingerprints are compared within groups that agree on two of ``distance + 2`` stretches
of bits, which every pair within the distance does for some two. Within a group, each fingerprint's distances to
reference fingerprints are taken once. By the triangle inequality, a pair whose distances to any reference differ by
more than the allowed distance can't be close, so most pairs are discarded by their largest coordinate difference
and only the rest are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closepass.llm.common import stage, tiles, whole_groups
from closepass.llm.components import connected_components

#: Reference fingerprints: halves of the bits in ever finer stripes, which lie 32 bits from each other, and zero.
PIVOTS = np.array([sum(1 << i for i in range(64) if i >> k & 1) for k in range(6)] + [0], np.uint64)


def simhash(text: bytes | None, words: int = 4, seed: int = 42) -> int:
    """Fingerprint of a UTF-8 text: A-Z lower-cased, shingles of ``words`` words joined by a space.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined, lengths = b" ".join(tokens), np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:max(1, len(tokens) - words + 1)], ends[min(words, len(tokens)) - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 14):
        pieces = zip(starts[at:at + (1 << 14)].tolist(), ends[at:at + (1 << 14)].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], seed) for a, b in pieces], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """One row (doc_id, content, bits) per document: its id, a hash of its text, and the fingerprint as a signed long."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((simhash(x.as_py(), words) for x in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["content"], pa.array(bits.view(np.int64))], ["doc_id", "content", "bits"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("content"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(of, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, content long, bits long")


def close_links(bits: np.ndarray, starts: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``distance`` in the same group, directly or by others of the group.

    ``starts``: where each group of ``bits`` begins. Gives at most one link per fingerprint.
    """
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(bits))))
    table = np.bitwise_count(bits[None, :] ^ PIVOTS[:, None]).astype(np.int8)
    order = np.lexsort((table[0], group))
    bits, group, table = bits[order], group[order], table[:, order]
    root, left, step = np.arange(len(bits)), np.arange(len(bits)), 0
    while len(left):
        step += 1
        left = left[left + step < len(bits)]
        # In the order of the first distance, a row that is too far from the one `step` on is too far from all beyond.
        left = left[(group[left] == group[left + step]) & (table[0][left + step] - table[0][left] <= distance)]
        pairs = left
        for distances in table[1:]:
            pairs = pairs[np.abs(distances[pairs + step] - distances[pairs]) <= distance]
        pairs = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + step]) <= distance]
        pairs = pairs[root[pairs] != root[pairs + step]]
        for i in pairs.tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while len(pairs) and (root[root] != root).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(len(bits)))
    return bits[linked], bits[root[linked]]


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, group_limit: int = 4096) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id, and component and content.

    Documents are linked if their fingerprints differ in at most ``distance`` bits; component_id is the smallest doc_id
    reachable by links, the document's own included. Rows with a null id take part and get the smallest other id, or
    null if there is none; component tells all groups apart, and content is a hash of the text. Null and empty texts have fingerprint 0 and are linked like any other. Repeated
    rows stay; other columns are ignored; an empty table gives no rows.
    """
    marked = stage(fingerprints(docs, words), "fingerprints")
    distinct = stage(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    edges = np.linspace(0, 64, distance + 3).round().astype(int).tolist()
    stretch = [F.shiftrightunsigned("bits", a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    keys = [F.lit(n) + 1024 * (F.shiftleft(stretch[i], 24) + stretch[j])
            for n, (i, j) in enumerate(combinations(range(len(stretch)), 2))]
    keyed = tiles(distinct.select("bits", F.explode(F.array(*keys)).alias("key")), ["key"], F.xxhash64("bits"), group_limit)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["key", "tile"]):
            a, b = close_links(table["bits"].to_numpy().view(np.uint64), starts, distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    found = (keyed.select("key", "tile", "bits").repartition("key", "tile").sortWithinPartitions("key", "tile")
             .mapInArrow(links, "a long, b long"))
    linked = distinct.join(connected_components(found).withColumnRenamed("node", "bits"), "bits", "left")
    linked = linked.withColumn("component", F.coalesce("component", "bits"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = linked.join(smallest, "component").select("bits", "component", "component_id")
    return (marked.join(classes, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "component", "content"))


def keep_one(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the one with the smallest id stays.

    A row without an id stays only if none of its group has one. Of repeated rows one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content")).alias("first")
    kept = (near_duplicates(docs, words, distance).groupBy("component").agg(first)
            .select(F.col("first.doc_id").alias("_id"), F.col("first.content").alias("_content")))
    marked = docs.withColumn("_text", F.xxhash64("text"))
    return (marked.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_content")), "left_semi")
            .dropDuplicates(["doc_id", "_text"]).drop("_text"))
