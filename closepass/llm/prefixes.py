"""The tree of common beginnings of conversations, with what a cache of shared prefixes would save at each node.

Conversations become sequences of turn digests, equal ones are counted, and the rest is sorted, so that those with a common beginning are
neighbours. Each range of sorted sequences grows its own forest: the edges between neighbours, as long as their common beginning, join
components in descending depth, and every join makes a branching node. Nodes that reach over the border of a range also hold the
neighbouring range's nearest sequence. They are contracted to their figures and added up over all ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closepass.llm.common import joined_sha256, stage, whole_groups

#: Different sequences that one task sorts into a forest, about.
RANGE = 50_000
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NUMBERS = ["conv_id", "depth", "parent_conv_id", *FIGURES]
NODES = pa.schema([(name, pa.int64()) for name in NUMBERS] + [(name, pa.string()) for name in ("id", "parent_id")]
                  + [(name, pa.bool_()) for name in ("ends", "crossing")])
NODES_SQL = ", ".join(f"{name} long" for name in NUMBERS) + ", id string, parent_id string, ends boolean, crossing boolean"


@dataclass
class Component:
    """Neighbouring sequences, with the figures of the node that they share at ``depth``.

    Every node is counted in the range where its first sequence lies. ``after`` tells that it began in an earlier range, ``before`` that it goes
    on in a later one.
    """

    digests: list[str]
    sizes: list[int]
    depth: int
    conv_id: int | None
    n_convs: int
    after: bool
    before: bool
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    inner: bool = False
    ends: bool = False
    waiting: list[dict] = field(default_factory=list)

    def rise(self, depth: int, out: list[dict]) -> None:
        """Finish the nodes below ``depth``; the last one waits there for its parent."""
        while self.depth > depth:
            node = self.finish(out)
            self.depth -= 1
            self.n_children, self.inner, self.ends, self.waiting = int(self.begins), True, False, [node] if node else []

    @property
    def begins(self) -> bool:
        return self.n_convs > 0 and not self.after

    def finish(self, out: list[dict]) -> dict | None:
        """Complete the figures of the top node, and give its children their parent."""
        size = self.sizes[self.depth - 1] if self.depth else 0
        self.saved += (self.n_convs - self.begins) * size
        self.n_leaves += self.begins and not self.inner
        side = -1 if self.after else int(self.before)
        for child in self.waiting:
            child["parent"] = side, self.depth
            child["parent_conv_id"] = self.conv_id
            out.append(child)
        if not self.n_convs:
            return None
        return {"conv_id": self.conv_id, "depth": self.depth, "n_convs": self.n_convs, "n_children": self.n_children,
                "n_leaves": self.n_leaves, "saved_tokens": self.saved, "side": side, "digests": self.digests if self.ends else None}

    def absorb(self, other: Component) -> None:
        """Join a component whose node is the same."""
        self.conv_id = min((c for c in (self.conv_id, other.conv_id) if c is not None), default=None)
        for name in ("n_convs", "n_children", "n_leaves", "saved", "waiting"):
            setattr(self, name, getattr(self, name) + getattr(other, name))
        for name in ("after", "before", "inner", "ends"):
            setattr(self, name, getattr(self, name) or getattr(other, name))


def forest(sequences: list[Component]) -> list[dict]:
    """All nodes of some sorted, different sequences, joined by union-find in descending depth of their common beginnings."""
    def common(one: list[str], two: list[str]) -> int:
        return next((i for i, (a, b) in enumerate(zip(one, two)) if a != b), min(len(one), len(two)))

    edges = [(common(one.digests, two.digests), i) for i, (one, two) in enumerate(zip(sequences, sequences[1:]))]
    parent, out = list(range(len(sequences))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for depth, i in sorted(edges, key=lambda edge: (-edge[0], edge[1])):
        one, two = root(i), root(i + 1)
        for side in (one, two):
            sequences[side].rise(depth, out)
        sequences[one].absorb(sequences[two])
        parent[two] = one
    whole = sequences[root(0)]
    whole.rise(0, out)
    top = whole.finish(out)
    return [*out, {**top, "parent": (0, 0), "parent_conv_id": None}] if top else out


def path_ids(digests: list[str]) -> list[str]:
    """Ids of the nodes on a path, from the root down."""
    running = hashlib.md5()
    out = [running.hexdigest()]
    for digest in digests:
        running.update(digest.encode())
        out.append(running.hexdigest())
    return out


def range_nodes(table: pa.Table) -> list[dict]:
    """Nodes of one range. Those that cross its borders have an id, and so have those where conversations end."""
    rows = sorted(table.to_pylist(), key=lambda row: row["digests"])
    borders = {row["side"]: path_ids(row["digests"]) for row in rows if row["side"]}
    nodes = forest([Component(r["digests"], r["sizes"], len(r["digests"]), r["conv_id"], r["n_convs"], r["side"] < 0, r["side"] > 0, ends=not r["side"])
                    for r in rows])
    for node in nodes:
        side, digests, (above, depth) = node["side"], node.pop("digests"), node.pop("parent")
        node["id"] = borders[side][node["depth"]] if side else path_ids(digests)[-1] if digests is not None else None
        node["ends"] = digests is not None
        node["parent_id"] = borders[above][depth] if above else None
        node["crossing"] = bool(side)
        del node["side"]
    return nodes


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, ranges: int | None = None) -> DataFrame:
    """One row per different beginning of the conversations, from the common root (depth 0) down.

    ``turns`` has conv_id, turn, role and text; a conversation's turns are ordered by turn (null first), then by role and text. Null roles and
    texts are empty. ``conversations`` (conv_id) may add conversations without turns. Columns: conv_id (the
    smallest with this beginning), depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes without children in the
    subtree), saved_tokens (summed over the subtree: all conversations but one, times the bytes of the node's text) and ends_sha256 (over the ids of the
    conversations that end here, in ascending order with commas between). Repeated rows are turns of their own; other columns are ignored; no
    conversations give no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).alias("size"))
    paths = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("t")).select(
        "conv_id", F.col("t.digest").alias("digests"), F.col("t.size").alias("sizes"))
    if conversations is not None:
        none = F.array().cast("array<string>"), F.array().cast("array<int>")
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left").select(
            "conv_id", F.coalesce("digests", none[0]).alias("digests"), F.coalesce("sizes", none[1]).alias("sizes"))
    paths = stage(paths.withColumn("id", F.md5(F.array_join("digests", ""))), "paths")
    different = stage(paths.groupBy("id").agg(F.first("digests").alias("digests"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"),
                                              F.count(F.lit(1)).alias("n_convs")).drop("id"), "sequences")
    ranges = ranges or max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-different.count() // RANGE))
    dealt = stage(different.repartitionByRange(ranges, "digests").withColumn("range", F.spark_partition_id()), "ranges")
    # Each range also gets the last sequence of the one before and the first of the one after.
    borders = dealt.groupBy("range").agg(F.min(F.struct("digests", "sizes")).alias("first"), F.max(F.struct("digests", "sizes")).alias("last"))
    by_range = Window.orderBy("range")
    near = borders.select("range", F.lag("last").over(by_range).alias("before"), F.lead("first").over(by_range).alias("after"))
    near = near.select("range", F.explode(F.array(*[F.struct(F.col(name).alias("path"), F.lit(side).alias("side"))
                                                    for name, side in (("before", -1), ("after", 1))])).alias("n"))
    extra = near.where("n.path is not null").select("n.path.*", F.lit(None).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("n_convs"), "range", "n.side")
    rows = dealt.withColumn("side", F.lit(0)).unionByName(extra)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["range"]):
            for start, end in zip(starts, [*starts[1:], table.num_rows]):
                yield pa.RecordBatch.from_pylist(range_nodes(table.slice(start, end - start)), NODES)

    nodes = stage(rows.repartition("range").sortWithinPartitions("range").mapInArrow(grow, NODES_SQL), "nodes")
    crossing = stage(nodes.where("crossing").groupBy("id").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max("parent_id").alias("parent_id"), F.max("ends").alias("ends"),
        *[F.sum(name).alias(name) for name in FIGURES]), "crossing")
    above = crossing.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("_above"))
    whole = nodes.where("not crossing").drop("crossing").unionByName(crossing.withColumn("parent_conv_id", F.lit(None).cast("long")))
    ends = joined_sha256(paths.withColumn("name", F.col("conv_id").cast("string")), "id", ["conv_id"], "name", ",", "ends_sha256")
    found = whole.join(above, "parent_id", "left").withColumn("parent_conv_id", F.coalesce("_above", "parent_conv_id")).join(ends, "id", "left")
    return found.select("conv_id", "depth", "parent_conv_id", *FIGURES, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
