"""Remove passages that occur more than once in a corpus, down to single bytes.

A byte goes if some string of ``length`` bytes that covers it also starts anywhere else. Every string of that length is
filed under its anchor, the smallest hash among its short substrings: equal strings have equal anchors wherever they
stand, and neighbouring strings mostly share one, so a text becomes a few stretches per thousand bytes.
A stretch that occurs again as a whole is settled by counting. Only where stretches with one anchor differ, at the edges of
repeated passages, are their strings compared one by one. Texts that are equal are one text with a count until the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closepass.llm.common import discard, stage, tiles, whole_groups
from closepass.llm.words import hashed_words, hashes

#: Bytes that an anchor spans, bytes of a text handled at once, and starts in one stretch at most.
ANCHOR, SEGMENT, STRETCH = 32, 1 << 20, 1024
STRETCHES = "text_key binary, doc_id {id}, low long, high long, anchor long, content long, inner long"


def stretches(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Stretches of the starts of all strings of ``length`` bytes, in the order of the text.

    Each is (first start, last start, anchor, hash of the bytes covered, how often the anchor occurs in them).
    """
    width = length - ANCHOR + 1
    for at in range(0, len(text) - length + 1, SEGMENT):
        part = text[at:at + SEGMENT + length - 1]
        grams = hashes(np.frombuffer(part, np.uint8), ANCHOR)
        # The least of each `width` neighbours, from running minima over blocks of that width in both directions.
        blocks = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max)
        blocks[:len(grams)] = grams
        blocks = blocks.reshape(-1, width)
        onward = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(grams) - width + 1
        anchors = np.minimum(back[:n], onward[width - 1:width - 1 + n])
        begins = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        if (np.diff(np.append(begins, n)) > STRETCH).any():
            begins = np.union1d(begins, np.arange(0, n, STRETCH))
        ends = np.append(begins[1:], n) - 1
        for low, high, anchor in zip(begins.tolist(), ends.tolist(), anchors[begins], strict=True):
            content = xxhash.xxh3_64_intdigest(part[low:high + length]) - (1 << 63)
            yield at + low, at + high, int(anchor) - (1 << 63), content, np.count_nonzero(grams[low:high + width] == anchor)


def runs(rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of runs in which the row stays and the start grows by one."""
    cut = np.flatnonzero((np.diff(rows) != 0) | (np.diff(starts) != 1))
    return np.concatenate([[0], cut + 1]), np.concatenate([cut, [len(rows) - 1]])


def compare_edges(edges: DataFrame, length: int, group_limit: int) -> tuple[DataFrame, DataFrame]:
    """Starts (text_key, low, high) in ``edges`` whose strings occur in more than one of them, and the staged table that they are read from.

    ``edges``: text_key, low, anchor, piece (the bytes of a stretch). All with one anchor meet in one task, unless there
    are more than ``group_limit``: then each task settles its own part, and counts of what it has met once are
    added up by Spark.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["anchor", "tile"]):
            found = [hashes(np.frombuffer(x.as_py(), np.uint8), length) for x in table["piece"]]
            rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
            starts = np.concatenate([np.arange(len(x)) for x in found]) + table["low"].to_numpy()[rows]
            values, first, at, count = np.unique(np.concatenate(found), return_index=True, return_inverse=True, return_counts=True)
            again = np.flatnonzero(count[at] > 1)
            if len(again):
                a, b = runs(rows[again], starts[again])
                yield batch(table["text_key"].take(rows[again][a]), starts[again][a], starts[again][b], None, None)
            open_ = first[table["chunks"].to_numpy()[rows[first]] > 1]
            if len(open_):
                yield batch(table["text_key"].take(rows[open_]), starts[open_], starts[open_], values[at[open_]].view(np.int64),
                            count[at[open_]])

    def batch(keys: pa.ChunkedArray, low: np.ndarray, high: np.ndarray, value, count) -> pa.RecordBatch:
        none = pa.nulls(len(low), pa.int64())
        return pa.RecordBatch.from_arrays(
            [keys.combine_chunks() if isinstance(keys, pa.ChunkedArray) else keys, pa.array(low), pa.array(high),
             none if value is None else pa.array(value), none if count is None else pa.array(count)],
            ["text_key", "low", "high", "value", "count"])

    dealt = tiles(edges, ["anchor"], F.xxhash64("text_key", "low"), group_limit, both=False)
    dealt = (dealt.select("anchor", "tile", "chunks", "text_key", "low", "piece")
             .repartition("anchor", "tile").sortWithinPartitions("anchor", "tile"))
    found = stage(dealt.mapInArrow(compare, "text_key binary, low long, high long, value long, count long"), "edges")
    parted = found.where("value IS NOT NULL")
    shared = parted.groupBy("value").agg(F.sum("count").alias("_all")).where("_all > 1").select("value")
    return (found.where("value IS NULL").select("text_key", "low", "high")
            .union(parted.join(shared, "value", "left_semi").select("text_key", "low", "high"))), found


def repeated_ranges(texts: DataFrame, length: int = 400, group_limit: int = 8192, view: Callable[[bytes], bytes] | None = None) -> DataFrame:
    """Where repeated strings start: one row (text_key, ranges) per text that has any.

    ``texts``: text_key, doc_id, text (bytes). ``ranges`` holds (low, high): strings at low to high, both included.
    With ``view``, strings are those of what it makes of each text.
    """

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield pa.RecordBatch.from_arrays([rows["text_key"], rows["doc_id"], pa.array([view(x.as_py()) for x in rows["text"]], pa.binary())],
                                             ["text_key", "doc_id", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            # Viewed here and not in a step before, which would need a second Python worker in each task.
            found = [(i, *x) for i, text in enumerate(rows["text"]) for x in stretches(view(text.as_py()) if view else text.as_py(), length)]
            at, *values = zip(*found, strict=True) if found else [()] * 6
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays([rows["text_key"].take(at), rows["doc_id"].take(at), *(pa.array(x, pa.int64()) for x in values)],
                                             ["text_key", "doc_id", "low", "high", "anchor", "content", "inner"])

    key = texts.schema["doc_id"].dataType.simpleString()
    long = texts.select("text_key", "doc_id", "text") if view else texts.where(F.octet_length("text") >= length)
    schema = STRETCHES.format(id=key)
    place = ["text_key", "low", "high", "anchor", "content", "inner"]
    found = stage(long.mapInArrow(cut, schema).groupBy(*place).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")),
                  "stretches")
    contents = found.groupBy("anchor", "content").agg(
        F.sum("n").alias("times"), F.max("inner").alias("inner"), F.min(F.struct("text_key", "low", "high", "doc_id")).alias("one"))
    # Open are stretches met once, if their anchor occurs in others or again within them.
    mixed = contents.groupBy("anchor").agg(F.sum("inner").alias("_places"), F.min("times").alias("_least"))
    mixed = mixed.where("_places > 1 AND _least = 1").select("anchor")
    whole = found.join(contents.where("times > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    # One text of each kind stands for it; its bytes are fetched from the one row that the least id names.
    needed = (contents.join(mixed, "anchor", "left_semi").select("anchor", "one.*")
              .groupBy("text_key", "doc_id").agg(F.collect_list(F.struct("anchor", "low", "high")).alias("parts")))
    if view:
        long = long.mapInArrow(seen, f"text_key binary, doc_id {key}, text binary")
    same = (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    edges = (long.join(needed.select(F.col("text_key").alias("_key"), F.col("doc_id").alias("_id"), "parts"), same)
             .select("text_key", "text", F.explode("parts").alias("part"))
             .select("text_key", "part.anchor", "part.low",
                     F.expr(f"substring(text, int(part.low + 1), int(part.high - part.low + {length}))").alias("piece"))
             .dropDuplicates(["text_key", "low"]))
    compared, met = compare_edges(edges, length, group_limit)
    ranges = stage(whole.select("text_key", "low", "high").union(compared).groupBy("text_key")
                   .agg(F.collect_list(F.struct("low", "high")).alias("ranges")), "repeats")
    discard(found, met)
    return ranges


def without(text: bytes, ranges: list[dict] | None, length: int) -> tuple[bytes, int, int]:
    """The text without the strings that start in ``ranges``, the bytes removed, and the runs they form."""
    kept, done, removed, spans = [], 0, 0, 0
    for low, high in sorted((x["low"], x["high"] + length) for x in ranges or []):
        if low > done or not spans:
            kept.append(text[done:low])
            spans += 1
            removed += high - low
            done = high
        elif high > done:
            removed += high - done
            done = high
    return b"".join([*kept, text[done:]]), removed, spans


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document's text without the bytes covered by a string of ``length`` bytes that starts elsewhere too.

    Other places in the same document count; strings never cross documents and are judged on the input, so all copies
    of a passage go. Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept: bytes, in which a cut may split a character.
    Null texts count as empty, repeated rows as copies; null ids are allowed; other columns are ignored; an empty table gives no rows.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select("doc_id", data.alias("text"), F.unhex(F.md5(data)).alias("text_key"))
    rows = texts.join(repeated_ranges(texts, length), "text_key", "left").select("doc_id", "text", "ranges")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            out = [without(x, y, length) for x, y in zip(texts, batch["ranges"].to_pylist(), strict=True)]
            kept, removed, spans = zip(*out, strict=True) if out else [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (list(map(len, texts)), removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(apply, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def word_marks(text: bytes) -> bytes:
    """Four bytes for each word, from its hash."""
    return hashed_words([text])[-1].astype("<u4").tobytes()


def remove_passages(docs: DataFrame, words: int, carry: tuple[str, ...]) -> DataFrame:
    """The columns ``carry`` of ``docs``, with each text's passages of ``words`` words or more that occur elsewhere too cut out.

    Passages are equal if their words are, whatever white space separates them. They are cut at word borders, and the white space before them stays.
    Every copy of a passage goes, also one within the same text. Texts are compared as one mark of four bytes per word, in which a
    passage is a repeated string like any other. Nulls, repeated rows and empty tables are treated as in :func:`remove_repeats`.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed = docs.withColumn("text_key", F.unhex(F.md5(data)))

    # Two characters are the least that a word takes, with its white space.
    long = keyed.select("doc_id", "text_key", data.alias("text")).where(F.octet_length("text") >= 2 * words - 1)
    ranges = repeated_ranges(long, 4 * words, view=word_marks)
    rows = keyed.select(F.struct(*carry).alias("row"), data.alias("text"), "text_key").join(ranges, "text_key", "left").select("row", "text", "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [without_words(x, y, words) if y else x for x, y in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array([x.decode(errors="replace") for x in kept], pa.string())], ["row", "kept"])

    found = rows.mapInArrow(cut, f"row {rows.schema['row'].dataType.simpleString()}, kept string")
    return found.select(*[F.col("kept").alias("text") if name == "text" else F.col(f"row.{name}") for name in carry])


def without_words(text: bytes, ranges: list[dict], words: int) -> bytes:
    """The text without the passages of ``words`` words whose marks start in ``ranges``."""
    _, _, starts, *_ = hashed_words([text])
    # Words are counted from the line feed that the hashing puts before the text.
    borders = np.append(starts - 1, len(text))
    gone = np.zeros(len(starts) + 1, int)
    for x in ranges:
        gone[-(-x["low"] // 4)] += 1
        gone[x["high"] // 4 + words] -= 1
    left = np.cumsum(gone[:-1]) == 0
    return text[:borders[0]] + b"".join([text[a:b] for a, b in zip(borders[:-1][left], borders[1:][left])])
