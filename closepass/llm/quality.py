"""Quality rules for texts: repetition figures and divergence from the usual make-up of a language.

A text's shares of character classes and of its language's common words are compared with those of all texts in that
language by Jensen-Shannon distance. Prose lies close to its language; tables, code, key mashing and texts strewn with
symbols don't. Short texts vary by chance, so each comparison asks for a least length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closepass.llm.common import by_size
from closepass.llm.words import BASE, hashed_words

#: Classes of bytes: other, a-z, A-Z, digits, white space, sentence marks, quotes and brackets, symbols, letters beyond ASCII.
CLASSES = np.zeros(256, np.int64)
for _number, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r", b".,;:!?-",
                                  b"\"'()[]{}", b"#*$%&|<>", bytes(range(0xC0, 0x100))), 1):
    CLASSES[list(_bytes)] = _number
#: Words are counted in so many slots; so many of a language's fullest slots are its common words.
SLOTS, COMMON = 1 << 16, 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass
class Texts:
    """Some texts measured at once; arrays have a row per text or, where named so, per word."""

    counts: dict[str, np.ndarray]
    classes: np.ndarray
    word_text: np.ndarray
    word_slot: np.ndarray


def duplicate_lines(text: bytes) -> int:
    seen, again = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            again += 1
        elif line.strip():
            seen.add(line)
    return again


def measure(texts: list[bytes], window: int = 5) -> Texts:
    """Counts of words, characters in words, symbols, repeated lines, and words in windows that a text has twice or more."""
    data, borders, starts, ends, of, words = hashed_words(texts)
    kind = CLASSES[data]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    n = len(texts)
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= window:
        first = np.arange(len(words) - window + 1)
        first = first[of[first] == of[first + window - 1]]
        value = (of[first].astype(np.uint64) + np.uint64(1)) * np.uint64(0x94D049BB133111EB)
        for i in range(window):
            value = (value ^ value >> np.uint64(29)) * np.uint64(BASE) + words[first + i]
        _, at, times = np.unique(value, return_inverse=True, return_counts=True)
        first = first[times[at] > 1]
        covered[first] += 1
        covered[first + window] -= 1
    per_text = [np.bincount(of, minlength=n), np.bincount(of, chars[ends] - chars[starts], n), None,
                np.array([duplicate_lines(text) for text in texts], np.int64), np.bincount(of, np.cumsum(covered)[:-1] > 0, n)]
    text_of = np.repeat(np.arange(n), [len(text) for text in texts])
    inner = np.ones(len(data), bool)
    inner[borders - 1] = False
    classes = np.bincount(text_of * 9 + kind[inner], minlength=9 * n).reshape(n, 9)
    per_text[2] = np.bincount(text_of, np.isin(data[inner], np.frombuffer(b"#*$%&|<>", np.uint8)), n)
    return Texts({name: x.astype(np.int64) for name, x in zip(COUNTS, per_text, strict=True)}, classes, of, (words >> np.uint64(48)).astype(np.int64))


@dataclass
class Reference:
    """Per language: shares of character classes, its common words' slots, and the shares of these and of all others."""

    classes: np.ndarray
    slots: np.ndarray
    words: np.ndarray


def references(docs: DataFrame) -> Reference:
    """The make-up of each value of ``lang`` over all its texts. At most one number per slot and language comes to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch["lang"].to_pylist(), batch["text"].to_pylist()
            for lang in set(langs):
                own = [text for text, other in zip(texts, langs, strict=True) if other == lang]
                total = totals.setdefault(lang, np.zeros(SLOTS + 9, np.int64))
                for block in by_size(own, 1 << 20):
                    found = measure([own[i] for i in block])
                    total[:SLOTS] += np.bincount(found.word_slot, minlength=SLOTS)
                    total[SLOTS:] += found.classes.sum(axis=0)
        for lang, total in totals.items():
            slot = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot), pa.string()), pa.array(slot), pa.array(total[slot])], ["lang", "slot", "n"])

    counts = (docs.where("text IS NOT NULL AND lang IS NOT NULL").select(F.col("text").cast("binary").alias("text"), "lang")
              .mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), SLOTS + 9))
    table[counts["lang"].map(languages.index).astype(int), counts["slot"]] = counts["n"]
    words = table[:, :SLOTS]
    slots = np.argsort(-words, axis=1, kind="stable")[:, :COMMON]
    common = np.take_along_axis(words, slots, axis=1)
    common = np.column_stack([common, words.sum(axis=1) - common.sum(axis=1)])
    return Reference(table[:, SLOTS:] / np.maximum(table[:, SLOTS:].sum(axis=1, keepdims=True), 1), slots,
                     common / np.maximum(common.sum(axis=1, keepdims=True), 1))


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of each row of counts from one distribution."""
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (shares + reference) / 2

    def divergence(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    return np.sqrt(np.maximum(0, divergence(shares) + divergence(np.broadcast_to(reference, shares.shape))) / 2)


def judge(docs: DataFrame, most_class_distance: float = 0.25, most_word_distance: float = 0.37, least_chars: int = 200, least_words: int = 100) -> DataFrame:
    """Quality figures and verdict of each whole text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, class_distance, word_distance, base_failed and kept.
    base_failed: under 10 words, or over a fifth of them in repeated windows. The distances are those from the language that is nearest by both; they
    are null, and reject nothing, in texts under ``least_chars`` characters or ``least_words`` words, or if no text has a language. Null
    and empty texts have no words. Repeated rows and null ids stay; an empty table gives no rows.
    """
    usual = references(docs)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch["text"].to_pylist()]
            for block in by_size(texts, 1 << 20):
                found = measure([texts[i] for i in block])
                n, chars, words = len(block), found.classes.sum(axis=1), found.counts["n_words"]
                nearest = np.full((3, n), np.inf)
                for classes, slots, common in zip(usual.classes, usual.slots, usual.words, strict=True):
                    column = np.full(SLOTS, COMMON)
                    column[slots] = np.arange(COMMON)
                    counts = np.bincount(found.word_text * (COMMON + 1) + column[found.word_slot], minlength=n * (COMMON + 1)).reshape(n, -1)
                    both = distance(found.classes, classes), distance(counts, common)
                    nearest = np.where(sum(both) < nearest[0], [sum(both), *both], nearest)
                known = np.isfinite(nearest[0])
                distances = [pa.array(x, pa.float64(), mask=~(known & enough)) for x, enough in
                             ((nearest[1], chars >= least_chars), (nearest[2], words >= least_words))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(block)), *(pa.array(found.counts[c]) for c in COUNTS), *distances],
                                                 ["doc_id", *COUNTS, "class_distance", "word_distance"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS) + ", class_distance double, word_distance double"
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    usual_make = ((F.coalesce("class_distance", F.lit(0.0)) <= most_class_distance) & (F.coalesce("word_distance", F.lit(0.0)) <= most_word_distance))
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(check, schema)
            .withColumn("base_failed", failed).withColumn("kept", ~failed & usual_make))
