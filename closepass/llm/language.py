"""Language identification of whole and mixed-language texts.

Each word gets a score for every known language from its letter triples. The script that a word is written in
first leaves only the languages that use it. A Viterbi pass over the words of a text then finds the labelling of the best
total, where each change of language costs a penalty: spans of another language are found, stray words aren't.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closepass.llm.common import by_size

#: First code points of ranges of the Unicode standard that one script takes up, with the script's name.
SCRIPTS = [(0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"), (0x600, "arabic"),
           (0x900, "devanagari"), (0x980, "bengali"), (0xA00, "other indic"), (0xE00, "thai"), (0xE80, "other"),
           (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
           (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
           (0x20000, "han")]
NAMES = sorted({name for _, name in SCRIPTS})
STARTS, SCRIPT_OF = np.array([start for start, _ in SCRIPTS]), np.array([NAMES.index(name) for _, name in SCRIPTS])
#: Letter triples are counted in so many slots.
SLOTS = 1 << 16
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def letter_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words (runs of letters) of some texts, and their letter triples.

    Gives the slot of the triple around each letter, the position of each word's first letter among the
    letters, each word's script, and each word's text.
    """
    points = np.frombuffer("\n".join(["", *texts, ""]).lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    breaks = np.flatnonzero(points == 10)
    is_letter = letters()[points]
    folded = np.where(is_letter, points, 0)
    at = np.flatnonzero(is_letter)
    slots = (folded[at - 1] * 0x9E3779B1 + folded[at] * 0x85EBCA77 + folded[at + 1] * 0xC2B2AE3D) % 0xFFFFFFFB % SLOTS
    first = np.flatnonzero(~is_letter[at - 1])
    counts = [text.count("\n") for text in texts]
    borders = breaks[np.cumsum([0] + [1 + n for n in counts])]
    return slots, first, SCRIPT_OF[np.searchsorted(STARTS, points[at[first]], "right") - 1], np.searchsorted(borders, at[first]) - 1


@dataclass
class LanguageModel:
    """Languages, log-probabilities of letter triples (slot, language), and scripts that each uses (script, language)."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray

    def word_scores(self, slots: np.ndarray, first: np.ndarray, script: np.ndarray) -> np.ndarray:
        scores = np.add.reduceat(self.triples[slots], first, axis=0)
        allowed = self.scripts[script]
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, -1e6).astype(np.float32)


def train(docs: DataFrame) -> LanguageModel:
    """Count the letter triples and scripts of all labelled texts, per value of ``lang``.

    Rows with a null text or lang teach nothing. What comes to the driver is at most one number per slot and language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch["lang"].to_pylist(), batch["text"].to_pylist()
            for lang in set(langs):
                own = [text for text, other in zip(texts, langs, strict=True) if other == lang]
                total = totals.setdefault(lang, np.zeros(SLOTS + len(NAMES), np.int64))
                for block in by_size(own, 1 << 20):
                    slots, first, script, _ = letter_words([own[i] for i in block])
                    total[:SLOTS] += np.bincount(slots, minlength=SLOTS)
                    total[SLOTS:] += np.bincount(script, minlength=len(NAMES))
        for lang, total in totals.items():
            slot = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot), pa.string()), pa.array(slot), pa.array(total[slot])],
                                             ["lang", "slot", "n"])

    counts = (docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
              .mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((SLOTS + len(NAMES), len(languages)))
    table[counts["slot"], counts["lang"].map(languages.index).astype(int)] = counts["n"]
    triples, scripts = table[:SLOTS] + 0.5, table[SLOTS:]
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32),
                         scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1))


def best_labels(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """Labels of the highest total for each text: the sum of its words' scores less ``penalty`` per change of label.

    Words of text ``i`` are rows ``starts[i]`` to ``starts[i + 1]``. All texts advance together, word by word.
    """
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = starts[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
    total = np.zeros((len(sizes), scores.shape[1]))
    switched, came = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    for step, n in enumerate(active.tolist()):
        rows, before = begin[:n] + step, total[:n]
        best = before.argmax(axis=1)
        changed = before[np.arange(n), best][:, None] - penalty
        switched[rows], came[rows] = changed > before, best
        total[:n] = np.maximum(before, changed) + scores[rows]
    labels, now = np.zeros(len(scores), np.int16), total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        rows = begin[:n] + step
        labels[rows] = now[:n]
        now[:n] = np.where(switched[rows, now[:n]], came[rows], now[:n])
    return labels


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The languages of each whole text.

    Returns the columns ``carry`` of ``docs``, lang_pred (the language of most letters; ``und`` if the text is null or has no letter, or
    no language is known), score (that language's share of the letters, 0 to 1) and spans: (lang, first_word, words) for each stretch of words
    in one language, words being runs of letters. Repeated rows are labelled alike; an empty table gives no rows.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = [text or "" for text in batch["text"].to_pylist()], [(UNKNOWN, 0.0, [])] * batch.num_rows
            for block in by_size(texts, 3_000_000) if model.languages else ():
                slots, first, script, text = letter_words([texts[i] for i in block])
                if not len(first):
                    continue
                starts = np.searchsorted(text, np.arange(len(block) + 1))
                labels = best_labels(model.word_scores(slots, first, script), starts, penalty)
                sizes = np.diff(np.append(first, len(slots)))
                shares = np.zeros((len(block), len(model.languages)))
                np.add.at(shares, (text, labels), sizes)
                cuts = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
                spans: dict[int, list] = {}
                for a, b in zip(cuts.tolist(), np.append(cuts[1:], len(text)).tolist(), strict=True):
                    spans.setdefault(int(text[a]), []).append((model.languages[labels[a]], a - int(starts[text[a]]), b - a))
                for n, own in spans.items():
                    top = int(shares[n].argmax())
                    found[block[n]] = model.languages[top], float(shares[n, top] / shares[n].sum()), own
            langs, scores, spans = zip(*found, strict=True) if found else [()] * 3
            kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())]))
            names = ("lang", "first_word", "words")
            spans = pa.array([[dict(zip(names, x, strict=True)) for x in own] for own in spans], kind)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), spans],
                                             ["row", "lang_pred", "score", "spans"])

    rows = docs.select(F.struct(*carry).alias("row"), "text")
    schema = (f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, "
              "spans array<struct<lang string, first_word long, words long>>")
    return rows.mapInArrow(label, schema).select("row.*", "lang_pred", "score", "spans")


def learn_and_identify(docs: DataFrame, held_out: Column, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Learn from the labelled rows that aren't ``held_out``, then label all rows."""
    return identify(docs, train(docs.where(~held_out)), carry=carry)
