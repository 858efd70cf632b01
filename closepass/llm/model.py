"""Score texts with a word model: smoothed n-grams as a weighted automaton with failure arcs.

A state is a history of up to ``order - 1`` words, with an arc for each word that follows it anywhere in the training texts. Where a
state has no arc for the next word, a failure arc leads to the state of the shorter history and costs the state's
backoff weight. The root has a probability for every token, known or not. A text is read once from left to right; its score is the
sum of the weights on its way.

The model has every n-gram of the training texts, also those met once, so it grows with the corpus and never stands in one
place. Texts are handled in blocks. The distinct n-grams of each block go, as packed hashes, to the buckets that count them, and
the block gets their counts back. The weight of an arc or failure arc follows from the counts of an n-gram and of its history alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closepass.llm.common import by_size, stage
from closepass.llm.words import BASE, hashed_words

#: Hash that stands for the end of a text, and what smoothing takes from the count of a single word.
END, DISCOUNT = np.uint64(1), 0.75
#: A history met ``c`` times leaves ``NEW * c ** -FADE`` of its probability to the shorter one: the more often it was met, the fewer new words follow.
NEW, FADE = 0.8, 0.2
#: Bytes of text in a block (a little under 2**21, since tables for hashing are as long as the next power of two), bytes of all texts to a
#: bucket, and bits of the least number of buckets.
BLOCK, BUCKET, LEAST_BITS = 2_000_000, 8 << 20, 6
#: Bytes of a hash that are kept within a bucket: all for words. Two n-grams of a bucket are taken for one about once in a million.
WORD_BYTES, GRAM_BYTES = 8, 5


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, A-Z lower-cased, and of its end; and where each text starts."""
    *_, of, words = hashed_words([text.lower() for text in texts])
    sizes = np.bincount(of, minlength=len(texts)) + 1
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.full(starts[-1], END, np.uint64)
    out[np.arange(len(words)) + of] = words
    return out, starts


def ngrams(words: np.ndarray, starts: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 2 to ``order`` words: the positions where an n-gram within one text ends, and the hashes of these n-grams."""
    place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
    out, longer = [], words
    for size in range(2, order + 1):
        # The hash of a history goes on with the next word.
        longer = np.concatenate([longer[:1], longer[:-1] * np.uint64(BASE) + words[1:]])
        longer = (longer ^ longer >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        longer ^= longer >> np.uint64(29)
        at = np.flatnonzero(place >= size - 1)
        out.append((at, longer[at]))
    return out


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, list[bytes]]]:
    """Cut batches of (doc_id, text, train) into blocks, each named by a hash of its content.

    Both passes over the texts cut the same blocks from the same partitions. Should a block ever differ, its name does too.
    """
    for batch in batches:
        texts = [text or b"" for text in batch["text"].to_pylist()]
        for block in by_size(texts, BLOCK):
            own, name = [texts[i] for i in block], xxhash.xxh3_64(str(batch["train"].take(pa.array(block)).to_pylist()).encode())
            for text in own:
                name.update(len(text).to_bytes(8, "little"))
                name.update(text)
            yield name.intdigest() - (1 << 63), batch.take(pa.array(block)), own


def packed(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value: first the lowest of all, then the next, so that bytes that are mostly 0 stand together."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def in_buckets(values: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the 2**``bits`` buckets starts in sorted hashes, and the end. The first bits of a hash name its bucket."""
    firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.append(np.searchsorted(values, firsts), len(values))


def shortened(values: np.ndarray, bits: int, width: int) -> np.ndarray:
    """Hashes with only ``width`` bytes after the bits of the bucket."""
    spare = np.uint64(max(0, 64 - bits - 8 * width))
    return values >> spare << spare


def count_blocks(batches: Iterator[pa.RecordBatch], order: int, bits: int) -> Iterator[pa.RecordBatch]:
    """(bucket, block, words, word_n, grams, gram_n): the distinct words and n-grams of each block, with their number in its training texts."""
    for name, rows, texts in blocks(batches):
        found, starts = tokens(texts)
        train = np.repeat(rows["train"].to_numpy(zero_copy_only=False), np.diff(starts))
        grams = ngrams(found, starts, order)
        columns = []
        for hashes, fits, width in ((found, train, WORD_BYTES),
                                    (np.concatenate([x for _, x in grams]), np.concatenate([train[at] for at, _ in grams]), GRAM_BYTES)):
            values, at = np.unique(shortened(hashes, bits, width), return_inverse=True)
            n, cuts = np.bincount(at, fits, len(values)), in_buckets(values, bits)
            values = values << np.uint64(bits) >> np.uint64(max(bits, 64 - 8 * width))
            parts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            columns += [[packed(np.diff(values[x], prepend=np.uint64(0)), width) for x in parts], [packed(n[x], 4) for x in parts]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(1 << bits)), pa.array(np.full(1 << bits, name)), *(pa.array(x, pa.binary()) for x in columns)],
            ["bucket", "block", "words", "word_n", "grams", "gram_n"])


def add_up(bucket: pa.Table) -> pa.Table:
    """(bucket, block, words, grams, total, distinct): what each block asked for, with the counts of all blocks.

    ``total`` and ``distinct`` are the bucket's training tokens and distinct words; its first row has them, others have 0.
    """
    names, first = np.unique(bucket["block"].to_numpy(), return_index=True)
    columns, sums = [], []
    for kind, width in (("word", WORD_BYTES), ("gram", GRAM_BYTES)):
        hashes = [np.cumsum(unpacked(x.as_py(), width), dtype=np.uint64) for x in bucket[f"{kind}s"]]
        n = np.concatenate([unpacked(x.as_py(), 4) for x in bucket[f"{kind}_n"]])
        values, at = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(at, n, len(values))
        ends = np.cumsum([len(x) for x in hashes])
        columns.append(pa.array([packed(totals[at[ends[i] - len(hashes[i]):ends[i]]], 5) for i in first], pa.binary()))
        sums.append((int(totals.sum()), int(np.count_nonzero(totals))))
    once = np.arange(len(names)) == 0
    return pa.table([bucket["bucket"].take(pa.array(first)), pa.array(names), *columns, *(pa.array(once * x) for x in sums[0])],
                    ["bucket", "block", "words", "grams", "total", "distinct"])


def weights(counts: np.ndarray, longer: list[tuple[np.ndarray, np.ndarray]], total: int, distinct: int) -> np.ndarray:
    """log10 probability of each token after the words before it.

    ``counts`` are those of the single tokens; ``longer`` has, by length, the positions and counts of the n-grams that end there.
    All unknown words are one event.
    """
    out = np.where(counts > 0, counts - DISCOUNT, max(DISCOUNT * distinct, 0.5)) / max(total, 1)
    history = counts
    for at, n in longer:
        # A history is followed by some token each time it is met, so its own count is the sum over its arcs.
        met = history[at - 1]
        left = np.where(met > 0, NEW * np.maximum(met, 1) ** -FADE, 1.0)
        out[at] = (1 - left) * n / np.maximum(met, 1) + left * out[at]
        history = np.zeros(len(counts))
        history[at] = n
    return np.log10(out)


def score(docs: DataFrame, train: Column, order: int = 3) -> DataFrame:
    """Log-probability of each whole text under a model of the texts marked by ``train``, with n-grams of up to ``order`` words, 2 at least.

    Returns doc_id, train, n_tokens (words and the end), n_known (those that training texts hold), train_tokens, base_score (add-half estimate
    of single words) and score (the automaton's), both log10. A null text is an empty one, which has its end alone. Without training
    texts every token is unknown. Repeated rows and null ids stay; an empty table gives no rows.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = max(LEAST_BITS, (size // BUCKET).bit_length())
    counted = rows.mapInArrow(lambda batches: count_blocks(batches, order, bits),
                              "bucket long, block long, words binary, word_n binary, grams binary, gram_n binary")
    known = stage(counted.groupBy("bucket").applyInArrow(
        add_up, "bucket long, block long, words binary, grams binary, total long, distinct long"), "n-gram-counts")
    total, distinct = known.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, own, texts in blocks(batches):
            ids, flags = (pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), own[c]) for c in ("doc_id", "train"))
            sizes, data = [len(text) for text in texts], b"".join(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), ids, flags, pa.array([sizes], pa.list_(pa.int64())), pa.array([pa.compress(data, "zstd", asbytes=True)], pa.binary())],
                ["block", "ids", "train", "sizes", "texts"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                if not batch["counts"][i].is_valid:
                    raise RuntimeError("the texts were read in other blocks than those whose words were counted")
                ends = np.cumsum(batch["sizes"][i].as_py()).tolist()
                data = pa.decompress(batch["texts"][i].as_py(), ends[-1], "zstd", asbytes=True)
                found, starts = tokens([data[a:b] for a, b in zip([0, *ends], ends, strict=False)])
                parts = sorted(batch["counts"][i].as_py(), key=lambda x: x["bucket"])
                words, grams = (np.concatenate([unpacked(x[c], 5) for x in parts]).astype(float) for c in ("words", "grams"))
                counts = words[np.unique(found, return_inverse=True)[1]]
                longer = ngrams(found, starts, order)
                n = grams[np.unique(shortened(np.concatenate([x for _, x in longer]), bits, GRAM_BYTES), return_inverse=True)[1]]
                split = np.split(n, np.cumsum([len(at) for at, _ in longer])[:-1])
                found_n = [(at, own) for (at, _), own in zip(longer, split, strict=True)]
                base = np.log10((counts + 0.5) / (total + 0.5 * (distinct + 1)))
                sums = [np.add.reduceat(x, starts[:-1]) for x in (counts > 0, base, weights(counts, found_n, total, distinct))]
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][i].values, batch["train"][i].values, pa.array(np.diff(starts)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                    ["doc_id", "train", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = rows.mapInArrow(gather, f"block long, ids array<{kind}>, train array<boolean>, sizes array<long>, texts binary")
    counts = known.groupBy("block").agg(F.collect_list(F.struct("bucket", "words", "grams")).alias("counts"))
    scored = texts.join(counts, "block", "left").select("ids", "train", "sizes", "texts", "counts").mapInArrow(
        weigh, f"doc_id {kind}, train boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))
