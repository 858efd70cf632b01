"""Pack tokenized documents into as few sequences of fixed length as possible.

Pieces are dealt into shards of bounded size. Each shard is packed by several islands: separate populations of packings
that a grouping genetic algorithm improves. A child takes over whole well-filled sequences from one parent, keeps
those of the other parent that hold none of the same pieces, and places the displaced pieces where they leave the least
room. Between epochs every island sends its best packing to the next one. What lies in the poorly filled
sequences of all shards is then dealt anew and packed once more.
"""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closepass.llm.bpe import PUNCTUATION, Recent
from closepass.llm.common import stage

MARKS = PUNCTUATION.encode()
#: Words whose ids a task remembers at most, twice over.
KNOWN_WORDS = 300_000


class WordTokens:
    """Token ids of white-space separated words, as little-endian 32-bit numbers. New words are tokenized many in one call.

    Right for tokenizers that drop white space and never join what it separates.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.mark = next(token.content for token in self.tokenizer.get_added_tokens_decoder().values() if token.special)
        self.words = Recent(KNOWN_WORDS)

    def ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from one text in which a special token stands between them."""
        ids = np.array(self.tokenizer.encode(f" {self.mark} ".join(words), add_special_tokens=False).ids, "<u4")
        ends = [*np.flatnonzero(ids == self.tokenizer.token_to_id(self.mark)).tolist(), len(ids)]
        data, starts = ids.tobytes(), [0, *(end + 1 for end in ends)]
        return [data[4 * start:4 * end] for start, end in zip(starts, ends)]

    def learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of new words. Letters and the punctuation after them are separate for the tokenizer as well, so known letters save work."""
        parts, new = {}, set()
        for word in words:
            letters = word.rstrip(MARKS)
            if letters != word and letters.decode(errors="replace").isalpha():
                parts[word] = letters, word[len(letters):]
                new.update(part for part in parts[word] if self.words[part] is None)
            else:
                new.add(word)
        texts = {word: word.decode(errors="replace") for word in new}
        usual = [word for word, text in texts.items() if self.mark not in text]
        found = dict(zip(usual, self.ids_of([texts[word] for word in usual]), strict=True)) if usual else {}
        for word in new.difference(usual):
            found[word] = np.array(self.tokenizer.encode(texts[word], add_special_tokens=False).ids, "<u4").tobytes()
        for word, held in parts.items():
            found[word] = b"".join([found.get(part) or self.words[part] or b"" for part in held])
        return found

    def encode(self, text: bytes) -> bytes:
        # Small letters make fewer words, but only the exact name of a special token stands for it.
        words, known = (text if b"<|" in text else text.lower()).split(), self.words
        ids = [known[word] for word in words]
        if None in ids:
            learned = self.learn(list({word for word, found in zip(words, ids, strict=True) if found is None}))
            ids = [learned[word] if found is None else found for word, found in zip(words, ids, strict=True)]
            for word, found in learned.items():
                known[word] = found
        return b"".join(ids)


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 1) -> DataFrame:
    """Tokenize each document, end it with ``end_id``, and cut it into pieces of at most ``capacity`` ids.

    One row per piece: doc_id, piece (from 0), start (ids of the document before it), length, ids_crc32.
    ``tokenizer`` is a file on every machine. A null text is an empty one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end, width = word_tokens(tokenizer), end_id.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows = []
            for i, text in enumerate(batch["text"]):
                ids = tokens.encode(text.as_py() or b"") + end
                rows += [(i, at // width, at // 4, len(ids[at:at + width]) // 4, zlib.crc32(ids[at:at + width]))
                         for at in range(0, len(ids), width)]
            at, *values = zip(*rows, strict=True) if rows else [()] * 5
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at, pa.int64())), *map(pa.array, values, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"))


Packing = list[list[int]]


def best_fit(items: list[int], lengths: list[int], packing: Packing, capacity: int) -> Packing:
    """Add ``items``, longest first, each to the sequence where it leaves the least room."""
    room = sorted((capacity - sum(lengths[i] for i in held), n) for n, held in enumerate(packing))
    for item in sorted(items, key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[item], -1))
        if at == len(room):
            packing.append([item])
            insort(room, (capacity - lengths[item], len(packing) - 1))
        else:
            left, n = room.pop(at)
            packing[n].append(item)
            insort(room, (left - lengths[item], n))
    return packing


def quality(packing: Packing, lengths: list[int]) -> tuple[int, int]:
    """Smaller is better: the number of sequences, then how evenly they are filled."""
    return len(packing), -sum(sum(lengths[i] for i in held) ** 2 for held in packing)


def crossover(one: Packing, other: Packing, lengths: list[int], capacity: int, rng: random.Random) -> Packing:
    """A child of ``one`` that takes over a share of the best-filled sequences of ``other``."""
    ranked = sorted(other, key=lambda held: -sum(lengths[i] for i in held))
    taken = rng.sample(ranked[:len(ranked) // 2 + 1], max(1, len(ranked) // 8))
    present = {i for held in taken for i in held}
    child, displaced = [list(held) for held in taken], []
    worst = sorted(one, key=lambda held: sum(lengths[i] for i in held))
    for n, held in enumerate(worst):
        if n < 3 or not present.isdisjoint(held):
            displaced += [i for i in held if i not in present]
        else:
            child.append(list(held))
    return best_fit(displaced, lengths, child, capacity)


def evolve(lengths: list[int], capacity: int, seed: int, guest: Packing | None, size: int, generations: int) -> Packing:
    """Best packing of one island after some generations, or as soon as no packing could have fewer sequences."""
    rng, least = random.Random(seed), -(-sum(lengths) // capacity)
    population = [guest] if guest else []
    while len(population) < size and not (population and len(population[-1]) == least):
        early = [i for i in range(len(lengths)) if rng.random() < 0.05 * len(population)]
        population.append(best_fit(list(set(range(len(lengths))).difference(early)), lengths, best_fit(early, lengths, [], capacity), capacity))
    population.sort(key=lambda p: quality(p, lengths))
    for _ in range(generations if len(population) > 1 else 0):
        if len(population[0]) == least:
            break
        one, other = rng.sample(population, 2)
        population.append(crossover(one, other, lengths, capacity, rng))
        population.sort(key=lambda p: quality(p, lengths))
        population.pop()
    return population[0]


def pack_shards(pieces: DataFrame, capacity: int, islands: int, epochs: int, shard_size: int, level: int) -> DataFrame:
    """One row per shard and sequence: sequence_id, fill and members (structs of the columns of ``pieces``)."""
    shards = -(-pieces.count() // shard_size) or 1
    member = F.struct("length", *(c for c in pieces.columns if c != "length"))
    dealt = stage(pieces.groupBy(F.pmod(F.xxhash64(*pieces.columns), F.lit(shards)).alias("shard"))
                  .agg(F.sort_array(F.collect_list(member)).alias("members")), "shards")
    start = (dealt.select("shard", F.transform("members", lambda m: m.length.cast("int")).alias("lengths"),
                          F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
             .withColumn("packing", F.lit(None).cast("array<array<int>>")).repartition(shards * islands, "shard", "island"))

    def improve(epoch: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.itertuples():
                    lengths = row.lengths.tolist()
                    guest = None if row.packing is None else [held.tolist() for held in row.packing]
                    seed = (row.shard * islands + row.island) * epochs + epoch
                    best = evolve(lengths, capacity, seed, guest, 4, 16)
                    yield pd.DataFrame({"shard": [row.shard], "lengths": [lengths], "island": [row.island], "packing": [best],
                                        "sequences": [len(best)], "spread": [quality(best, lengths)[1]]})
        return run

    state = start
    for epoch in range(epochs):
        state = stage(state.select("shard", "lengths", "island", "packing").mapInPandas(
            improve(epoch), "shard long, lengths array<int>, island int, packing array<array<int>>, sequences int, spread long"), "islands")
        if epoch < epochs - 1:
            elite = state.select("shard", ((F.col("island") + 1) % islands).alias("island"), "packing")
            state = state.drop("packing").join(elite, ["shard", "island"])
    best = state.groupBy("shard").agg(F.min_by("packing", F.struct("sequences", "spread", "island")).alias("packing"))
    held = F.transform("items", lambda i: F.get("members", i))
    return (dealt.join(best, "shard").select("shard", "members", F.posexplode("packing").alias("n", "items"))
            .select(((F.lit(level) * 2**40 + F.col("shard")) * 2**16 + F.col("n")).cast("long").alias("sequence_id"), held.alias("members"))
            .withColumn("fill", F.aggregate("members", F.lit(0).cast("long"), lambda s, m: s + m.length)))


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, islands: int = 2, epochs: int = 2,
         shard_size: int = 4096) -> DataFrame:
    """Where each document's token ids lie in packed sequences of at most ``capacity`` ids.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset. Offsets in a sequence leave no
    gaps. Only documents longer than a sequence are cut. Null and empty texts are a single end id;
    repeated rows and null ids are packed like any other; other columns are ignored; an empty table gives no rows.
    ``tokenizer`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stage(token_pieces(docs, tokenizer, capacity), "pieces")
    first = stage(pack_shards(pieces.where(F.col("length") < capacity), capacity, islands, epochs, shard_size, 1), "packed")
    poor = F.col("fill") < capacity * 0.98
    rest = pack_shards(stage(first.where(poor).select(F.explode("members").alias("m")).select("m.*").select(*pieces.columns), "poor"),
                       capacity, islands, epochs, shard_size, 2)
    before = F.transform("members", lambda _, n: F.aggregate(F.slice("members", 1, n), F.lit(0).cast("long"), lambda s, m: s + m.length))
    placed = (first.where(~poor).unionByName(rest).select("sequence_id", F.explode(F.arrays_zip("members", before.alias("offsets"))).alias("m"))
              .select("m.members.*", "sequence_id", F.col("m.offsets").alias("offset")))
    full = (pieces.where(F.col("length") == capacity)
            .withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}))
    return placed.select(*full.columns).union(full)
