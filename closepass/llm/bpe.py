"""Byte-pair encoding of whole texts, and decoding, by a dynamic program over prefixes.

For every prefix of a word there is exactly one token that its encoding can end with. One pass of a suffix automaton over the word
meets every vocabulary token that ends at each position; the one that fits the last token of the prefix before it is stored.
Following these tokens back from the end of the word gives the ids that merging pairs one by one would give.

Two tokens fit if no merge rule joins a right part of the first to a left part of the second before both are complete.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Stands for the mark of a word's end inside tokens. Byte-level text has no line feed.
END = "\n"
#: Stands between words that are split in one call.
BORDER = "\x01"
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
NEVER, NONE = float("inf"), -1
#: Word parts and words that a task remembers at most, twice over.
KNOWN_PARTS, KNOWN_WORDS = 150_000, 100_000


class Recent(dict):
    """A dictionary that forgets old entries: when it is full, those not used since it was last full go."""

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.older = limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is not None:
            self[key] = value
        return value

    def __setitem__(self, key, value):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        super().__setitem__(key, value)


class PrefixBpe:
    """Encoder of one tokenizer file: a byte-level BPE with marked word ends, whose words never hold white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            text = file.read()
        settings, self.library = json.loads(text), Tokenizer.from_str(text)
        model = settings["model"]
        self.suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        self.added = {t["content"].encode(): t["id"].to_bytes(4, "little") for t in settings["added_tokens"]}
        self.special = regex.compile(b"(" + b"|".join(map(regex.escape, self.added)) + b")") if self.added else None
        self.rank, self.parts = {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merged = ids[left + right]
            self.rank[ids[left], ids[right]] = rank
            self.parts.setdefault(merged, (ids[left], ids[right], rank))
        self.right, self.left = {}, {}
        self.fitting, self.pieces, self.words = {}, Recent(KNOWN_PARTS), Recent(KNOWN_WORDS)
        self.width = [0] * (max(ids.values()) + 1)
        self.automaton = ahocorasick.Automaton()
        for name, i in ids.items():
            # A token that its own text would not be encoded as never appears.
            if i not in self.parts or self.first_merge(*self.parts[i][:2]) == self.parts[i][2]:
                plain = name.removesuffix(self.suffix)
                self.width[i] = len(plain) + (plain != name)
                self.automaton.add_word(plain + END * (plain != name), i)
        self.automaton.make_automaton()
        self.border = self.library.pre_tokenizer.pre_tokenize_str(BORDER)[0][0]
        # How the tokenizer writes the bytes of Latin letters as characters.
        letters = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x250))))
        written = "".join(piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(letters))
        self.byte_level = dict(zip(letters.encode(), written, strict=True))

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The token and its outermost parts on one side, each with the rank of the merge that takes it up."""
        known = (self.left, self.right)[side]
        if token not in known:
            until, part, found = float("inf"), token, []
            while part is not None:
                found.append((part, until))
                *halves, until = self.parts.get(part, (None, None, 0))
                part = halves[side]
            known[token] = found
        return known[token]

    def first_merge(self, one: int, two: int) -> float:
        """Rank of the first merge across the border between two tokens that stand side by side; infinite if there is none."""
        best = float("inf")
        for a, a_until in self.edge(one, 1):
            for b, b_until in self.edge(two, 0):
                rank = self.rank.get((a, b), best)
                # Of equal merges the one further left comes first.
                if rank < best and rank < a_until and rank <= b_until:
                    best = rank
        return best

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one byte-level piece, which ends as a word does."""
        width, fitting = self.width, self.fitting
        last = [NONE] * (len(piece) + 2)
        for at, token in self.automaton.iter(piece + END):
            at += 1
            if last[at] == NONE:
                start = at - width[token]
                if start:
                    before = last[start]
                    if before == NONE:
                        continue
                    pair = before << 32 | token
                    fits = fitting.get(pair)
                    if fits is None:
                        fits = fitting[pair] = self.first_merge(before, token) == NEVER
                    if not fits:
                        continue
                last[at] = token
        ids, at = [], len(piece) + 1
        while at:
            token = last[at]
            ids.append(token)
            at -= width[token]
        ids.reverse()
        return struct.pack(f"<{len(ids)}I", *ids)

    def split(self, words: list[str]) -> list[list[str]]:
        """Byte-level pieces of each word, by the tokenizer's own rules, for many words in one call."""
        clean = self.library.normalizer.normalize_str(f" {BORDER} ".join(words))
        found = [[]]
        for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(clean):
            if piece == self.border:
                found.append([])
            else:
                found[-1].append(piece)
        return found

    def learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of new words. Latin letters are one piece, and so is the punctuation after them; other words are split first."""
        parts, other = {}, []
        for word in words:
            text = word.decode(errors="replace")
            letters = text.rstrip(PUNCTUATION)
            small = letters.lower()
            if small.isalpha() and max(small) < "\u0250":
                piece = small if small.isascii() else small.encode().decode("latin-1").translate(self.byte_level)
                parts[word] = [piece, text[len(letters):]] if letters != text else [piece]
            else:
                other.append(word)
        border = BORDER.encode()
        usual = [word for word in other if border not in word]
        for at in range(0, len(usual), 1000):
            block = usual[at:at + 1000]
            parts |= zip(block, self.split([word.decode(errors="replace") for word in block]), strict=True)
        for word in set(other).difference(usual):
            clean = self.library.normalizer.normalize_str(word.decode(errors="replace"))
            parts[word] = [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(clean)]
        pieces, learned = self.pieces, {}
        for word, held in parts.items():
            ids = b""
            for piece in held:
                known = pieces[piece]
                if known is None:
                    known = pieces[piece] = self.encode_piece(piece)
                ids += known
            learned[word] = ids
        return learned

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian 32-bit numbers. Names of special tokens in the text become these tokens."""
        if self.special and (parts := self.special.split(text))[1:]:
            return b"".join([self.added.get(part) or self.encode_words(part) for part in parts])
        return self.encode_words(text)

    def encode_words(self, text: bytes) -> bytes:
        """Ids of a text without special tokens. Nothing is ever merged across its white space."""
        words, known = text.lower().split(), self.words
        ids = [known[word] for word in words]
        if None in ids:
            learned = self.learn(list({word for word, found in zip(words, ids, strict=True) if found is None}))
            ids = [learned[word] if found is None else found for word, found in zip(words, ids, strict=True)]
            for word, found in learned.items():
                known[word] = found
        return b"".join(ids)


@lru_cache(maxsize=1)
def prefix_bpe(path: str) -> PrefixBpe:
    return PrefixBpe(path)


@lru_cache(maxsize=1)
def token_names(path: str) -> dict[int, str]:
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    return {i: name for name, i in settings["model"]["vocab"].items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}


def decoder(path: str) -> Callable[[bytes], str]:
    """Gives the tokens' names, joined by spaces, as a tokenizer without a decoder does."""
    names = token_names(path)
    return lambda ids: " ".join(map(names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def tokenizer_path() -> str:
    """word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def add_values(rows: DataFrame, source: str, target: str, kind: str, keep: list[str], step: Callable[[], Callable]) -> DataFrame:
    """The columns ``keep`` and ``target``, made by ``step()`` from the bytes of ``source``; a null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change, column = step(), {"binary": pa.binary(), "string": pa.string()}[kind]
        for batch in batches:
            # Long texts leave in small batches.
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                values = pa.array([change(value.as_py() or b"") for value in part["_value"]], column)
                yield pa.RecordBatch.from_arrays([*(part[name] for name in keep), values], [*keep, target])

    schema = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in keep)
    return rows.select(*keep, F.col(source).cast("binary").alias("_value")).mapInArrow(run, f"{schema}, {target} {kind}")


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of each whole text: doc_id and ids, as little-endian unsigned 32-bit numbers.

    ``tokenizer`` is a file on every machine, by default word_bpe_49k.json in the folder that TOKENIZER_DIR names. Null, empty and
    blank texts have no ids; repeated rows and null doc_ids are encoded like any other; other columns are ignored; an
    empty table gives no rows.
    """
    path = tokenizer or tokenizer_path()
    return add_values(docs, "text", "ids", "binary", ["doc_id"], lambda: prefix_bpe(path).encode)


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add the text of each row's ``ids``: doc_id, ids and text. Null and empty ids have an empty text."""
    path = tokenizer or tokenizer_path()
    return add_values(encoded, "ids", "text", "string", ["doc_id", "ids"], lambda: decoder(path))
