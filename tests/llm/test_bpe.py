"""Byte-pair encoding against the tokenizers library on small made-up texts."""

import numpy as np
from tokenizers import Tokenizer

from closepass.llm import bpe

# Made-up texts: special tokens' names, odd white space, letters that compose or change length, and one very long word.
TEXTS = ["", None, " \t\n", "The quick brown fox, it's 12 o'clock!", "a<|endoftext|>b C<|startoftext|>", "<|endoftext", "!\x1c! é ́x ΣΑΣ. İstanbul",
         "\x01 a\x01b", "a b c\u0085d e​f", "'S ’s ½² ﬁ ẞ Ǆ", "日本語テキスト😀👩‍👧", "x" * 4000, "aaaa aaa aa " * 900, "Étude déjà-vu, naïve übermäßig"]


def rows_of(frame):
    return sorted(((r.doc_id, r.ids, r.text) for r in frame.collect()), key=str)


def test_ids_and_texts_equal_the_library(spark):
    library = Tokenizer.from_file(bpe.tokenizer_path())
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(0, "again", None), (None, "no id", None), (3, TEXTS[3], "x"), (3, TEXTS[3], "x")]
    want = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    assert rows_of(bpe.decode(bpe.encode(docs))) == sorted(want, key=str)
    assert bpe.decode(bpe.encode(docs.limit(0))).count() == 0


def test_memory_keeps_recent_entries():
    known = bpe.Recent(3)
    for i in range(5):
        known[i] = str(i)
    assert known[1] == "1" and known[4] == "4" and known["never"] is None
    for i in range(10, 20):
        known[i] = str(i)
    assert known[1] is None and len(known) + len(known.older) <= 6
