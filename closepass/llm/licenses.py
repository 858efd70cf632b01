"""Find licence statements in texts by their sentences.

Each sentence that could be part of a licence is normalised and looked up among known licence sentences. The identifiers
found, in text order, are then matched against rules: a licence is recognised by an ordered sequence of sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known sentences of licences, as patterns of normalised text: lower case, words joined by single spaces.
SENTENCES = {
    "apache-2-notice": r"(.* )?licensed under the apache license,? version 2 0( .*)?",
    "apache-2-terms": r"you may not use this file except in compliance with the license",
    "mit-notice": r"(.* )?(released|licensed|distributed|available) under the( terms of the)? mit license( .*)?",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software .*",
    "keep-notice": r"(the above copyright notice and this permission notice|this permission notice) shall be included in all .*",
    "as-is-capital": r"the software is provided as is without warranty of any kind .*",
    "gpl-notice": r"(.* )?licensed under the gnu general public license( version (?P<gpl>[123])( 0)?)?( .*)?",
    "gpl-grant": r"(.* )?redistribute it and or modify it under the terms of the gnu general public license as published by .*",
    "lgpl-notice": r"(.* )?under the( terms of the)? gnu lesser general public license( .*)?",
    "agpl-notice": r"(.* )?under the( terms of the)? gnu affero general public license( .*)?",
    "gpl-or-later": r"(.* )?either version (?P<later>[123])( 0)? of the license or at your option any later version",
    "cc-notice": r"(.* )?(under|under a|under the)( creative commons)?( license)? ?cc (?P<cc>by( nc)?( nd| sa)?) (?P<ccv>[1234] \d)( .*)?",
    "cc0-notice": r"(.* )?(cc0|cc zero) ?(1 0)?( universal)?( .*)?",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that .*",
    "bsd-source": r"(1 )?redistributions of source code must retain the above copyright notice .*",
    "bsd-binary": r"(2 )?redistributions in binary form must reproduce the above copyright notice .*",
    "bsd-endorse": r"(3 )?neither the name of .* nor the names of its contributors may be used to endorse .*",
    "mpl-2-notice": r"(.* )?subject to the terms of the mozilla public license,? v(ersion)? ?2 0",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted .*",
    "unlicense-grant": r"this is free and unencumbered software released into the public domain",
    "spdx-tag": r"(.* )?spdx license identifier (?P<spdx>.+)",
}
#: Sequences of sentences that make a licence, longest first; others may stand between. {names} come from the sentences.
RULES = [
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("mit-grant", "keep-notice"), "MIT"),
    (("gpl-grant", "gpl-or-later"), "GPL-{later}.0-or-later"),
    (("apache-2-notice", "apache-2-terms"), "Apache-2.0"),
    (("apache-2-notice",), "Apache-2.0"),
    (("mit-notice",), "MIT"),
    (("gpl-notice",), "GPL-{gpl}.0"),
    (("gpl-grant",), "GPL"),
    (("lgpl-notice",), "LGPL"),
    (("agpl-notice",), "AGPL"),
    (("cc-notice",), "CC-{cc}-{ccv}"),
    (("cc0-notice",), "CC0-1.0"),
    (("mpl-2-notice",), "MPL-2.0"),
    (("isc-grant",), "ISC"),
    (("unlicense-grant",), "Unlicense"),
    (("spdx-tag",), "{spdx}"),
]
PATTERNS = [(name, re.compile(pattern)) for name, pattern in SENTENCES.items()]
LATER = re.compile(SENTENCES["gpl-or-later"].removeprefix("(.* )?"))
#: Every known sentence holds one of these.
HINTS = ("license", "licence", "permission", "redistribut", "copyright", "warranty", "public domain", "cc0", "cc zero", "cc by", "either version",
         "neither the name")
#: Sentences end at a line's end, or at a full stop, semicolon, colon or the like before white space.
END = re.compile(r"(?<=[.;!?])\s+|\n")


def hinted(text: str) -> bool:
    text = text.lower()
    return any(hint in text for hint in HINTS)


def known_sentences(text: str) -> list[tuple[str, int, dict[str, str]]]:
    """Identifier, number of the sentence in the text, and named parts, of each known licence sentence.

    A licence sentence may be broken over lines: where a line is none, it is tried with the two lines after it.
    """
    if not hinted(text):
        return []
    sentences, found, done = END.split(text), [], -1
    for n, sentence in enumerate(sentences):
        if n <= done or not hinted(sentence):
            continue
        for more in (1, 2, 3):
            words = " ".join(re.findall(r"[\w]+", " ".join(sentences[n:n + more]).lower()))
            hit = next(((name, match) for name, pattern in PATTERNS if (match := pattern.fullmatch(words))), None)
            if hit:
                found.append((hit[0], n, {k: v for k, v in hit[1].groupdict().items() if v}))
                if hit[0] == "gpl-grant":
                    # The grant's own sentence may go on with the version, over two more lines.
                    whole = " ".join(re.findall(r"[\w]+", " ".join(sentences[n:n + more + 2]).lower()))
                    if (later := LATER.search(whole)) and later.start() < len(words):
                        found.append(("gpl-or-later", n, {"later": later["later"]}))
                done = n + more - 1
                break
    return found


def licenses_of(found: list[tuple[str, int, dict[str, str]]]) -> list[str]:
    """Licences whose rules the sentences fulfil in order. A sentence serves one rule only."""
    left, names = list(found), []
    for rule, name in RULES:
        while True:
            at, used = 0, []
            for wanted in rule:
                at = next((i for i in range(at, len(left)) if left[i][0] == wanted), -1)
                if at < 0:
                    break
                used.append(at)
                at += 1
            if len(used) < len(rule):
                break
            parts = {k: v.upper().replace(" ", "." if k == "ccv" else "-") for i in used for k, v in left[i][2].items()}
            names.append(re.sub(r"-\{\w+\}(\.0)?", "", name.format_map({"gpl": "{gpl}", "later": "{later}"} | parts)))
            left = [x for i, x in enumerate(left) if i not in used]
    return sorted(set(names))


def scan(docs: DataFrame) -> DataFrame:
    """Licences stated in each whole text: doc_id, licenses (sorted) and sentences (id, position among the text's sentences).

    Texts without any, null and empty ones have empty lists. Repeated rows and null ids stay; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("id", pa.string()), ("position", pa.int64())]))
        for batch in batches:
            found = [known_sentences(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([licenses_of(x) for x in found], pa.list_(pa.string())),
                 pa.array([[{"id": name, "position": n} for name, n, _ in x] for x in found], kind)], ["doc_id", "licenses", "sentences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(
        find, f"doc_id {kind}, licenses array<string>, sentences array<struct<id string, position long>>")
