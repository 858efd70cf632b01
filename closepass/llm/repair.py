"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and assistant turns in alternation, ending with the assistant. No turn
is blank or repeated, and a turn that breaks off is better removed. The edits, by their initials:

* Keep a turn: free.
* Rerole it to user or assistant: 1.
* Delete it: 2. Blank and repeated turns must go.
* Insert an empty turn of the user or the assistant: 5.

A turn that breaks off and is not deleted costs 5 more. The edits are found by iterative-deepening A*: a depth-first search that tries edits in
the order of their initials under a growing cost bound, and remembers the states from which it failed. Its first full path is the cheapest,
and of equally cheap ones the first by initials.

Conversations are searched in chunks of at most ``CHUNK`` turns, between every two states of the turn order. The chunks of a conversation
are then joined by cost, so a very long conversation is searched by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closepass.llm.common import stage

CHUNK = 16
#: States of the turn order: nothing yet, after the system's turn, after the user's, after the assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
SOUND_ENDS = NOTHING, ASSISTANT
#: Code of a turn that must go. Other codes are the role's initial (``o`` for any other), in capitals if the turn breaks off.
GOES = "-"
FAULTS = ["blank", "duplicate", "truncated"]

Plans = dict[tuple[int, int], tuple[int, str]]


def edits(code: str | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Possible edits at a turn (None after the last) in the order of their initials: initial, cost, turns used, next state."""
    other = ASSISTANT if state == USER else USER
    if code:
        yield "D", 2, 1, state
    yield "I", 5, 0, other
    if code and code != GOES:
        broken = 5 * code.isupper()
        if state in (follows := FOLLOWS.get(code.lower(), {})):
            yield "K", broken, 1, follows[state]
        yield "R", 1 + broken, 1, other


@lru_cache(maxsize=100_000)
def cheapest(codes: str, start: int, end: int) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from one state to another over these turns; None if no edits do."""
    if start > end < USER or (start, end) == (NOTHING, SYSTEM) and "s" not in codes.lower():
        return None
    least = [0]
    for code in reversed(codes):
        least.append(least[-1] + (2 if code == GOES or code.isupper() else code == "o"))
    least.reverse()
    bound = least[0]
    while True:
        failed: dict[tuple[int, int], int] = {}
        above = []

        def walk(at: int, state: int, spent: int) -> str | None:
            if spent + least[at] > bound:
                above.append(spent + least[at])
                return None
            if at == len(codes) and state == end:
                return ""
            if state > end < USER:
                # Nothing leads back to the states before the first user turn.
                return None
            if failed.get((at, state), spent + 1) <= spent:
                return None
            for initial, cost, used, following in edits(codes[at] if at < len(codes) else None, state):
                rest = walk(at + used, following, spent + cost)
                if rest is not None:
                    return initial + rest
            failed[at, state] = spent
            return None

        path = walk(0, start, 0)
        if path is not None:
            return bound, path
        bound = min(above)


def plans(codes: str) -> Plans:
    """The cheapest edits between every two states."""
    found = {(start, end): cheapest(codes, start, end) for start in range(4) for end in range(4)}
    return {states: plan for states, plan in found.items() if plan}


def joined(one: Plans, two: Plans) -> Plans:
    """The cheapest edits over two neighbouring chunks."""
    out: Plans = {}
    for (start, middle), (cost, path) in one.items():
        for (begin, end), (more, rest) in two.items():
            if begin == middle:
                plan = cost + more, path + rest
                out[start, end] = min(out.get((start, end), plan), plan)
    return out


def joined_all(chunks: list[Plans]) -> tuple[int, str]:
    """The cheapest edits of a whole conversation. Neighbours are joined in pairs, so that long paths are seldom copied."""
    while len(chunks) > 1:
        pairs = [joined(*chunks[i:i + 2]) for i in range(0, len(chunks) - 1, 2)]
        chunks = pairs + chunks[2 * len(pairs):]
    return min(chunks[0][NOTHING, end] for end in SOUND_ENDS if (NOTHING, end) in chunks[0])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with ``at``, which grows in the order of conversation, turn (null first), role and text, and with their fault, if any.

    The first of these counts: ``blank`` (nothing but white space), ``duplicate`` (role and text were there before) and
    ``truncated`` (the last character that is not white space is none of ``.!?``).
    """
    text = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = stage(turns.select("conv_id", "turn", *text).orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "turns")
    # Within a struct, nulls are equal.
    marked = rows.withColumn("_same", F.struct("conv_id", "role", F.sha2("text", 256)))
    repeated = marked.groupBy("_same").agg(F.min("at").alias("_first"), F.count(F.lit(1)).alias("_times")).where("_times > 1").drop("_times")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("at") > F.col("_first"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return marked.join(repeated, "_same", "left").select(*rows.columns, fault.alias("fault"))


def audit(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` are those of :func:`ordered_turns`. One row per conv_id: blank, duplicate and truncated count faults; illegal counts neighbours
    whose roles may not follow each other; cost and audit (the edits' initials in order); first and length of its chunks of turns.
    """
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), GOES).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    letters = F.array_sort(F.collect_list(F.struct("at", code.alias("code"), role.alias("role"))))
    chunks = (turns.groupBy("conv_id", F.floor(F.col("at") / CHUNK).alias("chunk"))
              .agg(letters.alias("t"), *[F.count_if(F.col("fault") == name).alias(name) for name in FAULTS])
              .select("conv_id", F.array_join("t.code", "").alias("codes"), F.array_join("t.role", "").alias("roles"),
                      F.get("t.at", F.lit(0)).alias("first"), *FAULTS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "cost": pa.int64(), "path": pa.string()}))
        for batch in batches:
            found = [[{"start": a, "end": b, "cost": cost, "path": path} for (a, b), (cost, path) in plans(codes).items()]
                     for codes in batch["codes"].to_pylist()]
            yield batch.append_column("plans", pa.array(found, kind))

    kind = turns.schema["conv_id"].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in FAULTS)
    searched = chunks.mapInArrow(search, f"conv_id {kind}, codes string, roles string, first long, {numbers}, "
                                         "plans array<struct<start int, end int, cost long, path string>>")
    whole = searched.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("first", "roles", "plans"))).alias("chunks"), *[F.sum(name).alias(name) for name in FAULTS])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for held in batch["chunks"].to_pylist():
                cost, path = joined_all([{(p["start"], p["end"]): (p["cost"], p["path"]) for p in c["plans"]} for c in held])
                roles = "".join(c["roles"] for c in held)
                illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
                rows.append((illegal, cost, path, [c["first"] for c in held], [len(c["roles"]) for c in held]))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            made = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in ("conv_id", *FAULTS)), *made],
                                             ["conv_id", *FAULTS, "illegal", "cost", "audit", "firsts", "lengths"])

    schema = f"conv_id {kind}, {numbers}, illegal long, cost long, audit string, firsts array<long>, lengths array<long>"
    return stage(whole.mapInArrow(join, schema), "audits")


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position (from 0), role and text. Inserted turns have an empty text."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                places = (first + n for first, length in zip(row["firsts"], row["lengths"]) for n in range(length))
                out = []
                for initial in row["audit"]:
                    at = None if initial == "I" else next(places)
                    if initial != "D":
                        out.append((at, initial == "K"))
                yield pa.RecordBatch.from_arrays(
                    [batch["conv_id"].take(pa.array([i] * len(out), pa.int64())), pa.array(range(len(out)), pa.int64()),
                     pa.array([at for at, _ in out], pa.int64()), pa.array([kept for _, kept in out], pa.bool_()),
                     pa.array([len(out)] * len(out), pa.int64())], ["conv_id", "position", "at", "kept", "n"])

    made = audits.select("conv_id", "audit", "firsts", "lengths").mapInArrow(
        apply, f"conv_id {kind}, position long, at long, kept boolean, n long")
    # A whole conversation has an even number of turns, or one more with the system's.
    role = F.when((F.col("position") + F.col("n")) % 2 == 0, "user").otherwise("assistant")
    return (made.join(turns.select("at", F.col("role").alias("_role"), "text"), "at", "left")
            .select("conv_id", "position", F.when(F.col("kept"), F.col("_role")).otherwise(role).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
