"""Repair and common beginnings of small made-up conversations."""

import itertools
import random
import re

from pyspark.sql import functions as F

from closepass.llm import prefixes, repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, depth int"


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 7) for row in rows], SCHEMA).repartition(4)


def plain_cheapest(codes):
    """Every edit path by growing cost and initials."""
    best = {repair.NOTHING: (0, "")}
    for code in [*codes, None]:
        for _ in range(3):
            for state, (cost, path) in list(best.items()):
                for initial, more, used, following in repair.edits(None, state):
                    best[following] = min(best.get(following, (cost + more, path + initial)), (cost + more, path + initial))
        if code:
            moves = [(following, (cost + more, path + initial)) for state, (cost, path) in best.items()
                     for initial, more, used, following in repair.edits(code, state) if used]
            best = {}
            for state, plan in moves:
                best[state] = min(best.get(state, plan), plan)
    return min(best[state] for state in repair.SOUND_ENDS if state in best)


def test_chunks_joined_equal_a_plain_search():
    rng = random.Random(3)
    for size in itertools.chain(range(8), [40] * 20):
        codes = "".join(rng.choices("suaoUA-", k=size))
        parts = [repair.plans(codes[i:i + 7]) for i in range(0, size, 7)] or [repair.plans("")]
        assert repair.joined_all(parts) == plain_cheapest(codes), codes


def test_repaired_conversations_are_sound(spark):
    rng = random.Random(4)
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Line {t}.") for t in range(300) if t % 50 != 7]
    rows += [(c, t, rng.choice(["system", "user", "assistant", None, ""]), rng.choice(["Yes.", "No", "", None, f"Turn {t}!"]))
             for c in range(2, 30) for t in [None, *range(rng.randint(0, 9))]]
    rows += rows[-3:] + [(None, 0, "user", "Who?")]
    turns = repair.ordered_turns(frame(spark, rows))
    audits = repair.audit(turns)
    found = {r.conv_id: r for r in audits.collect()}
    assert found.keys() == {r[0] for r in rows} and found[None].audit == "D" and len(found[1].lengths) > 1
    # Six turns are missing from a conversation that is sound otherwise; each gap is cheapest to close by one edit or two.
    assert found[1].blank == found[1].duplicate == 0 and found[1].illegal == 6
    roles = {}
    for r in repair.repaired(turns, audits).orderBy("position").collect():
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert all(re.fullmatch("(s?(ua)+)?", path) for path in roles.values())
    none = repair.ordered_turns(frame(spark, rows).limit(0))
    assert repair.audit(none).count() == repair.repaired(none, repair.audit(none)).count() == 0


def test_prefix_tree_does_not_depend_on_its_ranges(spark):
    rng = random.Random(5)
    rows = [(c, t, "user", text) for c in range(60) for t, text in enumerate(rng.choices(["a", "bé", None], k=rng.randint(0, 5)))]
    rows += [(c, t, None, "same") for c in range(100, 140) for t in range(3)] + [(7, None, "user", "first"), (None, 0, "user", "a")] + [rows[0]] * 2
    turns = frame(spark, rows)
    one, many = (sorted(map(tuple, prefixes.prefix_tree(turns, ranges=n).collect()), key=str) for n in (1, 23))
    assert one == many
    root = next(r for r in one if r[1] == 0)
    assert root[3] == len({r[0] for r in rows}) and root[2] is None
    assert sum(r[3] for r in one if r[1] == 1) == turns.select("conv_id").distinct().count()
    assert sum(r[4] for r in one) == len(one) - 1 and root[5] == sum(r[4] == 0 for r in one)
    assert prefixes.prefix_tree(turns.where(F.lit(False))).count() == 0
