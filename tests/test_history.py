"""Rolling figures and owners by name against plain versions over whole rows."""

import collections
import datetime as dt
import math
import re

from closepass.operators import names
from closepass.sources.tables import read_table


def pieces(name):
    text = " ".join(name.split()).upper()
    return re.sub("[^0-9]", "", text), text, {text[i:i + 3] for i in range(len(text) - 2)}


def likeness(one, two):
    (digits, text, held), (others, other, more) = pieces(one), pieces(two)
    return 1.0 if text == other else len(held & more) / len(held | more) if digits == others and held and more else 0.0


def test_owners_by_name_equal_a_comparison_with_every_listing(spark, sf001):
    # Names made up for the test stand beside the stored ones.
    satcat = read_table(spark, sf001, "satcat")
    odd = [("Ab", "us"), ("AB C", " fr "), ("AB C", None), ("AB C", "DE"), ("LONG NAMED OBJECT 12", "x"), ("LONG NAMED OBJECT 13", ""), ("", "y")]
    satcat = satcat.select("object_name", "owner").union(spark.createDataFrame(odd, "object_name string, owner string"))
    listed = [tuple(r) for r in satcat.collect()]
    wanted = {n for n, _ in listed} | {"ab", " a ", "ab  c", "LONG NAMED  OBJECTS 12", "LONG NAMED OBJECT 14", "long named object 13\t", "ABC", ""}
    want = {}
    for name in wanted:
        best = min(((-likeness(name, other), other) for other, _ in listed), default=(0, None))
        owners = sorted({o.strip().upper() for n, o in listed if n == best[1] and o and o.strip()})
        want[name] = (best[1], -best[0], owners) if -best[0] >= 0.8 else (None, None, [])
    rows = names.match_names(spark.createDataFrame([(n,) for n in wanted] * 2 + [(None,)], "name string"), satcat).collect()
    assert len(rows) == len(want) and {r.name: (r.registry_name, r.likeness, r.owners) for r in rows} == want
