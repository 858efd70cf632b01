"""String cleaning and the name classifier of the catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the four separators
# U+001C to U+001F.
_WS = r"(?U)[\s\x{1c}-\x{1f}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"

# Name markers in the order they are tested; the first marker found decides the class.
NAME_CLASSES = [
    ("DEBRIS", ["DEB"]),
    ("ROCKET_BODY", ["R/B", "ROCKET"]),
    ("SATELLITE", ["SAT", "COM", "NOAA", "ISS", "HUBBLE"]),
]
UNKNOWN = "UNKNOWN"


def strip_ws(c: Column) -> Column:
    """Remove white space (spaces, tabs, CR, LF and other Unicode white space) at both ends."""
    return F.regexp_replace(c, _EDGE_WS, "")


def upper_clean(c: Column, null_as: str | None = None) -> Column:
    """Strip and upper-case a code; a null becomes ``null_as`` first when given."""
    if null_as is not None:
        c = F.coalesce(c, F.lit(null_as))
    return F.upper(strip_ws(c))


def classify_name(name: Column, fallback: Column | None = None) -> Column:
    """Object class from the upper-cased name, by substring; ``fallback`` replaces UNKNOWN."""
    upper = F.upper(name)
    expr = None
    for cls, markers in NAME_CLASSES:
        cond = None
        for marker in markers:
            hit = upper.contains(marker)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return expr.otherwise(fallback if fallback is not None else F.lit(UNKNOWN))
