"""Column expressions used across the jobs; all run inside Spark's generated code."""

from closepass.functions.geometry import finite, norm3, separation
from closepass.functions.text import classify_name, strip_ws, upper_clean
from closepass.functions.times import (
    epoch_micros,
    parse_instant,
    parse_lenient_instant,
    parse_run_label,
    utc_date,
)

__all__ = [
    "classify_name", "finite", "epoch_micros", "norm3", "parse_instant",
    "parse_lenient_instant", "parse_run_label", "separation", "strip_ws", "upper_clean", "utc_date",
]
