"""Close passes at their true moment, between the instants of an ephemeris too.

Between two states ten minutes apart an object follows the cubic in time that meets both positions and both velocities. Two fast objects are
within a few kilometres for about a second, so most passes fall between two instants and no sample shows them.

The states are shuffled once, by the hour, with those just outside it. All paths of ten minutes then meet in one group, where time is cut into
slices of some seconds. In a slice a path lies in a box around its place at the middle of the slice, and only paths whose boxes share a grid cell
are compared. A bound on their curvature drops pairs that cannot come close; the distance of the others is least where its slope,
a polynomial of the fifth degree, has a root. Only passes leave the group, never candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closepass.operators.proximity import MAX_DISTANCE_KM, MIN_RELATIVE_SPEED_KM_S
from closepass.operators.states import STATE_COLUMNS

AXES = "xyz"
#: Coefficients of a path per axis, from the constant up, in seconds from its start.
CUBIC = [f"{axis}{power}" for axis in AXES for power in range(4)]
#: Roots closer than this are one pass, met at the end of one cubic and at the start of the next.
SAME_PASS_US = 1000
#: Seconds of time that share a shuffle partition, and that share a group.
PART_S, GROUP_S = 3600, 600
#: Shuffle partitions: as many as a week has parts.
TASKS = 168
#: Path slices, and pairs of them, handled at once.
SLICES, PAIRS = 1 << 18, 1 << 20
FOUND = "sat1 long, sat2 long, pass_us long, distance_km double, rel_velocity_km_s double"


def with_debris(valid: DataFrame) -> DataFrame:
    """Add ``deb``: whether all types of the row's object contain DEB."""
    rows = valid.withColumn("deb", F.coalesce(F.col("object_type").contains("DEB"), F.lit(False)))
    # Types of one object seldom disagree, so only those that do are sent to all tasks.
    mixed = rows.groupBy("satnum").agg(F.min("deb").alias("least"), F.max("deb").alias("most")).where("least != most").select("satnum", "most")
    return rows.join(F.broadcast(mixed), "satnum", "left").withColumn("deb", F.col("deb") & F.col("most").isNull()).drop("most")


def cubic_paths(valid: DataFrame, step_s: int = 600) -> DataFrame:
    """Cubic path pieces from validated ephemeris rows with ``deb``: part, satnum, deb, start_us and the coefficients ``CUBIC``.

    An object has a state at an instant if all its rows there agree. Pieces join states that are ``step_s`` seconds apart. A piece comes once for
    each part of ``PART_S`` seconds that it touches, and all pieces of a part are in one shuffle partition.
    """
    later, width = step_s * 1_000_000, PART_S * 1_000_000
    rows = valid.select("satnum", "deb", F.unix_micros("timestamp").alias("start_us"), *STATE_COLUMNS)
    first, last = (F.floor((F.col("start_us") + shift) / width) for shift in (-later, later))
    rows = rows.withColumn("part", F.explode(F.sequence(first, last))).repartition(TASKS, "part")
    bounds = [agg(c).alias(f"{name}_{c}") for c in STATE_COLUMNS for name, agg in (("lo", F.min), ("hi", F.max))]
    states = rows.groupBy("part", "satnum", "start_us").agg(F.first("deb").alias("deb"), *bounds)
    for c in STATE_COLUMNS:
        states = states.where(F.col(f"lo_{c}") == F.col(f"hi_{c}"))
    ahead = Window.partitionBy("part", "satnum").orderBy("start_us").rangeBetween(later, later)
    state = F.struct(*[F.col(f"lo_{c}").alias(c) for c in STATE_COLUMNS])
    pairs = states.select("part", "satnum", "deb", "start_us", state.alias("a")).withColumn("b", F.first("a").over(ahead)).where("b is not null")
    cubic = []
    for axis in AXES:
        p0, p1, v0, v1 = (F.col(f"{side}.{name}") for name in (f"{axis}_km", f"v{axis}_km_s") for side in "ab")
        cubic += [p0, v0, (3 * (p1 - p0) / step_s - 2 * v0 - v1) / step_s, (v0 + v1 - 2 * (p1 - p0) / step_s) / step_s ** 2]
    return pairs.select("part", "satnum", "deb", "start_us", *[c.alias(name) for c, name in zip(cubic, CUBIC, strict=True)])


def members(first: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every index of the spans ``first`` to ``first + count`` with the number of its span, about ``PAIRS`` at a time."""
    ends = np.cumsum(count)
    at = 0
    while at < len(count):
        before = ends[at] - count[at]
        to = max(at + 1, int(np.searchsorted(ends, before + PAIRS, "right")))
        span = np.repeat(np.arange(at, to), count[at:to])
        yield span, np.arange(len(span)) - (ends[span] - count[span] - before) + first[span]
        at = to


def shared_cells(low: np.ndarray, high: np.ndarray, slices: np.ndarray, deb: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of boxes that share a grid cell in the same slice, each once and never two of debris.

    ``low`` and ``high`` are the least and greatest cells (floats) of each box per axis; ``slices`` is sorted.
    """
    small = ((high - low <= 1) & (np.abs(low) < 1 << 17)).all(1)
    # A box over more cells than two an axis belongs to no orbit; it is compared with all others of its slice.
    wide = np.flatnonzero(~small)
    first, last = np.searchsorted(slices, slices[wide], "left"), np.searchsorted(slices, slices[wide], "right")
    for span, two in members(first, last - first):
        one = wide[span]
        keep = (small[two] | (one < two)) & ~(deb[one] & deb[two])
        yield one[keep], two[keep]
    boxes, keys, corners = [], [], []
    some = np.flatnonzero(small)
    cell, more = low[some].astype(np.int64) + (1 << 17), (high - low)[some] > 0
    for corner in range(8):
        step = np.array([corner >> 2, corner >> 1 & 1, corner & 1])
        held = (more | (step == 0)).all(1)
        x, y, z = (cell[held] + step).T
        boxes.append(some[held])
        keys.append(((slices[boxes[-1]] << 19 | x) << 19 | y) << 19 | z)
        corners.append(np.full(len(x), corner, np.int8))
    box, key, corner = (np.concatenate(parts) for parts in (boxes, keys, corners))
    # Within a cell debris comes last, so each other box meets all that follow it.
    order = np.argsort(key << 1 | deb[box])
    box, key, corner = box[order], key[order], corner[order]
    ends = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key))
    after = np.arange(1, len(key) + 1)
    count = np.where(deb[box], 0, ends[np.searchsorted(ends, after, "left")] - after) if len(key) else after
    for one, two in members(after, count):
        # Two boxes may share several cells. In the first of them, one or the other has its least cell on every axis.
        keep = (corner[one] & corner[two]) == 0
        yield box[one[keep]], box[two[keep]]


def turning_points(slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where polynomials (rows of coefficients, from the constant up) rise through zero between -1 and 1: row numbers and places."""
    edge = 1 + 1e-6
    bend = (np.abs(slope[:, 2:]) * np.arange(2, slope.shape[1])).sum(1)
    # Nearly straight: one root at most, and each step at least halves the distance to it.
    plain = np.abs(slope[:, 1]) > 2.01 * bend
    rows = np.flatnonzero(plain & (slope[:, 1] > 0) & (np.abs(slope[:, 0]) <= 2 * slope[:, 1]))
    part, at = slope[rows], np.zeros(len(rows))
    for _ in range(60):
        last, value = at, np.polynomial.polynomial.polyval(at, part.T, tensor=False)
        at = np.clip(at - value / part[:, 1], -edge - 1e-6, edge + 1e-6)
        if not (np.abs(at - last) > 1e-13).any():
            break
    found = [(rows[np.abs(at) <= edge], at[np.abs(at) <= edge])]
    for row in np.flatnonzero(~plain):
        line = np.polynomial.Polynomial(slope[row]).trim()
        roots = line.roots()
        roots = roots.real[(np.abs(roots.imag) <= 1e-6) & (np.abs(roots.real) <= edge)]
        turn = line.deriv()(roots)
        roots, turn = roots[turn > 0], turn[turn > 0]
        found.append((np.full(len(roots), row), np.clip(roots - line(roots) / turn, -edge, edge)))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def passes_of(paths: pa.Table, start_us: int, max_km: float, min_speed_km_s: float, step_s: float, slice_s: float, cell_km: float) -> pa.Table:
    """Passes of the given path pieces in the ``GROUP_S`` seconds from ``start_us``, as a table of ``FOUND``."""
    sat, deb = paths["satnum"].to_numpy(), paths["deb"].to_numpy()
    begin = (paths["start_us"].to_numpy() - start_us) / 1e6
    cubic = np.stack([paths[name].to_numpy() for name in CUBIC], 1).reshape(-1, 3, 4)
    half, middles, found = slice_s / 2, np.arange(slice_s / 2, GROUP_S, slice_s), []
    at_once = min(32, max(1, SLICES // len(sat)))
    for at in range(0, len(middles), at_once):
        middle = middles[at:at + at_once]
        slices, path = np.nonzero((begin < middle[:, None] + half) & (begin + step_s > middle[:, None] - half))
        s, (c0, c1, c2, c3) = (middle[slices] - begin[path])[:, None], np.moveaxis(cubic[path], 2, 0)
        # The same cubics, counted from the middle of the slice in halves of it.
        moved = np.stack([c0 + s * (c1 + s * (c2 + s * c3)), (c1 + s * (2 * c2 + 3 * s * c3)) * half, (c2 + 3 * s * c3) * half**2, c3 * half**3])
        reach = np.abs(moved[1:]).sum(0) + max_km / 2
        low, high = np.floor((moved[0] - reach) / cell_km), np.floor((moved[0] + reach) / cell_km)
        bend = np.sqrt((moved[2:] ** 2).sum(2)).sum(0)
        for one, two in shared_cells(low, high, slices, deb[path]):
            r, v = moved[0][one] - moved[0][two], moved[1][one] - moved[1][two]
            square = (v * v).sum(1)
            when = np.clip(-(r * v).sum(1) / np.where(square > 0, square, 1), -1, 1)[:, None]
            near = (((r + when * v) ** 2).sum(1) <= (max_km + bend[one] + bend[two]) ** 2) & (sat[path[one]] != sat[path[two]])
            one, two = one[near], two[near]
            between = moved[:, one] - moved[:, two]
            slope = np.zeros((len(one), 6))
            for i in range(4):
                for j in range(1, 4):
                    slope[:, i + j - 1] += j * (between[i] * between[j]).sum(1)
            fastest = (np.sqrt((between[1:] ** 2).sum(2)) * [[1], [2], [3]]).sum(0) / half
            row = np.flatnonzero((fastest > min_speed_km_s) & np.isfinite(slope).all(1))
            turn, u = turning_points(slope[row])
            row = row[turn]
            t, (d0, d1, d2, d3), u = middle[slices[one[row]]] + half * u, between[:, row], u[:, None]
            km = np.sqrt(((d0 + u * (d1 + u * (d2 + u * d3))) ** 2).sum(1))
            speed = np.sqrt(((d1 + u * (2 * d2 + 3 * u * d3)) ** 2).sum(1)) / half
            one, two = path[one[row]], path[two[row]]
            first, last = np.maximum(begin[one], begin[two]), np.minimum(begin[one], begin[two]) + step_s
            keep = (km < max_km) & (speed > min_speed_km_s) & (t > first - 1e-5) & (t < last + 1e-5)
            us = start_us + np.rint(np.clip(t, first, last) * 1e6).astype(np.int64)
            pair = np.sort(np.stack([sat[one], sat[two]]), 0)
            found.append([column[keep] for column in (*pair, us, km, speed)])
    columns = [np.concatenate(parts) for parts in zip(*found, strict=True)] if found else [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.float64()] * 2, strict=True)], [c.split()[0] for c in FOUND.split(", ")])


def close_passes(valid: DataFrame, max_km: float = MAX_DISTANCE_KM, min_speed_km_s: float = MIN_RELATIVE_SPEED_KM_S, step_s: int = 600,
                 slice_s: int = 20, cell_km: float = 250.0) -> DataFrame:
    """Every pass of two objects closer than ``max_km`` and faster than ``min_speed_km_s``, but for debris with debris.

    ``valid`` holds validated ephemeris rows, as :func:`closepass.operators.states.valid_states` gives them. A pass is a local minimum of the distance
    while both objects have a path. ``slice_s`` divides ``GROUP_S``. Columns: sat1 < sat2, pass_time, distance_km and rel_velocity_km_s at that moment.
    """
    start, width = F.col("start_us"), GROUP_S * 1_000_000
    groups = F.sequence(F.floor(start / width), F.floor((start + step_s * 1_000_000 - 1) / width))
    paths = cubic_paths(with_debris(valid), step_s).withColumn("group", F.explode(groups)).where(F.floor(F.col("group") * GROUP_S / PART_S) == F.col("part"))

    def solve(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        with np.errstate(all="ignore"):
            return passes_of(table, key[1].as_py() * width, max_km, min_speed_km_s, step_s, slice_s, cell_km)

    found = paths.groupBy("part", "group").applyInArrow(solve, FOUND)
    before = F.lag("pass_us").over(Window.partitionBy("sat1", "sat2").orderBy("pass_us"))
    return (found.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("pass_us") - F.col("_before") > SAME_PASS_US))
            .select("sat1", "sat2", F.timestamp_micros("pass_us").alias("pass_time"), "distance_km", "rel_velocity_km_s"))
