"""Step grids for range evaluation.

All grid arithmetic is on integer microseconds since the epoch. A grid is
``t = start + k * step`` for ``k = 0, 1, ...`` with ``t <= end``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_micros(value) -> int:
    """Epoch microseconds of a datetime, an ISO-8601 text or a number of seconds."""
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return int(round(value * 1_000_000))
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - _EPOCH
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    raise TypeError(f"not a time: {value!r}")


def duration_micros(value) -> int:
    """Microseconds of a timedelta or a number of seconds."""
    if isinstance(value, dt.timedelta):
        return (value.days * 86_400 + value.seconds) * 1_000_000 + value.microseconds
    return int(round(float(value) * 1_000_000))


@dataclass(frozen=True)
class Grid:
    """An evaluation grid: ``start``, ``end`` and ``step`` in microseconds."""

    start: int
    end: int
    step: int

    @classmethod
    def of(cls, start, end, step) -> "Grid":
        g = cls(to_micros(start), to_micros(end), duration_micros(step))
        if g.step <= 0:
            raise ValueError("step must be positive")
        return g

    @property
    def last_index(self) -> int:
        return (self.end - self.start) // self.step if self.end >= self.start else -1

    def step_ts(self, k: Column) -> Column:
        """Timestamp of step number ``k``."""
        return F.timestamp_micros(F.lit(self.start) + k * F.lit(self.step))

    def steps_covering(self, ts_us: Column, width_us: int) -> Column:
        """Array of step numbers ``k`` with ``ts <= t_k < ts + width``.

        A sample at ``ts`` lies in the trailing range ``(t - width, t]`` of
        exactly these steps. The array is empty when no step qualifies, and
        ``sequence`` is never called with an empty range.
        """
        rel = ts_us - F.lit(self.start)
        k_lo = F.greatest(F.lit(0).cast("long"), ceil_div(rel, self.step))
        k_hi = F.least(F.lit(self.last_index).cast("long"),
                       floor_div(rel + F.lit(width_us - 1), self.step))
        return F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi)).otherwise(
            F.array().cast("array<bigint>"))

    def ts_bounds(self, width_us: int) -> tuple[int, int]:
        """Sample-time bounds ``(lo, hi]`` that can reach any step."""
        return self.start - width_us, self.end


def floor_div(a: Column, b: int) -> Column:
    """Floor division of a long by a positive constant.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, and epoch microseconds
    stay below 2**53, so the double quotient is exact.
    """
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def ceil_div(a: Column, b: int) -> Column:
    """Ceiling division of a long by a positive constant."""
    return -floor_div(-a, b)
