"""Window arithmetic on event times, in whole microseconds since the epoch.

Windows are ``[start, start + size)`` with ``start`` a multiple of the slide
since the Unix epoch, the convention of ``F.window``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_to(us: Column, step_us: int) -> Column:
    """Largest multiple of ``step_us`` not above ``us`` (also for negative times)."""
    return us - F.pmod(us, F.lit(step_us))


def tumbling_start(ts: Column, size_s: int) -> Column:
    return F.timestamp_micros(floor_to(micros(ts), size_s * MICROS))


def bounds(start_us: Column, size_s: int) -> tuple[Column, Column]:
    """(window_start, window_end) timestamps for a start in microseconds."""
    return (
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(size_s * MICROS)).alias("window_end"),
    )


def gapped_end_us(ts: Column, size_s: int, every_s: int) -> Column:
    """End of the window ``[end - size, end)`` holding ``ts``, or null.

    Ends are multiples of ``every_s``; a time in no window gives null.
    """
    us = micros(ts)
    every = every_s * MICROS
    offset = F.pmod(us, F.lit(every))
    return F.when(offset >= F.lit(every - size_s * MICROS), us - offset + F.lit(every))
