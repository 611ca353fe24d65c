"""Arrival stamps: a time plus a unique, time-based (version 1) UUID.

The UUID's 60-bit time field counts 100-nanosecond intervals since the start
of the Gregorian calendar (1582-10-15), so it equals the stamp's microseconds
since 1970 times 10 plus the offset below.  Text UUIDs do not sort in time
order; always order by the timestamp column.

The clock-sequence and node fields carry the record's source position
(``seq``), which makes the UUID identical on every run over the same input and
distinct for distinct positions in [0, 2**62), whatever the times.  A stamp is
thus a pure function of the record, so retried tasks and replayed micro-batches
reproduce it instead of minting a new identity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 100-ns intervals between 1582-10-15 00:00 UTC and 1970-01-01 00:00 UTC.
GREGORIAN_OFFSET_100NS = 122192928000000000


def _hex(value: Column, digits: int) -> Column:
    return F.lpad(F.lower(F.hex(value)), digits, "0")


def time_uuid(ts, seq) -> Column:
    """Lower-case version-1 UUID text for timestamp ``ts`` and position ``seq``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    seq = F.col(seq) if isinstance(seq, str) else seq
    t = _hex(F.unix_micros(ts) * F.lit(10) + F.lit(GREGORIAN_OFFSET_100NS), 15)
    clock = F.lit(0x8000).bitwiseOR(F.shiftright(seq, 48).bitwiseAND(F.lit(0x3FFF)))
    node = seq.bitwiseAND(F.lit(0xFFFFFFFFFFFF))
    return F.concat_ws(
        "-",
        F.substring(t, 8, 8),  # time_low
        F.substring(t, 4, 4),  # time_mid
        F.concat(F.lit("1"), F.substring(t, 1, 3)),  # version 1 + time_hi
        _hex(clock, 4),  # RFC 4122 variant + clock sequence
        _hex(node, 12),  # node
    )


def uuid_time_micros(uuid_text) -> Column:
    """Microseconds since 1970 encoded in a version-1 UUID's time field."""
    u = F.col(uuid_text) if isinstance(uuid_text, str) else uuid_text
    hexed = F.concat(F.substring(u, 16, 3), F.substring(u, 10, 4), F.substring(u, 1, 8))
    t = F.conv(hexed, 16, 10).cast("long")
    return F.floor((t - F.lit(GREGORIAN_OFFSET_100NS)) / F.lit(10)).cast("long")
