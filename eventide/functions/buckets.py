"""Epoch-aligned, half-open time buckets and sliding windows.

A bucket of width ``w`` holds times in [k*w, (k+1)*w) counted from the Unix
epoch, so an event exactly on a boundary belongs to the bucket starting there.
Arithmetic is on integer microseconds (``pmod``), exact for any timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def _start_us(ts, seconds: float) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(_micros(seconds)))


def bucket_start(ts, seconds: float) -> Column:
    return F.timestamp_micros(_start_us(ts, seconds))


def bucket_end(ts, seconds: float) -> Column:
    return F.timestamp_micros(_start_us(ts, seconds) + F.lit(_micros(seconds)))


def utc_timestamp(value) -> Column:
    """A timestamp literal; naive datetimes and strings are read as UTC.

    Independent of the session time zone, unlike ``to_timestamp`` on text.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(_epoch_us(value)))


def _epoch_us(value: dt.datetime) -> int:
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
