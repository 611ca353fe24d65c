"""Column expressions: JSON wire format, arrival stamps and time buckets."""

from eventide.functions.buckets import bucket_end, bucket_start, utc_timestamp
from eventide.functions.stamp import time_uuid, uuid_time_micros
from eventide.functions.wire import WIRE_COLUMNS, decode_wire, encode_wire, encode_wire_array

__all__ = [
    "WIRE_COLUMNS",
    "bucket_end",
    "bucket_start",
    "decode_wire",
    "encode_wire",
    "encode_wire_array",
    "time_uuid",
    "utc_timestamp",
    "uuid_time_micros",
]
