"""Registry-framed message values: byte 0 is zero, bytes 1-4 a big-endian schema id.

The header is split with built-in binary functions, so checks that need no body
(schema usage, quarantine of short or foreign frames) stay in generated code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5

NULL_VALUE = "null_value"
SHORT_FRAME = "short_frame"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"


def frame_schema_id(value: Column) -> Column:
    """Bytes 1-4 as a signed big-endian int; null when the value is shorter than 5 bytes."""
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.octet_length(value) >= HEADER_BYTES, signed.cast("int"))


def has_magic(value: Column) -> Column:
    return F.substring(value, 1, 1) == F.lit(bytearray(b"\x00"))


def header_reason(value: Column, known_ids: Iterable[int]) -> Column:
    """First failing header check, or null when the body is worth decoding."""
    ids = sorted(set(int(i) for i in known_ids))
    known = frame_schema_id(value).isin(ids) if ids else F.lit(False)
    return (F.when(value.isNull(), F.lit(NULL_VALUE))
            .when(F.octet_length(value) < HEADER_BYTES, F.lit(SHORT_FRAME))
            .when(~has_magic(value), F.lit(BAD_MAGIC))
            .when(~known, F.lit(UNKNOWN_SCHEMA)))


def frame_prefix(schema_id: int) -> bytes:
    """The 5 header bytes written before a body encoded under ``schema_id``."""
    return b"\x00" + int(schema_id).to_bytes(4, "big", signed=True)
