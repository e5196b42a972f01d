"""A plain row-at-a-time Avro binary reader, used only as a brute-force check of the codec."""

from __future__ import annotations

import json
import struct


class Truncated(Exception):
    pass


def _long(buf: bytes, pos: int) -> tuple[int, int]:
    shift, acc = 0, 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise Truncated
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            break
    acc &= (1 << 64) - 1  # a long holds 64 bits; higher bits of a 10th byte are dropped
    value = (acc >> 1) ^ -(acc & 1)
    return value, pos


def read(schema, buf: bytes, pos: int = 0):
    """(value, new position) of one value of ``schema`` (parsed JSON) at ``pos``."""
    if isinstance(schema, list):
        k, pos = _long(buf, pos)
        if not 0 <= k < len(schema):
            raise Truncated
        return read(schema[k], buf, pos)
    if isinstance(schema, dict) and schema["type"] == "record":
        out = {}
        for f in schema["fields"]:
            out[f["name"]], pos = read(f["type"], buf, pos)
        return out, pos
    t = schema["type"] if isinstance(schema, dict) else schema
    if t == "null":
        return None, pos
    if t in ("int", "long"):
        v, pos = _long(buf, pos)
        if t == "int" and not -(2 ** 31) <= v < 2 ** 31:
            raise Truncated
        return v, pos
    if t == "double":
        if pos + 8 > len(buf):
            raise Truncated
        return struct.unpack("<d", buf[pos:pos + 8])[0], pos + 8
    if t == "float":
        if pos + 4 > len(buf):
            raise Truncated
        return struct.unpack("<f", buf[pos:pos + 4])[0], pos + 4
    if t == "boolean":
        if pos >= len(buf) or buf[pos] > 1:
            raise Truncated
        return buf[pos] == 1, pos + 1
    if t in ("string", "bytes"):
        n, pos = _long(buf, pos)
        if n < 0 or pos + n > len(buf):
            raise Truncated
        raw = buf[pos:pos + n]
        return (raw.decode("utf-8", "replace") if t == "string" else raw), pos + n
    raise ValueError(t)


def decode_exact(schema_text: str, body: bytes):
    """The value when ``body`` holds exactly one value, else raise Truncated."""
    value, pos = read(json.loads(schema_text), body)
    if pos != len(body):
        raise Truncated
    return value
