"""Column expressions for schema-framed message bytes.

A frame is one marker byte ``00``, the schema id as 4 big-endian bytes, then the Avro body.
All of these are built-in Spark expressions, so they stay in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def magic_byte(value: Column | str) -> Column:
    """The first byte as 0-255; null when the value is null or empty."""
    v = _col(value)
    return F.when(F.length(v) >= 1, F.conv(F.hex(F.substring(v, 1, 1)), 16, 10).cast("int"))


def frame_schema_id(value: Column | str) -> Column:
    """Bytes 2-5 as an unsigned big-endian number; null when the value has under 5 bytes."""
    v = _col(value)
    return F.when(F.length(v) >= HEADER_BYTES, F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long"))


def frame_body(value: Column | str) -> Column:
    """The bytes after the header; empty for a bare header, null under 5 bytes."""
    v = _col(value)
    return F.when(
        F.length(v) >= HEADER_BYTES, F.substring(v, F.lit(HEADER_BYTES + 1), F.length(v) - HEADER_BYTES)
    )


def header_literal(schema_id: int) -> Column:
    """The constant 5-byte header for one schema id, as a binary literal."""
    if not 0 <= schema_id < 2**32:
        raise ValueError(f"schema id {schema_id} does not fit in 4 bytes")
    return F.lit(bytes([0]) + schema_id.to_bytes(4, "big"))


def framed(schema_id: int, body: Column | str) -> Column:
    """Header for ``schema_id`` followed by ``body``; null when the body is null."""
    return F.concat(header_literal(schema_id), _col(body))
