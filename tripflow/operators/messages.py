"""Framed Avro messages: split frames, decode values by schema id, encode rows, audit topics.

Decoding is permissive by default: each message gives one output row, and a message that is
not exactly one complete record of a registered schema gives a row of nulls. Checks run in this
order, and the first failing one is the message's status:

    null_value      the value is null
    too_short       under 5 bytes
    bad_magic       the first byte is not 00
    unknown_schema  bytes 2-5 name no schema bound for the subject
    bad_body        the rest is not exactly one record of that schema

The header checks are Spark expressions; only the Avro body goes through the Arrow codec.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import avro
from tripflow.functions.frames import frame_body, frame_schema_id, framed, magic_byte
from tripflow.schemas import POSITION_COLUMNS, RIDE_SCHEMA
from tripflow.session import ship_package

VALID = "valid"
ON_ERROR = ("null_row", "reject", "fail")


class DecodeError(ValueError):
    """Raised under the ``fail`` policy when a message cannot be decoded."""


def split_frames(messages: DataFrame, column: str = "value") -> DataFrame:
    """Add ``magic``, ``schema_id`` and ``body`` from a framed binary column; nothing is checked."""
    v = F.col(column)
    return messages.withColumns(
        {"magic": magic_byte(v), "schema_id": frame_schema_id(v), "body": frame_body(v)}
    )


def _header_status(value: Column, schema_ids: Sequence[int]) -> Column:
    known = F.col("schema_id").isin(list(schema_ids)) if schema_ids else F.lit(False)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.length(value) < 5, F.lit("too_short"))
        .when(F.col("magic") != 0, F.lit("bad_magic"))
        .when(~known, F.lit("unknown_schema"))
    )


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.FloatType):
        return pa.float32()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.BinaryType):
        return pa.binary()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    raise TypeError(f"no Arrow type for {dt.simpleString()}")


def _nullable(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _nullable(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_nullable(dt.elementType), True)
    return dt


def avro_decoder(writers: dict[int, str], reader: T.StructType):
    """An Arrow UDF ``(schema_id, body) -> struct<reader fields..., _ok>``.

    ``writers`` maps schema ids to the writer schemas they name; fields are matched to the
    reader by name and a writer's extra fields are dropped. ``_ok`` is True where the body is
    exactly one complete record.
    """
    ship_package()
    reader = _nullable(reader)
    nodes = {int(k): avro.parse_schema(v) for k, v in writers.items()}
    names = [f.name for f in reader.fields]
    out_type = T.StructType(list(reader.fields) + [T.StructField("_ok", T.BooleanType(), False)])
    arrow_fields = [pa.field(f.name, _arrow_type(f.dataType)) for f in reader.fields]

    @F.arrow_udf(out_type)
    def decode(schema_id: pa.Array, body: pa.Array) -> pa.Array:
        columns, good = avro.decode_batch(body, schema_id, nodes, names)
        keep = pa.array(good)
        children = []
        for f in arrow_fields:
            col = columns[f.name]
            col = col.cast(f.type) if col.type != f.type else col
            children.append(pa.compute.if_else(keep, col, pa.scalar(None, f.type)))
        children.append(keep)
        return pa.StructArray.from_arrays(children, fields=arrow_fields + [pa.field("_ok", pa.bool_())])

    # Declared nondeterministic so that the optimizer never copies the call into a pushed-down
    # filter: each body is decoded exactly once.
    return decode.asNondeterministic()


def avro_encoder(schema: str, columns: T.StructType):
    """An Arrow UDF ``struct<columns> -> binary`` giving Avro bodies; null where not encodable."""
    ship_package()
    node = avro.parse_schema(schema)

    @F.arrow_udf(T.BinaryType())
    def encode(record: pa.Array) -> pa.Array:
        return avro.encode_batch(record, node)

    return encode.asNondeterministic()


def with_decode_status(
    messages: DataFrame,
    writers: dict[int, str],
    reader: T.StructType = RIDE_SCHEMA,
    column: str = "value",
) -> DataFrame:
    """Messages with ``schema_id``, ``status`` and the reader's fields (null unless valid)."""
    value = F.col(column)
    frames = split_frames(messages, column)
    pre = _header_status(value, list(writers))
    frames = frames.withColumn("_pre", pre)
    decoder = avro_decoder(writers, reader)
    payload = decoder(F.col("schema_id"), F.when(F.col("_pre").isNull(), F.col("body")))
    frames = frames.withColumn("_rec", payload)
    status = F.coalesce(F.col("_pre"), F.when(~F.col("_rec._ok"), F.lit("bad_body")), F.lit(VALID))
    fields = {f.name: F.col(f"_rec.{f.name}") for f in reader.fields}
    return frames.withColumn("status", status).withColumns(fields).drop("_pre", "_rec", "magic", "body")


def decode_values(
    messages: DataFrame,
    writers: dict[int, str],
    reader: T.StructType = RIDE_SCHEMA,
    on_error: str = "null_row",
    column: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Decode a framed Avro column into the reader's columns.

    ``on_error``: ``null_row`` (one row per message, all null when invalid), ``reject``
    (returns ``(decoded, rejects)``; rejects hold the position, reason and schema id) or
    ``fail`` (raises :class:`DecodeError` if any message is invalid, else returns the rows).
    ``keep`` names message columns to carry along, such as the position.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if on_error == "fail" and messages.isStreaming:
        raise ValueError("the fail policy checks the whole input first; streams use null_row or reject")
    reader = _nullable(reader)
    status = with_decode_status(messages, writers, reader, column)
    cols = list(keep) + [f.name for f in reader.fields]
    if on_error == "null_row":
        return status.select(*cols)
    good = status.where(F.col("status") == VALID).select(*cols)
    rejects = status.where(F.col("status") != VALID).select(
        *[c for c in POSITION_COLUMNS if c in messages.columns], F.col("status").alias("reason"), "schema_id"
    )
    if on_error == "reject":
        return good, rejects
    first = rejects.limit(1).collect()
    if first:
        raise DecodeError(f"undecodable message: {first[0].asDict()}")
    return good


def decode_audit(messages: DataFrame, writers: dict[int, str], column: str = "value") -> DataFrame:
    """Messages per (schema_id, status): schema use and corruption at a glance."""
    status = with_decode_status(messages.select(column), writers, RIDE_SCHEMA, column)
    return status.groupBy("schema_id", "status").agg(F.count(F.lit(1)).alias("messages"))


def encode_values(
    df: DataFrame,
    schema_id: int,
    schema: str,
    columns: Sequence[str] | None = None,
    out: str = "value",
) -> DataFrame:
    """Add ``out``: the framed Avro encoding of ``columns`` (all columns by default).

    Rows that cannot be encoded under ``schema`` (a null in a non-nullable field) get a null.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    struct_type = T.StructType([df.schema[c] for c in columns])
    encoder = avro_encoder(schema, struct_type)
    return df.withColumn(out, framed(schema_id, encoder(F.struct(*columns))))


def delivery_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: message count, offset range, and null values and keys."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
    )
