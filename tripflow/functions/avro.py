"""Avro binary encoding and decoding of records, vectorized over Arrow batches.

Spark's own ``from_avro`` / ``to_avro`` live in the optional spark-avro module, and even where it
is present they cannot tell a record with bytes left over from a good one, nor pick the writer
schema per message. These codecs run inside Arrow UDFs on the executors: each call receives one
Arrow batch of bodies and handles every row at once with numpy, one field at a time, so there is
no per-row Python.

Supported schema types: null, boolean, int, long, float, double, string, bytes, records, unions
(any branch count, ``null`` anywhere), arrays, and the logical types timestamp-millis and
timestamp-micros on long. A logicalType placed on a record field instead of its type is ignored,
as Avro itself does, so such a field is a plain long.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import types as T

_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "string", "bytes"}
_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1
_MAX_MILLIS = (2**63 - 1) // 1000


@dataclass
class Node:
    """A parsed Avro type."""

    kind: str  # a primitive name, "record", "union" or "array"
    logical: str | None = None
    fields: list[tuple[str, "Node"]] = field(default_factory=list)  # record fields
    branches: list["Node"] = field(default_factory=list)  # union branches
    items: "Node | None" = None  # array items

    def null_branch(self) -> int | None:
        for i, b in enumerate(self.branches):
            if b.kind == "null":
                return i
        return None


def parse_schema(schema: str | dict | list) -> Node:
    """Parse Avro schema JSON (text or already loaded) into a ``Node`` tree."""
    named: dict[str, Node] = {}

    def walk(s) -> Node:
        if isinstance(s, str):
            if s in _PRIMITIVES:
                return Node(s)
            if s in named:
                return named[s]
            raise ValueError(f"unsupported Avro type {s!r}")
        if isinstance(s, list):
            return Node("union", branches=[walk(b) for b in s])
        t = s.get("type")
        if t == "record":
            node = Node("record")
            named[s["name"]] = node
            node.fields = [(f["name"], walk(f["type"])) for f in s["fields"]]
            return node
        if t == "array":
            return Node("array", items=walk(s["items"]))
        if isinstance(t, (dict, list)):
            return walk(t)
        if t in _PRIMITIVES:
            return Node(t, logical=s.get("logicalType"))
        raise ValueError(f"unsupported Avro type {t!r}")

    return walk(json.loads(schema) if isinstance(schema, str) else schema)


# ----------------------------------------------------------------------------------------------
# Decoding


class _Reader:
    """Read positions of a batch of bodies: one cursor per row, moved together."""

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary()) if bodies.type != pa.large_binary() else bodies
        n = len(bodies)
        bufs = bodies.buffers()
        offsets = np.frombuffer(bufs[1], dtype=np.int64)[bodies.offset : bodies.offset + n + 1]
        data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
        self.buf = np.concatenate([data, np.zeros(16, np.uint8)])
        self.pos = offsets[:-1].astype(np.int64).copy()
        self.end = offsets[1:].astype(np.int64)
        self.bad = np.zeros(n, dtype=bool)
        self.n = n

    def varint(self, rows: np.ndarray, max_bytes: int) -> np.ndarray:
        """Unsigned varints for the row indices ``rows``; malformed rows are marked bad."""
        p = self.pos[rows]
        e = self.end[rows]
        val = np.zeros(len(rows), dtype=np.uint64)
        active = np.ones(len(rows), dtype=bool)
        for k in range(max_bytes):
            short = active & (p >= e)
            if short.any():
                self.bad[rows[short]] = True
                active &= ~short
            b = self.buf[np.minimum(p, len(self.buf) - 1)].astype(np.uint64)
            val = np.where(active, val | ((b & np.uint64(0x7F)) << np.uint64(7 * k)), val)
            p = np.where(active, p + 1, p)
            active &= (b & np.uint64(0x80)) != 0
            if not active.any():
                break
        else:
            if active.any():
                self.bad[rows[active]] = True
        self.pos[rows] = p
        return val

    def fixed(self, rows: np.ndarray, width: int) -> np.ndarray:
        """``width`` raw bytes per row, as an (n, width) array."""
        p = self.pos[rows]
        short = p + width > self.end[rows]
        if short.any():
            self.bad[rows[short]] = True
        idx = np.minimum(p[:, None] + np.arange(width), len(self.buf) - 1)
        self.pos[rows] = p + width
        return self.buf[idx]


def _zigzag64(u: np.ndarray) -> np.ndarray:
    return (u >> np.uint64(1)).astype(np.int64) ^ -(u & np.uint64(1)).astype(np.int64)


def _zigzag32(u: np.ndarray) -> np.ndarray:
    u = u & np.uint64(0xFFFFFFFF)
    return ((u >> np.uint64(1)) ^ ((-(u & np.uint64(1)).astype(np.int64)).astype(np.uint64) & np.uint64(0xFFFFFFFF))).astype(
        np.uint32
    ).view(np.int32)


def _arrow_type(node: Node) -> pa.DataType:
    if node.kind == "union":
        real = [b for b in node.branches if b.kind != "null"]
        return _arrow_type(real[0]) if len(real) == 1 else pa.null()
    if node.kind == "record":
        return pa.struct([pa.field(n, _arrow_type(c)) for n, c in node.fields])
    if node.kind == "array":
        return pa.list_(_arrow_type(node.items))
    if node.kind == "long" and node.logical in ("timestamp-millis", "timestamp-micros"):
        return pa.timestamp("us", tz="UTC")
    return {
        "null": pa.null(),
        "boolean": pa.bool_(),
        "int": pa.int32(),
        "long": pa.int64(),
        "float": pa.float32(),
        "double": pa.float64(),
        "string": pa.string(),
        "bytes": pa.binary(),
    }[node.kind]


def _scatter(n: int, rows: np.ndarray, values: np.ndarray, typ: pa.DataType) -> pa.Array:
    """A length-n Arrow array holding ``values`` at ``rows`` and null elsewhere."""
    full = np.zeros(n, dtype=values.dtype)
    full[rows] = values
    mask = np.ones(n, dtype=bool)
    mask[rows] = False
    return pa.array(full, type=typ, mask=mask)


def _read(r: _Reader, node: Node, rows: np.ndarray) -> pa.Array:
    """Decode ``node`` for the row indices ``rows``; other rows come out null."""
    n = r.n
    k = node.kind
    if k == "null":
        return pa.nulls(n)
    if k in ("int", "long"):
        u = r.varint(rows, 5 if k == "int" else 10)
        if k == "int":
            return _scatter(n, rows, _zigzag32(u), pa.int32())
        v = _zigzag64(u)
        if node.logical == "timestamp-millis":
            over = (v > _MAX_MILLIS) | (v < -_MAX_MILLIS)
            if over.any():
                r.bad[rows[over]] = True
                v = np.where(over, 0, v)
            return _scatter(n, rows, v * 1000, pa.int64()).cast(pa.timestamp("us", tz="UTC"))
        if node.logical == "timestamp-micros":
            return _scatter(n, rows, v, pa.int64()).cast(pa.timestamp("us", tz="UTC"))
        return _scatter(n, rows, v, pa.int64())
    if k == "float":
        return _scatter(n, rows, r.fixed(rows, 4).copy().view("<f4").ravel(), pa.float32())
    if k == "double":
        return _scatter(n, rows, r.fixed(rows, 8).copy().view("<f8").ravel(), pa.float64())
    if k == "boolean":
        b = r.fixed(rows, 1).ravel()
        wrong = b > 1
        if wrong.any():
            r.bad[rows[wrong]] = True
        return _scatter(n, rows, b == 1, pa.bool_())
    if k in ("string", "bytes"):
        return _read_bytes(r, rows, pa.string() if k == "string" else pa.binary())
    if k == "record":
        children = [_read(r, child, rows) for _, child in node.fields]
        mask = np.ones(n, dtype=bool)
        mask[rows] = False
        return pa.StructArray.from_arrays(
            children, fields=[pa.field(name, c.type) for (name, _), c in zip(node.fields, children)],
            mask=pa.array(mask),
        )
    if k == "union":
        return _read_union(r, node, rows)
    if k == "array":
        return _read_array(r, node, rows)
    raise ValueError(f"unsupported Avro type {k}")


def _read_bytes(r: _Reader, rows: np.ndarray, typ: pa.DataType) -> pa.Array:
    n = r.n
    length = _zigzag64(r.varint(rows, 10))
    start = r.pos[rows]
    wrong = (length < 0) | (length > r.end[rows] - start)
    if wrong.any():
        r.bad[rows[wrong]] = True
    length = np.where(wrong, 0, length)
    r.pos[rows] = start + length
    lengths = np.zeros(n, dtype=np.int64)
    lengths[rows] = length
    starts = np.zeros(n, dtype=np.int64)
    starts[rows] = start
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    total = int(offsets[-1])
    src = np.repeat(starts - offsets[:-1], lengths) + np.arange(total, dtype=np.int64)
    data = r.buf[src]
    valid = np.zeros(n, dtype=bool)
    valid[rows] = True
    large = pa.large_string() if typ == pa.string() else pa.large_binary()
    arr = pa.Array.from_buffers(
        large, n, [pa.array(valid).buffers()[1], pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    if typ == pa.string():
        try:
            arr.validate(full=True)
        except pa.ArrowInvalid:
            raw = arr.view(pa.large_binary())
            for i in rows:
                v = raw[int(i)].as_py()
                try:
                    v.decode("utf-8")
                except UnicodeDecodeError:
                    r.bad[i] = True
            keep = valid & ~r.bad
            arr = pa.Array.from_buffers(
                large, n, [pa.array(keep).buffers()[1], pa.py_buffer(offsets), pa.py_buffer(data)]
            )
    return arr.cast(typ)


def _read_union(r: _Reader, node: Node, rows: np.ndarray) -> pa.Array:
    n = r.n
    index = _zigzag64(r.varint(rows, 10))
    wrong = (index < 0) | (index >= len(node.branches))
    if wrong.any():
        r.bad[rows[wrong]] = True
    out = pa.nulls(n, type=_arrow_type(node))
    for b, branch in enumerate(node.branches):
        if branch.kind == "null":
            continue
        sub = rows[(index == b) & ~wrong]
        if len(sub) == 0:
            continue
        vals = _read(r, branch, sub)
        mask = np.zeros(n, dtype=bool)
        mask[sub] = True
        out = pc.if_else(pa.array(mask), vals.cast(out.type), out)
    return out


def _read_array(r: _Reader, node: Node, rows: np.ndarray) -> pa.Array:
    n = r.n
    item_rows: list[np.ndarray] = []
    item_vals: list[pa.Array] = []
    active = rows.copy()
    while len(active):
        count = _zigzag64(r.varint(active, 10))
        neg = count < 0
        if neg.any():
            r.varint(active[neg], 10)  # block size in bytes, not needed
            count = np.abs(count)
        # Every item but a null takes a byte at least; the least long has no positive counterpart.
        impossible = (count < 0) | ((count > r.end[active] - r.pos[active]) & (node.items.kind != "null"))
        r.bad[active[impossible]] = True
        ok = ~r.bad[active]
        count = np.where(ok, count, 0)
        left = count.copy()
        while (left > 0).any():
            take = active[left > 0]
            vals = _read(r, node.items, take)
            item_rows.append(take)
            item_vals.append(vals.take(pa.array(take)))
            left = np.where(left > 0, left - 1, 0)
            left = np.where(r.bad[active], 0, left)
        active = active[(count > 0) & ~r.bad[active]]
    valid = np.zeros(n, dtype=bool)
    valid[rows] = True
    item_type = _arrow_type(node.items)
    if item_rows:
        owner = np.concatenate(item_rows)
        values = pa.concat_arrays([v.cast(item_type) for v in item_vals])
        order = np.argsort(owner, kind="stable")
        values = values.take(pa.array(order))
        counts = np.bincount(owner, minlength=n)
    else:
        values = pa.array([], type=item_type)
        counts = np.zeros(n, dtype=np.int64)
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array(~valid))


def decode_batch(bodies: pa.Array, selector: pa.Array, writers: dict[int, Node], reader: list[str]) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Decode a batch of bodies, each with the writer schema its ``selector`` id names.

    Returns the reader's fields (by name; a field the writer lacks is null) and a boolean array
    that is True where the body is exactly one complete record of its schema. Rows with a null
    body or an id not in ``writers`` are not decoded and are not good.
    """
    r = _Reader(bodies)
    n = r.n
    sel = selector.to_numpy(zero_copy_only=False) if len(selector) else np.zeros(0)
    sel_valid = ~np.asarray(selector.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    body_valid = ~np.asarray(bodies.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    decoded = np.zeros(n, dtype=bool)
    columns: dict[str, pa.Array] = {}
    for sid, node in writers.items():
        rows = np.nonzero(body_valid & sel_valid & (np.nan_to_num(sel.astype(float), nan=-1) == sid))[0]
        if len(rows) == 0:
            continue
        decoded[rows] = True
        rec = _read(r, node, rows)
        mask = np.zeros(n, dtype=bool)
        mask[rows] = True
        for name, _ in node.fields:
            if name not in reader:
                continue
            col = rec.field(name)
            columns[name] = col if name not in columns else pc.if_else(pa.array(mask), col, columns[name].cast(col.type))
    for name in reader:
        columns.setdefault(name, pa.nulls(n))
    good = decoded & ~r.bad & (r.pos == r.end)
    return columns, good


# ----------------------------------------------------------------------------------------------
# Encoding


@dataclass
class _Piece:
    lengths: np.ndarray  # bytes per row
    data: np.ndarray  # the bytes of all rows, in row order


def _varint_piece(z: np.ndarray, active: np.ndarray) -> _Piece:
    """Unsigned varints of ``z``; rows where ``active`` is False get no bytes."""
    z = z.astype(np.uint64)
    nbytes = np.ones(len(z), dtype=np.int64)
    t = z >> np.uint64(7)
    while (t != 0).any():
        nbytes += (t != 0)
        t >>= np.uint64(7)
    nbytes = np.where(active, nbytes, 0)
    k = np.arange(10, dtype=np.uint64)
    groups = ((z[:, None] >> (np.uint64(7) * k)) & np.uint64(0x7F)).astype(np.uint8)
    more = np.arange(10)[None, :] < (nbytes[:, None] - 1)
    groups = groups | (more.astype(np.uint8) << 7)
    keep = np.arange(10)[None, :] < nbytes[:, None]
    return _Piece(nbytes, groups[keep])


def _zz64(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.int64)
    return ((v << 1) ^ (v >> 63)).view(np.uint64)


def _zz32(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.int32)
    return ((v << 1) ^ (v >> 31)).view(np.uint32).astype(np.uint64)


def _fixed_piece(raw: np.ndarray, width: int, active: np.ndarray) -> _Piece:
    mat = raw.reshape(-1, width)
    return _Piece(np.where(active, width, 0).astype(np.int64), mat[active].ravel())


def _present(arr: pa.Array) -> np.ndarray:
    return ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)


def _write(node: Node, arr: pa.Array, active: np.ndarray, failed: np.ndarray, out: list[_Piece]) -> None:
    """Append the pieces encoding ``arr`` under ``node``; rows it cannot encode go to ``failed``."""
    k = node.kind
    if k == "union":
        present = _present(arr) if arr.type != pa.null() else np.zeros(len(arr), dtype=bool)
        real = [i for i, b in enumerate(node.branches) if b.kind != "null"]
        nb = node.null_branch()
        if len(real) != 1:
            raise ValueError("only unions of one type, with or without null, can be written")
        index = np.where(present, real[0], -1 if nb is None else nb)
        missing = active & (index < 0)
        failed |= missing
        out.append(_varint_piece(_zz64(np.maximum(index, 0)), active))
        _write(node.branches[real[0]], arr, active & present, failed, out)
        return
    if k == "null":
        return
    present = _present(arr)
    failed |= active & ~present
    if k == "record":
        for name, child in node.fields:
            _write(child, arr.field(name), active, failed, out)
        return
    if k in ("int", "long"):
        if pa.types.is_timestamp(arr.type):
            micros = arr.cast(pa.timestamp("us", tz=arr.type.tz)).cast(pa.int64())
            v = micros.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            if node.logical != "timestamp-micros":
                v = np.floor_divide(v, 1000)
        else:
            v = arr.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        if k == "int":
            wide = (v < _INT32_MIN) | (v > _INT32_MAX)
            failed |= active & wide
            out.append(_varint_piece(_zz32(np.where(wide, 0, v)), active))
        else:
            out.append(_varint_piece(_zz64(v), active))
        return
    if k == "float":
        raw = arr.cast(pa.float32()).fill_null(0).to_numpy(zero_copy_only=False).astype("<f4").view(np.uint8)
        out.append(_fixed_piece(raw, 4, active))
        return
    if k == "double":
        raw = arr.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False).astype("<f8").view(np.uint8)
        out.append(_fixed_piece(raw, 8, active))
        return
    if k == "boolean":
        raw = arr.fill_null(False).to_numpy(zero_copy_only=False).astype(np.uint8)
        out.append(_fixed_piece(raw, 1, active))
        return
    if k in ("string", "bytes"):
        large = arr.cast(pa.large_string() if k == "string" else pa.large_binary())
        bufs = large.buffers()
        offsets = np.frombuffer(bufs[1], dtype=np.int64)[large.offset : large.offset + len(large) + 1]
        data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
        lengths = np.where(active & present, offsets[1:] - offsets[:-1], 0)
        out.append(_varint_piece(_zz64(lengths), active))
        starts = offsets[:-1]
        total = int(lengths.sum())
        cum = np.zeros(len(lengths) + 1, dtype=np.int64)
        np.cumsum(lengths, out=cum[1:])
        src = np.repeat(starts - cum[:-1], lengths) + np.arange(total, dtype=np.int64)
        out.append(_Piece(lengths.astype(np.int64), data[src] if total else np.zeros(0, np.uint8)))
        return
    if k == "array":
        _write_array(node, arr, active & present, out)
        return
    raise ValueError(f"unsupported Avro type {k}")


def _write_array(node: Node, arr: pa.Array, active: np.ndarray, out: list[_Piece]) -> None:
    """One block holding all items, then the zero count that ends the array."""
    n = len(arr)
    counts = pc.list_value_length(arr).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    counts = np.where(active, counts, 0)
    out.append(_varint_piece(_zz64(counts), active & (counts > 0)))
    flat = pc.list_flatten(arr.filter(pa.array(active)))
    owner = np.repeat(np.nonzero(active)[0], counts[active])
    item_pieces: list[_Piece] = []
    item_failed = np.zeros(len(flat), dtype=bool)
    _write(node.items, flat, np.ones(len(flat), dtype=bool), item_failed, item_pieces)
    # Items of one row are contiguous and rows are in order, so the per-item bytes are regrouped
    # per row by summing lengths.
    if len(flat):
        item_len = np.sum([p.lengths for p in item_pieces], axis=0) if item_pieces else np.zeros(len(flat), np.int64)
        item_bytes = _assemble(item_pieces, len(flat))
        row_len = np.bincount(owner, weights=item_len, minlength=n).astype(np.int64)
        out.append(_Piece(row_len, item_bytes))
    out.append(_varint_piece(np.zeros(n, dtype=np.uint64), active))


def _assemble(pieces: list[_Piece], n: int) -> np.ndarray:
    """Interleave pieces row by row into one byte array (row 0's pieces, then row 1's, ...)."""
    if not pieces:
        return np.zeros(0, np.uint8)
    lengths = np.stack([p.lengths for p in pieces])  # (pieces, rows)
    row_total = lengths.sum(axis=0)
    row_start = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(row_total, out=row_start[1:])
    before = np.cumsum(lengths, axis=0) - lengths  # bytes of earlier pieces within the row
    out = np.zeros(int(row_start[-1]), dtype=np.uint8)
    for j, p in enumerate(pieces):
        total = int(p.lengths.sum())
        if total == 0:
            continue
        cum = np.zeros(n + 1, dtype=np.int64)
        np.cumsum(p.lengths, out=cum[1:])
        dest = np.repeat(row_start[:-1] + before[j] - cum[:-1], p.lengths) + np.arange(total, dtype=np.int64)
        out[dest] = p.data
    return out


def encode_batch(record: pa.StructArray, node: Node) -> pa.Array:
    """Avro bodies of a batch of records; null where a row cannot be encoded.

    A row cannot be encoded when it is null, when a non-nullable field is null, or when a value
    is out of range for its Avro type (an int field beyond 32 bits).
    """
    n = len(record)
    failed = ~_present(record) if n else np.zeros(0, dtype=bool)
    pieces: list[_Piece] = []
    _write(node, record, np.ones(n, dtype=bool), failed, pieces)
    lengths = np.sum([p.lengths for p in pieces], axis=0) if pieces else np.zeros(n, np.int64)
    data = _assemble(pieces, n)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    body = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pc.if_else(pa.array(failed), pa.scalar(None, pa.large_binary()), body).cast(pa.binary())


# ----------------------------------------------------------------------------------------------
# Avro schemas from Spark schemas


def _avro_type(dt: T.DataType, name: str) -> object:
    simple = {
        T.BooleanType: "boolean",
        T.IntegerType: "int",
        T.LongType: "long",
        T.FloatType: "float",
        T.DoubleType: "double",
        T.StringType: "string",
        T.BinaryType: "bytes",
    }
    for cls, avro in simple.items():
        if isinstance(dt, cls):
            return [avro, "null"]
    if isinstance(dt, T.TimestampType):
        return {"type": "long", "logicalType": "timestamp-millis"}
    if isinstance(dt, T.ArrayType):
        item = _avro_type(dt.elementType, name)
        if not isinstance(item, list):
            raise TypeError(f"column {name}: arrays of {dt.elementType} cannot be written")
        return [{"type": "array", "items": item}, "null"]
    if isinstance(dt, T.StructType) and [f.name for f in dt.fields] == ["start", "end"] and all(
        isinstance(f.dataType, T.TimestampType) for f in dt.fields
    ):
        return [
            {
                "type": "record",
                "name": name,
                "fields": [
                    {"name": "start", "type": {"type": "long", "logicalType": "timestamp-millis"}},
                    {"name": "end", "type": {"type": "long", "logicalType": "timestamp-millis"}},
                ],
            }
        ]
    raise TypeError(f"column {name}: Spark type {dt.simpleString()} has no Avro mapping")


def avro_schema_for(schema: T.StructType, name: str, namespace: str) -> str:
    """Avro record schema JSON for the columns of a Spark schema, in column order.

    Scalars become ``[type, "null"]`` unions, timestamps long timestamp-millis, an event-time
    window a one-branch union of a record of two timestamps, and arrays of scalars nullable
    arrays of nullable items. Any other type raises ``TypeError``.
    """
    fields = [{"name": f.name, "type": _avro_type(f.dataType, f.name)} for f in schema.fields]
    return json.dumps({"namespace": namespace, "type": "record", "name": name, "fields": fields})
