"""Avro binary records framed for a schema registry.

A registry-aware log value is one zero byte, the schema id as four big-endian
bytes, then the record in Avro binary encoding: fields in schema order, a
long as a zig-zag variable-length integer, a string as its UTF-8 length
(zig-zag) and bytes, a double as eight little-endian IEEE-754 bytes.  Spark's
``to_avro`` needs a package that is not always installed, so the encoder is a
UDF over Arrow batches.
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAGIC_BYTE = b"\x00"


def _zigzag_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode_field(kind: str, v) -> bytes:
    """Avro binary encoding of one non-null value of a primitive type."""
    if kind == "long":
        return _zigzag_varint(int(v))
    if kind == "string":
        raw = str(v).encode("utf-8")
        return _zigzag_varint(len(raw)) + raw
    if kind == "double":
        return struct.pack("<d", float(v))
    raise ValueError(f"unsupported Avro type {kind}")


def framed_record_encoder(kinds: list[str], schema_id: int):
    """An Arrow UDF turning a struct of ``kinds`` fields into framed Avro bytes.

    Arrow columns keep whole numbers whole next to nulls.  The record has no
    way to write a null, so a row with a null field gets a null payload.
    """
    header = MAGIC_BYTE + struct.pack(">i", schema_id)

    @F.arrow_udf(T.BinaryType())
    def encode(records: pa.Array) -> pa.Array:
        columns = [[None if v is None else encode_field(kind, v) for v in column.to_pylist()] for kind, column in zip(kinds, records.flatten())]
        return pa.array([None if None in fields else header + b"".join(fields) for fields in zip(*columns)], pa.binary())

    return encode


def framed_avro(fields: list[tuple[str, str]], schema_id: int) -> Column:
    """Framed Avro bytes of the named columns; ``fields`` is (column, Avro type)."""
    enc = framed_record_encoder([k for _, k in fields], schema_id)
    return enc(F.struct(*[F.col(c) for c, _ in fields]))


def decode_framed(payload: bytes, kinds: list[str]) -> tuple[int, list]:
    """Read back a framed record: (schema id, field values)."""
    assert payload[:1] == MAGIC_BYTE
    schema_id = struct.unpack(">i", payload[1:5])[0]
    pos = 5
    values = []

    def varint():
        nonlocal pos
        shift = result = 0
        while True:
            b = payload[pos]
            pos += 1
            result |= (b & 0x7F) << shift
            shift += 7
            if not b & 0x80:
                return (result >> 1) ^ -(result & 1)

    for k in kinds:
        if k == "long":
            values.append(varint())
        elif k == "string":
            n = varint()
            values.append(payload[pos:pos + n].decode("utf-8"))
            pos += n
        elif k == "double":
            values.append(struct.unpack("<d", payload[pos:pos + 8])[0])
            pos += 8
    return schema_id, values
