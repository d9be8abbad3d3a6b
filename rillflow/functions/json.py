"""JSON payload decoding as column expressions.

Payloads are decoded with a declared schema; nothing is inferred.  Numeric
fields are read as text and converted with ``try_cast`` so that quoted numbers
(``"123"``) and bare numbers both decode, and anything else becomes null
instead of failing the job.  Whether a value is a JSON object at all is
decided from the same parse (every field is first read as text), so a record with one odd field
is not confused with one that is not JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TEXT = r"^-?[0-9]+$"

# Name of the flag added to every decoded struct: true when the text was a JSON object.
IS_OBJECT = "_is_object"
_STRICT = {"allowSingleQuotes": "false"}


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object; false for other JSON, junk or null."""
    return F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))


def _wire_schema(fields: dict) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType()) for k in fields])


def _convert(col: Column, spec) -> Column:
    if isinstance(spec, dict):
        inner = F.array(F.from_json(col, _wire_schema(spec), _STRICT))
        # The lambda's argument is parsed once, whatever the number of fields.
        return F.get(F.transform(inner, lambda x: F.struct(*[_convert(x.getField(k), v).alias(k) for k, v in spec.items()])), F.lit(0))
    if spec in ("double", "bigint", "int"):
        return col.try_cast(spec)
    if spec == "integer_text":
        return F.when(col.rlike(_INTEGER_TEXT), col.try_cast("bigint"))
    if spec == "boolean":
        return F.when(col == "true", F.lit(True)).when(col == "false", F.lit(False))
    return col


def decode_json(text: Column, fields: dict) -> Column:
    """Decode JSON text into a typed struct in one parse.

    ``fields`` maps wire names (matched exactly, case-sensitive) to one of
    ``string``, ``double``, ``bigint``, ``int``, ``boolean``, ``integer_text``
    (an integer given as text or number; anything else is null) or a nested
    dict for an object.  Unknown fields are ignored and missing ones are null.
    Every field is read as text first, so only text that is not one JSON
    object, and nothing else, counts as malformed; the struct's ``_is_object``
    field says which.
    """
    return _typed(_parsed(text, fields), fields)


def with_json(df: DataFrame, text: Column, fields: dict, name: str = "json") -> DataFrame:
    """``df`` with the struct of :func:`decode_json` as column ``name``.

    Filters and columns that use the struct would each repeat the parse, as
    Spark moves them next to the scan.  A generator between them keeps the
    parsed value, so each text is parsed once.
    """
    wire = f"__rf_{name}"
    held = df.select("*", F.explode(F.array(_parsed(text, fields))).alias(wire))
    return held.select(*df.columns, _typed(F.col(wire), fields).alias(name))


def _parsed(text: Column, fields: dict) -> Column:
    # Inside brackets, text after the object breaks the parse instead of being ignored.
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(_wire_schema(fields)), _STRICT)


def _typed(parsed: Column, fields: dict) -> Column:
    wire = F.get(parsed, F.lit(0))
    flag = F.coalesce((F.size(parsed) == 1) & wire.isNotNull(), F.lit(False))
    return F.struct(*[_convert(wire.getField(k), v).alias(k) for k, v in fields.items()], flag.alias(IS_OBJECT))
