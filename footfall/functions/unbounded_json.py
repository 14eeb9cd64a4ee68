"""Fallback parser for well-formed JSON objects that Spark's parser rejects.

These objects either have duplicate keys (the last value is used) or exceed Spark's limits on
nesting depth, number length or string length.
"""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values nested deeper than any schema field are validated in layers of this many levels.
_MAX_PARSE_DEPTH = 100
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


def parse_record(line: Column, schema: StructType) -> Column:
    """Parse a line into a strictly typed struct; null if the line is null or not a JSON object."""
    record_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def parse(lines: pa.Array) -> pa.Array:
        values = map(_try_parse_line, lines.to_pylist())
        return pa.array(
            [_conform_to_type(value, schema) for value in values], record_type
        )

    return parse(line)


def _try_parse_line(line: str | None) -> object:
    try:
        return line and _load_json(_nullify_deep_values(line))
    except ValueError:
        return None


def _load_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_number(digits: str) -> int | float:
        return int(digits) if len(digits) <= 20 else float(digits)

    return json.loads(text, parse_int=parse_number, parse_constant=reject_constant)


def _nullify_deep_values(line: str) -> str:
    """Validate each deeply nested value in the line and replace it with null."""
    layers, depth, offset = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(line):
        if token[0] in ("[", "{"):
            depth += 1
            if depth == len(layers) * _MAX_PARSE_DEPTH:
                layers[-1].append(line[offset : token.start()])
                layers.append([])
                offset = token.start()
        elif token[0] in ("]", "}"):
            if depth > 0 and depth == (len(layers) - 1) * _MAX_PARSE_DEPTH:
                _load_json("".join(layers.pop()) + line[offset : token.end()])
                layers[-1].append("null")
                offset = token.end()
            depth -= 1
    if depth:
        raise ValueError("unbalanced brackets")
    return "".join(layers[0]) + line[offset:]


def _conform_to_type(value: object, data_type: DataType) -> object:
    """Recursively conform ``value`` to ``data_type``, replacing type mismatches with null."""
    match data_type, value:
        case StructType(), dict():
            return {
                field.name: _conform_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
        case ArrayType(), list():
            return [
                _conform_to_type(element, data_type.elementType) for element in value
            ]
        case StringType(), str():
            return value.encode(errors="replace")
        case _, bool():
            return None
        case IntegerType(), int() if -(2**31) <= value < 2**31:
            return value
        case LongType(), int() if -(2**63) <= value < 2**63:
            return value
        case FloatType() | DoubleType(), int() | float():
            return float(value)
    return None
