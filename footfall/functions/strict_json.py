"""JSON parsing with strict type checking.

Spark's JSON reader is permissive: it coerces the number 7 to the string "7" and ignores anything
after the first object on a line. This module uses variants to validate input more strictly.
The rare objects that a variant cannot represent fall back to :mod:`.unbounded_json`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Regex of the variant types accepted for each schema type.
_ACCEPTED_TYPE_PATTERNS = {
    StringType(): "^STRING",
    IntegerType(): "^BIGINT",
    LongType(): "^BIGINT",
    FloatType(): "^(BIGINT|DECIMAL|DOUBLE)",
    DoubleType(): "^(BIGINT|DECIMAL|DOUBLE)",
}


def parse_json_variant(line_col: str) -> Column:
    """Generate one row per line, holding the variant that :func:`extract_object_fields` unpacks.

    The line is wrapped in an array with its own hash appended as a sentinel, which is the second
    element only if the line held exactly one value. Using a generator blocks predicate pushdown,
    which would otherwise parse the line again for each downstream filter.
    """
    wrapped_json = f"concat('[', {line_col}, ',', xxhash64({line_col}), ']')"
    return expr(f"explode(array(try_parse_json({wrapped_json})))")


def extract_object_fields(line_col: str, variant_col: str) -> Column:
    """Generate one row per line, holding its object as a map of variants; null for non-objects."""
    return expr(f"""
        explode(array(CASE WHEN try_variant_get({variant_col}, '$[1]', 'bigint') = xxhash64({line_col})
                      THEN try_variant_get({variant_col}, '$[0]', 'map<string, variant>') END))
        """)


def extract_typed_field(fields_col: str, field: StructField) -> Column:
    """Extract a field from a map of variants. Missing or mistyped values at any depth are null."""
    return expr(
        _build_strict_cast_sql(
            f"try_element_at({fields_col}, '{field.name}')", field.dataType
        )
    )


def _build_strict_cast_sql(variant_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields_sql = ", ".join(
            f"'{name}', "
            + _build_strict_cast_sql(
                f"variant_get({variant_sql}, '$.{name}')", data_type[name].dataType
            )
            for name in data_type.names
        )
        type_pattern = "^OBJECT"
        cast_sql = f"named_struct({fields_sql})"
    elif isinstance(data_type, ArrayType):
        element_sql = _build_strict_cast_sql("element", data_type.elementType)
        type_pattern = "^ARRAY"
        cast_sql = f"transform(try_cast({variant_sql} AS array<variant>), element -> {element_sql})"
    else:
        type_pattern = _ACCEPTED_TYPE_PATTERNS[data_type]
        cast_sql = f"try_cast({variant_sql} AS {data_type.simpleString()})"
    return f"CASE WHEN schema_of_variant({variant_sql}) RLIKE '{type_pattern}' THEN {cast_sql} END"
